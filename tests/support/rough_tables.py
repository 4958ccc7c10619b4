"""Generate small input tables of dirty and edge-case rows. All data, including corrupted text, is synthetic.

Ids, highways and positions have low cardinality, so ties, overlaps and pile-ups are common. Timestamps can be
negative, and some fields are null or at the 32-bit integer limits.
"""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from roadwatch.sources.tables import TABLE_SCHEMAS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_ARROW_TYPES = {
    "int": "int32",
    "bigint": "int64",
    "double": "float64",
    "string": "string",
    "boolean": "bool",
}
_BAD_FIELDS = [
    "",
    " ",
    "x",
    "1.0",
    "1e2",
    "1_0",
    "4 2",
    "- 4",
    "+",
    "٣",
    "\x015",
    "5\x7f",
    '"7"',
    "2147483648",
]


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_dirty_tables(data_dir: Path, seed: int = 0, copies: int = 0) -> str:
    """Generate and write dirty input tables, adding ``copies`` duplicate reports."""
    rng = random.Random(seed)
    reports = [report for _ in range(90) for report in _generate_trip(rng)]
    reports += [(900, 0, 95, 0, 1, 0, 52, 84_000, 910)] * copies
    reports = [_corrupt_report(rng, report) for report in reports]
    rng.shuffle(reports)

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.1 else value

    usable_reports = [
        report for report in reports if None not in report and abs(report[0]) < 10**6
    ]
    backfill = [
        _corrupt_report(
            rng,
            (
                time + rng.choice([0, 0, 7]),
                vid,
                rng.choice([spd, 99]),
                *location,
                rng.choice([20_000, 21_000]),
            ),
        )
        for time, vid, spd, *location, _ in rng.choices(usable_reports[:80], k=120)
    ]
    limits = [
        (
            change_id,
            *map(maybe_null, (xway, direction, seg, time // 300 * 300)),
            rng.choice([None, 40, 70, 110]),
        )
        for change_id, (time, _, _, xway, _, direction, seg, _, _) in enumerate(
            rng.choices(usable_reports, k=150)
        )
    ]
    checks = [
        (
            check_id,
            maybe_null(vid),
            xway,
            time + rng.choice([0, 0, 1, -1]),
            maybe_null(rng.random() < 0.5),
        )
        for check_id, (time, vid, _, xway, *_) in enumerate(
            rng.choices(usable_reports, k=300)
        )
    ]
    sections = [
        (1, 52, 56, 60.0, 31),
        (2, 52, 56, 60.0, None),
        (3, 53, 54, 0.0, 0),
        (4, 50, 57, 62.5, 61),
        (5, INT_MIN, 53, -1.0, INT_MAX),
        (6, 54, INT_MAX, 10.0, 31),
        (7, 52, 56, 60.0, -1),
        (8, 54, 54, 60.0, 31),
        (9, None, 56, 60.0, 31),
        (10, 52, 56, None, 31),
    ]
    low_gauge_reports = [
        (30 * n, 77, 80 + n, 0, 1, 0, 1400 * n // 1609, 1400 * n, 30 * n)
        for n in range(15)
    ]
    return write_tables(
        data_dir,
        position_reports=reports + low_gauge_reports,
        report_lines=_lines(rng, reports),
        backfill_reports=backfill,
        speed_limits=limits,
        patrol_checks=checks,
        radar_sections=sections,
    )


def _generate_trip(rng: random.Random) -> list[tuple]:
    """Generate reports for one trip across the radar section with random stops, sometimes shared by several vehicles."""
    vids = rng.choice(
        [
            [0],
            [0],
            [rng.randrange(-2, 20)],
            [rng.randrange(20)],
            [30, 31],
            [31, 32],
            [40, 41, 42],
        ]
    )
    xway = rng.choice([0, 0, 0, 1])
    direction = rng.choice([0, 0, 1, 1, 2])
    heading = 1 if direction == 0 else -1
    time = rng.randrange(-900, 4000) + rng.choice([0, 0, 9000])
    pos = (54 - 4 * heading) * 1609
    reports, stop_steps_left = [], 0
    for _ in range(rng.randrange(1, 30)):
        time += rng.choices(
            [30, 29, 31, 32, 0, 1, 120, 121, 300, 301], [90, 5, 10, 2, 3, 2, 1, 1, 1, 1]
        )[0]
        stop_steps_left = max(stop_steps_left - 1, 0) or (
            rng.randrange(2, 9) if rng.random() < 0.08 else 0
        )
        if not stop_steps_left:
            heading *= -1 if rng.random() < 0.02 else 1
            pos += heading * rng.choices([1609, 804, 805, 1, 3000], [8, 4, 4, 1, 1])[0]
        spd = 0 if stop_steps_left else rng.choice([30, 60, 89, 90, 91, 120])
        for vid in vids * rng.choices([1, 2, 4], [40, 2, 1])[0]:
            delay = rng.choices([0, 1, 30, 60, 61, 500, -1], [40, 10, 10, 10, 1, 1, 1])[
                0
            ]
            reports.append(
                (
                    time,
                    vid,
                    spd,
                    xway,
                    rng.randrange(5),
                    direction,
                    pos // 1609,
                    pos,
                    time + delay,
                )
            )
    return reports


def _corrupt_report(rng: random.Random, report: tuple) -> tuple:
    values = list(report)
    if rng.random() < 0.02:
        values[rng.randrange(8)] = rng.choice([None, None, -1, INT_MIN, INT_MAX])
    return tuple(values)


def _lines(rng: random.Random, reports: list[tuple]) -> list[tuple]:
    """Serialize reports as CSV lines numbered in arrival order, across unevenly sized files with ids of varying length."""
    lines, file_id, line_no = [], 7, 0
    for report in sorted(reports, key=lambda report: report[-1]):
        fields = ["" if value is None else str(value) for value in report[:8]]
        index = rng.randrange(8)
        if rng.random() < 0.03:
            fields[index] = rng.choice(_BAD_FIELDS)
        elif rng.random() < 0.05 and fields[index].isdigit():
            fields[index] = rng.choice(
                [" {} ", "\t+{}", "0000000000000{}", "{}\r", "\x0b{}\x0c"]
            ).format(fields[index])
        line = ",".join(fields[: rng.choices([8, 7, 0], [200, 1, 1])[0]]) + rng.choice(
            ["", "", "\r", ",", ",é\x01,"]
        )
        if rng.random() < 0.003:
            file_id = file_id + rng.choice([1, 90])
            line_no = 0
        line_no += 1
        lines.append((file_id, line_no, line))
    rng.shuffle(lines)
    return lines
