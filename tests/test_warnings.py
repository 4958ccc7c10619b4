"""Tests for accident warnings: scan and shuffle volume, and distance and time limits. All reports are synthetic."""

import pytest

from roadwatch.operators.hazards import accident_warnings
from roadwatch.schema import TIME_ORDER
from roadwatch.sources.locations import HadoopPath
from roadwatch.streaming.detectors import AccidentDetector, MicroBatch
from roadwatch.streaming.live_feed import AccidentWarnings
from tests.support.frames import to_multiset, make_df, report
from tests.support.tasks import capture_tasks

ALERT_SCHEMA = "vid bigint, xway bigint, dir int, pos int, time2 int"


def test_batch_large_enough_for_sampling_scans_history_once(spark, tmp_path):
    state_dir = HadoopPath(spark, str(tmp_path))
    detector = AccidentDetector(
        state_dir / "handovers", state_dir / "history", run_length=2
    )
    # The ID range of the two vehicles in the second batch spans 1,000 passages that appear only in the first.
    first_batch = [report(0, vid) for vid in (1, 2)] + [
        report(0, 1, xway=xway) for xway in range(1, 1001)
    ]
    second_batch = [report(30, vid) for vid in (1, 2)]

    def process_batch(batch_id, rows):
        return detector.advance(
            MicroBatch(batch_id, make_df(spark, rows), 500_000, TIME_ORDER, final=False)
        ).collect()

    process_batch(0, first_batch)
    alerts = []
    tasks = capture_tasks(spark, lambda: alerts.extend(process_batch(1, second_batch)))
    assert to_multiset(alerts) == to_multiset(
        (0, 30, vid, 0, 10, 0, 0) for vid in (1, 2)
    )
    assert sum(task.rows_read for task in tasks) // len(first_batch) == 1


def test_reads_new_alerts_once_and_sweeps_only_nearby_reports(spark, tmp_path):
    stopped_reports = [report(time, pos=5000) for time in (0, 30, 60, 90)]
    distant_reports = [report(100, vid, pos=50_000) for vid in range(10, 2010)]
    make_df(
        spark, [*stopped_reports, *distant_reports, report(100, 2, pos=4000)]
    ).write.parquet(str(tmp_path / "feed"))
    job = AccidentWarnings(spark, str(tmp_path / "feed"), str(tmp_path / "output"))
    tasks = capture_tasks(spark, lambda: job.run(final=True))

    assert to_multiset(job.result()) == to_multiset([(100, 2, 0, 0, 4000, 1000)])
    # The feed and the new history are each read once, and only the detector shuffles every report.
    assert sum(task.rows_read for task in tasks) // len(distant_reports) == 2
    assert sum(task.rows_from_shuffle for task in tasks) // len(distant_reports) == 1


@pytest.mark.parametrize("direction, heading", [(0, 1), (1, -1)])
def test_warning_range_is_3000_metres_and_31_seconds_for_any_alert_position(
    spark, direction, heading
):
    alert_points = [
        (-3001, -33),
        (-3000, -32),
        (0, -1),
        (1, 0),
        (2999, 31),
        (3000, 32),
        (2**31 - 3002, 2**31 - 33),
    ]
    alerts = [
        (1, xway, direction, pos, time) for xway, (pos, time) in enumerate(alert_points)
    ]
    rows, expected = [], []
    for _, xway, _, pos, time in alerts:
        road = {"xway": xway, "direction": direction}
        rows += [report(time, vid, pos=pos - heading, **road) for vid in (1, None)]
        rows += [
            report(time, 3, lane=None, pos=pos - heading, **road),
            report(time, 3, pos=None, **road),
        ]
        for distance_m in (0, 1, 3000, 3001):
            for offset_s in (-1, 0, 31, 32):
                rows += [
                    report(time + offset_s, 2, pos=pos - heading * distance_m, **road)
                ] * 2
                if 1 <= distance_m <= 3000 and 0 <= offset_s <= 31:
                    expected.append(
                        (
                            time + offset_s,
                            2,
                            xway,
                            direction,
                            pos - heading * distance_m,
                            distance_m,
                        )
                    )
    assert to_multiset(
        accident_warnings(
            make_df(spark, rows), make_df(spark, alerts * 2, ALERT_SCHEMA)
        )
    ) == to_multiset(expected)
