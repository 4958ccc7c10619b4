"""Check approximate results against ground truth, within their error tolerances."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit

from roadwatch.operators import enforcement, identity, traffic
from roadwatch.operators.alerts import ACCIDENT, SECTION, detect_alerts
from roadwatch.operators.sections import section_speed_alerts
from roadwatch.plans.detectors import FORMAT_ALERTS_SQL
from roadwatch.plans.rules_sql import COMPLETE_REPORTS_SQL, floor_to_multiple
from roadwatch.scaling.reuse import materialize
from roadwatch.sources.tables import read_archive
from tests.support.frames import to_multiset, make_df, report, run_sql


@pytest.fixture(params=["rough", "recorded"])
def tables(request, rough_tables, recordings):
    return rough_tables if request.param == "rough" else recordings / "sf0.1"


def test_approx_distinct_vehicles_is_within_five_percent(spark, tables):
    _, expected = run_sql(
        tables,
        f"""SELECT xway, hour, count(*), count(DISTINCT vid), count(DISTINCT vid) FILTER (spd > 90)
            FROM (SELECT *, {floor_to_multiple("time", 3600)} AS hour FROM ({COMPLETE_REPORTS_SQL}))
            GROUP BY ROLLUP (xway, hour)""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in traffic.approx_distinct_vehicles(
            read_archive(spark, tables)
        ).collect()
    }
    assert len(estimates) == len(expected)
    for xway, hour, report_count, *distinct_counts in expected:
        assert estimates[xway, hour][0] == report_count
        for estimate, exact in zip(
            estimates[xway, hour][1:], distinct_counts, strict=True
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
            assert (estimate == 0) == (exact == 0)


def test_approx_percentiles_are_observed_speeds_within_rank_tolerance(spark, tables):
    _, segment_speeds = run_sql(
        tables,
        f"SELECT xway, dir, seg, list(spd) FROM ({COMPLETE_REPORTS_SQL}) GROUP BY ALL",
    )
    estimates = {
        row[:3]: row[3:]
        for row in traffic.approx_speed_percentiles(
            read_archive(spark, tables)
        ).collect()
    }
    assert len(estimates) == len(segment_speeds)
    for *segment, speeds in segment_speeds:
        count, *values = estimates[tuple(segment)]
        assert count == len(speeds)
        assert values == sorted(values)
        for quantile, value in zip((0.5, 0.85, 0.99), values, strict=True):
            assert value in speeds
            assert (
                sum(speed < value for speed in speeds) <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(speed <= value for speed in speeds)
                >= (quantile - 0.005) * count - 1
            )


def test_audit_sample_is_complete_unbiased_and_deterministic(spark, tables):
    _, strata = run_sql(
        tables,
        f"SELECT kind, xway, list(DISTINCT value) FROM ({FORMAT_ALERTS_SQL}) GROUP BY ALL",
    )
    reports = read_archive(spark, tables)
    sample = enforcement.alert_audit_sample(reports).collect()
    first_half_bias = 0
    for kind, xway, lines in strata:
        stratum_sample = [row for row in sample if (row.kind, row.xway) == (kind, xway)]
        assert sorted(row.draw for row in stratum_sample) == list(
            range(1, min(20, len(lines)) + 1)
        )
        assert {row.population for row in stratum_sample} == {len(lines)}
        assert len({row.value for row in stratum_sample} & set(lines)) == len(
            stratum_sample
        )
        first_half = set(sorted(lines)[: len(lines) // 2])
        first_half_bias += sum(
            (row.value in first_half) - len(first_half) / len(lines)
            for row in stratum_sample
        )
    assert abs(first_half_bias) <= 2 * math.sqrt(len(sample))
    assert to_multiset(
        enforcement.alert_audit_sample(reports.repartition(3, "pos"))
    ) == to_multiset(sample)


def test_splitting_cloned_id_recovers_masked_section_alert(spark):
    speeder = [
        report(30 * n, 7, spd=90, seg=(pos := 82_000 + 1207 * n) // 1609, pos=pos)
        for n in range(10)
    ]
    clone = [
        report(30 * n + 5, 7, spd=50, seg=(pos := 9000 + 671 * n) // 1609, pos=pos)
        for n in range(10)
        if n != 4
    ]
    edge_cases = [
        report(0, vid=8),
        report(30, vid=8, pos=2**31 - 1),
        report(60, vid=None),
        clone[2],
    ]
    rows = speeder + clone + edge_cases
    random.Random(7).shuffle(rows)
    reports = make_df(spark, rows)

    resolved = identity.untangle_shared_ids(reports)
    assert to_multiset(resolved.groupBy("vid", "track", "spd").count()) == to_multiset(
        [(7, 1, 90, 10), (7, 2, 50, 10), (8, 1, 50, 2)]
    )
    assert section_speed_alerts(reports).count() == 0
    assert to_multiset(identity.untangled_alerts(reports)) == to_multiset(
        [("section", 7, 0, 240, "60,240,7,0,0,90.00", 1)]
    )


def test_frozen_positions_and_adjacent_vehicles_keep_accident_alerts(spark):
    frozen = [report(30 * n, 7, spd=55, pos=17_000) for n in range(8)]
    moving = [
        report(30 * n + 5, 7, spd=50, seg=(pos := 90_000 + 671 * n) // 1609, pos=pos)
        for n in range(8)
    ]
    adjacent = [
        report(30 * n + 9, 7, spd=0, lane=lane, seg=20, pos=33_000)
        for n in range(4)
        for lane in (1, 2)
    ]
    reports = make_df(spark, frozen + moving + adjacent)
    assert dict(
        identity.untangle_shared_ids(reports).groupBy("track").count().collect()
    ) == {1: 8, 2: 8, 3: 4, 4: 4}
    assert dict(
        identity.untangled_alerts(reports).groupBy("track").count().collect()
    ) == {1: 5, 3: 1, 4: 1}


@pytest.fixture(scope="module")
def known_vehicles(spark, recordings):
    """Return reports of vehicles with unique IDs, and the same reports merged under one ID and split into tracks."""
    ground_truth = read_archive(spark, recordings / "sf0.01").where("vid > 0").dropna()
    shared_id_reports = ground_truth.withColumns(
        {"true_vid": col("vid"), "vid": lit(0)}
    )
    return ground_truth, materialize(identity.untangle_shared_ids(shared_id_reports))


@pytest.mark.parametrize("kind", [SECTION, ACCIDENT])
def test_resolved_vehicle_alerts_match_ground_truth(known_vehicles, kind):
    ground_truth, resolved = known_vehicles
    rekeyed = resolved.withColumn("vid", col("unit_id"))
    expected, actual = (
        to_multiset(detect_alerts(df, kind).drop("vid"))
        for df in (ground_truth, rekeyed)
    )
    assert (
        (expected & actual).total() >= 0.95 * max(expected.total(), actual.total()) > 0
    )


def test_shared_id_resolves_into_pure_and_continuous_tracks(known_vehicles):
    ground_truth, resolved = known_vehicles
    rows = resolved.collect()
    assert len(rows) == ground_truth.count()

    vid_counts_by_unit = defaultdict(Counter)
    journeys = defaultdict(set)
    for row in rows:
        vid_counts_by_unit[row.unit_id][row.true_vid] += 1
        journeys[row.true_vid, row.xway, row.dir].add((row.time, row.unit_id))
    purity = sum(max(counts.values()) for counts in vid_counts_by_unit.values()) / len(
        rows
    )
    same_unit_flags = [
        a[1] == b[1]
        for journey in journeys.values()
        for a, b in pairwise(sorted(journey))
    ]
    assert purity > 0.95
    assert sum(same_unit_flags) / len(same_unit_flags) > 0.95
