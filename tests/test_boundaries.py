"""Boundary tests for each rule, with hand-computed expected results. All reports are synthetic."""

from roadwatch.jobs.upkeep import RetainedArchive, clean_reports
from roadwatch.operators import (
    accidents,
    movement,
    quality,
    sections,
    speeding,
    standstills,
    traffic,
    tuning,
)
from roadwatch.operators.reports import with_event_time
from roadwatch.sources.tables import TABLE_SCHEMAS
from roadwatch.streaming.replay import replay
from roadwatch.streaming.windows import SpeedingRate
from tests.support.frames import to_multiset, make_df, report


def make_standstill(start, num_reports=4, **fields):
    return [report(start + 30 * n, **fields) for n in range(num_reports)]


def make_crossing(vid, start, seconds, metres, lo=52):
    return [
        report(start, vid, seg=lo),
        report(start + seconds, vid, seg=lo + 4, pos=metres),
    ]


def test_visit_splits_on_32_second_gap_or_exit_and_ignores_other_roads(spark):
    section_rows = [
        report(time, seg=seg)
        for time, seg in [(0, 52), (31, 56), (31, 56), (63, 54), (65, 54)]
    ]
    other_rows = [
        report(10, xway=1),
        report(11, direction=1),
        report(12, lane=None),
        report(64, seg=57),
    ]
    visits = sections.section_visits(make_df(spark, section_rows + other_rows)).select(
        "time", "visit"
    )
    assert to_multiset(visits) == to_multiset(
        [(0, 1), (31, 1), (31, 1), (63, 2), (65, 3)]
    )


def test_recent_reports_break_ties_by_position_and_count_duplicates(spark):
    rows = [
        report(time, pos=pos)
        for time, pos in [(0, 5), (0, -1), (9000, 7), (9000, 7), (9001, 2)]
    ]
    windows = accidents.recent_reports(
        make_df(spark, rows + make_standstill(1, 3, seg=11))
    )
    assert to_multiset(windows.select("time1", "time2", "positions")) == to_multiset(
        [(0, 9000, "-1,5,7,7"), (0, 9001, "5,7,7,2")]
    )


def test_clock_is_max_event_time_of_strictly_earlier_arrivals_including_future_reports(
    spark,
):
    arrivals = [(0, 5), (5, 0), (5, 1), (4, 2), (100, -93), (8, 0)]
    rows = [
        *(report(time, delay=delay) for time, delay in arrivals),
        report(999, spd=None, delay=-999),
    ]
    assert to_multiset(
        with_event_time(make_df(spark, rows)).select("event_ms", "clock_ms", "behind")
    ) == to_multiset(
        [(0, None, False), (5000, None, False), (5000, 5000, False), (4000, 5000, True)]
        + [(100_000, 5000, False), (8000, 100_000, True)]
    )


def test_speeding_episode_ends_at_speed_limit_or_32_second_gap(spark):
    rows = [
        report(time, spd=spd)
        for time, spd in [(0, 91), (31, 99), (31, 99), (63, 92), (64, 90), (65, 93)]
    ]
    episodes = speeding.speeding_episodes(make_df(spark, rows)).select(
        "time1", "time2", "reports", "max_spd"
    )
    assert to_multiset(episodes) == to_multiset(
        [(0, 31, 3, 99), (63, 63, 1, 92), (65, 65, 1, 93)]
    )


def test_quality_profile_counts_row_under_each_failed_check(spark):
    rows = [
        report(0, seg=0, pos=1608),
        report(0, seg=0, pos=1608, delay=9),
        report(0, seg=0, pos=1609),
    ]
    rows += [report(1, seg=0, pos=-1)] * 2 + [
        report(2, seg=-1, pos=-1),
        report(3, spd=None),
        report(4, xway=None),
    ]
    profile = quality.feed_quality_profile(make_df(spark, rows))
    assert to_multiset(profile) == to_multiset(
        [(0, 7, 1, 2, 1, 3, 3), (None, 1, 1, 0, 0, 0, 0)]
    )


def test_coverage_interval_is_attributed_to_start_segment(spark):
    rows = [
        report(time, seg=seg)
        for time, seg in [(0, 1), (0, 1), (31, 1), (63, 2), (63, 3), (64, 4)]
    ]
    assert to_multiset(quality.coverage_gaps(make_df(spark, rows))) == to_multiset(
        [(0, 0, 1, 2, 1, 0.5, 32), (0, 0, 3, 1, 0, 0.0, 1)]
    )


def test_longer_allowed_delay_can_add_and_remove_alerts(spark):
    rows = [
        *make_standstill(0),
        report(45, pos=9, delay=61),
        report(0, 2, spd=91, delay=30),
        report(1, 2, spd=91, delay=-1),
    ]
    rows += [report(0, 3, seg=52), report(30, 3, seg=56, pos=900, delay=3600)]
    assert to_multiset(tuning.allowed_delay_sweep(make_df(spark, rows))) == to_multiset(
        [
            (0, 5, 4, 0, 0, 1),
            (30, 6, 3, 1, 0, 1),
            (60, 6, 3, 1, 0, 1),
            (300, 7, 2, 1, 0, 0),
            (3600, 8, 1, 1, 1, 0),
        ]
    )


def test_siting_scan_covers_full_segment_range_and_ranks_by_alerts(spark):
    trips = {1: (0, 804), 2: (95, 805), 3: (96, 900), 4: (7, 0)}
    rows = [
        row
        for vid, (lo, metres) in trips.items()
        for row in make_crossing(vid, 0, 30, metres, lo)
    ]
    sites = tuning.section_siting_scan(make_df(spark, rows)).select(
        "lo", "traversals", "alerts", "site_rank"
    )
    assert to_multiset(sites) == to_multiset(
        [(95, 1, 1, 1), (0, 1, 0, 2), (7, 1, 0, 3)]
    )


def test_occupancy_includes_both_endpoints_and_counts_vehicle_once_per_second(spark):
    two_visits = [
        report(0, seg=52),
        report(10, seg=51),
        report(10, seg=52),
        report(20, seg=52),
    ]
    rows = [
        *two_visits,
        report(20, 2, seg=53),
        report(25, 2, seg=53),
        report(25, 3, seg=56),
    ]
    assert to_multiset(traffic.section_occupancy(make_df(spark, rows))) == to_multiset(
        [(0, 0, 4, 2, 20, 17)]
    )


def test_travel_times_are_windowed_by_end_time_and_not_interpolated(spark):
    rows = (
        make_crossing(1, 0, 10, 900)
        + make_crossing(2, 878, 21, 0)
        + make_crossing(3, 870, 30, 0)
        + make_crossing(4, 5, 0, 900)
    )
    assert to_multiset(
        traffic.section_travel_times(make_df(spark, rows))
    ) == to_multiset([(0, 0, 0, 2, 1, 15.5, 10, 21), (0, 0, 900, 1, 0, 30.0, 30, 30)])


def test_patrol_check_is_flagged_within_inclusive_standstill_bounds(spark):
    checks = [
        (1, 1, 0, 0, True),
        (2, 1, 0, 60, False),
        (3, 1, 0, 61, True),
        (4, 1, 1, 30, False),
        (5, 1, 0, 30, None),
    ]
    accuracy = tuning.accident_rule_accuracy(
        make_df(spark, make_standstill(0, 3)),
        make_df(spark, checks, TABLE_SCHEMAS["patrol_checks"]),
    )
    flagged = (1, 1, 1, 1, 0.5, 0.5)
    missed = (0, 0, 2, 2, None, 0.0)
    assert to_multiset(accuracy) == to_multiset(
        (length, *(flagged if length <= 3 else missed)) for length in range(2, 11)
    )


def test_accident_impact_covers_three_approach_segments_five_minutes_before_and_after(
    spark,
):
    passing_traffic = [
        (699, 10, 1),
        (700, 12, 20),
        (999, 10, 40),
        (999, 13, 1),
        (999, 9, 1),
        (1000, 11, 6),
        (1300, 10, 1),
    ]
    rows = make_standstill(1000, direction=1) + [
        report(time, 2, spd, direction=1, seg=seg) for time, seg, spd in passing_traffic
    ]
    impact = standstills.accident_traffic_impact(make_df(spark, rows))
    assert to_multiset(impact) == to_multiset([(1, 0, 10, 1, 0, 1000, 2, 30.0, 1, 6.0)])


def test_congestion_regions_merge_adjacent_but_not_diagonal_cells(spark):
    cells = [(299, 10, 39), (300, 9, 39), (600, 11, 39), (600, 10, 40)]
    rows = make_standstill(300, spd=0) + [
        report(time, 2, spd, seg=seg) for time, seg, spd in cells
    ]
    assert to_multiset(traffic.congestion_regions(make_df(spark, rows))) == to_multiset(
        [(0, 0, 0, 10, 300, 9, 10, 3, 1), (0, 0, 600, 11, 600, 11, 11, 1, 0)]
    )


def test_each_on_time_report_falls_in_ten_sliding_windows(spark):
    rows = [
        report(59, spd=91, delay=60),
        report(60, spd=90),
        report(0, spd=99, delay=61),
        report(9, spd=99, delay=-1),
    ]
    shared_windows = [(0, start, 2, 1, 0.5) for start in range(-480, 1, 60)]
    rates = replay(make_df(spark, rows), SpeedingRate, deliveries=1).result()
    assert to_multiset(rates) == to_multiset(
        [(0, -540, 1, 1, 1.0), *shared_windows, (0, 60, 1, 0, 0.0)]
    )


def test_wrong_way_episodes_skip_duplicates_and_end_on_jitter_jump_or_gap(spark):
    trajectory = [
        (0, 9000),
        (31, 8998),
        (31, 8998),
        (32, 8898),
        (33, 8897),
        (34, 8890),
        (35, 8789),
        (36, 8780),
        (68, 8770),
    ]
    wrong_way_crossing = [
        report(time, 2, seg=seg, pos=pos)
        for time, seg, pos in [(0, 56, 5000), (30, 52, 4000), (60, 51, 3000)]
    ]
    reversal_after_crossing = [
        *make_crossing(3, 0, 30, 900),
        report(40, 3, seg=57, pos=800),
        report(50, 3, seg=57, pos=700),
    ]
    rows = (
        [report(time, pos=pos) for time, pos in trajectory]
        + wrong_way_crossing
        + reversal_after_crossing
    )
    episodes = movement.wrong_way_episodes(make_df(spark, rows))
    assert to_multiset(episodes.drop("xway", "dir")) == to_multiset(
        [
            (1, 0, 32, 9000, 8898, 2, 0),
            (2, 0, 60, 5000, 3000, 2, 1),
            (3, 30, 50, 900, 700, 2, 0),
        ]
    )


def test_low_gauge_suspect_requires_ten_intervals_with_eight_low_readings(spark):
    def make_trip(vid, num_low, num_normal):
        return [
            report(10 * n, vid, spd, pos=450 * n)
            for n, spd in enumerate([0] + [90] * num_low + [91] * num_normal)
        ]

    suspects = movement.low_gauge_suspects(
        make_df(spark, make_trip(1, 8, 2) * 2 + make_trip(2, 7, 3) + make_trip(3, 9, 0))
    )
    assert to_multiset(suspects) == to_multiset(
        [(1, 10, 8, 902 / (450 * 2.2369362920544), 8)]
    )


def test_gaps_of_32_to_300_seconds_are_interpolated_and_rounded_down(spark):
    trajectory = [(0, 0), (31, 0), (63, -1), (124, 6099), (425, 6099), (457, 9300)]
    filled = movement.fill_report_gaps(
        make_df(spark, [report(time, pos=pos) for time, pos in trajectory])
    )
    assert to_multiset(filled.select("time", "seg", "pos", "estimated")) == to_multiset(
        [
            (61, -1, -1, True),
            (93, 1, 2999, True),
            *((time, 10, pos, False) for time, pos in trajectory),
        ]
    )


def test_cleaning_reports_first_failed_check_and_is_idempotent(spark, tmp_path):
    expected = [
        (*report(5, spd=None, lane=9), "incomplete"),
        (*report(5, spd=201), "out_of_range"),
        (*report(5, seg=0, pos=-1, delay=-1), "seg_mismatch"),
        (*report(5, spd=200, seg=0, delay=-1), "future"),
        (*report(5, spd=200, seg=0), "clean"),
        (*report(5, spd=200, seg=0), "repeat"),
        (*report(5, spd=200, seg=0, delay=1), "repeat"),
    ]
    for _ in range(2):
        assert to_multiset(
            clean_reports(make_df(spark, [row[:-1] for row in expected]), tmp_path)
        ) == to_multiset(expected)
    assert (
        spark.read.parquet(str(tmp_path / "batch=0" / "table=validated")).count() == 1
    )


def test_expiry_retains_evidence_purges_expired_rows_and_is_idempotent(spark, tmp_path):
    expected = [
        *(
            (*row, "accident" if row[0] < 100 else "recent")
            for row in make_standstill(40, spd=95)
        ),
        *(
            (*row, "section")
            for row in [*make_crossing(2, 0, 30, 900), report(0, 2, spd=95, seg=3)]
        ),
        (*report(0, 3, spd=91), "speeding"),
        (*report(0, None, delay=100), "recent"),
    ]
    expired = [
        report(31, 2, seg=57),
        report(0, 3, spd=90, delay=99),
        report(50, lane=None),
        report(50, seg=11),
    ]
    archive = RetainedArchive(spark, tmp_path)
    archive.store(make_df(spark, [row[:-1] for row in expected] + expired))
    assert archive.expire(100) == RetainedArchive(spark, tmp_path).expire(100) == []
    assert (
        to_multiset(archive.read())
        == to_multiset(spark.read.parquet(str(tmp_path)).drop("batch"))
        == to_multiset(expected)
    )
    assert RetainedArchive(spark, tmp_path).expire(101) == [f"{tmp_path}/batch=1"]
