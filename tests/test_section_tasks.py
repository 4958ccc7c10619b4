"""Test how the multi-section radar partitions its work across tasks. All input is synthetic."""

from roadwatch.operators import sections, tuning
from roadwatch.scaling.slicing import TASK_ROWS_SETTING
from roadwatch.session import setting
from tests.support.frames import to_multiset, make_df, report
from tests.support.tasks import capture_tasks


def make_speeding_trips(spark, num_vehicles):
    """Build reports in which each vehicle crosses segments 0 to 9 at 120 mph."""
    rows = (
        report(30 * seg, vid, spd=120, seg=seg, pos=1609 * seg)
        for vid in range(num_vehicles)
        for seg in range(10)
    )
    return make_df(spark, rows)


def test_siting_scan_scales_task_count_with_input_size(spark):
    actual = []
    with setting(spark, TASK_ROWS_SETTING, "6000"):
        tasks = capture_tasks(
            spark,
            lambda: actual.extend(
                tuning.section_siting_scan(make_speeding_trips(spark, 4000)).collect()
            ),
        )
    assert to_multiset(actual) == to_multiset(
        (0, 0, lo, 4000, 4000, lo + 1) for lo in range(6)
    )
    assert 0 < max(task.rows_from_shuffle for task in tasks) < 2000


def test_overlapping_sections_reduce_rows_per_task_to_offset_fan_out(spark):
    radars = spark.range(29).selectExpr(
        "id AS section_id", "2 AS lo", "6 AS hi", "60D AS limit_mph", "31 AS max_gap"
    )
    reports = make_speeding_trips(spark, 1000)
    actual = []
    with setting(spark, TASK_ROWS_SETTING, "6000"):
        tasks = capture_tasks(
            spark,
            lambda: actual.extend(
                sections.multi_section_alerts(reports, radars).collect()
            ),
        )
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        (section_id, 60, 180, vid) for section_id in range(29) for vid in range(1000)
    )
    assert 0 < max(task.rows_from_shuffle for task in tasks) < 500
