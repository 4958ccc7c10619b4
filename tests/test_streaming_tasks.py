"""Tests for how streaming jobs partition a backlog across tasks. All input is synthetic."""

from contextlib import ExitStack

import pytest

from roadwatch.scaling.slicing import TASK_ROWS_SETTING
from roadwatch.schema import TIME_ORDER
from roadwatch.session import SHUFFLE_PARTITIONS_SETTING, default_settings, setting
from roadwatch.sources.locations import HadoopPath
from roadwatch.streaming import live_feed, windows
from roadwatch.streaming.detectors import AccidentDetector, MicroBatch
from roadwatch.streaming.replay import replay
from tests.support.frames import to_multiset, make_df, report
from tests.support.tasks import capture_tasks

TASK_ROWS = 400


@pytest.fixture(autouse=True)
def small_tasks(spark):
    """Target a few hundred rows per task in a session that otherwise defaults to a single partition."""
    with (
        setting(spark, TASK_ROWS_SETTING, str(TASK_ROWS)),
        setting(spark, SHUFFLE_PARTITIONS_SETTING, "1"),
        setting(spark, "spark.sql.files.minPartitionNum", "1"),
    ):
        yield


def run_backlog(spark, rows, job_type, **settings):
    """Replay all rows as one batch and return the job's result and the tasks that buffered rows in memory."""
    reports_df = make_df(spark, rows).coalesce(1)
    jobs = []
    tasks = capture_tasks(
        spark,
        lambda: jobs.append(replay(reports_df, job_type, deliveries=1, **settings)),
    )
    return jobs[0].result(), [task for task in tasks if task.memory]


def test_backlog_passage_sort_is_split_across_tasks(spark):
    rows = [report(time, vid) for time in (0, 30, 60, 90) for vid in range(300)]
    alerts_df, tasks = run_backlog(
        spark, rows, live_feed.LiveAccidentAlerts, idle_s=120
    )
    assert to_multiset(alerts_df) == to_multiset(
        (0, 90, vid, 0, 10, 0, 0) for vid in range(300)
    )
    assert 0 < max(task.rows_from_shuffle for task in tasks) <= TASK_ROWS


def test_backlog_history_lookup_is_split_across_tasks(spark, tmp_path):
    state_dir = HadoopPath(spark, str(tmp_path))
    detector = AccidentDetector(
        state_dir / "handovers", state_dir / "history", run_length=2
    )

    def process_batch(batch_id):
        reports_df = make_df(
            spark, [report(30 * batch_id, vid) for vid in range(900)] * 2
        )
        return detector.advance(
            MicroBatch(batch_id, reports_df, 1800, TIME_ORDER, final=False)
        ).collect()

    process_batch(0)
    alerts = []
    tasks = capture_tasks(spark, lambda: alerts.extend(process_batch(1)))
    assert to_multiset(alerts) == to_multiset(
        (time1, 30, vid, 0, 10, 0, 0) for time1 in (0, 30) for vid in range(900)
    )
    # Only the ID ranges and the Bloom filter are each aggregated in a single task; both are bounded in size.
    assert sum(task.rows_from_shuffle > TASK_ROWS for task in tasks) == 2


def test_backlog_warning_sweep_is_split_across_tasks(spark):
    stopped_reports = [report(time, vid=1000, pos=5000) for time in (0, 30, 60, 90)]
    moving_reports = [
        report(time, vid, pos=3000 + time) for time in range(120) for vid in range(10)
    ]
    warnings_df, tasks = run_backlog(
        spark, stopped_reports + moving_reports, live_feed.AccidentWarnings
    )
    expected = (
        (time, vid, 0, 0, 3000 + time, 2000 - time)
        for time in range(90, 120)
        for vid in range(10)
    )
    assert to_multiset(warnings_df) == to_multiset(expected)
    assert 0 < max(task.rows_from_shuffle for task in tasks) <= TASK_ROWS


def test_backlog_session_merge_is_split_across_tasks(spark):
    rows = [report(30 * step, vid, pos=step) for step in range(60) for vid in range(20)]
    timeouts_df, tasks = run_backlog(spark, rows, windows.SilentVehicles)
    assert to_multiset(timeouts_df) == to_multiset(
        (vid, 0, 0, 1770, 1801, 10, 59, 50, False) for vid in range(20)
    )
    assert (
        0 < max(task.rows_read + task.rows_from_shuffle for task in tasks) <= TASK_ROWS
    )


def test_backlog_latest_position_aggregation_is_split_across_tasks(spark):
    rows = [report(30 * step, vid, pos=step) for step in range(60) for vid in range(20)]
    positions_df, tasks = run_backlog(spark, rows, live_feed.VehiclePositions)
    assert to_multiset(positions_df) == to_multiset(
        (1770, vid, 50, 0, 1, 0, 10, 59, 60) for vid in range(20)
    )
    assert (
        0 < max(task.rows_read + task.rows_from_shuffle for task in tasks) <= TASK_ROWS
    )


def test_default_settings_stay_active_until_last_concurrent_job_exits(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as first_job_context:
        first_job_context.enter_context(default_settings(spark, {config_key: "64"}))
        with default_settings(spark, {config_key: "64"}):
            first_job_context.close()
            assert spark.conf.get(config_key, None) == "64"
    assert spark.conf.get(config_key, None) is None
