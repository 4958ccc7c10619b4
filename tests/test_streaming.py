"""Tests for streaming job behaviour across micro-batches and restarts. All input is synthetic."""

import os
import re
import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadwatch.cli import main
from roadwatch.operators.alerts import ACCIDENT, SECTION, SPEEDING
from roadwatch.plans import live_jobs
from roadwatch.schema import ARCHIVE_SCHEMA
from roadwatch.sources.batch_tables import BatchTable
from roadwatch.sources.tables import read_archive
from roadwatch.streaming import live_feed, windows
from roadwatch.streaming.file_feed import DistinctReportLoader, FileAlerts
from roadwatch.streaming.replay import replay
from tests.support.frames import to_multiset, make_df, physical_plan, report, run_sql
from tests.support.tasks import capture_tasks
from tests.support.worked_examples import alert_lines, input_lines


class FeedHarness:
    """Writes input files and uses a new job instance for each run to simulate a restart."""

    def __init__(self, spark, base_dir, job_type, **settings):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.output = base_dir / "output"
        self.job = partial(
            job_type, spark, str(self.inbox), str(self.output), **settings
        )
        self.files = 0
        # File order must not depend on modification time, so make the times decrease.
        self.clock_step = -1
        self.inbox.mkdir()

    def deliver(self, *rows):
        self.files += 1
        temp_file = self.inbox / ".draft"
        if isinstance(rows[0], str):
            temp_file.write_text("".join(f"{line}\n" for line in rows))
        else:
            pq.write_table(make_df(self.spark, rows).toArrow(), temp_file)
        os.utime(temp_file, (10**9 + self.files * self.clock_step,) * 2)
        temp_file.rename(self.inbox / f"feed-{self.files}")

    def send(self, *rows, final=False):
        """Write any rows to a new input file, run the job and return its cumulative output."""
        if rows:
            self.deliver(*rows)
        job = self.job()
        job.run(final)
        return job.result()

    def remembered(self, state_name, condition="memory IS NOT NULL"):
        """Return the vehicle IDs of rows matching the condition in the latest micro-batch's state."""
        batch_dirs = (self.output / "_state" / "handovers" / state_name).glob("batch=*")
        latest_dir = max(batch_dirs, key=lambda path: int(path.name.split("=")[1]))
        return {
            row.vid
            for row in self.spark.read.parquet(str(latest_dir))
            .where(condition)
            .collect()
        }


@pytest.fixture
def feed_for(spark, tmp_path):
    return partial(FeedHarness, spark, tmp_path)


def crash_after_writing(monkeypatch, table_name):
    """Fail the micro-batch after it writes to the named table but before Spark commits it."""
    original_append = BatchTable.append

    def append_and_crash(table, batch_id, df):
        written = original_append(table, batch_id, df)
        if table.folder.path.endswith(table_name):
            monkeypatch.undo()
            raise OSError("simulated crash")
        return written

    monkeypatch.setattr(BatchTable, "append", append_and_crash)
    return pytest.raises(StreamingQueryException, match="simulated crash")


def make_heartbeat_report(time):
    """Build a report from an unrelated vehicle to advance the feed's event time."""
    return report(time, vid=99, xway=9, pos=time)


@pytest.mark.parametrize("kind", [SECTION, ACCIDENT])
def test_worked_examples_match_when_split_into_small_files(feed_for, kind):
    feed = feed_for(FileAlerts, kinds=[kind])
    lines = input_lines(kind)
    for start in range(0, len(lines), 9):
        feed.send(*lines[start : start + 9])
    assert sorted(row.value for row in feed.send(final=True).collect()) == alert_lines(
        kind
    )


@pytest.mark.parametrize("clock_step", [0, -1], ids=["equal times", "falling times"])
def test_text_file_backlog_is_processed_in_file_id_order(feed_for, clock_step):
    feed = feed_for(FileAlerts, kinds=[ACCIDENT])
    feed.files, feed.clock_step = 7, clock_step
    for time in (0, 30, 60, 90):
        feed.deliver(f"{time},1,0,0,1,0,10,7")
    assert [row.value for row in feed.send().collect()] == ["0,90,1,0,10,0,7"]


@pytest.mark.parametrize(
    ("job_type", "rows"),
    [(live_feed.LiveAccidentAlerts, 1), (windows.SegmentTraffic, 4)],
)
def test_live_feed_backlog_drops_no_reports(feed_for, job_type, rows):
    feed = feed_for(job_type)
    for time in (0, 400, 800, 1200):
        feed.deliver(report(time))
    assert feed.send(final=True).count() == rows
    assert feed.job().set_aside.read().count() == 0


def test_out_of_order_file_is_recorded_as_late(feed_for):
    feed = feed_for(DistinctReportLoader)
    feed.send("30,1,50,0,1,0,10,7")
    (feed.inbox / "feed-0").write_text("0,1,50,0,1,0,10,7\n")
    assert feed.send().count() == 2
    assert to_multiset(feed.job().late_files.read().drop("file")) == to_multiset(
        [(0, 1)]
    )


@pytest.mark.parametrize(
    ("job_type", "last_dropped", "counted"),
    [
        (windows.SegmentTraffic, 299, "sum(reports)"),
        (windows.SpeedingRate, 299, "sum(reports) / 10"),
        (windows.SilentVehicles, 268, "count(*)"),
    ],
)
def test_quarantines_exactly_the_reports_dropped_by_watermark(
    feed_for, job_type, last_dropped, counted
):
    feed = feed_for(job_type)
    feed.send(make_heartbeat_report(361))
    result_df = feed.send(
        report(last_dropped, vid=1), report(last_dropped + 1, vid=2), final=True
    )
    assert result_df.where("xway = 0").selectExpr(counted).first()[0] == 1
    assert to_multiset(
        feed.job().set_aside.read().select("vid", "fault")
    ) == to_multiset([(1, "overtaken")])


def test_job_resumes_after_superseded_state_is_deleted(spark, feed_for, capsys):
    feed = feed_for(live_feed.LiveAccidentAlerts, idle_s=120)
    for time in (0, 100, 200):
        feed.send(report(time))
    main(["superseded-state", "--input", str(feed.output)], spark)
    superseded_paths = capsys.readouterr().out.splitlines()
    assert [path.split("/handovers/")[1] for path in superseded_paths] == [
        "waiting/batch=0",
        "windows/batch=0",
    ]
    for path in superseded_paths:
        shutil.rmtree(path)
    assert feed.send(report(300), final=True).count() == 1


def test_loader_reads_only_time_partitions_of_incoming_reports(spark, feed_for):
    feed = feed_for(DistinctReportLoader)
    feed.send("0,1,50,0,1,0,10,0", "1,1,50,0,1,0,10,0", "5000,1,50,0,1,0,10,0")
    stored_df = feed.job().stored_among(make_df(spark, [report(0)]))
    assert re.search(r"PartitionFilters: \[[^\]]*block_start", physical_plan(stored_df))
    assert [row.time for row in stored_df.collect()] == [0]


def test_visit_in_line_order_is_closed_only_by_same_vehicle_or_end_of_input(feed_for):
    feed = feed_for(FileAlerts, kinds=[SECTION])
    crossings = [
        line
        for vid in (1, 2)
        for line in (f"0,{vid},70,0,1,0,52,0", f"30,{vid},70,0,1,0,56,900")
    ]
    assert feed.send(*crossings, "9000,3,70,0,1,0,10,0").count() == 0
    assert to_multiset(feed.send("60,1,70,0,1,0,57,1800")) == to_multiset(
        [(SECTION, "0,30,1,0,0,67.11")]
    )
    assert feed.remembered("visits") == {2}
    assert feed.send(final=True).count() == 2
    assert feed.remembered("visits") == set()


@pytest.mark.parametrize("last_written", [SPEEDING, ACCIDENT])
def test_output_is_exactly_once_after_crash_between_sink_writes(
    feed_for, monkeypatch, last_written
):
    feed = feed_for(FileAlerts)
    feed.send("0,1,95,0,1,0,52,0", *["0,2,0,0,1,0,10,7"] * 3)
    with crash_after_writing(monkeypatch, last_written):
        feed.send(
            "30,1,96,0,1,0,56,900",
            "60,1,50,0,1,0,57,1800",
            "broken",
            "30,2,0,0,1,0,10,7",
        )
    assert to_multiset(feed.send("60,2,0,0,1,0,10,7", final=True)) == to_multiset(
        [
            (SPEEDING, "0,1,0,95"),
            (SPEEDING, "30,1,0,96"),
            (SECTION, "0,30,1,0,0,67.11"),
            (ACCIDENT, "0,30,2,0,10,0,7"),
            (ACCIDENT, "0,60,2,0,10,0,7"),
        ]
    )
    assert [row.line for row in feed.job().quarantine.read().collect()] == ["broken"]


def test_strict_stream_fails_on_malformed_line_and_resumes_in_lenient_mode(feed_for):
    feed = feed_for(FileAlerts, kinds=[SPEEDING], strict=True)
    with pytest.raises(StreamingQueryException, match="malformed report"):
        feed.send("0,1,95,0,1,0,10,0", "0,2,20,0,x,0,10,0")
    assert feed.job().result().count() == 0
    feed.job(strict=False).run()
    assert feed.job().result().count() == 1


def test_file_with_old_modification_time_is_not_skipped(feed_for):
    feed = feed_for(FileAlerts, kinds=[SPEEDING])
    (feed.inbox / "feed-0").write_text("0,1,95,0,1,0,10,0\n")
    feed.send()
    assert feed.send("30,1,95,0,1,0,10,0").count() == 2


def test_running_job_processes_files_as_they_arrive(feed_for):
    feed = feed_for(FileAlerts, kinds=[SPEEDING])
    (query,) = feed.job().start(every_s=0.1)
    try:
        for expected_count in (1, 2):
            feed.deliver("0,1,95,0,1,0,10,0")
            query.processAllAvailable()
            query.processAllAvailable()
            assert feed.job().result().count() == expected_count
    finally:
        query.stop()


def test_job_rejects_state_created_with_different_settings(feed_for):
    feed = feed_for(live_feed.LiveAccidentAlerts)
    feed.send()
    with pytest.raises(ValueError, match="belongs to"):
        feed.job(run_length=5).run()


def test_loader_deduplicates_reports_regardless_of_formatting(feed_for, monkeypatch):
    feed = feed_for(DistinctReportLoader)
    with crash_after_writing(monkeypatch, "reports"):
        feed.send("0,1,50,0,1,0,10,7", "0,1,50,0,1,0,10,7")
    stored_df = feed.send(
        "90000,2,50,0,1,0,10,7", " 0,+1,050,0,1,0,10,7,extra", "0,1,51,0,1,0,10,7"
    )
    assert to_multiset(stored_df.select("vid", "spd", "first_file_id")) == to_multiset(
        [(1, 50, 1), (1, 51, 2), (2, 50, 2)]
    )


def test_inactive_visit_emits_alert_as_soon_as_no_report_can_extend_it(feed_for):
    feed = feed_for(live_feed.LiveSectionAlerts)
    assert (
        feed.send(
            report(30, seg=56, pos=900),
            report(0, seg=52, delay=60),
            make_heartbeat_report(121),
        ).count()
        == 0
    )
    assert (
        feed.send(
            report(61, seg=56, pos=2000, delay=60), make_heartbeat_report(152)
        ).count()
        == 0
    )
    assert to_multiset(
        feed.send(make_heartbeat_report(153)).select("time1", "time2")
    ) == to_multiset([(0, 61)])
    assert feed.remembered("visits") == set()


def test_late_and_invalid_reports_are_counted_and_quarantined(feed_for):
    feed = feed_for(live_feed.LiveAccidentAlerts)
    feed.send(
        make_heartbeat_report(500),
        report(0, vid=1, delay=61),
        report(9000, vid=2, delay=-8600),
        report(400, vid=3, lane=None),
    )
    feed.send(report(100, vid=4), make_heartbeat_report(510))
    rejected_df = feed.job().set_aside.read().select("vid", "fault")
    assert dict(rejected_df.collect()) == {
        1: "late",
        2: "postdated",
        3: "incomplete",
        4: "overtaken",
    }
    assert to_multiset(feed.job().counts()) == to_multiset([(0, 4, 3), (1, 2, 1)])


def test_idle_passage_is_evicted_from_state(feed_for):
    feed = feed_for(live_feed.LiveAccidentAlerts, idle_s=120)
    feed.send(
        *(report(time, vid) for vid in (1, 2) for time in (0, 30, 60)),
        make_heartbeat_report(240),
    )
    assert feed.remembered("windows") == {1, 2}
    alerts_df = feed.send(report(180, vid=1, delay=60), make_heartbeat_report(241))
    assert to_multiset(alerts_df.select("vid", "time1", "time2")) == to_multiset(
        [(1, 0, 180)]
    )
    assert feed.remembered("windows") == {1}


def test_stop_is_inserted_on_fourth_report_and_updated_on_close(feed_for):
    feed = feed_for(live_feed.StopBoard)

    def send_and_get_stops(*rows):
        return to_multiset(
            feed.send(*rows).select(
                "vid",
                "time1",
                "raised_time",
                "time2",
                "reports",
                "status",
                "closed_time",
            )
        )

    assert send_and_get_stops(
        *(report(time, vid) for vid in (1, 2) for time in (0, 30, 60)),
        make_heartbeat_report(121),
    ) == to_multiset([])
    assert send_and_get_stops(
        report(130, 1), report(130, 2), make_heartbeat_report(191)
    ) == to_multiset(
        [(1, 0, 130, 130, 4, "open", None), (2, 0, 130, 130, 4, "open", None)]
    )
    assert send_and_get_stops(
        report(200, 1), report(230, 1, pos=9), make_heartbeat_report(491)
    ) == to_multiset(
        [(1, 0, 130, 200, 5, "moved_on", 230), (2, 0, 130, 130, 4, "silent", 430)]
    )
    assert feed.remembered("runs", "status = 'open'") == {1, 99}


def test_alert_triggers_warnings_in_later_micro_batches_until_it_expires(feed_for):
    feed = feed_for(live_feed.AccidentWarnings)
    feed.send(
        *(report(time, vid=1, pos=5000) for time in (0, 30, 60, 90)),
        make_heartbeat_report(151),
    )
    in_range = report(121, vid=2, pos=2000, delay=60)
    too_late = report(122, vid=3, pos=2000, delay=60)
    too_far = report(121, vid=4, pos=1999, delay=60)
    assert to_multiset(
        feed.send(in_range, too_late, too_far, make_heartbeat_report(200)).select(
            "vid", "distance_m"
        )
    ) == to_multiset([(2, 3000)])


def test_positions_are_not_overwritten_by_late_reports_or_double_counted_after_crash(
    feed_for, monkeypatch
):
    feed = feed_for(live_feed.VehiclePositions)
    with crash_after_writing(monkeypatch, "changes"):
        feed.send(report(100, pos=3000))
    positions_df = feed.send(report(10, pos=1, delay=2000))
    assert to_multiset(positions_df.select("time", "pos", "reports")) == to_multiset(
        [(100, 3000, 2)]
    )


def test_closed_window_is_emitted_exactly_once_after_crash(feed_for, monkeypatch):
    feed = feed_for(windows.SegmentTraffic)
    assert feed.send(report(0, vid=1), make_heartbeat_report(359)).count() == 0
    with crash_after_writing(monkeypatch, "windows"):
        feed.send(
            report(299, vid=2, delay=60),
            report(1, delay=358),
            make_heartbeat_report(361),
        )
    result_df = feed.send()
    assert to_multiset(
        result_df.select("xway", "window_start", "vehicles")
    ) == to_multiset([(0, 0, 2)])
    assert feed.send(final=True).count() == 2
    assert feed.job().set_aside.read().count() == 1
    with pytest.raises(RuntimeError, match="closed"):
        feed.send(make_heartbeat_report(400))


def test_silent_vehicle_times_out_without_sending_another_report(feed_for):
    feed = feed_for(windows.SilentVehicles)
    assert (
        feed.send(report(0, vid=1), report(0, vid=2), make_heartbeat_report(91)).count()
        == 0
    )
    timeouts_df = feed.send(report(31, vid=1, delay=60), make_heartbeat_report(93))
    assert to_multiset(
        timeouts_df.select("vid", "last_time", "timeout_time")
    ) == to_multiset([(2, 0, 31)])


def test_live_job_accepts_custom_rate_limited_source(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("a.csv", "b.csv"):
        (tmp_path / "in" / name).write_text("0,1,0,0,1,0,10,7,5\n" * 2)
    stream_df = spark.readStream.option("maxFilesPerTrigger", 1).csv(
        str(tmp_path / "in"), ARCHIVE_SCHEMA
    )
    job = live_feed.LiveAccidentAlerts(spark, None, tmp_path / "out", stream=stream_df)
    job.run(final=True)
    assert job.result().count() == 1


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (live_feed.LiveSectionAlerts, live_jobs.STREAM_SECTION_SPEED_ALERTS_SQL),
        (live_feed.AccidentWarnings, live_jobs.STREAM_ACCIDENT_WARNINGS_SQL),
        (live_feed.StopBoard, live_jobs.STREAM_STOP_STATUS_SQL),
    ],
    ids=["section alerts", "warnings", "stop board"],
)
@pytest.mark.parametrize("deliveries", [1, 7])
def test_results_are_independent_of_micro_batch_boundaries(
    spark, rough_tables, job_type, sql, deliveries
):
    job = replay(read_archive(spark, rough_tables), job_type, deliveries)
    assert job.counts().count() == deliveries
    assert to_multiset(job.result()) == to_multiset(run_sql(rough_tables, sql)[1])


def test_live_command_passes_settings_to_job(spark, feed_for):
    feed = feed_for(live_feed.LiveAccidentAlerts)
    feed.deliver(report(0, delay=100), report(30, delay=100))
    path_args = ["--input", str(feed.inbox), "--output", str(feed.output)]
    main(
        [
            "live-accidents",
            *path_args,
            "--delay-s",
            "100",
            "--run-length",
            "2",
            "--final",
        ],
        spark,
    )
    assert feed.job().result().count() == 1


def test_replay_splits_input_into_batches_without_buffering_rows(spark):
    reports_df = make_df(spark, [report(i * 37 % 300, spd=95) for i in range(300)])
    jobs = []
    tasks = capture_tasks(
        spark, lambda: jobs.append(replay(reports_df, live_feed.LiveSpeedingAlerts))
    )
    assert {task.memory for task in tasks if task.rows_written} == {0}
    assert to_multiset(jobs[0].result()) == to_multiset(
        (time, 1, 0, 95) for time in range(300)
    )


def test_segment_traffic_state_retains_only_vehicles_in_open_windows(feed_for):
    feed = feed_for(windows.SegmentTraffic)
    closed_window = (0, 0, 10, 0, 3, 2, 60.0, 1)
    first_batch = [
        report(0, vid=1),
        report(30, vid=1, spd=35),
        report(9, vid=2, spd=95),
        report(400, vid=3),
    ]
    assert to_multiset(feed.send(*first_batch)) == to_multiset([closed_window])
    assert feed.remembered("open_windows", "true") == {3}
    result_df = feed.send(report(430, vid=3, spd=110), report(440, vid=4), final=True)
    assert to_multiset(result_df) == to_multiset(
        [closed_window, (0, 0, 10, 300, 3, 2, 70.0, 1)]
    )
    assert feed.remembered("open_windows", "true") == set()
