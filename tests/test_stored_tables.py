import re

import pytest

from roadwatch.cli import main
from roadwatch.jobs.backfill import (
    AlertArchive,
    ReportArchive,
    apply_backfill,
    create_store,
)
from roadwatch.operators.alerts import all_alerts
from roadwatch.session import setting
from roadwatch.sources.batch_tables import BatchTable, BatchState, KeyedTable
from roadwatch.sources.locations import HadoopPath
from roadwatch.sources.tables import read_archive, read_table
from tests.support.frames import (
    to_multiset,
    make_df,
    physical_plan,
    report,
    shuffle_row_counts,
)
from tests.support.tasks import capture_tasks

SCHEMA = "key int, value int"


def list_files(directory):
    return sorted(directory.rglob("*"))


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(HadoopPath(spark, tmp_path), SCHEMA)
    failing_df = spark.range(4).selectExpr(
        "int(id) AS key", "int(if(id = 3, raise_error('simulated'), 0)) AS value"
    )
    with pytest.raises(Exception, match="simulated"):
        table.append(0, failing_df)
    assert table.read().count() == 0
    assert table.append(0, make_df(spark, [(1, 1)], SCHEMA))
    assert not table.append(0, make_df(spark, [(2, 2)], SCHEMA))
    assert to_multiset(table.read()) == to_multiset([(1, 1)])


def test_batch_state_deletes_only_its_own_superseded_batches(spark, tmp_path):
    BatchState(HadoopPath(spark, tmp_path), SCHEMA).leave(
        0, make_df(spark, [(0, 0)], SCHEMA)
    )
    restarted_state = BatchState(HadoopPath(spark, tmp_path), SCHEMA)
    for batch_id in (1, 2, 3):
        restarted_state.leave(
            batch_id,
            restarted_state.received_by(batch_id).selectExpr(
                "key", "value + 1 AS value"
            ),
        )
    assert {path.name for path in tmp_path.iterdir()} == {
        "batch=0",
        "batch=2",
        "batch=3",
    }
    assert to_multiset(restarted_state.received_by(4)) == to_multiset([(0, 3)])


def test_keyed_table_reads_are_consistent_across_compactions(spark, tmp_path):
    table = KeyedTable(HadoopPath(spark, tmp_path), SCHEMA, ["key"], compact_every=2)
    expected = [(None, 0), (None, 0), (0, 0), (0, 0), (1, 0), (1, 1)]
    table.create(make_df(spark, expected, SCHEMA))
    for batch_id in range(1, 8):
        changes = [(1 + batch_id % 3, batch_id), (10 + batch_id, batch_id)]
        table.upsert(batch_id, make_df(spark, changes, SCHEMA))
        assert to_multiset(table.read(before=batch_id)) == to_multiset(expected)
        expected = [row for row in expected if row[0] not in dict(changes)] + changes
    assert to_multiset(table.read()) == to_multiset(expected)
    assert len(list((tmp_path / "full").iterdir())) == 2


def test_backfill_merge_is_order_independent(spark, tmp_path):
    older_df = make_df(
        spark, [report(0, spd=51, delay=1000), report(30, spd=61, delay=1000)]
    )
    newer_df = make_df(
        spark, [report(0, spd=52, delay=2000), report(30, spd=62, delay=2000)]
    )
    for name, backfills in {
        "forward": (older_df, newer_df),
        "backward": (newer_df, older_df),
    }.items():
        archive = ReportArchive(spark, tmp_path / name)
        archive.create(make_df(spark, [report(0), report(0, pos=None), report(60)]))
        for backfill_df in backfills:
            archive.merge(backfill_df)
        merged_df = archive.read().select("time", "spd", "origin")
        assert to_multiset(merged_df) == to_multiset(
            [(0, 52, "replaced"), (30, 62, "added"), (60, 50, "kept")]
        )


def test_interrupted_backfill_completes_on_retry_and_is_idempotent(
    spark, tmp_path, rough_tables
):
    backfill_df = read_table(spark, rough_tables, "backfill_reports")
    create_store(read_archive(spark, rough_tables), tmp_path)
    archive = ReportArchive(spark, tmp_path / "archive")
    alert_archive = AlertArchive(spark, tmp_path / "alerts")
    archive.merge(backfill_df)

    assert apply_backfill(backfill_df, tmp_path).count() > 0
    assert to_multiset(
        alert_archive.read().select("kind", "value", "copies")
    ) == to_multiset(all_alerts(archive.read()).groupBy("kind", "value").count())
    assert (
        to_multiset(archive.set_aside())
        == to_multiset(backfill_df) - to_multiset(backfill_df.dropna())
        != to_multiset([])
    )

    files_before = list_files(tmp_path)
    assert apply_backfill(backfill_df, tmp_path).count() == 0
    assert list_files(tmp_path) == files_before
    with pytest.raises(FileExistsError):
        create_store(backfill_df, tmp_path)


def test_backfill_command_writes_changed_alerts_and_compacts_store(spark, tmp_path):
    make_df(spark, [report(0, spd=95), report(30, spd=97)]).write.parquet(
        str(tmp_path / "live")
    )
    make_df(spark, [report(0, spd=96, delay=9000)]).write.parquet(
        str(tmp_path / "late")
    )
    live_dir, late_dir, store_dir, changes_dir = (
        str(tmp_path / name) for name in ("live", "late", "store", "changed")
    )
    main(["store", "--input", live_dir, "--output", store_dir], spark)
    main(
        [
            "backfill",
            "--input",
            late_dir,
            "--store",
            store_dir,
            "--output",
            changes_dir,
            "--compact",
        ],
        spark,
    )

    assert to_multiset(spark.read.parquet(changes_dir)) == to_multiset(
        [("speeding", "0,1,0,95", 1, 0), ("speeding", "0,1,0,96", 0, 1)]
    )
    assert to_multiset(
        AlertArchive(spark, f"{store_dir}/alerts").read().select("value")
    ) == to_multiset([("0,1,0,96",), ("30,1,0,97",)])
    archive_df = ReportArchive(spark, f"{store_dir}/archive").read()
    assert to_multiset(archive_df.select("spd", "origin")) == to_multiset(
        [(96, "replaced"), (97, "kept")]
    )
    assert "Join" not in physical_plan(archive_df)


def test_backfill_uses_stored_rules_and_retracts_alerts_at_previous_location(
    spark, tmp_path
):
    make_df(spark, [report(0, spd=0), report(30, spd=0)]).write.parquet(
        str(tmp_path / "live")
    )
    rule_args = ["--speed-limit", "70", "--run-length", "2"]
    main(
        [
            "store",
            "--input",
            str(tmp_path / "live"),
            "--output",
            str(tmp_path / "store"),
            *rule_args,
        ],
        spark,
    )
    changes_df = apply_backfill(
        make_df(spark, [report(30, spd=75, xway=5, delay=9000)]), tmp_path / "store"
    )
    assert to_multiset(changes_df) == to_multiset(
        [("accident", "0,30,1,0,10,0,0", 1, 0), ("speeding", "30,1,5,75", 0, 1)]
    )


def test_merge_prunes_partitions_and_does_not_shuffle_unaffected_reports(
    spark, tmp_path
):
    archive = ReportArchive(spark, tmp_path)
    backfill_df = make_df(spark, [report(0, spd=51, delay=9000)])
    archive.create(make_df(spark, [report(time) for time in range(8000)]))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert re.search(
            r"PartitionFilters: \[[^\]]*hour_start",
            physical_plan(archive.touched_by(backfill_df)),
        )
        archive.merge(backfill_df)
        assert max(shuffle_row_counts(archive.read())) < 10


def test_archive_is_partitioned_by_hour_without_buffering_rows(spark, tmp_path):
    rows = [report(i % 24 * 3600, vid=i) for i in range(240)]
    archive = ReportArchive(spark, str(tmp_path))
    tasks = capture_tasks(spark, lambda: archive.create(make_df(spark, rows)))
    assert {task.memory for task in tasks if task.rows_written} == {0}
    assert len(list(tmp_path.rglob("hour_start=*"))) == 24
    assert to_multiset(archive.read()) == to_multiset((*row, "kept") for row in rows)


def test_alert_kinds_share_archive_scans(spark, tmp_path):
    rows = [
        report(30 * step, vid, spd=90 + step % 2, pos=step)
        for vid in range(1000)
        for step in (0, 2, 4, 6, 7)
    ]
    backfill_df = make_df(spark, [report(0, spd=99, delay=9000)])

    def count_scans(action):
        return sum(task.rows_read for task in capture_tasks(spark, action)) // len(rows)

    assert count_scans(lambda: create_store(make_df(spark, rows), tmp_path)) == 3
    assert count_scans(lambda: apply_backfill(backfill_df, tmp_path)) == 3


def test_alert_refresh_counts_each_duplicate_once_and_ignores_incomplete_reports(
    spark, tmp_path
):
    # Synthetic data: a report sent three times counts toward every alert kind.
    duplicates = [report(0, spd=95, seg=52)] * 3
    incomplete = [
        report(10, None, spd=95),
        report(10, xway=None, spd=95),
        report(10, lane=None, seg=52, pos=5),
    ]
    create_store(make_df(spark, duplicates + incomplete), tmp_path)
    assert apply_backfill(make_df(spark, []), tmp_path).count() == 0

    late_reports = [
        report(20, spd=96, seg=52, delay=9000),
        report(40, seg=56, pos=2000, delay=9000),
        *incomplete,
    ]
    assert to_multiset(
        apply_backfill(make_df(spark, late_reports * 2), tmp_path)
    ) == to_multiset(
        [
            ("speeding", "20,1,0,96", 0, 1),
            ("section", "0,40,1,0,0,111.85", 0, 1),
            ("accident", "0,20,1,0,52,0,0", 0, 1),
        ]
    )
