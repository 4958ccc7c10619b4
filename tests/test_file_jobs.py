"""Test the jobs that read report files and write alert files. All lines, including malformed ones, are synthetic."""

import random

import pytest
from pyspark.errors import PySparkException

from roadwatch.cli import main
from roadwatch.jobs.publishing import publish_file_alerts
from roadwatch.operators.alerts import ACCIDENT, SECTION, SPEEDING
from roadwatch.scaling.reuse import cached
from roadwatch.session import setting
from roadwatch.sources.report_files import (
    with_split_row_index,
    assign_line_numbers,
    read_lines,
    read_reports,
    scan_lines,
    write_lines,
)
from roadwatch.sources.tables import read_table
from tests.support.frames import to_multiset, make_df, report
from tests.support.worked_examples import alert_lines, input_lines

COMMANDS = {
    SPEEDING: "speed-radar",
    SECTION: "section-radar",
    ACCIDENT: "accident-detector",
}


@pytest.fixture
def inbox(tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    return input_dir


def read_published_lines(output_dir):
    return sorted(
        line
        for file in output_dir.rglob("*.csv")
        for line in file.read_text().splitlines()
    )


@pytest.mark.parametrize("kind", COMMANDS)
def test_command_writes_csv_alerts_from_single_file(spark, tmp_path, inbox, kind):
    (inbox / "reports.csv").write_text(
        "\n".join(["time,vid,spd", *input_lines(kind), "", "1,2,3"])
    )
    main(
        [
            COMMANDS[kind],
            "--input",
            str(inbox / "reports.csv"),
            "--output",
            str(tmp_path / "out"),
        ],
        spark,
    )
    assert read_published_lines(tmp_path / "out" / kind) == alert_lines(kind)
    assert {path.name for path in (tmp_path / "out").iterdir()} == {kind, "quarantine"}
    quarantine = spark.read.parquet(str(tmp_path / "out" / "quarantine")).where(
        "file LIKE '%/reports.csv'"
    )
    assert to_multiset(quarantine.select("bad_field", "line")) == to_multiset(
        [(1, "time,vid,spd"), (1, ""), (4, "1,2,3")]
    )


@pytest.mark.parametrize("mode", [[], ["--final"]], ids=["batch", "stream"])
def test_cli_options_override_default_rules(spark, tmp_path, inbox, mode):
    (inbox / "1.txt").write_text(
        "0,1,55,0,1,0,3,0\n100,1,50,0,1,0,4,2000\n130,1,0,0,1,0,4,2000\n"
    )
    rule_args = "--speed-limit 50 --segments 3 4 --section-limit 30 --max-gap none --run-length 2".split()
    main(
        [
            "all-alerts",
            "--input",
            str(inbox),
            "--output",
            str(tmp_path / "out"),
            *rule_args,
            *mode,
        ],
        spark,
    )
    assert read_published_lines(tmp_path / "out") == [
        "0,1,0,55",
        "0,130,1,0,0,34.41",
        "100,130,1,0,4,0,2000",
    ]


@pytest.mark.parametrize(
    "command",
    [*COMMANDS.values(), "all-alerts", "load-reports", "live-stops", "backfill"],
)
def test_input_path_is_required(capsys, command):
    with pytest.raises(SystemExit):
        main([command])
    assert "required: --input" in capsys.readouterr().err


def test_query_command_writes_table(spark, tmp_path, rough_tables):
    main(
        [
            "query",
            "radar_limit_sweep",
            "--input",
            rough_tables,
            "--output",
            str(tmp_path),
        ],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "radar_limit_sweep")).count() == 18


def test_archive_command_publishes_one_directory_per_alert_kind(spark, tmp_path):
    make_df(spark, [report(0, spd=80)] * 2).write.parquet(str(tmp_path / "archive"))
    rule_args = ["--speed-limit", "79", "--run-length", "2"]
    main(
        [
            "archive-alerts",
            "--input",
            str(tmp_path / "archive"),
            "--output",
            str(tmp_path / "out"),
            *rule_args,
        ],
        spark,
    )
    assert [read_published_lines(tmp_path / "out" / kind) for kind in COMMANDS] == [
        ["0,1,0,80"] * 2,
        [],
        ["0,0,1,0,10,0,0"],
    ]


def test_audit_command_reports_where_strict_mode_would_fail(spark, tmp_path, inbox):
    (inbox / "1.txt").write_text("30,1,50,0,1,0,10,0\n0,2,50,0,1,0,10,0\n")
    (inbox / "2.txt").write_text("60,1,50,0,1,0,10,0\n60,2,50\n")
    main(["audit-files", "--input", str(inbox), "--output", str(tmp_path)], spark)
    assert read_published_lines(tmp_path / "audit")[:2] == [
        "1,2,0,,true,0,30,1",
        "2,2,1,2,false,60,60,0",
    ]


def test_failed_strict_run_publishes_nothing_and_can_be_retried_after_fix(
    spark, tmp_path, inbox
):
    (inbox / "reports.txt").write_text("0,1,95,0,1,0,10,100\n0,2,20,0,x,0,10,100\n")
    with pytest.raises(
        PySparkException, match="malformed report, field 5.*reports.txt"
    ):
        publish_file_alerts(spark, inbox, tmp_path / "out", [SPEEDING], strict=True)
    assert not list((tmp_path / "out").iterdir())

    (inbox / "reports.txt").write_text("0,1,95,0,1,0,10,100\n")
    publish_file_alerts(spark, inbox, tmp_path / "out", [SPEEDING], strict=True)
    assert read_published_lines(tmp_path / "out" / SPEEDING) == ["0,1,0,95"]


def test_existing_output_is_not_overwritten(spark, tmp_path, inbox):
    (inbox / "reports.txt").write_text("0,1,95,0,1,0,10,100\n")
    (tmp_path / SPEEDING).mkdir()
    (tmp_path / SPEEDING / "old.csv").write_text("7,7,7,97\n")
    with pytest.raises(FileExistsError):
        publish_file_alerts(spark, inbox, tmp_path, [SPEEDING])
    assert read_published_lines(tmp_path / SPEEDING) == ["7,7,7,97"]


def test_lines_are_processed_in_delivery_order_regardless_of_event_time(
    spark, tmp_path, inbox
):
    (inbox / "feed-9.txt").write_text(
        "90,1,0,0,1,0,10,500\n60,1,0,0,1,0,10,500\nnot a report\n"
    )
    (inbox / "feed-10.txt").write_text("30,1,0,0,1,0,10,500\r\n0,1,0,0,1,0,10,500\r\n")
    publish_file_alerts(spark, inbox, tmp_path / "out", [ACCIDENT])
    assert read_published_lines(tmp_path / "out" / ACCIDENT) == ["90,0,1,0,10,0,500"]


@pytest.mark.parametrize("command", ["speed-radar", "all-alerts"])
@pytest.mark.parametrize("mode", [[], ["--stream"]], ids=["batch", "stream"])
def test_first_line_with_bom_is_malformed(spark, tmp_path, inbox, command, mode):
    bom_line = "\ufeff0,1,95,0,1,0,10,0"
    (inbox / "1.txt").write_text(f"{bom_line}\n30,1,96,0,1,0,10,900\n", "utf-8")
    (inbox / "2.txt").write_text(bom_line, "utf-8")
    (inbox / "3.txt").write_text("60,1,97,0,1,0,10,1800,é\r", "utf-8")
    arguments = [command, "--input", str(inbox), *mode, "--output"]
    with pytest.raises(PySparkException, match="malformed report, field 1"):
        main([*arguments, str(tmp_path / "strict"), "--strict"], spark)
    main([*arguments, str(tmp_path / "out")], spark)
    assert read_published_lines(tmp_path / "out" / SPEEDING) == [
        "30,1,0,96",
        "60,1,0,97",
    ]
    assert [
        row.line
        for row in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    ] == [bom_line] * 2


def test_readers_preserve_bom_when_file_is_split_across_tasks(spark, inbox):
    lines = [
        "\ufeff0,1,95,0,1,0,10,0",
        *(f"{time},1,95,0,1,0,10,0" for time in range(1, 50)),
    ]
    (inbox / "1.txt").write_text("\n".join(lines), "utf-8")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        assert [row.line for row in sorted(read_lines(spark, inbox).collect())] == lines
        assert read_reports(spark, inbox).count() == 49


def test_url_escapes_in_path_are_not_parsed_as_file_id(spark, inbox):
    names = {7: "north gate-7.csv", 8: "north gate-8.csv", 9: "süd+% 9.csv"}
    for name in names.values():
        (inbox / name).write_text(name, "utf-8")
    assert to_multiset(read_lines(spark, inbox)) == to_multiset(
        (file_id, 1, name) for file_id, name in names.items()
    )


def test_line_numbers_are_preserved_across_file_splits(spark, inbox):
    rng = random.Random(6)
    files = {
        file_id: [str(rng.random()) * rng.choice([0, 1, 1, 40]) for _ in range(60)]
        for file_id in (2, 10, 11)
    }
    for file_id, lines in files.items():
        (inbox / f"feed-{file_id}.v1.txt").write_text(
            "".join(f"{line}\n" for line in lines)
        )
    expected = [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    with setting(spark, "spark.sql.files.maxPartitionBytes", "600"):
        assert to_multiset(read_lines(spark, inbox)) == to_multiset(expected)


def test_lines_round_trip_through_files(spark, tmp_path, rough_tables):
    lines = read_table(spark, rough_tables, "report_lines")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        write_lines(lines, tmp_path / "files")
    assert to_multiset(read_lines(spark, tmp_path / "files")) == to_multiset(lines)


def test_line_numbers_are_stable_after_cached_partitions_are_lost(
    spark, tmp_path, rough_tables
):
    lines = read_table(spark, rough_tables, "report_lines")
    write_lines(lines, tmp_path / "files")
    with cached(with_split_row_index(scan_lines(spark, tmp_path / "files"))) as indexed:
        numbered = assign_line_numbers(indexed)
        # Simulate executor loss by removing the cached blocks directly from the block manager.
        java_context = spark.sparkContext._jsc
        block_manager = java_context.sc().env().blockManager()
        rdd_id = max(java_context.getPersistentRDDs().keys())
        first_block = spark._jvm.org.apache.spark.storage.RDDBlockId(rdd_id, 0)
        assert block_manager.getStatus(first_block).isDefined()
        block_manager.removeRdd(rdd_id)
        assert block_manager.getStatus(first_block).isEmpty()
        with setting(spark, "spark.sql.files.maxPartitionBytes", "5000"):
            assert to_multiset(numbered.select(*lines.columns)) == to_multiset(lines)


def test_load_is_idempotent_and_accounts_for_every_line(spark, tmp_path, rough_tables):
    lines = read_table(spark, rough_tables, "report_lines")
    write_lines(lines, tmp_path / "files")
    for _ in range(2):
        main(
            [
                "load-reports",
                "--input",
                str(tmp_path / "files"),
                "--output",
                str(tmp_path / "out"),
            ],
            spark,
        )
        reports, quarantine = (
            spark.read.parquet(str(tmp_path / "out" / name))
            for name in ("reports", "quarantine")
        )
        assert to_multiset(reports.drop("batch")) == to_multiset(
            read_reports(spark, tmp_path / "files")
        )
        assert reports.count() + quarantine.count() == lines.count()
