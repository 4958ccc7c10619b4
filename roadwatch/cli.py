"""Command-line interface. Run ``python -m roadwatch --help`` to list the jobs."""

import inspect
from argparse import SUPPRESS, ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roadwatch.jobs.backfill import apply_backfill, compact_store, create_store
from roadwatch.jobs.publishing import publish_archive_alerts, publish_file_alerts
from roadwatch.jobs.upkeep import RetainedArchive, clean_reports
from roadwatch.operators.alerts import ACCIDENT, KINDS, SECTION, SPEEDING
from roadwatch.operators.quality import report_file_audit
from roadwatch.plans.catalog import discover_queries
from roadwatch.rules import (
    ACCIDENT_RUN_LENGTH,
    RADAR_SECTION,
    SPEED_LIMIT_MPH,
    Rules,
    Section,
)
from roadwatch.schema import ARCHIVE_SCHEMA
from roadwatch.session import get_job_session
from roadwatch.sources.report_files import read_lines
from roadwatch.streaming import live_feed, windows
from roadwatch.streaming.file_feed import DistinctReportLoader, FileAlerts, ReportLoader
from roadwatch.streaming.job import StreamingJob, superseded_state

AddCommand = Callable[..., ArgumentParser]

_TEXT_INPUT_HELP = "a report file, or a folder of them"
_PARQUET_INPUT_HELP = "reports in Parquet"

_DETECTOR_SUBCOMMANDS = {
    "speed-radar": ([SPEEDING], "alert on every report above the speed limit"),
    "section-radar": (
        [SECTION],
        "alert on vehicles whose average speed over a section is too high",
    ),
    "accident-detector": (
        [ACCIDENT],
        "alert on vehicles that keep reporting one position",
    ),
    "all-alerts": (KINDS, "run all three detectors on one reading of the files"),
}

_LIVE_SUBCOMMANDS = {
    "live-speeding": (
        live_feed.LiveSpeedingAlerts,
        "run the speed radar on the live feed",
    ),
    "live-section": (
        live_feed.LiveSectionAlerts,
        "run the section radar on the live feed",
    ),
    "live-accidents": (
        live_feed.LiveAccidentAlerts,
        "run the accident detector on the live feed",
    ),
    "live-warnings": (
        live_feed.AccidentWarnings,
        "warn vehicles of accident alerts ahead of them",
    ),
    "live-stops": (live_feed.StopBoard, "keep a board of open and closed standstills"),
    "live-positions": (
        live_feed.VehiclePositions,
        "keep each vehicle's last known position",
    ),
    "live-traffic": (
        windows.SegmentTraffic,
        "publish traffic figures per segment and window",
    ),
    "live-speeding-rate": (
        windows.SpeedingRate,
        "publish each highway's share of speeding reports",
    ),
    "live-silences": (windows.SilentVehicles, "announce vehicles that miss a report"),
}

# Constructor parameters exposed as CLI options for the live jobs that accept them.
_LIVE_SETTINGS_HELP = {
    "delay_s": "seconds by which a report may be late",
    "limit_mph": "speed above which a report is speeding",
    "run_length": "equal positions that make a standstill",
    "idle_s": "forget a vehicle's history in a segment after this many seconds",
    "silence_s": "seconds of silence that close a standstill",
    "range_m": "how far behind an accident vehicles are warned",
    "window_s": "length of a window",
    "slide_s": "seconds between the starts of windows",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand in the given session, defaulting to the one configured by spark-submit."""
    parser = ArgumentParser(
        prog="roadwatch", description="Highway telemetry jobs for Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str,
        summary: str,
        input_help: str,
        handler: Callable[[SparkSession, Namespace], None],
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=summary,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.add_argument(
            "--input", required=True, default=SUPPRESS, help=input_help
        )
        subparser.add_argument(
            "--output", default=f"roadwatch-output/{name}", help="the job's own folder"
        )
        subparser.set_defaults(handler=handler)
        return subparser

    _add_file_commands(add_command)
    _add_live_commands(add_command)
    _add_archive_commands(add_command)
    subparser = subparsers.add_parser(
        "superseded-state", help="print the state folders that a stream no longer needs"
    )
    subparser.add_argument(
        "--input", required=True, help="the streaming job's output folder"
    )
    subparser.set_defaults(handler=_print_superseded_state)
    options = parser.parse_args(argv)
    options.handler(spark or get_job_session(f"roadwatch {options.command}"), options)


def _add_file_commands(add_command: AddCommand) -> None:
    for name, (kinds, summary) in _DETECTOR_SUBCOMMANDS.items():
        parser = add_command(name, summary, _TEXT_INPUT_HELP, _run_detectors)
        parser.add_argument(
            "--stream",
            action="store_true",
            help="take only files that are new since the last run",
        )
        _add_rule_options(parser, kinds)
        _add_strict_option(parser)
        _add_stream_options(parser)

    parser = add_command(
        "load-reports",
        "load new report files into a table",
        "a folder of report files",
        _load_reports,
    )
    parser.add_argument(
        "--distinct", action="store_true", help="store each distinct report only once"
    )
    _add_strict_option(parser)
    _add_stream_options(parser)

    add_command(
        "audit-files",
        "list the files that a strict run would reject, and where",
        _TEXT_INPUT_HELP,
        _audit_files,
    )


def _run_detectors(spark: SparkSession, options: Namespace) -> None:
    if options.stream or options.final or options.follow is not None:
        _run_stream(
            FileAlerts,
            spark,
            options,
            kinds=options.kinds,
            rules=_build_rules(options),
            strict=options.strict,
        )
    else:
        publish_file_alerts(
            spark,
            options.input,
            options.output,
            options.kinds,
            _build_rules(options),
            options.strict,
        )


def _load_reports(spark: SparkSession, options: Namespace) -> None:
    _run_stream(
        DistinctReportLoader if options.distinct else ReportLoader,
        spark,
        options,
        strict=options.strict,
    )


def _audit_files(spark: SparkSession, options: Namespace) -> None:
    report_file_audit(read_lines(spark, options.input)).write.csv(
        f"{options.output}/audit", header=True
    )


def _add_live_commands(add_command: AddCommand) -> None:
    for name, (job_cls, summary) in _LIVE_SUBCOMMANDS.items():
        parser = add_command(
            name, summary, "a folder in which Parquet reports arrive", _run_live_job
        )
        for setting, parameter in inspect.signature(job_cls).parameters.items():
            if setting in _LIVE_SETTINGS_HELP:
                flag = f"--{setting.replace('_', '-')}"
                parser.add_argument(
                    flag,
                    type=int,
                    default=parameter.default,
                    help=_LIVE_SETTINGS_HELP[setting],
                )
        if job_cls is live_feed.LiveSectionAlerts:
            _add_section_options(parser)
        _add_stream_options(parser)


def _run_live_job(spark: SparkSession, options: Namespace) -> None:
    job_cls, _ = _LIVE_SUBCOMMANDS[options.command]
    settings = {
        name: value
        for name, value in vars(options).items()
        if name in _LIVE_SETTINGS_HELP
    }
    if "segments" in options:
        settings["section"] = _build_rules(options).section
    _run_stream(job_cls, spark, options, **settings)


def _run_stream(
    job_cls: type[StreamingJob],
    spark: SparkSession,
    options: Namespace,
    **settings: object,
) -> None:
    job = job_cls(spark, options.input, options.output, **settings)
    if options.follow is None:
        job.run(options.final)
    else:
        job.start(options.follow)
        spark.streams.awaitAnyTermination()


def _print_superseded_state(spark: SparkSession, options: Namespace) -> None:
    for path in superseded_state(spark, options.input):
        print(path)


def _add_archive_commands(add_command: AddCommand) -> None:
    parser = add_command(
        "archive-alerts",
        "publish an archive's alerts as CSV files",
        _PARQUET_INPUT_HELP,
        _publish_archive_alerts,
    )
    _add_rule_options(parser, KINDS)

    parser = add_command(
        "store",
        "store an archive and its alerts, ready for backfills",
        _PARQUET_INPUT_HELP,
        _create_store,
    )
    _add_rule_options(parser, KINDS)

    parser = add_command(
        "backfill",
        "upsert into a store, and list the alerts that change",
        _PARQUET_INPUT_HELP,
        _apply_backfill,
    )
    parser.add_argument(
        "--store",
        default="roadwatch-output/store",
        help="the output folder of the store command",
    )
    parser.add_argument(
        "--compact",
        action="store_true",
        help="rewrite the store afterwards, for faster reading",
    )

    add_command(
        "clean",
        "split an archive into a validated table and a quarantine",
        _PARQUET_INPUT_HELP,
        _run_clean,
    )

    parser = add_command(
        "expire",
        "keep a copy of an archive without old reports, but for evidence",
        _PARQUET_INPUT_HELP,
        _run_expire,
    )
    parser.add_argument(
        "--cutoff",
        type=int,
        required=True,
        default=SUPPRESS,
        help="first second of receipt to keep",
    )
    _add_rule_options(parser, KINDS)

    parser = add_command(
        "query",
        "write a ready-made query's result as Parquet",
        "the folder of tables",
        _run_query,
    )
    parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )


def _publish_archive_alerts(spark: SparkSession, options: Namespace) -> None:
    publish_archive_alerts(
        _read_typed_reports(spark, options),
        options.output,
        options.kinds,
        _build_rules(options),
    )


def _create_store(spark: SparkSession, options: Namespace) -> None:
    create_store(
        _read_typed_reports(spark, options), options.output, _build_rules(options)
    )


def _apply_backfill(spark: SparkSession, options: Namespace) -> None:
    # Use append mode: the store is already updated, so failing on an existing directory would lose the alert diff.
    apply_backfill(_read_typed_reports(spark, options), options.store).write.mode(
        "append"
    ).parquet(options.output)
    if options.compact:
        compact_store(spark, options.store)


def _run_clean(spark: SparkSession, options: Namespace) -> None:
    clean_reports(_read_typed_reports(spark, options), options.output)


def _run_expire(spark: SparkSession, options: Namespace) -> None:
    archive = RetainedArchive(spark, options.output)
    archive.store(_read_typed_reports(spark, options))
    for path in archive.expire(options.cutoff, _build_rules(options)):
        print(f"superseded, and still holds expired reports: {path}")


def _run_query(spark: SparkSession, options: Namespace) -> None:
    discover_queries()[options.name](spark, options.input).write.parquet(
        f"{options.output}/{options.name}"
    )


def _read_typed_reports(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(options.input)


def _add_rule_options(parser: ArgumentParser, kinds: Sequence[str]) -> None:
    parser.set_defaults(kinds=kinds)
    if SPEEDING in kinds:
        parser.add_argument(
            "--speed-limit",
            type=int,
            default=SPEED_LIMIT_MPH,
            help=_LIVE_SETTINGS_HELP["limit_mph"],
        )
    if SECTION in kinds:
        _add_section_options(parser)
    if ACCIDENT in kinds:
        parser.add_argument(
            "--run-length",
            type=int,
            default=ACCIDENT_RUN_LENGTH,
            help=_LIVE_SETTINGS_HELP["run_length"],
        )


def _add_section_options(parser: ArgumentParser) -> None:
    defaults = RADAR_SECTION
    parser.add_argument(
        "--segments",
        type=int,
        nargs=2,
        default=(defaults.lo, defaults.hi),
        help="the ends of the section",
    )
    parser.add_argument(
        "--section-limit",
        type=float,
        default=defaults.limit_mph,
        help="highest allowed average speed",
    )
    parser.add_argument(
        "--max-gap",
        type=_parse_optional_seconds,
        default=defaults.max_gap,
        help="longest silence within a visit, or 'none'",
    )


def _build_rules(options: Namespace) -> Rules:
    """Build the rules from the CLI options, using defaults for any that the subcommand doesn't expose."""
    has_section = "segments" in options
    return Rules(
        speed_limit_mph=getattr(options, "speed_limit", SPEED_LIMIT_MPH),
        section=(
            Section(*options.segments, options.section_limit, options.max_gap)
            if has_section
            else RADAR_SECTION
        ),
        run_length=getattr(options, "run_length", ACCIDENT_RUN_LENGTH),
    )


def _add_strict_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a malformed line instead of quarantining it",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--follow",
        type=float,
        metavar="SECONDS",
        help="keep streaming, and look for files this often",
    )
    mode_group.add_argument(
        "--final",
        action="store_true",
        help="the stream has ended: settle whatever is still open",
    )


def _parse_optional_seconds(text: str) -> int | None:
    return None if text.lower() == "none" else int(text)
