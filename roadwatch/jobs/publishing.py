"""Batch jobs that run the detectors and publish their alerts as CSV files."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from roadwatch.operators.alerts import (
    KINDS,
    detect_alerts,
    needs_order,
    relevant_lines_filter,
)
from roadwatch.operators.reports import malformed_lines, valid_reports
from roadwatch.rules import DEFAULT_RULES, Rules
from roadwatch.schema import LINE_ORDER
from roadwatch.sources.alert_files import write_alerts
from roadwatch.sources.locations import HadoopPath
from roadwatch.sources.report_files import (
    QUARANTINE_SCHEMA,
    assign_line_numbers,
    parsed_scan,
    scan_lines,
)


def publish_file_alerts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    kinds: Sequence[str] = KINDS,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> None:
    """Run detectors over report files in line order, and write ``<output_path>/<kind>`` for each.

    The input is parsed once. Malformed lines are written to ``<output_path>/quarantine``; with ``strict``,
    the first one fails the job and nothing is published.
    """
    scan = parsed_scan(
        scan_lines(spark, input_path), strict, relevant_lines_filter(kinds, rules)
    )
    with _staged_output(
        HadoopPath(spark, output_path), [*kinds, "quarantine"]
    ) as staging_dir, scan as parsed:
        malformed_lines(parsed).to(StructType.fromDDL(QUARANTINE_SCHEMA)).write.parquet(
            f"{staging_dir}/quarantine"
        )
        reports = valid_reports(
            assign_line_numbers(parsed) if needs_order(kinds) else parsed
        )
        for kind in kinds:
            write_alerts(
                detect_alerts(reports, kind, rules, LINE_ORDER), kind, staging_dir
            )


def publish_archive_alerts(
    reports: DataFrame,
    output_path: str,
    kinds: Sequence[str] = KINDS,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Run detectors over typed reports in event-time order, and write ``<output_path>/<kind>`` for each."""
    with _staged_output(
        HadoopPath(reports.sparkSession, output_path), kinds
    ) as staging_dir:
        for kind in kinds:
            write_alerts(detect_alerts(reports, kind, rules), kind, staging_dir)


@contextmanager
def _staged_output(output: HadoopPath, names: Sequence[str]) -> Iterator[str]:
    """Yield a hidden staging directory, and move the named results to ``output`` only if all writes succeed."""
    for name in names:
        if (output / name).exists():
            raise FileExistsError(
                f"{(output / name).path} holds the results of an earlier run"
            )
    staging_dir = output.draft()
    staging_dir.create_folder()
    try:
        yield staging_dir.path
        for name in names:
            (staging_dir / name).move_to(output / name)
    finally:
        staging_dir.remove()
