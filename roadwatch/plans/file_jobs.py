"""Batch and streaming jobs on report text files.

``report_lines`` holds recorded files, one row per line. Each query writes them unchanged to the
shared directory, runs its job on them and reads the job's output back.
"""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.jobs.publishing import publish_file_alerts
from roadwatch.operators.alerts import ACCIDENT, SECTION, SPEEDING
from roadwatch.plans import rules_sql as sql
from roadwatch.session import new_scratch_path
from roadwatch.sources.alert_files import read_alerts
from roadwatch.sources.report_files import write_lines
from roadwatch.sources.tables import read_table
from roadwatch.streaming.file_feed import DistinctReportLoader, FileAlerts, ReportLoader
from roadwatch.streaming.replay import replay


def speed_radar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speed radar on the files and return its output lines."""
    return _run_batch_job(spark, data_dir, SPEEDING)


def section_radar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the section radar on the files in line order and return its output lines."""
    return _run_batch_job(spark, data_dir, SECTION)


def accident_detector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the accident detector on the files in line order and return its output lines."""
    return _run_batch_job(spark, data_dir, ACCIDENT)


def stream_speed_radar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``speed_radar_job``."""
    return _run_streaming_job(spark, data_dir, SPEEDING)


def stream_section_radar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``section_radar_job``."""
    return _run_streaming_job(spark, data_dir, SECTION)


def stream_accident_detector_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``accident_detector_job``."""
    return _run_streaming_job(spark, data_dir, ACCIDENT)


def stream_all_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three detectors on the files in one streaming service and return its output lines."""
    return replay(_lines(spark, data_dir), FileAlerts).result()


FILE_ALERT_LINES_SQL = f"""
WITH valid AS MATERIALIZED ({sql.VALID_LINES_SQL})
SELECT kind, value FROM ({sql.alert_lines("FROM valid", sql.ORDER_BY_LINE)})
"""
FILE_SPEEDING_LINES_SQL = (
    f"SELECT value FROM ({FILE_ALERT_LINES_SQL}) WHERE kind = 'speeding'"
)
FILE_SECTION_LINES_SQL = (
    f"SELECT value FROM ({FILE_ALERT_LINES_SQL}) WHERE kind = 'section'"
)
FILE_ACCIDENT_LINES_SQL = (
    f"SELECT value FROM ({FILE_ALERT_LINES_SQL}) WHERE kind = 'accident'"
)


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all the files into a typed table in a single batch, quarantining malformed lines."""
    return replay(_lines(spark, data_dir), ReportLoader, deliveries=1).result()


LOADED_REPORTS_SQL = f"SELECT {sql.FIELDS} FROM ({sql.VALID_LINES_SQL})"


def stream_load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files incrementally as they arrive, deduplicating reports."""
    return replay(_lines(spark, data_dir), DistinctReportLoader).result()


DISTINCT_REPORTS_SQL = f"SELECT {sql.FIELDS}, min(file_id) AS first_file_id FROM ({sql.VALID_LINES_SQL}) GROUP BY ALL"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_lines")


def _run_batch_job(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    work_dir = new_scratch_path(spark, kind)
    write_lines(_lines(spark, data_dir), f"{work_dir}/input")
    publish_file_alerts(spark, f"{work_dir}/input", f"{work_dir}/output", [kind])
    return read_alerts(spark, f"{work_dir}/output", [kind]).select("value")


def _run_streaming_job(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return (
        replay(_lines(spark, data_dir), FileAlerts, kinds=[kind])
        .result()
        .select("value")
    )
