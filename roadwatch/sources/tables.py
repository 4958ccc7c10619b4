"""Input table readers. Each table is a ``<name>.parquet`` file or directory under a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.schema import ARCHIVE_SCHEMA

TABLE_SCHEMAS = {
    "position_reports": ARCHIVE_SCHEMA,
    "backfill_reports": ARCHIVE_SCHEMA,
    "report_lines": "file_id bigint, line_no bigint, line string",
    "speed_limits": "change_id bigint, xway bigint, dir int, seg int, from_time int, limit_mph int",
    "patrol_checks": "check_id bigint, vid bigint, xway bigint, time int, is_accident boolean",
    "radar_sections": "section_id bigint, lo int, hi int, limit_mph double, max_gap int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of position reports."""
    return read_table(spark, data_dir, "position_reports")
