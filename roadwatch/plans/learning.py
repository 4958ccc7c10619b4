"""Queries that run model training and inference on the archive."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.models import (
    driving_styles,
    real_accidents,
    section_entries,
    speed_forecast,
)
from roadwatch.sources.tables import read_archive, read_table


def accident_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each stop episode is a real accident."""
    patrol_checks = read_table(spark, data_dir, "patrol_checks")
    return real_accidents.accident_classifier(
        read_archive(spark, data_dir), patrol_checks
    )


def section_alert_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the alert probability of each traversal in the holdout period, using features known at entry."""
    return section_entries.section_alert_prediction(read_archive(spark, data_dir))


def driver_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four driving styles."""
    return driving_styles.driver_style_clusters(read_archive(spark, data_dir))


def segment_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's forecast and actual speed for every five-minute window in the holdout period."""
    return speed_forecast.segment_speed_forecast(read_archive(spark, data_dir))
