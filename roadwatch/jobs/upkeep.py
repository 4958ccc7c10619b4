"""Archive cleaning and retention jobs. Results are committed atomically, so an interrupted job is safe to rerun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from roadwatch.operators.upkeep import (
    CLEAN,
    RECENT,
    apply_retention_policy,
    with_validation_status,
)
from roadwatch.rules import DEFAULT_RULES, Rules
from roadwatch.schema import ARCHIVE_SCHEMA
from roadwatch.sources.batch_tables import BatchTable
from roadwatch.sources.locations import HadoopPath


def clean_reports(reports: DataFrame, path: str, batch_id: int = 0) -> DataFrame:
    """Write ``<path>/batch=N/table=validated`` and ``table=quarantine``, and return both with each row's ``status``.

    An existing batch is not overwritten.
    """
    schema = f"{ARCHIVE_SCHEMA}, status string, `table` string"
    output_table = BatchTable(
        HadoopPath(reports.sparkSession, path), schema, partitions=["table"]
    )
    if batch_id not in output_table.numbers():
        partition_value = when(col("status") == CLEAN, "validated").otherwise(
            "quarantine"
        )
        output_table.append(
            batch_id,
            with_validation_status(reports).withColumn("table", partition_value),
        )
    return output_table.read([batch_id]).drop("table")


class RetainedArchive:
    """An archive whose retention policy expires old reports unless they are evidence for an alert.

    Each expiry writes the retained rows as a new snapshot, and deletes the previous snapshot if this
    instance wrote it. Snapshots from earlier runs are left for the table's owner to delete.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._generations = BatchTable(
            HadoopPath(spark, path), f"{ARCHIVE_SCHEMA}, kept_for string"
        )

    def store(self, reports: DataFrame) -> None:
        """Write the initial snapshot if the table has none."""
        if not self._generations.numbers():
            self._generations.append(0, reports.withColumn("kept_for", lit(RECENT)))

    def expire(self, cutoff: int, rules: Rules = DEFAULT_RULES) -> list[str]:
        """Expire reports received before ``cutoff``. Return paths from earlier runs that still hold expired rows."""
        reports = self.read()
        if not reports.where(
            (col("kept_for") == RECENT) & (col("received") < cutoff)
        ).isEmpty():
            snapshot_id = self._generations.next_number()
            self._generations.append(
                snapshot_id, apply_retention_policy(reports, cutoff, rules)
            )
            self._generations.discard_before(snapshot_id)
        return self._generations.paths()[:-1]

    def read(self) -> DataFrame:
        return self._generations.read(self._generations.numbers()[-1:])
