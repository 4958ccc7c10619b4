"""Read and write published alerts: one directory per kind, with headerless ``.csv`` files of one alert per line."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadwatch.operators.alerts import ALERT_FIELDS, KINDS, printable_fields
from roadwatch.sources.batch_tables import BatchTable
from roadwatch.sources.locations import HadoopPath


def write_alerts(alerts_df: DataFrame, kind: str, output_path: str) -> None:
    """Write alerts to ``<output_path>/<kind>``, which must not already exist."""
    alerts_df.select(*printable_fields(kind)).write.csv(f"{output_path}/{kind}")


def append_alerts(
    alerts_df: DataFrame, kind: str, output_dir: HadoopPath, batch_id: int
) -> None:
    """Append a micro-batch of alerts to ``<output_dir>/<kind>``, skipping it if it is already committed."""
    schema = ", ".join(f"{name} string" for name in ALERT_FIELDS[kind])
    BatchTable(output_dir / kind, schema, "csv").append(
        batch_id, alerts_df.select(*printable_fields(kind))
    )


def read_alerts(
    spark: SparkSession, output_path: str, kinds: Iterable[str] = KINDS
) -> DataFrame:
    """Read the published alert lines as ``(kind, value)`` rows."""

    def read_alert_lines(kind: str) -> DataFrame:
        alert_dir = HadoopPath(spark, output_path) / kind
        lines_df = spark.read.text(
            [alert_dir.path] if alert_dir.exists() else [], recursiveFileLookup=True
        )
        return lines_df.select(lit(kind).alias("kind"), "value")

    return reduce(DataFrame.unionByName, map(read_alert_lines, kinds))
