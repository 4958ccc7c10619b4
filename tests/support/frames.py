"""Helpers for building small DataFrames and comparing results as multisets."""

from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadwatch.schema import ARCHIVE_SCHEMA
from roadwatch.sources.tables import TABLE_SCHEMAS


def make_df(
    spark: SparkSession, rows: Iterable[tuple], ddl: str = ARCHIVE_SCHEMA
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def report(
    time, vid=1, spd=50, xway=0, lane=1, direction=0, seg=10, pos=0, delay=0
) -> tuple:
    """Build a position report row matching the archive schema."""
    return time, vid, spd, xway, lane, direction, seg, pos, time + delay


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return a multiset of rows for order-insensitive comparison, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{value:.9e}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run the query and return the number of rows written by each shuffle. A reused shuffle counts once."""

    def iter_shuffle_counts(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_shuffle_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    df.collect()
    return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))
