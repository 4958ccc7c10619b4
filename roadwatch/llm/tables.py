"""Helpers for materializing intermediate tables and collecting small tables to the driver with a row limit."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import aggregate, concat_ws, from_json, get, lit, when

from roadwatch.scaling.reuse import materialize_as_parquet
from roadwatch.session import SHUFFLE_PARTITIONS_SETTING, default_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet in shared storage and clean up its shuffle files.

    Downstream stages can then survive executor loss and plan joins using the table's actual size.
    """
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_as_parquet(df)


def row_key(doc_id: Column | str, content_hash: Column | str) -> Column:
    """Build a composite string key from a nullable id and a content hash.

    Spark casts a struct key if field nullability differs between the sides of a join, which reshuffles rows that
    were already partitioned by it. A string key avoids the cast.
    """
    return concat_ws(":", content_hash, doc_id)


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raise ``ValueError`` rather than truncate if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array that enters the query plan as a single literal, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def range_index(value: Column, bounds: Sequence, element_type: str) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``value``, using binary search."""
    if not bounds:
        return lit(0)
    bounds_array = array_literal(bounds, element_type)
    steps = lit([2**power for power in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
