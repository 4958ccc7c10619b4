"""Mitigate data skew by splitting oversized keys into slices of consecutive rows.

All unconfigured units share vehicle id 0, so one key can account for a large part of the feed.
Fixed time buckets wouldn't remove the skew, because more traffic makes the buckets larger rather
than more numerous. Slice boundaries are therefore chosen from a sample. They only affect how work
is distributed: the results are the same for any sample.

Slices overlap slightly so that rows near a boundary can still access their neighbours. The overlap
extends ``reach`` sampled rows on either side of the boundary. The sample is a subset of the input,
so the overlap contains at least that many input rows on each side.
"""

import json
from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    collect_set,
    flatten,
    from_json,
    get,
    lag,
    lead,
    lit,
    rand,
    shiftleft,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from roadwatch.scaling.reuse import cached, materialize
from roadwatch.session import SHUFFLE_PARTITIONS_SETTING

# Columns added by slicing: the slice id (null for unsliced keys) and a flag that is 1 on a row's overlap copy.
SLICE, OVERLAP = "_slice", "_overlap"

MIN_SLICE_ROWS_SETTING = "spark.roadwatch.minSliceRows"
MIN_SLICE_ROWS = 100_000

# Target number of slices if the entire input were one key. Limits the sample size and the number of boundaries.
SLICE_COUNT_SETTING = "spark.roadwatch.sliceCount"
MAX_DEFAULT_SLICE_COUNT = 50_000

# Target rows per task for steps that set their own parallelism, including rows replicated after the shuffle.
TASK_ROWS_SETTING = "spark.roadwatch.taskRows"
TASK_ROWS = 2_000_000
_MAX_TASKS = 100_000

# Several slices per shuffle partition balance the hash partitioning. Slicing only starts once a key fills this many.
_SLICES_PER_PARTITION = 4

_SAMPLES_PER_SLICE = 100
_SEED = 1

# Sentinel for ``max_key_rows``: oversized keys have already been filtered out.
_NO_OVERSIZED_KEYS = 0


class SlicedRows(NamedTuple):
    """Rows with ``SLICE`` and ``OVERLAP`` added, their sort columns, and a predicate matching the sliced keys."""

    rows: DataFrame
    order: tuple[str, ...]
    oversized: Column


class KeyPartition(NamedTuple):
    """All ``rows`` for a subset of keys. Build a timeline from ``grouped`` and ``max_key_rows``."""

    rows: DataFrame
    grouped: DataFrame
    max_key_rows: int | None


class _SliceBoundaries(NamedTuple):
    """Sorted rows, three per slice boundary: the overlap start, the boundary itself, and the overlap end."""

    bounds: list[dict]
    oversized: Column
    too_many_ties: bool


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def tasks_for_sorting(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks needed to sort ``row_count`` rows, or ``None`` if Spark's default is enough.

    AQE coalesces small shuffle partitions, but never splits large ones for a window or an aggregation.
    """
    required_tasks = min(ceil(row_count / get_rows_per_task(spark)), _MAX_TASKS)
    default_tasks = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
    )
    return required_tasks if required_tasks > default_tasks else None


def tasks_for_copying(df: DataFrame, max_copies: int) -> int:
    """Return the number of tasks needed if each row is replicated up to ``max_copies`` times after the shuffle.

    AQE sizes tasks by shuffle bytes, so it can't account for rows replicated afterwards.
    """
    spark = df.sparkSession
    required_tasks = ceil(df.count() * (1 + max_copies) / get_rows_per_task(spark))
    return max(spark.sparkContext.defaultParallelism, min(required_tasks, _MAX_TASKS))


def tasks_by_row_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count of one per minimum-size slice, capped at the number of shuffle partitions.

    AQE coalesces partitions by compressed size, so it overloads tasks when the rows are highly compressible.
    """
    num_slices = ceil(
        row_count / int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    )
    return max(1, min(num_slices, int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))))


def slice_oversized_keys(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    reach: int,
    max_key_rows: int | None,
    tasks: int | None,
) -> SlicedRows | None:
    """Slice keys that are too large for a single task. Return ``None`` if there are none."""
    if (
        max_key_rows is not None
        and max_key_rows <= _SLICES_PER_PARTITION * _get_min_slice_rows(df)
    ):
        return None
    boundaries = _find_slice_boundaries(df, key_cols, order_cols, reach, tasks)
    if boundaries is None:
        return None
    if boundaries.too_many_ties:
        # A boundary can't separate tied rows. Add a random tiebreaker, materialized so that it is stable on retry.
        salted_df = materialize(
            df.where(boundaries.oversized).withColumn("_tie", rand())
        )
        df = salted_df.unionByName(
            df.where(~boundaries.oversized).withColumn("_tie", lit(0.0))
        )
        order_cols = (*order_cols, "_tie")
        boundaries = _find_slice_boundaries(df, key_cols, order_cols, reach, tasks)
        if boundaries is None:
            return None
    return SlicedRows(
        _assign_slices(df, [*key_cols, *order_cols], boundaries),
        tuple(order_cols),
        boundaries.oversized,
    )


def split_off_oversized_keys(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> list[KeyPartition]:
    """Separate regular and oversized keys, sampling once for multiple timelines whose keys include ``key_cols``.

    The first part holds the regular keys. Its timelines skip sampling, and share a shuffle if they read the same
    columns in one query. Any oversized keys are materialized as a second part, which each timeline slices separately.
    """
    boundaries = _find_slice_boundaries(df, key_cols, order_cols, reach=0, tasks=None)
    if boundaries is None:
        return [KeyPartition(df, df.repartition(*key_cols), _NO_OVERSIZED_KEYS)]
    regular_df = df.where(~boundaries.oversized)
    oversized_df = materialize(df.where(boundaries.oversized))
    return [
        KeyPartition(regular_df, regular_df.repartition(*key_cols), _NO_OVERSIZED_KEYS),
        KeyPartition(oversized_df, oversized_df, None),
    ]


def _find_slice_boundaries(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    reach: int,
    tasks: int | None,
) -> _SliceBoundaries | None:
    """Find boundaries in one scan: sample at the rate minimum-size slices need, then downsample for larger ones."""
    conf = df.sparkSession.conf
    min_rows = _get_min_slice_rows(df)
    num_partitions = tasks or int(conf.get(SHUFFLE_PARTITIONS_SETTING))
    default_num_slices = min(
        _SLICES_PER_PARTITION * num_partitions, MAX_DEFAULT_SLICE_COUNT
    )
    num_slices = int(conf.get(SLICE_COUNT_SETTING, str(default_num_slices)))
    step = max(min(_SAMPLES_PER_SLICE, min_rows), 2 * reach + 1)

    with cached(
        df.select(*key_cols, *order_cols).sample(min(1.0, step / min_rows), _SEED)
    ) as sample_df:
        sample_size, max_key_samples = (
            sample_df.groupBy(*key_cols)
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )
        if not sample_size or max_key_samples <= _SLICES_PER_PARTITION * max(
            step, sample_size / num_slices
        ):
            return None
        return _select_boundaries_from_sample(
            sample_df.sample(min(1.0, num_slices * step / sample_size), _SEED + 1),
            key_cols,
            order_cols,
            step,
            reach,
        )


def _get_min_slice_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))


def _select_boundaries_from_sample(
    sample_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    step: int,
    reach: int,
) -> _SliceBoundaries:
    """Select a boundary every ``step`` sampled rows per key, unless ties would make adjacent overlaps intersect.

    The sample has ``step`` rows per slice, so the data collected to the driver is bounded by the slice count.
    """
    window = Window.partitionBy(*key_cols).orderBy(*order_cols)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sort_key = struct(*key_cols, *order_cols)
    key_hash = xxhash64(lit(_SEED), *key_cols)
    counts_df = sample_df.groupBy(*key_cols, *order_cols).count()
    candidates_df = counts_df.select(
        key_hash.alias("key_hash"),
        array(
            lag(sort_key, reach).over(window),
            sort_key,
            lead(sort_key, reach).over(window),
        ).alias("bounds"),
        (F.sum("count").over(window) % step < col("count")).alias("is_cut"),
        (F.max("count").over(unbounded_window) * (2 * reach + 1) > step).alias("tied"),
    )
    valid_bounds = when(~col("tied") & col("bounds")[2].isNotNull(), col("bounds"))
    bounds_json, key_hashes, too_many_ties = (
        candidates_df.where("is_cut")
        .agg(
            to_json(sort_array(flatten(collect_list(valid_bounds)))),
            collect_set("key_hash"),
            bool_or("tied"),
        )
        .first()
    )
    return _SliceBoundaries(
        json.loads(bounds_json), key_hash.isin(key_hashes), bool(too_many_ties)
    )


def _assign_slices(
    df: DataFrame, sort_cols: Sequence[str], boundaries: _SliceBoundaries
) -> DataFrame:
    """Assign each row to its slice and any overlap, based on ``_zone``, the number of bounds that sort before it.

    The binary search is unrolled into one projection per level, so that it shares a codegen stage with the scan.
    Zones repeat in groups of three: inside a slice, just before a boundary, and just after it.
    """
    df = df.withColumns(
        {
            "_row": when(boundaries.oversized, struct(*sort_cols)),
            "_zone": when(boundaries.oversized, 0),
        }
    )
    bounds_type = ArrayType(df.schema["_row"].dataType)
    for power in reversed(range(len(boundaries.bounds).bit_length())):
        level_bounds = from_json(
            lit(json.dumps(boundaries.bounds[2**power - 1 :: 2 ** (power + 1)])),
            bounds_type,
        )
        is_above = when(get(level_bounds, col("_zone")) < col("_row"), 1).otherwise(0)
        df = df.withColumn("_zone", shiftleft("_zone", 1).bitwiseOR(is_above))
    slice_ids_sql = """CASE _zone % 3 WHEN 1 THEN array(_zone DIV 3, _zone DIV 3 + 1)
                              WHEN 2 THEN array(_zone DIV 3 + 1, _zone DIV 3)
                              ELSE array(_zone DIV 3) END"""
    return df.selectExpr(
        "*", f"posexplode({slice_ids_sql}) AS ({OVERLAP}, {SLICE})"
    ).drop("_row", "_zone")
