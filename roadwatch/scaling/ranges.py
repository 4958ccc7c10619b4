"""As-of and range joins that avoid a per-key Cartesian product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from roadwatch.functions.measures import floor_to, wide
from roadwatch.scaling.reuse import prefilter
from roadwatch.scaling.timeline import Timeline

# Bucket widths in seconds, for spans of a few minutes and for spans of unknown length. With the latter
# widths, any 32-bit span fits in a few hundred buckets.
SHORT_SPAN_BUCKET_WIDTHS = (2**8,)
ANY_SPAN_BUCKET_WIDTHS = (2**8, 2**16, 2**24)

_IS_PROBE = "_is_probe"


def interleave(
    probe_df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    num_tasks: int | None = None,
    max_key_rows: int | None = None,
) -> Timeline:
    """Union two DataFrames into one timeline, sorting lookup rows before probe rows on ties.

    Columns missing from either side are filled with nulls. ``num_tasks`` and ``max_key_rows`` are passed to
    ``Timeline.of``.
    """
    combined_df = probe_df.withColumn(_IS_PROBE, lit(True)).unionByName(
        lookup_df.withColumn(_IS_PROBE, lit(False)), allowMissingColumns=True
    )
    return Timeline.of(
        combined_df,
        key_cols,
        (*order_cols, _IS_PROBE),
        max_key_rows=max_key_rows,
        tasks=num_tasks,
    )


def select_probe_rows(timeline: Timeline) -> DataFrame:
    """Return the probe rows of an interleaved timeline, including any columns added after interleaving."""
    return timeline.rows.where(col(_IS_PROBE))


def as_of_join(
    probe_df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    on: str,
    into: str,
) -> DataFrame:
    """Join each probe row to the lookup row with the same key and the greatest ``on`` at or below its own.

    The matched row is returned in the struct column ``into``, which is null if there is no match. Ties in
    ``on`` are broken by the greatest values in the remaining lookup columns, compared left to right.
    """
    value_cols = [
        column for column in lookup_df.columns if column not in (*key_cols, on)
    ]
    lookup_df = lookup_df.select(*key_cols, on, struct(on, *value_cols).alias(into))
    timeline = interleave(probe_df, lookup_df, key_cols, [on]).with_running_max(
        **{into: col(into)}
    )
    return select_probe_rows(timeline).select(*probe_df.columns, into)


def mirror_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Duplicate each row with ``side`` set to 1 and -1, and multiply ``columns`` by ``side``.

    With ``side`` in the join key, a single as-of join finds both the backward and the forward match.
    """
    exploded_df = df.withColumn("side", explode(lit([1, -1])))
    return exploded_df.withColumns(
        {column: wide(column) * col("side") for column in columns}
    )


def group_seconds_by_span(
    spans: DataFrame,
    per_second_df: DataFrame,
    key_cols: Sequence[str],
    start: Column,
    end: Column,
    widths: Sequence[int],
) -> GroupedData:
    """Join each span to rows with the same key and ``time`` in ``[start, end]``, then group by distinct span.

    ``per_second_df`` must be aggregated to one row per key and ``time``. The join is bucketed by time, so a
    span is compared with at most one row per nearby second, even for hot keys. Each span uses the largest
    of the ascending ``widths`` that its length exceeds, falling back to the first. An empty bucket adds a
    row of nulls to its group, which aggregates other than ``count("*")`` ignore.
    """
    width = lit(widths[0])
    for candidate_width in widths[1:]:
        width = when(end - start >= candidate_width, candidate_width).otherwise(width)
    buckets = sequence(floor_to(start, width), floor_to(end, width), width.cast("long"))
    bucketed_spans = spans.select(
        "*", width.alias("_width"), explode(buckets).alias("_block")
    )

    join_keys = [*key_cols, "_width", "_block"]
    aliases = {column: f"_second_{column}" for column in join_keys}
    per_second_df = (
        per_second_df.withColumn("_width", explode(lit(list(widths))))
        .withColumn("_block", floor_to("time", col("_width")))
        .withColumnsRenamed(aliases)
    )
    join_conditions = [col(key) == col(aliases[key]) for key in join_keys] + [
        col("time").between(start, end)
    ]
    return bucketed_spans.join(per_second_df, join_conditions, "left").groupBy(
        *spans.columns
    )


def prefilter_by_spans(
    spans: DataFrame,
    df: DataFrame,
    key_cols: Sequence[str],
    start: Column,
    end: Column,
    widths: Sequence[int],
) -> DataFrame:
    """Keep rows whose ``time`` is in a span with the same key, without shuffling ``df``. Nearby rows may remain."""
    width = widths[-1]
    buckets = explode(
        sequence(floor_to(start, width), floor_to(end, width), lit(width).cast("long"))
    )
    bucketed_df = df.withColumn("_block", floor_to("time", width))
    return prefilter(
        bucketed_df, spans.select(*key_cols, buckets.alias("_block"))
    ).drop("_block")


def assign_time_blocks(
    spans: DataFrame, points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``level`` and ``block`` join keys to both DataFrames, turning a point-in-interval join into an equi-join.

    Spans run from ``start`` to ``end`` inclusive, and a point's time is ``at``. Each span is decomposed into
    dyadic intervals (aligned blocks of 2**level seconds), at most two per level, and each point is replicated
    to the block containing it at every level. A point inside a span therefore shares exactly one block with
    it, and both DataFrames grow only by a factor logarithmic in the longest span.
    """
    spans = spans.where(col("start") <= col("end"))
    max_span_length = spans.agg(F.max(col("end") - col("start") + 1)).first()[0] or 1
    levels = explode(sequence(lit(0), lit(max_span_length.bit_length() - 1)))

    def get_block_index(time_col: Column) -> Column:
        return call_function("shiftright", time_col.cast("long"), col("level"))

    # Of the blocks fully inside the span, only the first and last can be missing their sibling.
    first = get_block_index(col("start") - 1) + 1
    last = get_block_index(col("end") + 1) - 1
    unpaired_blocks = array(
        when(first.bitwiseAND(1) == 1, first), when(last.bitwiseAND(1) == 0, last)
    )
    span_blocks = (
        spans.withColumn("level", levels)
        .where(first <= last)
        .withColumn("block", explode(unpaired_blocks))
        .where(col("block").isNotNull())
    )
    point_blocks = points.withColumn("level", levels).withColumn(
        "block", get_block_index(col("at"))
    )
    return span_blocks.drop("start", "end"), point_blocks.drop("at")
