"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a shuffled queue of documents that may repeat for several epochs. Each occurrence of a document (a
*turn*) has a virtual finish time: the source's cumulative word count divided by its target. Sorting turns by finish
time interleaves the sources, so that every prefix of the mix has the target proportions. The sorted turns are
truncated at the word budget.

Both cumulative sums are computed within many small range buckets, then offset by the total of the preceding
buckets. No task processes a whole source, and no text is shuffled until ``apply_mix`` is called.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    lit,
    regexp_count,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from roadwatch.llm.tables import collect_at_most, row_key, shuffle_partitions, stored
from roadwatch.llm.texts import WORD_PATTERN, unique_column_name, text_or_empty
from roadwatch.scaling.reuse import MAX_BROADCAST_ROWS

Source = str | None
Weights = Mapping[Source, float]

_RANGES_PER_PARTITION = 8


class Mix(NamedTuple):
    """A sampling plan for a data mix.

    ``documents`` has one row per input row: ``doc_id``, its word count (``size``), the ``source_size`` and ``target``
    of its ``source``, the number of ``copies`` sampled, and their total word count (``taken``). ``turns`` has one row
    per copy: ``doc_id``, ``epoch``, and its word offset in the mix (``position``). ``shuffle_key`` is the expression
    used to join turns back to the input rows.
    """

    documents: DataFrame
    turns: DataFrame
    shuffle_key: Column


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    budget_share: float = 1.0,
    max_epochs: int = 3,
    source_col: str = "source",
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget_share`` times the corpus word count, using each document at most ``max_epochs`` times.

    ``weights`` is a source-to-weight mapping, or a callable that builds one from the sources in code point order.
    Null is treated as a separate source and sorts last. Sources without a positive weight and documents without
    words are excluded. Ties in finish time are broken by source order, and duplicate rows are queued separately.
    The result is deterministic regardless of input partitioning.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "max_epochs must be at least 1, and budget_share must not be negative"
        )
    spark = docs.sparkSession
    source = col(source_col).cast("string")
    shuffle_key = xxhash64(
        lit(seed), "doc_id", source.isNull(), source, text_or_empty()
    )
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_sizes = stored(
        docs.select(
            "doc_id",
            source.alias("source"),
            word_count.alias("size"),
            shuffle_key.alias("shuffle_key"),
        )
    )

    totals = collect_at_most(
        doc_sizes.groupBy("source").sum("size"), MAX_BROADCAST_ROWS, "sources"
    )
    source_sizes = dict(
        sorted(totals, key=lambda row: (row.source is None, row.source))
    )
    budget = Fraction(budget_share) * sum(source_sizes.values())
    targets = allocate_budget(
        source_sizes,
        weights(list(source_sizes)) if callable(weights) else weights,
        budget,
        max_epochs,
    )
    source_lookup = pa.table(
        {
            "name": pa.array(source_sizes.keys(), pa.string()),
            "source_order": pa.array(range(len(source_sizes)), pa.int32()),
            "source_size": pa.array(source_sizes.values(), pa.int64()),
            "target": pa.array(targets.values(), pa.float64()),
        }
    )
    doc_sizes = doc_sizes.join(
        broadcast(spark.createDataFrame(source_lookup)),
        col("source").eqNullSafe(col("name")),
    )

    num_ranges = _RANGES_PER_PARTITION * shuffle_partitions(spark)
    queues = stored(_with_queue_offsets(doc_sizes.drop("name"), num_ranges))
    turns = _select_within_budget(queues, int(budget), max_epochs, num_ranges)
    # Documents with words have distinct end offsets within a queue, so these keys distinguish duplicate rows.
    join_keys = ["source_order", "queue_end", "size"]
    copy_counts = turns.groupBy(*join_keys).agg(count("*").alias("copies"))
    documents = queues.join(copy_counts, join_keys, "left").fillna({"copies": 0})
    sampled_words = (col("copies") * col("size")).alias("taken")
    return Mix(
        documents.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
        ),
        turns.select("doc_id", "shuffle_key", "epoch", "position"),
        shuffle_key,
    )


def apply_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return the sampled documents in mix order, one row per copy, with ``epoch`` and ``position`` added.

    Rows with the same ID, source and text are treated as interchangeable.
    """
    key_col = unique_column_name(docs, "mix_key")
    turn_col = unique_column_name(docs, "turn")
    turns = mix.turns.select(
        row_key("doc_id", "shuffle_key").alias(key_col),
        struct("epoch", "position").alias(turn_col),
    )
    deduplicated = docs.withColumn(
        key_col, row_key("doc_id", mix.shuffle_key)
    ).dropDuplicates([key_col])
    sampled_docs = deduplicated.join(stored(turns), key_col)
    sampled_docs = sampled_docs.withColumns(
        {name: col(turn_col)[name] for name in ("epoch", "position")}
    )
    return sampled_docs.drop(key_col, turn_col).orderBy("position")


def allocate_budget(
    source_sizes: Mapping[Source, int],
    weights: Weights,
    budget: Fraction,
    max_epochs: int,
) -> Weights:
    """Allocate the budget by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in source_sizes
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(source_sizes, 0.0)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights,
        key=lambda source: source_sizes[source] / positive_weights[source],
    ):
        target = min(
            budget * positive_weights[source] / remaining_weight,
            max_epochs * source_sizes[source],
        )
        targets[source] = float(target)
        budget = budget - target
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def _with_queue_offsets(doc_sizes: DataFrame, num_ranges: int) -> DataFrame:
    """Add ``queue_end``, the inclusive cumulative word count per source in shuffled order."""
    leading_bits = shiftright("shuffle_key", 64 - num_ranges.bit_length())
    return _with_cumulative_size(
        doc_sizes,
        ["source_order"],
        leading_bits,
        ["shuffle_key", "doc_id", "size"],
        "queue_end",
    )


def _select_within_budget(
    queues: DataFrame, budget: int, max_epochs: int, num_ranges: int
) -> DataFrame:
    """Select turns in order of finish time while their cumulative word count fits the budget."""
    turns = queues.where((col("size") > 0) & (col("target") > 0))
    turns = turns.withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
    turns = turns.withColumn(
        "finish", (col("epoch") * col("source_size") + col("queue_end")) / col("target")
    )
    # Finish times are uniform up to 1 and sparser above it, so these ranges are balanced without sampling.
    finish_range = floor(num_ranges * (1 - 1 / (1 + col("finish"))))
    turns = _with_cumulative_size(
        turns,
        [],
        finish_range,
        ["finish", "source_order", "epoch", "queue_end"],
        "mix_end",
    )
    return turns.where(col("mix_end") <= budget).withColumn(
        "position", col("mix_end") - col("size")
    )


def _with_cumulative_size(
    df: DataFrame,
    key_cols: Sequence[str],
    range_id: Column,
    order_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``size`` per key.

    ``range_id`` must split the sort order into a bounded number of contiguous ranges.
    """
    df = df.withColumn("part", range_id)
    subtotals = df.groupBy(*key_cols, "part").agg(F.sum("size").alias("subtotal"))
    preceding_total = F.sum("subtotal").over(
        Window.partitionBy(*key_cols).orderBy("part")
    ) - col("subtotal")
    offsets = subtotals.select(*key_cols, "part", preceding_total.alias("offset"))
    window = (
        Window.partitionBy(*key_cols, "part")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    result = df.join(offsets, [*key_cols, "part"]).withColumn(
        output_col, col("offset") + F.sum("size").over(window)
    )
    return result.drop("part", "offset")
