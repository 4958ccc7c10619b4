"""Helpers for caching, materializing and broadcasting DataFrames that are reused downstream."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from roadwatch.session import new_scratch_path, ensure_checkpoint_dir

# Lookup tables have a few numeric columns, so this limit keeps a broadcast within tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Maximum number of 64-bit words in the Bloom filter used by ``prefilter``. Each key sets three bits in one word.
_BLOOM_WORDS = 1 << 20


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. Use this instead of ``materialize`` in loops.

    A checkpoint retains the optimizer's size estimate. Joins multiply these estimates, so after a dozen iterations
    they grow to millions of digits and query planning stalls. Reading from Parquet resets the size statistics.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a narrow DataFrame is small enough to broadcast."""
    return rows.count() <= MAX_BROADCAST_ROWS


def prepare_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if it is small enough.

    Otherwise each side gets its own shuffle, which lets adaptive query execution (AQE) split a skewed key
    on the other side. AQE can't do that when a table is joined directly to an aggregate of itself.
    """
    rows = materialize(rows)
    return broadcast(rows) if fits_broadcast(rows) else rows


def prefilter(rows: DataFrame, keys: DataFrame, keep_matches: bool = True) -> DataFrame:
    """Drop rows that can't match ``keys`` ahead of a shuffle, or return only those if ``keep_matches`` is false.

    The keys are broadcast as a Bloom filter of bounded size. The false positive rate is about 1% with
    five million keys and 20% with twenty million. The result is deterministic for a given set of keys.
    """
    key_hash = xxhash64(
        *(col(name).cast(rows.schema[name].dataType) for name in keys.columns)
    )
    word_index = pmod(key_hash, lit(_BLOOM_WORDS))
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftrightunsigned(key_hash, shift).cast("int"),
        )
        for shift in (40, 46, 52)
    )
    mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_df = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    join_condition = (word_index == bloom_df["_word"]) & (
        bloom_df["_bits"].bitwiseAND(mask) == mask
    )
    return rows.join(
        broadcast(bloom_df),
        join_condition,
        "left_semi" if keep_matches else "left_anti",
    )
