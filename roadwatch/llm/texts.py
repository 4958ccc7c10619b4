"""Pass texts to Python workers in size-bounded chunks and tokenize them into words and shingles.

Texts are passed as UTF-8 bytes. Words are delimited by ASCII whitespace, matching ``bytes.split``, and
lowercasing applies only to A-Z, matching ``bytes.lower``.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A task's working memory is a multiple of this, or of its longest text.
CHUNK_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# The multipliers of the SplitMix64 finalizer, and the 64-bit golden ratio.
_MIX_1, _MIX_2, _GOLDEN = map(
    np.uint64, (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15)
)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB to 8 MB, unless the session already sets it.

    Each task holds several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "8m")


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def text_hash(column: str = "text") -> Column:
    return xxhash64(text_or_empty(column))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def chunk_slices(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices that split ``texts`` into chunks of about ``target_bytes`` each."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // target_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def measure_texts(
    measure: Callable[[bytes], tuple], fields: pa.StructType, column: str = "text"
) -> dict[str, Column]:
    """Apply ``measure`` to each text in a single pass and return the result columns, keyed by field name."""

    def measure_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in chunk_slices(texts):
                yield pa.array(
                    [measure(text) for text in texts[row_slice].to_pylist()], fields
                )

    metrics = arrow_udf(measure_batches, from_arrow_type(fields))(text_bytes(column))
    return {field.name: metrics[field.name] for field in fields}


def tokenize_lowercase(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all lowercased words in order, along with the index of each word's source text."""
    words_per_text = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = words_per_text.flatten().view(pa.binary())
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    return (
        words.filter(is_nonempty),
        pc.list_parent_indices(words_per_text).filter(is_nonempty).to_numpy(),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def window_hashes(words: Sequence[bytes], ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each word n-gram, in order; empty if there are fewer than ``ngram_size`` words."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    num_ngrams = max(len(words) - ngram_size + 1, 0)
    ngram_hashes = word_hashes[:num_ngrams]
    for offset in range(1, ngram_size):
        ngram_hashes = (
            ngram_hashes * _GOLDEN + word_hashes[offset : offset + num_ngrams]
        )
    return mix64(ngram_hashes)
