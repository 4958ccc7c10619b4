"""Similarity digests from statistically improbable features (Roussev, Advances in Digital Forensics VI, 2010).

Each 32-byte sliding window is assigned an entropy class, and classes are ranked by their frequency in a corpus.
A window is selected as a feature if it is the rarest in enough of its neighbourhoods. Selection depends only on
nearby bytes, so a passage produces the same features at any offset. Features are inserted into a chain of small
Bloom filters, and similarity is measured by how far the bit overlap of two digests exceeds that expected by chance.

A fingerprint is a Base64-encoded digest. Fingerprints are comparable only if built with the same entropy ranks.
If a text has no features (null, empty, shorter than a window, or low entropy), the whole text is used as one.
"""

from base64 import b64decode, b64encode
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from roadwatch.llm.texts import chunk_slices, text_bytes

WINDOW = 32
ENTROPY_CLASSES = 1001
FILTER_BITS = 2048
FEATURES_PER_FILTER = 128
BITS_PER_FEATURE = 5

# A feature must be the rarest window in at least this many of the ``WINDOW`` neighbourhoods that contain it.
MIN_POPULARITY = 8

# Windows at or below this entropy class, such as separator lines and padding, are not distinctive enough to use.
WEAK_ENTROPY = 100

# Z-score threshold: an overlap is significant if it is more than this many standard deviations above chance.
_SIGNIFICANCE = 4.5

_BLOCK = 1 << 16
_ENTROPY_SCALE = 1 << 20
_COUNTS = np.arange(WINDOW + 1)

# Fixed-point decrease in a window's entropy class for each additional occurrence of a byte.
_ENTROPY_LOSS = np.diff(
    np.round(
        _COUNTS
        * np.log2(np.maximum(_COUNTS, 1))
        / (WINDOW * np.log2(WINDOW))
        * (ENTROPY_CLASSES - 1)
        * _ENTROPY_SCALE
    )
).astype(np.int32)


def learn_entropy_ranks(docs: DataFrame) -> list[int]:
    """Rank the entropy classes by frequency, rarest first, over all windows in the corpus."""

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_CLASSES, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                counts += np.bincount(
                    _ConcatenatedTexts(batch["text"][chunk].to_pylist()).classes,
                    minlength=ENTROPY_CLASSES,
                )
        yield pa.record_batch(
            {"entropy": np.arange(ENTROPY_CLASSES), "windows": counts}
        )

    partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
        count_classes, "entropy long, windows long"
    )
    totals = dict(partial_counts.groupBy("entropy").sum("windows").collect())
    order = sorted(
        range(ENTROPY_CLASSES), key=lambda entropy: (totals.get(entropy, 0), -entropy)
    )
    return np.argsort(order).tolist()


def fingerprint_texts(
    df: DataFrame, entropy_ranks: Sequence[int], compare_with: Sequence[str] = ()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``. Identical texts get identical fingerprints.

    For each text column X in ``compare_with``, also add ``X_fingerprint`` and ``near_X``, the similarity
    of the two fingerprints from 0 to 1.
    """
    fields = [pa.field("fingerprint", pa.string())]
    for name in compare_with:
        fields += [
            pa.field(f"{name}_fingerprint", pa.string()),
            pa.field(f"near_{name}", pa.float64()),
        ]

    def fingerprint_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(batch.field(0)):
                base_texts, *other_columns = (
                    column.to_pylist() for column in batch[chunk].flatten()
                )
                distinct_texts = list(set(base_texts).union(*other_columns))
                digests = dict(
                    zip(
                        distinct_texts,
                        digest_texts(distinct_texts, entropy_ranks),
                        strict=True,
                    )
                )
                columns = [[b64encode(digests[text]) for text in base_texts]]
                for texts in other_columns:
                    columns.append([b64encode(digests[text]) for text in texts])
                    columns.append(
                        [
                            digest_similarity(digests[a], digests[b])
                            for a, b in zip(base_texts, texts, strict=True)
                        ]
                    )
                yield pa.array(list(zip(*columns, strict=True)), pa.struct(fields))

    text_struct = struct(
        *(text_bytes(name).alias(name) for name in ("text", *compare_with))
    )
    result = arrow_udf(fingerprint_batches, from_arrow_type(pa.struct(fields)))(
        text_struct
    )
    return df.withColumns({field.name: result[field.name] for field in fields})


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprint columns from 0 to 1, or null if either is null."""

    def compare_batches(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        pairs = zip(left_batch.to_pylist(), right_batch.to_pylist(), strict=True)
        return pa.array(
            [
                digest_similarity(b64decode(a), b64decode(b)) if a and b else None
                for a, b in pairs
            ],
            pa.float64(),
        )

    return arrow_udf(compare_batches, "double")(left, right)


def digest_texts(texts: Sequence[bytes], entropy_ranks: Sequence[int]) -> list[bytes]:
    """Return the digest (Bloom filter chain) of each text."""
    return [
        _build_bloom_chain(features or [text])
        for text, features in zip(
            texts, select_features(texts, entropy_ranks), strict=True
        )
    ]


def select_features(
    texts: Sequence[bytes], entropy_ranks: Sequence[int]
) -> Iterator[list[bytes]]:
    """Yield the statistically improbable windows of each text, ordered by offset."""
    concatenated = _ConcatenatedTexts(texts)
    ranks = np.where(
        np.arange(ENTROPY_CLASSES) > WEAK_ENTROPY, entropy_ranks, ENTROPY_CLASSES
    ).astype(np.int32)
    offsets = np.concatenate(
        [
            start
            + _select_popular_positions(
                ranks.take(concatenated.classes[start : start + _BLOCK + 2 * WINDOW])
            )
            for start in range(0, len(concatenated.data) - 2 * WINDOW + 1, _BLOCK)
        ]
    )
    for start, end in pairwise(np.searchsorted(offsets, concatenated.bounds)):
        yield [
            concatenated.data[offset : offset + WINDOW]
            for offset in offsets[start:end].tolist()
        ]


def digest_similarity(left: bytes, right: bytes) -> float:
    """Return the fraction of set bits that two digests share, corrected for chance overlap.

    All pairs of filters are compared, because inserting text shifts later features along the chain.
    """
    if left == right:
        return 1.0
    filters_a, filters_b = (
        np.frombuffer(chain, np.uint64).reshape(-1, FILTER_BITS // 64)
        for chain in sorted((left, right))
    )
    bits_a, bits_b = (
        np.bitwise_count(chain).sum(axis=1, dtype=np.float64)
        for chain in (filters_a, filters_b)
    )
    matched_a = 0.0
    matched_b = np.zeros(len(filters_b))
    batch_size = max(1, _BLOCK // len(filters_b))
    for start in range(0, len(filters_a), batch_size):
        batch_bits = bits_a[start : start + batch_size, None]
        overlap = np.bitwise_count(
            filters_a[start : start + batch_size, None] & filters_b
        ).sum(axis=2)
        expected = batch_bits * bits_b / FILTER_BITS
        max_overlap = np.minimum(batch_bits, bits_b)
        stddev = np.sqrt(
            expected * (1 - batch_bits / FILTER_BITS) * (1 - bits_b / FILTER_BITS)
        )
        is_significant = (overlap >= BITS_PER_FEATURE) & (
            overlap - expected > _SIGNIFICANCE * stddev
        )
        adjusted_overlap = (
            is_significant
            * max_overlap
            * (overlap - expected)
            / (max_overlap - expected)
        )
        matched_a += np.minimum(adjusted_overlap.sum(axis=1), batch_bits[:, 0]).sum()
        matched_b += adjusted_overlap.sum(axis=0)
    return min(
        1.0,
        (matched_a + np.minimum(matched_b, bits_b).sum())
        / (bits_a.sum() + bits_b.sum()),
    )


class _ConcatenatedTexts:
    """Concatenated texts with the entropy class of the window at each offset (0 if it crosses a text boundary)."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        padding = bytes(WINDOW)
        self.data = b"".join([padding, *texts, padding])
        self.bounds = np.cumsum([WINDOW, *map(len, texts)])
        self.classes = np.zeros(len(self.data), np.int16)
        values = np.frombuffer(self.data, np.uint8)
        for start in range(0, len(values) - WINDOW, _BLOCK):
            classes = _entropy_classes(values[start : start + _BLOCK + WINDOW - 1])
            self.classes[start : start + len(classes)] = classes
        self.classes[self.bounds[:, None] - np.arange(1, WINDOW)] = 0


def _entropy_classes(values: np.ndarray) -> np.ndarray:
    """Compute the entropy class of each full window, updating incrementally as bytes enter and leave it."""
    matches_before, matches_after = np.zeros((2, len(values)), np.uint8)
    for lag in range(1, WINDOW):
        matches = (values[lag:] == values[:-lag]).view(np.uint8)
        matches_before[lag:] += matches
        matches_after[:-lag] += matches
    deltas = _ENTROPY_LOSS.take(matches_before)
    deltas[WINDOW:] -= _ENTROPY_LOSS.take(matches_after[:-WINDOW])
    return (
        ENTROPY_CLASSES
        - 1
        - np.cumsum(deltas, dtype=np.int32)[WINDOW - 1 :] // _ENTROPY_SCALE
    )


def _select_popular_positions(ranks: np.ndarray) -> np.ndarray:
    """Return positions that hold the leftmost minimum rank in at least ``MIN_POPULARITY`` neighbourhoods.

    The first and last ``WINDOW`` positions provide context only and are never selected.
    """
    radix = 2 * _BLOCK
    min_keys = ranks * radix + np.arange(len(ranks), dtype=np.int32)
    for power in range(WINDOW.bit_length() - 1):
        min_keys = np.minimum(min_keys[: -(2**power)], min_keys[2**power :])
    starts = np.flatnonzero(np.concatenate([[True], min_keys[1:] != min_keys[:-1]]))
    min_ranks, positions = np.divmod(
        min_keys[starts[np.diff(starts, append=len(min_keys)) >= MIN_POPULARITY]], radix
    )
    return positions[
        (min_ranks < ENTROPY_CLASSES)
        & (positions >= WINDOW)
        & (positions < len(ranks) - WINDOW)
    ].astype(np.int64)


def _build_bloom_chain(features: Sequence[bytes]) -> bytes:
    """Insert the distinct features in order, starting a new Bloom filter whenever one is full."""
    hashes = np.fromiter(
        dict.fromkeys(map(xxh3_64_intdigest, features)), np.uint64
    ).view(np.int64)
    filter_indices = np.arange(len(hashes)) // FEATURES_PER_FILTER
    shifts = np.arange(BITS_PER_FEATURE) * (FILTER_BITS.bit_length() - 1)
    bits = np.zeros((filter_indices[-1] + 1, FILTER_BITS), bool)
    bits[filter_indices[:, None], (hashes[:, None] >> shifts) & (FILTER_BITS - 1)] = (
        True
    )
    return np.packbits(bits).tobytes()
