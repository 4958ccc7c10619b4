"""Word bigram counts, stored for repeated aggregation by word class.

Two tables hold packed arrays. Each *chunks* row has the bigram counts for several megabytes of text, and each
*blocks* row has the class assignments for the words in one hash range. Blocks send each chunk a request with the
classes of its words, and chunks respond with how often each class follows and precedes those words. No task holds
the whole vocabulary, and even the most frequent word needs only one response per chunk. Hashes only determine
placement; words are compared by their bytes.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from roadwatch.llm.tables import stored
from roadwatch.llm.texts import chunk_slices, tokenize_lowercase

# The boundary token that starts and ends every text, and its reserved class.
END, BOUNDARY = b"", 0

# Words repeat, so pre-aggregating over larger chunks reduces shuffle volume.
_CHUNK_BYTES = 8 << 20

# The number of blocks scales with the corpus, which keeps block size bounded.
_TOKENS_PER_BLOCK = 3_000_000

_CHUNK_SCHEMA = "tokens long, words binary, word_counts binary, pair_gaps binary, pair_counts binary"
_BLOCK_SCHEMA = "block long, arrays array<binary>"
_REQUEST_SCHEMA = "block long, chunk long, places binary, classes binary"
_RESPONSE_SCHEMA = f"{_REQUEST_SCHEMA}, widths binary, columns binary, counts binary"


class Block(NamedTuple):
    """Class assignments, context profiles and the chunk routing table for one vocabulary partition.

    A profile has one column per next-token class, followed by one per previous-token class. Profiles are sparse:
    ``widths`` gives the number of ``columns`` and ``counts`` entries for each word. ``places`` holds block-local
    word indices grouped by chunk, and ``sizes`` gives the number of indices for each chunk.
    """

    classes: np.ndarray
    widths: np.ndarray
    columns: np.ndarray
    counts: np.ndarray
    chunks: np.ndarray
    sizes: np.ndarray
    places: np.ndarray

    def starts(self) -> np.ndarray:
        return np.cumsum(self.widths) - self.widths

    def word_counts(self) -> np.ndarray:
        return np.add.reduceat(self.counts, self.starts()) // 2


def text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(batch["text"], _CHUNK_BYTES)
    )


def insert_boundary_tokens(
    word_values: np.ndarray, text_indices: np.ndarray, num_texts: int, boundary_id: int
) -> np.ndarray:
    """Return ``word_values`` as one sequence, with ``boundary_id`` before the first text and after every text."""
    sequence = np.full(len(word_values) + num_texts + 1, boundary_id, np.int64)
    sequence[np.arange(1, len(word_values) + 1) + text_indices] = word_values
    return sequence


def count_bigrams(texts_df: DataFrame) -> DataFrame:
    """Build the chunks table from a binary ``text`` column. Each chunk assigns local word ids in hash order."""

    def count_chunk_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words, text_indices = tokenize_lowercase(chunk["text"])
            vocabulary, word_ids = _index_words(
                pa.concat_arrays([words, pa.array([END])])
            )
            token_ids = insert_boundary_tokens(
                word_ids[:-1], text_indices, len(chunk), word_ids[-1]
            )
            bigram_ids, counts = np.unique(
                token_ids[:-1] * len(vocabulary) + token_ids[1:], return_counts=True
            )
            row = {
                "tokens": len(token_ids) - 1,
                "words": zstandard.compress(b" ".join(vocabulary), 1),
                "word_counts": _pack(np.bincount(token_ids[1:])),
                "pair_gaps": _pack(np.diff(bigram_ids, prepend=0)),
                "pair_counts": _pack(counts),
            }
            yield pa.RecordBatch.from_pylist([row])

    return stored(
        texts_df.mapInArrow(count_chunk_bigrams, _CHUNK_SCHEMA).withColumn(
            "chunk", monotonically_increasing_id()
        )
    )


def build_word_blocks(
    chunks_df: DataFrame, num_tokens: int, num_classes: int
) -> DataFrame:
    """Build the initial blocks table, including ``words``. Classes are arbitrary and profiles hold only totals."""
    num_blocks = max(
        chunks_df.sparkSession.sparkContext.defaultParallelism,
        num_tokens // _TOKENS_PER_BLOCK + 1,
    )

    def partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            words = zstandard.decompress(row["words"]).split(b" ")
            block_ids, starts = np.unique(
                (_hash_words(words) >> 32) * num_blocks >> 32, return_index=True
            )
            bounds = np.append(starts, len(words))
            yield pa.record_batch(
                {
                    "block": block_ids.astype(np.int64),
                    "chunk": np.full(len(block_ids), row["chunk"]),
                    "words": [
                        b" ".join(words[word_slice])
                        for word_slice in map(slice, bounds, bounds[1:])
                    ],
                    "counts": _to_binary_array(
                        _unpack(row["word_counts"]), np.int32, bounds
                    ),
                }
            )

    def build_block(parts: pa.Table) -> pa.Table:
        words, word_ids = _index_words(
            pa.array(b" ".join(parts["words"].to_pylist()).split(b" "))
        )
        counts = np.bincount(
            word_ids, _from_binary_array(parts["counts"], np.int32)
        ).astype(np.int64)
        class_ids = 1 + _hash_words(words) % (num_classes - 1)
        if END in words:
            class_ids[words.index(END)] = BOUNDARY
        routing_table = (
            parts["chunk"].to_numpy(),
            _element_counts(parts["counts"], np.int32),
            word_ids,
        )
        block = Block(
            class_ids,
            np.ones_like(counts),
            np.zeros_like(counts),
            2 * counts,
            *routing_table,
        )
        return _block_row(parts, block).append_column("words", [[b" ".join(words)]])

    word_counts_df = chunks_df.select("chunk", "words", "word_counts")
    block_parts_df = word_counts_df.mapInArrow(
        partition_words, "block long, chunk long, words binary, counts binary"
    )
    return stored(
        block_parts_df.groupBy("block").applyInArrow(
            build_block, f"{_BLOCK_SCHEMA}, words binary"
        )
    )


def reassign_classes(
    blocks_df: DataFrame,
    chunks_df: DataFrame,
    num_classes: int,
    assign_fn: Callable[[int, Block], np.ndarray],
) -> DataFrame:
    """Reassign word classes with ``assign_fn(block_id, block)`` and recompute the profiles for the new classes."""
    num_columns = 2 * num_classes
    index_dtype = np.min_scalar_type(num_columns)

    def build_requests(row: dict, block: Block) -> dict:
        bounds = np.append(0, np.cumsum(block.sizes))
        return {
            "block": np.full(len(block.chunks), row["block"]),
            "chunk": block.chunks,
            "places": _to_binary_array(block.places, np.int32, bounds),
            "classes": _to_binary_array(
                assign_fn(row["block"], block)[block.places], index_dtype, bounds
            ),
        }

    def build_responses(chunk: pa.Table, requests: pa.Table) -> pa.Table:
        (row,), requests = chunk.to_pylist(), requests.sort_by("block")
        class_ids = _from_binary_array(requests["classes"], index_dtype)
        first, second = np.divmod(np.cumsum(_unpack(row["pair_gaps"])), len(class_ids))
        cell_ids = np.concatenate(
            [
                first * num_columns + class_ids[second],
                second * num_columns + num_classes + class_ids[first],
            ]
        )
        widths, columns, counts = _aggregate_profiles(
            cell_ids, np.tile(_unpack(row["pair_counts"]), 2), num_columns
        )
        word_bounds = np.append(
            0, np.cumsum(_element_counts(requests["classes"], index_dtype))
        )
        cell_bounds = np.append(0, np.cumsum(widths))[word_bounds]
        return (
            requests.append_column(
                "widths", _to_binary_array(widths, index_dtype, word_bounds)
            )
            .append_column(
                "columns", _to_binary_array(columns, index_dtype, cell_bounds)
            )
            .append_column("counts", _to_binary_array(counts, np.int32, cell_bounds))
        )

    def merge_responses(responses: pa.Table) -> pa.Table:
        word_ids = _from_binary_array(responses["places"], np.int32).astype(np.int64)
        class_ids = np.zeros(word_ids.max() + 1, index_dtype)
        class_ids[word_ids] = _from_binary_array(responses["classes"], index_dtype)
        cell_ids = np.repeat(
            word_ids * num_columns, _from_binary_array(responses["widths"], index_dtype)
        ) + _from_binary_array(responses["columns"], index_dtype)
        profiles = _aggregate_profiles(
            cell_ids, _from_binary_array(responses["counts"], np.int32), num_columns
        )
        routing_table = (
            responses["chunk"].to_numpy(),
            _element_counts(responses["places"], np.int32),
            word_ids,
        )
        return _block_row(responses, Block(class_ids, *profiles, *routing_table))

    bigrams_df = chunks_df.select("chunk", "pair_gaps", "pair_counts")
    requests_df = map_blocks(
        blocks_df.select("block", "arrays"), build_requests, _REQUEST_SCHEMA
    )
    responses_df = (
        bigrams_df.groupBy("chunk")
        .cogroup(requests_df.groupBy("chunk"))
        .applyInArrow(build_responses, _RESPONSE_SCHEMA)
    )
    return stored(
        responses_df.groupBy("block").applyInArrow(merge_responses, _BLOCK_SCHEMA)
    )


def map_blocks(
    blocks_df: DataFrame, map_fn: Callable[[dict, Block], dict], schema: str
) -> DataFrame:
    """Apply ``map_fn`` to each row and its unpacked block. It must return the output columns, keyed by name."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield pa.record_batch(map_fn(row, Block(*map(_unpack, row["arrays"]))))

    return blocks_df.mapInArrow(map_batches, schema)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _block_row(parts: pa.Table, block: Block) -> pa.Table:
    return pa.table({"block": parts["block"][:1], "arrays": [list(map(_pack, block))]})


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _index_words(words: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Dictionary-encode ``words``, returning the vocabulary sorted by hash and each input word's index into it."""
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    order = np.argsort(_hash_words(vocabulary.tolist()))
    word_ids = np.empty_like(order)
    word_ids[order] = np.arange(len(order))
    return vocabulary[order].tolist(), word_ids[encoded.indices.to_numpy()]


def _aggregate_profiles(
    cell_ids: np.ndarray, counts: np.ndarray, num_columns: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum counts by cell id and return sparse profiles as ``(widths, columns, counts)``.

    A cell id is ``word_id * num_columns + column``. Modifies ``cell_ids`` in place.
    """
    # Packing the count into the low bits allows an in-place sort, which is much faster than argsort.
    count_bits = int(counts.max()).bit_length()
    cell_ids <<= count_bits
    cell_ids |= counts
    cell_ids.sort()
    counts = cell_ids & ((1 << count_bits) - 1)
    cell_ids >>= count_bits
    starts = np.flatnonzero(np.append(True, cell_ids[1:] != cell_ids[:-1]))
    word_ids, columns = np.divmod(cell_ids[starts], num_columns)
    return np.bincount(word_ids), columns, np.add.reduceat(counts, starts)


def _pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd after byte-shuffling them (grouping bytes by significance)."""
    downcast = values.astype(np.min_scalar_type(values.max()))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(
        np.ascontiguousarray(byte_planes).tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return (
        np.stack(list(byte_planes), axis=1)
        .view(f"u{packed[0]}")
        .ravel()
        .astype(np.int64)
    )


def _to_binary_array(
    values: np.ndarray, dtype: np.dtype, bounds: np.ndarray
) -> pa.Array:
    """Encode each slice of ``values`` between consecutive ``bounds`` as one binary element."""
    values = values.astype(dtype)
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def _from_binary_array(binary_array: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(binary_array.to_numpy()), dtype)


def _element_counts(binary_array: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return pc.binary_length(binary_array).to_numpy() // np.dtype(dtype).itemsize
