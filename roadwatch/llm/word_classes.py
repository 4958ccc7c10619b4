"""Exchange clustering of words by their neighbours (Kneser and Ney, 1993).

In each iteration, Spark aggregates the bigram counts into one context profile per word: how often each class follows
and precedes it. Every word, however rare, is then reassigned to the class with the largest likelihood gain. Tasks
need only the per-class profile sums for that. Neighbours keep their old classes until the next iteration, as in the
distributed exchange algorithm of Uszkoreit and Brants (2008).

Reassigning a frequent word changes the sums significantly, so updating frequent words simultaneously would cause
oscillation. They are updated first, sequentially, and all other words are then updated in parallel. The result
doesn't depend on how the tables are partitioned.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.word_bigrams import (
    BOUNDARY,
    Block,
    count_bigrams,
    map_blocks,
    reassign_classes,
    build_word_blocks,
)

# A word is frequent if it accounts for more than 1/N of all tokens, so there are fewer than N frequent words.
_FREQUENT_WORD_INVERSE_FREQUENCY = 20_000

# A word id packs the block number into the high bits and the position within the block into this many low bits.
_POSITION_BITS = 32
_RARE_WORDS_ID = -1


class Clustering(NamedTuple):
    """Word blocks with their class assignments, and counts of transitions from each class (row) to each (column)."""

    blocks: DataFrame
    transitions: np.ndarray

    def log_likelihood(self) -> float:
        """Return the training log-likelihood under the class bigram model, up to a clustering-independent constant."""
        return (
            _x_log_x(self.transitions).sum()
            - 2 * _x_log_x(self.transitions.sum(axis=1)).sum()
        )


class _FrequentWords(NamedTuple):
    ids: np.ndarray
    classes: np.ndarray
    profiles: np.ndarray


def cluster_words(
    texts: DataFrame, num_classes: int, max_iterations: int
) -> Clustering:
    """Cluster the words of the binary column ``text`` and return the highest-likelihood clustering found.

    Runs at most ``max_iterations`` iterations. ``num_classes`` includes the boundary class.
    """
    chunks = count_bigrams(texts)
    num_tokens = chunks.agg(F.sum("tokens")).first()[0] or 0
    blocks = initial_blocks = build_word_blocks(chunks, num_tokens, num_classes)
    frequent, _ = _summarize_blocks(blocks, num_classes, num_tokens)
    ids = frequent.ids[frequent.classes != BOUNDARY]
    assign_fn = partial(
        _assign_classes, ids, 1 + np.arange(len(ids)) % (num_classes - 1), None
    )
    history = []
    while True:
        blocks = reassign_classes(blocks, chunks, num_classes, assign_fn)
        frequent, sums = _summarize_blocks(blocks, num_classes, num_tokens)
        converged = bool(history) and np.array_equal(
            history[-1].transitions, sums[:, :num_classes]
        )
        history.append(
            Clustering(
                blocks.join(initial_blocks.select("block", "words"), "block"),
                sums[:, :num_classes],
            )
        )
        if converged or len(history) > max_iterations:
            return max(history, key=Clustering.log_likelihood)
        assign_fn = partial(
            _assign_classes,
            frequent.ids,
            *_exchange_sequential(frequent.profiles, frequent.classes, sums),
        )


def build_vocabulary(clustering: Clustering) -> DataFrame:
    """Return the vocabulary as ``(word, count, class)`` rows, excluding the end-of-text token."""

    def extract_vocabulary(row: dict, block: Block) -> dict:
        mask = block.classes != BOUNDARY
        return {
            "word": _words(row).filter(mask),
            "count": block.word_counts()[mask],
            "class": block.classes[mask],
        }

    return map_blocks(
        clustering.blocks, extract_vocabulary, "word binary, count long, class long"
    )


def classes_for_unseen(
    clustering: Clustering,
    bucket_fn: Callable[[pa.Array], np.ndarray],
    num_buckets: int,
) -> np.ndarray:
    """Choose a class for the out-of-vocabulary words of each bucket.

    Words seen only once are a proxy for unseen words, so each bucket gets the class that best predicts their
    neighbours. Buckets without such words are assigned classes round-robin.
    """
    sums = np.hstack([clustering.transitions, clustering.transitions.T])
    num_classes, width = sums.shape

    def count_singleton_contexts(row: dict, block: Block) -> dict:
        cells = (
            np.repeat(bucket_fn(_words(row)).astype(np.int64) * width, block.widths)
            + block.columns
        )
        is_singleton = (block.word_counts() == 1) & (block.classes != BOUNDARY)
        cells, counts = np.unique(
            cells[np.repeat(is_singleton, block.widths)], return_counts=True
        )
        return {"cell": cells, "count": counts}

    cell_counts = map_blocks(
        clustering.blocks, count_singleton_contexts, "cell long, count long"
    )
    cell, total = cell_counts.groupBy("cell").sum("count").toArrow().columns
    profiles = np.bincount(
        cell.to_numpy(), total.to_numpy(), num_buckets * width
    ).reshape(num_buckets, width)
    scores = profiles @ np.log((sums + 1) / (sums + 1).sum(axis=1, keepdims=True)).T
    return 1 + np.where(
        profiles.any(axis=1),
        scores[:, 1:].argmax(axis=1),
        np.arange(num_buckets) % (num_classes - 1),
    )


def _words(row: dict) -> pa.Array:
    return pa.array(row["words"].split(b" "), pa.binary())


def _summarize_blocks(
    blocks: DataFrame, num_classes: int, num_tokens: int
) -> tuple[_FrequentWords, np.ndarray]:
    """Return the frequent words by descending frequency, and the sum of all word profiles in each class."""
    width = 2 * num_classes
    max_rare_count = num_tokens // _FREQUENT_WORD_INVERSE_FREQUENCY

    def count_cells(row: dict, block: Block) -> dict:
        positions = np.repeat(np.arange(len(block.widths)), block.widths)
        cells = block.classes[positions] * width + block.columns
        is_frequent = (block.word_counts() > max_rare_count)[positions]
        rare_counts = np.bincount(cells, np.where(is_frequent, 0, block.counts)).astype(
            np.int64
        )
        return {
            "id": np.append(
                (row["block"] << _POSITION_BITS) + positions[is_frequent],
                np.full(len(rare_counts), _RARE_WORDS_ID),
            ),
            "cell": np.append(cells[is_frequent], np.arange(len(rare_counts))),
            "count": np.append(block.counts[is_frequent], rare_counts),
        }

    cell_counts = map_blocks(
        blocks.select("block", "arrays"), count_cells, "id long, cell long, count long"
    )
    ids, cells, counts = (
        column.to_numpy()
        for column in cell_counts.groupBy("id", "cell").sum("count").toArrow().columns
    )
    sums = np.bincount(cells, counts, num_classes * width).reshape(num_classes, width)
    is_frequent = ids != _RARE_WORDS_ID
    ids, first_indices, word_indices = np.unique(
        ids[is_frequent], return_index=True, return_inverse=True
    )
    profiles = np.zeros((len(ids), width))
    profiles[word_indices, cells[is_frequent] % width] = counts[is_frequent]
    order = np.argsort(-profiles.sum(axis=1), kind="stable")
    return (
        _FrequentWords(
            ids[order],
            cells[is_frequent][first_indices[order]] // width,
            profiles[order],
        ),
        sums,
    )


def _assign_classes(
    heavy_ids: np.ndarray,
    heavy_classes: np.ndarray,
    sums: np.ndarray | None,
    number: int,
    block: Block,
) -> np.ndarray:
    """Assign frequent words their precomputed classes, and reassign the other words if ``sums`` is given."""
    assignments = (
        block.classes.copy() if sums is None else _exchange_parallel(block, sums)
    )
    in_block = heavy_ids >> _POSITION_BITS == number
    assignments[heavy_ids[in_block] - (number << _POSITION_BITS)] = heavy_classes[
        in_block
    ]
    return assignments


def _exchange_sequential(
    profiles: np.ndarray, assignments: np.ndarray, sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily reassign words one at a time and return the new assignments and sums. Ties go to the lowest class."""
    assignments = assignments.copy()
    sums = sums.copy()
    scores = _log_likelihood(sums)
    for word in np.flatnonzero(assignments != BOUNDARY):
        old_class = assignments[word]
        sums[old_class] -= profiles[word]
        scores[old_class] = _log_likelihood(sums[old_class])
        scores_with_word = _log_likelihood(sums + profiles[word])
        assignments[word] = new_class = 1 + (scores_with_word - scores)[1:].argmax()
        sums[new_class] += profiles[word]
        scores[new_class] = scores_with_word[new_class]
    return assignments, sums


def _exchange_parallel(block: Block, sums: np.ndarray) -> np.ndarray:
    """Return the best class for each word, holding all other assignments fixed."""
    width = sums.shape[1]
    starts = block.starts()
    word_counts = block.word_counts()
    class_counts = sums.sum(axis=1) / 2
    sums_without_word = (
        sums[np.repeat(block.classes, block.widths), block.columns] - block.counts
    )
    current_gains = np.add.reduceat(
        _x_log_x_delta(sums_without_word, block.counts), starts
    )
    current_gains -= 2 * _x_log_x_delta(
        class_counts[block.classes] - word_counts, word_counts
    )

    # Most counts are small and repeated, so compute logarithms only for the distinct values.
    cells, cell_indices = _dictionary_encode(block.counts * width + block.columns)
    totals, total_indices = _dictionary_encode(word_counts)
    best_gains = np.full(len(starts), -np.inf)
    assignments = block.classes.copy()
    for target in range(1, len(sums)):
        gains = np.add.reduceat(
            _x_log_x_delta(sums[target, cells % width], cells // width)[cell_indices],
            starts,
        )
        gains -= 2 * _x_log_x_delta(class_counts[target], totals)[total_indices]
        np.copyto(gains, current_gains, where=block.classes == target)
        assignments[gains > best_gains] = target
        np.maximum(best_gains, gains, out=best_gains)
    return np.where(block.classes == BOUNDARY, BOUNDARY, assignments)


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _log_likelihood(sums: np.ndarray) -> np.ndarray:
    """Return the log-likelihood of the left and right context classes, given a class with these counts."""
    return _x_log_x(sums).sum(axis=-1) - 2 * _x_log_x(sums.sum(axis=-1) / 2)


def _x_log_x_delta(counts: np.ndarray, increments: np.ndarray) -> np.ndarray:
    return _x_log_x(counts + increments) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
