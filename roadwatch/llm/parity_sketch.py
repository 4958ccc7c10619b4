"""Parity sketches of shingle sets, and two lossless candidate filters for a Jaccard similarity threshold.

Each shingle toggles the bit it hashes to. Shingles common to two sets cancel out, so the Hamming distance between
their sketches is a lower bound on the size of their symmetric difference, which the threshold limits to some k.

- Pigeonhole filter: if sketches are split into more than k blocks, similar sets must match on at least one block,
  so candidates can be found with an equi-join. The sketch has one bit per 64-bit hash value to avoid accidental
  matches, and each block is represented by the XOR of the positions of its set bits.
- Hamming distance filter: the bound still holds after XOR-folding a sketch to a few bits per shingle. This costs
  a few machine words per pair and prunes nearly all false positives before the exact comparison.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from roadwatch.llm.texts import mix64, window_hashes

_FIRST_BAND = 4

# Extra blocks beyond the pigeonhole minimum, so that small sets rely less on empty blocks.
_EXTRA_BLOCKS = 64


class Signatures(NamedTuple):
    """A set's block signatures in one size band. Up to ``spare`` can be dropped without missing a match."""

    band: int
    values: np.ndarray
    spare: int


@dataclass(frozen=True)
class Similarity:
    """Match texts whose ``shingle_words``-word shingles have a Jaccard similarity of at least ``percent`` percent."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError("shingles need a word, and percent must be from 1 to 100")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, deduplicated hashes of the text's lowercase shingles.

        A text with fewer than ``shingle_words`` words produces one shingle. A blank text produces none.
        """
        words = text.lower().split()
        hashes = np.sort(
            window_hashes(words, max(1, min(self.shingle_words, len(words))))
        )
        return hashes[run_starts(hashes)]

    def largest_partner(self, size: int) -> int:
        return size * 100 // self.percent

    def max_difference(
        self, size: int, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def signatures(self, shingles: np.ndarray) -> Iterator[Signatures]:
        """Yield block signatures for the set's size band and each lower band that could contain a match.

        Band b covers sizes up to 2**b.
        """
        size = len(shingles)
        if not size:
            return
        min_match_size = -(-size * self.percent // 100)
        min_band, own_band = (
            max(_FIRST_BAND, (n - 1).bit_length()) for n in (min_match_size, size)
        )
        for band in range(min_band, own_band + 1):
            n_required = (
                self.max_difference(
                    size, self.largest_partner(size) if band == own_band else 2**band
                )
                + 1
            )
            n_blocks = (
                self.max_difference(2**band, self.largest_partner(2**band)) * 3 // 2
                + _EXTRA_BLOCKS
            )
            block_ids = ((shingles >> 32) * np.uint64(n_blocks)) >> 32
            starts = run_starts(block_ids)
            blocks = block_ids[starts]
            parities = np.bitwise_xor.reduceat(shingles, starts)
            if len(blocks) < n_required:
                # Empty blocks match many sets, so pad with only the first few needed to reach the required count.
                empty = np.setdiff1d(np.arange(n_blocks, dtype=np.uint64), blocks)[
                    : n_required - len(blocks)
                ]
                blocks = np.concatenate([blocks, empty])
                parities = np.concatenate([parities, np.zeros_like(empty)])
            values = mix64(parities + (blocks << 8) + np.uint64(band)).view(np.int64)
            yield Signatures(band, values, len(values) - n_required)

    def spanning_links(
        self, sets: Sequence[np.ndarray], labels: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Return the edges ``(i, j, jaccard)`` of a spanning forest of the similarity graph.

        ``sets`` must be sorted by size. Sets with equal ``labels`` are already in the same connected component
        and are not compared. Labels are merged in place.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        sketches = folded_sketches(
            sets, bits=64 << (int(sizes.mean()) // 8).bit_length()
        )
        edges = []
        for i, end in enumerate(
            np.searchsorted(sizes, self.largest_partner(sizes), side="right")
        ):
            candidates = i + 1 + np.flatnonzero(labels[i + 1 : end] != labels[i])
            distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(axis=1)
            for j in candidates[
                distances <= self.max_difference(sizes[i], sizes[candidates])
            ].tolist():
                if labels[j] == labels[i]:
                    continue
                intersection_size = len(
                    np.intersect1d(sets[i], sets[j], assume_unique=True)
                )
                union_size = len(sets[i]) + len(sets[j]) - intersection_size
                if 100 * intersection_size >= self.percent * union_size:
                    labels[labels == labels[j]] = labels[i]
                    edges.append((i, j, intersection_size / union_size))
        return edges


def folded_sketches(sets: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Return each set's XOR-folded parity sketch as a row of 64-bit words. ``bits`` must be a power of two."""
    bucket_counts = (
        np.bincount(shingles.view(np.int64) & (bits - 1), minlength=bits)
        for shingles in sets
    )
    return np.array(
        [np.packbits(counts.astype(np.uint8) & 1) for counts in bucket_counts]
    ).view(np.uint64)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)
