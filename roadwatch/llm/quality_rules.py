"""Quality filters that reject texts that do not resemble any language in the corpus.

Each language has two reference distributions: one over character classes, and one over its most frequent words
plus an "other" bucket. The first detects all-caps text and markup; the second detects keyword lists and repeated
words. Both are compared by Jensen-Shannon distance, with thresholds relaxed for sampling noise in short texts.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from roadwatch.llm.tables import collect_at_most
from roadwatch.llm.text_statistics import (
    CHARACTER_CLASSES,
    character_histogram,
    count_duplicate_lines,
    count_repeated_words,
)
from roadwatch.llm.texts import (
    chunk_slices,
    tokenize_lowercase,
    measure_texts,
    configure_arrow_batch_size,
    text_bytes,
    text_hash,
)
from roadwatch.scaling.reuse import prepare_lookup_table

# Cardinality limit for the language column, since every task holds all references in memory.
MAX_LANGUAGES = 500

# Fixed-point weight of one text in a reference. Integer weights make sums independent of aggregation order.
_WEIGHT_PER_TEXT = 1 << 26

_CHARACTER, _WORD, _ALL_WORDS = range(3)

_VERDICT_TYPE = pa.struct(
    [
        *(
            (name, pa.int64())
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        ("base_failed", pa.bool_()),
        ("kept", pa.bool_()),
        ("reason", pa.string()),
        ("reference", pa.string()),
        ("character_distance", pa.float64()),
        ("word_distance", pa.float64()),
    ]
)
VERDICT_COLUMNS = tuple(field.name for field in _VERDICT_TYPE)


@dataclass(frozen=True)
class LanguageReference:
    """The mean relative frequency of each character class and common word across a language's texts."""

    language: str | None
    characters: tuple[float, ...]
    common_words: dict[bytes, float]


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The maximum distances apply to long texts; ``noise_allowance`` relaxes them for shorter ones.

    The word distance threshold for a language is not relaxed if the text contains none of its common words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.25
    max_word_distance: float = 0.25
    noise_allowance: float = 2.0
    min_characters_to_compare: int = 200
    min_words_to_compare: int = 50


def learn_references(
    docs: DataFrame,
    language_col: str = "lang",
    n_common_words: int = 16,
    min_words: int = 20,
    min_texts: int = 10,
) -> list[LanguageReference]:
    """Build each language's reference distributions from its texts with at least ``min_words`` words.

    Distinct texts are weighted equally, so very long or heavily duplicated texts cannot skew a reference.
    A language needs at least ``min_texts`` eligible texts. Rows with a null language form a fallback reference,
    used only if no other language qualifies.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col(language_col).cast("string").alias("language"),
        text_bytes().alias("text"),
        text_hash().alias("text_hash"),
    )
    hash_counts = texts.groupBy("text_hash").agg(F.count("*").alias("copies"))
    texts = texts.join(
        prepare_lookup_table(hash_counts.where("copies > 1")), "text_hash", "left"
    ).fillna({"copies": 1})

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"]):
                yield from _compute_weighted_counts(batch[row_slice], min_words)

    partial_counts = texts.mapInArrow(
        aggregate_batches, "language string, kind long, item binary, votes long"
    )
    totals = partial_counts.groupBy("language", "kind", "item").agg(
        F.sum("votes").alias("votes")
    )
    rank = row_number().over(
        Window.partitionBy("language", "kind").orderBy(desc("votes"), "item")
    )
    max_rank = max(n_common_words, len(CHARACTER_CLASSES))
    top_items = totals.withColumn("place", rank).where(col("place") <= max_rank)

    counts_by_language: dict[str | None, list[dict[bytes, int]]] = {}
    for row in collect_at_most(
        top_items,
        MAX_LANGUAGES * (2 * max_rank + 1),
        "entries in the language references",
    ):
        if row.kind != _WORD or row.place <= n_common_words:
            counts_by_language.setdefault(row.language, [{}, {}, {}])[row.kind][
                bytes(row.item)
            ] = row.votes
    references = [
        _build_reference(language, *counts_by_language[language])
        for language in sorted(counts_by_language, key=str)
        if round(counts_by_language[language][_ALL_WORDS][b""] / _WEIGHT_PER_TEXT)
        >= min_texts
    ]
    return [
        reference for reference in references if reference.language is not None
    ] or references


def apply_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Evaluate each document using only its text and add the ``VERDICT_COLUMNS``.

    - ``n_words``: number of words.
    - ``word_chars``: number of code points in words.
    - ``n_symbols``: number of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: number of lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words within a repeated 8-gram.
    - ``base_failed``: whether the text is too short (including null or empty) or too repetitive.
    - ``kept``: true unless the text fails the base checks or is too far from every reference. A missing or
      incorrect language label does not affect the result.
    - ``reason``: the rule that rejected the text.
    - ``reference``: language of the nearest reference. Ties go to the earlier reference.
    - ``character_distance``, ``word_distance``: distances to that reference. Each is null if the text is too
      short for that comparison or there are no references.
    """
    return docs.withColumns(
        measure_texts(_QualityEvaluator(references, rules).verdict, _VERDICT_TYPE)
    )


def jensen_shannon_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the Jensen-Shannon distance along the last axis: 0 for identical distributions, 1 for disjoint ones."""
    divergence = _entropy((left + right) / 2) - (_entropy(left) + _entropy(right)) / 2
    return np.sqrt(np.maximum(divergence, 0))


def _entropy(probabilities: np.ndarray) -> np.ndarray:
    return -(probabilities * np.log2(np.maximum(probabilities, 1e-300))).sum(axis=-1)


def _compute_weighted_counts(
    batch: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield weighted counts per language, distributing each text's weight over its characters and words separately."""
    words, word_row_indices = tokenize_lowercase(batch["text"])
    word_counts = np.bincount(word_row_indices, minlength=len(batch))
    text_weights = np.where(
        word_counts >= min_words, _WEIGHT_PER_TEXT // batch["copies"].to_numpy(), 0
    )
    char_counts = np.array(
        [character_histogram(text) for text in batch["text"].to_pylist()]
    )
    char_weights = (
        text_weights[:, None]
        * char_counts
        // np.maximum(char_counts.sum(axis=1, keepdims=True), 1)
    )
    char_row_indices, class_indices = np.indices(char_counts.shape).reshape(2, -1)
    class_names = pa.array(CHARACTER_CLASSES, pa.binary())
    for kind, row_indices, items, weights in (
        (
            _CHARACTER,
            char_row_indices,
            class_names.take(class_indices),
            char_weights.ravel(),
        ),
        (
            _WORD,
            word_row_indices,
            words,
            text_weights[word_row_indices] // word_counts[word_row_indices],
        ),
        (_ALL_WORDS, np.arange(len(batch)), pa.repeat(b"", len(batch)), text_weights),
    ):
        weighted_items = pa.table(
            {
                "language": batch["language"].take(row_indices),
                "item": items,
                "votes": weights,
            }
        )
        sums = weighted_items.group_by(
            ["language", "item"], use_threads=False
        ).aggregate([("votes", "sum")])
        sums = sums.filter(pc.greater(sums["votes_sum"], 0))
        columns = [
            sums["language"],
            pa.repeat(kind, len(sums)),
            sums["item"],
            sums["votes_sum"],
        ]
        yield from pa.table(columns, ["language", "kind", "item", "votes"]).to_batches()


def _build_reference(
    language: str | None,
    char_counts: dict[bytes, int],
    word_counts: dict[bytes, int],
    word_totals: dict[bytes, int],
) -> LanguageReference:
    return LanguageReference(
        language,
        tuple(
            char_counts.get(name.encode(), 0) / sum(char_counts.values())
            for name in CHARACTER_CLASSES
        ),
        {word: count / word_totals[b""] for word, count in sorted(word_counts.items())},
    )


class _QualityEvaluator:
    """Apply quality rules to texts. References are stored as matrices, one row per language, to vectorise comparisons."""

    def __init__(
        self, references: Sequence[LanguageReference], rules: QualityRules
    ) -> None:
        self.rules = rules
        self.languages = [reference.language for reference in references]
        self.vocabulary = sorted(
            {word for reference in references for word in reference.common_words}
        )
        self.known = frozenset(self.vocabulary)
        self.characters = np.array([reference.characters for reference in references])
        word_freqs = np.array(
            [
                [reference.common_words.get(word, 0.0) for word in self.vocabulary]
                for reference in references
            ],
            ndmin=2,
        )
        self.is_common = word_freqs > 0
        self.words = self._with_rest(word_freqs)

    def verdict(self, text: bytes) -> tuple:
        words = text.split()
        histogram = character_histogram(text)
        char_counts = dict(zip(CHARACTER_CLASSES, histogram.tolist(), strict=True))
        word_chars = (
            sum(char_counts.values()) - char_counts["space"] - char_counts["line_break"]
        )
        n_repeat_words = count_repeated_words(words)
        base_reason = None
        if len(words) < self.rules.min_words:
            base_reason = "too_short"
        elif 100 * n_repeat_words > self.rules.max_repeat_percent * len(words):
            base_reason = "repetitive"
        distance_reason, *comparison = self._compare(text, histogram, len(words))
        reason = base_reason or distance_reason
        metrics = (
            len(words),
            word_chars,
            char_counts["symbol"],
            count_duplicate_lines(text)[0],
            n_repeat_words,
        )
        return *metrics, base_reason is not None, reason is None, reason, *comparison

    def _compare(self, text: bytes, histogram: np.ndarray, n_words: int) -> tuple:
        """Return the rejection reason (if any), language, character distance and word distance for the nearest reference."""
        rules, n_chars = self.rules, histogram.sum()
        if not self.languages or n_chars < max(rules.min_characters_to_compare, 1):
            return None, None, None, None
        char_distances = jensen_shannon_distance(histogram / n_chars, self.characters)
        char_ratios = char_distances / self._limit(
            rules.max_character_distance, len(histogram), n_chars
        )
        word_distances = [None] * len(self.languages)
        word_ratios = np.zeros(len(self.languages))
        if n_words >= max(rules.min_words_to_compare, 1):
            word_counts = Counter(filter(self.known.__contains__, text.lower().split()))
            word_freqs = (
                np.array([word_counts.get(word, 0) for word in self.vocabulary])
                / n_words
            )
            word_distances = jensen_shannon_distance(
                self._with_rest(word_freqs * self.is_common), self.words
            )
            relaxed_limits = self._limit(
                rules.max_word_distance, self.is_common.sum(axis=1) + 1, n_words
            )
            # Sampling noise can explain skewed frequencies of a language's common words, but not their total absence.
            word_ratios = word_distances / np.where(
                self.is_common @ word_freqs > 0, relaxed_limits, rules.max_word_distance
            )
        nearest = np.maximum(char_ratios, word_ratios).argmin()
        reason = None
        if char_ratios[nearest] > 1:
            reason = "unusual_characters"
        elif word_ratios[nearest] > 1:
            reason = "unusual_words"
        return (
            reason,
            self.languages[nearest],
            char_distances[nearest],
            word_distances[nearest],
        )

    def _limit(
        self, max_distance: float, n_bins: int | np.ndarray, sample_size: int
    ) -> np.ndarray:
        """Relax a distance threshold by the divergence expected from sampling noise at this sample size."""
        expected_divergence = (n_bins - 1) / (8 * np.log(2) * sample_size)
        return np.sqrt(
            max_distance**2 + self.rules.noise_allowance * expected_divergence
        )

    @staticmethod
    def _with_rest(word_freqs: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [word_freqs, 1 - word_freqs.sum(axis=1, keepdims=True)], axis=1
        )
