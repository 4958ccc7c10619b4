"""Text scoring with a class-based bigram language model (Brown et al., 1992).

    P(word | previous) = P(class of word | class of previous) * P(word | its class)

Tokens are the lowercased words followed by an end-of-text token. Each training word is clustered by its context.
An out-of-vocabulary (OOV) word has no training context, so it is assigned the class of its suffix bucket.

Every word has a class and an exact count, so the vocabulary grows with the corpus and remains a DataFrame. Tasks hold
a bounded in-memory lexicon of frequent words and only the rest are joined, which also keeps hot keys out of the shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    log10,
    monotonically_increasing_id,
    posexplode,
)

from roadwatch.llm.tables import stored
from roadwatch.llm.texts import (
    tokenize_lowercase,
    configure_arrow_batch_size,
    text_bytes,
)
from roadwatch.llm.word_bigrams import BOUNDARY, text_chunks, insert_boundary_tokens
from roadwatch.llm.word_classes import (
    Clustering,
    classes_for_unseen,
    build_vocabulary,
    cluster_words,
)

_SUFFIX_BYTES = 3
_SUFFIX_BUCKETS = 1021

# The lexicon excludes words above this length, and words that occur less than once per this many tokens.
_MAX_LEXICON_WORD_LENGTH = 64
_MAX_LEXICON_INVERSE_FREQUENCY = 10_000_000

_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, score double, path binary, other_words array<binary>"


@dataclass(frozen=True)
class Lexicon:
    """Lookup table sent to every task: counts and classes of frequent words, and the class of each suffix bucket."""

    words: pa.Array
    counts: np.ndarray
    classes: np.ndarray
    pool_classes: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's class and count. Words missing from the lexicon are treated as OOV."""
        indices = pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()
        classes = np.append(self.classes, 0)[indices]
        counts = np.append(self.counts, 0)[indices]
        classes[counts == 0] = self.pool_classes[
            _suffix_buckets(words.filter(counts == 0))
        ]
        return classes, counts


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``vocabulary`` has columns ``(word, count, class)`` and excludes the end-of-text token.

    ``log_steps[a, b]`` is log10(P(class b | class a) / emission denominator of b). A token's log10
    probability is that value plus ``log10(count + smoothing)``.
    """

    vocabulary: DataFrame
    lexicon: Lexicon
    log_steps: np.ndarray
    smoothing: float
    train_texts: int
    train_tokens: int
    distinct_tokens: int

    def word_classes(self, words: list[str]) -> list[int]:
        lookup_keys = [word.encode().lower() for word in words]
        class_by_word = {
            bytes(row.word): row["class"]
            for row in self.vocabulary.where(col("word").isin(lookup_keys)).collect()
        }
        fallback_classes, _ = self.lexicon.look_up(pa.array(lookup_keys, pa.binary()))
        return list(map(class_by_word.get, lookup_keys, fallback_classes.tolist()))


def train_class_model(
    docs: DataFrame,
    classes: int = 32,
    sweeps: int = 5,
    held_words: int = 300_000,
    smoothing: float = 0.5,
) -> ClassModel:
    """Count all tokens and bigrams, including those in duplicate rows, and cluster the words into ``classes``.

    ``held_words`` caps the lexicon to bound task memory and doesn't affect scores. Empty input gives a uniform model.
    """
    if classes < 1 or smoothing <= 0 or held_words < 0:
        raise ValueError(
            "the model needs a class, positive smoothing, and held_words of at least 0"
        )
    configure_arrow_batch_size(docs.sparkSession)
    clustering = cluster_words(
        docs.select(text_bytes().alias("text")), classes + 1, sweeps
    )
    bucket_classes = classes_for_unseen(clustering, _suffix_buckets, _SUFFIX_BUCKETS)
    vocabulary = stored(build_vocabulary(clustering))
    class_sizes = np.zeros(classes + 1, np.int64)
    for word_class, size in vocabulary.groupBy("class").count().collect():
        class_sizes[word_class] = size
    num_docs = int(clustering.transitions[BOUNDARY].sum())
    vocab_size = int(class_sizes.sum())
    num_words = int(clustering.transitions.sum()) - num_docs

    frequent_words = vocabulary.where(
        f"count > {num_words // _MAX_LEXICON_INVERSE_FREQUENCY} AND length(word) <= {_MAX_LEXICON_WORD_LENGTH}"
    )
    top_words = (
        frequent_words.orderBy(desc("count"), "word").limit(held_words).toArrow()
    )
    lexicon = Lexicon(
        top_words["word"].combine_chunks(),
        top_words["count"].to_numpy(),
        top_words["class"].to_numpy(),
        bucket_classes,
    )

    # Each class emits its words, plus an OOV token if it has a suffix bucket. The boundary class emits end-of-text.
    num_outcomes = class_sizes + np.isin(
        np.arange(classes + 1), [BOUNDARY, *bucket_classes]
    )
    log_transitions = _smoothed_log_probs(clustering, num_outcomes, smoothing)
    totals = num_docs, num_words + num_docs, vocab_size + (num_docs > 0)
    return ClassModel(vocabulary, lexicon, log_transitions, smoothing, *totals)


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Score each document, returning one row per input row with only ``doc_id`` and these columns:

    - ``n_tokens``, the words plus end-of-text (1 for a null or empty text), and ``n_known``, those seen in training;
    - ``score``, the log10 probability of the text, and ``perplexity`` per token;
    - ``base_score``, the baseline log10 probability under a unigram model with add-one smoothing.
    """
    # The model holds a DataFrame and can't be pickled, so the UDFs capture only the fields they need.
    lexicon = model.lexicon
    log_transitions = model.log_steps
    smoothing = model.smoothing
    end_token_count = model.train_texts
    class_dtype = np.min_scalar_type(-len(log_transitions))

    def score_emissions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score the emissions, treating lexicon misses as OOV and listing them in ``other_words``.

        The ``path`` column holds the class of every token, negated for lexicon misses.
        """
        for chunk in text_chunks(batches):
            words, doc_indices = tokenize_lowercase(chunk["text"])
            classes, word_counts = lexicon.look_up(words)
            class_seq = insert_boundary_tokens(
                np.where(word_counts > 0, classes, -classes),
                doc_indices,
                len(chunk),
                BOUNDARY,
            )[1:]
            counts = insert_boundary_tokens(
                word_counts, doc_indices, len(chunk), end_token_count
            )[1:]
            lengths = np.bincount(doc_indices, minlength=len(chunk)) + 1
            token_stats = counts > 0, np.log10(counts + 1), np.log10(counts + smoothing)
            doc_totals = [
                np.add.reduceat(values, np.cumsum(lengths) - lengths)
                for values in token_stats
            ]
            offsets = np.searchsorted(
                doc_indices[word_counts == 0], np.arange(len(chunk) + 1)
            )
            lexicon_misses = pa.ListArray.from_arrays(
                offsets, words.filter(word_counts == 0)
            )
            packed_seqs = [
                seq.tobytes()
                for seq in np.split(
                    class_seq.astype(class_dtype), np.cumsum(lengths)[:-1]
                )
            ]
            column_names = [
                "doc_id",
                "n_tokens",
                "n_known",
                "log_counts",
                "score",
                "path",
                "other_words",
            ]
            yield pa.record_batch(
                [chunk["doc_id"], lengths, *doc_totals, packed_seqs, lexicon_misses],
                column_names,
            )

    def score_transitions(packed_seqs: pa.Array, class_updates: pa.Array) -> pa.Array:
        """Score the transitions after correcting the classes of lexicon misses found in the full vocabulary."""
        class_seq = np.frombuffer(b"".join(packed_seqs.to_pylist()), class_dtype)
        lengths = pc.binary_length(packed_seqs).to_numpy() // class_seq.itemsize
        doc_starts = np.cumsum(lengths) - lengths
        miss_indices = np.flatnonzero(class_seq < 0)
        class_seq = np.abs(class_seq)
        miss_offsets, classes = np.divmod(
            class_updates.flatten().to_numpy(), len(log_transitions)
        )
        update_counts = pc.list_value_length(class_updates).fill_null(0).to_numpy()
        class_seq[
            miss_indices[
                np.repeat(np.searchsorted(miss_indices, doc_starts), update_counts)
                + miss_offsets
            ]
        ] = classes
        return pa.array(
            np.add.reduceat(
                log_transitions[np.roll(class_seq, 1), class_seq], doc_starts
            )
        )

    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    partial_scores = texts.mapInArrow(score_emissions, _PARTIAL_SCORES_SCHEMA)
    partial_scores = stored(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    vocab_matches = partial_scores.select(
        "row", posexplode("other_words").alias("place", "word")
    ).join(model.vocabulary, "word")
    corrections = vocab_matches.groupBy("row").agg(
        count("*").alias("more_known"),
        F.sum(log10(col("count") + 1)).alias("more_log_counts"),
        F.sum(log10(col("count") / smoothing + 1)).alias("more_score"),
        collect_list(
            col("place").cast("long") * len(log_transitions) + col("class")
        ).alias("amendments"),
    )
    transition_score = arrow_udf(score_transitions, "double")("path", "amendments")
    log_counts = col("log_counts") + col("more_log_counts")
    score = col("score") + col("more_score") + transition_score
    log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
    return (
        partial_scores.join(corrections, "row", "left")
        .fillna(0, corrections.columns)
        .select(
            "doc_id",
            "n_tokens",
            (col("n_known") + col("more_known")).alias("n_known"),
            (log_counts - col("n_tokens") * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        )
    )


def _suffix_buckets(words: pa.Array) -> np.ndarray:
    """Hash each word's trailing bytes to a suffix bucket. Short words are left-padded with their first byte."""
    end_offsets = np.cumsum(lengths := pc.binary_length(words).to_numpy())
    word_bytes = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b"")[
        0
    ].as_py()
    # The padding byte keeps the index in bounds when the last word is empty.
    data = np.frombuffer(word_bytes + b" ", np.uint8)
    suffix_codes = np.zeros(len(words), np.int32)
    for offset in range(1, _SUFFIX_BYTES + 1):
        suffix_codes = (
            suffix_codes * 256 + data[end_offsets - np.minimum(offset, lengths)]
        )
    return suffix_codes % _SUFFIX_BUCKETS


def _smoothed_log_probs(
    clustering: Clustering, num_outcomes: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute ``ClassModel.log_steps``, smoothing transitions towards the class prior and emissions additively."""
    class_counts = clustering.transitions.sum(axis=1)
    emission_totals = class_counts + smoothing * num_outcomes
    prior = len(class_counts) * emission_totals / emission_totals.sum()
    transition_probs = (clustering.transitions + prior) / (
        class_counts + len(class_counts)
    )[:, None]
    return np.log10(
        np.divide(
            transition_probs,
            emission_totals,
            out=np.ones_like(transition_probs),
            where=num_outcomes > 0,
        )
    )
