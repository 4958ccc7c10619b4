import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from roadwatch.llm.class_lm import score_texts, train_class_model
from roadwatch.llm.queries import language_model_scores
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_DOCS,
    make_document,
    documents,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import to_multiset

END = ""
TRAINING_DOCS = [
    *EDGE_CASE_DOCS,
    *(
        make_document(seed, generate_text(seed, 60, language))
        for language in LANGUAGES
        for seed in range(10, 25)
    ),
]
UNSEEN_DOCS = [
    make_document(1, generate_text(99, 80, "de")),
    make_document(2, "NEVER seen </s> " + "x" * 500),
]


def reference_tokens(text):
    return [*split_lowercase_words(text), END]


def test_scores_match_reference_model_with_small_in_memory_vocabulary(spark):
    model = train_class_model(
        documents(spark, TRAINING_DOCS), classes=5, sweeps=2, held_words=60
    )
    token_counts = Counter(
        token for row in TRAINING_DOCS for token in reference_tokens(row[1])
    )
    assert (model.train_tokens, model.distinct_tokens) == (
        token_counts.total(),
        len(token_counts),
    )

    words = sorted(
        {
            word
            for row in TRAINING_DOCS + UNSEEN_DOCS
            for word in split_lowercase_words(row[1])
        }
    )
    class_by_token = {
        END: 0,
        **dict(zip(words, model.word_classes(words), strict=True)),
    }
    transition_counts = Counter(
        pairwise(
            class_by_token[token]
            for token in [
                END,
                *(t for row in TRAINING_DOCS for t in reference_tokens(row[1])),
            ]
        )
    )
    class_counts = Counter()
    class_mass = Counter(dict.fromkeys(model.lexicon.pool_classes.tolist(), 0.5))
    for token, count in token_counts.items():
        class_counts[class_by_token[token]] += count
        class_mass[class_by_token[token]] += count + 0.5

    def probability(prev_token, token):
        prev_class = class_by_token[prev_token]
        token_class = class_by_token[token]
        transition_prob = (
            transition_counts[prev_class, token_class]
            + 6 * class_mass[token_class] / class_mass.total()
        ) / (class_counts[prev_class] + 6)
        return transition_prob * (token_counts[token] + 0.5) / class_mass[token_class]

    def build_expected_row(doc_id, text, *_):
        tokens = reference_tokens(text)
        smoothed_total = token_counts.total() + len(token_counts) + 1
        base_score = math.fsum(
            math.log10((token_counts[token] + 1) / smoothed_total) for token in tokens
        )
        score = math.fsum(
            math.log10(probability(*bigram)) for bigram in pairwise([END, *tokens])
        )
        return (
            doc_id,
            len(tokens),
            sum(token in token_counts for token in tokens),
            base_score,
            score,
        )

    assert 0.999 < sum(probability("the", token) for token in token_counts) < 1
    docs = with_conflicting_columns(
        documents(spark, TRAINING_DOCS + UNSEEN_DOCS), "row", "score", "word"
    )
    assert to_multiset(score_texts(docs, model).drop("perplexity")) == to_multiset(
        build_expected_row(*row) for row in TRAINING_DOCS + UNSEEN_DOCS
    )


def test_exchange_clustering_recovers_parts_of_speech_in_toy_grammar(spark):
    parts_of_speech = [
        ["a", "the", "one"],
        ["cat", "dog", "hen", "fox"],
        ["runs", "sits", "eats"],
    ]
    rng = random.Random(1)
    rows = [
        make_document(
            doc_id, " ".join(rng.choice(words) for words in parts_of_speech * 10)
        )
        for doc_id in range(40)
    ]
    model = train_class_model(documents(spark, rows), classes=3)
    assert sorted(
        sorted(set(model.word_classes(words))) for words in parts_of_speech
    ) == [[1], [2], [3]]
    sentences = documents(
        spark, [make_document(1, "the fox sits"), make_document(2, "sits fox the")]
    )
    grammatical, ungrammatical = sorted(score_texts(sentences, model).collect())
    assert grammatical.base_score == pytest.approx(ungrammatical.base_score)
    assert grammatical.perplexity * 10 < ungrammatical.perplexity


def test_rare_words_with_same_suffix_are_clustered_by_context(spark):
    nouns, verbs = ([f"{prefix}{i}ing" for i in range(4000)] for prefix in "nv")
    texts = [
        f"the {noun} will {verb}" for noun, verb in zip(nouns, verbs, strict=True)
    ] * 3
    model = train_class_model(
        documents(spark, [make_document(*row) for row in enumerate(texts)]), classes=4
    )
    assert not set(model.word_classes(nouns[::40])) & set(
        model.word_classes(verbs[::40])
    )


def test_classes_are_independent_of_partitioning_and_in_memory_vocabulary_size(
    spark, monkeypatch
):
    docs = documents(spark, TRAINING_DOCS)
    baseline_model = train_class_model(docs, classes=5, sweeps=2)
    monkeypatch.setattr("roadwatch.llm.word_bigrams._TOKENS_PER_BLOCK", 1000)
    repartitioned_model = train_class_model(
        docs.repartition(7), classes=5, sweeps=2, held_words=0
    )
    assert sorted(baseline_model.vocabulary.collect()) == sorted(
        repartitioned_model.vocabulary.collect()
    )
    assert to_multiset(
        score_texts(docs, baseline_model).drop("perplexity")
    ) == to_multiset(score_texts(docs, repartitioned_model).drop("perplexity"))


def test_model_trained_on_empty_corpus_can_score_texts(spark):
    model = train_class_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    (row,) = score_texts(
        documents(spark, [make_document(1, "two words")]), model
    ).collect()
    assert row[:4] == (1, 3, 0, 0.0)
    assert row.perplexity == pytest.approx(33)


def test_outperforms_unigram_baseline_on_held_out_texts(spark, recordings):
    rows = (
        language_model_scores(spark, recordings / "sf0.01").where("held_out").collect()
    )
    assert np.mean([row.score > row.base_score for row in rows]) > 0.8
