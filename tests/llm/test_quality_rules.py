import random
import re
from collections import Counter

import numpy as np
import pytest

from roadwatch.llm.quality_rules import (
    apply_quality_rules,
    jensen_shannon_distance,
    learn_references,
)
from roadwatch.llm.queries import quality_verdicts, read_corpus_table
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_DOCS,
    make_document,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

CLEAN_DOCS = [
    make_document(seed, generate_text(seed, 150, language), language)
    for language in LANGUAGES
    for seed in range(100, 130)
]

# Synthetic low-quality texts.
ALL_CAPS_TEXT = generate_text(1).upper().replace(" ", "!! ")
KEYWORD_STUFFED_TEXT = " ".join(
    word for word in generate_text(2, 300).split() if len(word) > 5
)


@pytest.fixture(scope="module")
def references(spark):
    return learn_references(
        with_conflicting_columns(
            documents(spark, CLEAN_DOCS + EDGE_CASE_DOCS), "copies", "language"
        )
    )


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def get_rejection_reasons(spark, references, *texts):
    rows = [make_document(doc_id, text, None) for doc_id, text in enumerate(texts)]
    return [
        row.reason
        for row in sorted(
            apply_quality_rules(documents(spark, rows), references).collect()
        )
    ]


def test_base_metrics_match_reference_implementation(spark, references):
    rng = random.Random(1)
    noise = [
        "".join(rng.choices(["a ", "é\n", "#\r\n", "\n", " "], [9, 2, 1, 1, 1], k=size))
        for size in range(120)
    ]
    docs = documents(
        spark, [*EDGE_CASE_DOCS, *(make_document(1, text) for text in noise)]
    )
    rows = apply_quality_rules(
        with_conflicting_columns(docs, "kept", "n_words"), references
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) + len(noise)
    for row in rows:
        metrics = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
            row.base_failed,
        )
        assert metrics == reference_quality_metrics(row.text)
        assert not (row.kept and row.base_failed)


def test_base_rule_thresholds(spark):
    words = [f"w{i}" for i in range(51)]
    texts = words[:19], words[:20], words + words[:9], words[:50] + words[:9]
    assert get_rejection_reasons(spark, [], *map(" ".join, texts)) == [
        "too_short",
        None,
        None,
        "repetitive",
    ]


def test_rejects_only_low_quality_texts_without_language_label(spark, references):
    clean_texts = [
        generate_text(seed, length, language)
        for seed in range(5)
        for length in (20, 55, 3000)
        for language in LANGUAGES
    ]
    assert get_rejection_reasons(spark, references, *clean_texts) == [None] * len(
        clean_texts
    )
    assert get_rejection_reasons(
        spark, references, ALL_CAPS_TEXT, KEYWORD_STUFFED_TEXT
    ) == ["unusual_characters", "unusual_words"]


def test_keeps_text_too_short_to_compare(spark, references):
    assert get_rejection_reasons(
        spark, references, " ".join(KEYWORD_STUFFED_TEXT.split()[:49])
    ) == [None]


def test_rejects_text_without_common_words_once_long_enough_to_compare(spark):
    # Synthetic data: keyword lists, and languages where 16 common words make up 20% of the text.
    keywords = split_words(KEYWORD_STUFFED_TEXT.lower().replace(".", ""))
    common_words = {
        language: [language + letter for letter in "abcdefghijklmnop"]
        for language in ("en", "de")
    }
    rows = [
        make_document(
            seed,
            " ".join(
                [
                    *words,
                    *[
                        word
                        for word in generate_text(seed, 200).split()
                        if len(word) > 5
                    ][:64],
                ]
            ),
            language,
        )
        for language, words in common_words.items()
        for seed in range(20)
    ]
    references = learn_references(documents(spark, rows))
    keyword_texts = [" ".join(keywords[:length]) for length in (49, 50, 80, 110)]
    assert get_rejection_reasons(spark, references, *keyword_texts) == [
        None,
        *["unusual_words"] * 3,
    ]
    assert get_rejection_reasons(
        spark, references, " ".join(common_words["en"][:8] + keywords[:42])
    ) == [None]


def test_duplicates_and_large_texts_do_not_skew_references(spark):
    outliers = [make_document(1, ALL_CAPS_TEXT)] * 200 + [
        make_document(2, ALL_CAPS_TEXT * 500)
    ]
    references = learn_references(documents(spark, CLEAN_DOCS + outliers))
    assert get_rejection_reasons(
        spark, references, generate_text(9), ALL_CAPS_TEXT
    ) == [None, "unusual_characters"]


@pytest.mark.parametrize("broadcast_rows", [0, 10_000])
def test_references_count_each_duplicate_group_once(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr("roadwatch.scaling.reuse.MAX_BROADCAST_ROWS", broadcast_rows)
    english, german, spanish = (
        [
            make_document(seed, generate_text(seed, 24, language), language)
            for seed in range(num_docs)
        ]
        for language, num_docs in (("en", 1100), ("de", 12), ("es", 5))
    )
    baseline_refs = learn_references(documents(spark, english + german + spanish))
    refs_with_duplicates = learn_references(
        documents(spark, english * 3 + german + german[:4] + spanish * 2)
    )
    assert [reference.language for reference in refs_with_duplicates] == ["de", "en"]
    for actual, expected in zip(refs_with_duplicates, baseline_refs, strict=True):
        assert actual.characters == pytest.approx(expected.characters, abs=1e-5)
        assert sorted(actual.common_words.values()) == pytest.approx(
            sorted(expected.common_words.values()), abs=1e-5
        )


def test_jensen_shannon_distance():
    distributions = np.array([[1.0, 0.0], [0.5, 0.5], [0.0, 1.0]])
    assert jensen_shannon_distance(distributions[0], distributions) == pytest.approx(
        [0, 0.557923, 1]
    )


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        learn_references(empty_df) == apply_quality_rules(empty_df, []).collect() == []
    )


def test_verdicts_agree_with_held_out_labels(spark, recordings):
    data_dir = recordings / "sf0.01"
    rows = (
        quality_verdicts(spark, data_dir)
        .join(read_corpus_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    kept_by_label = {
        quality: [
            row.kept for row in rows if row.quality == quality and not row.base_failed
        ]
        for quality in (0, 1)
    }
    assert np.mean(kept_by_label[1]) > 0.99
    assert np.mean(kept_by_label[0]) < 0.1
