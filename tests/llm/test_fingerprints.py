import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from roadwatch.llm import fingerprints
from roadwatch.llm.fingerprints import (
    ENTROPY_CLASSES,
    MIN_POPULARITY,
    WEAK_ENTROPY,
    WINDOW,
    digest_texts,
    fingerprint_similarity,
    fingerprint_texts,
    learn_entropy_ranks,
    digest_similarity,
    select_features,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_document,
    documents,
    generate_text,
    with_conflicting_columns,
)

RARITY_RANKS = random.Random(0).sample(range(ENTROPY_CLASSES), ENTROPY_CLASSES)


def entropy_classes(text: bytes) -> list[int]:
    byte_counts = (
        Counter(text[offset : offset + WINDOW]).values()
        for offset in range(len(text) - WINDOW + 1)
    )
    entropies = (
        -sum(count / WINDOW * math.log(count / WINDOW, WINDOW) for count in counts)
        for counts in byte_counts
    )
    return [math.ceil(1000 * entropy - 1e-9) for entropy in entropies]


def reference_features(text: bytes) -> list[bytes]:
    ranks = {
        offset: RARITY_RANKS[entropy]
        for offset, entropy in enumerate(entropy_classes(text))
        if entropy > WEAK_ENTROPY
    }
    windows = (
        [offset for offset in range(start, start + WINDOW) if offset in ranks]
        for start in range(-WINDOW, len(text))
    )
    popularity = Counter(min(offsets, key=ranks.get) for offsets in windows if offsets)
    return [
        text[offset : offset + WINDOW]
        for offset in sorted(popularity)
        if popularity[offset] >= MIN_POPULARITY
    ]


def text_similarity(left: str, right: str) -> float:
    return digest_similarity(
        *digest_texts([left.encode(), right.encode()], RARITY_RANKS)
    )


@pytest.mark.parametrize("block", [128, 1 << 16])
def test_features_match_reference_regardless_of_block_size(monkeypatch, block):
    monkeypatch.setattr(fingerprints, "_BLOCK", block)
    texts = [
        b"",
        b"a" * 90,
        *(
            generate_text(size, 200, "de").encode()[:size]
            for size in (31, 32, 33, 64, 700, 1100)
        ),
        b"",
    ]
    assert list(select_features(texts, RARITY_RANKS)) == [
        reference_features(text) for text in texts
    ]


@pytest.mark.parametrize("length", [150, 5000])
def test_similarity_reflects_text_overlap_regardless_of_position(length):
    first, second, other = (generate_text(seed, length) for seed in range(3))
    assert text_similarity(first, first) == 1
    assert text_similarity(first + second, second + first) > 0.85
    assert (
        0.35
        < text_similarity(first + second, other + first)
        == text_similarity(other + first, first + second)
        < 0.65
    )
    assert text_similarity(first, other) < 0.02
    assert text_similarity("", first) == text_similarity("a", "b") == 0


def test_entropy_classes_are_ranked_by_corpus_frequency(spark):
    texts = [generate_text(seed) for seed in range(6)]
    counts = Counter(
        entropy for text in texts for entropy in entropy_classes(text.encode())
    )
    ranks = learn_entropy_ranks(
        documents(spark, [make_document(1, text) for text in [*texts, None]])
    )
    counts_by_rank = [
        counts[entropy] for entropy in np.argsort(ranks) if entropy > WEAK_ENTROPY
    ]
    assert counts_by_rank == sorted(counts_by_rank)


def test_edge_case_fingerprints_depend_only_on_text(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS), "fingerprint", "near_half"
    )
    docs_with_half = docs.withColumn("half", expr("left(text, length(text) DIV 2)"))
    result = fingerprint_texts(docs_with_half, RARITY_RANKS, compare_with=["half"])
    rows = result.withColumn(
        "stored", fingerprint_similarity(col("fingerprint"), col("half_fingerprint"))
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCS)
    assert len({row.fingerprint for row in rows}) == len(
        {row.text or "" for row in rows}
    )
    for row in rows:
        assert (
            row.near_half
            == row.stored
            == text_similarity(row.text or "", row.half or "")
        )


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert fingerprint_texts(empty_df, learn_entropy_ranks(empty_df)).collect() == []
