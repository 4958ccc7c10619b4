import random
from itertools import combinations

import numpy as np
import pytest

from roadwatch.llm.jaccard_candidates import find_candidates
from roadwatch.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_join,
    with_components,
)
from roadwatch.llm.parity_sketch import Similarity, folded_sketches
from roadwatch.llm.texts import text_bytes, text_hash
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_document,
    documents,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import to_multiset


def shingle_set(text, shingle_size=5):
    words = split_lowercase_words(text)
    return (
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def brute_force_components(rows, similarity=Similarity()):
    shingle_sets = [shingle_set(row[1], similarity.shingle_words) for row in rows]
    components = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= similarity.percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    component_ids = (
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    )
    return [
        (row[0], len(shingles), component_id)
        for row, shingles, component_id in zip(
            rows, shingle_sets, component_ids, strict=True
        )
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"edit{rng.randrange(3)}"]
    return words


def make_near_duplicate_docs(seed):
    """Generate clusters near the threshold, a chain of cumulative edits, prefixes across size bands, and very short texts."""
    rng, texts = random.Random(seed), []
    for cluster_id, (length, cluster_size, max_edits) in enumerate(
        [(100, 90, 5), (68, 25, 3), (20, 15, 1), (520, 12, 20)]
    ):
        texts += [
            apply_random_edits(
                rng,
                generate_text(50 + cluster_id, length).split(),
                rng.randint(0, max_edits),
            )
            for _ in range(cluster_size)
        ]
    revision = generate_text(60, 90).split()
    texts += [revision := apply_random_edits(rng, revision, 2) for _ in range(30)]
    texts += [
        generate_text(61, 400).split()[:length]
        for length in (1, 2, 4, 5, 7, 8, 20, 25, 52, 68, 132, 174, 260, 346)
    ]
    rng.shuffle(texts)
    return [
        make_document(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("seed", "similarity", "part_size"),
    [(1, Similarity(), 512), (2, Similarity(), 6), (3, Similarity(3, 45), 16)],
)
def test_components_match_brute_force(spark, seed, similarity, part_size):
    rows = make_near_duplicate_docs(seed)
    docs = documents(spark, rows)
    duplicates = jaccard_join(docs, similarity, part_size)
    assert to_multiset(
        with_components(docs, duplicates).select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(brute_force_components(rows, similarity))
    for doc_id, other_id, jaccard in duplicates.links.collect():
        left, right = (
            shingle_set(rows[index][1], similarity.shingle_words)
            for index in (doc_id, other_id)
        )
        assert (
            jaccard == len(left & right) / len(left | right) >= similarity.percent / 100
        )


def test_labels_and_deduplicates_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_DOCS,
        make_document(1, generate_text(5, 59_000)),
        make_document(2, generate_text(2).upper()),
        make_document(3, "Één\xa0woord"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "node", "component", "identity", "n_shingles", "label"
    )
    duplicates = jaccard_join(docs)
    labelled_df = with_components(docs, duplicates).select(
        "doc_id", "n_shingles", "component_id", "node", "component"
    )
    assert to_multiset(labelled_df) == to_multiset(
        (*row, "carried", "carried") for row in brute_force_components(rows)
    )
    expected_ids = [9001, 9002, 9003, None, 9004, 9005, 9006, 9006, -(2**62), 2, 3]
    assert to_multiset(
        drop_near_duplicates(docs, duplicates).select("doc_id", "identity")
    ) == to_multiset((doc_id, "carried") for doc_id in expected_ids)


def test_shared_boilerplate_produces_no_candidates(spark):
    docs = documents(
        spark,
        [
            make_document(seed, f"{generate_text(0, 50)} {generate_text(seed, 100)}")
            for seed in range(1, 300)
        ],
    )
    texts = docs.select(text_hash().alias("node"), text_bytes().alias("text"))
    assert find_candidates(texts, 1, Similarity()).groups.count() == 0


@pytest.mark.parametrize("percent", [30, 75, 100])
@pytest.mark.parametrize(
    "hash_bits", [64, 58], ids=["even hashes", "hashes crowded into few blocks"]
)
def test_sets_exactly_at_threshold_pass_sketch_and_signature_filters(
    percent, hash_bits
):
    similarity = Similarity(percent=percent)
    rng = np.random.default_rng(1)
    for size in [*range(1, 70), 127, 128, 129, 1024, 1025]:
        larger = np.sort(
            rng.integers(
                2**hash_bits, size=similarity.largest_partner(size), dtype=np.uint64
            )
        )
        smaller = np.sort(rng.choice(larger, size, replace=False))
        sketches = folded_sketches([smaller, larger], 256)
        assert np.bitwise_count(
            sketches[0] ^ sketches[1]
        ).sum() <= similarity.max_difference(size, len(larger))

        *_, smaller_sig = similarity.signatures(smaller)
        (larger_sig,) = (
            sig for sig in similarity.signatures(larger) if sig.band == smaller_sig.band
        )
        assert len(np.intersect1d(smaller_sig.values, larger_sig.values)) > max(
            smaller_sig.spare, larger_sig.spare
        )
