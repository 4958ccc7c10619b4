import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest

from roadwatch.llm.mixing import apply_mix, plan_mix, allocate_budget
from roadwatch.llm.queries import tiered_weights
from roadwatch.session import SHUFFLE_PARTITIONS_SETTING, setting
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_document,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support.frames import to_multiset

SOURCES = ["Z"] * 4 + ["a"] * 150 + ["b"] * 60 + ["é"] * 60 + [None] * 26
ROWS = [
    make_document(doc_id, "word " * random.Random(doc_id).randrange(12), source=source)
    for doc_id, source in enumerate(SOURCES)
]


@pytest.fixture(scope="module")
def mix(spark):
    return plan_mix(documents(spark, ROWS), tiered_weights)


def test_redistributes_excess_budget_from_capped_sources():
    sizes = {"a": 1, "b": 10, "c": 89, "d": 0, "e": 5}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert allocate_budget(sizes, weights, Fraction(100), 3) == {
        "a": 3,
        "b": 30,
        "c": 67,
        "d": 0,
        "e": 0,
    }


def test_sampled_word_counts_approximate_source_targets(mix):
    rows = mix.documents.collect()
    sampled_words = Counter()
    targets = {row.source: row.target for row in rows}
    for row in rows:
        sampled_words[row.source] += row.taken
        assert row.taken == row.copies * row["size"] <= 3 * row["size"]
    budget = sum(len(split_words(row[1])) for row in ROWS)
    assert targets["Z"] == 3 * sum(row["size"] for row in rows if row.source == "Z")
    assert [
        targets[source] / targets["b"] for source in ("a", "é", None)
    ] == pytest.approx([2, 5, 2])
    assert sum(targets.values()) == pytest.approx(budget)
    assert budget - 12 < sampled_words.total() <= budget
    assert all(
        abs(sampled_words[source] - target) < 24 for source, target in targets.items()
    )


def test_schedule_matches_sequential_weighted_fair_queueing(spark, mix):
    targets = dict(mix.documents.select("source", "target").collect())
    queues = defaultdict(list)
    for row in documents(spark, ROWS).orderBy(mix.shuffle_key).collect():
        queues[row.source] += (
            [(row.doc_id, size)] if (size := len(split_words(row.text))) else []
        )
    schedule = sorted(
        (end / targets[source], source_index, *entry)
        for source_index, source in enumerate(dict.fromkeys(SOURCES))
        for entry, end in zip(
            queues[source] * 3,
            accumulate(size for _, size in queues[source] * 3),
            strict=True,
        )
    )
    budget = round(sum(targets.values()))
    end_offsets = accumulate(entry[-1] for entry in schedule)
    expected = [
        (doc_id, end - size)
        for (*_, doc_id, size), end in zip(schedule, end_offsets, strict=True)
        if end <= budget
    ]
    assert to_multiset(mix.turns.select("doc_id", "position")) == to_multiset(expected)


def test_mix_depends_on_seed_but_not_partitioning(spark, mix):
    with setting(spark, SHUFFLE_PARTITIONS_SETTING, "3"):
        docs = documents(spark, ROWS[::-1]).repartition(5)
        assert to_multiset(plan_mix(docs, tiered_weights).turns) == to_multiset(
            mix.turns
        )
        assert to_multiset(
            plan_mix(docs, tiered_weights, seed=1).documents
        ) != to_multiset(mix.documents)


def test_edge_case_rows_match_planned_counts_and_order(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS), "size", "position", "turn", "mix_key"
    )
    mix = plan_mix(docs, {"web": 1, None: 1}, budget_share=2.5)
    plan_rows = mix.documents.collect()
    mixed_rows = apply_mix(docs, mix).collect()
    assert to_multiset(row[:2] for row in plan_rows) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in EDGE_CASE_DOCS
    )
    assert all(
        2 <= row.copies <= 3 if row["size"] else row.copies == 0 for row in plan_rows
    )
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert [row.position for row in mixed_rows] == [
        0,
        *accumulate(len(split_words(row.text)) for row in mixed_rows[:-1]),
    ]
    assert {(row["size"], row.turn, row.mix_key) for row in mixed_rows} == {
        ("carried",) * 3
    }


@pytest.mark.parametrize(
    "rows", [[], [make_document(1, None)]], ids=["no rows", "no words"]
)
def test_handles_empty_input(spark, rows):
    mix = plan_mix(documents(spark, rows), tiered_weights)
    assert [row[:5] for row in mix.documents.collect()] == [(1, 0, 0, 0.0, 0)] * len(
        rows
    )
