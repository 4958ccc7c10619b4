import math

import pytest

from roadwatch.llm.quality_classifier import (
    Condition,
    fit_rule_ensemble,
    score_quality,
    parse_tree_rules,
)
from roadwatch.llm.queries import quality_scores, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_document,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import make_df

LABEL_SCHEMA = "doc_id bigint, quality int"


def example(seed):
    """Build an example document, applying one of two synthetic corruptions if the seed is even."""
    text = generate_text(seed, 40 + seed % 70)
    return make_document(
        seed, {0: text.upper(), 2: text.replace(" ", " | ")}.get(seed % 4, text)
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((seed, seed % 2) for seed in range(120)),
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
        (9006, 1),
        (9001, 7),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*map(example, range(120)), *EDGE_CASE_DOCS]),
        "label",
        "features",
    )
    return fit_rule_ensemble(
        docs, make_df(spark, labels, LABEL_SCHEMA), max_examples=100
    )


def test_parses_one_rule_per_tree_node_with_tightest_bounds():
    debug_string = """  Tree 0 (weight 1.0):
    If (feature 0 <= 50.5)
     Predict: 0.0
    Else (feature 0 > 50.5)
     If (feature 0 <= 1.0E3)
      Predict: 1.0
     Else (feature 0 > 1.0E3)
      Predict: 0.0"""
    assert [
        [str(condition) for condition in rule]
        for rule in parse_tree_rules(debug_string)
    ] == [
        ["word_count <= 50.5"],
        ["word_count > 50.5"],
        ["word_count <= 1000", "word_count > 50.5"],
        ["word_count > 1000"],
    ]


def test_classifies_unseen_texts(spark, model):
    rows = score_quality(
        documents(spark, map(example, range(200, 260))), model
    ).collect()
    assert all(row.predicted == row.doc_id % 2 for row in rows)


def test_compiled_expression_matches_rules_on_edge_case_rows(spark, model):
    def is_satisfied(condition: Condition, row) -> bool:
        return (row[condition.statistic] > condition.threshold) == condition.above

    rows = score_quality(
        with_conflicting_columns(
            documents(spark, EDGE_CASE_DOCS), "score", "word_count"
        ),
        model,
    ).collect()
    assert len(rows) == len(EDGE_CASE_DOCS)
    for row in rows:
        matched_weights = [
            weight
            for rule, weight in model.weights.items()
            if all(is_satisfied(condition, row) for condition in rule)
        ]
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(matched_weights)))
        )
        assert row.predicted == (row.score >= 0.7)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 1), (2, 0)], 0.5)]
)
def test_predicts_base_rate_when_training_data_is_uninformative(spark, labels, score):
    docs = documents(spark, [make_document(1, "same"), make_document(2, "same")])
    model = fit_rule_ensemble(docs, make_df(spark, labels, LABEL_SCHEMA))
    assert [row.score for row in score_quality(docs, model).collect()] == pytest.approx(
        [score] * 2
    )


def test_held_out_accuracy(spark, recordings):
    data_dir = recordings / "sf0.01"
    labels = read_corpus_table(spark, data_dir, "labels")
    rows = (
        quality_scores(spark, data_dir)
        .join(labels, "doc_id")
        .where("held_out")
        .collect()
    )
    assert sum(row.predicted == row.quality for row in rows) / len(rows) > 0.95
