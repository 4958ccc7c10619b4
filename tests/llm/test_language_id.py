import pytest

from roadwatch.llm.language_id import identify_languages, learn_dictionaries
from roadwatch.llm.queries import document_languages, read_corpus_table
from tests.llm.corpus import (
    LANGUAGES,
    EDGE_CASE_DOCS,
    make_document,
    documents,
    generate_text,
    with_conflicting_columns,
)

TRAINING_DOCS = [
    make_document(seed, generate_text(seed, 80, language), language)
    for language in LANGUAGES
    for seed in range(100, 140)
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    return learn_dictionaries(documents(spark, TRAINING_DOCS + EDGE_CASE_DOCS))


def run_language_id(spark, dictionaries, *texts):
    rows = [make_document(doc_id, text, "xx") for doc_id, text in enumerate(texts)]
    return sorted(identify_languages(documents(spark, rows), dictionaries).collect())


def test_identifies_unseen_texts_regardless_of_case(spark, dictionaries):
    texts = [
        transform(generate_text(7, 40, language))
        for language in LANGUAGES
        for transform in (str, str.upper)
    ]
    rows = run_language_id(spark, dictionaries, *texts)
    assert [row.language for row in rows] == ["en", "en", "de", "de", "es", "es"]
    assert all(0.9 < row.score <= 1 for row in rows)


def test_prediction_uses_full_text_not_just_prefix(spark, dictionaries):
    assert (
        run_language_id(
            spark,
            dictionaries,
            generate_text(1, 1000, "es") + generate_text(2, 9000, "de"),
        )[0].language
        == "de"
    )


def test_tie_is_rejected_and_best_language_defaults_to_most_frequent(
    spark, dictionaries
):
    (row,) = run_language_id(spark, dictionaries, "q")
    assert (row.language, row.best_language, row.margin, row.rejected) == (
        "und",
        "en",
        0,
        True,
    )


def test_training_ignores_row_order_and_duplicates(spark, dictionaries):
    reordered_df = documents(
        spark, EDGE_CASE_DOCS + TRAINING_DOCS[::-1] + TRAINING_DOCS[-1:] * 200
    )
    assert (
        learn_dictionaries(with_conflicting_columns(reordered_df, "draw", "language"))
        == dictionaries
    )


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(spark, dictionaries):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCS, make_document(1, "12 ½ €")]),
        "score",
        "language",
    )
    rows = identify_languages(docs, dictionaries).collect()
    assert len(rows) == len(EDGE_CASE_DOCS) + 1
    for row in rows:
        assert (
            (row.best_language != "und")
            == (row.score > 0)
            == any(map(str.isalpha, row.text or ""))
        )


def test_handles_zero_or_one_language(spark):
    assert learn_dictionaries(documents(spark, [])) == {}
    assert run_language_id(spark, {}) == []
    assert run_language_id(spark, {}, "words")[0].language == "und"
    assert run_language_id(spark, {"en": b"a"}, "words")[0].language == "en"


def test_held_out_accuracy(spark, recordings):
    data_dir = recordings / "sf0.01"
    held_out_df = document_languages(spark, data_dir).where("held_out")
    rows = held_out_df.join(read_corpus_table(spark, data_dir), "doc_id").collect()
    assert sum(row.lang == row.lang_pred for row in rows) / len(rows) > 0.98
