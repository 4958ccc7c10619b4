"""Integration tests for the pipeline stages. The corrupted text and the credential are synthetic test data."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from roadwatch.llm.pieces import read_model
from roadwatch.llm.tables import stored
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_document,
    documents,
    generate_text,
    with_conflicting_columns,
)

CLEAN_DOCS = [
    make_document(seed, generate_text(seed), source=f"site{seed % 3}")
    for seed in range(100, 160)
]
TEXT_WITH_SECRET = f"{generate_text(20)} password = k8Tq2vLx9"


def test_each_stage_processes_previous_stage_output(spark):
    injected_docs = [
        make_document(1, generate_text(10).upper().replace(" ", "!! ")),
        make_document(2, "too short"),
        make_document(200, generate_text(100)),
        make_document(201, f"{generate_text(101)} and more"),
        make_document(3, TEXT_WITH_SECRET, source="site0"),
    ]
    docs = documents(spark, CLEAN_DOCS + injected_docs)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, encoded = stage_outputs

    clean_ids = [row[0] for row in CLEAN_DOCS]
    assert sorted(row.doc_id for row in filtered) == [3, *clean_ids, 200, 201]
    assert sorted(row.doc_id for row in deduplicated) == [3, *clean_ids]
    assert sorted(redacted) == [
        make_document(
            3, TEXT_WITH_SECRET.replace("k8Tq2vLx9", "[REDACTED]"), source="site0"
        ),
        *CLEAN_DOCS,
    ]
    assert set(mixed) <= set(redacted)
    assert Counter(row.source for row in mixed) == pytest.approx(
        {"site0": 38, "site1": 15, "site2": 8}, abs=1
    )
    decode = SentencePieceProcessor(model_proto=read_model()).decode
    assert sorted((row.doc_id, decode(row.token_ids)) for row in encoded) == sorted(
        row[:2] for row in mixed
    )


@pytest.mark.parametrize(
    ("index", "kept"), [(0, 6), (1, 10), (2, 11), (3, None), (4, 11)]
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, index, kept):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_DOCS),
        "kept",
        "node",
        "secrets",
        "position",
        "token_ids",
    )
    result = corpus_pipeline.STAGES[index][1](spark, docs, "")
    rows = result.collect()
    assert len(rows) == kept if kept else set(rows) <= set(EDGE_CASE_DOCS)
    assert index == 4 or tuple(result.columns) == corpus_pipeline.DOCUMENT_COLUMNS


def test_full_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
