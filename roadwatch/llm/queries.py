"""Predefined corpus queries over a directory containing the ``documents``, ``labels`` and ``pages`` tables."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from roadwatch.llm.class_lm import score_texts, train_class_model
from roadwatch.llm.jaccard_join import jaccard_join, with_components
from roadwatch.llm.language_id import identify_languages, learn_dictionaries
from roadwatch.llm.mixing import Source, Weights, plan_mix
from roadwatch.llm.pieces import encode_texts, read_model
from roadwatch.llm.quality_classifier import fit_rule_ensemble, score_quality
from roadwatch.llm.quality_rules import (
    VERDICT_COLUMNS,
    apply_quality_rules,
    learn_references,
)
from roadwatch.llm.secret_scan import CERTAIN_KINDS, scan_secrets
from roadwatch.llm.warc import read_archive, write_archive
from roadwatch.session import new_scratch_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def held_out(n_folds: int, fold: int) -> Column:
    """Return a predicate for the holdout fold, assigned by the CRC-32 of ``doc_id``. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def tiered_weights(sources: list[Source]) -> Weights:
    """Assign weights of 5, 2 and 1 to the sources in round-robin order."""
    return dict(zip(sources, cycle((5, 2, 1)), strict=False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-margin predictions. One third of documents are held out."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", held_out(3, 1))
    predictions = identify_languages(
        docs, learn_dictionaries(docs.where(~col("held_out")))
    )
    predicted_language = col("best_language").alias("lang_pred")
    return predictions.select(
        "doc_id", "held_out", predicted_language, "score", "margin", "rejected"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is labelled good. One quarter of documents are held out."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = held_out(4, 2)
    model = fit_rule_ensemble(
        docs, read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode to the original text."""
    encoded = encode_texts(read_corpus_table(spark, data_dir), read_model())
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, treating the source as the owner and the document as the repository.

    ``spans`` lists full matches as kind:start:end, so an assignment's span starts at the variable name.
    ``base_sha256`` hashes only the spans in ``CERTAIN_KINDS``. These do not depend on the rest of the corpus, so
    two scans can be compared document by document.
    """
    scanned = scan_secrets(read_corpus_table(spark, data_dir))

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda span: span[field].isin(*values))

    def count_secrets(field: str, value: str) -> Column:
        return size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")

    def format_spans(spans: Column) -> Column:
        matches = transform(
            spans, lambda span: concat_ws(":", span.kind, span.match_start, span.end)
        )
        return array_join(matches, ",")

    return scanned.select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in CERTAIN_KINDS),
        sha2(format_spans(filter_secrets("kind", *CERTAIN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        *(
            count_secrets("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    docs = read_corpus_table(spark, data_dir)
    return apply_quality_rules(docs, learn_references(docs)).select(
        "doc_id", *VERDICT_COLUMNS
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive in the shared scratch directory and read back the record metadata."""
    path = new_scratch_path(spark, "warc")
    write_archive(read_corpus_table(spark, data_dir, "pages"), path)
    return read_archive(spark, path).drop("payload", "file")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized data mix with tiered source weights."""
    return plan_mix(read_corpus_table(spark, data_dir), tiered_weights).documents


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of exact and near duplicates."""
    docs = read_corpus_table(spark, data_dir)
    return with_components(docs, jaccard_join(docs)).select(
        "doc_id", "n_shingles", "component_id"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based bigram model of the corpus. One seventh of documents are held out."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = held_out(7, 2)
    model = train_class_model(docs.where(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
