"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)`` and computes any statistics it needs from its input documents. All but
the last return ``DOCUMENT_COLUMNS``. Extra input columns are dropped, all columns are nullable, and every stage
accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from roadwatch.llm.jaccard_join import drop_near_duplicates, jaccard_join
from roadwatch.llm.mixing import apply_mix, plan_mix
from roadwatch.llm.pieces import encode_texts, read_model
from roadwatch.llm.quality_rules import apply_quality_rules, learn_references
from roadwatch.llm.queries import read_corpus_table, tiered_weights
from roadwatch.llm.secret_scan import redact_secrets, scan_secrets
from roadwatch.llm.tables import stored

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, too short, repetitive, or matches no language in the corpus."""
    return (
        apply_quality_rules(docs, learn_references(docs))
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping the smallest id. All blank texts are kept."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return drop_near_duplicates(docs, jaccard_join(docs))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every detected secret and recompute ``n_chars`` for modified texts. No rows are dropped."""
    redacted = redact_secrets(scan_secrets(docs))
    n_chars = when(size("secrets") > 0, length("text").cast("long")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources by weight. Each row appears at most three times, and blank texts are excluded."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return apply_mix(docs, plan_mix(docs, tiered_weights)).select(*DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and record whether it round-trips. A null text produces no tokens."""
    return encode_texts(docs, read_model()).select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", redact_credentials),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
