"""Detect credentials in text and distinguish copied examples from live secrets by owner count.

Regex patterns find candidates. Distinct repositories and owners are then counted per SHA-256 hash across the
corpus. A value shared by many owners was copied from documentation or is a public constant; a random-looking
value with few owners is probably real. These counts also let the scan report bare tokens, which a pattern
alone can't distinguish from well-known identifiers.

Only built-in Spark expressions are used. Intermediate tables store hashes and offsets, never plaintext secrets.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    last,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    unhex,
    when,
    zip_with,
)

from roadwatch.llm.tables import stored
from roadwatch.llm.texts import text_bytes, unique_column_name, text_or_empty
from roadwatch.scaling.reuse import prefilter


@dataclass(frozen=True)
class SecretKind:
    """A detection rule. ``group`` captures the secret and must end the match. ``certain`` kinds are always reported."""

    name: str
    pattern: str
    group: int = 0
    min_length: int = 1
    certain: bool = True


# Assignments to credential-like names, cloud access key ids, long hexadecimal strings, tokens with the published
# prefix of a well-known service, and other long mixed-case tokens that contain digits.
KINDS = (
    SecretKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]{16,}"),
    SecretKind("hex", r"[0-9a-f]{24,}"),
    SecretKind(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|xox[abprs]-|[rs]k_live_|glpat-|AIza)[\w-]{16,}",
        certain=False,
    ),
    SecretKind(
        "opaque",
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*?[0-9])(?=[\w-]*?[a-z])(?=[\w-]*?[A-Z])[\w-]+",
        certain=False,
    ),
)
CERTAIN_KINDS = tuple(kind.name for kind in KINDS if kind.certain)

_OFFSET_FIELDS = ("start", "end", "byte_start", "byte_end")
_SPAN_FIELDS = (
    "kind",
    *_OFFSET_FIELDS,
    "value_sha256",
    "repositories",
    "owners",
    "verdict",
    "match_start",
)

# Substrings that indicate a placeholder value.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|your[_-]|xxxx|123456"
)
_MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 5,
) -> DataFrame:
    """Add a ``secrets`` column: an array of spans sorted by start, then by ``KINDS`` order; empty if none are found.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points and in UTF-8 bytes, the
    ``value_sha256``, the number of distinct ``repositories`` and ``owners`` with that value, and a ``verdict``:

    - ``example`` if the value has at least ``example_owners`` owners;
    - otherwise ``placeholder`` if it looks like a dummy value, and ``live`` if it doesn't.

    The offsets cover only the secret value. The full match begins at ``match_start``, which for an assignment
    is the start of the name.

    Matches of one kind are leftmost and non-overlapping, but different kinds may overlap. ``certain`` kinds are
    reported regardless of verdict, since leaked keys get copied too. Other kinds are reported only if live and
    not contained in a ``certain`` span. A null owner or repository counts as a distinct value, and duplicate
    rows don't affect the counts.
    """
    text_key = unhex(sha2(text_or_empty(), 256))
    texts_df = docs.select(
        text_or_empty().alias("text"),
        col(owner).cast("string").alias("owner"),
        col(repository).cast("string").alias("repository"),
    )
    candidates_df = stored(_find_candidates(texts_df, text_key))
    spans_df = stored(_resolve_spans(candidates_df)).join(
        stored(_count_owners_and_repositories(candidates_df)), "value_sha256"
    )
    verdict = (
        when(col("owners") >= example_owners, "example")
        .when(col("made_up"), "placeholder")
        .otherwise("live")
    )
    reported_df = spans_df.withColumn("verdict", verdict).where(
        col("certain") | (col("verdict") == "live")
    )
    sorted_spans = sort_array(
        collect_list(struct("start", "kind_order", struct(*_SPAN_FIELDS).alias("span")))
    )["span"]

    key_col = unique_column_name(docs, "text_key")
    spans_col = unique_column_name(docs, "found")
    secrets_df = stored(
        reported_df.groupBy(col("text_key").alias(key_col)).agg(
            sorted_spans.alias(spans_col)
        )
    )
    # Most texts contain no secrets, so prefilter to let them bypass the join.
    keyed_df = docs.withColumn(key_col, text_key)
    keys_df = secrets_df.select(key_col)
    joined_df = prefilter(keyed_df, keys_df, keep_matches=False).unionByName(
        prefilter(keyed_df, keys_df).join(secrets_df, key_col, "left"),
        allowMissingColumns=True,
    )
    return joined_df.withColumn("secrets", coalesce(spans_col, array())).drop(
        key_col, spans_col
    )


def redact_secrets(scanned_df: DataFrame, replacement: str = "[REDACTED]") -> DataFrame:
    """Redact the ``secrets`` spans in ``text``, merging overlaps. Null texts and texts without secrets are unchanged.

    With starts and ends sorted independently, the gap between the nth end and the next start is outside every span.
    """
    bytes_col = unique_column_name(scanned_df, "data")
    gap_starts = array_prepend(sort_array("secrets.byte_end"), 0)
    gap_ends = array_append(sort_array("secrets.byte_start"), length(bytes_col))

    def extract_gap(start: Column, end: Column) -> Column:
        return when(
            start <= end, substr(bytes_col, start + 1, end - start).cast("string")
        )

    gaps = zip_with(gap_starts, gap_ends, extract_gap)
    redacted = when(size("secrets") > 0, array_join(gaps, replacement)).otherwise(
        col("text")
    )
    return (
        scanned_df.withColumn(bytes_col, text_bytes())
        .withColumn("text", redacted)
        .drop(bytes_col)
    )


def _find_candidates(texts_df: DataFrame, text_key: Column) -> DataFrame:
    """Return one row per match, with its value hash and ``step``, the distance between consecutive match ends."""
    match_flags = array(*(col("text").rlike(kind.pattern) for kind in KINDS))
    matching_texts_df = texts_df.where(array_contains(match_flags, True)).withColumn(
        "text_key", text_key
    )
    matches_df = matching_texts_df.select(
        "text_key",
        "owner",
        "repository",
        inline(concat(*map(_extract_matches, range(len(KINDS)), KINDS))),
    )
    num_distinct_chars = size(array_distinct(split("value", "")))
    return matches_df.withColumns(
        {
            "value_sha256": sha2("value", 256),
            "length": length("value"),
            "made_up": col("value").rlike(_PLACEHOLDER_PATTERN)
            | (num_distinct_chars < _MIN_DISTINCT_CHARACTERS),
        }
    ).drop("value")


def _extract_matches(order: int, kind: SecretKind) -> Column:
    """Return all matches of ``kind``. Spark doesn't return their offsets, so measure the text between them instead."""
    matches = regexp_extract_all("text", lit(kind.pattern), 0)
    segments = arrays_zip(
        split("text", kind.pattern).alias("before"),
        matches.alias("match"),
        regexp_extract_all("text", lit(kind.pattern), kind.group).alias("value"),
    )
    return transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        lambda segment, index: struct(
            lit(kind.name).alias("kind"),
            lit(order).alias("kind_order"),
            lit(kind.certain).alias("certain"),
            index.alias("index"),
            (length(segment["before"]) + length(segment["match"])).alias("step"),
            (octet_length(segment["before"]) + octet_length(segment["match"])).alias(
                "byte_step"
            ),
            length(segment["match"]).alias("match_length"),
            segment["value"].alias("value"),
            (length(segment["value"]) >= kind.min_length).alias("long_enough"),
        ),
    )


def _resolve_spans(candidates_df: DataFrame) -> DataFrame:
    """Compute span offsets for each distinct text, dropping uncertain spans covered by an earlier span.

    Values are ASCII, so their character and byte lengths are equal.
    """
    distinct_df = (
        candidates_df.drop("owner", "repository").distinct().repartition("text_key")
    )
    running_window = Window.partitionBy("text_key", "kind").orderBy("index")
    spans_df = (
        distinct_df.withColumns(
            {
                "end": F.sum("step").over(running_window),
                "byte_end": F.sum("byte_step").over(running_window),
            }
        )
        .withColumns(
            {
                "start": col("end") - col("length"),
                "byte_start": col("byte_end") - col("length"),
            }
        )
        .withColumn("match_start", col("end") - col("match_length"))
        .where("long_enough")
    )
    preceding_window = (
        Window.partitionBy("text_key")
        .orderBy("start", "kind_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_certain_end = F.max(when(col("certain"), col("end"))).over(preceding_window)
    same_as_previous = last(struct("start", "end")).over(preceding_window) == struct(
        "start", "end"
    )
    is_covered = coalesce(
        (max_certain_end >= col("end")) | same_as_previous, lit(False)
    )
    return spans_df.withColumn("covered", is_covered).where(
        col("certain") | ~col("covered")
    )


def _count_owners_and_repositories(candidates_df: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per value hash.

    Each stage partially aggregates before its shuffle, so a value found in every repository doesn't become a hot key.
    """
    occurrences_df = (
        candidates_df.where("long_enough")
        .select("value_sha256", "owner", "repository")
        .distinct()
    )
    per_owner_df = occurrences_df.groupBy("value_sha256", "owner").count()
    return per_owner_df.groupBy("value_sha256").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )
