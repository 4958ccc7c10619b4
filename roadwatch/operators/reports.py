"""Parse text lines into typed reports and derive their event time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from roadwatch.functions.measures import elapsed, wide
from roadwatch.functions.text import castable_fields
from roadwatch.functions.validity import is_complete
from roadwatch.scaling.reuse import prepare_lookup_table, materialize
from roadwatch.scaling.timeline import Timeline, previous
from roadwatch.schema import REPORT_FIELDS


def complete_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that have all eight fields."""
    return reports.where(is_complete())


def gap_before() -> Column:
    """Return the seconds since the previous report. Requires a timeline with the previous ``time``."""
    return elapsed(previous("time"), "time")


def parse_reports(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the text column ``line``, adding its eight integer fields and ``bad_field``.

    A field is a signed 32-bit integer in ASCII, with optional surrounding whitespace; anything after
    the eighth field is ignored. In a malformed line all eight are null and ``bad_field`` is the position
    (1 to 8) of the first missing or invalid field. With ``strict``, such a line fails the query instead,
    regardless of which columns are selected.
    """
    # The two generators below block predicate pushdown. Without them, a filter on the parsed columns
    # would split the line again for every field it references.
    tokenized = lines.withColumn(
        "_fields", explode(array(castable_fields(col("line"), len(REPORT_FIELDS))))
    )
    casts = ", ".join(
        f"try_cast(get(_fields, {index}) AS int) AS `{name}`"
        for index, name in enumerate(REPORT_FIELDS)
    )
    parsed = tokenized.selectExpr("*", f"inline(array(struct({casts})))").drop(
        "_fields"
    )

    null_checks = " ".join(
        f"WHEN `{name}` IS NULL THEN {position}"
        for position, name in enumerate(REPORT_FIELDS, start=1)
    )
    parsed = parsed.withColumn("bad_field", expr(f"CASE {null_checks} END"))
    if not strict:
        return parsed.withColumns(
            {
                name: expr(f"if(bad_field IS NULL, `{name}`, NULL)")
                for name in REPORT_FIELDS
            }
        )

    error_message = format_string(
        "malformed report, field %d: %s", "bad_field", to_json(struct(*lines.columns))
    )
    report = array(struct(*REPORT_FIELDS, "bad_field"))
    validated = when(isnull("bad_field"), report).otherwise(raise_error(error_message))
    return parsed.select(*lines.columns, inline(validated))


def valid_reports(parsed: DataFrame) -> DataFrame:
    """Return the well-formed rows from ``parse_reports``, without the raw text."""
    return parsed.where(isnull("bad_field")).drop("line", "bad_field")


def malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed rows from ``parse_reports``, with their raw text, source and ``bad_field``."""
    return parsed.where(isnotnull("bad_field")).drop(*REPORT_FIELDS)


def with_event_time(reports: DataFrame) -> DataFrame:
    """Add event time and flag the reports that would be late under a zero-delay watermark.

    ``event_ms`` is the report's time in milliseconds. ``clock_ms`` is the watermark: the maximum event time
    of all reports received in an earlier second. ``behind`` is true if ``event_ms`` is below the watermark.
    """
    reports = complete_reports(reports).withColumn("event_ms", wide("time") * 1000)
    # The watermark is global, so compute it over one row per arrival second rather than over all reports.
    per_second = materialize(
        reports.groupBy("received").agg(F.max("event_ms").alias("newest"))
    )
    watermarks = (
        Timeline.of(per_second, (), ["received"])
        .with_earlier_max(clock_ms=col("newest"))
        .rows
    )
    is_late = coalesce(col("event_ms") < col("clock_ms"), lit(False))
    return reports.join(
        prepare_lookup_table(watermarks.select("received", "clock_ms")), "received"
    ).select(
        "vid",
        "xway",
        "time",
        "received",
        "event_ms",
        "clock_ms",
        is_late.alias("behind"),
    )
