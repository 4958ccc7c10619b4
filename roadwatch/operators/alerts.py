"""A common interface for detecting the three kinds of alert and formatting them as output lines."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, isnotnull, lit

from roadwatch.functions.measures import is_speeding
from roadwatch.functions.text import two_decimals
from roadwatch.operators.accidents import ACCIDENT_ALERT_FIELDS, accident_alerts
from roadwatch.operators.sections import SECTION_ALERT_FIELDS, section_speed_alerts
from roadwatch.operators.speeding import SPEEDING_ALERT_FIELDS, speeding_alerts
from roadwatch.rules import DEFAULT_RULES, Rules
from roadwatch.schema import TIME_ORDER

SPEEDING = "speeding"
SECTION = "section"
ACCIDENT = "accident"
ALERT_FIELDS = {
    SPEEDING: SPEEDING_ALERT_FIELDS,
    SECTION: SECTION_ALERT_FIELDS,
    ACCIDENT: ACCIDENT_ALERT_FIELDS,
}
KINDS = tuple(ALERT_FIELDS)


def detect_alerts(
    reports: DataFrame,
    kind: str,
    rules: Rules = DEFAULT_RULES,
    order_by: Sequence[str] = TIME_ORDER,
    max_key_rows: int | None = None,
) -> DataFrame:
    """Detect alerts of one kind, with each vehicle's reports sorted by ``order_by``.

    See ``Timeline.of`` for ``max_key_rows``.
    """
    if kind == SPEEDING:
        return speeding_alerts(reports, rules.speed_limit_mph)
    if kind == SECTION:
        return section_speed_alerts(reports, rules.section, order_by, max_key_rows)
    if kind == ACCIDENT:
        return accident_alerts(reports, rules.run_length, order_by, max_key_rows)
    raise ValueError(f"unknown kind of alert {kind!r}; expected one of {KINDS}")


def needs_order(kinds: Iterable[str]) -> bool:
    """Return whether any of these detectors depends on the order of the reports."""
    return any(kind != SPEEDING for kind in kinds)


def relevant_lines_filter(kinds: Iterable[str], rules: Rules) -> Column | None:
    """Return a filter that keeps speeding and malformed lines for speeding-only jobs, or None to keep all lines."""
    return (
        None
        if needs_order(kinds)
        else isnotnull("bad_field") | is_speeding(rules.speed_limit_mph)
    )


def printable_fields(kind: str) -> list[Column]:
    """Return the fields of an alert line in output order: plain integers, and ``avg_spd`` with two decimals."""
    return [
        two_decimals(col(name)).alias(name) if name == "avg_spd" else col(name)
        for name in ALERT_FIELDS[kind]
    ]


def format_alerts(alerts: DataFrame, kind: str, *extra_columns: str) -> DataFrame:
    """Convert alerts to a common schema: ``kind, vid, xway``, ``moment`` (alert time) and ``value`` (output line)."""
    return alerts.select(
        lit(kind).alias("kind"),
        "vid",
        "xway",
        col("time" if kind == SPEEDING else "time2").alias("moment"),
        concat_ws(",", *printable_fields(kind)).alias("value"),
        *extra_columns,
    )


def all_alerts(
    reports: DataFrame,
    rules: Rules = DEFAULT_RULES,
    order_by: Sequence[str] = TIME_ORDER,
    kinds: Iterable[str] = KINDS,
) -> DataFrame:
    """Union the alerts of the given kinds, using the schema of ``format_alerts``."""
    return reduce(
        DataFrame.unionByName,
        (
            format_alerts(detect_alerts(reports, kind, rules, order_by), kind)
            for kind in kinds
        ),
    )


def differing_counts(key: Sequence[str], **named_dfs: DataFrame) -> DataFrame:
    """Compare two DataFrames as multisets and return one row per key whose counts differ.

    Each count column is named after its keyword argument. Rows are weighted by the ``copies`` column if present.
    """
    left, right = named_dfs
    weighted = (
        df.select(
            *key, (col("copies") if "copies" in df.columns else lit(1)).alias(name)
        )
        for name, df in named_dfs.items()
    )
    return (
        DataFrame.unionByName(*weighted, allowMissingColumns=True)
        .groupBy(*key)
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in named_dfs))
        .where(col(left) != col(right))
    )
