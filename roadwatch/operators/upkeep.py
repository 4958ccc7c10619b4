"""Data quality validation and retention for archived reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from roadwatch.functions.measures import floor_div, is_speeding
from roadwatch.functions.validity import is_complete
from roadwatch.operators.accidents import stop_episodes
from roadwatch.operators.alerts import ACCIDENT, SECTION, SPEEDING
from roadwatch.operators.reports import complete_reports
from roadwatch.operators.sections import section_speed_alerts
from roadwatch.rules import DEFAULT_RULES, SEGMENT_COUNT, SEGMENT_METRES, Rules
from roadwatch.scaling.ranges import interleave, select_probe_rows
from roadwatch.scaling.reuse import materialize, prefilter
from roadwatch.scaling.slicing import KeyPartition, split_off_oversized_keys
from roadwatch.scaling.timeline import Timeline, previous
from roadwatch.schema import PASSAGE_KEY, REPORT_FIELDS, TIME_ORDER, TRACK_KEY
from roadwatch.session import default_settings

CLEAN, RECENT = "clean", "recent"

# Inclusive (min, max) bounds on each field's valid values.
_VALID_RANGES = {
    "time": (0, 2**31 - 1),
    "spd": (0, 200),
    "lane": (0, 4),
    "dir": (0, 1),
    "seg": (0, SEGMENT_COUNT - 1),
}


def with_validation_status(reports: DataFrame) -> DataFrame:
    """Add a ``status`` column with each row's first failed check, or ``clean``. Invalid values are left as they are.

    Among valid rows with the same eight fields, the first received is ``clean`` and duplicates are marked ``repeat``.
    """
    in_range = " AND ".join(
        f"`{name}` BETWEEN {lower} AND {upper}"
        for name, (lower, upper) in _VALID_RANGES.items()
    )
    rejection_reason = (
        when(~is_complete(), "incomplete")
        .when(~expr(in_range), "out_of_range")
        .when(col("seg") != floor_div("pos", SEGMENT_METRES), "seg_mismatch")
        .when(col("time") > col("received"), "future")
    )
    rejected = reports.withColumn("status", rejection_reason).where(isnotnull("status"))
    timeline = Timeline.of(
        reports.where(rejection_reason.isNull()), REPORT_FIELDS, ["received"], reach=1
    ).with_previous("time")
    valid = timeline.rows.withColumn(
        "status", when(previous("time").isNull(), CLEAN).otherwise("repeat")
    )
    return rejected.unionByName(valid.select(*rejected.columns))


def apply_retention_policy(
    reports: DataFrame, cutoff: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows retained after a cutoff on ``received``, with the retention reason in ``kept_for``.

    Input rows have ``kept_for`` set to ``recent``, unless an earlier run already retained them as evidence. An
    expired report is retained if it is part of a stop episode, falls within a section alert, or shows speeding.
    """
    is_expired = (col("kept_for") == RECENT) & (col("received") < cutoff)
    # Unlike a null-safe comparison of ``is_expired``, this lets Parquet predicate pushdown skip the expired rows.
    is_retained = ~is_expired | col("kept_for").isNull() | col("received").isNull()
    partitions = split_off_oversized_keys(
        complete_reports(reports), TRACK_KEY, TIME_ORDER
    )
    return reduce(
        DataFrame.unionByName,
        (
            _select_evidence_reports(partition, is_expired, rules)
            for partition in partitions
        ),
        reports.where(is_retained),
    )


def _select_evidence_reports(
    tracks: KeyPartition, is_expired: Column, rules: Rules
) -> DataFrame:
    """Select the expired reports needed as alert evidence from a partition of whole tracks, and set ``kept_for``."""
    spans = _build_alert_spans(tracks, rules)
    stops, traversals = (
        spans.where(col("kind") == kind) for kind in (ACCIDENT, SECTION)
    )
    alerted_keys = spans.select(*TRACK_KEY)
    expired = tracks.rows.where(is_expired).withColumn(
        "kept_for", when(is_speeding(rules.speed_limit_mph), SPEEDING)
    )

    candidates = _mark_retained_in_spans(
        prefilter(expired, alerted_keys),
        traversals,
        TRACK_KEY,
        SECTION,
        tracks.max_key_rows,
    )
    if tracks.max_key_rows is None:
        # Slicing will read these rows more than once.
        candidates = materialize(candidates)
    marked = _mark_retained_in_spans(
        candidates, stops, (*PASSAGE_KEY, "pos"), ACCIDENT, tracks.max_key_rows
    )
    return marked.unionByName(
        prefilter(expired, alerted_keys, keep_matches=False)
    ).where(isnotnull("kept_for"))


def _build_alert_spans(tracks: KeyPartition, rules: Rules) -> DataFrame:
    """Materialize stop episodes and section alerts, tagged by ``kind``, in one query so they share a shuffle."""
    stops = stop_episodes(tracks.grouped, rules.run_length, tracks.max_key_rows)
    traversals = section_speed_alerts(
        tracks.grouped, rules.section, max_key_rows=tracks.max_key_rows
    )
    spans = stops.select(
        *PASSAGE_KEY, "pos", "time1", "time2", lit(ACCIDENT).alias("kind")
    ).unionByName(
        traversals.select(*TRACK_KEY, "time1", "time2", lit(SECTION).alias("kind")),
        allowMissingColumns=True,
    )
    # Give each detector the parallelism it would have on its own. Spark would otherwise run both sorts of a
    # partition in one task, and split the cores between the detectors when AQE coalesces small partitions.
    spark = spans.sparkSession
    parallelism_conf = {
        "spark.sql.unionOutputPartitioning": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": str(
            2 * spark.sparkContext.defaultParallelism
        ),
    }
    with default_settings(spark, parallelism_conf):
        return materialize(spans)


def _mark_retained_in_spans(
    reports: DataFrame,
    spans: DataFrame,
    key: Sequence[str],
    reason: str,
    max_key_rows: int | None,
) -> DataFrame:
    """Set ``kept_for`` to ``reason`` on reports whose time falls within a span with the same key."""
    span_starts = spans.selectExpr(*key, "time1 AS time", "time2")
    timeline = interleave(
        reports, span_starts, key, ["time"], max_key_rows=max_key_rows
    )
    reports_with_span_end = select_probe_rows(
        timeline.with_running_max(time2=col("time2"))
    )
    retention_reason = when(col("time") <= col("time2"), reason).otherwise(
        col("kept_for")
    )
    return reports_with_span_end.withColumn("kept_for", retention_reason).select(
        *reports.columns
    )
