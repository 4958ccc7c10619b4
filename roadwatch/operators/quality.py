"""Data quality checks for the feed: malformed files, invalid values, coverage gaps and out-of-order reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, isnotnull, least, when

from roadwatch.functions.validity import is_complete
from roadwatch.operators.alerts import ACCIDENT, SECTION, all_alerts, differing_counts
from roadwatch.operators.reports import gap_before, parse_reports, valid_reports
from roadwatch.operators.sections import track_timeline
from roadwatch.rules import DEFAULT_RULES, MAX_GAP_S, SEGMENT_METRES, Rules
from roadwatch.scaling.reuse import materialize
from roadwatch.scaling.timeline import Timeline, previous
from roadwatch.schema import LINE_ORDER, REPORT_FIELDS, ROAD_KEY, TIME_ORDER


def report_file_audit(lines: DataFrame) -> DataFrame:
    """Report whether each file passes strict parsing, where it first fails, and how many lines are out of order.

    A valid line is ``out_of_order`` if an earlier valid line in the same file has a later time.
    """
    parsed = Timeline.of(lines, ["file_id"], ["line_no"]).transform(parse_reports)
    is_malformed = isnotnull("bad_field")
    return (
        parsed.with_earlier_max(latest=col("time"))
        .rows.groupBy("file_id")
        .agg(
            count("*").alias("line_count"),
            count_if(is_malformed).alias("bad_lines"),
            F.min(when(is_malformed, col("line_no"))).alias("first_bad_line"),
            (count_if(is_malformed) == 0).alias("accepted"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
            count_if(col("time") < col("latest")).alias("out_of_order"),
        )
    )


def feed_quality_profile(reports: DataFrame) -> DataFrame:
    """Count, per highway, the data quality issues that the detectors don't flag.

    ``repeats`` counts duplicates of a complete report, and ``conflicts`` counts (vehicle, second) pairs
    with differing complete reports. Reports with a null highway are grouped in a separate row.
    """
    has_all_fields = is_complete()
    has_negative = least("time", "spd", "lane", "dir", "seg", "pos") < 0
    has_seg_mismatch = col("seg") != floor(col("pos") / SEGMENT_METRES)

    def count_reports_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    metrics = {
        "reports": F.sum("count"),
        "incomplete": count_reports_if(~has_all_fields),
        "repeats": count_reports_if(has_all_fields) - count_if(has_all_fields),
        "conflicts": (count_if(has_all_fields) > 1).cast("long"),
        "negatives": count_reports_if(has_all_fields & has_negative),
        "seg_mismatches": count_reports_if(has_all_fields & has_seg_mismatch),
    }
    report_counts = reports.groupBy(*REPORT_FIELDS).count()
    per_vehicle_second = report_counts.groupBy("xway", "vid", "time").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )
    return per_vehicle_second.groupBy("xway").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def coverage_gaps(reports: DataFrame, max_gap: int = MAX_GAP_S) -> DataFrame:
    """Return, per segment, how often the reporting interval exceeded ``max_gap``, and the longest interval."""
    intervals = (
        track_timeline(reports)
        .with_previous("time", "seg")
        .rows.where(gap_before() > 0)
    )
    gap_count = count_if(gap_before() > max_gap)
    return intervals.groupBy(*ROAD_KEY, previous("seg").alias("seg")).agg(
        count("*").alias("intervals"),
        gap_count.alias("silences"),
        (gap_count / count("*")).alias("silence_share"),
        F.max(gap_before()).alias("longest_s"),
    )


def arrival_order_alert_diff(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the alert lines whose counts differ between arrival-order and event-time processing."""
    reports = materialize(valid_reports(parse_reports(lines)))
    return differing_counts(
        ["kind", "value"],
        in_line_order=all_alerts(reports, rules, LINE_ORDER, [SECTION, ACCIDENT]),
        in_time_order=all_alerts(reports, rules, TIME_ORDER, [SECTION, ACCIDENT]),
    )
