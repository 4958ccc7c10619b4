"""Enforcement reporting: alert evidence, per-vehicle records, rollups and audit samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from roadwatch.functions.measures import elapsed, floor_to, is_speeding, wide
from roadwatch.operators.alerts import ACCIDENT, KINDS, SECTION, all_alerts
from roadwatch.operators.reports import complete_reports
from roadwatch.operators.sections import (
    inside_section,
    section_speed_alerts,
    summarize_visits,
    filter_speeding_visits,
    track_timeline,
    visits_with_endings,
)
from roadwatch.operators.speeding import speeding_episodes_from_tracks
from roadwatch.rules import DEFAULT_RULES, RADAR_SECTION, Rules, Section
from roadwatch.scaling.ranges import (
    ANY_SPAN_BUCKET_WIDTHS,
    SHORT_SPAN_BUCKET_WIDTHS,
    group_seconds_by_span,
    prefilter_by_spans,
)
from roadwatch.scaling.reuse import materialize
from roadwatch.schema import FULL_TIME_ORDER, ROAD_KEY, TRACK_KEY


def section_alert_evidence(
    reports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Enrich each section alert with statistics on the speeds that the vehicle reported during the traversal.

    ``understated`` flags an average above every reported speed, which suggests that the speedometer reads low.
    """
    # When max_gap is set, a long traversal must contain proportionally many reports.
    span_args = (
        TRACK_KEY,
        wide("time1"),
        wide("time2"),
        (
            ANY_SPAN_BUCKET_WIDTHS
            if rules.section.max_gap is None
            else SHORT_SPAN_BUCKET_WIDTHS
        ),
    )
    alerts = materialize(section_speed_alerts(reports, rules.section))
    per_second = (
        prefilter_by_spans(alerts, complete_reports(reports), *span_args)
        .groupBy(*TRACK_KEY, "time")
        .agg(
            count("*").alias("reports"),
            F.sum("spd").alias("total_spd"),
            F.max("spd").alias("max_spd"),
            count_if(is_speeding(rules.speed_limit_mph)).alias("speeding_alerts"),
        )
    )
    return group_seconds_by_span(alerts, per_second, *span_args).agg(
        F.sum("reports").alias("reports"),
        (F.sum("total_spd") / F.sum("reports")).alias("mean_spd"),
        F.max("max_spd").alias("max_spd"),
        F.sum("speeding_alerts").alias("speeding_alerts"),
        (col("avg_spd") > F.max("max_spd")).alias("understated"),
    )


def section_visit_outcomes(
    reports: DataFrame, section: Section = RADAR_SECTION
) -> DataFrame:
    """Count each road's visits by why they did or didn't alert (``outcome``) and why they ended (``closed_by``)."""
    outcome = (
        when(isnull("time1"), "no_boundary")
        .when(isnull("time2"), "one_boundary")
        .when(isnull("avg_spd"), "no_duration")
        .when(col("avg_spd") > section.limit_mph, "alert")
        .otherwise("within_limit")
    )
    closed_by = (
        when(isnull("next_time"), "end_of_input")
        .when(elapsed("last_time", "next_time") > lit(section.max_gap), "silence")
        .otherwise("left_section")
    )
    visits = visits_with_endings(track_timeline(reports), section)
    grouped = visits.groupBy(
        *ROAD_KEY, outcome.alias("outcome"), closed_by.alias("closed_by")
    )
    return grouped.agg(count("*").alias("visits"))


def vehicle_alert_record(reports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row per vehicle with its report count, alert counts by kind, and first and last alert times."""
    speeding_time = when(is_speeding(rules.speed_limit_mph), col("time"))
    report_stats = (
        complete_reports(reports)
        .groupBy("vid")
        .agg(
            count("*").alias("reports"),
            count_distinct("xway").alias("highways"),
            count(speeding_time).alias("speeding_alerts"),
            F.min(speeding_time).alias("first_speeding"),
            F.max(speeding_time).alias("last_speeding"),
        )
    )
    alert_stats = (
        all_alerts(reports, rules, kinds=[SECTION, ACCIDENT])
        .groupBy("vid")
        .agg(
            count_if(col("kind") == SECTION).alias("section_alerts"),
            count_if(col("kind") == ACCIDENT).alias("accident_alerts"),
            F.min("moment").alias("first_other"),
            F.max("moment").alias("last_other"),
        )
    )
    return report_stats.join(alert_stats, "vid", "left").select(
        "vid",
        "reports",
        "highways",
        *(coalesce(f"{kind}_alerts", lit(0)).alias(f"{kind}_alerts") for kind in KINDS),
        least("first_speeding", "first_other").alias("first_alert"),
        greatest("last_speeding", "last_other").alias("last_alert"),
    )


def top_offenders(
    reports: DataFrame, places: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each highway's top vehicles by speeding episodes plus section alerts. Ties go to the smaller id."""
    # Both offence types share one timeline, so Spark shuffles the reports once and reuses that exchange.
    tracks = track_timeline(reports, FULL_TIME_ORDER)
    spot_offences = speeding_episodes_from_tracks(
        tracks, rules.speed_limit_mph
    ).selectExpr("xway", "vid", "true AS spot")
    visits = summarize_visits(inside_section(tracks, rules.section))
    section_offences = filter_speeding_visits(visits, rules.section).selectExpr(
        "xway", "vid", "false AS spot"
    )
    rank_window = Window.partitionBy("xway").orderBy(desc("offences"), "vid")
    return (
        spot_offences.unionByName(section_offences)
        .groupBy("xway", "vid")
        .agg(
            count_if("spot").alias("spot_offences"),
            count_if(~col("spot")).alias("section_offences"),
            count("*").alias("offences"),
        )
        # Spark also applies the row_number limit before the shuffle, so a busy highway doesn't cause skew.
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .select("xway", "place", "vid", "spot_offences", "section_offences", "offences")
    )


def alert_rollup(reports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Roll up alert and distinct vehicle counts by kind, highway and hour. A null marks a subtotal."""
    dimensions = ("kind", "xway", "hour_start")
    alerts = all_alerts(reports, rules).withColumn(
        "hour_start", floor_to("moment", 3600)
    )
    per_vehicle = alerts.groupBy(*dimensions, "vid").count()
    return per_vehicle.rollup(*dimensions).agg(
        F.sum("count").alias("alerts"), count_distinct("vid").alias("vehicles")
    )


def alert_audit_sample(
    reports: DataFrame,
    sample_size: int = 20,
    seed: int = 0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return a uniform sample of distinct alert lines, stratified by kind and highway.

    Lines are ranked by a seeded hash of their text, so the sample is deterministic regardless of
    input order or partitioning.
    """
    group_key = ["kind", "xway"]
    lines = all_alerts(reports, rules).select(*group_key, "value").distinct()
    hash_window = Window.partitionBy(*group_key).orderBy(
        xxhash64(lit(seed), "value"), "value"
    )
    sampled = lines.withColumn("draw", row_number().over(hash_window)).where(
        col("draw") <= sample_size
    )
    populations = lines.groupBy(*group_key).agg(count("*").alias("population"))
    return sampled.join(populations, group_key).select(
        *group_key, "draw", "value", "population"
    )
