"""Stop episode analysis: hotspots, preceding speed alerts and traffic impact."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
    rank,
    try_divide,
)

from roadwatch.functions.measures import elapsed, direction_sign, wide
from roadwatch.operators.accidents import stop_episodes
from roadwatch.operators.reports import complete_reports
from roadwatch.operators.sections import section_speed_alerts
from roadwatch.operators.speeding import speeding_alerts
from roadwatch.rules import ACCIDENT_RUN_LENGTH, DEFAULT_RULES, Rules
from roadwatch.scaling.ranges import (
    SHORT_SPAN_BUCKET_WIDTHS,
    group_seconds_by_span,
    interleave,
    select_probe_rows,
)
from roadwatch.scaling.reuse import prepare_lookup_table, materialize, prefilter
from roadwatch.schema import ROAD_KEY, SEGMENT_KEY, STOP_KEY


def accident_hotspots(
    reports: DataFrame, run_length: int = ACCIDENT_RUN_LENGTH
) -> DataFrame:
    """Rank segments with stops by episode count within each highway, and add the rate per 1000 passing vehicles."""
    stop_stats = (
        stop_episodes(reports, run_length)
        .groupBy(*SEGMENT_KEY)
        .agg(
            count("*").alias("episodes"),
            F.sum(elapsed("time1", "time2")).alias("stopped_s"),
        )
    )
    vehicle_counts = (
        complete_reports(reports)
        .groupBy(*SEGMENT_KEY)
        .agg(count_distinct("vid").alias("vehicles"))
    )
    return stop_stats.join(vehicle_counts, [*SEGMENT_KEY]).withColumns(
        {
            "per_1000_vehicles": 1000 * col("episodes") / col("vehicles"),
            "hotspot_rank": rank().over(
                Window.partitionBy("xway").orderBy(desc("episodes"))
            ),
        }
    )


def speeding_before_accident(
    reports: DataFrame, lookback_s: int = 600, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the vehicle's radar alerts on the same highway in the ``lookback_s`` seconds before each stop."""
    key = ["vid", "xway"]
    spot_alerts = speeding_alerts(reports, rules.speed_limit_mph)
    section_alerts = section_speed_alerts(reports, rules.section).selectExpr(
        *key, "time2 AS time"
    )
    alerts_per_second = (
        spot_alerts.unionByName(section_alerts, allowMissingColumns=True)
        .groupBy(*key, "time")
        .agg(
            count("spd").alias("spot"),
            F.max("spd").alias("spd"),
            count_if(isnull("spd")).alias("section"),
        )
    )
    stops = materialize(stop_episodes(reports, rules.run_length).select(*STOP_KEY))
    stop_starts = stops.select(*key, "time1").distinct()
    alert_stats = group_seconds_by_span(
        stop_starts,
        alerts_per_second,
        key,
        wide("time1") - lookback_s,
        wide("time1") - 1,
        SHORT_SPAN_BUCKET_WIDTHS,
    ).agg(
        coalesce(F.sum("spot"), lit(0)).alias("speeding_alerts"),
        F.max("spd").alias("max_spd"),
        coalesce(F.sum("section"), lit(0)).alias("section_alerts"),
    )
    return stops.join(prepare_lookup_table(alert_stats), stop_starts.columns).select(
        *STOP_KEY, "speeding_alerts", "max_spd", "section_alerts"
    )


def accident_traffic_impact(
    reports: DataFrame, run_length: int = ACCIDENT_RUN_LENGTH
) -> DataFrame:
    """Compute ``approaching_traffic`` for every stop episode in the reports."""
    return approaching_traffic(
        materialize(stop_episodes(reports, run_length).select(*STOP_KEY)), reports
    )


def approaching_traffic(
    stops: DataFrame, reports: DataFrame, window_s: int = 300, segments: int = 3
) -> DataFrame:
    """Return the count and mean speed of other vehicles' reports in the windows before and after each stop began.

    The approach covers the stop's segment and those upstream of it, ``segments`` in total. Each segment's
    running totals are looked up at the window boundaries, and the stopped vehicle's own totals are
    subtracted, so the cost per stop doesn't grow with traffic density.
    """
    approach_segment = explode(
        array(*(wide("seg") - direction_sign() * offset for offset in range(segments)))
    )
    approaches = stops.select(*STOP_KEY, approach_segment.alias("approach"))
    boundaries = approaches.withColumn("edge", explode(lit([-1, 0, 1]))).withColumn(
        "time", wide("time1") + col("edge") * window_s - 1
    )
    traffic = complete_reports(reports).withColumn("approach", wide("seg"))

    def get_boundary_totals(df: DataFrame, key: Sequence[str], sign: int) -> DataFrame:
        timeline = interleave(
            boundaries, df.select(*key, "time", "spd"), key, ["time"]
        ).with_running_sum(
            reports=expr(f"if(spd IS NULL, 0, {sign})"),
            total_spd=expr(f"{sign}L * coalesce(spd, 0)"),
        )
        return select_probe_rows(timeline).select(
            *STOP_KEY, "edge", "reports", "total_spd"
        )

    def compute_window_delta(column: str, start: int) -> Column:
        return expr(
            f"sum(CASE edge WHEN {start} THEN -{column} WHEN {start + 1} THEN {column} END)"
        )

    vehicle_key = ["vid", *ROAD_KEY, "approach"]
    own_reports = prefilter(traffic, approaches.select(*vehicle_key))
    signed_totals = get_boundary_totals(traffic, vehicle_key[1:], 1).unionByName(
        get_boundary_totals(own_reports, vehicle_key, -1)
    )
    agg_exprs = []
    for period, start in (("before", -1), ("after", 0)):
        report_count = compute_window_delta("reports", start)
        mean_speed = try_divide(compute_window_delta("total_spd", start), report_count)
        agg_exprs += [
            report_count.alias(f"reports_{period}"),
            mean_speed.alias(f"spd_{period}"),
        ]
    return signed_totals.groupBy(*STOP_KEY).agg(*agg_exprs)
