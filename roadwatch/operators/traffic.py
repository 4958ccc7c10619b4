"""Traffic flow metrics: trips, travel times, occupancy, volumes, speeds and congestion."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    percentile_approx,
    struct,
    when,
)

from roadwatch.functions.measures import distance, elapsed, floor_to, is_speeding, wide
from roadwatch.operators.accidents import accident_alerts
from roadwatch.operators.reports import complete_reports, gap_before
from roadwatch.operators.sections import (
    with_average_speed,
    inside_section,
    section_traversals,
    summarize_visits,
    track_timeline,
)
from roadwatch.rules import RADAR_SECTION, SPEED_LIMIT_MPH, Section
from roadwatch.scaling import run_measures as run
from roadwatch.scaling.graphs import assign_node_ids, with_component
from roadwatch.scaling.reuse import materialize
from roadwatch.scaling.timeline import Timeline
from roadwatch.schema import ROAD_KEY, SEGMENT_KEY, TIME_ORDER, TRACK_KEY

# A cell is one segment during one five-minute window.
CELL_SECONDS = 300
CELL_KEY = (*SEGMENT_KEY, "window_start")


def vehicle_trips(
    reports: DataFrame, max_gap: int = 300, limit: int = SPEED_LIMIT_MPH
) -> DataFrame:
    """Sessionize each track into trips at gaps of over ``max_gap`` seconds, and summarize each trip."""
    trips = (
        track_timeline(reports)
        .with_previous("time")
        .summarize_runs(
            "trip",
            continues=gap_before() <= max_gap,
            **{f"{field}1": run.first(field) for field in TIME_ORDER},
            **{f"{field}2": run.last(field) for field in TIME_ORDER},
            reports=run.count(),
            speeding_alerts=run.count(is_speeding(limit)),
        )
    )
    distance_m = distance("pos1", "pos2").alias("distance_m")
    return with_average_speed(trips).select(
        *TRACK_KEY,
        "time1",
        "time2",
        "seg1",
        "seg2",
        distance_m,
        "avg_spd",
        "reports",
        "speeding_alerts",
    )


def section_travel_times(
    reports: DataFrame, window_s: int = 900, section: Section = RADAR_SECTION
) -> DataFrame:
    """Return the mean, median and 95th percentile of section travel time, by road and exit time window.

    Percentiles are exact, computed by the nearest-rank method from a histogram with one row per travel time.
    """
    group_cols = [*ROAD_KEY, "window_start"]
    histogram = (
        section_traversals(reports, section)
        .where("time2 > time1")
        .groupBy(
            *ROAD_KEY,
            floor_to("time2", window_s).alias("window_start"),
            elapsed("time1", "time2").alias("seconds"),
        )
        .agg(
            count("*").alias("count"),
            count_if(col("avg_spd") > section.limit_mph).alias("alerts"),
        )
    )
    running_window = Window.partitionBy(*group_cols).orderBy("seconds")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("reached") * 100 >= col("total") * percent, col("seconds"))
        )

    return (
        histogram.withColumns(
            {
                "reached": F.sum("count").over(running_window),
                "total": F.sum("count").over(full_window),
            }
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("traversals"),
            F.sum("alerts").alias("alerts"),
            (
                F.sum(col("seconds").cast("double") * col("count")) / F.sum("count")
            ).alias("mean_s"),
            percentile(50).alias("median_s"),
            percentile(95).alias("p95_s"),
        )
    )


def section_occupancy(
    reports: DataFrame, section: Section = RADAR_SECTION
) -> DataFrame:
    """Return each road's peak section occupancy, the time it was first reached, and the total occupied seconds.

    Each visit increments the vehicle count at its first second and decrements it after its last. A visit that
    starts in the same second as the vehicle's previous visit ended is counted from the next second.
    """
    section_timeline = inside_section(
        track_timeline(reports), section
    ).with_earlier_max(counted=col("time"))
    visits = summarize_visits(
        section_timeline,
        arrives=run.least(greatest("time", wide("counted") + 1)),
        leaves=run.greatest(wide("time") + 1),
    )
    entry_exit_events = expr(
        "inline(array(struct(arrives AS time, 1 AS change), struct(leaves AS time, -1 AS change)))"
    )
    deltas_per_second = materialize(
        visits.select(*ROAD_KEY, entry_exit_events)
        .groupBy(*ROAD_KEY, "time")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("visits")
        )
    )
    road_timeline = Timeline.of(deltas_per_second, ROAD_KEY, ["time"], reach=1)
    occupancy = road_timeline.with_previous("time").with_running_sum(
        present=col("change")
    )
    was_occupied = col("present") > col("change")
    return occupancy.rows.groupBy(*ROAD_KEY).agg(
        F.sum("visits").alias("visits"),
        F.max("present").alias("peak_vehicles"),
        min_by("time", struct(-col("present"), "time")).cast("int").alias("peak_time"),
        F.sum(when(was_occupied, gap_before())).alias("occupied_s"),
    )


def approx_distinct_vehicles(
    reports: DataFrame, limit: int = SPEED_LIMIT_MPH, sketch_bits: int = 14
) -> DataFrame:
    """Estimate distinct vehicles and speeders per highway and hour, per highway, and overall.

    Totals are computed by merging hourly HyperLogLog sketches instead of rescanning the reports. The
    standard error is about ``1.04 / sqrt(2 ** sketch_bits)``, 0.8% by default.
    """
    hourly_sketches = (
        complete_reports(reports)
        .groupBy("xway", floor_to("time", 3600).alias("hour_start"))
        .agg(
            count("*").alias("reports"),
            hll_sketch_agg("vid", sketch_bits).alias("vehicles"),
            hll_sketch_agg(when(is_speeding(limit), col("vid")), sketch_bits).alias(
                "speeders"
            ),
        )
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("vehicles", "speeders")
    )
    return hourly_sketches.rollup("xway", "hour_start").agg(
        F.sum("reports").alias("reports"), *estimates
    )


def approx_speed_percentiles(
    reports: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each segment's median, 85th and 99th percentile speed using mergeable sketches of bounded size."""
    percents = (50, 85, 99)
    percentiles = percentile_approx(
        "spd", [percent / 100 for percent in percents], round(1 / rank_error)
    )
    return (
        complete_reports(reports)
        .groupBy(*SEGMENT_KEY)
        .agg(
            count("*").alias("reports"),
            *(
                percentiles[i].alias(f"p{percent}")
                for i, percent in enumerate(percents)
            ),
        )
    )


def segment_speeds(reports: DataFrame) -> DataFrame:
    """Return the report count and mean speed for each non-empty cell."""
    cells = complete_reports(reports).groupBy(
        *SEGMENT_KEY, floor_to("time", CELL_SECONDS).alias("window_start")
    )
    return cells.agg(count("*").alias("reports"), avg("spd").alias("mean_spd"))


def congestion_regions(reports: DataFrame, threshold_mph: float = 40) -> DataFrame:
    """Return each congestion region with its extent and accident alert count.

    A region is a connected component of cells with a mean speed below ``threshold_mph``. Cells are adjacent
    if they are consecutive segments in the same window, or consecutive windows of the same segment.
    """
    slow_cells = assign_node_ids(
        segment_speeds(reports).where(col("mean_spd") < threshold_mph).select(*CELL_KEY)
    )
    adjacent_expr = f"""inline(array(struct(bigint(seg) + 1 AS seg, window_start),
                              struct(bigint(seg) AS seg, window_start + {CELL_SECONDS} AS window_start)))"""
    edges = slow_cells.selectExpr(*ROAD_KEY, "node AS a", adjacent_expr).join(
        slow_cells.withColumnRenamed("node", "b"), [*CELL_KEY]
    )

    alert_counts = (
        accident_alerts(reports)
        .groupBy(*SEGMENT_KEY, floor_to("time2", CELL_SECONDS).alias("window_start"))
        .count()
    )
    return (
        with_component(slow_cells, edges)
        .join(alert_counts, [*CELL_KEY], "left")
        .groupBy(*ROAD_KEY, "component")
        .agg(
            F.min("window_start").alias("first_window"),
            min_by("seg", struct("window_start", "seg")).alias("first_seg"),
            F.max("window_start").alias("last_window"),
            F.min("seg").alias("min_seg"),
            F.max("seg").alias("max_seg"),
            count("*").alias("cells"),
            coalesce(F.sum("count"), lit(0)).alias("accident_alerts"),
        )
        .drop("component")
    )
