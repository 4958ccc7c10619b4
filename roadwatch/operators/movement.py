"""Compare consecutive positions to find wrong-way driving, under-reading speed gauges and missing reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    when,
)

from roadwatch.functions.measures import (
    average_mph,
    distance,
    elapsed,
    floor_div,
    direction_sign,
    wide,
)
from roadwatch.operators.reports import gap_before
from roadwatch.operators.sections import section_speed_alerts, track_timeline
from roadwatch.rules import (
    MAX_GAP_S,
    MAX_METRES_PER_S,
    RADAR_SECTION,
    REPORT_INTERVAL_S,
    SEGMENT_METRES,
    SPEED_LIMIT_MPH,
    Section,
)
from roadwatch.scaling import run_measures as run
from roadwatch.scaling.ranges import interleave, select_probe_rows
from roadwatch.scaling.reuse import materialize, prefilter
from roadwatch.scaling.timeline import following, previous
from roadwatch.schema import FULL_TIME_ORDER, REPORT_FIELDS, TRACK_KEY


def wrong_way_episodes(
    reports: DataFrame,
    min_moves: int = 2,
    min_metres: int = 2,
    section: Section = RADAR_SECTION,
) -> DataFrame:
    """Find runs of moves against a track's ``dir`` and count the section alerts that overlap each run.

    A move of less than ``min_metres`` is treated as jitter and an impossibly fast one as a position error. Both end
    a run, as does a reporting gap. Duplicate sightings are skipped.
    """
    tracks = track_timeline(reports.where(col("dir").isin(0, 1)), ("time", "pos"))
    reverse_m = (wide(previous("pos")) - col("pos")) * direction_sign()
    is_wrong_way = (gap_before() <= MAX_GAP_S) & reverse_m.between(
        min_metres, gap_before() * MAX_METRES_PER_S
    )
    is_duplicate = gap_before().eqNullSafe(0) & (reverse_m == 0)
    # Filter early: nearly every sighting is followed by a forward move, so it can't start a run.
    can_start_run = ~is_duplicate & (
        (wide(following("pos")) - col("pos")) * direction_sign() <= 0
    )
    candidates = (
        tracks.with_previous("time", "pos")
        .with_following("pos")
        .where(is_wrong_way | can_start_run)
    )
    runs = candidates.summarize_runs(
        "run",
        continues=is_wrong_way,
        time1=run.least("time"),
        time2=run.greatest("time"),
        pos1=run.first("pos"),
        pos2=run.last("pos"),
        moves=run.count(is_wrong_way),
    )
    episodes = materialize(runs.where(col("moves") >= min_moves).drop("run"))
    alerts = materialize(
        section_speed_alerts(prefilter(reports, episodes.select(*TRACK_KEY)), section)
    )

    # Count overlaps as the alerts that started before the episode's end minus those that ended by its start.
    probes = episodes.selectExpr(
        "*", "stack(2, time2 - 1L, true, bigint(time1), false) AS (at, is_end)"
    )
    events = alerts.selectExpr(
        *TRACK_KEY,
        "stack(2, bigint(time1), 1, 0, bigint(time2), 0, 1) AS (at, begun, ended)",
    )
    totals = interleave(probes, events, TRACK_KEY, ["at"]).with_running_sum(
        begun=expr("coalesce(begun, 0)"), ended=expr("coalesce(ended, 0)")
    )
    return (
        select_probe_rows(totals)
        .groupBy(*episodes.columns)
        .agg(expr("sum(if(is_end, begun, -ended)) AS section_alerts"))
    )


def low_gauge_suspects(
    reports: DataFrame,
    low_ratio: float = 0.9,
    min_intervals: int = 10,
    min_low_percent: int = 80,
    min_metres_per_s: int = 5,
    limit: int = SPEED_LIMIT_MPH,
) -> DataFrame:
    """Find vehicles that usually report less than ``low_ratio`` of the speed measured from their positions.

    Intervals with a reporting gap or a very low or impossible speed are excluded. ``missed_alerts`` counts intervals
    in which the measured speed exceeded the limit but the reported speed, which the speed radar uses, did not.
    """
    legs = (
        track_timeline(reports, ("time", "pos", "spd"))
        .with_previous("time", "pos")
        .rows
    )
    metres = distance(previous("pos"), "pos")
    seconds = gap_before()
    is_valid = seconds.between(1, MAX_GAP_S) & metres.between(
        seconds * min_metres_per_s, seconds * MAX_METRES_PER_S
    )
    measured_mph = average_mph(metres, seconds)
    reported_mph = col("spd")
    vehicle_stats = (
        legs.where(is_valid)
        .groupBy("vid")
        .agg(
            count("*").alias("intervals"),
            count_if(reported_mph < low_ratio * measured_mph).alias("low_intervals"),
            (F.sum(reported_mph) / F.sum(measured_mph)).alias("gauge_ratio"),
            count_if((measured_mph > limit) & (reported_mph <= limit)).alias(
                "missed_alerts"
            ),
        )
    )
    return vehicle_stats.where(
        f"intervals >= {min_intervals} AND 100 * low_intervals >= {min_low_percent} * intervals"
    )


def fill_report_gaps(reports: DataFrame, max_fill_gap_s: int = 300) -> DataFrame:
    """Return the complete reports, with short gaps filled by ``estimated`` rows at the standard interval.

    Positions are linearly interpolated between the surrounding reports, and other fields are forward-filled.
    A gap that implies an impossible speed is left unfilled.
    """
    with_next = (
        track_timeline(reports, FULL_TIME_ORDER).with_following("time", "pos").rows
    )
    seconds = elapsed("time", following("time"))
    metres = wide(following("pos")) - col("pos")
    is_fillable = seconds.between(MAX_GAP_S + 1, max_fill_gap_s) & (
        F.abs(metres) <= seconds * MAX_METRES_PER_S
    )
    # Stop interpolating once the next real report is within MAX_GAP_S.
    last_step = when(
        is_fillable, seconds - (MAX_GAP_S + 1 - REPORT_INTERVAL_S)
    ).otherwise(0)
    steps = with_next.withColumn(
        "step", explode(sequence(lit(0), last_step, lit(REPORT_INTERVAL_S)))
    )
    is_estimated = col("step") > 0
    pos = col("pos") + floor_div(metres * col("step"), seconds)
    estimates = {
        "time": col("time") + col("step"),
        "pos": pos,
        "seg": floor_div(pos, SEGMENT_METRES),
    }
    filled_cols = {
        name: when(is_estimated, value.cast("int")).otherwise(col(name))
        for name, value in estimates.items()
    }
    return steps.withColumns(filled_cols).select(
        *REPORT_FIELDS, is_estimated.alias("estimated")
    )
