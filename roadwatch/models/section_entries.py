"""Prediction of section alerts when a vehicle enters the section, early enough to warn it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    when,
)

from roadwatch.functions.measures import average_mph, distance, elapsed, floor_to
from roadwatch.models import HOLDOUT_FROM_S
from roadwatch.models.scoring import clip_speed, with_score
from roadwatch.operators.reports import complete_reports
from roadwatch.operators.sections import (
    is_boundary_segment,
    inside_section,
    summarize_visits,
    track_timeline,
)
from roadwatch.rules import RADAR_SECTION, Section
from roadwatch.scaling import run_measures as run
from roadwatch.scaling.reuse import materialize
from roadwatch.scaling.timeline import previous
from roadwatch.schema import FULL_TIME_ORDER, ROAD_KEY, SEGMENT_KEY, TRACK_KEY

_APPROACH_REPORTS = 3
_TRAFFIC_MINUTES = 3


def section_alert_prediction(
    reports: DataFrame,
    holdout_from: int = HOLDOUT_FROM_S,
    section: Section = RADAR_SECTION,
) -> DataFrame:
    """Train on the traversals that end before ``holdout_from`` and score those that start at or after it.

    Features use only reports from at or before the start of the traversal.
    """
    examples = materialize(
        _section_entries(reports, section)
        .withColumn("minute", floor_to("time1", 60))
        .join(_recent_traffic_features(reports, section), [*ROAD_KEY, "minute"], "left")
    )
    entry_speed = clip_speed("entry_spd")
    approach_speed = clip_speed("run_up_spd", entry_speed)
    features = {
        "the speed on its gauge": entry_speed,
        "its true speed on the run-up": approach_speed,
        "that speed is above the limit": approach_speed > section.limit_mph,
        "the section's mean speed": clip_speed("section_spd"),
        "the speed in its slowest segment": clip_speed("slowest_spd"),
    }
    scored = with_score(
        examples, features, when(col("time2") < holdout_from, col("alerted"))
    )
    return scored.where(col("time1") >= holdout_from).select(
        *TRACK_KEY, "time1", "alerted", "score"
    )


def _section_entries(reports: DataFrame, section: Section) -> DataFrame:
    """Return each timed traversal with its alert label and the vehicle's entry and approach speeds."""

    def average_speed_since(lag: int) -> Column:
        return average_mph(
            distance(previous("pos", lag), "pos"),
            elapsed(previous("time", lag), "time"),
        )

    tracks = track_timeline(reports, FULL_TIME_ORDER, _APPROACH_REPORTS).with_previous(
        "pos"
    )
    approach_speed = coalesce(
        *map(average_speed_since, range(_APPROACH_REPORTS, 0, -1))
    )
    visits = summarize_visits(
        inside_section(tracks, section),
        entry_spd=run.first("spd", is_boundary_segment()),
        run_up_spd=run.first(approach_speed, is_boundary_segment()),
    )
    alerted = (col("avg_spd") > section.limit_mph).alias("alerted")
    return visits.where(isnotnull("avg_spd")).select(
        *TRACK_KEY, "time1", "time2", "entry_spd", "run_up_spd", alerted
    )


def _recent_traffic_features(reports: DataFrame, section: Section) -> DataFrame:
    """Compute the section's mean and minimum segment speed per road and minute, over the preceding few minutes."""
    target_minutes = explode(
        sequence(col("minute") + 60, col("minute") + 60 * _TRAFFIC_MINUTES, lit(60))
    )
    return (
        complete_reports(reports)
        .where(col("seg").between(section.lo, section.hi))
        .groupBy(*SEGMENT_KEY, floor_to("time", 60).alias("minute"))
        .agg(count("*").alias("reports"), F.sum(clip_speed("spd")).alias("total"))
        .withColumn("minute", target_minutes)
        .groupBy(*SEGMENT_KEY, "minute")
        .agg((F.sum("total") / F.sum("reports")).alias("spd"))
        .groupBy(*ROAD_KEY, "minute")
        .agg(avg("spd").alias("section_spd"), F.min("spd").alias("slowest_spd"))
    )
