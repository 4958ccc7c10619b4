"""Classifier that separates accidents from rest stops, queues and stale positions, using patrol checks as labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, least, lit, log1p, struct, when

from roadwatch.functions.measures import elapsed, wide
from roadwatch.models import HOLDOUT_FROM_S
from roadwatch.models.scoring import clip_speed, with_score
from roadwatch.operators.accidents import stop_episodes
from roadwatch.operators.incidents import PILEUP_KEY, with_pileup
from roadwatch.operators.reports import complete_reports
from roadwatch.operators.standstills import approaching_traffic
from roadwatch.rules import MAX_GAP_S
from roadwatch.scaling.ranges import (
    ANY_SPAN_BUCKET_WIDTHS,
    SHORT_SPAN_BUCKET_WIDTHS,
    group_seconds_by_span,
)
from roadwatch.scaling.reuse import prepare_lookup_table, materialize, prefilter
from roadwatch.schema import STOP_KEY, TRACK_KEY


def accident_classifier(
    reports: DataFrame, patrol_checks: DataFrame, holdout_from: int = HOLDOUT_FROM_S
) -> DataFrame:
    """Score each stop with the probability that it is a real accident.

    ``label`` is the last patrol result entered for the vehicle during the stop, if any. Stops that begin
    at ``holdout_from`` or later are ``held_out``: they are scored but excluded from training.
    """
    stops = materialize(with_pileup(stop_episodes(reports)))
    multi_vehicle_flags = stops.groupBy(*PILEUP_KEY).agg(
        (F.min("vid") != F.max("vid")).alias("has_company")
    )
    examples = materialize(
        stops.join(approaching_traffic(stops, reports, segments=1), [*STOP_KEY])
        .join(prepare_lookup_table(multi_vehicle_flags), [*PILEUP_KEY])
        .join(
            prepare_lookup_table(_vehicle_features(stops, reports)),
            [*TRACK_KEY, "time1"],
        )
        .join(
            prepare_lookup_table(_patrol_labels(stops, patrol_checks)),
            ["vid", "xway", "time1", "time2"],
        )
        .withColumn("held_out", col("time1") >= holdout_from)
    )
    features = {
        "another vehicle stands on the same spot": col("has_company"),
        "how long it lasts": log1p(least(elapsed("time1", "time2"), lit(3600))),
        "the gauge agrees that it stands": col("at_rest"),
        "it blocks a travel lane": col("in_lane"),
        "its speed just before": clip_speed("approach_spd"),
        "the traffic's speed before": clip_speed("spd_before"),
        "the traffic's speed after": clip_speed("spd_after"),
    }
    scored = with_score(examples, features, when(~col("held_out"), col("label")))
    return scored.select(*STOP_KEY, "label", "held_out", "score")


def _vehicle_features(stops: DataFrame, reports: DataFrame) -> DataFrame:
    """Aggregate the vehicle's speed and lane from two reporting intervals before the stop begins to three after."""
    per_second = (
        prefilter(complete_reports(reports), stops.select(*TRACK_KEY))
        .groupBy(*TRACK_KEY, "time")
        .agg(avg("spd").alias("spd"), expr("avg(int(lane BETWEEN 1 AND 3)) AS in_lane"))
    )
    start = wide("time1") - 2 * MAX_GAP_S
    end = wide("time1") + 3 * MAX_GAP_S
    return group_seconds_by_span(
        stops.select(*TRACK_KEY, "time1").distinct(),
        per_second,
        TRACK_KEY,
        start,
        end,
        SHORT_SPAN_BUCKET_WIDTHS,
    ).agg(
        expr("max_by(spd, if(time < time1, time, NULL)) AS approach_spd"),
        expr("avg(int(spd = 0)) FILTER (WHERE time >= time1) AS at_rest"),
        expr("avg(in_lane) FILTER (WHERE time >= time1) AS in_lane"),
    )


def _patrol_labels(stops: DataFrame, patrol_checks: DataFrame) -> DataFrame:
    join_key = ["vid", "xway"]
    latest_checks = (
        patrol_checks.dropna()
        .groupBy(*join_key, "time")
        .agg(F.max(struct("check_id", "is_accident")).alias("last"))
    )
    spans = stops.select(*join_key, "time1", "time2").distinct()
    checks_by_stop = group_seconds_by_span(
        spans,
        latest_checks,
        join_key,
        wide("time1"),
        wide("time2"),
        ANY_SPAN_BUCKET_WIDTHS,
    )
    return checks_by_stop.agg(F.max("last")["is_accident"].alias("label"))
