"""Speed radar: detect reports whose self-reported speed exceeds the limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, least, lit, pmod, xxhash64

from roadwatch.functions.measures import is_speeding, wide
from roadwatch.operators.reports import complete_reports, gap_before
from roadwatch.rules import MAX_GAP_S, SPEED_LIMIT_MPH
from roadwatch.scaling import run_measures as run
from roadwatch.scaling.ranges import as_of_join
from roadwatch.scaling.reuse import MAX_BROADCAST_ROWS
from roadwatch.scaling.timeline import Timeline, previous
from roadwatch.schema import FULL_TIME_ORDER, SEGMENT_KEY, TRACK_KEY

SPEEDING_ALERT_FIELDS = ("time", "vid", "xway", "spd")


def speeding_alerts(reports: DataFrame, limit: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Return one alert per report strictly above the limit. Needs no shuffle and supports streaming DataFrames."""
    return (
        complete_reports(reports)
        .where(is_speeding(limit))
        .select(*SPEEDING_ALERT_FIELDS)
    )


def speeding_episodes(
    reports: DataFrame, limit: int = SPEED_LIMIT_MPH, max_gap: int = MAX_GAP_S
) -> DataFrame:
    """Group consecutive speeding reports into episodes. A report within the limit or a reporting gap ends one."""
    return speeding_episodes_from_tracks(
        Timeline.of(complete_reports(reports), TRACK_KEY, FULL_TIME_ORDER, reach=1),
        limit,
        max_gap,
    )


def speeding_episodes_from_tracks(
    tracks: Timeline, limit: int, max_gap: int = MAX_GAP_S
) -> DataFrame:
    """Compute ``speeding_episodes`` from a track timeline sorted by ``FULL_TIME_ORDER``."""
    speeding = tracks.with_previous("time", "spd").where(is_speeding(limit))
    episodes = speeding.summarize_runs(
        "episode",
        continues=(previous("spd") > limit) & (gap_before() <= max_gap),
        time1=run.least("time"),
        time2=run.greatest("time"),
        reports=run.count(),
        max_spd=run.greatest("spd"),
    )
    return episodes.drop("episode")


def posted_limit_alerts(
    reports: DataFrame, sign_changes: DataFrame, default: int = SPEED_LIMIT_MPH
) -> DataFrame:
    """Return reports above the limit posted on their segment's variable sign as of the report time.

    The latest change applies; for changes in the same second, the later entry takes precedence. ``default``
    applies before a sign's first change, while it is off, and in segments without a sign.
    """
    changes = sign_changes.dropna(subset=[*SEGMENT_KEY, "from_time"]).select(
        *SEGMENT_KEY, col("from_time").alias("time"), "change_id", "limit_mph"
    )
    candidates = _filter_above_lowest_limit(complete_reports(reports), changes, default)
    return (
        as_of_join(
            candidates.select("time", "vid", *SEGMENT_KEY, "spd"),
            changes,
            SEGMENT_KEY,
            on="time",
            into="change",
        )
        .select(
            "*",
            coalesce("change.limit_mph", lit(default)).alias("limit_mph"),
            "change.change_id",
        )
        .where(col("spd") > col("limit_mph"))
        .drop("change")
    )


def _filter_above_lowest_limit(
    reports: DataFrame, changes: DataFrame, default: int
) -> DataFrame:
    """Drop reports at or below their segment's lowest-ever limit to reduce the shuffle size.

    Segments are hashed into a bounded number of buckets, and segments that collide use the lowest of their limits.
    """
    bucket = pmod(xxhash64(*map(wide, SEGMENT_KEY)), lit(MAX_BROADCAST_ROWS))
    min_limits = changes.groupBy(bucket.alias("slot")).agg(
        F.min("limit_mph").alias("lowest")
    )
    with_limits = reports.join(broadcast(min_limits), bucket == col("slot"), "left")
    return with_limits.where(col("spd") > least("lowest", lit(default)))
