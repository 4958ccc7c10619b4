"""Detect vehicle ids shared by several vehicles and split their reports into separate tracks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from roadwatch.functions.measures import distance, signed_position, wide
from roadwatch.operators.alerts import ACCIDENT, SECTION, detect_alerts, format_alerts
from roadwatch.operators.reports import complete_reports, gap_before
from roadwatch.rules import DEFAULT_RULES, MPH_PER_METRE_PER_SECOND, Rules
from roadwatch.scaling.graphs import assign_node_ids, find_roots
from roadwatch.scaling.ranges import as_of_join, mirror_rows
from roadwatch.scaling.reuse import prepare_lookup_table, materialize
from roadwatch.scaling.timeline import Timeline, previous
from roadwatch.schema import TRACK_KEY

# Candidate gaps, in seconds, between a vehicle's reports: one interval, or two or three if reports were
# lost. Each maps to a penalty in metres, so a rare interval needs a closer match to be chosen.
_REPORT_INTERVAL_S = 30
_INTERVAL_PENALTIES = {
    _REPORT_INTERVAL_S: 0,
    29: 15,
    31: 15,
    32: 15,
    60: 100,
    59: 160,
    61: 160,
    62: 160,
    90: 220,
}

# Maximum position error, in metres and including penalties, for matching two reports to the same vehicle.
_MAX_POSITION_ERROR_M = 400

# Penalty, in metres, for assuming that the position froze while the reported speed was non-zero.
_FROZEN_PENALTY_M = 10

# Positions are scaled to fractions of a metre. The lane adds an offset of less than half a metre, so it
# only breaks ties between vehicles that are side by side.
_STEPS_PER_METRE = 16

_SIGHTING_KEY = (*TRACK_KEY, "time", "pos", "lane")


def shared_id_suspects(
    reports: DataFrame, max_metres_per_s: int = 100, min_jumps: int = 3
) -> DataFrame:
    """Find ids with repeated jumps: impossibly fast moves, or reports from two highways in the same second.

    ``min_jumps`` defaults to three because a single position outlier already causes two jumps.
    """
    order = ("time", "xway", "pos")
    sightings = (
        Timeline.of(complete_reports(reports), ["vid"], order, reach=1)
        .with_previous(*order)
        .rows
    )
    same_highway = previous("xway") == col("xway")
    distance_m = distance(previous("pos"), "pos")
    is_duplicate = same_highway & (gap_before() == 0) & (distance_m == 0)
    is_jump = when(
        same_highway, distance_m > gap_before() * max_metres_per_s
    ).otherwise(gap_before() == 0)
    return (
        sightings.groupBy("vid")
        .agg(
            (count("*") - count_if(is_duplicate)).alias("sightings"),
            count_if(is_jump).alias("jumps"),
            F.min(when(is_jump, col("time"))).alias("first_jump_time"),
        )
        .where(col("jumps") >= min_jumps)
    )


def untangle_shared_ids(reports: DataFrame) -> DataFrame:
    """Assign each complete report the ``track`` and ``unit_id`` of the vehicle that most likely sent it.

    The reports of a suspect id are split into tracks, numbered from 1 in order of appearance, and each
    track gets its own ``unit_id``. Any other id has one track and keeps its ``vid`` as ``unit_id``.
    Replace ``vid`` with ``unit_id`` to run a detector on the separated vehicles.
    """
    suspects = _suspect_ids(reports)
    unshared_reports = complete_reports(reports).join(suspects, "vid", "left_anti")
    single_tracks = unshared_reports.withColumns(
        {"track": lit(1), "unit_id": col("vid")}
    )
    return (
        _split_shared_ids(reports, suspects)
        .unionByName(single_tracks)
        .select(*reports.columns, "track", "unit_id")
    )


def untangled_alerts(reports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Detect section and accident alerts for each vehicle that shares a suspect id.

    Most of these are missed while the vehicles' reports are interleaved. Each ``value`` is a standard alert
    line containing the shared id, and ``track`` identifies the vehicle that raised it.
    """
    split_reports = materialize(_split_shared_ids(reports, _suspect_ids(reports)))
    unit_lookup = split_reports.select("unit_id", "vid", "track").distinct()

    def build_alerts(kind: str) -> DataFrame:
        alerts = detect_alerts(
            split_reports.withColumn("vid", col("unit_id")), kind, rules
        )
        return format_alerts(
            alerts.withColumnRenamed("vid", "unit_id").join(unit_lookup, "unit_id"),
            kind,
            "track",
        )

    return build_alerts(SECTION).unionByName(build_alerts(ACCIDENT))


def _suspect_ids(reports: DataFrame) -> DataFrame:
    return prepare_lookup_table(shared_id_suspects(reports).select("vid"))


def _split_shared_ids(reports: DataFrame, suspects: DataFrame) -> DataFrame:
    shared_reports = complete_reports(reports).join(suspects, "vid", "left_semi")
    return shared_reports.join(
        _assign_tracks(shared_reports), [*_SIGHTING_KEY]
    ).withColumn("unit_id", xxhash64("vid", "track"))


def _assign_tracks(reports: DataFrame) -> DataFrame:
    """Assign a track number to each distinct sighting, with one track per chain of predecessors."""
    sightings = assign_node_ids(
        reports.groupBy(*_SIGHTING_KEY).agg(F.min("spd").alias("spd"))
    )
    roots = find_roots(_find_predecessors(sightings))
    with_roots = materialize(
        sightings.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
    )
    track_starts = Timeline.of(
        with_roots.where("root = node"), ["vid"], ["time", "xway", "dir", "pos", "lane"]
    )
    track_numbers = track_starts.with_running_sum(track=lit(1)).rows.select(
        "root", "track"
    )
    return with_roots.join(track_numbers, "root").select(*_SIGHTING_KEY, "track")


def _find_predecessors(sightings: DataFrame) -> DataFrame:
    """Match sightings to their predecessors by dead reckoning and return ``(node, parent)`` edges.

    A sighting's speed gives an estimate of its position one interval earlier. It is matched to the sighting
    nearest that estimate, or to one at its own position in case the position is frozen. If several match the
    same parent, the one with the lowest error is kept and the others start new tracks.
    """
    # Most sightings match at the standard interval with an error below any penalty, so they can skip the other intervals.
    min_penalty = min(penalty for penalty in _INTERVAL_PENALTIES.values() if penalty)
    fast_matches = materialize(
        _find_best_parents(sightings, sightings, {_REPORT_INTERVAL_S: 0}).where(
            col("misfit") < min_penalty
        )
    )
    fallback_matches = _find_best_parents(
        sightings.join(fast_matches, "node", "left_anti"),
        sightings,
        _INTERVAL_PENALTIES,
    )
    by_parent = fast_matches.unionByName(fallback_matches).groupBy("parent")
    return by_parent.agg(
        min_by("node", struct("misfit", "seen_at", "pos", "lane")).alias("node")
    )


def _find_best_parents(
    children: DataFrame, sightings: DataFrame, penalties: dict[int, int]
) -> DataFrame:
    """Find each child's lowest-error ``parent`` across the given intervals, if any is within tolerance."""
    intervals = explode(
        map_from_arrays(lit(list(penalties)), lit(list(penalties.values())))
    )
    travelled_m = F.round(wide("spd") * col("seconds") / MPH_PER_METRE_PER_SECOND)
    scaled_pos = signed_position() * _STEPS_PER_METRE + pmod(
        "lane", lit(_STEPS_PER_METRE // 2)
    )
    hypotheses = children.select(
        "*", col("time").alias("seen_at"), intervals.alias("seconds", "handicap")
    ).withColumn("frozen", explode(array_distinct(array(lit(False), travelled_m != 0))))
    estimates = hypotheses.withColumns(
        {
            "time": wide("time") - col("seconds"),
            "at": scaled_pos
            - when(col("frozen"), 0).otherwise(travelled_m * _STEPS_PER_METRE),
            "handicap": col("handicap")
            + when(col("frozen"), _FROZEN_PENALTY_M).otherwise(0),
        }
    )
    candidates = sightings.select(
        *TRACK_KEY, wide("time").alias("time"), scaled_pos.alias("at"), "node"
    )
    nearest = as_of_join(
        mirror_rows(estimates, "at"),
        mirror_rows(candidates, "at"),
        [*TRACK_KEY, "time", "side"],
        "at",
        "found",
    )
    error_m = (col("at") - col("found.at")) / _STEPS_PER_METRE
    return (
        nearest.withColumn("misfit", error_m + col("handicap"))
        # A frozen position may jitter by a metre.
        .where(
            (col("misfit") <= _MAX_POSITION_ERROR_M)
            & (~col("frozen") | (error_m < 1.5))
        )
        .groupBy("node", "seen_at", "pos", "lane")
        .agg(
            expr("min_by(found.node, struct(misfit, seconds, found.at)) AS parent"),
            F.min("misfit").alias("misfit"),
        )
    )
