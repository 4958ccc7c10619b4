"""Group related stops into collisions, incidents and secondary accident chains.

Each function takes the output of ``stop_episodes``. In a pile-up every stop is near every other,
so stops are compared only with their nearest neighbours rather than pairwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_distinct,
    sort_array,
    struct,
)

from roadwatch.functions.measures import wide
from roadwatch.operators.hazards import join_nearest_ahead
from roadwatch.rules import SEGMENT_METRES
from roadwatch.scaling.graphs import assign_node_ids, find_roots, with_component
from roadwatch.scaling.ranges import (
    mirror_rows,
    interleave,
    assign_time_blocks,
    select_probe_rows,
)
from roadwatch.scaling.reuse import prepare_lookup_table, materialize
from roadwatch.scaling.timeline import Timeline
from roadwatch.schema import ROAD_KEY, STOP_KEY

_LOCATION_KEY = (*ROAD_KEY, "pos")
PILEUP_KEY = (*_LOCATION_KEY, "pileup")
_ROAD_TIME_KEY = (*ROAD_KEY, "level", "block")


def with_pileup(stops: DataFrame) -> DataFrame:
    """Add a ``pileup`` number per position, grouping stops that overlap in time directly or transitively."""
    timeline = Timeline.of(
        materialize(stops), _LOCATION_KEY, ["time1", "time2"]
    ).with_earlier_max(blocked_until=col("time2"))
    numbered = timeline.with_run_number(
        "pileup", continues=col("time1") <= col("blocked_until")
    )
    return numbered.rows.select(*stops.columns, "pileup")


def multi_vehicle_accidents(stops: DataFrame) -> DataFrame:
    """Find likely collisions: two or more vehicles whose stops at the same position overlap in time."""
    per_vehicle = (
        with_pileup(stops)
        .groupBy(*PILEUP_KEY, "vid")
        .agg(
            F.min("time1").alias("time1"),
            F.max("time2").alias("time2"),
            count("*").alias("episodes"),
        )
    )
    return (
        per_vehicle.groupBy(*PILEUP_KEY)
        .agg(
            F.min("time1").alias("time1"),
            F.max("time2").alias("time2"),
            F.sum("episodes").alias("episodes"),
            count("*").alias("vehicles"),
            array_join(sort_array(collect_list("vid")), ",").alias("vids"),
        )
        .where("vehicles >= 2")
        .drop("pileup")
    )


def incident_clusters(
    stops: DataFrame, max_distance_m: int = SEGMENT_METRES
) -> DataFrame:
    """Cluster stops into incidents and return each stop with its incident summary.

    Stops on the same road are linked if they overlap in time and lie within ``max_distance_m`` metres.
    An incident is a connected component of the resulting graph.
    """
    stops = assign_node_ids(stops.select(*STOP_KEY, "time2"))
    clustered = materialize(
        with_component(stops, _links_to_neighbours(stops, max_distance_m))
    )
    first_stop = F.min(struct("time1", "vid", "pos"))
    incidents = clustered.groupBy("component").agg(
        first_stop["time1"].alias("first_time"),
        first_stop["vid"].alias("first_vid"),
        first_stop["pos"].alias("first_pos"),
        F.max("time2").alias("incident_end"),
        count("*").alias("episodes"),
        count_distinct("vid").alias("vehicles"),
    )
    return (
        clustered.select(*STOP_KEY, "component")
        .join(prepare_lookup_table(incidents), "component")
        .drop("component")
    )


def secondary_accident_chains(
    stops: DataFrame, max_distance_m: int = SEGMENT_METRES
) -> DataFrame:
    """Return each stop with its parent and the root of its parent chain.

    The parent is the nearest other vehicle that was already stopped, at most ``max_distance_m`` metres ahead,
    when this one stopped. Ties are broken by earliest start, then smallest id, then smallest segment.
    """
    stops = assign_node_ids(stops.select(*STOP_KEY, "time2"))
    parents = materialize(_find_blockers(stops, max_distance_m))
    roots = stops.selectExpr(
        "node AS root", "vid AS root_vid", "pos AS root_pos", "time1 AS root_time"
    )
    chains = parents.join(find_roots(parents), "node").join(roots, "root")
    return stops.join(chains, "node", "left").selectExpr(
        *STOP_KEY,
        "parent_vid",
        "coalesce(depth, 0) AS depth",
        "coalesce(root_vid, vid) AS root_vid",
        "coalesce(root_pos, pos) AS root_pos",
        "coalesce(root_time, time1) AS root_time",
    )


def _links_to_neighbours(stops: DataFrame, max_distance_m: int) -> DataFrame:
    """Link each stop to the nearest stop on each side that is active when it starts.

    This keeps all active stops connected to their neighbours within ``max_distance_m``, so it gives the
    same incidents as linking every pair. Ties on position are broken by node id.
    """
    active_stops, stop_starts = assign_time_blocks(
        stops.select(
            *_LOCATION_KEY,
            "node",
            wide("time1").alias("start"),
            wide("time2").alias("end"),
        ),
        stops.select(*_LOCATION_KEY, "node", col("time1").alias("at")),
    )
    candidates = mirror_rows(active_stops, "pos", "node").withColumn(
        "nearest", struct("pos", "node")
    )
    # Decrement the node id so that a probe sorts just before its own candidate row and can't match itself.
    probes = mirror_rows(
        stop_starts.withColumn("a", col("node")), "pos", "node"
    ).withColumn("node", col("node") - 1)
    timeline = interleave(
        probes, candidates, [*_ROAD_TIME_KEY, "side"], ["pos", "node"]
    )
    return (
        select_probe_rows(timeline.with_running_max(nearest=col("nearest")))
        .where(col("pos") - col("nearest.pos") <= max_distance_m)
        .selectExpr("a", "nearest.node * side AS b")
    )


def _find_blockers(stops: DataFrame, max_distance_m: int) -> DataFrame:
    """Return ``(node, parent, parent_vid)`` for stops that began behind another stopped vehicle."""
    # Bitwise NOT reverses the sort order without overflowing, so max picks the smallest value.
    tie_breaker = "struct(~time1 AS time1, ~vid AS vid, ~seg AS seg) AS seniority"
    active_stops, stop_starts = assign_time_blocks(
        stops.selectExpr(
            *_LOCATION_KEY,
            "vid",
            tie_breaker,
            "node",
            "bigint(time1) + 1 AS start",
            "bigint(time2) AS `end`",
        ),
        stops.selectExpr(*_LOCATION_KEY, "vid", "node", "time1 AS at"),
    )
    return (
        join_nearest_ahead(stop_starts, active_stops, _ROAD_TIME_KEY, max_distance_m)
        .groupBy("node")
        .agg(F.max("ahead").alias("ahead"))
        .selectExpr("node", "ahead.node AS parent", "ahead.vid AS parent_vid")
    )
