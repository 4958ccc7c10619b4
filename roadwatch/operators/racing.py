"""Detect vehicles that repeatedly speed through the radar section together.

Two alerts of different vehicles *co-occur* if they start on the same road at about the same time, and
two vehicles with at least two co-occurrences are *partners*. On a busy road every alert co-occurs with
many others by chance, so co-occurrences are not enumerated. Instead, each vehicle's own passes are paired
and vehicles are joined on both passes at once, which eliminates most chance matches. Co-occurrences are
counted directly only for a vehicle with more pass pairs than co-occurrences, such as a shared id.

Vehicles whose passes co-occur with exactly the same alerts form a convoy, which is matched once and
weighted by its size. A group that travels together therefore costs no more than a single vehicle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    isnull,
    posexplode,
    sort_array,
    struct,
)

from roadwatch.functions.measures import floor_to
from roadwatch.scaling.graphs import with_component
from roadwatch.scaling.reuse import prepare_lookup_table, materialize
from roadwatch.schema import ROAD_KEY


def racing_groups(
    section_alerts: DataFrame, within_s: int = 30, few_passes: int = 12
) -> DataFrame:
    """Return each vehicle that has a partner, with its partner count and its group's smallest id and size.

    A group is a connected component of the partner graph. ``few_passes`` only selects between the two
    join strategies for finding a vehicle's partners and never changes the result.
    """
    passes = materialize(_find_co_occurring_passes(section_alerts, within_s))
    vehicles = materialize(_group_convoys(passes, few_passes))
    representatives = vehicles.where("vid = node")
    edges = _link_by_pass_pairs(
        representatives.where("NOT busy"), within_s
    ).unionByName(
        _link_by_co_occurrence_count(passes.join(representatives, "vid"), within_s)
    )
    edges = materialize(
        edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        ).distinct()
    )

    convoy_sizes = vehicles.groupBy("node").agg(
        count("*").alias("size"), F.max("count").alias("passes")
    )
    external_partners = (
        edges.join(convoy_sizes.withColumnRenamed("node", "b"), "b")
        .groupBy("a")
        .agg(F.sum("size"))
    )
    convoys = (
        convoy_sizes.join(external_partners.toDF("node", "outside"), "node", "left")
        .selectExpr(
            "node",
            "size",
            "coalesce(outside, 0) + if(passes >= 2, size - 1, 0) AS partners",
        )
        .where("partners > 0")
    )
    convoys = materialize(with_component(convoys, edges))
    groups = convoys.groupBy("component").agg(
        F.min("node").alias("group_vid"), F.sum("size").alias("group_size")
    )
    grouped_convoys = convoys.join(prepare_lookup_table(groups), "component")
    return vehicles.join(grouped_convoys, "node").select(
        "vid", "partners", "group_vid", "group_size"
    )


def _find_co_occurring_passes(section_alerts: DataFrame, within_s: int) -> DataFrame:
    """Return ``(vid, pass, meetings)`` for alerts that co-occur with another vehicle's.

    Start times whose windows contain the same alerts are equivalent, so each pass is normalized to the earliest.
    """
    passes = materialize(
        section_alerts.selectExpr("vid", *ROAD_KEY, "bigint(time1) AS time")
    )
    per_second = passes.groupBy(*ROAD_KEY, "time").agg(
        count("*").alias("n"), F.min("vid").alias("lo"), F.max("vid").alias("hi")
    )
    window = (
        Window.partitionBy(*ROAD_KEY).orderBy("time").rangeBetween(-within_s, within_s)
    )
    windowed = per_second.withColumns(
        {
            "reach": struct(F.min("time").over(window), F.max("time").over(window)),
            "meetings": F.sum("n").over(window),
            "has_company": F.min("lo").over(window) != F.max("hi").over(window),
        }
    )
    first_time = (
        F.min("time").over(Window.partitionBy(*ROAD_KEY, "reach")).alias("time")
    )
    pass_lookup = windowed.where("has_company").select(
        *ROAD_KEY, "time", struct(*ROAD_KEY, first_time).alias("pass"), "meetings"
    )
    return passes.join(prepare_lookup_table(pass_lookup), [*ROAD_KEY, "time"]).select(
        "vid", "pass", "meetings"
    )


def _group_convoys(passes: DataFrame, few_passes: int) -> DataFrame:
    """Return one row per vehicle, with ``node`` set to the smallest id among vehicles with identical passes.

    Each such convoy is matched once for all its members. ``busy`` vehicles (hot keys) get their own node,
    and their passes are never collected into an ``itinerary``.
    """
    totals = passes.groupBy("vid").agg(
        count("*").alias("count"), F.sum("meetings").alias("meetings")
    )
    hot_keys = materialize(
        totals.where(f"count > {few_passes} AND count > sqrt(meetings)").drop(
            "meetings"
        )
    )
    itineraries = (
        materialize(passes.join(hot_keys, "vid", "left_anti"))
        .groupBy("vid")
        .agg(
            count("*").alias("count"),
            sort_array(collect_list("pass")).alias("itinerary"),
        )
    )
    representatives = materialize(
        itineraries.groupBy("itinerary").agg(F.min("vid").alias("node"))
    )
    singletons = hot_keys.withColumn("node", col("vid"))
    vehicles = itineraries.join(representatives, "itinerary").unionByName(
        singletons, allowMissingColumns=True
    )
    return vehicles.withColumn("busy", isnull("itinerary"))


def _link_by_pass_pairs(representatives: DataFrame, within_s: int) -> DataFrame:
    """Return edges where two passes of ``a`` each co-occur with a pass of ``b``, possibly the same one."""
    pairs = representatives.select(
        "node", "itinerary", posexplode("itinerary").alias("index", "first")
    ).selectExpr(
        "node",
        "first",
        "posexplode(slice(itinerary, index + 1, size(itinerary))) AS (step, second)",
    )
    # Two passes of a vehicle can share a normalized time, so distinguish them by array index.
    left = pairs.where("step > 0").drop("step").toDF("a", "a_first", "a_second")
    right = pairs.drop("step").toDF("b", "b_first", "b_second")
    for join_key in ("first", "second"):
        left = left.withColumn(
            join_key, _explode_nearby_buckets(f"a_{join_key}", within_s)
        )
        right = right.withColumn(join_key, _bucket_key(f"b_{join_key}", within_s))
    both_co_occur = _is_within_window(
        "a_first", "b_first", within_s
    ) & _is_within_window("a_second", "b_second", within_s)
    return (
        left.join(right, ["first", "second"])
        .where(both_co_occur)
        .where("a != b")
        .select("a", "b")
    )


def _link_by_co_occurrence_count(passes: DataFrame, within_s: int) -> DataFrame:
    """Return edges from each ``busy`` vehicle to every node it co-occurs with at least twice."""
    left = passes.where("busy").selectExpr("node AS a", "pass AS a_pass")
    right = passes.selectExpr("node AS b", "pass AS b_pass")
    return (
        left.withColumn("slot", _explode_nearby_buckets("a_pass", within_s))
        .join(right.withColumn("slot", _bucket_key("b_pass", within_s)), "slot")
        .where(_is_within_window("a_pass", "b_pass", within_s))
        .where("a != b")
        .groupBy("a", "b")
        .count()
        .where("count >= 2")
        .select("a", "b")
    )


def _is_within_window(left_col: str, right_col: str, within_s: int) -> Column:
    return F.abs(col(f"{left_col}.time") - col(f"{right_col}.time")) <= within_s


def _bucket_key(name: str, within_s: int, offset_s: int = 0) -> Column:
    """Build a join key from a pass's road and time bucket. All its possible matches fall in at most two buckets."""
    bucket = floor_to(col(f"{name}.time") + offset_s, 2 * within_s + 1)
    return struct(f"{name}.xway", f"{name}.dir", bucket.alias("block"))


def _explode_nearby_buckets(name: str, within_s: int) -> Column:
    return explode(
        array_distinct(
            array(
                _bucket_key(name, within_s, -within_s),
                _bucket_key(name, within_s, within_s),
            )
        )
    )
