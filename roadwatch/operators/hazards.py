"""Detection of hazards on the road ahead of a vehicle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, sequence, struct

from roadwatch.functions.measures import floor_div, signed_position, wide
from roadwatch.operators.reports import complete_reports
from roadwatch.rules import MAX_GAP_S
from roadwatch.scaling.ranges import interleave, prefilter_by_spans, select_probe_rows
from roadwatch.scaling.slicing import tasks_by_row_count
from roadwatch.schema import ROAD_KEY

WARNING_RANGE_M = 3000


def join_nearest_ahead(
    vehicles: DataFrame,
    obstacles: DataFrame,
    join_key: Sequence[str],
    range_m: int,
    num_tasks: int | None = None,
    max_key_rows: int | None = None,
) -> DataFrame:
    """Inner-join each vehicle to the nearest obstacle from another vehicle, 1 to ``range_m`` metres ahead.

    Both inputs need ``vid, dir, pos`` and the join key. An obstacle's other columns break ties (highest first)
    and are returned in the ``ahead`` struct alongside ``distance_m``. This is an as-of join that scans the road once
    against the direction of travel, so each vehicle is paired with at most one obstacle. ``num_tasks`` and
    ``max_key_rows`` control partitioning as in ``Timeline.of``.
    """
    payload_columns = [
        column
        for column in obstacles.columns
        if column not in (*join_key, "vid", "pos")
    ]
    obstacle_rows = obstacles.withColumn("_behind", -signed_position()).select(
        *join_key,
        "_behind",
        struct("_behind", *payload_columns, "vid").alias("_obstacle")
    )
    # Vehicle rows have a null _obstacle, so they sort before obstacles at the same position and don't match them.
    order_by = ["_behind", "_obstacle"]
    timeline = interleave(
        vehicles.withColumn("_behind", -signed_position()),
        obstacle_rows,
        join_key,
        order_by,
        num_tasks,
        max_key_rows,
    )
    timeline = timeline.with_earlier_max(_nearest=col("_obstacle"))
    # If the nearest obstacle is the vehicle's own, fall back to the last one from a different vehicle.
    timeline = timeline.with_running_max(
        _next_best=expr("if(_nearest.vid != _obstacle.vid, _nearest, NULL)")
    )
    return (
        select_probe_rows(timeline)
        .withColumn("ahead", expr("if(_nearest.vid != vid, _nearest, _next_best)"))
        .selectExpr(*vehicles.columns, "ahead", "_behind - ahead._behind AS distance_m")
        .where(col("distance_m") <= range_m)
    )


def accident_warnings(
    reports: DataFrame,
    alerts: DataFrame,
    range_m: int = WARNING_RANGE_M,
    ttl_s: int = MAX_GAP_S,
    num_tasks: int | None = None,
) -> DataFrame:
    """Return one warning per distinct vehicle, time and position with another vehicle's active accident alert ahead.

    An alert is active from the second in which it was raised until ``ttl_s`` seconds later.
    ``num_tasks`` sets the parallelism of the join, which by default is derived from the row count.
    ``alerts`` is read more than once, so materialize it if it is expensive to compute.
    """
    active_seconds = explode(sequence(wide("time2"), wide("time2") + ttl_s))
    obstacles = (
        alerts.select("vid", *ROAD_KEY, "pos", "time2")
        .distinct()
        .withColumn("second", active_seconds)
        .drop("time2")
    )
    nearby_reports = _filter_near_alerts(
        complete_reports(reports), alerts, range_m, ttl_s
    )
    vehicles = nearby_reports.select(
        "vid", *ROAD_KEY, "pos", wide("time").alias("second")
    )
    # The per-second count across all roads bounds the rows per join key. If it is small, the join can skip sampling.
    per_second = (
        reports.select("time")
        .union(alerts.select(active_seconds))
        .groupBy("time")
        .count()
    )
    total_rows, max_key_rows = per_second.agg(F.sum("count"), F.max("count")).first()
    num_tasks = num_tasks or tasks_by_row_count(reports.sparkSession, total_rows or 0)
    matches = join_nearest_ahead(
        vehicles,
        obstacles,
        [*ROAD_KEY, "second"],
        range_m,
        num_tasks,
        max_key_rows or 0,
    )
    return matches.selectExpr(
        "int(second) AS time", "vid", *ROAD_KEY, "pos", "int(distance_m) AS distance_m"
    ).distinct()


def _filter_near_alerts(
    reports: DataFrame, alerts: DataFrame, range_m: int, ttl_s: int
) -> DataFrame:
    """Prefilter reports to those near an active alert, without shuffling them. May include false positives."""
    # The bucket width equals the range, so a vehicle in range is in the alert's bucket or the preceding one.
    position_bucket = floor_div(signed_position(), max(range_m, 1))
    bucketed_alerts = alerts.withColumn(
        "_stretch", explode(array(position_bucket - 1, position_bucket))
    )
    bucketed_reports = reports.withColumn("_stretch", position_bucket)
    alert_time = wide("time2")
    return prefilter_by_spans(
        bucketed_alerts,
        bucketed_reports,
        [*ROAD_KEY, "_stretch"],
        alert_time,
        alert_time + ttl_s,
        [ttl_s + 1],
    )
