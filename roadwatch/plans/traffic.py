"""Traffic flow analyses."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import traffic
from roadwatch.plans import rules_sql as sql
from roadwatch.plans.detectors import (
    ACCIDENT_ALERTS_SQL,
    SECTION_TRAVERSALS_SQL,
    SECTION_VISITS_SQL,
)
from roadwatch.sources.tables import read_archive


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's reports into trips and compute the average speed from entry to exit."""
    return traffic.vehicle_trips(read_archive(spark, data_dir))


VEHICLE_TRIPS_SQL = f"""
SELECT vid, xway, dir, min(time) AS time1, max(time) AS time2, arg_min(seg, n) AS seg1, arg_max(seg, n) AS seg2,
       abs(arg_max(pos, n)::BIGINT - arg_min(pos, n)) AS distance_m,
       distance_m / nullif(time2::BIGINT - time1, 0) * 2.2369362920544::DOUBLE AS avg_spd,
       count(*) AS reports, count(*) FILTER (spd > 90) AS speeding_alerts
FROM ({sql.runs(sql.COMPLETE_REPORTS_SQL, "vid, xway, dir", "time::BIGINT - lag(time) OVER w <= 300")})
GROUP BY vid, xway, dir, run
"""


def section_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and p95 section travel times per highway, direction and 15-minute window."""
    return traffic.section_travel_times(read_archive(spark, data_dir))


SECTION_TRAVEL_TIMES_SQL = f"""
SELECT xway, dir, {sql.floor_to_multiple("time2", 900)} AS window_start, count(*) AS traversals,
       count(*) FILTER (avg_spd > 60) AS alerts, avg(seconds) AS mean_s,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_s,
       list(seconds ORDER BY seconds)[(95 * count(*) + 99) // 100] AS p95_s
FROM (SELECT *, time2::BIGINT - time1 AS seconds FROM ({SECTION_TRAVERSALS_SQL}) WHERE time2 > time1)
GROUP BY ALL
"""


def section_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak section occupancy and when it occurs, per highway and direction."""
    return traffic.section_occupancy(read_archive(spark, data_dir))


SECTION_OCCUPANCY_SQL = f"""
WITH stays AS MATERIALIZED (
    SELECT vid, xway, dir, visit, generate_series(min(time), max(time)) AS seconds
    FROM ({SECTION_VISITS_SQL}) GROUP BY ALL
), levels AS (
    SELECT xway, dir, moment, count(DISTINCT vid) AS present
    FROM (SELECT *, unnest(seconds) AS moment FROM stays) GROUP BY ALL
)
SELECT xway, dir, visits, max(present) AS peak_vehicles,
       first(moment ORDER BY present DESC, moment)::INT AS peak_time, count(*) AS occupied_s
FROM levels JOIN (SELECT xway, dir, count(*) AS visits FROM stays GROUP BY ALL) USING (xway, dir)
GROUP BY ALL
"""


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of all vehicles and of speeding vehicles, by highway and hour."""
    return traffic.approx_distinct_vehicles(read_archive(spark, data_dir))


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles per segment."""
    return traffic.approx_speed_percentiles(read_archive(spark, data_dir))


def congestion_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous congested regions and return their segment and time bounds."""
    return traffic.congestion_regions(read_archive(spark, data_dir))


CONGESTION_REGIONS_SQL = f"""
WITH slow AS MATERIALIZED (
    SELECT xway, dir, seg, {sql.floor_to_multiple("time", 300)} AS start, row_number() OVER () AS node
    FROM ({sql.COMPLETE_REPORTS_SQL}) GROUP BY xway, dir, seg, start HAVING avg(spd) < 40
), links AS MATERIALIZED (
    SELECT s.node AS a, o.node AS b FROM slow s JOIN slow o USING (xway, dir)
    WHERE 300 * abs(s.seg::BIGINT - o.seg) + abs(s.start - o.start) = 300
), alerted AS (
    SELECT xway, dir, seg, {sql.floor_to_multiple("time2", 300)} AS start, count(*) AS alerts
    FROM ({ACCIDENT_ALERTS_SQL}) GROUP BY ALL
)
SELECT xway, dir, min(start) AS first_window, first(seg ORDER BY start, seg) AS first_seg, max(start) AS last_window,
       min(seg) AS min_seg, max(seg) AS max_seg, count(*) AS cells, coalesce(sum(alerts), 0)::BIGINT AS accident_alerts
FROM slow JOIN ({sql.connected_components("slow", "links")}) USING (node) LEFT JOIN alerted USING (xway, dir, seg, start)
GROUP BY xway, dir, component
"""
