"""Analyses of the stop episodes found by the accident detector."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import incidents, standstills
from roadwatch.plans import rules_sql as sql
from roadwatch.plans.detectors import (
    SECTION_SPEED_ALERTS_SQL,
    SPEEDING_ALERTS_SQL,
    STOP_EPISODES_SQL,
    stop_episodes,
)
from roadwatch.sources.tables import read_archive

_STOP = "s.vid, s.xway, s.seg, s.dir, s.pos, s.time1"
_NUMBERED_STOPS = f"SELECT *, row_number() OVER (ORDER BY time1, vid, pos) AS node FROM ({STOP_EPISODES_SQL})"


def accident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each highway's segments by number of stop episodes."""
    return standstills.accident_hotspots(read_archive(spark, data_dir))


ACCIDENT_HOTSPOTS_SQL = f"""
SELECT *, 1000 * episodes / vehicles AS per_1000_vehicles,
       rank() OVER (PARTITION BY xway ORDER BY episodes DESC)::INT AS hotspot_rank
FROM (SELECT xway, dir, seg, count(*) AS episodes, sum(time2::BIGINT - time1)::BIGINT AS stopped_s
      FROM ({STOP_EPISODES_SQL}) GROUP BY ALL)
JOIN (SELECT xway, dir, seg, count(DISTINCT vid) AS vehicles FROM ({sql.COMPLETE_REPORTS_SQL}) GROUP BY ALL)
USING (xway, dir, seg)
"""


def speeding_before_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each stopped vehicle's speeding and section alerts in the ten minutes before it stopped."""
    return standstills.speeding_before_accident(read_archive(spark, data_dir))


SPEEDING_BEFORE_ACCIDENT_SQL = f"""
WITH crossings AS MATERIALIZED ({SECTION_SPEED_ALERTS_SQL})
SELECT {_STOP}, count(a.spd) AS speeding_alerts, max(a.spd) AS max_spd,
       (SELECT count(*) FROM crossings c WHERE c.vid = s.vid AND c.xway = s.xway
           AND c.time2 >= s.time1::BIGINT - 600 AND c.time2 < s.time1) AS section_alerts
FROM ({STOP_EPISODES_SQL}) s LEFT JOIN ({SPEEDING_ALERTS_SQL}) a
  ON a.vid = s.vid AND a.xway = s.xway AND a.time >= s.time1::BIGINT - 600 AND a.time < s.time1
GROUP BY {_STOP}
"""


def accident_traffic_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare approaching traffic speed in the five minutes before and after each stop episode began."""
    return standstills.accident_traffic_impact(read_archive(spark, data_dir))


ACCIDENT_TRAFFIC_IMPACT_SQL = f"""
SELECT {_STOP},
       count(spd) FILTER (time < time1) AS reports_before, avg(spd) FILTER (time < time1) AS spd_before,
       count(spd) FILTER (time >= time1) AS reports_after, avg(spd) FILTER (time >= time1) AS spd_after
FROM (SELECT *, seg + unnest(range(3)) * CASE WHEN dir = 0 THEN -1 ELSE 1 END AS approach FROM ({STOP_EPISODES_SQL})) s
LEFT JOIN ({sql.COMPLETE_REPORTS_SQL}) r
  ON r.vid <> s.vid AND r.xway = s.xway AND r.dir = s.dir AND r.seg = approach
 AND r.time >= time1::BIGINT - 300 AND r.time < time1::BIGINT + 300
GROUP BY ALL
"""


def multi_vehicle_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely collisions: multiple vehicles stopped at the same position at overlapping times."""
    return incidents.multi_vehicle_accidents(stop_episodes(spark, data_dir))


MULTI_VEHICLE_ACCIDENTS_SQL = f"""
WITH stops AS MATERIALIZED ({_NUMBERED_STOPS}),
links AS MATERIALIZED (
    SELECT s.node AS a, o.node AS b FROM stops s JOIN stops o USING (xway, dir, pos)
    WHERE s.time1 <= o.time2 AND o.time1 <= s.time2
)
SELECT xway, dir, pos, min(time1) AS time1, max(time2) AS time2, count(*) AS episodes,
       count(DISTINCT vid) AS vehicles, array_to_string(list_sort(list(DISTINCT vid)), ',') AS vids
FROM stops JOIN ({sql.connected_components("stops", "links")}) USING (node)
GROUP BY xway, dir, pos, component
HAVING vehicles >= 2
"""


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby, overlapping stop episodes into incidents that each need a single response."""
    return incidents.incident_clusters(stop_episodes(spark, data_dir))


INCIDENT_CLUSTERS_SQL = f"""
WITH stops AS MATERIALIZED ({_NUMBERED_STOPS}),
links AS MATERIALIZED (
    SELECT s.node AS a, o.node AS b FROM stops s JOIN stops o USING (xway, dir)
    WHERE abs(s.pos::BIGINT - o.pos) <= 1609 AND s.time1 <= o.time2 AND o.time1 <= s.time2
)
SELECT {_STOP}, f.time1 AS first_time, f.vid AS first_vid, f.pos AS first_pos,
       max(s.time2) OVER incident AS incident_end, count(*) OVER incident AS episodes,
       count(DISTINCT s.vid) OVER incident AS vehicles
FROM stops s JOIN ({sql.connected_components("stops", "links")}) USING (node) JOIN stops f ON f.node = component
WINDOW incident AS (PARTITION BY component)
"""


def secondary_accident_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stop episode to its root through the earlier stops that blocked the road ahead."""
    return incidents.secondary_accident_chains(stop_episodes(spark, data_dir))


SECONDARY_ACCIDENT_CHAINS_SQL = f"""
WITH RECURSIVE stops AS MATERIALIZED ({_NUMBERED_STOPS}),
parents AS MATERIALIZED (
    SELECT s.node, o.node AS parent, o.vid AS parent_vid,
           (o.pos::BIGINT - s.pos) * CASE WHEN s.dir = 0 THEN 1 ELSE -1 END AS ahead
    FROM stops s JOIN stops o USING (xway, dir)
    WHERE o.vid <> s.vid AND o.time1 < s.time1 AND s.time1 <= o.time2 AND ahead BETWEEN 1 AND 1609
    QUALIFY row_number() OVER (PARTITION BY s.node ORDER BY ahead, o.time1, o.vid, o.seg) = 1
), chains (node, depth, root) AS (
    SELECT node, 0, node FROM stops ANTI JOIN parents USING (node)
    UNION ALL
    SELECT p.node, depth + 1, root FROM parents p JOIN chains c ON c.node = p.parent
)
SELECT {_STOP}, parent_vid, depth, r.vid AS root_vid, r.pos AS root_pos, r.time1 AS root_time
FROM stops s JOIN chains USING (node) LEFT JOIN parents USING (node) JOIN stops r ON r.node = root
"""
