"""Alert reporting queries for traffic enforcement."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import enforcement, racing
from roadwatch.plans import rules_sql as sql
from roadwatch.plans.detectors import (
    SECTION_SPEED_ALERTS_SQL,
    SECTION_TRAVERSALS_SQL,
    SPEEDING_EPISODES_SQL,
    section_speed_alerts,
)
from roadwatch.sources.tables import read_archive


def section_alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each section alert with statistics on the vehicle's self-reported speeds."""
    return enforcement.section_alert_evidence(read_archive(spark, data_dir))


SECTION_ALERT_EVIDENCE_SQL = f"""
SELECT time1, time2, vid, xway, dir, avg_spd, count(*) AS reports, avg(spd) AS mean_spd, max(spd) AS max_spd,
       count(*) FILTER (spd > 90) AS speeding_alerts, avg_spd > max(spd) AS understated
FROM ({SECTION_SPEED_ALERTS_SQL}) JOIN ({sql.COMPLETE_REPORTS_SQL}) USING (vid, xway, dir)
WHERE time BETWEEN time1 AND time2
GROUP BY time1, time2, vid, xway, dir, avg_spd
"""


def section_visit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count section visits by road, outcome and the reason the visit ended."""
    return enforcement.section_visit_outcomes(read_archive(spark, data_dir))


SECTION_VISIT_OUTCOMES_SQL = f"""
SELECT xway, dir,
       CASE WHEN ends = 0 THEN 'no_boundary' WHEN ends = 1 THEN 'one_boundary' WHEN avg_spd IS NULL THEN 'no_duration'
            WHEN avg_spd > 60 THEN 'alert' ELSE 'within_limit' END AS outcome,
       CASE WHEN wait IS NULL THEN 'end_of_input' WHEN wait > 31 THEN 'silence' ELSE 'left_section' END AS closed_by,
       count(*) AS visits
FROM (SELECT vid, xway, dir, visit, count(DISTINCT seg) FILTER (seg IN (52, 56)) AS ends,
             last(next_time::BIGINT - time ORDER BY n) AS wait
      FROM ({sql.visits()}) GROUP BY ALL)
LEFT JOIN ({SECTION_TRAVERSALS_SQL}) USING (vid, xway, dir, visit)
GROUP BY ALL
"""


def vehicle_alert_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vehicle's alerts from all three detectors."""
    return enforcement.vehicle_alert_record(read_archive(spark, data_dir))


VEHICLE_ALERT_RECORD_SQL = f"""
SELECT vid, reports, highways, count(*) FILTER (kind = 'speeding') AS speeding_alerts,
       count(*) FILTER (kind = 'section') AS section_alerts, count(*) FILTER (kind = 'accident') AS accident_alerts,
       min(moment) AS first_alert, max(moment) AS last_alert
FROM (SELECT vid, count(*) AS reports, count(DISTINCT xway) AS highways FROM ({sql.COMPLETE_REPORTS_SQL}) GROUP BY vid)
LEFT JOIN ({sql.alert_lines()}) USING (vid)
GROUP BY ALL
"""


def top_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vehicles with the most speed offences on each highway."""
    return enforcement.top_offenders(read_archive(spark, data_dir))


TOP_OFFENDERS_SQL = f"""
SELECT xway, row_number() OVER (PARTITION BY xway ORDER BY count(*) DESC, vid)::INT AS place, vid,
       count(*) FILTER (spot) AS spot_offences, count(*) FILTER (NOT spot) AS section_offences, count(*) AS offences
FROM (SELECT xway, vid, true AS spot FROM ({SPEEDING_EPISODES_SQL})
      UNION ALL
      SELECT xway, vid, false FROM ({SECTION_SPEED_ALERTS_SQL}))
GROUP BY xway, vid
QUALIFY place <= 10
"""


def alert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and distinct alerted vehicles by kind, highway and hour, with subtotals."""
    return enforcement.alert_rollup(read_archive(spark, data_dir))


ALERT_ROLLUP_SQL = f"""
SELECT kind, xway, hour_start, count(*) AS alerts, count(DISTINCT vid) AS vehicles
FROM (SELECT *, {sql.floor_to_multiple("moment", 3600)} AS hour_start FROM ({sql.alert_lines()}))
GROUP BY ROLLUP (kind, xway, hour_start)
HAVING alerts > 0
"""


def alert_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of twenty alerts per kind and highway for manual review."""
    return enforcement.alert_audit_sample(read_archive(spark, data_dir))


def racing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of vehicles that repeatedly speed through the section together."""
    return racing.racing_groups(section_speed_alerts(spark, data_dir))


RACING_GROUPS_SQL = f"""
WITH alerts AS MATERIALIZED ({SECTION_SPEED_ALERTS_SQL}),
links AS MATERIALIZED (
    SELECT x.vid AS a, y.vid AS b
    FROM alerts x JOIN alerts y
      ON x.vid <> y.vid AND x.xway = y.xway AND x.dir = y.dir AND abs(x.time1::BIGINT - y.time1) <= 30
    GROUP BY ALL HAVING count(*) >= 2
), racers AS (SELECT a AS node, count(*) AS partners FROM links GROUP BY a)
SELECT node AS vid, partners, component AS group_vid, count(*) OVER (PARTITION BY component) AS group_size
FROM racers JOIN ({sql.connected_components("racers", "links")}) USING (node)
"""
