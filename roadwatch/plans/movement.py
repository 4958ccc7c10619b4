"""Anomaly checks and interpolation based on vehicle movement between consecutive reports."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import movement
from roadwatch.plans import rules_sql as sql
from roadwatch.sources.tables import read_archive


def wrong_way_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find wrong-way driving episodes and count the section alerts that overlap each one."""
    return movement.wrong_way_episodes(read_archive(spark, data_dir))


_SIGHTINGS = f"SELECT DISTINCT vid, xway, dir, time, pos FROM ({sql.COMPLETE_REPORTS_SQL}) WHERE dir IN (0, 1)"

WRONG_WAY_EPISODES_SQL = f"""
WITH moves AS (
    SELECT *, time::BIGINT - lag(time) OVER w AS gap, (lag(pos) OVER w - pos::BIGINT) * (1 - 2 * dir) AS back
    FROM ({_SIGHTINGS}) WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time, pos)
), runs AS (
    SELECT *, sum(CASE WHEN gap BETWEEN 1 AND 31 AND back BETWEEN 2 AND 100 * gap THEN 0 ELSE 1 END)
                  OVER (PARTITION BY vid, xway, dir ORDER BY time, pos) AS run
    FROM moves
), episodes AS (
    SELECT vid, xway, dir, min(time) AS time1, max(time) AS time2, arg_min(pos, time) AS pos1,
           arg_max(pos, time) AS pos2, count(*) - 1 AS moves
    FROM runs GROUP BY vid, xway, dir, run HAVING count(*) > 2
)
SELECT e.*, count(a.vid) AS section_alerts
FROM episodes e LEFT JOIN ({sql.section_alerts()}) a
  ON (a.vid, a.xway, a.dir) = (e.vid, e.xway, e.dir) AND a.time1 < e.time2 AND a.time2 > e.time1
GROUP BY ALL
"""


def low_gauge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles reporting lower speeds than their positions imply, and count the missed speeding alerts."""
    return movement.low_gauge_suspects(read_archive(spark, data_dir))


LOW_GAUGE_SUSPECTS_SQL = f"""
SELECT vid, count(*) AS intervals, count(*) FILTER (spd < 0.9::DOUBLE * mph) AS low_intervals,
       sum(spd) / sum(mph) AS gauge_ratio, count(*) FILTER (mph > 90 AND spd <= 90) AS missed_alerts
FROM (
    SELECT vid, spd, time::BIGINT - lag(time) OVER w AS gap, abs(pos::BIGINT - lag(pos) OVER w) / gap AS pace,
           pace * 2.2369362920544::DOUBLE AS mph
    FROM (SELECT DISTINCT vid, xway, dir, time, pos, spd FROM ({sql.COMPLETE_REPORTS_SQL}))
    WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY time, pos, spd)
)
WHERE gap BETWEEN 1 AND 31 AND pace BETWEEN 5 AND 100
GROUP BY vid
HAVING intervals >= 10 AND low_intervals >= 0.8 * intervals
"""


def fill_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete reports plus interpolated rows for short reporting gaps."""
    return movement.fill_report_gaps(read_archive(spark, data_dir))


FILL_REPORT_GAPS_SQL = f"""
WITH steps AS (
    SELECT *, unnest(range(30, gap - 1, 30)) AS step
    FROM (
        SELECT *, lead(time) OVER w - time::BIGINT AS gap, lead(pos) OVER w - pos::BIGINT AS moved
        FROM ({sql.COMPLETE_REPORTS_SQL}) WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY {sql.ORDER_BY_TIME})
    )
    WHERE gap BETWEEN 32 AND 300 AND abs(moved) <= 100 * gap
)
SELECT {sql.FIELDS}, false AS estimated FROM ({sql.COMPLETE_REPORTS_SQL})
UNION ALL
SELECT (time + step)::INT, vid, spd, xway, lane, dir, floor(place / 1609)::INT, place::INT, true
FROM (SELECT *, pos + floor(moved * step / gap) AS place FROM steps)
"""
