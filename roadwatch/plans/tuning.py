"""Parameter sweeps for tuning the detectors."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import tuning
from roadwatch.plans import rules_sql as sql
from roadwatch.sources.tables import read_archive, read_table


def allowed_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the streaming detectors' retained reports and alerts for allowed lateness from zero to one hour."""
    return tuning.allowed_delay_sweep(read_archive(spark, data_dir))


def _delay_impact_sql(delay_s: int) -> str:
    on_time_sql = f"{sql.COMPLETE_REPORTS_SQL} AND received::BIGINT - time BETWEEN 0 AND {delay_s}"
    return f"""
    SELECT {delay_s} AS delay_s,
           (SELECT count(*) FROM ({on_time_sql})) AS kept,
           (SELECT count(*) FROM ({sql.COMPLETE_REPORTS_SQL} EXCEPT ALL {on_time_sql})) AS dropped,
           (SELECT count(*) FROM ({sql.speeding_alerts(on_time_sql)})) AS speeding_alerts,
           (SELECT count(*) FROM ({sql.section_alerts(on_time_sql)})) AS section_alerts,
           (SELECT count(*) FROM ({sql.accident_alerts(on_time_sql)})) AS accident_alerts
    """


ALLOWED_DELAY_SWEEP_SQL = " UNION ALL ".join(
    map(_delay_impact_sql, (0, 30, 60, 300, 3600))
)


def radar_limit_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each speed detector would raise at nine different speed limits."""
    return tuning.radar_limit_sweep(read_archive(spark, data_dir))


RADAR_LIMIT_SWEEP_SQL = f"""
WITH measured AS MATERIALIZED (
    SELECT 'speeding' AS kind, vid, spd AS speed FROM ({sql.COMPLETE_REPORTS_SQL})
    UNION ALL
    SELECT 'section', vid, avg_spd FROM ({sql.traversals(sql.visits())}) WHERE avg_spd IS NOT NULL
), limits AS (
    SELECT 'speeding' AS kind, unnest(range(70, 111, 5))::INT AS limit_mph
    UNION ALL
    SELECT 'section', unnest(range(40, 81, 5))::INT
)
SELECT l.kind, limit_mph, count(vid) AS alerts, count(DISTINCT vid) AS vehicles,
       count(vid) / (SELECT nullif(count(*), 0) FROM measured WHERE kind = l.kind) AS alert_share
FROM limits l LEFT JOIN measured m ON m.kind = l.kind AND speed > limit_mph
GROUP BY l.kind, limit_mph
"""


def section_siting_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every five-segment stretch by the number of alerts a section radar there would raise."""
    return tuning.section_siting_scan(read_archive(spark, data_dir))


_SITES = "SELECT lo::INT, lo, lo + 4, 60, 31 FROM range(96) AS sites (lo)"
SECTION_SITING_SCAN_SQL = f"""
SELECT xway, dir, section_id AS lo, count(*) AS traversals, count(*) FILTER (avg_spd > 60) AS alerts,
       row_number() OVER (PARTITION BY xway, dir ORDER BY alerts DESC, section_id)::INT AS site_rank
FROM ({sql.traversals(sql.visits(sections=_SITES))})
WHERE avg_spd IS NOT NULL
GROUP BY xway, dir, section_id
"""


def accident_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accident rule's precision and recall against patrol labels for run lengths of 2 to 10."""
    return tuning.accident_rule_accuracy(
        read_archive(spark, data_dir), read_table(spark, data_dir, "patrol_checks")
    )


ACCIDENT_RULE_ACCURACY_SQL = f"""
WITH stops AS MATERIALIZED ({sql.stop_episodes(2)}),
checked AS (
    SELECT run_length, is_accident,
           EXISTS (FROM stops s WHERE s.vid = c.vid AND s.xway = c.xway AND c.time BETWEEN time1 AND time2
                                  AND reports >= run_length) AS flagged
    FROM (SELECT *, unnest(range(2, 11)) AS run_length FROM patrol_checks WHERE COLUMNS(*) IS NOT NULL) c
)
SELECT run_length::INT AS run_length,
       count(*) FILTER (flagged AND is_accident) AS true_pos,
       count(*) FILTER (flagged AND NOT is_accident) AS false_pos,
       count(*) FILTER (NOT flagged AND is_accident) AS false_neg,
       count(*) FILTER (NOT flagged AND NOT is_accident) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS alert_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS alert_recall
FROM range(2, 11) AS lengths (run_length) LEFT JOIN checked USING (run_length)
GROUP BY lengths.run_length
"""
