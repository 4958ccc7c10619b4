"""Queries that apply the backfill to a stored copy of the archive and its alerts."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.jobs.backfill import ReportArchive, apply_backfill, create_store
from roadwatch.plans import rules_sql as sql
from roadwatch.session import new_scratch_path
from roadwatch.sources.tables import read_archive, read_table


def merge_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive, upsert the backfill into it and read it back."""
    archive = ReportArchive(spark, new_scratch_path(spark, "archive"))
    archive.create(read_archive(spark, data_dir))
    archive.merge(read_table(spark, data_dir, "backfill_reports"))
    return archive.read()


MERGE_BACKFILL_SQL = f"""
WITH winners AS (
    SELECT * FROM backfill_reports WHERE {sql.IS_COMPLETE}
    QUALIFY row_number() OVER (PARTITION BY vid, time ORDER BY (received, xway, dir, seg, pos, lane, spd) DESC) = 1
)
SELECT *, 'kept' AS origin FROM position_reports ANTI JOIN winners USING (vid, time)
UNION ALL BY NAME SELECT *, 'replaced' AS origin FROM winners SEMI JOIN position_reports USING (vid, time)
UNION ALL BY NAME SELECT *, 'added' AS origin FROM winners ANTI JOIN position_reports USING (vid, time)
"""


def refresh_alerts_after_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's alerts, refresh them with the backfill and return the changes."""
    store_path = new_scratch_path(spark, "store")
    create_store(read_archive(spark, data_dir), store_path)
    return apply_backfill(read_table(spark, data_dir, "backfill_reports"), store_path)


REFRESH_ALERTS_AFTER_BACKFILL_SQL = f"""
WITH merged AS MATERIALIZED (SELECT * FROM ({MERGE_BACKFILL_SQL}) WHERE {sql.IS_COMPLETE})
SELECT kind, value, count(*) FILTER (earlier) AS count_before, count(*) FILTER (NOT earlier) AS count_after
FROM (SELECT *, true AS earlier FROM ({sql.alert_lines()})
      UNION ALL
      SELECT *, false FROM ({sql.alert_lines("FROM merged")}))
GROUP BY kind, value
HAVING count_before <> count_after
"""
