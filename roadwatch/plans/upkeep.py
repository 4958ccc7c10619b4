"""Data cleaning and retention jobs for stored copies of the archive."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.jobs.upkeep import RetainedArchive, clean_reports
from roadwatch.plans import rules_sql as sql
from roadwatch.session import new_scratch_path
from roadwatch.sources.tables import read_archive

_CUTOFF_S = 7200


def clean_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into validated and quarantine tables, and read both back with each row's status."""
    return clean_reports(
        read_archive(spark, data_dir), new_scratch_path(spark, "cleaned")
    )


CLEAN_REPORTS_JOB_SQL = f"""
SELECT *, CASE
    WHEN NOT ({sql.IS_COMPLETE}) THEN 'incomplete'
    WHEN least(time, spd, lane, dir, seg) < 0 OR spd > 200 OR lane > 4 OR dir > 1 OR seg > 99 THEN 'out_of_range'
    WHEN seg <> floor(pos / 1609) THEN 'seg_mismatch'
    WHEN time > received THEN 'future'
    WHEN row_number() OVER (PARTITION BY {sql.FIELDS}, time > received ORDER BY received) = 1 THEN 'clean'
    ELSE 'repeat' END AS status
FROM position_reports
"""


def expire_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive, expire its first two hours except for reports that support an alert, and read it back."""
    archive = RetainedArchive(spark, new_scratch_path(spark, "retained"))
    archive.store(read_archive(spark, data_dir))
    archive.expire(_CUTOFF_S)
    return archive.read()


EXPIRE_REPORTS_JOB_SQL = f"""
WITH stops AS MATERIALIZED ({sql.stop_episodes()}), traversals AS MATERIALIZED ({sql.section_alerts()})
SELECT * FROM (
    SELECT *, CASE
        WHEN received >= {_CUTOFF_S} THEN 'recent'
        WHEN NOT ({sql.IS_COMPLETE}) THEN NULL
        WHEN EXISTS (FROM stops s WHERE s.vid = r.vid AND s.xway = r.xway AND s.seg = r.seg AND s.dir = r.dir
                                    AND s.pos = r.pos AND r.time BETWEEN s.time1 AND s.time2) THEN 'accident'
        WHEN EXISTS (FROM traversals t WHERE t.vid = r.vid AND t.xway = r.xway AND t.dir = r.dir
                                         AND r.time BETWEEN t.time1 AND t.time2) THEN 'section'
        WHEN spd > 90 THEN 'speeding' END AS kept_for
    FROM position_reports r
)
WHERE kept_for IS NOT NULL
"""
