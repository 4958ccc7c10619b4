"""Data quality checks on the feed's raw lines, field values, timing and vehicle IDs."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import identity, quality, reports
from roadwatch.plans import rules_sql as sql
from roadwatch.sources.tables import read_archive, read_table


def parse_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into eight fields, or record the position of its first invalid field."""
    return reports.parse_reports(read_table(spark, data_dir, "report_lines")).drop(
        "line"
    )


PARSE_REPORTS_SQL = sql.PARSED_LINES_SQL


def report_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file would pass strict parsing, and count its out-of-order lines."""
    return quality.report_file_audit(read_table(spark, data_dir, "report_lines"))


REPORT_FILE_AUDIT_SQL = f"""
SELECT file_id, count(*) AS line_count, count(bad_field) AS bad_lines,
       min(line_no) FILTER (bad_field IS NOT NULL) AS first_bad_line, count(bad_field) = 0 AS accepted,
       min(time) AS min_time, max(time) AS max_time, count(*) FILTER (time < latest) AS out_of_order
FROM (SELECT *, max(time) OVER (PARTITION BY file_id ORDER BY line_no) AS latest FROM ({PARSE_REPORTS_SQL}))
GROUP BY file_id
"""


def arrival_order_alert_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that differ between processing in arrival order and in event-time order."""
    return quality.arrival_order_alert_diff(read_table(spark, data_dir, "report_lines"))


ARRIVAL_ORDER_ALERT_DIFF_SQL = f"""
WITH valid AS MATERIALIZED ({sql.VALID_LINES_SQL})
SELECT kind, value, count(*) FILTER (by_line) AS in_line_order, count(*) FILTER (NOT by_line) AS in_time_order
FROM (SELECT *, true AS by_line FROM ({sql.alert_lines("FROM valid", sql.ORDER_BY_LINE)})
      UNION ALL
      SELECT *, false FROM ({sql.alert_lines("FROM valid", sql.ORDER_BY_TIME)}))
GROUP BY kind, value
HAVING in_line_order <> in_time_order
"""


def with_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's event time and the maximum event time seen before it arrived."""
    return reports.with_event_time(read_archive(spark, data_dir))


WITH_EVENT_TIME_SQL = f"""
SELECT vid, xway, time, received, time::BIGINT * 1000 AS event_ms,
       max(event_ms) OVER (ORDER BY received::BIGINT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms,
       coalesce(event_ms < clock_ms, false) AS behind
FROM ({sql.COMPLETE_REPORTS_SQL})
"""


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete reports, duplicates, conflicts and implausible values per highway."""
    return quality.feed_quality_profile(read_archive(spark, data_dir))


FEED_QUALITY_PROFILE_SQL = f"""
SELECT xway, count(*) AS reports, count(*) FILTER (NOT complete) AS incomplete,
       count(*) FILTER (complete) - count(DISTINCT ({sql.FIELDS})) FILTER (complete) AS repeats,
       count(DISTINCT (vid, time)) FILTER (complete AND versions > 1) AS conflicts,
       count(*) FILTER (complete AND least(time, spd, lane, dir, seg, pos) < 0) AS negatives,
       count(*) FILTER (complete AND seg <> floor(pos / 1609)) AS seg_mismatches
FROM (
    SELECT *, count(DISTINCT ({sql.FIELDS})) OVER (PARTITION BY xway, vid, time, complete) AS versions
    FROM (SELECT *, {sql.IS_COMPLETE} AS complete FROM position_reports)
)
GROUP BY xway
"""


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the frequency and duration of reporting gaps per segment."""
    return quality.coverage_gaps(read_archive(spark, data_dir))


COVERAGE_GAPS_SQL = f"""
SELECT xway, dir, seg, count(*) AS intervals, count(*) FILTER (wait > 31) AS silences,
       silences / intervals AS silence_share, max(wait) AS longest_s
FROM (SELECT *, lead(time) OVER (PARTITION BY vid, xway, dir ORDER BY {sql.ORDER_BY_TIME}) - time::BIGINT AS wait
      FROM ({sql.COMPLETE_REPORTS_SQL}))
WHERE wait > 0
GROUP BY xway, dir, seg
"""


def shared_id_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle IDs whose impossible position jumps suggest they are cloned or shared."""
    return identity.shared_id_suspects(read_archive(spark, data_dir))


SHARED_ID_SUSPECTS_SQL = f"""
SELECT vid, count(*) AS sightings, count(*) FILTER (jump) AS jumps, min(time) FILTER (jump) AS first_jump_time
FROM (
    SELECT *, CASE WHEN xway = lag(xway) OVER w
                   THEN abs(pos::BIGINT - lag(pos) OVER w) > 100 * (time::BIGINT - lag(time) OVER w)
                   ELSE time = lag(time) OVER w END AS jump
    FROM (SELECT DISTINCT vid, time, xway, pos FROM ({sql.COMPLETE_REPORTS_SQL}))
    WINDOW w AS (PARTITION BY vid ORDER BY time, xway, pos)
)
GROUP BY vid
HAVING jumps >= 3
"""


def untangle_shared_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive with each shared ID split into separate vehicle tracks."""
    return identity.untangle_shared_ids(read_archive(spark, data_dir))


def untangled_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return section and accident alerts for the individual vehicles that share an ID."""
    return identity.untangled_alerts(read_archive(spark, data_dir))
