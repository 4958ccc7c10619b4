"""Queries that run the three detectors on the archive, including intermediate results and variants."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.jobs.publishing import publish_archive_alerts
from roadwatch.operators import accidents, alerts, hazards, sections, speeding
from roadwatch.plans import rules_sql as sql
from roadwatch.scaling.reuse import materialize
from roadwatch.session import new_scratch_path
from roadwatch.sources.alert_files import read_alerts
from roadwatch.sources.tables import read_archive, read_table


def speeding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every report above 90 mph."""
    return speeding.speeding_alerts(read_archive(spark, data_dir))


SPEEDING_ALERTS_SQL = sql.speeding_alerts()


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive speeding reports into episodes, each counted as one offence."""
    return speeding.speeding_episodes(read_archive(spark, data_dir))


_KEEPS_SPEEDING = (
    "spd > 90 AND lag(spd) OVER w > 90 AND time::BIGINT - lag(time) OVER w <= 31"
)
SPEEDING_EPISODES_SQL = f"""
SELECT vid, xway, dir, min(time) AS time1, max(time) AS time2, count(*) AS reports, max(spd) AS max_spd
FROM ({sql.runs(sql.COMPLETE_REPORTS_SQL, "vid, xway, dir", _KEEPS_SPEEDING)})
WHERE spd > 90
GROUP BY vid, xway, dir, run
"""


def posted_limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every report above the variable speed limit in effect at its segment and time."""
    return speeding.posted_limit_alerts(
        read_archive(spark, data_dir), read_table(spark, data_dir, "speed_limits")
    )


POSTED_LIMIT_ALERTS_SQL = f"""
WITH in_force AS (
    SELECT r.*, (SELECT change_id FROM speed_limits s
                 WHERE s.xway = r.xway AND s.dir = r.dir AND s.seg = r.seg AND s.from_time <= r.time
                 ORDER BY from_time DESC, change_id DESC LIMIT 1) AS change_id
    FROM ({sql.COMPLETE_REPORTS_SQL}) r
)
SELECT time, vid, r.xway, r.dir, r.seg, spd, coalesce(s.limit_mph, 90) AS limit_mph, change_id
FROM in_force r LEFT JOIN speed_limits s USING (change_id)
WHERE spd > coalesce(s.limit_mph, 90)
"""


def average_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the section radar's speed formula to all consecutive report pairs, to cross-check reported speeds."""
    return sections.leg_speeds(read_archive(spark, data_dir))


AVERAGE_SPEED_SQL = f"""
SELECT *, abs(pos2::BIGINT - pos1) / (time2::BIGINT - time1) * 2.2369362920544::DOUBLE AS avg_spd
FROM (
    SELECT vid, xway, dir, lag(time) OVER w AS time1, lag(pos) OVER w AS pos1, time AS time2, pos AS pos2, spd
    FROM ({sql.COMPLETE_REPORTS_SQL})
    WINDOW w AS (PARTITION BY vid, xway, dir ORDER BY {sql.ORDER_BY_TIME})
)
WHERE time2 > time1
"""


def section_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the reports in segments 52 to 56 into numbered visits."""
    return sections.section_visits(read_archive(spark, data_dir))


SECTION_VISITS_SQL = f"SELECT {sql.FIELDS}, visit FROM ({sql.visits()})"


def section_traversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits that traverse the whole section, with their average speed."""
    return sections.section_traversals(read_archive(spark, data_dir))


SECTION_TRAVERSALS_SQL = (
    f"SELECT * EXCLUDE (section_id, limit_mph) FROM ({sql.traversals(sql.visits())})"
)


def section_speed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traversals of segments 52 to 56 that averaged over 60 mph."""
    return sections.section_speed_alerts(read_archive(spark, data_dir))


SECTION_SPEED_ALERTS_SQL = sql.section_alerts()


def multi_section_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts for every configured section radar. Invalid configurations are logged as warnings."""
    return sections.multi_section_alerts(
        read_archive(spark, data_dir), read_table(spark, data_dir, "radar_sections")
    )


_USABLE = "SELECT section_id, lo, hi, limit_mph, max_gap FROM radar_sections WHERE lo < hi AND limit_mph IS NOT NULL"
MULTI_SECTION_ALERTS_SQL = f"""
SELECT section_id, time1, time2, vid, xway, dir, avg_spd
FROM ({sql.traversals(sql.visits(sections=_USABLE))})
WHERE avg_spd > limit_mph
"""


def recent_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accident detector's input: sliding windows of four reports per vehicle and segment."""
    return accidents.recent_reports(read_archive(spark, data_dir))


RECENT_REPORTS_SQL = f"""
SELECT vid, xway, seg, dir, times[1] AS time1, times[4] AS time2, array_to_string(positions, ',') AS positions
FROM ({sql.four_report_windows()})
"""


def accident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every window of four consecutive reports from a vehicle at the same position."""
    return accidents.accident_alerts(read_archive(spark, data_dir))


ACCIDENT_ALERTS_SQL = sql.accident_alerts()


def accident_alerts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accident alerts computed from deduplicated reports."""
    return accidents.accident_alerts_without_repeats(read_archive(spark, data_dir))


ACCIDENT_ALERTS_WITHOUT_REPEATS_SQL = sql.accident_alerts(
    f"SELECT DISTINCT vid, xway, seg, dir, time, pos FROM ({sql.COMPLETE_REPORTS_SQL})",
    "time, pos",
)


def stop_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stop episode instead of its overlapping accident alerts."""
    return accidents.stop_episodes(read_archive(spark, data_dir))


STOP_EPISODES_SQL = sql.stop_episodes()


def accident_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle positions within 3 km upstream of an accident alert up to 31 seconds old, including late reports."""
    return hazards.accident_warnings(
        read_archive(spark, data_dir), materialize(accident_alerts(spark, data_dir))
    )


ACCIDENT_WARNINGS_SQL = sql.accident_warnings()


def format_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the alerts from all three detectors, each with its formatted output line."""
    return alerts.all_alerts(read_archive(spark, data_dir))


FORMAT_ALERTS_SQL = sql.alert_lines()


def write_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive's alerts as CSV files, one directory per kind, and read the lines back."""
    output_path = new_scratch_path(spark, "alerts")
    publish_archive_alerts(read_archive(spark, data_dir), output_path)
    return read_alerts(spark, output_path)


WRITE_ALERTS_SQL = f"SELECT kind, value FROM ({FORMAT_ALERTS_SQL})"
