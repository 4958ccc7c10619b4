"""Streaming queries. Each replays the archive through its streaming job in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from roadwatch.plans import rules_sql as sql
from roadwatch.plans.rules_sql import ON_TIME_REPORTS_SQL
from roadwatch.sources.tables import read_archive
from roadwatch.streaming import live_feed, windows
from roadwatch.streaming.replay import replay


def stream_speeding_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming speeding detector, which never drops late reports."""
    return replay(read_archive(spark, data_dir), live_feed.LiveSpeedingAlerts).result()


STREAM_SPEEDING_ALERTS_SQL = sql.speeding_alerts()


def stream_section_speed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming section speed detector over on-time reports in event-time order."""
    return replay(read_archive(spark, data_dir), live_feed.LiveSectionAlerts).result()


STREAM_SECTION_SPEED_ALERTS_SQL = sql.section_alerts(ON_TIME_REPORTS_SQL)


def stream_accident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming accident detector without state expiry."""
    return replay(read_archive(spark, data_dir), live_feed.LiveAccidentAlerts).result()


STREAM_ACCIDENT_ALERTS_SQL = sql.accident_alerts(ON_TIME_REPORTS_SQL)


def stream_accident_alerts_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming accident detector with bounded state, evicting keys after two idle minutes."""
    return replay(
        read_archive(spark, data_dir), live_feed.LiveAccidentAlerts, idle_s=120
    ).result()


STREAM_ACCIDENT_ALERTS_EXPIRING_SQL = sql.accident_alerts(
    ON_TIME_REPORTS_SQL,
    condition="list_max([times[i + 1]::BIGINT - times[i] FOR i IN [1, 2, 3]]) <= 120",
)


def stream_stop_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final status of each stop episode once the stream has ended."""
    return replay(read_archive(spark, data_dir), live_feed.StopBoard).result()


_STAYS = "seg = lag(seg) OVER w AND pos = lag(pos) OVER w AND time::BIGINT - lag(time) OVER w <= 300"
STREAM_STOP_STATUS_SQL = f"""
SELECT * EXCLUDE (heard),
       CASE WHEN heard::BIGINT - time2 <= 300 THEN 'moved_on' ELSE 'silent' END AS status,
       CASE WHEN heard::BIGINT - time2 <= 300 THEN heard ELSE time2::BIGINT + 300 END AS closed_time
FROM (
    SELECT vid, xway, seg, dir, pos, min(time) AS time1, list(time ORDER BY n)[4] AS raised_time,
           max(time) AS time2, count(*) AS reports, last(next_time ORDER BY n) AS heard
    FROM ({sql.runs(ON_TIME_REPORTS_SQL, "vid, xway, dir", _STAYS)})
    GROUP BY vid, xway, seg, dir, pos, run
    HAVING count(*) >= 4
)
"""


def stream_accident_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream warnings for vehicles up to 3 km behind an accident alert raised in the last 31 seconds."""
    return replay(read_archive(spark, data_dir), live_feed.AccidentWarnings).result()


STREAM_ACCIDENT_WARNINGS_SQL = sql.accident_warnings(ON_TIME_REPORTS_SQL)


def stream_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last known position from the stream."""
    return replay(read_archive(spark, data_dir), live_feed.VehiclePositions).result()


STREAM_VEHICLE_POSITIONS_SQL = f"""
SELECT {sql.FIELDS}, count(*) OVER (PARTITION BY vid) AS reports
FROM ({sql.COMPLETE_REPORTS_SQL})
QUALIFY row_number() OVER (PARTITION BY vid ORDER BY (time, xway, dir, seg, pos, lane, spd) DESC) = 1
"""


def stream_segment_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic metrics per segment over five-minute tumbling windows."""
    return replay(read_archive(spark, data_dir), windows.SegmentTraffic).result()


STREAM_SEGMENT_TRAFFIC_SQL = f"""
SELECT xway, dir, seg, {sql.floor_to_multiple("time", 300)} AS window_start, count(*) AS reports,
       count(DISTINCT vid) AS vehicles, avg(spd) AS mean_spd, count(*) FILTER (spd > 90) AS speeding_alerts
FROM ({ON_TIME_REPORTS_SQL})
GROUP BY ALL
"""


def stream_speeding_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each highway's share of speeding reports over ten-minute windows that slide every minute."""
    return replay(read_archive(spark, data_dir), windows.SpeedingRate).result()


STREAM_SPEEDING_RATE_SQL = f"""
SELECT xway, {sql.floor_to_multiple("time", 60)} - shift AS window_start, count(*) AS reports,
       count(*) FILTER (spd > 90) AS speeding_alerts, count(*) FILTER (spd > 90) / count(*) AS speeding_share
FROM (SELECT *, unnest(range(0, 600, 60)) AS shift FROM ({ON_TIME_REPORTS_SQL}))
GROUP BY ALL
"""


def stream_silent_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream timeout events for vehicles that have missed a report."""
    return replay(read_archive(spark, data_dir), windows.SilentVehicles).result()


STREAM_SILENT_VEHICLES_SQL = f"""
SELECT vid, xway, dir, time AS last_time, time::BIGINT + 31 AS timeout_time, seg, pos, spd,
       seg BETWEEN 52 AND 56 AS in_section
FROM ({ON_TIME_REPORTS_SQL})
QUALIFY coalesce(lead(time) OVER (PARTITION BY vid, xway, dir ORDER BY {sql.ORDER_BY_TIME}) > timeout_time, true)
"""
