"""Detector rules as DuckDB SQL fragments, used to build each query's SQL.

The builders take a SQL query over reports and return a new query that wraps it.
"""

_FIELD_NAMES = ("time", "vid", "spd", "xway", "lane", "dir", "seg", "pos")

FIELDS = ", ".join(_FIELD_NAMES)
ORDER_BY_TIME = "time, seg, pos, lane, spd"
ORDER_BY_LINE = "file_id, line_no"
IS_COMPLETE = " AND ".join(f"{field} IS NOT NULL" for field in _FIELD_NAMES)

COMPLETE_REPORTS_SQL = f"SELECT * FROM position_reports WHERE {IS_COMPLETE}"
ON_TIME_REPORTS_SQL = (
    f"{COMPLETE_REPORTS_SQL} AND received::BIGINT - time BETWEEN 0 AND 60"
)

_INTEGER_PATTERN = r"^[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*$"
_PARSED_FIELDS_SQL = ", ".join(
    f"CASE WHEN bad_field IS NULL THEN numbers[{index}] END AS {field}"
    for index, field in enumerate(_FIELD_NAMES, start=1)
)
PARSED_LINES_SQL = f"""
SELECT file_id, line_no, {_PARSED_FIELDS_SQL}, bad_field
FROM (
    SELECT *,
           [TRY_CAST(regexp_extract(fields[place], '{_INTEGER_PATTERN}', 1) AS INT) FOR place IN range(1, 9)] AS numbers,
           list_position([number IS NULL FOR number IN numbers], true) AS bad_field
    FROM (SELECT file_id, line_no, string_split(line, ',')[1:8] AS fields FROM report_lines)
)
"""
VALID_LINES_SQL = f"SELECT * FROM ({PARSED_LINES_SQL}) WHERE bad_field IS NULL"


def floor_to_multiple(expr: str, step: int) -> str:
    return f"(floor({expr} / {step})::BIGINT * {step})"


def visits(
    reports: str = COMPLETE_REPORTS_SQL,
    order_by: str = ORDER_BY_TIME,
    sections: str = "VALUES (0, 52, 56, 60, 31)",
) -> str:
    """Sessionize each section's reports into visits; ``sections`` supplies ``id, lo, hi, limit, max_gap``."""
    return f"""
    SELECT *, sum(CASE WHEN seg_before BETWEEN lo AND hi AND (max_gap IS NULL OR gap <= max_gap) THEN 0 ELSE 1 END)
                  OVER (PARTITION BY section_id, vid, xway, dir ORDER BY n)::BIGINT AS visit
    FROM (
        SELECT *, row_number() OVER track AS n, lag(seg) OVER track AS seg_before,
               time::BIGINT - lag(time) OVER track AS gap, lead(time) OVER track AS next_time
        FROM ({reports})
        WINDOW track AS (PARTITION BY vid, xway, dir ORDER BY {order_by})
    )
    JOIN ({sections}) AS sections (section_id, lo, hi, limit_mph, max_gap) ON seg BETWEEN lo AND hi
    """


def traversals(visit_reports: str) -> str:
    return f"""
    SELECT *, CASE WHEN time2 > time1
                   THEN abs(pos2::BIGINT - pos1) / (time2::BIGINT - time1) * 2.2369362920544::DOUBLE END AS avg_spd
    FROM (
        SELECT section_id, limit_mph, vid, xway, dir, visit, arg_min(time, n) AS time1, arg_min(pos, n) AS pos1,
               arg_max(time, n) FILTER (seg <> entry) AS time2, arg_max(pos, n) FILTER (seg <> entry) AS pos2
        FROM (
            SELECT *, first_value(seg) OVER (PARTITION BY section_id, vid, xway, dir, visit ORDER BY n) AS entry
            FROM ({visit_reports}) WHERE seg IN (lo, hi)
        )
        GROUP BY ALL
    )
    WHERE time2 IS NOT NULL
    """


def speeding_alerts(reports: str = COMPLETE_REPORTS_SQL) -> str:
    return f"SELECT time, vid, xway, spd FROM ({reports}) WHERE spd > 90"


def section_alerts(
    reports: str = COMPLETE_REPORTS_SQL, order_by: str = ORDER_BY_TIME
) -> str:
    traversals_sql = traversals(visits(reports, order_by))
    return f"SELECT time1, time2, vid, xway, dir, avg_spd FROM ({traversals_sql}) WHERE avg_spd > 60"


def four_report_windows(
    reports: str = COMPLETE_REPORTS_SQL, order_by: str = ORDER_BY_TIME
) -> str:
    return f"""
    SELECT vid, xway, seg, dir, list(time) OVER recent AS times, list(pos) OVER recent AS positions
    FROM ({reports})
    WINDOW recent AS (PARTITION BY vid, xway, seg, dir ORDER BY {order_by} ROWS 3 PRECEDING)
    QUALIFY len(times) = 4
    """


def accident_alerts(
    reports: str = COMPLETE_REPORTS_SQL,
    order_by: str = ORDER_BY_TIME,
    condition: str = "true",
) -> str:
    return f"""
    SELECT times[1] AS time1, times[4] AS time2, vid, xway, seg, dir, positions[1] AS pos
    FROM ({four_report_windows(reports, order_by)})
    WHERE list_min(positions) = list_max(positions) AND {condition}
    """


def accident_warnings(reports: str = COMPLETE_REPORTS_SQL) -> str:
    return f"""
    SELECT time, vid, xway, dir, pos, min(ahead)::INT AS distance_m
    FROM (
        SELECT r.*, (a.pos::BIGINT - r.pos) * CASE WHEN r.dir = 0 THEN 1 ELSE -1 END AS ahead
        FROM ({reports}) r JOIN ({accident_alerts(reports)}) a
          ON a.vid <> r.vid AND a.xway = r.xway AND a.dir = r.dir AND a.time2 BETWEEN r.time::BIGINT - 31 AND r.time
    )
    WHERE ahead BETWEEN 1 AND 3000
    GROUP BY ALL
    """


def stop_episodes(run_length: int = 4) -> str:
    return f"""
    SELECT vid, xway, seg, dir, pos, min(time) AS time1, max(time) AS time2,
           count(*) AS reports, count(*) - {run_length - 1} AS alerts
    FROM ({runs(COMPLETE_REPORTS_SQL, "vid, xway, seg, dir", "pos = lag(pos) OVER w")})
    GROUP BY vid, xway, seg, dir, pos, run
    HAVING count(*) >= {run_length}
    """


def runs(reports: str, partition_by: str, same_run_condition: str) -> str:
    """Assign row number ``n`` and a ``run`` ID in time order. ``same_run_condition`` may use the window ``w``."""
    return f"""
    SELECT *, sum(opens) OVER (PARTITION BY {partition_by} ORDER BY n) AS run
    FROM (
        SELECT *, row_number() OVER w AS n, lead(time) OVER w AS next_time,
               CASE WHEN {same_run_condition} THEN 0 ELSE 1 END AS opens
        FROM ({reports})
        WINDOW w AS (PARTITION BY {partition_by} ORDER BY {ORDER_BY_TIME})
    )
    """


def alert_lines(
    reports: str = COMPLETE_REPORTS_SQL, order_by: str = ORDER_BY_TIME
) -> str:
    """Union all alert types into rows of ``kind, vid, xway, moment, value``."""
    return f"""
    SELECT 'speeding' AS kind, vid, xway, time AS moment, concat_ws(',', time, vid, xway, spd) AS value
    FROM ({speeding_alerts(reports)})
    UNION ALL
    SELECT 'section', vid, xway, time2, concat_ws(',', time1, time2, vid, xway, dir, printf('%.2f', avg_spd))
    FROM ({section_alerts(reports, order_by)})
    UNION ALL
    SELECT 'accident', vid, xway, time2, concat_ws(',', time1, time2, vid, xway, seg, dir, pos)
    FROM ({accident_alerts(reports, order_by)})
    """


def connected_components(nodes: str, edges: str) -> str:
    """Label each ``node`` with the smallest reachable node. Edges ``(a, b)`` must be listed in both directions."""
    return f"""
    WITH RECURSIVE reached (node, other) AS (
        SELECT node, node FROM {nodes} UNION SELECT node, b FROM reached JOIN {edges} ON a = other
    )
    SELECT node, min(other) AS component FROM reached GROUP BY node
    """
