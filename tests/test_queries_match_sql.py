"""Check every query that can be expressed in SQL against its reference SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadwatch.plans import (
    backfill,
    detectors,
    enforcement,
    file_jobs,
    live_jobs,
    movement,
    quality,
    standstills,
    traffic,
    tuning,
    upkeep,
)
from roadwatch.plans.catalog import discover_queries
from tests.support.frames import to_multiset, run_sql
from tests.support.rough_tables import write_tables

QUERIES = discover_queries()

REFERENCE_SQL = {
    "speed_radar_job": file_jobs.FILE_SPEEDING_LINES_SQL,
    "section_radar_job": file_jobs.FILE_SECTION_LINES_SQL,
    "accident_detector_job": file_jobs.FILE_ACCIDENT_LINES_SQL,
    "stream_speed_radar_job": file_jobs.FILE_SPEEDING_LINES_SQL,
    "stream_section_radar_job": file_jobs.FILE_SECTION_LINES_SQL,
    "stream_accident_detector_job": file_jobs.FILE_ACCIDENT_LINES_SQL,
    "stream_all_alerts_job": file_jobs.FILE_ALERT_LINES_SQL,
    "read_reports": file_jobs.LOADED_REPORTS_SQL,
    "stream_load_reports": file_jobs.DISTINCT_REPORTS_SQL,
} | {
    name: sql
    for module in (
        backfill,
        detectors,
        enforcement,
        live_jobs,
        movement,
        quality,
        standstills,
        traffic,
        tuning,
        upkeep,
    )
    for name in QUERIES
    if (sql := getattr(module, f"{name.upper()}_SQL", None))
}

# Together, these queries cover every strategy for merging the slices of a skewed key.
SLICED_QUERIES = [
    "accident_alerts_without_repeats",
    "accident_traffic_impact",
    "allowed_delay_sweep",
    "expire_reports_job",
    "incident_clusters",
    "multi_section_alerts",
    "posted_limit_alerts",
    "recent_reports",
    "refresh_alerts_after_backfill",
    "report_file_audit",
    "secondary_accident_chains",
    "section_occupancy",
    "section_radar_job",
    "section_traversals",
    "section_visit_outcomes",
    "section_visits",
    "stream_accident_alerts",
    "stream_accident_warnings",
    "stream_section_speed_alerts",
    "stream_stop_status",
    "with_event_time",
]


@pytest.fixture(scope="module")
def finished_runs():
    return {}


@pytest.fixture
def result_on(request, spark, finished_runs, name):
    """Provide a function that returns the columns and rows of the query under test for a data directory.

    Spark scheduling overhead dominates small queries, so a test's first parametrized case runs the queries for
    all of its selected cases concurrently and caches the results.
    """

    def run_query(query_name, data_dir):
        result = QUERIES[query_name](spark, str(data_dir))
        return result.columns, to_multiset(result)

    def get_result(data_dir):
        if request.function not in finished_runs:
            names = [
                case.callspec.params["name"]
                for case in request.session.items
                if case.obj is request.function
            ]
            with ThreadPoolExecutor(5) as pool:
                finished_runs[request.function] = {
                    query: pool.submit(run_query, query, data_dir) for query in names
                }
        return finished_runs[request.function][name].result()

    return get_result


def assert_matches_sql(get_result, name, data_dir):
    expected_columns, expected = run_sql(data_dir, REFERENCE_SQL[name])
    columns, rows = get_result(data_dir)
    assert columns == expected_columns
    assert rows == to_multiset(expected)
    return expected


def test_only_estimates_and_models_lack_reference_sql():
    assert set(QUERIES) - set(REFERENCE_SQL) == {
        "accident_classifier",
        "alert_audit_sample",
        "approx_distinct_vehicles",
        "approx_speed_percentiles",
        "driver_style_clusters",
        "section_alert_prediction",
        "segment_speed_forecast",
        "untangle_shared_ids",
        "untangled_alerts",
    }


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_case_tables(result_on, rough_tables, name):
    assert assert_matches_sql(
        result_on, name, rough_tables
    ), "the tables should give the query something to find"


@pytest.mark.parametrize(
    "name", [name for name in REFERENCE_SQL if not name.startswith("stream_")]
)
def test_matches_sql_on_recorded_data(result_on, recordings, name):
    assert_matches_sql(result_on, name, recordings / "sf0.01")


@pytest.mark.parametrize("name", SLICED_QUERIES)
def test_matches_sql_with_skewed_keys(result_on, lopsided_tables, tiny_slices, name):
    assert assert_matches_sql(result_on, name, lopsided_tables)


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(result_on, tmp_path, name):
    write_tables(tmp_path)
    if name in REFERENCE_SQL:
        assert_matches_sql(result_on, name, tmp_path)
    else:
        assert result_on(tmp_path)[1] == to_multiset([])
