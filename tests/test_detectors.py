import logging

import pytest

from roadwatch.operators import accidents, enforcement, sections, speeding
from roadwatch.operators.alerts import (
    ACCIDENT,
    KINDS,
    SECTION,
    SPEEDING,
    detect_alerts,
    format_alerts,
)
from roadwatch.rules import DEFAULT_RULES, Rules, Section
from roadwatch.session import setting
from roadwatch.sources.tables import TABLE_SCHEMAS, read_archive
from tests.support.frames import (
    to_multiset,
    make_df,
    physical_plan,
    report,
    shuffle_row_counts,
)
from tests.support.worked_examples import alert_lines, input_lines


def detect_alert_lines(spark, kind, rules=DEFAULT_RULES):
    reports = make_df(
        spark, [(*map(int, line.split(",")), 0) for line in reversed(input_lines(kind))]
    )
    return sorted(
        row.value
        for row in format_alerts(detect_alerts(reports, kind, rules), kind).collect()
    )


@pytest.mark.parametrize("kind", KINDS)
def test_worked_examples_in_any_row_order(spark, kind):
    assert detect_alert_lines(spark, kind) == alert_lines(kind)


def test_gap_does_not_split_visit_when_max_gap_is_none(spark):
    lines = detect_alert_lines(spark, SECTION, Rules(section=Section(max_gap=None)))
    assert lines == sorted([*alert_lines(SECTION), "0,32,7,0,0,69.90"])


@pytest.mark.parametrize("run_length", [2, 4, 7])
def test_emits_one_accident_alert_per_full_window(spark, run_length):
    reports = make_df(
        spark,
        [
            report(30 * step, vid=length)
            for length in range(1, 10)
            for step in range(length)
        ],
    )
    expected = {length: length - run_length + 1 for length in range(run_length, 10)}
    assert (
        dict(
            accidents.accident_alerts(reports, run_length)
            .groupBy("vid")
            .count()
            .collect()
        )
        == expected
    )
    assert (
        dict(
            accidents.stop_episodes(reports, run_length)
            .select("vid", "alerts")
            .collect()
        )
        == expected
    )


def test_drops_report_with_null_in_unused_field(spark):
    reports = make_df(spark, [report(0, spd=99), report(30, spd=99, lane=None)])
    assert to_multiset(speeding.speeding_alerts(reports)) == to_multiset(
        [(0, 1, 0, 99)]
    )


@pytest.mark.parametrize(
    "broadcast_rows", [1000, 1], ids=["few signs", "more signs than slots"]
)
def test_posted_limit_alerts_use_latest_limit_change(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(speeding, "MAX_BROADCAST_ROWS", broadcast_rows)
    changes = [
        (1, 0, 0, 10, 100, 40),
        (2, 0, 0, 10, 100, 70),
        (3, 0, 0, 10, 200, 110),
        (4, 0, 0, 10, 300, None),
    ]
    changes.append((5, 0, 0, 11, 0, 10))
    reports = [
        report(time, spd=spd) for time in (99, 100, 200, 300) for spd in (70, 71, 91)
    ]
    alerts = speeding.posted_limit_alerts(
        make_df(spark, reports), make_df(spark, changes, TABLE_SCHEMAS["speed_limits"])
    )
    assert to_multiset(
        alerts.select("time", "spd", "limit_mph", "change_id")
    ) == to_multiset(
        [(99, 91, 90, None), (100, 71, 70, 2), (100, 91, 70, 2), (300, 91, 90, 4)]
    )


def test_logs_invalid_sections_and_processes_valid_ones(spark, caplog):
    rows = [
        (1, 3, 4, 60.0, None),
        (2, 4, 3, 60.0, 31),
        (3, None, 4, 60.0, 31),
        (4, 3, 4, None, 31),
    ]
    radar_sections = make_df(spark, rows, TABLE_SCHEMAS["radar_sections"])
    with caplog.at_level(logging.WARNING):
        alerts = sections.multi_section_alerts(
            make_df(spark, [report(0, seg=3), report(50, seg=4, pos=2000)]),
            radar_sections,
        )
    problems = {2: "lo is not below hi", 3: "missing bound", 4: "missing limit"}
    assert [row.section_id for row in alerts.collect()] == [1]
    assert (
        dict(
            sections.invalid_sections(radar_sections)
            .select("section_id", "problem")
            .collect()
        )
        == problems
    )
    assert all(problem in caplog.text for problem in problems.values())


def test_invalid_rules_raise_value_error():
    with pytest.raises(ValueError, match="lo below hi"):
        Section(lo=5, hi=5)
    with pytest.raises(ValueError, match="at least two"):
        Rules(run_length=1)


@pytest.mark.parametrize(
    ("kind", "shuffles"), [(SPEEDING, 0), (SECTION, 1), (ACCIDENT, 1)]
)
def test_detector_shuffles_and_sorts_at_most_once_without_python_udfs(
    spark, recordings, kind, shuffles
):
    plan = physical_plan(
        detect_alerts(read_archive(spark, recordings / "sf0.001"), kind)
    )
    assert plan.count("Exchange") == plan.count("Sort") == shuffles
    assert "PushedFilters: [IsNotNull" in plan
    assert "received" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "operator", [enforcement.top_offenders, enforcement.section_alert_evidence]
)
def test_enforcement_operators_shuffle_full_archive_at_most_once(
    spark, recordings, operator
):
    reports = read_archive(spark, recordings / "sf0.01")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        largest, second_largest, *_ = sorted(
            shuffle_row_counts(operator(reports)), reverse=True
        )
    assert (
        second_largest if operator is enforcement.top_offenders else largest
    ) < reports.count() / 4
