"""Section radar: measure average speed between the two ends of a road section.

A *visit* is a run of a track's consecutive reports inside the section. A report outside it or a reporting
gap ends the visit, so outside reports may be dropped only after adjacent rows have been compared.
A visit *starts* at its first report in either boundary segment and *ends* at its last report in the other.
A visit with both is a *traversal*, whose speed is displacement over elapsed time.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from roadwatch.functions.measures import average_mph, distance, elapsed
from roadwatch.operators.reports import complete_reports, gap_before
from roadwatch.rules import RADAR_SECTION, SEGMENT_COUNT, Section
from roadwatch.scaling import run_measures as run
from roadwatch.scaling.reuse import prepare_lookup_table
from roadwatch.scaling.slicing import tasks_for_copying
from roadwatch.scaling.timeline import Timeline, following, previous
from roadwatch.schema import FULL_TIME_ORDER, REPORT_FIELDS, TIME_ORDER, TRACK_KEY

SECTION_ALERT_FIELDS = ("time1", "time2", "vid", "xway", "dir", "avg_spd")

log = logging.getLogger(__name__)


def track_timeline(
    reports: DataFrame,
    order: Sequence[str] = TIME_ORDER,
    reach: int = 1,
    max_key_rows: int | None = None,
) -> Timeline:
    """Build a timeline of complete reports, partitioned by vehicle, highway and direction and sorted by ``order``.

    See ``Timeline.of`` for ``max_key_rows``.
    """
    return Timeline.of(complete_reports(reports), TRACK_KEY, order, reach, max_key_rows)


def inside_section(
    tracks: Timeline, section: Section, bridged: Column | None = None
) -> Timeline:
    """Filter to reports inside the section and add the columns needed to detect where visits begin.

    Where ``bridged`` is true, the gap before the report never splits a visit.
    """
    max_gap = lit(section.max_gap).cast("int")
    if bridged is not None:
        max_gap = when(~bridged, max_gap)
    in_section = tracks.with_previous("time", "seg").where(
        col("seg").between(section.lo, section.hi)
    )
    return in_section.with_columns(
        lo=lit(section.lo), hi=lit(section.hi), max_gap=max_gap
    )


def is_boundary_segment() -> Column:
    """Check whether a report from ``inside_section`` is in the section's first or last segment."""
    return expr("seg IN (lo, hi)")


def summarize_visits(in_section: Timeline, **extra_measures: run.Measure) -> DataFrame:
    """Aggregate to one row per ``visit`` with its start (``time1, seg1, pos1``), its end and ``avg_spd``.

    Missing values are null. ``extra_measures`` adds named aggregations over the visit's reports.
    """
    at_start = is_boundary_segment()
    at_bound = {bound: expr(f"seg = {bound}") for bound in ("lo", "hi")}
    start_measures = {f"{field}1": run.first(field, at_start) for field in TIME_ORDER}
    last_measures = {
        f"_{bound}_{field}": run.last(field, condition)
        for bound, condition in at_bound.items()
        for field in TIME_ORDER
    }
    end_cols = {
        f"{field}2": expr(f"if(seg1 = _lo_seg, _hi_{field}, _lo_{field})")
        for field in TIME_ORDER
    }
    visits = in_section.summarize_runs(
        "visit", _continues_visit(), **start_measures, **last_measures, **extra_measures
    )
    return with_average_speed(visits.withColumns(end_cols).drop(*last_measures))


def visits_with_endings(
    tracks: Timeline, section: Section, bridged: Column | None = None
) -> DataFrame:
    """Extend ``summarize_visits`` with each visit's last report and the time of the next report (``next_time``)."""
    in_section = inside_section(tracks.with_following("time"), section, bridged)
    last_measures = {f"last_{field}": run.last(field) for field in TIME_ORDER}
    return summarize_visits(
        in_section, **last_measures, next_time=run.last(following("time"))
    )


def with_average_speed(spans: DataFrame) -> DataFrame:
    """Add ``avg_spd``, in mph, between ``time1, pos1`` and ``time2, pos2``; null unless elapsed time is positive."""
    return spans.withColumn(
        "avg_spd", average_mph(distance("pos1", "pos2"), elapsed("time1", "time2"))
    )


def leg_speeds(reports: DataFrame) -> DataFrame:
    """Return the average speed between a track's consecutive reports, along with the later report's ``spd``."""
    legs = (
        track_timeline(reports, FULL_TIME_ORDER)
        .with_previous("time", "pos")
        .rows.where(gap_before() > 0)
    )
    endpoints = {
        "time1": previous("time"),
        "pos1": previous("pos"),
        "time2": col("time"),
        "pos2": col("pos"),
    }
    return with_average_speed(
        legs.withColumns(endpoints).select(*TRACK_KEY, *endpoints, "spd")
    )


def filter_speeding_visits(visits: DataFrame, section: Section) -> DataFrame:
    """Return alerts for summarized visits whose unrounded average speed exceeds the limit."""
    return visits.where(col("avg_spd") > section.limit_mph).select(
        *SECTION_ALERT_FIELDS
    )


def section_visits(reports: DataFrame, section: Section = RADAR_SECTION) -> DataFrame:
    """Return the reports inside the section, each with its visit number."""
    in_section = inside_section(track_timeline(reports), section)
    return in_section.with_run_number("visit", _continues_visit()).rows.select(
        *REPORT_FIELDS, "visit"
    )


def section_traversals(
    reports: DataFrame,
    section: Section = RADAR_SECTION,
    order: Sequence[str] = TIME_ORDER,
    max_key_rows: int | None = None,
) -> DataFrame:
    """Return the visits that reach both ends of the section, with their start, end and average speed."""
    visits = summarize_visits(
        inside_section(
            track_timeline(reports, order, max_key_rows=max_key_rows), section
        )
    )
    return visits.where(isnotnull("time2")).select(
        *TRACK_KEY, "visit", "time1", "pos1", "time2", "pos2", "avg_spd"
    )


def section_speed_alerts(
    reports: DataFrame,
    section: Section = RADAR_SECTION,
    order: Sequence[str] = TIME_ORDER,
    max_key_rows: int | None = None,
) -> DataFrame:
    """Return one alert per traversal whose average speed is above the section's limit."""
    return filter_speeding_visits(
        section_traversals(reports, section, order, max_key_rows), section
    )


def multi_section_traversals(reports: DataFrame, sections: DataFrame) -> DataFrame:
    """Return timed traversals of every ``(section_id, lo, hi, limit_mph, max_gap)``, with its id and limit.

    Reports are shuffled once, before being replicated to the sections that cover their segment. The task count
    scales with the input size and the fan-out, so growth in either adds tasks rather than making them larger.
    """

    def clamp_segment(seg_col: str) -> Column:
        # Out-of-range segments share one bucket at each end of the road, so extreme bounds can't inflate the lookup.
        return greatest(lit(-1), least(seg_col, lit(SEGMENT_COUNT)))

    lookup = prepare_lookup_table(
        sections.withColumn(
            "slot", explode(sequence(clamp_segment("lo"), clamp_segment("hi")))
        )
    )
    join_condition = (clamp_segment("seg") == col("slot")) & col("seg").between(
        col("lo"), col("hi")
    )
    max_fanout = lookup.groupBy("slot").count().agg(F.max("count")).first()[0] or 0
    tracks = Timeline.of(
        complete_reports(reports),
        TRACK_KEY,
        TIME_ORDER,
        1,
        tasks=tasks_for_copying(reports, max_fanout),
    )
    tracks = tracks.with_previous("time", "seg").with_following("seg")
    in_section = tracks.transform(
        lambda df: df.join(lookup, join_condition), split_by=["section_id"]
    )

    # An interior report is needed only if it begins a visit, and a single-report visit can't be timed.
    next_is_inside = following("seg").between(col("lo"), col("hi"))
    candidates = in_section.where(
        when(_continues_visit(), is_boundary_segment()).otherwise(next_is_inside)
    )
    visits = summarize_visits(candidates, limit_mph=run.greatest("limit_mph"))
    return visits.where(isnotnull("avg_spd")).select(
        "section_id", "limit_mph", *SECTION_ALERT_FIELDS
    )


def multi_section_alerts(reports: DataFrame, settings: DataFrame) -> DataFrame:
    """Run one section radar per row of ``settings``. Invalid rows are logged and skipped."""
    errors = (
        invalid_sections(settings)
        .groupBy("problem")
        .agg(F.count("*"), F.min("section_id"))
    )
    for error, count, example_id in errors.collect():
        log.warning(
            "skipping %d radar section(s), such as section %s: %s",
            count,
            example_id,
            error,
        )
    traversals = multi_section_traversals(
        reports, settings.where(_setting_validation_error().isNull())
    )
    return traversals.where(col("avg_spd") > col("limit_mph")).drop("limit_mph")


def invalid_sections(settings: DataFrame) -> DataFrame:
    """Return the radar settings that fail validation, with the reason in ``problem``."""
    return settings.withColumn("problem", _setting_validation_error()).where(
        isnotnull("problem")
    )


def _setting_validation_error() -> Column:
    return (
        when(isnull("lo") | isnull("hi"), "missing bound")
        .when(col("lo") >= col("hi"), "lo is not below hi")
        .when(isnull("limit_mph"), "missing limit")
    )


def _continues_visit() -> Column:
    was_inside = previous("seg").between(col("lo"), col("hi"))
    within_max_gap = isnull("max_gap") | (gap_before() <= col("max_gap"))
    return coalesce(was_inside & within_max_gap, lit(False))
