"""Parameter sweeps for the detectors: allowed delays, speed limits, radar sites and run lengths."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
    when,
)

from roadwatch.functions.measures import elapsed, is_speeding
from roadwatch.functions.validity import arrived_within
from roadwatch.operators import accidents, sections
from roadwatch.operators.alerts import SECTION, SPEEDING
from roadwatch.operators.reports import complete_reports
from roadwatch.rules import DEFAULT_RULES, RADAR_SECTION, SEGMENT_COUNT, Rules, Section
from roadwatch.scaling.ranges import interleave, select_probe_rows
from roadwatch.scaling.reuse import materialize
from roadwatch.scaling.timeline import Timeline
from roadwatch.schema import PASSAGE_KEY, ROAD_KEY, TIME_ORDER, TRACK_KEY


def allowed_delay_sweep(
    reports: DataFrame,
    delays: Sequence[int] = (0, 30, 60, 300, 3600),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the kept reports, dropped reports and resulting alerts for each allowed delay.

    Dropping a late report can create an alert as well as remove one, so the detectors run separately for
    each delay. Only the few reports that could affect the result under some delay are replicated for those runs.
    """

    def build_timeline_per_delay(
        df: DataFrame, key: Sequence[str], order: Sequence[str], max_lag: int
    ) -> Timeline:
        replicated = df.withColumn("delay_s", explode(lit(list(delays)))).where(
            arrived_within(col("delay_s"))
        )
        return Timeline.of(
            materialize(replicated.select("delay_s", *key, *order)),
            ["delay_s", *key],
            order,
            max_lag,
        )

    tracks = build_timeline_per_delay(
        _filter_near_section(reports, rules.section), TRACK_KEY, TIME_ORDER, 1
    )
    visits = sections.summarize_visits(sections.inside_section(tracks, rules.section))
    speeding_visits = visits.where(col("avg_spd") > rules.section.limit_mph)
    long_passages = accidents.filter_long_passages(reports, rules.run_length)
    passages = build_timeline_per_delay(
        long_passages, PASSAGE_KEY, accidents.PASSAGE_ORDER, rules.run_length - 1
    )

    alerts_by_detector = {
        "section_alerts": speeding_visits,
        "accident_alerts": accidents.alerting_windows(passages),
    }
    sweep = _count_reports_by_delay(reports, delays, rules.speed_limit_mph)
    for name, alerts in alerts_by_detector.items():
        sweep = sweep.join(
            alerts.groupBy("delay_s").agg(count("*").alias(name)), "delay_s", "left"
        )
    return sweep.fillna(0)


def radar_limit_sweep(
    reports: DataFrame,
    spot_limits: Sequence[int] = range(70, 111, 5),
    section_limits: Sequence[int] = range(40, 81, 5),
    section: Section = RADAR_SECTION,
) -> DataFrame:
    """Return the alert count, distinct alerted vehicles and share of measurements flagged per radar and limit."""
    spot_speeds = complete_reports(reports).selectExpr("vid", "spd AS speed")
    section_speeds = (
        sections.section_traversals(reports, section)
        .selectExpr("vid", "avg_spd AS speed")
        .dropna()
    )
    return _count_violations_by_limit(spot_speeds, SPEEDING, spot_limits).unionByName(
        _count_violations_by_limit(section_speeds, SECTION, section_limits)
    )


def section_siting_scan(
    reports: DataFrame, template: Section = RADAR_SECTION
) -> DataFrame:
    """Rank every possible site for the ``template`` section radar by alert count, per highway and direction."""
    span = template.hi - template.lo
    sites = reports.sparkSession.range(0, SEGMENT_COUNT - span, numPartitions=1).select(
        col("id").cast("int").alias("section_id"),
        col("id").cast("int").alias("lo"),
        (col("id") + span).cast("int").alias("hi"),
        lit(template.limit_mph).alias("limit_mph"),
        lit(template.max_gap).cast("int").alias("max_gap"),
    )
    return (
        sections.multi_section_traversals(reports, sites)
        .groupBy(*ROAD_KEY, col("section_id").alias("lo"))
        .agg(
            count("*").alias("traversals"),
            count_if(col("avg_spd") > template.limit_mph).alias("alerts"),
        )
        .withColumn(
            "site_rank",
            row_number().over(
                Window.partitionBy(*ROAD_KEY).orderBy(desc("alerts"), "lo")
            ),
        )
    )


def accident_rule_accuracy(
    reports: DataFrame,
    patrol_checks: DataFrame,
    run_lengths: Sequence[int] = range(2, 11),
) -> DataFrame:
    """Return the accident rule's confusion matrix, precision and recall against patrol labels, per run length.

    A check is predicted positive if it falls within one of the vehicle's stop episodes. That holds exactly when
    the latest end time of the episodes started so far is at or after the check, so one running maximum per
    run length replaces a range join of checks with episodes.
    """
    episodes = accidents.stop_episodes(reports, min(run_lengths))
    stops = materialize(
        episodes.selectExpr("vid", "xway", "time1 AS time", "time2", "reports")
    )
    checks = patrol_checks.dropna().select("vid", "xway", "time", "is_accident")
    end_time_exprs = {
        f"reach_{length}": when(col("reports") >= length, col("time2"))
        for length in run_lengths
    }
    enriched_checks = select_probe_rows(
        interleave(checks, stops, ["vid", "xway"], ["time"]).with_running_max(
            **end_time_exprs
        )
    )

    def confusion_matrix(length: int) -> dict[str, Column]:
        predicted = F.expr(f"coalesce(reach_{length} >= time, false)")
        actual = col("is_accident")
        return {
            "run_length": lit(length),
            "true_pos": count_if(predicted & actual),
            "false_pos": count_if(predicted & ~actual),
            "false_neg": count_if(~predicted & actual),
            "true_neg": count_if(~predicted & ~actual),
        }

    return _aggregate_per_setting(
        enriched_checks, map(confusion_matrix, run_lengths)
    ).selectExpr(
        "*",
        "try_divide(true_pos, true_pos + false_pos) AS alert_precision",
        "try_divide(true_pos, true_pos + false_neg) AS alert_recall",
    )


def _aggregate_per_setting(
    df: DataFrame, aggs_per_setting: Iterable[dict[str, Column]]
) -> DataFrame:
    """Compute every setting's aggregates in one pass. Return one row per setting, even for empty input."""
    results = (
        struct(*(expr.alias(name) for name, expr in aggs.items()))
        for aggs in aggs_per_setting
    )
    return df.agg(array(*results).alias("results")).select(inline("results"))


def _count_reports_by_delay(
    reports: DataFrame, delays: Sequence[int], speed_limit: int
) -> DataFrame:
    def build_delay_aggs(delay: int) -> dict[str, Column]:
        is_on_time = arrived_within(delay)
        return {
            "delay_s": lit(delay),
            "kept": count_if(is_on_time),
            "dropped": count_if(~is_on_time),
            "speeding_alerts": count_if(is_on_time & is_speeding(speed_limit)),
        }

    return _aggregate_per_setting(
        complete_reports(reports), map(build_delay_aggs, delays)
    )


def _filter_near_section(reports: DataFrame, section: Section) -> DataFrame:
    """Return the reports that can affect a section visit under some allowed delay.

    A report outside the section can end a visit only if it closely follows one inside. Outside reports from the
    same second and side of the section are equivalent, as are duplicates of an inside report, so each such
    group is deduplicated to its earliest arrival.
    """
    is_inside = col("seg").between(section.lo, section.hi)
    tracks = sections.track_timeline(reports.where("received >= time"), reach=0)
    time_since_inside = elapsed("last_inside", "time")
    nearby_reports = tracks.with_running_max(
        last_inside=when(is_inside, col("time"))
    ).rows.where(
        time_since_inside.isNotNull()
        if section.max_gap is None
        else time_since_inside <= section.max_gap
    )
    clamped_seg = greatest(lit(section.lo - 1), least("seg", lit(section.hi + 1)))
    equivalent_reports = nearby_reports.groupBy(
        *TRACK_KEY,
        "time",
        clamped_seg.alias("seg"),
        when(is_inside, col("pos")).otherwise(0).alias("pos"),
    )
    return equivalent_reports.agg(F.min("received").alias("received"))


def _count_violations_by_limit(
    measurements: DataFrame, kind: str, limits: Sequence[int]
) -> DataFrame:
    """Count violations for each limit, pre-aggregating by vehicle to avoid a distinct count per limit."""
    violation_counts = array(*(count_if(col("speed") > limit) for limit in limits))
    per_vehicle = measurements.groupBy("vid").agg(
        count("*").alias("measured"), violation_counts.alias("above")
    )

    def build_limit_aggs(index: int) -> dict[str, Column]:
        alert_count = col("above")[index]
        return {
            "kind": lit(kind),
            "limit_mph": lit(limits[index]),
            "alerts": coalesce(F.sum(alert_count), lit(0)),
            "vehicles": count_if(alert_count > 0),
            "alert_share": F.sum(alert_count) / F.sum("measured"),
        }

    return _aggregate_per_setting(
        per_vehicle, map(build_limit_aggs, range(len(limits)))
    )
