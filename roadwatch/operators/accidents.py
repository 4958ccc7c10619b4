"""Accident detection: flags vehicles with the same position in several consecutive reports.

Reports are consecutive within a *passage*, which is one vehicle in one segment and direction. Only
positions are compared: speed, lane and elapsed time are ignored.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull

from roadwatch.functions.measures import elapsed
from roadwatch.operators.reports import complete_reports
from roadwatch.rules import ACCIDENT_RUN_LENGTH
from roadwatch.scaling import run_measures as run
from roadwatch.scaling.reuse import materialize
from roadwatch.scaling.timeline import Timeline, previous
from roadwatch.schema import PASSAGE_KEY, STOP_KEY

ACCIDENT_ALERT_FIELDS = ("time1", "time2", "vid", "xway", "seg", "dir", "pos")

# Event-time order within one segment.
PASSAGE_ORDER = ("time", "pos")


def passage_timeline(
    reports: DataFrame,
    reach: int,
    order_by: Sequence[str] = PASSAGE_ORDER,
    max_key_rows: int | None = None,
) -> Timeline:
    """Build an ordered timeline of complete reports, keyed by passage. See ``Timeline.of`` for ``max_key_rows``."""
    sort_columns = [name for name in order_by if name not in PASSAGE_KEY]
    return Timeline.of(
        complete_reports(reports), PASSAGE_KEY, sort_columns, reach, max_key_rows
    )


def filter_long_passages(reports: DataFrame, min_reports: int) -> DataFrame:
    """Keep passages with at least ``min_reports`` reports. Most have fewer, as a segment takes about a minute."""
    return (
        passage_timeline(reports, reach=0)
        .without_short_keys(min_reports)
        .rows.select(*reports.columns)
    )


def sliding_windows(passages: Timeline) -> DataFrame:
    """Add lagged times and positions up to the timeline's ``reach``. ``time1`` is null until the window is full."""
    lagged = passages.with_previous("time", "pos").rows
    return lagged.withColumns(
        {"time1": previous("time", passages.reach), "time2": col("time")}
    )


def alerting_windows(passages: Timeline) -> DataFrame:
    """Return the full sliding windows in which the position doesn't change."""
    return sliding_windows(passages).where(is_stationary(passages.reach + 1))


def is_stationary(window_size: int, max_gap: int | None = None) -> Column:
    """Return whether a sliding window is full and has a constant position, with no time gap above ``max_gap``."""
    lags = range(1, window_size)
    conditions = [previous("pos", lag) == col("pos") for lag in lags]
    if max_gap is not None:
        conditions += [
            elapsed(previous("time", lag), previous("time", lag - 1)) <= max_gap
            for lag in lags
        ]
    return reduce(and_, conditions)


def recent_reports(
    reports: DataFrame, window_size: int = ACCIDENT_RUN_LENGTH
) -> DataFrame:
    """Return each full window of ``window_size`` consecutive reports in a passage, with comma-separated positions."""
    positions = concat_ws(
        ",", *(previous("pos", lag) for lag in reversed(range(window_size)))
    )
    windows = sliding_windows(passage_timeline(reports, window_size - 1)).where(
        isnotnull("time1")
    )
    return windows.select(*PASSAGE_KEY, "time1", "time2", positions.alias("positions"))


def accident_alerts(
    reports: DataFrame,
    run_length: int = ACCIDENT_RUN_LENGTH,
    order_by: Sequence[str] = PASSAGE_ORDER,
    max_key_rows: int | None = None,
) -> DataFrame:
    """Return one alert per window of ``run_length`` equal positions. Windows overlap, so long stops raise several."""
    passages = passage_timeline(reports, run_length - 1, order_by, max_key_rows)
    return alerting_windows(passages).select(*ACCIDENT_ALERT_FIELDS)


def accident_alerts_without_repeats(
    reports: DataFrame, run_length: int = ACCIDENT_RUN_LENGTH
) -> DataFrame:
    """Return ``accident_alerts`` after deduplicating reports by passage, time and position."""
    deduplicated = materialize(
        filter_long_passages(reports, run_length)
        .select(*PASSAGE_KEY, *PASSAGE_ORDER)
        .distinct()
    )
    passages = Timeline.of(deduplicated, PASSAGE_KEY, PASSAGE_ORDER, run_length - 1)
    return alerting_windows(passages).select(*ACCIDENT_ALERT_FIELDS)


def stop_episodes(
    reports: DataFrame,
    run_length: int = ACCIDENT_RUN_LENGTH,
    max_key_rows: int | None = None,
) -> DataFrame:
    """Return one row per stop, defined as a maximal run of at least ``run_length`` equal positions."""
    passages = passage_timeline(reports, reach=2, max_key_rows=max_key_rows)
    # Nearly every report starts a run. Drop those rows, since the next row has their time as a lag column.
    stationary = passages.with_previous("time", "pos").where(
        previous("pos") == col("pos")
    )
    episodes = stationary.summarize_runs(
        "episode",
        continues=previous("pos", 2) == col("pos"),
        pos=run.least("pos"),
        time1=run.least(previous("time")),
        time2=run.greatest("time"),
        later_reports=run.count(),
    )
    return (
        episodes.selectExpr(*STOP_KEY, "time2", "later_reports + 1 AS reports")
        .where(col("reports") >= run_length)
        .withColumn("alerts", col("reports") - (run_length - 1))
    )
