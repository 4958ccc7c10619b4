"""Stateful sequence detectors that process one micro-batch at a time.

Each runs its batch operator on the new reports plus a few state rows per vehicle that summarize earlier
batches. This avoids duplicating the rules, keeps the work in the JVM, and spreads a skewed vehicle id
across many tasks, which a per-key state function can't do.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    log2,
    max_by,
    posexplode,
    signum,
    struct,
    when,
)

from roadwatch.functions.measures import elapsed, wide
from roadwatch.operators.accidents import (
    ACCIDENT_ALERT_FIELDS,
    sliding_windows,
    is_stationary,
)
from roadwatch.operators.sections import filter_speeding_visits, visits_with_endings
from roadwatch.rules import Section
from roadwatch.scaling import run_measures as run
from roadwatch.scaling.reuse import prefilter
from roadwatch.scaling.slicing import tasks_for_sorting
from roadwatch.scaling.timeline import Timeline, following, previous
from roadwatch.schema import PASSAGE_KEY, TIME_ORDER, TRACK_KEY
from roadwatch.sources.batch_tables import BatchTable, BatchState
from roadwatch.sources.locations import HadoopPath

_PASSAGE_SCHEMA = "vid bigint, xway bigint, seg int, dir int"

# Maximum number of vehicle id ranges that a micro-batch uses to filter the accident history.
_MAX_ID_RANGES = 16

STOP_SCHEMA = (
    f"{_PASSAGE_SCHEMA}, pos int, time1 int, raised_time int, time2 int, reports bigint, status string, "
    "closed_time bigint"
)


@dataclass(frozen=True)
class MicroBatch:
    """A batch of complete reports that sort, by ``order``, after those of all earlier batches.

    ``size`` is an upper bound on the row count. ``horizon`` is the watermark: every report with an earlier
    event time has been delivered. A feed that is processed in line order has no watermark.
    """

    number: int
    reports: DataFrame
    size: int
    order: Sequence[str]
    final: bool
    horizon: int | None = None

    @property
    def tasks(self) -> int | None:
        """Number of tasks for processing a backlog. Each report counts twice, since a task also holds derived rows."""
        return tasks_for_sorting(self.reports.sparkSession, 2 * self.size)

    def has_passed(self, event_time: Column) -> Column:
        """Check whether all reports up to and including ``event_time`` have arrived. Null means the end of input."""
        if self.final or self.horizon is None:
            return lit(self.final)
        return coalesce(event_time < self.horizon, lit(False))

    def resume(self, state: DataFrame, key: Sequence[str], reach: int) -> Timeline:
        """Build a timeline of the reports, prepending each key's ``memory`` array as rows with ``turn`` < 0."""
        restored_reports = state.select(
            "*", posexplode("memory").alias("index", "report")
        ).selectExpr(*key, "report.*", "index - size(memory) AS turn")
        rows = self.reports.withColumn("turn", lit(0)).unionByName(
            restored_reports, allowMissingColumns=True
        )
        sort_columns = ["turn", *(column for column in self.order if column not in key)]
        return Timeline.of(
            rows, key, sort_columns, reach, max_key_rows=self.size, tasks=self.tasks
        )


class SectionRadar:
    """Alerts on speeding visits as they close. State holds each open visit's start, current end and last report."""

    def __init__(self, state_dir: HadoopPath, section: Section) -> None:
        self._section = section
        self._visits = BatchState(
            state_dir / "visits",
            "vid bigint, xway bigint, dir int, time1 int, time2 int, avg_spd double, "
            "memory array<struct<time: int, seg: int, pos: int>>",
        )

    def advance(self, batch: MicroBatch) -> DataFrame:
        """Update the state and return alerts for the visits that close in this batch."""
        tracks = batch.resume(
            self._visits.received_by(batch.number), TRACK_KEY, reach=1
        )
        # State omits intermediate reports, so gaps between restored rows must not count as inactivity.
        visits = visits_with_endings(tracks, self._section, bridged=col("turn") < 0)

        is_open = isnull("next_time") & ~batch.has_passed(
            wide("last_time") + lit(self._section.max_gap)
        )
        state_reports = expr(
            """filter(array(struct(time1 AS time, seg1 AS seg, pos1 AS pos),
                            struct(time2 AS time, seg2 AS seg, pos2 AS pos),
                            struct(last_time AS time, last_seg AS seg, last_pos AS pos)),
                      report -> report.time IS NOT NULL)"""
        )
        open_or_speeding = visits.where(
            is_open | (col("avg_spd") > self._section.limit_mph)
        )
        stored = self._visits.leave(
            batch.number,
            open_or_speeding.withColumn("memory", when(is_open, state_reports)),
        )
        return filter_speeding_visits(stored.where("memory IS NULL"), self._section)


class AccidentDetector:
    """Alerts on runs of reports at the same position. State holds each passage's unfinished trailing run.

    With ``idle_s``, a longer gap between reports ends a run and expires its state. Without it, state never expires:
    each batch appends the state of its own passages to ``history_dir``, sorted by vehicle, and nothing is rewritten.
    Parquet statistics let a later batch skip the id ranges for which it has no reports.
    """

    def __init__(
        self,
        state_dir: HadoopPath,
        history_dir: HadoopPath,
        run_length: int,
        idle_s: int | None = None,
    ) -> None:
        state_field = "memory array<struct<time: int, pos: int>>"
        schema = f"{_PASSAGE_SCHEMA}, {state_field}, pos int, time1 int, time2 int, alert boolean"
        self._run_length = run_length
        self._idle_s = idle_s
        self._windows = BatchState(state_dir / "windows", schema)
        self._history = BatchTable(history_dir, schema)
        self._recalled = BatchState(
            state_dir / "recalled", f"{_PASSAGE_SCHEMA}, {state_field}"
        )

    def advance(self, batch: MicroBatch) -> DataFrame:
        """Update the state and return the alerts whose last report is in this batch."""
        passages = batch.resume(self._recall(batch), PASSAGE_KEY, self._run_length - 1)
        windows = sliding_windows(passages.with_following("time"))

        retain_state = following("time").isNull()
        if self._idle_s is not None:
            retain_state &= ~batch.has_passed(wide("time") + self._idle_s)
        state_reports = when(retain_state, self._trailing_run())
        flagged = windows.withColumns(
            {
                "memory": state_reports,
                "alert": is_stationary(self._run_length, self._idle_s),
            }
        )

        state_and_alerts = flagged.where(retain_state | col("alert"))
        if self._idle_s is None:
            self._history.append(
                batch.number, state_and_alerts.sortWithinPartitions("vid")
            )
            stored = self._history.read([batch.number])
        else:
            stored = self._windows.leave(batch.number, state_and_alerts)
        return stored.where("alert").select(*ACCIDENT_ALERT_FIELDS)

    def _trailing_run(self) -> Column:
        """Return up to ``run_length - 1`` trailing reports at the window's current position, oldest first."""
        reports = [
            struct(previous("time", lag).alias("time"), "pos")
            for lag in reversed(range(self._run_length - 1))
        ]
        trailing = array(reports[-1])
        for size in range(2, self._run_length):
            trailing = when(is_stationary(size), array(*reports[-size:])).otherwise(
                trailing
            )
        return trailing

    def _recall(self, batch: MicroBatch) -> DataFrame:
        if self._idle_s is not None or batch.number == 0:
            return self._windows.received_by(batch.number)
        history = self._history.read_numbered(range(batch.number)).where(
            _vid_range_filter(batch.reports)
        )
        filtered = prefilter(
            history.where("memory IS NOT NULL"), batch.reports.select(*PASSAGE_KEY)
        )
        # Repartition first: partial aggregation would sort each task's entire share of the history for little gain,
        # since a passage appears only once per batch.
        shuffled = (
            filtered.repartition(batch.tasks, *PASSAGE_KEY)
            if batch.tasks
            else filtered.repartition(*PASSAGE_KEY)
        )
        latest_state = shuffled.groupBy(*PASSAGE_KEY).agg(
            max_by("memory", "batch").alias("memory")
        )
        # A timeline samples its rows before sorting them. Materialize the state to avoid scanning the history twice.
        return self._recalled.leave(batch.number, latest_state)


class StopTracker:
    """Tracks vehicle stops from detection until they close. State holds one row per active track."""

    def __init__(self, state_dir: HadoopPath, run_length: int, silence_s: int) -> None:
        self._run_length = run_length
        self._silence_s = silence_s
        self._runs = BatchState(state_dir / "runs", STOP_SCHEMA)

    def advance(self, batch: MicroBatch) -> DataFrame:
        """Update the state and return stops that are ``open`` or close in this batch as ``moved_on`` or ``silent``."""
        reach = self._run_length - 1
        # Restore an open run as enough copies of its last report to fill a window. Only the first carries the count.
        state_sql = f"""transform(sequence(1, least(reports, {reach})), copy ->
                         struct(time2 AS time, seg, pos, time1, raised_time, if(copy = 1, reports, 0) AS reports))"""
        state = (
            self._runs.received_by(batch.number)
            .where("status = 'open'")
            .withColumn("memory", expr(state_sql))
        )
        tracks = (
            batch.resume(state, TRACK_KEY, reach)
            .with_previous(*TIME_ORDER)
            .with_following("time", "pos")
        )

        def is_stopped_for(report_count: int) -> Column:
            same_segment = [
                previous("seg", lag) == col("seg") for lag in range(1, report_count)
            ]
            return reduce(
                and_, same_segment, is_stationary(report_count, self._silence_s)
            )

        may_continue = coalesce(following("pos") == col("pos"), lit(True))
        runs = tracks.where(is_stopped_for(2) | may_continue).summarize_runs(
            "run",
            continues=is_stopped_for(2),
            seg=run.least("seg"),
            pos=run.least("pos"),
            time1=run.least(coalesce("time1", "time")),
            raised_time=run.least(
                coalesce(
                    "raised_time", when(is_stopped_for(self._run_length), col("time"))
                )
            ),
            time2=run.greatest("time"),
            reports=run.total(coalesce("reports", lit(1))),
            next_time=run.last(following("time")),
        )

        deadline = wide("time2") + self._silence_s
        has_moved = elapsed("time2", "next_time") <= self._silence_s
        timed_out = isnotnull("next_time") | batch.has_passed(deadline)
        runs = runs.withColumns(
            {
                "status": when(has_moved, "moved_on")
                .when(timed_out, "silent")
                .otherwise("open"),
                "closed_time": when(has_moved, col("next_time")).when(
                    timed_out, deadline
                ),
            }
        )
        stored = self._runs.leave(
            batch.number, runs.where("status = 'open' OR raised_time IS NOT NULL")
        )
        return stored.where("raised_time IS NOT NULL")


def _vid_range_filter(reports: DataFrame) -> Column:
    """Build a predicate of a few ``vid`` ranges that cover all vehicles in ``reports`` and skip the largest gaps."""
    # Log-scale buckets, 1024 per power of two, keep the bucket count bounded for any set of ids.
    bucket = signum("vid") * floor(log2(F.abs(col("vid").cast("double")) + 1) * 1024)
    bounds = sorted(
        row[1:]
        for row in reports.groupBy(bucket).agg(F.min("vid"), F.max("vid")).collect()
    )
    split_indices = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )[: _MAX_ID_RANGES - 1]
    index_ranges = pairwise(sorted({0, *split_indices, len(bounds)}))
    predicates = [
        f"(vid >= {bounds[start][0]}L AND vid <= {bounds[end - 1][1]}L)"
        for start, end in index_ranges
    ]
    return expr(" OR ".join(predicates) or "false")
