"""Streaming metrics from watermarked aggregations: tumbling, sliding and session windows.

Spark partially aggregates rows before the shuffle, so a hot key (a busy highway or a shared id) costs one
state row per window. Each window is appended to ``<output_path>/windows`` once, when it is finalized.
"""

from abc import abstractmethod
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    session_window,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadwatch.functions.measures import floor_to, is_speeding, wide
from roadwatch.functions.validity import rejection_reason
from roadwatch.operators.traffic import CELL_SECONDS
from roadwatch.rules import MAX_GAP_S, RADAR_SECTION, SPEED_LIMIT_MPH, Section
from roadwatch.scaling.reuse import cached
from roadwatch.schema import FULL_TIME_ORDER, SEGMENT_KEY, TRACK_KEY
from roadwatch.sources.batch_tables import BatchTable, BatchState
from roadwatch.streaming.job import END_OF_INPUT
from roadwatch.streaming.live_feed import OnTimeJob

# Spark's initial watermark is the Unix epoch and drops rows at or before it, so event time is offset to put every
# 32-bit timestamp after the epoch. The end-of-input marker gets a timestamp later than all of them.
_ORIGIN_S = 2**32
_END_S = 2**33


@dataclass(kw_only=True)
class WindowJob(OnTimeJob):
    """Aggregates on-time reports by event time. No further input is accepted after the final run.

    If files arrive out of order, a report's window may already be finalized. The watermark then excludes the
    report, and it is quarantined as ``overtaken``.
    """

    def run(self, final: bool = False) -> None:
        super().run(final)
        if final:
            self.state.put_json("closed.json", END_OF_INPUT)

    @abstractmethod
    def _window_end(self) -> Column:
        """Return the end time, in seconds, of the earliest window that contains a report."""

    def _start(self, **trigger: Any) -> list[StreamingQuery]:
        if (self.state / "closed.json").exists():
            raise RuntimeError(
                f"every window in {self.output_path} is closed; new input needs a new output folder"
            )
        return super()._start(**trigger)

    def _admit(self, batch_df: DataFrame, batch_id: int, watermark: int) -> DataFrame:
        """Record a micro-batch's counts and return its on-time reports whose windows end after the watermark."""
        reason = coalesce(
            rejection_reason(self.delay_s),
            when(self._window_end() <= watermark, "overtaken"),
        )
        valid_df, batch_stats = self._screen(batch_df, batch_id, reason)
        batch_max_time = (
            _END_S - _ORIGIN_S if batch_stats["final"] else batch_stats["newest"]
        )
        max_event_time = max(
            time
            for time in (batch_max_time, self._newest_time(batch_id - 1))
            if time is not None
        )
        self._counts.put_json(
            f"{batch_id}.json", batch_stats | {"newest": max_event_time}
        )
        return valid_df

    def _watermark_after(self, batch_id: int) -> int:
        """Return the watermark, in seconds, after the given batch. Windows that end at or before it are final."""
        return self._newest_time(batch_id) - self.delay_s - 1

    def _newest_time(self, batch_id: int) -> int:
        """Return the latest event time of any on-time report or end-of-input marker through the given batch."""
        return (
            self._counts.get_json(f"{batch_id}.json")["newest"]
            if batch_id >= 0
            else -_ORIGIN_S
        )


@dataclass(kw_only=True)
class StateStoreWindowJob(WindowJob):
    """Keeps open windows in Spark's state store using a watermarked aggregation."""

    uses_state_store = True

    def result(self) -> DataFrame:
        return self._windows.read()

    @abstractmethod
    def _aggregate(self, reports: DataFrame) -> DataFrame:
        """Aggregate a stream of reports into windows on its watermarked ``event_time`` column."""

    @cached_property
    def _windows(self) -> BatchTable:
        windows = self._aggregate(
            self._timed(self._source().withColumn(END_OF_INPUT, lit(False)))
        )
        return BatchTable(self.output / "windows", windows.schema.toNullable().toDDL())

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # Union reports and windows in one query, so reports are counted in the same micro-batch that aggregates them.
        windows = self._aggregate(self._timed(stream)).select(
            struct("*").alias("final_window")
        )
        combined_df = stream.unionByName(windows, allowMissingColumns=True)
        return {"windows": combined_df.writeStream.foreachBatch(self._publish)}

    def _timed(self, stream: DataFrame) -> DataFrame:
        # The end-of-input marker advances the watermark past every window except its own, which is never emitted.
        event_time_s = when(col(END_OF_INPUT), _END_S).otherwise(
            wide("time") + _ORIGIN_S
        )
        valid_df = stream.where(
            col(END_OF_INPUT) | rejection_reason(self.delay_s).isNull()
        )
        # Add one second to the delay, since Spark closes a window that ends exactly on the watermark.
        timestamped_df = valid_df.withColumn(
            "event_time", timestamp_seconds(event_time_s)
        )
        return timestamped_df.withWatermark("event_time", f"{self.delay_s + 1} seconds")

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Spark drops windows ending at or before the previous batch's watermark, which is set by the batch before it.
            self._admit(
                batch_df.where("final_window IS NULL"),
                batch_id,
                self._watermark_after(batch_id - 2),
            )
            self._windows.append(
                batch_id,
                batch_df.where("final_window IS NOT NULL").select("final_window.*"),
            )


@dataclass(kw_only=True)
class SegmentTraffic(WindowJob):
    """Computes report count, exact distinct vehicle count, mean speed and speeding alerts per segment and window.

    The distinct count needs one row per vehicle, segment and window, all of which Spark's state store would write,
    scan and delete. Instead, each micro-batch aggregates the windows it closes and saves state only for open ones.
    """

    window_s: int = CELL_SECONDS
    limit_mph: int = SPEED_LIMIT_MPH

    def __post_init__(self) -> None:
        super().__post_init__()
        key_schema = "xway bigint, dir int, seg int, window_start bigint"
        state_schema = f"{key_schema}, vid bigint, reports bigint, total_spd bigint, speeding_alerts bigint"
        output_schema = f"{key_schema}, reports bigint, vehicles bigint, mean_spd double, speeding_alerts bigint"
        self._open = BatchState(self.handovers / "open_windows", state_schema)
        self._windows = BatchTable(self.output / "windows", output_schema)

    def result(self) -> DataFrame:
        return self._windows.read()

    def _window_end(self) -> Column:
        return floor_to("time", self.window_s) + self.window_s

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"windows": stream.writeStream.foreachBatch(self._publish)}

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        group_keys = [*SEGMENT_KEY, "window_start"]
        measures = {
            "reports": lit(1),
            "total_spd": col("spd"),
            "speeding_alerts": wide(is_speeding(self.limit_mph)),
        }

        def aggregate_by_vehicle(df: DataFrame) -> DataFrame:
            return df.groupBy(*group_keys, "vid").agg(
                *(F.sum(name).alias(name) for name in measures)
            )

        previous_state = self._open.received_by(batch_id)
        with cached(batch_df):
            reports = self._admit(
                batch_df, batch_id, self._watermark_after(batch_id - 1)
            )
            windowed_df = reports.withColumns(
                {"window_start": floor_to("time", self.window_s), **measures}
            )
            combined_df = windowed_df.select(*previous_state.columns).unionByName(
                previous_state
            )
            is_final = col("window_start") + self.window_s <= self._watermark_after(
                batch_id
            )
            self._open.leave(
                batch_id, aggregate_by_vehicle(combined_df.where(~is_final))
            )

            # Count per-vehicle rows, because a set of vehicle ids per segment would be unbounded.
            grouped = aggregate_by_vehicle(combined_df.where(is_final)).groupBy(
                *group_keys
            )
            metrics_df = grouped.agg(
                F.sum("reports").alias("reports"),
                count("*").alias("vehicles"),
                (F.sum("total_spd") / F.sum("reports")).alias("mean_spd"),
                F.sum("speeding_alerts").alias("speeding_alerts"),
            )
            self._windows.append(batch_id, metrics_df)


@dataclass(kw_only=True)
class SpeedingRate(StateStoreWindowJob):
    """Computes the fraction of speeding reports per highway over a sliding window."""

    window_s: int = 600
    slide_s: int = 60
    limit_mph: int = SPEED_LIMIT_MPH

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.window_s % self.slide_s:
            raise ValueError(
                f"the window ({self.window_s} s) must be a multiple of the slide ({self.slide_s} s)"
            )

    def _window_end(self) -> Column:
        return floor_to("time", self.slide_s) + self.slide_s

    def _aggregate(self, reports: DataFrame) -> DataFrame:
        # Pre-aggregate per slide interval, so only the totals are replicated across overlapping windows.
        slide_totals = reports.groupBy("xway", _window("event_time", self.slide_s)).agg(
            count("*").alias("reports"),
            count_if(is_speeding(self.limit_mph)).alias("speeding_alerts"),
        )
        return (
            slide_totals.groupBy("xway", _window("window", self.window_s, self.slide_s))
            .agg(
                F.sum("reports").alias("reports"),
                F.sum("speeding_alerts").alias("speeding_alerts"),
            )
            .select("xway", _window_start(), "reports", "speeding_alerts")
            .withColumn("speeding_share", col("speeding_alerts") / col("reports"))
        )


@dataclass(kw_only=True)
class SilentVehicles(StateStoreWindowJob):
    """Emits each track that misses its next report, with its last known position."""

    max_gap: int = MAX_GAP_S
    section: Section = RADAR_SECTION

    sorts_input = True

    def _window_end(self) -> Column:
        return wide("time") + self.max_gap + 0.5

    def _aggregate(self, reports: DataFrame) -> DataFrame:
        # A session ends at its last report time plus the gap. The extra half second avoids ties with report times.
        sessions = reports.groupBy(
            *TRACK_KEY, session_window("event_time", f"{self.max_gap}.5 seconds")
        )
        return sessions.agg(F.max(struct(*FULL_TIME_ORDER)).alias("last")).select(
            *TRACK_KEY,
            col("last.time").alias("last_time"),
            (wide("last.time") + self.max_gap).alias("timeout_time"),
            "last.seg",
            "last.pos",
            "last.spd",
            col("last.seg")
            .between(self.section.lo, self.section.hi)
            .alias("in_section"),
        )


def _window(time_column: str, duration_s: int, slide_s: int | None = None) -> Column:
    """Build time windows aligned to multiples of the slide interval in the feed's original, unshifted time."""
    slide_s = slide_s or duration_s
    return window(
        time_column,
        f"{duration_s} seconds",
        f"{slide_s} seconds",
        f"{_ORIGIN_S % slide_s} seconds",
    )


def _window_start() -> Column:
    return (unix_seconds("window.start") - _ORIGIN_S).alias("window_start")
