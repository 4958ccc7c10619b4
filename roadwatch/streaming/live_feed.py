"""Streaming jobs over the live feed: Parquet files of typed reports that arrive in the order they were received.

A report is *on time* if it is complete and was received at most ``delay_s`` seconds after its event time.
Once the collector's clock reaches second ``c``, every on-time report with an event time before ``c - delay_s``
has therefore arrived. That bound is the watermark (``horizon``). It is based on ingestion time rather than event
time, so clock skew in one vehicle can't make other vehicles' reports look late.
"""

from abc import abstractmethod
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from roadwatch.functions.measures import wide
from roadwatch.functions.validity import rejection_reason
from roadwatch.operators.hazards import WARNING_RANGE_M, accident_warnings
from roadwatch.operators.reports import complete_reports
from roadwatch.operators.speeding import speeding_alerts
from roadwatch.rules import (
    ACCIDENT_RUN_LENGTH,
    ALLOWED_DELAY_S,
    MAX_GAP_S,
    RADAR_SECTION,
    SPEED_LIMIT_MPH,
    Section,
)
from roadwatch.scaling.reuse import cached
from roadwatch.schema import ARCHIVE_SCHEMA, STOP_KEY, TIME_ORDER, VERSION_ORDER
from roadwatch.sources.batch_tables import BatchTable, BatchState, KeyedTable
from roadwatch.streaming.detectors import (
    STOP_SCHEMA,
    AccidentDetector,
    MicroBatch,
    SectionRadar,
    StopTracker,
)
from roadwatch.streaming.job import END_OF_INPUT, FILE_OPTIONS, StreamingJob


@dataclass(kw_only=True)
class LiveFeedJob(StreamingJob):
    """Reads the live feed from ``input_path``, unless ``stream`` supplies it from another source such as Kafka."""

    stream: DataFrame | None = None

    @property
    def _may_need_several_batches(self) -> bool:
        return self.stream is not None

    def _source(self) -> DataFrame:
        if self.stream is not None:
            return self.stream.to(StructType.fromDDL(ARCHIVE_SCHEMA))
        reader = self.spark.readStream.schema(ARCHIVE_SCHEMA).options(**FILE_OPTIONS)
        return reader.parquet(str(self.input_path), recursiveFileLookup=True)


@dataclass(kw_only=True)
class LiveSpeedingAlerts(LiveFeedJob):
    """Emits speeding alerts. The check is order-independent, so late reports also trigger alerts."""

    limit_mph: int = SPEED_LIMIT_MPH

    def __post_init__(self) -> None:
        self._alerts = BatchTable(
            self.output / "alerts", "time int, vid bigint, xway bigint, spd int"
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        alerts = speeding_alerts(stream, self.limit_mph)
        return {
            "alerts": alerts.writeStream.foreachBatch(
                lambda df, batch_id: self._alerts.append(batch_id, df)
            )
        }


@dataclass(kw_only=True)
class VehiclePositions(LiveFeedJob):
    """Maintains each vehicle's latest complete report and report count. A late report never overwrites a newer one."""

    uses_state_store = True
    sorts_input = True

    def __post_init__(self) -> None:
        schema = ARCHIVE_SCHEMA.replace("received int", "reports bigint")
        self._table = KeyedTable(self.output / "positions", schema, ["vid"])

    def result(self) -> DataFrame:
        return self._table.read()

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        latest = F.max(struct("time", *VERSION_ORDER))
        vehicles = (
            complete_reports(stream)
            .groupBy("vid")
            .agg(latest.alias("latest"), count("*").alias("reports"))
        )
        return {
            "positions": vehicles.writeStream.outputMode("update").foreachBatch(
                self._store
            )
        }

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        if not self._table.upsert(
            batch_id, updates.select("vid", "latest.*", "reports")
        ):
            # A retried batch must still be evaluated, or Spark's state store would miss its updates.
            updates.write.format("noop").mode("append").save()


@dataclass(kw_only=True)
class OnTimeJob(LiveFeedJob):
    """Processes only on-time reports.

    Rejected reports go to ``<output_path>/set_aside`` with the reason in ``fault``. Metrics are written to
    ``<output_path>/counts`` as one JSON line per micro-batch.
    """

    delay_s: int = ALLOWED_DELAY_S

    holds_back = True

    def __post_init__(self) -> None:
        self.set_aside = BatchTable(
            self.output / "set_aside", f"{ARCHIVE_SCHEMA}, fault string"
        )
        self._counts = self.output / "counts"

    def counts(self) -> DataFrame:
        """Return the number of received (``reports``) and rejected (``set_aside``) reports per micro-batch."""
        return self.spark.read.schema(
            "batch bigint, reports bigint, set_aside bigint"
        ).json(self._counts.path)

    def _screen(
        self, batch_df: DataFrame, batch_id: int, reason: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Quarantine reports that have a rejection reason. Return the remaining reports and the batch metrics."""
        is_report = ~col(END_OF_INPUT)
        flagged = batch_df.withColumn("fault", when(is_report, reason))
        metrics = flagged.agg(
            count_if(is_report).alias("reports"),
            count("fault").alias("set_aside"),
            F.max("received").alias("clock"),
            F.max(when(isnull("fault"), col("time"))).alias("newest"),
            (count_if(END_OF_INPUT) > 0).alias("final"),
        ).first()
        if metrics.set_aside:
            self.set_aside.append(batch_id, flagged.where("fault IS NOT NULL"))
        on_time = flagged.where(is_report & isnull("fault")).drop("fault", END_OF_INPUT)
        return on_time, {"batch": batch_id, **metrics.asDict()}


@dataclass(kw_only=True)
class EventTimeOrderJob(OnTimeJob):
    """Buffers each on-time report until the watermark passes it, so detectors see reports in event-time order.

    If files arrive out of order, a report can arrive behind the watermark. It is rejected as ``overtaken``.
    """

    def __post_init__(self) -> None:
        super().__post_init__()
        self._waiting = BatchState(self.handovers / "waiting", ARCHIVE_SCHEMA)

    @abstractmethod
    def _consume(self, batch: MicroBatch) -> None:
        """Process the reports that the watermark has just passed."""

    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"reports": stream.writeStream.foreachBatch(self._process)}

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous = (
            self._counts.get_json(f"{batch_id - 1}.json")
            if batch_id
            else {"horizon": -(2**31), "max_waiting": 0}
        )
        watermark = previous["horizon"]
        reason = coalesce(
            rejection_reason(self.delay_s), when(col("time") < watermark, "overtaken")
        )
        with cached(batch_df):
            on_time, metrics = self._screen(batch_df, batch_id, reason)
            if metrics["clock"] is not None:
                watermark = max(watermark, metrics["clock"] - self.delay_s)
            if metrics["final"]:
                watermark += self.delay_s + 1
            max_rows = metrics["reports"] + previous["max_waiting"]
            previous_buffer_drained = watermark > previous["horizon"] + self.delay_s
            metrics |= {
                "horizon": watermark,
                "max_waiting": (
                    metrics["reports"] if previous_buffer_drained else max_rows
                ),
            }
            self._counts.put_json(f"{batch_id}.json", metrics)

            reports = on_time.unionByName(self._waiting.received_by(batch_id))
            self._waiting.leave(batch_id, reports.where(col("time") >= watermark))
            ready_reports = reports.where(col("time") < watermark)
            self._consume(
                MicroBatch(
                    batch_id,
                    ready_reports,
                    max_rows,
                    TIME_ORDER,
                    metrics["final"],
                    watermark,
                )
            )


@dataclass(kw_only=True)
class LiveSectionAlerts(EventTimeOrderJob):
    """Runs the section radar. Alerts are emitted when the vehicle leaves or the watermark passes the visit timeout."""

    section: Section = RADAR_SECTION

    def __post_init__(self) -> None:
        super().__post_init__()
        schema = (
            "time1 int, time2 int, vid bigint, xway bigint, dir int, avg_spd double"
        )
        self._radar = SectionRadar(self.handovers, self.section)
        self._alerts = BatchTable(self.output / "alerts", schema)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _consume(self, batch: MicroBatch) -> None:
        self._alerts.append(batch.number, self._radar.advance(batch))


@dataclass(kw_only=True)
class LiveAccidentAlerts(EventTimeOrderJob):
    """Runs the accident detector. For an unbounded feed, set ``idle_s`` to expire the state of inactive passages."""

    run_length: int = ACCIDENT_RUN_LENGTH
    idle_s: int | None = None

    def __post_init__(self) -> None:
        super().__post_init__()
        schema = (
            "time1 int, time2 int, vid bigint, xway bigint, seg int, dir int, pos int"
        )
        self._detector = AccidentDetector(
            self.handovers, self.state / "history", self.run_length, self.idle_s
        )
        self._alerts = BatchTable(self.output / "alerts", schema)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _consume(self, batch: MicroBatch) -> None:
        self._alerts.append(batch.number, self._detector.advance(batch))


@dataclass(kw_only=True)
class AccidentWarnings(EventTimeOrderJob):
    """Warns vehicles of recent accident alerts on the road ahead of them."""

    run_length: int = ACCIDENT_RUN_LENGTH
    idle_s: int | None = None
    range_m: int = WARNING_RANGE_M
    fresh_s: int = MAX_GAP_S

    def __post_init__(self) -> None:
        super().__post_init__()
        position_schema = "vid bigint, xway bigint, dir int, pos int"
        self._detector = AccidentDetector(
            self.handovers, self.state / "history", self.run_length, self.idle_s
        )
        self._fresh = BatchState(
            self.handovers / "fresh_alerts",
            f"{position_schema}, time2 int, expired boolean",
        )
        self._warnings = BatchTable(
            self.output / "warnings", f"time int, {position_schema}, distance_m int"
        )

    def result(self) -> DataFrame:
        return self._warnings.read()

    def _consume(self, batch: MicroBatch) -> None:
        active_alerts = (
            self._fresh.received_by(batch.number)
            .where("expired IS NOT TRUE")
            .drop("expired")
        )
        alerts = active_alerts.unionByName(
            self._detector.advance(batch).select(*active_alerts.columns)
        )
        # Also store the alerts that expire in this batch, so they are read from the detector's state only once.
        is_expired = batch.has_passed(wide("time2") + self.fresh_s)
        stored = self._fresh.leave(
            batch.number, alerts.withColumn("expired", is_expired)
        )
        warnings = accident_warnings(
            batch.reports, stored, self.range_m, self.fresh_s, batch.tasks
        )
        self._warnings.append(batch.number, warnings)


@dataclass(kw_only=True)
class StopBoard(EventTimeOrderJob):
    """Maintains a table with one row per vehicle stop, inserted as ``open`` and updated when the stop closes."""

    run_length: int = ACCIDENT_RUN_LENGTH
    silence_s: int = 300

    def __post_init__(self) -> None:
        super().__post_init__()
        self._tracker = StopTracker(self.handovers, self.run_length, self.silence_s)
        self._board = KeyedTable(self.output / "board", STOP_SCHEMA, STOP_KEY)

    def result(self) -> DataFrame:
        return self._board.read()

    def _consume(self, batch: MicroBatch) -> None:
        self._board.upsert(batch.number, self._tracker.advance(batch))
