"""Common streaming job lifecycle: startup, checkpoint recovery and end-of-input signaling."""

import uuid
from abc import ABC, abstractmethod
from dataclasses import asdict, dataclass, fields, is_dataclass
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadwatch.session import default_settings
from roadwatch.sources.batch_tables import find_superseded_state_batches
from roadwatch.sources.locations import HadoopPath

END_OF_INPUT = "end_of_input"

_BATCH_STATE_DIR = "_state/handovers"

# By default, Spark silently skips files last modified more than a week before the newest file.
FILE_OPTIONS = {"maxFileAge": "36500d"}

# Options that may differ between runs because they don't affect state compatibility.
_RUN_OPTIONS = ("spark", "input_path", "output_path", "strict", "stream")

# State grows with the number of vehicles, so it is kept off-heap with changelog checkpointing. Session windows
# are merged before the shuffle to reduce skew from shared vehicle ids.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Keep input partitions small: during a sort, reports take over ten times their on-disk size.
_SORTED_INPUT_DEFAULTS = {"spark.sql.files.maxPartitionBytes": "16m"}


@dataclass
class StreamingJob(ABC):
    """Base class for jobs that process files as they arrive under ``input_path``.

    Results and recovery state are both stored in ``output_path``, which must be exclusive to this job.
    A micro-batch includes every available file, so a backlog runs as one large batch job. There is no
    limit on files per trigger, because Spark would select them by modification time instead of in feed order.
    """

    spark: SparkSession
    input_path: str | None
    output_path: str

    # Whether the job buffers results until later input, or the end of input, finalizes them.
    holds_back: ClassVar[bool] = False

    # Whether the job aggregates in Spark's state store, whose partition count is fixed by the first run.
    uses_state_store: ClassVar[bool] = False

    # Whether the job's aggregation makes each task sort all of its input.
    sorts_input: ClassVar[bool] = False

    @property
    def output(self) -> HadoopPath:
        return HadoopPath(self.spark, self.output_path)

    @property
    def state(self) -> HadoopPath:
        return self.output / "_state"

    @property
    def handovers(self) -> HadoopPath:
        """Directory for state passed between micro-batches, with one subdirectory per ``BatchState``."""
        return self.output / _BATCH_STATE_DIR

    def run(self, final: bool = False) -> None:
        """Process all available input and stop. ``final`` signals the end of input and flushes buffered results."""
        if final and self.holds_back:
            if self._may_need_several_batches:
                # Drain the backlog first, or the signal would land in the first of several micro-batches.
                self._catch_up()
            (self.state / "signals").put_json(f"{uuid.uuid4().hex}.json", END_OF_INPUT)
        self._catch_up()

    def start(self, every_s: float = 30) -> list[StreamingQuery]:
        """Poll for new files in the background until the returned queries are stopped."""
        return self._start(processingTime=f"{every_s} seconds")

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far."""

    @abstractmethod
    def _source(self) -> DataFrame:
        """Return the input as a streaming DataFrame."""

    @abstractmethod
    def _writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return stream writers by query name. A row with ``END_OF_INPUT`` set is a signal and is otherwise null."""

    @property
    def _may_need_several_batches(self) -> bool:
        """Whether the source may split the available input across several micro-batches."""
        return False

    @property
    def _was_told_of_the_end(self) -> bool:
        """Whether an end-of-input signal has been written, and so may appear in a micro-batch."""
        return bool((self.state / "signals").names())

    def _catch_up(self) -> None:
        # A file source partitions each batch using the current session config, not the config at query start.
        with default_settings(
            self.spark, _SORTED_INPUT_DEFAULTS if self.sorts_input else {}
        ):
            self._await(self._start(availableNow=True))

    def _start(self, **trigger: Any) -> list[StreamingQuery]:
        self._claim_output()
        stream = self._source().withColumn(END_OF_INPUT, lit(False))
        if self.holds_back:
            # The signal is a second source, so Spark's offset tracking delivers it exactly once like any input.
            signal_dir = self.state / "signals"
            signal_dir.create_folder()
            signal_stream = self.spark.readStream.text(signal_dir.path).select(
                lit(True).alias(END_OF_INPUT)
            )
            stream = stream.unionByName(signal_stream, allowMissingColumns=True)
        checkpoint_dir = self.state / "checkpoints"
        with default_settings(
            self.spark, _STATE_STORE_DEFAULTS if self.uses_state_store else {}
        ):
            return [
                writer.option("checkpointLocation", (checkpoint_dir / name).path)
                .trigger(**trigger)
                .start()
                for name, writer in self._writers(stream).items()
            ]

    @staticmethod
    def _await(queries: list[StreamingQuery]) -> None:
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def _claim_output(self) -> None:
        """Record this job as the output's owner, and raise if existing state has a different job type or settings."""
        values = {
            field.name: getattr(self, field.name)
            for field in fields(self)
            if field.name not in _RUN_OPTIONS
        }
        settings = {
            name: asdict(value) if is_dataclass(value) else str(value)
            for name, value in values.items()
        }
        job_config = {"job": type(self).__name__, **settings}
        self.state.put_json("job.json", job_config)
        if (stored_config := self.state.get_json("job.json")) != job_config:
            raise ValueError(
                f"{self.output_path} belongs to {stored_config}, not to {job_config}"
            )


def superseded_state(spark: SparkSession, output_path: str) -> list[str]:
    """List the state directories from earlier runs that the job will never read again.

    A run cleans up only the state it wrote, so a frequently restarted job needs these deleted externally.
    """
    state_dir = HadoopPath(spark, output_path) / _BATCH_STATE_DIR
    return [
        path
        for name in sorted(state_dir.names())
        for path in find_superseded_state_batches(state_dir / name)
    ]
