"""Tables written in numbered batches, so that retrying a batch after a crash is idempotent.

Each batch is an immutable ``batch=N`` directory, written to a hidden staging path and committed
by renaming it. Like Spark's streaming checkpoints, this requires a file system with atomic
renames.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import StructType

from roadwatch.scaling.reuse import prefilter
from roadwatch.session import default_settings
from roadwatch.sources.locations import HadoopPath

_BATCH_PREFIX = "batch="

_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


class BatchTable:
    """An append-only table, stored as Parquet by default.

    ``partitions`` lists the partition columns within each batch. They must come last in the schema.
    """

    def __init__(
        self,
        table_dir: HadoopPath,
        schema: str,
        file_format: str = "parquet",
        partitions: Sequence[str] = (),
    ) -> None:
        self.folder = table_dir
        self.schema = StructType.fromDDL(schema)
        self._format = file_format
        self._partitions = list(partitions)
        self._written: set[int] = set()

    def numbers(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return _list_batch_numbers(self.folder)

    def paths(self, batch_ids: Iterable[int] | None = None) -> list[str]:
        """Return the directories of the given batches (all batches by default)."""
        return [
            self._batch(batch_id).path
            for batch_id in (self.numbers() if batch_ids is None else batch_ids)
        ]

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def append(self, batch_id: int, df: DataFrame) -> bool:
        """Write ``df`` as a batch. If the batch already exists, return ``False`` without evaluating ``df``."""
        if self._batch(batch_id).exists():
            return False
        staging_dir = self.folder.draft()
        write_partitioned(
            df.to(self.schema), staging_dir.path, self._partitions, self._format
        )
        staging_dir.move_to(self._batch(batch_id))
        self._written.add(batch_id)
        return True

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches (all batches by default)."""
        return self.read_numbered(batch_ids).select(*self.schema.names)

    def read_numbered(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Like ``read``, but include each row's batch id in a ``batch`` column."""
        paths = self.paths(batch_ids)
        schema = StructType(list(self.schema)).add("batch", "long")
        options = {"basePath": self.folder.path} if paths else {}
        return self.folder.spark.read.load(paths, self._format, schema, **options)

    def discard_before(self, batch_id: int) -> None:
        """Delete batches before ``batch_id``, but only those written by this instance."""
        for old_id in [
            written_id for written_id in self._written if written_id < batch_id
        ]:
            self._batch(old_id).remove()
            self._written.remove(old_id)

    def _batch(self, batch_id: int) -> HadoopPath:
        return self.folder / f"{_BATCH_PREFIX}{batch_id}"


class BatchState:
    """State persisted from one micro-batch to the next.

    A run deletes its own batches once they are superseded. It never deletes those of an earlier run;
    use ``find_superseded_state_batches`` to list them.
    """

    def __init__(self, state_dir: HadoopPath, schema: str) -> None:
        self._table = BatchTable(state_dir, schema)

    def received_by(self, batch_id: int) -> DataFrame:
        """Read the state saved by the batch before ``batch_id``. The first batch gets an empty DataFrame."""
        return self._table.read([batch_id - 1] if batch_id else [])

    def leave(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Save the state and read it back. The previous batch is retained in case this one is retried."""
        self._table.append(batch_id, df)
        self._table.discard_before(batch_id - 1)
        return self._table.read([batch_id])


class KeyedTable:
    """A merge-on-read table that supports upserts by key.

    Each upsert writes only a delta, and reads merge the deltas into the latest snapshot. After
    ``compact_every`` upserts they are compacted into a new snapshot, which bounds the cost of a read.
    """

    def __init__(
        self,
        table_dir: HadoopPath,
        schema: str,
        key: Sequence[str],
        compact_every: int = 16,
        partitions: Sequence[str] = (),
    ) -> None:
        self._copies = BatchTable(table_dir / "full", schema, partitions=partitions)
        self._changes = BatchTable(table_dir / "changes", schema, partitions=partitions)
        self._key = list(key)
        self._compact_every = compact_every

    def create(self, df: DataFrame) -> None:
        """Write the initial snapshot of an empty table. It may contain duplicate or null keys."""
        if self.next_number():
            raise FileExistsError(
                f"the table around {self._copies.folder.path} already has rows"
            )
        self._copies.append(0, df)

    def next_number(self) -> int:
        return max(self._copies.next_number(), self._changes.next_number())

    def upsert(self, batch_id: int, df: DataFrame) -> bool:
        """Upsert one row per key, replacing all stored rows for that key. Return ``False`` if the batch exists."""
        was_written = self._changes.append(batch_id, df)
        _, delta_ids = self._parts(before=batch_id)
        if len(delta_ids) >= self._compact_every:
            # Exclude this batch, since retrying it requires the previous version of the table.
            self.compact(before=batch_id)
        return was_written

    def compact(self, before: int | None = None) -> None:
        """Compact all deltas, or only those preceding batch ``before``, into a new snapshot."""
        snapshot_ids, delta_ids = self._parts(before)
        if delta_ids:
            self._copies.append(delta_ids[-1], self.read(before))
            # Retain the previous snapshot and its deltas for in-flight readers.
            self._copies.discard_before(max(snapshot_ids, default=0))
            self._changes.discard_before(delta_ids[0])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its version before a given batch. Unaffected snapshot rows skip the shuffle."""
        snapshot_ids, delta_ids = self._parts(before)
        snapshot_df = self._copies.read(snapshot_ids)
        if not delta_ids:
            return snapshot_df
        latest_df = self._latest(delta_ids)
        if not snapshot_ids:
            return latest_df
        delta_keys_df = self._changes.read(delta_ids).select(*self._key)
        false_positives_df = prefilter(snapshot_df, delta_keys_df).join(
            delta_keys_df, self._key, "left_anti"
        )
        return latest_df.unionByName(false_positives_df).unionByName(
            prefilter(snapshot_df, delta_keys_df, keep_matches=False)
        )

    def _latest(self, batch_ids: list[int]) -> DataFrame:
        if len(batch_ids) == 1:
            return self._changes.read(batch_ids)
        recency_rank = row_number().over(
            Window.partitionBy(*self._key).orderBy(desc("batch"))
        )
        ranked_df = self._changes.read_numbered(batch_ids).withColumn(
            "_age", recency_rank
        )
        return ranked_df.where("_age = 1").select(*self._changes.schema.names)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the batch ids of the latest snapshot, if any, and of the deltas written after it."""
        snapshot_ids, delta_ids = (
            [
                batch_id
                for batch_id in table.numbers()
                if before is None or batch_id < before
            ]
            for table in (self._copies, self._changes)
        )
        return snapshot_ids[-1:], [
            batch_id
            for batch_id in delta_ids
            if batch_id > max(snapshot_ids, default=-1)
        ]


def write_partitioned(
    df: DataFrame,
    path: str,
    partitions: Sequence[str],
    file_format: str = "parquet",
    **options: int | str,
) -> None:
    """Write ``df``, partitioned by the ``partitions`` columns if any, without sorting it first.

    By default each task sorts its rows by partition, which takes many times its input file size in memory.
    Concurrent writers keep one file open per partition instead, falling back to a sort only if there are too many.
    """
    with default_settings(
        df.sparkSession, _CONCURRENT_WRITER_SETTINGS if partitions else {}
    ):
        df.write.save(
            path, file_format, partitionBy=list(partitions) or None, **options
        )


def find_superseded_state_batches(state_dir: HadoopPath) -> list[str]:
    """Return the paths of ``BatchState`` batches that no new or retried micro-batch will read again."""
    return [
        (state_dir / f"{_BATCH_PREFIX}{batch_id}").path
        for batch_id in _list_batch_numbers(state_dir)[:-2]
    ]


def _list_batch_numbers(table_dir: HadoopPath) -> list[int]:
    return sorted(
        int(name.removeprefix(_BATCH_PREFIX))
        for name in table_dir.names()
        if name.startswith(_BATCH_PREFIX)
    )
