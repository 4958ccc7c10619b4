"""Candidate generation with a pigeonhole join: any two texts that meet the similarity threshold share a group.

Each text is a *node* identified by its hash, so exact duplicates map to the same node. A node has one *sketch*,
with its own ID, in each of its size bands. Candidate pairs are never enumerated:

1. Block signatures are packed into arrays and shuffled once. Only those shared by multiple sketches are returned.
2. Prefix filtering drops as many of each sketch's most frequent signatures as is safe, which stops boilerplate from
   grouping unrelated texts. All sketches use the same ordering, so similar ones retain their rarest shared signature.
3. Near duplicates share many signatures. Their posting lists are merged into one group, so they are compared once.
"""

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, min_by
from pyspark.sql.pandas.types import from_arrow_schema

from roadwatch.llm.parity_sketch import Signatures, Similarity, run_starts
from roadwatch.llm.tables import shuffle_partitions, stored
from roadwatch.llm.texts import chunk_slices
from roadwatch.session import default_settings

# Bytes of input text per hash bucket (the ``lane`` column). One task matches a bucket's signatures in memory.
_BUCKET_BYTES = 8 << 20

# Rounds of label propagation between overlapping groups. Extra rounds merge more groups but never lose candidates.
_MERGE_STEPS = 2

# Sketch IDs depend on row order, so the whole stage must rerun if a retried task sees a different order.
_CONSISTENT_RETRY_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true"
}

_SKETCH_TYPE = pa.struct(
    {
        "sketch": pa.int64(),
        "node": pa.int64(),
        "n_shingles": pa.int64(),
        "spare": pa.int64(),
    }
)

# Each row holds either sketch metadata or signatures, with sketch IDs encoded as int16 offsets from ``first_sketch``.
_SIGNATURE_BATCH_SCHEMA = pa.schema(
    {
        "lane": pa.int32(),
        "crowded": pa.bool_(),
        "first_sketch": pa.int64(),
        "signatures": pa.list_(pa.int64()),
        "offsets": pa.list_(pa.int16()),
        "described": pa.list_(_SKETCH_TYPE),
    }
)
_MATCH_SCHEMA = pa.schema(
    {
        "signature": pa.int64(),
        "holders": pa.int64(),
        "first_holder": pa.int64(),
        **{f.name: f.type for f in _SKETCH_TYPE},
    }
)


class Candidates(NamedTuple):
    """``groups`` is ``(group, node)`` for groups of two or more; ``sizes`` is ``(node, n_shingles)`` for all nodes."""

    groups: DataFrame
    sizes: DataFrame


def find_candidates(
    texts: DataFrame, total_bytes: int, similarity: Similarity
) -> Candidates:
    """Build candidate groups from ``(node, text)`` rows. A node may belong to multiple groups."""
    with default_settings(texts.sparkSession, _CONSISTENT_RETRY_CONF):
        matches = stored(_match_signatures(texts, total_bytes, similarity))
    sketches = matches.where(col("node").isNotNull()).select(*_SKETCH_TYPE.names)

    # Signatures with the same frequency and target group are interchangeable, so only their count is needed.
    signature_counts = (
        _find_shared_signatures(matches)
        .groupBy("sketch", "holders", "first_holder")
        .count()
    )
    running_count = F.sum("count").over(
        Window.partitionBy("sketch").orderBy(desc("holders"), "first_holder")
    )
    probes = (
        signature_counts.withColumn("commonness", running_count)
        .join(sketches, "sketch")
        .where("commonness > spare")
    )
    group_ids = sketches.select(
        col("sketch").alias("first_holder"), col("node").alias("group")
    )
    members = stored(
        probes.select("first_holder", "node").distinct().join(group_ids, "first_holder")
    )

    parent_groups = stored(
        members.groupBy("node")
        .agg(min_by("group", "first_holder"))
        .toDF("group", "leader")
    )
    for _ in range(_MERGE_STEPS):
        members = members.join(parent_groups, "group", "left").select(
            coalesce("leader", "group").alias("group"), "node"
        )
    members = stored(members.distinct())
    multi_node_groups = stored(members.groupBy("group").count().where(col("count") > 1))
    return Candidates(
        members.join(multi_node_groups, "group", "left_semi"),
        sketches.select("node", "n_shingles").distinct(),
    )


def _find_shared_signatures(matches: DataFrame) -> DataFrame:
    """Return ``(sketch, holders, first_holder)`` per sketch and shared signature. Hot keys are aggregated here."""
    hot_rows = matches.where(col("signature").isNotNull()).select("signature", "sketch")
    totals = hot_rows.groupBy("signature").agg(
        count("*").alias("holders"), F.min("sketch").alias("first_holder")
    )
    hot_counts = hot_rows.join(stored(totals), "signature").drop("signature")
    return hot_counts.unionByName(
        matches.where(col("holders").isNotNull()).select(*hot_counts.columns)
    )


def _match_signatures(
    texts: DataFrame, total_bytes: int, similarity: Similarity
) -> DataFrame:
    num_partitions = shuffle_partitions(texts.sparkSession)
    num_buckets = num_partitions * (total_bytes // (num_partitions * _BUCKET_BYTES) + 1)

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sketch_id = TaskContext.get().partitionId() << 32
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunk_slices(batch["text"], _BUCKET_BYTES)
        ):
            text_by_node = dict(
                zip(chunk["node"].to_pylist(), chunk["text"].to_pylist(), strict=True)
            )
            shingle_sets = (
                (node, similarity.shingles(text)) for node, text in text_by_node.items()
            )
            sketches = (
                (node, len(shingles), band)
                for node, shingles in shingle_sets
                for band in similarity.signatures(shingles)
            )
            for sketch_batch in batched(sketches, np.iinfo(np.int16).max):
                yield from _partition_signatures(
                    sketch_batch, next_sketch_id, num_buckets
                )
                next_sketch_id += len(sketch_batch)

    signature_batches = texts.mapInArrow(
        build_sketches, from_arrow_schema(_SIGNATURE_BATCH_SCHEMA)
    ).repartitionById(num_partitions, "lane")
    return signature_batches.groupBy("lane").applyInArrow(
        _match_bucket, from_arrow_schema(_MATCH_SCHEMA)
    )


def _partition_signatures(
    sketches: Sequence[tuple[int, int, Signatures]], base_id: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the signatures of a batch of sketches into buckets.

    A signature shared by three or more sketches in the batch is a hot key (``crowded``). One occurrence goes to
    the signature's own bucket to flag it. The rest are partitioned by sketch ID, so that a passage repeated in
    every document does not cause skew.
    """
    metadata = [
        (base_id + offset, node, size, band.spare)
        for offset, (node, size, band) in enumerate(sketches)
    ]
    yield pa.RecordBatch.from_pylist(
        [{"lane": sketches[0][0] % num_buckets, "described": metadata}],
        _SIGNATURE_BATCH_SCHEMA,
    )

    arrays = [band.values for *_, band in sketches]
    signatures = np.concatenate(arrays)
    offsets = np.repeat(
        np.arange(len(arrays), dtype=np.int16), [len(array) for array in arrays]
    )
    order = np.argsort(signatures)
    starts = run_starts(signatures[order])
    counts = np.diff(starts, append=len(order))
    is_hot = np.zeros(len(order), bool)
    is_hot[order[np.repeat(counts > 2, counts)]] = True
    use_sketch_id = is_hot.copy()
    use_sketch_id[order[starts[counts > 2]]] = False
    batch_keys = (
        2
        * (
            np.where(use_sketch_id, offsets + np.int64(base_id), signatures)
            % num_buckets
        )
        + is_hot
    )

    order = np.argsort(
        batch_keys.astype(np.min_scalar_type(2 * num_buckets)), kind="stable"
    )
    starts = run_starts(batch_keys[order])
    buckets, hot_flags = np.divmod(batch_keys[order[starts]], 2)
    list_arrays = [
        pa.ListArray.from_arrays([*starts, len(order)], column[order])
        for column in (signatures, offsets)
    ]
    yield pa.record_batch(
        [
            buckets,
            hot_flags == 1,
            np.full(len(buckets), base_id),
            *list_arrays,
            [None] * len(buckets),
        ],
        _SIGNATURE_BATCH_SCHEMA,
    )


def _match_bucket(lane: pa.Table) -> pa.Table:
    """Match the signatures in one bucket.

    Each output row holds one of three things for a sketch: its metadata, a hot ``signature`` to be aggregated
    later, or the frequency (``holders``) of any other shared signature.
    """
    batches = lane.filter(pc.is_valid(lane["signatures"]))
    lengths = pc.list_value_length(batches["signatures"]).to_numpy()
    signatures, offsets = (
        pc.list_flatten(batches[name]).to_numpy() for name in ("signatures", "offsets")
    )
    order = np.argsort(signatures)
    signatures = signatures[order]
    sketch_ids = (np.repeat(batches["first_sketch"].to_numpy(), lengths) + offsets)[
        order
    ]

    starts = run_starts(signatures)
    counts = np.diff(starts, append=len(order))
    is_hot = np.logical_or.reduceat(
        np.repeat(batches["crowded"].to_numpy(), lengths)[order], starts
    )
    is_shared = ~is_hot & (counts > 1)
    shared_rows = {
        "sketch": sketch_ids[np.repeat(is_shared, counts)],
        "holders": np.repeat(counts[is_shared], counts[is_shared]),
        "first_holder": np.repeat(
            np.minimum.reduceat(sketch_ids, starts)[is_shared], counts[is_shared]
        ),
    }
    is_hot_row = np.repeat(is_hot, counts)
    hot_rows = {"sketch": sketch_ids[is_hot_row], "signature": signatures[is_hot_row]}
    metadata = pa.Table.from_struct_array(lane["described"].combine_chunks().flatten())
    tables = [
        _MATCH_SCHEMA.empty_table(),
        metadata,
        pa.table(hot_rows),
        pa.table(shared_rows),
    ]
    return pa.concat_tables(tables, promote_options="default")
