"""Connected components over links that have already been partially merged within tiles.

A link is an edge ``(a, b, root)``, where ``root`` represents the component of both endpoints within the link's tile.
Only pairs of roots that share a node, called *bridges*, still need merging. The output has a ``(node, label)`` row
per linked node, where the label is a node in the same component.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode
from pyspark.sql.pandas.types import from_arrow_schema

from roadwatch.llm.tables import stored
from roadwatch.scaling.graphs import connected_components

_MERGE_SCHEMA = pa.schema({"node": pa.int64(), "component": pa.int64()})


def with_component_labels(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``label`` to a DataFrame with a ``node`` column. Isolated nodes are labelled with their own ID."""
    return nodes.join(labels, "node", "left").withColumn(
        "label", coalesce("label", "node")
    )


def find_connected_components(links: DataFrame, max_task_bridges: int) -> DataFrame:
    """Assign a component label to each linked node.

    Bridges are counted first. Up to ``max_task_bridges`` are merged with union-find in a single task, while larger
    inputs use distributed graph contraction. Both strategies produce the same components.
    """
    return _merge_roots(_node_roots(links), max_task_bridges)


def update_connected_components(
    labels: DataFrame, links: DataFrame, max_task_bridges: int
) -> DataFrame:
    """Incrementally update labels with new links, whose roots must be labels. Earlier links aren't reprocessed."""
    roots = with_component_labels(_node_roots(links), labels).select(
        col("label").alias("node"), "root"
    )
    merges = _merge_roots(roots, max_task_bridges)
    return _apply_merges(labels, merges).unionByName(
        merges.join(labels, "node", "left_anti")
    )


def _node_roots(links: DataFrame) -> DataFrame:
    return links.select(explode(array("a", "b", "root")).alias("node"), "root")


def _merge_roots(roots: DataFrame, max_task_bridges: int) -> DataFrame:
    labels = stored(roots.groupBy("node").agg(F.min("root").alias("label")))
    bridges = (
        roots.join(labels, "node")
        .where(col("root") != col("label"))
        .select("root", "label")
        .toDF("a", "b")
    )
    num_bridges = bridges.count()
    if not num_bridges:
        return labels
    if num_bridges <= max_task_bridges:
        merges = bridges.repartition(1).mapInArrow(
            _union_find, from_arrow_schema(_MERGE_SCHEMA)
        )
    else:
        merges = connected_components(bridges)
    return stored(_apply_merges(labels, stored(merges)))


def _apply_merges(labels: DataFrame, merges: DataFrame) -> DataFrame:
    merged = labels.join(merges.toDF("label", "merged"), "label", "left")
    return merged.select("node", coalesce("merged", "label").alias("label"))


def _union_find(bridges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in bridges:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    nodes = list(parents)
    yield pa.record_batch([nodes, [find_root(node) for node in nodes]], _MERGE_SCHEMA)
