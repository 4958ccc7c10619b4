"""Connected components and tree roots, each computed in a logarithmic number of joins."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from roadwatch.scaling.reuse import materialize, materialize_as_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``(node, component)`` row per node linked by the undirected edges ``(a, b)``.

    Nodes are 64-bit integers, and a component's label is one of its nodes. Uses randomised contraction
    (Bögeholz, Brand and Todor, ICDE 2020): each iteration merges every node into the neighbour
    with the smallest hash, so the graph shrinks geometrically, even for long chains.
    """
    edges = materialize_as_parquet(_normalize_edges(edges))
    mappings = []
    for salt in count():
        mapping = materialize_as_parquet(_find_min_hash_neighbours(edges, salt))
        mappings.append(mapping)
        for column in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(column, "merged"), column)
                .withColumn(column, col("merged"))
                .drop("merged")
            )
        edges = materialize_as_parquet(_normalize_edges(edges))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component`` to a DataFrame with a ``node`` column; an isolated node is its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def assign_node_ids(df: DataFrame) -> DataFrame:
    """Add a unique 64-bit ``node`` ID to each row, materializing the result to keep the IDs stable."""
    return materialize(df.withColumn("node", monotonically_increasing_id()))


def find_roots(parents: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for each ``(node, parent)`` edge. The graph must be acyclic.

    Uses pointer jumping: each iteration doubles the distance traversed, and nodes whose root is
    resolved drop out of the join.
    """
    paths = materialize_as_parquet(
        parents.select(
            "node",
            col("parent").alias("root"),
            lit(1).alias("depth"),
            lit(False).alias("arrived"),
        )
    )
    while not (unresolved := paths.where(~col("arrived"))).isEmpty():
        ancestors = paths.toDF("root", "next_root", "next_depth", "next_arrived")
        extended_paths = unresolved.join(ancestors, "root", "left").select(
            "node",
            coalesce("next_root", "root").alias("root"),
            (col("depth") + coalesce("next_depth", lit(0))).alias("depth"),
            coalesce("next_arrived", lit(True)).alias("arrived"),
        )
        paths = materialize_as_parquet(
            paths.where("arrived").unionByName(extended_paths)
        )
    return paths.drop("arrived")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.where(col("a") != col("b")).distinct()


def _find_min_hash_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the node with the smallest hash among itself and its neighbours."""
    hash_a, hash_b = (xxhash64(lit(salt), column) for column in ("a", "b"))
    min_hash_node = when(hash_a < hash_b, col("a")).otherwise(col("b"))
    endpoints = edges.withColumn("node", explode(array("a", "b")))
    return endpoints.groupBy("node").agg(
        min_by(min_hash_node, least(hash_a, hash_b)).alias("component")
    )
