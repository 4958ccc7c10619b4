"""Exact Jaccard self-join on word shingles, returning connected components of near-duplicate documents.

A *link* is an edge between two texts that meet the similarity threshold. The pigeonhole join in
``jaccard_candidates`` produces groups that cover every link. Verification within a group skips pairs that are
already connected, so a thousand near duplicates need about a thousand comparisons instead of half a million.
Groups too large for one task are verified in two passes:

1. The group is split into partitions. Each is verified independently, with a few anchor members replicated to all.
2. Members outside the group's largest component are verified against every partition, unless they share too few
   shingles with the rest of the group to reach the threshold.

Nothing is capped or sampled. Shingles and texts are identified by 64-bit hashes, so in a corpus of twenty billion
texts, about one in a billion has a hash collision.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadwatch.llm.jaccard_candidates import find_candidates
from roadwatch.llm.link_components import (
    find_connected_components,
    update_connected_components,
    with_component_labels,
)
from roadwatch.llm.parity_sketch import Similarity
from roadwatch.llm.tables import row_key, stored
from roadwatch.llm.texts import (
    WORD_PATTERN,
    measure_texts,
    text_bytes,
    text_hash,
    unique_column_name,
    text_or_empty,
)
from roadwatch.scaling.reuse import fits_broadcast

_LINK_SCHEMA = pa.schema(
    {"a": pa.int64(), "b": pa.int64(), "jaccard": pa.float64(), "root": pa.int64()}
)

# A partition holds about ``part_size`` members, or fewer if their shingle counts exceed this value.
_TYPICAL_SHINGLE_COUNT = 2048


class NearDuplicates(NamedTuple):
    """Result of the Jaccard self-join.

    ``texts`` has one row per distinct text with at least one word: its hash (``node``), ``n_shingles``, its minimum
    document ID (``first_id``), and the ID (``component_id``) and hash (``first_node``) of the lowest-ID document
    in its component.
    ``links`` has ``doc_id``, ``other_id`` and ``jaccard`` for enough edges to span every component. Texts are
    identified by their ``first_id``.
    """

    texts: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, similarity: Similarity = Similarity(), part_size: int = 512
) -> NearDuplicates:
    """Self-join documents on Jaccard similarity. ``part_size`` bounds task memory without affecting the components.

    Texts with no words are never linked. Rows with a null ID take part in the join like any other row.
    """
    hashed_docs = docs.select(
        "doc_id", _text_hash().alias("node"), text_bytes().alias("text")
    ).where(col("node").isNotNull())
    texts = hashed_docs.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.sum(length("text")).alias("bytes")
    )
    texts = stored(texts)
    hashed_docs = hashed_docs.drop("doc_id")
    candidates = find_candidates(
        hashed_docs, texts.agg(F.sum("bytes")).first()[0] or 0, similarity
    )
    links, labels = _CandidateVerifier(
        hashed_docs, candidates.groups, similarity, part_size
    ).run()

    texts = stored(
        with_component_labels(
            texts.drop("bytes").join(candidates.sizes, "node"), labels
        )
    )
    canonical = F.min(struct(col("first_id").isNull(), "first_id", "node"))
    components = texts.groupBy("label").agg(
        canonical["first_id"].alias("component_id"),
        canonical["node"].alias("first_node"),
    )
    doc_ids = texts.select("node", "first_id")
    doc_links = links.join(doc_ids.toDF("a", "doc_id"), "a").join(
        doc_ids.toDF("b", "other_id"), "b"
    )
    return NearDuplicates(
        texts.join(stored(components), "label").drop("label"),
        doc_links.select("doc_id", "other_id", "jaccard"),
    )


def with_components(docs: DataFrame, duplicates: NearDuplicates) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``. A document with no duplicates uses its own ID as ``component_id``."""
    node_col = unique_column_name(docs, "node")
    component_col = unique_column_name(docs, "component")
    texts = duplicates.texts.select(
        col("node").alias(node_col),
        struct("n_shingles", "component_id").alias(component_col),
    )
    joined = docs.withColumn(node_col, text_hash()).join(texts, node_col, "left")
    output_columns = {
        "n_shingles": coalesce(col(component_col)["n_shingles"], lit(0)),
        "component_id": coalesce(col(component_col)["component_id"], "doc_id"),
    }
    return joined.withColumns(output_columns).drop(node_col, component_col)


def drop_near_duplicates(docs: DataFrame, duplicates: NearDuplicates) -> DataFrame:
    """Deduplicate by keeping the row with the smallest ID in each component. Texts with no words are always kept."""
    key_col = unique_column_name(docs, "identity")
    canonical_texts = duplicates.texts.where(col("node") == col("first_node"))
    canonical_keys = canonical_texts.select(row_key("first_id", "node").alias(key_col))
    keyed_docs = docs.withColumn(key_col, row_key("doc_id", text_hash()))
    deduplicated = (
        keyed_docs.dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )
    return deduplicated.unionByName(docs.where(_text_hash().isNull()))


class _CandidateVerifier:
    """Finds the links within candidate groups by verifying them in bounded-size work units (tiles)."""

    def __init__(
        self,
        texts: DataFrame,
        members: DataFrame,
        similarity: Similarity,
        part_size: int,
    ) -> None:
        self.similarity = similarity
        self.task_bridges = part_size**2
        candidate_texts = texts.join(
            _broadcast_if_small(members.select("node")), "node", "left_semi"
        )
        result_type = pa.struct([("shingles", pa.list_(pa.int64()))])
        shingles = measure_texts(
            lambda text: (similarity.shingles(text).view(np.int64),), result_type
        )["shingles"]
        shingle_sets = candidate_texts.dropDuplicates(["node"]).select(
            "node", shingles.alias("shingles")
        )
        self.sets = stored(
            shingle_sets.withColumn("size", size("shingles").cast("long"))
        )
        load = greatest(col("size") / _TYPICAL_SHINGLE_COUNT, lit(1)) / part_size
        self.members = stored(
            members.join(self.sets.select("node", load.alias("load")), "node")
        )

    def run(self) -> tuple[DataFrame, DataFrame]:
        """Return the links and a ``(node, label)`` row per linked node. A label is a node in the same component."""
        part_counts = stored(
            self.members.groupBy("group").agg(ceil(F.sum("load")).alias("parts"))
        )
        members = self.members.join(part_counts, "group")
        links = self._verify(self._parts_with_anchors(members))
        labels = find_connected_components(links, self.task_bridges)
        if not part_counts.where(col("parts") > 1).isEmpty():
            large_group_members = stored(
                with_component_labels(
                    members.where(col("parts") > 1).drop("parts"), labels
                )
            )
            new_links = self._verify(
                self._strays_against_all(self._able_to_link(large_group_members))
            )
            if not new_links.isEmpty():
                links = links.unionByName(new_links)
                labels = update_connected_components(
                    labels, new_links, self.task_bridges
                )
        return links, labels

    @staticmethod
    def _parts_with_anchors(members: DataFrame) -> DataFrame:
        """Build one tile per partition, replicating anchors (about 1/8 of a partition) to all to connect them."""
        is_anchor = pmod(xxhash64("node"), 8 * col("parts")) == 0
        tile_ids = when(is_anchor, sequence(lit(0), col("parts") - 1)).otherwise(
            array(pmod("node", "parts"))
        )
        return members.select(
            "group", "node", col("node").alias("label"), explode(tile_ids).alias("tile")
        )

    def _able_to_link(self, members: DataFrame) -> DataFrame:
        """Prune members whose upper bound on Jaccard similarity within their group is below the threshold."""
        member_sets = _broadcast_if_small(members).join(self.sets, "node")
        by_shingle = member_sets.select(
            "group", "node", explode("shingles").alias("shingle")
        ).groupBy("group", "shingle")
        unshared_shingles = by_shingle.agg(
            count("*").alias("holders"), F.min("node").alias("node")
        ).where(col("holders") == 1)
        unshared_counts = unshared_shingles.groupBy("group", "node").agg(
            count("*").alias("own")
        )
        members = stored(
            member_sets.drop("shingles")
            .join(unshared_counts, ["group", "node"], "left")
            .fillna({"own": 0})
        )
        group_minimums = members.groupBy("group").agg(
            F.min("size").alias("least_size"), F.min("own").alias("least_own")
        )
        max_overlap = col("size") - col("own")
        min_union = greatest(
            col("size") + col("least_own"), col("own") + col("least_size")
        )
        eligible = members.join(stored(group_minimums), "group").where(
            100 * max_overlap >= self.similarity.percent * min_union
        )
        return eligible.select("group", "node", "label", "load")

    @staticmethod
    def _strays_against_all(members: DataFrame) -> DataFrame:
        """Build one tile per pair of partitions, skipping pairs within the group's largest component.

        Partitions outside that component (``stray_parts``) are numbered first.
        """
        component_loads = members.groupBy("group", "label").agg(
            F.sum("load").alias("load")
        )
        part_counts = component_loads.groupBy("group").agg(
            max_by("label", struct("load", "label")).alias("main_label"),
            ceil(F.max("load")).alias("main_parts"),
            ceil(F.sum("load") - F.max("load")).alias("stray_parts"),
        )
        members = members.join(
            stored(part_counts.where(col("stray_parts") > 0)), "group"
        )
        is_outside_main = col("label") != col("main_label")
        total_parts = col("stray_parts") + col("main_parts")
        member_hash = xxhash64("group", "node")
        main_part_id = col("stray_parts") + pmod(member_hash, "main_parts")
        part_id = when(is_outside_main, pmod(member_hash, "stray_parts")).otherwise(
            main_part_id
        )
        num_paired_parts = when(is_outside_main, total_parts).otherwise(
            col("stray_parts")
        )
        members = members.withColumn(
            "other", explode(sequence(lit(0), num_paired_parts - 1))
        )
        tile_id = least(part_id, "other") * total_parts + greatest(part_id, "other")
        return members.select("group", "node", "label", tile_id.alias("tile"))

    def _verify(self, tiles: DataFrame) -> DataFrame:
        """Return the spanning links of each tile, with ``root`` identifying the link's component within the tile."""
        similarity = self.similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("size", "ascending"), ("node", "ascending")])
            shingle_sets = np.split(
                pc.list_flatten(tile["shingles"]).to_numpy(),
                np.cumsum(tile["size"].to_numpy())[:-1],
            )
            nodes = tile["node"].to_pylist()
            labels = tile["label"].to_numpy().copy()
            links = similarity.spanning_links(shingle_sets, labels)
            rows = [
                {"a": nodes[i], "b": nodes[j], "jaccard": jaccard, "root": labels[i]}
                for i, j, jaccard in links
            ]
            return pa.Table.from_pylist(rows, _LINK_SCHEMA)

        grouped = (
            _broadcast_if_small(tiles).join(self.sets, "node").groupBy("group", "tile")
        )
        return stored(
            grouped.applyInArrow(verify_tile, from_arrow_schema(_LINK_SCHEMA))
        )


def _text_hash() -> Column:
    """Return the hash of the text, or null if it contains no words."""
    return when(text_or_empty().rlike(WORD_PATTERN), text_hash())


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if its row count allows, to avoid shuffling the texts or shingles it is joined with."""
    return broadcast(df) if fits_broadcast(df) else df
