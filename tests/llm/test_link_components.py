from collections import defaultdict

import pytest

from roadwatch.llm.link_components import (
    find_connected_components,
    update_connected_components,
)


def links(spark, rows):
    return spark.createDataFrame(rows, "a long, b long, root long")


def group_by_component(labels):
    nodes_by_label = defaultdict(list)
    for node, label in labels.collect():
        nodes_by_label[label].append(node)
    assert all(label in nodes for label, nodes in nodes_by_label.items())
    return sorted(map(sorted, nodes_by_label.values()))


@pytest.mark.parametrize(
    "task_bridges", [0, 100], ids=["across the cluster", "in one task"]
)
def test_merges_local_components_that_share_nodes(spark, task_bridges):
    chain_edges = [(node, node + 1, node + node % 2) for node in range(-4, 8)]
    labels = find_connected_components(
        links(
            spark,
            [*chain_edges, *chain_edges, (20, 21, 22), (21, 22, 22), (30, 31, 30)],
        ),
        task_bridges,
    )
    assert group_by_component(labels) == [list(range(-4, 9)), [20, 21, 22], [30, 31]]


def test_new_edges_merge_components_and_add_nodes(spark):
    labels = find_connected_components(
        links(spark, [(1, 2, 1), (3, 4, 3), (5, 6, 5), (7, 8, 7)]), 100
    )
    new_edges = links(spark, [(2, 4, 1), (4, 6, 5), (6, 9, 9), (10, 11, 11)])
    assert group_by_component(update_connected_components(labels, new_edges, 100)) == [
        [1, 2, 3, 4, 5, 6, 9],
        [7, 8],
        [10, 11],
    ]


def test_empty_graph_returns_no_labels(spark):
    assert group_by_component(find_connected_components(links(spark, []), 100)) == []
