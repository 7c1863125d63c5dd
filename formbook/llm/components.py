"""Compute connected components from an edge list.

Each iteration contracts the edges within a partition into stars, then replaces each edge's lower
endpoint with that endpoint's smallest neighbour. This is the large-star/small-star algorithm of
Kiveris et al. (2014): the edge count never grows, and a chain converges in O(log n) iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.batches import Batches, map_batches
from formbook.llm.workspace import Store
from formbook.operators.groups import build_lookup_table, with_group_aggregates

EDGE_SCHEMA = "high long, low long"


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node ID in its component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, next_labels := labels[labels]):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return one edge from each non-root node to its component root, preserving connectivity."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[label_components(len(nodes), *np.split(indices, 2))]
    return pa.table({"high": nodes[nodes != roots], "low": roots[nodes != roots]})


def _contract_edges(batches: Batches) -> Batches:
    if edge_batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns
        )
        yield from to_star_edges(*endpoints).to_batches()


def find_component_roots(edges: DataFrame, store: Store) -> DataFrame:
    """Return each connected ``node`` and its ``root``, the smallest node ID in its component.

    ``edges`` must have two non-null long columns of node IDs.
    """
    while True:
        # Contract before the shuffle so a high-degree node has only one edge per partition.
        shuffled = map_batches(edges, _contract_edges, EDGE_SCHEMA).repartition("high")
        edges = store(map_batches(shuffled, _contract_edges, EDGE_SCHEMA))
        endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
        nodes = build_lookup_table(
            endpoints, ["node"], root=F.min("low"), rival=F.max("low")
        )
        if not nodes.filter("root != rival").count():
            return nodes.drop("rival")
        edges_with_roots = edges.join(
            nodes.select(F.col("node").alias("low"), "root"), "low"
        )
        edges = edges_with_roots.select("high", "root")


def relabel_with_roots(
    df: DataFrame, node_col: str, node_roots: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its root from :func:`find_component_roots`, if any."""
    joined = df.join(node_roots.toDF(node_col, "_root"), node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_root", node_col)).drop("_root")


def with_component_id(nodes: DataFrame, *root_mappings: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` among nodes with the same final root."""
    nodes = nodes.withColumn("component", F.col("node"))
    for node_roots in root_mappings:
        nodes = relabel_with_roots(nodes, "component", node_roots)
    return with_group_aggregates(
        nodes, ["component"], component_id=F.min("first_id")
    ).drop("component")
