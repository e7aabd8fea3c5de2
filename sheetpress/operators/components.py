"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpress.operators.joins import salted_join
from sheetpress.storage import reliable_checkpoint

EDGES_PER_TASK = 100_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another node.

    ``edges`` has string columns ``a`` and ``b``. Each iteration counts the edges, splits them into
    partitions of bounded size and finds the component roots within each partition. If a node has
    several roots, they are connected by new edges for the next iteration. Roots are chosen by a
    reseeded hash, so each iteration eliminates a large share of the nodes regardless of diameter.
    """
    root_mappings = []
    edges = reliable_checkpoint(edges.filter("a != b"))
    while (n_partitions := math.ceil(edges.count() / edges_per_task) or 1) > 1:
        # A node has at most one root per partition.
        by_node = _find_local_roots(
            edges, n_partitions, seed=len(root_mappings)
        ).groupBy("node")
        roots = reliable_checkpoint(
            by_node.agg(F.expr("sort_array(collect_set(root)).name AS roots"))
        )
        root_mappings.append(roots.selectExpr("node", "roots[0] AS leader"))
        root_edges = roots.selectExpr(
            "explode(slice(roots, 2, size(roots))) AS a", "roots[0] AS b"
        )
        edges = reliable_checkpoint(root_edges.distinct())

    final_roots = _find_local_roots(edges, n_partitions, seed=len(root_mappings))
    components = final_roots.selectExpr("node", "root.name AS component")
    for root_mapping in reversed(root_mappings):
        root_components = reliable_checkpoint(components).withColumnRenamed(
            "node", "leader"
        )
        joined = salted_join(root_mapping, root_components, ["leader"], "node", "left")
        components = joined.selectExpr(
            "node", "coalesce(component, leader) AS component"
        )
    return components


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's component.

    Node ids start at 0, and edge ``i`` connects ``src[i]`` and ``dst[i]``.
    """
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def _find_local_roots(edges: DataFrame, n_partitions: int, seed: int) -> DataFrame:
    """Find each node's component root within each partition.

    Range partitioning colocates the edges to a node but can still split a high-degree node.
    """
    hash_exprs = [
        f"xxhash64({seed}, {endpoint}) AS {endpoint}_hash" for endpoint in "ab"
    ]
    # The final iteration needs all edges in one task, which range partitioning does not guarantee.
    partitioned = (
        edges.repartitionByRange(n_partitions, "b", "a")
        if n_partitions > 1
        else edges.coalesce(1)
    )
    schema = "node string, root struct<hash bigint, name string>"
    return partitioned.selectExpr("a", "b", *hash_exprs).mapInArrow(
        _label_partition, schema
    )


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (buffered_batches := list(batches)):
        return
    edges = pa.Table.from_batches(buffered_batches)
    endpoints = [
        pa.table({"hash": edges[f"{endpoint}_hash"], "name": edges[endpoint]})
        for endpoint in "ab"
    ]
    distinct = (
        pa.concat_tables(endpoints)
        .group_by(["hash", "name"], use_threads=False)
        .aggregate([])
    )
    nodes = distinct.to_struct_array().combine_chunks().sort()
    names = nodes.field("name")
    src, dst = (pc.index_in(edges[endpoint], names).to_numpy() for endpoint in "ab")
    yield pa.record_batch(
        [names, nodes.take(find_component_roots(len(nodes), src, dst))],
        ["node", "root"],
    )
