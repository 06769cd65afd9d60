"""Connected components by randomized contraction.

Each iteration merges every node into the node with the lowest random priority that it is known to
be connected to, then drops the resulting self-loops. A constant fraction of the nodes is removed
per iteration regardless of topology, so long chains take O(log n) iterations (Boegeholz, Brand
and Todor, "In-database connected component analysis", 2020). Before each shuffle, every task
computes the components of its local edges, which eliminates most iterations.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaplake.operators.skew import lookup_join
from snaplake.sources.files import staged, staging

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGES_PER_BATCH = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` of the undirected edges ``a`` - ``b``.

    Both sides of every join are staged tables, which lets adaptive query execution split the
    skewed partition of a high-degree node.
    """
    with staging(edges.sparkSession) as stage:
        edges = stage(edges.filter(F.col("a") != F.col("b")).select("a", "b"))
        leader_maps = []
        while not leader_maps or not edges.isEmpty():
            leader_maps.append(stage(_elect_leaders(edges, seed=len(leader_maps))))
            edges = stage(_contract_edges(edges, leader_maps[-1]))

        labels = leader_maps.pop()
        for leader_map in reversed(leader_maps):
            leader_labels = labels.toDF("leader", "onward")
            label = F.coalesce("onward", "leader").alias("leader")
            labels = leader_map.join(leader_labels, "leader", "left").select(
                "node", label
            )
        return staged(labels.toDF("node", "component"))


def assign_clusters(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``id`` to a cluster based on the connected component of its ``node``.

    ``cluster_id`` is the cluster's minimum id and ``cluster_size`` is its number of ids.
    """
    labelled = lookup_join(members, connected_components(edges), ["node"], "left")
    labelled = staged(
        labelled.select("id", F.coalesce("component", "node").alias("component"))
    )
    cluster_stats = labelled.groupBy("component").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup_join(labelled, cluster_stats, ["component"]).drop("component")


def find_component_roots(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum node in the component of each node from 0 to ``num_nodes`` - 1."""
    parents = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[a] != parents[b]
        a = parents[a[is_unmerged]]
        b = parents[b[is_unmerged]]
    return parents


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def priority(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(seed))

    ranked = edges.select(
        "a", "b", priority("a").alias("rank_a"), priority("b").alias("rank_b")
    )
    local_leaders = ranked.mapInArrow(
        _iter_local_leaders, edges.toDF("node", "leader").schema
    )
    return local_leaders.groupBy("node").agg(
        F.min_by("leader", priority("leader")).alias("leader")
    )


def _iter_local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGES_PER_BATCH:
            yield _build_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.concat_batches(buffer))


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in the batch to the lowest-priority node in its local component."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), np.int64)
    priority[codes] = np.concatenate([edges["rank_a"], edges["rank_b"]])
    order = np.argsort(priority)
    roots = find_component_roots(len(order), *np.argsort(order)[codes].reshape(2, -1))
    nodes = endpoints.dictionary.take(order)
    return pa.record_batch({"node": nodes, "leader": nodes.take(roots)})


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "new_a"), "a")
        .join(leaders.toDF("b", "new_b"), "b")
        .filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
