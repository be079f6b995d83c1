"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyloom.operators.distribution import salted_join
from skyloom.sources.scratch import materialize

MAX_EDGES_PER_TASK = 100_000


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    directed_edges = edges.selectExpr(
        "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
    )
    sort_keys = ", ".join(
        f"struct(xxhash64({seed}, {endpoint}) AS lot, {endpoint} AS id)"
        for endpoint in ("node", "other")
    )
    return directed_edges.groupBy("node").agg(
        F.expr(f"min(least({sort_keys})).id AS component")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their representatives, dropping self-loops and duplicates."""
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        joined = salted_join(
            edges,
            representatives.withColumnRenamed("node", endpoint),
            endpoint,
            salt_by=other_endpoint,
        )
        edges = joined.selectExpr(f"component AS {endpoint}", other_endpoint).distinct()
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parent: dict = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    node_type = None
    for batch in batches:
        node_type = batch["a"].type
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
    if parent:
        nodes = list(parent)
        roots = [find_root(node) for node in nodes]
        yield pa.record_batch(
            {
                "node": pa.array(nodes, node_type),
                "component": pa.array(roots, node_type),
            }
        )


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative node of its ``component``.

    Each round merges nodes into neighbours and shrinks the graph by a constant factor, even for a
    path graph, until at most ``max_edges_per_task`` edges remain for union-find in a single task.
    """
    edges = materialize(edges.select("a", "b").distinct())
    contractions: list[DataFrame] = []
    while edges.count() > max_edges_per_task:
        contractions.append(
            materialize(_choose_representatives(edges, seed=len(contractions)))
        )
        edges = materialize(_contract_edges(edges, contractions[-1]))

    labels = edges.coalesce(1).mapInArrow(
        _union_find, edges.toDF("node", "component").schema
    )
    for representatives in reversed(contractions):
        joined = salted_join(
            representatives,
            labels.toDF("component", "label"),
            "component",
            salt_by="node",
            how="left",
        )
        labels = materialize(
            joined.selectExpr("node", "coalesce(label, component) AS component")
        )
    return labels
