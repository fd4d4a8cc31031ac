"""Distributed connected components using union-find, for graphs of any size and node degree."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapewise.functions.sql import aggregate_by
from tapewise.operators.ordering import join_group_values
from tapewise.sources.tables import stage

EDGE_SCHEMA = "id long, root long"

# Number of edges a task buffers before merging them.
EDGES_PER_CHUNK = 2**20


def union_find(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each of ``count`` nodes. Each pass applies all unions at once."""
    parents = np.arange(count)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.Table.from_batches(batches)
    ids, node_indices = np.unique(
        np.stack([edges["id"].to_numpy(), edges["root"].to_numpy()]),
        return_inverse=True,
    )
    roots = ids[union_find(len(ids), *node_indices.reshape(2, -1))]
    return pa.record_batch({"id": ids[ids != roots], "root": roots[ids != roots]})


def _merge_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) >= EDGES_PER_CHUNK:
            yield _build_star_edges(chunk)
            chunk = []
    if chunk:
        yield _build_star_edges(chunk)


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node has at most one root and no root has an outgoing edge."""
    endpoints = edges.selectExpr("stack(2, id, 1, root, 0) AS (node, points)")
    degrees = aggregate_by(
        endpoints, ["node"], {"outgoing": "sum(points)", "total": "count(1)"}
    )
    return degrees.filter("outgoing > 0 AND total > 1").count() == 0


def connected_components(edges: DataFrame, n_nodes: int) -> DataFrame:
    """Given edges between ``id`` and ``root``, return the smallest reachable ``root`` for each non-root id.

    Each round shuffles a node's edges to smaller nodes into one partition, where union-find turns them into stars,
    and then points every edge at its root's root (pointer jumping). This does at least the work of a small-star and a
    large-star step (Kiveris et al., 2014), so even a chain converges in polylogarithmically many rounds. Nothing is
    grouped by root, and AQE can split skewed partitions in the only join on it. Each round is staged to shared storage.

    ``n_nodes`` is the approximate node count. It sets the partition count, since larger partitions merge more per round.
    """
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_nodes / EDGES_PER_CHUNK),
    )
    edges = edges.selectExpr(
        "greatest(id, root) AS id", "least(id, root) AS root"
    ).mapInArrow(_merge_locally, EDGE_SCHEMA)
    while True:
        star_edges = stage(
            edges.repartition("id")
            .coalesce(n_partitions)
            .mapInArrow(_merge_locally, EDGE_SCHEMA),
            "components",
        )
        if _has_converged(star_edges):
            return star_edges
        root_parents = aggregate_by(
            star_edges, ["id"], {"onward": "min(root)"}
        ).withColumnRenamed("id", "root")
        edges = join_group_values(
            star_edges, root_parents, ["root"], "left"
        ).selectExpr("id", "coalesce(onward, root) AS root")


def with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``id``, given the result of ``connected_components``."""
    return join_group_values(df, roots, ["id"], "left").selectExpr(
        *df.columns, "coalesce(root, id) AS component"
    )
