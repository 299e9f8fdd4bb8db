"""Connected components of a link table by distributed union-find."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricechain.llm.store import written


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union-find over the links given; each node that isn't a root, with its root (the smallest node)."""
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent = list(range(len(nodes)))

    def find(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(at[:len(left)].tolist(), at[len(left):].tolist(), strict=True):
        a, b = find(a), find(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    roots = np.array([find(node) for node in range(len(nodes))], dtype=np.int64)
    moved = roots != np.arange(len(nodes))
    return nodes[moved], nodes[roots[moved]]


def _local_forests(links: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, root = forest(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(root, pa.int64())], ["node", "parent"])

    return links.mapInArrow(run, "node long, parent long")


def _state(edges: DataFrame) -> tuple:
    """Tells whether two edge sets differ."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: (node, component).

    `links` has two long columns without nulls; a link may repeat, or join a
    node to itself. Union-find inside each batch first shrinks the links to
    trees. Then two steps alternate until nothing changes: every node hands its
    larger neighbours, and after that its smaller ones, to the smallest node it
    knows. A node's smallest neighbour is a partial aggregate that is joined
    back, so a node with very many links needs no task of its own.
    Nodes without links are left out.
    """
    edges = written(_local_forests(links).distinct(), "links")
    before = _state(edges)
    while True:
        either = edges.select(F.col("node").alias("u"), F.col("parent").alias("v")).unionByName(
            edges.select(F.col("parent").alias("u"), F.col("node").alias("v")))
        least = either.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = either.where("v > u").join(least, "u").select(F.col("v").alias("node"), F.col("m").alias("parent")).distinct()
        lowest = large.groupBy("node").agg(F.min("parent").alias("m"))
        small = large.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", F.col("m").alias("parent")),
                              F.struct(F.col("parent").alias("node"), F.col("m").alias("parent")))).alias("e"),
        ).select("e.*").where("node > parent").distinct()
        edges = written(small, "links")
        state = _state(edges)
        if state == before:
            return edges.select("node", F.col("parent").alias("component"))
        before = state
