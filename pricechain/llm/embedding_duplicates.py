"""Near-duplicate embeddings by randomly rotated binary codes.

A vector of length one is rotated at random, and the signs of its coordinates
are its code. Its inner product with its own code is stored as a correction
factor. Each vector gets two codes, by rotations that don't depend on each
other: the inner product of one vector's first code with another's second one,
divided by both factors, is then an unbiased estimate of that of the vectors,
with a known spread. Full vectors are fetched only for pairs that may reach the
threshold by this estimate.

Candidates share a run of sign bits in one of several tables. There are so many
tables that a pair at the threshold is missed once in a thousand times, and
closer pairs much more rarely. Only codes are copied into the tables.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricechain.llm.blocks import block_pairs
from pricechain.llm.components import components, forest
from pricechain.llm.store import map_batches, written

MISSED = 0.001
SPREADS = 5.0  # how many standard deviations an estimate may fall short
ROUNDING = 1e-9


@lru_cache(maxsize=16)
def rotation(dimension: int, number: int) -> np.ndarray:
    """A random orthogonal matrix; equal arguments give the same one in every task."""
    q, r = np.linalg.qr(np.random.default_rng([dimension, number]).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def tables(vectors: np.ndarray, bits: int, count: int) -> np.ndarray:
    """For each vector its sign bits in each table: an array (vectors, count)."""
    dimension = vectors.shape[1]
    turns = -(-bits * count // dimension)
    signs = np.concatenate([vectors @ rotation(dimension, 2 + turn) > 0 for turn in range(turns)], axis=1)[:, :bits * count]
    return signs.reshape(len(vectors), count, bits) @ (1 << np.arange(bits, dtype=np.int64))


def codes(vectors: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The sign bits of unit vectors after a rotation, eight to a byte, and their correction factors."""
    turned = vectors @ rotation(vectors.shape[1], number)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / math.sqrt(vectors.shape[1])


def estimates(first: np.ndarray, second: np.ndarray, dimension: int) -> np.ndarray:
    """Inner products of codes by rotation 0 with codes by rotation 1. Over both factors, they estimate those of the vectors."""
    left, right = (np.unpackbits(side, axis=1, count=dimension).astype(np.float32) * 2 - 1 for side in (first, second))
    return left @ (rotation(dimension, 0).T @ rotation(dimension, 1) / dimension).astype(np.float32) @ right.T


def may_reach(cosine: float, first: tuple[np.ndarray, np.ndarray], second: tuple[np.ndarray, np.ndarray], dimension: int) -> np.ndarray:
    """Which pairs of vectors, given by (codes, factors), may have this cosine or more, as far as their codes tell."""
    factors = np.outer(first[1], second[1])
    # What a code leaves out of its vector points in a random direction. This is how far it turns the estimate for a pair at the threshold.
    left, right = (np.maximum(0, 1 / side[1] ** 2 - 1) for side in (first, second))
    spread = np.sqrt((np.add.outer(left, right) * (1 - cosine**2) + np.outer(left, right)) / max(1, dimension - 1))
    return estimates(first[0], second[0], dimension) / factors + SPREADS * spread >= cosine - 1e-4  # codes are compared in single precision


def shape_of_tables(vectors: int, cosine: float) -> tuple[int, int]:
    """Bits per table, so that unrelated vectors rarely meet, and the number of tables that keeps misses below MISSED."""
    bits = max(8, math.ceil(math.log2(max(1, vectors) / 200)))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - together))


def _unit(values: pa.Array) -> np.ndarray:
    flat = np.asarray(values.flatten(), dtype=np.float64).reshape(len(values), -1)
    return flat / np.sqrt(np.einsum("ij,ij->i", flat, flat))[:, None]


def _first_meetings(table: pa.Table, left: np.ndarray, right: np.ndarray, close: np.ndarray) -> np.ndarray:
    """Of the close pairs, those that no earlier table brings together, each once."""
    if left is right:
        close = np.triu(close, 1)
    earlier = np.asarray(table.column("earlier").combine_chunks().flatten()).reshape(table.num_rows, -1)
    for bucket in earlier.T if close.any() else ():
        close &= bucket[left][:, None] != bucket[right]
    return close


def _sides(key: tuple, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The rows of the two blocks that meet; the same array twice where a block meets itself."""
    block = table.column("block").to_numpy()
    left = np.flatnonzero(block == key[-2].as_py())
    return left, left if key[-2] == key[-1] else np.flatnonzero(block == key[-1].as_py())


def _open_vectors(key: tuple, table: pa.Table, cosine: float) -> pa.Table:
    """The vectors of two blocks that, by their codes, may be linked with another one there."""
    left, right = _sides(key, table)
    sides = []
    for rows, name in ((left, "first"), (right, "second")):
        packed = np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=np.uint8).reshape(table.num_rows, -1)
        sides.append((packed[rows], table.column(f"{name}_factor").to_numpy()[rows]))
    close = _first_meetings(table, left, right, may_reach(cosine, *sides, key[0].as_py()))
    rows = np.union1d(left[close.any(axis=1)], right[close.any(axis=0)])
    found = table.select(["size", "number", "bucket", "id", "copies", "earlier", "block"]).take(pa.array(rows))
    return found.append_column("low", pa.array([key[-2].as_py()] * len(rows), pa.int64())).append_column("high", pa.array([key[-1].as_py()] * len(rows), pa.int64()))


def _links(key: tuple, table: pa.Table, cosine: float) -> pa.Table:
    """Links between the vectors of two blocks: each linked one with a smaller one of its group, and how many it is linked with."""
    left, right = _sides(key, table)
    ids, copies = (table.column(name).to_numpy() for name in ("id", "copies"))
    vectors = _unit(table.column("embedding").combine_chunks())
    exact = vectors[left] @ vectors[right].T
    close = exact >= cosine
    a, b = np.nonzero(np.abs(exact - cosine) < ROUNDING)  # so near that the order of additions matters
    close[a, b] = np.einsum("ij,ij->i", vectors[left[a]], vectors[right[b]]) >= cosine
    close = _first_meetings(table, left, right, close)
    partners = np.zeros(len(ids), dtype=np.int64)
    partners[left] += close @ copies[right]
    partners[right] += copies[left] @ close
    a, b = np.nonzero(close)
    node, root = forest(ids[left[a]], ids[right[b]]) if len(a) else (ids[:0], ids[:0])
    parent = dict(zip(node.tolist(), root.tolist(), strict=True))
    linked = np.flatnonzero(partners)
    return pa.table({"id": ids[linked].astype(np.int64), "parent": pa.array([parent.get(i, i) for i in ids[linked].tolist()], pa.int64()), "n": partners[linked]})


def near_duplicates(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Groups of vectors whose cosine similarity reaches a threshold.

    Takes `vec_id` and `embedding`; other columns are ignored. Returns one row
    per input row: vec_id, n_links (other vectors linked with it), component_id
    (the smallest vec_id that links lead to, itself included), and kept (vec_id =
    component_id). No link is below the threshold in double precision.

    Vectors that are missing, empty, zero, or have missing or non-finite parts are linked
    with nothing, nor are vectors of different lengths with one another. Equal
    vectors are compared once and counted in full. Rows that repeat a vec_id
    count as vectors of their own that share a group. Rows without a vec_id are
    left alone.
    """
    parts = F.col("embedding").cast("array<double>")
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(parts, lambda x: x != 0)
    rows = written(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").withColumn(
        "digest", F.when(F.col("vec_id").isNotNull() & sound, F.sha2(F.concat_ws(",", F.transform(parts, lambda x: (x + F.lit(0.0)).cast("string"))), 256))), "vectors")
    known = rows.where("digest is not null")
    classes = written(known.groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "classes")
    heads = written(known.join(classes, "digest").where("vec_id = id").dropDuplicates(["digest"]).select("id", "copies", "embedding"), "heads")
    bits, count = shape_of_tables(heads.count(), cosine)

    def coded(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = np.asarray(pa.compute.list_value_length(batch.column("embedding")))
        out = []
        for size in np.unique(sizes):
            own = batch.filter(pa.array(sizes == size))
            vectors = _unit(own.column("embedding"))
            (first, first_factor), (second, second_factor) = codes(vectors, 0), codes(vectors, 1)
            buckets = tables(vectors, bits, count)
            out.append(pa.RecordBatch.from_arrays([
                own.column("id"), own.column("copies"), pa.array(np.full(len(vectors), size, np.int32)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, buckets.size + 1, count, dtype=np.int32)), pa.array(buckets.ravel())),
                pa.array([code.tobytes() for code in first], pa.binary()), pa.array(first_factor),
                pa.array([code.tobytes() for code in second], pa.binary()), pa.array(second_factor),
            ], ["id", "copies", "size", "buckets", "first", "first_factor", "second", "second_factor"]))
        return pa.Table.from_batches(out).combine_chunks().to_batches()[0]

    code_rows = written(map_batches(heads, coded, "id long, copies long, size int, buckets array<long>, first binary, first_factor double, "
                                                  "second binary, second_factor double"), "codes")
    # A table's rows bring along the buckets of the tables before it, so that a pair is looked at once.
    members = code_rows.select("*", F.posexplode("buckets").alias("number", "bucket")).withColumn("earlier", F.slice("buckets", 1, F.col("number"))).drop("buckets")
    meeting = ["size", "number", "bucket", "low", "high"]
    opened = written(block_pairs(members, meeting[:3], "id").groupBy(*meeting).applyInArrow(
        lambda key, table: _open_vectors(key, table, cosine),
        "size int, number int, bucket long, id long, copies long, earlier array<long>, block long, low long, high long"), "open")
    found = written(opened.join(heads.select("id", "embedding"), "id").groupBy(*meeting).applyInArrow(
        lambda key, table: _links(key, table, cosine), "id long, parent long, n long"), "found")

    linked = found.groupBy("id").agg(F.sum("n").alias("n"))
    groups = components(found.where("id != parent").select("id", "parent").unionByName(
        known.join(classes, "digest").where("vec_id != id").select(F.col("vec_id"), "id").toDF("id", "parent")))
    counted = classes.join(linked, "id", "left").select("digest", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(counted, "digest", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"), F.col("component").isNull().alias("kept"))
