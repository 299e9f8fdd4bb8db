"""Near-duplicate documents by SuperMinHash signatures, banding and union-find.

Documents are alike when their sets of word shingles overlap: intersection
size over union size (Jaccard similarity) of 0.75 or more. Signatures only
propose pairs; a link always rests on both full sets.

1. Every document gets a digest of its whole set, and a SuperMinHash signature
   cut into bands. Equal sets are one class, so copies cost one row each.
2. Classes that share a band are candidates. Each is compared with the
   smallest document it shares a band with, which joins most groups.
3. In bands that still hold several groups, signatures are compared block by
   block. Each class is checked against the likeliest centre of its group, again
   and again while that joins groups. What is still apart then, and close by
   signature, is compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricechain.llm.blocks import block_pairs
from pricechain.llm.components import components
from pricechain.llm.store import map_batches, small_side, written
from pricechain.llm.words import Words, mix, window_hashes

SLOTS = 128
ROWS_PER_BAND = 4
# A signature agrees in SLOTS * similarity places on average. At a similarity of
# 0.75 it falls 5 standard deviations short of that less than once in a million.
SLACK = 5 * (0.75 * 0.25 / SLOTS) ** 0.5

_LOW = np.uint64(0xFFFFFFFF)
_OPEN = np.uint64(0xFFFFFFFFFFFFFFFF)
_S32 = np.uint64(32)


def shingle_set(text: bytes | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles, A-Z lower-cased.

    A text of fewer words is one shingle; one without words has none.
    """
    words = Words(text, lower=True)
    return np.unique(window_hashes(words.hashes(), min(size, words.count))) if words.count else np.empty(0, np.uint64)


def superminhash(elements: np.ndarray, owner: np.ndarray, sets: int, slots: int = SLOTS) -> np.ndarray:
    """SuperMinHash signatures of many sets at once: an array (sets, slots).

    `owner` tells which set an element is in. Each element walks through the
    slots in an order of its own, and offers rank + fraction at every stop.
    A slot keeps its smallest offer. Once a set has no empty slot, later ranks
    can't win any more, and its elements stop.
    """
    best = np.full(sets * slots, _OPEN, dtype=np.uint64)
    order = None
    turns = mix(np.arange(1, slots + 1, dtype=np.uint64))
    for rank in range(slots):
        draw = mix(elements + turns[rank:rank + 1])
        pick = rank + (((draw & _LOW) * np.uint64(slots - rank)) >> _S32).astype(np.int64)
        if order is None:
            slot = pick
        else:
            rows = np.arange(len(elements))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, rank]
        np.minimum.at(best, owner * slots + slot, (np.uint64(rank) << _S32) | (draw >> _S32))
        unfilled = (best.reshape(sets, slots) == _OPEN).any(axis=1)
        going = unfilled[owner]
        if not going.any():
            break
        elements, owner = elements[going], owner[going]
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint16), (len(elements), 1))
            order[np.arange(len(elements)), pick[going]] = 0
        else:
            order = order[going]
    return best.reshape(sets, slots)


def _sketch(ids: list, texts: list, size: int) -> pa.RecordBatch:
    sets = [shingle_set(text, size) for text in texts]
    signatures = np.zeros((len(sets), SLOTS), dtype=np.uint64)
    start = 0
    while start < len(sets):  # groups of sets that fit in little memory
        end, total = start, 0
        while end < len(sets) and (end == start or total + len(sets[end]) <= 50_000):
            total += len(sets[end])
            end += 1
        lengths = [len(x) for x in sets[start:end]]
        signatures[start:end] = superminhash(np.concatenate(sets[start:end]), np.repeat(np.arange(end - start), lengths), end - start)
        start = end
    bands = np.zeros((len(sets), SLOTS // ROWS_PER_BAND), dtype=np.uint64)
    for row in range(ROWS_PER_BAND):
        bands = mix(bands + signatures[:, row::ROWS_PER_BAND])
    bands = mix(bands + np.arange(bands.shape[1], dtype=np.uint64)).view(np.int64)
    full = [len(x) > 0 for x in sets]
    flat = pa.array(bands[full].ravel())
    places = np.concatenate([[0], np.cumsum(np.array(full, dtype=np.int32) * bands.shape[1])]).astype(np.int32)
    low = mix(signatures).astype(np.uint8)
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
        pa.array([xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in sets], pa.binary()),
        pa.ListArray.from_arrays(places, flat),
        pa.array([x.tobytes() if f else None for x, f in zip(low, full, strict=True)], pa.binary()),
    ], ["doc_id", "n_shingles", "digest", "bands", "signature"])


def sketches(documents: DataFrame, size: int = 5) -> DataFrame:
    """One row per document: its set's size, digest, band hashes, and a byte of each signature slot."""
    return map_batches(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")),
        lambda batch: _sketch(batch.column(0).to_pylist(), batch.column(1).to_pylist(), size),
        "doc_id long, n_shingles long, digest binary, bands array<long>, signature binary")


def alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share `percent` of their union at least."""
    small, large = sorted((left, right), key=len)
    if 100 * len(small) < percent * len(large):
        return False
    at = np.searchsorted(large, small)
    shared = int((large[np.minimum(at, len(large) - 1)] == small).sum()) if len(large) else 0
    return 100 * shared >= percent * (len(left) + len(right) - shared) and shared > 0


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are alike. `texts` has id and text; texts move, being smaller than their sets."""
    both = (texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")).join(small_side(pairs), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached = lru_cache(maxsize=16)(lambda text: shingle_set(text, size))
        for batch in batches:
            good = [alike(cached(a.as_py()), cached(b.as_py()), percent) for a, b in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return both.mapInArrow(run, "a long, b long")


def _blocks(key: tuple, table: pa.Table, percent: int) -> tuple[np.ndarray, ...]:
    """The rows of two meeting blocks; the shares of signature slots in which they agree; which pairs are close and of different groups."""
    ids, parts, block = (table.column(c).to_numpy() for c in ("id", "part", "block"))
    codes = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint8).reshape(len(ids), -1)
    left, right = (np.flatnonzero(block == side.as_py()) for side in key[1:])
    same = np.stack([(codes[right] == codes[i]).mean(axis=1) for i in left])
    same[ids[left][:, None] == ids[right]] = 0
    return left, right, same, (same >= percent / 100 - SLACK) & (parts[left][:, None] != parts[right])


def _likely_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs each class of a band with one of another group that is close to it: the one most others are alike to by signature.

    The text that many copies were made from is such a one. `members`: band, id, part (the group so far), signature.
    """

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        left, right, same, close = _blocks(key, table, percent)
        liked = [(same >= percent / 100).sum(axis=axis) + 1 for axis in (0, 1)]
        i, j = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
        a = np.concatenate([i, (close[:, j] * liked[1][:, None]).argmax(axis=0)])
        b = np.concatenate([(close[i] * liked[0]).argmax(axis=1), j])
        ids = table.column("id").to_numpy()
        a, b = ids[left[a]], ids[right[b]]
        return pa.table({"a": np.minimum(a, b).astype(np.int64), "b": np.maximum(a, b).astype(np.int64)})

    return block_pairs(members, ["band"], "id").groupBy("band", "low", "high").applyInArrow(meet, "a long, b long").distinct()


def _remaining_links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """All links between different groups of a band. `members` has text and bands too.

    Close pairs are compared on full sets where their blocks meet, so none is
    written out but for those that link. Of the bands that two classes share,
    the first one in their lists compares them.
    """

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        left, right, _, close = _blocks(key, table, percent)
        ids, texts = table.column("id").to_numpy(), table.column("text")
        bands = np.array(table.column("bands").to_pylist(), dtype=np.int64)
        full = lru_cache(maxsize=None)(lambda row: shingle_set(texts[row].as_py(), size))
        found: list[list[int]] = [[], []]
        for i, j in zip(*(side.tolist() for side in np.nonzero(close)), strict=True):
            i, j = int(left[i]), int(right[j])
            if (key[1] != key[2] or i < j) and bands[i][(bands[i] == bands[j]).argmax()] == key[0].as_py() and alike(full(i), full(j), percent):
                found[0].append(int(ids[i]))
                found[1].append(int(ids[j]))
        return pa.table({"a": pa.array(found[0], pa.int64()), "b": pa.array(found[1], pa.int64())})

    return block_pairs(members, ["band"], "id", 256).groupBy("band", "low", "high").applyInArrow(meet, "a long, b long")


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Groups of near-duplicate documents.

    Takes `doc_id` and `text`; other columns are ignored. Returns one row per
    input row: doc_id, n_shingles (size of its set), component_id (the smallest
    doc_id that links lead to, itself included) and kept (doc_id = component_id).

    Documents without words have no shingles and are linked with nothing.
    Rows that repeat a doc_id count as one document. Rows without a doc_id are
    linked with nothing, have no component_id, and are kept. An empty table
    gives an empty result.
    """
    rows = written(sketches(documents, size), "sketches")
    known = rows.where("doc_id is not null and digest is not null")
    # Written before the joins: only then can Spark split the rows of a text with very many copies.
    classes = written(known.groupBy("digest").agg(F.min("doc_id").alias("id")), "classes")
    copies = known.join(classes, "digest").where("doc_id != id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    heads = written(known.join(classes, "digest").where("doc_id = id").dropDuplicates(["digest"]).select("id", "bands", "signature"), "heads")

    banded = heads.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = written(banded.join(small_side(written(shared, "bands")), "band"), "members")
    needed = written(members.select("id").distinct(), "needed")
    texts = written(documents.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
                    .join(small_side(needed), "id"), "texts")

    tried = written(members.where("id != first").groupBy(F.col("id").alias("b")).agg(F.min("first").alias("a")).select("a", "b"), "pairs")
    links = written(_verified(tried, texts, size, percent), "links")
    while True:
        part = components(links).withColumnRenamed("node", "id")
        named = written(members.select("id", "band").join(part, "id", "left").select("id", "band", F.coalesce("component", "id").alias("part")), "parts")
        mixed = named.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low != high").select("band")
        apart = written(named.join(mixed, "band"), "apart")
        pairs = written(_likely_pairs(apart.join(heads.select("id", "signature"), "id"), percent).join(tried, ["a", "b"], "left_anti"), "pairs")
        more = written(_verified(pairs, texts, size, percent), "links")
        if more.isEmpty():
            break
        links, tried = links.unionByName(more), tried.unionByName(pairs)
    rest = apart.join(heads.select("id", "signature", "bands"), "id").join(texts, "id")
    links = links.unionByName(written(_remaining_links(rest, size, percent), "links"))

    final = components(links.unionByName(copies)).withColumnRenamed("node", "doc_id")
    return rows.join(final, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component").isNull(), F.lit(True)).alias("kept"))


def keep_one_of_each(documents: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest doc_id stays, once."""
    found = written(near_duplicates(documents, size, percent), "groups")
    rest = documents.join(found.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")
    repeated = written(found.where("kept").groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return rest
    return rest.join(repeated, "doc_id", "left_anti").unionByName(rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
