"""Removal of long passages that repeat across documents, by doubling lengths.

A window is a run of `length` words (50 by default). Each word goes that lies in
a window which also occurs in a document with a smaller id. Listing every
window of a corpus would cost many times its size, so lengths double:

1. Seeds have half the length. Of the seeds inside a window, the one with the
   smallest hash stands for it. Equal windows choose equal seeds, and
   neighbouring windows mostly share theirs, so about one seed in thirteen
   moves. Seeds that occur in one document only end here, with their windows.
2. A surviving seed is extended to the whole stretch that its windows cover.
   Where that stretch occurs in an earlier document too, all of it goes.
3. Only the first document of each stretch whose seed also has other stretches
   around it remains. There, windows are compared one by one at full length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricechain.llm.store import map_batches, written
from pricechain.llm.words import Words, window_hashes

_KEY = ["doc_id", "text_key"]


def seeds(words: Words, length: int) -> tuple[np.ndarray, ...]:
    """The seeds that stand for the windows of a text: (hash, place, first and last window of each)."""
    half = length // 2
    hashes = window_hashes(words.hashes(), half)
    if words.count < length:
        return (hashes[:0], *[np.empty(0, np.int64)] * 3)
    place = np.lib.stride_tricks.sliding_window_view(hashes, length - half + 1).argmin(axis=1)
    place += np.arange(len(place))
    first = np.flatnonzero(np.diff(place, prepend=-1))
    last = np.append(first[1:], len(place)) - 1
    return hashes[place[first]], place[first], first, last


def _seed_rows(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    columns: list[list] = [[], [], [], [], [], []]
    for doc, key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
        words = Words(text)
        seed, place, first, last = seeds(words, length)
        if not len(seed):
            continue
        data, left, right = memoryview(words.data), words.starts[first].tolist(), words.starts[last + length].tolist()
        around = [xxhash.xxh3_64_intdigest(data[a:b], seed=o) for a, b, o in zip(left, right, (place - first).tolist(), strict=True)]
        for column, values in zip(columns, (np.full(len(seed), doc), np.full(len(seed), key), seed.view(np.int64),
                                            np.array(around, dtype=np.uint64).view(np.int64), first, last), strict=True):
            column.append(values)
    kinds = (np.int64, np.int32, np.int64, np.int64, np.int32, np.int32)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(k) if c else np.empty(0, k)) for c, k in zip(columns, kinds, strict=True)],
                                      ["doc_id", "text_key", "seed", "around", "first", "last"])


def _window_rows(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    out: list[np.ndarray] = []
    for doc, key, text, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
        hashes = window_hashes(Words(text).hashes(), length).view(np.int64)
        for part in parts:
            at = np.arange(part["first"], part["last"] + 1)
            out.append(np.stack([np.full(len(at), doc), np.full(len(at), key), np.full(len(at), part["seed"]), hashes[at], at]))
    rows = np.concatenate(out, axis=1) if out else np.empty((5, 0), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.array(rows[1].astype(np.int32)), pa.array(rows[2]), pa.array(rows[3]),
                                       pa.array(rows[4].astype(np.int32))], ["doc_id", "text_key", "seed", "window", "first"])


def _without(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    texts, total, removed = [], [], []
    for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist(), strict=True):
        words = Words(text)
        edge = np.zeros(words.count + 1, dtype=np.int64)
        for part in starts or ():
            edge[part["first"]] += 1
            edge[part["last"] + length] -= 1
        keep = np.cumsum(edge[:-1]) == 0
        texts.append(words.join(keep))
        total.append(words.count)
        removed.append(words.count - int(keep.sum()))
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.binary()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                                      ["doc_id", "kept", "n_words", "n_removed"])


def remove_repeated_passages(documents: DataFrame, length: int = 50) -> DataFrame:
    """Texts without the passages that an earlier document has too.

    Takes `doc_id` and `text`; other columns are ignored. Words are runs of
    anything but ASCII white space. Returns one row per input row: doc_id,
    text (the words kept, joined by one space), n_words and n_removed.

    A missing or empty text has no words. Rows that repeat a doc_id are each
    judged against smaller ids only, so they don't remove one another's words.
    Rows without a doc_id stay whole and remove nothing elsewhere.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_key"), F.col("text").cast("binary").alias("text"))
    found = written(map_batches(texts.where("doc_id is not null"), lambda b: _seed_rows(b, length),
                                "doc_id long, text_key int, seed long, around long, first int, last int"), "seeds")
    # What is joined to all seeds is written first: only then can Spark split the rows of a very common one.
    repeated = written(found.groupBy("seed").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("seed"), "common-seeds")
    found = written(found.join(repeated, "seed"), "repeated-seeds")

    stretches = written(found.groupBy("seed", "around").agg(F.min("doc_id").alias("source")), "stretches")
    whole = found.join(stretches, ["seed", "around"]).where("source < doc_id").select(*_KEY, "first", "last")
    varied = stretches.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    open_parts = (found.join(stretches.join(varied, "seed"), ["seed", "around"]).where("source = doc_id")
                  .groupBy(*_KEY).agg(F.collect_list(F.struct("seed", "first", "last")).alias("parts")))
    windows = written(map_batches(texts.join(open_parts, _KEY).select(*_KEY, "text", "parts"), lambda b: _window_rows(b, length),
                                  "doc_id long, text_key int, seed long, window long, first int"), "windows")
    sources = windows.groupBy("seed", "window").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("b")).where("source < b").drop("b")
    single = windows.join(sources, ["seed", "window"]).where("source < doc_id").select(*_KEY, "first", F.col("first").alias("last"))

    removed = whole.unionByName(single).groupBy(*_KEY).agg(F.collect_list(F.struct("first", "last")).alias("starts"))
    joined = texts.join(removed, _KEY, "left").select("doc_id", "text", "starts")
    return map_batches(joined, lambda b: _without(b, length), "doc_id long, kept binary, n_words long, n_removed long").select(
        "doc_id", F.col("kept").cast("string").alias("text"), "n_words", "n_removed")
