"""Token ids in compact binary files (Simple-8b), written in order and read back.

A file is a run of blocks. All numbers are little-endian:

    uint32 documents, ids, words, escapes
    int64  id of each document
    uint32 number of ids of each document
    uint32 number of ids before each 64th word, to start decoding there
    uint32 escaped ids
    uint64 words
    byte   newline

The top 4 bits of a word select one of twelve layouts: how many ids the other
60 bits hold, and how wide each is. An id of 2**20 - 1 or more stands among the
escapes, and in the word as 2**20 - 1. All words of one layout are packed and
unpacked together, as arrays.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricechain.llm.byte_files import FILE_BYTES, read_files, write_rows
from pricechain.llm.store import fresh_folder, written

COUNTS = np.array([3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
WIDTHS = 60 // COUNTS
ESCAPE = (1 << 20) - 1
STRIDE = 64
BLOCK_IDS = 1 << 16
MOST_CHUNKS = 1_000_000
_BITS = np.repeat(np.arange(21, dtype=np.uint8), np.diff([0, 1, *(2 << np.arange(20))]))  # how many bits each number below 2**20 has


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words for ids, and the escaped ids."""
    escapes = ids[ids >= ESCAPE]
    values = np.concatenate([np.minimum(ids, ESCAPE), np.zeros(60, ids.dtype)]).astype(np.uint64)
    bits = _BITS[values]
    widest = {1: bits}  # the widest of the next n ids
    for count in range(2, 61):
        if count in (2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60):
            half = max(n for n in widest if 2 * n >= count and n < count)
            widest[count] = np.maximum(widest[half][:len(bits) - count + 1], widest[half][count - half:count - half + len(bits) - count + 1])
    layout = np.zeros(len(ids), dtype=np.uint8)
    for kind in range(1, len(COUNTS)):
        layout[widest[int(COUNTS[kind])][:len(ids)] <= WIDTHS[kind]] = kind
    steps = COUNTS[layout].tolist()
    starts, at = [], 0
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    places = np.array(starts, dtype=np.int64)
    kinds = layout[places]
    words = kinds.astype(np.uint64) << np.uint64(60)
    for kind, (count, width) in enumerate(zip(COUNTS, WIDTHS, strict=True)):
        own = np.flatnonzero(kinds == kind)
        for slot in range(count if len(own) else 0):
            words[own] |= values[places[own] + slot] << np.uint64(slot * width)
    return words, escapes.astype(np.uint32)


def unpack(words: np.ndarray, escapes: np.ndarray, total: int) -> np.ndarray:
    """The ids that `pack` packed."""
    kinds = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[kinds]
    places = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), dtype=np.uint32)
    for kind, (count, width) in enumerate(zip(COUNTS, WIDTHS, strict=True)):
        own = np.flatnonzero(kinds == kind)
        for slot in range(count if len(own) else 0):
            out[places[own] + slot] = (words[own] >> np.uint64(slot * width)) & np.uint64((1 << int(width)) - 1)
    out = out[:total]
    out[out == ESCAPE] = escapes
    return out


def write_block(docs: list[int], ids: list[np.ndarray]) -> bytes:
    """One block without its newline."""
    flat = np.concatenate(ids) if ids else np.empty(0, np.uint32)
    words, escapes = pack(flat)
    counts = COUNTS[(words >> np.uint64(60)).astype(np.int64)]
    before = (np.cumsum(counts) - counts)[::STRIDE]
    head = np.array([len(docs), len(flat), len(words), len(escapes)], dtype="<u4")
    return b"".join(x.tobytes() for x in (head, np.array(docs, dtype="<i8"), np.array([len(x) for x in ids], dtype="<u4"),
                                          before.astype("<u4"), escapes.astype("<u4"), words.astype("<u8")))


def read_blocks(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of a file: document ids, numbers of ids, and all ids."""
    at = 0

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, dtype=kind, count=count, offset=at)
        at += out.nbytes
        return out

    while at < len(data):
        documents, total, words, escapes = take("<u4", 4).tolist()
        docs, counts = take("<i8", documents), take("<u4", documents)
        take("<u4", -(-words // STRIDE))
        escaped = take("<u4", escapes)
        yield docs, counts, unpack(take("<u8", words), escaped, total)
        at += 1


# The characters that stand for bytes inside a byte-level vocabulary: printable Latin-1 as it is, the others from U+0100 on.
_PLAIN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_STANDS_FOR = {byte: 0x100 + place for place, byte in enumerate(sorted(set(range(256)) - set(_PLAIN)))}


class ChunkEncoder(dict):
    """Encodes with a tokenizer that ignores case and drops white space; remembers chunk -> little-endian ids.

    Such a tokenizer never joins text across white space, so equal chunks have
    equal ids. A chunk of letters alone goes straight to the tokenizer's model,
    past the steps that would leave it as it is.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        if len(self) > MOST_CHUNKS:
            self.clear()
        letters = chunk.rstrip(".,")
        # Normalising may split a letter and a mark, which then belongs with the punctuation.
        if len(letters) < len(chunk) and letters.isalpha() and (letters.isascii() or unicodedata.normalize("NFC", letters).lower().isalpha()):
            ids = self[letters] + self[chunk[len(letters):]]
        elif chunk.isalpha() and (chunk.isascii() or max(chunk) < "İ"):
            low = chunk.lower() if chunk.isascii() else unicodedata.normalize("NFC", chunk).lower()
            if low != chunk:
                ids = self[low]
            else:
                mapped = low if low.isascii() else low.encode("utf-8").decode("latin-1").translate(_STANDS_FOR)
                ids = array("I", [token.id for token in self.model.tokenize(mapped)]).tobytes()
        else:
            ids = self._whole(chunk)
        if len(chunk) < 64:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text, without special tokens."""
        if any(mark in text for mark in "\x1c\x1d\x1e\x1f"):  # white space to Python, not to the tokenizer
            return np.frombuffer(self._whole(text), dtype="<u4")
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), dtype="<u4")


@lru_cache(maxsize=2)
def _chunk_encoder(definition: str) -> ChunkEncoder:
    return ChunkEncoder(definition)


def write_tokens(documents: DataFrame, tokenizer: str, path: str, end_id: int = 1, file_bytes: int = FILE_BYTES) -> None:
    """Encode each text, append `end_id`, and write all ids to files under `path`, in ascending doc_id order.

    `tokenizer` is the local path of a tokenizers file that ignores case and drops
    white space. Texts are sorted before they are encoded. A missing or empty
    text has the end id alone. Rows that repeat a doc_id are all written, next
    to one another. Rows without a doc_id have no place in the order and are
    left out. A file takes up to `file_bytes`, or a single block; only very long
    documents, which are never split, make it larger.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    ordered = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _chunk_encoder(shared.value).encode, np.array([end_id], dtype=np.uint32)
        docs, ids, total = [], [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                docs.append(doc)
                ids.append(np.concatenate([encode(text.as_py() or ""), end]))
                total += len(ids[-1])
                if total >= BLOCK_IDS:
                    yield pa.RecordBatch.from_pydict({"block": [write_block(docs, ids)]})
                    docs, ids, total = [], [], 0
        if docs:
            yield pa.RecordBatch.from_pydict({"block": [write_block(docs, ids)]})

    # An id takes less than 4 bytes on average, its share of the index included.
    write_rows(ordered.mapInArrow(run, "block binary"), path, "\n", max(1, file_bytes // (4 * BLOCK_IDS)))


def token_index(spark, path: str) -> DataFrame:
    """What the files under `path` hold, from their ids: doc_id, start (ids of all documents before), n_tokens, ids_crc32."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content"), strict=True):
                before = 0
                for docs, counts, ids in read_blocks(content.as_py()):
                    ends = np.cumsum(counts, dtype=np.int64)
                    checks = [zlib.crc32(ids[end - count:end].data) for end, count in zip(ends.tolist(), counts.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file.as_py()] * len(docs)), pa.array(docs), pa.array(before + ends - counts), pa.array(counts.astype(np.int64)),
                         pa.array(checks, pa.int64())], ["path", "doc_id", "place", "n_tokens", "ids_crc32"])
                    before += len(ids)

    rows = written(read_files(spark, path).mapInArrow(run, "path string, doc_id long, place long, n_tokens long, ids_crc32 long"), "token-index")
    files = rows.groupBy("path").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("n"))
    # One row per file: their number is the corpus size over the size of a file.
    order = Window.orderBy("first", F.length("path"), "path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("path", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("offset"))
    return rows.join(offsets, "path").select("doc_id", (F.col("offset") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")


def round_trip(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write the ids of all documents to files in the shared folder, and return the index of what was read back."""
    path = fresh_folder(documents.sparkSession, "tokens")
    write_tokens(documents, tokenizer, path)
    return token_index(documents.sparkSession, path)
