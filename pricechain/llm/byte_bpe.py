"""Byte-level BPE: merges compiled into a lazily built transducer, and streaming decoding.

Merging the best-ranked pair again and again needs the whole piece. Yet a token
sequence is the right one exactly when every two neighbours would stay apart
if merged alone. So a piece can be read byte by byte: the last token of every
prefix is the one that ends there and stays apart from the token before it.

A state of the transducer is the run of bytes at whose start a longer token may
still begin. It leads, for each next byte, to the tokens that can end there.
States and pairs are worked out when a text first needs them. As soon as no
longer token can be under way, the tokens so far are final and leave, so none
waits for more bytes than the longest token has.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import weakref
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricechain.llm.store import map_batches

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
START = 0xFFFFFFFF
NEVER = 1 << 60
MOST_PAIRS = 400_000
MOST_PIECES = 300_000


def load_ranks(data: bytes) -> dict[bytes, int]:
    """Ranks from the content of a .tiktoken file: a base64 token and its id on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in data.splitlines() if line)}


class State(dict):
    """A transducer state: from a byte to (tokens that can end there, next state), filled when first asked."""

    __slots__ = ("machine", "tail")

    def __init__(self, machine: Transducer, tail: bytes):
        self.machine, self.tail = weakref.proxy(machine), tail  # so that both go as soon as the machine is dropped

    def __missing__(self, byte: int) -> tuple[list[tuple[int, int]], State]:
        step = self[byte] = self.machine.step(self.tail + bytes([byte]))
        return step


class Transducer(dict):
    """Encodes single pieces of text by their merge ranks. As a dict: whether the tokens (left << 32 | right) stay apart."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.begins = {token[:end] for token in ranks for end in range(1, len(token))}
        self.edges: dict[int, tuple[list, list]] = {}
        self.states: dict[bytes, State] = {}
        self.start = self.states[b""] = State(self, b"")

    def step(self, tail: bytes) -> tuple[list[tuple[int, int]], State]:
        """The tokens that end with a tail, as (length, id), and the state after it."""
        ends = [(len(tail) - at, self.ranks[tail[at:]]) for at in range(len(tail)) if tail[at:] in self.ranks]
        tail = next((tail[at:] for at in range(len(tail)) if tail[at:] in self.begins), b"")
        if tail not in self.states:
            self.states[tail] = State(self, tail)
        return ends, self.states[tail]

    def merged(self, data: bytes) -> list[list[bytes]]:
        """The parts of a short byte string after each merge of its best-ranked pair, the single bytes first."""
        parts = [data[i:i + 1] for i in range(len(data))]
        steps = [parts]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], NEVER), i) for i in range(len(parts) - 1))
            if rank == NEVER:
                break
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2:]]
            steps.append(parts)
        return steps

    def _edges(self, token: int) -> tuple[list, list]:
        """The parts at the left and the right end of a token while it is merged, each with the rank that takes it up."""
        if token not in self.edges:
            steps = self.merged(self.tokens[token])
            seen = [list(dict.fromkeys(parts[end] for parts in steps)) for end in (0, -1)]
            self.edges[token] = tuple(list(zip(x, [*(self.ranks[part] for part in x[1:]), NEVER], strict=True)) for x in seen)
        return self.edges[token]

    def __missing__(self, pair: int) -> bool:
        """Whether two neighbours come out of merging as they are: no pair across them is ever the next to merge."""
        if len(self) > MOST_PAIRS:
            self.clear()
        left, right = pair >> 32, pair & 0xFFFFFFFF
        starts = self._edges(right)[0]
        apart = starts[-1][0] == self.tokens[right]  # else merging never makes this token
        if apart and left != START:
            ends = self._edges(left)[1]
            i = j = 0
            while apart:
                (before, up), (after, on) = ends[i], starts[j]
                rank = self.ranks.get(before + after, NEVER)
                apart = rank == NEVER or rank >= up or rank > on
                if up == on == NEVER:
                    break
                if up <= on:
                    i += 1
                else:
                    j += 1
        self[pair] = apart
        return apart

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one piece; a piece that is a token itself is that token."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        out: list[int] = []
        last, sizes = [START], [0]  # of the encoding of each prefix since tokens last left
        start = state = self.start
        for byte in piece:
            ends, state = state[byte]
            for size, token in ends:
                if self[last[-size] << 32 | token]:
                    break
            last.append(token)
            sizes.append(size)
            if state is start:
                self._leave(last, sizes, out)
                last, sizes = [token], [0]
        self._leave(last, sizes, out)
        return out

    @staticmethod
    def _leave(last: list[int], sizes: list[int], out: list[int]) -> None:
        at, found = len(last) - 1, []
        while at:
            found.append(last[at])
            at -= sizes[at]
        out.extend(reversed(found))


class Encoder(dict):
    """Splits texts into pieces and remembers the ids of frequent ones: piece -> little-endian ids."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        super().__init__()
        self.machine, self.find = Transducer(ranks), regex.compile(split).findall
        self.tokens = self.machine.tokens

    def __missing__(self, piece: str) -> bytes:
        if len(self) > MOST_PIECES:
            self.clear()
        ids = array("I", self.machine.encode(piece.encode("utf-8"))).tobytes()
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.find(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))

    def stream(self, ids: bytes, tokens: int = 4096) -> Iterator[str]:
        """The text that the ids stand for, some tokens at a time."""
        return decode_stream(self.decode(ids[start:start + 4 * tokens]) for start in range(0, len(ids), 4 * tokens))


def decode_stream(chunks: Iterable[bytes]) -> Iterator[str]:
    """Text for bytes that arrive in chunks cut anywhere, characters included; malformed bytes become U+FFFD.

    A character that a chunk ends in stays in the decoder's state until its rest comes.
    """
    state = codecs.getincrementaldecoder("utf-8")("replace")
    for chunk in chunks:
        if text := state.decode(chunk):
            yield text
    if text := state.decode(b"", final=True):
        yield text


class RankFile:
    """The content of a rank file, to be broadcast. Each worker builds its encoder once, and loses it with the broadcast when it goes on to other work."""

    def __init__(self, path: str):
        self.data = Path(path).read_bytes()

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(load_ranks(self.data))


def encode_texts(documents: DataFrame, ranks: str) -> DataFrame:
    """Adds `ids`, the token ids of each text, to the columns given; an `ids` column that is there already is replaced.

    `ranks` is the local path of a .tiktoken file. A missing or empty text has no ids.
    """
    shared = documents.sparkSession.sparkContext.broadcast(RankFile(ranks))
    documents = documents.drop("ids")
    place = documents.columns.index("text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = shared.value.encoder.encode
        ids = [encode(text.as_py() or "") for text in batch.column(place)]
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
        return batch.append_column("ids", pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), dtype=np.int32)))

    return map_batches(documents, run, documents.withColumn("ids", F.array(F.lit(0))).schema)


def round_trip(documents: DataFrame, ranks: str) -> DataFrame:
    """Encodes and decodes each text: doc_id, n_tokens, and SHA-256 digests of the ids and of the decoded bytes.

    There is one row per input row, also for repeated ids. A missing or empty text has no ids. An empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(RankFile(ranks))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = shared.value.encoder
        out: list[list] = [[], [], []]
        for text in batch.column("text").to_pylist():
            ids, decoded = encoder.encode(text or ""), hashlib.sha256()
            for part in encoder.stream(ids):
                decoded.update(part.encode("utf-8"))
            for column, value in zip(out, (len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded.hexdigest()), strict=True):
                column.append(value)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, out)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run,
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
