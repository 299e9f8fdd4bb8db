"""Fill-in-the-middle training texts: a document is cut in two places, and its middle is asked for last.

Cuts lie between code points, while texts arrive as bytes. A rolling hash splits
each text into chunks at places that depend on the 32 bytes before them alone, so
a passage that many documents share gives the same chunks in all of them. A
worker remembers each chunk with a summary: how many code points begin in it.
Bytes at its start that end a character of the chunk before don't count, so the
summaries of neighbours add up, wherever a character is split. The sums give a
document's length, and the chunk that a cut falls into; only that one is searched.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricechain.llm.store import map_batches
from pricechain.llm.words import mix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Shares of all documents, in percent: those that are rearranged, and of them those whose suffix comes first.
REARRANGED, SUFFIX_FIRST = 90, 20

_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
_REACH = 32  # bytes that a hash depends on
_CUT = np.uint32(1 << 22)  # one place in 1024 has a smaller hash
_PART = 1 << 20
MOST_CHUNK = 1 << 14
MOST_REMEMBERED = 24 << 20


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of some bytes end. No chunk is longer than MOST_CHUNK."""
    ends, last = [], 0
    for start in range(0, len(data), _PART):
        before = min(start, _REACH - 1)
        rolling = _GEAR[data[start - before:start + _PART]]
        for step in (1, 2, 4, 8, 16):
            rolling[step:] += rolling[:-step] << np.uint32(step)
        for end in (np.flatnonzero(rolling[before:] < _CUT) + start + 1).tolist():
            ends.extend(range(last + MOST_CHUNK, end, MOST_CHUNK))
            ends.append(end)
            last = end
    if last < len(data):
        ends.extend(range(last + MOST_CHUNK, len(data), MOST_CHUNK))
        ends.append(len(data))
    return ends


def _begins(data: bytes) -> np.ndarray:
    """Which bytes of UTF-8 begin a code point."""
    return np.frombuffer(data, dtype=np.int8) > -65


class Summaries(dict):
    """Chunk -> how many code points begin in it. A chunk is known again by all of its bytes."""

    def __init__(self):
        super().__init__()
        self.size = 0

    def __missing__(self, chunk: bytes) -> int:
        self.size += len(chunk) + 200
        if self.size > MOST_REMEMBERED:
            self.clear()
            self.size = len(chunk)
        count = self[chunk] = int(np.count_nonzero(_begins(chunk)))
        return count


class Text:
    """A text as chunks, with its length and the byte places of its code points."""

    def __init__(self, data: bytes, summaries: Summaries):
        self.data = data
        self.ends = chunk_ends(np.frombuffer(data, dtype=np.uint8))
        self.starts = [0, *self.ends[:-1]]
        self.before = np.cumsum([0, *(summaries[data[start:end]] for start, end in zip(self.starts, self.ends, strict=False))])
        self.count = int(self.before[-1])

    def place(self, number: int) -> int:
        """The byte at which the code point of that number begins, counted from 0; the end for the one after the last."""
        if number >= self.count:
            return len(self.data)
        chunk = int(np.searchsorted(self.before, number, side="right")) - 1
        start = self.starts[chunk]
        return start + int(np.flatnonzero(_begins(self.data[start:self.ends[chunk]]))[number - int(self.before[chunk])])


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers that depend on a document's id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at:at + 4], "big") for at in range(0, 16, 4)]


def rearrange(doc_id: int | None, data: bytes, summaries: Summaries, seed: int) -> tuple[int, str, int | None, int | None, bytes]:
    """(code points, form, those of the prefix, those of the middle, output) of one text."""
    text = Text(data, summaries)
    one, other, chance, order = draws(doc_id, seed)
    if not data or chance % 100 >= REARRANGED or any(mark.encode() in data for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text.count, "plain", None, None, data
    first, second = sorted((one % (text.count + 1), other % (text.count + 1)))
    left, right = text.place(first), text.place(second)
    prefix, suffix = PREFIX.encode() + data[:left], SUFFIX.encode() + data[right:]
    form, parts = ("spm", (suffix, prefix)) if order % 100 < SUFFIX_FIRST else ("psm", (prefix, suffix))
    return text.count, form, first, second - first, b"".join((*parts, MIDDLE.encode(), data[left:right]))


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """Each document as a training text: doc_id, n (its code points), form, prefix_chars, middle_chars, output.

    Takes `doc_id` and `text`. Both cuts are drawn from the document's id. `form`
    is `psm` (prefix, suffix, middle), `spm` (suffix first) or `plain`: a tenth of
    all texts, empty or missing ones, and those that hold one of the marks stay as
    they are, without cuts. There is one row per input row: rows that repeat an
    id and a text are rearranged alike, and those without an id as if it were empty.
    """
    summaries = documents.sparkSession.sparkContext.broadcast(Summaries())  # each worker fills its own copy

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [rearrange(doc, text.as_py() or b"", summaries.value, seed) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)]
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), kinds, strict=True))],
                                          ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")), run,
                       "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(form: Column, output: Column) -> Column:
    """The text that an output was made from."""

    def parts(first: str, second: str) -> tuple[Column, Column, Column]:
        body = F.substring(output, len(first) + 1, 1 << 30)
        one = F.substring_index(body, second, 1)
        rest = body.substr(F.length(one) + len(second) + 1, F.lit(1 << 30))
        other = F.substring_index(rest, MIDDLE, 1)
        return one, other, rest.substr(F.length(other) + len(MIDDLE) + 1, F.lit(1 << 30))

    prefix, suffix, middle = parts(PREFIX, SUFFIX)
    suffix_first, prefix_second, middle_last = parts(SUFFIX, PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(prefix_second, middle_last, suffix_first)).otherwise(output))


def round_trip(documents: DataFrame) -> DataFrame:
    """Where each document is cut, with digests of its training text and of what that is turned back into."""
    return fill_in_middle(documents).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"))
