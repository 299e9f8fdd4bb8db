"""Documents that contain benchmark questions, also with other numbers, names or units.

Texts become templates: a number is one placeholder, a name another, and so is
a unit after a number. Runs of five template words of each question are looked
up in every document. A question is found where one stretch of the document has
75 % of its runs or more, in order, and the slots fit: a value that stands
twice in the question must have one counterpart in the document.

The capital letter that starts a sentence doesn't tell a name from a plain word.
So texts are compared twice: with such words as they are, and with a name's
placeholder for those that the questions never have in lower case.

A template of little more than placeholders would fit almost any text. Questions
with such a template, and very short ones, are looked up with their own values.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricechain.llm.store import map_batches
from pricechain.llm.words import window_hashes

WORD, NUMBER, NAME, UNIT, FIRST, LOWER = range(6)
KINDS = np.uint64(7)
UNITS = frozenset("""mm cm km metre metres meter meters mile miles inch inches foot feet yard yards
mg kg gram grams kilogram kilograms tonne tonnes ounce ounces pound pounds ml litre litres liter liters
second seconds minute minutes hour hours day days week weeks month months year years
percent degree degrees euro euros dollar dollars cent cents kmh mph watt watts volt volts""".split())
# A word brings the end of the sentence before it along, so that its capital letter can be judged.
TOKEN = re.compile(r"(?:[.!?:\n][\s\"'(]*)?[^\W\d_]+|\d+(?:[.,]\d+)*")
MOST_WORDS = 200_000
BLOCK_BYTES = 16 << 20


class _Codes(dict):
    """Token -> a hash of its lower-case form, with the kind of token in the three lowest bits."""

    def __missing__(self, token: str) -> int:
        if len(self) > MOST_WORDS:
            self.clear()
        word = token.lstrip(".!?:\n\r\t\"'( ").strip()
        if word[0].isdigit():
            kind = NUMBER
        elif word.lower() in UNITS:
            kind = UNIT
        elif word[0].isupper() and not word.isupper():
            kind = NAME if token[0].isalpha() else FIRST
        else:
            kind = LOWER if word.islower() else WORD
        code = self[token] = xxhash.xxh3_64_intdigest(word.lower().encode("utf-8")) & ~7 | kind
        return code


def coded(text: str, known: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The words of a text: a hash of each, whatever its case, and its kind."""
    tokens = TOKEN.findall("\n" + text)
    codes = np.fromiter(map(known.__getitem__, tokens), dtype=np.uint64, count=len(tokens))
    return codes & ~KINDS, codes & KINDS


def templates(values: np.ndarray, kinds: np.ndarray, ordinary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two templates of a text: capitalised words that start a sentence are plain words in the first, and names in the second unless `ordinary` has them."""
    after_number = np.zeros(len(kinds), dtype=bool)
    after_number[1:] = kinds[:-1] == NUMBER
    plain = np.where((kinds == NUMBER) | (kinds == NAME) | ((kinds == UNIT) & after_number), kinds, values)
    first = np.flatnonzero(kinds == FIRST)
    known = ordinary[np.minimum(np.searchsorted(ordinary, values[first]), len(ordinary) - 1)] == values[first]
    named = plain.copy()
    named[first[~known]] = NAME
    return plain, named


class Questions:
    """A block of benchmark questions with an index of their template runs."""

    def __init__(self, items: list[tuple[int, str]], size: int, percent: int):
        self.percent = percent
        self.ids, self.texts, self.counts = [], [], []
        self.codes = _Codes()  # a worker drops what it remembers together with the questions
        read = [(item, *coded(text, self.codes)) for item, text in items]
        # The zero keeps the array from being empty.
        self.ordinary = np.unique(np.concatenate([np.zeros(1, np.uint64), *(values[kinds == LOWER] for _, values, kinds in read)]))
        runs = defaultdict(list)
        for item, values, kinds in read:
            if not len(values):
                continue
            width = min(size, len(values))
            forms = (*templates(values, kinds, self.ordinary), values)
            for way in sorted({way if self._telling(forms[way], size) else 2 for way in (0, 1)}):
                hashes = window_hashes(forms[way], width)
                runs[way, width].append((hashes, np.full(len(hashes), len(self.ids)), np.arange(len(hashes))))
            self.ids.append(item)
            self.texts.append((forms, values))
            self.counts.append(len(values) - width + 1)
        self.index = {}
        for key, found in runs.items():
            hashes, owner, place = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(hashes, kind="stable")
            present = np.zeros(1 << 20, dtype=bool)
            present[hashes >> np.uint64(44)] = True
            self.index[key] = (hashes[order], owner[order], place[order], present)

    def _telling(self, form: np.ndarray, size: int) -> bool:
        """Whether a template has so many plain words that runs of placeholders alone can't make up the share to be found."""
        plain = np.count_nonzero(form > KINDS)
        return len(form) >= size and plain >= size - 1 and 100 * plain >= (100 - self.percent) * len(form)

    def find(self, text: str) -> Iterator[tuple[int, float, bool]]:
        """(item id, share of its runs found, whether values differ) for each question in a text."""
        values, kinds = coded(text, self.codes)
        forms = (*templates(values, kinds, self.ordinary), values)
        best: dict[int, tuple[float, bool]] = {}
        for (way, width), (keys, owner, place, present) in self.index.items():
            hashes = window_hashes(forms[way], width)
            at = np.flatnonzero(present[hashes >> np.uint64(44)])
            low, high = (np.searchsorted(keys, hashes[at], side=side) for side in ("left", "right"))
            many = high - low
            if not many.any():
                continue
            rows = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
            here, items, places = np.repeat(at, many), owner[rows], place[rows]
            hits = np.bincount(items, minlength=len(self.ids))
            for item in np.flatnonzero(hits * 100 >= self.percent * np.array(self.counts)):
                if self.counts[item] and (items == item).any():
                    own = items == item
                    found = self._aligned(item, way, width, here[own], places[own], values)
                    if found:
                        best[item] = max(found, best.get(item, found))
        for item, found in best.items():
            yield self.ids[item], *found

    def _aligned(self, item: int, way: int, width: int, here: np.ndarray, places: np.ndarray, values: np.ndarray) -> tuple[float, bool] | None:
        """The best stretch whose runs lie in the question's order, give or take a quarter of its length."""
        shift = here - places
        order = np.argsort(shift, kind="stable")
        here, places, shift = here[order], places[order], shift[order]
        ends = np.searchsorted(shift, shift + max(2, self.counts[item] // 4), side="right")
        best, seen = None, -1
        for start in np.flatnonzero(np.diff(shift, prepend=shift[0] - 1)):
            end = ends[start]
            if end == seen or 100 * (end - start) < self.percent * self.counts[item]:
                continue
            seen = end
            found = self._consistent(item, way, width, here[start:end], places[start:end], values)
            if 100 * found[0] >= self.percent * self.counts[item] and (best is None or found[0] > best[0]):
                best = found
        return best and (best[0] / self.counts[item], best[1])

    def _consistent(self, item: int, way: int, width: int, here: np.ndarray, places: np.ndarray, values: np.ndarray) -> tuple[int, bool]:
        """How many runs agree on what each value of the question became, and whether any changed."""
        forms, own = self.texts[item]
        slots = [[(int(own[p + k]), int(values[h + k])) for k in range(width) if forms[way][p + k] <= KINDS] for h, p in zip(here, places, strict=True)]
        votes: dict[int, Counter] = defaultdict(Counter)
        for pairs in slots:
            for mine, theirs in pairs:
                votes[mine][theirs] += 1
        became = {mine: count.most_common(1)[0][0] for mine, count in votes.items()}
        good = {int(p) for p, pairs in zip(places, slots, strict=True) if all(became[mine] == theirs for mine, theirs in pairs)}
        return len(good), any(mine != theirs for mine, theirs in became.items())


def question_blocks(benchmark: DataFrame, size: int, percent: int) -> Iterator[Broadcast]:
    """All questions (item_id, text) on the executors, in blocks of about BLOCK_BYTES of text."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null").distinct()
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield benchmark.sparkSession.sparkContext.broadcast(Questions([tuple(row) for row in part.collect()], size, percent))


def contaminated(documents: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Which documents contain which benchmark questions: doc_id, item_id, share of the question found, changed.

    Takes `doc_id` and `text`, and `item_id` and `text`; other columns are
    ignored. `changed` tells that numbers, names or units differ. Questions go
    to the executors in blocks of bounded size, and each block meets all
    documents. A question of fewer than `size` words is looked up as a whole, and
    only with its own numbers, names and units; so is one with hardly any other words.
    Missing texts, and texts without words, match nothing. Rows that repeat an
    id are looked at one by one.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    found = []
    for questions in question_blocks(benchmark, size, percent):

        def run(batch: pa.RecordBatch, questions: Broadcast = questions) -> pa.RecordBatch:
            rows = [(doc, *match) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                    for match in sorted(set(questions.value.find(text.as_py())), key=str)]
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.bool_()), strict=True)],
                                              ["doc_id", "item_id", "share", "changed"])

        found.append(map_batches(texts, run, "doc_id long, item_id long, share double, changed boolean"))
    return reduce(DataFrame.unionByName, found)


def without_questions(documents: DataFrame, benchmark: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """The documents that contain no benchmark question, as `contaminated` finds them. No row moves between machines."""
    place = documents.columns.index("text")
    for questions in question_blocks(benchmark, size, percent):

        def run(batch: pa.RecordBatch, questions: Broadcast = questions) -> pa.RecordBatch:
            return batch.filter(pa.array([next(questions.value.find(text.as_py() or ""), None) is None for text in batch.column(place)], pa.bool_()))

        documents = map_batches(documents, run, documents.schema)
    return documents
