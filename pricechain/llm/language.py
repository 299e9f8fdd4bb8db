"""Language identification by prediction with partial matching over bytes.

Each language has a context tree: how often a byte followed the last three, two,
one or no bytes. A byte costs the bits that its longest known context predicts
it with. Where that context never saw it, an escape is paid and the next shorter
one is asked. The language under which a text takes the fewest bits wins.

The counts are frozen after learning. So the cost of a byte depends on itself and
the three before it alone, and costs are tables that whole texts are looked up in.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricechain.llm.store import map_batches
from pricechain.llm.words import LOWER

ORDER = 3
UNKNOWN = "und"
#: The sample that languages are learned from: so many different texts of each, on average, and up to so many bytes of a text.
SAMPLE_TEXTS = 600
SAMPLE_BYTES = 100_000
SLOTS = 22


def grams(text: str) -> np.ndarray:
    """Each byte of a text with the three before it, as one number; A-Z are lower-cased. Three spaces stand before the text."""
    data = np.concatenate([np.full(ORDER, 32, np.uint8), LOWER[np.frombuffer(text.encode("utf-8"), dtype=np.uint8)]]).astype(np.uint32)
    return data[:-3] << np.uint32(24) | data[1:-2] << np.uint32(16) | data[2:-1] << np.uint32(8) | data[3:]


def _places(gram: np.ndarray) -> np.ndarray:
    return (gram * np.uint32(2654435761)) >> np.uint32(32 - SLOTS)


def has_letters(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


class Level:
    """Costs of one context length: a row of bits, one for each language, for every known (context, byte)."""

    def __init__(self, keys: np.ndarray, costs: np.ndarray):
        self.keys, self.costs = keys, costs

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each key, and whether there is one."""
        if not len(self.keys):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return at, self.keys[at] == wanted


class LanguageModel:
    """Frozen context trees of several languages. `counts`: language -> (grams, how often each occurs)."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        size = len(self.languages)
        # Below all contexts, each of the 256 bytes costs 8 bits. `levels` holds costs of known bytes, `escapes` the
        # price for leaving a context; both are zero-filled for languages that don't know the context.
        self.levels: list[Level] = []
        self.escapes: list[Level] = []
        lower: np.ndarray | None = None
        for order in range(ORDER + 1):
            mask = np.uint32((1 << 8 * (order + 1)) - 1)
            merged = [self._sum(g & mask, n) for g, n in (counts[x] for x in self.languages)]
            keys = np.unique(np.concatenate([k for k, _ in merged])) if merged else np.empty(0, np.uint32)
            contexts = np.unique(keys >> np.uint32(8))
            leave = np.zeros((len(contexts), size))
            costs = np.zeros((len(keys), size))
            for column, (known, often) in enumerate(merged):
                context, first = np.unique(known >> np.uint32(8), return_index=True)
                total = np.add.reduceat(often, first) if len(known) else often
                kinds = np.diff(np.append(first, len(known)))
                place = np.searchsorted(contexts, context)
                leave[place, column] = np.log2((total + kinds) / kinds)
                of = np.searchsorted(context, known >> np.uint32(8))
                below = self.bits(keys, order - 1)[:, column] if order else np.full(len(keys), 8.0)
                costs[:, column] = leave[np.searchsorted(contexts, keys >> np.uint32(8)), column] + below
                costs[np.searchsorted(keys, known), column] = np.log2((total + kinds)[of] / often)
            self.levels.append(Level(keys, costs))
            self.escapes.append(Level(contexts, leave))
        top = self.levels[-1]
        self.slots = np.full(1 << SLOTS, len(top.keys), dtype=np.int32)
        self.slots[_places(top.keys)] = np.arange(len(top.keys), dtype=np.int32)
        self.keys = np.append(top.keys, np.uint32(0))
        self.costs = np.append(top.costs, np.zeros((1, size)), axis=0).astype(np.float32)

    @staticmethod
    def _sum(keys: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, at = np.unique(keys, return_inverse=True)
        return keys, np.bincount(at, often, len(keys))

    def bits(self, gram: np.ndarray, order: int = ORDER) -> np.ndarray:
        """What each gram's last byte costs in each language, asking contexts of up to `order` bytes."""
        if order < 0:
            return np.full((len(gram), len(self.languages)), 8.0)
        gram = gram & np.uint32((1 << 8 * (order + 1)) - 1)
        row, known = self.levels[order].find(gram)
        out = np.empty((len(gram), len(self.languages)))
        out[known] = self.levels[order].costs[row[known]]
        rest = gram[~known]
        if len(rest):
            place, there = self.escapes[order].find(rest >> np.uint32(8))
            out[~known] = self.bits(rest, order - 1)
            out[np.flatnonzero(~known)[there]] += self.escapes[order].costs[place[there]]
        return out

    def length(self, text: str) -> np.ndarray:
        """Bits that the whole text takes in each language."""
        total = np.zeros(len(self.languages))
        data = grams(text)
        for start in range(0, len(data), 1 << 20):
            part = data[start:start + (1 << 20)]
            row = self.slots[_places(part)]
            hit = (self.keys[row] == part) & (row < len(self.keys) - 1)
            total += self.costs[row[hit]].sum(axis=0, dtype=np.float64)
            total += self.bits(part[~hit]).sum(axis=0)
        return total

    def predict(self, text: str | None) -> tuple[str, float, float | None]:
        """(language, its probability, bits per byte); UNKNOWN, 0 and none for a text without letters."""
        if not self.languages or not has_letters(text):
            return UNKNOWN, 0.0, None
        bits = self.length(text)
        best = int(bits.argmin())
        return self.languages[best], float(1 / np.exp2(np.clip(bits[best] - bits, -1000, 0)).sum()), float(bits[best] / len(text.encode("utf-8")))


def learn(labelled: DataFrame) -> LanguageModel:
    """Learns each language in `lang` from a sample of its texts (SAMPLE_TEXTS, SAMPLE_BYTES), or from all if it has fewer.

    The sample is drawn by a hash of the text, so that it doesn't depend on the
    order of rows. Copies of a text count once. Of a longer text the beginning is
    taken. Only the counts of the sample's grams reach the driver.
    """
    # A character has four bytes at most.
    start = F.when(F.octet_length("text") > SAMPLE_BYTES, F.substring("text", 1, SAMPLE_BYTES // 4)).otherwise(F.col("text"))
    labelled = labelled.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0)).select("lang", start.alias("text"))
    sizes = {row["lang"]: row["count"] for row in labelled.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    part = F.lit(0.0)
    for lang, size in sizes.items():
        part = F.when(F.col("lang") == lang, SAMPLE_TEXTS / size).otherwise(part)
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < part * (1 << 30)).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = defaultdict(list)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                texts[lang].append(grams(text))
            for lang, found in texts.items():
                gram, often = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram)), pa.array(gram.astype(np.int64)), pa.array(often)], ["lang", "gram", "n"])

    counted = sample.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    langs = np.array(counted.column("lang").to_pylist(), dtype=object)
    gram, often = (counted.column(name).to_numpy() for name in ("gram", "n"))
    return LanguageModel({lang: (gram[langs == lang].astype(np.uint32), often[langs == lang].astype(float)) for lang in set(langs.tolist())})


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds lang_pred, score (0 to 1) and bits_per_byte to the documents; columns of these names are replaced.

    Only `text` is looked at, and all of it. A text that is missing or has no
    letters is `und`, with score 0. So is every text if the model knows no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop("lang_pred", "score", "bits_per_byte")
    place = documents.columns.index("text")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shared.value.predict(text.as_py()) for text in batch.column(place)]
        for name, values, kind in zip(("lang_pred", "score", "bits_per_byte"), zip(*found, strict=True), (pa.string(), pa.float64(), pa.float64()), strict=True):
            batch = batch.append_column(name, pa.array(values, kind))
        return batch

    return map_batches(documents, run, documents.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0), "bits_per_byte": F.lit(0.0)}).schema)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with `lang` set to the language found; those that are `und` for `identify` go. Other columns stay as they are, whatever their names."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    text, lang = map(documents.columns.index, ("text", "lang"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shared.value.predict(value.as_py()) for value in batch.column(text)]
        batch = batch.set_column(lang, "lang", pa.array([name for name, _, _ in found], pa.string()))
        return batch.filter(pa.array([bits is not None for _, _, bits in found], pa.bool_()))

    return map_batches(documents, run, documents.schema)


def with_letters(documents: DataFrame) -> DataFrame:
    """The documents whose text has a letter."""
    place = documents.columns.index("text")
    return map_batches(documents, lambda batch: batch.filter(pa.array([has_letters(text.as_py()) for text in batch.column(place)], pa.bool_())), documents.schema)


def held_out(doc_id: Column) -> Column:
    """Marks a quarter of all documents, by a checksum of their id, that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict_languages(documents: DataFrame) -> DataFrame:
    """Learns from the documents that aren't held out, and predicts all: doc_id, held_out, lang_pred, score."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    model = learn(texts.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))
    return identify(texts.select("doc_id", "text"), model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
