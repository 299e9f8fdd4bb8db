"""Personal data by weak supervision: email and IP addresses, card and phone numbers.

Strict patterns find the certain cases, and these always count. Looser patterns
propose more: numbers without a country code, addresses written with "(at)".
Nobody has labelled those, so four labelers vote on every candidate: the strict
pattern, a gazetteer of words that stand near such data, the characters around
it, and its shape. Expectation-maximisation learns from all votes how reliable
each labeler is. Its verdicts train a classifier on features of the candidate,
which decides about those that only a loose pattern found.

Votes and features have few combinations. Spark counts them over all documents,
and the models are fitted to the counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricechain.llm.store import map_batches, written

KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOOSE = {
    "email": re.compile(r"\b[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}){1,4}"),
    "ip": re.compile(r"(?<![0-9A-Fa-f:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}"),
    "phone": re.compile(r"(?<![0-9.+-])\(?0?[0-9]{2,5}\)?(?:[ /-][0-9]{2,5}){2,4}(?![0-9])"),
}
# Words near such data, and words near numbers that only look like it, in English, German, French and Spanish.
NEAR = {
    "email": "mail email e-mail contact write kontakt courriel correo",
    "ip": "ip host server address adresse serveur servidor login",
    "card": "card visa mastercard credit karte kreditkarte carte tarjeta",
    "phone": "phone call tel telephone mobile fax telefon anruf appelez téléphone teléfono llame",
}
NEAR = {kind: frozenset(words.split()) for kind, words in NEAR.items()}
AGAINST = frozenset("version invoice order isbn issn total price serial licence license rechnung facture factura no nr id".split())
ENDINGS = frozenset("com org net edu gov info de fr es uk eu io".split())
HAS_DIGIT = re.compile("[0-9]")


class Candidate(NamedTuple):
    """A span (code points, end exclusive), whether a strict pattern found it, the labelers' votes, and features."""

    kind: int
    start: int
    end: int
    base: bool
    votes: list[int]
    features: list[int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Email addresses, found from their @ signs: time stays in proportion to the text."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def strict(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of all strict matches."""
    for start, end in emails(text):
        yield 0, start, end
    if not HAS_DIGIT.search(text):
        return
    for match in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in match[0].split("."))):
            yield 1, *match.span()
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield 2, *match.span()
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, match[0])) <= 15:
                yield 3, *match.span()


def _describe(text: str, kind: int, start: int, end: int, base: bool) -> Candidate:
    span = text[start:end]
    before = [word.strip(".,:;()\"'") for word in text[max(0, start - 40):start].lower().split()[-4:]]
    near = 1 if NEAR[KINDS[kind]].intersection(before) else -1 if AGAINST.intersection(before) else 0
    edges = text[start - 1:start] + text[end:end + 1]
    around = -1 if any(c.isalnum() or c in "_=/#\"'" for c in edges) else 1
    digits = sum(map(str.isdigit, span))
    groups = [len(group) for group in re.findall(r"\d+", span)]
    shape = {
        0: span.rpartition(".")[2].strip().lower() in ENDINGS,
        1: ":" in span or not any(part.startswith("0") and len(part) > 1 for part in span.split(".")),
        2: len(groups) == 1 or set(groups[:-1]) == {4},
        3: 9 <= digits <= 13 and len(groups) >= 2 and max(groups) <= 5,
    }[kind]
    features = [near, around, int(shape), min(digits, 16) // 4, min(len(groups), 5), int(span[0] in "+(0")]
    return Candidate(kind, start, end, base, [int(base), near, around, 1 if shape else -1], features)


def candidates(text: str) -> list[Candidate]:
    """All strict matches, and loose ones that touch none of them nor one another, by start and kind."""
    found = [_describe(text, kind, start, end, True) for kind, start, end in strict(text)]
    taken = sorted((c.start, c.end) for c in found)
    loose = []
    if "at)" in text or "at]" in text:
        loose += [(0, *m.span()) for m in LOOSE["email"].finditer(text)]
    if HAS_DIGIT.search(text):
        loose += [(1, *m.span()) for m in LOOSE["ip"].finditer(text)] if ":" in text else []
        loose += [(3, *m.span()) for m in LOOSE["phone"].finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    at = last = 0
    for kind, start, end in sorted(loose, key=lambda x: x[1]):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= last and (at == len(taken) or taken[at][0] >= end):
            found.append(_describe(text, kind, start, end, False))
            last = end
    return sorted(found, key=lambda c: (c.start, c.kind))


class SpanModel:
    """Decides about candidates. Fitted to counted combinations of (kind, votes, features)."""

    def __init__(self, patterns: list[tuple], rounds: int = 50):
        self.weights: dict[int, np.ndarray] = {}
        self.reliability: dict[int, np.ndarray] = {}
        for kind in {pattern[0] for pattern in patterns}:
            _, votes, features, counts = zip(*(p for p in patterns if p[0] == kind), strict=True)
            counts = np.array(counts, dtype=float)
            truth = self._agree(kind, np.array(votes), counts, rounds)
            self.weights[kind] = self._train(self.expand(np.array(features)), truth, counts)

    def _agree(self, kind: int, votes: np.ndarray, counts: np.ndarray, rounds: int) -> np.ndarray:
        """Expectation-maximisation: how likely each combination is personal data, if labelers err independently."""
        truth = np.clip(0.5 + votes.sum(axis=1) / (2 * votes.shape[1] + 1), 0.05, 0.95)
        cast = votes[:, :, None] == np.array([-1, 0, 1])
        for _ in range(rounds):
            log = []
            for weight in (counts * (1 - truth), counts * truth):
                # One imagined vote of each kind keeps every chance above zero.
                table = (cast * weight[:, None, None]).sum(axis=0) + 1
                table /= table.sum(axis=1, keepdims=True)
                log.append(np.log((weight.sum() + 1) / (counts.sum() + 2)) + (cast * np.log(table)).sum(axis=(1, 2)))
            self.reliability[kind] = table
            truth = 1 / (1 + np.exp(np.clip(log[0] - log[1], -30, 30)))
        return truth

    @staticmethod
    def expand(features: np.ndarray) -> np.ndarray:
        """One column for each value of each feature, and a constant."""
        return np.concatenate([np.ones((len(features), 1)), *(features[:, [k]] == np.arange(-1, 6) for k in range(features.shape[1]))], axis=1)

    @staticmethod
    def _train(x: np.ndarray, truth: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Logistic regression by Newton's method, lightly regularised."""
        weights = np.zeros(x.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (counts * (truth - p)) - weights
            weights += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(weights)), slope)
        return weights

    def accepts(self, kind: int, features: list[int]) -> bool:
        """Whether a candidate that only a loose pattern found is personal data."""
        return kind in self.weights and float(self.expand(np.array([features]))[0] @ self.weights[kind]) > 0

    def spans(self, found: list[Candidate]) -> list[tuple[int, int, int]]:
        """(kind, start, end) of what counts as personal data."""
        return [(c.kind, c.start, c.end) for c in found if c.base or self.accepts(c.kind, c.features)]


CANDIDATES = "array<struct<kind:int,start:int,end:int,base:boolean,votes:array<int>,features:array<int>>>"
_ARROW = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_()),
                             ("votes", pa.list_(pa.int32())), ("features", pa.list_(pa.int32()))]))


def find_candidates(documents: DataFrame) -> DataFrame:
    """The candidates in each text: doc_id and found. A missing or empty text has none."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[c._asdict() for c in candidates(text.as_py() or "")] for text in batch.column(1)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, _ARROW)], ["doc_id", "found"])

    return map_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, f"doc_id long, found {CANDIDATES}")


def fit(found: DataFrame) -> SpanModel:
    """Fits the model to the candidates of all documents. The driver gets one row per combination: some thousands at most."""
    patterns = (found.select(F.explode("found").alias("c")).groupBy("c.kind", "c.votes", "c.features").agg(F.count("*").alias("n"))
                .orderBy("kind", "votes", "features").collect())
    return SpanModel([tuple(row) for row in patterns])


def personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every document: doc_id, base (strict matches) and spans (all), arrays of (kind, start, end).

    Places are counted in code points, ends exclusive; arrays are ordered by
    start, then kind as in KINDS. Takes `doc_id` and `text`; there is one row per
    input row, also for repeated or missing ids.
    """
    found = written(find_candidates(documents), "candidates")
    model = documents.sparkSession.sparkContext.broadcast(fit(found))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        base, spans = [], []
        for row in batch.column("found").to_pylist():
            own = [Candidate(**c) for c in row]
            for out, chosen in ((base, [(c.kind, c.start, c.end) for c in own if c.base]), (spans, model.value.spans(own))):
                out.append([{"kind": KINDS[k], "start": s, "end": e} for k, s, e in chosen])
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(base, kind), pa.array(spans, kind)], ["doc_id", "base", "spans"])

    span = "array<struct<kind:string,start:int,end:int>>"
    return map_batches(found, run, f"doc_id long, base {span}, spans {span}")


def redact(documents: DataFrame) -> DataFrame:
    """The documents with each piece of personal data replaced by its kind, as in <EMAIL>.

    Overlapping spans become one, named after the first. Columns stay as they
    are, `n_chars` too if there is one, but for the text; a missing text stays missing.
    """
    model = documents.sparkSession.sparkContext.broadcast(fit(find_candidates(documents)))
    place = documents.columns.index("text")

    def clean(text: str | None) -> str | None:
        parts, done = [], 0
        for kind, start, end in model.value.spans(candidates(text or "")):
            if start >= done:
                parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
            done = max(done, end)
        return "".join(parts) + text[done:] if parts else text

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.set_column(place, "text", pa.array([clean(text.as_py()) for text in batch.column(place)], pa.string()))

    return map_batches(documents, run, documents.schema)


def summary(documents: DataFrame) -> DataFrame:
    """Counts of strict matches by kind, a digest of them, and all spans as text (kind:start:end, joined by commas)."""
    found = personal_data(documents)
    text = {name: F.array_join(F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
            for name in ("base", "spans")}
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(text["base"], 256).alias("base_sha256"), text["spans"].alias("spans"))
