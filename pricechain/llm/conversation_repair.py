"""The cheapest repair of conversations whose turns are out of order, doubled, cut off or missing.

A conversation should be an optional system turn, then user and assistant in
turn. Four edits lead there: keep a row, give it another role, delete it, or
insert an empty one. Each way of editing is a path through a graph whose nodes
say how many rows are done and what stands last, and has one whole number as its
weight. The number's high digits are the cost. Below them every row has digits of
its own for the letters of its edits, zeros at the end. So the smallest number is
the cheapest way, and of several the one whose letters come first: adding and
taking the minimum decides everything.

Long conversations are cut into pieces that are solved apart, for every node they
may be entered at. A piece then counts as one row whose "letter" is the rank of
its way among the others. So no task holds more of a conversation than one piece
of it, or a few numbers for each piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricechain.llm.store import map_batches, written

#: Rows of a piece, as a power of two.
PIECE = 12
CUT_OFF = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"

# What stands last: nothing, the system's turn, the user's, the assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
KINDS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# Letters of the edits, in the order of their codes.
LETTERS = ("", "D", "I", "K", "R")
DELETE, INSERT, KEEP, REROLE = range(1, 5)
REROLE_COST, DELETE_COST, INSERT_COST = 2, 3, 2
DIGITS = 6  # bits for the two letters that a row can have
ENDINGS = {START: (0, 0), ASSISTANT: (0, 0), USER: (INSERT_COST, INSERT << 3), SYSTEM: (2 * INSERT_COST, INSERT << 3 | INSERT)}


def code(role: Column, must_go: Column, cut_off: Column) -> Column:
    """All that the repair needs to know about a row: its role's initial (3 bits), and whether it must be deleted or is cut off."""
    initial = F.substring(role, 1, 1)
    kind = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(START)
    return (kind * 4 + F.when(must_go, 2).when(cut_off, 1).otherwise(0)).cast("int")


@lru_cache(maxsize=None)
def edits(row: int, last: int) -> list[tuple[int, int, int]]:
    """What can be done with a row: (what stands last then, cost, letters). A second insertion in one place, or one before a deletion, is never cheaper."""
    kind, must_go, extra = row >> 2, row & 2, row & 1
    out = [(last, DELETE_COST, DELETE << 3)]
    if must_go:
        return out
    if kind == SYSTEM and last == START:
        out.append((SYSTEM, extra, KEEP << 3))
    after = FOLLOWS[last]
    for before, cost, place, letters in ((last, 0, 3, 0), (after, INSERT_COST, 0, INSERT << 3)):
        new = FOLLOWS[before]
        out.append((new, cost + extra, letters | KEEP << place) if kind == new else (new, cost + extra + REROLE_COST, letters | REROLE << place))
    return out


def shortest(steps: list[list[list[tuple[int, int, int]]]], enter: int, digits: int) -> dict[int, int]:
    """The least weight with which each node is reached from `enter`. `steps` has, for each row, the edges from each node."""
    best = {enter: 0}
    top = digits * len(steps)
    for number, edges in enumerate(steps, 1):
        place, found = top - digits * number, {}
        for node, weight in best.items():
            for new, cost, own in edges[node]:
                total = weight + (cost << top) + (own << place)
                if new not in found or total < found[new]:
                    found[new] = total
        best = found
    return best


def solve(rows: bytes) -> list[tuple[int, int, int, int]]:
    """All ways through a piece: (enter, leave, cost, letters)."""
    steps = [[edits(row, last) for last in range(4)] for row in rows]
    top = DIGITS * len(rows)
    return [(enter, leave, weight >> top, weight & ((1 << top) - 1)) for enter in range(4) for leave, weight in shortest(steps, enter, DIGITS).items()]


_solve_short = lru_cache(maxsize=50_000)(solve)


def ways(rows: bytes) -> list[tuple[int, int, int, int]]:
    """As `solve`; short conversations look alike often enough to be remembered."""
    return _solve_short(rows) if len(rows) <= 12 else solve(rows)


def ranked(found: list[tuple[int, int, int, int]]) -> dict[tuple[int, int], tuple[int, int, int]]:
    """(enter, rank of the letters among all ways) -> (leave, cost, letters)."""
    rank = {letters: place for place, letters in enumerate(sorted({way[3] for way in found}))}
    return {(enter, rank[letters]): (leave, cost, letters) for enter, leave, cost, letters in found}


def chain(pieces: list[list[tuple[int, int, int, int]]]) -> list[tuple[int, int]]:
    """Which way the cheapest repair takes through each piece of a conversation: (enter, rank). `pieces` has (enter, rank, leave, cost) of all ways."""
    steps: list[list[list[tuple[int, int, int]]]] = []
    for piece in pieces:
        steps.append([[(leave, cost, rank) for enter, rank, leave, cost in piece if enter == last] for last in range(4)])
    steps.append([[(START, *ENDINGS[last])] for last in range(4)])  # what the end needs
    weight = shortest(steps, START, 5)[START]
    out, last = [], START
    for number, edges in enumerate(steps[:-1], 1):
        rank = weight >> 5 * (len(steps) - number) & 31
        out.append((last, rank))
        last = next(leave for leave, _, own in edges[last] if own == rank)
    return out


def spelled(rows: bytes, enter: int, letters: int, ends: bool) -> Iterator[tuple[int, int, str, str | None]]:
    """The edits of a piece in order: (number of the row, 0 before it, 1 for itself or 2 after it, letter, new role)."""
    last = enter
    for number, row in enumerate(rows):
        own = letters >> DIGITS * (len(rows) - 1 - number) & 63
        if own >> 3 == INSERT:
            last = FOLLOWS[last]
            yield number, 0, "I", ROLES[last]
        action = own & 7 or own >> 3
        if action != DELETE:
            last = row >> 2 if action == KEEP else FOLLOWS[last]
        yield number, 1, LETTERS[action], ROLES[last] if action == REROLE else None
    while ends and last not in (START, ASSISTANT):
        last = FOLLOWS[last]
        yield len(rows) - 1, 2, "I", ROLES[last]


def in_order(conversations: DataFrame) -> DataFrame:
    """Equal rows as one, with their fault and place: conv_id, turn, role, text, copies, fault, at (rises through each conversation)."""
    turn = F.coalesce("turn", F.lit(-(1 << 63)))
    rows = (conversations.where("conv_id is not null")
            .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
            .groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("same", F.sha2(F.concat("role", F.lit("\n"), "text"), 256)))
    # Written first, so that a join with a very common text can be split.
    rows = written(rows, "turns")
    again = written(rows.groupBy("conv_id", "same").agg(F.min(turn).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "said-again")
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(turn > F.col("first"), "duplicate")
             .when(F.col("text").rlike(CUT_OFF), "truncated"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role"]
    return written(rows.join(again, ["conv_id", "same"], "left").withColumn("fault", fault).drop("same", "first")
                   .repartitionByRange(*order, F.substring("text", 1, 40)).sortWithinPartitions(*order, "text")
                   .withColumn("at", F.monotonically_increasing_id()), "turns-in-order")


def repair(conversations: DataFrame, piece: int = PIECE) -> DataFrame:
    """How to repair each conversation most cheaply: one row per edit, ordered by place.

    Takes conv_id, turn, role and text. Returns conv_id, place, edit (Keep,
    Rerole, Delete, Insert), cost, fault, turn, was (the role before), role, text.
    All rows but the deleted ones are the repaired conversation.

    Rows without text, and those that repeat the role and text of an earlier row,
    must go; one that is kept without ending in . ! or ? costs 1. Rows are ordered
    by turn, missing ones first, then by role and text. A missing role or text
    is empty. Rows without a conv_id are in no conversation and are left out.
    """
    rows = in_order(conversations)
    must_go = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))
    coded = F.struct("at", code(F.col("role"), must_go, F.coalesce(F.col("fault") == "truncated", F.lit(False))).alias("code"))
    pieces = rows.groupBy("conv_id", F.shiftright("at", piece).alias("piece")).agg(F.sort_array(F.collect_list(coded)).alias("rows"))
    pieces = written(pieces.select("conv_id", "piece", "rows.at", "rows.code"), "pieces")

    def find(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[{"enter": enter, "rank": rank, "leave": leave, "cost": cost} for (enter, rank), (leave, cost, _) in ranked(ways(bytes(codes))).items()]
                 for codes in batch.column(2).to_pylist()]
        kind = pa.list_(pa.struct([("enter", pa.int64()), ("rank", pa.int64()), ("leave", pa.int64()), ("cost", pa.int64())]))
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, kind)], ["conv_id", "piece", "ways"])

    found = map_batches(pieces.select("conv_id", "piece", "code"), find,
                        "conv_id long, piece long, ways array<struct<enter:long,rank:long,leave:long,cost:long>>")
    chains = found.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "ways"))).alias("pieces"))

    def choose(batch: pa.RecordBatch) -> pa.RecordBatch:
        out: list[tuple] = []
        for conversation, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            chosen = chain([[(way["enter"], way["rank"], way["leave"], way["cost"]) for way in part["ways"]] for part in parts])
            out += [(conversation, part["piece"], *way, part is parts[-1]) for part, way in zip(parts, chosen, strict=True)]
        names = ["conv_id", "piece", "enter", "rank", "ends"]
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*out, strict=True)], names)

    chosen = written(map_batches(chains, choose, "conv_id long, piece long, enter long, rank long, ends boolean"), "chosen")

    def spell(batch: pa.RecordBatch) -> pa.RecordBatch:
        out: list[tuple] = []
        for ats, codes, enter, rank, ends in zip(*(batch.column(name).to_pylist() for name in ("at", "code", "enter", "rank", "ends")), strict=True):
            letters = ranked(ways(bytes(codes)))[enter, rank][2]
            out += [(ats[number], part, letter, role) for number, part, letter, role in spelled(bytes(codes), enter, letters, ends)]
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), kinds, strict=True)], ["at", "part", "edit", "new_role"])

    steps = map_batches(pieces.join(chosen, ["conv_id", "piece"]).select("at", "code", "enter", "rank", "ends"), spell, "at long, part long, edit string, new_role string")
    own, inserted = F.col("part") == 1, F.col("part") != 1
    first = F.col("copy") == 0
    edit = F.when(first, F.col("edit")).otherwise("D")
    fault = F.when(own, F.when(first, F.col("fault")).otherwise(F.when(F.col("fault") == "blank", "blank").otherwise("duplicate")))
    cost = (F.when(inserted, INSERT_COST).when(edit == "D", DELETE_COST)
            .otherwise(F.when(edit == "R", REROLE_COST).otherwise(0) + F.when(fault == "truncated", 1).otherwise(0)))
    # Copies of a row follow it, and all go.
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.when(own, F.col("copies") - 1).otherwise(0)))
    return steps.join(rows, "at").withColumn("copy", copies).select(
        "conv_id", F.struct("at", "part", "copy").alias("place"), edit.alias("edit"), cost.cast("long").alias("cost"), fault.alias("fault"),
        F.when(own, F.col("turn")).alias("turn"), F.when(own, F.col("role")).alias("was"), F.coalesce("new_role", "role").alias("role"),
        F.when(own, F.col("text")).otherwise("").alias("text"))


class _Summary:
    """Adds up one conversation's edits as they pass."""

    def __init__(self, conversation: int):
        self.conversation = conversation
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.turns = 0
        self.first = self.turn = self.initial = None
        self.letters: list[str] = []
        self.text, self.empty = hashlib.sha256(), True

    def add(self, edit: str, cost: int, fault: str | None, turn: int | None, was: str | None, role: str, text: str | None) -> None:
        self.letters.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != "I":
            self.illegal += self.initial is not None and self.initial + was[:1] not in ("su", "ua", "au")
            self.initial = was[:1]
            if turn is not None and turn != self.turn:
                self.turns += 1
                self.turn, self.first = turn, turn if self.first is None else self.first
        if edit != "D":
            self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.text.hexdigest()


SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


def summary(conversations: DataFrame, piece: int = PIECE) -> DataFrame:
    """One row per conversation: gaps in its turns, its faults, and what the repair costs and does.

    `audit` has the edits' letters in order, and the digest is of the repaired
    rows. A digest needs all rows in order, so a conversation's rows stream past one
    task, which keeps one of them at a time and the letters so far.
    """
    edits_made = repair(conversations, piece).withColumn("text", F.when(F.col("edit") != "D", F.col("text")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, now = [], None
        names = [field.split()[0] for field in SUMMARY.split(", ")]
        for batch in batches:
            for conversation, *edit in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if now is None or now.conversation != conversation:
                    if now is not None:
                        done.append(now.row())
                    now = _Summary(conversation)
                now.add(*edit)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done, strict=True)], names)
                done = []
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in now.row()], names)

    return (edits_made.repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .select("conv_id", "edit", "cost", "fault", "turn", "was", "role", "text").mapInArrow(run, SUMMARY))
