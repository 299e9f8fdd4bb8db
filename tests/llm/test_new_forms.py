"""Fill-in-the-middle texts, shards and repaired conversations against plain Python."""

import hashlib
import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from pricechain.llm import conversation_repair, fill_in_middle, sharding

ODD_TEXTS = [None, "", "a", "é", "日本語 🙂🙂 ñ" * 3, "has a <S> mark", "<P", "x<" * 40, "a" * 100_000, "🙂é日a" * 30_000, "\x00\n "]


def _rearranged(doc, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc}".encode()).hexdigest()
    one, other, chance, order = (int(digest[at:at + 8], 16) for at in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or chance % 100 >= 90:
        return len(text), "plain", None, None, text
    left, right = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    first, middle, last = text[:left], text[left:right], text[right:]
    if order % 100 < 20:
        return len(text), "spm", left, right - left, f"<S>{last}<P>{first}<M>{middle}"
    return len(text), "psm", left, right - left, f"<P>{first}<S>{last}<M>{middle}"


def test_middles_are_moved_and_put_back(table):
    draw = random.Random(4)
    shared = "".join(draw.choices("abc é日🙂\n", k=5000))
    texts = ODD_TEXTS + [shared[draw.randrange(900):draw.randrange(1000, 5000)] for _ in range(200)]
    docs = table(list(enumerate(texts)), "doc_id long, text string")
    got = fill_in_middle.fill_in_middle(docs).withColumn("back", fill_in_middle.restored(F.col("form"), F.col("output"))).collect()
    assert {row.doc_id: tuple(row)[1:6] for row in got} == {doc: _rearranged(doc, text) for doc, text in enumerate(texts)}
    assert all(row.back == (texts[row.doc_id] or "") for row in got)
    assert {row.form for row in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.round_trip(docs.limit(0)).count() == 0


def test_chunks_of_a_shared_passage_are_the_same_everywhere():
    passage = random.Random(1).randbytes(200_000)
    whole = {passage[start:end] for start, end in _chunks(passage)}
    moved = b"another beginning" + passage
    assert len(whole - {moved[start:end] for start, end in _chunks(moved)}) <= 2
    assert max(end - start for start, end in _chunks(b"a" * 3_000_000)) <= fill_in_middle.MOST_CHUNK


def _chunks(data):
    ends = fill_in_middle.chunk_ends(fill_in_middle.np.frombuffer(data, dtype="u1"))
    assert ends[-1] == len(data)
    return list(zip([0, *ends], ends, strict=False))


def test_shards_are_equal_and_gapless(table):
    draw = random.Random(2)
    rows = [(doc, "é" * draw.randrange(60)) for doc in range(4000)] + [(None, "same")] * 3 + [(7, None), (7, "x"), (8, None)]
    got = sharding.shard_documents(table(rows, "doc_id long, text string"), 8).collect()
    assert len(got) == len(rows)
    sizes = [sum(row.size for row in got if row.shard == shard) for shard in range(8)]
    assert max(sizes) - min(sizes) <= 150 and sum(sizes) == sum(len((text or "").encode()) + 1 for _, text in rows)
    for shard in range(8):
        slots = sorted(row.slot for row in got if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(table([], "doc_id long, text string")).count() == 0


def test_a_changed_map_moves_few_slots_and_keeps_old_versions(spark, table, tmp_path):
    docs = table([(doc, "x" * (doc % 50)) for doc in range(5000)], "doc_id long, text string")
    sizes = sharding.slot_sizes(sharding.sized(docs))
    sharding.save_map(sharding.slot_map(sizes, 4), str(tmp_path / "map"))
    old = sharding.load_map(spark, str(tmp_path / "map"), 1)
    assert sharding.save_map(sharding.slot_map(sizes, 5, old), str(tmp_path / "map")) == 2
    before, after = ({row.virtual_slot: row for row in sharding.load_map(spark, str(tmp_path / "map"), version).collect()} for version in (1, 2))
    moved = sum(after[slot].bytes for slot in before if before[slot].shard != after[slot].shard)
    total = sum(row.bytes for row in after.values())
    assert all(after[slot].shard == 4 for slot in before if before[slot].shard != after[slot].shard and after[slot].bytes > 100)
    assert moved <= 0.21 * total
    loads = [sum(row.bytes for row in after.values() if row.shard == shard) for shard in range(5)]
    assert max(loads) <= 1.02 * total / 5
    sharding.write_shards(docs, old, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert stored.count() == 5000 and stored.select("shard").distinct().count() == 4


def _cheapest(rows):
    """(cost, letters, repaired) by trying all edits in all places. `rows`: (role, text, must go, cut off)."""

    @lru_cache(maxsize=None)
    def best(at, last, inserts=3):
        """An endless run of insertions is never cheapest, so three in one place are enough to try."""
        found = [(0, "", ())] if at == len(rows) and last in ("", "a") else [(1000, "", ())]
        following = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[following]
        if inserts:
            cost, letters, rest = best(at, following, inserts - 1)
            found.append((cost + 2, "I" + letters, ((name, ""), *rest)))
        if at < len(rows):
            role, text, must_go, cut_off = rows[at]
            cost, letters, rest = best(at + 1, last)
            found.append((cost + 3, "D" + letters, rest))
            if not must_go:
                if role[:1] == following or (role[:1] == "s" and last == ""):
                    cost, letters, rest = best(at + 1, role[:1])
                    found.append((cost + cut_off, "K" + letters, ((role, text), *rest)))
                cost, letters, rest = best(at + 1, following)
                found.append((cost + cut_off + 2, "R" + letters, ((name, text), *rest)))
        return min(found)

    return best(0, "")


@pytest.mark.parametrize("piece", [1, 12])
def test_repairs_are_the_cheapest(table, piece):
    draw = random.Random(piece)
    # Made-up turns with made-up faults.
    texts, roles = ["Hello there.", "What now?", "Cut off", "Yes.", "No!", "", " \n", None, "Again. "], ["user", "assistant", "user", "assistant", "system", "tool", None]
    rows = [(conv, draw.choice([None, turn, turn]), draw.choice(roles), draw.choice(texts)) for conv in range(150) for turn in range(draw.randrange(1, 9))]
    rows += [(500, turn, ["user", "assistant"][turn % 2], f"Text {turn}.") for turn in range(40)] + [(None, 1, "user", "x")]
    got = {row.conv_id: row for row in conversation_repair.summary(table(rows, "conv_id long, turn long, role string, text string"), piece).collect()}
    assert set(got) == {row[0] for row in rows} - {None}
    for conv, row in got.items():
        own = sorted(((turn, role or "", text or "") for c, turn, role, text in rows if c == conv), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        seen, judged, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, role, text in own:
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "truncated" if text.strip()[-1] not in ".!?" else None
            seen.add((role, text))
            judged.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
            if fault:
                faults[fault] += 1
        cost, letters, repaired = _cheapest(tuple(judged))
        turns = {turn for turn, _, _ in own} - {None}
        assert (row.cost, row.audit) == (cost, letters)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest()
        assert {name: row[name] for name in faults} == faults
        assert row.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:], strict=False))


def test_no_conversations(table):
    assert conversation_repair.summary(table([], "conv_id long, turn long, role string, text string")).count() == 0
