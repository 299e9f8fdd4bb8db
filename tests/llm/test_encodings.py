"""Token files, web archives, BPE and chat formatting: exact round trips, and the tokenizer libraries as judges."""

import hashlib
import random
import zlib
from array import array

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricechain.llm import byte_bpe, token_files, warc
from pricechain.llm.chat import format_conversations, paths

TEXTS = [None, "", "   ", "L'été, I'll go!  \n\n 12 3.5", "日本語 🙂🙂 ñ", "a" * 3000, "x\x1cy <|endoftext|>", "ΣΑΣ ß İi Thwhesou, thwhesou.", " " * 50 + "z"]


def test_packing_is_reversible():
    draw = np.random.default_rng(3)
    for count in (0, 1, 61, 5000):
        ids = (2 ** (draw.random(count) * draw.choice([2, 15, 21, 32], count))).astype(np.uint32)
        words, escapes = token_files.pack(ids)
        assert (token_files.unpack(words, escapes, count) == ids).all()


def test_token_files_hold_the_librarys_ids_in_order(table, tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    encode = Tokenizer.from_file(path).encode
    rows = [(100 - number, text) for number, text in enumerate(TEXTS)]
    expected, start = [], 0
    for doc, text in sorted(rows):
        ids = array("I", [*encode(text or "", add_special_tokens=False).ids, 1])
        expected.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.round_trip(table(rows, "doc_id long, text string"), path).collect())) == expected


def test_token_files_stay_small_and_in_order(spark, table, tokenizers, tmp_path):
    rows = [(doc, "the cat " * 40_000) for doc in (7, 3, 5, 3)]
    token_files.write_tokens(table(rows, "doc_id long, text string").coalesce(1), f"{tokenizers}/word_bpe_49k.json", f"{tmp_path}/tokens", file_bytes=1 << 18)
    files = list((tmp_path / "tokens").glob("part-*"))
    assert len(files) == 4 and all(file.stat().st_size <= 1 << 18 for file in files)
    got = sorted((r.start, r.doc_id, r.n_tokens) for r in token_files.token_index(spark, f"{tmp_path}/tokens").collect())
    assert got == [(80_001 * place, doc, 80_001) for place, doc in enumerate((3, 3, 5, 7))]


def test_marks_that_normalising_splits_off_stay_with_punctuation(tokenizers):
    path = f"{tokenizers}/word_bpe_49k.json"
    with open(path, encoding="utf-8") as file:
        encoder = token_files.ChunkEncoder(file.read())
    judge, draw = Tokenizer.from_file(path), random.Random(8)
    for text in ["BELEDİYESİ,", "क़,", "ΣΑΣ."] + ["".join(draw.choices("İIıiaçŞ\u0307\u0301क़ΣÅ.,!' ", k=draw.randrange(1, 12))) for _ in range(5000)]:
        assert encoder.encode(text).tolist() == judge.encode(text, add_special_tokens=False).ids, text


def test_bpe_equals_the_library_and_decodes(table, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.tiktoken"
    with open(path, "rb") as file:
        ranks = byte_bpe.load_ranks(file.read())
    judge = tiktoken.Encoding("judge", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder, draw = byte_bpe.Encoder(ranks), random.Random(5)
    texts = TEXTS[1:] + ["".join(draw.choices("abethin  'sé9\n.", k=draw.randrange(80))) for _ in range(2000)]
    for text in texts:
        ids = encoder.encode(text)
        assert ids == array("I", judge.encode_ordinary(text)).tobytes()
        assert encoder.decode(ids) == text.encode("utf-8")
        assert "".join(encoder.stream(ids, 1)) == text
    rows = byte_bpe.round_trip(table(list(enumerate(TEXTS)), "doc_id long, text string"), path).collect()
    assert all(r.decoded_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest() for r in rows)
    assert {r.doc_id: len(r.ids) for r in byte_bpe.encode_texts(table([(1, None), (2, "a")], "doc_id long, text string"), path).collect()} == {1: 0, 2: 1}


def test_streamed_bytes_decode_wherever_they_are_cut():
    data = "aé日🙂ñ".encode()
    for cut in range(len(data)):
        for other in range(cut, len(data)):
            assert "".join(byte_bpe.decode_stream([data[:cut], data[cut:other], data[other:]])) == data.decode()
    assert "".join(byte_bpe.decode_stream([b"a\xe6\x97"])) == "a�"


def test_archives_give_back_every_page(table):
    long, short = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 40, "<p>short</p>"
    pages = [(5, "http://a b\n", long), (2, None, long), (9, "http://c", long), (1, "u", short), (3, "u", short), (4, "u", None), (4, "u", None), (6, "u", "x" * 200)]
    expected = []
    for page, _, html in pages:
        data = (html or "").encode()
        revisit = html == long and page != 2
        expected.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", 2 if revisit else None))
    assert sorted(map(str, map(tuple, warc.round_trip(table(pages, "page_id long, url string, html string")).collect()))) == sorted(map(str, expected))


def test_archives_stay_small(spark, table, tmp_path):
    draw = random.Random(4)
    pages = table([(page, "u", draw.randbytes(2000).hex()) for page in range(500)], "page_id long, url string, html string")
    warc.write_captures(pages.coalesce(1), f"{tmp_path}/archives", file_bytes=300_000)
    files = list((tmp_path / "archives").glob("part-*"))
    assert len(files) >= 4 and all(file.stat().st_size <= 600_000 for file in files)
    records = warc.read_records(spark, f"{tmp_path}/archives", payloads=False)
    assert records.count() == 1500 and records.where("payload is not null").isEmpty()
    assert warc.captures(records).where("request is not null and metadata is not null").count() == 500


def test_captures_are_put_together_across_files(spark, table, tmp_path):
    pages = table([(1, "http://a", "<p>one</p>"), (2, "http://b", "<p>two</p>")], "page_id long, url string, html string")
    warc.write_captures(pages, f"{tmp_path}/archives")
    records = warc.read_records(spark, f"{tmp_path}/archives")
    apart = records.withColumn("path", F.concat("path", "record_type"))
    assert all(r.request and r.metadata for r in warc.captures(apart).collect())
    assert warc.captures(apart).count() == 2


def test_conversations_are_restored(table):
    # Made-up turns that look like the marks of chat templates.
    turns = [(1, 2, "assistant", "<|end|> <\\|x [INST]"), (1, 1, "user", "</s>\\[/INST]<<SYS>>"), (1, 3, None, None), (2, 1, "assistant", ""), (None, 1, "user", "x")]
    got = {r.conv_id: r for r in format_conversations(table(turns, "conv_id long, turn long, role string, text string")).collect()}
    text = "user\n</s>\\[/INST]<<SYS>>\nassistant\n<|end|> <\\|x [INST]\n\n\n"
    assert set(got) == {1, 2}
    assert (got[1].n_turns, got[1].turns_sha256) == (3, hashlib.sha256(text.encode()).hexdigest())
    trained = "<|end|> <\\|x [INST]"
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_best_way_through_a_reply_tree(table):
    #  1 - 2 - 4, 1 - 3 - 5 - 6; 7 and 8 reply to one another, and 9 to them
    tree = [(1, 1, None, 0.0), (1, 2, 1, 9.0), (1, 4, 2, 1.0), (1, 3, 1, 2.0), (1, 5, 3, 3.0), (1, 6, 5, 5.0), (1, 7, 8, 9.0), (1, 8, 7, 9.0), (1, 9, 8, 9.0), (2, 1, 77, None)]
    messages = table(tree, "tree long, message long, parent long, score double")
    got = sorted((r.tree, r["rank"], r.place, r.message) for r in paths(messages, best=2).collect())
    assert got == [(1, 1, 0, 1), (1, 1, 1, 2), (1, 1, 2, 4), (1, 2, 0, 1), (1, 2, 1, 3), (1, 2, 2, 5), (1, 2, 3, 6), (2, 1, 0, 1)]
