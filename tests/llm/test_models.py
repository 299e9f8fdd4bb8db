"""Personal data, languages and embeddings: plain patterns, held-out accuracy and all pairs."""

import random
import re

import numpy as np
import pytest

import corpus_pipeline
from pricechain.llm import embedding_duplicates, language
from pricechain.llm.components import components
from pricechain.llm.personal_data import redact, strict, summary


def test_personal_data(table):
    # Made-up addresses and numbers.
    texts = ["mail a.b@c.example.org or 10.0.0.255, not 10.0.0.256", "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "call +1 (555) 010-9999 now", None, ""]
    rows = {r.doc_id: r for r in summary(table(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(rows[i].n_email, rows[i].n_ip, rows[i].n_card, rows[i].n_phone) for i in range(5)] == [(1, 1, 0, 0), (0, 0, 1, 0), (0, 0, 0, 1), (0,) * 4, (0,) * 4]
    assert rows[0].spans.startswith("email:5:22,ip:26:36")
    clean = {r.doc_id: r.text for r in redact(table(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert clean[0].startswith("mail <EMAIL> or <IP>, not") and clean[2] == "call <PHONE> now" and clean[3] is None


def test_strict_patterns_equal_plain_expressions():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)", r"[0-9](?:[\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def fits(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        if kind == 1:
            return all(int(part) <= 255 for part in found.split("."))
        if kind == 2:
            return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    # Made-up texts of the characters that such data is written with.
    draw = random.Random(6)
    for letters in ("a@.-b ", "0125. ", "0123456789 -", "+123() -.", "a1@.+ 2-0"):
        for _ in range(4000):
            text = "".join(draw.choices(letters, k=draw.randrange(30)))
            expected = [(kind, *m.span()) for kind, pattern in enumerate(plain) for m in re.finditer(pattern, text) if fits(kind, m[0])]
            assert list(strict(text)) == expected, text


def test_very_long_numbers(table):
    texts = ["0" * 5000 + ".1.1.1 end", "9" * 5000 + ".1.1.1", "1" * 50_000]
    docs = table(list(enumerate(texts)), "doc_id long, text string")
    assert [row.n_ip for row in summary(docs).orderBy("doc_id").collect()] == [1, 0, 0]
    assert [row.text for row in redact(docs).orderBy("doc_id").collect()] == ["<IP> end", *texts[1:]]


def test_code_lengths_equal_a_plain_computation():
    texts = {"aa": "to be or not to be, that is", "bb": "sein oder nicht sein, das ist"}
    model = language.LanguageModel({lang: np.unique(language.grams(text), return_counts=True) for lang, text in texts.items()})

    def cost(text, context, byte):
        """Bits of a byte after a context, by looking through the text learned from."""
        learned = b"   " + text.encode()
        after = [learned[at] for at in range(3, len(learned)) if learned[at - len(context):at] == context]
        shorter = 8.0 if not context and byte not in after else None if byte in after else cost(text, context[1:], byte)
        if not after:
            return shorter
        total = len(after) + len(set(after))
        return np.log2(total / after.count(byte)) if byte in after else np.log2(total / len(set(after))) + shorter

    for unseen in ("that is to be", "das ist nicht", "xyz é", "t"):
        data = b"   " + unseen.encode()
        expected = [sum(cost(texts[lang], data[at - 3:at], data[at]) for at in range(3, len(data))) for lang in model.languages]
        assert np.allclose(model.length(unseen), expected, rtol=1e-5)


def test_the_language_stage_keeps_other_columns(spark):
    rows = [(number, text, lang, 7.5, "mine", 2.5) for number, (text, lang) in enumerate([("some plain words", "aa"), ("wörter und sätze", "bb"), (None, "aa")] * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string, bits_per_byte double")
    got = corpus_pipeline.language(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [row for row in rows if row[1]]


def test_languages_are_told_apart_in_unseen_texts(table):
    # Two made-up languages with sounds of their own.
    draw = random.Random(2)
    sounds = {"aa": ["ka", "to", "mi", "re"], "bb": ["schu", "ber", "ung", "lich"]}
    rows = [(number, " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(12)), lang) for number, lang in enumerate(["aa", "bb"] * 60)]
    odd = [(900, None, "aa"), (901, "123 !?", "bb"), (902, "", None), (903, "katomi", None)]
    got = {r.doc_id: r for r in language.predict_languages(table(rows + odd, "doc_id long, text string, lang string")).collect()}
    assert all(got[number].lang_pred == lang for number, _, lang in rows if got[number].held_out)
    assert [got[number].lang_pred for number in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert language.predict_languages(table([(1, "abc", None)], "doc_id long, text string, lang string").limit(1)).first().lang_pred == "und"


def test_languages_are_learned_from_different_texts(spark, table):
    # Made-up words; all texts of the first two languages have many copies, and the third has a long text only.
    texts = table([("katomi remi", "aa"), ("tokami mire", "aa"), ("schuber unglich", "bb"), ("lichung berschu", "bb")], "text string, lang string")
    long = table([("zyx wvu " * 20_000, "cc")], "text string, lang string")
    copied = texts.crossJoin(spark.range(20_000).select()).unionByName(long)
    model, once = language.learn(copied), language.learn(texts.unionByName(long))
    assert model.languages == ["aa", "bb", "cc"]
    assert np.array_equal(model.length("mire katomi ung"), once.length("mire katomi ung"))
    assert model.predict("wvu zyx")[0] == "cc"


def test_documents_stay_where_no_language_is_known(spark, table):
    rows = [(1, "some words", None), (2, None, None), (3, "12 !?", None), (4, "Wörter", None)]
    docs = table(rows, "doc_id long, text string, lang string")
    assert sorted((r.doc_id, r.lang) for r in corpus_pipeline.language(spark, docs, "").collect()) == [(1, None), (4, None)]
    # A label may have the name that stands for no language.
    docs = table([(number, text, "und") for number, text, _ in rows], "doc_id long, text string, lang string")
    assert sorted((r.doc_id, r.lang) for r in corpus_pipeline.language(spark, docs, "").collect()) == [(1, "und"), (4, "und")]


@pytest.mark.parametrize("size", [2, 24])
def test_embeddings_match_all_pairs(table, size):
    draw = np.random.default_rng(size)
    centres = draw.standard_normal((12, size))
    vectors = [(centres[i % 12] + 0.12 * draw.standard_normal(size)).tolist() for i in range(150)]
    odd = [vectors[0], None, [], [0.0] * size, [float("nan")] * size, [None] * size, [1.0] * (size + 1)]
    rows = [(number, vector) for number, vector in enumerate(vectors + odd)]
    unit = np.array([*vectors, vectors[0]]) / np.linalg.norm([*vectors, vectors[0]], axis=1)[:, None]
    links = unit @ unit.T >= 0.9
    reached = links.astype(float)
    for _ in range(8):
        reached = (reached @ reached > 0).astype(float)
    got = {r.vec_id: r for r in embedding_duplicates.near_duplicates(table(rows, "vec_id long, embedding array<double>")).collect()}
    expected = dict(enumerate((links.sum(axis=1) - 1).tolist())) | {number: 0 for number in range(151, 157)}
    assert sum(r.n_links for r in got.values()) >= 0.99 * sum(expected.values()) and all(got[number].n_links <= expected[number] for number in expected)
    groups = dict(enumerate(reached.argmax(axis=1).tolist())) | {number: number for number in range(151, 157)}
    assert {number: (r.component_id, r.kept) for number, r in got.items()} == {number: (group, group == number) for number, group in groups.items()}


@pytest.mark.parametrize("size", [1, 2, 24, 200])
def test_codes_estimate_inner_products(size):
    draw = np.random.default_rng(3)
    vectors = draw.standard_normal((400, size))
    near = vectors + 0.4 * draw.standard_normal((400, size))
    vectors, near = (side / np.linalg.norm(side, axis=1)[:, None] for side in (vectors, near))
    first, second = embedding_duplicates.codes(vectors, 0), embedding_duplicates.codes(near, 1)
    exact = vectors @ near.T
    open_pairs = embedding_duplicates.may_reach(0.9, first, second, size)
    assert open_pairs[exact >= 0.9].all()
    if size >= 24:
        errors = embedding_duplicates.estimates(first[0], second[0], size) / np.outer(first[1], second[1]) - exact
        assert abs(errors.mean()) < 0.01 and abs(np.diag(errors).mean()) < 0.05
    if size == 200:
        assert open_pairs.sum() < 2 * (exact >= 0.9).sum() + 400


def test_components_of_long_chains(table):
    order = list(range(300))
    random.Random(1).shuffle(order)
    links = [*zip(order, order[1:]), (1000, 1001), (1001, 1001)]
    got = {r.node: r.component for r in components(table(links, "a long, b long").select("a", "b").repartition(7)).collect()}
    assert got == {number: 0 for number in range(1, 300)} | {1001: 1000}
