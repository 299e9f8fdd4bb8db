"""Near-duplicates, repeated passages and decontamination against brute force on small tables."""

import random
import re

from pricechain.llm.contamination import contaminated, without_questions
from pricechain.llm.near_duplicates import keep_one_of_each, near_duplicates
from pricechain.llm.repeated_passages import remove_repeated_passages

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DRAW = random.Random(7)


def prose(count):
    return [f"w{DRAW.randrange(5000)}" for _ in range(count)]


def changed(words, share):
    return [f"c{DRAW.randrange(5000)}" if DRAW.random() < share else word for word in words]


def documents():
    """Copies with more and more changes, exact copies, and odd rows."""
    base, long = prose(200), prose(3000)
    texts = [" ".join(changed(base, share / 400)) for share in range(24)]
    texts += [" ".join(base).upper(), " \t".join(base), " ".join(long), " ".join(long[:1500] + prose(40) + long[1500:])]
    texts += [None, "", " \n", "one", "One", "two words", " ".join(prose(60) + base[20:90] + prose(30))]
    rows = [(number, text) for number, text in enumerate(texts)]
    return [*rows, rows[3], (None, texts[0]), (None, None)]


def shingles(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(table):
    rows = documents()
    sets = [(doc, shingles(text)) for doc, text in rows]
    group = {doc: doc for doc, _ in rows if doc is not None}
    for a, left in sets:
        for b, right in sets:
            if a is not None and b is not None and left and 100 * len(left & right) >= 75 * len(left | right):
                low, high = sorted((group[a], group[b]))
                group = {doc: low if part == high else part for doc, part in group.items()}
    expected = sorted((str(doc), len(found), group.get(doc), doc is None or doc == group[doc]) for doc, found in sets)
    got = near_duplicates(table(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, r.component_id, r.kept) for r in got) == expected
    assert len(set(group.values())) < len(group) - 10  # the copies do link


def test_one_document_of_each_group_stays(table):
    kept = keep_one_of_each(table([(1, "a b c d e f"), (2, "a b c d e f"), (1, "a b c d e f"), (3, "other words"), (None, "x")], "doc_id long, text string"))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None"]


def test_repeated_passages_match_brute_force(table):
    rows, length = documents(), 20
    words = [(doc, WORDS.findall(text or "")) for doc, text in rows]
    first = {}
    for doc, own in words:
        for at in range(len(own) - length + 1) if doc is not None else ():
            key = tuple(own[at:at + length])
            first[key] = min(doc, first.get(key, doc))
    expected = []
    for doc, own in words:
        gone = {at + k for at in range(len(own) - length + 1) if doc is not None and first[tuple(own[at:at + length])] < doc for k in range(length)}
        expected.append((str(doc), len(own), len(gone), " ".join(word for at, word in enumerate(own) if at not in gone)))
    got = remove_repeated_passages(table(rows, "doc_id long, text string"), length).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.text) for r in got) == sorted(expected)
    assert sum(r.n_removed for r in got) > 1000


def test_questions_are_found_also_with_other_values(table):
    # Made-up questions and documents.
    question = "When Anna has 5 apples for 3 euros and Anna sells 5 pears, how much money is left?"
    questions = table([(1, question), (2, "short one"), (3, None), (4, "")], "item_id long, text string")
    texts = table([(1, f"Before it. {question} After it."), (2, question.replace("Anna", "Berta").replace("5", "7")),
                   (3, question.replace("Anna", "Berta", 1).replace("5", "7", 1)), (4, "Nothing here at all, it is about 5 apples."), (5, None), (6, "")], "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in contaminated(texts, questions).collect()}
    assert got == {(1, 1): False, (2, 1): True}
    assert sorted(r.doc_id for r in without_questions(texts, questions).collect()) == [3, 4, 5, 6]


def test_names_that_start_sentences_may_differ(table):
    # Made-up questions and documents.
    questions = table([(1, "Tom has 5 apples. Tom buys 3 more."), (2, "Every child gets a red ball. How many balls does every child get?")], "item_id long, text string")
    texts = table([(1, "Anna has 7 apples. Anna buys 4 more."), (2, "Anna has 7 pears. Berta eats 4 of them."), (3, "Tom has 5 apples. Tom buys 3 more."),
                   (4, "so every child gets a red ball; how many balls does every child get?")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id): r.changed for r in contaminated(texts, questions).collect()} == {(1, 1): True, (3, 1): False, (4, 2): False}
    assert [r.doc_id for r in without_questions(texts, questions).collect()] == [2]


def test_questions_of_little_but_values_need_the_same_values(table):
    # Made-up questions and documents.
    questions = table([(1, "42"), (2, "Is it Paris?"), (3, "Add 12, 15, 18, 21, 24, 27 and 30.")], "item_id long, text string")
    texts = table([(1, "They sold 17 cars, 3 vans and 5 bikes."), (2, "The answer was 42 again."), (3, "Is it Rome?"), (4, "Now, is it Paris?"),
                   (5, "Rows: 1, 2, 3, 4, 5, 6, 7, 8, 9"), (6, "Please add 12, 15, 18, 21, 24, 27 and 30.")], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id, r.changed) for r in contaminated(texts, questions).collect()) == [(2, 1, False), (4, 2, False), (6, 3, False)]
    assert sorted(r.doc_id for r in without_questions(texts, questions).collect()) == [1, 3, 5]


def test_empty_tables_give_empty_results(table):
    none = table([], "doc_id long, text string")
    assert near_duplicates(none).count() == remove_repeated_passages(none).count() == 0
    assert contaminated(none, table([], "item_id long, text string")).count() == 0
