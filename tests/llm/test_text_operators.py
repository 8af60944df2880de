"""Operators on document texts, against plain versions on small, made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from trendfeed.llm import decontamination, line_dedup, near_dedup, personal_data, substring_dedup, toxicity

SCHEMA = "doc_id long, text string, source string, n_words int, hub string"
WORDS = [f"w{i}" for i in range(300)] + ["é", "▁", "longer-than-eight-bytes"]


def passage(rng: random.Random, size: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(size)]


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages and odd rows; the columns n_words and hub have
    names that the operators use themselves."""
    rng = random.Random(5)
    shared, original = passage(rng, 50), passage(rng, 200)
    texts = [" ".join(passage(rng, rng.randint(1, 120))) for _ in range(40)]
    texts += [" ".join(passage(rng, 30) + shared + passage(rng, 20)) for _ in range(15)]
    for edits in (0, 0, 1, 2, 5, 9, 20, 40):
        copy = list(original)
        for _ in range(edits):
            copy[rng.randrange(200)] = rng.choice(WORDS)
        texts.append("\n".join(copy))
    texts += [None, None, "", "  \n", "one", "One", "a a " * 60, " ".join(passage(rng, 5000))]
    made = [(i, t, f"s{i % 12}" if i % 7 else None, 1, "x") for i, t in enumerate(texts)]
    return [*made, made[3], made[3], (None, texts[20], "s1", None, None), (3, "same id, other text", "s1", 1, "x")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def shingles(text, size):
    words = lowered(text)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_repeated_passages_are_removed(rows, documents, empty):
    split = [(i, re.findall(r"[^ \t-\r]+", t or "")) for i, t, *_ in rows]
    windows = Counter(tuple(w[k : k + 35]) for _, w in split for k in range(len(w) - 34))
    expected = []
    for i, words in split:
        repeated = [k for k in range(len(words) - 34) if windows[tuple(words[k : k + 35])] > 1]
        gone = {j for k in repeated for j in range(k, k + 35)}
        expected.append((i, " ".join(w for j, w in enumerate(words) if j not in gone), len(words), len(gone)))
    found = substring_dedup.remove_repeated_passages(documents).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert any(e[3] for e in expected)
    assert substring_dedup.remove_repeated_passages(empty).collect() == []


@pytest.mark.parametrize("block", [near_dedup.BLOCK_DOCUMENTS, 3])
def test_near_duplicate_classes(rows, documents, empty, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", block)
    sets = [shingles(t, 2) for _, t, *_ in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                root = [root[b] if r == root[a] else r for r in root]
    least = {}
    for r, (i, *_) in zip(root, rows, strict=True):
        least[r] = i if least.get(r) is None else min(least[r], i if i is not None else least[r])
    expected = [(i, len(s), least[r]) for (i, *_), s, r in zip(rows, sets, root, strict=True)]
    found = near_dedup.near_duplicates(documents, shingle_words=2)
    got = found.select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert near_dedup.near_duplicates(empty).collect() == []


def test_near_copies_among_thousands_of_templated_documents(spark):
    # Made-up pages: each has half of the words of one pool, so any two are alike to a third.
    # The last 500 are copies with nine words changed, at a similarity of 0.835.
    rng = random.Random(9)
    pages = [rng.sample(range(200), 100) for _ in range(8000)]
    pages += [page[9:] + [1000 + i for i in range(9)] for page in pages[:500]]
    table = spark.createDataFrame([(i, " ".join(map(str, p))) for i, p in enumerate(pages)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table, shingle_words=1).collect()}
    assert found == {i: i - 8000 if i >= 8000 else i for i in range(8500)}


def test_one_document_of_a_class_stays(documents):
    kept = near_dedup.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert near_dedup.without_near_duplicates(kept).count() == kept.count() < documents.count()


def test_items_inside_documents(spark, rows, documents, empty):
    rng = random.Random(6)
    items = [(1, " ".join(lowered(rows[71][1])[100:140])), (2, "one"), (3, None), (4, ""), (None, rows[50][1].upper())]
    # Made-up leak: four fifths of an item inside other words.
    items.append((5, " ".join(lowered(rows[71][1])[300:345] + passage(rng, 5))))
    table = spark.createDataFrame(items, "item_id int, text string")

    def words(text):
        return " ".join(re.findall(r"[^\W_]+|[^\x00-\x7f]+", text or ""))

    expected = set()
    for i, text, *_ in rows:
        for item, wanted in items:
            need = shingles(words(wanted), 5)
            if need and len(need & shingles(words(text), 5)) >= 0.8 * len(need):
                expected.add((i, item))
    found = decontamination.contained_items(documents, table)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    clean = decontamination.without_contained_items(documents, table)
    assert {r.doc_id for r in clean.collect()}.isdisjoint({i for i, item in expected if item != 2} - {3, None})
    assert decontamination.contained_items(empty, table).collect() == []
    assert decontamination.contained_items(documents, table.limit(0)).collect() == []


def test_items_shorter_than_a_shingle(spark):
    texts = ["So the answer is Forty-two, they said", "forty two", "two forty and one", "forty", "is it forty", "two", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Forty two"), (2, "forty"), (3, "the answer is forty"), (4, "and one more")], "item_id int, text string")
    found = decontamination.contained_items(table, items).collect()
    expected = [(0, 1), (0, 2), (0, 3), (1, 1), (1, 2), (2, 2), (3, 2), (4, 2)]
    assert sorted((r.doc_id, r.item_id) for r in found) == expected
    # Nothing but a word or two in common is no reason to drop a document.
    assert decontamination.without_contained_items(table, items).count() == len(texts)
    items = items.union(spark.createDataFrame([(5, "so the answer is forty two")], items.schema))
    assert [r.doc_id for r in decontamination.without_contained_items(table, items).sort("doc_id").collect()] == [1, 2, 3, 4, 5, 6]


def test_boilerplate_lines(spark, documents, empty):
    menu, rare = "Home and news and contact page", "A line that only nine sites have"
    made = [(i, f"{menu}\nbody number {i} with words of its own\n{rare if i < 9 else 'x'}", f"s{i % 15}") for i in range(40)]
    made += [(100, menu, "s1"), (101, None, "s1"), (102, "", None), (103, f"{menu}\nno site, but a long line of text", None)]
    table = spark.createDataFrame(made, "doc_id long, text string, source string").withColumnRenamed("source", "site")
    found = {r.doc_id: r for r in line_dedup.strip_boilerplate(table, site="site").collect()}
    assert found[5].text == f"body number 5 with words of its own\n{rare}" and found[5].removed_lines == 1
    assert found[103].text == "no site, but a long line of text"
    assert [found[i].text for i in (100, 101, 102)] == ["", None, ""]
    assert line_dedup.strip_boilerplate(empty).collect() == []
    assert line_dedup.strip_boilerplate(documents).count() == documents.count()


def test_boilerplate_equals_a_plain_count(spark):
    # Made-up pages: menus, copied articles, edited copies and repeated rows on 14 sites.
    rng = random.Random(3)
    menu = [f"Menu entry number {i} of the site" for i in range(6)]
    article = [f"Sentence {i} of an article that many sites copied" for i in range(12)]
    rows = []
    for i in range(300):
        own = [f"Own sentence {i} {j} with a few more words" for j in range(rng.randint(0, 9))]
        lines = rng.choice([own, own + rng.sample(menu, 3), rng.sample(menu, 4), article, article[:-1] + own[:1], own + ["short"]])
        rows.append((i, "\n".join(lines + lines[:1] * (i % 5 == 0)), rng.choice([None, *[f"s{k}" for k in range(14)]])))
    rows += [*rows[:20], (None, rows[3][1], "s1"), (7, "same id, other text of some length", "s1")]

    def witnessed(pages):
        sites = {}
        for line, site in pages:
            sites.setdefault(line.strip(" "), set()).update({site} - {None})
        return {line for line, found in sites.items() if len(found) >= 10}

    pages = [(set((text or "").split("\n")), site) for _, text, site in rows]
    common = witnessed((x, site) for lines, site in pages for x in lines if len(x.strip(" ")) >= 20)
    framed = [
        (lines, site) for lines, site in pages if 2 * sum(len(x) for x in lines if x.strip(" ") in common) <= sum(map(len, lines))
    ]
    gone = witnessed((x, site) for lines, site in framed for x in lines if x.strip(" ") in common)
    assert len(gone) > 3 and gone <= set(menu) and set(article) < common
    expected = [(i, "\n".join(x for x in text.split("\n") if x.strip(" ") not in gone), site) for i, text, site in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    found = line_dedup.strip_boilerplate(table).select("doc_id", "text", "source").collect()
    assert Counter(map(tuple, found)) == Counter(expected)


def test_toxicity_is_learnt_and_held_out_rows_are_right(spark, documents):
    rng = random.Random(7)
    made = [(i, " ".join(passage(rng, 60) + ["nastyword"] * (i % 5 == 0)), i % 5 == 0) for i in range(1500)]
    table = spark.createDataFrame(made, "doc_id long, text string, bad boolean")
    labels = table.where("doc_id < 1000").selectExpr("doc_id", "cast(bad as int) as label")
    weights = toxicity.train(labels.union(spark.sql("select 5L, null")), table)
    scored = toxicity.score(table, weights).where("doc_id >= 1000").collect()
    assert sum((r.toxicity >= toxicity.THRESHOLD) == r.bad for r in scored) >= 0.98 * len(scored)
    odd = toxicity.score(documents, weights).collect()
    assert len(odd) == documents.count() and all(0 <= r.toxicity <= 1 for r in odd)
    untrained = toxicity.train(labels.limit(0), table)
    assert {r.toxicity for r in toxicity.score(documents, untrained).collect()} == {0.5}


def test_personal_data_equals_plain_matching():
    rng, automaton = random.Random(8), personal_data.anchors()
    # Made-up fragments of addresses and numbers.
    parts = ["1", "2", "+", "@", ".", "-", " ", "a", "b.c", "(", ")", "12", "4111111111111111", "%", "\n", "é", "😀"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 40)))
        expected = [
            (kind, *m.span())
            for kind in ("email", "ip", "card", "phone")
            for m in personal_data._PARSERS[kind].finditer(text)
            if personal_data._valid(kind, m[0])
        ]
        assert [s for s in personal_data.spans(text, automaton) if s[0] not in ("login", "account", "secret")] == expected


def test_personal_data_of_odd_rows(spark, documents):
    # Made-up credentials and account number.
    text = "ftp://ann:secret@host.example/x IBAN: DE89 3704 0044 0532 0130 00, write to a@b.org"
    row = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert {(s.kind, text[s.start : s.end]) for s in row.spans} >= {
        ("login", "ftp://ann:secret@host.example"),
        ("account", "DE89 3704 0044 0532 0130 00"),
        ("email", "a@b.org"),
    }
    assert personal_data.find_personal_data(documents).count() == documents.count()
    assert personal_data.find_personal_data(documents.limit(0)).collect() == []


@pytest.mark.parametrize("before", ['token = "', "API_KEY: ", "'password': '", "secret="])
def test_secrets_after_their_names(before):
    # Made-up secret.
    secret = "04dbebab91ab85687d33"
    text = f'xyz {before}{secret}" and the token is long; token: abcdefghijklmnopqrstuvw'
    start = len(f"xyz {before}")
    assert [s for s in personal_data.spans(text, personal_data.anchors()) if s[0] == "secret"] == [("secret", start, start + len(secret))]


@pytest.mark.parametrize(
    "cue", ["Social Security Number: ", "Account Number: ", "Account No. ", "ACCOUNT NO: ", "Passport Nr. ", "İ account number "]
)
def test_identifiers_after_cues_in_any_case(cue):
    # Made-up identifier.
    found = personal_data.spans(f"{cue}12345678.", personal_data.anchors())
    assert ("account", len(cue), len(cue) + 8) in found
