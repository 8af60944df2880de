"""Collocations against a plain count of every phrase, on small, made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from trendfeed.llm import phrases, queries


def made_up_texts(rng):
    words = [f"w{i}" for i in range(40)] + ["Ärger", "e-mail", "É", "O'Neill"]
    weights = [1 / (i + 1) for i in range(len(words))]
    fixed = ["New York City", "as well as", "Ärger mit É", "w1\tw1 w1 w1 w1"]
    for i in range(400):
        run = rng.choices(words, weights, k=rng.randint(0, 30))
        run.insert(rng.randint(0, len(run)), rng.choice(fixed))
        text = "".join(w + rng.choice([" "] * 8 + ["  ", ". ", ", ", "\n", "!? ", "\v"]) for w in run)
        yield i, text.upper() if i % 11 == 0 else text, rng.choice(["en", "en", "de", None, "und"])


def plain_version(rows, least, longest, top):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                f[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in f.items():
        frequent = {p: a for p, a in count.items() if a >= least}
        ranked = []
        for p, a in frequent.items():
            inside = [q for q in frequent if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if len(p) == 1 or any(100 * frequent[q] >= 80 * a for q in inside):
                continue
            cuts = [(2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    rows = list(made_up_texts(random.Random(8)))
    rows += [(900, None, "en"), (901, "", "fr"), rows[0], rows[0], (902, "one " * 50_000, "long")]
    documents = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, lang string, n int, phrase string")
    for least, shards, top in ((30, 4, 2000), (12, 3, 9)):
        found = phrases.collocations(documents.repartition(5), min_count=least, shards=shards, top=top)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        expected = plain_version(rows, least, 4, top)
        assert sorted(map(tuple, found.collect())) == expected and len(expected) > 20


def test_shared_slots_change_no_result(spark, monkeypatch):
    # So few slots that most phrases share theirs with others.
    monkeypatch.setattr(phrases, "SLOT_BITS", 16)
    rows = list(made_up_texts(random.Random(9)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = phrases.collocations(documents, min_count=25)
    assert sorted(map(tuple, found.collect())) == plain_version(rows, 25, 4, 2000)


def test_a_phrase_is_described_once_however_many_slices_hold_it():
    tally = phrases._Tally()
    for hashes, n, new in (([3, 9], [1, 2], [True, True]), ([1, 3, 7], [5, 10, 1], [True, False, True]), ([9], [4], [False])):
        found = tally.add(np.array(hashes, np.uint64), np.array(n))
        assert found.tolist() == new
        tally.described.append([pa.array(np.array(hashes)[found])])
    rows = [row for batch in tally.batches(["phrase", "n"]) for row in batch.to_pylist()]
    assert [(row["phrase"], row["n"]) for row in rows] == [(3, 11), (9, 6), (1, 5), (7, 1)]


def test_more_partitions_hand_on_no_more_rows(spark):
    cores = spark.sparkContext.defaultParallelism
    documents = spark.range(40 * cores).selectExpr("'a b c d' AS text", "7L AS lang_hash", "'en' AS lang")
    slots = np.ones(1 << 16, bool)
    found = phrases._partial_counts(documents.repartition(10 * cores), spark.sparkContext.broadcast(slots), 4)
    rows = found.where("words > 0").collect()
    assert len(rows) <= cores * 10  # "a b c d" holds ten phrases
    assert sum(row.n for row in rows) == 40 * cores * 10


def test_a_phrase_of_rare_words_is_not_counted_for_its_slot(spark):
    documents = spark.createDataFrame([("a b c d", 7, "en")], "text string, lang_hash long, lang string")
    slots = np.ones(1 << 16, bool)
    slots[: len(slots) // 4] = False  # those of single words
    found = phrases._partial_counts(documents, spark.sparkContext.broadcast(slots), 4)
    assert [tuple(row) for row in found.collect()] == [("en", "", 0, 4)]


def test_many_small_slices_change_no_result(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 2_000)
    monkeypatch.setattr(phrases, "HELD_PHRASES", 100)
    rows = list(made_up_texts(random.Random(10)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1)
    found = phrases.collocations(documents, min_count=25)
    assert sorted(map(tuple, found.collect())) == plain_version(rows, 25, 4, 2000)


def test_no_documents_give_no_phrases(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    assert queries.document_collocations(spark, scratch).collect() == []
