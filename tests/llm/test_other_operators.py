"""Sharding, URL rules, nearest neighbours and piece segmentation on small, made-up rows."""

from __future__ import annotations

import os
import random
import resource

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendfeed.llm import nearest, pieces, sharding, url_filter


def test_shards_are_gapless_and_grow_into_the_new_one(spark):
    made = [(i, f"text {i}") for i in range(2000)] + [(None, None)] * 300 + [(7, "text 7")] * 50
    table = spark.createDataFrame(made, "doc_id long, text string").withColumn("slot", F.lit(1))
    rows = sharding.shard_documents(table, [1.0, 1.0, 2.0]).collect()
    assert len(rows) == len(made)
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    share = sum(r.shard == 2 for r in rows if r.doc_id is not None and r.doc_id != 7) / 1999
    assert 0.45 < share < 0.55
    assert {(r.size, r.text_crc32) for r in rows if r.doc_id is None} == {(1, 0)}
    assert sharding.shard_documents(table.limit(0), [1.0]).collect() == []


def test_url_rules_and_templates(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("bad.org/u/a", "block")]
    made = [
        ("http://www.Example.COM/en/1?x", "allow"),
        ("http://m.example.com/en/1", "block"),
        ("http://notexample.com/en/1", "allow"),
        ("http://example.com", "allow"),
        ("no address", "allow"),
        (None, "allow"),
    ]
    # 60 user pages make the user name variable; the labelled ones are all blocked.
    made += [(f"http://bad.org/u/a{chr(97 + i % 26)}{chr(97 + i // 26)}", "block") for i in range(55)]
    made += [(f"http://bad.org/u/z{chr(97 + i)}", "block") for i in range(5)]
    made += [("http://bad.org/about", "allow")]
    table = spark.createDataFrame([(i, u, 0) for i, (u, _) in enumerate(made)], "page_id long, url string, host int")
    found = {r.page_id: r for r in url_filter.judge_urls(table, rules).collect()}
    assert [found[i].verdict for i in range(len(made))] == [v for _, v in made]
    assert (found[0].host, found[0].path, found[0].rule) == ("www.example.com", "/en/1", "www.example.com/en/")
    assert (found[5].host, found[5].path, found[5].rule) == ("", "", None)
    assert url_filter.judge_urls(table.limit(0), rules).collect() == []


@pytest.mark.parametrize("sections", [40, 60])
def test_one_blocked_section_does_not_condemn_its_host(spark, sections):
    # Made-up addresses: six blocked pages in one section, one page in each other.
    urls = [f"http://a.net/es/page-{c}" for c in "abcdef"] + [f"http://a.net/s{chr(97 + i % 26)}{chr(97 + i // 26)}/x" for i in range(sections)]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(table, [("net/es/", "block")]).collect()}
    assert [found[i] for i in range(len(urls))] == ["block"] * 6 + ["allow"] * sections


def plain_verdicts(urls, rules):
    """Templates as nested dictionaries, judged by the description in the module."""
    pages, tree = [], {}
    for url in urls:
        rest = url.partition("://")[2]
        host, _, path = rest.partition("/")
        label = next((v for r, v in rules if (host + "/" + path).startswith(r)), None)
        parts = ["0" if any(c.isdigit() for c in p) else p for p in path.split("/")] + [""] * 3
        levels = (host, *parts[:3], "/".join(path_part for path_part in parts[3:-3]) if len(parts) > 6 else "")
        pages.append((levels, label))
        n, k = tree.get(levels, (0.0, 0.0))
        tree[levels] = (n + (label is not None), k + (label == "block"))
    templates = {levels: (levels, n, k) for levels, (n, k) in tree.items()}
    for depth in range(1, 5):
        branches = {}
        for now, n, k in templates.values():
            b = branches.setdefault(now[:depth], {}).setdefault(now[depth], [0.0, 0.0])
            b[0] += n
            b[1] += k
        for original, (now, n, k) in templates.items():
            siblings = branches[now[:depth]]
            total, bad = (sum(b[i] for b in siblings.values()) for i in (0, 1))
            own_n, own_k = siblings[now[depth]]
            share = bad / total if total else 0
            alike = own_n and abs(own_k / own_n - share) <= 1.96 * (share * (1 - share) / own_n) ** 0.5 + 1e-9
            if not own_n or (alike and sum(b[0] > 0 for b in siblings.values()) > 1):
                scale = max(own_n, 1)
                templates[original] = ((*now[:depth], "?", *now[depth + 1 :]), n / scale, k / scale)
    judged = {}
    for now, n, k in templates.values():
        total = judged.setdefault(now, [1.0, 2.0])
        total[0] += k
        total[1] += n
    return [label or ("block" if judged[templates[x][0]][0] / judged[templates[x][0]][1] >= 0.8 - 1e-9 else "allow") for x, label in pages]


def test_url_verdicts_equal_a_plain_tree(spark):
    rng = np.random.default_rng(6)
    names = ["news", "user", "tag", "es", "b1", "b2", "x"]
    urls = ["http://" + rng.choice(["a.org", "b.org"]) + "/" + "/".join(rng.choice(names, rng.integers(1, 7))) for _ in range(3000)]
    urls += urls[:50]
    rules = [(f"{h}/{p}", v) for h, p, v in [("a.org", "user/n", "block"), ("a.org", "user/t", "block"), ("a.org", "user/e", "block"),
             ("a.org", "user/b1/x", "block"), ("a.org", "news/es", "allow"), ("a.org", "tag/b", "block"), ("b.org", "es/x", "block"), ("b.org", "es/u", "block"), ("b.org", "es/t", "block")]]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(table, rules).collect()}
    expected = plain_verdicts(urls, rules)
    assert [found[i] for i in range(len(urls))] == expected
    labelled = [any(u[7:].startswith(r) for r, _ in rules) for u in urls]
    assert {v for v, known in zip(expected, labelled, strict=True) if not known} == {"allow", "block"}


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 8)))]
    vectors += [(i, [1.0] * 8) for i in range(1000, 1100)]  # one vector many times
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8), (2004, [1.0]), (None, [1.0] * 8)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>").withColumn("cell", F.lit("x"))
    found = nearest.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 5, visited_share=1.0).collect()
    ids, matrix = np.array([i for i, _ in vectors]), np.array([v for _, v in vectors], np.float32).astype(float)
    expected = {}
    for q in np.flatnonzero(ids % 20 == 0):
        score = (matrix * matrix[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -score)) if i != q][:5]
        expected[int(ids[q])] = [(r + 1, int(ids[i]), float(score[i])) for r, i in enumerate(order)]
    got = {}
    for r in sorted(found):
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, pytest.approx(r.score, abs=1e-12)))
    assert got == expected
    assert nearest.nearest_neighbours(table.limit(0), F.lit(True)).collect() == []


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(4)
    left, right = rng.normal(size=6), rng.normal(size=9)
    cells = nearest.visited_cells(left, right, np.ones((6, 9), int), 54)
    total = np.add.outer(left, right).ravel()
    assert sorted(cells) == list(range(54)) and (np.diff(total[cells]) >= 0).all()


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def segmentations(segmenter, word, start=0):
    if start == len(word):
        yield 0.0, ()
    for last, (size, score) in segmenter.edges(word):
        if last + 1 - size == start:
            for rest, cuts in segmentations(segmenter, word, last + 1):
                yield score + rest, (last + 1, *cuts)


def test_n_best_equals_enumeration(vocabulary):
    segmenter = pieces.Segmenter(vocabulary)
    for word in (" hello", " the", "中é", " 😀", "▁a", "  x", " nation", "\t,"):
        every = sorted((s for s, _ in segmentations(segmenter, word)), reverse=True)
        assert [s for s, _ in segmenter.n_best(word, 5)] == pytest.approx(every[:5])
        ids, score, gap = segmenter.best(word)
        assert score == pytest.approx(every[0])
        if len(every) > 1:
            assert gap == pytest.approx(every[0] - every[1])


def test_texts_come_back_exactly(spark, vocabulary):
    rng = random.Random(9)
    parts = [" ", "  ", "\n", "\t", "▁", "the", "Nation", "é", "中", "😀", "\x00", "<0x41>", "<s>", "."]
    made = [(i, "".join(rng.choices(parts, k=rng.randint(1, 60)))) for i in range(300)] + [(400, ""), (401, None)]
    table = spark.createDataFrame(made, "doc_id long, text string").withColumn("score", F.lit("x"))
    table = table.union(table.where("doc_id < 3"))  # repeated rows
    encoded = pieces.encode(table, vocabulary, n_best=3)
    rows = pieces.decode(encoded, vocabulary).collect()
    assert len(rows) == len(made) + 3 and {r.restored for r in rows} == {True, None}
    assert pieces.encode(table.limit(0), vocabulary).collect() == []
    assert {(r.doc_id, r.decoded) for r in rows} == set(made)
    for r in rows:
        for other in r.alternatives or []:
            changed = list(r.pieces)
            for change in reversed(other.changes):
                changed[change.at : change.at + change.length] = change.pieces
            assert changed != list(r.pieces) and other.behind >= 0
    one = pieces.encode(table.where("doc_id = 1"), vocabulary, n_best=4).first()
    assert [a.behind for a in one.alternatives] == sorted(a.behind for a in one.alternatives)


def test_a_very_long_word_takes_memory_in_proportion(vocabulary):
    segmenter = pieces.Segmenter(vocabulary)
    word = " " + "aGVsbG8" * 143_000  # made-up encoded file of a million characters
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    ids, score, _ = segmenter.best(word)
    found = segmenter.n_best(word, 3)
    grown = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before
    assert grown * 1024 < 600 * len(word)
    assert found[0][0] == pytest.approx(score) and [s for s, _ in found] == sorted((s for s, _ in found), reverse=True)
    assert pieces.decoded(pieces.piece_bytes(vocabulary), np.array(ids)) == word[1:]
