"""Fill-in-the-middle examples against a plain version, on small, made-up texts."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendfeed.llm import fill_in_middle as fim
from trendfeed.llm import queries

TOKEN = r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+"
TEXTS = [
    None,
    "",
    " ",
    " \n\t ",
    "one",
    "  two words  ",
    "Ärger über Öl.\nNächste Zeile! 🎬 und mehr\n",
    "a<b c <P d S> e <",
    "holds <M> itself and stays whole",
    "é" * 70 + " " + "x" * 130,
    " ".join(f"w{i}" for i in range(500)),
    "long " * 400_000,
]


def plain_version(key, text):
    text = text or ""
    tokens = re.findall(TOKEN, text)
    n = len(tokens)
    digest = hashlib.sha256(f"42:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_the_plain_version_and_can_be_undone(spark):
    rows = [(i * 100 + j, t, "x") for i, t in enumerate(TEXTS) for j in range(12 if len(t or "") < 9999 else 2)]
    rows += [(None, "no key here", "x"), (5, "equal keys draw alike", "y"), (5, "equal keys draw alike", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, form string").repartition(3)
    result = fim.fill_in_middle(documents)
    assert result.columns == ["doc_id", "text", "example", "form", "units", "prefix_chars", "middle_chars"]
    found = result.withColumn("back", fim.restored_text(F.col("example"), F.col("form"))).collect()
    assert len(found) == len(rows) and {r.form for r in found} == {"plain", "spm", "psm"}
    for r in found:
        assert (r.units, r.form, r.prefix_chars, r.middle_chars, r.example) == plain_version(r.doc_id, r.text)
        assert r.back == (r.text or "")


@pytest.mark.parametrize("unit", ["sentence", "line"])
def test_other_units_end_at_their_marks(spark, unit):
    end = {"sentence": r"[.!?](?=[ \t-\r]|$)", "line": "\n"}[unit]
    text = "One. Two!\nThree 3.5 and? Four\nfive.\n rest"
    documents = spark.createDataFrame([(i, text) for i in range(60)], "doc_id long, text string")
    cuts = {m.end() for m in re.finditer(end, text)} | {0, len(text)}
    cut = fim.fill_in_middle(documents, unit=unit, percent=100).collect()
    assert all(r.units == len(cuts) - 1 for r in cut)
    assert {r.prefix_chars for r in cut} | {r.prefix_chars + r.middle_chars for r in cut} == cuts


def test_ranks_equal_plain_counts():
    symbols = np.random.default_rng(3).integers(0, 4, 1000).astype(np.uint8)
    matrix, at = fim.WaveletMatrix(symbols, 2), np.arange(1001)
    for symbol in range(4):
        assert matrix.rank(symbol, at).tolist() == [0, *np.cumsum(symbols == symbol).tolist()]


def test_empty_table_and_query_digests(spark, scratch):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert fim.fill_in_middle(empty).collect() == []
    rows = [(i, t) for i, t in enumerate(TEXTS[:-1])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_fill_in_middle(spark, scratch).collect()}
    for key, text in rows:
        n, form, prefix, middle, example = plain_version(key, text)
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (example, text or "")]
        assert tuple(found[key]) == (key, n, form, prefix, middle, *digests)
