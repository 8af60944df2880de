"""Language of made-up texts: held-out accuracy, slopes against differences, and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trendfeed.llm import language_id, queries

SYLLABLES = {
    "en": ["the", "ing", "and", "sh", "th", "er", "on", "w"],
    "de": ["sch", "ung", "ü", "ein", "ch", "der", "ß", "z"],
    "fr": ["eau", "é", "que", "oi", "les", "ou", "ç", "ai"],
}


def made_up_text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = []
    for i in range(900):
        lang = rng.choice(["en", "en", "de", "fr"])
        made.append((i, made_up_text(rng, lang, rng.choice([5, 40, 200])), lang))
    # Whole texts count: only the first tenth of this one is English.
    made.append((1000, made_up_text(rng, "en", 60) + made_up_text(rng, "fr", 600), None))
    made += [(1001, None, "en"), (1002, "", "en"), (1003, "123 4.5 !", "de"), (1004, "x", None), made[0], made[0]]
    made.append((1005, made_up_text(rng, "de", 300_000), "de"))
    return made


def test_languages_of_held_out_texts(spark, scratch, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    result = queries.document_languages(spark, scratch)
    assert result.columns == ["doc_id", "held_out", "lang_pred", "score"]
    found = result.collect()
    assert len(found) == len(rows)
    lang = {i: known for i, _, known in rows}
    right = [r.lang_pred == lang[r.doc_id] for r in found if r.held_out and r.doc_id < 1000]
    assert len(right) > 100 and np.mean(right) > 0.97
    by_id = {r.doc_id: r for r in found}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in found)
    assert [(by_id[i].lang_pred, by_id[i].score) for i in (1001, 1002, 1003)] == [("und", 0.0)] * 3
    assert (by_id[1000].lang_pred, by_id[1005].lang_pred) == ("fr", "de") and by_id[1004].lang_pred in SYLLABLES


def test_other_columns_stay_and_no_labels_teach_nothing(spark):
    table = spark.createDataFrame([(1, "some text", None, 5)], "doc_id long, text string, lang string, language int")
    network = language_id.train(table)
    found = language_id.identify(table.withColumn("has_letter", F.lit(3)), network)
    assert found.columns == ["doc_id", "text", "lang", "has_letter", "language", "confidence"]
    assert [tuple(r) for r in found.collect()] == [(1, "some text", None, 3, "und", 0.0)]
    assert language_id.identify(table.limit(0), network).collect() == []


def test_windows_cover_every_byte():
    texts = ["", None, "a" * 10, "b" * language_id.WINDOW, "é" * 500]
    data, starts, stops, first = language_id.windows_of(pa.array(texts))
    assert np.diff(first).tolist() == [0, 0, 1, 1, 6]
    covered = {i for a, b in zip(starts, stops, strict=True) for i in range(a, min(a + language_id.WINDOW, b))}
    assert covered == set(range(len(data)))


def test_slopes_equal_differences():
    rng = np.random.default_rng(1)
    network = language_id.Network.start(["a", "b", "c"], rng)
    network = language_id.Network(network.languages, *[layer.astype(float) for layer in network[1:]])
    windows, labels = rng.integers(0, 256, (6, 40)), np.array([0, 1, 2, 0, 1, 2])

    def loss():
        # The same layers, written out place by place.
        total = 0.0
        for window, label in zip(windows, labels, strict=True):
            places = [network.vectors[window[i : i + 5]].ravel() @ network.filters for i in range(len(window) - 4)]
            out = np.maximum(np.max(places, axis=0) + network.bias, 0) @ network.output + network.output_bias
            total += np.log(np.exp(out).sum()) - out[label]
        return total / len(labels)

    for layer, slope in zip(network[1:], language_id.gradients(network, windows, labels), strict=True):
        for at in np.argsort(-np.abs(slope).ravel())[:3]:
            place, step = np.unravel_index(at, layer.shape), 1e-6
            before = layer[place]
            layer[place] = before + step
            above = loss()
            layer[place] = before - step
            below = loss()
            layer[place] = before
            assert slope[place] == pytest.approx((above - below) / (2 * step), rel=1e-3)
