"""Toxicity scores from a sparse linear model over hashed word features.

Features are single words, neighbouring pairs and pairs with one word between, each hashed
to one of 2**FEATURE_BITS coordinates and counted once per document. Logistic regression
is fitted by FTRL-proximal: every coordinate has its own learning rate, which falls as its
gradients add up, and the L1 penalty keeps the weights of uninformative coordinates at
exactly zero. What remains is a small table that every scoring task receives.

Words are runs of letters and digits with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendfeed.llm.words import ALPHANUMERIC, mix, sliced, split

FEATURE_BITS = 22
THRESHOLD = 0.3
# The model is fitted on at most this many labelled documents, the first by a hash of their id.
SAMPLE_ROWS = 20_000
# Small samples are gone through more often, so that the weights see as many updates.
UPDATES = 40_000


@dataclass(frozen=True)
class Ftrl:
    """Learning-rate and penalty settings of FTRL-proximal."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 1.0


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of all features of each text, and the row of each; repeats stay in."""
    words = split(texts, ALPHANUMERIC, lower=True)
    hashes, left = words.hashes(), words.left_in_document()
    row = np.repeat(np.arange(len(texts)), np.diff(words.first))
    found, rows = [hashes], [row]
    for gap in (1, 2):
        has = np.flatnonzero(left > gap)
        found.append(mix(hashes[has] * np.uint64(2 * gap + 1) ^ (hashes[has + gap] >> np.uint64(1))))
        rows.append(row[has])
    return (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(rows)


def fit(examples: list[tuple[np.ndarray, float]], settings: Ftrl = Ftrl(), updates: int = UPDATES) -> tuple[np.ndarray, np.ndarray]:
    """Non-zero coordinates and their weights. Coordinate 2**FEATURE_BITS is the bias,
    which carries no penalty."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)
    bias = size - 1

    def weights(at: np.ndarray) -> np.ndarray:
        l1 = np.where(at == bias, 0.0, settings.l1)
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2)

    for _ in range(-(-updates // len(examples)) if examples else 0):
        for at, label in examples:
            at = np.append(at, bias)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            grown = n[at] + gradient * gradient
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / settings.alpha * w
            n[at] = grown
    w = weights(np.arange(size))
    kept = np.flatnonzero(w)
    return kept, w[kept]


def train(labelled: DataFrame, documents: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Weights by coordinate, as float32, from ``labelled`` (doc_id, label 0 or 1).

    Only ids and labels are sampled before the join, so that the join is with a bounded
    table and unlabelled texts are dropped where they are read.
    """
    labelled = labelled.select("doc_id", F.col("label").cast("double").alias("label")).dropna()
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text is not null")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            at, row = features(batch.column(1))
            pairs = np.unique(row << np.int64(FEATURE_BITS) | at)
            bounds = np.searchsorted(pairs >> np.int64(FEATURE_BITS), np.arange(len(batch) + 1))
            coordinates = (pairs & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(coordinates))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), lists], names=["doc_id", "label", "at"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (at.values.to_numpy(), label)
            for batch in batches
            for at, label in zip(batch.column(2), batch.column(1).to_pylist(), strict=True)
        ]
        at, weight = fit(examples)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weight)], names=["at", "weight"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    extracted = texts.select("doc_id", "text", "label").mapInArrow(extract, f"doc_id {id_type}, label double, at array<int>")
    ordered = extracted.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "label")
    learnt = ordered.mapInArrow(learn, "at long, weight double").toArrow()
    weights = np.zeros((1 << FEATURE_BITS) + 1, np.float32)
    weights[learnt["at"].to_numpy()] = learnt["weight"].to_numpy()
    return weights


def probabilities(texts: pa.Array, at: np.ndarray, weight: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Scores of texts under the weights ``weight`` of the sorted coordinates ``at``;
    ``known`` marks those coordinates."""
    found, row = features(texts)
    useful = known[found]
    pairs = np.unique(row[useful] << np.int64(FEATURE_BITS) | found[useful])
    place = np.searchsorted(at, pairs & ((1 << FEATURE_BITS) - 1))
    total = np.bincount(pairs >> np.int64(FEATURE_BITS), weight[place], len(texts))
    bias = weight[-1] if len(at) and at[-1] == 1 << FEATURE_BITS else 0.0
    return 1 / (1 + np.exp(-np.clip(total + bias, -30, 30)))


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """``documents`` with ``toxicity``, from 0 to 1. A text without words, or null, gets
    the score that the bias alone gives. ``toxicity`` replaces a column of that name."""
    at = np.flatnonzero(weights)
    compact = documents.sparkSession.sparkContext.broadcast((at, weights[at].astype(np.float64)))
    kept = documents.drop("toxicity")
    schema = T.StructType([*kept.schema.fields, T.StructField("toxicity", T.DoubleType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, weight = compact.value
        known = np.zeros((1 << FEATURE_BITS) + 1, bool)
        known[at] = True
        for batch in sliced(batches):
            scores = pa.array(probabilities(batch.column("text"), at, weight, known))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=schema.names)

    return kept.mapInArrow(apply, schema)
