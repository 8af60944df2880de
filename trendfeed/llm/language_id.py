"""Language of a text, by a small convolutional network over its bytes.

Every byte becomes a short vector. Filters of several widths slide over these vectors, each
keeps its strongest response within a window of ``WINDOW`` bytes, and a softmax layer turns the
responses into a probability for each language. A text is cut into windows that cover it whole;
its probabilities are the mean over them.

The network is trained in numpy, by one task, on a bounded sample of labelled texts. It has a
few thousand weights, which every task receives to label the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendfeed.llm.words import sliced

UNKNOWN = "und"
WINDOW = 192
WIDTHS = (2, 3, 4, 5)
FILTERS = 12  # of each width
BYTE_SIZE = 8

# Training sees at most so many texts of each language and windows of each text, the first by a
# hash, and at most so many languages, the most frequent ones.
SAMPLE_TEXTS = 4000
SAMPLE_WINDOWS = 2
LANGUAGES = 200
UPDATES = 1500
BATCH = 64
LEARNING_RATE = 0.004

_WIDEST = max(WIDTHS)
_CHUNK = 32  # windows that are worked on at once, so that they stay in the processor's cache


class Network(NamedTuple):
    """The languages, and the weights of the layers."""

    languages: list[str]
    vectors: np.ndarray  # byte x BYTE_SIZE
    filters: np.ndarray  # (place in the filter, BYTE_SIZE) x filter
    bias: np.ndarray
    output: np.ndarray  # filter x language
    output_bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str], rng: np.random.Generator) -> Network:
        filters = len(WIDTHS) * FILTERS
        shapes = [(256, BYTE_SIZE), (_WIDEST * BYTE_SIZE, filters), (filters,), (filters, len(languages)), (len(languages),)]
        scales = [0.5, 0.3, 0.0, 0.2, 0.0]
        layers = [(rng.normal(size=s) * scale).astype(np.float32) for s, scale in zip(shapes, scales, strict=True)]
        layers[1] *= reach()
        return cls(languages, *layers)


def reach() -> np.ndarray:
    """1 where a filter has a weight. Narrow filters use the first places of the widest."""
    place = np.repeat(np.arange(_WIDEST), BYTE_SIZE)[:, None]
    return (place < np.repeat(WIDTHS, FILTERS)).astype(np.float32)


def _surroundings(network: Network, windows: np.ndarray) -> np.ndarray:
    """For each place of each window, the vectors of the bytes that the widest filter sees."""
    seen = np.lib.stride_tricks.sliding_window_view(network.vectors[windows], _WIDEST, axis=1)
    return np.ascontiguousarray(seen.transpose(0, 1, 3, 2)).reshape(len(windows), -1, _WIDEST * BYTE_SIZE)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Windows x languages. Each window has WINDOW bytes and ``_WIDEST - 1`` zeros."""
    out = np.empty((len(windows), len(network.languages)), np.float32)
    for start in range(0, len(windows), _CHUNK):
        seen = _surroundings(network, windows[start : start + _CHUNK])
        strongest = (seen.reshape(-1, seen.shape[2]) @ network.filters).reshape(*seen.shape[:2], -1).max(axis=1)
        responses = np.maximum(strongest + network.bias, 0)
        out[start : start + _CHUNK] = _softmax(responses @ network.output + network.output_bias)
    return out


def gradients(network: Network, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """The slope of the mean log loss by each layer's weights."""
    seen = _surroundings(network, windows)
    responses = seen @ network.filters
    at = responses.argmax(axis=1)  # only the strongest place of each filter has a part in the loss
    rows = np.arange(len(windows))[:, None]
    strongest = np.maximum(np.take_along_axis(responses, at[:, None], axis=1)[:, 0] + network.bias, 0)
    loss = _softmax(strongest @ network.output + network.output_bias)
    loss[np.arange(len(labels)), labels] -= 1
    loss /= len(labels)
    slope = (loss @ network.output.T) * (strongest > 0)
    filters = np.einsum("nf,nfi->if", slope, seen[rows, at]) * reach()
    by_byte = (slope[:, :, None] * network.filters.T).reshape(-1, BYTE_SIZE)
    places = windows[rows[:, :, None], at[:, :, None] + np.arange(_WIDEST)].ravel()
    vectors = np.stack([np.bincount(places, column, 256) for column in by_byte.T], axis=1)
    return [vectors, filters, slope.sum(axis=0), strongest.T @ loss, loss.sum(axis=0)]


def fit(languages: list[str], windows: np.ndarray, labels: np.ndarray, updates: int = UPDATES) -> Network:
    """A network trained by gradient descent with momentum and a step size for each weight (Adam)."""
    rng = np.random.default_rng(7)
    network = Network.start(languages, rng)
    means = [np.zeros_like(layer) for layer in network[1:]]
    squares = [np.zeros_like(layer) for layer in network[1:]]
    for update in range(1, updates + 1 if len(windows) else 1):
        picked = rng.integers(0, len(windows), BATCH)
        batch = windows[picked]
        # Some windows are cut short, as short texts are.
        length = np.where(rng.random(BATCH) < 0.4, rng.integers(8, WINDOW, BATCH), WINDOW)
        batch[np.arange(batch.shape[1]) >= length[:, None]] = 0
        rate = LEARNING_RATE * (1 - update / (updates + 1)) / (1 - 0.9**update) * np.sqrt(1 - 0.99**update)
        for layer, mean, square, slope in zip(network[1:], means, squares, gradients(network, batch, labels[picked]), strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            layer -= (rate * mean / (np.sqrt(square) + 1e-7)).astype(np.float32)
    return network


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts; where each window starts and its text stops; and where the windows
    of each text begin (with the total at the end).

    A text's last window ends with the text, so only a text shorter than a window has a short
    one. Empty and null texts have none.
    """
    values = texts.cast(pa.large_binary()).fill_null(b"")
    buffers = values.buffers()
    bounds = np.frombuffer(buffers[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(buffers[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    counts = -(-np.diff(bounds) // WINDOW)
    first = np.append(0, np.cumsum(counts))
    text = np.repeat(np.arange(len(counts)), counts)
    even = bounds[text] + (np.arange(first[-1]) - first[text]) * WINDOW
    last = np.maximum(bounds[1:] - WINDOW, bounds[:-1])
    return data, np.minimum(even, last[text]), bounds[text + 1], first


def _cut(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The windows from ``starts`` on, with zeros after ``stops`` and after WINDOW bytes."""
    places = np.arange(WINDOW + _WIDEST - 1)
    at = starts[:, None] + places
    inside = (at < stops[:, None]) & (places < WINDOW)
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0) if len(starts) else np.zeros(at.shape, np.uint8)


def train(labelled: DataFrame, key: str = "doc_id", sample_texts: int = SAMPLE_TEXTS) -> Network:
    """A network for the languages of ``labelled`` (``key``, ``text``, ``lang``).

    Rows without a text or language teach nothing. Without any row the network has no language.
    """
    labelled = labelled.select(key, "text", "lang").where("text <> '' and lang is not null")
    # One row per language; the number of languages that are learnt is bounded.
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    languages = sorted(row["lang"] for row in counts)
    if not languages:
        return Network.start([], np.random.default_rng(7))
    number, share = F.lit(None).cast("int"), F.lit(0.0)
    for row in counts:
        number = F.when(F.col("lang") == row["lang"], languages.index(row["lang"])).otherwise(number)
        share = F.when(F.col("lang") == row["lang"], sample_texts / row["count"]).otherwise(share)
    order = F.xxhash64(key, "text")
    drawn = F.shiftrightunsigned(order, 11) / F.lit(float(1 << 53)) < share
    # The limit matters only where many rows are alike and are drawn together.
    sample = labelled.where(drawn).select(order.alias("order"), number.alias("number"), "text")
    sample = sample.orderBy("order", "number").limit(2 * sample_texts * len(languages))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            data, starts, stops, first = windows_of(batch.column("text"))
            counts = np.diff(first)
            order = batch.column("order").to_numpy().view(np.uint64)
            for pick in range(SAMPLE_WINDOWS):
                rows = np.flatnonzero(counts > pick)
                # Evenly spaced windows, from a place on that the hash gives.
                drawn = (order[rows] % counts[rows].astype(np.uint64)).astype(np.int64) + pick * counts[rows] // SAMPLE_WINDOWS
                at = first[rows] + drawn % counts[rows]
                windows = _cut(data, starts[at], stops[at])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(order[rows].view(np.int64)),
                        batch.column("number").take(pa.array(rows)),
                        pa.array([w.tobytes() for w in windows], pa.binary()),
                    ],
                    names=["order", "number", "window"],
                )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        windows = np.frombuffer(b"".join(table["window"].to_pylist()), np.uint8).reshape(len(table), -1)
        network = fit(languages, windows, table["number"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([layer.tobytes() for layer in network[1:]], pa.binary())], names=["layer"])

    windows = sample.mapInArrow(extract, "order long, number int, window binary")
    learnt = windows.repartition(1).sortWithinPartitions("order", "number", "window").mapInArrow(learn, "layer binary").collect()
    shapes = [layer.shape for layer in Network.start(languages, np.random.default_rng(7))[1:]]
    return Network(languages, *[np.frombuffer(row.layer, np.float32).reshape(s) for row, s in zip(learnt, shapes, strict=True)])


def identify(documents: DataFrame, network: Network) -> DataFrame:
    """``documents`` with ``language`` and ``confidence``, the network's probability for it.

    A text that is null or has no letter gets ``und`` and 0, as does every text if the network
    knows no language. The new columns replace columns of those names; others pass through.
    """
    kept = documents.drop("language", "confidence")
    added = [T.StructField("language", T.StringType()), T.StructField("confidence", T.DoubleType())]
    schema = T.StructType([*kept.schema.fields, *added])
    shared = documents.sparkSession.sparkContext.broadcast(network)
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value
        for batch in sliced(batches):
            data, starts, stops, first = windows_of(batch.column("text"))
            counts = np.diff(first)
            total = np.zeros((len(batch), len(network.languages) + 1))
            row = np.repeat(np.arange(len(batch)), counts)
            for start in range(0, len(starts), 64 * _CHUNK):
                part = slice(start, start + 64 * _CHUNK)
                found = probabilities(network, _cut(data, starts[part], stops[part])) if network.languages else np.zeros((0, 0))
                for column in range(found.shape[1]):
                    total[:, column] += np.bincount(row[part], found[:, column], len(batch))
            total /= np.maximum(counts, 1)[:, None]
            known = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False) & bool(network.languages)
            best = np.where(known, total.argmax(axis=1), len(network.languages))
            languages = pa.array([*network.languages, UNKNOWN]).take(pa.array(best))
            confidence = np.minimum(total[np.arange(len(batch)), best], 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], languages, pa.array(confidence)], names=schema.names)

    # Until the language is known, its column says whether there can be one.
    return kept.select("*", has_letter.alias("language")).mapInArrow(label, schema)
