"""Substring dedup: remove every passage of ``WINDOW_WORDS`` words or more that stands
anywhere else in the corpus too.

All windows of that many consecutive words are counted exactly, without shuffling each of
them. The smallest hash among a window's short word runs, its seeds, is its minimiser.
Consecutive windows mostly share it, so they travel as one packed string (a super-k-mer) to
the bucket of their minimiser. Equal windows have equal minimisers and meet in one bucket,
where sorting counts them.

Frequent seeds would send much of the corpus to a few buckets. Seeds above ``HOT_SHARE`` of
all positions are found first and ordered last, so a window has such a minimiser only if it
consists of frequent seeds alone. Repeats within a few megabytes of text are settled where
they are read, and one copy of each goes on: a passage in a third of all documents sends one
string per slice of text, not one per document.

Windows are judged on the input, not on what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trendfeed.llm.words import Words, chained, sliced, split

WINDOW_WORDS = 35
SEED_WORDS = 4
HOT_SHARE = 1 / 8000
BUCKET_WORDS = 1_000_000
_LANE_MASK = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def _same_text(words: Words, a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """Whether the ``count`` words from a[i] on are those from b[i] on, byte for byte."""
    from_a, from_b = words.starts[a], words.starts[b]
    length = words.ends[a + count - 1] - from_a
    same = length == words.ends[b + count - 1] - from_b
    active, offset = np.flatnonzero(same), 0
    while len(active):
        left = length[active] - offset
        differ = (words.lanes[from_a[active] + offset] ^ words.lanes[from_b[active] + offset]) & _LANE_MASK[
            np.minimum(left, 8)
        ]
        same[active[differ != 0]] = False
        active, offset = active[(differ == 0) & (left > 8)], offset + 8
    return same


def _compare(words: Words, hashes: np.ndarray, at: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For the windows that start at ``at``: whether another of them is equal, and whether
    an equal one comes earlier in sorted order."""
    prints = chained(hashes, count)[at]
    order = np.argsort(prints)
    prints = prints[order]
    pairs = np.flatnonzero(prints[1:] == prints[:-1])
    pairs = pairs[_same_text(words, at[order[pairs]], at[order[pairs + 1]], count)]
    repeated, later = np.zeros(len(at), bool), np.zeros(len(at), bool)
    repeated[order[pairs]] = repeated[order[pairs + 1]] = True
    later[order[pairs + 1]] = True
    return repeated, later


def _runs(breaks: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of chosen items; a run ends before a break."""
    starts = chosen.copy()
    starts[1:] &= breaks[1:] | ~chosen[:-1]
    ends = chosen.copy()
    ends[:-1] &= breaks[1:] | ~chosen[1:]
    return np.flatnonzero(starts), np.flatnonzero(ends)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the ``width`` values from each position on (cut at the end)."""
    have, out = 1, values.copy()
    while have < width:
        step = min(have, width - have)
        if step < len(out):
            out[:-step] = np.minimum(out[:-step], out[step:])
        have += step
    return out


def _frequent_seeds(documents: DataFrame, seed_words: int) -> tuple[np.ndarray, int]:
    """Seeds above HOT_SHARE of all positions, and the number of positions.

    Such a seed has that share in some slice of the corpus too, so slices report only
    their own frequent seeds. At most 2 / HOT_SHARE seeds reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = split(batch.column(0))
            seeds = chained(words.hashes(), seed_words)[words.left_in_document() >= seed_words]
            values, counts = np.unique(seeds, return_counts=True)
            often = counts >= max(2, len(seeds) * HOT_SHARE / 4)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([None, *values[often].view(np.int64).tolist()], pa.int64()),
                    pa.array([len(seeds), *counts[often].tolist()], pa.int64()),
                ],
                names=["seed", "n"],
            )

    counted = documents.select("text").mapInArrow(count, "seed long, n long")
    total = counted.where("seed is null").agg(F.sum("n")).first()[0] or 0
    frequent = counted.where("seed is not null").groupBy("seed").agg(F.sum("n").alias("n"))
    seeds = frequent.where(F.col("n") >= max(2, total * HOT_SHARE / 2)).select("seed").toArrow()["seed"]
    return np.sort(seeds.to_numpy().view(np.uint64)), total


def _repeated_ranges(documents: DataFrame, window: int, seed_words: int) -> DataFrame:
    """Ranges of words, per document, that repeated windows cover; they may overlap."""
    spark = documents.sparkSession
    frequent, total = _frequent_seeds(documents, seed_words)
    hot = spark.sparkContext.broadcast(frequent)
    # About three words travel for each word of text.
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 3 * total // BUCKET_WORDS)
    id_type = documents.schema["doc_id"].dataType
    arrow_id = to_arrow_type(id_type)
    columns = ["bucket", "doc_id", "text_hash", "first_word", "end_word", "packed"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per slice of text and bucket: the places of super-k-mers, with an open end, and
        their packed words; and ranges that are known already, with their end."""
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in sliced(batches):
            words = split(batch.column("text"))
            hashes = words.hashes()
            at = np.flatnonzero(words.left_in_document() >= window)
            if not len(at):
                continue
            row = np.searchsorted(words.first, at, "right") - 1
            repeated, later = _compare(words, hashes, at, window)
            seeds = chained(hashes, seed_words)
            rank = seeds >> np.uint64(1)
            if len(hot.value):
                place = np.minimum(np.searchsorted(hot.value, seeds), len(hot.value) - 1)
                rank |= (hot.value[place] == seeds).astype(np.uint64) << np.uint64(63)
            minimiser = _sliding_minimum(rank, window - seed_words + 1)[at]
            apart = np.ones(len(at), bool)
            apart[1:] = at[1:] != at[:-1] + 1
            known_from, known_to = _runs(apart, repeated)
            changes = apart.copy()
            changes[1:] |= minimiser[1:] != minimiser[:-1]
            sent_from, sent_to = _runs(changes, ~later)

            bucket = np.concatenate([minimiser[sent_from] % np.uint64(buckets), row[known_from] % buckets]).astype(np.int32)
            begin = np.concatenate([sent_from, known_from])
            ends = np.concatenate([np.zeros(len(sent_from), np.int64), at[known_to] + window - words.first[row[known_to]]])
            order = np.argsort(bucket, kind="stable")
            texts = [words.text(a, b) for a, b in zip(at[sent_from].tolist(), (at[sent_to] + window).tolist(), strict=True)]
            texts += [b""] * len(known_from)
            bounds = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
            begin, offsets = begin[order], pa.array(bounds, pa.int32())
            packed = [
                compress(b"\n".join([texts[i] for i in order[a:b].tolist()]))
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
            ]
            rows = pa.array(row[begin])
            lists = [
                batch.column("doc_id").take(rows),
                batch.column("text_hash").take(rows),
                pa.array((at[begin] - words.first[row[begin]]).astype(np.int64)),
                pa.array(ends[order]),
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket[order][bounds[:-1]]),
                    *[pa.ListArray.from_arrays(offsets, x) for x in lists],
                    pa.array(packed, pa.binary()),
                ],
                names=columns,
            )

    def count(table: pa.Table) -> pa.Table:
        """Ranges of one bucket: the known ones, and those its repeated windows cover."""
        places = [table[c].combine_chunks().flatten() for c in columns[1:5]]
        decompress = zstandard.ZstdDecompressor().decompress
        packed = [x for block in table["packed"].to_pylist() for x in decompress(block).split(b"\n")]
        words = split(pa.array(packed, pa.binary()))
        at = np.flatnonzero(words.left_in_document() >= window)
        string = np.searchsorted(words.first, at, "right") - 1
        repeated, _ = _compare(words, words.hashes(), at, window)
        apart = np.ones(len(at), bool)
        apart[1:] = at[1:] != at[:-1] + 1
        start, stop = _runs(apart, repeated)
        first, end = places[2].to_numpy(), places[3].to_numpy()
        known = np.flatnonzero(end)
        source = np.concatenate([known, string[start]])
        begins = np.concatenate([first[known], first[string[start]] + at[start] - words.first[string[start]]])
        ends = np.concatenate([end[known], first[string[stop]] + at[stop] - words.first[string[stop]] + window])
        return pa.Table.from_arrays(
            [places[0].take(pa.array(source)).cast(arrow_id), places[1].take(pa.array(source)), pa.array(begins), pa.array(ends)],
            names=columns[1:5],
        )

    name = id_type.simpleString()
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    blocks = texts.mapInArrow(
        pack,
        f"bucket int, doc_id array<{name}>, text_hash array<long>, first_word array<long>, end_word array<long>, packed binary",
    )
    return blocks.groupBy("bucket").applyInArrow(count, f"doc_id {name}, text_hash long, first_word long, end_word long")


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """``doc_id``, the ``text`` without repeated passages, its words joined by one space,
    and the numbers of words before (``n_words``) and removed (``n_removed``).

    Words are runs of characters other than ASCII blanks. A null text becomes an empty one;
    documents shorter than the window keep all words; repeated rows lose every window they
    share; an empty table gives no rows; other columns are ignored.
    """
    ranges = _repeated_ranges(documents, window, seed_words)
    found = ranges.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("first_word", "end_word")).alias("ranges"))
    found = found.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), "ranges")
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    joined = texts.join(found, same, "left").select("doc_id", "text", "ranges")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            words = split(batch.column("text"))
            ranges = batch.column("ranges")
            inside = np.zeros(len(words.starts) + 1, np.int64)
            base = np.repeat(words.first[:-1], ranges.value_lengths().fill_null(0).to_numpy())
            pairs = ranges.flatten()
            np.add.at(inside, base + pairs.field(0).to_numpy(), 1)
            np.add.at(inside, base + pairs.field(1).to_numpy(), -1)
            kept = np.cumsum(inside[:-1]) == 0
            start, stop = _runs(_document_starts(words), kept)
            pieces = [words.text(a, b + 1) for a, b in zip(start.tolist(), stop.tolist(), strict=True)]
            bounds = np.searchsorted(start, words.first).tolist()
            texts = [b" ".join(pieces[a:b]).decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            removed = np.concatenate([[0], np.cumsum(~kept)])[words.first]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(np.diff(words.first)), pa.array(np.diff(removed))],
                names=["doc_id", "text", "n_words", "n_removed"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(remove, f"doc_id {id_type}, text string, n_words long, n_removed long")


def _document_starts(words: Words) -> np.ndarray:
    marks = np.zeros(len(words.starts), bool)
    marks[words.first[:-1][words.first[:-1] < len(marks)]] = True
    return marks
