"""Near-duplicate documents: groups that are linked by Jaccard similarity of word shingles.

1. Every document's distinct shingles get a circulant MinHash signature. One fixed
   permutation spreads the shingles, and a second one, shifted by one place per coordinate,
   gives all coordinates. Rows of coordinates form bands.
2. Documents with equal shingle sets are one node from here on. Nodes that share a band
   value are a bucket, and buckets that share a node form a candidate group. A bucket is held
   together by edges to its least node, so pairs within it are never listed.
3. The texts of each candidate group meet in one task, where links are confirmed on full
   sets. A group of over ``BLOCK_DOCUMENTS`` nodes is dealt into blocks, and every two
   blocks meet, so that no link is lost and no task holds more than two blocks.
4. Connected components of the confirmed links are the classes.

Words are runs of characters other than ASCII blanks, with A-Z lower-cased. With 48 bands of
6 rows, a pair at similarity 0.8 shares no band with a chance of 1 in 2,000,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendfeed.llm.components import components
from trendfeed.llm.words import distinct_shingles, mix, sliced, split
from trendfeed.session import reliable_checkpoint

SHINGLE_WORDS = 5
SIMILARITY = 80  # per cent
BANDS, ROWS = 48, 6
BLOCK_DOCUMENTS = 4000
_CHUNK = 100_000


def _permuted(x: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers, in place."""
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        np.right_shift(x, np.uint32(shift), out=spare)
        np.bitwise_xor(x, spare, out=x)
        np.multiply(x, np.uint32(factor), out=x)
    return x


def signatures(shingles: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """MinHash coordinates (documents x size) of non-empty shingle sets, of which document
    d has ``shingles[first[d]:first[d + 1]]``."""
    spread = (mix(shingles) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(first) - 1, size), np.uint32)
    start = 0
    while start < len(first) - 1:
        stop = max(start + 1, int(np.searchsorted(first, first[start] + _CHUNK, "right")) - 1)
        part = spread[first[start] : first[stop]]
        bounds = first[start:stop] - first[start]
        shifted, spare = np.empty_like(part), np.empty_like(part)
        for k in range(size):
            np.subtract(part, np.uint32(k), out=shifted)
            out[start:stop, k] = np.minimum.reduceat(_permuted(shifted, spare), bounds)
        start = stop
    return out


def _described(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, text_hash, n_shingles, node, bands``: node is a hash of the shingle set,
    null without words."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            shingles, first = distinct_shingles(split(batch.column("text"), lower=True), shingle_words)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            bounds = np.append(first[full], first[-1])
            node, bands = np.zeros(len(sizes), np.int64), np.zeros((len(full), BANDS), np.int64)
            if len(full):
                node[full] = mix(np.add.reduceat(mix(shingles), first[full]) ^ sizes[full].astype(np.uint64)).view(np.int64)
                rows = signatures(shingles, bounds, BANDS * ROWS).astype(np.uint64).reshape(len(full), BANDS, ROWS)
                value = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
                for r in range(ROWS):
                    value = mix(value * np.uint64(0x9E3779B97F4A7C15) ^ rows[:, :, r])
                bands = value.view(np.int64)
            offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_hash"),
                    pa.array(sizes),
                    pa.array(node, mask=sizes == 0),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel())),
                ],
                names=["doc_id", "text_hash", "n_shingles", "node", "bands"],
            )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        describe, f"doc_id {id_type}, text_hash long, n_shingles long, node long, bands array<long>"
    )


def _candidate_edges(described: DataFrame) -> DataFrame:
    """Edges between each node and the least node of each of its buckets."""
    nodes = described.where("node is not null").groupBy("node").agg(F.first("bands").alias("bands"))
    entries = nodes.select("node", F.explode("bands").alias("band"))
    buckets = entries.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("members"))
    pairs = entries.join(buckets.where("members > 1").select("band", "hub"), "band").where("node <> hub")
    return pairs.select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()


def _linked(codes: np.ndarray, first: np.ndarray, similarity: int) -> np.ndarray:
    """For each set, the least index it is connected with through links; the sets are
    ``codes[first[i]:first[i + 1]]``, numbers from 0."""
    sizes = np.diff(first)
    root = np.arange(len(sizes))
    inside = np.zeros(int(codes.max()) + 1, bool)
    for i in range(len(sizes)):
        if not root.any():
            break  # all are connected
        own = codes[first[i] : first[i + 1]]
        inside[own] = True
        shared = np.add.reduceat(inside[codes], first[:-1], dtype=np.int64)
        inside[own] = False
        links = 100 * shared >= similarity * (sizes + sizes[i] - shared)
        joined = np.unique(root[links])
        if len(joined) > 1:
            root[np.isin(root, joined)] = joined[0]
    return root


def _confirmed_edges(documents: DataFrame, described: DataFrame, groups: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """Edges (a, b) between nodes that connect all nodes joined by links."""
    # One row stands for all that share a shingle set, chosen before anything is joined.
    nodes = described.where("node is not null").groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))
    members = nodes.join(groups, "node")
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("blocks"))
    # Block i of a group meets every block j; a group of one block is one meeting.
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = (
        members.join(sizes, "root")
        .select("node", "root", "row", own.alias("own"), other.alias("other"))
        .select("node", "root", "row", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("row.doc_id")) & (F.col("d.text_hash") == F.col("row.text_hash"))
    meeting = texts.join(placed, same).select("root", "i", "j", "node", "text")

    def confirm(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node = table["node"].to_numpy()
        sets, bounds = [], [0]
        for batch in sliced(table.to_batches()):
            shingles, first = distinct_shingles(split(batch.column("text"), lower=True), shingle_words)
            sets.append(shingles)
            bounds.extend((first[1:] + bounds[-1]).tolist())
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
        root = _linked(codes, np.array(bounds), similarity)
        joined = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": node[joined], "b": node[root[joined]]})

    return meeting.groupBy("root", "i", "j").applyInArrow(confirm, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash`` (xxhash64 of the text),
    ``n_shingles``, ``component_id`` (the least doc_id of its class) and ``leader``, true
    for the one (doc_id, text) that stands for the class.

    A document with fewer words than a shingle is one shingle. Without words it is a class
    of its own. Equal rows are leaders together. Null ids come last in a class. Other
    columns are ignored.
    """
    described = reliable_checkpoint(_described(documents, shingle_words))
    groups = components(_candidate_edges(described))
    slim = described.drop("bands")
    classes = components(_confirmed_edges(documents, slim, groups, shingle_words, similarity))
    labelled = slim.join(classes, "node", "left").withColumn("root", F.coalesce("root", "node"))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    least = labelled.where("root is not null").groupBy("root").agg(F.min(order).alias("least"))
    # Read from its own table, the join can split the rows of a class that holds much of the corpus.
    least = reliable_checkpoint(least)
    row = F.coalesce("least", order)
    return labelled.join(least, "root", "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        row["doc_id"].alias("component_id"),
        (F.col("doc_id").eqNullSafe(row["doc_id"]) & F.col("text_hash").eqNullSafe(row["text_hash"])).alias("leader"),
    )


def without_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """One document of each class, the one with the least doc_id, with all its columns."""
    found = near_duplicates(documents, shingle_words, similarity)
    leaders = found.where("leader").select(F.col("doc_id").alias("leader_id"), F.col("text_hash").alias("leader_hash"))
    # The whole row travels as one struct, so that no name of its columns can clash.
    rows = documents.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("leader_id")) & (F.col("text_hash") == F.col("leader_hash"))
    return rows.join(leaders, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
