"""Benchmark decontamination: find test items that occur inside documents.

Containment is the share of an item's distinct word shingles that the document also has,
so a short item is found however long the document around it is. Words are runs of
letters and digits with A-Z lower-cased; punctuation and spacing don't matter.

The search is a MinHash containment search, partitioned by item size. An item is
represented by the smallest hashes of its shingles. An item of n shingles that reaches the
threshold misses at most m of them, so any m + 1 of its hashes hold one that the document
has: the sketch length follows from the largest size of the item's partition, and the
search loses nothing. Each candidate is then verified on all shingles of both sides.

The items are the query set. They go to the tasks in blocks of bounded size, each block
against all documents; documents are neither shuffled nor collected.

Defined cases: a null or wordless text contains nothing and is contained nowhere; an item
with fewer words than a shingle is one shingle, looked up among the document's runs of as
many words; repeated rows are each reported; an empty
table on either side gives no rows; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from trendfeed.llm.words import ALPHANUMERIC, distinct_shingles, sliced, split

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BLOCK_SHINGLES = 4_000_000
_FILTER_BITS = 20


class ItemBlock:
    """Shingles of a bounded number of items, with a size-partitioned sketch index."""

    def __init__(self, ids: list, shingles: list[np.ndarray], containment: float, shorter: set[int]):
        """``shorter`` has the word counts of the items that are shorter than a shingle."""
        self.ids, self.shingles, self.shorter = ids, shingles, sorted(shorter)
        sizes = np.array([len(x) for x in shingles])
        self.needed = np.array([math.ceil(containment * n - 1e-9) for n in sizes], np.int64)
        hashes, items = [], []
        # Partition p holds items of 2**p to 2**(p + 1) - 1 shingles.
        partitions = np.frexp(sizes)[1]
        for p in np.unique(partitions):
            members = np.flatnonzero(partitions == p)
            length = int((sizes - self.needed)[members].max()) + 1
            for item in members:
                sketch = shingles[item][:length]  # sorted, so these are the minima
                hashes.append(sketch)
                items.append(np.full(len(sketch), item))
        hashes, items = np.concatenate(hashes), np.concatenate(items)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.items = hashes[order], items[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def matches(self, texts: pa.Array, shingle_words: int) -> Iterator[tuple[int, int, int]]:
        """(row, item, shared shingles) of every text that contains an item."""
        runs, first = distinct_shingles(split(texts, ALPHANUMERIC, lower=True), shingle_words, self.shorter)
        possible = np.flatnonzero(self.filter[runs >> np.uint64(64 - _FILTER_BITS)])
        begin = np.searchsorted(self.hashes, runs[possible], "left")
        count = np.searchsorted(self.hashes, runs[possible], "right") - begin
        at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
        rows = np.repeat(np.searchsorted(first, possible, "right") - 1, count)
        for pair in np.unique(rows * len(self.ids) + self.items[at]).tolist():
            row, item = divmod(pair, len(self.ids))
            own = runs[first[row] : first[row + 1]]
            wanted = self.shingles[item]
            place = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            shared = int((own[place] == wanted).sum())
            if shared >= self.needed[item]:
                yield row, item, shared


def _item_blocks(
    items: DataFrame, item_id: str, shingle_words: int, containment: float, least_words: int = 1
) -> Iterator[ItemBlock]:
    """The distinct items of at least ``least_words`` words, in blocks of at most about
    BLOCK_SHINGLES shingles."""
    ids, held, total, shorter = [], [], 0, set()
    for row in items.select(item_id, "text").where("text IS NOT NULL").distinct().toLocalIterator():
        words = split(pa.array([row[1]], pa.string()), ALPHANUMERIC, lower=True)
        runs, _ = distinct_shingles(words, shingle_words)
        if len(words.starts) < least_words:
            continue
        ids.append(row[0])
        held.append(runs)
        total += len(runs)
        if len(words.starts) < shingle_words:
            shorter.add(len(words.starts))
        if total >= BLOCK_SHINGLES:
            yield ItemBlock(ids, held, containment, shorter)
            ids, held, total, shorter = [], [], 0, set()
    if ids:
        yield ItemBlock(ids, held, containment, shorter)


def contained_items(
    documents: DataFrame,
    items: DataFrame,
    document_id: str = "doc_id",
    item_id: str = "item_id",
    shingle_words: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """One row per document and item inside it: both ids, the item's number of distinct
    shingles, how many of them the document has, and that share."""
    spark = documents.sparkSession
    item_type = to_arrow_type(items.schema[item_id].dataType)
    schema = T.StructType(
        [
            T.StructField(document_id, documents.schema[document_id].dataType),
            T.StructField(item_id, items.schema[item_id].dataType),
            T.StructField("item_shingles", T.LongType()),
            T.StructField("shared_shingles", T.LongType()),
            T.StructField("containment", T.DoubleType()),
        ]
    )
    found = spark.createDataFrame([], schema)
    texts = documents.select(document_id, "text")
    for block in _item_blocks(items, item_id, shingle_words, containment):
        shared_block = spark.sparkContext.broadcast(block)

        def search(batches, shared_block=shared_block):
            block = shared_block.value
            for batch in sliced(batches):
                hits = list(block.matches(batch.column(1), shingle_words))
                if hits:
                    rows, matched, shared = map(list, zip(*hits, strict=True))
                    sizes = [len(block.shingles[i]) for i in matched]
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0).take(pa.array(rows)),
                            pa.array([block.ids[i] for i in matched], item_type),
                            pa.array(sizes, pa.int64()),
                            pa.array(shared, pa.int64()),
                            pa.array(np.array(shared) / np.array(sizes)),
                        ],
                        names=schema.names,
                    )

        found = found.union(texts.mapInArrow(search, schema))
    return found


def without_contained_items(
    documents: DataFrame,
    items: DataFrame,
    item_id: str = "item_id",
    shingle_words: int = SHINGLE_WORDS,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """The documents that contain no item, with all their columns.

    An item shorter than a shingle is no reason to drop a document, as a word or two occur
    anywhere by chance; :func:`contained_items` reports such matches.
    """
    for block in _item_blocks(items, item_id, shingle_words, containment, least_words=shingle_words):
        shared_block = documents.sparkSession.sparkContext.broadcast(block)

        def clean(batches, shared_block=shared_block):
            for batch in sliced(batches):
                keep = np.ones(len(batch), bool)
                keep[[row for row, _, _ in shared_block.value.matches(batch.column("text"), shingle_words)]] = False
                yield batch.filter(pa.array(keep))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents
