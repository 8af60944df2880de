"""Approximate nearest neighbours by inner product, with an inverted multi-index.

Each half of a vector is quantised on its own against ``CENTROIDS`` centroids, so an index
entry lies in the cell of a centroid pair. A query visits pairs in order of their summed
distance, which a heap yields without sorting all pairs, until the visited cells hold
``VISITED_SHARE`` of all entries. Those entries are ranked by their exact inner product.

The share trades recall for work. Vectors without clear clusters need a large one.

Equal vectors are one entry with their smallest ids, as no more of them can be among the
nearest: a vector that a third of all rows repeat is a single entry. Entries and queries are
dealt into blocks of bounded size by hash, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendfeed.session import reliable_checkpoint

CENTROIDS = 32
VISITED_SHARE = 0.65
# Centroids are fitted on at most this many distinct vectors, the first by a hash.
SAMPLE_ROWS = 20_000
ENTRY_BLOCK, QUERY_BLOCK = 4096, 1024
_ROUNDING = 1e-9


def _fit(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means; fewer if there are fewer distinct points."""
    points = np.unique(points, axis=0)
    centroids = points[np.random.default_rng(0).permutation(len(points))[:count]].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centroids)
        for c in np.unique(nearest):
            centroids[c] = points[nearest == c].mean(axis=0)
    return centroids


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def visited_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells in order of summed distance until they hold ``enough`` entries.

    ``left`` and ``right`` are the query's distances to the centroids of each half, and
    ``sizes[i, j]`` is the number of entries of pair (i, j), which is cell
    i * len(right) + j.
    """
    rows, columns = np.argsort(left, kind="stable").tolist(), np.argsort(right, kind="stable").tolist()
    a, b = left[rows].tolist(), right[columns].tolist()
    heap, cells, held = [(a[0] + b[0], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cells.append(rows[i] * len(columns) + columns[j])
        held += int(sizes[rows[i], columns[j]])
        if j + 1 < len(columns):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return cells


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has finite components only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``count`` best scores of each row, and of ties with the last."""
    if scores.shape[1] > count:
        last = np.partition(scores, scores.shape[1] - count, axis=1)[:, scores.shape[1] - count, None]
        return np.nonzero((scores >= last - _ROUNDING) & np.isfinite(scores))
    return np.nonzero(np.isfinite(scores))


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, neighbours: int = 20, visited_share: float = VISITED_SHARE
) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row (vec_id, embedding) that
    ``is_query`` marks, the nearest rows found, ties to the smaller id.

    A row is never its own neighbour, nor is another row with its id. Rows take no part if
    their id is null, or their vector is null, zero, not finite throughout or of another
    length than most sampled ones. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    schema = "query_id long, rank int, vec_id long, score double"
    order = Window.partitionBy("embedding").orderBy("vec_id")
    least = rows.select("vec_id", "embedding").distinct().withColumn("place", F.row_number().over(order))
    entries = least.where(F.col("place") <= neighbours + 1).groupBy("embedding").agg(F.collect_list("vec_id").alias("ids"))
    entries = reliable_checkpoint(entries)

    hashed = entries.orderBy(F.xxhash64("embedding")).limit(SAMPLE_ROWS).select("embedding").toArrow()["embedding"]
    sample = hashed.to_pylist()
    if not sample:
        return spark.createDataFrame([], schema)
    lengths, counts = np.unique([len(x) for x in sample], return_counts=True)
    width = int(lengths[counts.argmax()])
    half = (width + 1) // 2
    points = np.array([x for x in sample if len(x) == width], np.float64)
    codebooks = _fit(points[:, :half], CENTROIDS), _fit(points[:, half:], CENTROIDS)
    shape = len(codebooks[0]), len(codebooks[1])

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = _matrix(batch.column(0))
                cell = _nearest(points[:, :half], codebooks[0]) * shape[1] + _nearest(points[:, half:], codebooks[1])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell)], names=["embedding", "ids", "cell"])

    vector_type = vectors.schema["embedding"].dataType.simpleString()
    entries = entries.where(F.size("embedding") == width)
    index = reliable_checkpoint(entries.mapInArrow(cells, f"embedding {vector_type}, ids array<long>, cell long"))
    sizes = np.zeros(shape[0] * shape[1], np.int64)
    for cell, count in index.groupBy("cell").count().collect():  # at most CENTROIDS**2 rows
        sizes[cell] = count
    total = int(sizes.sum())
    enough = max(neighbours + 1, int(np.ceil(total * visited_share)))

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                points = _matrix(batch.column(1))
                # For the inner product, the nearest centroid has the largest product.
                left, right = -points[:, :half] @ codebooks[0].T, -points[:, half:] @ codebooks[1].T
                marks = np.zeros((len(points), len(sizes)), bool)
                for q in range(len(points)):
                    marks[q, visited_cells(left[q], right[q], sizes.reshape(shape), enough)] = True
                packed = pa.array([m.tobytes() for m in np.packbits(marks, axis=1)], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, packed], names=["query_id", "embedding", "cells"])

    asked = rows.where("is_query").where(F.size("embedding") == width).select(F.col("vec_id").alias("query_id"), "embedding")
    asked = asked.distinct().mapInArrow(traverse, f"query_id long, embedding {vector_type}, cells binary")
    asked = reliable_checkpoint(asked)
    entry_blocks, query_blocks = -(-total // ENTRY_BLOCK), max(1, -(-asked.count() // QUERY_BLOCK))

    def meet(entries: pa.Table, queries: pa.Table) -> pa.Table:
        """The best neighbours that a block of queries has in a block of entries."""
        entries = entries.sort_by("cell").combine_chunks()
        queries = queries.combine_chunks()
        points, asked = (_matrix(t["embedding"].combine_chunks()) if len(t) else np.zeros((0, width)) for t in (entries, queries))
        scores = np.full((len(asked), len(points)), -np.inf)
        marks = np.unpackbits(np.frombuffer(b"".join(queries["cells"].to_pylist()), np.uint8).reshape(len(asked), -1), axis=1)
        cell, starts = np.unique(entries["cell"].to_numpy(), return_index=True)
        for c, a, b in zip(cell, starts, [*starts[1:], len(points)], strict=True):
            visitors = np.flatnonzero(marks[:, c])
            scores[visitors, a:b] = asked[visitors] @ points[a:b].T
        query, entry = _best(scores, neighbours + 1)
        exact = (asked[query] * points[entry]).sum(axis=1)
        ids = entries["ids"].combine_chunks()
        counts, offsets = ids.value_lengths().to_numpy()[entry], ids.offsets.to_numpy()[entry] - ids.offsets.to_numpy()[0]
        place = np.repeat(offsets - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        vec_id, query, exact = ids.flatten().to_numpy()[place], np.repeat(query, counts), np.repeat(exact, counts)
        other = vec_id != queries["query_id"].to_numpy()[query]
        vec_id, query, exact = vec_id[other], query[other], exact[other]
        order = np.lexsort((vec_id, -exact, query))
        rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order = order[rank < neighbours]
        return pa.table({"query_id": queries["query_id"].to_numpy()[query[order]], "vec_id": vec_id[order], "score": exact[order]})

    def dealt(table: DataFrame, key: str, own: str, blocks: int, other: str, others: int) -> DataFrame:
        table = table.withColumn(own, F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
        return table.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    left = dealt(index, "embedding", "entry_block", entry_blocks, "query_block", query_blocks)
    right = dealt(asked, "query_id", "query_block", query_blocks, "entry_block", entry_blocks)
    keys = ["entry_block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")
