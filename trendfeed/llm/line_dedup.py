"""Line dedup: strip boilerplate lines, those that spread over many sites.

A line's spread is its number of distinct sites. Sites are collected per line hash in
HyperLogLog sketches, which merge before and after the shuffle, so a line that stands in a
third of all documents costs one small sketch per task. An estimate far from the threshold
decides; lines near it get an exact distinct count.

Boilerplate frames content, so only documents that keep most of their text bear witness: a line
is boilerplate if it stands on enough sites in such documents. It is then stripped everywhere,
also from a page that is little more than a menu. The lines of a document that is copied from
site to site make up all of it wherever they stand, and stay; document-level dedup decides on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendfeed.session import reliable_checkpoint

SITES = 10
MIN_CHARS = 20
# Relative error of a sketch with 2**12 registers is about 1.6 %; the band is ten times that.
SKETCH_LOG2_REGISTERS = 12
NEAR = 0.16


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(lines: DataFrame, sites: int = SITES) -> DataFrame:
    """The hashes ``line`` found on at least ``sites`` distinct values of ``site``."""
    sketch = F.hll_sketch_agg("site", F.lit(SKETCH_LOG2_REGISTERS))
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(sketch).alias("estimate"))
    spread = reliable_checkpoint(spread.where(F.col("estimate") >= sites * (1 - NEAR)))
    clear = F.col("estimate") > sites * (1 + NEAR)
    # Distinct first: a very common line is then one row per site in the join.
    near = lines.distinct().join(spread.where(~clear).select("line"), "line", "left_semi")
    exact = near.groupBy("line").agg(F.countDistinct("site").alias("n")).where(F.col("n") >= sites)
    # Read from its own table, the join with the lines can split those of a very common line.
    return reliable_checkpoint(spread.where(clear).select("line").union(exact.select("line")))


def strip_boilerplate(
    documents: DataFrame, site: str = "source", sites: int = SITES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """All documents with boilerplate lines taken out of ``text``, and how many
    (``removed_lines``).

    Lines end at a line feed and are compared without outer spaces; shorter ones than
    ``min_chars`` stay. A null text stays null and an empty one empty. A null site counts as
    none. Rows with equal doc_id and text are treated alike. ``removed_lines`` replaces a column
    of that name; other columns pass through.
    """
    documents = documents.drop("removed_lines")
    # The whole row travels as one struct, so that no name of its columns can clash.
    rows = documents.select(
        F.struct("*").alias("row"), F.col("doc_id").alias("doc"), F.xxhash64("text").alias("text_hash")
    )
    distinct = F.array_distinct(F.split("text", "\n"))
    # What concerns the whole text is computed before its lines are told apart, so once.
    whole = documents.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.when(F.col(site).isNotNull(), F.xxhash64(site)).alias("site"),
        F.length(F.array_join(distinct, "")).alias("size"),
        distinct.alias("distinct"),
    )
    lines = (
        whole.select("doc_id", "text_hash", "site", "size", F.explode("distinct").alias("line_text"))
        .where(F.length(F.trim("line_text")) >= min_chars)
        .select("doc_id", "text_hash", "site", "size", _line_hash(F.col("line_text")).alias("line"), F.length("line_text").alias("chars"))
    )
    lines = reliable_checkpoint(lines)
    common = lines.join(boilerplate_lines(lines.select("line", "site"), sites), "line")
    common = common.groupBy("doc_id", "text_hash", "site", "size").agg(F.collect_set(F.struct("line", "chars")).alias("common"))
    common = reliable_checkpoint(common)
    share = F.aggregate("common", F.lit(0), lambda total, x: total + x["chars"])
    witnesses = common.where(share * 2 <= F.col("size")).select(F.explode("common.line").alias("line"), "site")
    spread = boilerplate_lines(witnesses, sites)
    found = common.select("doc_id", "text_hash", F.explode("common.line").alias("line")).join(spread, "line")
    found = found.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("found"))
    joined = rows.join(
        found.withColumnRenamed("text_hash", "found_hash"),
        F.col("doc").eqNullSafe(F.col("doc_id")) & (F.col("text_hash") == F.col("found_hash")),
        "left",
    )
    text = F.col("row.text")
    split = F.split(text, "\n")
    left = F.filter(split, lambda x: ~(F.array_contains("found", _line_hash(x)) & (F.length(F.trim(x)) >= min_chars)))
    result = joined.select("row", F.when(F.col("found").isNotNull(), left).alias("left"))
    return result.select(
        *[
            F.coalesce(F.array_join("left", "\n"), text).alias(c) if c == "text" else F.col("row")[c].alias(c)
            for c in documents.columns
        ],
        F.coalesce(F.size(split) - F.size("left"), F.lit(0)).alias("removed_lines"),
    )
