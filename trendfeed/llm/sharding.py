"""Sharding by rendezvous hashing: every record key draws a score for every shard, and the
best score wins.

A record's shard depends on its key and the shard list alone. When a shard is added, a
record either keeps its shard or goes to the new one; a shard of weight w receives a share
in proportion to w. Null keys count as one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a key among shards with these weights."""
    draws = []
    for shard, weight in enumerate(weights):
        # 53 hash bits as a number strictly between 0 and 1; -ln(u) / w is an exponential
        # draw of rate w, and the least of such draws is shard s with chance w / sum(w).
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        draw = -F.log((bits + F.lit(0.5)) * F.lit(2.0**-53)) / F.lit(float(weight))
        draws.append(F.struct(draw.alias("draw"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"] if draws else F.lit(None).cast("int")


def shard_slots(records: DataFrame, columns: Sequence[str], shard: str = "shard", buckets: int = 1024) -> DataFrame:
    """Add ``slot``: each record's place in its shard, from 0 without gaps.

    ``columns`` are all columns that tell records apart. Equal records are counted before
    the shuffle, so a record repeated any number of times is one row there. A shard's
    records are numbered in ``buckets`` separate hash buckets, and a small table of bucket
    totals gives each bucket its first slot: no task sees a whole shard.
    """
    counted = records.groupBy(shard, *columns).agg(F.count("*").alias("_copies"))
    counted = counted.withColumn("_bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    totals = counted.groupBy(shard, "_bucket").agg(F.sum("_copies").alias("_total"))
    before = "rows between unbounded preceding and 1 preceding"
    offsets = totals.selectExpr(
        f"{shard} as _shard",
        "_bucket as _of_bucket",
        f"coalesce(sum(_total) over (partition by {shard} order by _bucket {before}), 0) as _offset",
    )
    order = ", ".join(columns)
    placed = counted.selectExpr(
        "*",
        f"coalesce(sum(_copies) over (partition by {shard}, _bucket order by {order} {before}), 0) as _earlier",
    )
    joined = placed.join(offsets, (F.col(shard) == F.col("_shard")) & (F.col("_bucket") == F.col("_of_bucket")))
    return joined.select(
        shard, *columns, F.explode(F.expr("sequence(0L, _copies - 1)")).alias("_copy"), "_offset", "_earlier"
    ).select(*columns, shard, (F.col("_offset") + F.col("_earlier") + F.col("_copy")).alias("slot"))


def shard_documents(documents: DataFrame, weights: Sequence[float], grown_weight: float = 1.0) -> DataFrame:
    """The shard and slot of every document, and its shard after one more is added.

    ``size`` is the text's UTF-8 length plus 1 and ``text_crc32`` its checksum; a null text
    counts as empty. ``law`` names what decides the shard: the key. Repeated rows get a
    slot each; an empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = documents.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    ).withColumn("shard", shard_of(F.col("doc_id"), weights))
    placed = shard_slots(records, ["doc_id", "size", "text_crc32"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), [*weights, grown_weight]).alias("grown_shard"),
    )
