"""Ordered operations that never hold a whole group, or the whole table, in one task.

A window partitioned only by a hot key (one region, one topic partition, one video)
sends every row of that key to a single task. These helpers split each group into
buckets that are monotone in the order, work inside a bucket with an ordinary window,
and carry the effect of earlier buckets through a small per-bucket summary. The
results are exact; only the summaries (one row per group and bucket, or per output
partition) ever meet in one place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendfeed.session import reliable_checkpoint

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    right = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    condition = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[f"_r_{k}"]) for k in keys])
    return left.join(right, condition, how).drop(*[f"_r_{k}" for k in keys])


def number_within(
    df: DataFrame,
    group: list[str],
    order: list[Column | str],
    bucket: Column,
    name: str = "seq",
) -> DataFrame:
    """Add the 1-based row number of each row within its group, in ``order``.

    ``bucket`` must not decrease along ``order`` within a group (an hour of the order's
    time, or an order number divided by a constant). Rows are numbered inside their
    (group, bucket) and shifted by the row counts of the group's earlier buckets. The
    counts come from the same windowed pass as the numbers, so the input is computed
    and shuffled once and the summary branch reuses that shuffle.
    """
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order)
    whole_bucket = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = (
        df.withColumn("_bucket", bucket)
        .withColumn("_inside", F.row_number().over(inside))
        .withColumn("_rows", F.count(F.lit(1)).over(whole_bucket))
    )
    counts = numbered.where(F.col("_inside") == 1).select(*group, "_bucket", "_rows")
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    joined = _null_safe_join(numbered, offsets, [*group, "_bucket"])
    return joined.withColumn(name, F.col("_before") + F.col("_inside")).drop("_bucket", "_before", "_inside", "_rows")


def max_before(
    df: DataFrame,
    group: list[str],
    order: str,
    value: str,
    bucket: Column,
    name: str,
) -> DataFrame:
    """Add the greatest ``value`` among rows of the same group strictly earlier in
    ``order`` (NULL for the first row). ``bucket`` must not decrease along ``order``.
    One windowed pass gives both the running maximum inside the bucket and the
    bucket's maximum; earlier buckets are carried through a per-bucket summary."""
    inside = Window.partitionBy(*group, "_bucket").orderBy(order)
    tagged = (
        df.withColumn("_bucket", bucket)
        .withColumn("_inside_max", F.max(value).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_first", F.row_number().over(inside))
        .withColumn(
            "_bucket_max", F.max(value).over(inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        )
    )
    per_bucket = tagged.where(F.col("_first") == 1).select(*group, "_bucket", "_bucket_max")
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*group, "_bucket", F.max("_bucket_max").over(earlier).alias("_earlier_max"))
    joined = _null_safe_join(tagged.drop("_bucket_max", "_first"), carried, [*group, "_bucket"])
    return joined.withColumn(name, F.greatest("_inside_max", "_earlier_max")).drop(
        "_bucket", "_inside_max", "_earlier_max"
    )


def weight_before(df: DataFrame, group: list[str], order: str, weight: str, bucket: Column, before: str, total: str) -> DataFrame:
    """Add the sum of ``weight`` over the rows of the same group strictly earlier in ``order`` as
    ``before``, and over the whole group as ``total``.

    ``order`` has no equal values within a group, and ``bucket`` must not decrease along it.
    """
    inside = Window.partitionBy(*group, "_bucket").orderBy(order)
    whole_bucket = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tagged = (
        df.withColumn("_bucket", bucket)
        .withColumn("_inside", F.sum(weight).over(inside))
        .withColumn("_place", F.row_number().over(inside))
        .withColumn("_weight", F.sum(weight).over(whole_bucket))
    )
    across = Window.partitionBy(*group)
    summary = tagged.where(F.col("_place") == 1).select(
        *group,
        "_bucket",
        (F.sum("_weight").over(across.orderBy("_bucket")) - F.col("_weight")).alias("_earlier"),
        F.sum("_weight").over(across).alias(total),
    )
    joined = _null_safe_join(tagged.drop("_place", "_weight"), summary, [*group, "_bucket"])
    return joined.withColumn(before, F.col("_earlier") + F.col("_inside") - F.col(weight)).drop("_bucket", "_inside", "_earlier")


def neighbour(
    df: DataFrame, group: list[str], order: str, value: Column, bucket: Column, name: str, following: bool = False
) -> DataFrame:
    """Add the ``value`` of the row before each row in its group's ``order`` (with
    ``following``, of the row after it); NULL where there is none.

    ``bucket`` must not decrease along ``order``. A bucket's first row takes its value from
    the last row of the group's nearest earlier bucket, by way of one row per bucket.
    """
    direction = F.desc if following else F.asc
    inside = Window.partitionBy(*group, "_bucket").orderBy(direction(order))
    whole_bucket = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tagged = (
        df.withColumn("_bucket", bucket)
        .withColumn("_value", value)
        .withColumn("_near", F.lag("_value").over(inside))
        .withColumn("_place", F.row_number().over(inside))
        .withColumn("_edge", F.last("_value").over(whole_bucket))
    )
    across = Window.partitionBy(*group).orderBy(direction("_bucket"))
    carried = tagged.where(F.col("_place") == 1).select(*group, "_bucket", F.lag("_edge").over(across).alias("_carried"))
    joined = _null_safe_join(tagged.drop("_edge", "_value"), carried, [*group, "_bucket"])
    near = F.when(F.col("_place") == 1, F.col("_carried")).otherwise(F.col("_near"))
    return joined.withColumn(name, near).drop("_bucket", "_near", "_place", "_carried")


def global_positions(
    df: DataFrame,
    order: list[Column | str],
    name: str = "position",
    weight: str | None = None,
    weight_before: str | None = None,
) -> DataFrame:
    """Add 1-based positions in a total order over the whole DataFrame.

    The rows are range-partitioned and sorted by ``order``; each row's index within its
    sorted partition comes from ``monotonically_increasing_id`` (partition number in the
    upper 31 bits, row index in the lower 33), and each partition's offset from a table
    of per-partition counts, one row per partition. The sorted rows are checkpointed to
    the session's checkpoint folder first, so ids stay fixed if a task is recomputed.

    With ``weight``, ``weight_before`` receives the sum of ``weight`` over all earlier
    rows (a global running sum).
    """
    sorted_rows = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    sorted_rows = reliable_checkpoint(sorted_rows)
    part = F.shiftright("_rid", _ROW_BITS)
    aggregates = [F.count(F.lit(1)).alias("_rows")]
    if weight:
        aggregates.append(F.sum(weight).alias("_weight"))
    per_part = sorted_rows.groupBy(part.alias("_part")).agg(*aggregates)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        *(
            [F.coalesce(F.sum("_weight").over(earlier), F.lit(0)).alias("_weight_before_part")]
            if weight
            else []
        ),
    )
    # One row per output partition: its size is bounded by the partition count.
    joined = sorted_rows.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    joined = joined.withColumn(
        name, F.col("_rows_before") + F.col("_rid").bitwiseAND(F.lit(_ROW_MASK)) + F.lit(1)
    )
    if weight:
        inside = Window.partitionBy("_part").orderBy("_rid").rowsBetween(Window.unboundedPreceding, -1)
        joined = joined.withColumn(
            weight_before or f"{weight}_before",
            F.col("_weight_before_part") + F.coalesce(F.sum(weight).over(inside), F.lit(0)),
        ).drop("_weight_before_part")
    return joined.drop("_rid", "_part", "_rows_before")
