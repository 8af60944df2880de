"""Approximate monitors that stay cheap at any scale.

Distinct counts use HyperLogLog++ sketches and percentiles use Spark's approximate
percentile sketch; both merge partial sketches across tasks, so no task ever holds
a group's values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendfeed.operators.topic_audit import video_ids_by_day

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000
TOP_CHANNELS = 10


def distinct_videos_per_day(messages: DataFrame) -> DataFrame:
    """Exact messages and estimated distinct video ids per UTC day of message time."""
    return video_ids_by_day(messages).groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct("video_id", DISTINCT_RSD).alias("videos"),
    )


def view_percentiles(observations: DataFrame) -> DataFrame:
    """Count of non-NULL views and their approximate 50th, 90th and 99th percentiles."""
    quantiles = F.percentile_approx("views", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    summary = observations.agg(F.count("views").alias("n"), quantiles.alias("_q"))
    return summary.select(
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def top_channels(observations: DataFrame, limit: int = TOP_CHANNELS) -> DataFrame:
    """The ``limit`` channels with the most rows and their counts.

    Counting per channel is a partially aggregated group-by whose shuffle carries one
    row per channel and task, so the counts are exact at the price of an estimate; the
    top-k then keeps ``limit`` rows per task.
    """
    counts = (
        observations.where(F.col("channel_title").isNotNull())
        .groupBy("channel_title")
        .agg(F.count(F.lit(1)).alias("rows_estimate"))
    )
    top = counts.orderBy(F.col("rows_estimate").desc(), F.col("channel_title").asc()).limit(limit)
    rank = F.row_number().over(Window.orderBy(F.col("rows_estimate").desc(), F.col("channel_title").asc()))
    return top.select(rank.cast("int").alias("rank"), "channel_title", "rows_estimate")
