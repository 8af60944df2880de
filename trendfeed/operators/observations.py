"""Analytics over the stored observation table.

Per-video and per-channel results are plain aggregations: Spark aggregates each task's
rows before the shuffle (partial aggregation), so a video that holds a tenth of the
table sends one partial row per task, not its rows. "The row with the greatest X" is a
``max`` over a struct led by X, which is also partially aggregated, instead of a window
that would gather the whole video in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendfeed.functions import iso_instant, published_form, utc_date
from trendfeed.operators.ingest import ITEM, with_item
from trendfeed.operators.ordering import global_positions
from trendfeed.schemas import OBSERVATION_COLUMNS
from trendfeed.session import reliable_checkpoint

TOP_VIDEOS = 20
KEPT_DAYS = 30


def dedupe(observations: DataFrame) -> DataFrame:
    """One row per distinct seven-column tuple (NULL equals NULL, text compared
    exactly) with ``copies``, the number of input rows equal to it."""
    return observations.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def video_peaks(observations: DataFrame) -> DataFrame:
    """Per video: observations, peak counters and number of distinct titles."""
    return (
        observations.where(F.col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.max("views").alias("peak_views"),
            F.max("likes").alias("peak_likes"),
            F.max("comments").alias("peak_comments"),
            F.countDistinct("title").alias("titles"),
        )
    )


def channel_leaderboard(observations: DataFrame) -> DataFrame:
    """Channels by distinct videos and combined peak views; ``rank`` is one plus the
    number of channels with a greater total (ties share a rank)."""
    rows = observations.where(F.col("channel_title").isNotNull() & F.col("video_id").isNotNull())
    per_video = rows.groupBy("channel_title", "video_id").agg(
        F.max("views").alias("_peak"), F.count(F.lit(1)).alias("_rows")
    )
    per_channel = per_video.groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("videos"),
        F.coalesce(F.sum("_peak"), F.lit(0)).cast("bigint").alias("total_peak_views"),
        F.sum("_rows").cast("bigint").alias("observations"),
    )
    # Read for the ranks and again for the result.
    per_channel = reliable_checkpoint(per_channel)
    # rank(t) = 1 + channels with a greater total: a running count over distinct totals.
    totals = per_channel.groupBy("total_peak_views").agg(F.count(F.lit(1)).alias("_channels"))
    ranked = global_positions(
        totals,
        [F.col("total_peak_views").desc()],
        name="_position",
        weight="_channels",
        weight_before="_greater",
    ).select("total_peak_views", (F.col("_greater") + 1).cast("bigint").alias("rank"))
    return per_channel.join(ranked, "total_peak_views").select(
        "channel_title", "videos", "total_peak_views", "observations", "rank"
    )


def top_videos(observations: DataFrame, limit: int = TOP_VIDEOS) -> DataFrame:
    """The ``limit`` videos with the greatest peak views (ties by video_id), ranked,
    with the title and channel of one row at the peak."""
    peaks = (
        observations.where(F.col("video_id").isNotNull() & F.col("views").isNotNull())
        .groupBy("video_id")
        .agg(F.max(F.struct("views", "title", "channel_title")).alias("_peak"))
    )
    top = peaks.orderBy(F.col("_peak")["views"].desc(), F.col("video_id").asc()).limit(limit)
    # At most ``limit`` rows remain, so one small window numbers them.
    rank = F.row_number().over(Window.orderBy(F.col("_peak")["views"].desc(), F.col("video_id").asc()))
    return top.select(
        rank.cast("int").alias("rank"),
        "video_id",
        F.col("_peak")["views"].alias("peak_views"),
        F.col("_peak")["title"].alias("title"),
        F.col("_peak")["channel_title"].alias("channel_title"),
    )


def engagement(observations: DataFrame) -> DataFrame:
    """Likes and comments per view at each video's peak row (greatest views, then
    likes, then comments, NULL lowest), over rows with positive views."""
    peaks = (
        observations.where(F.col("video_id").isNotNull() & (F.col("views") > 0))
        .groupBy("video_id")
        .agg(F.max(F.struct("views", "likes", "comments")).alias("_peak"))
    )
    peak = F.col("_peak")
    return peaks.select(
        "video_id",
        peak["views"].alias("peak_views"),
        (peak["likes"] / peak["views"]).alias("like_ratio"),
        (peak["comments"] / peak["views"]).alias("comment_ratio"),
    )


def title_changes(observations: DataFrame) -> DataFrame:
    """Videos with two or more distinct title texts, listing them by code point."""
    per_video = (
        observations.where(F.col("video_id").isNotNull() & F.col("title").isNotNull())
        .groupBy("video_id")
        .agg(F.sort_array(F.collect_set("title")).alias("titles"))
    )
    return per_video.select("video_id", F.size("titles").cast("bigint").alias("variants"), "titles").where(
        F.col("variants") >= 2
    )


def by_publish_day(observations: DataFrame) -> DataFrame:
    """Rows, distinct videos and peak views per UTC publication day; unreadable or
    missing dates form the NULL day."""
    day = utc_date(iso_instant(F.col("published_at")))
    return observations.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("video_id").alias("videos"),
        F.max("views").alias("peak_views"),
    )


def published_format_audit(observations: DataFrame) -> DataFrame:
    """Rows and distinct videos per textual form of the publication time."""
    return observations.groupBy(published_form(F.col("published_at")).alias("form")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("video_id").alias("videos")
    )


def without_expired(observations: DataFrame, messages: DataFrame, days: int = KEPT_DAYS) -> DataFrame:
    """The observations of videos that the topic reported in the ``days`` before its newest message.

    Rows keep their columns and their number. Those without a video id, or of a video that no
    message names, go. An empty topic says nothing about any video, so every row stays. Only the
    recent messages are parsed.
    """
    newest = messages.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    if newest is None:
        return observations
    start = F.timestamp_micros(F.lit(newest - days * 86_400_000_000))
    recent = with_item(messages.where(F.col("timestamp") >= start)).select(F.col(ITEM)["id"].alias("video_id"))
    return observations.join(recent.distinct(), "video_id", "left_semi").select(*observations.columns)
