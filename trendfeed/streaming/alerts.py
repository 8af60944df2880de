"""Streaming alerts and spells: view milestones, bursts of messages, unpublished chart items.

Late messages reach back by days, so an alert may still move after it was written, and a spell
or a missing message is certain only once the watermark has passed it. The watermark moves with
the messages. Where a feed has ended, :func:`heartbeat` moves it past the last of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from trendfeed.functions import hour_start
from trendfeed.operators import ingest, responses
from trendfeed.operators.series import view_reports
from trendfeed.streaming.jobs import DEFAULT_WATERMARK, start_copy, start_query
from trendfeed.streaming.sinks import DEFAULT_COMPACT_EVERY, merged_parts, merging_sink

# Milestones are the powers of ten from a million up to the largest 64-bit one.
MILESTONES = [10**digits for digits in range(6, 19)]
# The longest silence within a burst, and how long a chart item may wait for its message.
SILENCE = "1 hour"
PUBLISHED_WITHIN = "1 hour"


def milestones(messages: DataFrame) -> DataFrame:
    """When each video was first reported with views at or above each milestone."""
    reached = F.filter(F.array(*map(F.lit, MILESTONES)), lambda milestone: milestone <= F.col("views"))
    passed = view_reports(messages).select("video_id", "timestamp", F.explode(reached).alias("milestone"))
    return _earliest(passed.select("video_id", "milestone", F.col("timestamp").alias("reached_at")))


def _earliest(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("video_id", "milestone").agg(F.min("reached_at").alias("reached_at"))


def start_milestones(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> StreamingQuery:
    """Keep a table with one alert per video and milestone.

    A micro-batch writes only its news: alerts that the table lacks, and those that a late
    message moves to an earlier time. Its folder is thus the list of what to announce, and a
    replayed batch writes the same list again. :func:`read_milestones` gives the table.
    """
    sink = merging_sink(path, _earliest, compact_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        found = milestones(batch)
        if batch_id > 0:
            known = _earliest(merged_parts(batch.sparkSession, path, batch_id - 1, batch_id - 1))
            known = known.withColumnRenamed("reached_at", "known_at")
            news = F.col("known_at").isNull() | (F.col("reached_at") < F.col("known_at"))
            found = found.join(known, ["video_id", "milestone"], "left").where(news).drop("known_at")
        sink(found, batch_id)

    return start_query(messages.writeStream.foreachBatch(write).outputMode("append"), checkpoint, trigger)


def read_milestones(spark: SparkSession, path: str) -> DataFrame:
    """The alerts so far, one row per video and milestone."""
    return _earliest(merged_parts(spark, path))


def heartbeat(spark: SparkSession, folder: str, schema: StructType, **values: object) -> None:
    """Add one row with the given values, else NULLs, to a folder that a stream reads beside its
    feed; without values, only create the folder.

    A row whose time lies further ahead than the watermark's delay lets out what still waits for
    the watermark. It must pass the filters of the job that reads it, and say nothing itself.
    """
    columns = [F.lit(values.get(field.name)).cast(field.dataType).alias(field.name) for field in schema.fields]
    spark.range(1 if values else 0).select(*columns).write.mode("append").parquet(folder)


def start_bursts(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, watermark: str = DEFAULT_WATERMARK
) -> StreamingQuery:
    """Append each video's bursts to a Parquet table once they are over: ``video_id``,
    ``started_at``, ``ended_at`` and ``messages``.

    A burst goes on while each message follows the one before it by SILENCE or less; a late
    message may join two. Its state is dropped when the watermark passes its end.
    """
    parsed = ingest.with_item(messages.withWatermark("timestamp", watermark), ["timestamp"])
    named = parsed.select("timestamp", F.col(ingest.ITEM)["id"].alias("video_id"))
    # A session ends before its gap is over, and a message exactly SILENCE later still belongs to it.
    session = F.session_window("timestamp", f"{SILENCE} 1 microsecond").alias("session")
    bursts = (
        named.where(F.col("video_id").isNotNull())
        .groupBy(session, "video_id")
        .agg(F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count("*").alias("messages"))
        .select("video_id", "started_at", "ended_at", "messages")
    )
    return start_copy(bursts, path, checkpoint, trigger)


def start_unpublished_items(
    polls: DataFrame,
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    watermark: str = DEFAULT_WATERMARK,
) -> StreamingQuery:
    """Append each item of the configured chart for which no message came within
    PUBLISHED_WITHIN of its poll: ``poll_id``, ``pos``, ``polled_at`` and ``video_id``.

    Both streams keep what the watermark has not passed yet. They meet by video and hour, so that
    a video with very many messages is spread over tasks; a message stands for its own hour and
    the one before, in which the poll may have been.
    """
    selected = responses.select_chart(polls.withWatermark("polled_at", watermark))
    items = ingest.evaluate_once(selected, F.col("video_id"), "video_id", ["poll_id", "pos", "polled_at"])
    items = items.where(F.col("video_id").isNotNull()).withColumn("hour", hour_start(F.col("polled_at")))
    hour = hour_start(F.col("timestamp"))
    published = (
        ingest.with_item(messages.withWatermark("timestamp", watermark), ["timestamp"])
        .select("timestamp", F.col(ingest.ITEM)["id"].alias("id"), F.explode(F.array(hour, hour - F.expr("INTERVAL 1 HOUR"))).alias("in_hour"))
        .where(F.col("id").isNotNull())
    )
    in_time = F.col("timestamp").between(F.col("polled_at"), F.col("polled_at") + F.expr(f"INTERVAL {PUBLISHED_WITHIN}"))
    joined = items.join(published, (F.col("video_id") == F.col("id")) & (F.col("hour") == F.col("in_hour")) & in_time, "left")
    missing = joined.where(F.col("id").isNull()).select("poll_id", "pos", "polled_at", "video_id")
    return start_copy(missing, path, checkpoint, trigger)
