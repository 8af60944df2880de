"""Streaming operators over topic messages and saved responses.

Each ``start_*`` function builds and starts one streaming query from a streaming
DataFrame and returns the :class:`StreamingQuery`; callers choose the trigger. The
``read_*`` helpers turn what a sink wrote into the table a reader sees.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendfeed.functions import is_json_object, lenient_long, message_text
from trendfeed.operators import ingest, reports, responses
from trendfeed.schemas import OBSERVATION_COLUMNS
from trendfeed.sources.topic import KAFKA_PRODUCER_OPTIONS
from trendfeed.streaming.sinks import (
    BATCH_COLUMN,
    DEFAULT_COMPACT_EVERY,
    BatchSink,
    batch_folder_sink,
    guarded,
    merged_parts,
    merging_sink,
    numbered_folders,
    read_batches,
)

# Late messages arrive up to a few days behind; watermarks must not be tighter.
DEFAULT_WATERMARK = "4 days"
WINDOW = "1 hour"
WINDOWED_VIEWS_SCHEMA = "window_start timestamp, video_id string, messages long, max_views long"


def start_query(writer, checkpoint: str, trigger: dict | None, name: str | None = None) -> StreamingQuery:
    """Start a stream writer with its checkpoint, trigger and name."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_ingest(
    messages: DataFrame,
    sink: BatchSink,
    checkpoint: str,
    trigger: dict | None = None,
    on_error: str = "fail",
    keep: list[str] | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Parse each message into the observation columns and hand every micro-batch to
    ``sink`` under the ``on_error`` policy (see :func:`guarded`). ``name`` names the
    query (names must be unique among a session's active queries)."""
    rows = ingest.ingest_messages(messages, keep)
    writer = rows.writeStream.foreachBatch(guarded(sink, on_error)).outputMode("append")
    return start_query(writer, checkpoint, trigger, name)


def start_copy(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write a stream unchanged to a Parquet folder (exactly-once file sink)."""
    writer = stream.writeStream.format("parquet").option("path", path).outputMode("append")
    return start_query(writer, checkpoint, trigger, None)


def start_dedup_ingest(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    watermark: str = DEFAULT_WATERMARK,
) -> StreamingQuery:
    """Ingest while dropping producer retries: rows with the same value bytes and the
    same create time are one message. The dedup key is the value's SHA-256 digest and
    the timestamp, and the watermark bounds how long keys are kept. Messages are parsed
    first, so the shuffle carries their columns and not their bodies."""
    keyed = messages.where(F.col("value").isNotNull()).withColumn("_digest", F.sha2(F.col("value"), 256))
    rows = (
        ingest.ingest_messages(keyed, ["timestamp", "_digest"])
        .withWatermark("timestamp", watermark)
        .dropDuplicates(["_digest", "timestamp"])
        .drop("_digest")
    )
    writer = rows.writeStream.format("parquet").option("path", path).outputMode("append")
    return start_query(writer, checkpoint, trigger, None)


def start_windowed_views(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    watermark: str = DEFAULT_WATERMARK,
) -> StreamingQuery:
    """Message count and highest views per (hour of message time, video id).

    A window is finished once the watermark passes its end. It is then appended to the
    Parquet table at ``path``, exactly once, and leaves the query's state. The readers below
    add the windows still open.
    """
    parsed = ingest.with_item(messages, ["timestamp"]).select(
        "timestamp",
        F.col(ingest.ITEM)["id"].alias("video_id"),
        lenient_long(F.col(ingest.ITEM)["statistics"]["viewCount"]).alias("views"),
    )
    windows = (
        parsed.withWatermark("timestamp", watermark)
        .groupBy(F.window("timestamp", WINDOW).alias("window"), "video_id")
        .agg(F.count(F.lit(1)).alias("messages"), F.max("views").alias("max_views"))
        .select(F.col("window")["start"].alias("window_start"), "video_id", "messages", "max_views")
    )
    return start_copy(windows, path, checkpoint, trigger)


def _read_windows(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """Finished windows from their table, open ones from the query's state.

    While the query runs, a window may have just finished and be in both. Both values only
    grow, so the greatest ones are the latest.
    """
    finished = spark.read.schema(WINDOWED_VIEWS_SCHEMA).parquet(path)
    # The state names its values after the aggregate functions.
    still_open = spark.read.format("statestore").load(checkpoint).select(
        "key.window.start", "key.video_id", "value.count", "value.max"
    )
    return (
        finished.union(still_open)
        .groupBy("window_start", "video_id")
        .agg(F.max("messages").alias("messages"), F.max("max_views").alias("max_views"))
    )


def read_windowed_views(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """Each video's message count and highest views per hour, open hours included."""
    return _read_windows(spark, path, checkpoint).where(F.col("video_id").isNotNull())


def read_hourly_counts(spark: SparkSession, path: str, checkpoint: str) -> DataFrame:
    """Messages and distinct videos per hour, open hours and unreadable messages included."""
    per_window = _read_windows(spark, path, checkpoint).groupBy("window_start").agg(
        F.sum("messages").alias("messages"), F.count("video_id").alias("videos")
    )
    window_end = F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")
    return per_window.select("window_start", window_end.alias("window_end"), "messages", "videos")


def _snapshot_rows(batch: DataFrame) -> DataFrame:
    rows = ingest.ingest_messages(batch, ["timestamp"]).where(F.col("video_id").isNotNull())
    return rows.groupBy("video_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max(
            F.struct(
                F.col("timestamp").alias("last_seen"),
                "views",
                "likes",
                "comments",
                "title",
                "channel_title",
                "published_at",
            )
        ).alias("newest"),
        F.count(F.lit(1)).alias("messages"),
    )


def _merge_snapshot_rows(rows: DataFrame) -> DataFrame:
    """Merge per-video rows: least first time, newest observation, summed counts."""
    return rows.groupBy("video_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("newest").alias("newest"),
        F.sum("messages").cast("bigint").alias("messages"),
    )


def start_snapshot_upsert(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> StreamingQuery:
    """Merge each micro-batch into a video table keyed by video id.

    The table is merge-on-read: every batch writes one row per video it touched (its
    first time, its newest observation, its message count) to its own batch folder,
    and :func:`read_snapshot` merges rows of the same video. The merge takes the least
    first time, the newest observation (greatest time, then greatest views) and the sum
    of counts, so the result depends neither on batch boundaries nor on restarts, and
    a late message never replaces newer values.

    Every ``compact_every`` batches the table so far is merged into a base folder
    (``_base/base_id=<n>``), so reads touch one base and the batches after it rather
    than every batch ever written. A replayed batch rewrites the same base from older ones.
    """
    sink = merging_sink(path, _merge_snapshot_rows, compact_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        sink(_snapshot_rows(batch), batch_id)

    writer = messages.writeStream.foreachBatch(write).outputMode("append")
    return start_query(writer, checkpoint, trigger, None)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The video table: one row per video merged over the latest base and the batch
    folders written after it."""
    merged = _merge_snapshot_rows(merged_parts(spark, path))
    newest = F.col("newest")
    return merged.select(
        "video_id",
        "first_seen",
        newest["last_seen"].alias("last_seen"),
        newest["title"].alias("title"),
        newest["channel_title"].alias("channel_title"),
        newest["published_at"].alias("published_at"),
        newest["views"].alias("views"),
        newest["likes"].alias("likes"),
        newest["comments"].alias("comments"),
        "messages",
    )


def start_replay_safe_ingest(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Ingest into per-batch folders, so a replayed batch overwrites its own output."""
    return start_ingest(messages, batch_folder_sink(path), checkpoint, trigger, on_error="fail")


def read_batch_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows of every batch folder, without the batch id."""
    return read_batches(spark, path).select(*OBSERVATION_COLUMNS)


def start_incremental_topk(
    messages: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    limit: int = reports.DEFAULT_LIMIT,
) -> StreamingQuery:
    """Keep the dashboard's top ``limit`` rows current as each micro-batch arrives.

    Batch ``n`` merges its rows with the top rows written by batch ``n - 1`` and
    writes the new top rows to its own folder, so only ``limit`` rows are carried and a
    replayed batch recomputes the same result. If the previous batch's rows are gone, the
    query fails rather than start afresh.
    """
    spark = messages.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = ingest.ingest_messages(batch)
        if batch_id > 0:
            previous = spark.read.parquet(f"{path}/{BATCH_COLUMN}={batch_id - 1}")
            rows = rows.unionByName(previous.select(*OBSERVATION_COLUMNS))
        batch_folder_sink(path)(reports.latest(rows, limit).coalesce(1), batch_id)

    writer = messages.writeStream.foreachBatch(write).outputMode("append")
    return start_query(writer, checkpoint, trigger, None)


def read_current_topk(spark: SparkSession, path: str) -> DataFrame:
    """The top rows written by the latest batch; only that batch's folder is read."""
    newest = max(numbered_folders(spark, path, BATCH_COLUMN, "part-*"))
    return spark.read.parquet(f"{path}/{BATCH_COLUMN}={newest}").select(*OBSERVATION_COLUMNS)


def is_malformed(value: Column) -> Column:
    """True for a message that cannot be read as an item: NULL value, invalid UTF-8,
    text that is not one complete JSON object, or an object without an 'id' key."""
    text = value.cast("string")
    readable = F.is_valid_utf8(text) & is_json_object(text)
    has_id = F.array_contains(F.json_object_keys(text), F.lit("id"))
    return value.isNull() | ~F.coalesce(readable & has_id, F.lit(False))


def route_batch(batch: DataFrame, batch_id: int, quarantine: str, table: str) -> None:
    """Write one micro-batch: malformed messages with their raw text to the quarantine
    folder, the others, flattened, to the observation folder (both per batch id).

    The flagged batch feeds two writes, so it is persisted for their duration (memory,
    spilling to disk) and read once from the source.
    """
    flagged = batch.withColumn("_bad", is_malformed(F.col("value"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        bad = flagged.where("_bad").select("partition", "offset", message_text(F.col("value")).alias("raw_text"))
        good = ingest.ingest_messages(flagged.where(~F.col("_bad")))
        batch_folder_sink(quarantine)(bad, batch_id)
        batch_folder_sink(table)(good, batch_id)
    finally:
        flagged.unpersist()


def start_quarantine_ingest(
    messages: DataFrame, quarantine: str, table: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Ingest with malformed messages routed aside (see :func:`route_batch`)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        route_batch(batch, batch_id, quarantine, table)

    writer = messages.writeStream.foreachBatch(write).outputMode("append")
    return start_query(writer, checkpoint, trigger, None)


def start_publish_responses(
    polls: DataFrame,
    checkpoint: str,
    folder: str | None = None,
    topic: str | None = None,
    bootstrap_servers: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish each selected chart item of a stream of saved responses as one keyless
    message. A message folder gets the file sink (exactly-once with the checkpoint)
    and keeps each message's poll and position; Kafka carries them as headers."""
    selected = responses.select_chart(polls, keep=["poll_id"])
    value = responses.to_message_value(F.col("item"))
    if folder is not None:
        out = selected.select("poll_id", "pos", F.lit(None).cast("binary").alias("key"), value.alias("value"))
        writer = out.writeStream.format("parquet").option("path", folder).outputMode("append")
        return start_query(writer, checkpoint, trigger, None)
    headers = F.array(
        F.struct(F.lit("poll_id").alias("key"), F.col("poll_id").cast("string").cast("binary").alias("value")),
        F.struct(F.lit("pos").alias("key"), F.col("pos").cast("string").cast("binary").alias("value")),
    )
    out = selected.select(F.lit(None).cast("binary").alias("key"), value.alias("value"), headers.alias("headers"))
    writer = (
        out.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("includeHeaders", "true")
        .options(**KAFKA_PRODUCER_OPTIONS)
    )
    return start_query(writer, checkpoint, trigger, None)
