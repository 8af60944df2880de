"""Streaming jobs run to completion over a folder of stored tables.

Each job streams the saved topic dump (or the saved responses) from the folder with
``availableNow``, so it processes everything present and stops, writes to a fresh
run folder under the session's checkpoint folder, and returns what its sink holds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendfeed.operators import responses
from trendfeed.plans import tables
from trendfeed.plans.sql_fragments import (
    OBSERVATION_LIST,
    PARSED_MESSAGES,
    RECENCY_ORDER,
    RESPONSE_ITEMS,
    is_object,
    utf8_text,
)
from trendfeed.plans.tables import CHART_POLLS, MESSAGES
from trendfeed.schemas import CHART_POLLS_SCHEMA, MESSAGE_SCHEMA
from trendfeed.session import new_run_dir
from trendfeed.sources.store import read_table
from trendfeed.sources.tables import stream_chart_polls, table_stream_path
from trendfeed.sources.topic import read_topic
from trendfeed.streaming import alerts, jobs

RUN_TO_END = {"availableNow": True}


def topic_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The saved topic dump of a folder as a message stream."""
    return read_topic(spark, folder=table_stream_path(base_dir, MESSAGES))


def _run(query) -> None:
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def topic_read(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message with the source's columns, as delivered by the stream."""
    run = new_run_dir(spark, "topic_read")
    _run(jobs.start_copy(topic_stream(spark, base_dir), f"{run}/out", f"{run}/checkpoint", RUN_TO_END))
    return spark.read.parquet(f"{run}/out")


def stream_dedup_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the topic stream without producer retries."""
    run = new_run_dir(spark, "stream_dedup_watermark")
    _run(jobs.start_dedup_ingest(topic_stream(spark, base_dir), f"{run}/out", f"{run}/checkpoint", RUN_TO_END))
    return spark.read.parquet(f"{run}/out")


def hourly_message_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and distinct videos per hour of message time."""
    run = new_run_dir(spark, "hourly_message_counts")
    _run(jobs.start_windowed_views(topic_stream(spark, base_dir), f"{run}/out", f"{run}/checkpoint", RUN_TO_END))
    return jobs.read_hourly_counts(spark, f"{run}/out", f"{run}/checkpoint")


def stream_windowed_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each video's messages and highest views per hour of message time."""
    run = new_run_dir(spark, "stream_windowed_views")
    _run(jobs.start_windowed_views(topic_stream(spark, base_dir), f"{run}/out", f"{run}/checkpoint", RUN_TO_END))
    return jobs.read_windowed_views(spark, f"{run}/out", f"{run}/checkpoint")


def video_snapshot_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The video table after merging every micro-batch of the topic."""
    run = new_run_dir(spark, "video_snapshot_upsert")
    _run(jobs.start_snapshot_upsert(topic_stream(spark, base_dir), f"{run}/table", f"{run}/checkpoint", RUN_TO_END))
    return jobs.read_snapshot(spark, f"{run}/table")


def replay_safe_batch_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """The observation rows written by the replay-safe ingest."""
    run = new_run_dir(spark, "replay_safe_batch_sink")
    _run(jobs.start_replay_safe_ingest(topic_stream(spark, base_dir), f"{run}/table", f"{run}/checkpoint", RUN_TO_END))
    return jobs.read_batch_table(spark, f"{run}/table")


def incremental_latest_topk(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's top rows as carried from batch to batch."""
    run = new_run_dir(spark, "incremental_latest_topk")
    _run(jobs.start_incremental_topk(topic_stream(spark, base_dir), f"{run}/topk", f"{run}/checkpoint", RUN_TO_END))
    return jobs.read_current_topk(spark, f"{run}/topk")


def quarantine_malformed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed messages routed aside with their raw text."""
    run = new_run_dir(spark, "quarantine_malformed_messages")
    _run(
        jobs.start_quarantine_ingest(
            topic_stream(spark, base_dir), f"{run}/quarantine", f"{run}/observations", f"{run}/checkpoint", RUN_TO_END
        )
    )
    return spark.read.parquet(f"{run}/quarantine").select("partition", "offset", "raw_text")


def stream_publish_saved_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the selected items of the saved responses, read as a stream."""
    run = new_run_dir(spark, "stream_publish_saved_responses")
    polls = stream_chart_polls(spark, table_stream_path(base_dir, CHART_POLLS))
    _run(jobs.start_publish_responses(polls, f"{run}/checkpoint", folder=f"{run}/topic", trigger=RUN_TO_END))
    published = spark.read.parquet(f"{run}/topic")
    return published.select("poll_id", "pos", F.col("value").cast("string").alias("value"))


def view_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each video was first reported with a million views, ten million and so on."""
    run = new_run_dir(spark, "view_milestones")
    _run(alerts.start_milestones(topic_stream(spark, base_dir), f"{run}/alerts", f"{run}/checkpoint", RUN_TO_END))
    return alerts.read_milestones(spark, f"{run}/alerts")


def _ended_feed(start: Callable[[DataFrame, DataFrame], StreamingQuery], spark: SparkSession, base_dir: str, run: str) -> None:
    """Run a job on the saved polls and messages as feeds that have ended: once over all there
    is, then on from its checkpoint with a heartbeat after the newest row of both."""

    def run_on() -> None:
        polled = stream_chart_polls(spark, table_stream_path(base_dir, CHART_POLLS))
        beats = stream_chart_polls(spark, f"{run}/poll_heartbeats")
        messages = topic_stream(spark, base_dir).union(read_topic(spark, folder=f"{run}/message_heartbeats"))
        _run(start(polled.union(beats), messages))

    alerts.heartbeat(spark, f"{run}/poll_heartbeats", CHART_POLLS_SCHEMA)
    alerts.heartbeat(spark, f"{run}/message_heartbeats", MESSAGE_SCHEMA)
    run_on()
    times = tables.messages(spark, base_dir).select("timestamp").union(tables.polls(spark, base_dir).select("polled_at"))
    after = times.agg(F.max("timestamp") + F.expr(f"2 * INTERVAL {jobs.DEFAULT_WATERMARK}")).first()[0]
    if after is None:
        return
    # An item without an id is in the chart, but no video.
    request = {"chart": responses.DEFAULT_CHART, "region_code": responses.DEFAULT_REGION, "status": 200}
    alerts.heartbeat(spark, f"{run}/poll_heartbeats", CHART_POLLS_SCHEMA, polled_at=after, body='{"items": [{}]}', **request)
    alerts.heartbeat(spark, f"{run}/message_heartbeats", MESSAGE_SCHEMA, timestamp=after)
    run_on()


def message_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spells in which each video kept being reported."""
    run = new_run_dir(spark, "message_bursts")
    _ended_feed(
        lambda _, messages: alerts.start_bursts(messages, f"{run}/out", f"{run}/checkpoint", RUN_TO_END), spark, base_dir, run
    )
    return spark.read.parquet(f"{run}/out")


def unpublished_chart_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of the configured chart that no message reported within an hour of the poll."""
    run = new_run_dir(spark, "unpublished_chart_items")
    _ended_feed(
        lambda polled, messages: alerts.start_unpublished_items(
            polled, messages, f"{run}/out", f"{run}/checkpoint", RUN_TO_END
        ),
        spark,
        base_dir,
        run,
    )
    return spark.read.parquet(f"{run}/out")


# Reference SQL (DuckDB) of the jobs above, over the tables registered as views.
TOPIC_READ_SQL = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM trend_messages
"""

STREAM_INGEST_OBSERVATIONS_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT {OBSERVATION_LIST} FROM flat_messages
"""

REPLAY_SAFE_BATCH_SINK_SQL = STREAM_INGEST_OBSERVATIONS_SQL

STREAM_DEDUP_WATERMARK_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT timezone('UTC', "timestamp") AS "timestamp", {OBSERVATION_LIST}
FROM (SELECT DISTINCT value, "timestamp", {OBSERVATION_LIST} FROM flat_messages WHERE value IS NOT NULL)
"""

HOURLY_MESSAGE_COUNTS_SQL = f"""
WITH {PARSED_MESSAGES},
w AS (SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) AS window_start, video_id FROM flat_messages)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS messages,
       count(DISTINCT video_id) AS videos
FROM w GROUP BY window_start
"""

STREAM_WINDOWED_VIEWS_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', "timestamp")) AS window_start, video_id,
       count(*) AS messages, max(views) AS max_views
FROM flat_messages WHERE video_id IS NOT NULL GROUP BY 1, 2
"""

INCREMENTAL_LATEST_TOPK_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT {OBSERVATION_LIST} FROM flat_messages ORDER BY {RECENCY_ORDER} LIMIT 20
"""

QUARANTINE_MALFORMED_MESSAGES_SQL = f"""
WITH texts AS (SELECT "partition", "offset", value, {utf8_text('value')} AS raw_text FROM trend_messages)
SELECT "partition", "offset", raw_text FROM texts
WHERE value IS NULL OR try(decode(value)) IS NULL OR NOT {is_object('raw_text')}
   OR NOT list_contains(json_keys(raw_text), 'id')
"""

VIEW_MILESTONES_SQL = f"""
WITH {PARSED_MESSAGES},
milestones AS (SELECT CAST(10 AS BIGINT) ** unnest(range(6, 19)) AS milestone)
SELECT video_id, CAST(milestone AS BIGINT) AS milestone, timezone('UTC', min("timestamp")) AS reached_at
FROM flat_messages JOIN milestones ON views >= milestone WHERE video_id IS NOT NULL GROUP BY ALL
"""

MESSAGE_BURSTS_SQL = f"""
WITH {PARSED_MESSAGES},
named AS (SELECT video_id, timezone('UTC', "timestamp") AS ts FROM flat_messages WHERE video_id IS NOT NULL),
starts AS (
  SELECT *, CASE WHEN ts <= lag(ts) OVER w + INTERVAL 1 HOUR THEN 0 ELSE 1 END AS new_burst
  FROM named WINDOW w AS (PARTITION BY video_id ORDER BY ts)
),
numbered AS (
  SELECT *, sum(new_burst) OVER (PARTITION BY video_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS burst FROM starts
)
SELECT video_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS messages FROM numbered GROUP BY video_id, burst
"""

UNPUBLISHED_CHART_ITEMS_SQL = f"""
WITH {PARSED_MESSAGES},
{RESPONSE_ITEMS}
SELECT poll_id, pos, polled_at, video_id FROM chart_items i
WHERE chart = 'mostPopular' AND region_code = 'IN' AND pos < 10 AND video_id IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM flat_messages m
  WHERE m.video_id = i.video_id AND timezone('UTC', m."timestamp") BETWEEN i.polled_at AND i.polled_at + INTERVAL 1 HOUR
)
"""
