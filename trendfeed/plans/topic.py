"""Jobs over a saved dump of the topic: parsing steps, audits and per-video summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendfeed.functions import iso_instant, utc_date
from trendfeed.operators import approx, ingest, topic_audit
from trendfeed.plans.sql_fragments import (
    OBSERVATION_LIST,
    PARSED_MESSAGES,
    is_object,
    iso_instant as iso_instant_sql,
    lenient_long,
    utf8_text,
)
from trendfeed.plans.tables import OBSERVATIONS, messages, observations
from trendfeed.session import new_run_dir
from trendfeed.sources.store import append_table, read_table
from trendfeed.sources.tables import table_path


def message_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's position and its value as UTF-8 text."""
    return ingest.decode_messages(messages(spark, base_dir), ["partition", "offset"])


def json_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's position and the item's seven leaves as text."""
    return ingest.parse_messages(messages(spark, base_dir), ["partition", "offset"])


def counter_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's position and its three counters as BIGINT."""
    return ingest.counter_values(messages(spark, base_dir), ["partition", "offset"])


def flatten_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message as one observation row (all NULL when unreadable)."""
    return ingest.ingest_messages(messages(spark, base_dir))


def batch_ingest_topic_dump(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Parse the whole dump in one batch into a Parquet folder, keeping positions."""
    output = output or new_run_dir(spark, "batch_ingest_topic_dump")
    rows = ingest.ingest_messages(messages(spark, base_dir), ["partition", "offset"])
    rows.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def table_append(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Append the ingested dump to a copy of the stored table and read the result.

    The copy lives in a fresh folder: the stored table is created by the first append
    (of its existing rows) and the ingested rows are appended after it.
    """
    table = table or new_run_dir(spark, "table_append")
    append_table(observations(spark, base_dir), "parquet", path=table)
    append_table(ingest.ingest_messages(messages(spark, base_dir)), "parquet", path=table)
    return read_table(spark, "parquet", path=table)


def table_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored observation table; a table not created yet reads as empty."""
    return read_table(spark, "parquet", path=table_path(base_dir, OBSERVATIONS))


def partitioned_observation_export(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write the ingested rows as Parquet partitioned by UTC publication day.

    Only the partitions present in the batch are replaced on a rerun (dynamic
    partition overwrite); rows without a readable date land in the NULL partition.
    Rows are rebalanced by day: adaptive execution lets one task write several small days
    and splits a busy day, or the unreadable messages, over several tasks.
    """
    output = output or new_run_dir(spark, "partitioned_observation_export")
    rows = ingest.ingest_messages(messages(spark, base_dir))
    rows = rows.withColumn("publish_day", utc_date(iso_instant(F.col("published_at"))))
    (
        rows.hint("rebalance", "publish_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("publish_day")
        .parquet(output)
    )
    return spark.read.parquet(output).select(*rows.columns)


def redelivered_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values the producer delivered at two or more topic positions."""
    return topic_audit.redelivered(messages(spark, base_dir))


def offset_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of offsets missing inside each topic partition."""
    return topic_audit.offset_gaps(messages(spark, base_dir))


def late_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages trailing earlier messages of their partition by more than an hour."""
    return topic_audit.late_messages(messages(spark, base_dir))


def counter_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per counter field and class: valid, missing, invalid or unreadable."""
    return topic_audit.counter_quality(messages(spark, base_dir))


def ingest_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observations that the table holds more or less often than the topic delivered them."""
    return topic_audit.reconcile(messages(spark, base_dir), observations(spark, base_dir))


def unknown_field_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages carrying each field path, and whether the ingest schema declares it."""
    return topic_audit.field_census(messages(spark, base_dir))


def view_growth_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video: views gained per hour between its first and last message."""
    return topic_audit.view_growth(messages(spark, base_dir))


def fastest_rising_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 videos gaining views fastest on the topic."""
    return topic_audit.fastest_rising(messages(spark, base_dir))


def latest_observation_per_video(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each video's most recent observation on the topic, with its message count."""
    return topic_audit.latest_per_video(messages(spark, base_dir)).drop("first_seen")


def approx_distinct_videos_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages and estimated distinct videos per UTC day of message time."""
    return approx.distinct_videos_per_day(messages(spark, base_dir))


# Reference SQL (DuckDB) of the jobs above, over the tables registered as views.
MESSAGE_DECODE_SQL = f"""
SELECT "partition", "offset", {utf8_text('value')} AS json_str FROM trend_messages
"""

JSON_PARSE_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT "partition", "offset", video_id AS id, title, channel_title, published_at,
       view_count, like_count, comment_count
FROM parsed_messages
"""

COUNTER_CAST_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT "partition", "offset", views, likes, comments FROM flat_messages
"""

FLATTEN_ITEMS_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT {OBSERVATION_LIST} FROM flat_messages
"""

BATCH_INGEST_TOPIC_DUMP_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT "partition", "offset", {OBSERVATION_LIST} FROM flat_messages
"""

TABLE_APPEND_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT {OBSERVATION_LIST} FROM trend_observations
UNION ALL
SELECT {OBSERVATION_LIST} FROM flat_messages
"""

TABLE_SCAN_SQL = f"SELECT {OBSERVATION_LIST} FROM trend_observations"

PARTITIONED_OBSERVATION_EXPORT_SQL = f"""
WITH {PARSED_MESSAGES}
SELECT {OBSERVATION_LIST}, CAST({iso_instant_sql('published_at')} AS DATE) AS publish_day FROM flat_messages
"""

REDELIVERED_MESSAGES_SQL = """
WITH positions AS (
  SELECT value, "partition", "offset", min("timestamp") AS ts
  FROM trend_messages WHERE value IS NOT NULL GROUP BY ALL
)
SELECT value, count(*) AS positions, timezone('UTC', min(ts)) AS first_timestamp,
       max("offset") - min("offset") AS last_offset_gap
FROM positions GROUP BY value HAVING count(*) >= 2
"""

OFFSET_GAPS_SQL = """
WITH present AS (SELECT DISTINCT "partition", "offset" FROM trend_messages),
nexts AS (
  SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS next_offset
  FROM present
)
SELECT "partition", "offset" + 1 AS gap_start, next_offset - 1 AS gap_end, next_offset - "offset" - 1 AS missing
FROM nexts WHERE next_offset > "offset" + 1
"""

LATE_MESSAGES_SQL = """
WITH positions AS (
  SELECT "partition", "offset", min("timestamp") AS ts FROM trend_messages GROUP BY ALL
),
highs AS (
  SELECT *, max(ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM positions
)
SELECT "partition", "offset", timezone('UTC', ts) AS "timestamp",
       CAST(epoch_us(high) - epoch_us(ts) AS BIGINT) // CAST(1000000 AS BIGINT) AS lateness_seconds
FROM highs WHERE epoch_us(high) - epoch_us(ts) > CAST(3600000000 AS BIGINT)
"""

COUNTER_QUALITY_AUDIT_SQL = f"""
WITH {PARSED_MESSAGES},
counters AS (
  SELECT 'viewCount' AS counter, readable, view_count AS t FROM flat_messages
  UNION ALL SELECT 'likeCount', readable, like_count FROM flat_messages
  UNION ALL SELECT 'commentCount', readable, comment_count FROM flat_messages
)
SELECT counter,
       CASE WHEN NOT readable THEN 'unreadable' WHEN t IS NULL THEN 'missing'
            WHEN {lenient_long('t')} IS NOT NULL THEN 'valid' ELSE 'invalid' END AS class,
       count(*) AS messages
FROM counters GROUP BY 1, 2
"""

UNKNOWN_FIELD_CENSUS_SQL = f"""
WITH texts AS (
  SELECT row_number() OVER () AS msg, json_str FROM (SELECT {utf8_text('value')} AS json_str FROM trend_messages)
  WHERE {is_object('json_str')}
),
top AS (SELECT msg, json_str, unnest(json_keys(json_str)) AS k FROM texts),
paths AS (
  SELECT msg, k AS path FROM top
  UNION
  SELECT msg, k || '.' || unnest(json_keys(json_str, '$."' || replace(k, '"', '\\"') || '"')) AS path
  FROM top WHERE json_type(json_str, '$."' || replace(k, '"', '\\"') || '"') = 'OBJECT'
)
SELECT path, count(*) AS messages,
       path IN ('id', 'snippet', 'statistics', 'snippet.title', 'snippet.channelTitle', 'snippet.publishedAt',
                'statistics.viewCount', 'statistics.likeCount', 'statistics.commentCount') AS declared
FROM (SELECT DISTINCT msg, path FROM paths) GROUP BY path
"""

VIEW_GROWTH_RATE_SQL = f"""
WITH {PARSED_MESSAGES},
rows AS (SELECT video_id, "timestamp" AS ts, views FROM flat_messages WHERE video_id IS NOT NULL AND views IS NOT NULL),
per_video AS (
  SELECT video_id, min(ts) AS first_seen, max(ts) AS last_seen FROM rows GROUP BY video_id
),
ends AS (
  SELECT p.video_id, p.first_seen, p.last_seen,
         (SELECT min(views) FROM rows r WHERE r.video_id = p.video_id AND r.ts = p.first_seen) AS first_views,
         (SELECT max(views) FROM rows r WHERE r.video_id = p.video_id AND r.ts = p.last_seen) AS last_views
  FROM per_video p
)
SELECT video_id, timezone('UTC', first_seen) AS first_seen, timezone('UTC', last_seen) AS last_seen,
       first_views, last_views,
       CASE WHEN last_seen <> first_seen
            THEN (last_views - first_views) / ((epoch_us(last_seen) - epoch_us(first_seen)) / 3600000000.0) END
         AS views_per_hour
FROM ends
"""

FASTEST_RISING_VIDEOS_SQL = f"""
WITH growth AS ({VIEW_GROWTH_RATE_SQL})
SELECT CAST(row_number() OVER (ORDER BY views_per_hour DESC, video_id ASC) AS INTEGER) AS rank, *
FROM growth WHERE views_per_hour IS NOT NULL
ORDER BY views_per_hour DESC, video_id ASC LIMIT 20
"""

_LATEST_ROWS = f"""
WITH {PARSED_MESSAGES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY "timestamp" DESC, views DESC NULLS LAST,
             likes DESC NULLS LAST, comments DESC NULLS LAST, title DESC NULLS LAST,
             channel_title DESC NULLS LAST, published_at DESC NULLS LAST) AS k,
         count(*) OVER (PARTITION BY video_id) AS messages,
         min("timestamp") OVER (PARTITION BY video_id) AS first_ts
  FROM flat_messages WHERE video_id IS NOT NULL
)"""

LATEST_OBSERVATION_PER_VIDEO_SQL = f"""
{_LATEST_ROWS}
SELECT video_id, timezone('UTC', "timestamp") AS last_seen, title, channel_title, published_at,
       views, likes, comments, messages
FROM ranked WHERE k = 1
"""

VIDEO_SNAPSHOT_UPSERT_SQL = f"""
{_LATEST_ROWS}
SELECT video_id, timezone('UTC', first_ts) AS first_seen, timezone('UTC', "timestamp") AS last_seen,
       title, channel_title, published_at, views, likes, comments, messages
FROM ranked WHERE k = 1
"""

INGEST_RECONCILIATION_SQL = f"""
WITH {PARSED_MESSAGES},
delivered AS (
  SELECT {OBSERVATION_LIST}, 1 AS sent FROM flat_messages
  QUALIFY row_number() OVER (PARTITION BY "partition", "offset") = 1
),
both_sides AS (SELECT * FROM delivered UNION ALL SELECT {OBSERVATION_LIST}, 0 FROM trend_observations)
SELECT {OBSERVATION_LIST}, count(*) FILTER (sent = 1) AS delivered, count(*) FILTER (sent = 0) AS stored
FROM both_sides GROUP BY {OBSERVATION_LIST} HAVING count(*) FILTER (sent = 1) <> count(*) FILTER (sent = 0)
"""
