"""Analytics jobs over the stored observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendfeed.operators import approx, observations as obs
from trendfeed.plans.sql_fragments import OBSERVATION_LIST, PARSED_MESSAGES, iso_instant
from trendfeed.plans.tables import messages, observations
from trendfeed.session import new_run_dir


def video_peak_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video: observations, peak counters and distinct titles in the stored table."""
    return obs.video_peaks(observations(spark, base_dir))


def channel_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Channels ranked by combined peak views, with their distinct videos and rows."""
    return obs.channel_leaderboard(observations(spark, base_dir))


def top_videos_by_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 videos with the highest peak views, ranked."""
    return obs.top_videos(observations(spark, base_dir))


def engagement_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video: likes and comments per view at its peak observation."""
    return obs.engagement(observations(spark, base_dir))


def title_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Videos whose stored title text varies, with every variant."""
    return obs.title_changes(observations(spark, base_dir))


def observations_by_publish_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct videos and peak views per UTC publication day."""
    return obs.by_publish_day(observations(spark, base_dir))


def published_format_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct videos per textual form of the publication time."""
    return obs.published_format_audit(observations(spark, base_dir))


def dedupe_observations(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write the deduplicated table (with copy counts) and return it as written."""
    output = output or new_run_dir(spark, "dedupe_observations")
    obs.dedupe(observations(spark, base_dir)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def approx_view_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stored views."""
    return approx.view_percentiles(observations(spark, base_dir))


def approx_top_channels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten channels with the most stored rows, with their counts."""
    return approx.top_channels(observations(spark, base_dir))


def expire_observations(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Write the table without the videos that the topic has not reported for 30 days.

    The result is a new table; the old one stays as it is, so a run that fails costs nothing.
    """
    output = output or new_run_dir(spark, "expire_observations")
    obs.without_expired(observations(spark, base_dir), messages(spark, base_dir)).write.parquet(output)
    return spark.read.parquet(output)


# Reference SQL (DuckDB) of the jobs above, over the tables registered as views.
VIDEO_PEAK_STATS_SQL = """
SELECT video_id, count(*) AS observations, max(views) AS peak_views, max(likes) AS peak_likes,
       max(comments) AS peak_comments, count(DISTINCT title) AS titles
FROM trend_observations WHERE video_id IS NOT NULL GROUP BY video_id
"""

CHANNEL_LEADERBOARD_SQL = """
WITH per_video AS (
  SELECT channel_title, video_id, max(views) AS peak, count(*) AS n
  FROM trend_observations WHERE channel_title IS NOT NULL AND video_id IS NOT NULL
  GROUP BY channel_title, video_id
), per_channel AS (
  SELECT channel_title, count(*) AS videos, CAST(coalesce(sum(peak), 0) AS BIGINT) AS total_peak_views,
         CAST(sum(n) AS BIGINT) AS observations
  FROM per_video GROUP BY channel_title
)
SELECT channel_title, videos, total_peak_views, observations,
       rank() OVER (ORDER BY total_peak_views DESC) AS rank
FROM per_channel
"""

TOP_VIDEOS_BY_VIEWS_SQL = """
WITH peaks AS (
  SELECT video_id, views AS peak_views, title, channel_title,
         row_number() OVER (PARTITION BY video_id
                            ORDER BY views DESC, title DESC NULLS LAST, channel_title DESC NULLS LAST) AS k
  FROM trend_observations WHERE video_id IS NOT NULL AND views IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY peak_views DESC, video_id ASC) AS INTEGER) AS rank,
       video_id, peak_views, title, channel_title
FROM peaks WHERE k = 1 ORDER BY peak_views DESC, video_id ASC LIMIT 20
"""

ENGAGEMENT_RATIO_SQL = """
WITH peaks AS (
  SELECT video_id, views, likes, comments,
         row_number() OVER (PARTITION BY video_id
                            ORDER BY views DESC, likes DESC NULLS LAST, comments DESC NULLS LAST) AS k
  FROM trend_observations WHERE video_id IS NOT NULL AND views > 0
)
SELECT video_id, views AS peak_views, likes / views AS like_ratio, comments / views AS comment_ratio
FROM peaks WHERE k = 1
"""

TITLE_CHANGES_SQL = """
SELECT video_id, count(DISTINCT title) AS variants, list_sort(list(DISTINCT title)) AS titles
FROM trend_observations WHERE video_id IS NOT NULL AND title IS NOT NULL
GROUP BY video_id HAVING count(DISTINCT title) >= 2
"""

OBSERVATIONS_BY_PUBLISH_DAY_SQL = f"""
SELECT CAST({iso_instant('published_at')} AS DATE) AS day, count(*) AS rows,
       count(DISTINCT video_id) AS videos, max(views) AS peak_views
FROM trend_observations GROUP BY 1
"""

PUBLISHED_FORMAT_AUDIT_SQL = r"""
SELECT CASE
         WHEN published_at IS NULL THEN 'null'
         WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') THEN 'utc'
         WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d+Z') THEN 'utc_fraction'
         WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?[+-]\d{2}:\d{2}') THEN 'offset'
         WHEN regexp_full_match(published_at, '\d{4}-\d{2}-\d{2}') THEN 'date_only'
         ELSE 'other' END AS form,
       count(*) AS rows, count(DISTINCT video_id) AS videos
FROM trend_observations GROUP BY 1
"""

DEDUPE_OBSERVATIONS_SQL = """
SELECT video_id, title, channel_title, published_at, views, likes, comments, count(*) AS copies
FROM trend_observations GROUP BY ALL
"""

APPROX_TOP_CHANNELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, channel_title ASC) AS INTEGER) AS rank,
       channel_title, n AS rows_estimate
FROM (SELECT channel_title, count(*) AS n FROM trend_observations
      WHERE channel_title IS NOT NULL GROUP BY channel_title)
ORDER BY n DESC, channel_title ASC LIMIT 10
"""

EXPIRE_OBSERVATIONS_SQL = f"""
WITH {PARSED_MESSAGES},
newest AS (SELECT max("timestamp") AS latest FROM trend_messages),
reported AS (SELECT video_id FROM flat_messages, newest WHERE "timestamp" >= latest - to_hours(30 * 24) AND video_id IS NOT NULL)
SELECT {OBSERVATION_LIST} FROM trend_observations
WHERE video_id IN (SELECT video_id FROM reported) OR (SELECT latest FROM newest) IS NULL
"""
