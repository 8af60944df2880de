"""Dashboard jobs over the stored observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendfeed.operators import reports
from trendfeed.plans.sql_fragments import RECENCY_ORDER, iso_instant
from trendfeed.plans.tables import OBSERVATIONS, observations
from trendfeed.sources.store import read_table
from trendfeed.sources.tables import table_path


def latest_trending_videos(spark: SparkSession, base_dir: str, limit: int = reports.DEFAULT_LIMIT) -> DataFrame:
    """The page of the ``limit`` most recently published observations."""
    return reports.latest(observations(spark, base_dir), limit)


def dashboard_views_likes_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and likes of the dashboard page as a long series keyed by title."""
    return reports.chart_series(latest_trending_videos(spark, base_dir))


def dashboard_has_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the observation table exists and holds a row."""
    table = read_table(spark, "parquet", path=table_path(base_dir, OBSERVATIONS))
    return reports.has_data(table)


def recency_sort(spark: SparkSession, base_dir: str) -> DataFrame:
    """All observations with their position in dashboard order."""
    return reports.by_recency(observations(spark, base_dir))


def published_timestamp(spark: SparkSession, base_dir: str) -> DataFrame:
    """All observations with the UTC instant of their publication text."""
    return reports.with_published_ts(observations(spark, base_dir))


def chart_series_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Views and likes of every observation as a long series keyed by title."""
    return reports.chart_series(observations(spark, base_dir))


def display_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard page with display labels and a parsed publication time."""
    return reports.display_table(latest_trending_videos(spark, base_dir))


# Reference SQL (DuckDB) of the jobs above, over the tables registered as views.
LATEST_TRENDING_VIDEOS_SQL = f"""
SELECT video_id, title, channel_title, published_at, views, likes, comments
FROM trend_observations ORDER BY {RECENCY_ORDER} LIMIT 20
"""

DASHBOARD_VIEWS_LIKES_SERIES_SQL = f"""
WITH page AS ({LATEST_TRENDING_VIDEOS_SQL})
SELECT title, 'views' AS metric, views AS value FROM page
UNION ALL
SELECT title, 'likes' AS metric, likes AS value FROM page
"""

DASHBOARD_HAS_DATA_SQL = "SELECT count(*) > 0 AS has_data FROM trend_observations"

RECENCY_SORT_SQL = f"""
SELECT row_number() OVER (ORDER BY {RECENCY_ORDER}) AS position,
       video_id, title, channel_title, published_at, views, likes, comments
FROM trend_observations
"""

PUBLISHED_TIMESTAMP_SQL = f"""
SELECT video_id, title, channel_title, published_at, views, likes, comments,
       {iso_instant('published_at')} AS published_ts
FROM trend_observations
"""

CHART_SERIES_ALL_SQL = """
SELECT title, 'views' AS metric, views AS value FROM trend_observations
UNION ALL
SELECT title, 'likes' AS metric, likes AS value FROM trend_observations
"""

DISPLAY_PAGE_SQL = f"""
SELECT video_id AS "Video ID", title AS "Title", channel_title AS "Channel",
       {iso_instant('published_at')} AS "Published At", views AS "Views", likes AS "Likes", comments AS "Comments"
FROM ({LATEST_TRENDING_VIDEOS_SQL})
"""
