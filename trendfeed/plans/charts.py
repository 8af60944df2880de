"""Chart analytics jobs over saved chart responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendfeed.operators import charts
from trendfeed.plans.sql_fragments import RESPONSE_ITEMS, iso_instant as iso_instant_sql
from trendfeed.plans.tables import polls


def position_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each charted video's position change since its region's previous successful poll."""
    return charts.position_changes(polls(spark, base_dir))


def new_chart_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items whose video was not on the region's previous successful poll."""
    return charts.new_entries(polls(spark, base_dir))


def chart_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each video's unbroken runs on a region's chart over consecutive successful polls."""
    return charts.streaks(polls(spark, base_dir))


def chart_dwell_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and video: polls on the chart, first and last seen, best and average position."""
    return charts.dwell_time(polls(spark, base_dir))


def time_to_chart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region and video: hours from publication to first appearance on the chart."""
    return charts.time_to_chart(polls(spark, base_dir))


def channel_chart_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region: each channel's slots, share of all slots and distinct videos."""
    return charts.channel_share(polls(spark, base_dir))


def channel_share_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, day and channel: the channel's share of that day's chart slots."""
    return charts.channel_share_by_day(polls(spark, base_dir))


def tag_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, day and tag: charted videos carrying the tag, and the change since the day before."""
    return charts.tag_trends(polls(spark, base_dir))


def trend_flow_between_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pair of regions: videos that charted in one before the other, and how much later."""
    return charts.region_flow(polls(spark, base_dir))


def region_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Videos charted in two or more regions, with the regions and polls holding them."""
    return charts.region_overlap(polls(spark, base_dir))


def daily_chart_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Polling health per region and UTC day: polls, failures, items and distinct videos."""
    return charts.daily_summary(polls(spark, base_dir))


# Reference SQL (DuckDB) of the jobs above, over the tables registered as views.
_ORDERED_ITEMS = f"""
WITH {RESPONSE_ITEMS},
ordered AS (
  SELECT poll_id, region_code, row_number() OVER (PARTITION BY region_code ORDER BY polled_at, poll_id) AS seq
  FROM chart_polls WHERE chart = 'mostPopular' AND status IS NOT NULL AND status < 400
),
items AS (
  SELECT i.*, o.seq FROM chart_items i JOIN ordered o USING (poll_id, region_code)
  WHERE i.chart = 'mostPopular' AND i.video_id IS NOT NULL
)"""

POSITION_CHANGES_SQL = f"""
{_ORDERED_ITEMS},
cur AS (SELECT poll_id, region_code, seq, video_id, min(pos) AS pos FROM items GROUP BY ALL)
SELECT a.poll_id, a.region_code, a.video_id, a.pos, b.pos AS prev_pos, CAST(b.pos - a.pos AS INTEGER) AS change
FROM cur a LEFT JOIN cur b ON a.region_code = b.region_code AND b.seq = a.seq - 1 AND a.video_id = b.video_id
"""

NEW_CHART_ENTRIES_SQL = f"""
{_ORDERED_ITEMS}
SELECT a.poll_id, a.region_code, a.polled_at, a.pos, a.video_id FROM items a
WHERE NOT EXISTS (SELECT 1 FROM items b
                  WHERE b.region_code = a.region_code AND b.seq = a.seq - 1 AND b.video_id = a.video_id)
"""

CHART_STREAKS_SQL = f"""
{_ORDERED_ITEMS},
present AS (SELECT DISTINCT region_code, video_id, seq, poll_id, polled_at FROM items),
islands AS (
  SELECT *, seq - row_number() OVER (PARTITION BY region_code, video_id ORDER BY seq) AS island FROM present
)
SELECT region_code, video_id, arg_min(poll_id, seq) AS start_poll_id, arg_min(polled_at, seq) AS start_at,
       arg_max(polled_at, seq) AS end_at, count(*) AS polls
FROM islands GROUP BY region_code, video_id, island
"""

CHART_DWELL_TIME_SQL = f"""
{_ORDERED_ITEMS}
SELECT region_code, video_id, count(DISTINCT poll_id) AS polls, min(polled_at) AS first_seen,
       max(polled_at) AS last_seen, min(pos) AS best_pos, avg(pos) AS avg_pos
FROM items GROUP BY region_code, video_id
"""

TIME_TO_CHART_SQL = f"""
{_ORDERED_ITEMS},
firsts AS (
  SELECT region_code, video_id, polled_at AS first_seen, {iso_instant_sql('published_at')} AS published_ts,
         row_number() OVER (PARTITION BY region_code, video_id ORDER BY polled_at, poll_id, pos) AS k
  FROM items
)
SELECT region_code, video_id, first_seen, published_ts,
       (epoch_us(first_seen) - epoch_us(published_ts)) / 3600000000.0 AS hours
FROM firsts WHERE k = 1
"""

CHANNEL_CHART_SHARE_SQL = f"""
WITH {RESPONSE_ITEMS},
items AS (SELECT * FROM chart_items WHERE chart = 'mostPopular'),
totals AS (SELECT region_code, count(*) AS total FROM items GROUP BY region_code)
SELECT i.region_code, i.channel_title, count(*) AS slots, count(*) / any_value(t.total) AS share,
       count(DISTINCT i.video_id) AS videos
FROM items i JOIN totals t USING (region_code)
WHERE i.channel_title IS NOT NULL GROUP BY i.region_code, i.channel_title
"""

CHANNEL_SHARE_BY_DAY_SQL = f"""
WITH {RESPONSE_ITEMS},
items AS (SELECT region_code, CAST(polled_at AS DATE) AS day, channel_title FROM chart_items WHERE chart = 'mostPopular'),
totals AS (SELECT region_code, day, count(*) AS total FROM items GROUP BY ALL)
SELECT i.region_code, i.day, i.channel_title, count(*) AS slots, count(*) / any_value(t.total) AS share
FROM items i JOIN totals t USING (region_code, day)
WHERE i.channel_title IS NOT NULL GROUP BY i.region_code, i.day, i.channel_title
"""

REGION_OVERLAP_SQL = f"""
{_ORDERED_ITEMS}
SELECT video_id, count(DISTINCT region_code) AS regions, list_sort(list(DISTINCT region_code)) AS region_list,
       count(DISTINCT poll_id) AS polls
FROM items GROUP BY video_id HAVING count(DISTINCT region_code) >= 2
"""

DAILY_CHART_SUMMARY_SQL = f"""
WITH {RESPONSE_ITEMS},
per_day AS (
  SELECT region_code, CAST(timezone('UTC', polled_at) AS DATE) AS day, count(*) AS polls,
         count(*) FILTER (WHERE status IS NULL OR status >= 400) AS failed
  FROM chart_polls GROUP BY 1, 2
),
per_day_items AS (
  SELECT region_code, CAST(polled_at AS DATE) AS day, count(*) AS items, count(DISTINCT video_id) AS videos
  FROM chart_items GROUP BY 1, 2
)
SELECT p.region_code, p.day, p.polls, p.failed, coalesce(i.items, 0) AS items, coalesce(i.videos, 0) AS videos
FROM per_day p LEFT JOIN per_day_items i USING (region_code, day)
"""

TAG_TRENDS_SQL = f"""
WITH {RESPONSE_ITEMS},
tags AS (
  SELECT region_code, CAST(polled_at AS DATE) AS day, video_id,
         unnest(CAST(json_extract(item, '$.snippet.tags') AS JSON[])) AS tag
  FROM chart_items
  WHERE chart = 'mostPopular' AND video_id IS NOT NULL AND json_type(item, '$.snippet.tags') = 'ARRAY'
),
per_day AS (
  SELECT region_code, day, json_extract_string(tag, '$') AS tag, count(DISTINCT video_id) AS videos
  FROM tags WHERE json_type(tag) = 'VARCHAR' GROUP BY ALL
)
SELECT t.region_code, t.day, t.tag, t.videos, t.videos - coalesce(y.videos, 0) AS change
FROM per_day t LEFT JOIN per_day y ON y.region_code = t.region_code AND y.tag = t.tag AND y.day = t.day - 1
"""

TREND_FLOW_BETWEEN_REGIONS_SQL = f"""
WITH {RESPONSE_ITEMS},
entered AS (
  SELECT region_code, video_id, epoch_us(min(polled_at)) AS entry
  FROM chart_items WHERE chart = 'mostPopular' AND video_id IS NOT NULL GROUP BY ALL
)
SELECT a.region_code AS from_region, b.region_code AS to_region, count(*) AS videos,
       median((b.entry - a.entry) / 3600000000.0) AS median_hours
FROM entered a JOIN entered b ON a.video_id = b.video_id AND a.entry < b.entry
GROUP BY ALL
"""
