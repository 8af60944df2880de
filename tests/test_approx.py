"""Approximate monitors stay within their stated error against exact answers."""

from __future__ import annotations

import duckdb

from tests.conftest import data_dir
from trendfeed.plans import observations, topic


def test_distinct_videos_per_day_within_five_percent(spark):
    base = data_dir("sf0.01")
    exact = dict(
        duckdb.connect().execute(
            f"""SELECT CAST(timezone('UTC', "timestamp") AS DATE),
                       count(DISTINCT CASE WHEN json_valid(t) THEN json_extract_string(t, '$.id') END)
                FROM (SELECT "timestamp", try(decode(value)) AS t FROM read_parquet('{base}/trend_messages.parquet'))
                GROUP BY 1"""
        ).fetchall()
    )
    for row in topic.approx_distinct_videos_per_day(spark, base).collect():
        assert abs(row.videos - exact[row.day]) <= 0.05 * exact[row.day] + 1


def test_view_percentiles_within_rank_error(spark):
    base = data_dir("sf0.01")
    views = sorted(
        v for (v,) in duckdb.connect().execute(
            f"SELECT views FROM read_parquet('{base}/trend_observations.parquet') WHERE views IS NOT NULL"
        ).fetchall()
    )
    n = len(views)
    row = observations.approx_view_percentiles(spark, base).first()
    assert row.n == n
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        ranks = [k + 1 for k, v in enumerate(views) if v == value]
        assert any(abs(r - q * n) <= 0.01 * n for r in ranks)
