"""Analytics on a few rows, with the expected rows written by hand.

All polls, items and observations are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from tests.reference import bag
from trendfeed.operators import charts, observations, responses
from trendfeed.schemas import CHART_POLLS_SCHEMA, OBSERVATION_SCHEMA

DAY = dt.datetime(2026, 3, 1)


def _item(video, channel=None):
    return {"id": video, "snippet": {"channelTitle": channel} if channel else {}}


def _poll(poll_id, region, body, status=200, hour=0, max_results=10, chart="mostPopular"):
    text = json.dumps(body) if isinstance(body, dict) else body
    return (poll_id, DAY + dt.timedelta(hours=hour), chart, region, max_results, status, text)


def _polls(spark):
    return spark.createDataFrame(
        [
            _poll(1, "IN", {"items": [_item("a", "X"), _item("b", "Y"), _item("c")]}),
            _poll(2, "IN", {"items": [_item("a", "X")]}, hour=1),
            _poll(3, "US", {"items": [_item("a", "X"), _item("a", "X"), None]}, hour=2),
            _poll(4, "US", {"items": [_item("b", "Y")]}, status=500, hour=3),
            _poll(5, "US", None, status=None, hour=25),
            _poll(6, "IN", "<html>", hour=26),
            _poll(7, "IN", {"items": []}, hour=27),
            _poll(8, "IN", {"items": [_item("b", "Y"), _item("c", "Z")]}, hour=28, max_results=1),
            _poll(9, "GB", {"items": [_item("b", "Y")]}, chart="chartUnspecified"),
            _poll(10, "GB", {"items": None}),
            _poll(11, "GB", {"items": [{"id": 5}]}),
            _poll(12, "GB", {"items": ['{"id":"text"}']}),
        ],
        CHART_POLLS_SCHEMA,
    )


def _rows(df):
    return bag(df.collect())


def test_region_overlap(spark):
    assert _rows(charts.region_overlap(_polls(spark))) == bag([("a", 2, ["IN", "US"], 3)])


def test_channel_share(spark):
    polls = _polls(spark).where("region_code <> 'GB'")
    want = [("IN", "X", 2, 2 / 6, 1), ("IN", "Y", 2, 2 / 6, 1), ("IN", "Z", 1, 1 / 6, 1), ("US", "X", 2, 2 / 3, 1)]
    assert _rows(charts.channel_share(polls)) == bag(want)


def test_daily_summary(spark):
    first, second = DAY.date(), DAY.date() + dt.timedelta(days=1)
    want = [
        ("IN", first, 2, 0, 4, 3),
        ("IN", second, 3, 0, 2, 2),
        ("US", first, 2, 1, 3, 1),
        ("US", second, 1, 1, 0, 0),
        ("GB", first, 4, 0, 3, 2),
    ]
    summary = charts.daily_summary(_polls(spark))
    assert _rows(summary) == bag(want)
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and plan.count("LogicalRDD") <= 1


def test_response_problems(spark):
    want = {
        1: (3, "ok"), 2: (1, "ok"), 3: (3, "bad_item"), 4: (1, "http_error"), 5: (None, "transport_error"),
        6: (None, "unparseable"), 7: (0, "empty"), 8: (2, "too_many"), 9: (1, "ok"), 10: (None, "no_items"),
        11: (1, "bad_item"), 12: (1, "bad_item"),
    }
    got = responses.validate_responses(_polls(spark), ["body"]).collect()
    assert {r.poll_id: (r["items"], r.problem) for r in got} == want
    assert {r.poll_id: r.body for r in got}[6] == "<html>"


def test_engagement_at_the_peak(spark):
    table = spark.createDataFrame(
        [
            ("a", None, None, None, 100, 10, 1),
            ("a", None, None, None, 200, 20, None),
            ("a", None, None, None, 200, 30, 4),
            ("a", None, None, None, 200, 30, 8),
            ("b", None, None, None, 50, None, 5),
            ("c", None, None, None, 0, 3, 3),
            (None, None, None, None, 9, 9, 9),
        ],
        OBSERVATION_SCHEMA,
    )
    assert _rows(observations.engagement(table)) == bag([("a", 200, 0.15, 0.04), ("b", 50, None, 0.1)])
