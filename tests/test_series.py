"""Per-video series, reconciliation and tags on a few rows, with the expected rows written by hand.

All messages, polls and observations are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from tests.reference import bag
from trendfeed.operators import charts, responses
from trendfeed.schemas import CHART_POLLS_SCHEMA, MESSAGE_SCHEMA

DAY = dt.datetime(2026, 3, 1)


def at(hours):
    return DAY + dt.timedelta(hours=hours)


def _messages(spark, rows):
    """Messages from (hours, value); a dict becomes JSON text."""
    made = []
    for offset, (hours, value) in enumerate(rows):
        value = json.dumps(value).encode() if isinstance(value, dict) else value
        made.append((None, value, "t", 0, offset, at(hours), 0))
    return spark.createDataFrame(made, MESSAGE_SCHEMA)


def _views(video, views):
    return {"id": video, "statistics": {"viewCount": views}}


def _named(video, title, channel=None):
    return {"id": video, "snippet": {"title": title, "channelTitle": channel}}


def test_tag_trends(spark):
    def poll(n, hours, *items, region="IN", status=200):
        body = json.dumps({"items": [{"id": i, "snippet": {"tags": tags}} for i, tags in items]})
        return (n, at(hours), "mostPopular", region, 10, status, body)

    polls = [
        poll(1, 1, ("a", ["x", "x", "Y", 5, None, {"x": 1}]), ("b", ["x"]), (None, ["x"])),
        poll(2, 20, ("a", ["x"]), ("c", None), ("d", "x")),
        poll(3, 25, ("a", ["x"])), poll(4, 75, ("a", ["x", "y "])), poll(5, 2, ("a", ["x"]), region="US"),
        poll(6, 3, ("e", ["x"]), status=500), (7, at(4), "mostPopular", "IN", 10, 200, "<html>"),
    ]
    first = DAY.date()
    second, fourth = first + dt.timedelta(days=1), first + dt.timedelta(days=3)
    want = [
        ("IN", first, "x", 2, 2), ("IN", first, "Y", 1, 1), ("IN", second, "x", 1, -1),
        ("IN", fourth, "x", 1, 1), ("IN", fourth, "y ", 1, 1), ("US", first, "x", 1, 1),
    ]
    assert bag(charts.tag_trends(spark.createDataFrame(polls, CHART_POLLS_SCHEMA)).collect()) == bag(want)
    assert responses.charted_views(spark.createDataFrame(polls, CHART_POLLS_SCHEMA)).where(F.col("poll_id") == 1).count() == 2
