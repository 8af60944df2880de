"""Daily facts, ages, the flow between regions and expiry, with the expected rows written by hand.

All messages, polls and observations are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from tests.reference import bag
from trendfeed.operators import charts, observations
from trendfeed.schemas import CHART_POLLS_SCHEMA, MESSAGE_SCHEMA, OBSERVATION_SCHEMA

START = dt.datetime(2026, 3, 1)


def at(hours):
    return START + dt.timedelta(hours=hours)


def day(number):
    return START.date() + dt.timedelta(days=number)


def _messages(spark, rows):
    """Messages from (hours, video, views) and perhaps a publication time."""
    made = []
    for offset, (hours, video, views, *published) in enumerate(rows):
        item = {"id": video, "statistics": {"viewCount": views}, "snippet": {"publishedAt": published[0] if published else None}}
        made.append((None, json.dumps(item).encode(), "t", 0, offset, at(hours), 0))
    return spark.createDataFrame(made, MESSAGE_SCHEMA)


def _polls(spark, rows):
    """Successful polls from (hours, region, videos)."""
    made = []
    for number, (hours, region, videos) in enumerate(rows):
        body = json.dumps({"items": [{"id": video} for video in videos]})
        made.append((number, at(hours), "mostPopular", region, 10, 200, body))
    return spark.createDataFrame(made, CHART_POLLS_SCHEMA)


def test_region_flow(spark):
    polls = [
        (1, "IN", ["a", "b", "c", "d", "only here"]), (1, "US", ["d"]), (2, "US", ["a"]), (9, "US", ["a", "b"]),
        (5, "US", ["c", None]), (0.5, "DE", ["b"]), (3, "IN", ["e"]), (2.5, "US", ["e"]),
    ]
    want = [("IN", "US", 3, 4.0), ("DE", "IN", 1, 0.5), ("DE", "US", 1, 8.5), ("US", "IN", 1, 0.5)]
    assert bag(charts.region_flow(_polls(spark, polls)).collect()) == bag(want)
    even = [(0, "IN", ["a", "b"]), (1, "US", ["a"]), (4, "US", ["b"])]
    assert bag(charts.region_flow(_polls(spark, even)).collect()) == bag([("IN", "US", 2, 2.5)])
    assert charts.region_flow(_polls(spark, even[:1])).collect() == []


@pytest.mark.parametrize("reported", [True, False])
def test_expiry_keeps_what_the_topic_still_reports(spark, reported):
    def row(video, title=None):
        return (video, title, None, None, 1, None, None)

    stored = [row("current"), row("current"), row("edge", "t"), row("old"), row("never"), row(None), row("Current")]
    messages = [(30 * 24, "current", 1), (0, "edge", 1), (-0.1, "old", 1), (1, None, 1)] if reported else []
    table = spark.createDataFrame(stored, OBSERVATION_SCHEMA)
    kept = observations.without_expired(table, _messages(spark, messages))
    assert kept.columns == table.columns
    assert bag(kept.collect()) == bag(stored[:3] if reported else stored)
    assert bag(observations.without_expired(kept, _messages(spark, messages)).collect()) == bag(kept.collect())
