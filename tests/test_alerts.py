"""Streaming alerts and the parking ingest, over micro-batches with late messages and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os

from tests.reference import bag
from tests.test_streaming import RUN, _message, _run, _stage, _stream
from trendfeed.operators import ingest
from trendfeed.schemas import CHART_POLLS_SCHEMA
from trendfeed.sources.tables import stream_chart_polls
from trendfeed.streaming import alerts, parking

START = dt.datetime(2026, 3, 1)
FAR = 20 * 24 * 60  # minutes, beyond every watermark


def minute(n):
    return START + dt.timedelta(minutes=n)


def test_milestones_are_written_once_and_move_back_for_late_messages(spark, scratch):
    topic, table, checkpoint = (os.path.join(scratch, name) for name in ("topic", "alerts", "ck"))
    batches = [
        [_message("a", 50, 12_000_000), _message("b", 51, 999_999)],
        [_message("a", 60, 15_000_000), _message("b", 61, 1_000_000)],  # news of b only
        [_message("a", 40, 2_000_000), _message("b", 70, 500)],  # late: a's first milestone moves
    ]
    for k in range(3):  # a restart before every batch, and compaction after every second
        _stage(spark, topic, batches, k + 1, start=k)
        assert _run(alerts.start_milestones(_stream(spark, topic), table, checkpoint, RUN, compact_every=2)) is None
    want = [("a", 10**6, minute(40)), ("a", 10**7, minute(50)), ("b", 10**6, minute(61))]
    assert bag(alerts.read_milestones(spark, table).collect()) == bag(want)
    news = [bag(spark.read.parquet(f"{table}/batch_id={k}").collect()) for k in range(3)]
    assert news == [bag([("a", 10**6, minute(50)), want[1]]), bag(want[2:]), bag(want[:1])]


def test_late_messages_join_bursts(spark, scratch):
    topic, table, checkpoint = (os.path.join(scratch, name) for name in ("topic", "bursts", "ck"))
    batches = [
        [_message("a", 0, 1), _message("a", 120, 1), _message("b", 0, 1), _message("b", 61, 1)],
        [_message("a", 60, 1), _message("a", 60, 1), _message("c", 5, 1)],  # an hour from both: one burst
        [_message("z", FAR, 1)],
        [_message("z", FAR + 1, 1)],
    ]
    for k in range(4):
        _stage(spark, topic, batches, k + 1, start=k)
        assert _run(alerts.start_bursts(_stream(spark, topic), table, checkpoint, RUN)) is None
    want = [("a", minute(0), minute(120), 4), ("b", minute(0), minute(0), 1), ("b", minute(61), minute(61), 1), ("c", minute(5), minute(5), 1)]
    assert bag(spark.read.parquet(table).collect()) == bag(want)


def test_unpublished_items_come_out_once(spark, scratch):
    topic, inbox, table, checkpoint = (os.path.join(scratch, name) for name in ("topic", "polls", "missing", "ck"))

    def poll(n, at, *ids):
        body = json.dumps({"items": [{"id": i} for i in ids]})
        return (n, minute(at), "mostPopular", "IN", 10, 200, body)

    polls = [
        [poll(1, 10, "a", "b", "c", "d", None)],
        [poll(2, 200, "a")],
        [poll(3, FAR)], [poll(4, FAR + 1, None)], [poll(5, FAR + 2, None)],
    ]
    messages = [
        [_message("a", 10, 1), _message("b", 9, 1)],  # b came before the poll
        [_message("c", 70, 1), _message("c", 70, 1), _message("d", 71, 1)],  # c after exactly an hour, d later
        [_message("z", FAR, 1)], [_message("z", FAR + 1, 1)], [_message("z", FAR + 2, 1)],
    ]
    for k in range(5):
        _stage(spark, topic, messages, k + 1, start=k)
        spark.createDataFrame(polls[k], CHART_POLLS_SCHEMA).coalesce(1).write.parquet(os.path.join(inbox, f"part{k}"))
        polled = stream_chart_polls(spark, os.path.join(inbox, "*"), max_files_per_trigger=1)
        assert _run(alerts.start_unpublished_items(polled, _stream(spark, topic), table, checkpoint, RUN)) is None
    want = [(1, 1, minute(10), "b"), (1, 3, minute(10), "d"), (2, 0, minute(200), "a")]
    assert bag(spark.read.parquet(table).collect()) == bag(want)


def test_unpublished_items_read_each_id_once(spark, scratch):
    topic, inbox, table, checkpoint = (os.path.join(scratch, name) for name in ("topic", "polls", "missing", "ck"))
    _stage(spark, topic, [[_message("a", 10, 1)]], 1)
    poll = (1, minute(10), "mostPopular", "IN", 10, 200, '{"items": [{"id": "a"}]}')
    spark.createDataFrame([poll], CHART_POLLS_SCHEMA).write.parquet(inbox)
    query = alerts.start_unpublished_items(stream_chart_polls(spark, inbox), _stream(spark, topic), table, checkpoint, RUN)
    assert query.awaitTermination(120)
    assert query._jsq.explainInternal(False).count("get_json_object") == 1
