"""Streaming jobs on message folders: equality with batch, restarts and sink failures."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.reference import bag
from trendfeed.operators import ingest, reports, responses
from trendfeed.plans.tables import polls
from trendfeed.sources.tables import stream_chart_polls
from trendfeed.schemas import MESSAGE_SCHEMA, OBSERVATION_COLUMNS
from trendfeed.sources.topic import read_topic
from trendfeed.streaming import jobs

RUN = {"availableNow": True}


def _message(video, minute, views, published="2026-03-01T00:00:00Z", offset=0):
    # Made-up chart items for the test.
    item = {"id": video, "snippet": {"title": f"t {video}", "publishedAt": published},
            "statistics": {"viewCount": str(views)}}
    ts = dt.datetime(2026, 3, 1) + dt.timedelta(minutes=minute)
    return (None, bytearray(json.dumps(item).encode()), "t", 0, offset, ts, 0)


def _write_file(spark, folder, name, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _files(spark, scratch):
    topic = os.path.join(scratch, "topic")
    batches = [
        [_message("a", 0, 10, offset=0), _message("b", 1, 5, "2026-03-02", offset=1), (None, None, "t", 0, 2, dt.datetime(2026, 3, 1), 0)],
        [_message("a", 90, 30, offset=3), _message("a", 90, 20, offset=4), _message("c", 2, 7, None, offset=5)],
        [_message("a", 30, 99, offset=6), _message("b", 200, 6, "2026-03-02", offset=7)],
    ]
    return topic, batches


def _stage(spark, topic, batches, upto, start=0):
    for k in range(start, upto):
        _write_file(spark, topic, f"part{k}", batches[k])


def _stream(spark, topic):
    return read_topic(spark, folder=os.path.join(topic, "*"), max_files_per_trigger=1)


def _run(query):
    query.awaitTermination()
    return query.exception()


def _bag(df, columns=OBSERVATION_COLUMNS):
    return bag(df.select(*columns).collect())


def _failing_once(sink, batch_to_fail=1):
    state = {"failed": False}

    def write(df, batch_id):
        if batch_id == batch_to_fail and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("sink unavailable")
        sink(df, batch_id)

    return write


def test_snapshot_and_topk_do_not_depend_on_batch_split(spark, scratch):
    topic, batches = _files(spark, scratch)
    _stage(spark, topic, batches, 3)
    snapshot, topk = os.path.join(scratch, "snap"), os.path.join(scratch, "topk")
    assert _run(jobs.start_snapshot_upsert(_stream(spark, topic), snapshot, os.path.join(scratch, "ck1"), RUN)) is None
    assert _run(jobs.start_incremental_topk(_stream(spark, topic), topk, os.path.join(scratch, "ck2"), RUN, limit=3)) is None
    rows = {r.video_id: r for r in jobs.read_snapshot(spark, snapshot).collect()}
    # The late message for "a" (minute 30, 99 views) never replaces the newer one.
    assert rows["a"].views == 30 and rows["a"].messages == 4
    assert rows["a"].last_seen == dt.datetime(2026, 3, 1, 1, 30)
    assert rows["a"].first_seen == dt.datetime(2026, 3, 1)
    everything = ingest.ingest_messages(spark.read.parquet(os.path.join(topic, "*")))
    want = reports.latest(everything, 3).collect()
    got = jobs.read_current_topk(spark, topk).collect()
    assert sorted(r.published_at or "" for r in got) == sorted(r.published_at or "" for r in want)
    assert [r.published_at for r in got].count(None) == [r.published_at for r in want].count(None)


def test_snapshot_compaction_keeps_the_result(spark, scratch):
    topic, batches = _files(spark, scratch)
    _stage(spark, topic, batches, 3)
    plain, compacted = os.path.join(scratch, "plain"), os.path.join(scratch, "compacted")
    assert _run(jobs.start_snapshot_upsert(_stream(spark, topic), plain, os.path.join(scratch, "ck1"), RUN, 0)) is None
    assert _run(jobs.start_snapshot_upsert(_stream(spark, topic), compacted, os.path.join(scratch, "ck2"), RUN, 2)) is None
    assert os.path.isdir(os.path.join(compacted, "_base", "base_id=1"))
    assert bag(jobs.read_snapshot(spark, plain).collect()) == bag(jobs.read_snapshot(spark, compacted).collect())


def test_windowed_views_and_dedup(spark, scratch):
    topic, batches = _files(spark, scratch)
    rows = batches[0] + batches[1] + [batches[1][0][:4] + (99,) + batches[1][0][5:]]  # a producer retry
    _write_file(spark, topic, "part0", rows)
    views, dedup = os.path.join(scratch, "views"), os.path.join(scratch, "dedup")
    stream = _stream(spark, topic)
    assert _run(jobs.start_windowed_views(stream, views, os.path.join(scratch, "ck1"), RUN)) is None
    got = {(r.window_start, r.video_id): (r.messages, r.max_views) for r in jobs.read_windowed_views(spark, views, os.path.join(scratch, "ck1")).collect()}
    assert got[(dt.datetime(2026, 3, 1, 1), "a")] == (3, 30)
    assert _run(jobs.start_dedup_ingest(_stream(spark, topic), dedup, os.path.join(scratch, "ck2"), RUN)) is None
    assert spark.read.parquet(dedup).count() == len(rows) - 2  # the retry and the NULL value


def test_quarantine_routes_malformed(spark, scratch):
    topic, batches = _files(spark, scratch)
    bad = [(None, bytearray(b'{"ID":"x"}'), "t", 0, 50, dt.datetime(2026, 3, 1), 0),
           (None, bytearray(b'{"id":"x","snippet":{"title":"\xff"}}'), "t", 0, 51, dt.datetime(2026, 3, 1), 0)]
    _write_file(spark, topic, "part0", batches[0] + bad)
    quarantine, table = os.path.join(scratch, "q"), os.path.join(scratch, "obs")
    query = jobs.start_quarantine_ingest(_stream(spark, topic), quarantine, table, os.path.join(scratch, "ck"), RUN)
    assert _run(query) is None
    raw = sorted((r.offset, r.raw_text) for r in spark.read.parquet(quarantine).collect())
    assert raw == [(2, None), (50, '{"ID":"x"}'), (51, '{"id":"x","snippet":{"title":"�"}}')]
    assert spark.read.parquet(table).count() == 2


def test_message_folder_keeps_topic_columns(spark, scratch):
    topic, batches = _files(spark, scratch)
    _stage(spark, topic, batches, 1)
    out = os.path.join(scratch, "out")
    assert _run(jobs.start_copy(_stream(spark, topic), out, os.path.join(scratch, "ck"), RUN)) is None
    assert spark.read.parquet(out).columns == [f.name for f in MESSAGE_SCHEMA.fields]
    assert spark.read.parquet(out).where(F.col("value").isNull()).count() == 1


def test_publish_saved_responses_restart_neither_loses_nor_repeats(spark, scratch):
    raw = polls(spark, data_dir("odd"))
    inbox, out, checkpoint = (os.path.join(scratch, name) for name in ("inbox", "topic", "ck"))
    ids = sorted(r.poll_id for r in raw.select("poll_id").collect())
    cut1, cut2 = ids[len(ids) // 3], ids[2 * len(ids) // 3]
    parts = [raw.where(F.col("poll_id") < cut1), raw.where((F.col("poll_id") >= cut1) & (F.col("poll_id") < cut2)),
             raw.where(F.col("poll_id") >= cut2)]
    for k, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(os.path.join(inbox, f"part{k}"))

    def run():
        stream = stream_chart_polls(spark, os.path.join(inbox, "*"), max_files_per_trigger=1)
        query = jobs.start_publish_responses(stream, checkpoint, folder=out, trigger=RUN)
        query.awaitTermination()
        assert query.exception() is None

    run()
    parts[2].coalesce(1).write.parquet(os.path.join(inbox, "part2"))
    run()
    published = Counter((r.poll_id, r.pos) for r in spark.read.parquet(out).collect())
    selected = Counter((r.poll_id, r.pos) for r in responses.select_chart(raw, keep=["poll_id"]).collect())
    assert published == selected and max(published.values()) == 1


def test_finished_windows_are_appended_once_and_open_ones_added(spark, scratch):
    topic, batches = _files(spark, scratch)
    table, checkpoint = os.path.join(scratch, "windows"), os.path.join(scratch, "ck")
    _stage(spark, topic, batches, 2)
    assert _run(jobs.start_windowed_views(_stream(spark, topic), table, checkpoint, RUN)) is None
    assert spark.read.schema(jobs.WINDOWED_VIEWS_SCHEMA).parquet(table).count() == 0
    ten_days = 10 * 24 * 60
    _stage(spark, topic, batches + [[_message("d", ten_days, 1, offset=8)]], 4, start=2)
    assert _run(jobs.start_windowed_views(_stream(spark, topic), table, checkpoint, RUN)) is None
    day = dt.datetime(2026, 3, 1)
    finished = [
        (day, None, 1, None), (day, "a", 2, 99), (day, "b", 1, 5), (day, "c", 1, 7),
        (day + dt.timedelta(hours=1), "a", 2, 30), (day + dt.timedelta(hours=3), "b", 1, 6),
    ]
    assert bag(spark.read.parquet(table).collect()) == bag(finished)
    still_open = (day + dt.timedelta(days=10), "d", 1, 1)
    views = jobs.read_windowed_views(spark, table, checkpoint).collect()
    assert bag(views) == bag([*finished[1:], still_open])
    hours = {r.window_start: (r.window_end, r.messages, r.videos) for r in jobs.read_hourly_counts(spark, table, checkpoint).collect()}
    assert hours[day] == (day + dt.timedelta(hours=1), 5, 3)
    assert hours[still_open[0]] == (still_open[0] + dt.timedelta(hours=1), 1, 1)
    assert len(hours) == 4
