"""The bucketed ordering helpers and the jobs built on them, against brute force."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from trendfeed.operators import charts
from trendfeed.operators.ordering import global_positions, max_before, number_within


def _rows(seed=7, n=3000):
    rng = random.Random(seed)
    # A hot group holding most rows, a few small groups, and a NULL group.
    groups = ["hot"] * 8 + ["a", "b", None]
    return [(rng.choice(groups), i, rng.randint(0, 50)) for i in rng.sample(range(100000), n)]


def test_number_within_matches_row_number(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = {
        (r.g, r.o): r.seq
        for r in number_within(df, ["g"], ["o"], F.floor(F.col("o") / 997), "seq").collect()
    }
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted(o for gg, o, _ in rows if gg == g)
        want.update({(g, o): k + 1 for k, o in enumerate(ordered)})
    assert got == want


def test_max_before_matches_running_max(spark):
    rows = _rows(seed=3)
    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = {(r.g, r.o): r.high for r in max_before(df, ["g"], "o", "v", F.floor(F.col("o") / 501), "high").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        high = None
        for _, o, v in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            want[(g, o)] = high
            high = v if high is None else max(high, v)
    assert got == want


def test_global_positions_are_a_permutation_in_order(spark):
    rows = _rows(seed=11)
    df = spark.createDataFrame(rows, "g string, o long, v long").repartition(5)
    ranked = global_positions(
        df, [F.col("v").desc(), F.col("o").asc()], "pos", weight="v", weight_before="v_before"
    ).collect()
    ordered = sorted(rows, key=lambda r: (-r[2], r[1]))
    by_o = {r.o: r for r in ranked}
    running = 0
    for k, (_, o, v) in enumerate(ordered):
        assert by_o[o].pos == k + 1
        assert by_o[o].v_before == running
        running += v


def _messages(spark, rows):
    schema = "partition int, offset long, timestamp timestamp, value binary"
    return spark.createDataFrame(rows, schema)


def _poll(poll_id, region, minute, ids, status=200):
    items = ",".join(f'{{"id":"{v}","snippet":{{"channelTitle":"c{v}"}}}}' for v in ids or [])
    body = f'{{"items":[{items}]}}' if ids is not None else "nope"
    return (poll_id, dt.datetime(2026, 3, 1) + dt.timedelta(minutes=minute), "mostPopular", region, 10, status, body)


POLLS_SCHEMA = (
    "poll_id long, polled_at timestamp, chart string, region_code string, max_results int, status int, body string"
)


def test_streaks_positions_and_new_entries(spark):
    polls = spark.createDataFrame(
        [
            _poll(1, "IN", 0, ["a", "b"]),
            _poll(2, "IN", 1, ["b", "a"]),
            _poll(3, "IN", 2, None),
            _poll(4, "IN", 3, ["a"]),
            _poll(9, "IN", 3, ["a", "c"], status=500),
            _poll(5, "US", 0, ["a"]),
        ],
        POLLS_SCHEMA,
    )
    streaks = sorted((r.region_code, r.video_id, r.start_poll_id, r.polls) for r in charts.streaks(polls).collect())
    assert streaks == [("IN", "a", 1, 2), ("IN", "a", 4, 1), ("IN", "b", 1, 2), ("US", "a", 5, 1)]
    changes = {(r.poll_id, r.video_id): (r.pos, r.prev_pos, r.change) for r in charts.position_changes(polls).collect()}
    assert changes[(2, "a")] == (1, 0, -1) and changes[(2, "b")] == (0, 1, 1)
    assert changes[(4, "a")] == (0, None, None)
    fresh = sorted((r.poll_id, r.video_id) for r in charts.new_entries(polls).collect())
    assert fresh == [(1, "a"), (1, "b"), (4, "a"), (5, "a")]
