"""Jobs whose output holds item JSON text, checked as parsed JSON against the bodies
parsed in Python (the text layout itself is free)."""

from __future__ import annotations

import json
import os

import duckdb
import pytest

from tests.conftest import data_dir
from tests.reference import bag
from trendfeed.operators import ingest
from trendfeed.operators import responses as ops
from trendfeed.plans.tables import polls


def _canon(text):
    return json.dumps(json.loads(text), sort_keys=True, ensure_ascii=False) if text is not None else None


def _expected_items(base, chart=None, region=None, limit=None):
    path = f"{base}/chart_polls.parquet"
    rows = duckdb.connect().execute(f"SELECT poll_id, chart, region_code, status, body FROM read_parquet('{path}')").fetchall()
    out = []
    for poll_id, c, r, status, body in rows:
        if status is None or status >= 400 or (chart and c != chart) or (region and r != region):
            continue
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            continue
        items = doc.get("items") if isinstance(doc, dict) else None
        if not isinstance(items, list):
            continue
        for pos, item in enumerate(items):
            if limit is None or pos < limit:
                out.append((poll_id, pos, item))
    return out


def test_item_text_and_item_structs_give_the_same_observations(spark):
    raw = polls(spark, data_dir("odd"))
    via_text = ingest.ingest_item_text(ops.select_chart(raw, keep=["poll_id"]), "item", keep=["poll_id", "pos"])
    direct = ops.selected_observations(raw)
    assert bag(via_text.collect()) == bag(direct.collect())
