"""Physical plans: the ingest stays narrow, top-k avoids a full sort, scans prune."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tests.conftest import data_dir
from trendfeed.operators import ingest
from trendfeed.operators.ordering import number_within
from trendfeed.plans import dashboard, topic
from trendfeed.sources.tables import read_messages, table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_has_no_shuffle_and_no_python(spark):
    messages = read_messages(spark, table_path(data_dir("sf0.001"), "trend_messages"))
    plan = _plan(ingest.ingest_messages(messages))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_dashboard_page_is_take_ordered(spark):
    plan = _plan(dashboard.latest_trending_videos(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_parsing_jobs_parse_each_text_once_and_shuffle_nothing(spark):
    plan = _plan(topic.flatten_items(spark, data_dir("sf0.001")))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_field_census_decodes_each_message_once(spark):
    plan = _plan(topic.unknown_field_census(spark, data_dir("sf0.001")))
    assert plan.count("makeValid") == 1


def test_counter_cast_reads_only_needed_columns(spark):
    plan = _plan(topic.counter_cast(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in plan


def test_numbering_windows_split_hot_groups_into_buckets(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(1000)], "g string, o long")
    plan = _plan(number_within(rows, ["g"], ["o"], F.floor(F.col("o") / 100), "seq"))
    specs = re.findall(r"row_number\(\) windowspecdefinition\(([^)]*)", plan)
    assert specs and all("_bucket" in spec for spec in specs)
