"""Stored tables, JDBC (embedded in-process Derby) and the message folder."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.reference import bag
from trendfeed.operators import reports
from trendfeed.plans import dashboard, topic
from trendfeed.plans.tables import observations
from trendfeed.schemas import OBSERVATION_COLUMNS
from trendfeed.sources.store import append_table, read_table
from trendfeed.sources.topic import publish, read_message_folder
from trendfeed.streaming import queries


def _derby():
    name = f"trendfeed_{uuid.uuid4().hex[:8]}"
    return {
        "url": f"jdbc:derby:memory:{name};create=true",
        "dbtable": "trend_observations",
        "driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver",
    }


def test_jdbc_append_twice_doubles_rows_and_keeps_types(spark):
    options = _derby()
    assert read_table(spark, "jdbc", options=options).count() == 0
    source = observations(spark, data_dir("odd"))
    rows = spark.createDataFrame(source.limit(300).collect(), source.schema)
    append_table(rows, "jdbc", options=options)
    append_table(rows, "jdbc", options=options)
    back = read_table(spark, "jdbc", options=options)
    assert back.columns == OBSERVATION_COLUMNS
    assert dict(back.dtypes)["views"] == "bigint"
    once = bag(rows.collect())
    assert bag(back.collect()) == once + once


def test_database_sorts_and_cuts_the_dashboard_page(spark):
    options = _derby()
    assert reports.latest_in_database(spark, options).count() == 0
    source = observations(spark, data_dir("odd"))
    # Derby can't sort the text type that Spark gives it, nor take NULLs for another one.
    text = ["video_id", "title", "channel_title", "published_at"]
    sortable = ", ".join(f"{name} VARCHAR(9999)" for name in text)
    append_table(source.limit(0), "jdbc", options=options | {"createTableColumnTypes": sortable})
    append_table(source.fillna("no text", text), "jdbc", options=options)
    connection = spark._jvm.java.sql.DriverManager.getConnection(options["url"])
    for name in text:
        connection.createStatement().execute(
            f'UPDATE trend_observations SET "{name}" = NULL WHERE "{name}" = \'no text\''
        )
    connection.close()
    page = reports.latest_in_database(spark, options, limit=50)
    assert page.collect() == reports.latest(source, 50).collect()
    read = page._jdf.queryExecution().analyzed().toString()
    assert "FETCH FIRST 50 ROWS ONLY" in read


def test_missing_table_reads_empty_and_has_no_data(spark, scratch):
    missing = os.path.join(scratch, "never-written")
    table = read_table(spark, "parquet", path=missing)
    assert table.count() == 0 and table.columns == OBSERVATION_COLUMNS
    assert reports.has_data(table).first().has_data is False


def test_has_data_counts_an_all_null_row(spark):
    row = spark.createDataFrame([tuple([None] * 7)], observations(spark, data_dir("odd")).schema)
    assert reports.has_data(row).first().has_data is True


def test_publish_to_message_folder_round_trip(spark, scratch):
    folder = os.path.join(scratch, "topic")
    values = spark.createDataFrame([('{"id":"a","t":"नमस्ते"}',), ('{"id":"b"}',), ('{"id":"b"}',)], "item string")
    publish(values, "trending_videos", value=F.encode("item", "UTF-8"), folder=folder)
    back = read_message_folder(spark, folder).collect()
    assert sorted(bytes(r.value).decode() for r in back) == ['{"id":"a","t":"नमस्ते"}', '{"id":"b"}', '{"id":"b"}']
    assert all(r.key is None and r.topic == "trending_videos" for r in back)
    assert len({(r.partition, r.offset) for r in back}) == 3


def test_partitioned_export_rerun_replaces_its_partitions(spark, scratch):
    output = os.path.join(scratch, "export")
    first = topic.partitioned_observation_export(spark, data_dir("sf0.001"), output=output).count()
    again = topic.partitioned_observation_export(spark, data_dir("sf0.001"), output=output)
    assert again.count() == first
    days = [d for d in os.listdir(output) if d.startswith("publish_day=")]
    assert "publish_day=__HIVE_DEFAULT_PARTITION__" in days and len(days) > 1


def test_streams_read_a_table_stored_as_several_files(spark, scratch):
    for name in ("trend_messages", "chart_polls"):
        table = spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
        table.repartition(4).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    for job in (queries.topic_read, queries.stream_dedup_watermark, queries.stream_publish_saved_responses):
        whole = job(spark, data_dir("sf0.001"))
        parts = job(spark, scratch)
        assert parts.count() > 0
        assert parts.exceptAll(whole).count() == whole.exceptAll(parts).count() == 0


def test_dashboard_is_empty_before_the_first_ingest(spark, scratch):
    assert dashboard.latest_trending_videos(spark, scratch).collect() == []
    assert dashboard.dashboard_views_likes_series(spark, scratch).collect() == []


def test_a_missing_database_is_an_error(spark, scratch):
    options = _derby() | {"url": f"jdbc:derby:{scratch}/never-made"}
    with pytest.raises(Exception, match="not found"):
        read_table(spark, "jdbc", options=options)
