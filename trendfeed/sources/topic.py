"""The message topic: Kafka when a broker is configured, else a message folder.

A message folder holds Parquet files with the columns a Kafka source delivers (key,
value, topic, partition, offset, timestamp, timestampType), so the same ingest code
reads either. Publishing never keys a message, as the chart poller does not.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from trendfeed.schemas import MESSAGE_SCHEMA
from trendfeed.sources.tables import read_messages, stream_messages

# Delivery settings of the publisher: acknowledgement by all in-sync replicas,
# ten retries and a 50 ms linger to batch sends.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "10",
    "kafka.linger.ms": "50",
}

_OFFSET_BITS = 33
_OFFSET_MASK = (1 << _OFFSET_BITS) - 1


def read_topic(
    spark: SparkSession,
    topic: str | None = None,
    bootstrap_servers: str | None = None,
    starting_offsets: str = "latest",
    folder: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Subscribe to one topic as a stream.

    With ``bootstrap_servers`` this is Spark's Kafka source subscribed to ``topic`` from
    ``starting_offsets`` (latest by default, as the ingest job runs); ``min_partitions``
    splits each batch's offset ranges into at least that many tasks, since a topic
    usually has far fewer partitions than the cluster has cores. With ``folder`` it is a
    file stream over a message folder, which always starts at its first file.
    """
    if folder is not None:
        return stream_messages(spark, folder, file_glob, max_files_per_trigger)
    if not (topic and bootstrap_servers):
        raise ValueError("give a topic and bootstrap servers, or a message folder")
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    if options:
        reader = reader.options(**options)
    return reader.load()


def as_messages(df: DataFrame, value: Column, topic: str, extra: list[str] | None = None) -> DataFrame:
    """Shape rows as keyless topic messages with Kafka's columns.

    In a message folder each writing task plays one partition, and the offset is the
    row's index within that task, so positions are unique within the write.
    """
    row_id = F.monotonically_increasing_id()
    columns = [
        F.lit(None).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        row_id.bitwiseAND(F.lit(_OFFSET_MASK)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ]
    return df.select(*(extra or []), *columns)


def publish(
    df: DataFrame,
    topic: str,
    value: Column | str = "value",
    bootstrap_servers: str | None = None,
    folder: str | None = None,
    extra: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Publish each row's ``value`` as one keyless message (a batch write).

    Kafka gets the producer settings above; a failed send fails its task and, after
    Spark's task retries, the job. A message folder is appended through Spark's commit
    protocol, so a failed write leaves no partial files behind.
    """
    value_col = F.col(value) if isinstance(value, str) else value
    if folder is not None:
        messages = as_messages(df, value_col, topic, extra)
        messages.write.mode("append").parquet(folder)
        return
    if not bootstrap_servers:
        raise ValueError("give bootstrap servers or a message folder")
    (
        df.select(F.lit(None).cast("binary").alias("key"), value_col.cast("binary").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .options(**KAFKA_PRODUCER_OPTIONS)
        .options(**(options or {}))
        .save()
    )


def read_message_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Batch read of everything published to a message folder."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(folder)


def reread_ranges(spark: SparkSession, ranges: list[Row], bootstrap_servers: str | None = None) -> DataFrame:
    """The messages of some source ranges, as a batch: whole ``file``s of a message folder, or,
    with ``bootstrap_servers``, the offsets ``first`` to ``last`` of a ``topic``'s ``partition``s."""
    if bootstrap_servers is None:
        return read_messages(spark, *sorted({r.file for r in ranges}))
    starts, ends = {}, {}
    for r in ranges:
        starts.setdefault(r.topic, {})[str(r.partition)] = r.first
        ends.setdefault(r.topic, {})[str(r.partition)] = r.last + 1
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("assign", json.dumps({topic: [int(p) for p in partitions] for topic, partitions in starts.items()}))
        .option("startingOffsets", json.dumps(starts))
        .option("endingOffsets", json.dumps(ends))
        .load()
    )
