"""Ingest that parks a micro-batch it can't write, goes on, and stores the batch later.

What is parked is not the rows but where they came from: the files of a message folder, or the
offset range of each Kafka partition. A replay reads exactly those again and writes them under
the batch's own number. With a sink that replaces a batch's earlier output, like
:func:`trendfeed.streaming.sinks.batch_folder_sink`, neither a half-written batch nor a repeated
replay adds a row twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendfeed.operators import ingest
from trendfeed.streaming.jobs import start_query
from trendfeed.streaming.sinks import BATCH_COLUMN, BatchSink, batch_folder_sink, numbered_folders

log = logging.getLogger("trendfeed.streaming")

REPLAYED = "_replayed"


def start_parking_ingest(
    messages: DataFrame,
    sink: BatchSink,
    parked: str,
    checkpoint: str,
    trigger: dict | None = None,
    file: Column | None = None,
) -> StreamingQuery:
    """Ingest messages through ``sink``. A micro-batch that it fails to write is parked: its
    source range goes to a folder under ``parked``, and the stream goes on.

    ``file`` is the file each message comes from, by default that of the file source; pass a
    NULL for Kafka. If the range can't be written either, the query stops before the batch is
    committed.
    """
    located = messages.select("*", (F.col("_metadata.file_path") if file is None else file).alias("_file"))

    def write(batch: DataFrame, batch_id: int) -> None:
        try:
            sink(ingest.ingest_messages(batch), batch_id)
        except Exception:
            log.exception("batch %s failed to write; parked", batch_id)
            ranges = batch.groupBy("_file", "topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
            batch_folder_sink(parked)(ranges.withColumnRenamed("_file", "file"), batch_id)

    return start_query(located.writeStream.foreachBatch(write).outputMode("append"), checkpoint, trigger)


def waiting_batches(spark: SparkSession, parked: str) -> list[int]:
    """The parked batches that no replay has stored yet."""
    done = numbered_folders(spark, f"{parked}/{REPLAYED}", BATCH_COLUMN, "_SUCCESS")
    return sorted(set(numbered_folders(spark, parked, BATCH_COLUMN, "_SUCCESS")) - set(done))


def replay_parked(spark: SparkSession, sink: BatchSink, parked: str, reread: Callable[[list[Row]], DataFrame]) -> list[int]:
    """Store the waiting batches and return their numbers.

    ``reread`` gives the messages of some source ranges (``file``, ``topic``, ``partition``,
    ``first``, ``last``), see :func:`trendfeed.sources.topic.reread_ranges`. A batch that fails
    again raises and keeps waiting, as do those after it.
    """
    waiting = waiting_batches(spark, parked)
    for batch_id in waiting:
        # As many rows as the batch had files or topic partitions.
        ranges = spark.read.parquet(f"{parked}/{BATCH_COLUMN}={batch_id}").collect()
        sink(ingest.ingest_messages(reread(ranges)), batch_id)
        spark.range(0).write.mode("overwrite").parquet(f"{parked}/{REPLAYED}/{BATCH_COLUMN}={batch_id}")
    return waiting
