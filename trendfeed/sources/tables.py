"""Readers of the three stored tables, always with their declared schemas.

An explicit schema avoids a schema-inference pass over the data and keeps column
types stable whatever the files hold. Parquet scans prune columns and push filters
down, so callers should select and filter on the returned DataFrame directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendfeed.schemas import CHART_POLLS_SCHEMA, MESSAGE_SCHEMA, OBSERVATION_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    """Path of a table stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def table_stream_path(base_dir: str, name: str) -> str:
    """The same table as a pattern. A file stream takes a folder or a pattern but no single
    file; the pattern matches the table whether it is one file or a folder of part files."""
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_chart_polls(spark: SparkSession, path: str) -> DataFrame:
    """Saved chart responses, one row per poll."""
    return spark.read.schema(CHART_POLLS_SCHEMA).parquet(path)


def read_messages(spark: SparkSession, *paths: str) -> DataFrame:
    """A saved dump of the topic, with the columns a Kafka source delivers."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(*paths)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """The stored observation table, seven columns."""
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(path)


def _file_stream(spark, schema, folder, file_glob, max_files_per_trigger):
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_chart_polls(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Saved chart responses arriving as Parquet files in a folder, as a stream."""
    return _file_stream(spark, CHART_POLLS_SCHEMA, folder, file_glob, max_files_per_trigger)


def stream_messages(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Topic messages arriving as Parquet files in a folder, as a stream."""
    return _file_stream(spark, MESSAGE_SCHEMA, folder, file_glob, max_files_per_trigger)
