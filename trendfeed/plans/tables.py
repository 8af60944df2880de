"""Loading the three stored tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendfeed.sources.store import read_table
from trendfeed.sources.tables import read_chart_polls, read_messages, table_path

CHART_POLLS = "chart_polls"
MESSAGES = "trend_messages"
OBSERVATIONS = "trend_observations"


def polls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_chart_polls(spark, table_path(base_dir, CHART_POLLS))


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_messages(spark, table_path(base_dir, MESSAGES))


def observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored observations; none before the first ingest."""
    return read_table(spark, "parquet", path=table_path(base_dir, OBSERVATIONS))
