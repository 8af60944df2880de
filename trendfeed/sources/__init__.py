"""Sources and sinks: stored tables, the message topic and the observation table."""

from trendfeed.sources.tables import (
    read_chart_polls,
    read_messages,
    read_observations,
    stream_chart_polls,
    stream_messages,
    table_path,
)
from trendfeed.sources.topic import publish, read_topic
from trendfeed.sources.store import append_table, read_table, write_table

__all__ = [
    "append_table",
    "publish",
    "read_chart_polls",
    "read_messages",
    "read_observations",
    "read_table",
    "read_topic",
    "stream_chart_polls",
    "stream_messages",
    "table_path",
    "write_table",
]
