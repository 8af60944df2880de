"""From topic messages to observation rows.

The ingest reads only a message's value: bytes become UTF-8 text, the text is parsed
against the fixed item schema, and seven leaves become the flat observation columns
with the counters cast leniently. Every message gives exactly one row; an unreadable
message gives a row of NULLs. The same functions serve batch and streaming input, and
the plan is a projection only: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendfeed.functions import lenient_long, message_text, parse_item

ITEM = "_item"


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``json_str``, the value as UTF-8 text."""
    return messages.select(*(keep or []), message_text(F.col("value")).alias("json_str"))


def evaluate_once(df: DataFrame, expression: Column, name: str, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``expression`` as column ``name``, computed once per row.

    Catalyst pushes a filter on a projected column below the projection by copying
    the column's expression into the filter, so a filter on two parsed fields would
    parse the JSON three times. A one-element ``explode`` is a generator, which
    filters on its output cannot pass, so the expensive expression runs once.
    """
    return df.select(*(keep or []), F.explode(F.array(expression)).alias(name))


def with_item(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus the parsed item struct in column ``_item``."""
    return evaluate_once(messages, parse_item(message_text(F.col("value"))), ITEM, keep)


def item_leaves(item: str = ITEM) -> list[Column]:
    """The seven leaves of a parsed item as text, under the parse query's names."""
    parsed = F.col(item)
    return [
        parsed["id"].alias("id"),
        parsed["snippet"]["title"].alias("title"),
        parsed["snippet"]["channelTitle"].alias("channel_title"),
        parsed["snippet"]["publishedAt"].alias("published_at"),
        parsed["statistics"]["viewCount"].alias("view_count"),
        parsed["statistics"]["likeCount"].alias("like_count"),
        parsed["statistics"]["commentCount"].alias("comment_count"),
    ]


def observation_columns(item: str = ITEM) -> list[Column]:
    """The seven observation columns of a parsed item."""
    parsed = F.col(item)
    return [
        parsed["id"].alias("video_id"),
        parsed["snippet"]["title"].alias("title"),
        parsed["snippet"]["channelTitle"].alias("channel_title"),
        parsed["snippet"]["publishedAt"].alias("published_at"),
        lenient_long(parsed["statistics"]["viewCount"]).alias("views"),
        lenient_long(parsed["statistics"]["likeCount"]).alias("likes"),
        lenient_long(parsed["statistics"]["commentCount"]).alias("comments"),
    ]


def parse_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus the item's seven leaves as text."""
    keep = keep or []
    return with_item(messages, keep).select(*keep, *item_leaves())


def counter_values(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus the three counters as BIGINT."""
    keep = keep or []
    parsed = with_item(messages, keep)
    stats = F.col(ITEM)["statistics"]
    return parsed.select(
        *keep,
        lenient_long(stats["viewCount"]).alias("views"),
        lenient_long(stats["likeCount"]).alias("likes"),
        lenient_long(stats["commentCount"]).alias("comments"),
    )


def ingest_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus the seven observation columns, one row per message."""
    keep = keep or []
    return with_item(messages, keep).select(*keep, *observation_columns())


def ingest_item_text(items: DataFrame, text: str = "item", keep: list[str] | None = None) -> DataFrame:
    """Observation columns of items held as JSON text (for example unnested from saved
    chart responses) rather than as message bytes."""
    keep = keep or []
    return evaluate_once(items, parse_item(F.col(text)), ITEM, keep).select(*keep, *observation_columns())
