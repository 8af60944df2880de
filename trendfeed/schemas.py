"""Schemas of the stored tables and the mapping from item JSON to observation columns."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

# Item JSON path, observation column, Spark type and the dashboard's display label,
# in the order the observation table and the dashboard list them.
OBSERVATION_FIELDS = [
    ("id", "video_id", "string", "Video ID"),
    ("snippet.title", "title", "string", "Title"),
    ("snippet.channelTitle", "channel_title", "string", "Channel"),
    ("snippet.publishedAt", "published_at", "string", "Published At"),
    ("statistics.viewCount", "views", "bigint", "Views"),
    ("statistics.likeCount", "likes", "bigint", "Likes"),
    ("statistics.commentCount", "comments", "bigint", "Comments"),
]

OBSERVATION_COLUMNS = [column for _, column, _, _ in OBSERVATION_FIELDS]
DISPLAY_LABELS = {column: label for _, column, _, label in OBSERVATION_FIELDS}

_SPARK_TYPES = {"string": StringType(), "bigint": LongType()}

OBSERVATION_SCHEMA = StructType(
    [StructField(column, _SPARK_TYPES[kind], True) for _, column, kind, _ in OBSERVATION_FIELDS]
)

# The fixed item schema the ingest parses against: every leaf is text.
ITEM_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField(
            "snippet",
            StructType(
                [
                    StructField("title", StringType()),
                    StructField("channelTitle", StringType()),
                    StructField("publishedAt", StringType()),
                ]
            ),
        ),
        StructField(
            "statistics",
            StructType(
                [
                    StructField("viewCount", StringType()),
                    StructField("likeCount", StringType()),
                    StructField("commentCount", StringType()),
                ]
            ),
        ),
    ]
)

# What tag reports read of an item. Tags keep their JSON types, as only strings are tags.
TAGGED_ITEM_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("snippet", StructType([StructField("tags", ArrayType(VariantType()))])),
    ]
)

# Field paths the ingest schema declares, at the two levels it reads.
DECLARED_PATHS = [
    "id",
    "snippet",
    "statistics",
    "snippet.title",
    "snippet.channelTitle",
    "snippet.publishedAt",
    "statistics.viewCount",
    "statistics.likeCount",
    "statistics.commentCount",
]

# One saved chart response per poll.
CHART_POLLS_SCHEMA = StructType(
    [
        StructField("poll_id", LongType()),
        StructField("polled_at", TimestampType()),
        StructField("chart", StringType()),
        StructField("region_code", StringType()),
        StructField("max_results", IntegerType()),
        StructField("status", IntegerType()),
        StructField("body", StringType()),
    ]
)

# The columns a Kafka source delivers; a message folder stores the same columns.
MESSAGE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Chart places and views per video and day.
DAILY_FACTS_SCHEMA = StructType(
    [
        StructField("day", DateType()),
        StructField("video_id", StringType()),
        StructField("regions", LongType()),
        StructField("best_pos", IntegerType()),
        StructField("views", LongType()),
        StructField("gained", LongType()),
    ]
)
