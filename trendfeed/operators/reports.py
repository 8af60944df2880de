"""The dashboard's queries over the stored observation table.

Rows are observations, not videos: nothing is deduplicated. The dashboard orders by
the publication text (compared by code point, which is Spark's UTF-8 byte order),
newest first with NULLs before every value, and shows the first ``limit`` rows. The
top-k plans as ``TakeOrderedAndProject``: each task keeps only ``limit`` rows and no
full sort or shuffle of the table happens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trendfeed.functions import iso_instant
from trendfeed.operators.ordering import global_positions
from trendfeed.schemas import DISPLAY_LABELS, OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from trendfeed.sources.store import read_table

DEFAULT_LIMIT = 20


# Publication text descending with NULLs first, then fixed tie-breakers so that equal dates
# always come out in the same order.
_RECENCY = {
    "published_at": "desc_nulls_first",
    "video_id": "asc_nulls_last",
    "views": "desc_nulls_last",
    "likes": "desc_nulls_last",
    "comments": "desc_nulls_last",
    "title": "asc_nulls_last",
    "channel_title": "asc_nulls_last",
}


def recency_order() -> list[Column]:
    """The dashboard's order."""
    return [getattr(F.col(name), direction)() for name, direction in _RECENCY.items()]


def _check_limit(limit: int) -> int:
    if isinstance(limit, bool) or not isinstance(limit, int) or limit < 0:
        raise ValueError(f"limit must be a non-negative integer, got {limit!r}")
    return limit


def latest(observations: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The ``limit`` most recently published observations, in dashboard order."""
    return observations.select(*OBSERVATION_COLUMNS).orderBy(*recency_order()).limit(_check_limit(limit))


def latest_in_database(
    spark: SparkSession, options: dict[str, str], limit: int = DEFAULT_LIMIT, collation: str = ""
) -> DataFrame:
    """:func:`latest` over a JDBC table, sorted and cut by the database, so that only
    ``limit`` rows reach Spark. A table not created yet gives no rows.

    Text must compare by code point. Where the database's own order differs, name one that
    does, such as ``COLLATE "C"`` in PostgreSQL.
    """
    text = {field.name for field in OBSERVATION_SCHEMA.fields if field.dataType == StringType()}
    order = ", ".join(
        f'"{name}" {collation if name in text else ""} {direction.replace("_", " ")}'
        for name, direction in _RECENCY.items()
    )
    columns = ", ".join(f'"{name}"' for name in OBSERVATION_COLUMNS)
    page = (
        f"(SELECT {columns} FROM {options['dbtable']} ORDER BY {order} "
        f"FETCH FIRST {_check_limit(limit)} ROWS ONLY) page"
    )
    return latest(read_table(spark, "jdbc", options={**options, "dbtable": page}), limit)


def by_recency(observations: DataFrame) -> DataFrame:
    """Every observation with its 1-based ``position`` in dashboard order.

    A row id taken at the scan is the last tie-breaker, so even a large group of
    identical copies has distinct sort keys and range partitioning can split it.
    """
    rows = observations.select(*OBSERVATION_COLUMNS).withColumn("_row", F.monotonically_increasing_id())
    ranked = global_positions(rows, [*recency_order(), F.col("_row")], "position")
    return ranked.select("position", *OBSERVATION_COLUMNS)


def with_published_ts(observations: DataFrame) -> DataFrame:
    """Add ``published_ts``, the UTC instant of the publication text, NULL when the text
    is not an ISO 8601 date-time with a zone or a bare date."""
    return observations.withColumn("published_ts", iso_instant(F.col("published_at")))


def chart_series(rows: DataFrame) -> DataFrame:
    """Long series (title, metric, value) with one 'views' and one 'likes' row per input
    row. Repeated titles and NULLs are kept, nothing is summed."""
    return rows.select("title", "views", "likes").unpivot("title", ["views", "likes"], "metric", "value")


def display_table(page: DataFrame) -> DataFrame:
    """A result page with the dashboard's column labels; the publication text becomes a
    timestamp only here, after the top-k, as the dashboard parses it for display."""
    return page.select(
        *[
            (iso_instant(F.col(c)) if c == "published_at" else F.col(c)).alias(DISPLAY_LABELS[c])
            for c in OBSERVATION_COLUMNS
        ]
    )


def has_data(observations: DataFrame) -> DataFrame:
    """One row: whether the table holds at least one row. Reads at most one row."""
    return observations.limit(1).agg((F.count(F.lit(1)) > 0).alias("has_data"))
