"""Saved chart responses: filtering, unnesting, selection, encoding and validation.

A response row carries the request (chart, region, page size), the HTTP outcome and the
body text. Filters on the request and status columns are plain comparisons, so they
reach the Parquet scan; the body is parsed once per surviving poll and its items are
unnested with ``posexplode``, a narrow operation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendfeed.functions import lenient_long, parse_response, response_item_structs, response_items
from trendfeed.operators.ingest import observation_columns

# The chart the poller requests: the most-popular chart of India, ten items per page.
DEFAULT_CHART = "mostPopular"
DEFAULT_REGION = "IN"
DEFAULT_MAX_RESULTS = 10


def succeeded() -> Column:
    """True for polls that returned a response: status present and below 400."""
    return F.col("status").isNotNull() & (F.col("status") < 400)


def successful(polls: DataFrame) -> DataFrame:
    """Drop transport errors (NULL status) and HTTP error statuses; bodies are not read."""
    return polls.where(succeeded())


def explode_items(polls: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of each body's ``items`` array: ``keep`` columns, ``pos``
    (0-based) and ``item`` (the element as JSON text, NULL for a JSON null).

    Bodies that do not parse, are not objects, or lack a non-empty ``items`` array give
    no rows.
    """
    return polls.select(*(keep or []), F.posexplode(response_items(F.col("body"))).alias("pos", "item"))


def chart_polls(polls: DataFrame, chart: str = DEFAULT_CHART, region: str | None = None) -> DataFrame:
    """Successful polls of one chart, optionally of one region (exact matches)."""
    condition = (F.col("chart") == F.lit(chart)) & succeeded()
    if region is not None:
        condition = condition & (F.col("region_code") == F.lit(region))
    return polls.where(condition)


def select_chart(
    polls: DataFrame,
    chart: str = DEFAULT_CHART,
    region: str = DEFAULT_REGION,
    max_results: int = DEFAULT_MAX_RESULTS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Items of the configured chart: successful polls of ``chart`` in ``region``, first
    ``max_results`` positions, with the item's id as ``video_id``."""
    keep = keep or ["poll_id", "polled_at"]
    items = explode_items(chart_polls(polls, chart, region), keep).where(F.col("pos") < max_results)
    return items.select(*keep, "pos", F.get_json_object("item", "$.id").alias("video_id"), "item")


def selected_observations(
    polls: DataFrame,
    chart: str = DEFAULT_CHART,
    region: str = DEFAULT_REGION,
    max_results: int = DEFAULT_MAX_RESULTS,
) -> DataFrame:
    """Observation columns of the configured chart's items, with poll and position.

    Items are parsed straight from the body (see ``response_item_structs``), not
    re-encoded to text and parsed again.
    """
    items = chart_polls(polls, chart, region).select(
        "poll_id", F.posexplode(response_item_structs(F.col("body"))).alias("pos", "_item")
    )
    return items.where(F.col("pos") < max_results).select("poll_id", "pos", *observation_columns("_item"))


def item_title(item: Column) -> Column:
    """An item's ``snippet.title`` unchanged, or '' when the title or snippet is
    missing, null or not an object; a number or boolean title gives its JSON text."""
    return F.coalesce(F.get_json_object(item, "$.snippet.title"), F.lit(""))


def to_message_value(item: Column) -> Column:
    """The topic value of an item: its JSON text as UTF-8 bytes (a JSON null element
    is published as the text ``null``)."""
    return F.encode(F.coalesce(item, F.lit("null")), "UTF-8")


def parsed_chart_items(polls: DataFrame, chart: str = DEFAULT_CHART, keep: list[str] | None = None) -> DataFrame:
    """Items of successful polls of ``chart`` in every region, parsed: ``keep`` columns,
    ``pos``, ``video_id``, ``channel_title`` and ``published_at`` (as text)."""
    keep = keep or ["poll_id", "region_code", "polled_at"]
    parsed = chart_polls(polls, chart).select(
        *keep, F.posexplode(response_item_structs(F.col("body"))).alias("pos", "_item")
    )
    return parsed.select(
        *keep,
        "pos",
        F.col("_item")["id"].alias("video_id"),
        F.col("_item")["snippet"]["channelTitle"].alias("channel_title"),
        F.col("_item")["snippet"]["publishedAt"].alias("published_at"),
    )


def charted_views(polls: DataFrame, chart: str = DEFAULT_CHART) -> DataFrame:
    """``poll_id``, ``pos``, ``polled_at``, ``video_id`` and ``chart_views`` (the item's own view
    count) of every charted item with an id."""
    parsed = chart_polls(polls, chart).select(
        "poll_id", "polled_at", F.posexplode(response_item_structs(F.col("body"))).alias("pos", "_item")
    )
    views = lenient_long(F.col("_item")["statistics"]["viewCount"])
    items = parsed.select("poll_id", "pos", "polled_at", F.col("_item")["id"].alias("video_id"), views.alias("chart_views"))
    return items.where(F.col("video_id").isNotNull())


# Problems a saved response can have, in the order they are checked.
PROBLEMS = ["transport_error", "http_error", "unparseable", "no_items", "empty", "too_many", "bad_item", "ok"]


def _bad_item(element: Column) -> Column:
    """True unless the element is an object whose ``id`` is a JSON string."""
    id_type = F.schema_of_variant(F.variant_get(F.try_parse_json(element), "$.id", "variant"))
    return ~F.coalesce(id_type == F.lit("STRING"), F.lit(False))


def validate_responses(polls: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Label every poll with its first problem and its item count, beside its ``keep``
    columns.

    ``items`` is the number of elements when the body's ``items`` is an array, else
    NULL. ``problem`` is one of :data:`PROBLEMS`, checked in that order.
    """
    checked = polls.select(
        "poll_id",
        "region_code",
        "status",
        "max_results",
        F.struct(*(keep or [F.lit(None)])).alias("_kept"),
        parse_response(F.col("body")).alias("_parsed"),
    )
    array = F.col("_parsed")["items"]
    problem = (
        F.when(F.col("status").isNull(), F.lit("transport_error"))
        .when(F.col("status") >= 400, F.lit("http_error"))
        .when(F.col("_parsed").isNull(), F.lit("unparseable"))
        .when(array.isNull(), F.lit("no_items"))
        .when(F.size(array) == 0, F.lit("empty"))
        .when(F.size(array) > F.col("max_results"), F.lit("too_many"))
        .when(F.exists(array, _bad_item), F.lit("bad_item"))
        .otherwise(F.lit("ok"))
    )
    return checked.select(
        "poll_id",
        "region_code",
        "status",
        F.when(array.isNotNull(), F.size(array)).cast("int").alias("items"),
        problem.alias("problem"),
        *[F.col("_kept")[name].alias(name) for name in keep or []],
    )
