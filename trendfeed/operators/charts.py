"""Chart analytics over saved responses: order of polls, movement, streaks and shares.

Polls of a region are ordered by ``polled_at`` then ``poll_id``. The order is computed
on poll headers only (no bodies), numbered per region with the bucketed numbering of
:mod:`trendfeed.operators.ordering`, so a region holding most polls is still spread
over many tasks. Comparisons with "the previous poll" are then equi-joins on
(region, sequence number), whose keys are unique and never skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendfeed.functions import hour_start, iso_instant, response_item_structs, response_items, utc_date
from trendfeed.operators.ordering import number_within, weight_before
from trendfeed.operators.responses import (
    DEFAULT_CHART,
    chart_polls,
    parsed_chart_items,
    succeeded,
)
from trendfeed.schemas import TAGGED_ITEM_SCHEMA
from trendfeed.session import reliable_checkpoint

# Presence rows of one video are numbered in blocks of this many polls.
_SEQ_BLOCK = 4096
_MICROS_PER_HOUR = 3_600_000_000


def ordered_polls(polls: DataFrame, chart: str = DEFAULT_CHART) -> DataFrame:
    """Successful polls of ``chart`` with ``seq``, their 1-based place in their region's
    order by (polled_at, poll_id). Columns: poll_id, region_code, polled_at, seq."""
    headers = chart_polls(polls.select("poll_id", "region_code", "polled_at", "chart", "status"), chart)
    headers = headers.select("poll_id", "region_code", "polled_at")
    return number_within(headers, ["region_code"], ["polled_at", "poll_id"], hour_start(F.col("polled_at")), "seq")


def _items_with_ids(polls: DataFrame, chart: str) -> DataFrame:
    items = parsed_chart_items(polls, chart, keep=["poll_id", "region_code", "polled_at"])
    return items.where(F.col("video_id").isNotNull())


def sequenced_items(polls: DataFrame, chart: str = DEFAULT_CHART) -> DataFrame:
    """Items with an id, each with its poll's ``seq`` in the region's order.

    Columns: poll_id, region_code, polled_at, seq, pos, video_id. The rows are
    checkpointed to the session's checkpoint folder: the jobs below read them several
    times (a self-join on the previous poll, a numbering), and the bodies behind them
    are the expensive part, so they are parsed once and lineage stops here.
    """
    order = ordered_polls(polls, chart).select("poll_id", "seq")
    items = _items_with_ids(polls, chart).select("poll_id", "region_code", "polled_at", "pos", "video_id")
    return reliable_checkpoint(items.join(order, "poll_id"))


def position_changes(polls: DataFrame, chart: str = DEFAULT_CHART) -> DataFrame:
    """Each video's position in each poll and its change since the region's previous
    successful poll (positive: it climbed). A video listed twice counts at its smallest
    position."""
    current = sequenced_items(polls, chart).groupBy("poll_id", "region_code", "seq", "video_id").agg(
        F.min("pos").alias("pos")
    )
    previous = current.select(
        "region_code", (F.col("seq") + 1).alias("seq"), "video_id", F.col("pos").alias("prev_pos")
    )
    joined = current.join(previous, ["region_code", "seq", "video_id"], "left")
    return joined.select(
        "poll_id",
        "region_code",
        "video_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("prev_pos").cast("int").alias("prev_pos"),
        (F.col("prev_pos") - F.col("pos")).cast("int").alias("change"),
    )


def new_entries(polls: DataFrame, chart: str = DEFAULT_CHART) -> DataFrame:
    """Items whose video was not on the region's previous successful poll. Every item
    of a region's first poll is new, and so is every item after a poll with none."""
    items = sequenced_items(polls, chart)
    previous = items.select("region_code", (F.col("seq") + 1).alias("seq"), "video_id").distinct()
    fresh = items.join(previous, ["region_code", "seq", "video_id"], "left_anti")
    return fresh.select("poll_id", "region_code", "polled_at", F.col("pos").cast("int").alias("pos"), "video_id")


def streaks(polls: DataFrame, chart: str = DEFAULT_CHART) -> DataFrame:
    """Maximal runs of consecutive successful polls of a region that all hold a video.

    Gaps and islands: numbering a video's polls by ``seq`` gives ``rank``, and
    ``seq - rank`` is constant along a run. The numbering is bucketed by blocks of
    ``seq`` so a video present in every poll is still split over many tasks.
    """
    present = sequenced_items(polls, chart).select("poll_id", "region_code", "polled_at", "seq", "video_id").distinct()
    ranked = number_within(
        present,
        ["region_code", "video_id"],
        ["seq"],
        F.floor(F.col("seq") / F.lit(_SEQ_BLOCK)),
        "_rank",
    )
    runs = ranked.groupBy("region_code", "video_id", (F.col("seq") - F.col("_rank")).alias("_island")).agg(
        F.min(F.struct("seq", "poll_id", "polled_at")).alias("_start"),
        F.max(F.struct("seq", "polled_at")).alias("_end"),
        F.count(F.lit(1)).alias("polls"),
    )
    return runs.select(
        "region_code",
        "video_id",
        F.col("_start")["poll_id"].alias("start_poll_id"),
        F.col("_start")["polled_at"].alias("start_at"),
        F.col("_end")["polled_at"].alias("end_at"),
        "polls",
    )


def dwell_time(polls: DataFrame, chart: str = DEFAULT_CHART) -> DataFrame:
    """Per region and video: polls holding it, first and last poll time, best and
    average position (a video listed twice in a poll counts twice in the average)."""
    items = _items_with_ids(polls, chart)
    return items.groupBy("region_code", "video_id").agg(
        F.countDistinct("poll_id").alias("polls"),
        F.min("polled_at").alias("first_seen"),
        F.max("polled_at").alias("last_seen"),
        F.min("pos").cast("int").alias("best_pos"),
        F.avg("pos").alias("avg_pos"),
    )


def time_to_chart(polls: DataFrame, chart: str = DEFAULT_CHART) -> DataFrame:
    """Hours from publication to first appearance, per region and video. The
    publication time is read from the item in the earliest poll holding the video
    (its smallest position there)."""
    items = _items_with_ids(polls, chart)
    first = items.groupBy("region_code", "video_id").agg(
        F.min(F.struct("polled_at", "poll_id", "pos", "published_at")).alias("_first")
    )
    published = iso_instant(F.col("_first")["published_at"])
    seen = F.col("_first")["polled_at"]
    hours = (F.unix_micros(seen) - F.unix_micros(published)) / F.lit(float(_MICROS_PER_HOUR))
    return first.select(
        "region_code",
        "video_id",
        seen.alias("first_seen"),
        published.alias("published_ts"),
        hours.alias("hours"),
    )


def channel_share(polls: DataFrame, chart: str = DEFAULT_CHART) -> DataFrame:
    """Each channel's share of a region's chart slots. Items without a channel title
    count toward the region total but form no row.

    Items are aggregated once per (region, channel), the no-channel group included;
    the region totals are summed from those few rows, so bodies are parsed once.
    """
    items = parsed_chart_items(polls, chart, keep=["poll_id", "region_code"])
    per_channel = items.groupBy("region_code", "channel_title").agg(
        F.count(F.lit(1)).alias("slots"), F.countDistinct("video_id").alias("videos")
    )
    totals = per_channel.groupBy("region_code").agg(F.sum("slots").alias("_total"))
    return (
        per_channel.where(F.col("channel_title").isNotNull())
        .join(totals, "region_code")
        .select(
            "region_code",
            "channel_title",
            "slots",
            (F.col("slots") / F.col("_total")).alias("share"),
            "videos",
        )
    )


def channel_share_by_day(polls: DataFrame, chart: str = DEFAULT_CHART) -> DataFrame:
    """Per region, UTC day of the poll and channel: the channel's slots and share of that
    day's chart slots, to follow channels rising or fading. Items without a channel
    title count toward the day's total but form no row; bodies are parsed once."""
    items = parsed_chart_items(polls, chart, keep=["region_code", "polled_at"])
    per_channel = items.groupBy(
        "region_code", utc_date(F.col("polled_at")).alias("day"), "channel_title"
    ).agg(F.count(F.lit(1)).alias("slots"))
    totals = per_channel.groupBy("region_code", "day").agg(F.sum("slots").alias("_total"))
    return (
        per_channel.where(F.col("channel_title").isNotNull())
        .join(totals, ["region_code", "day"])
        .select("region_code", "day", "channel_title", "slots", (F.col("slots") / F.col("_total")).alias("share"))
    )


def tag_trends(polls: DataFrame, chart: str = DEFAULT_CHART) -> DataFrame:
    """Per region, UTC day and tag: the distinct charted videos that carry the tag, and how many
    more that is than on the calendar day before (0 if the tag did not occur then).

    Tags are the strings of an item's ``snippet.tags``, compared exactly.
    """
    item = F.explode(response_item_structs(F.col("body"), TAGGED_ITEM_SCHEMA)).alias("item")
    items = chart_polls(polls, chart).select("region_code", utc_date(F.col("polled_at")).alias("day"), item)
    strings = F.filter(F.col("item")["snippet"]["tags"], lambda tag: F.schema_of_variant(tag) == "STRING")
    tags = items.select("region_code", "day", F.col("item")["id"].alias("video_id"), F.explode(strings).alias("tag"))
    carried = tags.where(F.col("video_id").isNotNull()).withColumn("tag", F.col("tag").cast("string")).distinct()
    per_day = carried.groupBy("region_code", "day", "tag").agg(F.count(F.lit(1)).alias("videos"))
    # A tag has one row per day here, however common it is.
    before = F.lag(F.struct("day", "videos")).over(Window.partitionBy("region_code", "tag").orderBy("day"))
    day_before = F.when(before["day"] == F.date_sub("day", 1), before["videos"]).otherwise(0)
    return per_day.select("region_code", "day", "tag", "videos", (F.col("videos") - day_before).alias("change"))


def region_overlap(polls: DataFrame, chart: str = DEFAULT_CHART) -> DataFrame:
    """Videos charted in two or more regions, with the sorted region codes and the
    number of polls holding them."""
    items = _items_with_ids(polls, chart)
    per_video = items.groupBy("video_id").agg(
        F.countDistinct("region_code").alias("regions"),
        F.sort_array(F.collect_set("region_code")).alias("region_list"),
        F.countDistinct("poll_id").alias("polls"),
    )
    return per_video.where(F.col("regions") >= 2)


def daily_summary(polls: DataFrame) -> DataFrame:
    """Polling health per region and UTC day: polls, failed polls, items received and
    distinct videos charted (any chart). Bodies are parsed for successful polls only."""
    ok = F.coalesce(succeeded(), F.lit(False))
    rows = polls.select(
        "region_code",
        utc_date(F.col("polled_at")).alias("day"),
        ok.alias("_ok"),
        # A poll without items keeps one row, with a NULL position.
        F.posexplode_outer(F.when(ok, response_items(F.col("body")))).alias("_pos", "_item"),
    )
    first_row = F.coalesce(F.col("_pos"), F.lit(0)) == 0
    return rows.groupBy("region_code", "day").agg(
        F.count_if(first_row).alias("polls"),
        F.count_if(first_row & ~F.col("_ok")).alias("failed"),
        F.count("_pos").alias("items"),
        F.countDistinct(F.get_json_object("_item", "$.id")).alias("videos"),
    )


def region_flow(polls: DataFrame, chart: str = DEFAULT_CHART) -> DataFrame:
    """Per ordered pair of regions: the videos that charted in the first before the second, and the
    median of the hours between (``median_hours``).

    A video enters a region with the earliest poll that holds it. Its entries, at most one per
    region, are compared within one row. The median comes from counts per time lag, which are
    few beside the videos, as polls run at set times.
    """
    entered = _items_with_ids(polls, chart).groupBy("video_id", "region_code").agg(F.min("polled_at").alias("at"))
    entries = entered.groupBy("video_id").agg(F.collect_list(F.struct("at", "region_code")).alias("entries"))
    first = entries.select("entries", F.explode("entries").alias("first"))
    later = first.select("first", F.explode(F.filter("entries", lambda entry: entry["at"] > F.col("first")["at"])).alias("later"))
    pair = ["from_region", "to_region"]
    lags = later.select(
        F.col("first")["region_code"].alias("from_region"),
        F.col("later")["region_code"].alias("to_region"),
        (F.unix_micros(F.col("later")["at"]) - F.unix_micros(F.col("first")["at"])).alias("lag"),
    )
    counts = lags.groupBy(*pair, "lag").agg(F.count(F.lit(1)).alias("n"))
    placed = weight_before(counts, pair, "lag", "n", F.floor(F.col("lag") / F.lit(_MICROS_PER_HOUR)), "before", "videos")
    reached = (F.col("before") + F.col("n")) * 2
    lower, upper = (F.min(F.when(condition, F.col("lag"))) for condition in (reached >= F.col("videos"), reached > F.col("videos")))
    return placed.groupBy(*pair).agg(
        F.max("videos").alias("videos"), ((lower + upper) / F.lit(2.0 * _MICROS_PER_HOUR)).alias("median_hours")
    )
