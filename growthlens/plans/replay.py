"""Repair of a warehouse that missed pulls.

A past range of dates is offered again, each feed by its own date rule. A row is taken
only if its key is new or the stored row landed earlier, so a replay never undoes newer
rows, and replaying any range leaves a current warehouse as it is.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.config import Window
from growthlens.functions import local_date, parse_flexible_time
from growthlens.operators.tables import SnapshotStore
from growthlens.plans.refresh import FEED_KEYS, merge_feed, publish, quarantine
from growthlens.sources import Feeds

#: The times that date a row of each feed; a row is in a range if any of them is.
DATED_BY = {
    "crm_contacts": ("date_added", "date_updated"),
    "crm_opportunities": ("created_at", "updated_at"),
    "crm_appointments": ("start_time",),
    "crm_submissions": ("created_at",),
    "crm_conversations": ("last_message_date",),
    "crm_messages": ("date_added",),
    "crm_payments": ("created_at",),
    "ad_insights": ("date_start",),
    "ad_leads": ("created_time",),
    "web_reports": ("date",),
}


def _day(feed: str, rows: DataFrame, column: str) -> Column:
    if feed == "crm_appointments":
        return local_date(column)
    if feed in ("ad_insights", "web_reports"):
        return F.try_to_date(F.col(column).cast("string"), "yyyy-MM-dd" if feed == "ad_insights" else "yyyyMMdd")
    return F.to_date(parse_flexible_time(column) if rows.schema[column].dataType.simpleString() == "string" else F.col(column))


def dated_within(feed: str, rows: DataFrame, window: Window) -> Column:
    """Whether a row of a feed belongs to a range of dates; never NULL."""
    inside = [_day(feed, rows, c).between(F.lit(window.since), F.lit(window.until)) for c in DATED_BY[feed]]
    return F.greatest(F.lit(False), *inside)


def _keyed(feed: str, rows: DataFrame) -> tuple[DataFrame, Column]:
    """Rows that a table of the feed can hold, and their key."""
    if feed == "web_reports":
        key = F.struct("property_id", "report", "date", F.to_json("dimensions").alias("dimensions"))
        return rows.where(_day(feed, rows, "date").isNotNull()), key
    columns = FEED_KEYS[feed][0]
    return (rows.where(F.col(columns).isNotNull()), F.struct(columns)) if isinstance(columns, str) else (rows, F.struct(*columns))


def compare_keys(feed: str, landed: DataFrame, stored: DataFrame | None, window: Window) -> DataFrame:
    """One row: what a replay of the range adds to the stored keys of a feed, replaces in them and leaves missing."""
    landed, key = _keyed(feed, landed)
    at = F.coalesce("landed_at", F.lit(dt.datetime(1, 1, 1)).cast("timestamp_ntz"))
    rows = landed.select(key.alias("key"), F.when(dated_within(feed, landed, window), at).alias("offered"), F.lit(None).cast("timestamp_ntz").alias("held"))
    if stored is not None:
        stored, key = _keyed(feed, stored)
        rows = rows.unionByName(stored.select(key.alias("key"), F.lit(None).cast("timestamp_ntz").alias("offered"), at.alias("held")))
    keys = rows.groupBy("key").agg(F.max("offered").alias("offered"), F.max("held").alias("held"))
    counts = {
        "added": "held is null and offered is not null",
        "replaced": "offered > held",
        "missing": "held is null and offered is null",
        "row_count": "held is not null or offered is not null",
    }
    return keys.agg(*[F.count_if(F.expr(rule)).alias(name) for name, rule in counts.items()]).select(F.lit(feed).alias("table_name"), *counts)


def replay_range(store: SnapshotStore, feeds: Feeds, window: Window, parallel_feeds: int = 4) -> DataFrame:
    """Offer all landed rows dated in the range to the store's current rows; returns one row per feed.

    ``added`` counts new keys, ``replaced`` stored keys that got a later row, ``missing``
    keys of the feed that are still absent and ``row_count`` the keys stored afterwards.
    Only the monthly parts that the rows touch are written again. If anything changed,
    the derived tables follow.
    """

    def replay(feed: str) -> tuple:
        landed = feeds[feed]
        counts = compare_keys(feed, landed, store.read(f"raw_{feed}"), window).first()
        if counts["added"] or counts["replaced"]:
            merge_feed(store, feed, quarantine(store, feed, landed.where(dated_within(feed, landed, window))))
        return tuple(counts)

    with ThreadPoolExecutor(max_workers=parallel_feeds) as pool:
        found = list(pool.map(replay, DATED_BY))
    if any(added or replaced for _, added, replaced, *_ in found):
        publish(store, {name: store.read(f"raw_{name}") for name in FEED_KEYS}, window.until)
    return feeds.spark.createDataFrame(found, "table_name string, added bigint, replaced bigint, missing bigint, row_count bigint")
