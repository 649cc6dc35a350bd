"""Campaign tags of browsing sessions, carried to the bookings made in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

UTM_KEYS = ("utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term")


def _decoded(value: Column) -> Column:
    """A query value as text: plus is a space, percent codes are UTF-8, stray percent signs stay; trimmed, NULL if empty."""
    text = F.try_url_decode(F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25"))
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def own_utm(page_url: Column) -> Column:
    """The UTM values in a URL's query string as a struct; NULL if it names none of the keys.

    Of a repeated key the first value counts, also if it is empty.
    """
    pairs = F.split(F.regexp_extract(page_url, r"^[^#?]*\?([^#]*)", 1), "&")

    def first(key: str) -> Column:
        return F.get(F.filter(pairs, lambda p: F.substring_index(p, "=", 1) == key), F.lit(0))

    named = F.exists(pairs, lambda p: F.substring_index(p, "=", 1).isin(*UTM_KEYS))
    return F.when(named, F.struct(*[_decoded(F.regexp_extract(first(key), "^[^=]*=?(.*)$", 1)).alias(key) for key in UTM_KEYS]))


def booking_utm(events: DataFrame) -> DataFrame:
    """Each online booking with the UTM set that its session carries at that moment.

    ``events`` are page views and bookings; copies of an event count once. An event
    whose URL names any UTM key replaces the session's whole set. A booking outside of
    any session has its own URL only.

    The set is carried in two steps, within an hour and from hour to hour, so a session
    with very many events is spread over its hours.
    """
    rows = events.select("event_id", "session_id", "event_type", "appointment_id", "event_time", own_utm(F.col("page_url")).alias("own")).distinct()
    hour = F.date_trunc("hour", F.col("event_time")).cast("timestamp_ntz")
    browsed = rows.where(F.length("session_id") > 0).withColumn("hour", hour)
    moment = F.struct("event_time", "event_id")
    so_far = W.partitionBy("session_id", "hour").orderBy("event_time", "event_id").rowsBetween(W.unboundedPreceding, W.currentRow)
    within = browsed.withColumn("set", F.last("own", ignorenulls=True).over(so_far)).where(F.col("event_type") == "booking")
    hours = browsed.groupBy("session_id", "hour").agg(F.max_by("own", F.when(F.col("own").isNotNull(), moment)).alias("last"))
    earlier = W.partitionBy("session_id").orderBy("hour").rowsBetween(W.unboundedPreceding, -1)
    before = hours.select("session_id", "hour", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    carried = within.join(before, ["session_id", "hour"], "left").withColumn("set", F.coalesce("set", "before"))
    alone = rows.where((F.col("event_type") == "booking") & ~F.coalesce(F.length("session_id") > 0, F.lit(False))).withColumn("set", F.col("own"))
    columns = ["event_id", "session_id", "appointment_id", F.col("event_time").alias("booked_at"), *[F.col("set")[key].alias(key) for key in UTM_KEYS]]
    return carried.select(*columns).unionByName(alone.select(*columns))


def run_booking_utm(spark, root: str) -> DataFrame:
    return booking_utm(spark.read.parquet(f"{root}/web_events.parquet"))
