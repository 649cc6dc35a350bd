"""Incremental warehouse refresh from landed feeds.

The warehouse keeps, for every feed, the current raw row of each entity
(same columns as the feed) in a snapshot store; all normalized and derived
tables are functions of those rows.  A refresh reads only rows landed since
the previous high-water mark minus a per-feed look-back, merges them with
"newest version wins" (see ``operators.tables.merge_latest``), commits each
table as a new snapshot and records the new high-water mark last.  Because
the merge is an associative maximum, any sequence of incremental runs,
reruns or resumed runs ends with exactly the tables of one full load.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.config import DEFAULTS
from growthlens.functions import parse_flexible_time, ts_lit
from growthlens.operators.tables import SnapshotStore, merge_latest
from growthlens.plans.warehouse import Warehouse
from growthlens.sources import FEED_NAMES, Feeds

# Entity key and update-time column of each feed's current version.
FEED_KEYS: dict[str, tuple[str | list[str], str | None]] = {
    "crm_pipelines": ("pipeline_id", None),
    "crm_calendars": ("calendar_id", None),
    "crm_contacts": ("contact_id", "date_updated"),
    "crm_opportunities": ("opportunity_id", "updated_at"),
    "crm_appointments": ("appointment_id", None),
    "crm_submissions": ("submission_id", None),
    "crm_conversations": ("conversation_id", None),
    "crm_messages": ("message_id", None),
    "crm_payments": ("payment_id", None),
    "ad_insights": (["account_id", "campaign_id", "date_start", "country"], None),
    "ad_leads": ("lead_id", None),
    "web_reports": (["property_id", "report", "date", "dimensions", "landed_at"], None),
}

# Days re-read before the high-water mark, for rows that land late.
LOOKBACK_DAYS = {"ad_insights": 30, "web_reports": 14}
DEFAULT_LOOKBACK_DAYS = 2

STATE_TABLE = "_high_water"

# The date of each feed's rows that never or hardly ever changes. Current rows are
# stored in parts by its month, and a refresh rewrites only the parts it touches.
PART_DATES = {
    "crm_contacts": "date_added",
    "crm_opportunities": "created_at",
    "crm_appointments": "date_added",
    "crm_submissions": "created_at",
    "crm_messages": "date_added",
    "crm_payments": "created_at",
    "ad_insights": "date_start",
    "ad_leads": "created_time",
    "web_reports": "date",
}

# Rows that no correct pull can hold. Any of them stops the refresh before the table changes.
BLOCKING_RULES = {
    "crm_opportunities": {"negative_value": "monetary_value < 0"},
    "crm_payments": {"negative_amount": "amount < 0"},
    "ad_insights": {f"negative_{c}": f"try_cast({c} as double) < 0" for c in ("spend", "impressions", "clicks")},
}

# Derived tables published by a refresh (name -> Warehouse property).
PUBLISHED = {
    "contacts": "contacts",
    "contact_tags": "contact_tags",
    "opportunities": "opportunities",
    "opportunity_followers": "followers",
    "appointments": "appointments",
    "submissions": "submissions",
    "conversations": "conversations",
    "messages": "messages",
    "stage_events": "stage_events",
    "payments": "payments",
    "ad_daily": "ads",
    "web_daily": "web",
    "pipelines": "pipelines",
    "stages": "stages",
    "calendars": "calendars",
    "users": "users",
}


def _raw_key(feed: str):
    key, upd = FEED_KEYS[feed]
    if feed == "web_reports":
        # Web rows carry no id: the key is the report, date and every dimension.
        return ["property_id", "report", "date", "_dims"], None
    if feed == "crm_conversations":
        return key, "_last_at"
    return key, upd


def _prepare(feed: str, df: DataFrame) -> DataFrame:
    if feed == "web_reports":
        return df.withColumn("_dims", F.to_json("dimensions"))
    if feed == "crm_conversations":
        # The update time comes as text in several forms.
        return df.withColumn("_last_at", parse_flexible_time("last_message_date"))
    return df


def _unprepare(feed: str, df: DataFrame) -> DataFrame:
    return df.drop("_dims", "_last_at")


def month_part(feed: str) -> Column | None:
    """Month of a row's part; None if the feed is stored as a whole."""
    if feed not in PART_DATES:
        return None
    month = F.regexp_extract(F.col(PART_DATES[feed]).cast("string"), r"^(\d{4}-?\d{2})", 1)
    return F.when(month != "", month).otherwise("none")


def quarantine(store: SnapshotStore, feed: str, batch: DataFrame) -> DataFrame:
    """Set rows with a NULL key aside in the feed's quarantine table; returns the others."""
    key = FEED_KEYS[feed][0]
    required = [c for c in ([key] if isinstance(key, str) else key) if c not in ("country", "dimensions", "landed_at")]
    keyless = F.greatest(F.lit(False), *[F.col(c).isNull() for c in required])
    bad = batch.where(keyless).select("landed_at", F.to_json(F.struct(*batch.columns)).alias("record"))
    if not bad.isEmpty():
        known = store.read(f"quarantine_{feed}")
        store.commit(f"quarantine_{feed}", (bad if known is None else known.unionByName(bad)).distinct())
    return batch.where(~keyless)


def merge_feed(store: SnapshotStore, feed: str, batch: DataFrame, replace: bool = False) -> DataFrame:
    """Merge landed rows into the feed's current rows and commit the parts that they touch.

    These are the months of the new rows and of the versions they replace. With
    ``replace`` the batch is all there is.
    """
    name, part, (key, upd) = f"raw_{feed}", month_part(feed), _raw_key(feed)
    stored, touched = None if replace else store.read(name), None
    if part is not None and stored is not None and store.has_parts(name):
        months = batch.select(part.alias("month"))
        if isinstance(key, str):
            months = months.unionByName(stored.join(batch.select(key).distinct(), key, "left_semi").select(part.alias("month")))
        touched = [row["month"] for row in months.distinct().collect()]
        if not touched:
            return stored
        stored = store.read(name, touched)
    merged = _unprepare(feed, merge_latest(None if stored is None else _prepare(feed, stored), _prepare(feed, batch), key, upd))
    if touched is None and part is not None and batch.isEmpty():
        part = None  # nothing to name a part by
    if touched is None and part is not None:
        touched = [] if store.read(name) is None else store.parts(name)
    return store.commit(name, merged, part, touched or (), BLOCKING_RULES.get(feed))


def feeds_with_marks(feeds: Feeds) -> set[str]:
    """Feeds that carry a landing time and so get a high-water mark."""
    return {f for f in FEED_NAMES if "landed_at" in feeds[f].columns}


def landed_batch(feeds: Feeds, feed: str, since: dt.datetime | None, as_of: dt.datetime) -> DataFrame:
    """Rows of a feed landed in (since, as_of]; everything up to as_of when since is None.

    Fixed dimensions without a landing time are read whole.
    """
    df = feeds[feed]
    if "landed_at" not in df.columns:
        return df
    df = df.where(F.col("landed_at") <= ts_lit(as_of))
    if since is not None:
        df = df.where(F.col("landed_at") > ts_lit(since))
    return df


def publish(store: SnapshotStore, current: dict[str, DataFrame], today: dt.date, parallel_commits: int = 4) -> list[tuple[str, int]]:
    """Commit every table that derives from the feeds' current rows; returns their names and row counts.

    ``today`` dates the daily KPIs of a warehouse without any records.
    """
    wh = Warehouse(Feeds(store.spark, None, current), current=current)
    from growthlens.plans import funnels, kpis, matching

    outputs = {name: getattr(wh, prop) for name, prop in PUBLISHED.items()}
    outputs["stage_timeline"] = funnels.stage_timeline(wh)
    outputs["lead_bridge"] = matching.match_ad_leads(wh.ad_leads, wh.contacts)
    first, last = kpis.recorded_days(wh)
    outputs["daily_kpis"] = kpis.daily_kpis(wh, first or today, last or today)
    # The derived tables are independent Spark jobs; submitting them from a
    # few threads keeps the cluster busy while small tables commit.
    with ThreadPoolExecutor(max_workers=parallel_commits) as pool:
        done = dict(zip(outputs, pool.map(lambda item: store.commit(item[0], item[1]).count(), outputs.items())))
    return [(name, done[name]) for name in outputs]


def refresh_warehouse(
    spark: SparkSession,
    feeds_root: str | Feeds,
    store_root: str,
    as_of: dt.datetime,
    mode: str = "incremental",
    parallel_commits: int = 4,
) -> DataFrame:
    """Refresh the warehouse under ``store_root`` and return row counts per table.

    ``mode`` is ``incremental`` (look-back from the stored high-water mark;
    a first run loads everything), or ``full`` (everything landed by as_of).

    Rows with a NULL key go to ``quarantine_<feed>``. Rows that break one of
    ``BLOCKING_RULES`` raise ``BlockedCommit``: the feed's table stays as it was, and so
    does the high-water mark.
    """
    store = SnapshotStore(spark, store_root)
    feeds = feeds_root if isinstance(feeds_root, Feeds) else Feeds(spark, feeds_root)
    state = store.read(STATE_TABLE)
    marks = {r["feed"]: r["high_water"] for r in state.collect()} if (state is not None and mode == "incremental") else {}

    def load(feed: str):
        """Merge one feed's newly landed rows into its current raw table."""
        mark = marks.get(feed)
        since = None if mark is None else mark - dt.timedelta(days=LOOKBACK_DAYS.get(feed, DEFAULT_LOOKBACK_DAYS))
        batch = landed_batch(feeds, feed, since, as_of)
        if "landed_at" not in batch.columns:
            # A fixed dimension is replaced as a whole.
            return feed, store.commit(f"raw_{feed}", batch), None
        committed = merge_feed(store, feed, quarantine(store, feed, batch), replace=mode != "incremental")
        # The newest landed row of any key survives the merge, so the
        # committed table's maximum is the new high-water mark.
        hw = committed.agg(F.max("landed_at")).first()[0]
        return feed, committed, max([m for m in (hw, mark) if m is not None], default=None)

    with ThreadPoolExecutor(max_workers=parallel_commits) as pool:
        loaded = list(pool.map(load, FEED_NAMES))
    current = {feed: df for feed, df, _ in loaded}
    new_marks = [(feed, hw) for feed, _, hw in loaded if feed in feeds_with_marks(feeds)]
    counts = publish(store, current, as_of.date(), parallel_commits)
    # The high-water mark is recorded only after every table is committed.
    store.commit(STATE_TABLE, spark.createDataFrame(new_marks, "feed string, high_water timestamp_ntz"))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def run_refresh_warehouse(spark, root: str, as_of: dt.datetime = DEFAULTS.load_as_of) -> DataFrame:
    """Refresh a fresh store from the feeds under ``root`` (a first incremental
    run loads everything landed by ``as_of``) and return the table counts."""
    from growthlens.session import scratch_dir

    return refresh_warehouse(spark, root, scratch_dir(spark, "warehouse"), as_of)
