"""Streaming upkeep: landed feeds as file streams, merged per micro-batch.

Each feed is read with ``readStream`` and processed with ``foreachBatch``
under ``trigger(availableNow=True)`` and a checkpoint, so a stopped job
resumes where it left off.  All files that landed since the last run form one
micro-batch, because each batch rewrites the months it touches: a batch per file
would write the tables once per file.  No watermark is set: a late or restated row must
still replace its entity's older version.  Every micro-batch merges into the
current-version tables with "newest version wins", an idempotent and
order-insensitive maximum, so a replayed batch (at-least-once delivery) or a
restart changes nothing and the result equals the batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.config import DEFAULTS, Window
from growthlens.operators.tables import SnapshotStore
from growthlens.plans import kpis
from growthlens.plans.derived import merge_events, record_changes, update_daily_kpis, update_timeline
from growthlens.plans.refresh import merge_feed, quarantine
from growthlens.plans.warehouse import Warehouse
from growthlens.sources import Feeds

REFRESH_FEEDS = ("crm_contacts", "crm_opportunities", "crm_appointments", "crm_submissions")
#: What the daily KPIs and the stage timeline count besides.
DERIVED_FEEDS = ("crm_messages", "ad_insights", "web_reports")
KPI_FEEDS = ("crm_contacts", "crm_appointments", "crm_opportunities", "ad_insights")


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single
    file as a glob matching exactly that file (its folder becomes the base)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _feed_stream(spark: SparkSession, feeds: Feeds, feed: str) -> DataFrame:
    schema = feeds[feed].schema
    return spark.readStream.schema(schema).parquet(stream_source_path(spark, feeds.path(feed)))


def _current_warehouse(source: Feeds, store: SnapshotStore, streamed: tuple[str, ...]) -> Warehouse:
    """The warehouse of all rows processed so far; feeds that are not streamed are read as they are."""
    frames = {}
    for feed in streamed:
        stored = store.read(f"raw_{feed}")
        frames[feed] = source[feed].where(F.lit(False)) if stored is None else stored
    tables = {"stage_events": lambda: store.read("stage_events")} if store.exists("stage_events") else {}
    return Warehouse(source.with_override(**frames), tables, current=streamed)


def _merge(store: SnapshotStore, feed: str, batch: DataFrame) -> None:
    batch = quarantine(store, feed, batch)
    record_changes(store, feed, batch)
    if feed == "crm_messages":
        merge_events(store, batch)
    else:
        merge_feed(store, feed, batch)


def _keep_current(spark: SparkSession, feeds_root: str, store_root: str, checkpoint_root: str, streamed: tuple[str, ...], timeline: bool) -> tuple[SnapshotStore, Warehouse]:
    """Process everything that landed since the last run, then bring the derived tables up to date with it."""
    store, source = SnapshotStore(spark, store_root), Feeds(spark, feeds_root)
    running = []
    try:
        for feed in streamed:
            batches = _feed_stream(spark, source, feed).writeStream.foreachBatch(lambda batch, _, feed=feed: _merge(store, feed, batch))
            running.append(batches.option("checkpointLocation", f"{checkpoint_root}/{feed}").trigger(availableNow=True).start())
        for stream in running:
            stream.awaitTermination()
    finally:
        for stream in running:
            stream.stop()
    wh = _current_warehouse(source, store, streamed)
    update_daily_kpis(store, wh)
    if timeline:
        update_timeline(store, wh)
    return store, wh


def stream_refresh(spark: SparkSession, feeds_root: str, store_root: str, checkpoint_root: str, feeds: tuple[str, ...] = REFRESH_FEEDS + DERIVED_FEEDS) -> DataFrame:
    """Keep contacts, deals (and follower pairs), appointments and submissions
    current from their landed streams; return row counts per table.

    After every run the stored ``daily_kpis`` and ``stage_timeline`` equal a full rebuild
    from the rows processed so far, though only touched days and contacts are computed.
    """
    _, wh = _keep_current(spark, feeds_root, store_root, checkpoint_root, feeds, timeline=True)
    tables = {
        "contacts": wh.contacts,
        "opportunities": wh.opportunities,
        "opportunity_followers": wh.followers,
        "appointments": wh.appointments,
        "submissions": wh.submissions,
    }
    counts = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def run_stream_refresh(spark, root: str) -> DataFrame:
    from growthlens.session import scratch_dir

    return stream_refresh(spark, root, scratch_dir(spark, "stream-store"), scratch_dir(spark, "stream-ckpt"))


STREAM_KPI_COLUMNS = ("date", "total_leads", "paid_leads", "organic_leads", "bookings", "shows", "no_shows", "meta_spend", "cpl")


def stream_daily_kpis(spark: SparkSession, feeds_root: str, store_root: str, checkpoint_root: str, window: Window) -> DataFrame:
    """Keep the daily KPI table current from landed streams; return its rows for the window.

    After every run the days touched by both the replaced (old) and
    the new versions of changed rows are recomputed from the current tables.
    """
    store, _ = _keep_current(spark, feeds_root, store_root, checkpoint_root, KPI_FEEDS, timeline=False)
    table = store.read("daily_kpis")
    spine = kpis.date_spine(spark, window.since, window.until)
    rows = spine.join(table, "date", "left") if table is not None else spine
    filled = rows.select(
        "date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("total_leads", "paid_leads", "organic_leads", "bookings", "shows", "no_shows")],
        F.coalesce(F.col("meta_spend"), F.lit(0).cast("decimal(14,2)")).cast("decimal(14,2)").alias("meta_spend"),
        F.coalesce(F.col("cpl"), F.lit(0.0)).alias("cpl"),
    )
    return filled.select(*STREAM_KPI_COLUMNS)


def run_stream_daily_kpis(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    from growthlens.session import scratch_dir

    return stream_daily_kpis(spark, root, scratch_dir(spark, "kpi-store"), scratch_dir(spark, "kpi-ckpt"), window)
