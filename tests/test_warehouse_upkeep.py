"""Refresh and streaming upkeep converge on the batch load."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from growthlens.config import Window
from growthlens.operators.tables import BlockedCommit, SnapshotStore, merge_latest
from growthlens.plans import kpis
from growthlens.plans.refresh import FEED_KEYS, merge_feed, quarantine, refresh_warehouse
from growthlens.plans.warehouse import Warehouse
from growthlens.sources import Feeds
from growthlens.streaming.upkeep import STREAM_KPI_COLUMNS, _feed_stream, stream_daily_kpis, stream_refresh


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_incremental_runs_equal_one_full_load(spark, small):
    as_of = dt.datetime(2027, 1, 1)
    full = _counts(refresh_warehouse(spark, small, tempfile.mkdtemp(prefix="wh-full-"), as_of, mode="full"))
    store = tempfile.mkdtemp(prefix="wh-inc-")
    for step in (as_of - dt.timedelta(days=200), as_of - dt.timedelta(days=40), as_of, as_of):
        inc = _counts(refresh_warehouse(spark, small, store, step))
    assert inc == full


def test_tables_of_current_rows_are_built_without_a_shuffle(spark, small):
    feeds = Feeds(spark, small)
    current = {name: merge_latest(None, feeds[name], FEED_KEYS[name][0]).localCheckpoint() for name in ("crm_contacts", "crm_messages", "ad_leads", "crm_payments")}
    wh, anew = Warehouse(feeds.with_override(**current), current=current), Warehouse(feeds.with_override(**current))
    for name in ("contacts", "messages", "stage_events", "ad_leads", "payments"):
        rows = getattr(wh, name)
        assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString(), name
        assert rows.exceptAll(getattr(anew, name)).isEmpty() and rows.count() == getattr(anew, name).count()


def test_stream_refresh_equals_batch_and_survives_restart(spark, small):
    store, ckpt = tempfile.mkdtemp(prefix="st-"), tempfile.mkdtemp(prefix="ck-")
    first = _counts(stream_refresh(spark, small, store, ckpt))
    again = _counts(stream_refresh(spark, small, store, ckpt))
    full = _counts(refresh_warehouse(spark, small, tempfile.mkdtemp(prefix="wh-"), dt.datetime(2100, 1, 1), mode="full"))
    assert first == again
    for name, n in first.items():
        assert full[name] == n, name


def test_landed_files_form_one_batch(spark, small, tmp_path):
    spark.read.parquet(f"{small}/crm_submissions.parquet").repartition(5).write.parquet(str(tmp_path / "crm_submissions.parquet"))
    sizes = []
    rows = _feed_stream(spark, Feeds(spark, str(tmp_path)), "crm_submissions").writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    rows.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    assert sizes == [spark.read.parquet(f"{small}/crm_submissions.parquet").count()]


def test_snapshots_are_stored_compactly(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    rows = spark.range(10).selectExpr("id", "cast(id % 2 as string) as half")
    store.commit("whole", rows)
    store.commit("parted", rows, F.col("half"))
    files = list(tmp_path.rglob("part-*.parquet"))
    assert files and all(file.name.endswith(".zstd.parquet") for file in files)
    assert store.read("whole").count() == store.read("parted").count() == 10


def test_a_backlog_of_files_is_merged_at_once(spark, small, tmp_path):
    feeds = tmp_path / "feeds"
    feeds.mkdir()
    for source in Path(small).glob("*.parquet"):
        if source.name != "crm_contacts.parquet":
            (feeds / source.name).symlink_to(source)
    contacts = spark.read.parquet(f"{small}/crm_contacts.parquet")
    contacts.repartition(6).write.parquet(str(feeds / "crm_contacts.parquet"))
    w = Window(dt.date(2026, 4, 1), dt.date(2026, 6, 30))
    got = stream_daily_kpis(spark, str(feeds), str(tmp_path / "store"), str(tmp_path / "checkpoint"), w)
    assert len(list((tmp_path / "store" / "raw_crm_contacts").glob("v*"))) == 1
    want = kpis.run_daily_kpis(spark, small, w).select(*STREAM_KPI_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_streamed_daily_kpis_equal_batch(spark, small):
    from growthlens.plans.warehouse import Warehouse

    w = Window(dt.date(2026, 4, 1), dt.date(2026, 6, 30))
    got = stream_daily_kpis(spark, small, tempfile.mkdtemp(prefix="k-"), tempfile.mkdtemp(prefix="kc-"), w)
    want = kpis.daily_kpis(Warehouse.open(spark, small), w.since, w.until).select(*STREAM_KPI_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streamed_kpis_correct_the_old_day_after_a_stop(spark, small, tmp_path, monkeypatch):
    """A run that stops after an appointment moved, but before its days are recomputed, is made good later."""
    from growthlens.plans.warehouse import Warehouse

    feeds = tmp_path / "feeds"
    feeds.mkdir()
    for source in Path(small).glob("*.parquet"):
        if source.name != "crm_appointments.parquet":
            (feeds / source.name).symlink_to(source)
    landed = spark.read.parquet(f"{small}/crm_appointments.parquet")
    # Made up for the test: every appointment lands again, a day later and moved by a day.
    day = F.expr("INTERVAL 1 DAY")
    moved = landed.withColumns({"landed_at": F.col("landed_at") + day, "start_time": F.col("start_time") + day})
    land = lambda batch: batch.coalesce(1).write.mode("append").parquet(str(feeds / "crm_appointments.parquet"))

    w = Window(dt.date(2026, 4, 1), dt.date(2026, 6, 30))
    run = lambda: stream_daily_kpis(spark, str(feeds), str(tmp_path / "store"), str(tmp_path / "checkpoint"), w)
    commit, seen = SnapshotStore.commit, []

    def stopping(self, name, df, *how):
        seen.append(name)
        if seen.count("raw_crm_appointments") == 2 and name == "daily_kpis":
            raise RuntimeError("stopped")
        return commit(self, name, df, *how)

    with monkeypatch.context() as patched:
        patched.setattr(SnapshotStore, "commit", stopping)
        land(landed)
        run()
        land(moved)
        with pytest.raises(Exception, match="stopped"):
            run()
    got = run()
    want = kpis.daily_kpis(Warehouse.open(spark, str(feeds)), w.since, w.until).select(*STREAM_KPI_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_batch_rewrites_only_the_months_it_touches(spark, small, tmp_path):
    store, landed = SnapshotStore(spark, str(tmp_path)), Feeds(spark, small)["crm_payments"]
    merge_feed(store, "crm_payments", landed)
    before = store._current("raw_crm_payments")
    one = landed.where("amount > 0").orderBy("created_at").limit(1)
    # Made up for the test: one payment lands again, refunded and dated a year later.
    again = one.withColumns({"status": F.lit("refunded"), "landed_at": F.expr("landed_at + interval 900 days"), "created_at": F.expr("created_at + interval 365 days")})
    after = merge_feed(store, "crm_payments", again)
    changed = {part for part, path in store._current("raw_crm_payments").items() if before.get(part) != path}
    assert len(changed) == 2 < len(before)
    want = merge_latest(None, landed.unionByName(again), "payment_id")
    assert after.select(want.columns).exceptAll(want).count() == want.exceptAll(after.select(want.columns)).count() == 0


def test_impossible_rows_stop_the_commit_and_keyless_ones_are_set_aside(spark, small, tmp_path):
    store, landed = SnapshotStore(spark, str(tmp_path)), Feeds(spark, small)["crm_payments"]
    merge_feed(store, "crm_payments", landed)
    before = store.read("raw_crm_payments").count()
    # Made up for the test: a payment with a negative amount, and one without an id.
    bad = landed.limit(1).withColumns({"amount": F.lit(-5.0), "payment_id": F.lit("made-up")})
    with pytest.raises(BlockedCommit, match="1 rows with negative_amount"):
        merge_feed(store, "crm_payments", bad)
    assert store.read("raw_crm_payments").count() == before
    keyless = landed.limit(1).withColumn("payment_id", F.lit(None).cast("string"))
    assert quarantine(store, "crm_payments", keyless.unionByName(bad)).count() == 1
    assert store.read("quarantine_crm_payments").count() == 1


def test_streams_keep_kpis_and_timeline_equal_to_a_full_rebuild(spark, small, tmp_path):
    """Also after deals moved to another contact, day and stage, and after a stop before the timeline was written."""
    from growthlens.plans import funnels
    from growthlens.plans.warehouse import Warehouse

    feeds = tmp_path / "feeds"
    feeds.mkdir()
    for source in Path(small).glob("*.parquet"):
        if source.name != "crm_opportunities.parquet":
            (feeds / source.name).symlink_to(source)
    landed = spark.read.parquet(f"{small}/crm_opportunities.parquet")
    # Made up for the test: a few deals land again, later, under another contact and closed.
    other = landed.agg(F.max("contact_id")).first()[0]
    again = landed.where("crc32(opportunity_id) % 9 = 0").withColumns(
        {"landed_at": F.expr("landed_at + interval 400 days"), "updated_at": F.expr("updated_at + interval 3 days"), "contact_id": F.lit(other), "status": F.lit("won")}
    )
    path = str(feeds / "crm_opportunities.parquet")
    landed.coalesce(1).write.parquet(path)
    run = lambda: stream_refresh(spark, str(feeds), str(tmp_path / "store"), str(tmp_path / "checkpoint"))
    store = SnapshotStore(spark, str(tmp_path / "store"))

    def check():
        wh = Warehouse.open(spark, str(feeds))
        wanted = {"stage_timeline": funnels.stage_timeline(wh), "daily_kpis": kpis.daily_kpis(wh, *kpis.recorded_days(wh))}
        for name, want in wanted.items():
            assert sorted(map(repr, store.read(name).select(want.columns).collect())) == sorted(map(repr, want.collect())), name

    run()
    check()
    before = store._current("stage_timeline")
    again.coalesce(1).write.mode("append").parquet(path)
    commit = SnapshotStore.commit

    def stopping(self, name, df, *how):
        if name == "_timeline_rows":
            raise RuntimeError("stopped")
        return commit(self, name, df, *how)

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(SnapshotStore, "commit", stopping)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    check()
    assert any(before.get(part) == path for part, path in store._current("stage_timeline").items())
