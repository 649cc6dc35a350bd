"""Nothing that was recorded is cut off, and stopped runs can be resumed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from growthlens.operators.tables import SnapshotStore
from growthlens.config import DEFAULTS
from growthlens.plans import funnels, kpis, reports
from growthlens.plans.warehouse import Warehouse
from growthlens.session import scratch_dir


def test_recorded_days_cover_every_deal_and_booking(spark, small):
    wh = Warehouse.open(spark, small)
    first, last = kpis.recorded_days(wh)
    table = kpis.daily_kpis(wh, first, last)
    sums = table.agg(F.sum("new_opportunities"), F.sum("bookings"), F.sum("total_leads")).first()
    assert tuple(sums) == (wh.opportunities.count(), wh.appointments.count(), wh.contacts.count())


def test_first_full_period():
    assert reports.first_full_period(dt.date(2025, 1, 1), "week") == dt.date(2025, 1, 6)
    assert reports.first_full_period(dt.date(2025, 1, 6), "week") == dt.date(2025, 1, 6)
    assert reports.first_full_period(dt.date(2025, 1, 2), "month") == dt.date(2025, 2, 1)
    assert reports.first_full_period(dt.date(2025, 1, 2), "day") == dt.date(2025, 1, 2)


def test_a_commit_follows_a_stopped_one(spark):
    folder = scratch_dir(spark, "store")
    store, rows = SnapshotStore(spark, folder), spark.range(3)
    store.commit("t", rows)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/t/v2")
    assert store.read("t").count() == 3
    store.commit("t", spark.range(5))
    assert store.read("t").count() == 5


def test_pipeline_switch_counts_cohort_contacts(spark, small):
    wh = Warehouse.open(spark, small)
    local = F.to_date(F.col("submitted_at") + F.expr("interval 10 hours"))
    cohort = {r.contact_id for r in wh.submissions.where(local.between(DEFAULTS.window.since, DEFAULTS.window.until)).collect()}
    deals = [(r.contact_id, r.pipeline_name, r.stage_name) for r in wh.opportunities_named.collect() if r.contact_id]
    cohort |= {c for c, p, s in deals if (p, s) == ("L2C - Education", "New Lead")}
    want = {}
    for contact, pipeline, _ in deals:
        if contact in cohort and pipeline is not None:
            want.setdefault(pipeline, set()).add(contact)
    got = {r.pipeline_name: r.contacts for r in funnels.run_pipeline_switch(spark, small).collect()}
    assert got == {p: len(c) for p, c in want.items()} and got
