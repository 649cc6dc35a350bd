"""Flagship lead detail invariants, report parsing and the trend forecast."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from growthlens.config import DEFAULTS, Window
from growthlens.operators import window_periods
from growthlens.plans import attribution, kpis, reports
from growthlens.plans.warehouse import Warehouse


def test_lead_detail_invariants(spark, small):
    wh = Warehouse.open(spark, small)
    periods = window_periods(spark, DEFAULTS.window)
    detail = attribution.lead_detail(wh, periods, DEFAULTS.as_of).cache()
    cohort = attribution.lead_cohort(wh, periods)
    assert detail.count() == cohort.count() > 0
    assert detail.groupBy("period_id", "contact_id").count().where("count > 1").count() == 0
    assert detail.where(F.col("refined_source").isNull()).count() == 0
    assert detail.where(F.col("appt_showed") > F.col("appt_booked")).count() == 0
    assert detail.where(F.col("appt_upcoming") > F.col("appt_booked")).count() == 0
    single = attribution.lead_detail(wh, window_periods(spark, DEFAULTS.window, with_prior=False), DEFAULTS.as_of)
    cur = detail.where("tag = 'current'").drop("period_id", "tag")
    assert cur.exceptAll(single.drop("period_id", "tag")).count() == 0


def test_scorecard_totals_equal_sum_over_sources(spark, small):
    wh = Warehouse.open(spark, small)
    periods = window_periods(spark, DEFAULTS.window)
    detail = attribution.lead_detail(wh, periods, DEFAULTS.as_of)
    q = kpis.qualified_leads(detail, attribution.campaign_accounts(wh.feeds["ad_insights"]))
    summary = kpis.source_summary(q, attribution.conversions(wh, periods), "source")
    card = kpis.executive_scorecard(wh, DEFAULTS.window, DEFAULTS.as_of).where("tag = 'current'").first()
    s = summary.agg(F.sum("leads").alias("l"), F.sum("booked").alias("b"), F.sum("showed").alias("s")).first()
    assert (card.leads, card.booked, card.showed) == (s.l or 0, s.b or 0, s.s or 0)


def test_compare_reports_parses_money_percent_and_ragged_rows(spark):
    # A made-up uploaded report with formatting faults.
    text = ' Metric ,"Jan","Feb","Mar"\nSpend,"$1,000.00","$1,500.50",""\nRate,"10%",junk,"0%"\nShort,"5"\n'
    files = spark.createDataFrame([("r.csv", text)], "report string, content string")
    got = sorted((r.metric, r.period, r.value) for r in reports.compare_reports(files).collect())
    assert got == [("Rate", "Jan", 10.0), ("Rate", "Mar", 0.0), ("Short", "Jan", 5.0), ("Spend", "Feb", 1500.5), ("Spend", "Jan", 1000.0)]
    idx = {(r.metric, r.period): r.value for r in reports.compare_reports(files, index=True).collect()}
    assert idx[("Spend", "Feb")] == 150.05 and idx[("Rate", "Mar")] == 0.0


def test_forecast_matches_least_squares(spark):
    days = [dt.date(2026, 1, 5) + dt.timedelta(days=i) for i in range(70)]
    rng = np.random.default_rng(3)
    leads = [int(5 + 0.2 * i + rng.integers(0, 4)) for i in range(70)]
    rows = [(d, n, 0, 0.0) for d, n in zip(days, leads)]
    kpi = spark.createDataFrame(rows, "date date, total_leads bigint, bookings bigint, meta_spend double")
    as_of = dt.datetime(2026, 3, 16, 9)
    out = reports.lead_forecast(kpi, as_of, grain="week", horizon=2).where("series = 'total_leads'").orderBy("period_start").collect()
    weekly = [sum(leads[i:i + 7]) for i in range(0, 70, 7)]
    x = np.arange(len(weekly), dtype=float)
    slope, icept = np.polyfit(x, weekly, 1)
    resid = np.array(weekly) - (icept + slope * x)
    sigma = resid.std(ddof=1)
    for h, r in enumerate(out, start=1):
        yhat = icept + slope * (len(weekly) - 1 + h)
        assert abs(r.yhat - max(yhat, 0)) < 1e-6
        assert abs(r.upper - max(yhat + 1.96 * sigma, 0)) < 1e-6
        assert r.period_start == dt.date(2026, 3, 9) + dt.timedelta(days=7 * h)
