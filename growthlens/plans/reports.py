"""Period reports: trends, goals, campaign actions, forecasts, reviews,
insights, uploaded-report comparison and result export.

Multi-period reports evaluate every period in one plan: the periods frame is
broadcast into the cohort's range joins instead of looping over periods on
the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthlens import config
from growthlens.config import DEFAULTS, Window
from growthlens.functions import campaign_key, local_date, ratio
from growthlens.operators import calendar_buckets, window_periods
from growthlens.operators.periods import PERIOD_SCHEMA, bucket_start
from growthlens.plans import attribution, kpis, staff
from growthlens.plans.warehouse import Warehouse

# ---------------------------------------------------------------- trend with prior overlay


def period_trend(wh: Warehouse, window: Window, grain: str = "day") -> DataFrame:
    """Bookings and shows per bucket of the window, with the prior window shifted on."""
    prior = window.prior()
    shift = window.days
    valid = wh.appointments.where(F.col("is_valid"))
    booked = valid.select(local_date("date_added").alias("d"), F.lit("booked").alias("m"))
    showed = wh.appointments.where(F.col("canonical_outcome") == "show").select(local_date("start_time").alias("d"), F.lit("showed").alias("m"))
    ev = booked.unionByName(showed)
    cur = ev.where(F.col("d").between(F.lit(window.since), F.lit(window.until))).select("d", "m")
    pri = ev.where(F.col("d").between(F.lit(prior.since), F.lit(prior.until))).select(
        F.date_add("d", shift).alias("d"), F.concat(F.lit("prior_"), F.col("m")).alias("m")
    )
    b = F.greatest(bucket_start(F.col("d"), grain), F.lit(window.since))
    counts = cur.unionByName(pri).groupBy(b.alias("bucket_start")).pivot("m", ["booked", "showed", "prior_booked", "prior_showed"]).count()
    spine = calendar_buckets(wh.spark, window.since, window.until, "day" if grain == "day" else grain).select(
        F.col("period_start").alias("bucket_start")
    )
    return spine.join(counts, "bucket_start", "left").select(
        "bucket_start", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("booked", "showed", "prior_booked", "prior_showed")]
    )


def run_period_trend(spark, root: str, window: Window = DEFAULTS.window, grain: str = "week") -> DataFrame:
    return period_trend(Warehouse.open(spark, root), window, grain)


# ---------------------------------------------------------------- goals


def goal_progress(wh: Warehouse, window: Window, uplift: float = 1.16, min_booking_rate: float = 0.20, behind_below: float = 0.6) -> DataFrame:
    """Per region: targets from the better of current and prior, attainment and pace."""
    periods = window_periods(wh.spark, window)
    region = attribution.segment_region(wh.contacts).select("contact_id", "region")
    created = wh.contacts.select("contact_id", local_date("date_added").alias("d"), F.lit("leads").alias("measure"))
    appts = wh.appointments.where(F.col("is_valid") & F.col("contact_id").isNotNull())
    bookings = appts.select("contact_id", local_date("date_added").alias("d"), F.lit("bookings").alias("measure"))
    shows = appts.where(F.col("canonical_outcome") == "show").select("contact_id", local_date("date_added").alias("d"), F.lit("shows").alias("measure"))
    ev = created.unionByName(bookings).unionByName(shows).join(region, "contact_id")
    from growthlens.operators import assign_periods

    counts = assign_periods(ev, "d", periods).groupBy("region", "measure").pivot("tag", ["current", "prior"]).count().fillna(0)
    rate = counts.groupBy("region").agg(
        ratio(F.sum(F.when(F.col("measure") == "bookings", F.col("current"))), F.sum(F.when(F.col("measure") == "leads", F.col("current")))).alias("cur_rate"),
        ratio(F.sum(F.when(F.col("measure") == "bookings", F.col("prior"))), F.sum(F.when(F.col("measure") == "leads", F.col("prior")))).alias("pri_rate"),
    )
    regions = counts.select("region").distinct()
    grid = (
        regions.select("region", F.explode(F.array(F.lit("leads"), F.lit("bookings"), F.lit("shows"))).alias("measure"))
        .join(counts, ["region", "measure"], "left")
        .fillna(0)
    )
    j = grid.join(rate, "region", "left")
    target = F.bround(F.lit(uplift) * F.greatest(F.col("current"), F.col("prior"), F.lit(1)).cast("double"), 0).cast("bigint")
    rate_target = F.greatest(F.coalesce("cur_rate", F.lit(0.0)), F.coalesce("pri_rate", F.lit(0.0)), F.lit(min_booking_rate))
    bookings_target = F.bround(
        F.lit(uplift)
        * F.greatest(
            F.max(F.when(F.col("measure") == "bookings", F.col("current"))).over(W.partitionBy("region")),
            F.max(F.when(F.col("measure") == "bookings", F.col("prior"))).over(W.partitionBy("region")),
            F.lit(1),
        ).cast("double"),
        0,
    )
    leads_needed = F.when(F.col("cur_rate") > 0, F.ceil(bookings_target / F.col("cur_rate"))).cast("bigint")
    out = j.select(
        "region",
        "measure",
        F.col("current").cast("bigint").alias("current"),
        target.alias("target"),
        rate_target.alias("booking_rate_target"),
        leads_needed.alias("leads_needed"),
    )
    return out.select(
        "region",
        "measure",
        "current",
        "target",
        ratio("current", "target").alias("attainment"),
        (ratio("current", "target") < behind_below).alias("behind"),
        "booking_rate_target",
        "leads_needed",
    )


def run_goal_progress(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return goal_progress(Warehouse.open(spark, root), window)


# ---------------------------------------------------------------- campaign actions


def campaign_actions(
    wh: Warehouse,
    window: Window,
    kill_spend: float = 50.0,
    max_cost_per_booking: float = 200.0,
    min_booking_rate: float = 0.20,
    scale_cpl: float = 15.0,
) -> DataFrame:
    """Kill, Optimize, Scale or Keep per campaign key from spend, leads and bookings."""
    spend = (
        wh.ads.where(F.col("date").between(F.lit(window.since), F.lit(window.until)))
        .select(campaign_key("campaign_name").alias("campaign_key"), "spend")
        .where(F.col("campaign_key").isNotNull())
        .groupBy("campaign_key")
        .agg(F.sum("spend").cast("double").alias("spend"))
    )
    leads = wh.contacts.where(local_date("date_added").between(F.lit(window.since), F.lit(window.until))).select(
        "contact_id", campaign_key("attribution_campaign").alias("campaign_key")
    ).where(F.col("campaign_key").isNotNull())
    booked = wh.appointments.where(F.col("is_valid") & F.col("contact_id").isNotNull()).select("contact_id").distinct().withColumn("b", F.lit(True))
    lead_counts = leads.join(booked, "contact_id", "left").groupBy("campaign_key").agg(
        F.count("*").alias("leads"), F.count_if(F.coalesce("b", F.lit(False))).alias("bookings")
    )
    j = spend.join(lead_counts, "campaign_key", "full").select(
        "campaign_key",
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads"),
        F.coalesce("bookings", F.lit(0)).cast("bigint").alias("bookings"),
    )
    cpl = ratio("spend", "leads")
    cpb = ratio("spend", "bookings")
    br = ratio("bookings", "leads")
    action = (
        F.when((F.col("spend") >= kill_spend) & (F.col("bookings") == 0), F.lit("Kill"))
        .when(F.coalesce(cpb > max_cost_per_booking, F.lit(False)) | F.coalesce(br < min_booking_rate, F.lit(False)), F.lit("Optimize"))
        .when(F.coalesce(cpl < scale_cpl, F.lit(False)), F.lit("Scale"))
        .otherwise(F.lit("Keep"))
    )
    return j.select("campaign_key", "spend", "leads", "bookings", cpl.alias("cpl"), cpb.alias("cost_per_booking"), br.alias("booking_rate"), action.alias("action"))


def run_campaign_actions(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return campaign_actions(Warehouse.open(spark, root), window)


# ---------------------------------------------------------------- forecast

FORECAST_SERIES = ("total_leads", "bookings", "meta_spend")


def _add_periods(d: Column, n: Column, grain: str) -> Column:
    if grain == "day":
        return F.date_add(d, n)
    if grain == "week":
        return F.date_add(d, n * 7)
    if grain == "month":
        return F.add_months(d, n)
    raise ValueError(f"unknown grain {grain!r}")


def lead_forecast(kpi_rows: DataFrame, as_of: dt.datetime, grain: str = "week", horizon: int = 4, z: float = 1.96) -> DataFrame:
    """Least-squares trend forecast per series with a weekday effect at day grain.

    The unfinished period containing ``as_of`` is dropped and series with
    fewer than four points give no rows.  Each series is a small aggregate
    (one row per period), so fitting is a grouped aggregate and a window per
    series.
    """
    as_of_date = as_of.date()
    long = kpi_rows.select(
        "date", *[F.col(s).cast("double").alias(s) for s in FORECAST_SERIES]
    ).unpivot("date", list(FORECAST_SERIES), "series", "y")
    g = "week_mon" if grain == "week" else grain
    per = long.groupBy("series", bucket_start(F.col("date"), g).alias("period_start")).agg(F.sum("y").alias("y"))
    per = per.where(F.col("period_start") < bucket_start(F.lit(as_of_date), g))
    idx = per.withColumn("i", (F.row_number().over(W.partitionBy("series").orderBy("period_start")) - 1).cast("double"))
    fit = idx.groupBy("series").agg(
        F.regr_slope("y", "i").alias("slope"),
        F.regr_intercept("y", "i").alias("intercept"),
        F.count("*").alias("n"),
        F.max("period_start").alias("last_start"),
    ).where(F.col("n") >= 4)
    resid = idx.join(fit, "series").withColumn("r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("i")))
    if grain == "day":
        wd = resid.groupBy("series", F.weekday("period_start").alias("wd")).agg(F.avg("r").alias("effect"))
        resid = resid.withColumn("wd", F.weekday("period_start")).join(wd, ["series", "wd"], "left")
        resid = resid.withColumn("r", F.col("r") - F.coalesce("effect", F.lit(0.0)))
    sigma = resid.groupBy("series").agg(F.stddev_samp("r").alias("sigma"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    fut = fit.join(sigma, "series").select("*", steps.alias("h"))
    fut = fut.withColumn("period_start", _add_periods(F.col("last_start"), F.col("h"), grain))
    yhat = F.col("intercept") + F.col("slope") * (F.col("n") - 1 + F.col("h"))
    if grain == "day":
        fut = fut.withColumn("wd", F.weekday("period_start")).join(wd, ["series", "wd"], "left")
        yhat = yhat + F.coalesce(F.col("effect"), F.lit(0.0))
    s = F.coalesce(F.col("sigma"), F.lit(0.0))
    return fut.select(
        "series",
        "period_start",
        F.greatest(yhat, F.lit(0.0)).alias("yhat"),
        F.greatest(yhat - z * s, F.lit(0.0)).alias("lower"),
        F.greatest(yhat + z * s, F.lit(0.0)).alias("upper"),
    )


def first_full_period(day: dt.date, grain: str) -> dt.date:
    """Start of the first day, Monday week or month that begins on or after ``day``."""
    if grain == "week":
        return day + dt.timedelta(days=-day.weekday() % 7)
    if grain == "month" and day.day > 1:
        return (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return day


def run_lead_forecast(spark, root: str, as_of: dt.datetime = DEFAULTS.as_of, grain: str = "week") -> DataFrame:
    """Forecast from all full periods between the first record and ``as_of``."""
    wh = Warehouse.open(spark, root)
    first, _ = kpis.recorded_days(wh, deals=False)
    rows = kpis.daily_kpis(wh, first_full_period(min(first or as_of.date(), as_of.date()), grain), as_of.date())
    return lead_forecast(rows, as_of, grain)


# ---------------------------------------------------------------- multi-period economics


def calendar_periods(spark: SparkSession, window: Window, grain: str) -> DataFrame:
    """Clipped calendar buckets as a periods frame (period_id in date order)."""
    b = calendar_buckets(spark, window.since, window.until, grain)
    return b.select(
        (F.row_number().over(W.orderBy("period_start")) - 1).cast("int").alias("period_id"),
        F.lit("period").alias("tag"),
        F.col("period_start").alias("since"),
        F.col("period_end").alias("until"),
    )


def period_economics(
    wh: Warehouse,
    window: Window,
    as_of: dt.datetime,
    grain: str = "month",
    base: float = 100.0,
    growth: float = 0.05,
    fx: float = 1.0,
) -> DataFrame:
    """Leads, bookings, shows, conversions and spend per period, each period with
    its own cohort, against a target of base x (1 + growth)^i."""
    periods = calendar_periods(wh.spark, window, grain)
    detail = attribution.lead_detail(wh, periods, as_of)
    leads = detail.where(F.col("is_created") | F.col("is_revived"))
    per = leads.groupBy("period_id").agg(
        F.count("*").alias("leads"), F.sum("appt_booked").alias("bookings"), F.sum("appt_showed").alias("shows")
    )
    conv = attribution.conversions(wh, periods).groupBy("period_id").agg(F.countDistinct("contact_id").alias("conversions"))
    from growthlens.operators import assign_periods

    spend = assign_periods(wh.ads, "date", periods).groupBy("period_id").agg((F.sum("spend").cast("double") * fx).alias("spend"))
    j = periods.join(per, "period_id", "left").join(conv, "period_id", "left").join(spend, "period_id", "left").fillna(0)
    j = j.where((F.col("leads") > 0) | (F.col("spend") > 0))
    i = F.row_number().over(W.orderBy("since")) - 1
    target = F.lit(base) * F.pow(F.lit(1.0 + growth), i.cast("double"))
    return j.select(
        F.col("since").alias("period_start"),
        F.col("until").alias("period_end"),
        F.col("leads").cast("bigint"),
        F.col("bookings").cast("bigint"),
        F.col("shows").cast("bigint"),
        F.col("conversions").cast("bigint"),
        F.col("spend").cast("double"),
        target.alias("target_leads"),
    ).select(
        "*",
        ratio("leads", "target_leads").alias("attainment"),
        ratio("spend", "leads").alias("cost_per_lead"),
        ratio("spend", "bookings").alias("cost_per_booking"),
        ratio("spend", "conversions").alias("acquisition_cost"),
    )


def run_period_economics(spark, root: str, window: Window = DEFAULTS.window, as_of: dt.datetime = DEFAULTS.as_of) -> DataFrame:
    return period_economics(Warehouse.open(spark, root), window, as_of)


def conversions_by_counsellor(wh: Warehouse, window: Window, grain: str = "month") -> DataFrame:
    """Conversions per counsellor, type and calendar period of the window; weeks run from Saturday to Friday.

    A conversion counts for the counsellor of its contact's latest valid
    appointment; those without such a counsellor are left out.
    """
    won = attribution.conversions(wh, window_periods(wh.spark, window, with_prior=False))
    held = wh.appointments.where(F.col("is_valid") & F.col("contact_id").isNotNull())
    latest = held.groupBy("contact_id").agg(F.max(F.struct("start_time", "appointment_id", "calendar_id")).alias("last"))
    owners = wh.calendars.where(F.col("counsellor_user_id").isNotNull()).select("calendar_id", "counsellor_user_id", "counsellor_name")
    credited = won.join(latest.select("contact_id", "last.calendar_id"), "contact_id").join(owners, "calendar_id")
    period = bucket_start(F.col("conversion_date"), "week_sat" if grain == "week" else grain).alias("period_start")
    return credited.groupBy("counsellor_user_id", "counsellor_name", "conversion_type", period).agg(F.count("*").alias("conversions"))


def run_conversions_by_counsellor(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return conversions_by_counsellor(Warehouse.open(spark, root), window)


def business_review(wh: Warehouse, window: Window, as_of: dt.datetime, grain: str = "month") -> DataFrame:
    """Metric-by-period review rows: ``section, segment, metric, period_start, value``.

    Sections: paid economics per ad account, organic leads by source,
    bookings and conversions by counsellor, and the lead funnel.  Leads are
    evaluated once for the window and binned by lead date.
    """
    spark = wh.spark
    buckets = F.broadcast(calendar_buckets(spark, window.since, window.until, grain))
    inb = lambda d: (F.col(d) >= F.col("period_start")) & (F.col(d) <= F.col("period_end"))
    from growthlens.session import checkpoint_dir

    checkpoint_dir(spark)
    # The window's lead detail feeds four sections; it is materialized once.
    detail = attribution.lead_detail(wh, window_periods(spark, window, with_prior=False), as_of).checkpoint()
    leads = detail.where(F.col("is_created") | F.col("is_revived")).join(buckets, inb("lead_date"))
    accounts = attribution.campaign_accounts(wh.feeds["ad_insights"])
    paid = leads.where(F.col("refined_source") == "Paid Social").withColumn("campaign_key", campaign_key("campaign")).join(
        accounts.select("campaign_key", "account_id"), "campaign_key", "left"
    )
    paid_leads = paid.groupBy(F.coalesce(F.col("account_id").cast("string"), F.lit("unmapped")).alias("segment"), "period_start").agg(
        F.count("*").cast("double").alias("paid_leads")
    )
    spend = wh.ads.join(buckets, inb("date")).groupBy(F.col("account_id").cast("string").alias("segment"), "period_start").agg(
        F.sum("spend").cast("double").alias("spend")
    )
    econ = spend.join(paid_leads, ["segment", "period_start"], "full").fillna(0.0)
    econ = econ.withColumn("cost_per_lead", ratio("spend", "paid_leads"))
    econ_long = econ.unpivot(["segment", "period_start"], ["spend", "paid_leads", "cost_per_lead"], "metric", "value").withColumn(
        "section", F.lit("paid_economics")
    )
    organic = (
        leads.where(~F.col("refined_source").isin("Paid Social", "Queries", "No Activity"))
        .groupBy(F.col("refined_source").alias("segment"), "period_start")
        .agg(F.count("*").cast("double").alias("value"))
        .select("segment", "period_start", F.lit("leads").alias("metric"), "value", F.lit("organic_leads").alias("section"))
    )
    cal = F.broadcast(wh.calendars.select("calendar_id", "counsellor_name"))
    appts = wh.appointments.where(F.col("is_valid")).withColumn("d", local_date("date_added")).join(buckets, inb("d")).join(cal, "calendar_id", "left")
    by_c = appts.groupBy(F.coalesce("counsellor_name", F.lit("Unassigned")).alias("segment"), "period_start").agg(
        F.count("*").cast("double").alias("bookings"), F.count_if(F.col("canonical_outcome") == "show").cast("double").alias("shows")
    )
    counsellor = by_c.unpivot(["segment", "period_start"], ["bookings", "shows"], "metric", "value").withColumn("section", F.lit("counsellor"))
    won = conversions_by_counsellor(wh, window, "day").withColumnRenamed("period_start", "won_on").join(buckets, inb("won_on"))
    won = won.groupBy(F.coalesce("counsellor_name", F.lit("Unassigned")).alias("segment"), "period_start").agg(F.sum("conversions").cast("double").alias("value"))
    counsellor = counsellor.unionByName(won.withColumns({"metric": F.lit("conversions"), "section": F.lit("counsellor")}))
    funnel = leads.groupBy("period_start").agg(
        F.count("*").cast("double").alias("leads"), F.sum("appt_booked").cast("double").alias("booked"), F.sum("appt_showed").cast("double").alias("showed")
    ).unpivot(["period_start"], ["leads", "booked", "showed"], "metric", "value").select(
        F.lit("All").alias("segment"), "period_start", "metric", "value", F.lit("funnel").alias("section")
    )
    cols = ["section", "segment", "metric", "period_start", "value"]
    return econ_long.select(*cols).unionByName(organic.select(*cols)).unionByName(counsellor.select(*cols)).unionByName(funnel.select(*cols))


def run_business_review(spark, root: str, window: Window = DEFAULTS.window, as_of: dt.datetime = DEFAULTS.as_of) -> DataFrame:
    return business_review(Warehouse.open(spark, root), window, as_of)


# ---------------------------------------------------------------- insights


def insights(wh: Warehouse, window: Window, as_of: dt.datetime, keep: int = 3) -> DataFrame:
    """Coded findings: ``section, code, severity, subject, value, rank``.

    Executive findings: booking or show rate moves of two points or more,
    weakest counsellor, top source, top ad and a query share over 35%; the
    first ``keep`` are kept, warnings first.  Ad findings: the cheapest
    campaign with two bookings, wasted spend and funnel leaks.
    """
    from growthlens.session import checkpoint_dir

    # Several findings read the same small aggregates; each is materialized
    # once in the shared checkpoint folder instead of being recomputed per use.
    checkpoint_dir(wh.spark)
    score = kpis.executive_scorecard(wh, window, as_of).checkpoint()
    rates = score.select("tag", "booking_rate", "show_rate", "leads", "queries")
    cur = rates.where(F.col("tag") == "current").select(*[F.col(c).alias("c_" + c) for c in ("booking_rate", "show_rate", "leads", "queries")])
    pri = rates.where(F.col("tag") == "prior").select(*[F.col(c).alias("p_" + c) for c in ("booking_rate", "show_rate")])
    moves = cur.join(pri, how="inner", on=F.lit(True))
    finding = lambda section, code, sev, subject, value: F.struct(
        F.lit(section).alias("section"), F.lit(code).alias("code"), sev.alias("severity"), subject.alias("subject"), value.cast("double").alias("value")
    )
    out = []
    for rate in ("booking_rate", "show_rate"):
        delta = F.col("c_" + rate) - F.col("p_" + rate)
        out.append(
            moves.where(F.abs(delta) >= 0.02).select(
                finding("executive", f"{rate}_move", F.when(delta < 0, F.lit("warning")).otherwise(F.lit("info")), F.lit(rate), delta).alias("f")
            )
        )
    out.append(
        moves.where(ratio("c_queries", F.col("c_leads") + F.col("c_queries")) > 0.35).select(
            finding("executive", "query_share_high", F.lit("warning"), F.lit("queries"), ratio("c_queries", F.col("c_leads") + F.col("c_queries"))).alias("f")
        )
    )
    util = staff.utilisation(wh, window).checkpoint().where((F.col("counsellor_user_id") != "ALL") & (F.col("booked") >= 3) & F.col("show_rate").isNotNull())
    weakest = util.orderBy(F.col("show_rate").asc(), F.col("counsellor_user_id")).limit(1)
    out.append(weakest.select(finding("executive", "weakest_counsellor", F.lit("warning"), F.col("counsellor_user_id"), F.col("show_rate")).alias("f")))
    detail = attribution.lead_detail(wh, window_periods(wh.spark, window, with_prior=False), as_of)
    top_src = detail.groupBy("refined_source").agg(F.count("*").alias("n")).orderBy(F.col("n").desc(), F.col("refined_source")).limit(1)
    out.append(top_src.select(finding("executive", "top_source", F.lit("info"), F.col("refined_source"), F.col("n")).alias("f")))
    perf = kpis.ad_performance(wh.ads, window.since, window.until, "campaign")
    top_ad = perf.orderBy(F.col("results").desc(), F.col("grain_value")).limit(1)
    out.append(top_ad.select(finding("executive", "top_ad", F.lit("info"), F.col("campaign_name"), F.col("results")).alias("f")))
    actions = campaign_actions(wh, window).checkpoint()
    cheapest = actions.where(F.col("bookings") >= 2).orderBy(F.col("cost_per_booking").asc_nulls_last(), F.col("campaign_key")).limit(1)
    out.append(cheapest.select(finding("ads", "cheapest_campaign", F.lit("info"), F.col("campaign_key"), F.col("cost_per_booking")).alias("f")))
    wasted = actions.where((F.col("spend") > 0) & (F.col("bookings") == 0))
    out.append(
        wasted.agg(F.sum("spend").alias("s"), F.count("*").alias("n")).where(F.col("n") > 0).select(
            finding("ads", "wasted_spend", F.lit("warning"), F.lit("campaigns without bookings"), F.col("s")).alias("f")
        )
    )
    leak = actions.where((F.col("leads") >= 5) & (F.col("booking_rate") < 0.2))
    out.append(leak.select(finding("ads", "funnel_leak", F.lit("warning"), F.col("campaign_key"), F.col("booking_rate")).alias("f")))
    allf = out[0]
    for o in out[1:]:
        allf = allf.unionByName(o)
    flat = allf.select("f.*")
    ranked = flat.withColumn(
        "rank",
        F.row_number().over(W.partitionBy("section").orderBy(F.when(F.col("severity") == "warning", 0).otherwise(1), F.col("code"), F.col("subject"))).cast("int"),
    )
    return ranked.where((F.col("section") != "executive") | (F.col("rank") <= keep))


def run_insights(spark, root: str, window: Window = DEFAULTS.window, as_of: dt.datetime = DEFAULTS.as_of) -> DataFrame:
    return insights(Warehouse.open(spark, root), window, as_of)


# ---------------------------------------------------------------- uploaded reports


def compare_reports(files: DataFrame, index: bool = False) -> DataFrame:
    """Uploaded metric-by-period CSV reports in long numeric form.

    ``files`` has one row per report file: ``report`` and ``content`` (the
    whole text).  Header names are trimmed; ragged rows are padded or cut to
    the header width; ``$``, commas and ``%`` are removed before parsing and
    blank or unparseable cells are dropped.  With ``index`` each metric is
    scaled to 100 at its first kept value (unchanged when that is 0).
    """
    split_csv = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
    lines = files.select("report", F.posexplode(F.split(F.regexp_replace("content", "\r", ""), "\n")).alias("ln", "line")).where(
        F.length(F.trim("line")) > 0
    )
    cells = lines.select("report", "ln", F.transform(F.split("line", split_csv), lambda c: F.regexp_replace(F.trim(c), r'^"|"$', "")).alias("cells"))
    header = cells.groupBy("report").agg(F.min(F.struct("ln", "cells")).alias("h")).select("report", F.col("h.ln").alias("hln"), F.transform(F.col("h.cells"), lambda c: F.trim(c)).alias("header"))
    body = cells.join(header, "report").where(F.col("ln") > F.col("hln"))
    width = F.size("header")
    padded = body.select(
        "report",
        "header",
        F.slice(F.concat("cells", F.array_repeat(F.lit(None).cast("string"), width)), 1, width).alias("cells"),
    )
    long = padded.select(
        "report",
        F.col("cells")[0].alias("metric"),
        F.posexplode(F.arrays_zip(F.slice("header", 2, width), F.slice("cells", 2, width))).alias("pos", "z"),
    ).select("report", "metric", "pos", F.col("z")["0"].alias("period"), F.col("z")["1"].alias("raw"))
    value = F.regexp_replace(F.col("raw"), r"[$,%]", "").try_cast("double")
    kept = long.withColumn("value", value).where(F.col("value").isNotNull())
    if index:
        first = F.first("value").over(W.partitionBy("report", "metric").orderBy("pos").rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
        kept = kept.withColumn("value", F.when(first == 0, F.col("value")).otherwise(F.lit(100.0) * F.col("value") / first))
    return kept.select("report", "metric", "period", "value")


def read_report_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per report file under ``path``: file name and whole text.

    Uploaded reports are small single files, so each is read whole.
    """
    return spark.read.text(path, wholetext=True).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1).alias("report"), F.col("value").alias("content")
    )
