"""KPIs: daily KPI table, revenue, advertising cards, CRM cards, scorecards.

Every aggregate is a ``groupBy`` whose partial (map-side) phase runs before
the shuffle, so the exchanged data is one row per group and map task.  Daily
series are joined to a date spine built from ``sequence``, which is bounded
by the requested range, not by the data.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from growthlens import config
from growthlens.config import DEFAULTS, Window
from growthlens.functions import campaign_key, classify, in_bounds, local_date, ratio, ts_lit, utc_day_bounds
from growthlens.operators import assign_periods, calendar_buckets, compare_periods, date_spine, window_periods
from growthlens.plans import attribution
from growthlens.plans.warehouse import Warehouse

def prior_value(c: str) -> Column:
    """The prior-period value of a column, on every row of a (tag)-keyed frame.

    The frame has one row per period tag, so the unpartitioned window is tiny.
    """
    return F.first(F.when(F.col("tag") == "prior", F.col(c)), ignorenulls=True).over(W.partitionBy())


# ---------------------------------------------------------------- daily KPI table

DAILY_KPI_COLUMNS = (
    "date", "total_leads", "paid_leads", "organic_leads", "bookings", "shows", "no_shows", "initials_requested",
    "paid_count", "coe_voe", "new_opportunities", "won_opportunities", "pipeline_value_added", "won_value",
    "meta_spend", "ga4_sessions", "ga4_active_users", "gsc_clicks", "gsc_impressions", "cpl",
)


def recorded_days(wh: Warehouse, deals: bool = True) -> tuple[dt.date | None, dt.date | None]:
    """First and last UTC date of the contacts, appointments, ads and, with ``deals``, deals that the daily KPIs count."""
    facts = [(wh.contacts, "date_added"), (wh.appointments, "start_time"), (wh.ads, "date")]
    if deals:
        facts += [(wh.opportunities_named, "created_at"), (wh.opportunities_named, "updated_at")]
    days = [rows.agg(F.to_date(F.min(col)).alias("low"), F.to_date(F.max(col)).alias("high")) for rows, col in facts]
    return tuple(functools.reduce(DataFrame.unionByName, days).agg(F.min("low"), F.max("high")).first())


def daily_kpis(wh: Warehouse, since: dt.date, until: dt.date) -> DataFrame:
    """One zero-filled row per UTC date of since..until with the daily KPIs."""
    bounds = utc_day_bounds(since, until)
    d = lambda ts: F.to_date(F.col(ts)).alias("date")

    contacts = wh.contacts.where(in_bounds("date_added", bounds))
    paid = classify("source", config.CANONICAL_SOURCE_RULES, config.CANONICAL_SOURCE_DEFAULT) == "meta_paid"
    leads = contacts.groupBy(d("date_added")).agg(
        F.count("*").alias("total_leads"),
        F.count_if(paid).alias("paid_leads"),
    )
    appts = wh.appointments.where(in_bounds("start_time", bounds)).groupBy(d("start_time")).agg(
        F.count("*").alias("bookings"),
        F.count_if(F.col("canonical_outcome") == "show").alias("shows"),
        F.count_if(F.col("canonical_outcome") == "noshow").alias("no_shows"),
    )
    opps = wh.opportunities_named
    stage_counts = opps.where(in_bounds("updated_at", bounds)).groupBy(d("updated_at")).agg(
        F.count_if(F.col("funnel_step") == "initial_requested").alias("initials_requested"),
        F.count_if(F.col("funnel_step") == "paid").alias("paid_count"),
        F.count_if(F.col("funnel_step") == "coe_voe").alias("coe_voe"),
    )
    won = F.col("status") == "won"
    created = opps.where(in_bounds("created_at", bounds)).groupBy(d("created_at")).agg(
        F.count("*").alias("new_opportunities"),
        F.count_if(won).alias("won_opportunities"),
        F.sum("monetary_value").alias("pipeline_value_added"),
        F.sum(F.when(won, F.col("monetary_value")).otherwise(0.0)).alias("won_value"),
    )
    spend = (
        wh.ads.where(F.col("date").between(F.lit(since), F.lit(until)))
        .groupBy("date")
        .agg(F.sum("spend").cast("decimal(14,2)").alias("meta_spend"))
    )
    web = wh.web.where(F.col("date").between(F.lit(since), F.lit(until)))
    sessions = web.where(F.col("report") == "sessions").groupBy("date").agg(
        F.sum("sessions").alias("ga4_sessions"), F.sum("active_users").alias("ga4_active_users")
    )
    search = web.where((F.col("report") == "search") & (F.col("dimension_name") == "device")).groupBy("date").agg(
        F.sum("clicks").alias("gsc_clicks"), F.sum("impressions").alias("gsc_impressions")
    )
    spine = date_spine(wh.spark, since, until)
    out = spine
    for part in (leads, appts, stage_counts, created, spend, sessions, search):
        out = out.join(part, "date", "left")
    zero = {
        c: 0
        for c in DAILY_KPI_COLUMNS
        if c not in ("date", "meta_spend", "cpl", "pipeline_value_added", "won_value", "organic_leads")
    }
    out = out.fillna(zero).fillna({"pipeline_value_added": 0.0, "won_value": 0.0})
    out = out.withColumn("meta_spend", F.coalesce("meta_spend", F.lit(0).cast("decimal(14,2)")))
    out = out.withColumn("organic_leads", F.col("total_leads") - F.col("paid_leads"))
    out = out.withColumn(
        "cpl", F.when(F.col("total_leads") > 0, F.col("meta_spend").cast("double") / F.col("total_leads")).otherwise(0.0)
    )
    casts = {c: "bigint" for c in zero}
    casts.update({"organic_leads": "bigint", "pipeline_value_added": "double", "won_value": "double"})
    return out.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in DAILY_KPI_COLUMNS])


def run_daily_kpis(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return daily_kpis(Warehouse.open(spark, root), window.since, window.until)


def kpi_by_period(kpis: DataFrame, spark: SparkSession, since: dt.date, until: dt.date, grain: str) -> DataFrame:
    """Daily KPIs rolled up to clipped calendar periods, with a grand total row."""
    buckets = calendar_buckets(spark, since, until, grain)
    tagged = kpis.join(
        F.broadcast(buckets), (F.col("date") >= F.col("period_start")) & (F.col("date") <= F.col("period_end"))
    )
    sums = ("total_leads", "bookings", "shows", "no_shows")
    agg = tagged.rollup("period_start", "period_end").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in sums],
        F.sum("meta_spend").cast("decimal(16,2)").alias("meta_spend"),
        F.grouping_id().alias("_g"),
    )
    return agg.where(F.col("_g").isin(0, 3)).select(
        "period_start",
        "period_end",
        *sums,
        "meta_spend",
        ratio("meta_spend", "total_leads").alias("cpl"),
        ratio("shows", F.col("shows") + F.col("no_shows")).alias("show_rate"),
    )


def run_kpi_by_period(spark, root: str, window: Window = DEFAULTS.window, grain: str = "week_mon") -> DataFrame:
    kpis = daily_kpis(Warehouse.open(spark, root), window.since, window.until)
    return kpi_by_period(kpis, spark, window.since, window.until, grain)


KPI_COMPARISON_METRICS = ("total_leads", "paid_leads", "bookings", "shows", "meta_spend", "cpl", "show_rate")


def kpi_period_comparison(wh: Warehouse, window: Window) -> DataFrame:
    """Headline KPIs of a window beside its prior window."""
    prior = window.prior()
    kpis = daily_kpis(wh, prior.since, window.until)
    periods = window_periods(wh.spark, window)
    tagged = assign_periods(kpis, "date", periods)
    sums = tagged.groupBy("tag").agg(
        F.sum("total_leads").alias("total_leads"),
        F.sum("paid_leads").alias("paid_leads"),
        F.sum("bookings").alias("bookings"),
        F.sum("shows").alias("shows"),
        F.sum("no_shows").alias("no_shows"),
        F.sum("meta_spend").cast("double").alias("meta_spend"),
    )
    derived = sums.select(
        "tag",
        "total_leads",
        "paid_leads",
        "bookings",
        "shows",
        "meta_spend",
        ratio("meta_spend", "total_leads").alias("cpl"),
        ratio("shows", F.col("shows") + F.col("no_shows")).alias("show_rate"),
    )
    long = derived.unpivot(
        "tag", [F.col(m).cast("double").alias(m) for m in KPI_COMPARISON_METRICS], "metric", "value"
    )
    return compare_periods(long, ["metric"], rates=("cpl", "show_rate"), lower_is_better=("cpl", "meta_spend"))


def run_kpi_period_comparison(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return kpi_period_comparison(Warehouse.open(spark, root), window)


# ---------------------------------------------------------------- revenue


def succeeded_payments(wh: Warehouse) -> DataFrame:
    """Succeeded payments with exact decimal net and UTC date."""
    p = wh.payments.where(F.col("status") == "succeeded")
    net = F.col("amount").cast("decimal(12,2)") - F.col("amount_refunded").cast("decimal(12,2)")
    return p.withColumn("net_dec", net).withColumn("utc_date", F.to_date("created_at"))


def revenue_daily(wh: Warehouse, since: dt.date, until: dt.date) -> DataFrame:
    """Net revenue, payments and payers per UTC date."""
    p = succeeded_payments(wh).where(in_bounds("created_at", utc_day_bounds(since, until)))
    return p.groupBy(F.col("utc_date").alias("date")).agg(
        F.sum("net_dec").cast("decimal(14,2)").alias("net"),
        F.count("*").alias("n_payments"),
        F.countDistinct("contact_id").alias("payers"),
    )


def run_revenue_daily(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return revenue_daily(Warehouse.open(spark, root), window.since, window.until)


def revenue_by_service(wh: Warehouse, since: dt.date, until: dt.date) -> DataFrame:
    """Net revenue and payers by service line and city of known contacts.

    The pipeline of a payer's newest deal names the service; a payer without a
    deal has bought consultations only.
    """
    paid = succeeded_payments(wh).where(in_bounds("created_at", utc_day_bounds(since, until)))
    payers = paid.groupBy("contact_id").agg(F.sum("net_dec").alias("net"))
    deals = wh.opportunities_named.where(F.col("pipeline_name").isNotNull())
    newest = deals.groupBy("contact_id").agg(F.max(F.struct("created_at", "opportunity_id", "pipeline_name")).alias("deal"))
    name, city = F.col("deal.pipeline_name"), F.lower("city")
    service = (
        F.when(name.isNull(), F.lit("Paid consultations"))
        .when(name.contains("VISA") | name.contains("Onshore Admission"), F.lit("Visa applications"))
        .when(name.contains("Education") | name.contains("Admissions"), F.lit("Education placements"))
        .when(name.contains("Skill"), F.lit("Skill Migration"))
        .otherwise(F.lit("Other"))
    )
    place = (
        F.when(city.contains("melb") | city.contains("victoria"), F.lit("Melbourne"))
        .when(city.contains("sydney") | city.contains("wales"), F.lit("Sydney"))
        .otherwise(F.lit("Other AU"))
    )
    known = payers.join(wh.contacts.select("contact_id", "city"), "contact_id").join(newest, "contact_id", "left")
    return known.groupBy(service.alias("service"), place.alias("city")).agg(
        F.sum("net").cast("decimal(14,2)").alias("net"), F.count("*").alias("payers")
    )


def run_revenue_by_service(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return revenue_by_service(Warehouse.open(spark, root), window.since, window.until)


def revenue_by_source(wh: Warehouse, since: dt.date, until: dt.date) -> DataFrame:
    """Net revenue by the payer's latest lead source, with share of the window total."""
    p = succeeded_payments(wh).where(
        in_bounds("created_at", utc_day_bounds(since, until)) & F.col("contact_id").isNotNull()
    )
    src = attribution.latest_source(wh).select("contact_id", "latest_source")
    by = (
        p.join(src, "contact_id", "left")
        .withColumn("source", F.coalesce("latest_source", F.lit("Unknown")))
        .groupBy("source")
        .agg(F.sum("net_dec").cast("decimal(14,2)").alias("net"), F.countDistinct("contact_id").alias("payers"))
    )
    # One row per source: the total is a window over this small aggregate.
    total = F.sum("net").over(W.partitionBy())
    return by.select("source", "net", "payers", ratio("net", total).alias("share"))


def run_revenue_by_source(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return revenue_by_source(Warehouse.open(spark, root), window.since, window.until)


# ---------------------------------------------------------------- advertising


def ad_performance(ads: DataFrame, since: dt.date, until: dt.date, grain: str = "campaign", fx: float = 1.0) -> DataFrame:
    """Spend, delivery and lead results per campaign, date or account."""
    rows = ads.where(F.col("date").between(F.lit(since), F.lit(until)))
    key = {"campaign": F.col("campaign_id"), "date": F.col("date"), "account": F.col("account_id")}[grain]
    agg = rows.groupBy(key.cast("string").alias("grain_value")).agg(
        (F.sum("spend").cast("double") * F.lit(fx)).alias("spend"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("link_clicks").cast("bigint").alias("link_clicks"),
        F.sum("total_leads").cast("bigint").alias("results"),
        F.max(F.struct("date", "campaign_name")).alias("_latest"),
    )
    if grain == "campaign":
        agg = agg.where(F.col("impressions") > 0)
        name = F.col("_latest.campaign_name")
    else:
        name = F.lit(None).cast("string")
    return agg.select(
        "grain_value",
        name.alias("campaign_name"),
        "spend",
        "impressions",
        "clicks",
        "link_clicks",
        "results",
        ratio("clicks", "impressions").alias("ctr"),
        ratio("spend", "clicks").alias("cpc"),
        ratio("spend", "results").alias("cpl"),
    )


def run_ad_performance(spark, root: str, window: Window = DEFAULTS.window, grain: str = "campaign", fx: float = DEFAULTS.fx) -> DataFrame:
    return ad_performance(Warehouse.open(spark, root).ads, window.since, window.until, grain, fx)


def ad_cards(wh: Warehouse, window: Window, account_id: int | None = None) -> DataFrame:
    """Lead results and spend of lead campaigns, paid-social deals and costs, current and prior."""
    periods = window_periods(wh.spark, window)
    ads = wh.ads if account_id is None else wh.ads.where(F.col("account_id") == account_id)
    lead_obj = F.col("objective").isin(list(config.LEAD_OBJECTIVES))
    ad_sums = assign_periods(ads, "date", periods).groupBy("tag").agg(
        F.sum(F.when(lead_obj, F.col("total_leads"))).cast("bigint").alias("lead_results"),
        F.sum(F.when(lead_obj, F.col("spend"))).cast("decimal(14,2)").alias("lead_spend"),
        F.sum("spend").cast("decimal(14,2)").alias("total_spend"),
    )
    opps = wh.opportunities.where(F.col("canonical_source") == "meta_paid").select(local_date("created_at").alias("d"))
    opp_sums = assign_periods(opps, "d", periods).groupBy("tag").agg(F.count("*").alias("paid_social_opps"))
    tags = periods.select("tag")
    both = tags.join(ad_sums, "tag", "left").join(opp_sums, "tag", "left").select(
        "tag",
        F.coalesce("lead_results", F.lit(0)).cast("bigint").alias("lead_results"),
        F.coalesce("lead_spend", F.lit(0).cast("decimal(14,2)")).alias("lead_spend"),
        F.coalesce("total_spend", F.lit(0).cast("decimal(14,2)")).alias("total_spend"),
        F.coalesce("paid_social_opps", F.lit(0)).cast("bigint").alias("paid_social_opps"),
    )
    return both.withColumn("_prior_spend", prior_value("total_spend")).select(
        "tag",
        "lead_results",
        "lead_spend",
        "total_spend",
        "paid_social_opps",
        ratio("lead_spend", "lead_results").alias("cpl_main"),
        ratio("total_spend", "paid_social_opps").alias("cpl_secondary"),
        F.when(F.col("tag") == "current", ratio(F.col("total_spend") - F.col("_prior_spend"), "_prior_spend")).alias(
            "pct_change_spend"
        ),
    )


def run_ad_cards(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return ad_cards(Warehouse.open(spark, root), window)


def crm_cards(wh: Warehouse, window: Window, as_of: dt.datetime) -> DataFrame:
    """Deal-to-booking, show rate, conversions, visa bookings and deal value; current and prior (UTC dates)."""
    periods = window_periods(wh.spark, window)
    opps = wh.opportunities.select("opportunity_id", "contact_id", "monetary_value", F.to_date("created_at").alias("d"))
    appts = wh.appointments
    booked = assign_periods(
        appts.where(F.col("contact_id").isNotNull()).select("contact_id", F.to_date("date_added").alias("d")), "d", periods
    ).select("contact_id", "period_id").distinct()
    opp_p = assign_periods(opps, "d", periods)
    l2b = opp_p.join(booked, ["contact_id", "period_id"], "left_semi").groupBy("tag").agg(F.count("*").alias("lead_to_booking"))
    value = opp_p.groupBy("tag").agg(F.sum("monetary_value").alias("deal_value"))
    past = appts.where(F.col("start_time") < ts_lit(as_of)).select(
        "canonical_outcome", F.to_date("start_time").alias("d")
    )
    shows = assign_periods(past, "d", periods).groupBy("tag").agg(
        F.count_if(F.col("canonical_outcome") == "show").alias("_s"),
        F.count_if(F.col("canonical_outcome") == "noshow").alias("_n"),
    ).select("tag", ratio("_s", F.col("_s") + F.col("_n")).alias("show_rate"))
    conv = attribution.conversion_events(wh).where(F.col("conversion_type") == "COE")
    # The cards read conversion times as UTC dates.
    conv_utc = conv.select("contact_id", F.to_date("conversion_at").alias("conversion_date"))
    coes = assign_periods(conv_utc, "conversion_date", periods).groupBy("tag").agg(
        F.countDistinct("contact_id").alias("coes")
    )
    visa = assign_periods(
        appts.where(F.lower(F.coalesce("calendar_name", F.lit(""))).contains("visa")).select(F.to_date("date_added").alias("d")),
        "d",
        periods,
    ).groupBy("tag").agg(F.count("*").alias("voes"))
    out = periods.select("tag")
    for part in (l2b, shows, coes, visa, value):
        out = out.join(part, "tag", "left")
    out = out.select(
        "tag",
        F.coalesce("lead_to_booking", F.lit(0)).cast("bigint").alias("lead_to_booking"),
        "show_rate",
        F.coalesce("coes", F.lit(0)).cast("bigint").alias("coes"),
        F.coalesce("voes", F.lit(0)).cast("bigint").alias("voes"),
        F.coalesce("deal_value", F.lit(0.0)).alias("deal_value"),
    )
    cur = F.col("tag") == "current"
    return out.withColumn("_pl", prior_value("lead_to_booking")).withColumn("_pc", prior_value("coes")).select(
        "tag",
        "lead_to_booking",
        "show_rate",
        "coes",
        "voes",
        "deal_value",
        F.when(cur, ratio(F.col("lead_to_booking") - F.col("_pl"), "_pl")).alias("pct_change_lead_to_booking"),
        F.when(cur, ratio(F.col("coes") - F.col("_pc"), "_pc")).alias("pct_change_coes"),
    )


def run_crm_cards(spark, root: str, window: Window = DEFAULTS.window, as_of: dt.datetime = DEFAULTS.as_of) -> DataFrame:
    return crm_cards(Warehouse.open(spark, root), window, as_of)


# ---------------------------------------------------------------- CRM outcome breakdowns


def paid_campaign_contacts(wh: Warehouse, window: Window) -> DataFrame:
    """Contacts created in the window with a stored campaign and a paid-social source."""
    c = wh.contacts.where(
        local_date("date_added").between(F.lit(window.since), F.lit(window.until))
        & (F.length("attribution_campaign") > 0)
        & (classify("source", config.CANONICAL_SOURCE_RULES, config.CANONICAL_SOURCE_DEFAULT) == "meta_paid")
    )
    return c.select("contact_id", F.col("attribution_campaign").alias("campaign"))


def contact_appointment_stats(appts: DataFrame) -> DataFrame:
    """Per contact: valid appointments and whether any showed or no-showed."""
    return appts.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(
        F.count_if("is_valid").alias("valid_appts"),
        F.max(F.col("canonical_outcome") == "show").alias("any_show"),
        F.max(F.col("canonical_outcome") == "noshow").alias("any_noshow"),
    )


def contact_net(payments: DataFrame) -> DataFrame:
    """Per contact: summed net of all its payments."""
    return payments.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(F.sum("net").alias("net"))


def campaign_outcomes(wh: Warehouse, window: Window) -> DataFrame:
    """Paid-social contacts by stored campaign: leads, bookings, shows, payers, amount."""
    cohort = paid_campaign_contacts(wh, window)
    joined = (
        cohort.join(contact_appointment_stats(wh.appointments), "contact_id", "left")
        .join(contact_net(wh.payments), "contact_id", "left")
    )
    payer = F.coalesce(F.col("net"), F.lit(0.0)) > 0
    return joined.groupBy("campaign").agg(
        F.count("*").alias("leads"),
        F.count_if(F.coalesce(F.col("valid_appts"), F.lit(0)) > 0).alias("booked"),
        F.count_if(F.coalesce("any_show", F.lit(False))).alias("showed"),
        F.count_if(F.coalesce("any_noshow", F.lit(False))).alias("no_show"),
        F.coalesce(F.sum("valid_appts"), F.lit(0)).cast("bigint").alias("appointments"),
        F.count_if(payer).alias("payers"),
        F.coalesce(F.sum(F.when(payer, F.col("net"))), F.lit(0.0)).alias("amount"),
    )


def run_campaign_outcomes(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return campaign_outcomes(Warehouse.open(spark, root), window)


BREAKDOWN_DIMENSIONS = (
    "canonical_source", "source", "first_attribution_source", "latest_attribution_source",
    "first_attribution_medium", "pipeline_name", "status",
)


def opportunity_breakdown(wh: Warehouse, window: Window, dimension: str = "canonical_source", social_only: bool = False) -> DataFrame:
    """Deals created in the window counted by one dimension."""
    if dimension not in BREAKDOWN_DIMENSIONS:
        raise ValueError(f"unknown dimension {dimension!r}")
    o = wh.opportunities_named.where(local_date("created_at").between(F.lit(window.since), F.lit(window.until)))
    if social_only:
        o = o.where(F.col("canonical_source") == "meta_paid")
    if dimension.startswith(("first_", "latest_")):
        c = wh.contacts.select("contact_id", dimension)
        o = o.drop(dimension) if dimension in o.columns else o
        o = o.join(c, "contact_id", "left")
    value = F.when(F.col(dimension) != "", F.col(dimension))
    return o.groupBy(value.alias("value")).agg(
        F.countDistinct("opportunity_id").alias("n_opportunities"),
        F.countDistinct("contact_id").alias("n_contacts"),
    )


def run_opportunity_breakdown(spark, root: str, window: Window = DEFAULTS.window, dimension: str = "canonical_source", social_only: bool = False) -> DataFrame:
    return opportunity_breakdown(Warehouse.open(spark, root), window, dimension, social_only)


def office_of(calendar_name: Column) -> Column:
    """Office of a calendar by its name."""
    return classify(calendar_name, config.OFFICE_RULES, config.OFFICE_DEFAULT)


def outcomes_by_office(wh: Warehouse, window: Window) -> DataFrame:
    """Converted contacts and booked contacts per office."""
    periods = window_periods(wh.spark, window, with_prior=False)
    conv = attribution.conversions(wh, periods).where(F.col("conversion_type") == "COE").select("contact_id").distinct()
    latest_appt = (
        wh.appointments.where(F.col("contact_id").isNotNull())
        .groupBy("contact_id")
        .agg(F.max(F.struct("start_time", "appointment_id", "calendar_name")).alias("l"))
        .select("contact_id", F.col("l.calendar_name").alias("cal"))
    )
    regions = attribution.segment_region(wh.contacts).select("contact_id", "region")
    converted = (
        conv.join(latest_appt, "contact_id", "left")
        .join(regions, "contact_id", "left")
        .select("contact_id", F.when(F.col("cal").isNotNull(), office_of(F.col("cal"))).otherwise(F.col("region")).alias("office"))
        .groupBy("office")
        .agg(F.countDistinct("contact_id").alias("contacts"))
        .select(F.lit("converted").alias("measure"), "office", "contacts")
    )
    booked = (
        wh.appointments.where(
            F.col("is_valid")
            & F.col("contact_id").isNotNull()
            & local_date("date_added").between(F.lit(window.since), F.lit(window.until))
        )
        .select("contact_id", office_of(F.col("calendar_name")).alias("office"))
        .groupBy("office")
        .agg(F.countDistinct("contact_id").alias("contacts"))
        .select(F.lit("booked").alias("measure"), "office", "contacts")
    )
    return converted.unionByName(booked)


def run_outcomes_by_office(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return outcomes_by_office(Warehouse.open(spark, root), window)


# ---------------------------------------------------------------- headline leads and scorecards


def qualified_leads(detail: DataFrame, accounts: DataFrame) -> DataFrame:
    """Headline leads: created or revived, with email, not No Activity or Queries;
    Paid Social only when its campaign maps to an ad account.

    ``accounts`` is the campaign-to-account map (one row per campaign key).
    Adds ``account_id`` and ``owner_user_id`` (primary deal's owner, else the
    contact's).
    """
    keyed = detail.withColumn("campaign_key", campaign_key("campaign"))
    with_acct = keyed.join(accounts.select("campaign_key", "account_id"), "campaign_key", "left")
    return with_acct.where(
        (F.col("is_created") | F.col("is_revived"))
        & (F.length(F.coalesce("email", F.lit(""))) > 0)
        & ~F.col("refined_source").isin("No Activity", "Queries")
        & ((F.col("refined_source") != "Paid Social") | F.col("account_id").isNotNull())
    )


def query_leads(detail: DataFrame) -> DataFrame:
    """Leads classified as Queries, counted apart from headline leads."""
    return detail.where((F.col("is_created") | F.col("is_revived")) & (F.col("refined_source") == "Queries"))


def run_qualified_leads(spark, root: str, window: Window = DEFAULTS.window, as_of: dt.datetime = DEFAULTS.as_of) -> DataFrame:
    wh = Warehouse.open(spark, root)
    periods = window_periods(spark, window, with_prior=False)
    detail = attribution.lead_detail(wh, periods, as_of)
    return qualified_leads(detail, attribution.campaign_accounts(wh.feeds["ad_insights"]))


def executive_scorecard(wh: Warehouse, window: Window, as_of: dt.datetime, fx: float = 1.0) -> DataFrame:
    """Scorecard per period tag: leads, queries, bookings, shows, conversions,
    spend, revenue, rates and costs, plus the four-step funnel counts."""
    periods = window_periods(wh.spark, window)
    detail = attribution.lead_detail(wh, periods, as_of)
    accounts = attribution.campaign_accounts(wh.feeds["ad_insights"])
    q = qualified_leads(detail, accounts)
    conv = attribution.conversions(wh, periods).select("tag", "contact_id").distinct()
    lead_agg = q.join(conv.withColumn("converted", F.lit(True)), ["tag", "contact_id"], "left").groupBy("tag").agg(
        F.count("*").alias("leads"),
        F.count_if(F.col("refined_source") == "Paid Social").alias("paid_leads"),
        F.sum("appt_booked").alias("booked"),
        F.sum("appt_showed").alias("showed"),
        F.count_if(F.coalesce("converted", F.lit(False))).alias("converted_leads"),
    )
    queries = query_leads(detail).groupBy("tag").agg(F.count("*").alias("queries"))
    conversions = conv.groupBy("tag").agg(F.count("*").alias("conversions"))
    spend = assign_periods(wh.ads, "date", periods).groupBy("tag").agg((F.sum("spend").cast("double") * fx).alias("spend"))
    rev = assign_periods(succeeded_payments(wh), "local_date", periods).groupBy("tag").agg(
        F.sum("net_dec").cast("decimal(14,2)").alias("revenue")
    )
    out = periods.select("tag", "since", "until")
    for part in (lead_agg, queries, conversions, spend, rev):
        out = out.join(part, "tag", "left")
    out = out.fillna(0, subset=["leads", "paid_leads", "booked", "showed", "converted_leads", "queries", "conversions"]).fillna(
        0.0, subset=["spend"]
    )
    return out.select(
        "tag",
        "since",
        "until",
        F.col("leads").cast("bigint"),
        F.col("paid_leads").cast("bigint"),
        F.col("queries").cast("bigint"),
        F.col("booked").cast("bigint"),
        F.col("showed").cast("bigint"),
        F.col("conversions").cast("bigint"),
        F.col("converted_leads").cast("bigint"),
        "spend",
        F.coalesce("revenue", F.lit(0).cast("decimal(14,2)")).alias("revenue"),
        ratio("booked", "leads").alias("booking_rate"),
        ratio("showed", "booked").alias("show_rate"),
        ratio("converted_leads", "showed").alias("conversion_rate"),
        ratio("spend", "paid_leads").alias("cost_per_paid_lead"),
        ratio("spend", "leads").alias("blended_cost_per_lead"),
        ratio("spend", "booked").alias("cost_per_appointment"),
    )


def run_executive_scorecard(spark, root: str, window: Window = DEFAULTS.window, as_of: dt.datetime = DEFAULTS.as_of) -> DataFrame:
    return executive_scorecard(Warehouse.open(spark, root), window, as_of)


def display_group(source: Column) -> Column:
    """Display group of a refined source."""
    expr = None
    for src, group in config.DISPLAY_GROUPS:
        expr = F.when(source == src, F.lit(group)) if expr is None else expr.when(source == src, F.lit(group))
    return expr.otherwise(F.lit(config.DISPLAY_GROUP_OTHER))


SUMMARY_KEYS = {
    "group": lambda: display_group(F.col("refined_source")),
    "source": lambda: F.col("refined_source"),
    "platform": lambda: F.col("social_platform"),
    "channel": lambda: F.col("dm_channel"),
}


def source_summary(leads: DataFrame, conv: DataFrame, by: str = "group") -> DataFrame:
    """Per source key: leads, deals, booked, showed, upcoming, lost, conversions,
    rates, share of leads, and the prior period's rates.

    ``leads`` are qualified leads of both periods (with ``tag``); ``conv`` the
    conversions of both periods.
    """
    key = SUMMARY_KEYS[by]()
    c = conv.select("tag", "contact_id").distinct().withColumn("converted", F.lit(True))
    per = leads.join(c, ["tag", "contact_id"], "left").groupBy("tag", key.alias("key")).agg(
        F.count("*").alias("leads"),
        F.count_if(F.col("pipeline").isNotNull()).alias("with_deal"),
        F.sum("appt_booked").cast("bigint").alias("booked"),
        F.sum("appt_showed").cast("bigint").alias("showed"),
        F.sum("appt_upcoming").cast("bigint").alias("upcoming"),
        F.count_if(F.col("status") == "lost").alias("lost"),
        F.count_if(F.coalesce("converted", F.lit(False))).alias("conversions"),
    )
    rates = per.select(
        "*",
        ratio("booked", "leads").alias("booking_rate"),
        ratio("showed", "booked").alias("show_rate"),
        ratio("conversions", "showed").alias("conversion_rate"),
        ratio("leads", F.sum("leads").over(W.partitionBy("tag"))).alias("share"),
    )
    cur = rates.where(F.col("tag") == "current").drop("tag")
    prior = rates.where(F.col("tag") == "prior").select(
        "key", F.col("booking_rate").alias("prior_booking_rate"), F.col("show_rate").alias("prior_show_rate")
    )
    return cur.join(prior, "key", "left")


def run_source_summary(spark, root: str, window: Window = DEFAULTS.window, as_of: dt.datetime = DEFAULTS.as_of, by: str = "group") -> DataFrame:
    wh = Warehouse.open(spark, root)
    periods = window_periods(spark, window)
    detail = attribution.lead_detail(wh, periods, as_of)
    q = qualified_leads(detail, attribution.campaign_accounts(wh.feeds["ad_insights"]))
    return source_summary(q, attribution.conversions(wh, periods), by)


# ---------------------------------------------------------------- lead breakdowns


def lead_breakdown(wh: Warehouse, detail: DataFrame, by: str = "source", grain: str = "lead") -> DataFrame:
    """Leads by source or counsellor, at lead or deal grain, with status mix.

    ``detail`` is one period of lead detail.  The counsellor of a lead is the
    counsellor of its chosen appointment's calendar; a lead in a booking
    stage with no calendar goes to its deal owner.
    """
    leads = detail.where((F.col("is_created") | F.col("is_revived")) & (F.col("refined_source") != "No Activity"))
    if by == "source":
        keyed = leads.withColumn("key", F.col("refined_source"))
    elif by == "counsellor":
        cal = F.broadcast(wh.calendars.select("calendar_id", F.col("counsellor_user_id").alias("_cu")))
        booking_stage = F.lower(F.coalesce(F.col("stage"), F.lit(""))).contains("book")
        keyed = leads.join(cal, "calendar_id", "left").withColumn(
            "key",
            F.coalesce(F.col("_cu"), F.when(booking_stage, F.col("owner_user_id")), F.lit("Unassigned")),
        )
    else:
        raise ValueError(f"unknown breakdown {by!r}")
    if grain == "lead":
        agg = keyed.groupBy("key").agg(
            F.countDistinct("contact_id").alias("contacts"),
            F.sum("n_opps").cast("bigint").alias("deals"),
            F.count_if(F.col("status") == "lost").alias("lost"),
            F.sum("appt_booked").cast("bigint").alias("booked"),
            F.sum("appt_showed").cast("bigint").alias("showed"),
            F.count_if(F.col("status") == "open").alias("open"),
            F.count_if(F.col("status") == "won").alias("won"),
            F.count_if(F.col("pipeline").isNull()).alias("no_deal"),
        )
    elif grain == "deal":
        deals = wh.opportunities.select("contact_id", "opportunity_id", F.col("status").alias("deal_status"))
        d = keyed.select("key", "contact_id", "appt_booked", "appt_showed").join(deals, "contact_id", "left")
        agg = d.groupBy("key").agg(
            F.countDistinct("contact_id").alias("contacts"),
            F.countDistinct("opportunity_id").alias("deals"),
            F.countDistinct(F.when(F.col("deal_status") == "lost", F.col("opportunity_id"))).alias("lost"),
            F.countDistinct(F.when(F.col("appt_booked") == 1, F.col("contact_id"))).alias("booked"),
            F.countDistinct(F.when(F.col("appt_showed") == 1, F.col("contact_id"))).alias("showed"),
            F.countDistinct(F.when(F.col("deal_status") == "open", F.col("opportunity_id"))).alias("open"),
            F.countDistinct(F.when(F.col("deal_status") == "won", F.col("opportunity_id"))).alias("won"),
            F.countDistinct(F.when(F.col("opportunity_id").isNull(), F.col("contact_id"))).alias("no_deal"),
        )
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return agg.select(
        "key",
        "contacts",
        "deals",
        F.greatest(F.col("deals") - F.col("contacts") + F.col("no_deal"), F.lit(0)).cast("bigint").alias("duplicate_deals"),
        "lost",
        "booked",
        "showed",
        ratio("contacts", F.sum("contacts").over(W.partitionBy())).alias("share"),
        "open",
        "won",
        "no_deal",
    )


def run_lead_breakdown(spark, root: str, window: Window = DEFAULTS.window, as_of: dt.datetime = DEFAULTS.as_of, by: str = "source", grain: str = "lead") -> DataFrame:
    wh = Warehouse.open(spark, root)
    detail = attribution.lead_detail(wh, window_periods(spark, window, with_prior=False), as_of)
    return lead_breakdown(wh, detail, by, grain)


# ---------------------------------------------------------------- campaign economics


def campaign_status(status: Column) -> Column:
    """Active, Inactive or Other from an ad platform's effective status."""
    s = F.upper(F.coalesce(status, F.lit("")))
    return F.when(s == "ACTIVE", F.lit("Active")).when(s.isin("PAUSED", "ARCHIVED", "DELETED", "CAMPAIGN_PAUSED"), F.lit("Inactive")).otherwise(F.lit("Other"))


def campaign_economics(wh: Warehouse, window: Window, as_of: dt.datetime, fx: float = 1.0) -> DataFrame:
    """Spend outer-joined to paid leads per campaign key, with unit costs and rates."""
    ads = wh.ads.where(F.col("date").between(F.lit(window.since), F.lit(window.until))).withColumn(
        "campaign_key", campaign_key("campaign_name")
    ).where(F.col("campaign_key").isNotNull())
    spend = ads.groupBy("campaign_key").agg(
        (F.sum("spend").cast("double") * fx).alias("spend"),
        F.sum("impressions").alias("impressions"),
        F.sum("link_clicks").alias("link_clicks"),
        F.max(F.struct("date", "effective_status", "campaign_name")).alias("_l"),
    )
    detail = attribution.lead_detail(wh, window_periods(wh.spark, window, with_prior=False), as_of)
    paid = qualified_leads(detail, attribution.campaign_accounts(wh.feeds["ad_insights"])).where(
        F.col("refined_source") == "Paid Social"
    )
    leads = paid.where(F.col("campaign_key").isNotNull()).groupBy("campaign_key").agg(
        F.count("*").alias("leads"),
        F.sum("appt_booked").alias("booked"),
        F.sum("appt_showed").alias("showed"),
        F.avg(F.when(F.col("appt_booked") == 1, F.greatest(F.datediff("appt_booked_date", "lead_date"), F.lit(0)))).alias("mean_days_to_book"),
    )
    j = spend.join(leads, "campaign_key", "full")
    return j.select(
        "campaign_key",
        F.col("_l.campaign_name").alias("campaign_name"),
        campaign_status(F.col("_l.effective_status")).alias("status"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("link_clicks", F.lit(0)).cast("bigint").alias("link_clicks"),
        F.coalesce("leads", F.lit(0)).cast("bigint").alias("leads"),
        F.coalesce("booked", F.lit(0)).cast("bigint").alias("booked"),
        F.coalesce("showed", F.lit(0)).cast("bigint").alias("showed"),
        ratio("spend", "leads").alias("cost_per_lead"),
        ratio("spend", "booked").alias("cost_per_appointment"),
        ratio("spend", "link_clicks").alias("cost_per_link_click"),
        (ratio("spend", "impressions") * 1000).alias("cpm"),
        ratio("booked", "leads").alias("booking_rate"),
        ratio("showed", "booked").alias("show_rate"),
        "mean_days_to_book",
    )


def run_campaign_economics(spark, root: str, window: Window = DEFAULTS.window, as_of: dt.datetime = DEFAULTS.as_of, fx: float = DEFAULTS.fx) -> DataFrame:
    return campaign_economics(Warehouse.open(spark, root), window, as_of, fx)
