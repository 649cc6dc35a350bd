"""Funnels, journeys, stage timelines and dwell times.

Per-contact reach flags are single aggregations keyed by ``contact_id``
(``max`` of boolean conditions), so every funnel is one shuffle of already
reduced rows.  The stage timeline reduces each contact's observations to one
row per local day before any window runs, which bounds the as-of join by
days, not by message volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from growthlens import config
from growthlens.config import DEFAULTS, Window
from growthlens.functions import in_bounds, local_date, local_day_bounds, ratio, ts_lit
from growthlens.operators import asof_join, latest_per_key, window_periods
from growthlens.plans import attribution
from growthlens.plans.loads import staff_messages
from growthlens.plans.warehouse import Warehouse


def _in_window(d: Column, window: Window) -> Column:
    return d.between(F.lit(window.since), F.lit(window.until))


def _local_as_of(as_of: dt.datetime) -> Column:
    return local_date(ts_lit(as_of))


# ---------------------------------------------------------------- stage timeline


def stage_observations(wh: Warehouse) -> DataFrame:
    """Every observation of a contact's deal stage: ``contact_id, observed_at, stage``.

    Stage events at their time; for deals with events, the earliest non-NULL
    old stage at the deal's creation; for current deals with no events, the
    current stage at the last update.
    """
    ev = wh.stage_events
    opps = wh.opportunities_named.select("opportunity_id", "contact_id", "created_at", "updated_at", "stage_name")
    from_events = ev.select("contact_id", F.col("changed_at").alias("observed_at"), F.col("new_stage").alias("stage"))
    first_old = (
        ev.where(F.col("old_stage").isNotNull())
        .groupBy("opportunity_id")
        .agg(F.min(F.struct("changed_at", "event_id", "old_stage")).alias("f"))
        .select("opportunity_id", F.col("f.old_stage").alias("stage"))
        .join(opps, "opportunity_id")
        .select("contact_id", F.col("created_at").alias("observed_at"), "stage")
    )
    no_events = opps.join(ev.select("opportunity_id").distinct(), "opportunity_id", "left_anti").select(
        "contact_id", F.col("updated_at").alias("observed_at"), F.col("stage_name").alias("stage")
    )
    return (
        from_events.unionByName(first_old)
        .unionByName(no_events)
        .where(F.col("contact_id").isNotNull() & F.col("stage").isNotNull())
    )


def stage_timeline(wh: Warehouse) -> DataFrame:
    """Latest observed stage per contact and local day (ties: greatest stage name).

    A warehouse read from a store returns the timeline that the refresh stored.
    """
    return wh.table("stage_timeline", lambda: observed_timeline(wh))


def observed_timeline(wh: Warehouse, contacts: DataFrame | None = None) -> DataFrame:
    """The timeline from the observations themselves, of all contacts or only of those given."""
    obs = stage_observations(wh).withColumn("obs_date", local_date("observed_at"))
    if contacts is not None:
        obs = obs.join(contacts, "contact_id", "left_semi")
    return (
        obs.groupBy("contact_id", "obs_date")
        .agg(F.max(F.struct("observed_at", "stage")).alias("l"))
        .select("contact_id", "obs_date", F.col("l.stage").alias("stage"))
    )


def run_stage_timeline(spark, root: str) -> DataFrame:
    return stage_timeline(Warehouse.open(spark, root))


def stage_at_message(wh: Warehouse, timeline: DataFrame | None = None, window: Window | None = None) -> DataFrame:
    """For every staff message (of a window), the stage its contact was in on the message's local day."""
    sent = staff_messages(wh.messages).where(F.col("contact_id").isNotNull())
    if window is not None:
        sent = sent.where(in_bounds("date_added", local_day_bounds(window.since, window.until)))
    msgs = sent.select(
        "message_id", "contact_id", "user_id", "direction", local_date("date_added").alias("msg_date"), "date_added"
    )
    tl = timeline if timeline is not None else stage_timeline(wh)
    return asof_join(msgs, tl, ["contact_id"], "msg_date", "obs_date", ["stage"])


def run_stage_at_message(spark, root: str) -> DataFrame:
    return stage_at_message(Warehouse.open(spark, root)).select("message_id", "contact_id", "user_id", "msg_date", "stage")


# ---------------------------------------------------------------- milestone funnel


def milestone_funnel(wh: Warehouse, window: Window) -> DataFrame:
    """Cohort, pre-sales-and-open, booked, showed and converted contact counts."""
    periods = window_periods(wh.spark, window, with_prior=False)
    opps = wh.opportunities_named
    new_sales = opps.where(
        F.col("pipeline_name").startswith(config.SALES_PIPELINE_PREFIX) & _in_window(local_date("created_at"), window)
    ).select("contact_id")
    revived = attribution.lead_cohort(wh, periods).where("is_revived").select("contact_id")
    cohort = new_sales.unionByName(revived).where(F.col("contact_id").isNotNull()).distinct()
    pre = lambda c: F.coalesce(F.col(c).startswith("Pre Sales"), F.lit(False))
    ever_pre = (
        opps.where(pre("stage_name")).select("contact_id")
        .unionByName(wh.stage_events.where(pre("old_stage") | pre("new_stage")).select("contact_id"))
        .distinct()
        .withColumn("ever_presales", F.lit(True))
    )
    open_deal = opps.where(F.col("status") == "open").select("contact_id").distinct().withColumn("has_open", F.lit(True))
    booked = (
        wh.appointments.where(F.col("is_valid") & _in_window(local_date("date_added"), window))
        .groupBy("contact_id")
        .agg(F.max(F.col("canonical_outcome") == "show").alias("showed"))
        .withColumn("booked", F.lit(True))
    )
    conv = attribution.conversions(wh, periods).select("contact_id").distinct().withColumn("converted", F.lit(True))
    flags = (
        cohort.join(ever_pre, "contact_id", "left")
        .join(open_deal, "contact_id", "left")
        .join(booked, "contact_id", "left")
        .join(conv, "contact_id", "left")
    )
    t = lambda c: F.coalesce(F.col(c), F.lit(False))
    agg = flags.agg(
        F.count("*").alias("cohort"),
        F.count_if(t("ever_presales") & t("has_open")).alias("presales"),
        F.count_if(t("booked")).alias("booked"),
        F.count_if(t("booked") & t("showed")).alias("showed"),
        F.count_if(t("booked") & t("showed") & t("converted")).alias("converted"),
    )
    return agg.unpivot([], ["cohort", "presales", "booked", "showed", "converted"], "step", "contacts").select(
        "step", F.col("contacts").cast("bigint")
    )


def run_milestone_funnel(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return milestone_funnel(Warehouse.open(spark, root), window)


# ---------------------------------------------------------------- stage rank funnel


def stage_rank(stage_name: Column) -> Column:
    """Rank of a stage by lower-cased name prefix; other names rank last."""
    low = F.lower(F.coalesce(stage_name, F.lit("")))
    expr = None
    for prefix, rank in config.STAGE_RANK_PREFIXES:
        cond = low.startswith(prefix)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(config.STAGE_RANK_OTHER))


def stage_funnel(wh: Warehouse, window: Window, grain: str = "contact") -> DataFrame:
    """Units whose current stage rank is at least k, for k = 1..6."""
    o = wh.opportunities_named.where(
        _in_window(local_date("created_at"), window)
        & (F.coalesce(F.col("stage_name"), F.lit("")) != config.PARKING_STAGE)
    ).withColumn("rank", stage_rank(F.col("stage_name")))
    if grain == "contact":
        units = o.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(F.max("rank").alias("rank"))
    elif grain == "opportunity":
        units = o.select("opportunity_id", "rank")
    else:
        raise ValueError(f"unknown grain {grain!r}")
    ks = list(range(1, config.STAGE_RANK_OTHER + 1))
    agg = units.agg(*[F.count_if(F.col("rank") >= k).alias(str(k)) for k in ks])
    return agg.unpivot([], [str(k) for k in ks], "k", "reached").select(
        F.col("k").cast("int"), F.col("reached").cast("bigint")
    )


def run_stage_funnel(spark, root: str, window: Window = DEFAULTS.window, grain: str = "contact") -> DataFrame:
    return stage_funnel(Warehouse.open(spark, root), window, grain)


# ---------------------------------------------------------------- journeys


def contact_milestones(wh: Warehouse) -> DataFrame:
    """Per contact: first valid booking, first show and first positive payment (local dates)."""
    a = wh.appointments.where(F.col("contact_id").isNotNull())
    appt = a.groupBy("contact_id").agg(
        F.min(F.when(F.col("is_valid"), local_date("date_added"))).alias("first_booked"),
        F.min(F.when(F.col("canonical_outcome") == "show", local_date("start_time"))).alias("first_showed"),
    )
    pay = (
        wh.payments.where((F.col("status") == "succeeded") & (F.col("net") > 0) & F.col("contact_id").isNotNull())
        .groupBy("contact_id")
        .agg(F.min("local_date").alias("first_paid"))
    )
    return appt.join(pay, "contact_id", "full")


def lead_journey(wh: Warehouse, window: Window) -> DataFrame:
    """Days from each lead's lead date to its first booking, show and payment."""
    cohort = attribution.lead_cohort(wh, window_periods(wh.spark, window, with_prior=False))
    m = cohort.select("contact_id", "lead_date").join(contact_milestones(wh), "contact_id", "left")
    return m.select(
        "contact_id",
        "lead_date",
        F.datediff("first_booked", "lead_date").alias("days_to_booked"),
        F.datediff("first_showed", "lead_date").alias("days_to_showed"),
        F.datediff("first_paid", "lead_date").alias("days_to_paid"),
    )


def run_lead_journey(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return lead_journey(Warehouse.open(spark, root), window)


TRANSITIONS = (
    ("lead_to_booked", None, "days_to_booked"),
    ("booked_to_showed", "days_to_booked", "days_to_showed"),
    ("showed_to_paid", "days_to_showed", "days_to_paid"),
)


def journey_velocity(journeys: DataFrame) -> DataFrame:
    """Reach, conversion, mean and median days per milestone transition."""
    parts = []
    for name, src, dst in TRANSITIONS:
        src_days = F.lit(0) if src is None else F.col(src)
        reached_src = F.lit(True) if src is None else F.col(src).isNotNull()
        both = reached_src & F.col(dst).isNotNull()
        days = F.when(both, F.col(dst) - src_days)
        parts.append(
            journeys.agg(
                F.count_if(reached_src).alias("from_count"),
                F.count_if(both).alias("to_count"),
                F.avg(days).alias("mean_days"),
                F.median(days).alias("median_days"),
            ).select(F.lit(name).alias("transition"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "transition",
        F.col("from_count").cast("bigint"),
        F.col("to_count").cast("bigint"),
        ratio("to_count", "from_count").alias("conversion"),
        F.col("mean_days").cast("double"),
        F.col("median_days").cast("double"),
    )


def run_journey_velocity(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return journey_velocity(lead_journey(Warehouse.open(spark, root), window))


# ---------------------------------------------------------------- dwell


def stage_dwell(wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Days since last update of open deals per pipeline and stage."""
    o = wh.opportunities_named.where(F.col("status") == "open").withColumn(
        "days", F.datediff(_local_as_of(as_of), local_date("updated_at"))
    )
    return o.groupBy("pipeline_name", "stage_name").agg(
        F.count("*").alias("n"),
        F.avg("days").alias("mean_days"),
        F.median("days").cast("double").alias("median_days"),
        F.max("days").cast("int").alias("max_days"),
        F.count_if(F.col("days") > 30).alias("stuck"),
    )


def run_stage_dwell(spark, root: str, as_of: dt.datetime = DEFAULTS.as_of) -> DataFrame:
    return stage_dwell(Warehouse.open(spark, root), as_of)


def approx_dwell_quantiles(wh: Warehouse, as_of: dt.datetime, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th/90th/99th percentile of days since the last stage change.

    ``percentile_approx`` keeps a mergeable sketch per group (partial
    aggregation before the shuffle); its rank error is at most 1/accuracy of
    the group size.
    """
    o = wh.opportunities_named.where(F.col("status") == "open").withColumn(
        "days", F.datediff(_local_as_of(as_of), local_date(F.coalesce("last_stage_change_at", "created_at")))
    )
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return o.groupBy("pipeline_name", "stage_name").agg(F.count("*").alias("n"), q.alias("q")).select(
        "pipeline_name",
        "stage_name",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def run_approx_dwell_quantiles(spark, root: str, as_of: dt.datetime = DEFAULTS.as_of) -> DataFrame:
    return approx_dwell_quantiles(Warehouse.open(spark, root), as_of)


# ---------------------------------------------------------------- progress levels


def pipeline_thresholds(stages: DataFrame) -> DataFrame:
    """Per pipeline, the first position of each progress milestone."""
    name = F.col("stage_name")
    first = lambda cond: F.min(F.when(cond, F.col("stage_order")))
    return stages.groupBy("pipeline_id").agg(
        first(name.isin("COE Received", "Application Submitted")).alias("t6"),
        first(F.col("funnel_step") == "paid").alias("t5"),
        first(name == "Appointment Booked").alias("t4"),
        first(name.startswith("Pre Sales")).alias("t3"),
        first(name.isin("Busy Leads", "Qualifier")).alias("t2"),
    )


def deal_levels(wh: Warehouse) -> DataFrame:
    """Progress level 1..6 of each current deal within its own pipeline."""
    st = wh.stages.select("stage_id", F.col("pipeline_id").alias("_sp"), F.col("stage_order").alias("pos"))
    o = wh.opportunities.join(F.broadcast(st), (wh.opportunities["stage_id"] == st["stage_id"]) & (F.col("pipeline_id") == F.col("_sp")), "left").drop(st["stage_id"]).drop("_sp")
    o = o.join(F.broadcast(pipeline_thresholds(wh.stages)), "pipeline_id", "left")
    at = lambda t: F.coalesce(F.col("pos") >= F.col(t), F.lit(False))
    level = (
        F.when((F.col("status") == "won") | at("t6"), 6)
        .when(at("t5"), 5)
        .when(at("t4"), 4)
        .when(at("t3"), 3)
        .when(at("t2"), 2)
        .otherwise(1)
    )
    return o.withColumn("level", level)


def funnel_progress(wh: Warehouse, window: Window) -> DataFrame:
    """Contacts by highest progress level over deals created in the window, with status mix."""
    deals = deal_levels(wh).where(_in_window(local_date("created_at"), window) & F.col("contact_id").isNotNull())
    per_contact = deals.groupBy("contact_id").agg(
        F.max("level").alias("level"),
        F.count_if(F.col("status") == "open").alias("o"),
        F.count_if(F.col("status") == "won").alias("w"),
        F.count_if(F.col("status") == "lost").alias("l"),
    )
    agg = per_contact.groupBy("level").agg(
        F.count("*").alias("contacts"), F.sum("o").alias("open_deals"), F.sum("w").alias("won_deals"), F.sum("l").alias("lost_deals")
    )
    levels = wh.spark.range(1, 7).select(F.col("id").cast("int").alias("level"))
    return levels.join(agg, "level", "left").select(
        "level",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("contacts", "open_deals", "won_deals", "lost_deals")],
    )


def run_funnel_progress(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return funnel_progress(Warehouse.open(spark, root), window)


# ---------------------------------------------------------------- deal origin and entry cohort


def opportunity_origin(wh: Warehouse, window: Window) -> DataFrame:
    """Each current deal's starting pipeline and stage, and whether it entered its
    pipeline's first stage in the window."""
    ev = wh.stage_events
    first_ev = (
        ev.groupBy("opportunity_id")
        .agg(F.min(F.struct("changed_at", "event_id", "old_stage", "new_stage", "pipeline")).alias("f"))
        .select(
            "opportunity_id",
            F.coalesce(F.when(F.col("f.old_stage") != "", F.col("f.old_stage")), F.col("f.new_stage")).alias("ev_stage"),
            F.col("f.pipeline").alias("ev_pipeline"),
            F.lit(True).alias("has_events"),
        )
    )
    first_stage = wh.stages.where(F.col("stage_order") == 0).select("pipeline_id", F.col("stage_name").alias("first_stage"))
    o = wh.opportunities_named.join(first_ev, "opportunity_id", "left").join(F.broadcast(first_stage), "pipeline_id", "left")
    entered_by_event = (
        ev.where(_in_window(local_date("changed_at"), window))
        .join(o.select("opportunity_id", "first_stage"), "opportunity_id")
        .where(F.col("new_stage") == F.col("first_stage"))
        .select("opportunity_id")
        .distinct()
        .withColumn("ev_entered", F.lit(True))
    )
    has_ev = F.coalesce(F.col("has_events"), F.lit(False))
    origin_stage = F.when(has_ev, F.col("ev_stage")).otherwise(F.col("stage_name"))
    origin_pipeline = F.when(has_ev, F.col("ev_pipeline")).otherwise(F.col("pipeline_name"))
    created_entry = _in_window(local_date("created_at"), window) & (origin_stage == F.col("first_stage"))
    return o.join(entered_by_event, "opportunity_id", "left").select(
        "opportunity_id",
        "contact_id",
        origin_pipeline.alias("origin_pipeline"),
        origin_stage.alias("origin_stage"),
        (F.coalesce(F.col("ev_entered"), F.lit(False)) | F.coalesce(created_entry, F.lit(False))).alias("entered_in_window"),
        "pipeline_id",
        "pipeline_name",
    )


def run_opportunity_origin(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return opportunity_origin(Warehouse.open(spark, root), window).drop("pipeline_id", "pipeline_name")


def entry_cohort_funnel(wh: Warehouse, window: Window, pipeline: str = "L2C - Education") -> DataFrame:
    """Share of contacts entering a pipeline in the window that ever reached each stage."""
    origin = opportunity_origin(wh, window).where(F.col("pipeline_name") == pipeline)
    cohort = origin.where("entered_in_window").where(F.col("contact_id").isNotNull()).select("contact_id").distinct()
    deals = wh.opportunities_named.where(F.col("pipeline_name") == pipeline).select("opportunity_id", "contact_id", "stage_name")
    current = deals.select("contact_id", "stage_name")
    via_events = wh.stage_events.join(deals.select("opportunity_id", F.col("contact_id").alias("_c")), "opportunity_id").select(
        F.col("_c").alias("contact_id"), F.col("new_stage").alias("stage_name")
    )
    appt = wh.appointments.where(F.col("canonical_outcome").isin("show", "noshow")).select(
        "contact_id", F.when(F.col("canonical_outcome") == "show", F.lit("showed")).otherwise(F.lit("noshow")).alias("stage_name")
    )
    reached = (
        current.unionByName(via_events)
        .unionByName(appt)
        .join(cohort, "contact_id", "left_semi")
        .groupBy("stage_name")
        .agg(F.countDistinct("contact_id").alias("reached"))
    )
    stages = (
        wh.stages.where(F.col("pipeline_name") == pipeline)
        .select("stage_name")
        .unionByName(wh.spark.createDataFrame([("showed",), ("noshow",)], "stage_name string"))
        .distinct()
    )
    # The cohort size rides along as one extra row and reaches every stage
    # row through a window over this small per-stage aggregate.
    size_row = cohort.agg(F.count("*").alias("reached")).select(F.lit(None).cast("string").alias("stage_name"), "reached", F.lit(True).alias("_size"))
    rows = stages.join(reached, "stage_name", "left").withColumn("_size", F.lit(False)).unionByName(size_row)
    n = F.max(F.when(F.col("_size"), F.col("reached"))).over(W.partitionBy())
    return rows.withColumn("_n", n).where(~F.col("_size")).select(
        "stage_name",
        F.coalesce("reached", F.lit(0)).cast("bigint").alias("reached"),
        ratio(F.coalesce("reached", F.lit(0)), "_n").alias("share"),
    )


def run_entry_cohort_funnel(spark, root: str, window: Window = DEFAULTS.window, pipeline: str = "L2C - Education") -> DataFrame:
    return entry_cohort_funnel(Warehouse.open(spark, root), window, pipeline)


# ---------------------------------------------------------------- chained and cohort funnels

CHAIN_STEPS = ("lead", "qualified", "booked", "showed", "paid", "converted")


def chained_funnel(wh: Warehouse, window: Window, strict: bool = False) -> DataFrame:
    """One row per contact and step reached over six lead-to-client steps.

    Leads are contacts with a sales deal created in the window.  With
    ``strict`` every step requires the one before; otherwise the showed and
    converted steps are tested on their own.
    """
    periods = window_periods(wh.spark, window, with_prior=False)
    opps = wh.opportunities_named
    leads = opps.where(
        F.col("pipeline_name").startswith(config.SALES_PIPELINE_PREFIX) & _in_window(local_date("created_at"), window)
    ).where(F.col("contact_id").isNotNull()).select("contact_id").distinct()
    qualified_names = F.coalesce(F.col("stage_name"), F.lit(""))
    qual = opps.where(stage_rank(qualified_names) >= 2).select("contact_id").distinct().withColumn("q", F.lit(True))
    appts = wh.appointments.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(
        F.max("is_valid").alias("b"), F.max(F.col("canonical_outcome") == "show").alias("s")
    )
    pays = wh.payments.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(F.sum("net").alias("net_paid"))
    conv = attribution.conversions(wh, periods).select("contact_id").distinct().withColumn("c", F.lit(True))
    current = latest_per_key(
        opps.where(F.col("contact_id").isNotNull()), ["contact_id"], [F.col("updated_at").desc_nulls_last(), F.col("opportunity_id").desc()]
    ).select("contact_id", F.col("stage_name").alias("current_stage"))
    j = leads.join(qual, "contact_id", "left").join(appts, "contact_id", "left").join(pays, "contact_id", "left").join(conv, "contact_id", "left").join(current, "contact_id", "left")
    t = lambda c: F.coalesce(F.col(c), F.lit(False))
    s1 = F.lit(True)
    s2 = s1 & t("q")
    s3 = s2 & t("b")
    s4 = (s3 & t("s")) if strict else t("s")
    s5 = s4 & (F.coalesce(F.col("net_paid"), F.lit(0.0)) > 0)
    s6 = (s5 & t("c")) if strict else t("c")
    steps = F.array(*[F.struct(F.lit(i + 1).alias("step_no"), F.lit(n).alias("step"), f.alias("ok")) for i, (n, f) in enumerate(zip(CHAIN_STEPS, (s1, s2, s3, s4, s5, s6)))])
    return j.select(
        "contact_id", F.explode(F.filter(steps, lambda x: x["ok"])).alias("x"), F.coalesce("net_paid", F.lit(0.0)).alias("net_paid"), "current_stage"
    ).select("contact_id", "x.step_no", "x.step", "net_paid", "current_stage")


def run_chained_funnel(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return chained_funnel(Warehouse.open(spark, root), window)


def funnel_cohort(wh: Warehouse, window: Window, as_of: dt.datetime) -> DataFrame:
    """Per lead of the window: independent reach flags, source, owner, age and payments."""
    periods = window_periods(wh.spark, window, with_prior=False)
    detail = attribution.lead_detail(wh, periods, as_of)
    opps = wh.opportunities_named
    ever = opps.select("contact_id", F.col("stage_name").alias("s")).unionByName(
        wh.stage_events.select("contact_id", F.col("new_stage").alias("s"))
    )
    rank = stage_rank(F.col("s"))
    reach = ever.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(
        F.max(rank >= 2).alias("reached_presales"),
        F.max(rank >= 4).alias("reached_booking_link"),
        F.max(rank >= 5).alias("reached_consultation"),
    )
    appts = wh.appointments.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(
        F.max("is_valid").alias("reached_booked"), F.max(F.col("canonical_outcome") == "show").alias("reached_showed")
    )
    pays = wh.payments.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(F.sum("net").alias("net_paid"))
    conv = attribution.conversion_events(wh).select("contact_id").distinct().withColumn("reached_converted", F.lit(True))
    t = lambda c: F.coalesce(F.col(c), F.lit(False))
    return (
        detail.join(reach, "contact_id", "left")
        .join(appts, "contact_id", "left")
        .join(pays, "contact_id", "left")
        .join(conv, "contact_id", "left")
        .select(
            "contact_id",
            "refined_source",
            "owner_user_id",
            "pipeline",
            "lead_date",
            F.datediff(_local_as_of(as_of), F.col("lead_date")).alias("age_days"),
            *[t(c).alias(c) for c in ("reached_presales", "reached_booking_link", "reached_consultation", "reached_booked", "reached_showed", "reached_converted")],
            F.coalesce("net_paid", F.lit(0.0)).alias("net_paid"),
        )
    )


def pipeline_switch(wh: Warehouse, window: Window) -> DataFrame:
    """Distinct cohort contacts holding a deal in each pipeline.

    The cohort is everyone who filled any form in the window, and everyone whose
    deal is still a new lead of the education pipeline.
    """
    deals = wh.opportunities_named.where(F.length("contact_id") > 0)
    filled = wh.submissions.where(in_bounds("submitted_at", local_day_bounds(window.since, window.until)))
    new = deals.where((F.col("pipeline_name") == "L2C - Education") & (F.col("stage_name") == "New Lead"))
    cohort = filled.select("contact_id").unionByName(new.select("contact_id"))
    held = deals.where(F.col("pipeline_name").isNotNull()).join(cohort, "contact_id", "left_semi")
    return held.groupBy("pipeline_name").agg(F.countDistinct("contact_id").alias("contacts"))


def run_pipeline_switch(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return pipeline_switch(Warehouse.open(spark, root), window)


def run_funnel_cohort(spark, root: str, window: Window = DEFAULTS.window, as_of: dt.datetime = DEFAULTS.as_of) -> DataFrame:
    return funnel_cohort(Warehouse.open(spark, root), window, as_of)


# ---------------------------------------------------------------- stage matrix

MAIN_PIPELINES = ("L2C - Education", "L2C - VISA", "CLT - Onshore Admission", "CLT - Admissions Sub-Applications")


def furthest_stages(wh: Warehouse, window: Window, as_of: dt.datetime) -> DataFrame:
    """The furthest stage that each lead active in the window holds in each main pipeline.

    ``days_to_current`` runs from the deal's creation to its last update and
    ``days_in_stage`` from there to ``as_of``, in calendar days that may be negative.
    """
    known = wh.opportunities_named.where(F.col("stage_order").isNotNull() & F.col("pipeline_name").isin(*MAIN_PIPELINES))
    deal = F.struct("stage_order", "updated_at", "opportunity_id", "stage_name", "created_at")
    leads = attribution.active_in(wh, window).select("contact_id")
    furthest = known.join(leads, "contact_id", "left_semi").groupBy("contact_id", "pipeline_name").agg(F.max(deal).alias("d"))
    updated = F.to_date("d.updated_at")
    return furthest.select(
        "contact_id", "pipeline_name", "d.opportunity_id", "d.stage_name", F.col("d.stage_order").cast("int").alias("stage_order"),
        F.date_diff(updated, F.to_date("d.created_at")).alias("days_to_current"), F.date_diff(F.lit(as_of.date()), updated).alias("days_in_stage"),
    )


def run_furthest_stages(spark, root: str, window: Window = DEFAULTS.window, as_of: dt.datetime = DEFAULTS.as_of) -> DataFrame:
    return furthest_stages(Warehouse.open(spark, root), window, as_of)
