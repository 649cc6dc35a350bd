"""Lead cohorts, source attribution and conversions.

Window-free per-contact features (latest submission, best conversation,
primary deal, payments) are computed once with one aggregation each, keyed
by ``contact_id``; only the cohort and the appointment choice depend on the
window.  Several windows are evaluated in one plan through a small periods
frame ``(period_id, tag, since, until)`` that is broadcast into range joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens import config
from growthlens.config import DEFAULTS, Window
from growthlens.functions import blank_to_null, campaign_key, classify, first_nonempty, in_bounds, local_date, local_day_bounds, ts_lit
from growthlens.functions.columns import url_param
from growthlens.operators import assign_periods, latest_per_key, window_periods
from growthlens.plans.loads import counted_submission
from growthlens.plans.lead_source import choose_source, with_evidence
from growthlens.plans.warehouse import Warehouse

# ---------------------------------------------------------------- regions


def _city_tests(lowered: Column, tests) -> Column:
    cond = F.lit(False)
    for kind, text in tests:
        cond = cond | (lowered.contains(text) if kind == "contains" else lowered == text)
    return cond


def region_of(city: Column | str) -> Column:
    """Melbourne or Sydney when exactly one region's pattern matches the city;
    Others when both or neither match; Unidentified when the city is blank."""
    c = F.col(city) if isinstance(city, str) else city
    lowered = F.lower(F.trim(c))
    mel = _city_tests(lowered, config.REGION_MELBOURNE)
    syd = _city_tests(lowered, config.REGION_SYDNEY)
    return (
        F.when(c.isNull() | (lowered == ""), F.lit("Unidentified"))
        .when(mel & ~syd, F.lit("Melbourne"))
        .when(syd & ~mel, F.lit("Sydney"))
        .otherwise(F.lit("Others"))
    )


def segment_region(contacts: DataFrame) -> DataFrame:
    """Region of every current contact from its city text."""
    return contacts.select("contact_id", "city", region_of("city").alias("region"))


def run_segment_region(spark, root: str) -> DataFrame:
    return segment_region(Warehouse.open(spark, root).contacts)


# ---------------------------------------------------------------- URL parameters


def decode_campaign(text: Column) -> Column:
    """Campaign text with the common percent-escapes and '+' decoded."""
    out = text
    for code, char in (("%7C", "|"), ("%2F", "/"), ("%2B", "+"), ("%20", " ")):
        out = F.replace(out, F.lit(code), F.lit(char))
    return F.replace(out, F.lit("+"), F.lit(" "))


# ---------------------------------------------------------------- cohort


def people_only(contacts: DataFrame) -> DataFrame:
    """Contacts less the chat platforms' collecting contacts, which have exactly those names."""
    return contacts.where(~F.coalesce("contact_name", F.lit("")).isin(list(config.BOT_CONTACT_NAMES)))


def latest_counted_submission(subs: DataFrame) -> DataFrame:
    """Each contact's latest counted submission (surveys and named non-internal forms).

    Ties on time go to the greatest submission id.
    """
    counted = subs.where(F.col("contact_id").isNotNull() & counted_submission())
    return latest_per_key(
        counted, ["contact_id"], [F.col("submitted_at").desc_nulls_last(), F.col("submission_id").desc()]
    )


SUBMISSION_FIELDS = ("submitted_at", "submission_id", "kind", "event_source", "campaign", "utm_content", "session_source", "page_url", "referrer", "display_name")
APPOINTMENT_FIELDS = ("date_added", "appointment_id", "calendar_id", "calendar_name", "appointment_status", "canonical_outcome", "title", "start_time")


def submission_facts(subs: DataFrame) -> DataFrame:
    """Per contact, in one aggregation: the latest submission and the latest
    counted submission (surveys and named non-internal forms).

    ``max`` of a struct led by (submitted_at, submission_id) picks the latest
    row, ties to the greatest id; it aggregates partially before the shuffle.
    """
    s = subs.where(F.col("contact_id").isNotNull())
    payload = F.struct(*[F.col(c) for c in SUBMISSION_FIELDS])
    return s.groupBy("contact_id").agg(
        F.max(payload).alias("sub_any"),
        F.max(F.when(counted_submission(), payload)).alias("sub_counted"),
    )


def valid_appointments(appts: DataFrame) -> DataFrame:
    return appts.where(F.col("is_valid") & F.col("contact_id").isNotNull()).select(
        "contact_id", F.struct(*[F.col(c) for c in APPOINTMENT_FIELDS]).alias("a"), local_date("date_added").alias("book_date")
    )


def bookings_in_periods(appts: DataFrame, periods: DataFrame) -> DataFrame:
    """Per contact and period: first valid booking date and the latest valid booking."""
    p = periods.select("period_id", "since", "until")
    return (
        assign_periods(valid_appointments(appts), "book_date", p)
        .groupBy("contact_id", "period_id")
        .agg(F.min("book_date").alias("first_booking"), F.max("a").alias("a_in"))
    )


def _cohort(contacts: DataFrame, subs_facts: DataFrame, booked: DataFrame, periods: DataFrame) -> DataFrame:
    base = people_only(contacts).select("contact_id", local_date("date_added").alias("created_date"))
    last_sub = subs_facts.where(F.col("sub_counted").isNotNull()).select(
        "contact_id", local_date(F.col("sub_counted.submitted_at")).alias("sub_date")
    )
    p = periods.select("period_id", "tag", "since", "until")
    created_in = assign_periods(base, "created_date", p).select("contact_id", "period_id")
    sub_in = assign_periods(last_sub, "sub_date", p).select("contact_id", "period_id")
    booked_in = booked.select("contact_id", "period_id")
    hits = created_in.unionByName(sub_in).unionByName(booked_in).distinct()
    joined = (
        hits.join(base, "contact_id")
        .join(last_sub, "contact_id", "left")
        .join(booked.select("contact_id", "period_id", "first_booking"), ["contact_id", "period_id"], "left")
        .join(F.broadcast(p), "period_id")
    )
    in_win = lambda c: (F.col(c) >= F.col("since")) & (F.col(c) <= F.col("until"))
    is_created = F.coalesce(in_win("created_date"), F.lit(False))
    sub_in_win = F.coalesce(in_win("sub_date"), F.lit(False))
    is_revived = sub_in_win & (F.col("created_date") < F.col("since"))
    return joined.select(
        "period_id",
        "tag",
        "since",
        "until",
        "contact_id",
        F.when(is_created, F.col("created_date"))
        .when(sub_in_win, F.col("sub_date"))
        .otherwise(F.col("first_booking"))
        .alias("lead_date"),
        "created_date",
        is_created.alias("is_created"),
        is_revived.alias("is_revived"),
        F.col("first_booking").isNotNull().alias("booked_in_range"),
    )


def lead_cohort(wh: Warehouse, periods: DataFrame) -> DataFrame:
    """Contacts that count as leads in each period.

    In the cohort: created in the period, or the all-time latest counted
    submission is in it, or a valid appointment was booked in it; ``lead_date``
    is the date of the first of these that holds.  Returns
    ``period_id, tag, since, until, contact_id, lead_date, created_date,
    is_created, is_revived, booked_in_range``.
    """
    return _cohort(wh.contacts, submission_facts(wh.submissions), bookings_in_periods(wh.appointments, periods), periods)


LEAD_COHORT_COLUMNS = ("contact_id", "lead_date", "is_created", "is_revived", "booked_in_range")


def run_lead_cohort(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    wh = Warehouse.open(spark, root)
    return lead_cohort(wh, window_periods(spark, window, with_prior=False)).select(*LEAD_COHORT_COLUMNS)


def active_in(wh: Warehouse, window: Window) -> DataFrame:
    """Current contacts created in the window, or whose latest submission of any kind falls in it."""
    bounds = local_day_bounds(window.since, window.until)
    latest = wh.submissions.where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(F.max("submitted_at").alias("last_fill"))
    return wh.contacts.join(latest, "contact_id", "left").where(in_bounds("date_added", bounds) | F.coalesce(in_bounds("last_fill", bounds), F.lit(False)))


# ---------------------------------------------------------------- latest source


def latest_submission(subs: DataFrame, kind: str | None = None) -> DataFrame:
    """Latest submission per contact (greatest time, then submission id)."""
    s = subs.where(F.col("contact_id").isNotNull())
    if kind:
        s = s.where(F.col("kind") == kind)
    return latest_per_key(s, ["contact_id"], [F.col("submitted_at").desc_nulls_last(), F.col("submission_id").desc()])


def latest_booked_appointment(appts: DataFrame) -> DataFrame:
    """Latest-booked appointment per contact (greatest date_added, then id)."""
    a = appts.where(F.col("contact_id").isNotNull())
    return latest_per_key(a, ["contact_id"], [F.col("date_added").desc_nulls_last(), F.col("appointment_id").desc()])


def latest_source(wh: Warehouse) -> DataFrame:
    """Each current contact's latest lead source and campaign.

    Ladder: the latest submission's ``campaign -- content``, campaign, display
    name, session source, event source; then the calendar of the latest-booked
    appointment; then the contact's latest attribution source.
    """
    ls = latest_submission(wh.submissions).select(
        "contact_id",
        F.when(
            (F.length("campaign") > 0) & (F.length("utm_content") > 0),
            F.concat(F.col("campaign"), F.lit(" -- "), F.col("utm_content")),
        ).alias("s1"),
        F.col("campaign").alias("s_campaign"),
        F.col("display_name").alias("s_name"),
        F.col("session_source").alias("s_session"),
        F.col("event_source").alias("s_event"),
    )
    la = latest_booked_appointment(wh.appointments).select("contact_id", F.col("calendar_name").alias("a_cal"))
    return (
        wh.contacts.select("contact_id", "latest_attribution_source")
        .join(ls, "contact_id", "left")
        .join(la, "contact_id", "left")
        .select(
            "contact_id",
            first_nonempty("s1", "s_campaign", "s_name", "s_session", "s_event", "a_cal", "latest_attribution_source").alias(
                "latest_source"
            ),
            F.col("s_campaign").alias("latest_campaign"),
        )
    )


def run_latest_source(spark, root: str) -> DataFrame:
    return latest_source(Warehouse.open(spark, root))


# ---------------------------------------------------------------- latest UTM


def latest_utm(subs: DataFrame) -> DataFrame:
    """UTM values of each contact's latest form submission URL.

    The stored campaign and content, when non-empty, win over parsed ones.
    """
    ls = latest_submission(subs, kind="form")
    url = F.col("page_url")
    return ls.select(
        "contact_id",
        "submission_id",
        url_param(url, "utm_source").alias("utm_source"),
        url_param(url, "utm_medium").alias("utm_medium"),
        F.coalesce(blank_to_null("campaign"), url_param(url, "utm_campaign")).alias("utm_campaign"),
        F.coalesce(blank_to_null("utm_content"), url_param(url, "utm_content")).alias("utm_content"),
    )


def run_latest_utm(spark, root: str) -> DataFrame:
    return latest_utm(Warehouse.open(spark, root).submissions)


# ---------------------------------------------------------------- channels


def channel_rank(channel: Column) -> Column:
    """Priority of a conversation channel; lower is better."""
    expr = None
    for i, ch in enumerate(config.CHANNEL_PRIORITY):
        expr = F.when(channel == ch, F.lit(i)) if expr is None else expr.when(channel == ch, F.lit(i))
    return expr.otherwise(F.lit(len(config.CHANNEL_PRIORITY)))


def best_conversation(conversations: DataFrame) -> DataFrame:
    """Best conversation per contact: channel priority, then latest message, then id."""
    c = conversations.where(F.col("contact_id").isNotNull())
    return latest_per_key(
        c,
        ["contact_id"],
        [channel_rank(F.col("channel")).asc(), F.col("last_message_at").desc_nulls_last(), F.col("conversation_id").desc()],
    )


def platform_from_submission(referrer: Column, page_url: Column) -> Column:
    """Facebook or Instagram when the referrer or URL utm_source points there."""
    ref = F.lower(F.coalesce(referrer, F.lit("")))
    src = F.lower(F.coalesce(url_param(page_url, "utm_source"), F.lit("")))
    fb = ref.contains("facebook") | src.contains("facebook") | (ref == "fb") | (src == "fb")
    ig = ref.contains("instagram") | src.contains("instagram") | (ref == "ig") | (src == "ig")
    return F.when(fb, F.lit("Facebook")).when(ig, F.lit("Instagram"))


def contact_channel(conversations: DataFrame, subs: DataFrame) -> DataFrame:
    """Best messaging channel and lead platform per contact."""
    best = best_conversation(conversations).select(
        "contact_id", F.col("channel").alias("best_channel"), "conversation_id"
    )
    ls = latest_submission(subs).select(
        "contact_id",
        platform_from_submission(F.col("referrer"), F.col("page_url")).alias("_plat"),
        blank_to_null("event_source").alias("_ev"),
    )
    return best.join(ls, "contact_id", "full").select(
        "contact_id",
        "best_channel",
        "conversation_id",
        F.coalesce("_plat", "_ev", "best_channel").alias("lead_platform"),
    )


def run_contact_channel(spark, root: str) -> DataFrame:
    wh = Warehouse.open(spark, root)
    return contact_channel(wh.conversations, wh.submissions)


# ---------------------------------------------------------------- conversions


def conversion_events(wh: Warehouse) -> DataFrame:
    """All COE and POC conversions of current deals, with their local date."""
    o = wh.opportunities_named.where(F.col("contact_id").isNotNull())
    won = F.col("status") == "won"
    coe = F.col("pipeline_name").isin(list(config.COE_PIPELINES)) & (
        F.col("stage_name").isin(list(config.COE_STAGES)) | won
    )
    poc = F.col("pipeline_name").isin(list(config.POC_PIPELINES)) & (
        F.col("stage_name").isin(list(config.POC_STAGES)) | won
    )
    typed = o.withColumn(
        "conversion_type", F.when(coe, F.lit("COE")).when(poc, F.lit("POC"))
    ).where(F.col("conversion_type").isNotNull())
    return typed.select(
        "contact_id",
        "conversion_type",
        "opportunity_id",
        local_date(F.coalesce("last_stage_change_at", "last_status_change_at", "updated_at")).alias("conversion_date"),
        "pipeline_name",
        "stage_name",
        F.coalesce("last_stage_change_at", "last_status_change_at", "updated_at").alias("conversion_at"),
    )


def conversions(wh: Warehouse, periods: DataFrame) -> DataFrame:
    """Latest conversion per contact and type within each period."""
    ev = assign_periods(conversion_events(wh), "conversion_date", periods.select("period_id", "tag", "since", "until"))
    return latest_per_key(
        ev,
        ["period_id", "contact_id", "conversion_type"],
        [F.col("conversion_date").desc(), F.col("opportunity_id").desc()],
    ).drop("since", "until")


CONVERSION_COLUMNS = ("contact_id", "conversion_type", "opportunity_id", "conversion_date", "pipeline_name", "stage_name")


def run_conversions(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    wh = Warehouse.open(spark, root)
    return conversions(wh, window_periods(spark, window, with_prior=False)).select(*CONVERSION_COLUMNS)


# ---------------------------------------------------------------- campaign accounts


def campaign_accounts(ad_rows: DataFrame) -> DataFrame:
    """Campaign key to ad account: the account carrying the key on the latest date."""
    keyed = ad_rows.where(F.length("campaign_name") > 0).select(
        campaign_key("campaign_name").alias("campaign_key"),
        "account_id",
        "campaign_id",
        F.try_to_date(F.col("date_start"), "yyyy-MM-dd").alias("d"),
    ).where(F.col("campaign_key").isNotNull())
    return keyed.groupBy("campaign_key").agg(
        F.max(F.struct(F.col("d"), (-F.col("account_id")).alias("neg"))).alias("best"),
        F.countDistinct("campaign_id").alias("n_campaigns"),
    ).select("campaign_key", (-F.col("best.neg")).alias("account_id"), "n_campaigns")


def run_campaign_accounts(spark, root: str) -> DataFrame:
    return campaign_accounts(Warehouse.open(spark, root).feeds["ad_insights"])


# ---------------------------------------------------------------- flagship lead detail


def contact_features(wh: Warehouse, subs_facts: DataFrame | None = None) -> DataFrame:
    """Window-free per-contact inputs of the lead attribution, one row per contact."""
    c = wh.contacts.select(
        "contact_id",
        "email",
        "contact_name",
        "phone",
        "visa_type",
        "attribution_campaign",
        F.col("source").alias("raw_source"),
        "first_attribution_source",
        "latest_attribution_source",
        "first_attribution_medium",
        "latest_attribution_medium",
        "assigned_user_id",
        "stored_lead_source",
        classify(blank_to_null("source"), config.CANONICAL_SOURCE_RULES, config.CANONICAL_SOURCE_DEFAULT).alias(
            "canonical_source"
        ),
    )
    facts = subs_facts if subs_facts is not None else submission_facts(wh.submissions)
    ls = facts.select(
        "contact_id",
        F.col("sub_counted").isNotNull().alias("has_sub"),
        F.col("sub_counted.event_source").alias("form_source"),
        F.col("sub_counted.campaign").alias("sub_campaign"),
        F.col("sub_counted.page_url").alias("page_url"),
        F.col("sub_counted.referrer").alias("referrer"),
        F.col("sub_counted.display_name").alias("form_name"),
        F.col("sub_any.campaign").alias("latest_source_campaign"),
    )
    chan = best_conversation(wh.conversations).select("contact_id", F.col("channel").alias("dm_channel"), F.col("last_message_type").alias("dm_last_type"))
    opps = wh.opportunities_named.where(F.col("contact_id").isNotNull())
    not_qm = F.coalesce(F.col("pipeline_name") != config.QUERY_PIPELINE, F.lit(True))
    # Primary deal (latest update outside the query pipeline, ties to the
    # greatest id) and deal counts in one aggregation per contact.
    primary_struct = F.struct(
        F.col("updated_at"), F.col("opportunity_id"), F.col("pipeline_name"), F.col("stage_name"), F.col("status"), F.col("assigned_to")
    )
    opp_stats = opps.groupBy("contact_id").agg(
        F.max(F.when(F.col("pipeline_name").isNotNull() & not_qm, primary_struct)).alias("p"),
        F.count("*").alias("n_opps"),
        F.min(local_date("created_at")).alias("first_opp_date"),
        (F.sum(F.when(not_qm, 1).otherwise(0)) == 0).alias("is_query_only"),
    ).select(
        "contact_id",
        F.col("p.opportunity_id").alias("primary_opportunity_id"),
        F.col("p.pipeline_name").alias("pipeline"),
        F.col("p.stage_name").alias("stage"),
        F.col("p.status").alias("status"),
        F.col("p.assigned_to").alias("opp_owner"),
        "n_opps",
        "first_opp_date",
        "is_query_only",
    )
    paid = (
        wh.payments.where((F.col("status") == "succeeded") & F.col("contact_id").isNotNull())
        .groupBy("contact_id")
        .agg(F.lit(True).alias("paid_ever"))
    )
    title = F.lower(F.coalesce(F.col("a.title"), F.lit("")))
    walk = F.lit(False)
    for t in config.WALK_IN_TITLES:
        walk = walk | title.contains(t)
    appt_stats = valid_appointments(wh.appointments).groupBy("contact_id").agg(
        F.max(walk).alias("walk_in"), F.max("a").alias("a_any")
    )
    return (
        c.join(ls, "contact_id", "left")
        .join(chan, "contact_id", "left")
        .join(opp_stats, "contact_id", "left")
        .join(paid, "contact_id", "left")
        .join(appt_stats, "contact_id", "left")
    )


def known_campaign_keys(ads: DataFrame) -> DataFrame:
    """Distinct keys of every campaign name seen on the ad platform."""
    return ads.select(campaign_key("campaign_name").alias("ck")).where(F.col("ck").isNotNull()).distinct()


def lead_detail(wh: Warehouse, periods: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per lead and period with refined source, platform, campaign,
    primary deal and the chosen appointment's outcome.

    Submissions and appointments are each reduced once and shared by the
    cohort and the attribution features.  The chosen appointment is the
    latest valid booking in the period, else the latest valid booking.
    """
    subs_facts = submission_facts(wh.submissions)
    booked = bookings_in_periods(wh.appointments, periods)
    cohort = _cohort(wh.contacts, subs_facts, booked, periods)
    feats = contact_features(wh, subs_facts)
    campaign_keys = known_campaign_keys(wh.ads)
    url_campaign = decode_campaign(F.coalesce(url_param(F.col("page_url"), "utm_campaign"), F.lit("")))
    base = (
        cohort.join(feats, "contact_id", "left")
        .join(booked.select("contact_id", "period_id", "a_in"), ["contact_id", "period_id"], "left")
        .withColumn("a", F.coalesce("a_in", "a_any"))
        .withColumn("_url_campaign", url_campaign)
        .withColumn(
            "campaign",
            first_nonempty(F.col("sub_campaign"), F.col("_url_campaign"), F.col("latest_source_campaign"), F.col("attribution_campaign")),
        )
        .withColumn("_ck", campaign_key(first_nonempty(F.col("sub_campaign"), F.col("_url_campaign"), F.col("latest_source_campaign"))))
    )
    base = base.join(campaign_keys.withColumn("known_campaign", F.lit(True)), F.col("_ck") == F.col("ck"), "left").drop("ck")
    return _lead_rows(base, as_of)


def _lead_rows(leads: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Name each lead's source and keep its appointment only if booked on or after the lead date."""
    leads = with_evidence(leads).withColumns({"refined_source": choose_source(), "appt_booked_date": local_date(F.col("a.date_added"))})
    counts = F.coalesce(F.col("appt_booked_date") >= F.col("lead_date"), F.lit(False))
    outcome = F.lower(F.coalesce("a.canonical_outcome", F.lit("")))
    own = {
        "query_channel": F.when(F.col("suggested.conversation") == "Direct call", F.lit("Call"))
        .when(F.col("suggested.conversation") == "SMS", F.lit("SMS"))
        .otherwise(F.col("dm_channel")),
        "social_platform": F.col("platform"),
        "calendar_name": F.when(counts, F.col("a.calendar_name")),
        "appt_status": F.when(counts, F.col("a.appointment_status")),
        "appt_booked": counts.cast("int"),
        "appt_showed": (counts & (outcome == "show")).cast("int"),
        "appt_upcoming": F.coalesce(counts & (F.col("a.start_time") > ts_lit(as_of)) & (F.col("a.canonical_outcome") == "pending"), F.lit(False)).cast("int"),
        "appt_start_date": F.when(counts, local_date(F.col("a.start_time"))),
        "appt_booked_date": F.when(counts, F.col("appt_booked_date")),
        "notes": F.col("a.title"),
        "n_opps": F.coalesce("n_opps", F.lit(0)).cast("bigint"),
        "is_query_only": F.coalesce("is_query_only", F.lit(False)),
        "visa": F.col("visa_type"),
        "owner_user_id": F.coalesce("opp_owner", "assigned_user_id"),
        "calendar_id": F.when(counts, F.col("a.calendar_id")),
    }
    return leads.select(*[own[name].alias(name) if name in own else name for name in LEAD_COLUMNS])


LEAD_COLUMNS = (
    "period_id tag contact_id email contact_name phone lead_date created_date booked_in_range is_created is_revived "
    "form_source utm_source dm_channel query_channel social_platform refined_source pipeline stage status "
    "calendar_name appt_status appt_booked appt_showed appt_upcoming appt_start_date appt_booked_date notes n_opps "
    "campaign is_google_organic is_query_only form_name visa owner_user_id primary_opportunity_id calendar_id"
).split()


def run_lead_detail(spark, root: str, window: Window = DEFAULTS.window, as_of: dt.datetime = DEFAULTS.as_of) -> DataFrame:
    wh = Warehouse.open(spark, root)
    return lead_detail(wh, window_periods(spark, window, with_prior=False), as_of)


# ---------------------------------------------------------------- earlier cohorts

UNIFIED_VARIANTS = ("unified", "created", "forecast", "fresh")


def _short_source(event_source: Column, canonical: Column) -> Column:
    """Short source ladder: the latest submission's event source, else the
    contact's canonical source mapped to a label, else Unknown."""
    mapped = (
        F.when(canonical == "meta_paid", F.lit("Paid Social"))
        .when(canonical.isin("organic_seo", "website_form"), F.lit("Organic Search"))
        .when(canonical == "referral", F.lit("Referral"))
        .when(canonical == "chatbot", F.lit("Web Chat"))
    )
    return F.coalesce(blank_to_null(event_source), mapped, F.lit("Unknown"))


def unified_leads(wh: Warehouse, window: Window) -> DataFrame:
    """Earlier lead cohorts with shorter source ladders, one row per variant and contact.

    ``unified``: created or revived, booked by meeting date in the window.
    ``created``: created only, with region and visa buckets.  ``forecast``:
    created or revived in three source buckets with milestone flags.
    ``fresh``: any submission in the window, or currently at New Lead.
    """
    periods = window_periods(wh.spark, window, with_prior=False)
    cohort = lead_cohort(wh, periods)
    c = wh.contacts.select(
        "contact_id",
        "city",
        "visa_type",
        classify(blank_to_null("source"), config.CANONICAL_SOURCE_RULES, config.CANONICAL_SOURCE_DEFAULT).alias("canonical"),
    )
    ls = latest_submission(wh.submissions).select("contact_id", F.col("event_source").alias("ev"))
    lo, hi = F.lit(window.since), F.lit(window.until)
    appts = wh.appointments.where(F.col("is_valid") & F.col("contact_id").isNotNull()).groupBy("contact_id").agg(
        F.max(local_date("start_time").between(lo, hi)).alias("met_in_window"),
        F.max((F.col("canonical_outcome") == "show") & local_date("start_time").between(lo, hi)).alias("showed"),
    )
    base = c.join(ls, "contact_id", "left").join(appts, "contact_id", "left")
    src = _short_source(F.col("ev"), F.col("canonical"))
    t = lambda col: F.coalesce(F.col(col), F.lit(False))
    unified = cohort.where(F.col("is_created") | F.col("is_revived")).select("contact_id", "lead_date")
    created = cohort.where("is_created").select("contact_id", "lead_date")
    fresh_subs = wh.submissions.where(
        F.col("contact_id").isNotNull() & local_date("submitted_at").between(lo, hi)
    ).groupBy("contact_id").agg(F.min(local_date("submitted_at")).alias("lead_date"))
    at_new = wh.opportunities_named.where(F.col("stage_name") == "New Lead").select("contact_id", F.lit(None).cast("date").alias("lead_date"))
    fresh = fresh_subs.unionByName(at_new).where(F.col("contact_id").isNotNull()).groupBy("contact_id").agg(F.min("lead_date").alias("lead_date"))
    bucket3 = F.when(src == "Paid Social", F.lit("Paid")).when(src.isin("Organic Search", "Referral", "Direct"), F.lit("Organic")).otherwise(F.lit("Other"))
    parts = []
    for name, frame, bucket in (
        ("unified", unified, src),
        ("created", created, src),
        ("forecast", unified, bucket3),
        ("fresh", fresh, src),
    ):
        parts.append(
            frame.join(base, "contact_id", "left").select(
                F.lit(name).alias("variant"),
                "contact_id",
                "lead_date",
                bucket.alias("source_bucket"),
                region_of("city").alias("region"),
                F.coalesce(blank_to_null("visa_type"), F.lit("Unknown")).alias("visa_bucket"),
                t("met_in_window").alias("booked"),
                t("showed").alias("showed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_unified_leads(spark, root: str, window: Window = DEFAULTS.window) -> DataFrame:
    return unified_leads(Warehouse.open(spark, root), window)


# ---------------------------------------------------------------- source write-back


def latest_source_changes(wh: Warehouse) -> DataFrame:
    """Each contact's stored and computed lead source and the kind of change.

    Generic computed values are upgraded to the latest submission's display
    name, else the latest-booked appointment's calendar name.  Labels:
    unchanged, skip, new, overwrite_generic, overwrite_real.
    """
    generic = list(config.GENERIC_SOURCES)
    ls = latest_source(wh).select("contact_id", F.col("latest_source").alias("computed0"))
    sub = latest_submission(wh.submissions).select("contact_id", F.col("display_name").alias("sub_name"))
    appt = latest_booked_appointment(wh.appointments).select("contact_id", F.col("calendar_name").alias("cal_name"))
    j = (
        wh.contacts.select("contact_id", F.col("stored_lead_source").alias("stored_value"))
        .join(ls, "contact_id", "left")
        .join(sub, "contact_id", "left")
        .join(appt, "contact_id", "left")
    )
    is_generic = lambda c: F.coalesce(c.isin(generic), F.lit(False))
    upgraded = F.when(is_generic(F.col("computed0")), F.coalesce("sub_name", "cal_name", "computed0")).otherwise(F.col("computed0"))
    j = j.withColumn("computed_value", upgraded)
    comp, stored = F.col("computed_value"), F.col("stored_value")
    label = (
        F.when(comp == stored, F.lit("unchanged"))
        .when(comp.isNull() | is_generic(comp), F.lit("skip"))
        .when(stored.isNull() | (stored == ""), F.lit("new"))
        .when(is_generic(stored), F.lit("overwrite_generic"))
        .otherwise(F.lit("overwrite_real"))
    )
    return j.select("contact_id", "stored_value", "computed_value", label.alias("label"))


def source_change_counts(changes: DataFrame) -> DataFrame:
    """Number of contacts per change label."""
    return changes.groupBy("label").agg(F.count("*").alias("contacts"))


def run_source_change_counts(spark, root: str) -> DataFrame:
    return source_change_counts(latest_source_changes(Warehouse.open(spark, root)))


def run_latest_source_changes(spark, root: str) -> DataFrame:
    return latest_source_changes(Warehouse.open(spark, root))


# ---------------------------------------------------------------- UTM carry-over

UTM_KEYS = ("utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term")
SESSION_GAP_MINUTES = 30


def carry_utm(events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Carry the latest UTM set of a browsing session onto untagged events.

    ``events`` has ``event_id, visitor_id, event_at, page_url``.  A session
    ends after ``gap_minutes`` without events (and at the local day's end,
    which bounds every window partition).  An event whose URL carries any
    UTM key replaces the whole remembered set; untagged events inherit it.
    """
    from pyspark.sql import Window as W

    e = events.where(F.col("visitor_id").isNotNull()).withColumn("_day", local_date("event_at"))
    by_day = W.partitionBy("visitor_id", "_day").orderBy("event_at", "event_id")
    gap = (F.col("event_at") - F.lag("event_at").over(by_day)) > F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    e = e.withColumn("_new", F.when(gap, 1).otherwise(0))
    e = e.withColumn("session_no", F.sum("_new").over(by_day.rowsBetween(W.unboundedPreceding, 0)))
    url = F.col("page_url")
    tagged = F.lit(False)
    for k in UTM_KEYS:
        tagged = tagged | F.coalesce(url.contains(f"{k}="), F.lit(False))
    own = F.when(tagged, F.struct(*[url_param(url, k).alias(k) for k in UTM_KEYS]))
    sess = W.partitionBy("visitor_id", "_day", "session_no").orderBy("event_at", "event_id").rowsBetween(W.unboundedPreceding, 0)
    carried = e.withColumn("has_own_utm", tagged).withColumn("_set", F.last(own, ignorenulls=True).over(sess))
    return carried.select(
        "event_id",
        "visitor_id",
        "event_at",
        F.concat_ws("#", "visitor_id", F.col("_day").cast("string"), F.col("session_no").cast("string")).alias("session_id"),
        "has_own_utm",
        *[F.col("_set")[k].alias(k) for k in UTM_KEYS],
    )


def run_carry_utm(spark, root: str) -> DataFrame:
    """UTM carry-over over submissions: each contact's fills are its page events."""
    subs = Warehouse.open(spark, root).submissions
    events = subs.select(
        F.col("submission_id").alias("event_id"),
        F.col("contact_id").alias("visitor_id"),
        F.col("submitted_at").alias("event_at"),
        "page_url",
    )
    return carry_utm(events)
