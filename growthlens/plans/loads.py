"""Normalizers: landed feed pulls to one typed, current row per entity.

Each ``normalize_*`` function is a whole-table DataFrame job.  Feeds re-land
rows, so each entity is reduced to its current version first
(``operators.current_version``): one shuffle on the entity key, with a
map-side group limit that trims repeated pulls before they are exchanged.
With ``current`` the rows given are current versions already, one per entity
(as a snapshot store keeps them), and nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens import config
from growthlens.functions import (
    blank_to_null,
    classify,
    first_nonempty,
    local_date,
    parse_flexible_time,
    to_number,
)
from growthlens.operators import current_version

# ---------------------------------------------------------------- dimensions


def normalize_funnel_stages(pipelines: DataFrame) -> DataFrame:
    """One row per stage with its pipeline, zero-based order and funnel step."""
    ptype = None
    for name, kind in config.PIPELINE_TYPES.items():
        cond = F.col("pipeline_name") == name
        ptype = F.when(cond, F.lit(kind)) if ptype is None else ptype.when(cond, F.lit(kind))
    exploded = pipelines.select(
        "pipeline_id", F.col("name").alias("pipeline_name"), F.posexplode("stages").alias("stage_order", "st")
    )
    return exploded.select(
        "pipeline_id",
        "pipeline_name",
        ptype.alias("pipeline_type"),
        F.col("pipeline_name").isin(list(config.PIPELINE_TYPES)).alias("is_canonical"),
        F.col("st.stage_id").alias("stage_id"),
        F.col("st.name").alias("stage_name"),
        F.col("stage_order").cast("int"),
        classify("st.name", config.FUNNEL_STEP_RULES, config.FUNNEL_STEP_DEFAULT).alias("funnel_step"),
    )


def normalize_pipelines(pipelines: DataFrame) -> DataFrame:
    """Pipeline dimension: id, name, type and canonical flag."""
    stages = normalize_funnel_stages(pipelines)
    return stages.select("pipeline_id", "pipeline_name", "pipeline_type", "is_canonical").distinct()


def _trim_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalize_users(calendars: DataFrame) -> DataFrame:
    """User directory from calendar team members: one row per user_id.

    ``full_name`` is the member name, or first and last name when the name is
    blank.  ``is_owner`` marks users listed first on some calendar.  When a
    user appears on several calendars, the entry of the smallest calendar id
    is kept.
    """
    members = calendars.select("calendar_id", F.posexplode("team_members").alias("pos", "m")).where(
        F.col("m.user_id").isNotNull()
    )
    full = F.when(F.length(F.trim(F.col("m.name"))) > 0, F.col("m.name")).otherwise(
        F.concat(F.col("m.first_name"), F.lit(" "), F.col("m.last_name"))
    )
    per = members.select(
        F.col("m.user_id").alias("user_id"),
        F.struct(
            F.col("calendar_id"),
            F.col("pos"),
            full.alias("full_name"),
            F.col("m.first_name").alias("first_name"),
            F.col("m.email").alias("email"),
            F.col("m.deleted").alias("deleted"),
        ).alias("e"),
        (F.col("pos") == 0).alias("first"),
    )
    return per.groupBy("user_id").agg(F.min("e").alias("e"), F.max("first").alias("is_owner")).select(
        "user_id", "e.full_name", "e.first_name", "e.email", "e.deleted", "is_owner"
    )


def normalize_calendars(calendars: DataFrame) -> DataFrame:
    """Calendar dimension with each calendar's counsellor.

    The counsellor is the owner whose first name occurs in the calendar name
    (longest first name, then smallest user id); failing that the first
    member, in list order, who is an owner.  Calendars and users are fixed
    small dimensions, so the name test is a broadcast theta join.
    """
    users = normalize_users(calendars)
    owners = users.where(F.col("is_owner") & (F.length(F.col("first_name")) > 0)).select(
        F.col("user_id").alias("o_user"), F.lower(F.col("first_name")).alias("o_first")
    )
    cal = calendars.select("calendar_id", _trim_ws(F.col("name")).alias("calendar_name"), "is_active", "team_members")
    by_name = (
        cal.select("calendar_id", F.lower("calendar_name").alias("lname"))
        .join(F.broadcast(owners), F.instr(F.col("lname"), F.col("o_first")) > 0)
        .groupBy("calendar_id")
        .agg(F.min(F.struct((-F.length("o_first")).alias("l"), F.col("o_user").alias("u"))).alias("best"))
        .select("calendar_id", F.col("best.u").alias("by_name"))
    )
    owner_ids = users.where("is_owner").select(F.col("user_id").alias("m_user"))
    by_member = (
        cal.select("calendar_id", F.posexplode("team_members").alias("pos", "m"))
        .join(F.broadcast(owner_ids), F.col("m.user_id") == F.col("m_user"))
        .groupBy("calendar_id")
        .agg(F.min(F.struct("pos", "m_user")).alias("first"))
        .select("calendar_id", F.col("first.m_user").alias("by_member"))
    )
    names = users.select(F.col("user_id").alias("counsellor_user_id"), F.col("full_name").alias("counsellor_name"))
    return (
        cal.join(by_name, "calendar_id", "left")
        .join(by_member, "calendar_id", "left")
        .withColumn("counsellor_user_id", F.coalesce("by_name", "by_member"))
        .join(F.broadcast(names), "counsellor_user_id", "left")
        .select("calendar_id", "calendar_name", "is_active", "counsellor_user_id", "counsellor_name")
    )


# ---------------------------------------------------------------- contacts


def _last_field(fields: str, key: str) -> Column:
    """Last non-empty custom-field value with this key."""
    hits = F.filter(F.col(fields), lambda f: (f["field_key"] == key) & (f["value"] != ""))
    return F.try_element_at(hits, F.lit(-1))["value"]


def normalize_contacts(raw: DataFrame, current: bool = False) -> DataFrame:
    """Current contact rows with first and latest touch, UTM and visa fields.

    Beyond the published columns the frame keeps ``tags`` (raw),
    ``stored_lead_source`` (custom field lead_source), ``custom_utm_source``,
    ``custom_utm_medium`` and ``custom_utm_campaign`` for later jobs.
    """
    cur = raw if current else current_version(raw, "contact_id", "date_updated")
    first = F.try_element_at(F.col("attributions"), F.lit(1))
    last = F.try_element_at(F.col("attributions"), F.lit(-1))
    c_medium = _last_field("custom_fields", "utm_medium")
    c_campaign = _last_field("custom_fields", "utm_campaign")
    override = F.lower(c_medium).isin("organic", "gbp", "gmb")
    first_medium = first_nonempty(first["utm_medium"], first["medium"])
    latest_medium = first_nonempty(last["utm_medium"], last["medium"])
    return cur.select(
        "contact_id",
        "contact_name",
        "email",
        "phone",
        "date_added",
        "date_updated",
        "source",
        F.col("assigned_to").alias("assigned_user_id"),
        "city",
        "country",
        first_nonempty(first["utm_session_source"], first["source"]).alias("first_attribution_source"),
        F.when(override, c_medium).otherwise(first_medium).alias("first_attribution_medium"),
        blank_to_null(first["form_name"]).alias("first_attribution_form"),
        first_nonempty(last["utm_session_source"], last["source"]).alias("latest_attribution_source"),
        F.when(override, c_medium).otherwise(latest_medium).alias("latest_attribution_medium"),
        blank_to_null(last["form_name"]).alias("latest_attribution_form"),
        first_nonempty(
            c_campaign, last["utm_campaign"], first["utm_campaign"], last["campaign"], first["campaign"]
        ).alias("attribution_campaign"),
        _last_field("custom_fields", "visa_type").alias("visa_type"),
        "tags",
        _last_field("custom_fields", "lead_source").alias("stored_lead_source"),
        _last_field("custom_fields", "utm_source").alias("custom_utm_source"),
        c_medium.alias("custom_utm_medium"),
        c_campaign.alias("custom_utm_campaign"),
    )


CONTACT_COLUMNS = (
    "contact_id", "contact_name", "email", "phone", "date_added", "date_updated", "source", "assigned_user_id",
    "city", "country", "first_attribution_source", "first_attribution_medium", "first_attribution_form",
    "latest_attribution_source", "latest_attribution_medium", "latest_attribution_form", "attribution_campaign",
    "visa_type",
)


def contact_tags(contacts: DataFrame) -> DataFrame:
    """Distinct trimmed, lower-cased, non-empty tags per current contact."""
    return (
        contacts.select("contact_id", F.explode("tags").alias("tag"))
        .select("contact_id", F.lower(_trim_ws(F.col("tag"))).alias("tag"))
        .where(F.col("tag") != "")
        .distinct()
    )


# ---------------------------------------------------------------- deals


def normalize_opportunities(raw: DataFrame, current: bool = False) -> DataFrame:
    """Current deals with canonical source and loss reason.

    Keeps ``name``, ``assigned_to``, ``source``, ``lost_reason``,
    ``last_status_change_at`` and ``followers`` beyond the published columns.
    """
    cur = raw if current else current_version(raw, "opportunity_id", "updated_at")
    return cur.select(
        "opportunity_id",
        "contact_id",
        "pipeline_id",
        "stage_id",
        "status",
        F.coalesce("monetary_value", F.lit(0.0)).cast("double").alias("monetary_value"),
        F.coalesce("days", F.lit(0)).cast("int").alias("days_in_pipeline"),
        F.when(F.col("source") == "", None).otherwise(F.col("source")).alias("_src"),
        classify(blank_to_null("source"), config.CANONICAL_SOURCE_RULES, config.CANONICAL_SOURCE_DEFAULT).alias(
            "canonical_source"
        ),
        classify("lost_reason", config.LOSS_REASON_RULES, config.LOSS_REASON_DEFAULT).alias("canonical_loss_reason"),
        "created_at",
        "updated_at",
        "last_stage_change_at",
        first_nonempty(F.col("contact.city"), F.col("city")).alias("city"),
        first_nonempty(F.col("contact.country"), F.col("country")).alias("country"),
        "name",
        "assigned_to",
        "source",
        "lost_reason",
        "last_status_change_at",
        "followers",
    ).drop("_src")


OPPORTUNITY_COLUMNS = (
    "opportunity_id", "contact_id", "pipeline_id", "stage_id", "status", "monetary_value", "days_in_pipeline",
    "canonical_source", "canonical_loss_reason", "created_at", "updated_at", "last_stage_change_at", "city", "country",
)


def opportunity_followers(opps: DataFrame) -> DataFrame:
    """Distinct (opportunity_id, follower_user_id) pairs of current deals."""
    return (
        opps.select("opportunity_id", F.explode("followers").alias("follower_user_id"))
        .where(F.col("follower_user_id").isNotNull() & (F.col("follower_user_id") != ""))
        .distinct()
    )


# ---------------------------------------------------------------- appointments

PAYMENT_STRUCTS = ("payment_details", "payment", "meta_payment")
PAYMENT_FIELDS = ("amountPaid", "amount_paid", "totalAmount", "amount")


def valid_appointment(status: str | Column = "appointment_status") -> Column:
    """Valid appointments: any status other than invalid; NULL is valid."""
    s = F.col(status) if isinstance(status, str) else status
    return s.isNull() | (F.lower(s) != "invalid")


def normalize_appointments(raw: DataFrame, calendars: DataFrame, current: bool = False) -> DataFrame:
    """Current appointments with outcome bucket, first usable amount and calendar name.

    ``calendars`` is the normalized calendar dimension (small and fixed, so it
    is broadcast).  Keeps ``end_time`` and ``is_valid`` beyond the published
    columns.
    """
    cur = raw if current else current_version(raw, "appointment_id")
    candidates = []
    for s in PAYMENT_STRUCTS:
        for f in PAYMENT_FIELDS:
            v = to_number(F.col(s)[f])
            candidates.append(F.when(v != 0, v))
    cal = F.broadcast(calendars.select("calendar_id", "calendar_name"))
    return cur.join(cal, "calendar_id", "left").select(
        "appointment_id",
        "contact_id",
        "calendar_id",
        "calendar_name",
        "appointment_status",
        classify("appointment_status", config.OUTCOME_RULES, config.OUTCOME_DEFAULT).alias("canonical_outcome"),
        "start_time",
        "date_added",
        "title",
        F.coalesce(*candidates).alias("amount_paid"),
        "end_time",
        valid_appointment().alias("is_valid"),
    )


APPOINTMENT_COLUMNS = (
    "appointment_id", "contact_id", "calendar_id", "calendar_name", "appointment_status", "canonical_outcome",
    "start_time", "date_added", "title", "amount_paid",
)

# ---------------------------------------------------------------- submissions


def url_path(url: Column) -> Column:
    """Lower-cased path of a URL without trailing slashes; '/' when empty."""
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)", 1)
    trimmed = F.regexp_replace(F.lower(path), r"/+$", "")
    return F.when(url.isNull() | (trimmed == ""), F.lit("/")).otherwise(trimmed)


def normalize_submissions(raw: DataFrame, current: bool = False) -> DataFrame:
    """Form and survey fills flattened, one row per submission id.

    Rows that share a submission id are identical copies, so a hash
    ``distinct`` of the flattened rows keeps exactly one.
    Keeps ``form_id``, ``survey_id``, ``form_name`` and ``survey_name``.
    """
    dedup = raw.where(F.col("submission_id").isNotNull())
    las = F.col("others.last_attribution_source")
    ev = F.col("others.event_data")
    form_display = first_nonempty(
        F.col("others.facebook_form_name"), las["form_name"], F.trim(F.col("form_name")), ev["parent_name"]
    )
    rows = dedup.select(
        "submission_id",
        "kind",
        blank_to_null("contact_id").alias("contact_id"),
        F.when(F.col("kind") == "survey", blank_to_null("survey_name")).otherwise(form_display).alias("display_name"),
        blank_to_null("email").alias("email"),
        F.col("created_at").alias("submitted_at"),
        blank_to_null(las["session_source"]).alias("session_source"),
        blank_to_null(las["campaign"]).alias("campaign"),
        blank_to_null(las["utm_content"]).alias("utm_content"),
        blank_to_null(ev["source"]).alias("event_source"),
        blank_to_null(ev["referrer"]).alias("referrer"),
        blank_to_null(ev["page_url"]).alias("page_url"),
        url_path(blank_to_null(ev["page_url"])).alias("page_path"),
        "form_id",
        "survey_id",
        "form_name",
        "survey_name",
    )
    return rows if current else rows.distinct()


SUBMISSION_COLUMNS = (
    "submission_id", "kind", "contact_id", "display_name", "email", "submitted_at", "session_source", "campaign",
    "utm_content", "event_source", "referrer", "page_url", "page_path",
)


def counted_submission(subs_kind: str = "kind", name: str = "display_name") -> Column:
    """Submissions that count for lead cohorts: surveys, and named non-internal forms."""
    return (F.col(subs_kind) == "survey") | (
        F.col(name).isNotNull() & ~F.col(name).startswith(config.INTERNAL_FORM_PREFIX)
    )


# ---------------------------------------------------------------- conversations


def _channel_of(token: Column) -> Column:
    out = None
    for label, subs, exact in config.CHANNEL_TOKENS:
        cond = F.lit(False)
        for s in subs:
            cond = cond | token.contains(s)
        for e in exact:
            cond = cond | (token == e)
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def conversation_channel(last_type: Column, conv_type: Column) -> Column:
    """Channel label: messaging platforms by last message type, then type;
    otherwise Email or Phone/SMS by last message type; else Other."""
    lt = F.upper(last_type)
    email = F.lit(False)
    for t in config.EMAIL_TOKENS:
        email = email | lt.contains(t)
    phone = F.lit(False)
    for t in config.PHONE_TOKENS:
        phone = phone | lt.contains(t)
    return F.coalesce(
        _channel_of(lt),
        _channel_of(F.upper(conv_type)),
        F.when(F.coalesce(email, F.lit(False)), F.lit("Email")),
        F.when(F.coalesce(phone, F.lit(False)), F.lit("Phone/SMS")),
        F.lit("Other"),
    )


def normalize_conversations(raw: DataFrame, current: bool = False) -> DataFrame:
    """Current conversations with parsed times and a derived channel."""
    parsed = raw.withColumn("_last_at", parse_flexible_time("last_message_date"))
    cur = parsed if current else current_version(parsed, "conversation_id", "_last_at")
    return cur.select(
        "conversation_id",
        "contact_id",
        conversation_channel(F.col("last_message_type"), F.col("type")).alias("channel"),
        F.col("type").alias("conv_type"),
        "last_message_type",
        F.col("_last_at").alias("last_message_at"),
        parse_flexible_time("date_added").alias("date_added"),
    )


# ---------------------------------------------------------------- messages and stage events


MESSAGE_COLUMNS = ("message_id", "conversation_id", "contact_id", "user_id", "message_type", "direction", "date_added")


def normalize_messages(raw: DataFrame, current: bool = False) -> DataFrame:
    """Message fact: one row per message id.

    Rows sharing a message id are identical copies, so a hash ``distinct``
    over the kept columns removes repeats exactly, with map-side partial
    aggregation and no sort.
    """
    rows = raw.where(F.col("message_id").isNotNull()).select(*MESSAGE_COLUMNS)
    return rows if current else rows.distinct()


def stage_events(raw_messages: DataFrame, current: bool = False) -> DataFrame:
    """Deal stage changes logged as activity messages, one row per message.

    The activity rows are filtered first and only they are de-duplicated.
    """
    data = F.col("activity.data")
    events = (
        raw_messages.where(
            F.col("message_id").isNotNull() & (F.length(data["stage"]["new_stage_name"]) > 0) & data["id"].isNotNull()
        )
        .select(
            F.col("message_id").alias("event_id"),
            data["id"].alias("opportunity_id"),
            "contact_id",
            data["pipeline"].alias("pipeline"),
            data["stage"]["old_stage_name"].alias("old_stage"),
            data["stage"]["new_stage_name"].alias("new_stage"),
            F.col("date_added").alias("changed_at"),
        )
    )
    return events if current else events.distinct()


def staff_messages(messages: DataFrame) -> DataFrame:
    """Messages sent by staff: a user is set and the type is not an activity log."""
    return messages.where(F.col("user_id").isNotNull() & ~F.col("message_type").startswith("TYPE_ACTIVITY"))


# ---------------------------------------------------------------- payments


def normalize_payments(raw: DataFrame, current: bool = False) -> DataFrame:
    """Current payments with net amount, local date and counsellor."""
    cur = raw if current else current_version(raw, "payment_id")
    refunded = F.coalesce("amount_refunded", F.lit(0.0))
    desc = F.regexp_replace(F.col("description"), r"^(?i)refund for ", "")
    counsellor = (
        F.when(F.col("description").isNull(), F.lit(None))
        .when(desc.startswith("Invoice"), F.lit("other"))
        .otherwise(F.trim(F.split_part(desc, F.lit(" - "), F.lit(1))))
    )
    return cur.select(
        "payment_id",
        "contact_id",
        "status",
        F.col("amount").cast("double").alias("amount"),
        refunded.cast("double").alias("amount_refunded"),
        F.when(F.col("status") == "succeeded", F.col("amount") - refunded).otherwise(F.lit(0.0)).alias("net"),
        "currency",
        "payment_provider",
        F.when(F.col("payment_provider") == "stripe", counsellor).alias("counsellor"),
        "created_at",
        local_date("created_at").alias("local_date"),
        "contact_email",
        "description",
        "entity_source_name",
    )


PAYMENT_COLUMNS = (
    "payment_id", "contact_id", "status", "amount", "amount_refunded", "net", "currency", "payment_provider",
    "counsellor", "created_at", "local_date",
)

# ---------------------------------------------------------------- ads


def _action_sum(types: tuple[str, ...] | str) -> Column:
    ts = (types,) if isinstance(types, str) else types
    hits = F.filter(F.coalesce(F.col("actions"), F.array()), lambda a: a["action_type"].isin(list(ts)))
    return F.aggregate(hits, F.lit(0.0), lambda acc, a: acc + F.coalesce(to_number(a["value"]), F.lit(0.0)))


def normalize_ad_insights(raw: DataFrame, current: bool = False) -> DataFrame:
    """Daily ad rows: latest pull per (account, campaign, date, country), parsed.

    Restated look-back pulls are resolved by the latest ``landed_at``; the
    grouping key includes a NULL country as its own value.  ``effective_status``
    is kept for the campaign list.
    """
    cur = raw if current else current_version(raw, ["account_id", "campaign_id", "date_start", "country"])
    offsite = F.filter(
        F.coalesce(F.col("actions"), F.array()), lambda a: a["action_type"].startswith("offsite_conversion.")
    )
    offsite_types = F.array_distinct(F.transform(offsite, lambda a: a["action_type"]))
    sums = F.transform(
        offsite_types,
        lambda t: F.struct(
            F.aggregate(
                F.filter(offsite, lambda a: a["action_type"] == t),
                F.lit(0.0),
                lambda acc, a: acc + F.coalesce(to_number(a["value"]), F.lit(0.0)),
            ).alias("v"),
            t.alias("t"),
        ),
    )
    positive = F.filter(sums, lambda s: s["v"] > 0)
    # Largest sum first, alphabetically first type on ties.
    best = F.try_element_at(
        F.array_sort(
            positive,
            lambda a, b: F.when(a["v"] > b["v"], -1)
            .when(a["v"] < b["v"], 1)
            .when(a["t"] < b["t"], -1)
            .when(a["t"] > b["t"], 1)
            .otherwise(0),
        ),
        F.lit(1),
    )
    lead = _action_sum("lead")
    pixel = _action_sum("offsite_conversion.fb_pixel_lead")
    result_event = (
        F.when(lead > 0, F.lit("lead")).when(pixel > 0, F.lit("offsite_conversion.fb_pixel_lead")).otherwise(best["t"])
    )
    result_count = F.when(lead > 0, lead).when(pixel > 0, pixel).otherwise(F.coalesce(best["v"], F.lit(0.0)))
    return cur.select(
        "account_id",
        "campaign_id",
        "campaign_name",
        "objective",
        F.try_to_date(F.col("date_start"), "yyyy-MM-dd").alias("date"),
        "country",
        F.coalesce(F.col("spend").try_cast("decimal(12,2)"), F.lit(0).cast("decimal(12,2)")).alias("spend"),
        F.col("impressions").try_cast("bigint").alias("impressions"),
        F.col("reach").try_cast("bigint").alias("reach"),
        F.col("clicks").try_cast("bigint").alias("clicks"),
        F.col("inline_link_clicks").try_cast("bigint").alias("link_clicks"),
        _action_sum(config.LEAD_EVENTS).cast("int").alias("total_leads"),
        _action_sum(config.MESSAGING_EVENT).cast("int").alias("messaging_leads"),
        _action_sum(config.CALL_EVENT).cast("int").alias("call_leads"),
        result_event.alias("result_event"),
        result_count.cast("int").alias("result_count"),
        "effective_status",
        "date_start",
    )


AD_COLUMNS = (
    "account_id", "campaign_id", "campaign_name", "objective", "date", "country", "spend", "impressions", "reach",
    "clicks", "link_clicks", "total_leads", "messaging_leads", "call_leads", "result_event", "result_count",
)


def campaign_list(ads: DataFrame) -> DataFrame:
    """Campaigns with name and effective status of their latest daily row."""
    return (
        ads.groupBy("account_id", "campaign_id")
        .agg(F.max(F.struct("date", "campaign_name", "effective_status")).alias("l"))
        .select("account_id", "campaign_id", "l.campaign_name", "l.effective_status")
    )


# ---------------------------------------------------------------- web

WEB_DIMENSIONS = {
    "sessions": ("session_source", "session_medium", "country", "city"),
    "daily": (),
    "pages": ("page_path", "country"),
    "events": ("event_name", "country"),
    "search": ("dimension_name", "dimension_value"),
}
WEB_INT_METRICS = ("sessions", "engaged_sessions", "active_users", "page_views", "event_count", "clicks", "impressions")


def normalize_web_reports(raw: DataFrame) -> DataFrame:
    """Web-analytics and search rows, latest pull per composite key, typed.

    ``row_key`` joins the report name and the report's own non-NULL dimension
    values with '|'.  Extra dimension fields and metrics of each report are
    carried in flattened columns for the per-report tables.
    """
    dims = F.col("dimensions")
    out = raw.select(
        "property_id",
        "report",
        F.try_to_date(F.col("date"), "yyyyMMdd").alias("date"),
        *[dims[f].alias(f) for f in ("session_source", "session_medium", "country", "city", "page_path", "event_name", "dimension_name", "dimension_value")],
        *[F.col("metrics")[m].alias(m) for m in ("sessions", "engaged_sessions", "total_users", "active_users", "new_users", "page_views", "key_events", "event_count", "clicks", "impressions", "position", "bounce_rate", "avg_session_duration", "ctr")],
        "landed_at",
    ).where(F.col("date").isNotNull())
    key_expr = None
    for report, fields in WEB_DIMENSIONS.items():
        expr = F.concat_ws("|", F.col("report"), *[F.col(f) for f in fields])
        cond = F.col("report") == report
        key_expr = F.when(cond, expr) if key_expr is None else key_expr.when(cond, expr)
    # Unknown report names key on the report alone.
    key_expr = key_expr.otherwise(F.col("report"))
    # Each report keeps only its own dimension fields.
    all_dims = ("session_source", "session_medium", "country", "city", "page_path", "event_name", "dimension_name", "dimension_value")
    for f in all_dims:
        owners = [r for r, fs in WEB_DIMENSIONS.items() if f in fs]
        out = out.withColumn(f, F.when(F.col("report").isin(owners), F.col(f)))
    keyed = out.withColumn("row_key", key_expr)
    cur = current_version(keyed, ["property_id", "report", "date", "row_key"]).drop("landed_at")
    for m in WEB_INT_METRICS + ("total_users", "new_users", "key_events"):
        cur = cur.withColumn(m, F.coalesce(F.col(m), F.lit(0)).cast("bigint"))
    return cur


WEB_COLUMNS = (
    "property_id", "report", "date", "row_key", "sessions", "engaged_sessions", "active_users", "page_views",
    "event_count", "clicks", "impressions", "position", "bounce_rate",
)

# ---------------------------------------------------------------- ad leads


def lead_field(name: str) -> Column:
    """First value that a lead form holds under a name."""
    hit = F.try_element_at(F.filter("field_data", lambda f: f["name"] == name), F.lit(1))
    return F.try_element_at(hit["values"], F.lit(1))


def normalize_ad_leads(raw: DataFrame, current: bool = False) -> DataFrame:
    """Ad-platform leads, one row per lead id, with email and phone pulled out."""
    leads = raw.where(F.col("lead_id").isNotNull()).select(
        "lead_id", "ad_id", "campaign_id", "form_id", "created_time",
        lead_field("email").alias("lead_email"), lead_field("phone_number").alias("lead_phone"), lead_field("full_name").alias("lead_name"),
        lead_field("city").alias("lead_city"),
    )
    return leads if current else leads.distinct()


# ---------------------------------------------------------------- packaged jobs


def _wh(spark, root):
    from growthlens.plans.warehouse import Warehouse

    return Warehouse.open(spark, root)


def run_load_funnel_stages(spark, root: str) -> DataFrame:
    """Stage dimension of the pipelines feed under ``root``."""
    return _wh(spark, root).stages


def run_load_staff_calendars(spark, root: str) -> DataFrame:
    """Calendar dimension with counsellors, from the calendars feed under ``root``."""
    return _wh(spark, root).calendars


def run_load_contacts(spark, root: str) -> DataFrame:
    """Current contacts with touch, UTM and visa fields."""
    return _wh(spark, root).contacts.select(*CONTACT_COLUMNS)


def run_load_opportunities(spark, root: str) -> DataFrame:
    """Current deals with canonical source and loss reason."""
    return _wh(spark, root).opportunities.select(*OPPORTUNITY_COLUMNS)


def run_load_appointments(spark, root: str) -> DataFrame:
    """Current appointments with outcome bucket and paid amount."""
    return _wh(spark, root).appointments.select(*APPOINTMENT_COLUMNS)


def run_load_submissions(spark, root: str) -> DataFrame:
    """Flattened form and survey fills."""
    return _wh(spark, root).submissions.select(*SUBMISSION_COLUMNS)


def run_load_conversations(spark, root: str) -> DataFrame:
    """Current conversations with channel."""
    return _wh(spark, root).conversations


def run_load_stage_events(spark, root: str) -> DataFrame:
    """Deal stage-change events from the message log."""
    return _wh(spark, root).stage_events


def run_load_payments(spark, root: str) -> DataFrame:
    """Current payments with net amount and counsellor."""
    return _wh(spark, root).payments.select(*PAYMENT_COLUMNS)


def run_load_ad_insights(spark, root: str) -> DataFrame:
    """Daily ad rows with restated pulls resolved."""
    return _wh(spark, root).ads.select(*AD_COLUMNS)


def run_load_web_reports(spark, root: str) -> DataFrame:
    """Typed web-analytics and search report rows."""
    return _wh(spark, root).web.select(*WEB_COLUMNS)


# ---------------------------------------------------------------- search ads

SEARCH_ADS_KEY = ("customer_id", "campaign_id", "date")


def _dated_search_ads(raw: DataFrame) -> DataFrame:
    dated = raw.withColumn("date", F.try_to_date(F.col("date"), "yyyy-MM-dd"))
    return dated.where(F.col("date").isNotNull() & F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull())


def normalize_search_ads(raw: DataFrame) -> DataFrame:
    """Current row per customer, campaign and day, with the cost in currency units.

    The row that landed last replaces a day's earlier figures; ties go to the greatest cost.
    """
    rows = current_version(_dated_search_ads(raw), SEARCH_ADS_KEY, "cost_micros")
    counts = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("impressions", "clicks")]
    values = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("conversions", "conversions_value")]
    spend = (F.coalesce("cost_micros", F.lit(0)).cast("decimal(19,0)") / F.lit(1_000_000)).cast("decimal(19,6)")
    return rows.select("customer_id", "campaign_id", "campaign_name", "date", spend.alias("spend"), *counts, *values)


def search_campaigns(raw: DataFrame) -> DataFrame:
    """Latest name and status of every search-ads campaign."""
    latest = _dated_search_ads(raw).groupBy("customer_id", "campaign_id").agg(F.max(F.struct("date", "landed_at", "campaign_name", "status")).alias("last"))
    return latest.select("customer_id", "campaign_id", "last.campaign_name", "last.status")


def run_load_search_ads(spark, root: str) -> DataFrame:
    return normalize_search_ads(spark.read.parquet(f"{root}/search_ads.parquet"))
