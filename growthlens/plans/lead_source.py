"""Where a lead came from.

What is known about a lead is reduced to facts (it filled a form, it holds a deal, an
ad campaign is behind it, ...) and to names of sources that single records suggest.
``SOURCE_RULES`` then names the source: a rule applies if all facts it needs hold and
none that it excludes, and the first rule that applies wins.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens import config
from growthlens.functions.columns import url_param


class Rule(NamedTuple):
    #: A source, or ``@`` and the name of a suggestion; a rule without a suggestion doesn't apply.
    source: str
    needs: str = ""
    excludes: str = ""


SOURCE_RULES = (
    Rule("No Activity", "junk"),
    Rule("Paid Social", "ad_form"),
    # Nobody who did more than write, and no marketing behind the contact.
    Rule("Queries", "chat", excludes="form booking deal payment marketed google"),
    Rule("@idle", excludes="form booking deal payment marketed google"),
    # Marketing traces, strongest first.
    Rule("Paid Social", "facebook email"),
    Rule("Paid Social", "ad_campaign"),
    Rule("Organic Search", "google"),
    Rule("@visit"),
    Rule("Walk-in", "walk_in"),
    Rule("Social media", "messenger email"),
    Rule("@form"),
    # The contact's own history.
    Rule("Queries", "chat", excludes="form deal email"),
    Rule("Paid Social", "paid_contact"),
    Rule("Organic Search", "web_contact"),
    Rule("@attribution"),
    Rule("Returning Client", "returning"),
    # No form was filled: how the lead turned up instead.
    Rule("Direct Bookings", "booking", excludes="form chat"),
    Rule("Unknown", "payment current_pipeline", excludes="form chat"),
    Rule("Legacy CRM", "payment", excludes="form chat"),
    Rule("Queries", "chat", excludes="form deal"),
    # What staff or the conversation say.
    Rule("@record"),
    Rule("Unknown", "legacy_pipeline"),
    Rule("@conversation"),
)

#: Platform, then patterns of its referrers and of its ``utm_source`` values.
PLATFORMS = (
    ("Instagram", "instagram", "^(ig|instagram)$"),
    ("LinkedIn", "linkedin", "linkedin"),
    ("TikTok", "tiktok", "tiktok"),
    ("YouTube", "youtube", "^$a"),
    ("Facebook", r"facebook|fb\.", "^(fb|facebook)$"),
)
MESSENGERS = ("Instagram", "WhatsApp", "TikTok")
_VISITS = {"organic search": "Organic Search", "referral": "Referral", "social media": "Social media", "direct": "Direct", "direct traffic": "Direct"}
_ATTRIBUTIONS = _VISITS | {"paid social": "Paid Social"}


def _text(name: str) -> Column:
    return F.lower(F.coalesce(F.col(name), F.lit("")))


def _any_of(words: tuple[str, ...], start: bool = False) -> str:
    return ("^" if start else "") + "(" + "|".join(words) + ")"


def _named(value: Column, names: dict[str, str]) -> Column:
    """The entry of ``value``, else NULL."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in names.items() for x in pair]), value)


def _from_google() -> Column:
    """Whether a campaign or medium marks the contact as coming from Google's free listings."""
    campaigns = F.array(_text("attribution_campaign"), _text("sub_campaign"), _text("_utm_campaign"))
    mediums = F.array(_text("_utm_medium"), _text("first_attribution_medium"), _text("latest_attribution_medium"))
    marked = F.exists(campaigns, lambda c: c.rlike(_any_of(config.GOOGLE_ORGANIC_CAMPAIGN_PREFIXES, start=True)))
    return marked | F.arrays_overlap(mediums, F.array(*map(F.lit, config.GOOGLE_ORGANIC_MEDIUMS)))


def with_evidence(leads: DataFrame) -> DataFrame:
    """Add ``facts`` and ``suggested`` (structs), ``utm_source``, ``platform`` and ``is_google_organic``."""
    leads = leads.withColumns({f"_utm_{part}": url_param(F.col("page_url"), f"utm_{part}") for part in ("source", "medium", "campaign")})
    leads = leads.withColumn("is_google_organic", _from_google())
    chat, event, source, referrer, pipeline = F.col("dm_channel"), F.col("form_source"), _text("_utm_source"), _text("referrer"), F.coalesce("pipeline", F.lit(""))
    searched = source.isin(*config.SEARCH_ENGINE_SOURCES) | source.rlike(_any_of(config.SEARCH_SOURCE_SUBSTRINGS)) | referrer.rlike(_any_of(config.SEARCH_REFERRER_SUBSTRINGS))
    platform = F.coalesce(*[F.when(referrer.rlike(r) | source.rlike(s), F.lit(name)) for name, r, s in PLATFORMS], F.lit("Other social"))
    seen_on_facebook = referrer.rlike(PLATFORMS[-1][1]) | source.rlike(PLATFORMS[-1][2])
    campaign = _text("sub_campaign")
    facts = {
        "junk": F.col("stage") == config.JUNK_STAGE,
        "ad_form": (event == "Paid Social") | ((campaign != "") & ~campaign.rlike(_any_of(config.GOOGLE_ORGANIC_CAMPAIGN_PREFIXES, start=True))),
        "form": F.col("has_sub"),
        "booking": F.col("a").isNotNull(),
        "deal": F.col("pipeline").isNotNull(),
        "payment": F.col("paid_ever"),
        "email": F.length("email") > 0,
        "chat": chat != "Email",
        "messenger": chat.isin(*MESSENGERS),
        "facebook": F.coalesce(chat == "Facebook", F.lit(False)) | seen_on_facebook,
        "ad_campaign": F.col("known_campaign"),
        "google": F.col("is_google_organic"),
        "marketed": F.col("canonical_source").isin("meta_paid", "organic_seo", "website_form"),
        "paid_contact": F.col("canonical_source") == "meta_paid",
        "web_contact": F.col("canonical_source").isin("organic_seo", "website_form"),
        "walk_in": F.col("walk_in"),
        "returning": F.col("first_opp_date") < F.col("since"),
        "current_pipeline": pipeline.rlike("^(L2C|CLT)"),
        "legacy_pipeline": pipeline.rlike(_any_of(config.LEGACY_PIPELINE_PREFIXES, start=True)),
    }
    visit = F.when(event.isin("Organic Search", "Referral", "Social media", "Direct", "Direct traffic"), _named(F.lower(event), _VISITS))
    suggested = {
        "idle": F.when(F.col("is_created"), F.lit("Unknown")).otherwise(F.lit("No Activity")),
        "visit": F.when((visit == "Referral") & searched, F.lit("Organic Search")).otherwise(visit),
        "form": F.nullif(event, F.lit("")),
        "attribution": F.coalesce(*[_named(_text(f"{which}_attribution_source"), _ATTRIBUTIONS) for which in ("first", "latest")]),
        "record": F.coalesce(_named(F.col("stored_lead_source"), dict(config.LEAD_SOURCE_FIELD_MAP)), _named(_text("raw_source"), dict(config.RAW_SOURCE_MAP))),
        "conversation": F.when(chat == "Phone/SMS", F.when(F.col("dm_last_type") == "TYPE_SMS", F.lit("SMS")).otherwise(F.lit("Direct call"))).when(
            chat.isin("Web Chat", "Email"), chat
        ),
    }
    return leads.withColumns(
        {
            "facts": F.struct(*[F.coalesce(holds, F.lit(False)).alias(name) for name, holds in facts.items()]),
            "suggested": F.struct(*[label.alias(name) for name, label in suggested.items()]),
            "utm_source": F.nullif(source, F.lit("")),
            "platform": F.when(chat.isin(*MESSENGERS, "Facebook"), chat).otherwise(platform),
        }
    )


def choose_source(rules: tuple[Rule, ...] = SOURCE_RULES) -> Column:
    """The source that the first applying rule names, else Unknown."""
    outcomes = []
    for rule in rules:
        holds = F.lit(True)
        for fact in rule.needs.split():
            holds = holds & F.col(f"facts.{fact}")
        for fact in rule.excludes.split():
            holds = holds & ~F.col(f"facts.{fact}")
        label = F.col(f"suggested.{rule.source[1:]}") if rule.source.startswith("@") else F.lit(rule.source)
        outcomes.append(F.when(holds, label))
    return F.coalesce(*outcomes, F.lit("Unknown"))
