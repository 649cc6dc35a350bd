"""Business rules as data.

Every keyword list below is matched case-insensitively, in the order given,
first match wins, unless a rule says ``equals``.  Jobs take these as defaults;
callers can pass their own rule tuples.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# A rule set is an ordered tuple of (label, tests); a test is (kind, text) with
# kind "contains" or "equals", compared on the lower-cased value.
Rule = tuple[str, tuple[tuple[str, str], ...]]


def _c(*words: str) -> tuple[tuple[str, str], ...]:
    return tuple(("contains", w) for w in words)


# Canonical lead source of a free-text source field.
CANONICAL_SOURCE_RULES: tuple[Rule, ...] = (
    ("meta_paid", _c("facebook", "instagram", "meta", " fb", "ig ", "ig_")),
    ("organic_seo", _c("google", "seo", "organic")),
    ("chatbot", _c("chat", "bot")),
    ("referral", _c("refer")),
    ("website_form", _c("form", "contact us", "website", "homepage")),
    ("survey", _c("survey", "quiz", "calculator")),
)
CANONICAL_SOURCE_DEFAULT = "other"

# Canonical loss reason of a deal's free-text lost reason.
LOSS_REASON_RULES: tuple[Rule, ...] = (
    ("not_qualified", _c("not eligible", "not qualified", "doesn't qualify", "no points", "ineligible")),
    ("no_response", _c("no response", "unreachable", "ghost", "no answer", "did not respond", "not responding")),
    ("budget", _c("budget", "too expensive", "cost", "afford", "price")),
    ("competitor", _c("competitor", "went elsewhere", "other agent")),
)
LOSS_REASON_DEFAULT = "other"

# Appointment outcome bucket of a free-text appointment status.
OUTCOME_RULES: tuple[Rule, ...] = (
    ("show", (("contains", "showed"), ("equals", "show"))),
    ("noshow", _c("noshow", "no-show", "no show")),
    ("cancelled", _c("cancel", "invalid")),
)
OUTCOME_DEFAULT = "pending"

# Funnel step of a pipeline stage name.
FUNNEL_STEP_RULES: tuple[Rule, ...] = (
    ("lead", _c("new lead", "qualifier", "pre sales")),
    ("booking", _c("book", "appointment")),
    ("show", (("contains", "post consultation"), ("equals", "show"))),
    ("initial_requested", _c("initial req", "initial received")),
    ("paid", _c("paid", "payment")),
    ("coe_voe", (("contains", "coe"), ("contains", "voe"), ("equals", "won"))),
)
FUNNEL_STEP_DEFAULT = "other"

# Office of a calendar, from its name.
OFFICE_RULES: tuple[Rule, ...] = (
    ("Melbourne", _c("melb", "geelong")),
    ("Sydney", _c("sydney", "parramatta")),
    ("Online", _c("online")),
)
OFFICE_DEFAULT = "Other"

# City tests of the two regions; a city matching both or neither is Others.
REGION_MELBOURNE = (("contains", "melb"), ("contains", "victoria"), ("equals", "vic"))
REGION_SYDNEY = (("contains", "sydney"), ("contains", "wales"), ("equals", "nsw"))

# Pipelines by type; exactly these six are canonical.
PIPELINE_TYPES = {
    "L2C - Education": "admissions",
    "CLT - Onshore Admission": "admissions",
    "L2C - VISA": "visa",
    "CLT - VISA": "visa",
    "L2C - Skill Migration": "visa",
    "Accounts": "accounts",
}
QUERY_PIPELINE = "Query Management"
SALES_PIPELINE_PREFIX = "L2C"

# Conversions: pipeline names, stage names (exact) and whether a won status counts.
COE_PIPELINES = ("L2C - Education", "CLT - Onshore Admission")
COE_STAGES = ("COE Received", "Initial Received")
POC_PIPELINES = ("CLT - VISA",)
POC_STAGES = ("Application Submitted", "Acknowledgment Sent + Doc")

# Conversation channel tokens, tested on upper-cased last message type, then type.
CHANNEL_TOKENS = (
    ("Facebook", ("FACEBOOK",), ("TYPE_FB_MESSENGER",)),
    ("Instagram", ("INSTAGRAM",), ()),
    ("WhatsApp", ("WHATSAPP",), ()),
    ("TikTok", ("TIKTOK",), ()),
    ("Google Business", ("GMB",), ()),
    ("Web Chat", ("LIVE_CHAT", "WEBCHAT"), ()),
)
EMAIL_TOKENS = ("EMAIL",)
PHONE_TOKENS = ("SMS", "CALL", "PHONE", "VOICEMAIL", "NO_SHOW")
# Best-conversation priority: these first, in order; all others tie after them.
CHANNEL_PRIORITY = ("Facebook", "Instagram", "WhatsApp", "TikTok")

# Ad-platform rules.
LEAD_OBJECTIVES = ("OUTCOME_LEADS", "LEAD_GENERATION", "OUTCOME_SALES", "CONVERSIONS", "LEADS")
LEAD_EVENTS = ("lead", "offsite_conversion.fb_pixel_lead", "offsite_conversion.fb_pixel_custom")
MESSAGING_EVENT = "onsite_conversion.messaging_conversation_started_7d"
CALL_EVENT = "click_to_call_native_call_placed"

# Web-analytics conversion events (exact names).
WEB_CONVERSION_EVENTS = ("contact_us", "generate_lead", "book_consultation_page", "blogs_to_consultation")

# Lead-source values considered generic (exact, case-sensitive); '' too.
GENERIC_SOURCES = ("Social media", "Paid Social", "Direct traffic", "Organic Search", "Referral", "Email", "SMS", "Direct", "")

# Lead-cohort exclusions: bot contact names (exact) and internal form prefix.
BOT_CONTACT_NAMES = ("insta user", "insta ai")
INTERNAL_FORM_PREFIX = "Query Management"

# Stage rank by lower-cased stage-name prefix; anything else ranks 6.
STAGE_RANK_PREFIXES = (
    ("new lead", 1),
    ("no show", 1),
    ("pre sales (1)", 2),
    ("pre sales (2)", 3),
    ("booking link", 4),
    ("post consultation", 5),
)
STAGE_RANK_OTHER = 6
PARKING_STAGE = "Parking Lot"

# Follow-up appointment titles.
FOLLOW_UP_PATTERN = r"(?i)follow[ -]?up"

# Hours added to UTC for the business's local date.
LOCAL_OFFSET_HOURS = 10

# Appointment slots a counsellor offers per weekday.
SLOTS_PER_WEEKDAY = 13


@dataclass(frozen=True)
class Window:
    """An inclusive date window; ``prior`` has equal length and ends the day before."""

    since: dt.date
    until: dt.date

    @property
    def days(self) -> int:
        return (self.until - self.since).days + 1

    def prior(self) -> "Window":
        end = self.since - dt.timedelta(days=1)
        return Window(end - dt.timedelta(days=self.days - 1), end)


@dataclass(frozen=True)
class RunDefaults:
    """Default parameters of the packaged ``run_*`` jobs."""

    window: Window = field(default_factory=lambda: Window(dt.date(2026, 4, 1), dt.date(2026, 6, 30)))
    as_of: dt.datetime = dt.datetime(2026, 7, 1, 0, 0, 0)
    # "Now" of the loading and upkeep jobs: just after the last landed rows.
    load_as_of: dt.datetime = dt.datetime(2027, 1, 1, 0, 0, 0)
    fx: float = 1.0


DEFAULTS = RunDefaults()

# Lead attribution (flagship lead detail) ------------------------------------

# utm_source values (exact, lower-cased) and referrer/utm_source substrings that
# make a Referral event an organic search visit.
SEARCH_ENGINE_SOURCES = ("google", "bing", "chatgpt", "perplexity", "gemini", "duckduckgo", "yahoo", "yandex", "brave", "claude")
SEARCH_SOURCE_SUBSTRINGS = ("chatgpt", "perplexity", "gemini")
SEARCH_REFERRER_SUBSTRINGS = ("google", "bing", "chatgpt", "perplexity", "yahoo", "duckduckgo", "brave", "yandex", "gemini", "claude")

# Google-organic markers: campaign prefixes and medium values.
GOOGLE_ORGANIC_CAMPAIGN_PREFIXES = ("gbp", "gmb")
GOOGLE_ORGANIC_MEDIUMS = ("gbp", "gmb", "organic")

# CRM lead-source custom field values and the refined source each maps to.
LEAD_SOURCE_FIELD_MAP = (
    ("Walk-in", "Walk-in"),
    ("Meta Ads", "Paid Social"),
    ("Social Media DM", "Social media"),
    ("Website Form", "Organic Search"),
    ("Chatbot", "Web Chat"),
    ("Email Marketing", "Email"),
)
# Raw contact source values (lower-cased, exact) and their refined source.
RAW_SOURCE_MAP = (
    ("check-in app", "Walk-in"),
    ("fb", "Paid Social"),
    ("facebook", "Paid Social"),
    ("ig", "Social media"),
    ("instagram", "Social media"),
)
# Pipelines whose name starts with one of these are legacy imports.
LEGACY_PIPELINE_PREFIXES = ("Legacy", "Old CRM", "Archive")
# Appointment titles marking a walk-in (lower-cased substrings).
WALK_IN_TITLES = ("walk-in", "walk in")
# Stage that marks junk leads; they are reported as No Activity.
JUNK_STAGE = "Junk Leads"

# Display groups of refined sources for source summaries.
DISPLAY_GROUPS = (
    ("Paid Social", "Paid Leads"),
    ("Paid Search", "Paid Leads"),
    ("Organic Search", "Organic Search"),
    ("Social media", "Social media"),
    ("Referral", "Referral"),
    ("Walk-in", "Walk-in"),
    ("Direct", "Direct"),
    ("Queries", "Queries"),
)
DISPLAY_GROUP_OTHER = "Others"
