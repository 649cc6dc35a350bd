"""Each source rule on made-up evidence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from growthlens.plans.lead_source import SOURCE_RULES, choose_source

FACTS = sorted({f for rule in SOURCE_RULES for f in (rule.needs + " " + rule.excludes).split()})
NAMES = sorted({rule.source[1:] for rule in SOURCE_RULES if rule.source.startswith("@")})

CASES = [
    ("junk ad_form", {}, "No Activity"),
    ("ad_form form email", {"visit": "Referral"}, "Paid Social"),
    ("chat email", {"idle": "Unknown"}, "Queries"),
    ("email", {"idle": "No Activity", "attribution": "Direct"}, "No Activity"),
    ("facebook email form", {"visit": "Direct"}, "Paid Social"),
    ("facebook form", {"visit": "Direct"}, "Direct"),
    ("ad_campaign google form", {}, "Paid Social"),
    ("google form", {"visit": "Referral"}, "Organic Search"),
    ("walk_in booking form", {"form": "Paid Search"}, "Walk-in"),
    ("messenger email form chat", {"form": "Paid Search"}, "Social media"),
    ("form", {"form": "Paid Search"}, "Paid Search"),
    ("booking chat", {"attribution": "Referral"}, "Queries"),
    ("deal marketed paid_contact", {}, "Paid Social"),
    ("deal marketed web_contact", {}, "Organic Search"),
    ("deal returning", {"attribution": "Referral"}, "Referral"),
    ("deal returning booking", {}, "Returning Client"),
    ("booking email payment", {}, "Direct Bookings"),
    ("payment deal current_pipeline", {"record": "Event"}, "Unknown"),
    ("payment deal", {"record": "Event"}, "Legacy CRM"),
    ("booking chat email", {"record": "Event"}, "Queries"),
    ("deal chat legacy_pipeline", {"record": "Event"}, "Event"),
    ("deal chat legacy_pipeline", {"conversation": "SMS"}, "Unknown"),
    ("deal chat", {"conversation": "SMS"}, "SMS"),
    ("deal", {}, "Unknown"),
]


def test_each_rule_names_its_source(spark):
    rows = [(tuple(f in facts.split() for f in FACTS), tuple(names.get(n) for n in NAMES)) for facts, names, _ in CASES]
    schema = f"facts struct<{','.join(f'{f}:boolean' for f in FACTS)}>, suggested struct<{','.join(f'{n}:string' for n in NAMES)}>"
    got = spark.createDataFrame(rows, schema).coalesce(1).select(choose_source().alias("s"), F.monotonically_increasing_id().alias("i")).orderBy("i").collect()
    assert [r.s for r in got] == [source for _, _, source in CASES]


@pytest.mark.parametrize("rule", SOURCE_RULES)
def test_rules_do_not_contradict_themselves(rule):
    assert not set(rule.needs.split()) & set(rule.excludes.split())
