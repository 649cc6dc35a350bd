"""Business rules and column helpers on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from growthlens import config
from growthlens.functions import campaign_key, classify, email_key, local_date, parse_flexible_time, phone_key
from growthlens.plans.attribution import region_of, url_param


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"x {dtype}").select(expr(F.col("x")).alias("y")).first().y


def test_campaign_key_decodes_and_keeps_alphanumerics(spark):
    assert _one(spark, campaign_key, "Spring%20%7C+Offer") == "springoffer"
    assert _one(spark, campaign_key, "spring | offer") == "springoffer"
    assert _one(spark, campaign_key, "%%20") is None


def test_phone_key_needs_eight_digits(spark):
    assert _one(spark, phone_key, "+61 (4) 9134-8139") == "491348139"
    assert _one(spark, phone_key, "12 34 567") is None


def test_email_key_trims_and_lowers(spark):
    assert _one(spark, email_key, "  Ana.Lee@Example.COM ") == "ana.lee@example.com"
    assert _one(spark, email_key, "   ") is None


def test_regions(spark):
    cases = {
        "Melbourne VIC": "Melbourne",
        "nsw": "Sydney",
        "Outside Melbourne, Sydney": "Others",
        " ": "Unidentified",
        None: "Unidentified",
        "Perth": "Others",
        "VIC": "Melbourne",
    }
    for city, region in cases.items():
        assert _one(spark, region_of, city) == region, city


def test_funnel_steps(spark):
    step = lambda c: classify(c, config.FUNNEL_STEP_RULES, config.FUNNEL_STEP_DEFAULT)
    assert _one(spark, step, "COE Payment Received") == "paid"
    assert _one(spark, step, "Show") == "show"
    assert _one(spark, step, "Won") == "coe_voe"
    assert _one(spark, step, "Booking Link Shared") == "booking"
    assert _one(spark, step, None) == "other"


def test_outcomes(spark):
    out = lambda c: classify(c, config.OUTCOME_RULES, config.OUTCOME_DEFAULT)
    assert [_one(spark, out, s) for s in ("Showed", "No-Show", "invalid", "booked", None)] == [
        "show", "noshow", "cancelled", "pending", "pending",
    ]


def test_flexible_times(spark):
    assert _one(spark, parse_flexible_time, "1700000000000") == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert _one(spark, parse_flexible_time, "2026-05-02T22:55:47.336952.000Z") == dt.datetime(2026, 5, 2, 22, 55, 47, 336952)
    assert _one(spark, parse_flexible_time, "not a date") is None


def test_local_date_shifts_ten_hours(spark):
    assert _one(spark, local_date, dt.datetime(2026, 3, 31, 14, 0), "timestamp_ntz") == dt.date(2026, 4, 1)
    assert _one(spark, local_date, dt.datetime(2026, 3, 31, 13, 59), "timestamp_ntz") == dt.date(2026, 3, 31)


def test_url_params_are_raw_and_absent_is_null(spark):
    url = "https://example.com/x?utm_source=Face%20book&utm_medium=&utm_campaign=a+b#frag"
    got = spark.createDataFrame([(url,)], "u string").select(
        url_param(F.col("u"), "utm_source").alias("s"),
        url_param(F.col("u"), "utm_medium").alias("m"),
        url_param(F.col("u"), "utm_campaign").alias("c"),
        url_param(F.col("u"), "utm_content").alias("t"),
    ).first()
    assert (got.s, got.m, got.c, got.t) == ("Face%20book", "", "a+b", None)
