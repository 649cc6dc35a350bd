"""Why past figures moved: daily KPIs as known at one time beside the same KPIs as known later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.config import DEFAULTS, Window
from growthlens.functions import ts_lit
from growthlens.plans.kpis import DAILY_KPI_COLUMNS, daily_kpis
from growthlens.plans.warehouse import Warehouse
from growthlens.sources import Feeds

#: Feeds behind the daily KPIs that tell when their rows landed.
LANDED_FEEDS = ("crm_contacts", "crm_appointments", "crm_opportunities", "ad_insights", "web_reports")
#: Differences up to this one are rounding.
TOLERANCE = 1e-6


def as_known(feeds: Feeds, at: dt.datetime) -> Warehouse:
    """The warehouse from only those rows that had landed by ``at``."""
    return Warehouse(feeds.with_override(**{name: feeds[name].where(F.col("landed_at") <= ts_lit(at)) for name in LANDED_FEEDS}))


def kpi_restatement(feeds: Feeds, window: Window, first_as_of: dt.datetime, later_as_of: dt.datetime) -> DataFrame:
    """One row per date and KPI whose value changed between two times of knowledge.

    Late, corrected and restated rows all show up here; equal times give no rows.
    """
    metrics = [c for c in DAILY_KPI_COLUMNS if c != "date"]

    def known(at: dt.datetime, name: str) -> DataFrame:
        days = daily_kpis(as_known(feeds, at), window.since, window.until)
        return days.select("date", *[F.col(c).cast("double").alias(c) for c in metrics]).unpivot("date", metrics, "metric", name)

    change = F.col("later_value") - F.col("first_value")
    both = known(first_as_of, "first_value").join(known(later_as_of, "later_value"), ["date", "metric"])
    return both.where(F.abs(change) > TOLERANCE).withColumn("change", change)


def run_kpi_restatement(spark, root: str, window: Window = DEFAULTS.window, first_as_of: dt.datetime = DEFAULTS.as_of, later_as_of: dt.datetime = DEFAULTS.load_as_of) -> DataFrame:
    return kpi_restatement(Feeds(spark, root), window, first_as_of, later_as_of)
