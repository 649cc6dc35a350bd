"""Reporting periods: current and prior windows, calendar buckets, comparisons."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from growthlens.config import Window

PERIOD_SCHEMA = T.StructType(
    [
        T.StructField("period_id", T.IntegerType(), False),
        T.StructField("tag", T.StringType(), False),
        T.StructField("since", T.DateType(), False),
        T.StructField("until", T.DateType(), False),
    ]
)


def window_periods(spark: SparkSession, window: Window, with_prior: bool = True) -> DataFrame:
    """Periods frame ``(period_id, tag, since, until)``: current and its prior."""
    rows = [(0, "current", window.since, window.until)]
    if with_prior:
        prior = window.prior()
        rows.append((1, "prior", prior.since, prior.until))
    return spark.createDataFrame(rows, PERIOD_SCHEMA)


def assign_periods(df: DataFrame, date_col: str | Column, periods: DataFrame) -> DataFrame:
    """Tag each row with every period containing its date (inclusive).

    The periods frame is tiny and fixed by the caller, so it is broadcast and
    the range condition is evaluated map-side; overlapping periods duplicate
    a row once per period, as intended.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    extra = [c for c in periods.columns if c not in ("since", "until") and c not in df.columns]
    p = F.broadcast(periods.select(*extra, F.col("since").alias("_p_since"), F.col("until").alias("_p_until")))
    return df.join(p, (d >= F.col("_p_since")) & (d <= F.col("_p_until")), "inner").drop("_p_since", "_p_until")


def date_spine(spark: SparkSession, since: dt.date, until: dt.date, name: str = "date") -> DataFrame:
    """One row per date of since..until."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(since), F.lit(until), F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def bucket_start(d: Column, grain: str) -> Column:
    """Start date of the calendar bucket containing ``d``."""
    if grain == "day":
        return d
    if grain in ("week", "week_mon"):
        return F.date_sub(d, F.weekday(d))
    if grain == "week_sat":
        # weekday(): Monday 0 .. Sunday 6; Saturday is 5.
        return F.date_sub(d, (F.weekday(d) + 2) % 7)
    if grain == "tier":
        dom = F.dayofmonth(d)
        first = F.trunc(d, "month")
        return F.when(dom <= 10, first).when(dom <= 20, F.date_add(first, 10)).otherwise(F.date_add(first, 20))
    if grain in ("month", "quarter", "year"):
        return F.trunc(d, grain)
    raise ValueError(f"unknown grain {grain!r}")


def calendar_buckets(spark: SparkSession, since: dt.date, until: dt.date, grain: str) -> DataFrame:
    """Buckets of the grain clipped to since..until: ``(period_start, period_end)``.

    ``period_start`` is the clipped start, so the first bucket may be partial.
    """
    days = date_spine(spark, since, until, "d").withColumn("_b", bucket_start(F.col("d"), grain))
    return days.groupBy("_b").agg(F.min("d").alias("period_start"), F.max("d").alias("period_end")).drop("_b")


def compare_periods(
    long: DataFrame,
    keys: Sequence[str],
    value_col: str = "value",
    rates: Sequence[str] = (),
    lower_is_better: Sequence[str] = (),
    metric_col: str = "metric",
) -> DataFrame:
    """Current beside prior with percent change, point change and an improved flag.

    ``long`` has ``keys``, ``tag`` (current or prior) and ``value_col``.  Percent
    change is NULL when prior is 0 or NULL; rates (named in ``rates`` by the
    ``metric_col`` value) get a point change instead.
    """
    wide = long.groupBy(*keys).pivot("tag", ["current", "prior"]).agg(F.first(value_col))
    cur, pri = F.col("current").cast("double"), F.col("prior").cast("double")
    metric = F.col(metric_col)
    is_rate = metric.isin(list(rates)) if rates else F.lit(False)
    lower = metric.isin(list(lower_is_better)) if lower_is_better else F.lit(False)
    return wide.select(
        *keys,
        cur.alias("current"),
        pri.alias("prior"),
        F.when(~is_rate & (pri != 0), (cur - pri) / pri).alias("pct_change"),
        F.when(is_rate, cur - pri).alias("point_change"),
        F.when(cur.isNull() | pri.isNull(), F.lit(None).cast("boolean"))
        .when(lower, cur < pri)
        .otherwise(cur > pri)
        .alias("improved"),
    )
