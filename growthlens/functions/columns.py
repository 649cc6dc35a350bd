"""Reusable column expressions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from growthlens import config

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: ColumnOrName) -> Column:
    """Empty string becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(c != "", c)


def first_nonempty(*cols: ColumnOrName) -> Column:
    """First argument that is neither NULL nor the empty string."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def matches_any(lowered: Column, tests: Iterable[tuple[str, str]]) -> Column:
    """OR of ``contains``/``equals`` tests on an already lower-cased column."""
    cond = None
    for kind, text in tests:
        t = lowered.contains(text) if kind == "contains" else lowered == text
        cond = t if cond is None else (cond | t)
    return cond if cond is not None else F.lit(False)


def classify(c: ColumnOrName, rules: Sequence[config.Rule], default: str | None) -> Column:
    """Label a text column by ordered case-insensitive rules; first match wins.

    NULL input falls through to ``default``.
    """
    lowered = F.lower(_col(c))
    expr = None
    for label, tests in rules:
        cond = F.coalesce(matches_any(lowered, tests), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def local_date(ts: ColumnOrName, offset_hours: int = config.LOCAL_OFFSET_HOURS) -> Column:
    """Business-local calendar date of a naive UTC timestamp (fixed offset)."""
    return F.to_date(_col(ts) + F.make_dt_interval(F.lit(0), F.lit(offset_hours)))


def local_day_bounds(since: dt.date, until: dt.date, offset_hours: int = config.LOCAL_OFFSET_HOURS) -> tuple[dt.datetime, dt.datetime]:
    """UTC half-open [lo, hi) timestamps whose local dates fall in [since, until].

    Filtering on these raw bounds is equivalent to filtering on ``local_date``
    and, unlike it, reaches Parquet statistics.
    """
    lo = dt.datetime.combine(since, dt.time()) - dt.timedelta(hours=offset_hours)
    hi = dt.datetime.combine(until + dt.timedelta(days=1), dt.time()) - dt.timedelta(hours=offset_hours)
    return lo, hi


def utc_day_bounds(since: dt.date, until: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """UTC half-open [lo, hi) timestamps of the UTC dates since..until."""
    return local_day_bounds(since, until, 0)


def ts_lit(value: dt.datetime) -> Column:
    """A naive timestamp literal, independent of the session and machine time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def in_bounds(ts: ColumnOrName, bounds: tuple[dt.datetime, dt.datetime]) -> Column:
    lo, hi = bounds
    c = _col(ts)
    return (c >= ts_lit(lo)) & (c < ts_lit(hi))


def email_key(c: ColumnOrName) -> Column:
    """Trimmed, lower-cased e-mail; NULL when empty."""
    return blank_to_null(F.lower(F.trim(_col(c))))


def phone_key(c: ColumnOrName) -> Column:
    """Last nine digits of the digits in a phone number, if it has at least eight."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(digits) >= 8, F.substring(digits, -9, 9))


# Percent-escapes decoded in campaign names before keying, in this order,
# followed by '+' read as a space.
CAMPAIGN_ESCAPES = (("%7c", "|"), ("%2f", "/"), ("%2b", "+"), ("%20", " "), ("%26", "&"))


def campaign_key(c: ColumnOrName) -> Column:
    """Join key of a campaign name: lower-cased, decoded, only [a-z0-9] kept."""
    out = F.lower(_col(c))
    for code, char in CAMPAIGN_ESCAPES:
        out = F.replace(out, F.lit(code), F.lit(char))
    out = F.replace(out, F.lit("+"), F.lit(" "))
    return blank_to_null(F.regexp_replace(out, r"[^a-z0-9]", ""))


def to_number(c: ColumnOrName) -> Column:
    """Text parsed as a double; NULL when it does not parse."""
    return _col(c).try_cast("double")


def parse_flexible_time(c: ColumnOrName) -> Column:
    """Epoch milliseconds (all digits) or ISO-8601 text to a naive UTC timestamp.

    ISO text is read up to its seconds fraction; a trailing zone marker is
    ignored because the feeds write UTC.  Anything else is NULL.
    """
    c = _col(c)
    trimmed = F.trim(c)
    epoch = ts_lit(dt.datetime(1970, 1, 1)) + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (trimmed.try_cast("decimal(20,0)") / 1000).cast("decimal(18,6)")
    )
    iso = F.regexp_extract(trimmed, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)", 1)
    iso_ts = F.replace(iso, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz")
    return F.when(trimmed.rlike(r"^[0-9]+$"), epoch).otherwise(F.when(iso != "", iso_ts))


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as a double; NULL when the denominator is zero or NULL."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return F.when(d != 0, n / d)


def url_param(url: Column, name: str) -> Column:
    """Raw text of a query parameter up to the next & or #; NULL when absent."""
    return F.when(url.contains(f"{name}="), F.regexp_extract(url, f"{name}=([^&#]*)", 1))
