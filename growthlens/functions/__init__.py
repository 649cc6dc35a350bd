"""Column-expression helpers: text keys, rule classification, local dates, parsing.

All helpers build JVM-side expressions (no Python UDFs), so they stay inside
whole-stage code generation.
"""

from growthlens.functions.columns import (
    blank_to_null,
    campaign_key,
    classify,
    email_key,
    first_nonempty,
    in_bounds,
    local_date,
    local_day_bounds,
    matches_any,
    parse_flexible_time,
    phone_key,
    ratio,
    to_number,
    ts_lit,
    utc_day_bounds,
)

__all__ = [
    "blank_to_null",
    "campaign_key",
    "classify",
    "email_key",
    "first_nonempty",
    "in_bounds",
    "local_date",
    "local_day_bounds",
    "matches_any",
    "parse_flexible_time",
    "phone_key",
    "ratio",
    "to_number",
    "ts_lit",
    "utc_day_bounds",
]
