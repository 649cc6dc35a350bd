"""Generic DataFrame operators shared by the jobs."""

from growthlens.operators.components import connected_components
from growthlens.operators.core import (
    asof_join,
    current_version,
    latest_per_key,
    scalar_columns,
)
from growthlens.operators.periods import (
    assign_periods,
    calendar_buckets,
    compare_periods,
    date_spine,
    window_periods,
)
from growthlens.operators.shaping import top_k, with_totals

__all__ = [
    "asof_join",
    "assign_periods",
    "calendar_buckets",
    "compare_periods",
    "connected_components",
    "current_version",
    "date_spine",
    "latest_per_key",
    "scalar_columns",
    "top_k",
    "window_periods",
    "with_totals",
]
