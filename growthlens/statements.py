"""Independent SQL statements of what several jobs return, for testing.

Each ``plans/<query>.sql`` file states one job's result in DuckDB SQL over
the raw feeds (registered as views under their feed names).  They all start
from ``plans/warehouse.sql``, which normalizes the feeds in SQL.  Parameters
are written ``{since}``, ``{until}``, ``{prior_since}``, ``{prior_until}``,
``{as_of}``, ``{as_of_date}`` and ``{load_as_of}`` and filled from the default run parameters.
"""

from __future__ import annotations

from pathlib import Path

from growthlens.config import DEFAULTS, RunDefaults

SQL_DIR = Path(__file__).parent / "plans"
PRELUDE = "warehouse.sql"


def parameters(defaults: RunDefaults = DEFAULTS) -> dict[str, str]:
    w = defaults.window
    p = w.prior()
    ts = lambda t: f"TIMESTAMP '{t:%Y-%m-%d %H:%M:%S}'"
    d = lambda x: f"DATE '{x:%Y-%m-%d}'"
    return {
        "since": d(w.since),
        "until": d(w.until),
        "prior_since": d(p.since),
        "prior_until": d(p.until),
        "as_of": ts(defaults.as_of),
        "load_as_of": ts(defaults.load_as_of),
        "as_of_date": d(defaults.as_of.date()),
    }


def render(sql: str, params: dict[str, str]) -> str:
    for k, v in params.items():
        sql = sql.replace("{" + k + "}", v)
    return sql


def sql_statements(defaults: RunDefaults = DEFAULTS) -> dict[str, str]:
    """Query name to complete DuckDB SQL for the default parameters."""
    params = parameters(defaults)
    prelude = (SQL_DIR / PRELUDE).read_text(encoding="utf-8")
    out = {}
    for f in sorted(SQL_DIR.glob("*.sql")):
        if f.name == PRELUDE:
            continue
        out[f.stem] = render(prelude + "\n" + f.read_text(encoding="utf-8"), params)
    return out


__all__ = ["parameters", "render", "sql_statements"]
