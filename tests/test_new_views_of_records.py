"""Jobs over hand-made rows: booking tags, people, KPI restatements and the write-back of sources.

All people, pages and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from urllib.parse import unquote_plus

from growthlens.config import Window
from growthlens.plans import restatement, sessions
from growthlens.plans.attribution import run_latest_source_changes
from growthlens.sources import Feeds

EVENTS = "event_id string, session_id string, event_type string, appointment_id string, event_time timestamp_ntz, page_url string, landed_at timestamp_ntz"


def _plain_utm(url: str | None) -> dict | None:
    query = (url or "").split("#")[0].partition("?")[2]
    pairs = [p.partition("=")[::2] for p in query.split("&")]
    if not any(key in sessions.UTM_KEYS for key, _ in pairs):
        return None
    first = {}
    for key, value in pairs:
        first.setdefault(key, unquote_plus(value).strip() or None)
    return {key: first.get(key) for key in sessions.UTM_KEYS}


def test_bookings_carry_their_sessions_tags(spark):
    rng, start = random.Random(4), dt.datetime(2026, 5, 1, 9)
    urls = [
        None, "https://a.example/", "https://a.example/?utm_source=Face+book%20&utm_medium=", "https://a.example/?UTM_SOURCE=x", "https://a.example/#?utm_source=x",
        "https://a.example/?utm_source=&utm_source=b", "https://a.example/p?q=1&utm_campaign=50%25+%zz%C3%A9&utm_term=t#utm_source=n", "/?utm_content",
    ]
    rows = []
    for i in range(400):
        session = rng.choice(["s1", "s1", "s1", "s2", None, ""])
        kind = rng.choice(["page_view", "booking"])
        rows.append((f"e{i:03}", session, kind, f"a{i}" if kind == "booking" else None, start + dt.timedelta(minutes=20 * rng.randrange(60)), rng.choice(urls), start))
    copies = [(*r[:-1], start + dt.timedelta(days=2)) for r in rows[::3]]
    expected, carried = set(), {}
    for event_id, session, kind, appointment, at, url, _ in sorted(rows, key=lambda r: (r[4], r[0])):
        own = _plain_utm(url)
        if session and own is not None:
            carried[session] = own
        now = (carried.get(session) if session else own) or {}
        if kind == "booking":
            expected.add((event_id, session, appointment, at, *[now.get(k) for k in sessions.UTM_KEYS]))
    got = sessions.booking_utm(spark.createDataFrame(rows + copies, EVENTS)).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def test_restatements_add_up_and_equal_times_give_none(spark, small):
    window, early, late = Window(dt.date(2026, 5, 1), dt.date(2026, 5, 20)), dt.datetime(2026, 5, 12), dt.datetime(2026, 6, 30)
    feeds = Feeds(spark, small)
    rows = restatement.kpi_restatement(feeds, window, early, late).collect()
    assert {"total_leads", "meta_spend"} <= {r.metric for r in rows}
    assert all(abs(r.first_value + r.change - r.later_value) < 1e-9 and abs(r.change) > 1e-6 for r in rows)
    leads = restatement.as_known(feeds, late).contacts.select("date_added").collect()
    day = next(r for r in rows if r.metric == "total_leads")
    assert day.later_value == sum(r.date_added.date() == day.date for r in leads)
    assert restatement.kpi_restatement(feeds, window, late, late).count() == 0
