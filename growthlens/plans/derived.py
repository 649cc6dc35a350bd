"""Upkeep of the daily KPIs and the stage timeline without building them anew.

Before rows of a feed change, the days and contacts that the old and the new versions
touch are put on record; only these are recomputed afterwards. The record is cleared
last, so a run that stops in between is made good by the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.operators import date_spine
from growthlens.operators.tables import SnapshotStore
from growthlens.plans import funnels, kpis
from growthlens.plans.loads import stage_events
from growthlens.plans.warehouse import Warehouse

#: Times that name the days of the KPI table to which a row counts, and the id that its versions share.
DATED_VERSIONS = {
    "crm_contacts": ("contact_id", ("date_added",)),
    "crm_appointments": ("appointment_id", ("start_time",)),
    "crm_opportunities": ("opportunity_id", ("created_at", "updated_at")),
}
#: Report dates and their forms. They are part of the key, so a correction never moves to another day.
DATED_REPORTS = {"ad_insights": ("date_start", "yyyy-MM-dd"), "web_reports": ("date", "yyyyMMdd")}


def _days(*columns: Column) -> Column:
    return F.explode(F.array_compact(F.array(*columns))).alias("date")


def _month(column: str) -> Column:
    return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit("none"))


def _put_on_record(store: SnapshotStore, name: str, keys: DataFrame) -> None:
    pending = store.read(name)
    store.commit(name, (keys if pending is None else keys.unionByName(pending)).distinct())


def record_changes(store: SnapshotStore, feed: str, batch: DataFrame) -> None:
    """Put on record what a batch of landed rows is going to change. Call it before the rows are merged."""
    if feed in DATED_VERSIONS:
        key, times = DATED_VERSIONS[feed]
        columns = [*times, *(["contact_id"] if feed == "crm_opportunities" else [])]
        rows, stored = batch.select(*columns), store.read(f"raw_{feed}")
        if stored is not None:
            rows = rows.unionByName(stored.join(batch.select(key).distinct(), key, "left_semi").select(*columns))
        _put_on_record(store, f"_days_{feed}", rows.select(_days(*[F.to_date(c) for c in times])))
        if feed == "crm_opportunities":
            _put_on_record(store, f"_contacts_{feed}", rows.select("contact_id").dropna())
    elif feed in DATED_REPORTS:
        column, form = DATED_REPORTS[feed]
        _put_on_record(store, f"_days_{feed}", batch.select(_days(F.try_to_date(F.col(column).cast("string"), form))))
    elif feed == "crm_messages":
        events, deals = stage_events(batch), store.read("raw_crm_opportunities")
        contacts = events.select("contact_id")
        if deals is not None:
            contacts = contacts.unionByName(deals.join(events.select("opportunity_id").distinct(), "opportunity_id", "left_semi").select("contact_id"))
        _put_on_record(store, f"_contacts_{feed}", contacts.dropna())


def _on_record(store: SnapshotStore, prefix: str) -> tuple[list[str], DataFrame | None]:
    """Names of the records of a kind that hold anything, and their distinct keys."""
    found = {name: store.read(name) for name in store.tables() if name.startswith(prefix)}
    found = {name: keys for name, keys in found.items() if not keys.isEmpty()}
    keys = None
    for more in found.values():
        keys = more if keys is None else keys.unionByName(more)
    return list(found), None if keys is None else keys.distinct()


def _clear(store: SnapshotStore, names: list[str]) -> None:
    for name in names:
        store.commit(name, store.read(name).where(F.lit(False)))


def merge_events(store: SnapshotStore, messages: DataFrame) -> None:
    """Add the stage changes among new messages to the stored ones; only their months are written again."""
    events, month = stage_events(messages), _month("changed_at")
    months = [row[0] for row in events.select(month).distinct().collect()]
    if months:
        split_by_month(store, "stage_events", "changed_at")
        known = store.read("stage_events", months)
        store.commit("stage_events", (events if known is None else known.unionByName(events)).distinct(), month)


def split_by_month(store: SnapshotStore, name: str, column: str) -> None:
    """Store a table by month that was stored as a whole before."""
    if store.exists(name) and not store.has_parts(name) and not store.read(name).isEmpty():
        store.commit(name, store.read(name), _month(column))


def update_timeline(store: SnapshotStore, wh: Warehouse) -> None:
    """Recompute the timeline of the contacts on record and rewrite the months in which it differs."""
    names, contacts = _on_record(store, "_contacts_")
    if contacts is None:
        return
    split_by_month(store, "stage_timeline", "obs_date")
    month = _month("obs_date")
    fresh = store.commit("_timeline_rows", funnels.observed_timeline(wh, contacts))
    stored = store.read("stage_timeline")
    known = fresh.where(F.lit(False)) if stored is None else stored.join(contacts, "contact_id", "left_semi").select(*fresh.columns)
    differing = known.exceptAll(fresh).unionByName(fresh.exceptAll(known))
    months = [row[0] for row in differing.select(month).distinct().collect()]
    if months:
        rows = fresh.where(month.isin(months))
        if stored is not None:
            rows = rows.unionByName(store.read("stage_timeline", months).join(contacts, "contact_id", "left_anti"))
        store.commit("stage_timeline", rows, month, months)
    _clear(store, names)


def update_daily_kpis(store: SnapshotStore, wh: Warehouse) -> None:
    """Recompute the KPIs of the days on record, and of days that the table lacks between its first and last record."""
    names, touched = _on_record(store, "_days_")
    if touched is None:
        return
    first, last = kpis.recorded_days(wh)
    if first is not None:
        recorded, stored = date_spine(store.spark, first, last), store.read("daily_kpis")
        days = recorded
        if stored is not None:
            days = recorded.join(stored, "date", "left_anti").unionByName(recorded.join(touched, "date", "left_semi")).distinct()
        low, high = days.agg(F.min("date"), F.max("date")).first()
        rows = None if stored is None else stored.join(recorded, "date", "left_semi").join(days, "date", "left_anti")
        if low is not None:
            fresh = kpis.daily_kpis(wh, low, high).join(days, "date", "left_semi")
            rows = fresh if rows is None else rows.unionByName(fresh)
        store.commit("daily_kpis", rows)
    _clear(store, names)
