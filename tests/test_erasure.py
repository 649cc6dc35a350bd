"""Erased people are gone from every feed and table; nobody else is touched. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from growthlens.operators.tables import SnapshotStore
from growthlens.plans.erasure import erase_people, keys_of_people, personal_keys, without_people
from growthlens.plans.warehouse import Warehouse
from growthlens.sources import Feeds


def test_duplicate_contacts_are_found_through_shared_keys(spark):
    contacts = spark.createDataFrame(
        [("a", "Ann@x.test ", None), ("b", "ann@x.test", "+61 400 000 001"), ("c", None, "0400000001"), ("d", "dan@x.test", None), ("e", None, None)],
        "contact_id string, email string, phone string",
    )
    requested = spark.createDataFrame([("a",), ("a",), ("unknown",), (None,)], "contact_id string")
    keys = {tuple(row) for row in keys_of_people(contacts, requested).collect()}
    assert keys == {("contact", "a"), ("contact", "b"), ("contact", "c"), ("email", "ann@x.test"), ("phone", "400000001")}

    erased = keys_of_people(contacts, requested)
    payments = spark.createDataFrame(
        [(1, "a", None), (2, None, " ANN@x.test"), (3, None, None), (4, "d", "dan@x.test"), (4, "d", "dan@x.test")], "n int, contact_id string, contact_email string"
    )
    left = without_people(payments, personal_keys()["crm_payments"], erased)
    assert left.columns == payments.columns and sorted(row["n"] for row in left.collect()) == [3, 4, 4]


def test_rows_stay_in_place_when_erased_keys_are_few(spark):
    keys = spark.createDataFrame([("contact", "a"), ("email", "ann@x.test")], "kind string, value string")
    fills = spark.createDataFrame([(1, "a", None), (2, "b", "Ann@x.test"), (3, None, None), (4, "b", "bob@x.test")], "n int, contact_id string, email string")
    left = without_people(fills, personal_keys()["crm_submissions"], keys, shared=True)
    assert "hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
    assert sorted(row["n"] for row in left.collect()) == [3, 4]


def test_nobody_comes_back_from_cleaned_feeds(spark, small, tmp_path):
    feeds = Feeds(spark, small)
    contacts = Warehouse(feeds).contacts
    requested = contacts.where("crc32(contact_id) % 10 = 0").select("contact_id")
    gone = {row[1] for row in keys_of_people(contacts, requested).where("kind = 'contact'").collect()}
    counts = erase_people(feeds, requested, str(tmp_path / "feeds"), str(tmp_path / "store"), dt.datetime(2100, 1, 1)).collect()
    assert {row["table_name"] for row in counts} == set(personal_keys())
    for name, removed, kept in counts:
        assert removed + kept == feeds[name].count()
        cleaned = spark.read.parquet(str(tmp_path / "feeds" / f"{name}.parquet"))
        assert cleaned.count() == kept and cleaned.schema == feeds[name].schema
    store = SnapshotStore(spark, str(tmp_path / "store"))
    for table in ("contacts", "opportunities", "appointments", "submissions", "payments", "messages", "stage_timeline", "lead_bridge"):
        assert not gone & {row[0] for row in store.read(table).select("contact_id").distinct().collect()}, table
    left = Warehouse(Feeds(spark, str(tmp_path / "feeds"))).contacts
    assert left.count() == contacts.count() - len(gone)
    assert keys_of_people(left, requested).isEmpty()
