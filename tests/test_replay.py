"""Replays of a past range repair lost pulls and never undo newer rows."""

from __future__ import annotations

import datetime as dt

import pytest

from growthlens.config import Window
from growthlens.operators.tables import SnapshotStore
from growthlens.plans import replay
from growthlens.plans.refresh import merge_feed

JUNE = Window(dt.date(2026, 6, 1), dt.date(2026, 6, 30))
SCHEMA = "payment_id string, amount double, created_at timestamp_ntz, landed_at timestamp_ntz"


def _payment(name, amount, created, landed):
    return name, amount, dt.datetime.fromisoformat(created), dt.datetime.fromisoformat(landed)


@pytest.fixture
def payments(spark):
    """Payments made up for the test: the stored rows, and those whose pulls were lost."""
    held = [_payment("old", 1.0, "2026-06-02", "2026-06-03"), _payment("new", 2.0, "2026-06-02", "2026-06-20")]
    lost = [_payment("old", 5.0, "2026-06-02", "2026-06-09"), _payment("new", 6.0, "2026-06-02", "2026-06-09")]
    lost += [_payment("absent", 7.0, "2026-06-30 23:59", "2026-07-09"), _payment("outside", 8.0, "2026-07-01", "2026-07-09"), (None, 9.0, *lost[0][2:])]
    return spark.createDataFrame(held, SCHEMA), spark.createDataFrame(held + lost, SCHEMA)


def test_each_key_is_counted_once(payments):
    held, landed = payments
    assert tuple(replay.compare_keys("crm_payments", landed, held, JUNE).first()) == ("crm_payments", 1, 1, 1, 3)
    assert tuple(replay.compare_keys("crm_payments", landed, None, JUNE).first()) == ("crm_payments", 3, 0, 1, 3)


def test_later_rows_replace_and_a_second_replay_changes_nothing(spark, payments, tmp_path):
    (held, landed), store = payments, SnapshotStore(spark, str(tmp_path))
    merge_feed(store, "crm_payments", held)
    merged = merge_feed(store, "crm_payments", landed.where(replay.dated_within("crm_payments", landed, JUNE)))
    assert {r.payment_id: r.amount for r in merged.collect()} == {"old": 5.0, "new": 2.0, "absent": 7.0}
    assert tuple(replay.compare_keys("crm_payments", landed, merged, JUNE).first()) == ("crm_payments", 0, 0, 1, 3)


def test_appointments_are_dated_by_local_day(spark):
    times = [(dt.datetime(2026, 5, 31, 13, 59),), (dt.datetime(2026, 5, 31, 14),), (dt.datetime(2026, 6, 30, 14),), (None,)]
    rows = spark.createDataFrame(times, "start_time timestamp_ntz")
    assert [r[0] for r in rows.select(replay.dated_within("crm_appointments", rows, JUNE)).collect()] == [False, True, False, False]
