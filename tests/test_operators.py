"""Generic operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from growthlens.operators import asof_join, current_version, top_k, with_totals
from growthlens.operators.periods import calendar_buckets
from growthlens.operators.tables import merge_latest, replace_children, upsert

T = dt.datetime


def test_current_version_prefers_latest_landing_then_update(spark):
    rows = [
        ("a", "old", T(2026, 1, 1), T(2026, 1, 2)),
        ("a", "new", T(2026, 1, 5), T(2026, 1, 3)),
        ("a", "newer-update", T(2026, 1, 5), T(2026, 1, 4)),
        ("b", "only", T(2026, 1, 1), None),
        (None, "no key", T(2026, 1, 9), None),
    ]
    df = spark.createDataFrame(rows, "id string, v string, landed_at timestamp_ntz, updated timestamp_ntz")
    got = {r.id: r.v for r in current_version(df, "id", "updated").collect()}
    assert got == {"a": "newer-update", "b": "only"}


def test_current_version_ignores_input_order(spark):
    rows = [("k", f"v{i}", T(2026, 1, 1), [i]) for i in range(6)]
    df = spark.createDataFrame(rows, "id string, v string, landed_at timestamp_ntz, xs array<int>")
    one = current_version(df, "id").collect()
    two = current_version(df.repartition(3).orderBy(F.rand(7)), "id").collect()
    assert one == two == [one[0]]


def test_asof_join_takes_latest_at_or_before(spark):
    right = spark.createDataFrame([("c", 2, "A"), ("c", 5, "B")], "k string, t int, stage string")
    left = spark.createDataFrame([("m1", "c", 1), ("m4", "c", 4), ("m5", "c", 5), ("x", "d", 9)], "id string, k string, t int")
    got = {r.id: r.stage for r in asof_join(left, right, ["k"], "t", "t", ["stage"]).collect()}
    assert got == {"m1": None, "m4": "A", "m5": "B", "x": None}


def test_asof_join_keeps_every_left_row_of_a_hot_key(spark):
    left = spark.range(5000).select(F.lit("hot").alias("k"), (F.col("id") % 7).cast("int").alias("t"), F.col("id"))
    right = spark.createDataFrame([("hot", 3, "S")], "k string, t int, stage string")
    out = asof_join(left, right, ["k"], "t", "t", ["stage"])
    assert out.count() == 5000
    assert out.where(F.col("stage") == "S").count() == left.where("t >= 3").count()


def test_upsert_is_idempotent_and_additive(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", 20, "x"), ("c", 30, "y")], "k string, v int, extra string")
    once = upsert(target, batch, ["k"])
    twice = upsert(once, batch, ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert sorted(map(tuple, once.collect())) == [("a", 1, None), ("b", 20, "x"), ("c", 30, "y")]
    assert upsert(target, batch.limit(0), ["k"]).count() == 2


def test_replace_children_drops_vanished_children(spark):
    target = spark.createDataFrame([("o1", "u1"), ("o1", "u2"), ("o2", "u3")], "opportunity_id string, user_id string")
    parents = spark.createDataFrame([("o1",)], "opportunity_id string")
    children = spark.createDataFrame([("o1", "u2")], "opportunity_id string, user_id string")
    got = sorted(map(tuple, replace_children(target, parents, children, "opportunity_id").collect()))
    assert got == [("o1", "u2"), ("o2", "u3")]


def test_merge_latest_converges_in_any_order(spark):
    rows = [("a", i, T(2026, 1, 1 + (i * 7) % 5), None) for i in range(10)]
    schema = "id string, v int, landed_at timestamp_ntz, upd timestamp_ntz"
    full = merge_latest(None, spark.createDataFrame(rows, schema), "id", "upd").collect()
    state = None
    for part in (rows[5:], rows[:3], rows[3:5], rows[:3]):
        state = merge_latest(state, spark.createDataFrame(part, schema), "id", "upd")
    assert state.collect() == full


def test_with_totals_recomputes_rates_from_sums(spark):
    df = spark.createDataFrame([("x", 1, 2), ("y", 3, 2)], "g string, a int, b int")
    out = with_totals(df, ["g"], ["a", "b"], {"r": lambda: F.col("a") / F.col("b")}, total_label="ALL")
    got = {r.g: r.r for r in out.collect()}
    assert got == {"x": 0.5, "y": 1.5, "ALL": 1.0}


def test_top_k_folds_the_rest(spark):
    df = spark.createDataFrame([(c, n) for c, n in zip("abcde", [5, 4, 3, 2, 1])], "item string, n int")
    fold = lambda rest: rest.agg(F.sum("n").alias("n")).select(F.lit("Others").alias("item"), "n")
    got = sorted((r.rank, r.item, r.n) for r in top_k(df, "item", [F.col("n").desc()], 2, fold).collect())
    assert got == [(1, "a", 5), (2, "b", 4), (3, "Others", 6)]


def test_calendar_buckets_are_clipped(spark):
    got = sorted(
        (r.period_start, r.period_end)
        for r in calendar_buckets(spark, dt.date(2026, 4, 8), dt.date(2026, 4, 25), "tier").collect()
    )
    assert got == [
        (dt.date(2026, 4, 8), dt.date(2026, 4, 10)),
        (dt.date(2026, 4, 11), dt.date(2026, 4, 20)),
        (dt.date(2026, 4, 21), dt.date(2026, 4, 25)),
    ]
