"""Approximate jobs stay within their stated error against exact answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from growthlens.functions import local_date
from growthlens.plans import funnels
from growthlens.plans.warehouse import Warehouse


def test_dwell_quantiles_rank_error(spark, data_dir):
    wh = Warehouse.open(spark, str(data_dir / "sf0.01"))
    as_of = dt.datetime(2026, 7, 1)
    q = {(r.pipeline_name, r.stage_name): r for r in funnels.approx_dwell_quantiles(wh, as_of).collect()}
    days = (
        wh.opportunities_named.where(F.col("status") == "open")
        .select(
            "pipeline_name",
            "stage_name",
            F.datediff(local_date(F.lit(as_of).cast("timestamp_ntz")), local_date(F.coalesce("last_stage_change_at", "created_at"))).alias("d"),
        )
        .groupBy("pipeline_name", "stage_name")
        .agg(F.sort_array(F.collect_list("d")).alias("ds"))
        .collect()
    )
    for r in days:
        got = q[(r.pipeline_name, r.stage_name)]
        ds = r.ds
        n = len(ds)
        assert got.n == n
        slack = max(1, int(0.01 * n))
        for p, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
            target = int(p * n)
            ranks = [i for i, x in enumerate(ds) if x == v]
            assert ranks and min(abs(i - target) for i in ranks) <= slack + 1
