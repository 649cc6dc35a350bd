"""Totals and top-k shaping."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_totals(
    df: DataFrame,
    dims: Sequence[str],
    sums: Sequence[str],
    derived: dict[str, Callable[[], Column]] | None = None,
    total_label: str | None = None,
) -> DataFrame:
    """Rows per dimension plus a grand total, with rates recomputed from sums.

    Built on ``rollup`` so the total comes from the same partial aggregates.
    Only the full grouping and the grand total are kept.  When
    ``total_label`` is given the total row's first dimension carries it.
    """
    agg = df.rollup(*dims).agg(*[F.sum(c).alias(c) for c in sums], F.grouping_id().alias("_g"))
    full_mask = 0
    total_mask = (1 << len(dims)) - 1
    out = agg.where(F.col("_g").isin(full_mask, total_mask))
    if total_label is not None and dims:
        out = out.withColumn(dims[0], F.when(F.col("_g") == total_mask, F.lit(total_label)).otherwise(F.col(dims[0])))
    for name, make in (derived or {}).items():
        out = out.withColumn(name, make())
    return out.drop("_g")


def top_k(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    k: int,
    fold: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Rank items by ``order``; keep the first k and fold the rest with ``fold``.

    The top k come from a distributed ``orderBy().limit(k)`` (per-partition
    top-k, then a merge of k rows per partition), never a global sort of all
    items.  The k winners are broadcast back (k is a bounded parameter) to
    anti-join the remainder, which ``fold`` aggregates into one row.
    """
    top_rows = df.orderBy(*order).limit(k)
    top = top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    if fold is None:
        return top
    rest = df.join(F.broadcast(top_rows.select(key)), [key], "left_anti")
    folded = fold(rest).withColumn("rank", F.lit(k + 1))
    return top.unionByName(folded, allowMissingColumns=True)
