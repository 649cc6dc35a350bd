"""Top row per key, current version of re-landed entities, as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SCALAR = (T.StringType, T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def scalar_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of top-level scalar columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _SCALAR) and f.name not in exclude]


def nested_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of top-level array and struct columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.ArrayType, T.StructType)) and f.name not in exclude]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``.

    Planned as ``row_number() == 1``, which Spark turns into a window group
    limit applied on both sides of the shuffle, so hot keys are cut down
    before they are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_version(df: DataFrame, key: str | Sequence[str], update_col: str | None = None) -> DataFrame:
    """Current version of each entity of a feed that re-lands rows.

    The row with the latest ``landed_at`` wins, then the latest update time;
    any remaining tie is broken by the greatest scalar column values in schema
    order, then the greatest nested (array, struct) values, so the choice never
    depends on input order.  With a single key
    column, NULL keys are dropped; with a composite key NULL is a value.
    """
    keys = [key] if isinstance(key, str) else list(key)
    used = {*keys, "landed_at"} | ({update_col} if update_col else set())
    order = [F.col("landed_at").desc_nulls_last()]
    if update_col:
        order.append(F.col(update_col).desc_nulls_last())
    order += [F.col(c).desc_nulls_last() for c in scalar_columns(df, exclude=tuple(used))]
    order += [F.col(c).desc_nulls_last() for c in nested_columns(df, exclude=tuple(used))]
    if len(keys) == 1:
        df = df.where(F.col(keys[0]).isNotNull())
    return latest_per_key(df, keys, order)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    values: Sequence[str],
) -> DataFrame:
    """Left as-of join: attach the latest right row at or before each left time.

    The distinct left (by, time) points are unioned with the right rows and
    the right values are carried forward with ``last(..., ignorenulls)`` over
    a window per ``by`` key, right rows first on equal times.  Only distinct
    left points enter the window, so a key with millions of left rows but few
    distinct times stays small; the result is joined back to ``left`` on
    (by, time), which spreads a hot key over its times.
    """
    points = left.select(*by, F.col(left_on).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    payload = F.struct(*[F.col(v) for v in values])
    rside = right.select(*by, F.col(right_on).alias("_t"), F.lit(0).alias("_side"), payload.alias("_v"))
    lside = points.select(*by, "_t", F.lit(1).alias("_side"), F.lit(None).cast(rside.schema["_v"].dataType).alias("_v"))
    w = Window.partitionBy(*by).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    carried = (
        rside.unionByName(lside)
        .withColumn("_carried", F.last("_v", ignorenulls=True).over(w))
        .where(F.col("_side") == 1)
        .select(*by, F.col("_t").alias(left_on), *[F.col("_carried")[v].alias(v) for v in values])
    )
    return left.join(carried, [*by, left_on], "left")
