"""Uploaded CSV reports in, results out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV reports as strings with trimmed header names.

    Every value is read as text.  Rows shorter than the header are padded
    with NULL and longer rows are cut to the header width (Spark's permissive
    CSV mode).  The source file of each row is kept in ``report_file``.
    """
    df = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("multiLine", False)
        .csv(path)
    )
    renamed = df.toDF(*[c.strip() for c in df.columns])
    return renamed.withColumn("report_file", F.input_file_name())


def export(df: DataFrame, path: str, fmt: str = "csv") -> str:
    """Write a result as CSV with a header, or as JSON lines.

    Dates and timestamps are written in ISO-8601.  CSV quotes values that need it
    and writes NULL as an empty field and the empty string as ``""``; JSON keeps
    NULL fields.
    """
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        (
            writer.option("header", True)
            .option("escape", '"')
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .csv(path)
        )
    elif fmt == "json":
        (
            writer.option("ignoreNullFields", False)
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .json(path)
        )
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path
