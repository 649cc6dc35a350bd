"""Result export as CSV or JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.plans.loads import CONTACT_COLUMNS
from growthlens.plans.warehouse import Warehouse
from growthlens.sources import export


def export_and_read_back(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Export ``df`` as CSV and as JSON lines under ``folder``; return the
    written lines (``format``, ``line``) so the files can be inspected."""
    export(df, f"{folder}/csv", "csv")
    export(df, f"{folder}/json", "json")
    csv_lines = spark.read.text(f"{folder}/csv").select(F.lit("csv").alias("format"), F.col("value").alias("line"))
    json_lines = spark.read.text(f"{folder}/json").select(F.lit("json").alias("format"), F.col("value").alias("line"))
    return csv_lines.unionByName(json_lines)


def run_export_results(spark, root: str) -> DataFrame:
    """Export the current contacts to a new folder and return the written lines."""
    from growthlens.session import scratch_dir

    contacts = Warehouse.open(spark, root).contacts.select(*CONTACT_COLUMNS)
    return export_and_read_back(spark, contacts, scratch_dir(spark, "export"))
