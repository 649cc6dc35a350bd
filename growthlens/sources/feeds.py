"""Access to the landed raw feeds of one warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The landed feeds, one Parquet data set each under the feed folder.
FEED_NAMES = (
    "crm_pipelines",
    "crm_calendars",
    "crm_contacts",
    "crm_opportunities",
    "crm_appointments",
    "crm_submissions",
    "crm_conversations",
    "crm_messages",
    "crm_payments",
    "ad_insights",
    "ad_leads",
    "web_reports",
)


class Feeds:
    """Lazily opened raw feeds under ``root`` (``<root>/<feed>.parquet``).

    Reads are plain Parquet scans, so column pruning and filter pushdown
    reach the files.  Feeds can also be supplied directly (``overrides``),
    which is how streaming micro-batches and tests reuse the batch jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        overrides: dict[str, DataFrame] | None = None,
        fmt: str = "parquet",
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"feed {name} was not supplied and no folder is set")
        return f"{self.root}/{name}.{'parquet' if self.fmt == 'parquet' else 'json'}"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_feed(self.spark, self.path(name), name, self.fmt)
        return self._frames[name]

    def with_override(self, **frames: DataFrame) -> "Feeds":
        merged = dict(self._frames)
        merged.update(frames)
        return Feeds(self.spark, self.root, merged, self.fmt)


def read_feed(spark: SparkSession, path: str, feed: str, fmt: str = "parquet") -> DataFrame:
    """Read one landed feed.

    JSON pulls (one object per line) are read with the feed's declared nested
    schema, never inferred: malformed records keep their parseable fields and
    NULL elsewhere, and time fields are read as naive UTC timestamps.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "json":
        from growthlens.sources.schemas import feed_schema

        return (
            spark.read.schema(feed_schema(feed))
            .option("mode", "PERMISSIVE")
            .json(path)
        )
    raise ValueError(f"unknown feed format {fmt!r}")
