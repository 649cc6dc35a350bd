"""Landed JSON feeds read with declared schemas give the same warehouse as Parquet."""

from __future__ import annotations

import tempfile

from growthlens.plans.warehouse import Warehouse
from growthlens.sources import FEED_NAMES, Feeds, feed_schema


def test_declared_schemas_match_the_landed_tables(spark, small):
    for feed in FEED_NAMES:
        parquet = spark.read.parquet(f"{small}/{feed}.parquet").schema
        assert [f.name for f in parquet] == [f.name for f in feed_schema(feed)], feed


def test_json_feeds_normalize_like_parquet(spark, small):
    folder = tempfile.mkdtemp(prefix="json-feeds-")
    for feed in ("crm_contacts", "crm_opportunities", "crm_submissions"):
        spark.read.parquet(f"{small}/{feed}.parquet").write.option(
            "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        ).json(f"{folder}/{feed}.json")
    from_json = Warehouse(Feeds(spark, folder, fmt="json"))
    from_parquet = Warehouse.open(spark, small)
    for table in ("contacts", "opportunities", "submissions"):
        a = sorted(map(repr, getattr(from_json, table).collect()))
        b = sorted(map(repr, getattr(from_parquet, table).collect()))
        assert a == b, table
