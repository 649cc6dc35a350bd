"""Erasure of people on request, from every landed feed and from the warehouse.

Nothing is deleted in place: cleaned copies of the feeds and a new warehouse, which has
no older snapshots, are written beside the given ones. Whoever runs the job then moves
readers over and removes the old folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.functions import email_key, phone_key
from growthlens.plans.loads import lead_field
from growthlens.plans.quality import identity_clusters
from growthlens.plans.refresh import refresh_warehouse
from growthlens.plans.warehouse import Warehouse
from growthlens.session import written
from growthlens.sources import Feeds

#: Keys up to which every task gets all of them. Beyond it, feeds are shuffled to meet their keys.
SHARED_KEYS = 2_000_000


def personal_keys() -> dict[str, dict[str, Column]]:
    """What names a person in the rows of each feed: contact ids, e-mail keys and phone keys."""
    by_id = {"contact": F.col("contact_id")}
    return {
        "crm_contacts": by_id,
        "crm_opportunities": by_id,
        "crm_appointments": by_id,
        "crm_submissions": {**by_id, "email": email_key("email")},
        "crm_conversations": by_id,
        "crm_messages": by_id,
        "crm_payments": {**by_id, "email": email_key("contact_email")},
        "ad_leads": {"email": email_key(lead_field("email")), "phone": phone_key(lead_field("phone_number"))},
    }


def keys_of_people(contacts: DataFrame, requested: DataFrame) -> DataFrame:
    """All ``kind, value`` keys of the people behind the requested contact ids, duplicate contacts included."""
    clusters = identity_clusters(contacts).select("contact_id", "cluster_id")
    asked = clusters.join(requested.select("contact_id").distinct(), "contact_id", "left_semi").select("cluster_id").distinct()
    people = contacts.join(clusters.join(asked, "cluster_id", "left_semi"), "contact_id", "left_semi")
    keys = {"contact": F.col("contact_id"), "email": email_key("email"), "phone": phone_key("phone")}
    pairs = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in keys.items()]))
    return people.select(pairs.alias("key")).select("key.*").dropna().distinct()


def without_people(rows: DataFrame, named_by: dict[str, Column], erased: DataFrame, shared: bool = False) -> DataFrame:
    """Rows that none of the erased keys names; those that name nobody stay.

    With ``shared`` the keys are few enough to go to every task, and the rows stay where they are.
    """
    columns = rows.columns
    for kind, value in named_by.items():
        gone = erased.where(F.col("kind") == kind).select(F.col("value").alias("_erased"))
        gone = F.broadcast(gone) if shared else gone
        rows = rows.withColumn("_named", value).join(gone, F.col("_named") == F.col("_erased"), "left_anti").select(*columns)
    return rows


def erase_people(feeds: Feeds, requested: DataFrame, folder: str, store_root: str, as_of: dt.datetime) -> DataFrame:
    """Write feeds to ``folder`` and a warehouse to ``store_root`` without the people requested.

    ``requested`` holds contact ids. Returns one row per feed: how many rows were removed
    and kept. Both places must be new. A second run on the cleaned feeds removes nothing.
    """
    erased = written(keys_of_people(Warehouse(feeds).contacts, requested), "erased-keys")
    shared = erased.count() <= SHARED_KEYS
    cleaned, counts = {}, []
    for name, named_by in personal_keys().items():
        path = f"{folder.rstrip('/')}/{name}.parquet"
        without_people(feeds[name], named_by, erased, shared).write.mode("errorifexists").parquet(path)
        cleaned[name] = feeds.spark.read.schema(feeds[name].schema).parquet(path)
        kept = cleaned[name].count()
        counts.append((name, feeds[name].count() - kept, kept))
    refresh_warehouse(feeds.spark, feeds.with_override(**cleaned), store_root, as_of)
    return feeds.spark.createDataFrame(counts, "table_name string, removed bigint, kept bigint")
