"""The normalized warehouse as lazily built DataFrames over one set of feeds."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.plans import loads
from growthlens.sources import Feeds


class Warehouse:
    """Current-state tables derived from the landed feeds.

    Each property is a lazy DataFrame built once per instance, so a job that
    uses a table several times shares one logical plan (Spark reuses the
    exchanges).  Small fixed dimensions (pipelines, stages, calendars,
    users) are the only tables ever broadcast.  ``current`` names the feeds that
    hold one row per entity already, so that these are not reduced again.
    """

    def __init__(self, feeds: Feeds, stored: dict[str, Callable[[], DataFrame]] | None = None, current: Collection[str] = ()):
        self.feeds = feeds
        self.spark: SparkSession = feeds.spark
        # Loaders of tables already materialized in a store, by property name.
        self._stored = dict(stored or {})
        self._current = frozenset(current)

    def table(self, prop: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored table of that name, else what ``build`` makes."""
        loader = self._stored.get(prop)
        return loader() if loader is not None else build()

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Normalize the raw feeds under ``root`` on the fly."""
        return cls(Feeds(spark, root))

    @classmethod
    def from_store(cls, spark: SparkSession, store_root: str, feeds_root: str | None = None) -> "Warehouse":
        """Read the current-state tables a refresh committed under ``store_root``.

        Jobs then scan pruned, already-normalized Parquet instead of
        re-deriving current versions from every landed pull.  Raw feeds (used
        by the few jobs that read all landed versions) come from
        ``feeds_root`` when given, else from the stored current raw rows.
        """
        from growthlens.operators.tables import SnapshotStore
        from growthlens.plans.refresh import PUBLISHED

        store = SnapshotStore(spark, store_root)
        raw = {}
        if feeds_root is None:
            for name in store.tables():
                if name.startswith("raw_"):
                    raw[name[4:]] = store.read(name)
        # Stored tables are opened only when a job first asks for them.
        loaders = {prop: (lambda t=table: store.read(t)) for table, prop in PUBLISHED.items()}
        if store.exists("stage_timeline"):
            loaders["stage_timeline"] = lambda: store.read("stage_timeline")
        return cls(Feeds(spark, feeds_root, raw), loaders)

    # dimensions -------------------------------------------------------
    @cached_property
    def stages(self) -> DataFrame:
        return self.table("stages", lambda: loads.normalize_funnel_stages(self.feeds["crm_pipelines"]))

    @cached_property
    def pipelines(self) -> DataFrame:
        return self.table("pipelines", lambda: loads.normalize_pipelines(self.feeds["crm_pipelines"]))

    @cached_property
    def users(self) -> DataFrame:
        return self.table("users", lambda: loads.normalize_users(self.feeds["crm_calendars"]))

    @cached_property
    def calendars(self) -> DataFrame:
        return self.table("calendars", lambda: loads.normalize_calendars(self.feeds["crm_calendars"]))

    # facts -------------------------------------------------------------
    @cached_property
    def contacts(self) -> DataFrame:
        return self.table("contacts", lambda: loads.normalize_contacts(self.feeds["crm_contacts"], "crm_contacts" in self._current))

    @cached_property
    def contact_tags(self) -> DataFrame:
        return self.table("contact_tags", lambda: loads.contact_tags(self.contacts))

    @cached_property
    def opportunities(self) -> DataFrame:
        return self.table("opportunities", lambda: loads.normalize_opportunities(self.feeds["crm_opportunities"], "crm_opportunities" in self._current))

    @cached_property
    def opportunities_named(self) -> DataFrame:
        """Current deals with pipeline and stage names (broadcast dimension join)."""
        st = self.stages.select("stage_id", "stage_name", "stage_order", "funnel_step")
        pl = self.pipelines.select("pipeline_id", "pipeline_name", "pipeline_type")
        return self.opportunities.join(F.broadcast(pl), "pipeline_id", "left").join(F.broadcast(st), "stage_id", "left")

    @cached_property
    def followers(self) -> DataFrame:
        return self.table("followers", lambda: loads.opportunity_followers(self.opportunities))

    @cached_property
    def appointments(self) -> DataFrame:
        return self.table("appointments", lambda: loads.normalize_appointments(self.feeds["crm_appointments"], self.calendars, "crm_appointments" in self._current))

    @cached_property
    def submissions(self) -> DataFrame:
        return self.table("submissions", lambda: loads.normalize_submissions(self.feeds["crm_submissions"], "crm_submissions" in self._current))

    @cached_property
    def conversations(self) -> DataFrame:
        return self.table("conversations", lambda: loads.normalize_conversations(self.feeds["crm_conversations"], "crm_conversations" in self._current))

    @cached_property
    def messages(self) -> DataFrame:
        return self.table("messages", lambda: loads.normalize_messages(self.feeds["crm_messages"], "crm_messages" in self._current))

    @cached_property
    def stage_events(self) -> DataFrame:
        return self.table("stage_events", lambda: loads.stage_events(self.feeds["crm_messages"], "crm_messages" in self._current))

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("payments", lambda: loads.normalize_payments(self.feeds["crm_payments"], "crm_payments" in self._current))

    @cached_property
    def ads(self) -> DataFrame:
        return self.table("ads", lambda: loads.normalize_ad_insights(self.feeds["ad_insights"], "ad_insights" in self._current))

    @cached_property
    def web(self) -> DataFrame:
        return self.table("web", lambda: loads.normalize_web_reports(self.feeds["web_reports"]))

    @cached_property
    def ad_leads(self) -> DataFrame:
        return self.table("ad_leads", lambda: loads.normalize_ad_leads(self.feeds["ad_leads"], "ad_leads" in self._current))
