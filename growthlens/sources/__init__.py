"""Readers for landed feeds and uploaded reports, and result writers."""

from growthlens.sources.feeds import FEED_NAMES, Feeds, read_feed
from growthlens.sources.schemas import FEED_SCHEMAS, feed_schema
from growthlens.sources.reports import export, read_report

__all__ = ["FEED_NAMES", "FEED_SCHEMAS", "Feeds", "export", "feed_schema", "read_feed", "read_report"]
