"""Structured Streaming upkeep of the warehouse from newly landed rows."""

from growthlens.streaming.upkeep import stream_daily_kpis, stream_refresh

__all__ = ["stream_daily_kpis", "stream_refresh"]
