"""Structured Streaming jobs: continuous ingestion and running counts."""

from regstack.streaming.landing_stream import landing_to_bronze_stream

__all__ = ["landing_to_bronze_stream"]
