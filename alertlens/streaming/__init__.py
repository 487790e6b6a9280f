"""Structured Streaming jobs: snapshot ingest into the alert store and its live report."""

__all__ = [
           
           ]
