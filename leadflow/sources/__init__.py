"""Readers and writers for the funnel tables."""

from leadflow.sources.tables import read_raw, read_raw_tables

__all__ = ["read_raw", "read_raw_tables"]
