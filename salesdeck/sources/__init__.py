"""Readers and writers: Parquet exports, CSV exports, stored layers and report files."""

from salesdeck.sources.tables import read_export, read_exports

__all__ = ["read_export", "read_exports"]
