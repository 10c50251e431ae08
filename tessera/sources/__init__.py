"""Readers for the raw input tables, each with its declared schema."""

from tessera.sources.tables import INPUT_SCHEMAS, read_table, stream_table

__all__ = ["INPUT_SCHEMAS", "read_table", "stream_table"]
