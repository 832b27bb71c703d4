"""Declared schemas of the raw input tables and readers for them."""

from tessera.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
