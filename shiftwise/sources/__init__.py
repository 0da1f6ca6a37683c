"""Typed table reads and the punch ingest job."""

from shiftwise.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "read_table"]
