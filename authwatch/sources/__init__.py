"""Readers and writers: declared-schema table scans and durable sinks."""

from authwatch.sources.tables import SchemaMismatch, Tables, read_events, read_table

__all__ = ["SchemaMismatch", "Tables", "read_events", "read_table"]
