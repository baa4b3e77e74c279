"""Declared table schemas, readers and validated ingestion."""

from talonario.sources.schemas import SCHEMAS, schema_of
from talonario.sources.tables import load, read_table, stream_table

__all__ = ["SCHEMAS", "load", "read_table", "schema_of", "stream_table"]
