"""Readers and writers: Parquet tables, text/JSON/delimited files, JDBC, catalog tables."""

from clickflow.sources.tables import read_table, stream_table, table_path
from clickflow.sources.sinks import sink_text, read_pair_lines
from clickflow.sources.catalog import table_create, table_load_overwrite

__all__ = [
    "read_table", "stream_table", "table_path",
    
    "sink_text", "read_pair_lines",
    
    "table_create", "table_load_overwrite",
]
