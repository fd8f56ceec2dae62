"""Readers with declared schemas and the sinks that publish results."""

from contrail.sources.tables import read_drifting_jsonl, read_features, read_flights, read_jsonl, read_table
from contrail.sources.sinks import (
    append_new_rows,
    overwrite_table,
    publish_table,
    replace_partitions,
    write_jsonl,
)

__all__ = [
    "append_new_rows",
    "overwrite_table",
    "publish_table",
    "read_drifting_jsonl",
    "read_features",
    "read_flights",
    "read_jsonl",
    "read_table",
    "replace_partitions",
    "write_jsonl",
]
