"""Readers and writers at the edges of the jobs."""

from fleetlake.sources.tables import (
    RECORD_SCHEMA,
    TABLE_SCHEMAS,
    read_records_stream,
    read_table,
    stream_glob,
)
from fleetlake.sources.catalog import (
    TAGS,
    materialize,
    publish_view,
    read_tags,
    set_tags,
)

__all__ = [
    "RECORD_SCHEMA",
    "TABLE_SCHEMAS",
    "TAGS",
    "materialize",
    "publish_view",
    "read_records_stream",
    "read_table",
    "read_tags",
    "set_tags",
    "stream_glob",
]
