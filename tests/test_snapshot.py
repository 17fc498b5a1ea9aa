"""Snapshots of the source tables hold every row and column."""

from __future__ import annotations

from fleetlake.plans.publish_jobs import source_snapshot_read
from fleetlake.sources.jdbc import SOURCE_KEYS, copy_snapshot_files
from fleetlake.sources.tables import table_path


def test_snapshot_copies_whole_tables(spark, sf001):
    copies = copy_snapshot_files(spark, sf001)
    assert set(copies) == set(SOURCE_KEYS)
    counts = {r.table_name: (r["rows"], r["keys"]) for r in source_snapshot_read(spark, sf001).collect()}
    for name, copy in copies.items():
        source = spark.read.parquet(table_path(sf001, name))
        assert copy.columns == source.columns and sf001 not in copy.inputFiles()[0]
        assert copy.exceptAll(source).isEmpty() and source.exceptAll(copy).isEmpty()
        assert counts[name] == (source.count(), source.select(SOURCE_KEYS[name]).dropna().distinct().count())
