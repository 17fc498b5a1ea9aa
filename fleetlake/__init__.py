"""fleetlake: a PySpark analytics engine for a food-truck fleet.

Orders, reviews and a change feed arrive as replica tables; truck telemetry
arrives as JSON messages on a log.  The package lands and types the telemetry
(bronze, silver and lake tables), builds the daily gold tables and the
executive scorecard, serves KPI views, governed views and reconciliation
reports, and generates synthetic orders and reviews at any scale.

Subpackages:

* ``functions`` - column expressions shared by every job (rounding, dates,
  JSON field choice, timestamp parsing, identifiers and seeded draws).
* ``sources`` - table readers, the log record schema, streaming readers,
  catalog publishing with tags, and the JDBC snapshot reader.
* ``operators`` - pure ``DataFrame -> DataFrame`` transformations.
* ``streaming`` - restartable Structured Streaming jobs.
* ``plans`` - named jobs of ``(spark, folder)`` that read the tables of a
  folder and wire the operators together.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
