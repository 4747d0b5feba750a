"""monthend: daily sales analytics and month-end projection on Spark.

The library turns raw daily sales records into month-to-date actuals, dense
daily series, additive Holt-Winters forecasts to month end, net-to-gross
deflators and pivot reports.  Every operator is a plain function from
DataFrames to DataFrames, so Catalyst sees one plan per job.

Sub-packages:

* ``functions``  column expressions (code normalisation, day parsing,
  week buckets, run calendar, number formatting).
* ``sources``    table readers, declared schemas, CSV and text-line parsing,
  sinks (refresh, append, partition snapshots, merges).
* ``operators``  filters, lookup joins, aggregates, pivots, series
  operators and the Holt-Winters fits.
* ``plans``      the jobs and named queries over a folder of tables.
* ``streaming``  Structured Streaming versions of ingest and actuals.
"""

__version__ = "0.1.0"
