"""dailydiff: incremental day-over-day differences of cumulative counters on Spark.

Feeds publish running totals per series (district) and day, either as nested JSON
snapshot files or as individual report rows.  The library turns those running totals
into non-negative daily differences and loads only the days a target does not hold
yet, into a document-style target (upsert by day) or a warehouse-style target (append).

Everything is a ``DataFrame -> DataFrame`` function built from Spark SQL expressions,
windows, joins and aggregates, so Catalyst plans it and the work spreads over series
rather than over one partition.
"""

from dailydiff.session import build_session, scratch_path, load_table

__all__ = ["build_session", "scratch_path", "load_table"]
