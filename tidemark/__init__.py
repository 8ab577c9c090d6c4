"""tidemark: validate, quarantine and incrementally load keyed data feeds on Spark.

The library reads delimited feed files (or their parsed rows), checks
addresses, dates, counters and table widths with built-in Spark
expressions, sends rejected rows to a JSON error log, and merges accepted
rows into stored tables by keyed upsert or insert-only load.  Around the
loads it offers the reports a data team runs on the same tables: control
totals, audits, engagement summaries and hit-log analytics.

Sub-packages:

* ``functions`` - column rules (addresses, dates, counters, lists)
* ``sources``   - table, CSV, landed-text and JDBC readers and writers
* ``operators`` - validation, deduplication, merges, quarantine, reports
* ``plans``     - end-to-end loads and the registered jobs
* ``streaming`` - file-stream ingest and hit-stream jobs
"""

from tidemark.contracts import SENTINEL, STATISTICS, VISITOR

__all__ = ["SENTINEL", "STATISTICS", "VISITOR"]
