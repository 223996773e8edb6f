"""peerlake: a PySpark library that turns a course platform's peer-review tables
into an analysis-ready research table and keeps a warehouse copy of it in sync.

Modules:

* ``sources``   -- typed readers for the source tables, the ledger and exported objects.
* ``functions`` -- column expressions (time windows, TSV encoding, text clean-up).
* ``operators`` -- DataFrame -> DataFrame transforms: course selection, the extract,
  ordering, sync planning, reports and analyses.
* ``sinks``     -- writers for the partitioned data table, ledger snapshots and
  per-course TSV exports.
* ``plans``     -- whole jobs: the incremental sync and the scheduled run.
* ``streaming`` -- Structured Streaming versions of the extract and its counters.
"""

__version__ = "0.1.0"
