"""Writers: the partitioned data table, ledger snapshots and per-course exports."""
