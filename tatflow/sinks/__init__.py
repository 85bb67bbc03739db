"""Writers: snapshots, partitioned facts, appends and SQL table registration."""
