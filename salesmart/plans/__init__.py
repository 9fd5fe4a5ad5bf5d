"""Jobs: the incremental load, its replay over deliveries, and the report bundle."""
