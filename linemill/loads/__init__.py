"""Jobs that load raw feeds into tables and are safe to rerun after a failure."""
