"""Storage layer: text sinks, updatable tables and scratch space on shared storage."""
