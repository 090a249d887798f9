"""Composed jobs over stored tables: partitioned storage and compaction,
rollup refresh and backfill, batch ingest of captures, and SQL views."""
