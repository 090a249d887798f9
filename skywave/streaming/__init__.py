"""Structured Streaming upkeep of the parsed tables and the rollups."""
