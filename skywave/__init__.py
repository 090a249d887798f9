"""skywave: Spark jobs for amateur-radio, satellite and weather telemetry.

Raw appliance replies are parsed into time-partitioned Parquet tables, kept
compact as they age, and rolled up into hourly and daily statistics in batch,
incrementally, or with Structured Streaming.  Every job is a function from
DataFrames (or table paths) to DataFrames built from Spark's own operators.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
