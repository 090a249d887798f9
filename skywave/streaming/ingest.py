"""Captures consumed as a stream into the four parsed tables.

Each micro-batch goes through the batch ingest with the micro-batch id as its batch id.  When
Spark replays a batch after a failure (``foreachBatch`` is at-least-once), the store knows
whether it holds that batch, and no capture is counted twice.  The checkpoint records which
files each batch read, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skywave.plans.ingest import ingest_batch, read_ledger
from skywave.streaming.rollups import read_stream


def run_capture_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                       available_now: bool = True, max_files: int | None = None):
    """Start (or resume) the capture ingest stream; returns the query handle."""
    stream = read_stream(spark, source, "captures", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, root, f"s{batch_id:012d}")

    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(handle))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-capture counts of everything the stream has ingested."""
    return read_ledger(spark, root)


__all__ = ["run_capture_stream", "stream_report"]
