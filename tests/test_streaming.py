"""Stream-kept tables equal the batch results, also across a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import Counter

from skywave.operators.ranges import min_range_per_hour
from skywave.operators.temperature import daily_stats, fahrenheit_readings
from skywave.sources.tables import read_table
from skywave.streaming import ingest as stream_ingest
from skywave.streaming import rollups as stream_rollups
from tests.conftest import data_dir


def _stage(workdir, name, parts):
    """Copy a landed table into a watched folder as ``parts`` separate files."""
    import pyarrow.parquet as pq
    os.makedirs(f"{workdir}/in", exist_ok=True)
    table = pq.read_table(os.path.join(data_dir("sf0.001"), f"{name}.parquet"))
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{workdir}/in/{i:03d}-{name}.parquet")
    return f"{workdir}/in"


def test_min_range_stream_equals_batch_after_restart(spark, workdir):
    src = _stage(workdir, "satellite_metrics", 3)
    for _ in range(2):
        q = stream_rollups.run_min_range_stream(spark, src, f"{workdir}/r", f"{workdir}/c",
                                                lateness="3650 days")
        q.awaitTermination()
    got = Counter(tuple(r) for r in stream_rollups.read_min_range_rollup(spark, f"{workdir}/r").collect())
    metrics = read_table(spark, data_dir("sf0.001"), "satellite_metrics")
    assert got == Counter(tuple(r) for r in min_range_per_hour(metrics).collect())


def test_daily_stream_equals_batch(spark, workdir):
    src = _stage(workdir, "dx_metrics", 3)
    as_of = dt.datetime(2024, 9, 30, 12, tzinfo=dt.timezone.utc)
    q = stream_rollups.run_daily_temperature_stream(spark, src, f"{workdir}/s", f"{workdir}/r",
                                                    f"{workdir}/c", as_of)
    q.awaitTermination()
    got = Counter(tuple(r) for r in
                  stream_rollups.read_daily_temperature_rollup(spark, f"{workdir}/r").collect())
    dx = read_table(spark, data_dir("sf0.001"), "dx_metrics")
    assert got == Counter(tuple(r) for r in daily_stats(fahrenheit_readings(dx, as_of)).collect())


def test_capture_stream_picks_up_new_files_after_restart(spark, workdir):
    import pyarrow.parquet as pq
    os.makedirs(f"{workdir}/in", exist_ok=True)
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "captures.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{workdir}/in/000-captures.parquet")
    stream_ingest.run_capture_stream(spark, f"{workdir}/in", f"{workdir}/t", f"{workdir}/c").awaitTermination()
    first = stream_ingest.stream_report(spark, f"{workdir}/t").count()
    pq.write_table(table.slice(half), f"{workdir}/in/001-captures.parquet")
    stream_ingest.run_capture_stream(spark, f"{workdir}/in", f"{workdir}/t", f"{workdir}/c").awaitTermination()
    report = stream_ingest.stream_report(spark, f"{workdir}/t")
    assert first == half and report.count() == table.num_rows
    assert report.select("capture_id").distinct().count() == table.num_rows
    shutil.rmtree(f"{workdir}/in")  # the staged copies are this test's own files


def test_folding_the_change_log_keeps_the_result(spark, workdir):
    src = _stage(workdir, "satellite_metrics", 4)

    def run():
        stream_rollups.run_min_range_stream(
            spark, src, f"{workdir}/r", f"{workdir}/c", lateness="3650 days").awaitTermination()

    os.rename(f"{src}/003-satellite_metrics.parquet", f"{workdir}/late.parquet")
    run()
    before = Counter(tuple(r) for r in stream_rollups.read_min_range_rollup(spark, f"{workdir}/r").collect())
    assert stream_rollups.fold_min_range_rollup(spark, f"{workdir}/r") is not None
    folded = Counter(tuple(r) for r in stream_rollups.read_min_range_rollup(spark, f"{workdir}/r").collect())
    assert folded == before
    os.rename(f"{workdir}/late.parquet", f"{src}/003-satellite_metrics.parquet")
    run()
    got = Counter(tuple(r) for r in stream_rollups.read_min_range_rollup(spark, f"{workdir}/r").collect())
    metrics = read_table(spark, data_dir("sf0.001"), "satellite_metrics")
    assert got == Counter(tuple(r) for r in min_range_per_hour(metrics).collect())
