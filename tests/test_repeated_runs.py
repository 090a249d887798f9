"""Stores that several runs share: interrupted, repeated and later runs."""

from __future__ import annotations

import datetime as dt
import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skywave import jobs
from skywave.operators.ranges import min_range_per_hour
from skywave.plans import rollups, storage
from skywave.sources.tables import read_table
from tests.conftest import data_dir

UTC = dt.timezone.utc


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def part_files(spark, workdir):
    """A landed folder whose tables are folders of part files."""
    for name in ("satellite_metrics", "dx_metrics", "captures"):
        read_table(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(f"{workdir}/{name}.parquet")
    return workdir


@pytest.mark.parametrize("streamed, batch", [
    ("stream_min_range_per_hour", "min_range_per_hour"),
    ("stream_closest_satellite_per_hour", "closest_satellite_per_hour")])
def test_streams_read_tables_of_several_files(spark, part_files, streamed, batch):
    got = rows(getattr(jobs, streamed)(spark, part_files, lateness="3650 days"))
    assert got == rows(getattr(jobs, batch)(spark, part_files)) and got


def test_daily_and_capture_streams_read_tables_of_several_files(spark, part_files):
    assert rows(jobs.stream_daily_city_temperature(spark, part_files)) == \
        rows(jobs.stream_daily_city_temperature(spark, data_dir("sf0.001")))
    assert jobs.capture_stream_ingest(spark, part_files).count() == \
        read_table(spark, part_files, "captures").count()


def test_newest_time_is_utc_in_any_driver_zone(spark, monkeypatch):
    metrics = read_table(spark, data_dir("sf0.001"), "satellite_metrics")
    here = jobs.data_now(metrics)
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert jobs.data_now(metrics) == here
        assert abs(here.timestamp() - metrics.agg(F.max("at_time").cast("double")).first()[0]) < 1e-3
    finally:
        monkeypatch.undo()
        time.tzset()
    assert jobs.data_now(metrics.limit(0)) == dt.datetime(1970, 1, 1, tzinfo=UTC)


def test_later_backfill_keeps_days_before_its_lookback(spark, workdir):
    dx = read_table(spark, data_dir("sf0.01"), "dx_metrics")
    early, late = dt.datetime(2024, 4, 1, tzinfo=UTC), dt.datetime(2024, 9, 30, tzinfo=UTC)
    rollups.backfill(spark, dx, workdir, rollups.DAILY_TEMPERATURE, early)
    first = rollups.read_rollup(spark, workdir, rollups.DAILY_TEMPERATURE).agg(F.min("time_bucket_1d")).first()
    filled = rollups.backfill(spark, dx, workdir, rollups.DAILY_TEMPERATURE, late)
    stored = rollups.read_rollup(spark, workdir, rollups.DAILY_TEMPERATURE)
    assert stored.agg(F.min("time_bucket_1d")).first() == first
    assert filled.agg(F.min("time_bucket_1d")).first() > first


def test_tail_starts_where_an_older_store_ends(spark, workdir):
    metrics = read_table(spark, data_dir("sf0.001"), "satellite_metrics")
    rollups.backfill(spark, metrics, workdir, rollups.MIN_RANGE, dt.datetime(2024, 6, 1, tzinfo=UTC))
    assert rows(rollups.read_with_tail(spark, metrics, workdir, True)) == rows(min_range_per_hour(metrics))
    # A refresh after a gap doesn't hide the gap from the tail.
    rollups.refresh(spark, metrics, workdir, rollups.MIN_RANGE, dt.datetime(2024, 9, 1, tzinfo=UTC))
    assert rows(rollups.read_with_tail(spark, metrics, workdir, True)) == rows(min_range_per_hour(metrics))


def test_refresh_rewrites_only_its_months(spark, workdir):
    metrics = read_table(spark, data_dir("sf0.001"), "satellite_metrics")
    as_of = dt.datetime(2024, 6, 15, 10, 30, tzinfo=UTC)
    rollups.backfill(spark, metrics, workdir, rollups.MIN_RANGE, as_of)

    def files():
        found = rollups.read_rollup(spark, workdir, rollups.MIN_RANGE).select(
            F.input_file_name().alias("file"), F.month("time_bucket_1h").alias("month")).distinct()
        return {r.file: r.month for r in found.collect()}

    before = files()
    rollups.refresh(spark, metrics, workdir, rollups.MIN_RANGE, as_of)
    assert {month for file, month in before.items() if file not in files()} == {6}


@pytest.mark.parametrize("rollup, table", [(rollups.MIN_RANGE, "satellite_metrics"), (rollups.DAILY_TEMPERATURE, "dx_metrics")])
def test_correcting_late_buckets_equals_a_full_refresh(spark, workdir, rollup, table):
    raw = read_table(spark, data_dir("sf0.01"), table)
    late, as_of = F.col("client_addr") == raw.agg(F.max("client_addr")).first()[0], dt.datetime(2024, 7, 3, 5, tzinfo=UTC)
    for path in ("corrected", "refreshed"):
        rollups.backfill(spark, raw.where(~late), f"{workdir}/{path}", rollup, as_of)
    path = f"{workdir}/corrected"
    some = raw.where(late & (F.dayofmonth("at_time") != 28))
    rollups.log_arrivals(some, path, rollup)
    due = rollups.refresh_touched(spark, raw.where(~late).union(some), path, rollup, as_of)
    rollups.refresh(spark, raw.where(~late).union(some), f"{workdir}/refreshed", rollup, as_of)
    want = rows(rollups.read_rollup(spark, f"{workdir}/refreshed", rollup))
    assert due and rows(rollups.read_rollup(spark, path, rollup)) == want
    # Nothing is left to do, also after a full refresh; one more row makes one bucket due.
    assert rollups.refresh_touched(spark, raw, path, rollup, as_of) == []
    more = raw.where(late & (F.col(rollup.source[0]) == rollup.source[1])
                     & F.to_date("at_time").between("2024-06-27", "2024-07-01")).limit(1)
    rollups.log_arrivals(more, path, rollup)
    assert len(rollups.refresh_touched(spark, raw, path, rollup, as_of)) == 1
    rollups.log_arrivals(more, path, rollup)
    rollups.refresh(spark, raw, path, rollup, as_of)
    assert rollups.refresh_touched(spark, raw, path, rollup, as_of) == []


def test_compacted_files_of_a_date_follow_each_other(spark, workdir):
    path = f"{workdir}/spots"
    storage.write_time_series(read_table(spark, data_dir("sf0.001"), "livespots"), path)
    out = storage.compact_segments(spark, path, "livespots")
    spans = out.groupBy("at_date", F.input_file_name().alias("file")).agg(
        F.min("txcall").alias("low"), F.max("txcall").alias("high")).orderBy("at_date", "low", "high").collect()
    for a, b in zip(spans, spans[1:]):
        assert a.at_date != b.at_date or a.high is None or b.low is None or a.high <= b.low


def test_reset_empties_a_filled_table(spark):
    name = f"reset_test_{os.getpid()}"
    metrics = read_table(spark, data_dir("sf0.001"), "satellite_metrics")
    metrics.write.saveAsTable(name)
    assert spark.table(name).count() > 0
    storage.reset_table(spark, name, metrics.schema)
    assert spark.table(name).count() == 0 and spark.table(name).columns == metrics.columns
    spark.sql(f"DROP TABLE {name}")


def test_range_that_ends_at_midnight_skips_the_next_date(spark, workdir):
    storage.write_time_series(read_table(spark, data_dir("sf0.001"), "dx_metrics"), workdir)
    got = storage.read_time_range(spark, workdir, "dx_metrics", "2024-05-01", "2024-05-08")
    assert "at_date#" in (plan := got._jdf.queryExecution().executedPlan().toString())
    assert "2024-05-07" in plan and "<= 2024-05-08" not in plan
