"""Partitioned storage, compaction, envelope guards and rollup upkeep."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skywave import schemas
from skywave.operators import quality
from skywave.operators.ranges import min_range_per_hour
from skywave.plans import rollups, storage
from skywave.sources.tables import read_table
from tests.conftest import data_dir

UTC = dt.timezone.utc


def test_range_read_prunes_dates(spark, workdir):
    dx = read_table(spark, data_dir("sf0.001"), "dx_metrics")
    storage.write_time_series(dx, workdir)
    start, end = dt.datetime(2024, 5, 1, tzinfo=UTC), dt.datetime(2024, 5, 8, tzinfo=UTC)
    got = storage.read_time_range(spark, workdir, "dx_metrics", start, end)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(at_date" in plan
    want = dx.where((F.col("at_time") >= start) & (F.col("at_time") < end)).count()
    assert got.count() == want


def test_compaction_keeps_rows_and_orders_segments(spark, workdir):
    spots = read_table(spark, data_dir("odd"), "livespots")
    path = f"{workdir}/spots"
    storage.write_time_series(spots, path)
    out = storage.compact_segments(spark, path, "livespots")
    cols = [f.name for f in schemas.LIVESPOTS.fields]
    assert Counter(tuple(r) for r in out.select(*cols).collect()) == \
        Counter(tuple(r) for r in spots.collect())
    # each file is ordered by segment, newest first
    files = out.withColumn("f", F.input_file_name()).select("f", "txcall", "at_time").collect()
    by_file = {}
    for r in files:
        by_file.setdefault(r.f, []).append(((r.txcall is None, r.txcall or ""), -r.at_time.timestamp()))
    for rows in by_file.values():
        assert rows == sorted(rows)


def test_null_envelope_fails_the_write(spark, workdir):
    rows = [(None, "b", dt.datetime(2024, 1, 1, tzinfo=UTC), 0, "x", "Alt", "1")]
    df = spark.createDataFrame(rows, schemas.SATELLITE_METRICS)
    with pytest.raises(Exception, match="null envelope"):
        storage.write_time_series(df, workdir)


def test_stamp_envelope_fills_and_refuses_null_defaults(spark):
    rows = [(None, "", None, 0, None, "K1", "1200", "CW", None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, schemas.ONTHEAIR)
    t = dt.datetime(2024, 2, 1, tzinfo=UTC)
    r = quality.stamp_envelope(df, "1.1.1.1", "2.2.2.2", t).first()
    assert (r.client_addr, r.server_addr) == ("1.1.1.1", "")
    assert r.at_time.replace(tzinfo=UTC) == t
    with pytest.raises(quality.NullEnvelopeError):
        quality.stamp_envelope(df, None, "x", t)


def test_refresh_window_edges():
    as_of = dt.datetime(2024, 1, 20, 10, 30, tzinfo=UTC)
    start, end = rollups.refresh_window(as_of, rollups.HOUR, dt.timedelta(days=7), rollups.DAY)
    assert (end - start) / rollups.HOUR == 143
    assert start == dt.datetime(2024, 1, 13, 11, tzinfo=UTC)
    dstart, dend = rollups.refresh_window(as_of, rollups.DAY, dt.timedelta(days=7), rollups.DAY)
    assert (dstart.day, dend.day) == (14, 19)


def test_refresh_replaces_window_only_and_is_idempotent(spark, workdir):
    metrics = read_table(spark, data_dir("sf0.01"), "satellite_metrics")
    as_of = dt.datetime(2024, 6, 15, 10, 30, tzinfo=UTC)
    rollups.backfill(spark, metrics, workdir, rollups.MIN_RANGE, as_of)
    before = Counter(tuple(r) for r in rollups.read_rollup(spark, workdir, rollups.MIN_RANGE).collect())
    # Rows arriving later than the backfill: drop every Range row of the window, so the
    # refresh must empty those buckets while older buckets stay as stored.
    start, end = rollups.refresh_window(as_of, rollups.HOUR, dt.timedelta(days=7), rollups.DAY)
    thinned = metrics.where(~((F.col("at_time") >= start) & (F.col("at_time") < end)))
    rollups.refresh(spark, thinned, workdir, rollups.MIN_RANGE, as_of)
    after = Counter(tuple(r) for r in rollups.read_rollup(spark, workdir, rollups.MIN_RANGE).collect())

    def in_window(r):
        return start.replace(tzinfo=None) <= r[0] < end.replace(tzinfo=None)

    assert {r for r in before if not in_window(r)} == set(after)
    rollups.refresh(spark, thinned, workdir, rollups.MIN_RANGE, as_of)
    again = Counter(tuple(r) for r in rollups.read_rollup(spark, workdir, rollups.MIN_RANGE).collect())
    assert again == after


def test_backfill_equals_batch_rollup(spark, workdir):
    metrics = read_table(spark, data_dir("sf0.001"), "satellite_metrics")
    as_of = dt.datetime(2030, 1, 1, tzinfo=UTC)
    got = Counter(tuple(r) for r in rollups.backfill(spark, metrics, workdir, rollups.MIN_RANGE, as_of).collect())
    assert got == Counter(tuple(r) for r in min_range_per_hour(metrics).collect())


def test_late_rows_are_due_expired_or_pending(spark):
    def metric(t):
        return ("a", "b", t, 0, "S", "Range", "100 km")
    times = [dt.datetime(2024, 1, 15, 12, tzinfo=UTC), dt.datetime(2024, 1, 13, 10, 45, tzinfo=UTC),
             dt.datetime(2024, 1, 19, 10, 15, tzinfo=UTC)]
    metrics = spark.createDataFrame([metric(t) for t in times], schemas.SATELLITE_METRICS)
    dx = spark.createDataFrame([("a", "b", t, 0, "C", "DX_WxTemp", "70 F") for t in times],
                               schemas.DX_METRICS)
    as_of = dt.datetime(2024, 1, 20, 10, 30, tzinfo=UTC)
    got = {(r.rollup, r.bucket_start.day, r.bucket_start.hour): r.status
           for r in rollups.late_row_status(metrics, dx, as_of).collect()}
    assert got[("hourly", 15, 12)] == "due" and got[("daily", 15, 0)] == "due"
    assert got[("hourly", 13, 10)] == "expired" and got[("daily", 13, 0)] == "expired"
    assert got[("hourly", 19, 10)] == "pending" and got[("daily", 19, 0)] == "pending"


def test_tail_adds_buckets_after_the_stored_edge(spark, workdir):
    metrics = read_table(spark, data_dir("sf0.001"), "satellite_metrics")
    as_of = dt.datetime(2024, 6, 1, tzinfo=UTC)
    rollups.backfill(spark, metrics, workdir, rollups.MIN_RANGE, as_of)
    stored = rollups.read_with_tail(spark, metrics, workdir, include_tail=False)
    full = rollups.read_with_tail(spark, metrics, workdir, include_tail=True)
    edge = dt.datetime(2024, 5, 31)
    assert stored.where(F.col("time_bucket_1h") >= edge).count() == 0
    assert Counter(tuple(r) for r in full.collect()) == \
        Counter(tuple(r) for r in min_range_per_hour(metrics).collect())
