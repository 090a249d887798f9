"""Passes in absolute time, polls, collectors and contacts on small rows.  All call signs,
satellites and addresses are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from skywave import jobs, schemas
from skywave.operators import contacts, pass_times, polls, temperature
from skywave.plans import views
from skywave.sources.tables import read_table
from tests.conftest import data_dir

T0 = dt.datetime(2024, 3, 10, 12, 0, tzinfo=dt.timezone.utc)  # a Sunday


def at(**later):
    return T0 + dt.timedelta(**later)


def prediction(day, rise, fall, name="AO-1", when=T0):
    return ("c", "s", when, 1, name, day, rise, None, fall, None, None)


def utc_rows(df, *columns):
    """Rows with times as minutes since T0, whatever the local time zone."""
    times = [f"(unix_micros({c}) - {int(T0.timestamp())}000000) / 60000000 as {c}" if t == "timestamp" else c
             for c, t in df.dtypes if not columns or c in columns]
    return sorted(map(tuple, df.selectExpr(*times).collect()), key=str)


def test_predictions_that_touch_merge_and_odd_clocks_are_left_out(spark):
    rows = [prediction("Sun", "13h00", "13h10"), prediction("Sun", "13h10", "13h20"), prediction("Sun", "13h21", "13h25"),
            prediction("Sun", "11h", "11h30"),                     # earlier today still counts as today
            prediction("Mon", "23h50", "0h05"), prediction("Tue", "0h05", "0h06"),
            prediction("Tue", "7", "7h00"),                        # sets as it rises
            prediction("sun", "1h00", "2h00"), prediction("Sun", "24h00", "1h00"), prediction("Sun", "1h60", "2h00"),
            prediction("Sun", " ", "2h00"), prediction("Sun", None, "2h00"), prediction("Sun", "1x", "2h00"),
            prediction("Sun", "1h00", "2h00", name=None)]
    got = pass_times.pass_calendar(spark.createDataFrame(rows, schemas.SATELLITE_PASS_PREDICTIONS))
    assert utc_rows(got, "rise_at", "set_at", "predictions") == sorted(
        [(60, 80, 2), (81, 85, 1), (-60, -30, 1), (2150, 2166, 2), (2580, 2580, 1)], key=str)


def test_readings_at_both_ends_of_a_pass_count(spark):
    passes = spark.createDataFrame([prediction("Sun", "12h58", "13h02"), prediction("Sun", "12h58", "13h02"),
                                    prediction("Sun", "18h00", "18h10")], schemas.SATELLITE_PASS_PREDICTIONS)
    times = [(at(minutes=58), "9 km"), (at(minutes=62), "5 km"), (at(minutes=60, seconds=20), "5.0"),
             (at(minutes=60, seconds=40), "7"), (at(minutes=62, microseconds=1), "1 km"),
             (at(minutes=57, seconds=59), "1 km"), (at(minutes=60), "nan km")]
    metrics = spark.createDataFrame([("c", "s", t, 1, "AO-1", "Range", v) for t, v in times], schemas.SATELLITE_METRICS)
    got = utc_rows(pass_times.closest_range_per_pass(passes, metrics), "rise_at", "readings", "min_range", "closest_at")
    assert [(float(a), n, km and float(km), t and round(t, 3)) for a, n, km, t in got] == [
        (360, 0, None, None), (58, 4, 5, 60.333)]


def test_a_poll_starts_after_sixty_quiet_seconds(spark):
    def line(seconds, name, value, seq=1, sat="AO-1"):
        return ("c", "s", at(seconds=seconds), seq, sat, name, value)

    rows = [line(0, "Alt", "1"), line(59.9, "Alt", "2"), line(59.9, "Alt", "3", 0), line(100, "Range", "12.5 km"),
            line(100, "Alt", None), line(159.999999, "Stray", "x"), line(219.999999, "Alt", "9"), line(5, "Az", "1", sat=None)]
    got = polls.satellite_poll_snapshots(spark.createDataFrame(rows, schemas.SATELLITE_METRICS)).orderBy("sat_name", "poll_at")
    assert [(r.sat_name, r.n, r.alt, r.az, r.range, r.range_km and float(r.range_km)) for r in got.collect()] == [
        (None, 1, None, "1", None, None), ("AO-1", 6, "2", None, "12.5 km", 12.5), ("AO-1", 1, "9", None, None, None)]


def test_spots_take_the_latest_report_of_the_last_day(spark):
    def report(hours, call, ext):
        return ("c", "s", at(hours=hours), 1, None, call, None, None, None, None, None, None, None, ext)

    def spot(hours, call, age=0):
        return ("c", "s", at(hours=hours), 1, age, call, None, "RX1", None, "CW", None, None, 7_000_000, None)

    onair = spark.createDataFrame([report(0, "AA1A", "first"), report(2.5, "AA1A", "a"), report(2.5, "AA1A", "b"),
                                   report(2.5, "AA1A", None), report(0, "BB1B", None), report(0, None, "nobody")], schemas.ONTHEAIR)
    spots = [(0, "AA1A", "first"), (2.4, "AA1A", "first"), (2.5, "AA1A", "b"), (26.5, "AA1A", "b"), (26.6, "AA1A", None),
             (-1, "AA1A", None), (1, "AA1A/P", None), (1, None, None), (1, "BB1B", None)]
    table = spark.createDataFrame([spot(h, call) for h, call, _ in spots] + [spot(2.5, "AA1A", 1), spot(2.5, "AA1A", None)],
                                  schemas.LIVESPOTS)
    got = contacts.spot_activations(table, onair)
    assert Counter((r.txcall, r.ext) for r in got.collect()) == Counter(
        [(call, ext) for _, call, ext in spots] + [("AA1A", "first"), ("AA1A", "b")])
    assert got.where("txcall = 'BB1B' and report_at is not null").count() == 1
    assert contacts.spot_activations(table, onair.limit(0)).where("report_at is null").count() == len(spots) + 2


def test_reports_within_a_second_count_by_microsecond(spark):
    def report(micros, ext):
        return ("c", "s", at(microseconds=micros), 1, None, "AA1A", None, None, None, None, None, None, None, ext)

    onair = spark.createDataFrame([report(m, str(m)) for m in (-7_200_000_000, 100, 200, 999_999, 1_000_000)], schemas.ONTHEAIR)
    heard = {0: "-7200000000", 99: "-7200000000", 100: "100", 199: "100", 999_998: "200", 999_999: "999999", 1_000_001: "1000000"}
    spots = spark.createDataFrame([("c", "s", at(microseconds=m), m, 0, "AA1A", None, "RX1", None, "CW", None, None, 7, None)
                                   for m in heard], schemas.LIVESPOTS)
    assert {r.seq: r.ext for r in contacts.spot_activations(spots, onair).collect()} == heard


def test_empty_hours_lie_on_a_straight_line(spark):
    rows = [("c", "s", at(hours=h), 1, "Oslo", "DX_WxTemp", v) for h, v in
            [(0, "10.0 F"), (0.5, "20.0 F"), (3, "30.0 F"), (4, "1 C")]]
    got = temperature.city_temperature_hourly(spark.createDataFrame(rows, schemas.DX_METRICS)).orderBy("time_bucket_1h")
    assert [(r.readings, r.temp_f) for r in got.collect()] == [(2, 15), (0, 20), (0, 25), (1, 30)]


def test_inserts_from_sql_store_every_row_with_an_envelope(spark):
    folder = data_dir("odd")
    got = jobs.insert_readings_from_sql(spark, folder)
    want = Counter()
    for function, name in views.ROW_TABLES.items():
        for r in read_table(spark, folder, name).select(*views.ROW_FUNCTIONS[function]).collect():
            want[name, tuple(v if v is None else v.strip(" ") for v in r)] += 1
    assert Counter((r.table_name, tuple(r.fields)) for r in got.collect()) == want
    assert got.where("client_addr is null or server_addr is null or at_time is null").count() == 0


@pytest.mark.parametrize("job", [jobs.pass_calendar, jobs.closest_range_per_pass, jobs.satellite_poll_snapshots,
                                 jobs.spot_activations, jobs.reciprocal_paths, jobs.collector_daily_health,
                                 jobs.city_temperature_hourly])
def test_no_row_leaves_the_jvm(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan and "SinglePartition" not in plan
