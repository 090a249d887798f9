"""Fits, estimates and schedules against plain Python.  Readings, calls and passes are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skywave import jobs, schemas
from skywave.operators import climate, pass_times, stations
from skywave.operators.temperature import fahrenheit_readings
from skywave.sources.tables import read_table
from skywave.streaming import activations
from tests.conftest import data_dir

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 3, 4, tzinfo=UTC)  # a Monday


def test_daily_cycle_equals_least_squares(spark):
    dx = read_table(spark, data_dir("sf0.01"), "dx_metrics")
    points = defaultdict(list)
    for r in fahrenheit_readings(dx, None, None).select("d_city", F.unix_micros("at_time"), "v10").collect():
        points[r[0]].append((r[1] % 86_400_000_000 / 3.6e9, r[2] / 10))
    expected = {}
    for city, own in points.items():
        hours, values = np.array(own).T
        if len(set(hours.astype(int))) >= 6:
            wave = 2 * np.pi * hours / 24
            mean, a, b = np.linalg.lstsq(np.stack([np.ones(len(wave)), np.cos(wave), np.sin(wave)], 1), values, rcond=None)[0]
            expected[city] = len(own), mean, a, b
    got = climate.daily_temperature_cycle(dx).collect()
    assert len(got) == len(expected) > 3
    for r in got:
        n, mean, a, b = expected[r.d_city]
        assert r.readings == n and r.mean_f == pytest.approx(mean, abs=1e-6)
        assert 0 <= r.peak_hour < 24 and r.swing_f == pytest.approx(math.hypot(a, b), abs=1e-6)
        assert r.swing_f * math.cos(math.pi * r.peak_hour / 12) == pytest.approx(a, abs=1e-6)
        assert r.swing_f * math.sin(math.pi * r.peak_hour / 12) == pytest.approx(b, abs=1e-6)


def test_a_steady_city_has_no_peak(spark):
    rows = [("a", "b", T0 + dt.timedelta(hours=h), 0, "Flat", "DX_WxTemp", "50 F") for h in range(9)]
    rows += [("a", "b", T0 + dt.timedelta(hours=h), 0, "Few", "DX_WxTemp", "50 F") for h in range(5)]
    got = climate.daily_temperature_cycle(spark.createDataFrame(rows, schemas.DX_METRICS)).collect()
    assert [(r.d_city, round(r.mean_f, 9), r.peak_hour) for r in got] == [("Flat", 50, None)]


def test_months_change_with_the_days_stored_again(spark, workdir):
    dx = read_table(spark, data_dir("odd"), "dx_metrics")
    climate.store_daily_summaries(dx, workdir)
    whole = set(climate.monthly_city_temperature(spark, workdir).collect())
    climate.store_daily_summaries(dx.where(F.month("at_time") == 5), workdir)
    assert set(climate.monthly_city_temperature(spark, workdir).collect()) == whole


def test_monthly_stations_are_near_the_true_numbers(spark):
    spots = read_table(spark, data_dir("sf0.1"), "livespots")
    month, mode = F.trunc(F.to_date("at_time"), "month"), F.col("s_mode")
    both = spots.select("*", F.explode(F.array("txcall", "rxcall")).alias("station"))
    true = {(r[0], r[1]): r for r in both.groupBy(month, mode).agg(
        F.countDistinct("txcall").alias("transmitters"), F.countDistinct("rxcall").alias("receivers"),
        F.countDistinct("station").alias("stations"), (F.count("*") / 2).alias("spots")).collect()}
    got = jobs.stations_per_month(spark, data_dir("sf0.1")).collect()
    assert len(got) == len(true)
    for r in got:
        want = true[r.month_start.date(), r.s_mode]
        assert r.spots == want.spots
        for name in ("transmitters", "receivers", "stations"):
            assert abs(r[name] - want[name]) <= max(1, 0.05 * want[name])


def test_schedule_follows_the_most_passes(spark):
    pick = random.Random(3)
    for satellites in (2, 9):
        rows = []
        for at in range(14):
            rise, length = pick.randrange(600), pick.randrange(0, 90)
            fall = rise + length
            rows.append(("a", "b", T0, at, f"S{pick.randrange(satellites)}", "Mon", f"{rise // 60}h{rise % 60}", "",
                         f"{fall // 60}h{fall % 60}", "", ""))
        passes = spark.createDataFrame(rows, schemas.SATELLITE_PASS_PREDICTIONS)
        calendar = [(r.set_at, -r.rise_at.timestamp(), r.sat_name, r.rise_at) for r in pass_times.pass_calendar(passes).collect()]

        def lists(free, taken):
            yield taken
            for own in calendar:
                if free is None or own[3] > free:
                    yield from lists(own[0], [*taken, own])

        best = min(lists(None, []), key=lambda taken: (-len(taken), taken))
        got = pass_times.one_antenna_schedule(passes).orderBy("rise_at").collect()
        assert [(r.rise_at, r.set_at, r.sat_name) for r in got] == [(own[3], own[0], own[2]) for own in best]


def spot(tx, rx, minutes, age=0):
    return ("a", "b", T0 + dt.timedelta(minutes=minutes), 0, age, tx, None, rx, None, "CW", None, None, 7_000_000, None)


def test_hops_of_a_chain_a_ring_and_an_unknown_station(spark, workdir):
    ring = [(f"R{n}", f"R{(n + 1) % 7}") for n in range(7)]
    rows = [spot(*pair, 0) for pair in [*ring, ("R0", "R3"), ("X", "Y"), ("R1", None), (None, "R2"), ("Z", "Z")] * 2]
    spots = spark.createDataFrame(rows, schemas.LIVESPOTS)
    assert stations.busiest_station(spots) == "R0"
    got = {r.station: r.hops for r in stations.station_hops(spots, "R0", workdir).collect()}
    assert got == {"R0": 0, "R1": 1, "R6": 1, "R3": 1, "R2": 2, "R4": 2, "R5": 2}
    assert stations.station_hops(spots, "nobody", workdir).collect() == []


def test_reports_are_confirmed_whatever_comes_first(spark, workdir):
    wait = dt.timedelta(minutes=7)
    pick = random.Random(5)
    heard = [("K1", pick.randrange(300), pick.choice([0, 60, 61])) for _ in range(25)] + [("K2", 400, 0), (None, 3, 0)]
    calls = [("K1", n) for n in range(0, 300, 3)] + [(None, 3), ("K3", 393), ("K3", 394)]
    spots = [spot(tx, "G1", minutes, age) for tx, minutes, age in heard]
    reports = [("a", "b", T0 + dt.timedelta(minutes=m), 0, None, call, None, "CW", None, None, None, None, None, "x") for call, m in calls]
    spots = spark.createDataFrame(spots, schemas.LIVESPOTS)
    reports = spark.createDataFrame(reports, schemas.ONTHEAIR)
    for part in range(3):  # later files hold earlier rows, and each run is a restart
        spots.where(F.pmod(F.hash("at_time"), F.lit(3)) == part).write.parquet(f"{workdir}/in/livespots-{part}")
        reports.where(F.pmod(F.hash("at_time"), F.lit(3)) == 2 - part).write.parquet(f"{workdir}/in/ontheair-{part}")
        for name in ("livespots", "ontheair"):
            activations.run_stream(spark, name, f"{workdir}/in/{name}-*", workdir, wait).awaitTermination()
    want = [(call, m) for call, m in calls if m + 7 <= 400 and not any(
        call == tx and call and m * 60 <= minutes * 60 - age <= m * 60 + 420 for tx, minutes, age in heard)]
    got = [(r.call, (r.at_time.replace(tzinfo=UTC) - T0).total_seconds() // 60)
           for r in activations.unheard(spark, workdir, wait).collect()]
    assert sorted(got, key=str) == sorted(((c, float(m)) for c, m in want), key=str) and len(got) > 5
