"""Small hand-worked cases for the edge semantics (inputs made up for the tests)."""

from __future__ import annotations

import datetime as dt

from skywave import schemas
from skywave.operators import passes, ranges, temperature, weather

UTC = dt.timezone.utc


def test_hourly_range_and_closest_with_ties(spark):
    day = dt.datetime(2024, 1, 10, tzinfo=UTC)
    readings = [("10:05:00", "A", "Range", "1200 km"), ("10:59:59", "A", "Range", "950.5 km"),
                ("10:20:00", "B", "Range", "950.50 km"), ("10:30:00", "C", "Range", "2000"),
                ("11:00:00", "A", "Range", "700 km"), ("10:31:00", "C", "Range", "-5 km"),
                ("10:32:00", "C", "Range", "12 mi"), ("10:33:00", "D", "Range", "1.2.3 km"),
                ("10:34:00", "D", "Range", None), ("10:35:00", "C", "RangeRate", "3")]
    rows = []
    for i, (t, sat, name, value) in enumerate(readings):
        h, m, s = map(int, t.split(":"))
        rows.append(("a", "b", day.replace(hour=h, minute=m, second=s), i, sat, name, value))
    df = spark.createDataFrame(rows, schemas.SATELLITE_METRICS)
    hourly = sorted((r.time_bucket_1h.hour, r.sat_name, float(r.min_range))
                    for r in ranges.min_range_per_hour(df).collect())
    assert hourly == [(10, "A", 950.5), (10, "B", 950.5), (10, "C", 2000.0), (11, "A", 700.0)]
    closest = [(r.time_bucket_1h.hour, r.sat_name, float(r.min_range))
               for r in ranges.closest_satellite_per_hour(df).collect()]
    assert closest == [(11, "A", 700.0), (10, "A", 950.5), (10, "B", 950.5)]


def test_daily_temperature_day(spark):
    readings = [(10, 0, "X", "50.0 F"), (10, 18, "X", "70.0 F"), (10, 6, "X", "60.0 F"),
                (10, 20, "X", "40.0 F"), (10, 21, "X", "21.0 C"), (11, 0, "X", "72.25 F"),
                (10, 1, "Y", "-0.1 F"), (10, 2, "Y", "-0.2 F"), (10, 3, "Z", "20 F"),
                (10, 3, "Z", "10 F"), (10, 4, "Y", "999.95 F"), (10, 5, "Y", "n/a F")]
    rows = [("a", "b", dt.datetime(2024, 1, d, h, tzinfo=UTC), i, city, "DX_WxTemp", v)
            for i, (d, h, city, v) in enumerate(readings)]
    df = spark.createDataFrame(rows, schemas.DX_METRICS)
    out = temperature.daily_city_temperature(df, dt.datetime(2024, 2, 1, tzinfo=UTC))

    def f(v):
        return None if v is None else float(v)
    got = [(r.time_bucket_1d.day, r.d_city, r.count_d) + tuple(f(v) for v in r[3:]) for r in out.collect()]
    assert got == [(11, "X", 1, 72.3, None, 72.3, 72.3, 72.3, 72.3),
                   (10, "X", 4, 55.0, 61.0, 40.0, 70.0, 50.0, 40.0),
                   (10, "Y", 2, -0.2, -0.2, -0.2, -0.1, -0.1, -0.2),
                   (10, "Z", 2, 15.0, None, 10.0, 20.0, 20.0, 10.0)]


def test_pass_timeline_snapshot(spark):
    t = dt.datetime(2023, 2, 8, 10, 13, tzinfo=UTC)
    items = [("Wed", "10h13"), ("Sat", "23h"), ("Sun", "h05"), ("mon", ""), (None, None)]
    rows = [("a", "b", t + dt.timedelta(seconds=i), i, "RS-30", d, r, None, None, None, None)
            for i, (d, r) in enumerate(items)]
    rows.append(("a", "b", t.replace(hour=22), 9, "RS-30", "Thu", "1h", None, None, None, None))
    df = spark.createDataFrame(rows, schemas.SATELLITE_PASS_PREDICTIONS)
    out = passes.pass_timeline(df, "RS-30", "2023-02-08 10:13").collect()
    got = [(int(r.c_rise_time.total_seconds() // 60), r.dow_p_day, r.lag_dow_p_day) for r in out[:5]]
    assert got == [(613, 3, 3), (1380, 6, 3), (5, 0, 6), (0, -1, 0), (0, -1, -1)]
    assert all(r.dow_at_time == 3 and r.dow_mod == 0 for r in out)
    assert len(out) == 6  # the 22:13 row shares the 12-hour minute


def test_previous_weekday_with_copies(spark):
    t = dt.datetime(2023, 2, 8, 10, 13, tzinfo=UTC)
    line = ("a", "b", t, 1, "RS-30", "Fri", "1h", None, None, None, None)
    rows = [("a", "b", t, 0, "RS-30", "Tue", "1h", None, None, None, None)] + [line] * 4
    rows.append(("a", "b", t, 2, "RS-30", "Sun", "1h", None, None, None, None))
    df = spark.createDataFrame(rows, schemas.SATELLITE_PASS_PREDICTIONS)
    out = [(r.seq, r.dow_p_day, r.lag_dow_p_day) for r in passes.pass_timeline(df).collect()]
    assert out == [(0, 2, 2), (1, 5, 2), (1, 5, 5), (1, 5, 5), (1, 5, 5), (2, 0, 5)]


def test_city_weather_day(spark):
    readings = [(10, 0, "X", "DX_WxPressure", "1010.1 hPa"), (10, 5, "X", "DX_WxPressure", "1010.2 hPa"),
                (10, 6, "X", "DX_WxPressure", "1010 hPa "), (10, 7, "X", "DX_WxPressure", "1.0.1 hPa"),
                (10, 8, "X", "DX_WxPressure", "-3 hPa"), (10, 9, "X", "DX_WxHumidity", "65"),
                (10, 9, "X", "DX_WxHumidity", "65"), (10, 10, "X", "DX_WxHumidity", "101"),
                (10, 11, "X", "DX_WxHumidity", "50%"), (10, 12, "X", "DX_WxHumidity", None),
                (10, 13, "Y", "DX_WxWindSpd", "2.3 m/s"), (10, 14, "Y", "DX_WxWindSpd", "2.3 km/h"),
                (10, 15, "Y", "DX_WxTemp", "50 F"), (11, 0, "X", "DX_WxWindSpd", "0.005 m/s"),
                (10, 16, "Z", "DX_WxWindSpd", "n/a m/s")]
    rows = [("a", "b", dt.datetime(2024, 1, d, h, tzinfo=UTC), i, city, key, v)
            for i, (d, h, city, key, v) in enumerate(readings)]
    df = spark.createDataFrame(rows, schemas.DX_METRICS)
    got = {(r.time_bucket_1d.day, r.d_city): r for r in weather.city_weather_daily(df).collect()}
    assert sorted(got) == [(10, "X"), (10, "Y"), (11, "X")]
    x = got[(10, "X")]
    assert (x.pressure_hpa_n, float(x.pressure_hpa_low), float(x.pressure_hpa_high)) == (2, 1010.1, 1010.2)
    assert float(x.pressure_hpa_mean) == 1010.15
    assert (x.humidity_pct_n, float(x.humidity_pct_mean)) == (2, 65.0)
    assert (x.wind_mps_n, x.wind_mps_low, x.wind_mps_mean) == (0, None, None)
    y = got[(10, "Y")]
    assert (y.wind_mps_n, float(y.wind_mps_mean), y.pressure_hpa_n) == (1, 2.3, 0)
    assert float(got[(11, "X")].wind_mps_mean) == 0.01
