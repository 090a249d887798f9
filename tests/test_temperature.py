"""Daily temperature statistics: hand-worked cases, slicing invariance and a
brute-force comparison on the landed tables."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from skywave import schemas
from skywave.functions.clock import months_before
from skywave.operators import temperature as T
from skywave.sources.tables import read_table
from tests.conftest import data_dir

D = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def rows(spark, readings):
    """(minute offset, seq, value text, city) readings made up for the test."""
    data = [("10.0.0.1", "10.0.0.2", D + dt.timedelta(minutes=m), s, city, "DX_WxTemp", v)
            for m, s, v, city in readings]
    return spark.createDataFrame(data, schemas.DX_METRICS)


def stats(spark, readings, slice_seconds=300):
    df = T.daily_stats(T.fahrenheit_readings(rows(spark, readings)), slice_seconds)
    return {r.d_city: r for r in df.collect()}


def test_hand_worked_day(spark):
    # 70 F at 0 min, 72 F at 60 min, 71 F at 180 min: area = 142*60 + 143*120 = 25680
    # degree-minutes over 180 minutes -> 71.333 -> 71.3.
    r = stats(spark, [(0, 0, "70.0 F", "A"), (60, 0, "72 F", "A"), (180, 0, "71.0 F", "A")])["A"]
    assert (r.count_d, float(r.avg_temp_f), float(r.twa_temp)) == (3, 71.0, 71.3)
    assert (float(r.low_temp_f), float(r.high_temp_f)) == (70.0, 72.0)
    assert (float(r.first_temp_f), float(r.last_temp_f)) == (70.0, 71.0)


def test_rounding_and_unusable_values(spark):
    r = stats(spark, [(0, 0, "72.25 F", "B"), (0, 1, "-0.15 F", "B"), (1, 0, "999.95 F", "B"),
                      (2, 0, "n/a F", "B"), (3, 0, "21.0 C", "B"), (4, 0, "72.3F", "B")])["B"]
    assert r.count_d == 2
    assert float(r.low_temp_f) == -0.2 and float(r.high_temp_f) == 72.3
    assert r.twa_temp is None  # both readings at the same time: zero span


def test_single_reading_and_repeats(spark):
    got = stats(spark, [(5, 0, "50.0 F", "C"), (7, 1, "60.0 F", "D"), (7, 1, "60.0 F", "D"),
                        (9, 0, "62.0 F", "D")])
    assert got["C"].twa_temp is None and got["C"].count_d == 1
    assert got["D"].count_d == 3 and float(got["D"].twa_temp) == 61.0


@pytest.mark.parametrize("slice_seconds", [1, 60, 86400])
def test_result_does_not_depend_on_slicing(spark, slice_seconds):
    readings = [(m, m % 3, f"{60 + (m * 7) % 23}.{m % 10} F", "E" if m % 2 else "F")
                for m in range(0, 1440, 13)]
    base = stats(spark, readings, 300)
    other = stats(spark, readings, slice_seconds)
    assert base == other


def brute_force(dx: pd.DataFrame, as_of, months=7) -> pd.DataFrame:
    """The statistics computed row by row in Python, for comparison."""
    cutoff = months_before(as_of, months).replace(tzinfo=None)
    out = []
    df = dx[(dx.d_name == "DX_WxTemp") & dx.d_value.fillna("").str.endswith(" F")]
    df = df[df["at_time"] >= pd.Timestamp(cutoff)]
    for (day, city), g in df.groupby([df["at_time"].dt.floor("D"), df.d_city.fillna("\0")]):
        vals = []
        for t, s, v in zip(g["at_time"], g.seq, g.d_value):
            try:
                q = Decimal(v.replace(" F", "")).quantize(Decimal("0.1"), ROUND_HALF_UP)
            except Exception:
                continue
            if q.is_nan() or abs(q) > Decimal("999.9"):
                continue
            vals.append((t.value // 1000, s, int(q * 10)))
        if not vals:
            continue
        vals.sort()
        area = sum((a[2] + b[2]) * (b[0] - a[0]) for a, b in zip(vals, vals[1:]))
        span = vals[-1][0] - vals[0][0]
        s = sum(v[2] for v in vals)
        n = len(vals)

        def half_away(num, den):
            q = (2 * abs(num) + den) // (2 * den)
            return q if num >= 0 else -q
        out.append((day, None if city == "\0" else city, n, half_away(s, n) / 10,
                    None if span == 0 else half_away(area, 2 * span) / 10,
                    min(v[2] for v in vals) / 10, max(v[2] for v in vals) / 10,
                    vals[0][2] / 10, vals[-1][2] / 10))
    return out


def test_matches_brute_force_on_landed_tables(spark):
    folder = data_dir("sf0.001")
    dx = read_table(spark, folder, "dx_metrics")
    as_of = dt.datetime(2024, 9, 30, 12, tzinfo=dt.timezone.utc)
    def key(r):
        return (r[0], r[1] or "", str(r[2:]))
    got = sorted(((r.time_bucket_1d, r.d_city, r.count_d, float(r.avg_temp_f),
                  None if r.twa_temp is None else float(r.twa_temp), float(r.low_temp_f),
                  float(r.high_temp_f), float(r.first_temp_f), float(r.last_temp_f))
                  for r in T.daily_city_temperature(dx, as_of).collect()), key=key)
    pdf = pd.read_parquet(f"{folder}/dx_metrics.parquet")
    pdf["at_time"] = pdf["at_time"].dt.tz_convert("UTC").dt.tz_localize(None)
    exp = sorted(((r[0].to_pydatetime(),) + tuple(r[1:]) for r in brute_force(pdf, as_of)), key=key)
    assert got == exp


def test_time_weighted_mean_lies_between_low_and_high(spark):
    dx = read_table(spark, data_dir("sf0.01"), "dx_metrics")
    bad = (T.daily_city_temperature(dx, "2024-09-30T12:00:00")
           .where("twa_temp < low_temp_f OR twa_temp > high_temp_f").count())
    assert bad == 0
