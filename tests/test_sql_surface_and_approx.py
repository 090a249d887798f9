"""SQL views and functions, and the accuracy of the approximate aggregates."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F

from skywave import jobs
from skywave.plans import views
from tests.conftest import data_dir


def test_views_and_functions(spark):
    closest = jobs.register_views(spark, data_dir("sf0.001"))
    assert spark.table(views.CITY_VIEW).count() > 0
    assert spark.sql(f"SELECT count(*) FROM {views.CLOSEST_VIEW}").first()[0] == closest.count()
    got = spark.sql("SELECT str_day_dow('Sun'), str_day_dow('Sat'), str_day_dow('sun'), "
                    "str_day_dow(NULL)").first()
    assert tuple(got) == (0, 6, -1, -1)
    row = spark.sql("SELECT * FROM ins_sat_metric(' AO-91 ', 'Range ', ' 12 km\\t ')").first()
    assert row.client_addr and row.server_addr and row.at_time
    assert tuple(row)[3:] == ("AO-91", "Range", "12 km\t")
    row = spark.sql("SELECT * FROM ins_sat_pass_prediction('x', ' Tue', '10h13 ', '221', "
                    "'', ' 151', '14:05')").first()
    assert tuple(row)[3:] == ("x", "Tue", "10h13", "221", "", "151", "14:05")


def test_approx_distinct_receivers_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = jobs.approx_distinct_spotters_per_hour(spark, folder).toPandas()
    spots = pd.read_parquet(f"{folder}/livespots.parquet")
    spots["h"] = spots["at_time"].dt.floor("h").dt.tz_localize(None)
    spots["s_mode"] = spots["s_mode"].fillna("\0")
    exact = spots.groupby(["h", "s_mode"]).agg(r=("rxcall", "nunique"), n=("rxcall", "size"))
    got["s_mode"] = got["s_mode"].fillna("\0")
    merged = got.merge(exact.reset_index(), left_on=["time_bucket_1h", "s_mode"],
                       right_on=["h", "s_mode"])
    assert len(merged) == len(got) == len(exact)
    assert (merged.spots == merged.n).all()
    small = merged.r <= 1
    assert (merged.receivers[small] == merged.r[small]).all()
    rel = (merged.receivers - merged.r).abs() / merged.r.clip(lower=1)
    assert rel.max() <= 0.05


def test_approx_median_rank_error(spark):
    from skywave.operators.temperature import fahrenheit_readings
    from skywave.sources.tables import read_table
    folder = data_dir("sf0.01")
    dx = read_table(spark, folder, "dx_metrics")
    med = {(r.time_bucket_1d, r.d_city): r for r in jobs.approx_median_temperature_per_city_day(
        spark, folder).collect()}
    values = (fahrenheit_readings(dx, None, None)
              .groupBy("time_bucket_1d", "d_city").agg(F.sort_array(F.collect_list("v10")).alias("vs"))
              .collect())
    for r in values:
        m = med[(r.time_bucket_1d, r.d_city)]
        assert m.n == len(r.vs)
        v = int(m.median_f * 10)
        lo = sum(1 for x in r.vs if x < v)
        hi = sum(1 for x in r.vs if x <= v)
        middle = (len(r.vs) - 1) / 2
        assert lo - 0.01 * len(r.vs) - 1 <= middle <= hi + 0.01 * len(r.vs)


def test_band_names_follow_the_band_edges(spark):
    from skywave.operators.spots import band_of
    df = spark.createDataFrame([(14074000,), (1800000,), (10368000000,), (1000,), (None,)], "hz long")
    got = [r.b for r in df.select(band_of(F.col("hz")).alias("b")).collect()]
    assert got == ["20m", "160m", "3cm", "other", None]


def test_spot_band_activity_is_close_to_exact_values(spark):
    from skywave.operators.spots import band_of
    folder = data_dir("sf0.01")
    keys = ["time_bucket_1h", "band", "s_mode"]
    exact = (spark.read.parquet(f"{folder}/livespots.parquet")
             .groupBy(F.date_trunc("hour", "at_time").alias("time_bucket_1h"), band_of(F.col("hz")).alias("band"), "s_mode")
             .agg(F.count("*"), F.countDistinct("txcall"), F.countDistinct("rxcall"),
                  F.sort_array(F.collect_list("snr"))))
    exact = {tuple(r)[:3]: tuple(r)[3:] for r in exact.collect()}
    got = {tuple(r[k] for k in keys): r for r in jobs.spot_band_activity_per_hour(spark, folder).collect()}
    assert got.keys() == exact.keys()
    off = 0
    for key, (spots, senders, receivers, snr) in exact.items():
        row = got[key]
        assert row.spots == spots
        off += abs(row.transmitters - senders) > 0.06 * senders  # three standard errors
        off += abs(row.receivers - receivers) > 0.06 * receivers
        if snr:  # a value whose rank is within a thousandth of the middle
            low, high = (len(snr) - 1) // 2 - len(snr) // 1000, len(snr) // 2 + len(snr) // 1000
            assert snr[max(low, 0)] <= row.median_snr <= snr[min(high, len(snr) - 1)]
        else:
            assert row.median_snr is None
    assert off <= 0.01 * 2 * len(exact)  # chance puts a few estimates further out


def test_spot_path_distance_matches_python(spark):
    import math

    from skywave.operators.spots import BANDS
    folder = data_dir("sf0.01")
    got = {(r.time_bucket_1h, r.band): r for r in jobs.spot_path_distance(spark, folder).collect()}

    def centre(g):
        if not isinstance(g, str) or len(g) != 4:
            return None
        g = g.upper()
        if not ("A" <= g[0] <= "R" and "A" <= g[1] <= "R" and g[2:].isdigit()):
            return None
        return ((ord(g[1]) - 65) * 10 - 90 + int(g[3]) + 0.5,
                (ord(g[0]) - 65) * 20 - 180 + int(g[2]) * 2 + 1)

    def band(hz):
        if hz is None or hz != hz:
            return None
        for name, lo, hi in BANDS:
            if lo * 1000 <= hz <= hi * 1000:
                return name
        return "other"

    def km(a, b):
        p1, p2 = math.radians(a[0]), math.radians(b[0])
        dp, dl = p2 - p1, math.radians(b[1] - a[1])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(h)))

    spots = pd.read_parquet(f"{folder}/livespots.parquet")
    best = {}
    for t, tx, rx, tg, rg, hz in zip(spots["at_time"], spots.txcall, spots.rxcall, spots.txgrid,
                                      spots.rxgrid, spots.hz):
        a, b = centre(tg), centre(rg)
        if a is None or b is None:
            continue
        key = (t.floor("h").tz_localize(None).to_pydatetime(), band(None if pd.isna(hz) else int(hz)))
        n, d = best.get(key, (0, -1.0))
        best[key] = (n + 1, max(d, km(a, b)))
    assert set(got) == set(best)
    for key, (n, d) in best.items():
        assert got[key].paths == n and abs(got[key].longest_km - d) < 1e-3
