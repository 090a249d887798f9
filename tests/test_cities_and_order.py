"""City list round trip, seeded shuffles and global numbering."""

from __future__ import annotations

import glob
from collections import Counter

from pyspark.sql import functions as F

from skywave.functions.text import squeeze_blanks
from skywave.operators import cities, ordering
from skywave.sources.tables import read_table
from tests.conftest import data_dir


def _tables(spark, name="odd"):
    return (read_table(spark, data_dir(name), "world_city_raw"),
            read_table(spark, data_dir(name), "na_city_raw"))


def test_export_then_scan_keeps_every_city(spark, workdir):
    union = cities.city_union(*_tables(spark))
    cities.export_city_list(union, workdir)
    first, = glob.glob(f"{workdir}/part-*")
    with open(first, encoding="utf-8") as fh:
        assert fh.readline() == "city\tlat\tlon\n"
    back = Counter(tuple(r) for r in cities.scan_city_list(spark, workdir).collect())

    def clean(c):
        v = squeeze_blanks(F.col(c))
        return F.when(v == "", None).otherwise(v).alias(c)
    expected = Counter(tuple(r) for r in union.select(clean("city"), clean("lat"), clean("lon")).collect())
    assert back == expected
    assert any(lon == "-0" for _, _, lon in back)  # minus zero stays text


def test_world_signs_follow_hemisphere_letters(spark):
    df = spark.createDataFrame(
        [("A ", "10 ", "30 S", "0 ", "5 W", "noon"), ("B ", "1 ", None, None, "2 E", None)],
        "city string, lat_1 string, lat_2 string, lon_1 string, lon_2 string, time string")
    got = [tuple(r) for r in cities.sign_world_coordinates(df).orderBy("city").collect()]
    assert got == [("A ", "-10 ", "-0 "), ("B ", "1 ", None)]


def test_shuffle_is_a_seeded_permutation(spark):
    union = cities.city_union(*_tables(spark, "sf0.001"))
    a = ordering.shuffle_rows(union, "s1").collect()
    b = ordering.shuffle_rows(union.repartition(7), "s1").collect()
    c = ordering.shuffle_rows(union, "s2").collect()
    assert sorted(r.position for r in a) == list(range(union.count()))

    def order(rows):
        return [tuple(r)[1:] for r in sorted(rows, key=lambda r: r.position)]

    assert order(a) == order(b)
    assert order(a) != order(c)
    assert Counter(order(a)) == Counter(tuple(r) for r in union.collect())


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    out = ordering.number_rows(df, [F.col("k").desc()], bucket=F.floor(F.col("k") / 100),
                               bucket_desc=True, position="pos", start=1).collect()
    assert sorted((r.pos, r.k) for r in out) == [(i + 1, 4999 - i) for i in range(5000)]


def test_number_rows_splits_long_runs_of_copies(spark):
    # One row repeated 40 times (a hot run), a NULL key, and distinct rows around them.
    rows = [(5, "hot")] * 40 + [(None, "null")] * 3 + [(k, f"r{k}") for k in range(10)]
    df = spark.createDataFrame(rows, "k int, tag string")
    out = ordering.number_rows(df, [F.col("k").asc_nulls_last(), F.col("tag")],
                               bucket=F.coalesce(F.floor(F.col("k") / 4), F.lit(99)),
                               position="pos", chunk_rows=3).collect()
    assert sorted(r.pos for r in out) == list(range(len(rows)))
    by_pos = [(r.k, r.tag) for r in sorted(out, key=lambda r: r.pos)]
    assert Counter(by_pos) == Counter(rows)
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    assert by_pos == expected


def test_random_key_range(spark):
    union = cities.city_union(*_tables(spark, "sf0.001"))
    ords = [r.ord for r in ordering.sort_by_random_key(union, "x").collect()]
    assert all(0 <= o <= 9999 for o in ords) and ords == sorted(ords)
