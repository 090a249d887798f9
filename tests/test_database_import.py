"""Database exports: records over several lines, blocks and misfits.  All rows are made up for the tests."""

from __future__ import annotations

import csv
import io
import os
import random
import re

import pytest

from skywave.plans.database_import import import_exports
from skywave.sources.database_exports import csv_records

HEADER = "d_value,client_addr,server_addr,at_time,seq,d_city,d_name"
ENVELOPE = "c,s,2024-03-10 12:00:00.123456+00,1"


def test_records_are_found_whatever_the_blocks(spark, workdir):
    pick = random.Random(4)
    texts = ["plain", "", "two\nlines", "a, b", 'says "no"', '"', "\n\n", "x\r\ny", "\n\"\n", "long " * 30]
    rows = [[str(k), pick.choice(texts), pick.choice(texts)] for k in range(3000)]
    os.makedirs(workdir)
    whole = io.StringIO()
    csv.writer(whole, lineterminator="\n").writerows(rows)
    for name in "ab":
        with open(f"{workdir}/{name}.csv", "w", newline="") as file:
            file.write(whole.getvalue())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = csv_records(spark, workdir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert all(r.complete for r in found)
    parsed = [next(csv.reader(io.StringIO(r.record, newline=""))) for r in found]
    assert sorted(parsed) == sorted(rows + rows)


def test_lines_stay_in_the_task_that_read_them(spark, workdir):
    os.makedirs(workdir)
    with open(f"{workdir}/a.csv", "w") as file:
        file.write('a,b\n1,"two\nlines"\n2,x\n')
    found = csv_records(spark, workdir)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and not re.search(r"(Sort|Window) \[.*\bline#", plan)
    assert sorted(r.record for r in found.collect()) == ['1,"two\nlines"', "2,x", "a,b"]


def test_records_that_do_not_fit_are_set_aside_with_their_text(spark, workdir):
    bad = [f"1,{ENVELOPE},Oslo", f"1,{ENVELOPE},Oslo,k,more", "1,c,s,yesterday,1,Oslo,k", "1,c,s,,1,Oslo,k",
           "1,c,s,2024-03-10 12:00:00+00,one,Oslo,k", f'1,{ENVELOPE},"Os\nlo"']
    cut = [f'2,{ENVELOPE},"cut', f"3,{ENVELOPE},Oslo,k"]  # the file ends inside quotes
    good = [f'"71.6\r\nF",{ENVELOPE},,""', f'" ""x"" ",{ENVELOPE},Bergen, k ', f"1,{ENVELOPE},Bergen,k"]
    os.makedirs(workdir)
    with open(f"{workdir}/readings.csv", "w", newline="") as file:
        file.write("\r\n".join([HEADER, *good, *bad]) + "\n" + "\n".join(cut))
    root = f"{workdir}/tables"
    for _ in range(2):  # a repeated import is stored once
        store = import_exports(spark, {"dx_metrics": f"{workdir}/readings.csv"}, root)
    assert sorted(r.record for r in store.read("export_misfits").collect()) == sorted(bad + cut)
    rows = store.read("dx_metrics")
    assert {(r.d_value, r.d_city, r.d_name) for r in rows.collect()} == {
        ("71.6\r\nF", None, ""), (' "x" ', "Bergen", " k "), ("1", "Bergen", "k")}
    assert rows.selectExpr("unix_micros(at_time) % 1000000").distinct().first()[0] == 123456


def test_an_export_of_other_columns_is_refused(spark, workdir):
    os.makedirs(workdir)
    with open(f"{workdir}/readings.csv", "w") as file:
        file.write("client_addr,other\nc,1\n")
    with pytest.raises(ValueError, match="other"):
        import_exports(spark, {"dx_metrics": f"{workdir}/readings.csv"}, f"{workdir}/tables")
