"""Scheduled upkeep of a store: compact aged dates, refresh both rollups, log each run.

The rollups and the log lie in the store's folder, beside its tables.  Any timer can call ``run_upkeep``; a run that finds nothing to do still logs one row per target.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywave.plans import rollups
from skywave.plans.store import Store

LOG = "run_at timestamp, target string, periods long, n long, done_until timestamp"
AGED = dt.timedelta(days=7)

# Each rollup with the series it is computed from.
ROLLUPS = [(rollups.MIN_RANGE, "satellite_metrics"), (rollups.DAILY_TEMPERATURE, "dx_metrics")]


def run_upkeep(store: Store, run_at: dt.datetime) -> None:
    """One upkeep run of a store.

    Dates that ended a week or more before ``run_at`` are compacted once, and again only when
    they got rows since; both rollups are recomputed from a week to a day before it.
    """
    spark, done = store.spark, []
    for name, dates in store.compact_all_due(list(store.tables), run_at, AGED).items():
        done.append((run_at, name, len(dates), sum(dates.values()), run_at - AGED))
    for rollup, name in ROLLUPS:
        series = store.read(name, start=run_at - AGED)
        window = rollups.refresh(spark, series, f"{store.root}/{rollup.name}", rollup, run_at, AGED, rollups.DAY)
        periods, n = window.agg(F.countDistinct(rollup.bucket_col), F.count(F.lit(1))).first()
        done.append((run_at, rollup.name, periods, n, run_at - rollups.DAY))
    spark.createDataFrame(done, LOG).coalesce(1).write.mode("append").parquet(f"{store.root}/upkeep_log")


def upkeep_log(store: Store) -> DataFrame:
    """What each run did: dates compacted or buckets stored, their rows, and up to when the
    target is done."""
    return store.spark.read.schema(LOG).parquet(f"{store.root}/upkeep_log")
