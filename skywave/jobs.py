"""Runnable jobs: each takes a session and the folder holding the landed tables
(``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that store data (tables, rollups, stream progress) work in a fresh
folder under the session's ``spark.checkpoint.dir``, the cluster-shared
folder.  Where a job needs an as-of time and none is given, it uses the
newest stored ``at_time`` of its input as "now".
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywave import schemas
from skywave.functions.clock import floor_to, minute_12h_text
from skywave.operators import (cities, climate, contacts, ingest, pass_times, passes, polls, quality, ranges,
                               spots, stations, targets, temperature, weather)
from skywave.operators.ordering import shuffle_rows as _shuffle, sort_by_random_key as _random_key
from skywave.plans import ingest as batch_ingest
from skywave.plans import rollups, storage, upkeep, views
from skywave.plans.store import Store
from skywave.session import fresh_subdir, shared_dir, use_utc
from skywave.sources.captures import scan_capture_lines as _scan_lines
from skywave.sources.tables import read_table
from skywave.streaming import activations
from skywave.streaming import ingest as stream_ingest
from skywave.streaming import rollups as stream_rollups

DEFAULT_SEED = "skywave"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def _work(spark: SparkSession, label: str) -> str:
    return fresh_subdir(shared_dir(spark), label)


def data_now(df: DataFrame) -> dt.datetime:
    """The newest ``at_time`` of a table, the default as-of time of a job; the epoch for
    an empty table.  Read as a number, so the driver's time zone doesn't matter."""
    micros = df.agg(F.unix_micros(F.max("at_time"))).first()[0] or 0
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


# --- satellites -----------------------------------------------------------------

def min_range_per_hour(spark, folder):
    return ranges.min_range_per_hour(_t(spark, folder, "satellite_metrics"))


def hourly_overall_min(spark, folder):
    return ranges.hourly_overall_min(_t(spark, folder, "satellite_metrics"))


def closest_satellite_per_hour(spark, folder):
    return ranges.closest_satellite_per_hour(_t(spark, folder, "satellite_metrics"))


def parse_range_km(spark, folder):
    return ranges.parse_range_readings(_t(spark, folder, "satellite_metrics"))


def ordered_min_range_report(spark, folder):
    return ranges.ordered_report(ranges.min_range_per_hour(_t(spark, folder, "satellite_metrics")))


def select_metric(spark, folder, metric="Alt", sat_name=None, start=None, end=None):
    return quality.select_rows(_t(spark, folder, "satellite_metrics"),
                               {"m_name": metric, "m_sat_name": sat_name}, start, end)


def exclude_satellites(spark, folder):
    return targets.exclude_satellites(_t(spark, folder, "satellite_metrics"),
                                      _t(spark, folder, "sat_exclusions"))


def trim_reading_fields(spark, folder):
    return quality.trim_text_fields(_t(spark, folder, "satellite_metrics"),
                                    ["m_sat_name", "m_name", "m_value"])


def satellite_poll_snapshots(spark, folder):
    return polls.satellite_poll_snapshots(_t(spark, folder, "satellite_metrics"))


# --- city temperature -----------------------------------------------------------

def daily_city_temperature(spark, folder, as_of=None, months=7):
    dx = _t(spark, folder, "dx_metrics")
    return temperature.daily_city_temperature(dx, as_of or data_now(dx), months)


def parse_temperature_f(spark, folder):
    return temperature.parse_temperature_readings(_t(spark, folder, "dx_metrics"))


def time_weight_summary(spark, folder):
    return temperature.time_weight_summary(_t(spark, folder, "dx_metrics"))


def filter_lookback(spark, folder, as_of=None, months=7):
    dx = _t(spark, folder, "dx_metrics")
    return temperature.readings_since(dx, as_of or data_now(dx), months)


def city_reading_first_last(spark, folder):
    return temperature.first_last_per_day(_t(spark, folder, "dx_metrics"))


def approx_median_temperature_per_city_day(spark, folder):
    return temperature.approx_median_temperature(_t(spark, folder, "dx_metrics"))


def city_temperature_hourly(spark, folder):
    return temperature.city_temperature_hourly(_t(spark, folder, "dx_metrics"))


def monthly_city_temperature(spark, folder, path=None):
    """Store the daily summaries of all readings, then build the months from them."""
    path = path or _work(spark, "daily-summaries")
    climate.store_daily_summaries(_t(spark, folder, "dx_metrics"), path)
    return climate.monthly_city_temperature(spark, path)


def stray_temperature_readings(spark, folder):
    return climate.stray_temperature_readings(_t(spark, folder, "dx_metrics"))


def daily_temperature_cycle(spark, folder):
    return climate.daily_temperature_cycle(_t(spark, folder, "dx_metrics"))


def city_weather_daily(spark, folder):
    return weather.city_weather_daily(_t(spark, folder, "dx_metrics"))


def select_city_metric(spark, folder, key="DX_WxTemp", city=None, start=None, end=None):
    return quality.select_rows(_t(spark, folder, "dx_metrics"),
                               {"d_name": key, "d_city": city}, start, end)


def append_dx_metrics(spark, folder):
    return quality.trim_text_fields(_t(spark, folder, "dx_metrics"), ["d_city", "d_name", "d_value"])


# --- passes ---------------------------------------------------------------------

def weekday_number(spark, folder):
    return passes.weekday_numbers(_t(spark, folder, "satellite_pass_predictions"))


def clock_text_to_interval(spark, folder):
    return passes.clock_intervals(_t(spark, folder, "satellite_pass_predictions"))


def first_snapshot(df: DataFrame) -> tuple[str, str]:
    """(satellite, 12-hour minute) of the earliest pass row: the default snapshot."""
    row = (df.where(F.col("p_sat_name").isNotNull())
           .select("p_sat_name", minute_12h_text(F.col("at_time")).alias("m"), "at_time", "seq")
           .orderBy("at_time", "seq", "p_sat_name").first())
    return row.p_sat_name, row.m


def filter_pass_snapshot(spark, folder, sat_name=None, minute=None):
    p = _t(spark, folder, "satellite_pass_predictions")
    if sat_name is None or minute is None:
        sat_name, minute = first_snapshot(p)
    return passes.filter_pass_snapshot(p, sat_name, minute)


def previous_pass_weekday(spark, folder):
    return passes.previous_pass_weekday(_t(spark, folder, "satellite_pass_predictions"))


def pass_timeline(spark, folder, sat_name=None, minute=None):
    return passes.pass_timeline(_t(spark, folder, "satellite_pass_predictions"), sat_name, minute)


def append_pass_predictions(spark, folder):
    return quality.trim_text_fields(
        _t(spark, folder, "satellite_pass_predictions"),
        ["p_sat_name", "p_day", "p_rise_time", "p_rise_az", "p_set_time", "p_set_az",
         "p_up_duration"])


def pass_calendar(spark, folder):
    return pass_times.pass_calendar(_t(spark, folder, "satellite_pass_predictions"))


def one_antenna_schedule(spark, folder):
    return pass_times.one_antenna_schedule(_t(spark, folder, "satellite_pass_predictions"))


def closest_range_per_pass(spark, folder):
    return pass_times.closest_range_per_pass(_t(spark, folder, "satellite_pass_predictions"),
                                             _t(spark, folder, "satellite_metrics"))


# --- cities and targets ---------------------------------------------------------

def _cities(spark, folder):
    return _t(spark, folder, "world_city_raw"), _t(spark, folder, "na_city_raw")


def load_raw_cities(spark, folder):
    return cities.load_raw_cities(*_cities(spark, folder))


def sign_world_coordinates(spark, folder):
    return cities.sign_world_coordinates(_t(spark, folder, "world_city_raw"))


def sign_na_coordinates(spark, folder):
    return cities.sign_na_coordinates(_t(spark, folder, "na_city_raw"))


def city_coordinates(spark, folder, seed=None):
    return cities.city_coordinates(*_cities(spark, folder), seed=seed)


def export_city_list(spark, folder, path=None):
    path = path or _work(spark, "city-list")
    cities.export_city_list(cities.city_union(*_cities(spark, folder)), path)
    return spark.read.schema(cities.CITY_LIST).option("sep", "\t").option("header", True) \
        .option("quote", "").option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).option("nullValue", "").csv(path)


def scan_city_list(spark, folder, path=None):
    if path is None:
        path = _work(spark, "city-list")
        cities.export_city_list(cities.city_union(*_cities(spark, folder)), path)
    return cities.scan_city_list(spark, path)


def shuffle_rows(spark, folder, seed=DEFAULT_SEED):
    return _shuffle(cities.city_union(*_cities(spark, folder)), seed)


def sort_by_random_key(spark, folder, seed=DEFAULT_SEED):
    return _random_key(cities.city_union(*_cities(spark, folder)), seed)


def poll_worklist(spark, folder, seed=DEFAULT_SEED):
    return targets.poll_worklist(_t(spark, folder, "captures"), _t(spark, folder, "sat_exclusions"),
                                 *_cities(spark, folder), seed=seed)


def satellite_catalog(spark, folder):
    return targets.satellite_catalog(_t(spark, folder, "captures"), _t(spark, folder, "sat_exclusions"))


def exclusion_list(spark, folder):
    return targets.exclusion_list(_t(spark, folder, "sat_exclusions"))


def attach_target(spark, folder):
    return targets.attach_target(_t(spark, folder, "captures"), _t(spark, folder, "sat_exclusions"),
                                 *_cities(spark, folder))


def poll_targets_from_catalog(spark, folder):
    return targets.poll_targets_from_catalog(_t(spark, folder, "captures"),
                                             _t(spark, folder, "sat_exclusions"))


# --- captures and ingest --------------------------------------------------------

def scan_capture_lines(spark, folder):
    return _scan_lines(_t(spark, folder, "captures"))


def route_sat_lines(spark, folder):
    return ingest.route_sat_lines(_t(spark, folder, "captures"))


def unrouted_reply_lines(spark, folder):
    return ingest.unrouted_reply_lines(_t(spark, folder, "captures"))


def livespot_rejects(spark, folder):
    return ingest.livespot_rejects(_t(spark, folder, "captures"))


def _ingest_one(spark, folder, name, parse_fn, path=None):
    path = path or _work(spark, name)
    rows = parse_fn(_t(spark, folder, "captures"))
    storage.write_time_series(rows, path)
    return storage.read_series(spark, path, name)


def ingest_sat_metrics(spark, folder, path=None):
    return _ingest_one(spark, folder, "satellite_metrics", ingest.ingest_sat_metrics, path)


def ingest_pass_predictions(spark, folder, path=None):
    return _ingest_one(spark, folder, "satellite_pass_predictions",
                       ingest.ingest_pass_predictions, path)


def ingest_dx_metrics(spark, folder, path=None):
    return _ingest_one(spark, folder, "dx_metrics", ingest.ingest_dx_metrics, path)


def ingest_livespots(spark, folder, path=None):
    """Good spot rows appended to the spot table; bad lines to a rejects table."""
    root = path or _work(spark, "livespots")
    caps = _t(spark, folder, "captures")
    storage.write_time_series(ingest.ingest_livespots(caps), f"{root}/livespots")
    ingest.livespot_rejects(caps).write.mode("append").parquet(f"{root}/livespot_rejects")
    return storage.read_series(spark, f"{root}/livespots", "livespots")


def capture_batch_ingest(spark, folder, root=None):
    """Ingest every capture that ``root`` doesn't hold yet; report all it holds."""
    root = root or _work(spark, "ingest")
    caps = _t(spark, folder, "captures")
    batch_ingest.capture_batch_ingest(spark, caps, root)
    return batch_ingest.read_ledger(spark, root)


def ingest_between_compactions(spark, folder, root=None):
    """Ingest all collectors but one and compact, then do the same with that one's captures; report
    every date of each table: its rows, those of the late collector, and its compactions."""
    caps = _t(spark, folder, "captures")
    late = F.col("client_addr") == late_collector(caps)
    store = batch_ingest.ingest_store(spark, root or _work(spark, "ingest"))
    rows = []
    for delivery in (caps.where(~late), caps.where(late)):
        batch_ingest.capture_batch_ingest(spark, delivery, store.root)
        store.compact_older_than(midnight_after(caps))
        rows.append({(name, day): found for name in batch_ingest.TABLE_NAMES for day, found in store.dates(name).items()})
    before, after = rows
    report = [(*key, n, n - before.get(key, (0, 0))[0], compactions) for key, (n, compactions) in after.items()]
    return spark.createDataFrame(report, "table_name string, at_date date, n long, late_n long, compactions long")


def capture_stream_ingest(spark, folder, root=None):
    """Captures as a stream; run twice on one checkpoint (a restart) and report."""
    root = root or _work(spark, "stream-ingest")
    for _ in range(2):
        q = stream_ingest.run_capture_stream(spark, stream_rollups.stream_path(folder, "captures"),
                                             f"{root}/tables", f"{root}/checkpoint")
        q.awaitTermination()
    return stream_ingest.stream_report(spark, f"{root}/tables")


def quarantine_captures(spark, folder, path=None):
    path = path or _work(spark, "quarantine")
    caps = _t(spark, folder, "captures")
    bad = caps.withColumn("reason", quality.quarantine_reason(caps)).where(F.col("reason").isNotNull())
    bad.write.mode("append").parquet(path)
    return spark.read.parquet(path).select("capture_id", "kind", "reason")


def pass_timeline_from_captures(spark, folder, path=None):
    stored = ingest_pass_predictions(spark, folder, path)
    return passes.pass_timeline(stored.drop("at_date"))


def closest_satellite_from_captures(spark, folder):
    metrics = ingest.ingest_sat_metrics(_t(spark, folder, "captures"))
    return ranges.closest_satellite_per_hour(metrics)


def daily_temperature_from_captures(spark, folder, as_of=None, months=7):
    caps = _t(spark, folder, "captures")
    dx = ingest.ingest_dx_metrics(caps)
    as_of = as_of or data_now(caps.where(F.col("kind") == "dx"))
    return temperature.daily_city_temperature(dx, as_of, months)


# --- envelope, other series -----------------------------------------------------

def midnight_after(*tables: DataFrame) -> dt.datetime:
    """The first UTC midnight after the newest row of the tables."""
    return floor_to(max(map(data_now, tables)), rollups.DAY) + rollups.DAY


def _series(spark, folder):
    return {name: _t(spark, folder, name) for name in schemas.TIME_SERIES}


def envelope_check(spark, folder):
    """Counts per series; fails when any row lacks an envelope column."""
    report = quality.envelope_check(_series(spark, folder))
    bad = [r.table_name for r in report.where(F.col("bad") > 0).collect()]
    if bad:
        raise quality.NullEnvelopeError(f"rows with a null envelope in {bad}")
    return report


def stamp_envelope(spark, folder, default_client="0.0.0.0", default_server="0.0.0.0",
                   load_time=None):
    onair = _t(spark, folder, "ontheair")
    return quality.stamp_envelope(onair, default_client, default_server,
                                  load_time or data_now(onair))


def load_ontheair(spark, folder, path=None):
    """Validated on-the-air rows appended to a date-partitioned table; rejects kept apart."""
    root = path or _work(spark, "ontheair")
    onair = _t(spark, folder, "ontheair")
    bad = quality.null_envelope(onair)
    onair.where(bad).write.mode("append").parquet(f"{root}/rejects")
    storage.write_time_series(onair.where(~bad), f"{root}/ontheair")
    return storage.read_series(spark, f"{root}/ontheair", "ontheair")


def approx_distinct_spotters_per_hour(spark, folder):
    return quality.approx_distinct_spotters_per_hour(_t(spark, folder, "livespots"))


def spot_band_activity_per_hour(spark, folder):
    return spots.spot_band_activity_per_hour(_t(spark, folder, "livespots"))


def spot_path_distance(spark, folder):
    return spots.spot_path_distance(_t(spark, folder, "livespots"))


def spot_activations(spark, folder, max_age=dt.timedelta(hours=24)):
    return contacts.spot_activations(_t(spark, folder, "livespots"), _t(spark, folder, "ontheair"), max_age)


def station_sessions(spark, folder, gap=dt.timedelta(minutes=30)):
    return stations.station_sessions(_t(spark, folder, "livespots"), gap)


def stations_per_month(spark, folder, path=None):
    """Store the hourly sketches of all spots, then build the months from them."""
    path = path or _work(spark, "hourly-stations")
    stations.store_hourly_stations(_t(spark, folder, "livespots"), path)
    return stations.stations_per_month(spark, path)


def station_hops(spark, folder, start=None):
    """Hops from ``start``, by default the station with the most spots."""
    spots_ = _t(spark, folder, "livespots")
    return stations.station_hops(spots_, stations.busiest_station(spots_) if start is None else start, shared_dir(spark))


def unheard_activations(spark, folder, wait=dt.timedelta(minutes=30)):
    """Both tables as streams, each run twice on one checkpoint (a restart), then the reports that
    nobody confirmed."""
    root = _work(spark, "activations")
    for _ in range(2):
        for name in ("ontheair", "livespots"):
            activations.run_stream(spark, name, stream_rollups.stream_path(folder, name), root, wait).awaitTermination()
    return activations.unheard(spark, root, wait)


def reciprocal_paths(spark, folder):
    return contacts.reciprocal_paths(_t(spark, folder, "livespots"))


def collector_daily_health(spark, folder):
    return polls.collector_daily_health(_series(spark, folder))


def ontheair_activations_per_day(spark, folder):
    return spots.ontheair_activations_per_day(_t(spark, folder, "ontheair"))


# --- storage --------------------------------------------------------------------

def time_partitioned_write(spark, folder, path=None):
    path = path or _work(spark, "satellite_metrics")
    return storage.time_partitioned_write(spark, _t(spark, folder, "satellite_metrics"), path,
                                          "satellite_metrics")


def time_range_read(spark, folder, start=None, end=None, path=None):
    """Store dx_metrics by date, then read a range (default: the 30 days before
    the newest row, up to one day before it)."""
    dx = _t(spark, folder, "dx_metrics")
    if start is None or end is None:
        now = data_now(dx)
        start, end = now - dt.timedelta(days=30), now - dt.timedelta(days=1)
    path = path or _work(spark, "dx_metrics")
    storage.write_time_series(dx, path)
    return storage.read_time_range(spark, path, "dx_metrics", start, end)


def compact_segments(spark, folder, path=None):
    work = _work(spark, "compact")
    path = path or f"{work}/livespots"
    storage.write_time_series(_t(spark, folder, "livespots"), path)
    return storage.compact_segments(spark, path, "livespots")


def compact_older_than(spark, folder, as_of=None, age=dt.timedelta(days=7)):
    """Store all series, then compact their aged dates."""
    series = _series(spark, folder)
    store = Store(spark, _work(spark, "compact"))
    store.deliver("landed", series)
    return store.compact_older_than(as_of or max(map(data_now, series.values())), age)


def reset_table(spark, folder, name="satellite_metrics", table=None):
    """Store a series as a catalog table, then reset it: the table is empty again."""
    table = table or f"skywave_{name}_{uuid.uuid4().hex[:8]}"
    rows = _t(spark, folder, name)
    rows.write.mode("append").saveAsTable(table)
    return storage.reset_table(spark, table, rows.schema)


def register_views(spark, folder):
    metrics = _t(spark, folder, "satellite_metrics")
    names = views.register_views(spark, ranges.closest_satellite_per_hour(metrics),
                                 cities.city_coordinates(*_cities(spark, folder)))
    views.register_functions(spark)
    return spark.sql(f"SELECT * FROM {names[0]}")


def insert_readings_from_sql(spark, folder):
    return views.insert_readings(spark, {name: _t(spark, folder, name) for name in views.ROW_TABLES.values()})


# --- rollups --------------------------------------------------------------------

def refresh_min_range_rollup(spark, folder, as_of=None, path=None):
    """Refresh the trailing week of the rollup stored at ``path`` (a new store is
    filled first)."""
    metrics = _t(spark, folder, "satellite_metrics")
    as_of = as_of or data_now(metrics)
    if path is None:
        path = _work(spark, "min-range-rollup")
        rollups.backfill(spark, metrics, path, rollups.MIN_RANGE, as_of)
    return rollups.refresh(spark, metrics, path, rollups.MIN_RANGE, as_of)


def refresh_daily_temperature_rollup(spark, folder, as_of=None, months=7, path=None):
    """Refresh the trailing week of the rollup stored at ``path`` (a new store is
    filled first)."""
    dx = _t(spark, folder, "dx_metrics")
    as_of = as_of or data_now(dx)
    if path is None:
        path = _work(spark, "daily-rollup")
        rollups.backfill(spark, dx, path, rollups.DAILY_TEMPERATURE, as_of, months=months)
    return rollups.refresh(spark, dx, path, rollups.DAILY_TEMPERATURE, as_of, months=months)


def backfill_min_range_rollup(spark, folder, as_of=None):
    metrics = _t(spark, folder, "satellite_metrics")
    return rollups.backfill(spark, metrics, _work(spark, "min-range-rollup"), rollups.MIN_RANGE,
                            as_of or data_now(metrics))


def backfill_daily_temperature_rollup(spark, folder, as_of=None, months=7):
    dx = _t(spark, folder, "dx_metrics")
    return rollups.backfill(spark, dx, _work(spark, "daily-rollup"), rollups.DAILY_TEMPERATURE,
                            as_of or data_now(dx), months=months)


def late_collector(*tables: DataFrame) -> str | None:
    """The collector whose rows are taken for a late delivery: the last one by address."""
    return max((t.agg(F.max("client_addr")).first()[0] or "" for t in tables), default=None)


def refresh_late_buckets(spark, folder):
    """Fill both rollups without one collector, then deliver its rows and correct the recent
    buckets that they fall into; return what is stored and which buckets were corrected."""
    tables = _t(spark, folder, "satellite_metrics"), _t(spark, folder, "dx_metrics")
    late = F.col("client_addr") == late_collector(*tables)
    as_of = midnight_after(*tables)
    stored = []
    for rollup, rows, lowest in zip((rollups.MIN_RANGE, rollups.DAILY_TEMPERATURE), tables, ("min_range", "low_temp_f")):
        path = _work(spark, rollup.name)
        rollups.backfill(spark, rows.where(~late), path, rollup, as_of)
        rollups.log_arrivals(rows.where(late), path, rollup)
        due = rollups.refresh_touched(spark, rows, path, rollup, as_of)
        bucket, name = rollup.schema.names[:2]
        stored.append(rollups.read_rollup(spark, path, rollup).select(
            F.lit(rollups.rollup_name(rollup)).alias("rollup"), F.col(bucket).alias("bucket_start"),
            F.col(name).alias("name"), F.col(lowest).cast("decimal(18,6)").alias("lowest"),
            F.unix_micros(bucket).isin(due).alias("refreshed")))
    return stored[0].unionByName(stored[1])


def late_row_status(spark, folder, as_of=None):
    metrics, dx = _t(spark, folder, "satellite_metrics"), _t(spark, folder, "dx_metrics")
    return rollups.late_row_status(metrics, dx, as_of or data_now(metrics))


def read_rollup_with_tail(spark, folder, as_of=None, include_tail=False):
    metrics = _t(spark, folder, "satellite_metrics")
    as_of = as_of or data_now(metrics)
    path = _work(spark, "min-range-rollup")
    rollups.backfill(spark, metrics, path, rollups.MIN_RANGE, as_of)
    return rollups.read_with_tail(spark, metrics, path, include_tail)


def run_upkeep_policies(spark, folder, runs=3):
    """Store all series, then run the upkeep at ``runs`` midnights in a row, the last one
    being the first after the newest row."""
    series = _series(spark, folder)
    store = Store(spark, _work(spark, "upkeep"))
    store.deliver("landed", series)
    last = midnight_after(*series.values())
    for back in reversed(range(runs)):
        upkeep.run_upkeep(store, last - back * rollups.DAY)
    return upkeep.upkeep_log(store)


# --- streaming ------------------------------------------------------------------

def stream_min_range_per_hour(spark, folder, lateness=stream_rollups.DEFAULT_LATENESS):
    work = _work(spark, "stream-min-range")
    for _ in range(2):  # the second run is a restart from the saved progress
        stream_rollups.run_min_range_stream(spark, stream_rollups.stream_path(folder, "satellite_metrics"),
                                            f"{work}/rollup", f"{work}/checkpoint",
                                            lateness).awaitTermination()
    return stream_rollups.read_min_range_rollup(spark, f"{work}/rollup")


def stream_closest_satellite_per_hour(spark, folder, lateness=stream_rollups.DEFAULT_LATENESS):
    work = _work(spark, "stream-closest")
    stream_rollups.run_min_range_stream(spark, stream_rollups.stream_path(folder, "satellite_metrics"),
                                        f"{work}/rollup", f"{work}/checkpoint",
                                        lateness).awaitTermination()
    return stream_rollups.read_closest_from_stream(spark, f"{work}/rollup")


def stream_daily_city_temperature(spark, folder, as_of=None, months=7):
    dx = _t(spark, folder, "dx_metrics")
    as_of = as_of or data_now(dx)
    work = _work(spark, "stream-daily")
    for _ in range(2):
        stream_rollups.run_daily_temperature_stream(
            spark, stream_rollups.stream_path(folder, "dx_metrics"), f"{work}/store", f"{work}/rollup",
            f"{work}/checkpoint", as_of, months).awaitTermination()
    return stream_rollups.read_daily_temperature_rollup(spark, f"{work}/rollup")
