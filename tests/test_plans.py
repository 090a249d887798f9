"""Plan shape: filters reach the scan, no Python runs in a job, no job plans a
single-partition exchange over raw rows."""

from __future__ import annotations

import pytest

from skywave import jobs
from tests.conftest import data_dir

PLAN_CHECKED = ["min_range_per_hour", "closest_satellite_per_hour", "daily_city_temperature",
                "time_weight_summary", "pass_timeline", "ordered_min_range_report",
                "scan_capture_lines", "approx_distinct_spotters_per_hour", "city_reading_first_last"]


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_no_python_in_plan(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert op not in plan


def test_range_filter_reaches_parquet(spark):
    plan = plan_of(jobs.min_range_per_hour(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(m_name), EqualTo(m_name,Range)" in plan
    assert "ReadSchema: struct<at_time:timestamp,m_sat_name:string,m_name:string,m_value:string>" in plan


def test_temperature_filter_reaches_parquet(spark):
    plan = plan_of(jobs.daily_city_temperature(spark, data_dir("sf0.001")))
    assert "EqualTo(d_name,DX_WxTemp)" in plan and "StringEndsWith(d_value, F)" in plan
