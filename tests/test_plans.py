"""Physical plan shape: the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from isotherm.plans import jobs
from tests.conftest import table_folder

ALL_JOBS = [name for name in jobs.__all__ if name != "last_reading_upsert"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ALL_JOBS)
def test_no_python_in_any_plan(spark, name):
    text = plan_text(getattr(jobs, name)(spark, table_folder("sf0.001")))
    assert "PythonUDF" not in text and "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


@pytest.mark.parametrize("name", ["last_per_station", "avg_temp_state_month"])
def test_keep_last_limits_rows_before_the_shuffle(spark, name):
    text = plan_text(getattr(jobs, name)(spark, table_folder("sf0.001")))
    # The tree prints parents first: below the exchange on station_id there
    # must be a partial group limit, so each map task ships one row per station.
    exchange = text.index("Exchange hashpartitioning(station_id")
    below = text[exchange:]
    limit_line = [line for line in below.splitlines() if "WindowGroupLimit" in line][0]
    assert "Partial" in limit_line


@pytest.mark.parametrize("name", ["avg_temp_state_month", "avg_temp_state_month_all", "last_vs_all_gap"])
def test_reports_use_no_sort_aggregation(spark, name):
    text = plan_text(getattr(jobs, name)(spark, table_folder("sf0.001")))
    assert "SortAggregate" not in text and "partial_" in text


def test_keep_all_aggregates_before_joining(spark):
    df = jobs.avg_temp_state_month_all(spark, table_folder("sf0.001"))
    text = plan_text(df)
    assert "partial_sum" in text
    # The readings reach the join only as per-station sums.
    join_at = text.index("Join")
    assert "HashAggregate" in text[join_at:]


def test_catalog_filters_reach_the_scan(spark):
    df = jobs.avg_temp_state_month(spark, table_folder("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"FileScan parquet [^\n]*", text)
    catalog = [s for s in scans if "stations.parquet" in s][0]
    assert "EqualTo(country,US)" in catalog
    assert "station_name" not in catalog and "lat" not in catalog


def test_readings_scan_is_pruned(spark):
    text = plan_text(jobs.avg_temp_state_month_all(spark, table_folder("sf0.001")))
    scan = [s for s in re.findall(r"FileScan parquet [^\n]*", text) if "readings.parquet" in s][0]
    assert "rest_raw" not in scan and "wban" not in scan


def test_gap_scans_readings_once(spark):
    text = plan_text(jobs.last_vs_all_gap(spark, table_folder("sf0.001")))
    scans = [s for s in re.findall(r"FileScan parquet [^\n]*", text) if "readings.parquet" in s]
    assert len(scans) == 1
