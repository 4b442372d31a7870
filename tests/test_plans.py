"""Physical plans: filters reach the scan, top-1 is partial, one scan per summary, no Python."""

from __future__ import annotations

import pytest

from wharf.plans import forecast, nps, replication


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_parquet(spark, sf001):
    plan = _plan(nps.filter_day(spark, sf001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at," in plan
    assert "LessThan(created_at," in plan


def test_top_one_per_key_is_partial_before_the_shuffle(spark, sf001):
    plan = _plan(nps.latest_version_per_id(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_summary_scans_its_table_once(spark, sf001):
    plan = _plan(nps.nps_summary(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def test_payload_reads_skip_arrival_time(spark, sf001):
    plan = _plan(forecast.forecast_flatten(spark, sf001))
    assert "arrived_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_stage_roundtrip_plan_reads_csv_once(spark, sf001):
    plan = _plan(replication.csv_stage_roundtrip(spark, sf001))
    assert plan.count("FileScan csv") == 1
