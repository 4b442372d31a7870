"""Partition-wise upserts: same rows as a whole merge, and untouched partitions keep their files."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.oracle import assert_matches_sql
from wharf.operators.loads import CheckFailed
from wharf.operators.partitions import create_partitioned_table, newer_rows, replace_partitions, upsert_partitions
from wharf.plans import forecast_increments as jobs
from wharf.plans.workspace import new_workspace

T, D = dt.datetime, dt.date


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_matches_sql(jobs.forecast_incremental_upsert(spark, tables), tables, jobs.FORECAST_INCREMENTAL_UPSERT_SQL)


def _files(spark, table, day) -> set[str]:
    return set(spark.table(table).where(f"date = DATE'{day}'").inputFiles())


def _payload(payload_id, fetched, days):
    """A made-up payload whose first day, the fetch day, is not loaded."""
    body = {"daily": [{"dt": int(dt.datetime(*d, 12, tzinfo=dt.timezone.utc).timestamp()), "temp": {"day": t, "min": t, "max": t}}
                      for d, t in [((2021, 1, 1), 0.0), *days]]}
    return payload_id, 7, fetched, fetched, json.dumps(body)


def test_only_changed_dates_are_rewritten(spark):
    ws = new_workspace(spark, "by_date")
    table = ws.table("weather_forecast")
    schema = "payload_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ, body STRING"

    def fold(day, *payloads):
        return sorted(jobs.fold_landed(spark.createDataFrame(list(payloads), schema), ws, T(2021, 2, day)))

    first = _payload(1, T(2021, 1, 5), [((2021, 1, 6), 1.0), ((2021, 1, 7), 2.0)])
    assert fold(1, first) == [D(2021, 1, 6), D(2021, 1, 7)]
    before = {day: _files(spark, table, f"2021-01-0{day}") for day in (6, 7)}
    late = _payload(2, T(2021, 1, 4), [((2021, 1, 6), 9.0)])
    assert fold(2, first, late, (3, 7, T(2021, 1, 9), T(2021, 1, 9), "no JSON")) == []
    assert fold(3, _payload(4, T(2021, 1, 6), [((2021, 1, 7), 5.0), ((2021, 1, 8), 6.0)])) == [D(2021, 1, 7), D(2021, 1, 8)]
    assert _files(spark, table, "2021-01-06") == before[6]
    assert _files(spark, table, "2021-01-07").isdisjoint(before[7])
    got = spark.table(table).orderBy("date").collect()
    assert [(r.date.day, r.temp, r.created_at.day) for r in got] == [(6, 1.0, 1), (7, 5.0, 3), (8, 6.0, 3)]
    assert spark.read.parquet(f"{ws.folder('quarantine')}/*").count() == 1


def _rows(spark, rows):
    return spark.createDataFrame(rows, "k BIGINT, v BIGINT, x STRING, part BIGINT")


def test_null_keys_versions_and_partitions(spark):
    ws = new_workspace(spark, "partition_nulls")
    table, root = ws.table("t"), ws.table_root("t")
    assert create_partitioned_table(spark, table, "k BIGINT, v BIGINT, x STRING, part BIGINT", "part", root)
    assert not create_partitioned_table(spark, table, "k BIGINT", "part", root)

    def upsert(*rows):
        return upsert_partitions(_rows(spark, rows), table, root, ["k"], ["v"], "part", ["x"])

    assert upsert() == []
    assert set(upsert((None, 1, "a", None), (1, None, "b", 0), (1, None, None, 0), (2, 5, "c", 0))) == {None, 0}
    assert upsert((None, 2, "d", None), (2, 4, "e", 0), (2, 5, "f", 0)) == [None]
    assert sorted(map(tuple, spark.table(table).collect()), key=str) == [(1, None, "b", 0), (2, 5, "c", 0), (None, 2, "d", None)]


def test_ties_can_go_to_the_batch(spark):
    stored, batch = _rows(spark, [(1, 1, "a", 0), (2, 1, "a", 0), (3, 2, "a", 0)]), _rows(spark, [(1, 1, "b", 0), (2, 1, "a", 0), (3, 1, "b", 0)])
    assert [r.k for r in newer_rows(batch, stored, ["k"], ["v"], batch_wins_ties=True).collect()] == [1]
    assert newer_rows(batch, stored, ["k"], ["v"]).count() == 0


def test_a_failed_write_changes_nothing(spark):
    ws = new_workspace(spark, "partition_failure")
    table, root = ws.table("t"), ws.table_root("t")
    create_partitioned_table(spark, table, "k BIGINT, v BIGINT, x STRING, part BIGINT", "part", root)
    replace_partitions(_rows(spark, [(1, 1, "a", 0)]), table, root, "part")
    with pytest.raises(Exception):
        replace_partitions(_rows(spark, [(1, 1, "b", 0)]).selectExpr("k", "1 div (v - 1) AS v", "x", "part"), table, root, "part")
    with pytest.raises(CheckFailed):
        upsert_partitions(_rows(spark, [(1, 1, "b", 0)]).drop("v"), table, root, ["k"], ["v"], "part")
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, 1, "a", 0)]
