"""Forecast payload jobs against plain SQL, plus hand-made payloads."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from wharf.functions.dates import epoch_seconds_to_local_date, epoch_seconds_to_utc_date
from wharf.operators.forecast import validate_payloads
from wharf.plans import forecast as jobs
from wharf.plans.workspace import new_workspace

CASES = [
    (jobs.json_validate, jobs.JSON_VALIDATE_SQL),
    (jobs.forecast_flatten, jobs.FORECAST_FLATTEN_SQL),
    (jobs.delimited_roundtrip, jobs.DELIMITED_ROUNDTRIP_SQL),
    (jobs.load_conform, jobs.LOAD_CONFORM_SQL),
    (jobs.forecast_snapshot_refresh, jobs.FORECAST_SNAPSHOT_REFRESH_SQL),
    (jobs.forecast_history_upsert, jobs.FORECAST_HISTORY_UPSERT_SQL),
    (jobs.forecast_revision_spread, jobs.FORECAST_REVISION_SPREAD_SQL),
    (jobs.forecast_accuracy, jobs.FORECAST_ACCURACY_SQL),
    (jobs.forecast_landing_report, jobs.FORECAST_LANDING_REPORT_SQL),
    (jobs.forecast_fetch_gaps, jobs.FORECAST_FETCH_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_dirty_copy(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def test_location_zone_gives_same_dates_here(spark, sf001):
    utc = {(r.payload_id, r.position): r.date for r in jobs.forecast_flatten(spark, sf001).collect()}
    local = {(r.payload_id, r.position): r.date for r in jobs.forecast_flatten(spark, sf001, zone="location").collect()}
    assert utc == local


def test_epoch_dates(spark):
    df = spark.createDataFrame([(1638374400.0,)], "dt DOUBLE")
    row = df.select(
        epoch_seconds_to_utc_date("dt").alias("utc"), epoch_seconds_to_local_date("dt", "Asia/Seoul").alias("seoul")
    ).first()
    assert (row.utc, row.seoul) == (dt.date(2021, 12, 1), dt.date(2021, 12, 2))


def _payload_rows(spark, bodies):
    rows = [(i, 1, dt.datetime(2021, 12, 1 + i), body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING")


def _day(dt_s, d, lo, hi):
    return {"dt": dt_s, "temp": {"day": d, "min": lo, "max": hi}}


def test_statuses_of_bad_bodies(spark):
    # Made-up API responses covering each way a body can be unusable.
    good = json.dumps({"daily": [_day(1638327600, 1.0, -2.0, 3.0)], "hourly": [{"x": 1}]})
    bodies = [
        good,
        '{"cod": 401, "message": "Invalid API key"}',
        '{"daily": []}',
        json.dumps({"daily": [{"dt": 1638327600, "temp": {"day": 1.0, "min": 2.0}}]}),
        '{"daily": [{"dt": 1638327600, "temp": {"day"',
        '[1, 2]',
        json.dumps({"daily": [{"dt": "1638327600", "temp": {"day": 1.0, "min": 2.0, "max": 3.0}}]}),
        '{"daily": {"dt": 1}}',
    ]
    got = {r.payload_id: (r.status, r.n_days) for r in validate_payloads(_payload_rows(spark, bodies)).collect()}
    assert got == {
        0: ("ok", 1), 1: ("error", None), 2: ("empty", 0), 3: ("incomplete", 1), 4: ("malformed", None),
        5: ("malformed", None), 6: ("incomplete", 1), 7: ("error", None),
    }


def _fixture_payloads(spark):
    a = json.dumps({"daily": [_day(1638327600, 1.0, -2.0, 3.0), _day(1638414000, 4.0, 0.0, 5.0), _day(1638500400, 6.0, 1.0, 7.0)]})
    b = json.dumps({"daily": [_day(1638414000, 9.0, 9.0, 9.0), _day(1638500400, 6.5, 1.5, 7.5), _day(1638586800, 2.0, -1.0, 4.0)]})
    return a, b


def test_refresh_then_upsert_small(spark, tmp_path):
    a, b = _fixture_payloads(spark)
    payloads = _payload_rows(spark, [a, b])
    from wharf.operators.forecast import snapshot_days, valid_payloads

    snap = {r.date.isoformat(): r.temp for r in snapshot_days(valid_payloads(payloads)).collect()}
    assert snap == {"2021-12-03": 6.5, "2021-12-04": 2.0}

    ws = new_workspace(spark, "history_small")
    table, root = ws.table("h"), ws.table_root("h")
    from wharf.operators.loads import create_table

    create_table(spark, table, jobs.WEATHER_HISTORY_DDL, root)

    # B lands first, then A arrives late, then B again: the result is the same.
    for batch in (_payload_rows(spark, [a, b]).where("payload_id = 1"), _payload_rows(spark, [a, b]).where("payload_id = 0"),
                  _payload_rows(spark, [a, b]).where("payload_id = 1")):
        jobs.fold_history(valid_payloads(batch), table, root, dt.datetime(2022, 1, 1))
    hist = {r.date.isoformat(): r.temp for r in spark.table(table).collect()}
    assert hist == {"2021-12-02": 4.0, "2021-12-03": 6.5, "2021-12-04": 2.0}


def test_history_rerun_changes_nothing(spark, sf0001):
    ws = new_workspace(spark, "history_rerun")
    once = sorted(tuple(r) for r in jobs.forecast_history_upsert(spark, sf0001, workspace=ws).collect())
    twice = sorted(tuple(r) for r in jobs.forecast_history_upsert(spark, sf0001, workspace=ws).collect())
    assert once == twice


def test_snapshot_refuses_only_bad_payloads(spark):
    ws = new_workspace(spark, "snapshot_bad")
    from wharf.operators.forecast import snapshot_days, valid_payloads
    from wharf.operators.loads import EmptyInput, non_empty, publish

    bad = _payload_rows(spark, ['{"cod": 401}', '{"daily": []}'])
    with pytest.raises(EmptyInput):
        publish(snapshot_days(valid_payloads(bad)), ws.table("wf"), ws.table_root("wf"), checks=[non_empty()])


def test_record_split_rejects_wrong_field_count(spark):
    from wharf.functions.records import split_record

    df = spark.createDataFrame([("2021/12/01,1.0,2.0",)], "record STRING")
    with pytest.raises(Exception):
        df.select(*split_record("record")).collect()
    ok = spark.createDataFrame([("2021/12/01,1.5,-2.0,3.25",)], "record STRING").select(*split_record("record")).first()
    assert tuple(ok) == (dt.date(2021, 12, 1), 1.5, -2.0, 3.25)


def test_conform_fails_on_bad_number(spark):
    from wharf.operators.conform import conform
    from pyspark.sql import types as T

    target = T.StructType([T.StructField("temp", T.DoubleType())])
    df = spark.createDataFrame([("abc",)], "temp STRING")
    with pytest.raises(Exception):
        conform(df, target).collect()


def test_no_python_udfs_in_plans(spark, sf001):
    for job, _ in CASES[1:3] + CASES[6:]:
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_record_keeps_field_positions_with_nulls(spark):
    from wharf.functions.records import join_record

    df = spark.createDataFrame([(dt.date(2021, 12, 1), None, -2.0, 3.5)], "d DATE, t DOUBLE, lo DOUBLE, hi DOUBLE")
    record = df.select(join_record(F.col("d"), F.col("t"), F.col("lo"), F.col("hi")).alias("record"))
    assert record.first()[0] == "2021/12/01,,-2.0,3.5"
    from wharf.functions.records import split_record

    assert tuple(record.select(*split_record("record")).first()) == (dt.date(2021, 12, 1), None, -2.0, 3.5)


def test_skip_days_zero_keeps_the_fetch_day(spark):
    from wharf.operators.forecast import flatten_days, valid_payloads

    a, _ = _fixture_payloads(spark)
    valid = valid_payloads(_payload_rows(spark, [a]))
    assert [r.position for r in flatten_days(valid, 0).orderBy("position").collect()] == [0, 1, 2]
    assert [r.position for r in flatten_days(valid).orderBy("position").collect()] == [1, 2]


def test_fractional_epoch_seconds(spark):
    from wharf.functions.dates import epoch_seconds_to_ntz

    df = spark.createDataFrame([(1638374399.5,), (None,)], "dt DOUBLE")
    got = [r[0] for r in df.select(epoch_seconds_to_ntz("dt")).collect()]
    assert got == [dt.datetime(2021, 12, 1, 15, 59, 59, 500000), None]


def test_statuses_of_null_daily_and_null_elements(spark):
    # Made-up bodies: a JSON null daily, a null element, an integer temperature, a null temperature.
    bodies = ['{"daily": null}', '{"daily": [null]}',
              json.dumps({"daily": [{"dt": 1638327600, "temp": {"day": 1, "min": 0, "max": 2}}]}),
              json.dumps({"daily": [{"dt": 1638327600, "temp": {"day": None, "min": 0, "max": 2}}]})]
    got = {r.payload_id: r.status for r in validate_payloads(_payload_rows(spark, bodies)).collect()}
    assert got == {0: "error", 1: "incomplete", 2: "ok", 3: "incomplete"}


def test_fetch_gaps_small(spark):
    from wharf.operators.forecast import fetch_gaps

    rows = [(1, 7, dt.datetime(2021, 12, 1, 9, 1), "{}"), (1, 7, dt.datetime(2021, 12, 1, 9, 1), "{}"),
            (2, 7, dt.datetime(2021, 12, 1, 10, 1), "{}"), (3, 7, dt.datetime(2021, 12, 1, 13, 1), "{}")]
    df = spark.createDataFrame(rows, "payload_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING")
    row = fetch_gaps(df).first()
    assert (row.expected_hours, row.fetched_hours, row.missing_hours) == (5, 3, 2)


def test_a_landing_of_errors_leaves_the_forecast_as_it_is(spark, sf0001, tmp_path):
    # An API error body made up for the test.
    bad = spark.read.parquet(f"{sf0001}/forecast_payloads.parquet").limit(3).withColumn("body", F.lit('{"cod": 401}'))
    bad.write.parquet(str(tmp_path / "forecast_payloads.parquet"))
    for job in (jobs.forecast_snapshot_refresh, jobs.forecast_history_upsert):
        assert job(spark, str(tmp_path)).count() == 0
        ws = new_workspace(spark, "errors_only")
        before = sorted(map(str, job(spark, sf0001, workspace=ws).collect()))
        assert sorted(map(str, job(spark, str(tmp_path), workspace=ws).collect())) == before
