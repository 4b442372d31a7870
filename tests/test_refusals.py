"""Loads refuse rows of another shape, and reports don't depend on the session's time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.functions.forecast import parse_body, payload_status
from wharf.functions.records import split_record
from wharf.operators.conform import conform
from wharf.operators.forecast import fetch_gaps, validate_payloads
from wharf.operators.loads import CheckFailed, create_table, full_refresh, publish, table_from_query, upsert
from wharf.plans.workspace import new_workspace
from wharf.sources.stage import read_stage, write_stage


def test_rows_with_a_renamed_column_are_refused_and_the_old_ones_stay(spark):
    ws = new_workspace(spark, "shape")
    table, root = ws.table("scores"), ws.table_root("scores")
    create_table(spark, table, "id BIGINT, score INT", root)
    full_refresh(spark.createDataFrame([(1, 9)], "id BIGINT, score INT"), table, root)
    with pytest.raises(CheckFailed):
        full_refresh(spark.createDataFrame([(2, 8)], "id BIGINT, rating INT"), table, root)
    assert [tuple(r) for r in spark.table(table).collect()] == [(1, 9)]


def test_a_query_with_other_columns_recreates_the_table(spark):
    ws = new_workspace(spark, "recreated")
    table, root = ws.table("report"), ws.table_root("report")
    table_from_query(spark, "SELECT 1 AS a, 2 AS b", table, root)
    table_from_query(spark, "SELECT 'x' AS c", table, root)
    assert spark.table(table).columns == ["c"]
    assert [tuple(r) for r in spark.table(table).collect()] == [("x",)]


@pytest.mark.parametrize(("body", "status"), [
    ('{"daily":[1,2]}', "incomplete"),
    ("{'cod':401}", "malformed"),
    ('{"cod":401}', "error"),
    ("[1]", "malformed"),
    ('{"daily":[{"dt":1,"temp":{"day":"NaN","min":1,"max":2}}]}', "incomplete"),
    ('{"daily":[{"dt":1,"temp":{"day":1.5,"min":1,"max":2}}]}', "ok"),
    ('{"daily":[{"dt":1,"temp":{"day":1.5,"min":1,"max":2}}]} \n', "ok"),
    ('{"daily":[{"dt":1,"temp":{"day":1.5,"min":1,"max":2}}]} xyz', "malformed"),
    ('{"daily":[]},{"daily":[]}', "malformed"),
])
def test_payloads_are_held_to_strict_json(spark, body, status):
    row = spark.createDataFrame([(body,)], "body STRING").select("body", parse_body("body").alias("p"))
    assert row.select(payload_status(F.col("p"), "body")).first()[0] == status


def test_elements_are_counted_whatever_they_are(spark):
    bodies = ['{"daily":[1,2]}', '{"daily":[]}', '{"cod":401}', '{"daily":[]} xyz']
    rows = [(n, 1, dt.datetime(2021, 1, 1), body) for n, body in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, "payload_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP_NTZ, body STRING")
    assert {r.payload_id: r.n_days for r in validate_payloads(payloads).collect()} == {0: 2, 1: 0, 2: None, 3: None}


def test_a_stage_keeps_empty_text_and_backslashes(spark):
    values = ["", None, "\\N", "\\\\N", "\\", ' a "b", ', "two\nlines"]
    df = spark.createDataFrame(list(enumerate(values)), "id INT, value STRING")
    folder = write_stage(df, new_workspace(spark, "stage_text").folder("stage"))
    assert [r.value for r in read_stage(spark, folder, df.schema).orderBy("id").collect()] == values


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_values_that_do_not_fit_fail_in_any_sql_mode(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        rows = spark.createDataFrame([("x", "2021/13/01", "2021/01/02,1.5,x,2")], "n STRING, day STRING, record STRING")
        for bad in (conform(rows, T.StructType([T.StructField("n", T.IntegerType())])),
                    conform(rows, T.StructType([T.StructField("day", T.DateType())]), "yyyy/MM/dd"),
                    rows.select(*split_record("record"))):
            with pytest.raises(Exception, match="not a valid"):
                bad.collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.mark.parametrize("bucketed", [True, False])
def test_an_upsert_keeps_one_row_for_each_key_null_included(spark, bucketed):
    ws = new_workspace(spark, "null_keys")
    table, root = ws.table("scores"), ws.table_root("scores")
    schema = "id BIGINT, version INT, score INT"
    old = spark.createDataFrame([(1, 1, 5), (1, 2, 6), (None, 1, 5), (None, 3, 7), (2, 1, 1)], schema)
    publish(old, table, root, buckets=(3, ["id"]) if bucketed else None)
    upsert(spark.createDataFrame([(None, 4, 9), (1, 1, 0), (3, 1, 3)], schema), table, root, ["id"], "version")
    got = {tuple(r) for r in spark.table(table).collect()}
    assert got == {(1, 2, 6), (None, 4, 9), (2, 1, 1), (3, 1, 3)} and spark.table(table).count() == 4


def test_the_hour_that_clocks_skip_counts_as_any_other(spark):
    rows = [(1, dt.datetime(2021, 3, 14, hour, 1)) for hour in (1, 2, 3)]
    gaps = fetch_gaps(spark.createDataFrame(rows, "location_id BIGINT, fetched_at TIMESTAMP_NTZ")).first()
    assert (gaps["expected_hours"], gaps["fetched_hours"], gaps["missing_hours"]) == (3, 3, 0)
