"""JDBC helpers that need no database: the pushed day predicate and argument checks."""

from __future__ import annotations

import datetime as dt

import pytest

from wharf.sources.jdbc import day_predicate, write_jdbc


def test_day_predicate_is_a_half_open_range():
    assert day_predicate("created_at", "2021-10-15") == (
        "created_at >= TIMESTAMP '2021-10-15 00:00:00' AND created_at < TIMESTAMP '2021-10-16 00:00:00'"
    )


def test_day_predicate_spans_inclusive_days_across_a_year_end():
    got = day_predicate("ts", dt.date(2021, 12, 30), dt.date(2021, 12, 31))
    assert got == "ts >= TIMESTAMP '2021-12-30 00:00:00' AND ts < TIMESTAMP '2022-01-01 00:00:00'"


def test_unknown_load_mode_is_refused(spark):
    df = spark.range(1)
    with pytest.raises(ValueError):
        write_jdbc(df, "jdbc:none", "t", mode="merge")
