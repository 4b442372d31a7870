"""Production databases over JDBC: parallel extracts and loads.

Extracts are split into ranges of a numeric column so many tasks read at
once; a day extract states its date range as a predicate the database
evaluates, so only that day's rows leave the database. Loads append, or
truncate and reload while keeping the table's definition. Callers supply
the connection options (URL, user, password, driver); none is built in.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from wharf.functions.dates import as_date


def range_bounds(spark: SparkSession, url: str, table: str, column: str, options: dict[str, str]) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database."""
    row = (
        spark.read.format("jdbc")
        .options(**options)
        .option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .load()
        .first()
    )
    lo, hi = (row[0], row[1]) if row is not None else (None, None)
    return (int(lo) if lo is not None else 0, int(hi) if hi is not None else 0)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    options: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel ranges of ``partition_column``.

    The bounds only shape the ranges; rows outside them still land in the
    first or last range, so the row set never depends on them.
    """
    options = dict(options or {})
    options.setdefault("preferTimestampNTZ", "true")
    lo, hi = bounds if bounds is not None else range_bounds(spark, url, table, partition_column, options)
    return (
        spark.read.format("jdbc")
        .options(**options)
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi + 1))
        .option("numPartitions", str(max(1, num_partitions)))
        .load()
    )


def day_predicate(ts_column: str, first: str | _dt.date, last: str | _dt.date | None = None) -> str:
    """SQL predicate for rows on calendar days ``first`` to ``last`` (inclusive), as a half-open range."""
    start = as_date(first)
    end = (as_date(last) if last is not None else start) + _dt.timedelta(days=1)
    return f"{ts_column} >= TIMESTAMP '{start.isoformat()} 00:00:00' AND {ts_column} < TIMESTAMP '{end.isoformat()} 00:00:00'"


def read_jdbc_days(
    spark: SparkSession,
    url: str,
    table: str,
    ts_column: str,
    first: str | _dt.date,
    last: str | _dt.date | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read only the rows of days ``first`` to ``last``; the database applies the date range."""
    options = dict(options or {})
    options.setdefault("preferTimestampNTZ", "true")
    query = f"SELECT * FROM {table} WHERE {day_predicate(ts_column, first, last)}"
    return spark.read.format("jdbc").options(**options).option("url", url).option("query", query).load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", options: dict[str, str] | None = None) -> None:
    """Append to, or truncate and reload, a database table; its definition is kept.

    ``mode`` is ``"append"`` or ``"reload"``. Each task commits its own rows,
    so a failed load can leave part of its rows behind.
    """
    if mode not in ("append", "reload"):
        raise ValueError(f"unknown JDBC load mode {mode!r}")
    writer = df.write.format("jdbc").options(**(options or {})).option("url", url).option("dbtable", table)
    if mode == "reload":
        writer = writer.option("truncate", "true").mode("overwrite")
    else:
        writer = writer.mode("append")
    writer.save()
