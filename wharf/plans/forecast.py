"""Forecast jobs over the ``forecast_payloads`` landing.

A payload is usable when its body is a JSON object whose ``daily`` array is
non-empty and every element has a numeric ``dt``, ``temp.day``, ``temp.min``
and ``temp.max``. Each payload's first day (array position 0, the fetch day)
is not loaded. A day's ``date`` is the UTC calendar date of ``dt``.

Jobs take ``(spark, tables_dir)`` and return lazy DataFrames or the table
they published. Loading jobs write unusable payloads to a quarantine folder
in their workspace before anything else, so a bad landing is kept for
inspection rather than silently dropped.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.dates import RECORD_DATE_FORMAT, ntz_literal
from wharf.functions.records import join_record, split_record
from wharf.operators.conform import conform
from wharf.operators.forecast import (
    FORECAST_COLUMNS,
    accuracy_by_lead,
    fetch_gaps,
    landing_report,
    PAYLOAD_COLUMNS,
    SKIP_DAYS,
    flatten_days,
    newest_day_per_location,
    parse_payloads,
    rejected,
    revision_spread,
    snapshot_days,
    usable,
    valid_payloads,
    validation,
)
from wharf.operators.loads import create_table, publish
from wharf.plans.workspace import Workspace, workspace_for
from wharf.sources.tables import read_table
from wharf.storage import unique_name

DEFAULT_LOAD_TIME = _dt.datetime(2022, 1, 1)
VERSION_COLUMNS = ("fetched_at", "payload_id")

# The typed snapshot target; created_at defaults to the load time.
WEATHER_FORECAST_DDL = (
    "location_id BIGINT, date DATE, temp DOUBLE, min_temp DOUBLE, max_temp DOUBLE, created_at TIMESTAMP_NTZ"
)
# The conform target: one location's days, with the load-time default on created_at.
CONFORM_TARGET_DDL = "date DATE, temp DOUBLE, min_temp DOUBLE, max_temp DOUBLE, created_at TIMESTAMP_NTZ DEFAULT {default}"
# The history target keeps each day's payload version next to the loaded columns.
WEATHER_HISTORY_DDL = WEATHER_FORECAST_DDL + ", fetched_at TIMESTAMP_NTZ, payload_id BIGINT"


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_payloads", [*PAYLOAD_COLUMNS, "body"])


def stage_parsed(payloads: DataFrame, ws: Workspace) -> DataFrame:
    """Parse every payload once and keep the result as a table in the workspace.

    The staged table holds parsed days and the raw body of unusable payloads
    only; the load and the quarantine both read it, so no body is parsed
    twice, and the written table cuts the lineage back to the landing.
    """
    folder = f"{ws.folder('parsed')}/{unique_name('payloads')}"
    parse_payloads(payloads, keep_rejected_body=True).write.parquet(folder)
    return payloads.sparkSession.read.parquet(folder)


def quarantine_rejected(parsed: DataFrame, ws: Workspace) -> str:
    """Write unusable payloads, with status and body, to a fresh quarantine folder."""
    folder = f"{ws.folder('quarantine')}/{unique_name('payloads')}"
    rejected(parsed).write.parquet(folder)
    return folder


def _days(payloads: DataFrame) -> DataFrame:
    """Loaded days of all usable payloads, one row per (payload_id, position)."""
    return flatten_days(valid_payloads(payloads), SKIP_DAYS).dropDuplicates(["payload_id", "position"])


def json_validate(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Status of every distinct payload (ok, malformed, error, empty, incomplete) and its day count."""
    ws = workspace_for(spark, "json_validate", workspace)
    parsed = stage_parsed(_payloads(spark, tables_dir), ws)
    quarantine_rejected(parsed, ws)
    return validation(parsed)


def forecast_flatten(
    spark: SparkSession,
    tables_dir: str,
    skip_days: int = SKIP_DAYS,
    zone: str = "UTC",
) -> DataFrame:
    """One row per loaded day of every usable payload.

    ``zone`` is ``"UTC"`` or ``"location"``; the latter dates each day in its
    location's zone from ``forecast_locations``.
    """
    valid = valid_payloads(_payloads(spark, tables_dir))
    if zone == "location":
        zones = read_table(spark, tables_dir, "forecast_locations", ["location_id", "tz"])
        days = flatten_days(valid.join(zones, "location_id", "left"), skip_days, zone=F.col("tz")).drop("tz")
    elif zone == "UTC":
        days = flatten_days(valid, skip_days)
    else:
        raise ValueError(f"unknown zone choice {zone!r}")
    return days.dropDuplicates(["payload_id", "position"]).select(
        *PAYLOAD_COLUMNS, "position", "date", "temp", "min_temp", "max_temp"
    )


def delimited_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded days as ``date,temp,min,max`` text records and the fields split back from them."""
    days = _days(_payloads(spark, tables_dir))
    records = days.select("payload_id", "position", join_record(F.col("date"), F.col("temp"), F.col("min_temp"), F.col("max_temp")).alias("record"))
    return records.select("payload_id", "position", "record", *split_record("record"))


def load_conform(
    spark: SparkSession,
    tables_dir: str,
    load_time: _dt.datetime = DEFAULT_LOAD_TIME,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Text records conformed to the typed forecast target, ``created_at`` from its default."""
    ws = workspace_for(spark, "load_conform", workspace)
    table = ws.table("weather_forecast")
    default = f"TIMESTAMP_NTZ'{load_time.isoformat(sep=' ')}'"
    create_table(spark, table, CONFORM_TARGET_DDL.format(default=default), ws.table_root("weather_forecast"))
    days = _days(_payloads(spark, tables_dir))
    text = days.select(
        "payload_id",
        "position",
        F.date_format("date", RECORD_DATE_FORMAT).alias("date"),
        F.col("temp").cast("string").alias("temp"),
        F.col("min_temp").cast("string").alias("min_temp"),
        F.col("max_temp").cast("string").alias("max_temp"),
    )
    return conform(text, spark.table(table).schema, RECORD_DATE_FORMAT, keep=("payload_id", "position"))


def forecast_snapshot_refresh(
    spark: SparkSession,
    tables_dir: str,
    load_time: _dt.datetime = DEFAULT_LOAD_TIME,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Replace ``weather_forecast`` with each location's newest usable forecast."""
    ws = workspace_for(spark, "forecast_snapshot_refresh", workspace)
    table, root = ws.table("weather_forecast"), ws.table_root("weather_forecast")
    create_table(spark, table, WEATHER_FORECAST_DDL, root)
    parsed = stage_parsed(_payloads(spark, tables_dir), ws)
    quarantine_rejected(parsed, ws)
    snapshot = snapshot_days(usable(parsed)).select(
        *FORECAST_COLUMNS, ntz_literal(load_time).alias("created_at")
    )
    if not usable(parsed).isEmpty():  # a landing of errors only leaves the forecast as it is
        publish(snapshot, table, root)
    return spark.table(table)


def fold_history(valid: DataFrame, table: str, table_root: str, load_time: _dt.datetime) -> str:
    """Merge the loaded days of usable payloads into the history table and publish it.

    Per (location_id, date) the day from the newest payload wins, whether it
    was loaded before or arrives now; every row is stamped with ``load_time``.
    """
    spark = valid.sparkSession
    columns = [*FORECAST_COLUMNS, *VERSION_COLUMNS]
    new_days = flatten_days(valid, SKIP_DAYS).select(*columns)
    old_days = spark.table(table).select(*columns)
    merged = newest_day_per_location(old_days.unionByName(new_days))
    stamped = merged.select(*FORECAST_COLUMNS, ntz_literal(load_time).alias("created_at"), *VERSION_COLUMNS)
    return publish(stamped, table, table_root)


def forecast_history_upsert(
    spark: SparkSession,
    tables_dir: str,
    load_time: _dt.datetime = DEFAULT_LOAD_TIME,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Fold every usable forecast into the history table, newest payload per location and date."""
    ws = workspace_for(spark, "forecast_history_upsert", workspace)
    table, root = ws.table("weather_forecast_history"), ws.table_root("weather_forecast_history")
    create_table(spark, table, WEATHER_HISTORY_DDL, root)
    parsed = stage_parsed(_payloads(spark, tables_dir), ws)
    quarantine_rejected(parsed, ws)
    fold_history(usable(parsed), table, root, load_time)
    return spark.table(table).select(*FORECAST_COLUMNS, "created_at")


def forecast_revision_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and date: how many payloads forecast it, when, and how far they disagreed."""
    return revision_spread(_days(_payloads(spark, tables_dir)))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far forecasts were from each date's final forecast, by days of lead time."""
    return accuracy_by_lead(_days(_payloads(spark, tables_dir)))


def forecast_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and fetch day: what landed, how much of it is usable, and how late it came."""
    landed = read_table(spark, tables_dir, "forecast_payloads", [*PAYLOAD_COLUMNS, "arrived_at", "body"])
    return landing_report(landed)


def forecast_fetch_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: hours between its first and last fetch in which nothing was fetched."""
    return fetch_gaps(read_table(spark, tables_dir, "forecast_payloads", ["location_id", "fetched_at"]))


FORECAST_FETCH_GAPS_SQL = """
SELECT location_id, MIN(fetched_at) AS first_fetched, MAX(fetched_at) AS last_fetched,
  (date_diff('hour', MIN(date_trunc('hour', fetched_at)), MAX(date_trunc('hour', fetched_at))) + 1)::BIGINT
    AS expected_hours,
  COUNT(DISTINCT date_trunc('hour', fetched_at))::BIGINT AS fetched_hours,
  (date_diff('hour', MIN(date_trunc('hour', fetched_at)), MAX(date_trunc('hour', fetched_at))) + 1
    - COUNT(DISTINCT date_trunc('hour', fetched_at)))::BIGINT AS missing_hours
FROM forecast_payloads GROUP BY location_id
"""


# Plain SQL for the tests. Statuses and loaded days of every distinct payload.
PAYLOAD_STATUS_CTES = """
p AS (SELECT DISTINCT payload_id, location_id, fetched_at, body FROM forecast_payloads),
shaped AS (
  SELECT *, CASE
      WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed'
      WHEN json_type(body, '$.daily') IS DISTINCT FROM 'ARRAY' THEN 'error'
      WHEN json_array_length(body, '$.daily') = 0 THEN 'empty' END AS pre_status
  FROM p),
el AS (
  SELECT payload_id, location_id, fetched_at, pos, json_extract(body, '$.daily[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.daily') AS BIGINT))) AS pos FROM shaped WHERE pre_status IS NULL)),
typed AS (
  SELECT payload_id, location_id, fetched_at, CAST(pos AS INTEGER) AS position,
    COALESCE(json_type(e, '$.dt') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
      AND json_type(e, '$.temp.day') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
      AND json_type(e, '$.temp.min') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
      AND json_type(e, '$.temp.max') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT'), false) AS complete,
    CAST(json_extract(e, '$.dt') AS DOUBLE) AS dt,
    CAST(json_extract(e, '$.temp.day') AS DOUBLE) AS temp,
    CAST(json_extract(e, '$.temp.min') AS DOUBLE) AS min_temp,
    CAST(json_extract(e, '$.temp.max') AS DOUBLE) AS max_temp
  FROM el),
status AS (
  SELECT s.payload_id, s.location_id, s.fetched_at,
    COALESCE(s.pre_status, CASE WHEN bool_and(t.complete) THEN 'ok' ELSE 'incomplete' END) AS status,
    CASE WHEN s.pre_status IN ('malformed', 'error') THEN NULL
         ELSE CAST(json_array_length(s.body, '$.daily') AS INTEGER) END AS n_days
  FROM shaped s LEFT JOIN typed t ON s.payload_id = t.payload_id
  GROUP BY s.payload_id, s.location_id, s.fetched_at, s.pre_status, s.body),
days AS (
  SELECT t.payload_id, t.location_id, t.fetched_at, t.position,
    DATE '1970-01-01' + CAST(floor(t.dt / 86400) AS INTEGER) AS date, t.temp, t.min_temp, t.max_temp
  FROM typed t JOIN status s ON t.payload_id = s.payload_id
  WHERE s.status = 'ok' AND t.position >= 1)
"""

JSON_VALIDATE_SQL = f"""
WITH {PAYLOAD_STATUS_CTES}
SELECT payload_id, location_id, fetched_at, status, n_days FROM status
"""

FORECAST_FLATTEN_SQL = f"""
WITH {PAYLOAD_STATUS_CTES}
SELECT payload_id, location_id, fetched_at, position, date, temp, min_temp, max_temp FROM days
"""

DELIMITED_ROUNDTRIP_SQL = f"""
WITH {PAYLOAD_STATUS_CTES}
SELECT payload_id, position,
  strftime(date, '%Y/%m/%d') || ',' || CAST(temp AS VARCHAR) || ',' || CAST(min_temp AS VARCHAR) || ','
    || CAST(max_temp AS VARCHAR) AS record,
  date, temp, min_temp, max_temp FROM days
"""

LOAD_CONFORM_SQL = f"""
WITH {PAYLOAD_STATUS_CTES}
SELECT payload_id, position, date, temp, min_temp, max_temp, TIMESTAMP '2022-01-01 00:00:00' AS created_at FROM days
"""

FORECAST_SNAPSHOT_REFRESH_SQL = f"""
WITH {PAYLOAD_STATUS_CTES},
latest AS (
  SELECT payload_id FROM (
    SELECT payload_id, ROW_NUMBER() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM status WHERE status = 'ok') WHERE rn = 1)
SELECT d.location_id, d.date, d.temp, d.min_temp, d.max_temp, TIMESTAMP '2022-01-01 00:00:00' AS created_at
FROM days d JOIN latest l ON d.payload_id = l.payload_id
"""

FORECAST_HISTORY_UPSERT_SQL = f"""
WITH {PAYLOAD_STATUS_CTES}
SELECT location_id, date, temp, min_temp, max_temp, TIMESTAMP '2022-01-01 00:00:00' AS created_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY location_id, date ORDER BY fetched_at DESC, payload_id DESC) AS rn
  FROM days) WHERE rn = 1
"""

FORECAST_REVISION_SPREAD_SQL = f"""
WITH {PAYLOAD_STATUS_CTES}
SELECT location_id, date, COUNT(*)::BIGINT AS forecasts, MIN(fetched_at) AS first_fetched,
  MAX(fetched_at) AS last_fetched, MIN(temp) AS temp_low, MAX(temp) AS temp_high,
  arg_max(temp, (fetched_at, payload_id)) AS final_temp
FROM days GROUP BY location_id, date
"""

FORECAST_ACCURACY_SQL = f"""
WITH {PAYLOAD_STATUS_CTES},
e AS (
  SELECT date - CAST(fetched_at AS DATE) AS lead_days,
    abs(temp - FIRST_VALUE(temp) OVER (PARTITION BY location_id, date ORDER BY fetched_at DESC, payload_id DESC)) AS abs_error
  FROM days)
SELECT CAST(lead_days AS INTEGER) AS lead_days, COUNT(*)::BIGINT AS forecasts, AVG(abs_error) AS mean_abs_error,
  MAX(abs_error) AS max_abs_error
FROM e GROUP BY 1
"""

FORECAST_LANDING_REPORT_SQL = f"""
WITH {PAYLOAD_STATUS_CTES},
r AS (SELECT payload_id, location_id, fetched_at, arrived_at, COUNT(*) AS copies
      FROM forecast_payloads GROUP BY payload_id, location_id, fetched_at, arrived_at)
SELECT r.location_id, CAST(r.fetched_at AS DATE) AS fetch_day, SUM(r.copies)::BIGINT AS rows,
  COUNT(*)::BIGINT AS payloads, COUNT(CASE WHEN s.status = 'ok' THEN 1 END)::BIGINT AS usable,
  COUNT(CASE WHEN epoch_us(r.arrived_at) - epoch_us(r.fetched_at) > 3600000000 THEN 1 END)::BIGINT AS late,
  MAX(epoch_us(r.arrived_at) - epoch_us(r.fetched_at)) / 60000000.0 AS max_delay_minutes
FROM r JOIN status s ON r.payload_id = s.payload_id
GROUP BY 1, 2
"""
