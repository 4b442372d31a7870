"""Forecast loads that cost as much as what has landed, not as much as the history.

``weather_forecast`` is partitioned by forecast date. A load folds in the payloads landed since
the last one; these forecast about a week each, so most dates of a long history stay as they are.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.dates import ntz_literal
from wharf.operators.forecast import FORECAST_COLUMNS, PAYLOAD_COLUMNS, flatten_days, usable
from wharf.operators.partitions import create_partitioned_table, upsert_partitions
from wharf.plans.forecast import PAYLOAD_STATUS_CTES, quarantine_rejected, stage_parsed
from wharf.plans.workspace import Workspace, workspace_for
from wharf.sources.tables import read_table

#: The loaded columns, and with them the place in the landing that each value came from.
FORECAST_BY_DATE_DDL = (
    "location_id BIGINT, temp DOUBLE, min_temp DOUBLE, max_temp DOUBLE, fetched_at TIMESTAMP_NTZ, "
    "created_at TIMESTAMP_NTZ, payload_id BIGINT, position INT, date DATE"
)
LAST_LOAD, THIS_LOAD = _dt.datetime(2021, 12, 1), _dt.datetime(2022, 1, 1)


def fold_landed(payloads: DataFrame, ws: Workspace, load_time: _dt.datetime, name: str = "weather_forecast") -> list[object]:
    """Fold payloads into the table, newest payload per location and date; return the dates rewritten.

    Unusable payloads go to the quarantine. A late payload never replaces a newer forecast, and
    payloads folded in again change nothing. Rows keep the load time at which they came in.
    """
    table, root = ws.table(name), ws.table_root(name)
    create_partitioned_table(ws.spark, table, FORECAST_BY_DATE_DDL, "date", root)
    parsed = stage_parsed(payloads.select(*PAYLOAD_COLUMNS, "body"), ws)
    quarantine_rejected(parsed, ws)
    days = flatten_days(usable(parsed)).withColumn("created_at", ntz_literal(load_time))
    days = days.select(*ws.spark.table(table).columns)
    return upsert_partitions(days, table, root, ["location_id", "date"], ["fetched_at", "payload_id", "position"], "date")


def forecast_incremental_upsert(
    spark: SparkSession,
    tables_dir: str,
    last_load: _dt.datetime = LAST_LOAD,
    this_load: _dt.datetime = THIS_LOAD,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Fold the payloads landed since ``last_load`` into the table that the earlier ones left."""
    ws = workspace_for(spark, "forecast_incremental_upsert", workspace)
    landed = read_table(spark, tables_dir, "forecast_payloads", [*PAYLOAD_COLUMNS, "arrived_at", "body"])
    before = F.col("arrived_at") < ntz_literal(last_load)
    fold_landed(landed.where(before), ws, last_load)
    fold_landed(landed.where(~before), ws, this_load)
    return spark.table(ws.table("weather_forecast")).select(*FORECAST_COLUMNS, "fetched_at", "created_at")


FORECAST_INCREMENTAL_UPSERT_SQL = f"""
WITH {PAYLOAD_STATUS_CTES},
arrival AS (SELECT payload_id, MIN(arrived_at) AS arrived_at FROM forecast_payloads GROUP BY payload_id)
SELECT location_id, date, temp, min_temp, max_temp, fetched_at,
  CASE WHEN arrived_at < TIMESTAMP '2021-12-01' THEN TIMESTAMP '2021-12-01' ELSE TIMESTAMP '2022-01-01' END AS created_at
FROM days JOIN arrival USING (payload_id)
QUALIFY ROW_NUMBER() OVER (PARTITION BY location_id, date ORDER BY fetched_at DESC, payload_id DESC, position DESC) = 1
"""
