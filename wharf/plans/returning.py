"""Predictions of who will be back, for campaigns that win users back."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from wharf.functions.dates import as_date
from wharf.operators.returning import return_chances, user_months
from wharf.plans.workspace import Workspace, workspace_for
from wharf.sources.tables import read_table
from wharf.storage import unique_name


def user_return_prediction(
    spark: SparkSession, tables_dir: str, month: str | _dt.date = "2021-12-01", workspace: Workspace | None = None
) -> DataFrame:
    """For every user known before ``month``, the chance of a session in that month.

    The users' months are written once, since training reads them many times.
    """
    ws = workspace_for(spark, "user_return_prediction", workspace)
    sessions = read_table(spark, tables_dir, "user_session_channel", ["userid", "sessionid"])
    times = read_table(spark, tables_dir, "session_timestamp", ["sessionid", "ts"])
    folder = f"{ws.folder('user_months')}/{unique_name('months')}"
    user_months(sessions, times).write.parquet(folder)
    return return_chances(spark.read.parquet(folder), as_date(month))
