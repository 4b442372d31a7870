"""The stored table of daily active users, and the reports that read it instead of the raw sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.operators.active_days import active_days, monthly_from_days, rolling_active_users
from wharf.operators.loads import publish
from wharf.operators.sessions import SESSION_COLUMNS, TIME_COLUMNS
from wharf.plans.workspace import Workspace, workspace_for
from wharf.sources.tables import read_table

TABLE = "active_days"


def refresh_active_days(spark: SparkSession, tables_dir: str, ws: Workspace) -> DataFrame:
    """Rebuild the table of each day's active users and their channels; return it."""
    sessions = read_table(spark, tables_dir, "user_session_channel", list(SESSION_COLUMNS))
    times = read_table(spark, tables_dir, "session_timestamp", list(TIME_COLUMNS))
    publish(active_days(sessions, times), ws.table(TABLE), ws.table_root(TABLE))
    return spark.table(ws.table(TABLE))


def active_user_windows(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Users active on each day, in the 7 days up to it, and in the 30 days up to it."""
    ws = workspace_for(spark, "active_user_windows", workspace)
    return rolling_active_users(refresh_active_days(spark, tables_dir, ws))


def monthly_channel_users_stored(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Monthly active users per channel, counted from the stored daily table."""
    ws = workspace_for(spark, "monthly_channel_users_stored", workspace)
    return monthly_from_days(refresh_active_days(spark, tables_dir, ws), ["channel"])


ACTIVE_USER_WINDOWS_SQL = """
WITH a AS (
  SELECT DISTINCT CAST(t.ts AS DATE) AS day, s.userid
  FROM user_session_channel s JOIN session_timestamp t ON s.sessionid = t.sessionid
  WHERE s.userid IS NOT NULL AND t.ts IS NOT NULL),
d AS (SELECT DISTINCT day FROM a)
SELECT d.day, COUNT(DISTINCT CASE WHEN a.day = d.day THEN userid END)::BIGINT AS daily_users,
  COUNT(DISTINCT CASE WHEN a.day >= d.day - 6 THEN userid END)::BIGINT AS weekly_users,
  COUNT(DISTINCT userid)::BIGINT AS monthly_users
FROM d JOIN a ON a.day BETWEEN d.day - 29 AND d.day GROUP BY d.day
"""

MONTHLY_CHANNEL_USERS_STORED_SQL = """
SELECT strftime(t.ts, '%Y-%m') AS date, s.channel, COUNT(DISTINCT s.userid)::BIGINT AS user_count
FROM session_timestamp t JOIN user_session_channel s ON t.sessionid = s.sessionid
WHERE t.ts IS NOT NULL AND s.userid IS NOT NULL GROUP BY 1, 2
"""
