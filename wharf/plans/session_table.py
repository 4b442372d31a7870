"""The clean session table that activity reports share, and reports on the channels behind users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.attribution import cohort_retention, first_and_last_channels
from wharf.operators.loads import Check, publish
from wharf.operators.session_table import SESSION_TABLE_COLUMNS, judge_sessions
from wharf.operators.sessions import SESSION_COLUMNS, TIME_COLUMNS
from wharf.plans.workspace import Workspace, workspace_for
from wharf.sources.tables import read_table
from wharf.storage import unique_name

SESSION_TABLE = "sessions"


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "user_session_channel", list(SESSION_COLUMNS)),
            read_table(spark, tables_dir, "session_timestamp", list(TIME_COLUMNS)))


def quarantined_sessions(spark: SparkSession, workspace: Workspace) -> DataFrame:
    """The unusable sessions of every refresh in ``workspace``, each with its reason."""
    judged = spark.read.parquet(f"{workspace.folder('judged_sessions')}/*")
    return judged.where(F.col("reason").isNotNull())


def session_table_refresh(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Rebuild the session table from both raw tables, setting unusable sessions aside.

    Every session is judged once and written with its verdict. The rows with a reason are the
    quarantine; the others become the table's next version, which readers see when it is complete.
    """
    ws = workspace_for(spark, "session_table_refresh", workspace)
    folder = f"{ws.folder('judged_sessions')}/{unique_name('sessions')}"
    judge_sessions(*_inputs(spark, tables_dir)).write.parquet(folder)
    usable = spark.read.parquet(folder).where(F.col("reason").isNull()).select(*SESSION_TABLE_COLUMNS)
    complete = Check("every session has a user and a start time",
                     F.count(F.lit(1)) == F.count_if(F.col("userid").isNotNull() & F.col("ts").isNotNull()))
    publish(usable, ws.table(SESSION_TABLE), ws.table_root(SESSION_TABLE), checks=[complete])
    return spark.table(ws.table(SESSION_TABLE))


SESSION_TABLE_REFRESH_SQL = """
WITH u AS (
  SELECT sessionid, COUNT(DISTINCT userid) AS users, MIN(userid) AS userid,
    COUNT(DISTINCT lower(trim(channel, ' '))) AS channels, MIN(lower(trim(channel, ' '))) AS channel
  FROM user_session_channel WHERE sessionid IS NOT NULL GROUP BY sessionid),
t AS (
  SELECT sessionid, MIN(ts) AS ts FROM session_timestamp
  WHERE sessionid IS NOT NULL AND ts <> TIMESTAMP '1970-01-01 00:00:00' GROUP BY sessionid)
SELECT sessionid, userid, channel, ts FROM u JOIN t USING (sessionid) WHERE users = 1 AND channels <= 1
"""


def user_channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: the channel of the first session and that of the latest."""
    return first_and_last_channels(*_inputs(spark, tables_dir))


_PAIRS = """
p AS (
  SELECT s.userid, s.sessionid, s.channel, t.ts
  FROM user_session_channel s JOIN session_timestamp t ON s.sessionid = t.sessionid
  WHERE s.userid IS NOT NULL AND t.ts <> TIMESTAMP '1970-01-01 00:00:00')
"""

USER_CHANNEL_ATTRIBUTION_SQL = f"""
WITH {_PAIRS},
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY userid ORDER BY ts, sessionid, channel NULLS LAST) AS from_first,
    ROW_NUMBER() OVER (PARTITION BY userid ORDER BY ts DESC, sessionid, channel NULLS LAST) AS from_last FROM p)
SELECT userid, COUNT(DISTINCT sessionid)::BIGINT AS sessions,
  MIN(ts) AS first_ts, MAX(CASE WHEN from_first = 1 THEN channel END) AS first_channel,
  MAX(ts) AS last_ts, MAX(CASE WHEN from_last = 1 THEN channel END) AS last_channel
FROM r GROUP BY userid
"""


def channel_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each month's new users came back in each later month, by the channel that won them."""
    return cohort_retention(*_inputs(spark, tables_dir))


CHANNEL_COHORT_RETENTION_SQL = f"""
WITH {_PAIRS},
f AS (
  SELECT userid, date_trunc('month', ts) AS cohort, channel FROM p
  QUALIFY ROW_NUMBER() OVER (PARTITION BY userid ORDER BY ts, sessionid, channel NULLS LAST) = 1),
size AS (SELECT cohort, channel, COUNT(*) AS cohort_users FROM f GROUP BY ALL),
back AS (
  SELECT cohort, f.channel, date_diff('month', cohort, date_trunc('month', ts)) AS months_later,
    COUNT(DISTINCT userid) AS users
  FROM p JOIN f USING (userid) GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, b.channel, months_later::INTEGER AS months_later, users::BIGINT AS users,
  cohort_users::BIGINT AS cohort_users, users / cohort_users AS retention
FROM back b JOIN size s USING (cohort) WHERE b.channel IS NOT DISTINCT FROM s.channel
"""
