"""The history of survey responses, and past NPS figures reproduced from it.

Production (``nps_source``) holds each response's answer as it is now; the warehouse copy
(``nps_loaded``) holds what earlier loads saw. Together they tell when an answer was changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.history import nps_at_month_ends, versions
from wharf.operators.loads import Check, publish, table_exists
from wharf.plans.replication import production_responses, warehouse_copy
from wharf.plans.workspace import Workspace, workspace_for

HISTORY_TABLE = "nps_history"


def one_current_version() -> Check:
    """Exactly one version of each response is current, as many as there are responses."""
    return Check("one current version per id", F.count_if("is_current") == F.count_distinct("id"))


def response_history(spark: SparkSession, tables_dir: str, known: DataFrame | None = None) -> DataFrame:
    """Every version of each response; ``known`` adds those that an earlier history has kept."""
    copies = [warehouse_copy(spark, tables_dir)]
    if known is not None:
        copies.append(known.select("id", F.col("valid_from").alias("created_at"), "score"))
    return versions([*copies, production_responses(spark, tables_dir)], "id", "created_at", ["score"])


def nps_history_refresh(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Rebuild the history table from production, the warehouse copy and the history kept so far.

    A version stays in the history after both tables have moved on to newer ones. The previous
    history stays published until the new one is written and checked.
    """
    ws = workspace_for(spark, "nps_history_refresh", workspace)
    table = ws.table(HISTORY_TABLE)
    known = spark.table(table) if table_exists(spark, table) else None
    publish(response_history(spark, tables_dir, known), table, ws.table_root(HISTORY_TABLE), checks=[one_current_version()])
    return spark.table(table)


def nps_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NPS as it stood at each month's end, beside today's figure for the same responses."""
    return nps_at_month_ends(response_history(spark, tables_dir))


RESPONSE_VERSIONS = """
v AS (
  SELECT id, created_at, CASE WHEN bool_or(now) THEN max(score) FILTER (now) ELSE max(score) END AS score
  FROM (SELECT id, created_at, score, false AS now FROM nps_loaded
        UNION ALL SELECT id, created_at, score, true FROM nps_source)
  GROUP BY id, created_at)
"""

NPS_HISTORY_REFRESH_SQL = f"""
WITH {RESPONSE_VERSIONS}
SELECT id, score, created_at AS valid_from,
  LEAD(created_at) OVER w AS valid_to, ROW_NUMBER() OVER w = COUNT(*) OVER (PARTITION BY id) AS is_current
FROM v WINDOW w AS (PARTITION BY id ORDER BY created_at NULLS FIRST)
"""

# Each month's answers are looked up anew among all versions that existed before the next month.
NPS_AS_REPORTED_SQL = f"""
WITH {RESPONSE_VERSIONS},
months AS (SELECT DISTINCT date_trunc('month', created_at) AS m FROM v WHERE created_at IS NOT NULL),
stood AS (
  SELECT m, id, score FROM months JOIN v ON v.created_at IS NULL OR v.created_at < m + INTERVAL 1 MONTH
  QUALIFY ROW_NUMBER() OVER (PARTITION BY m, id ORDER BY created_at DESC NULLS LAST) = 1),
newest AS (SELECT id, score FROM v QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST) = 1),
c AS (
  SELECT m, COUNT(*) AS n, COUNT(CASE WHEN s.score >= 9 THEN 1 END) AS p, COUNT(CASE WHEN s.score <= 6 THEN 1 END) AS d,
    COUNT(CASE WHEN t.score >= 9 THEN 1 END) AS p_now, COUNT(CASE WHEN t.score <= 6 THEN 1 END) AS d_now
  FROM stood s JOIN newest t USING (id) GROUP BY m)
SELECT strftime(m, '%Y-%m') AS month, n::BIGINT AS responses, CAST(100.0 * p / n AS FLOAT) AS positive,
  CAST(100.0 * d / n AS FLOAT) AS negative, CAST(round_even(100.0 * p / n - 100.0 * d / n, 0) AS INT) AS nps,
  CAST(round_even(100.0 * p_now / n - 100.0 * d_now / n, 0) AS INT) AS nps_now
FROM c
"""
