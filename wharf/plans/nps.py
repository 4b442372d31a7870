"""Survey reports over ``nps_source`` (production) and ``nps_loaded`` (warehouse copy).

Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the SQL
constants state the same results in plain SQL for the tests.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.dates import on_days
from wharf.operators.nps import (
    NPS_COLUMNS,
    newest_version,
    nps_by_channel as summarise_by_channel,
    nps_counts as count_responses,
    nps_summary as summarise,
    nps_trend,
    replication_drift,
    score_distribution,
)
from wharf.sources.tables import read_table

DEFAULT_DAY = "2021-10-15"


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "nps_source", list(NPS_COLUMNS))


def _loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "nps_loaded", list(NPS_COLUMNS))


def nps_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: all responses, promoters and detractors in production."""
    return count_responses(_source(spark, tables_dir))


NPS_COUNTS_SQL = """
SELECT COUNT(*)::BIGINT AS total, COUNT(CASE WHEN score >= 9 THEN 1 END)::BIGINT AS promoters, COUNT(CASE WHEN score <= 6 THEN 1 END)::BIGINT AS detractors
FROM nps_source
"""


def nps_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: promoter percent, detractor percent and NPS over production responses."""
    return summarise(_source(spark, tables_dir))


def _summary_sql(table: str) -> str:
    return f"""
SELECT CAST(100.0 * COUNT(CASE WHEN score >= 9 THEN 1 END) / COUNT(*) AS FLOAT) AS positive,
       CAST(100.0 * COUNT(CASE WHEN score <= 6 THEN 1 END) / COUNT(*) AS FLOAT) AS negative,
       CAST(round_even(100.0 * COUNT(CASE WHEN score >= 9 THEN 1 END) / COUNT(*) - 100.0 * COUNT(CASE WHEN score <= 6 THEN 1 END) / COUNT(*), 0) AS INT) AS nps
FROM {table}
"""


NPS_SUMMARY_SQL = _summary_sql("nps_source")


def nps_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NPS per calendar day of response."""
    return nps_trend(_source(spark, tables_dir), "day")


NPS_DAILY_TREND_SQL = """
SELECT CAST(created_at AS DATE) AS day, COUNT(*)::BIGINT AS responses,
       CAST(100.0 * COUNT(CASE WHEN score >= 9 THEN 1 END) / COUNT(*) AS FLOAT) AS positive,
       CAST(100.0 * COUNT(CASE WHEN score <= 6 THEN 1 END) / COUNT(*) AS FLOAT) AS negative,
       CAST(round_even(100.0 * COUNT(CASE WHEN score >= 9 THEN 1 END) / COUNT(*) - 100.0 * COUNT(CASE WHEN score <= 6 THEN 1 END) / COUNT(*), 0) AS INT) AS nps
FROM nps_source GROUP BY 1
"""


def nps_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NPS per 'YYYY-MM' month of response."""
    return nps_trend(_source(spark, tables_dir), "month")


NPS_MONTHLY_TREND_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, COUNT(*)::BIGINT AS responses,
       CAST(100.0 * COUNT(CASE WHEN score >= 9 THEN 1 END) / COUNT(*) AS FLOAT) AS positive,
       CAST(100.0 * COUNT(CASE WHEN score <= 6 THEN 1 END) / COUNT(*) AS FLOAT) AS negative,
       CAST(round_even(100.0 * COUNT(CASE WHEN score >= 9 THEN 1 END) / COUNT(*) - 100.0 * COUNT(CASE WHEN score <= 6 THEN 1 END) / COUNT(*), 0) AS INT) AS nps
FROM nps_source GROUP BY 1
"""


def nps_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NPS per acquisition channel of the users who responded."""
    respondents = read_table(spark, tables_dir, "nps_respondents", ["id", "userid"])
    sessions = read_table(spark, tables_dir, "user_session_channel", ["userid", "channel"])
    return summarise_by_channel(_source(spark, tables_dir), respondents, sessions)


NPS_BY_CHANNEL_SQL = """
WITH r AS (
  SELECT DISTINCT c.channel, s.id, s.score
  FROM nps_source s JOIN nps_respondents r ON s.id = r.id JOIN user_session_channel c ON r.userid = c.userid)
SELECT channel, COUNT(*)::BIGINT AS responses,
       CAST(100.0 * COUNT(CASE WHEN score >= 9 THEN 1 END) / COUNT(*) AS FLOAT) AS positive,
       CAST(100.0 * COUNT(CASE WHEN score <= 6 THEN 1 END) / COUNT(*) AS FLOAT) AS negative,
       CAST(round_even(100.0 * COUNT(CASE WHEN score >= 9 THEN 1 END) / COUNT(*) - 100.0 * COUNT(CASE WHEN score <= 6 THEN 1 END) / COUNT(*), 0) AS INT) AS nps
FROM r GROUP BY channel
"""


def nps_score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses per score value with the value's NPS class and range flag."""
    return score_distribution(_source(spark, tables_dir))


NPS_SCORE_DISTRIBUTION_SQL = """
SELECT score, COUNT(*)::BIGINT AS responses,
       CASE WHEN score >= 9 THEN 'promoter' WHEN score <= 6 THEN 'detractor' WHEN score IS NOT NULL THEN 'passive' END
         AS nps_class,
       score BETWEEN 0 AND 10 AS in_range
FROM nps_source GROUP BY score
"""


def filter_day(spark: SparkSession, tables_dir: str, day: str | _dt.date = DEFAULT_DAY) -> DataFrame:
    """Production responses whose ``created_at`` falls on calendar day ``day``."""
    return _source(spark, tables_dir).where(on_days("created_at", day))


FILTER_DAY_SQL = f"""
SELECT id, created_at, score FROM nps_source
WHERE created_at >= TIMESTAMP '{DEFAULT_DAY} 00:00:00' AND created_at < TIMESTAMP '{DEFAULT_DAY} 00:00:00' + INTERVAL 1 DAY
"""


def latest_version_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse copy's newest row per id (ties to the greater score, NULL last)."""
    return newest_version(_loaded(spark, tables_dir))


LATEST_VERSION_PER_ID_SQL = """
SELECT id, created_at, score FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, score DESC NULLS LAST) AS rn
  FROM nps_loaded) WHERE rn = 1
"""


def nps_replication_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids where the warehouse copy is missing, deleted, stale, ahead or conflicting."""
    return replication_drift(_source(spark, tables_dir), _loaded(spark, tables_dir))


NPS_REPLICATION_DRIFT_SQL = """
WITH t AS (
  SELECT id, created_at, score FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, score DESC NULLS LAST) AS rn
    FROM nps_loaded) WHERE rn = 1
), j AS (
  SELECT COALESCE(s.id, t.id) AS id, s.id IS NOT NULL AS in_s, t.id IS NOT NULL AS in_t,
         s.created_at AS source_created_at, t.created_at AS target_created_at,
         s.score AS source_score, t.score AS target_score
  FROM nps_source s FULL OUTER JOIN t ON s.id = t.id
), c AS (
  SELECT *, CASE
    WHEN NOT in_t THEN 'missing'
    WHEN NOT in_s THEN 'deleted'
    WHEN (target_created_at IS NULL AND source_created_at IS NOT NULL) OR target_created_at < source_created_at THEN 'stale'
    WHEN (source_created_at IS NULL AND target_created_at IS NOT NULL) OR source_created_at < target_created_at THEN 'ahead'
    WHEN source_score IS DISTINCT FROM target_score THEN 'conflict'
  END AS status FROM j
)
SELECT id, status, source_created_at, target_created_at, source_score, target_score FROM c WHERE status IS NOT NULL
"""


def count_snapshot_rows(
    spark: SparkSession,
    tables_dir: str,
    first: str | _dt.date = "2021-09-01",
    last: str | _dt.date = "2021-09-30",
) -> DataFrame:
    """One row ``n_rows``: warehouse rows created on days ``first`` to ``last``; zero rows fails."""
    snapshot = _loaded(spark, tables_dir).where(on_days("created_at", first, last))
    counted = snapshot.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where(F.assert_true(F.col("n_rows") > 0, F.lit("refusing to rebuild from an empty input")).isNull())


COUNT_SNAPSHOT_ROWS_SQL = """
SELECT COUNT(*)::BIGINT AS n_rows FROM nps_loaded
WHERE created_at >= TIMESTAMP '2021-09-01 00:00:00' AND created_at < TIMESTAMP '2021-10-01 00:00:00'
"""
