"""Survey reports: NPS counts, summary, trends, score profile and replication drift.

Every NPS figure derives from three counts (responses, promoters,
detractors) taken in one aggregate, which Spark computes partially on each
partition before a single small shuffle, instead of one scan per count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.functions.dates import calendar_day, month_label
from wharf.functions.nps import count_columns, in_range, nps_class, score_columns
from wharf.operators.latest import latest_per_key

NPS_COLUMNS = ("id", "created_at", "score")


def _require_responses(counts: DataFrame) -> DataFrame:
    return counts.where(F.assert_true(F.col("total") > 0, F.lit("no survey responses: NPS is undefined")).isNull())


def nps_counts(responses: DataFrame) -> DataFrame:
    """One row: ``total`` (all rows), ``promoters`` (score >= 9), ``detractors`` (score <= 6)."""
    return responses.agg(*count_columns("score"))


def nps_summary(responses: DataFrame) -> DataFrame:
    """One row: ``positive``, ``negative`` (percent, FLOAT) and ``nps`` (INT); empty input fails."""
    return _require_responses(nps_counts(responses)).select(*score_columns())


def nps_trend(responses: DataFrame, period: str = "day") -> DataFrame:
    """NPS per calendar ``day`` (DATE) or ``month`` ('YYYY-MM'); NULL times form one group."""
    if period == "day":
        key = calendar_day("created_at").alias("day")
    elif period == "month":
        key = month_label("created_at").alias("month")
    else:
        raise ValueError(f"unknown period {period!r}")
    name = "day" if period == "day" else "month"
    counts = responses.groupBy(key).agg(*count_columns("score"))
    return counts.select(name, F.col("total").alias("responses"), *score_columns())


def score_distribution(responses: DataFrame) -> DataFrame:
    """One row per distinct score (NULL included): ``responses``, ``nps_class``, ``in_range``."""
    counts = responses.groupBy("score").agg(F.count(F.lit(1)).alias("responses"))
    return counts.select("score", "responses", nps_class("score").alias("nps_class"), in_range("score").alias("in_range"))


def newest_version(df: DataFrame) -> DataFrame:
    """Per id, the row with the greatest ``created_at`` (NULL lowest), then greater score (NULL last)."""
    return latest_per_key(df, ["id"], [F.col("created_at").desc_nulls_last(), F.col("score").desc_nulls_last()])


def _older(a: Column, b: Column) -> Column:
    """``a`` is an older version than ``b``; a NULL time is older than any time."""
    return (a.isNull() & b.isNotNull()) | (a < b)


def replication_drift(source: DataFrame, target: DataFrame) -> DataFrame:
    """Ids where the warehouse copy differs from production, with a ``status``.

    ``missing`` (source only), ``deleted`` (target only), ``stale`` (target
    older), ``ahead`` (target newer) or ``conflict`` (same time, different
    score). The target's version per id is its newest row. Ids that agree
    are not listed.
    """
    s = source.select(
        "id", F.col("created_at").alias("source_created_at"), F.col("score").alias("source_score"), F.lit(True).alias("_s")
    )
    t = newest_version(target.select(*NPS_COLUMNS)).select(
        "id", F.col("created_at").alias("target_created_at"), F.col("score").alias("target_score"), F.lit(True).alias("_t")
    )
    j = s.join(t, "id", "full_outer")
    sc, tc = F.col("source_created_at"), F.col("target_created_at")
    status = (
        F.when(F.col("_t").isNull(), F.lit("missing"))
        .when(F.col("_s").isNull(), F.lit("deleted"))
        .when(_older(tc, sc), F.lit("stale"))
        .when(_older(sc, tc), F.lit("ahead"))
        .when(~F.col("source_score").eqNullSafe(F.col("target_score")), F.lit("conflict"))
    )
    return (
        j.select("id", status.alias("status"), "source_created_at", "target_created_at", "source_score", "target_score")
        .where(F.col("status").isNotNull())
    )


def nps_by_channel(responses: DataFrame, respondents: DataFrame, sessions: DataFrame) -> DataFrame:
    """NPS per channel, each response counted once in every channel of its user.

    ``respondents`` links a response's ``id`` to its ``userid``; a user's channels are the distinct
    ones of all their rows in ``sessions``, NULL being a channel too. Responses are first counted
    per user, so neither a user with very many responses nor one with very many sessions
    multiplies rows: the last join has one row per user on one side and one per user and channel on the other.
    """
    linked = respondents.where(F.col("userid").isNotNull()).select("id", "userid").distinct()
    per_user = responses.join(linked, "id").groupBy("userid").agg(*count_columns("score"))
    channels = sessions.where(F.col("userid").isNotNull()).select("userid", "channel").distinct()
    sums = [F.sum(c).alias(c) for c in ("total", "promoters", "detractors")]
    counted = per_user.join(channels, "userid").groupBy("channel").agg(*sums)
    return counted.select("channel", F.col("total").alias("responses"), *score_columns())
