"""The versions of keyed rows, each with the period in which it held.

Several tables may know versions of the same row: earlier copies, the table in production now, a
history kept so far. ``versions`` puts them together with one shuffle on the key. Within a key the
rows are sorted by version time, and each row's successor decides all: a row followed by another of
the same time is a repeat or was overruled, and any other successor's time ends the row's period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wharf.functions.dates import calendar_day, month_label
from wharf.functions.nps import is_detractor, is_promoter, score_columns

_RANK, _NEXT = "__authority", "__next"


def versions(sources: Sequence[DataFrame], key: str, time: str, values: Sequence[str]) -> DataFrame:
    """One row per distinct ``key`` and ``time`` of all ``sources``, with its period.

    Where rows share both, the later source overrules the earlier ones; within a source the
    greatest values win, NULL last. A NULL ``time`` is one version, older than any other. Returns
    ``key``, ``values``, ``valid_from``, ``valid_to`` (NULL for the newest) and ``is_current``.
    """
    rows = sources[0].select(key, time, *values, F.lit(0).alias(_RANK))
    for rank, source in enumerate(sources[1:], start=1):
        rows = rows.unionByName(source.select(key, time, *values, F.lit(rank).alias(_RANK)))
    by_time = Window.partitionBy(key).orderBy(
        F.col(time).asc_nulls_first(), _RANK, *[F.col(v).asc_nulls_first() for v in values])
    followed = rows.withColumn(_NEXT, F.lead(F.struct(time)).over(by_time))
    last_of_its_time = F.col(_NEXT).isNull() | ~F.col(_NEXT)[time].eqNullSafe(F.col(time))
    return followed.where(last_of_its_time).select(
        key, *values, F.col(time).alias("valid_from"), F.col(_NEXT)[time].alias("valid_to"),
        F.col(_NEXT).isNull().alias("is_current"))


def _entry(month: Column, sign: int, promoter: Column, detractor: Column, now: Sequence[Column]) -> Column:
    return F.struct(
        month.alias("month"), F.lit(sign).alias("total"), (sign * promoter).alias("promoters"),
        (sign * detractor).alias("detractors"), now[0].alias("promoters_now"), now[1].alias("detractors_now"))


def nps_at_month_ends(history: DataFrame) -> DataFrame:
    """NPS as it stood at the end of each month with a new version, and today's for the same responses.

    ``history`` is the result of ``versions`` for survey responses (``id``, ``score``). A version
    counts from the month in which it begins until the month in which it ends, so each figure is
    a running sum of what began and ended; no version is repeated for every month it held. Only
    the monthly sums, one row per calendar month, pass through a single task. Returns ``month``,
    ``responses``, ``positive``, ``negative``, ``nps`` and ``nps_now``.
    """
    of_id = Window.partitionBy("id").orderBy(F.col("valid_from").asc_nulls_first())
    whole = of_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = history.select(
        "score", "valid_from", "valid_to", F.row_number().over(of_id).alias("nth"),
        F.last("score").over(whole).alias("newest_score"))

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("int")

    promoter, detractor, first = flag(is_promoter("score")), flag(is_detractor("score")), flag(F.col("nth") == 1)
    now = [first * flag(is_promoter("newest_score")), first * flag(is_detractor("newest_score"))]
    begins = _entry(F.trunc(calendar_day("valid_from"), "month"), 1, promoter, detractor, now)
    ends = _entry(F.trunc(calendar_day("valid_to"), "month"), -1, promoter, detractor, [F.lit(0), F.lit(0)])
    entries = known.select(F.inline(F.when(F.col("valid_to").isNull(), F.array(begins)).otherwise(F.array(begins, ends))))
    sums = ["total", "promoters", "detractors", "promoters_now", "detractors_now"]
    monthly = entries.groupBy("month").agg(*[F.sum(c).alias(c) for c in sums])
    so_far = Window.orderBy(F.col("month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    running = monthly.select("month", *[F.sum(c).over(so_far).alias(c) for c in sums]).where(F.col("month").isNotNull())
    nps_now = score_columns("total", "promoters_now", "detractors_now")[2]
    return running.select(
        month_label("month").alias("month"), F.col("total").alias("responses"), *score_columns(), nps_now.alias("nps_now"))
