"""Net Promoter Score expressions.

A response is a promoter at score 9 or more and a detractor at 6 or less.
Scores are not range-checked, so 11 and 99 are promoters and -1 is a
detractor; a NULL score is in neither class but still counts as a response.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PROMOTER_MIN = 9  # lowest promoter score
DETRACTOR_MAX = 6  # highest detractor score
SCALE_MIN, SCALE_MAX = 0, 10  # the survey's answer range


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_promoter(score: str | Column = "score") -> Column:
    return _col(score) >= PROMOTER_MIN


def is_detractor(score: str | Column = "score") -> Column:
    return _col(score) <= DETRACTOR_MAX


def nps_class(score: str | Column = "score") -> Column:
    """'promoter', 'passive' or 'detractor'; NULL for a NULL score."""
    s = _col(score)
    return (
        F.when(is_promoter(s), F.lit("promoter"))
        .when(is_detractor(s), F.lit("detractor"))
        .when(s.isNotNull(), F.lit("passive"))
    )


def in_range(score: str | Column = "score") -> Column:
    """True for scores on the 0-10 scale, False otherwise, NULL for NULL."""
    return _col(score).between(SCALE_MIN, SCALE_MAX)


def count_columns(score: str | Column = "score") -> list[Column]:
    """The three counts every NPS figure derives from, as one aggregate each."""
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_promoter(score)).alias("promoters"),
        F.count_if(is_detractor(score)).alias("detractors"),
    ]


def score_columns(
    total: str | Column = "total",
    promoters: str | Column = "promoters",
    detractors: str | Column = "detractors",
) -> list[Column]:
    """``positive``, ``negative`` (FLOAT percents) and ``nps`` (INT) from counts.

    The difference is taken in double precision from the counts and rounded
    half to even, so 12.5 becomes 12 and 66.67 becomes 67.
    """
    n = _col(total).cast("double")
    pos = F.lit(100.0) * _col(promoters) / n
    neg = F.lit(100.0) * _col(detractors) / n
    return [
        pos.cast("float").alias("positive"),
        neg.cast("float").alias("negative"),
        F.bround(pos - neg, 0).cast("int").alias("nps"),
    ]
