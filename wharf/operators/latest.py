"""Newest row per key: a top-1 per group.

Written as ``row_number() = 1`` over a window, which Spark plans as a
partial per-partition top-1 (``WindowGroupLimit``) before the shuffle on the
key, then a final one after it. A hot key therefore reaches the shuffle as
at most one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def newest_first(version: str) -> Column:
    """Order for 'newest wins': greatest version first, NULL versions last."""
    return F.col(version).desc_nulls_last()


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per distinct key: the first row under ``order``.

    ``order`` must rank rows so that any rows left tied are identical in
    every column; then the result does not depend on row order or
    partitioning. NULL keys form one group, as ``GROUP BY`` does.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)
