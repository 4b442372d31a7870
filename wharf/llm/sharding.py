"""Deal documents into a fixed number of shards of nearly equal bytes, equal texts together.

Best-fit decreasing in two levels, so that no task sees more than its part. Groups of equal texts
are first packed into bundles, each a small part of a shard, in parallel; groups of that size and
more stay alone. The bundles, a bounded number, are then packed into the shards under the least
capacity that serves.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.llm.bins import best_fit_decreasing, even_bins
from wharf.llm.saved import saved

#: Bundles that make up one shard.
BUNDLES_PER_SHARD = 256
#: Groups packed into bundles at a time in one task.
GROUPS_AT_ONCE = 200_000
#: Rows numbered together within a shard.
ROWS_PER_CELL = 100_000


def _bundled(groups: DataFrame, capacity: int) -> DataFrame:
    """``key, weight`` rows with the ``bundle`` each is packed into."""

    def pack(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32
        held: list[pd.DataFrame] = []

        def packed(rows: pd.DataFrame) -> pd.DataFrame:
            nonlocal first
            bin_of, room = best_fit_decreasing(rows["weight"].to_numpy(), capacity)
            rows["bundle"] = first + bin_of
            first += len(room)
            return rows

        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= GROUPS_AT_ONCE:
                yield packed(pd.concat(held, ignore_index=True))
                held = []
        if held:
            yield packed(pd.concat(held, ignore_index=True))

    return groups.mapInPandas(pack, "key binary, weight long, bundle long")


def shard_by_bytes(docs: DataFrame, n_shards: int = 16, text: str = "text",
                   keep: tuple[str, ...] = ("*",)) -> DataFrame:
    """Each row of ``docs`` as struct ``doc`` of its columns ``keep``, with its ``size``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus 1. Rows with equal texts share a shard, NULL and empty
    texts counting as equal; so a shard may exceed the even share only where one such group does.
    ``slot`` numbers a shard's rows from 0 without gaps, in no particular order; repeated rows get a
    slot each. An empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    # A group's key is a digest: equal texts always meet in it.
    rows = docs.select(F.struct(*keep).alias("doc"), F.unhex(F.sha1(body.cast("binary"))).alias("key"),
                       (F.octet_length(body) + F.lit(1).cast("long")).alias("size"))
    return _placed(rows, n_shards)


def _placed(rows: DataFrame, n_shards: int) -> DataFrame:
    spark = rows.sparkSession
    groups = saved(rows.groupBy("key").agg(F.sum("size").alias("weight")), "shard-groups")
    total, = groups.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()
    capacity = max(1, -(-total // (n_shards * BUNDLES_PER_SHARD)))
    bundles = saved(_bundled(groups, capacity), "shard-bundles")
    # At most about two bundles for each one that a shard needs, and one for each task.
    sizes = bundles.groupBy("bundle").agg(F.sum("weight").alias("weight")).orderBy("bundle").toArrow().to_pandas()
    shard_of = spark.createDataFrame(
        pd.DataFrame({"bundle": sizes["bundle"].astype(np.int64),
                      "shard": even_bins(sizes["weight"].to_numpy(dtype=np.int64), n_shards)}),
        "bundle long, shard int")
    placed = saved(rows.join(bundles.join(shard_of, "bundle").select("key", "shard"), "key")
                   .select("doc", "size", "shard", F.monotonically_increasing_id().alias("row")), "shard-rows")

    # Rows are numbered in small cells, each starting where the cells before it in its shard end.
    cell = F.shiftright("row", 33).alias("task"), F.floor(F.pmod("row", F.lit(1 << 33)) / ROWS_PER_CELL).alias("part")
    placed = placed.select("*", *cell)
    before = Window.partitionBy("shard").orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "task", "part").count().select(
        "shard", "task", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "task", "part").orderBy("row")
    return placed.withColumn("place", F.row_number().over(within) - 1).join(starts, ["shard", "task", "part"]).select(
        "doc", "size", "shard", (F.col("start") + F.col("place")).alias("slot"))
