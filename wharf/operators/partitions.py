"""Upserts that rewrite only the partitions they change.

The table is partitioned by a column that a row's key decides: one of the keys, or a function of
them such as a range of ids. A key can then never move to another partition, so a merge needs to
read and write only the partitions that the batch reaches. New contents go to a new folder, and
each changed partition is pointed at its part of that folder once all of it is written. The stored
files of the other partitions are not touched, and a failed write changes nothing. Partitions
are switched one after the other; a reader in between can see some new and some old ones, so keep
to ``wharf.operators.loads.publish`` where a table must change all at once.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.latest import latest_per_key
from wharf.operators.loads import in_shape_of, table_exists
from wharf.storage import new_folder, new_version_dir, remove_folder

_STORED = "__stored"


def create_partitioned_table(spark: SparkSession, table: str, columns_ddl: str, partition: str, table_root: str) -> bool:
    """Create an empty table partitioned by ``partition`` if it is absent; True if created."""
    if table_exists(spark, table):
        return False
    spark.sql(f"CREATE TABLE {table} ({columns_ddl}) USING parquet PARTITIONED BY ({partition}) "
              f"LOCATION '{new_version_dir(table_root)}'")
    return True


def _literal(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, int) and not isinstance(value, bool):
        return str(value)
    raise TypeError(f"partition values must be dates or whole numbers, not {type(value).__name__}")


def partition_values(df: DataFrame, partition: str) -> list[object]:
    """The distinct values of the partition column in ``df``: as many as partitions it reaches."""
    return [row[0] for row in df.select(partition).distinct().collect()]


def in_partitions(partition: str, values: Sequence[object]) -> Column:
    """Rows of the given partitions, as a condition that prunes the others before they are read."""
    known = [v for v in values if v is not None]
    condition = F.col(partition).isin(known) if known else F.lit(False)
    return condition | F.col(partition).isNull() if None in values else condition


def replace_partitions(df: DataFrame, table: str, table_root: str, partition: str) -> list[object]:
    """Make ``df`` the whole content of the partitions that it has rows for; return their values.

    Large partitions are written as several files by several tasks, small ones as one file.
    """
    spark = df.sparkSession
    version = new_version_dir(table_root)
    df = in_shape_of(spark.table(table), df)
    df.hint("rebalance", partition).write.partitionBy(partition).parquet(version)
    values = partition_values(spark.read.schema(df.schema).parquet(version), partition)
    known = {row[0].split("=", 1)[1] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    added = []
    for value in values:
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
        spec = f"PARTITION ({partition} = {_literal(value)})"
        location = f"LOCATION '{version}/{partition}={folder}'"
        if folder in known:
            spark.sql(f"ALTER TABLE {table} {spec} SET {location}")
        else:
            added.append(f"{spec} {location}")
    if added:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")
    spark.sql(f"REFRESH TABLE {table}")
    return values


def newer_rows(
    batch: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    version: Sequence[str],
    tie_breaks: Sequence[str] = (),
    batch_wins_ties: bool = False,
) -> DataFrame:
    """The newest row of each key in ``batch``, where it is newer than the stored one or there is none.

    ``version`` columns are compared one after the other, NULL being the lowest value; rows of the
    batch that are equal in them are ranked by ``tie_breaks`` in the same way. With
    ``batch_wins_ties`` a row also replaces a stored one of equal version that differs from it.
    ``stored`` has one row per key.
    """
    newest = latest_per_key(batch, keys, [F.col(c).desc_nulls_last() for c in [*version, *tie_breaks]])
    compared = batch.columns if batch_wins_ties else version
    held = stored.select(*[F.col(k).alias(f"__{k}") for k in keys], F.struct(*compared).alias(_STORED))
    joined = newest.join(held, [newest[k].eqNullSafe(held[f"__{k}"]) for k in keys], "left")
    new, old = F.struct(*version), F.struct(*[F.col(_STORED)[c].alias(c) for c in version])
    if batch_wins_ties:
        wins = (new >= old) & ~F.struct(*compared).eqNullSafe(F.col(_STORED))
    else:
        wins = new > old
    return joined.where(F.col(_STORED).isNull() | wins).select(*batch.columns)


def upsert_partitions(
    batch: DataFrame,
    table: str,
    table_root: str,
    keys: Sequence[str],
    version: Sequence[str],
    partition: str,
    tie_breaks: Sequence[str] = (),
    batch_wins_ties: bool = False,
) -> list[object]:
    """Merge ``batch`` into ``table`` by key, greater ``version`` winning; return the partitions rewritten.

    ``table`` holds one row per key; see ``newer_rows`` for ties. A row that is not newer than the
    stored one changes nothing, so merging a batch again leaves every file as it is. The stored
    keys and versions of the partitions that the batch reaches are read first; only partitions in
    which a row is replaced or added are then read whole and rewritten.
    """
    spark = batch.sparkSession
    stored = spark.table(table)
    batch = in_shape_of(stored, batch)
    reached = partition_values(batch, partition)
    # Written once: the winning rows first tell which partitions change, and then become part of these.
    folder = new_folder(table_root, "changes")
    held = stored.where(in_partitions(partition, reached))
    newer_rows(batch, held, keys, version, tie_breaks, batch_wins_ties).write.parquet(folder)
    changes = spark.read.schema(batch.schema).parquet(folder)
    changed = partition_values(changes, partition)
    if changed:
        new_keys = changes.select(*[F.col(k).alias(f"__{k}") for k in keys])
        kept = stored.where(in_partitions(partition, changed))
        kept = kept.join(new_keys, [kept[k].eqNullSafe(new_keys[f"__{k}"]) for k in keys], "left_anti")
        replace_partitions(kept.unionByName(changes), table, table_root, partition)
    remove_folder(spark, folder)
    return changed
