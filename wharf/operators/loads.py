"""Load strategies and the guarded publish step.

A target table is an external Parquet table in the session catalog whose
location is one *version folder*. Rebuilding loads (full refresh, upsert,
backfill, table from query) write a whole new version folder, check it, and
only then point the table at it with ``ALTER TABLE ... SET LOCATION``.
Readers therefore see the old rows or the new rows, never a partial write,
and a failed write or check leaves the table as it was. Version folders are
never removed by these functions; retention is the operator's choice.

Appends add files to the current version folder, since an append is meant
to cost only the batch, not a rewrite of the table.

Upsert targets may be *bucketed* by their key and hold one row per key.
Then an upsert reads the target bucket by bucket and joins it with the
batch (reduced to its newest row per key and shuffled into the same
buckets), so the target, the large side, is never shuffled; only the batch
is. Unbucketed targets are merged with a union and a top-1 per key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.operators.latest import latest_per_key
from wharf.storage import new_version_dir, unique_name

_FROM_BATCH = "__from_batch"


class CheckFailed(RuntimeError):
    """A rebuilt table failed a check; the published table is unchanged."""


class EmptyInput(CheckFailed):
    """A rebuild was refused because its input has no rows."""


@dataclass(frozen=True)
class Check:
    """A named condition on a whole table, as an aggregate that is true when it holds."""

    name: str
    holds: Column


NON_EMPTY = "table has rows"


def non_empty() -> Check:
    return Check(NON_EMPTY, F.count(F.lit(1)) > 0)


def max_chars(column: str, limit: int) -> Check:
    """Every value of ``column`` has at most ``limit`` characters (not bytes)."""
    return Check(f"{column} at most {limit} characters", F.coalesce(F.max(F.char_length(column)), F.lit(0)) <= limit)


def run_checks(df: DataFrame, checks: Sequence[Check]) -> None:
    """Evaluate all checks in one aggregate pass; raise on the first that fails."""
    if not checks:
        return
    row = df.agg(*[c.holds.alias(f"c{i}") for i, c in enumerate(checks)]).first()
    failed = [c.name for i, c in enumerate(checks) if not row[f"c{i}"]]
    if NON_EMPTY in failed:
        raise EmptyInput("refusing to publish an empty table")
    if failed:
        raise CheckFailed("check failed: " + "; ".join(failed))


def require_rows(df: DataFrame) -> int:
    """Count a snapshot's rows; raise ``EmptyInput`` when there are none."""
    n = df.count()
    if n == 0:
        raise EmptyInput("refusing to rebuild from an empty input")
    return n


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_table(
    spark: SparkSession,
    table: str,
    columns_ddl: str,
    table_root: str,
) -> bool:
    """Create a typed, empty target under ``table_root`` if it is absent; True if created.

    ``columns_ddl`` is a column list such as ``"name VARCHAR(32), gender VARCHAR(8)"``
    and may carry ``DEFAULT`` clauses.
    """
    if table_exists(spark, table):
        return False
    location = new_version_dir(table_root)
    spark.sql(f"CREATE TABLE {table} ({columns_ddl}) USING parquet LOCATION '{location}'")
    return True


def default_buckets(spark: SparkSession) -> int:
    """Buckets of a new table that is merged into: as many as the session's shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_spec(spark: SparkSession, table: str) -> tuple[int, list[str]] | None:
    """``(number of buckets, bucket columns)`` of a bucketed table, else None."""
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if "Num Buckets" not in info:
        return None
    columns = [c.strip().strip("`") for c in info["Bucket Columns"].strip("[]").split(",") if c.strip()]
    return int(info["Num Buckets"]), columns


def _database_of(spark: SparkSession, table: str) -> str:
    return table.rsplit(".", 1)[0] if "." in table else spark.catalog.currentDatabase()


def _write_version(df: DataFrame, table: str, version: str, buckets: tuple[int, list[str]] | None) -> None:
    if buckets is None:
        df.write.parquet(version)
        return
    # Bucketed files are written through a scratch catalog entry pointing at the
    # new version folder; dropping that external entry leaves the files in place.
    spark = df.sparkSession
    scratch = f"{_database_of(spark, table)}.{unique_name('staging').replace('-', '_').lower()}"
    df.write.format("parquet").bucketBy(buckets[0], *buckets[1]).option("path", version).saveAsTable(scratch)
    spark.sql(f"DROP TABLE {scratch}")


def in_shape_of(table: DataFrame, df: DataFrame) -> DataFrame:
    """``df`` with the columns of ``table``, matched by name, in its order and types."""
    missing, extra = sorted(set(table.columns) - set(df.columns)), sorted(set(df.columns) - set(table.columns))
    if missing or extra:
        raise CheckFailed(f"the new rows lack columns {missing} and bring unknown columns {extra}")
    return df.select(*[F.col(f"`{field.name}`").cast(field.dataType) for field in table.schema.fields])


def publish(
    df: DataFrame,
    table: str,
    table_root: str,
    checks: Sequence[Check] = (),
    buckets: tuple[int, Sequence[str]] | None = None,
) -> str:
    """Write ``df`` as a new version of ``table``, check it, then switch readers to it.

    Returns the new version folder. On a failed write or check the table
    keeps its previous location and rows, and the error is raised. An
    existing table keeps its own columns and layout, and rows with other
    columns are refused; ``buckets`` (count, columns) lays
    out a table created by this call.
    """
    spark = df.sparkSession
    exists = table_exists(spark, table)
    if exists:
        df = in_shape_of(spark.table(table), df)
    spec = bucket_spec(spark, table) if exists else (
        (int(buckets[0]), list(buckets[1])) if buckets is not None else None
    )
    version = new_version_dir(table_root)
    if spec is not None and not exists:
        # One file per bucket; merges into an existing bucketed table are already aligned.
        df = df.repartition(spec[0], *spec[1])
    _write_version(df, table, version, spec)
    written = spark.read.schema(df.schema).parquet(version)
    run_checks(written, checks)
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {table}")
    elif spec is not None:
        keys = ", ".join(f"`{c}`" for c in spec[1])
        spark.sql(
            f"CREATE TABLE {table} ({schema_ddl(df.schema)}) USING parquet "
            f"CLUSTERED BY ({keys}) INTO {spec[0]} BUCKETS LOCATION '{version}'"
        )
    else:
        spark.catalog.createTable(table, path=version, source="parquet", schema=df.schema)
    return version


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """Read ``table``'s current version, even if another session has just switched it."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def append(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table``, matching columns by name; loading twice duplicates rows."""
    spark = df.sparkSession
    columns = spark.table(table).columns
    df.select(*columns).write.insertInto(table)


def full_refresh(df: DataFrame, table: str, table_root: str, checks: Sequence[Check] = ()) -> str:
    """Replace ``table``'s rows with ``df``; repeating the load gives the same table."""
    return publish(df, table, table_root, checks)


def merge_latest(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version: str,
    tie_breaks: Sequence[Column] = (),
) -> DataFrame:
    """Newest row per key across ``target`` and ``batch`` (a bag union of both).

    Rows rank by ``version`` descending with NULL lowest, then batch rows
    before target rows at an equal version, then ``tie_breaks``. Keys only
    in the target keep their newest target row. Merging the same batch again
    gives the same rows.
    """
    columns = target.columns
    both = target.select(*columns, F.lit(False).alias(_FROM_BATCH)).unionByName(
        batch.select(*columns, F.lit(True).alias(_FROM_BATCH))
    )
    order = [F.col(version).desc_nulls_last(), F.col(_FROM_BATCH).desc(), *tie_breaks]
    return latest_per_key(both, keys, order).drop(_FROM_BATCH)


def merge_into_unique(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    version: str,
    tie_breaks: Sequence[Column] = (),
    partitions: int | None = None,
) -> DataFrame:
    """``merge_latest`` for a target that holds one row per key, as a full outer join.

    The batch is first reduced to its newest row per key (a partial top-1
    before its shuffle, so a hot key moves as one row per partition), then
    moved into ``partitions`` hash partitions of the key (the target's bucket
    count), so a target bucketed by the key joins without being shuffled.
    Per key the batch row wins unless the target row has a strictly newer
    version (NULL lowest).
    """
    columns = target.columns
    values = [c for c in columns if c not in keys]
    newest = latest_per_key(batch.select(*columns), keys, [F.col(version).desc_nulls_last(), *tie_breaks])
    if partitions:
        newest = newest.repartition(partitions, *keys)
    b = newest.select(*keys, *[F.col(c).alias(f"__b_{c}") for c in values], F.lit(True).alias("__b"))
    t = target.select(*columns, F.lit(True).alias("__t"))
    joined = t.join(b, list(keys), "full_outer")
    bv, tv = F.col(f"__b_{version}"), F.col(version)
    newer_or_equal = (bv.isNotNull() & (tv.isNull() | (bv >= tv))) | (bv.isNull() & tv.isNull())
    take_batch = F.col("__b").isNotNull() & (F.col("__t").isNull() | newer_or_equal)
    return joined.select(
        *[
            c if c in keys else F.when(take_batch, F.col(f"__b_{c}")).otherwise(F.col(c)).alias(c)
            for c in columns
        ]
    )


def upsert(
    batch: DataFrame,
    table: str,
    table_root: str,
    keys: Sequence[str],
    version: str,
    tie_breaks: Sequence[Column] = (),
    checks: Sequence[Check] = (),
) -> str:
    """Merge ``batch`` into ``table`` by key, newest version winning, and publish the result.

    A target bucketed by ``keys`` is merged with ``merge_into_unique`` and
    stays bucketed; any other target with ``merge_latest``.
    """
    spark = batch.sparkSession
    target = spark.table(table)
    spec = bucket_spec(spark, table)
    if spec is not None and sorted(spec[1]) == sorted(keys):
        # A join matches no NULL keys, so the few rows with one are merged apart.
        keyed = reduce(and_, [F.col(key).isNotNull() for key in keys])
        keyless = merge_latest(target.where(~keyed), batch.where(~keyed), keys, version, tie_breaks)
        # Appended rows may repeat a key; within its bucket the newest is found without a shuffle.
        target = latest_per_key(target.where(keyed), keys, [F.col(version).desc_nulls_last(), *tie_breaks])
        merged = merge_into_unique(target, batch.where(keyed), keys, version, tie_breaks, spec[0]).unionByName(keyless)
    else:
        merged = merge_latest(target, batch, keys, version, tie_breaks)
    return publish(merged, table, table_root, checks)


def table_from_query(
    spark: SparkSession,
    query: str,
    table: str,
    table_root: str,
    args: dict[str, object] | None = None,
    checks: Sequence[Check] = (),
    **inputs: DataFrame,
) -> str:
    """Replace ``table`` with the result of ``query``; parameters are bound as ``:name`` markers.

    The query can read ``inputs`` by their names in braces, as in ``SELECT * FROM {rows}``.

    A result with other columns or types than the table's is first published beside it under a
    passing name, so the table is dropped only when its successor stands.
    """
    result = spark.sql(query, args=args or {}, **inputs)
    if not table_exists(spark, table) or [(f.name, f.dataType) for f in spark.table(table).schema] == [
            (f.name, f.dataType) for f in result.schema]:
        return publish(result, table, table_root, checks)
    successor = f"{_database_of(spark, table)}.{unique_name('successor').replace('-', '_').lower()}"
    version = publish(result, successor, table_root, checks)
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"ALTER TABLE {successor} RENAME TO {table}")
    return version


def clone_table(
    spark: SparkSession,
    source: str,
    clone: str,
    extra_columns_ddl: str | None = None,
) -> None:
    """Create ``clone`` with ``source``'s columns, types and defaults, then copy its rows.

    ``extra_columns_ddl`` adds columns (for example a load time with a
    ``DEFAULT``) that the copied rows fill from their defaults.
    """
    spark.sql(f"CREATE TABLE {clone} LIKE {source} USING parquet")
    if extra_columns_ddl:
        spark.sql(f"ALTER TABLE {clone} ADD COLUMNS ({extra_columns_ddl})")
    source_columns = ", ".join(f"`{c}`" for c in spark.table(source).columns)
    spark.sql(f"INSERT INTO {clone} ({source_columns}) SELECT {source_columns} FROM {source}")


def schema_ddl(schema: T.StructType) -> str:
    """Column list DDL of a schema, for ``CREATE TABLE``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
