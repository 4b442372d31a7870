"""Loading production survey responses into the warehouse ``nps`` table.

The production table is ``nps_source``; the warehouse copy as earlier loads
left it is ``nps_loaded``. Each job starts its target from ``nps_loaded`` in
a workspace, runs one load strategy, and returns the published table.

The daily upsert and the backfill load into a table partitioned by ranges of
ids and rewrite only the ranges they change.

Strategies: append (loading twice duplicates rows), full refresh (the
target becomes the batch), latest-wins upsert by ``id`` with ``created_at``
as the version (a batch row beats a target row at an equal version, then
the greater score wins, NULL last), and a backfill of a day range as one
upsert. Replication jobs pass the batch through a CSV stage first, as an
extract from a production database lands in object storage before the
warehouse loads it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.functions.dates import on_days
from wharf.functions.nps import count_columns, score_columns
from wharf.operators.loads import (
    append,
    clone_table,
    full_refresh,
    non_empty,
    publish,
    table_from_query as replace_from_query,
    upsert,
)
from wharf.operators.nps import NPS_COLUMNS, newest_version
from wharf.operators.partitions import create_partitioned_table, replace_partitions, upsert_partitions
from wharf.plans.workspace import Workspace, workspace_for
from wharf.sources.stage import read_stage, replace_stage
from wharf.sources.tables import read_table

NPS_SCHEMA = "id BIGINT, created_at TIMESTAMP_NTZ, score INT"
#: Ids in one partition of a table that is loaded day by day: some 100 MB of responses.
IDS_PER_RANGE = 10_000_000
DEFAULT_LOAD_TIME = _dt.datetime(2022, 1, 1)
BATCH_FIRST_DAY, BATCH_LAST_DAY = "2021-10-01", "2021-10-07"


def _tie_breaks():
    return [F.col("score").desc_nulls_last()]


def production_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The production survey table ``nps_source``."""
    return read_table(spark, tables_dir, "nps_source", list(NPS_COLUMNS))


def warehouse_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse copy ``nps_loaded`` as earlier loads left it."""
    return read_table(spark, tables_dir, "nps_loaded", list(NPS_COLUMNS))


def seed_target(
    spark: SparkSession, tables_dir: str, ws: Workspace, name: str = "nps", buckets: int | None = None
) -> str:
    """Publish ``nps_loaded`` as the target's first version; return the table name.

    With ``buckets`` the target is laid out for repeated upserts: bucketed by
    ``id`` and holding each id's newest row, which is the row any upsert
    would keep of the copy's repeats.
    """
    table = ws.table(name)
    if buckets:
        publish(newest_version(warehouse_copy(spark, tables_dir)), table, ws.table_root(name), buckets=(buckets, ["id"]))
    else:
        publish(warehouse_copy(spark, tables_dir), table, ws.table_root(name))
    return table


def with_id_range(responses: DataFrame, ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """Responses with the range that their id lies in.

    Ids grow with time, so the new and the lately edited responses of a load lie in few ranges,
    and an edit never moves a response to another one, as a partition by day would.
    """
    return responses.withColumn("id_range", F.floor(F.col("id") / F.lit(ids_per_range)))


def seed_ranges(
    spark: SparkSession, tables_dir: str, ws: Workspace, name: str = "nps", ids_per_range: int = IDS_PER_RANGE
) -> str:
    """Publish the newest row of each id in ``nps_loaded``, partitioned by id range; return the table name."""
    table, root = ws.table(name), ws.table_root(name)
    create_partitioned_table(spark, table, f"{NPS_SCHEMA}, id_range BIGINT", "id_range", root)
    replace_partitions(with_id_range(newest_version(warehouse_copy(spark, tables_dir)), ids_per_range), table, root, "id_range")
    return table


def upsert_ranges(batch: DataFrame, table: str, table_root: str, ids_per_range: int = IDS_PER_RANGE) -> list[object]:
    """Upsert responses by id into a table partitioned by id range; return the ranges rewritten."""
    return upsert_partitions(with_id_range(batch, ids_per_range), table, table_root, ["id"], ["created_at"], "id_range",
                             tie_breaks=["score"], batch_wins_ties=True)


def through_stage(df: DataFrame, ws: Workspace, schema: str = NPS_SCHEMA) -> DataFrame:
    """Export ``df`` to the cleared CSV stage and read it back by position into ``schema``.

    The result reads the stage, so load it before the next export.
    """
    folder = replace_stage(df, ws.folder("stage"))
    return read_stage(df.sparkSession, folder, schema)


def csv_stage_roundtrip(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Production responses after a trip through a CSV stage: the same bag of rows."""
    ws = workspace_for(spark, "csv_stage_roundtrip", workspace)
    return through_stage(production_responses(spark, tables_dir), ws)


CSV_STAGE_ROUNDTRIP_SQL = "SELECT id, created_at, score FROM nps_source"


def _weekly_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return production_responses(spark, tables_dir).where(on_days("created_at", BATCH_FIRST_DAY, BATCH_LAST_DAY))


_WEEKLY_BATCH_SQL = f"""
SELECT id, created_at, score FROM nps_source
WHERE created_at >= TIMESTAMP '{BATCH_FIRST_DAY} 00:00:00' AND created_at < TIMESTAMP '2021-10-08 00:00:00'
"""


def load_append(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The target after appending the first October week of responses twice."""
    ws = workspace_for(spark, "load_append", workspace)
    table = seed_target(spark, tables_dir, ws)
    for _ in range(2):
        append(_weekly_batch(spark, tables_dir), table)
    return spark.table(table)


LOAD_APPEND_SQL = f"""
SELECT id, created_at, score FROM nps_loaded
UNION ALL {_WEEKLY_BATCH_SQL}
UNION ALL {_WEEKLY_BATCH_SQL}
"""


def load_full_refresh(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The target after loading the first October week by full refresh twice."""
    ws = workspace_for(spark, "load_full_refresh", workspace)
    table = seed_target(spark, tables_dir, ws)
    for _ in range(2):
        full_refresh(_weekly_batch(spark, tables_dir), table, ws.table_root("nps"))
    return spark.table(table)


LOAD_FULL_REFRESH_SQL = _WEEKLY_BATCH_SQL


def _upsert_sql(batch_sql: str) -> str:
    return f"""
SELECT id, created_at, score FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, from_batch DESC, score DESC NULLS LAST) AS rn
  FROM (SELECT id, created_at, score, 0 AS from_batch FROM nps_loaded
        UNION ALL SELECT id, created_at, score, 1 AS from_batch FROM ({batch_sql})))
WHERE rn = 1
"""


def load_upsert(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The target after upserting every production row by id, newest ``created_at`` winning."""
    ws = workspace_for(spark, "load_upsert", workspace)
    table = seed_target(spark, tables_dir, ws)
    upsert(production_responses(spark, tables_dir), table, ws.table_root("nps"), ["id"], "created_at", _tie_breaks())
    return spark.table(table)


LOAD_UPSERT_SQL = _upsert_sql("SELECT id, created_at, score FROM nps_source")


def nps_replicate_append(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Export all production rows to a CSV stage, read them back and append them to the target."""
    ws = workspace_for(spark, "nps_replicate_append", workspace)
    table = seed_target(spark, tables_dir, ws)
    append(through_stage(production_responses(spark, tables_dir), ws), table)
    return spark.table(table)


NPS_REPLICATE_APPEND_SQL = """
SELECT id, created_at, score FROM nps_loaded UNION ALL SELECT id, created_at, score FROM nps_source
"""


def nps_replicate_refresh(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Replace the target with a full copy of production, passed through a fresh CSV stage."""
    ws = workspace_for(spark, "nps_replicate_refresh", workspace)
    table = seed_target(spark, tables_dir, ws)
    full_refresh(through_stage(production_responses(spark, tables_dir), ws), table, ws.table_root("nps"))
    return spark.table(table)


NPS_REPLICATE_REFRESH_SQL = "SELECT id, created_at, score FROM nps_source"


def nps_replicate_day_upsert(
    spark: SparkSession,
    tables_dir: str,
    day: str | _dt.date = "2021-10-15",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Extract production rows of one day, stage them, and upsert them into the target by id."""
    ws = workspace_for(spark, "nps_replicate_day_upsert", workspace)
    table = seed_ranges(spark, tables_dir, ws)
    batch = through_stage(production_responses(spark, tables_dir).where(on_days("created_at", day)), ws)
    upsert_ranges(batch, table, ws.table_root("nps"))
    return spark.table(table).select(*NPS_COLUMNS)


NPS_REPLICATE_DAY_UPSERT_SQL = _upsert_sql(
    "SELECT * FROM nps_source WHERE created_at >= TIMESTAMP '2021-10-15 00:00:00' "
    "AND created_at < TIMESTAMP '2021-10-16 00:00:00'"
)


def nps_backfill_range(
    spark: SparkSession,
    tables_dir: str,
    first: str | _dt.date = "2021-10-01",
    last: str | _dt.date = "2021-12-31",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Upsert production rows of days ``first`` to ``last`` in one load, as the daily job would."""
    ws = workspace_for(spark, "nps_backfill_range", workspace)
    table = seed_ranges(spark, tables_dir, ws)
    batch = through_stage(production_responses(spark, tables_dir).where(on_days("created_at", first, last)), ws)
    upsert_ranges(batch, table, ws.table_root("nps"))
    return spark.table(table).select(*NPS_COLUMNS)


NPS_BACKFILL_RANGE_SQL = _upsert_sql(
    "SELECT * FROM nps_source WHERE created_at >= TIMESTAMP '2021-10-01 00:00:00' "
    "AND created_at < TIMESTAMP '2022-01-01 00:00:00'"
)


SNAPSHOT_QUERY = "SELECT id, created_at, score FROM {nps} WHERE created_at >= CAST(:start AS TIMESTAMP_NTZ)"


def table_from_query(
    spark: SparkSession,
    tables_dir: str,
    start: _dt.datetime = _dt.datetime(2021, 9, 1),
    workspace: Workspace | None = None,
) -> DataFrame:
    """Rebuild a table from a parameterised query over the warehouse copy; run twice."""
    ws = workspace_for(spark, "table_from_query", workspace)
    loaded = warehouse_copy(spark, tables_dir)
    for _ in range(2):
        replace_from_query(spark, SNAPSHOT_QUERY, ws.table("temp_nps"), ws.table_root("temp_nps"),
                           args={"start": start.isoformat(sep=" ")}, nps=loaded)
    return spark.table(ws.table("temp_nps"))


TABLE_FROM_QUERY_SQL = """
SELECT id, created_at, score FROM nps_loaded WHERE created_at >= TIMESTAMP '2021-09-01 00:00:00'
"""


def table_clone(
    spark: SparkSession,
    tables_dir: str,
    load_time: _dt.datetime = DEFAULT_LOAD_TIME,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Clone the warehouse copy into a staging table with a ``loaded_at`` column filled by its default."""
    ws = workspace_for(spark, "table_clone", workspace)
    source = seed_target(spark, tables_dir, ws, "nps")
    default = f"TIMESTAMP_NTZ'{load_time.isoformat(sep=' ')}'"
    clone_table(spark, source, ws.table("temp_nps"), f"loaded_at TIMESTAMP_NTZ DEFAULT {default}")
    return spark.table(ws.table("temp_nps"))


TABLE_CLONE_SQL = """
SELECT id, created_at, score, TIMESTAMP '2022-01-01 00:00:00' AS loaded_at FROM nps_loaded
"""


def nps_summary_publish(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Rebuild the one-row ``nps_summary`` from a snapshot of the warehouse copy.

    The snapshot is a table of its own, so the summary reads a stable input;
    an empty snapshot is refused and the previous summary stays.
    """
    ws = workspace_for(spark, "nps_summary_publish", workspace)
    source = seed_target(spark, tables_dir, ws, "nps")
    snapshot = ws.table("temp_nps")
    replace_from_query(
        spark, f"SELECT id, created_at, score FROM {source}", snapshot, ws.table_root("temp_nps"), checks=[non_empty()]
    )
    summary = spark.table(snapshot).agg(*count_columns("score")).select(*score_columns())
    publish(summary, ws.table("nps_summary"), ws.table_root("nps_summary"), checks=[non_empty()])
    return spark.table(ws.table("nps_summary"))


NPS_SUMMARY_PUBLISH_SQL = """
SELECT CAST(100.0 * COUNT(CASE WHEN score >= 9 THEN 1 END) / COUNT(*) AS FLOAT) AS positive,
       CAST(100.0 * COUNT(CASE WHEN score <= 6 THEN 1 END) / COUNT(*) AS FLOAT) AS negative,
       CAST(round_even(100.0 * COUNT(CASE WHEN score >= 9 THEN 1 END) / COUNT(*) - 100.0 * COUNT(CASE WHEN score <= 6 THEN 1 END) / COUNT(*), 0) AS INT) AS nps
FROM nps_loaded
"""
