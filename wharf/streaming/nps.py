"""Survey responses arriving as a change stream of landed Parquet files.

``start_nps_upsert_stream`` applies each micro-batch to the warehouse table
with the batch upsert (newest ``created_at`` per id, batch rows winning
ties), which is idempotent, so a replayed batch leaves the table unchanged.
``start_nps_summary_stream`` keeps the three NPS counts as streaming state in
the checkpoint, so a restart resumes without counting any row twice, and
republishes the one-row summary after every batch. It counts landed rows, which
suits responses that land once and are never edited.
``start_nps_corrections_stream`` counts responses instead: it keeps the newest
version of each id, so an edit replaces the old answer and a replay changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wharf.functions.nps import count_columns, score_columns
from wharf.operators.loads import create_table, publish, upsert
from wharf.operators.partitions import create_partitioned_table, in_partitions, partition_values, upsert_partitions
from wharf.plans.replication import IDS_PER_RANGE, upsert_ranges, with_id_range

NPS_LANDING_SCHEMA = "id BIGINT, created_at TIMESTAMP_NTZ, score INT"


def read_nps_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(NPS_LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start_nps_upsert_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    table: str,
    table_root: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Upsert every landed, unprocessed batch of responses into ``table`` by id, then stop.

    An absent ``table`` is created empty with the response columns. A table partitioned by ranges
    of ids (``wharf.plans.replication.seed_ranges``) is rewritten only where a batch changes it,
    and one bucketed by ``id`` is merged without being shuffled.
    """
    create_table(spark, table, NPS_LANDING_SCHEMA, table_root)
    in_ranges = "id_range" in spark.table(table).columns

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if in_ranges:
            upsert_ranges(batch, table, table_root)
            return
        upsert(batch, table, table_root, ["id"], "created_at", [F.col("score").desc_nulls_last()])

    return (
        read_nps_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def start_nps_summary_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    table: str,
    table_root: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the one-row summary of all responses landed so far, then stop."""
    counts = read_nps_stream(spark, landing_dir, max_files_per_trigger).agg(*count_columns("score"))

    def each_batch(totals: DataFrame, batch_id: int) -> None:
        summary = totals.where(F.col("total") > 0).select(*score_columns())
        publish(summary, table, table_root)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


RESPONSES_DDL = f"{NPS_LANDING_SCHEMA}, from_production BOOLEAN, id_range BIGINT"
COUNTS_DDL = "id_range BIGINT, total BIGINT, promoters BIGINT, detractors BIGINT"


def _count_again(responses: DataFrame, counts: DataFrame, ranges: list[object]) -> DataFrame:
    """``counts`` with those of ``ranges`` taken anew from ``responses``."""
    counted = responses.where(in_partitions("id_range", ranges)).groupBy("id_range").agg(*count_columns("score"))
    others = counts.where(~F.coalesce(in_partitions("id_range", ranges), F.lit(False)))
    return others.unionByName(counted)


def start_nps_corrections_stream(
    spark: SparkSession,
    copies_dir: str,
    production_dir: str,
    checkpoint_dir: str,
    table: str,
    table_root: str,
    max_files_per_trigger: int | None = None,
    ids_per_range: int = IDS_PER_RANGE,
) -> StreamingQuery:
    """Keep the summary of all responses by their newest versions, then stop.

    Versions land in two folders: earlier copies, and rows of the production table, which win at an
    equal ``created_at`` (then the greater score does). Beside the summary ``table`` stand
    ``<table>_responses``, the newest version of each id partitioned by ranges of ids, and
    ``<table>_counts`` with the counts of each range. A batch rewrites the ranges in which it
    changes an answer, and the ranges it reaches are counted again rather than added up, so a batch
    that is repeated after a failure leaves the same figures. No summary is published before
    anything has landed. Ranges need one row of counts each, so the summary is cheap to redo.
    """
    responses, responses_root = f"{table}_responses", f"{table_root}_responses"
    counts, counts_root = f"{table}_counts", f"{table_root}_counts"
    create_partitioned_table(spark, responses, RESPONSES_DDL, "id_range", responses_root)
    create_table(spark, counts, COUNTS_DDL, counts_root)
    create_table(spark, table, "responses BIGINT, positive FLOAT, negative FLOAT, nps INT", table_root)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = with_id_range(batch, ids_per_range)
        reached = partition_values(batch, "id_range")
        if not reached:
            return
        upsert_partitions(batch, responses, responses_root, ["id"], ["created_at", "from_production", "score"], "id_range")
        publish(_count_again(spark.table(responses), spark.table(counts), reached), counts, counts_root)
        totals = spark.table(counts).agg(*[F.sum(c).alias(c) for c in ("total", "promoters", "detractors")])
        publish(totals.select(F.col("total").alias("responses"), *score_columns()), table, table_root)

    landed = read_nps_stream(spark, copies_dir, max_files_per_trigger).withColumn("from_production", F.lit(False)).unionByName(
        read_nps_stream(spark, production_dir, max_files_per_trigger).withColumn("from_production", F.lit(True)))
    return (
        landed.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
