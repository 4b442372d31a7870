"""Forecast payloads arriving as a stream of landed Parquet files.

Both jobs read the landing folder with a declared schema and a checkpoint,
so a restart reads only files it has not processed. Each micro-batch is
applied with ``foreachBatch``. The keyed table is partitioned by forecast date
and rewritten only on the dates a batch changes; the snapshot, which is as small
as the current forecasts, is published whole. Versions come from the payload itself (``fetched_at``, then
``payload_id``), never from the clock, so a replayed, repeated or late batch
cannot replace newer data and the result does not depend on how arrivals
were cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wharf.operators.forecast import (
    FORECAST_COLUMNS,
    SKIP_DAYS,
    flatten_days,
    latest_payload_per_location,
    parse_payloads,
    rejected,
    usable,
)
from wharf.operators.loads import create_table, publish, read_published
from wharf.operators.partitions import create_partitioned_table, upsert_partitions

PAYLOAD_LANDING_SCHEMA = (
    "payload_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP_NTZ, arrived_at TIMESTAMP_NTZ, body STRING"
)
# Stream targets: the loaded columns, created_at being the payload's fetch time, plus its landing id.
STREAM_TARGET_DDL = (
    "location_id BIGINT, date DATE, temp DOUBLE, min_temp DOUBLE, max_temp DOUBLE, "
    "created_at TIMESTAMP_NTZ, payload_id BIGINT"
)
TARGET_COLUMNS = (*FORECAST_COLUMNS, "created_at", "payload_id")


def read_payload_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAYLOAD_LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _quarantine(parsed: DataFrame, quarantine_dir: str, batch_id: int) -> None:
    # A replayed batch writes its rejects to the same folder again, whole even if the first try broke off.
    rejected(parsed).write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")


def _days_with_version(valid: DataFrame) -> DataFrame:
    return flatten_days(valid, SKIP_DAYS).select(
        *FORECAST_COLUMNS, F.col("fetched_at").alias("created_at"), "payload_id"
    )


def upsert_batch(valid: DataFrame, table: str, table_root: str) -> None:
    """Fold one batch of usable payloads into the keyed table: newest payload per location and date."""
    upsert_partitions(_days_with_version(valid), table, table_root, ["location_id", "date"], ["created_at", "payload_id"], "date")


def refresh_batch(valid: DataFrame, table: str, table_root: str) -> None:
    """Keep, per location, only the days of the newest usable payload seen so far.

    If that payload has no day to load, one row without a date stands for it, so that older
    payloads stay out; ``current_forecast`` leaves such rows out.
    """
    spark = valid.sparkSession
    newest_payloads = latest_payload_per_location(valid)
    without_days = newest_payloads.where(F.size("daily") <= SKIP_DAYS).select(
        "location_id", *[F.lit(None).alias(c) for c in FORECAST_COLUMNS if c != "location_id"],
        F.col("fetched_at").alias("created_at"), "payload_id")
    new_days = _days_with_version(newest_payloads).unionByName(without_days)
    old_days = spark.table(table).select(*TARGET_COLUMNS)
    newest = Window.partitionBy("location_id").orderBy(F.col("created_at").desc(), F.col("payload_id").desc())
    ranked = old_days.unionByName(new_days).withColumn("__rank", F.dense_rank().over(newest))
    # A replayed batch brings rows equal to the current ones; keep one copy of each.
    kept = ranked.where(F.col("__rank") == 1).drop("__rank").dropDuplicates(["location_id", "date", "payload_id"])
    publish(kept.select(*TARGET_COLUMNS), table, table_root)


def current_forecast(spark: SparkSession, table: str) -> DataFrame:
    """The forecast days in a table that the refresh stream keeps."""
    return read_published(spark, table).where(F.col("date").isNotNull())


def _start(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    quarantine_dir: str,
    table: str,
    table_root: str,
    apply,
    max_files_per_trigger: int | None,
) -> StreamingQuery:

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is parsed once and reused by the quarantine and the merge.
        parsed = parse_payloads(batch, keep_rejected_body=True).persist()
        try:
            _quarantine(parsed, quarantine_dir, batch_id)
            apply(usable(parsed), table, table_root)
        finally:
            parsed.unpersist()

    return (
        read_payload_stream(spark, landing_dir, max_files_per_trigger)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def start_forecast_upsert_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    quarantine_dir: str,
    table: str,
    table_root: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process all landed, unprocessed payload files into the keyed forecast table, then stop.

    An absent table is created, partitioned by ``date``.
    """
    create_partitioned_table(spark, table, STREAM_TARGET_DDL, "date", table_root)
    return _start(
        spark, landing_dir, checkpoint_dir, quarantine_dir, table, table_root, upsert_batch, max_files_per_trigger
    )


def start_forecast_refresh_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    quarantine_dir: str,
    table: str,
    table_root: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process landed, unprocessed payload files into the newest-forecast snapshot, then stop."""
    create_table(spark, table, STREAM_TARGET_DDL, table_root)
    return _start(
        spark, landing_dir, checkpoint_dir, quarantine_dir, table, table_root, refresh_batch, max_files_per_trigger
    )
