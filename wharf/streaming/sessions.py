"""Monthly active users maintained while session start records arrive as a stream.

Start records are joined to the fixed session table as they land (a
stream-static join), reduced to distinct ``(month, userid)`` pairs held in
the checkpointed state store, and counted per month. After each batch the
complete, small result is published as the report table.

No watermark is set: a record of any lateness still counts in
its own month, and the state grows with the number of distinct user-months
(a RocksDB state store suits that).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wharf.operators.sessions import period_column, period_label
from wharf.operators.loads import default_buckets, publish

TIME_LANDING_SCHEMA = "sessionid STRING, ts TIMESTAMP_NTZ"


def build_session_index(sessions: DataFrame, table: str, table_root: str, buckets: int | None = None) -> str:
    """Publish the distinct ``(sessionid, userid)`` pairs, bucketed by ``sessionid``.

    A stream joins each micro-batch with this index: the index is read
    bucket by bucket and only the micro-batch is shuffled, instead of the
    whole session table on every batch.
    """
    pairs = sessions.select("sessionid", "userid").where(F.col("sessionid").isNotNull()).distinct()
    return publish(pairs, table, table_root, buckets=(buckets or default_buckets(sessions.sparkSession), ["sessionid"]))


def start_mau_stream(
    spark: SparkSession,
    landing_dir: str,
    sessions: DataFrame,
    checkpoint_dir: str,
    table: str,
    table_root: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Count distinct users per month over all landed start records, then stop.

    ``sessions`` may be the raw session table or, better for large tables,
    the session index from ``build_session_index`` read with ``spark.table``.
    """
    reader = spark.readStream.schema(TIME_LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    times = reader.parquet(landing_dir).where(F.col("sessionid").isNotNull())
    users = sessions.select("sessionid", "userid").where(F.col("sessionid").isNotNull())
    pairs = times.join(users, "sessionid", "inner").select(period_column("month").alias("date"), "userid")
    counts = pairs.dropDuplicates(["date", "userid"]).groupBy("date").agg(F.count("userid").alias("user_count"))

    def each_batch(result: DataFrame, batch_id: int) -> None:
        publish(result.select(period_label("month"), "user_count"), table, table_root)

    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
