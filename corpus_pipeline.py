"""Prepare a corpus for training: filter, remove duplicates and benchmark texts, mask, and pack.

Each stage reads what the one before it wrote, so a lost job restarts at its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm import decontamination, near_duplicates, personal_data, quality, queries
from wharf.llm.saved import saved
from wharf.sources.tables import read_table

#: Rows that a Python process gets at a time. It holds several copies of their texts, and so does Spark outside its heap.
ROWS_AT_ONCE = 1000


def small_batches(spark: SparkSession) -> None:
    """From now on hand few rows at a time to Python, unless the session asks for fewer still."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    held = int(spark.conf.get(name))
    spark.conf.set(name, str(min(held, ROWS_AT_ONCE) if held > 0 else ROWS_AT_ONCE))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    small_batches(spark)
    return near_duplicates.keep_one(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    small_batches(spark)
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    small_batches(spark)
    masked = personal_data.mask_personal_data(docs, queries.personal_data_model(spark))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, packed into sequences of 2048 tokens."""
    small_batches(spark)
    return queries.packed(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark texts", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
