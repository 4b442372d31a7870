"""The text operators applied to whole tables, one function per job over a folder of raw tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm import (decontamination, licenses, main_text, near_duplicates, packing, personal_data, quality,
                       repeated_passages, sharding, suffix_tree)
from wharf.llm.saved import saved
from wharf.sources.tables import read_table

#: Tokenizer used for packing, a file in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "word_bpe_49k.json"


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents", ["doc_id", "text"])


def _longs(*names: str) -> list[Column]:
    return [F.col(name).cast("long") for name in names]


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and line counts of each document, and whether the quality rules keep it."""
    return quality.judge(_documents(spark, sf_dir)).select(
        "doc.doc_id", *_longs("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        "base_failed", "kept", *_longs("n_lines", "n_stop_words"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates of each document, named by its least id."""
    return near_duplicates.near_duplicates(_documents(spark, sf_dir)).select(F.col("id").alias("doc_id"), "class_id")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document that holds a benchmark item, with the item and the covered share of its words."""
    found = decontamination.with_leaks(_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def personal_data_model(spark: SparkSession) -> personal_data.Model:
    """The model fitted to the labelled lines that come with the library."""
    return personal_data.train(spark.createDataFrame([(line,) for line in personal_data.LABELLED], "line string"))


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document: counts and digest of the strict spans, and all spans as text."""
    found = personal_data.find_personal_data(_documents(spark, sf_dir), personal_data_model(spark))
    strict = F.filter("spans", lambda span: span["strict"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(strict, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(counted, personal_data.KINDS)
    return found.select("doc.doc_id", *counts, F.sha2(listed(strict).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents share, each with an earlier document that has it."""
    return repeated_passages.repeated_passages(_documents(spark, sf_dir)).select(
        F.col("id").alias("doc_id"), F.col("start").alias("start_word"), F.col("end").alias("end_word"),
        F.col("source_id").alias("source_doc_id"), F.col("source_start").alias("source_start_word"),
        F.col("source_end").alias("source_end_word"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents dealt into 16 shards of nearly equal bytes, equal texts together."""
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    docs = _documents(spark, sf_dir).select("doc_id", "text", crc)
    placed = sharding.shard_by_bytes(docs, n_shards=16, keep=("doc_id", "text_crc32"))
    return placed.select("doc.doc_id", "size", "doc.text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents as token pieces packed into sequences of 2048 tokens, with a checksum of their ids."""
    return packed(_documents(spark, sf_dir), tokenizer_dir)


def packed(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The packed pieces of ``docs``; the tokenizer's folder defaults to that in TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer_json = file.read()
    # Saved, so that a task runs one Python process: each keeps the ids of many words, and packing needs none of them.
    pieces = saved(packing.tokenize(docs, tokenizer_json).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces")
    return packing.pack(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of each document under models of four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    docs = _documents(spark, sf_dir)
    return suffix_tree.score(docs, docs.where(~held_out)).withColumn("doc_id", F.col("doc.doc_id")).select(
        "doc_id", held_out.alias("held_out"), *_longs("n_tokens", "n_known", "train_tokens"),
        F.col("word_score").alias("base_score"), "score")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in each document: places of exact phrases, and labels found with errors too."""
    places = F.transform("phrases", lambda p: p["word"])
    exact = F.transform("phrases", lambda p: p["label"])
    near = F.transform("notices", lambda n: n["label"])

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return licenses.scan_notices(_documents(spark, sf_dir)).select(
        "doc.doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        listed(exact).alias("base_labels"), listed(F.concat(exact, near)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.transform("notices", lambda n: n["likeness"])), F.lit(0.0))).alias("score"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each web page, without menus, adverts, comments and other surroundings."""
    pages = read_table(spark, sf_dir, "pages", ["page_id", "url", "html"])
    return main_text.with_main_text(pages).select(
        "doc.page_id", "doc.url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
