"""Figures of the text jobs against plain Python versions, on a small table set and on one with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from wharf.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, sf0001, odd_dir) -> str:
    return {"small": sf0001, "odd": odd_dir}[request.param]


@pytest.fixture(scope="module")
def texts(spark, tables) -> list[tuple[int, str]]:
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    return [(r["doc_id"], r["text"] or "") for r in rows]


def rows_of(df, *columns: str) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_quality_counts(spark, tables, texts):
    expected = []
    for doc_id, text in texts:
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + i for k, w in enumerate(windows) if often[w] > 1 for i in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(repeated), failed))
    got = queries.document_quality(spark, tables)
    assert rows_of(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == sorted(expected)
    assert got.where("base_failed AND kept").count() == 0


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}


def test_personal_data_by_patterns(spark, tables, texts):
    expected = []
    for doc_id, text in texts:
        spans = [(m.start(), order, kind, m.end()) for order, (kind, (pattern, valid)) in enumerate(PERSONAL.items())
                 for m in re.finditer(pattern, text) if valid(m[0])]
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        counts = Counter(kind for _, _, kind, _ in spans)
        expected.append((doc_id, *(counts[kind] for kind in PERSONAL), hashlib.sha256(listed.encode()).hexdigest()))
    got = queries.document_personal_data(spark, tables)
    assert rows_of(got, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == sorted(expected)


def test_shards_have_equal_bytes_and_whole_groups(spark, tables, texts):
    got = queries.document_shards(spark, tables).toPandas()
    expected = [(i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts]
    assert sorted(zip(got["doc_id"], got["size"], got["text_crc32"], strict=True)) == sorted(expected)
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in got.groupby("shard")["slot"])
    assert (got.groupby("text_crc32")["shard"].nunique() == 1).all()
    totals = got.groupby("shard")["size"].sum()
    assert len(totals) == 16 and totals.max() - totals.min() <= got.groupby("text_crc32")["size"].sum().max()


def test_word_scores_are_exact(spark, tables, texts):
    words = {k: [w.translate(CAPITALS) for w in WORD.findall(t)] + [None] for k, (_, t) in enumerate(texts)}
    held_out = {k: zlib.crc32(str(i).encode()) % 5 == 1 for k, (i, _) in enumerate(texts)}
    counts = Counter(w for k, of_text in words.items() if not held_out[k] for w in of_text)
    whole = sum(counts.values()) + 0.5 * (len(counts) + 1)
    expected = sorted((i, held_out[k], len(words[k]), sum(counts[w] > 0 for w in words[k]), sum(counts.values()),
                       math.fsum(math.log10((counts[w] + 0.5) / whole) for w in words[k])) for k, (i, _) in enumerate(texts))
    got = rows_of(queries.document_scores(spark, tables), "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score")
    assert [r[:5] for r in got] == [r[:5] for r in expected]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in expected], rel=1e-12, abs=1e-9)


def test_the_pipeline_drops_what_its_stages_reject(spark, tables, texts):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, tables)
        assert docs.columns == columns, name
        assert docs.select("doc_id").subtract(before.select("doc_id")).count() == 0
    packed = corpus_pipeline.run(spark, tables)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    good = {r["doc_id"] for r in queries.document_quality(spark, tables).where("kept").collect()}
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} <= good
