"""Text operators on small made-up rows: plain cases, and NULL, empty, short, long and repeated texts."""

from __future__ import annotations

import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wharf.llm import (archives, bins, decontamination, licenses, near_duplicates, packing, personal_data, quality,
                       queries, repeated_passages, sharding, suffix_tree)
from wharf.storage import new_run_dir

WORDS = [a + b for a in "bdfglmnprst" for b in ("a", "en", "io", "un", "ar", "os", "ith", "el")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    """Rows with NULL ids and texts, repeats, a very long text, and columns named like the operators' own."""
    rows = [(1, None), (2, ""), (3, "one"), (None, prose(1, 60)), (5, prose(2, 60)), (5, prose(2, 60)),
            (7, prose(3, 30_000)), (8, "to " * 300), (9, " \n\t ")]
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame([(i, t, 0, "x", "y") for i, t in rows],
                          "doc_id BIGINT, text STRING, row INT, words STRING, kept STRING").coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def test_filters_keep_their_columns_and_take_odd_rows(spark, odd_docs):
    benchmark = spark.createDataFrame([(1, prose(2, 40)), (2, None), (3, "one")], "item_id BIGINT, text STRING")
    model = personal_data.train(spark.createDataFrame([(x,) for x in personal_data.LABELLED], "line STRING"))
    for result, n in [(quality.keep_good(odd_docs, rules=()), 4), (near_duplicates.keep_one(odd_docs), 6),
                      (decontamination.drop_leaks(odd_docs, benchmark), 7),
                      (personal_data.mask_personal_data(odd_docs, model), 9)]:
        assert result.columns == odd_docs.columns
        assert result.count() == n


def test_operators_take_empty_tables(spark, odd_docs, tmp_path):
    odd_docs.limit(0).write.parquet(str(tmp_path / "none"))
    none = spark.read.parquet(str(tmp_path / "none"))
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.repeated_passages(none).count() == 0
    assert sharding.shard_by_bytes(none).count() == 0
    assert suffix_tree.score(none, none).count() == 0
    assert licenses.scan_notices(none).count() == 0


def test_near_duplicates_join_copies_with_small_changes_only(spark, tmp_path):
    text = prose(5, 200)
    changed = text.split()
    changed[100] = "changed"
    docs = [(1, text), (2, " ".join(changed)), (3, text.upper()), (4, prose(6, 200)), (5, "a b"), (6, "a b"), (7, "a c")]
    spark.createDataFrame(docs, "doc_id BIGINT, text STRING").write.parquet(str(tmp_path / "docs"))
    found = near_duplicates.near_duplicates(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert {r["id"]: r["class_id"] for r in found} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7}


def test_the_right_rows_are_dropped_when_files_are_split_anew(spark, tmp_path):
    docs = [(k, prose(100 + k // 2 if k < 6 else 100 + k, 60 + k // 2)) for k in range(24)]
    spark.createDataFrame(docs, "doc_id BIGINT, text STRING").repartition(12, "doc_id").write.parquet(str(tmp_path / "docs"))
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, "1000")
        kept = near_duplicates.keep_one(spark.read.parquet(str(tmp_path / "docs")))
        spark.conf.set(setting, "100000000")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4, *range(6, 24)]
    finally:
        spark.conf.set(setting, before)
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    shingles = rng.integers(1, 1 << 62, 300).astype(np.uint64)
    a, b = rng.integers(1, 6, 300).astype(float), rng.integers(1, 6, 300).astype(float)
    equal = []
    for k in range(40):
        keys = shingles * np.uint64(2 * k + 1)
        s = near_duplicates.signatures(np.tile(keys, 2), np.repeat([0, 1], 300), np.concatenate([a, b]), 2)
        equal.append((s[0] == s[1]).mean())
    assert np.mean(equal) == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.03)


def test_reordered_benchmark_passages_are_found(spark):
    item = prose(7, 40).split()
    moved = " ".join(["before", *item[20:], "between", *item[:20]])
    docs = spark.createDataFrame([(1, moved), (2, " ".join(item[:8])), (3, prose(8, 90))], "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame([(4, " ".join(item))], "item_id BIGINT, text STRING")
    found = decontamination.with_leaks(docs, benchmark).select("doc.doc_id", F.explode("leaks").alias("l")).collect()
    assert [(r["doc_id"], r["l"]["item_id"], r["l"]["coverage"], r["l"]["n_tiles"]) for r in found] == [(1, 4, 1.0, 2)]


def test_the_longest_match_comes_first_in_very_long_texts(spark):
    item = prose(14, 15).split()
    text = " ".join([*item[4:11], prose(15, 60_000), *item])
    docs = spark.createDataFrame([(1, text)], "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame([(4, " ".join(item))], "item_id BIGINT, text STRING")
    found = decontamination.with_leaks(docs, benchmark).select(F.explode("leaks").alias("l")).collect()
    assert [(r["l"]["item_id"], r["l"]["coverage"], r["l"]["n_tiles"]) for r in found] == [(4, 1.0, 1)]


def test_repeated_passages_have_their_places(spark, tmp_path):
    passage = prose(9, 70)
    docs = [(1, f"{prose(10, 30)} {passage}"), (2, f"{prose(11, 90)} {passage} {prose(12, 20)}"), (3, prose(13, 200))]
    spark.createDataFrame(docs, "doc_id BIGINT, text STRING").coalesce(1).write.parquet(str(tmp_path / "docs"))
    found = repeated_passages.repeated_passages(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert {frozenset([(r["id"], r["start"], r["end"]), (r["source_id"], r["source_start"], r["source_end"])])
            for r in found} == {frozenset([(1, 30, 100), (2, 90, 160)])}


def test_passages_are_found_behind_partial_quotes(spark, tmp_path):
    docs = []
    for k in range(0, 120, 3):
        passage = prose(1000 + k, 50)
        quote = " ".join(passage.split()[:45])
        docs += [(k, f"{quote} {prose(2000 + k, 40)}"), (k + 1, f"{prose(3000 + k, 40)} {passage}"), (k + 2, f"{passage} {prose(4000 + k, 40)}")]
    spark.createDataFrame(docs, "doc_id BIGINT, text STRING").coalesce(1).write.parquet(str(tmp_path / "docs"))
    found = repeated_passages.repeated_passages(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert {(r["source_id"], r["id"]) for r in found} >= {(k + 1, k + 2) for k in range(0, 120, 3)}


def test_passages_with_a_changed_word_are_found(spark, tmp_path):
    docs = []
    for k in range(0, 1000, 2):
        passage = prose(5000 + k, 50).split()
        changed = [*passage[:5 + k % 40], "changed", *passage[6 + k % 40:]]
        docs += [(k, f"{prose(7000 + k, 40)} {' '.join(passage)} {prose(9000 + k, 40)}"),
                 (k + 1, f"{prose(11000 + k, 40)} {' '.join(changed)} {prose(13000 + k, 40)}")]
    spark.createDataFrame(docs, "doc_id BIGINT, text STRING").coalesce(1).write.parquet(str(tmp_path / "docs"))
    found = repeated_passages.repeated_passages(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert len({r["id"] // 2 for r in found if r["id"] // 2 == r["source_id"] // 2}) >= 495


@pytest.mark.parametrize("quoted", [0, 45])
def test_passages_with_a_change_anywhere_are_found_behind_partial_quotes(spark, tmp_path, quoted):
    docs = []
    for k in range(0, 900, 3):
        passage = prose(15_000 + k, 50).split()
        changed = [*passage[:k // 3 % 50], "changed", *passage[k // 3 % 50 + 1:]]
        docs += [(k, f"{prose(17_000 + k, 40)} {' '.join(passage[:quoted])} {prose(19_000 + k, 40)}"),
                 (k + 1, f"{prose(21_000 + k, 40)} {' '.join(passage)} {prose(23_000 + k, 40)}"),
                 (k + 2, f"{prose(25_000 + k, 40)} {' '.join(changed)} {prose(27_000 + k, 40)}")]
    spark.createDataFrame(docs, "doc_id BIGINT, text STRING").coalesce(1).write.parquet(str(tmp_path / "docs"))
    found = repeated_passages.repeated_passages(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert len({r["id"] for r in found if r["id"] % 3 == 2 and r["source_id"] == r["id"] - 1}) >= 270


def test_passages_are_found_between_texts_that_only_quote_them(spark, tmp_path):
    docs = []
    for k in range(0, 400, 4):
        passage = prose(40_000 + k, 50).split()
        changed = [*passage[:k // 4 % 50], "changed", *passage[k // 4 % 50 + 1:]]
        parts = [passage[:45], passage, changed, passage[:45]]
        docs += [(k + i, f"{prose(50_000 + k + i, 40)} {' '.join(part)} {prose(60_000 + k + i, 40)}") for i, part in enumerate(parts)]
    spark.createDataFrame(docs, "doc_id BIGINT, text STRING").coalesce(1).write.parquet(str(tmp_path / "docs"))
    found = repeated_passages.repeated_passages(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert len({r["id"] for r in found if r["id"] % 4 == 2 and r["source_id"] == r["id"] - 1}) >= 90


def test_short_texts_have_their_places_in_long_ones(spark, tmp_path):
    long = prose(31, 9000).split()
    docs = [(1, " ".join(long[4000:4080])), (2, " ".join(long)), (3, f"{prose(32, 30)} {' '.join(long[8900:])}")]
    spark.createDataFrame(docs, "doc_id BIGINT, text STRING").coalesce(1).write.parquet(str(tmp_path / "docs"))
    found = repeated_passages.repeated_passages(spark.read.parquet(str(tmp_path / "docs"))).collect()
    assert {tuple(r) for r in found} == {(2, 4000, 4080, 1, 0, 80), (3, 30, 130, 2, 8900, 9000)}


def test_only_the_result_is_left_behind(spark, odd_docs):
    folder = new_run_dir(spark, "x").rsplit("/", 1)[0].removeprefix("file:")
    os.makedirs(folder, exist_ok=True)
    before = set(os.listdir(folder))
    repeated_passages.repeated_passages(odd_docs).count()
    assert [name.split("-")[0] for name in set(os.listdir(folder)) - before] == ["passages"]


def test_passages_hand_few_rows_at_a_time_to_python(spark, odd_docs, monkeypatch):
    name, save, held = "spark.sql.execution.arrow.maxRecordsPerBatch", repeated_passages.saved, []
    before = spark.conf.get(name)
    monkeypatch.setattr(repeated_passages, "saved", lambda df, label: held.append(int(spark.conf.get(name))) or save(df, label))
    repeated_passages.repeated_passages(odd_docs)
    assert held and 0 < max(held) <= 1000 and spark.conf.get(name) == before


def test_passages_remove_what_they_shuffled_and_looked_up(spark, odd_docs, monkeypatch):
    name, save, held = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", repeated_passages.saved, []
    before = spark.conf.get(name)

    def watched(df, label):
        table = save(df, label)
        folder = new_run_dir(spark, "x").rsplit("/", 1)[0].removeprefix("file:")
        held.append((label, spark.conf.get(name), {n.split("-")[0] for n in os.listdir(folder)} if label == "passage-runs" else set()))
        return table

    monkeypatch.setattr(repeated_passages, "saved", watched)
    repeated_passages.repeated_passages(odd_docs)
    assert {removed for _, removed, _ in held} == {"true"} and spark.conf.get(name) == before
    assert not {"passage_halves", "passage_gaps"} & next(names for label, _, names in held if label == "passage-runs")


def test_passages_without_a_word_are_looked_up_once():
    """A text of one repeated word is the same whichever word is left out."""
    words = pa.array([[7] * 60], pa.list_(pa.int32()))
    places = pa.array([[start * 64 + 12 for start in range(11)]], pa.list_(pa.int32()))
    rows = next(repeated_passages._runs(iter([(words, places)]))).to_pylist()[0]
    assert sorted((r["first"], r["last"]) for r in rows) == sorted({
        (first, last) for s in range(11) for first, last in ((s, s + 49), (s + 1, s + 49), (s, s + 48))})


def test_joined_ranges_hold_the_same_shingles():
    ranges = [(0, 60), (56, 120), (117, 180), (10, 50), (300, 360), (300, 355)]
    listed = pa.array([[{"start": s, "end": e} for s, e in ranges]])
    joined = [(r["start"], r["end"]) for r in next(repeated_passages._joined(iter([listed]))).to_pylist()[0]]
    assert joined == [(0, 120), (117, 180), (300, 360)]


def test_passages_are_found_when_files_are_split_anew(spark, tmp_path, monkeypatch):
    docs = [(k, f"{prose(200 + k, 20)} {prose(300 + k // 2, 80)}") for k in range(24)]
    spark.createDataFrame(docs, "doc_id BIGINT, text STRING").repartition(12, "doc_id").write.parquet(str(tmp_path / "docs"))
    setting, save = "spark.sql.files.maxPartitionBytes", repeated_passages.saved
    before = spark.conf.get(setting)

    def saved_then_split_anew(df, label):
        table = save(df, label)
        spark.conf.set(setting, "100000000")
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        return table

    monkeypatch.setattr(repeated_passages, "saved", saved_then_split_anew)
    try:
        spark.conf.set(setting, "1000")
        found = repeated_passages.repeated_passages(spark.read.parquet(str(tmp_path / "docs"))).collect()
    finally:
        spark.conf.set(setting, before)
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert {frozenset([r["id"], r["source_id"]]) for r in found} == {frozenset([k, k + 1]) for k in range(0, 24, 2)}


def test_archives_become_warc_records_with_revisits(spark, tmp_path):
    page, small = "<p>" + "x" * 1500, "<p>small"
    records = [("http://a.example/1", page), ("http://a.example/ 2", page), ("http://a.example/3", small),
               ("http://a.example/4", small), ("http://a.example/5", "")]
    about = "1 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n"
    arc = f"filedesc://x.arc 0.0.0.0 20200101000000 text/plain {len(about)}\n{about}\n"
    for k, (url, payload) in enumerate(records):
        body = f"HTTP/1.0 200 OK\r\nX: {k}\r\n\r\n{payload}"
        arc += f"{url} 192.0.2.1 2020010100000{k} text/html {len(body)}\n{body}\n"
    assert [r[1] for r in archives.arc_records(io.BytesIO(arc.encode()))] == [url for url, _ in records]
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "x.arc").write_bytes(arc.encode())
    archives.write_warc(archives.convert(archives.read_arc(spark, str(tmp_path / "arc"))), str(tmp_path / "warc"))
    got = {r["fields"]["WARC-Target-URI"][-1]: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {k: r["fields"]["WARC-Type"] for k, r in got.items()} == {
        "1": "revisit", "2": "response", "3": "response", "4": "response", "5": "response"}
    assert bytes(got["2"]["payload"]).decode() == page and not got["1"]["payload"]
    assert got["1"]["fields"]["WARC-Refers-To"] == got["2"]["fields"]["WARC-Record-ID"]


def test_packing_bounds_hold_and_bins_never_overflow():
    sizes = np.random.default_rng(2).integers(1, 2049, 3000)
    bin_of, room = bins.best_fit_decreasing(sizes, 2048)
    assert (np.bincount(bin_of, sizes) + room == 2048).all() and (room >= 0).all()
    assert sizes.sum() / 2048 <= bins.fewest_bins(sizes, 2048) <= len(room)
    assert bins.fewest_bins(np.array([1100] * 7), 2048) == 7


def test_pieces_are_packed_once_each_and_without_gaps(spark):
    pieces = spark.createDataFrame([(k, k % 700 + 1) for k in range(5000)], "k BIGINT, length BIGINT")
    packed = packing.pack(pieces, 2048).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(packed["k"]) == list(range(5000))
    ends = packed.groupby("sequence_id")["length"].cumsum()
    assert (ends - packed["length"] == packed["offset"]).all() and ends.max() <= 2048
    assert packed["sequence_id"].nunique() <= packed["length"].sum() / 2048 + 2


def test_misspelt_notices_are_found_and_other_words_not(spark):
    docs = spark.createDataFrame([("under the MIT--Licence",), ("GNU Generel Public License",), ("mit Licht",), (None,)], "text STRING")
    found = licenses.scan_notices(docs).select(F.transform("notices", lambda n: n["label"]).alias("l")).collect()
    assert [r["l"] for r in found] == [["mit"], ["gpl"], [], []]


def test_the_model_finds_numbers_that_strict_patterns_miss(spark):
    model = personal_data.train(spark.createDataFrame([(x,) for x in personal_data.LABELLED], "line STRING"))
    docs = spark.createDataFrame([("call (646) 555-0155 or ask a@b.example.org",), ("in 1999 it cost 12.50",)], "text STRING")
    found = personal_data.find_personal_data(docs, model).collect()
    assert [[(s["kind"], s["strict"]) for s in r["spans"]] for r in found] == [[("phone", False), ("email", True)], []]


def test_the_tree_keeps_all_contexts_that_differ(spark):
    # Five-byte contexts, each with a byte of its own after it that the last four don't tell.
    first, others = F.expr("97 + id % 16"), F.expr("(id div 16) + 1633771873")
    counts = spark.range(160_000).select(F.lit(1).alias("kind"), (
        F.shiftleft(first.cast("long"), 40) + F.shiftleft(others.cast("long"), 8) + first).alias("key"), F.lit(20).cast("long").alias("n"))
    assert len(suffix_tree.grow(counts).contexts) > 160_000


def test_likely_texts_score_higher(spark):
    training = spark.createDataFrame([(k, prose(k, 100)) for k in range(100)], "doc_id BIGINT, text STRING")
    docs = spark.createDataFrame([(1, prose(900, 50)), (2, " ".join(w[::-1] for w in prose(900, 50).split()))], "doc_id BIGINT, text STRING")
    scores = {r["doc"]["doc_id"]: r["score"] for r in suffix_tree.score(docs, training).collect()}
    assert scores[1] > scores[2] + 20


def test_token_ids_equal_those_of_the_tokenizer(spark):
    import os

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        json_text = file.read()
    tokenizer = Tokenizer.from_str(json_text)
    texts = [None, "", "Plain words, twice: plain words.", "l'eau  «x».. I'll 12,5 é x\ty_z", "́a b\x1ec \x1e", "ÉCOLE ﬁn ǅ ß ²³ ½ 漢字かな", "a" * 3000,
             prose(31, 3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    pieces = packing.tokenize(docs, json_text, capacity=64).orderBy("doc_id", "piece").collect()
    for k, text in enumerate(texts):
        ids = [i for p in pieces if p.doc_id == k for i in np.frombuffer(p.ids, "<u4").tolist()]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [(p.start, p.length) for p in pieces if p.doc_id == k] == [(s, min(64, len(ids) - s)) for s in range(0, len(ids), 64)]


def test_frequent_words_stay_known_when_others_are_forgotten(monkeypatch):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE), encoding="utf-8") as file:
        json_text = file.read()
    tokenizer, word_ids = Tokenizer.from_str(json_text), packing._WordIds(json_text)
    monkeypatch.setattr(packing, "WORDS_KEPT", 200)
    tokenized = []
    monkeypatch.setattr(word_ids, "_tokenized", lambda words, f=word_ids._tokenized: tokenized.extend(words) or f(words))
    for k in range(30):
        texts = [f"Common words, H\u0331 and common (WORDS)! {' '.join(f'rare{chr(97 + k)}{a}{b}.' for a in 'abcdefgh' for b in 'abcdefgh')}", None, ""]
        assert list(word_ids.of(pa.array(texts))) == [
            np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert len(word_ids.words) < 300 and tokenized.count("common") == tokenized.count("words") == 1


def test_classes_equal_comparing_all_pairs(spark, tmp_path):
    rng = random.Random(8)
    texts = []
    for group in range(12):
        base = prose(300 + group, rng.randint(40, 120)).split()
        for _ in range(4):
            changed = list(base)
            for _ in range(rng.randint(0, 2)):
                changed[rng.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed[:len(changed) - rng.choice([0, 0, 3, 30])]))

    def bag(text):
        words = text.split()
        return {(*words[k:k + 5], sum(words[j:j + 5] == words[k:k + 5] for j in range(k))) for k in range(len(words) - 4)}

    bags, label = [bag(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(bags):
            label[i] = min(label[j] for j, b in enumerate(bags) if len(a & b) >= 0.8 * len(a | b))
    spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").write.parquet(str(tmp_path / "docs"))
    got = {r["id"]: r["class_id"] for r in near_duplicates.near_duplicates(spark.read.parquet(str(tmp_path / "docs"))).collect()}
    assert all(label[k] == label[c] for k, c in got.items())  # nothing is joined that isn't alike
    assert sum(got[k] == label[k] for k in got) >= 0.95 * len(texts)


def test_quality_measures_are_taken_once(spark, odd_docs):
    plan = quality.keep_good(odd_docs)._jdf.queryExecution().executedPlan().toString()
    judged = quality.judge(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("split(") <= judged.count("split(")
    assert "Python" not in plan


def test_only_shingles_of_wanted_texts_are_shuffled(spark):
    shingles = spark.range(20_000).select(F.col("id").alias("node"), F.array(F.col("id").cast("int")).alias("shingles"))
    wanted = shingles.where("node % 100 = 7").select("node")
    kept = near_duplicates._marked(shingles, wanted)
    assert kept.join(wanted, "node").count() == 200 and kept.count() < 250
    assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()


def test_packing_runs_apart_from_tokenising(spark, monkeypatch):
    """Both keep memory in Python, which a task would need twice at the same time."""
    plans = []
    pack = packing.pack
    monkeypatch.setattr(packing, "pack", lambda pieces: plans.append(pieces._jdf.queryExecution().executedPlan().toString()) or pack(pieces))
    docs = spark.createDataFrame([(1, "a few words"), (2, None)], "doc_id long, text string")
    assert sorted((r["doc_id"], r["piece"]) for r in queries.packed(docs).collect()) == [(1, 0), (2, 0)]
    assert len(plans) == 1 and "MapInArrow" not in plans[0]
