"""The search for licence notices against plain searches of whole texts. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
import regex
from pyspark.sql import functions as F

from wharf.llm import licenses, queries


def labels(spark, texts: list[str | None]) -> list[list[str]]:
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k INT, text STRING")
    found = licenses.scan_notices(docs).select("doc.k", F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["label"]))).alias("l"))
    return [r["l"] for r in found.orderBy("k").collect()]


def test_real_notices_are_named_and_similar_words_are_not(spark):
    texts = {
        "BSD 3-clause license": ["bsd"], "ISC license": ["isc"], "# SPDX-License-Identifier: Apache-2.0": ["apache"],
        "// SPDX-License-Identifier:\tMIT": ["mit"], "the mint license": [], "mix license": [], "a basic license": [],
        "MIT" + " " * 60 + "Licence": ["mit"], "MIT\n" + "*" * 5000 + "\n License": ["mit"],
        "Permission is herby granted, free of charge, to any\n * person obtaining a copy": ["mit"],
        "GNU Lesser Generel Public License": ["gpl", "lgpl"], "Mozila Public License 2.0": ["mpl"],
        "license of the MIT": [], "MIT": [], "": [],
    }
    assert labels(spark, [*texts, None]) == [*texts.values(), []]


def test_notices_do_not_run_on_into_the_next_text(spark):
    assert labels(spark, ["under the MIT", "license", "general public", "license"]) == [[], [], [], []]


def test_spans_are_characters_of_the_text(spark):
    text = "äöü – (MIT)  --  Licence, ééé. Apache License"
    found = licenses.scan_notices(spark.createDataFrame([("x",), (text,)], "text STRING").coalesce(1)).collect()[1]
    assert [(n["label"], text[n["start"]:n["end"]]) for n in found["notices"]] == [
        ("mit", "MIT)  --  Licence"), ("apache", "Apache License")]


def test_seeds_lose_no_notice_that_a_search_of_the_whole_text_finds(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(600):
        words = []
        for _ in range(rng.randrange(4)):
            notice = list(rng.choice(licenses.NOTICES).text)
            for _ in range(rng.randrange(6)):
                at = rng.randrange(len(notice))
                notice[at:at + rng.randrange(2)] = rng.choice(["", "x", "e", " "])
            words += ["".join(notice), *rng.choices(["free", "license", "public", "mit", "software"], k=rng.randrange(9))]
        texts.append(" ".join(words))
    expected = []
    for text in texts:
        plain = " ".join(text.split())
        expected.append(sorted({n.label for n in licenses.NOTICES for m in regex.finditer(
            r"(?e)(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (n.text, n.errors), plain) if set(n.name.split()) <= set(m.group().split())}))
    assert labels(spark, texts) == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_phrases_equal_a_plain_search(spark, sf0001, odd_dir, folder):
    path = {"sf0.001": sf0001, "odd": odd_dir}[folder]
    got = sorted((r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"])
                 for r in queries.document_licenses(spark, path).collect())
    expected = []
    for row in spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "text").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or ""))
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in places]
        expected.append((row["doc_id"], len(words), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in places}))))
    assert got == sorted(expected)
