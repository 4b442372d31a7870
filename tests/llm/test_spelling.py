"""Spelling variants against comparing every word with every other one."""

from __future__ import annotations

import random

from wharf.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def by_all_pairs(counts: dict[str, int]) -> dict[str, tuple]:
    found = {}
    for word, n in counts.items():
        others = [(-counts[other], other) for other in counts if near(word, other)]
        best = min(others, default=None)
        found[word] = (n, len(others), *((best[1], -best[0]) if best and -best[0] >= 2 * n else (None, None)))
    roots = {}
    for word in counts:
        root = word
        while found[root][2]:
            root = found[root][2]
        roots[word] = root
    return {word: (*values, roots[word]) for word, values in found.items()}


def _variants(spark, counts) -> dict[str, tuple]:
    rows = spark.createDataFrame(list(counts), "word STRING, n BIGINT")
    got = spelling.spelling_variants(rows).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert len(got) == len({r.word for r in got})
    return {r.word: tuple(r)[1:] for r in got}


def test_variants_equal_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 60)
    monkeypatch.setattr(spelling, "BOX_WORDS", 8)
    rng = random.Random(3)
    counts = {}
    while len(counts) < 1500:
        word = "".join(rng.choice("aabcdeéñ") for _ in range(rng.randint(5, 7)))
        counts[word] = rng.choice([3, 3, 4, 5, 8, 20, 100])
    assert _variants(spark, counts.items()) == by_all_pairs(counts)


def test_ties_chains_and_letters_beyond_latin(spark):
    counts = {"house": 40, "houses": 19, "housess": 5, "hous": 99, "mouse": 40, "louse": 3, "aaaaaaaaaa": 9, "aaaaaaaaaaa": 3, "слова": 3, "слово": 9,
              "word" * 5000: 3, "word" * 5000 + "s": 6}
    expected = by_all_pairs({w: n for w, n in counts.items() if len(w) >= 5})
    assert expected["housess"][4] == "house" and expected["louse"][2] == "house"
    rows = [*counts.items(), ("rarely", 2), ("twice", 2), ("twice", 1), (None, 50), ("", 50)]
    assert _variants(spark, rows) == expected | {"twice": (3, 0, None, None, "twice")}


def test_empty_tables(spark):
    assert _variants(spark, []) == {}


def test_words_of_whole_texts_are_counted(spark):
    docs = spark.createDataFrame([("École ÉCOLE école-Été", 1), (None, 2), ("", 3), ("a1b " * 300_000, 4), ("a", 4)], "text STRING, n INT")
    got = spelling.count_words(docs).groupBy("word").sum("n").collect()
    assert {r.word: r[1] for r in got} == {"École": 2, "école": 1, "Été": 1, "a": 300_001, "b": 300_000}
