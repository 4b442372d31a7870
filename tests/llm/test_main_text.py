"""Main text of made-up pages: whole articles, odd markup, and pages unlike those of the training table."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wharf.llm.main_text import Tree, grow, main_text, text_blocks, train, with_main_text


@pytest.fixture(scope="module")
def tree() -> Tree:
    return train()


def _words(rng: random.Random, low: int, high: int) -> str:
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randint(10, 99)}" for _ in range(rng.randint(low, high)))


def test_an_article_is_kept_whole_and_the_rest_is_not(tree):
    page = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>if (a<b) x = "<p>No</p>";</script></head><body>
      <!-- <p>No</p> --><nav><a href='/'>No</a></nav><div class="ad top">No, not even these nine words of an advert.</div>
      <article><h1>A &amp; B</h1><p>One<br>two&nbsp;&eacute;&#x21;<b> <i>th</i>ree<p>x<p>5 < 6 &lt;p&gt;</p><form>No <select><option>No</select></form>
      <table><tr><td>left<td>right</table><svg/><p class="share">No</p><p title="a > b">end</p></article>
      <section id="comments"><article><p>No, this reader wrote a comment of some length and more.</p></article></section>
      <footer>No</footer></body></html>"""
    assert main_text([page], tree) == ["A & B\nOne two é! three\nx\n5 < 6 <p>\nleft\nright\nend"]


def test_pages_without_telling_elements(tree):
    rng = random.Random(5)
    right, total = 0, 0
    for _ in range(200):
        menu = "".join(f"<div><a href='/x'>{_words(rng, 1, 4)}</a></div>" for _ in range(rng.randint(2, 9)))
        small = "".join(f"<div>{_words(rng, 1, 5)}</div>" for _ in range(rng.randint(2, 5)))
        article = [_words(rng, 15, 150) for _ in range(rng.randint(3, 12))]
        page = menu + small + "".join(f"<div>{p}</div>" for p in article) + small + menu
        found = main_text([page], tree)[0].split("\n")
        total += len(text_blocks(page))
        right += len(text_blocks(page)) - len(set(found) ^ set(article))
    assert right / total > 0.95


def test_unclosed_and_misplaced_markup_is_no_text(tree):
    for page in ["<article><p>yes<script>no", "<article><p>yes<!-- no", "<article><p>yes<div class='no", "</p></div><article>yes</b></nav>",
                 "<article>" + "<div>" * 20_000 + "yes" + "</section>" * 20_000]:
        assert main_text([page], tree) == ["yes"]


def test_a_tree_finds_the_deciding_column():
    rows = np.random.default_rng(1).random((200, 4))
    tree = grow(rows, (rows[:, 2] > 0.4) & (rows[:, 0] < 0.7))
    fresh = np.random.default_rng(2).random((1000, 4))
    assert (tree.decide(fresh) == ((fresh[:, 2] > 0.4) & (fresh[:, 0] < 0.7))).mean() > 0.95
    assert not grow(rows[:0], np.zeros(0, dtype=bool)).decide(rows).any()


def test_odd_rows(spark):
    article = "<article><p>" + "long text " * 300_000 + "</article>"
    rows = [(1, None, "x"), (2, "", "x"), (3, "plain", None), (4, "<article>one</article>", "x"), (4, "<article>one</article>", "x"), (5, article, "x")]
    pages = spark.createDataFrame(rows, "page_id BIGINT, html STRING, main_text STRING")
    got = with_main_text(pages).select("doc.page_id", F.char_length("main_text").alias("n")).collect()
    assert sorted((r.page_id, r.n) for r in got if r.page_id != 3) == [(1, 0), (2, 0), (4, 3), (4, 3), (5, 2_999_999)]
    assert with_main_text(pages.limit(0)).count() == 0
