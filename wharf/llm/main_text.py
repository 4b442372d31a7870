"""The main text of web pages: the article, without what stands around it.

A page is read as a flat row of text blocks. Each block is described by its number of words and its
link density, by the same of the blocks before and after it, and by the kind of element around it. A
decision tree, grown on a small labelled table, tells which blocks belong to the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.batches import slices

_ATTRIBUTES = r"""(?:[^>"']|"[^"]*"|'[^']*')*+"""
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
       |<(?P<raw>script|style|title|textarea|iframe|noframes|xmp)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)
       |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>
       |<[/!?a-z][^>]*(?:>|\Z)""", re.VERBOSE | re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)

#: Elements that end a text block where they begin and end. All others, and line breaks, stand inside blocks.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr
    ul""".split())
#: Elements whose content is not read, as it is a control or a stand-in.
HIDDEN = frozenset("button canvas datalist math noscript object select svg template".split())
#: A new one of these ends the one that is still open.
_ENDED_BY_NEXT = frozenset("p li dt dd tr td th".split())
_WITHOUT_CONTENT = frozenset(["hr"])
HEADINGS = frozenset(f"h{k}" for k in range(1, 7))

#: Elements that stand around an article, and words that name such places in classes and ids.
OUTSIDE = frozenset("aside dialog footer form menu nav search".split())
OUTSIDE_NAMES = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent
    contentinfo cookie cookies disqus footer gdpr login menu nav navbar navigation newsletter notice outbrain pager pagination popup
    promo promoted recommended related reply replies search share sharing sidebar signup social sponsor sponsored subscribe
    subscription taboola teaser toolbar widget""".split())
#: Elements and names that an article is put in.
INSIDE = frozenset(["article", "main"])
INSIDE_NAMES = frozenset("article articlebody entry main post story".split())

_FEATURES = ("words", "links", "words_before", "links_before", "words_after", "links_after", "place", "heading")


@dataclass
class _Block:
    """A piece of text, how many of its words are links, and where it stands: -1 outside, 1 in an article."""

    place: int
    heading: bool
    text: list[str] = field(default_factory=list)
    linked: int = 0


def _place(tag: str, attributes: str, around: int) -> int:
    names = {name for match in _NAMES.finditer(attributes) for name in re.split(r"[^a-z]+", match[1].lower())} if attributes else set()
    if around < 0 or tag in OUTSIDE or (tag == "header" and not around) or (tag not in ("html", "body") and names & OUTSIDE_NAMES):
        return -1
    return 1 if around or tag in INSIDE or names & INSIDE_NAMES else 0


def text_blocks(page: str) -> list[_Block]:
    """The text blocks of a page in order, with character references decoded and white space as single spaces."""
    blocks, current = [], _Block(0, False)
    stack, still_open = [("", 0, False)], Counter()  # tag, place, whether hidden
    in_link, at = False, 0

    def read(start: int, end: int) -> None:
        if start < end and not stack[-1][2]:
            piece = page[start:end]
            current.text.append(piece)
            if in_link:
                current.linked += len(piece.split())

    def close(tag: str) -> None:
        while still_open[tag]:
            last = stack.pop()[0]
            still_open[last] -= 1
            if last == tag:
                return

    for markup in _MARKUP.finditer(page):
        read(at, markup.start())
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag == "a":
            in_link = not markup["end"] and "href" in markup["attributes"].lower()
        elif tag == "br":
            current.text.append(" ")
        elif tag in HIDDEN or tag in BLOCKS:
            if markup["end"]:
                close(tag)
            elif not markup["attributes"].endswith("/") and tag not in _WITHOUT_CONTENT:
                if tag in BLOCKS and stack[-1][0] in _ENDED_BY_NEXT and stack[-1][0] in (tag, "p"):
                    close(stack[-1][0])
                _, place, hidden = stack[-1]
                stack.append((tag, _place(tag, markup["attributes"], place), hidden or tag in HIDDEN))
                still_open[tag] += 1
            if tag in BLOCKS:
                blocks.append(current)
                current = _Block(stack[-1][1], stack[-1][0] in HEADINGS)
    read(at, len(page))
    found = []
    for block in [*blocks, current]:
        words = html.unescape("".join(block.text)).split()
        if words:
            block.text = words
            found.append(block)
    return found


def features(blocks: list[_Block]) -> np.ndarray:
    """One row per block of a page: see ``_FEATURES``. Beyond the page's ends there are no words."""
    own = np.array([(len(b.text), min(1.0, b.linked / len(b.text))) for b in blocks]).reshape(-1, 2)
    none = np.zeros((1, 2))
    around = [np.concatenate([none, own])[:-1], np.concatenate([own, none])[1:]]
    where = np.array([(b.place, b.heading) for b in blocks], dtype=float).reshape(-1, 2)
    return np.concatenate([own, *around, where], axis=1)


@dataclass(frozen=True)
class Tree:
    """A decision: a column and its bound with the trees for values up to it and above, or an answer."""

    answer: bool
    column: int = -1
    bound: float = 0.0
    low: Tree | None = None
    high: Tree | None = None

    def decide(self, rows: np.ndarray) -> np.ndarray:
        if self.low is None or self.high is None:
            return np.full(len(rows), self.answer)
        low = rows[:, self.column] <= self.bound
        result = np.empty(len(rows), dtype=bool)
        result[low], result[~low] = self.low.decide(rows[low]), self.high.decide(rows[~low])
        return result


def _impurity(main: np.ndarray) -> np.ndarray:
    """The Gini impurity of the first k rows, times k, for each k from 1 on."""
    n = np.arange(1, len(main) + 1)
    yes = np.cumsum(main)
    return 2 * yes * (n - yes) / n


def grow(rows: np.ndarray, main: np.ndarray, depth: int = 5, least: int = 3) -> Tree:
    """A tree that splits where the halves are purest; of equal splits, the first column's lowest bound.

    A split leaves at least ``least`` rows on each side.
    """
    answer = bool(2 * main.sum() > len(main))
    best = (float(_impurity(main)[-1]) - 1e-9 if len(main) else 0.0, -1, 0.0)
    for column in range(rows.shape[1]) if depth else ():
        order = np.argsort(rows[:, column], kind="stable")
        values, sorted_main = rows[order, column], main[order]
        mixed = _impurity(sorted_main)[:-1] + _impurity(sorted_main[::-1])[::-1][1:]
        mixed[values[1:] == values[:-1]] = np.inf
        mixed[:least - 1] = mixed[len(mixed) - least + 1:] = np.inf
        if len(mixed) and mixed.min() < best[0]:
            k = int(mixed.argmin())
            best = (float(mixed[k]), column, float(values[k] + values[k + 1]) / 2)
    _, column, bound = best
    if column < 0:
        return Tree(answer)
    low = rows[:, column] <= bound
    return Tree(answer, column, bound, grow(rows[low], main[low], depth - 1, least),
                grow(rows[~low], main[~low], depth - 1, least))


#: Labelled pages, made up for training. A block begins with + if it belongs to the article and with -
#: if it doesn't; {n} stands for n words.
LABELLED = (
    """<header><a href="/">-{2}</a></header><nav><ul><li><a href="/a">-{1}</a><li><a href="/b">-{2}</a></ul></nav>
       <article><h1>+{6}</h1><p>+{40}<p>+{3}<p>+{90}<blockquote>+{12}</blockquote><p>+{1}<ul><li>+{4}<li>+{9}</ul></article>
       <aside><h3>-{2}</h3><p>-{30}</aside><footer>-{8}</footer>""",
    """<div class="menu"><a href="/a">-{1}</a> <a href="/b">{1}</a></div><div class="cookie-notice">-{25}</div><main><h1>+{4}</h1>
       <p>+{2}</p><div class="ad">-{7}</div><p>+{60}</p><h2>+{2}</h2><p>+{5}</p><p><a href="/c">+{4}</a></p></main>
       <section class="comments"><h3>-{1}</h3><p>-{45}</p><p>-{3}</p></section>""",
    """<table><tr><td><a href="/a">-{1}</a><td><a href="/b">-{2}</a><td><a href="/c">-{1}</a></table><h1>+{7}</h1><p>+{35}<p>+{80}<p>+{9}
       <p>+{55}<p><a href="/a">-{3}</a> | <a href="/b">{2}</a><p>-{5}""",
    """<div><a href="/a">-{2}</a></div><div><a href="/b">-{3}</a></div><div><h2>+{5}</h2><div>+{28} <a href="/c">{3}</a> {30}</div>
       <div>+{70}</div><div>+{14}</div><div>+{33}</div></div><div>-{4} <a href="/d">{4}</a></div><div>-{3}</div>""",
    """<div>-{3}</div><div><a href="/a">-{1}</a></div><h1>+{3}</h1><div>+{22}</div><div>+{48}</div><h2>+{2}</h2><div>+{31}</div>
       <div><a href="/b">-{6}</a></div><div><a href="/c">-{8}</a></div><div>-{6}</div>""",
    """<form>-{3}</form><article><header><h1>+{8}</h1></header><p>+{1}</p><p>+{2}</p><aside>-{20}</aside><p>+{11}</p>
       <footer>-{5}</footer></article><div class="related"><p><a href="/a">-{7}</a></p><p>-{40}</p></div>""",
    # Pages whose elements say nothing about their place: only the words and links of neighbours tell.
    """<h1>+{9}</h1><p>+{65}<p>+{42}<p>+{18}<p>+{77}<p>+{25}""",
    """<div>-{2}</div><div>-{3}</div><div>-{1}</div><div>+{38}</div><div>+{52}</div><div>+{6}</div><div>+{44}</div><div>-{2}</div>
       <div>-{4}</div><div>-{2}</div>""",
    """<p>-{4}<p>-{1}<p>-{2}<h2>+{6}</h2><p>+{29}<p>+{120}<p>+{33}<p>-{3}<p>-{5}<p>-{1}<p>-{4}""",
    """<div>-{5}</div><div>-{2} <a href="/a">{9}</a></div><div>-{3}</div><p>+{24}</p><p>+{31}</p><p>+{8}</p><p>+{58}</p><p>+{36}</p>
       <div>-{1} <a href="/b">{3}</a></div><div>-{6}</div><div>-{3}</div>""",
    """<div><a href="/a">-{12}</a></div><div><a href="/b">-{15}</a></div><div><a href="/c">-{10}</a> {3}</div><div>+{26}</div>
       <div>+{47} <a href="/d">{4}</a></div><div>+{63}</div><div><a href="/e">-{14}</a></div><div><a href="/f">-{11}</a></div>
       <div>-{2} <a href="/g">{13}</a></div>""",
    """<td>-{1}<td>-{2}<td>-{1}<td>-{3}<td>+{85}<td>+{61}<td>-{2}<td>-{1}<td>-{3}<td>-{2}""",
)


def train(labelled: Iterable[str] = LABELLED) -> Tree:
    """A tree grown on pages labelled like ``LABELLED``."""
    pages = [text_blocks(re.sub(r"\{(\d+)\}", lambda n: " ".join(["word"] * int(n[1])), page)) for page in labelled]
    main = np.array([block.text[0].startswith("+") for page in pages for block in page])
    return grow(np.concatenate([features(page) for page in pages]), main)


def main_text(pages: Iterable[str | None], tree: Tree) -> list[str]:
    """The article of each page: its blocks in order, one to a line. Empty if there is none."""
    blocks = [text_blocks(page or "") for page in pages]
    chosen = iter(tree.decide(np.concatenate([features(of_page) for of_page in blocks]))) if blocks else iter(())
    return ["\n".join([" ".join(block.text) for block in of_page if next(chosen)]) for of_page in blocks]


def with_main_text(pages: DataFrame, tree: Tree | None = None, column: str = "html") -> DataFrame:
    """Each row of ``pages`` as struct ``doc``, with the page's ``main_text``.

    Whole pages are read, whatever their length, and no article is cut. NULL and empty pages, and pages
    without an article, give an empty text; repeated rows are read each; an empty table gives an
    empty result. Other columns of ``pages`` may have any name.
    """
    tree = tree or train()

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = slices(pa.RecordBatch.from_arrays([batch], names=["text"]))
            texts = [text for part in parts for text in main_text(part["text"].to_pylist(), tree)]
            yield pa.array(texts, pa.string())

    return pages.select(F.struct("*").alias("doc"), extract(F.col(column)).alias("main_text"))
