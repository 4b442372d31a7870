"""Spelling variants: words that differ by one letter, and the form that each one most likely stands for.

One edit changes a word's letter counts by two at most: a replaced letter takes one away and adds
another, an inserted letter adds one. So words near each other lie near each other in the space of letter
counts, which a k-d tree divides into boxes. A word is compared, letter by letter and in order, only with
the words of its own length and of the next one whose boxes one edit can reach.

Spark deals the vocabulary by the upper levels of these trees, one tree for each length. Every word goes to
its own cell, and as a question to each cell in its reach. The bounds of the cells come from a
bounded sample of words; they decide how work is shared, not what is found.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.saved import saved

#: Words that place the cells' bounds, about; words in one cell, about; and words of a box that are compared with each question.
SAMPLE, CELL_WORDS, BOX_WORDS = 50_000, 10_000, 128
_POINT, _SAME_LENGTH, _ONE_SHORTER = range(3)
_NONE = np.iinfo(np.int64).max
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


#: Runs of letters of the Latin-1 character set.
LATIN_WORD = "[A-Za-z\u00C0-\u00FF]+"
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_HELD_WORDS = 500_000


def lower_ascii(text: str) -> str:
    """``text`` with A to Z in lower case and all else as it is."""
    return text.encode().translate(_LOWER).decode()


def count_words(docs: DataFrame, text: str = "text", pattern: str = LATIN_WORD) -> DataFrame:
    """How often each ``word`` occurs in whole texts, A to Z in lower case, as partial counts ``n``.

    Each task adds up its words before they are shuffled; rows of the same word are still to be added up.
    """
    words = re.compile(pattern)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for value in batch[0]:
                found.update(words.findall(lower_ascii(value.as_py() or "")))
                if len(found) > _HELD_WORDS:
                    yield counted()
                    found.clear()
        yield counted()

    return docs.select(text).mapInArrow(count, "word STRING, n BIGINT")


def letters(words: list[str]) -> np.ndarray:
    """The code points of words of equal length, one row for each word."""
    codes = np.array(words, dtype=f"U{len(words[0])}").view(np.uint32).reshape(len(words), -1)
    return codes.astype(np.uint8) if codes.max() < 256 else codes


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """The letter counts of each word, as 64 bits: 32 for letters that occur, and 32 for those that occur again.

    The number of bits in which two words differ is their L1 distance. Counts beyond two are cut, and rare
    letters share a count with others; both can only bring words closer together.
    """
    once, twice = np.zeros(len(codes), dtype=np.uint64), np.zeros(len(codes), dtype=np.uint64)
    for column in codes.T:
        bit = np.uint64(1) << (column.astype(np.uint64) % np.uint64(32))
        twice |= once & bit
        once |= bit
    return once | twice << np.uint64(32)


def _division(counts: np.ndarray) -> np.uint64 | None:
    """The bit that divides words most evenly, or None if all have equal counts."""
    is_set = np.unpackbits(counts.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bit = int(np.minimum(is_set, len(counts) - is_set).argmax())
    return np.uint64(1 << bit) if 0 < is_set[bit] < len(counts) else None


def _in_reach(questions: np.ndarray, least: np.uint64, most: np.uint64, removed: int) -> np.ndarray:
    """Which words get into a box by adding one letter at most and taking ``removed`` away.

    ``least`` has the bits that all words of the box have, and ``most`` those that any has.
    """
    return (np.bitwise_count(least & ~questions) <= 1) & (np.bitwise_count(questions & ~most) <= removed)


@dataclass(frozen=True)
class Cell:
    """A part of the letter counts of one length: numbered, or divided by a bit."""

    number: int = 0
    bit: np.uint64 = np.uint64(0)
    without: Cell | None = None
    having: Cell | None = None

    def size(self) -> int:
        """The number of cells in this part."""
        return 1 if self.without is None or self.having is None else self.without.size() + self.having.size()

    def holding(self, counts: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The cell of each word, as cells with their words."""
        if self.without is None or self.having is None:
            yield self.number, rows
            return
        has = counts[rows] & self.bit > 0
        yield from self.without.holding(counts, rows[~has])
        yield from self.having.holding(counts, rows[has])

    def reached(self, counts: np.ndarray, rows: np.ndarray, removed: int, least: np.uint64 = np.uint64(0),
                most: np.uint64 = _ALL) -> Iterator[tuple[int, np.ndarray]]:
        """The cells that words get into by one edit, each with its words."""
        rows = rows[_in_reach(counts[rows], least, most, removed)]
        if self.without is None or self.having is None:
            yield self.number, rows
            return
        yield from self.without.reached(counts, rows, removed, least, most & ~self.bit)
        yield from self.having.reached(counts, rows, removed, least | self.bit, most)


def _divide(counts: np.ndarray, weight: float, numbers: Iterator[int]) -> Cell:
    bit = _division(counts) if len(counts) * weight > CELL_WORDS else None
    if bit is None:
        return Cell(next(numbers))
    has = counts & bit > 0
    return Cell(-1, bit, _divide(counts[~has], weight, numbers), _divide(counts[has], weight, numbers))


def _cells(vocabulary: DataFrame) -> dict[int, Cell]:
    """A tree of cells for each length with many words, from a sample of about ``SAMPLE`` words."""
    n_words = vocabulary.count()
    share = max(1, n_words // SAMPLE)
    sample = vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(share)) == 0).select("word").toArrow()["word"].to_pylist()
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    numbers = iter(range(1 << 60))
    return {length: _divide(letter_counts(letters(sorted(words))), share, numbers)
            for length, words in sorted(by_length.items()) if len(words) * share > CELL_WORDS}


class _Deal:
    """Sends each word to its cell, and as a question to the cells of its length and the next that it reaches."""

    def __init__(self, cells: dict[int, Cell]):
        self.cells = cells

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(word) for word in batch["word"].to_pylist()])
            for length in np.unique(lengths).tolist():
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                counts = letter_counts(letters(part["word"].to_pylist()))
                rows = np.arange(len(counts))
                # A length with few words is one cell, numbered below zero.
                same, longer = (self.cells.get(k, Cell(-k)) for k in (length, length + 1))
                yield from self._sent(part, _POINT, same.holding(counts, rows))
                yield from self._sent(part, _SAME_LENGTH, same.reached(counts, rows, 1))
                yield from self._sent(part, _ONE_SHORTER, longer.reached(counts, rows, 0))

    @staticmethod
    def _sent(words: pa.RecordBatch, kind: int, cells: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for cell, rows in cells:
            if len(rows):
                sent = words.take(pa.array(rows))
                columns = [pa.array(np.full(len(rows), cell)), pa.array(np.full(len(rows), kind, dtype=np.int32))]
                yield pa.RecordBatch.from_arrays([*columns, sent["word"], sent["n"]], names=["cell", "kind", "word", "n"])


def one_replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where a row of ``a`` and that of ``b`` differ in exactly one letter."""
    return (a != b).sum(axis=1) == 1


def one_inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where a row of ``a`` becomes that of ``b`` by inserting one letter."""
    start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= a.shape[1]


class _Near:
    """Adds up, for the words of a cell, how many words are near each and which of them is the most frequent."""

    def __init__(self, words: pa.Array, n: np.ndarray):
        order = np.lexsort((np.argsort(np.argsort(np.array(words.to_pylist(), dtype=object))), -n))
        self.words, self.n, self.order = words, n, order
        self.rank = np.empty(len(n), dtype=np.int64)
        self.rank[order] = np.arange(len(n))
        self.found, self.best = np.zeros(len(n), dtype=np.int64), np.full(len(n), _NONE)

    def add(self, word: np.ndarray, near: np.ndarray) -> None:
        np.add.at(self.found, word, 1)
        np.minimum.at(self.best, word, self.rank[near])

    def result(self) -> pa.Table:
        rows = np.flatnonzero(self.found)
        forms = self.order[self.best[rows]]
        return pa.table({"word": self.words.take(pa.array(rows)), "n_near": self.found[rows],
                         "form": self.words.take(pa.array(forms)), "form_n": self.n[forms]})


def _search(points: np.ndarray, questions: np.ndarray, counts: np.ndarray, removed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a question and a point whose letter counts one edit can explain.

    The points are divided until a box holds few; questions that don't reach a box are left behind.
    """
    box = counts[points]
    questions = questions[_in_reach(counts[questions], np.bitwise_and.reduce(box), np.bitwise_or.reduce(box), removed)]
    if not len(questions):
        return
    bit = _division(box) if len(points) > BOX_WORDS else None
    if bit is not None:
        has = box & bit > 0
        yield from _search(points[~has], questions, counts, removed)
        yield from _search(points[has], questions, counts, removed)
        return
    for k in range(0, len(questions), 4096):
        some = questions[k:k + 4096]
        for j in range(0, len(points), BOX_WORDS):
            there, here = counts[points[None, j:j + BOX_WORDS]], counts[some[:, None]]
            a, b = np.nonzero(np.bitwise_count(there ^ here) <= 1 + removed)
            yield some[a], points[j + b]


def near_in_cell(cell: pa.Table) -> pa.Table:
    """For the words of one cell and the questions to it: near words counted, and the most frequent one."""
    cell = cell.combine_chunks()
    kinds, words = cell["kind"].to_numpy(), cell["word"].combine_chunks()
    near = _Near(words, cell["n"].to_numpy())
    texts, points = words.to_pylist(), np.flatnonzero(kinds == _POINT)
    if not len(points):
        return near.result()
    length = len(texts[points[0]])
    counts = np.zeros(len(texts), dtype=np.uint64)
    place, codes = np.zeros(len(texts), dtype=np.int64), {}
    shorter = np.flatnonzero(kinds == _ONE_SHORTER)
    for of_length, rows in ((length, np.flatnonzero(kinds != _ONE_SHORTER)), (length - 1, shorter)):
        if len(rows):
            codes[of_length] = letters([texts[k] for k in rows])
            counts[rows], place[rows] = letter_counts(codes[of_length]), np.arange(len(rows))
    for question, point in _search(points, np.flatnonzero(kinds == _SAME_LENGTH), counts, 1):
        right = one_replaced(codes[length][place[question]], codes[length][place[point]])
        near.add(question[right], point[right])
    for question, point in _search(points, shorter, counts, 0):
        right = one_inserted(codes[length - 1][place[question]], codes[length][place[point]])
        near.add(question[right], point[right])
        near.add(point[right], question[right])
    return near.result()


def _near_words(vocabulary: DataFrame) -> DataFrame:
    """For each word with any: how many words are near it, and the most frequent of them."""
    cells = _cells(vocabulary)
    dealt = vocabulary.mapInArrow(_Deal(cells), "cell BIGINT, kind INT, word STRING, n BIGINT")
    # Few bytes take much work here, so the number of tasks is set and not left to their size.
    tasks = max(int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions")), sum(c.size() for c in cells.values()) // 4)
    found = dealt.repartition(tasks, "cell").groupBy("cell").applyInArrow(
        near_in_cell, "word STRING, n_near BIGINT, form STRING, form_n BIGINT")
    most = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("most")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), most).select(
        "word", "n_near", "most.form", (-F.col("most.rank")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last form of each word that has one. Each round doubles the steps taken, and is written once."""
    links = saved(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                              F.col("next").isNotNull().alias("moved")), "forms")
        if step.where("moved").isEmpty():
            return step.select("word", "root")
        links = step.select("word", "root")


def spelling_variants(counts: DataFrame, least_letters: int = 5, least_n: int = 3, factor: int = 2) -> DataFrame:
    """Each frequent word with the form it most likely stands for.

    ``counts`` has a ``word`` and ``n``, how often it occurs; rows of the same word are added up, and a
    NULL word is left out. Words with fewer than ``least_letters`` letters or ``least_n`` occurrences take no part. Two
    words are near if one replaced, inserted or deleted letter turns one into the other. A word's
    ``form`` is the most frequent word near it (of equally frequent ones the first in code point order) if that is at
    least ``factor`` times as frequent as the word, else NULL. Returns ``word``, ``n``, ``n_near``
    (how many words are near), ``form``, ``form_n`` and ``root``: the last form when forms are followed
    from word to word, or the word itself. An empty table gives an empty result.

    Words whose letters are all the same but for their order can't be told apart by letter counts, so
    they always share a cell.
    """
    words = counts.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.sum("n").cast("bigint").alias("n"))
    vocabulary = saved(words.where(F.col("n") >= least_n), "vocabulary")
    has_form = F.col("form_n") >= factor * F.col("n")
    judged = vocabulary.join(_near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("form")).alias("form"),
        F.when(has_form, F.col("form_n")).alias("form_n"))
    judged = saved(judged, "variants")
    roots = _roots(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
