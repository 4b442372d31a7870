"""Find texts that hold benchmark passages, reordered ones included, by greedy string tiling.

The benchmark is the stated query set: it is held in blocks of a bounded number of words, and every
text is compared with each block in one pass. Word runs shared with an item are found through a
Karp-Rabin hash; then the longest unused run is marked in both texts, again and again, and the
marked share of the item decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.words import word_hashes

#: Words of the shortest run that counts, and the marked share of an item from which it has leaked.
LEAST_RUN = 5
LEAST_COVERAGE = 0.6
#: Words of benchmark text held at once by a task.
BLOCK_WORDS = 2_000_000
#: Shared runs of longer texts are looked up in parts of this many words.
WORDS_AT_ONCE = 50_000

LEAKS = "array<struct<item_id: bigint, coverage: double, n_tiles: int>>"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _run_hashes(words: np.ndarray) -> np.ndarray:
    """The Karp-Rabin hash of every run of ``LEAST_RUN`` words."""
    total = np.zeros(max(0, len(words) - LEAST_RUN + 1), dtype=np.uint64)
    for k in range(LEAST_RUN):
        total = total * _BASE + words[k:k + len(total)]
    return total


def _tiles(p: np.ndarray, t: np.ndarray, item_used: np.ndarray, text_used: np.ndarray) -> int:
    """Mark the tiles made of the shared runs that start at ``p`` in the item and ``t`` in the text."""
    order = np.lexsort((p, t - p))
    p, t = p[order], t[order]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(p) != 1) | (np.diff(t) != 1)]))
    lengths = np.diff(np.append(first, len(p))) + LEAST_RUN - 1
    runs = list(zip((-lengths).tolist(), p[first].tolist(), t[first].tolist(), strict=True))
    heapify(runs)
    tiles = 0
    while runs:
        length, at, there = heappop(runs)
        taken = item_used[at:at - length] | text_used[there:there - length]
        if not taken.any():
            item_used[at:at - length] = text_used[there:there - length] = True
            tiles += 1
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[True], taken, [True]])))
        for start, end in edges.reshape(-1, 2).tolist():
            if end - start >= LEAST_RUN:
                heappush(runs, (start - end, at + start, there + start))
    return tiles


class _Block:
    """Benchmark items with an index of their runs."""

    def __init__(self, ids: list[int], items: list[np.ndarray]):
        self.ids, self.lengths = ids, [len(item) for item in items]
        self.words = np.concatenate(items)
        self.starts = np.cumsum([0, *self.lengths])
        hashes = [_run_hashes(item) for item in items]
        self.item = np.repeat(np.arange(len(items)), [len(h) for h in hashes])
        self.place = np.concatenate([np.arange(len(h)) for h in hashes])
        flat = np.concatenate(hashes)
        order = np.argsort(flat, kind="stable")
        self.hashes, self.item, self.place = flat[order], self.item[order], self.place[order]
        # Most runs of most texts are sorted out by one look into this table.
        self.mask = np.uint64((1 << max(16, (8 * len(flat)).bit_length())) - 1)
        self.seen = np.zeros(int(self.mask) + 1, dtype=bool)
        self.seen[self.hashes & self.mask] = True

    def _pairs(self, text: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        low, high = (np.searchsorted(self.hashes, hashes, side=side) for side in ("left", "right"))
        n = high - low
        index = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        t, item, place = np.repeat(at, n), self.item[index], self.place[index]
        same = np.ones(len(t), dtype=bool)
        for k in range(LEAST_RUN):
            same &= text[t + k] == self.words[self.starts[item] + place + k]
        return t[same], item[same], place[same]

    def leaks(self, text: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> list[dict]:
        """Items that ``text`` covers; ``at`` and ``hashes`` are its runs that may be shared."""
        parts = np.split(np.arange(len(at)), np.flatnonzero(np.diff(at // WORDS_AT_ONCE)) + 1)
        pairs = [self._pairs(text, at[part], hashes[part]) for part in parts]
        t, item, place = (np.concatenate(x) for x in zip(*pairs, strict=True))
        order = np.argsort(item, kind="stable")
        found = []
        for group in np.split(order, np.flatnonzero(np.diff(item[order])) + 1):
            if len(group):
                i, begin = int(item[group[0]]), int(t[group].min())
                marks = np.zeros(self.lengths[i], dtype=bool)
                text_used = np.zeros(int(t[group].max()) - begin + LEAST_RUN, dtype=bool)
                tiles = _tiles(place[group], t[group] - begin, marks, text_used)
                found.append({"item_id": self.ids[i], "coverage": float(marks.mean()), "n_tiles": tiles})
        return sorted((x for x in found if x["coverage"] >= LEAST_COVERAGE), key=lambda x: x["item_id"])


def _leaks_in(block: _Block, words: Column) -> Column:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("n_tiles", pa.int32())]))

    @F.arrow_udf(LEAKS)
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            flat, ends = batch.flatten().to_numpy().view(np.uint64), np.cumsum(batch.value_lengths().to_numpy())
            hashes = _run_hashes(flat)
            at = np.flatnonzero(block.seen[hashes & block.mask])
            row = np.searchsorted(ends, at, side="right")
            inside = at + LEAST_RUN <= ends[row] if len(ends) else at
            at, row = at[inside], row[inside]
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            for group in np.split(np.arange(len(at)), np.flatnonzero(np.diff(row)) + 1):
                if len(group):
                    r = int(row[group[0]])
                    start = int(ends[r - 1]) if r else 0
                    found[r] = block.leaks(flat[start:ends[r]], at[group] - start, hashes[at[group]])
            yield pa.array(found, kind)

    return leaks(words)


def with_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with an array ``leaks`` of the benchmark items it holds.

    ``benchmark`` has ``item_id`` and ``text``. An item has leaked if at least 60 % of its words lie
    in runs of five or more words that the text shares with it, no word of either text used twice.
    Case is ignored. Items of under five words, or NULL, match nothing; NULL and empty texts hold
    nothing. Repeated rows are judged each. Without items, or without rows, nothing is found.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), word_hashes(F.lower("text")).alias("words")).where(F.size("words") >= LEAST_RUN)
    rows = docs.select(F.struct("*").alias("doc"), word_hashes(F.lower(text)).alias("words"))
    leaks: list[Column] = []
    ids, held, size = [], [], 0
    for item in items.toLocalIterator():
        ids.append(item["item_id"])
        held.append(np.array(item["words"], dtype=np.int64).view(np.uint64))
        size += len(held[-1])
        if size >= BLOCK_WORDS:
            leaks.append(_leaks_in(_Block(ids, held), F.col("words")))
            ids, held, size = [], [], 0
    if held:
        leaks.append(_leaks_in(_Block(ids, held), F.col("words")))
    found = F.concat(*leaks) if leaks else F.array().cast(LEAKS)
    return rows.select("doc", found.alias("leaks"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their own columns."""
    return with_leaks(docs, benchmark, text).where(F.size("leaks") == 0).select("doc.*")
