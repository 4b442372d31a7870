"""Arrow batches of texts as flat arrays of bytes and words, for work on whole batches in numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_SPACE = 32
#: White space becomes a space, and A to Z lower case; all other characters stay.
FOLD_CASE = bytes(c + 32 if 65 <= c <= 90 else _SPACE if 9 <= c <= 13 else c for c in range(256))
#: Texts are worked on in slices of about this many bytes, so that arrays stay small.
SLICE_BYTES = 1 << 19
#: Rows that a Python process gets at a time, if memory is short. Spark holds them outside its heap as well.
ROWS_AT_ONCE = 1000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


@contextmanager
def few_rows_at_once(spark: SparkSession) -> Iterator[None]:
    """Inside the block, hand few rows at a time to Python, unless the session asks for fewer still."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), ROWS_AT_ONCE) if int(before) > 0 else ROWS_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(name, before)


class TextBatch:
    """Texts as UTF-8 bytes one after another, folded by a table, and where their words lie.

    ``bounds`` has the start of each text and the end of the last, ``starts`` and ``ends`` those of
    each word, and ``first_word`` the number of words before each text. NULL counts as empty.
    """

    def __init__(self, texts: pa.Array, fold: bytes = FOLD_CASE):
        texts = texts.fill_null("").cast(pa.large_string())
        _, bounds, data = texts.buffers()
        bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        self.raw = data[int(bounds[0]):int(bounds[-1])].to_pybytes() if len(texts) and data else b""
        self.bounds = bounds - bounds[0]
        self.text = self.raw.translate(fold)
        self.bytes = np.frombuffer(self.text, dtype=np.uint8)
        self.in_word = self.bytes != _SPACE
        edge = np.zeros(len(self.bytes) + 1, dtype=bool)
        edge[self.bounds] = True
        after = np.append(False, self.in_word)
        before = np.append(self.in_word, False)
        self.starts = np.flatnonzero(before & (~after | edge))
        self.ends = np.flatnonzero(after & (~before | edge))
        self.first_word = np.searchsorted(self.starts, self.bounds)

    def word_hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: a polynomial of its bytes, from sums over the whole batch."""
        bases, inverses = powers(len(self.bytes))
        sums = np.append(np.uint64(0), np.cumsum((self.bytes + np.uint64(1)) * bases[:len(self.bytes)]))
        return mixed((sums[self.ends] - sums[self.starts]) * inverses[self.starts])


@lru_cache(maxsize=1)
def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, base))) for base in (_BASE, _INVERSE))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers_to(max(2 * SLICE_BYTES, 1 << size.bit_length()))


def mixed(values: np.ndarray) -> np.ndarray:
    """Every bit of each value spread over the whole 64-bit result, which differs for different values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts with about ``size`` bytes of text each."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    parts = np.cumsum(sizes) // size
    edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(sizes)]
    for start, end in zip(edges, edges[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours starts."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)


class Counts:
    """Adds up how often keys occur, and hands the sums on when there are many different keys."""

    def __init__(self, emit: Callable[[np.ndarray, np.ndarray], pa.RecordBatch], most: int = 2_000_000):
        self.emit, self.most, self.parts, self.held = emit, most, [], 0

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        keys = np.sort(keys)
        at = runs(keys)
        self.parts.append((keys[at], np.diff(np.append(at, len(keys)))))
        self.held += len(at)
        if self.held > 2 * self.most:
            self._merge()
            if self.held > self.most:
                yield from self.rest()

    def _merge(self) -> None:
        if self.parts:
            keys, n = (np.concatenate(x) for x in zip(*self.parts, strict=True))
            order = np.argsort(keys, kind="stable")
            at = runs(keys[order])
            self.parts = [(keys[order][at], np.add.reduceat(n[order], at) if len(at) else n)]
            self.held = len(at)

    def rest(self) -> Iterator[pa.RecordBatch]:
        self._merge()
        for keys, n in self.parts:
            for k in range(0, len(keys), 100_000):
                yield self.emit(keys[k:k + 100_000], n[k:k + 100_000])
        self.parts, self.held = [], 0
