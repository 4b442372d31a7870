"""Score texts with a probabilistic suffix tree and with word frequencies, both learnt from a corpus.

The tree predicts each byte of a text from the longest context that it holds. A context of up to
five bytes is held if the bytes after it differ enough from those after the context one byte
shorter. Word frequencies cover all words: the most frequent are sent to the tasks, the others
joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.batches import Counts, TextBatch, slices
from wharf.llm.saved import saved

#: Bytes of the longest context.
DEPTH = 5
#: Gain in log-likelihood that a context must bring for each byte seen after it, and its least count.
LEAST_GAIN = 3.0
LEAST_COUNT = 8
#: Words whose counts are sent to every task.
FREQUENT_WORDS = 250_000

_END = 10
_WORD, _BYTES = 0, 1


def _symbols(batch: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words with one space between them, then an end; and where each text starts."""
    gap = np.zeros(len(batch.bytes), dtype=bool)
    inner = np.ones(len(batch.starts), dtype=bool)
    inner[batch.first_word[:-1][np.diff(batch.first_word) > 0]] = False
    gap[batch.starts[inner] - 1] = True
    kept = batch.in_word | gap
    sizes = np.add.reduceat(np.append(kept, False), batch.bounds[:-1], dtype=np.int64) * (np.diff(batch.bounds) > 0)
    ends = np.cumsum(sizes)
    return np.insert(batch.bytes[kept], ends, _END), np.append(0, ends + np.arange(1, len(ends) + 1))


def _grams(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each symbol in the lowest byte with the ``DEPTH`` before it above; each text starts after an end."""
    grams = symbols.astype(np.uint64)
    for k in range(1, DEPTH + 1):
        before = np.append(np.full(min(k, len(symbols)), _END, dtype=np.uint8), symbols[:-k])
        grams |= before.astype(np.uint64) << np.uint64(8 * k)
    for k in range(DEPTH - 1):
        at = bounds[:-1] + k
        at = at[at < bounds[1:]]
        grams[at] &= np.uint64((1 << 8 * (k + 2)) - 1)
    return grams


def count_corpus(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word and each run of bytes occurs in ``docs``: ``kind, key, n``."""

    def emitter(kind: int):
        return lambda keys, n: pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), kind, dtype=np.int32)), pa.array(keys.view(np.int64)), pa.array(n)],
            names=["kind", "key", "n"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_word, by_bytes = Counts(emitter(_WORD)), Counts(emitter(_BYTES))
        for batch in batches:
            for part in slices(batch):
                flat = TextBatch(part["text"])
                yield from by_word.add(flat.word_hashes())
                yield from by_bytes.add(_grams(*_symbols(flat)))
        yield from by_word.rest()
        yield from by_bytes.rest()

    return docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "kind int, key long, n long") \
        .groupBy("kind", "key").agg(F.sum("n").alias("n"))


class _Table:
    """Values by 64-bit key in open addressing, looked up for whole arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.shift = np.uint64(64 - max(4, (3 * len(keys) // 2).bit_length()))
        size = 1 << (64 - int(self.shift))
        self.keys, self.values = np.zeros(size, dtype=np.uint64), np.zeros(size, dtype=values.dtype)
        left, at = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = np.flatnonzero(self.keys[at] == 0)
            self.keys[at[free]] = keys[left[free]]
            placed = self.keys[at] == keys[left]
            self.values[at[placed]] = values[left[placed]]
            left, at = left[~placed], (at[~placed] + 1) % size

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key, and whether it is there."""
        at = self._slot(keys)
        seen = self.keys[at]
        values, found = self.values[at], seen == keys
        left = np.flatnonzero(~found & (seen != 0))
        while len(left):
            at[left] = (at[left] + 1) % len(self.keys)
            seen = self.keys[at[left]]
            hit = seen == keys[left]
            values[left[hit]], found[left[hit]] = self.values[at[left[hit]]], True
            left = left[~hit & (seen != 0)]
        return values, found


def _key(grams: np.ndarray, depth: int) -> np.ndarray:
    """A gram cut to ``depth`` bytes of context, marked with the depth."""
    return (grams & np.uint64((1 << 8 * (depth + 1)) - 1)) | np.uint64((depth + 1) << 56)


@dataclass
class SuffixTree:
    """Log10 probabilities of bytes after contexts, and of other bytes in general after each context."""

    keys: np.ndarray
    seen: np.ndarray
    contexts: np.ndarray
    unseen: np.ndarray

    def _tables(self) -> tuple[_Table, _Table]:
        if not hasattr(self, "_ready"):
            self._ready = _Table(self.keys, self.seen), _Table(self.contexts, self.unseen)
        return self._ready

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_ready"}

    def log_probabilities(self, grams: np.ndarray, depth: int = DEPTH) -> np.ndarray:
        """Of the lowest byte of each gram, after the longest context held of up to ``depth`` bytes."""
        seen, unseen = self._tables()
        total = np.zeros(len(grams))
        left = np.arange(len(grams))
        for k in range(depth, -1, -1):
            values, found = seen.find(_key(grams[left], k))
            total[left[found]] += values[found]
            left = left[~found]
            if not len(left):
                return total
            values, found = unseen.find(_key(grams[left] >> np.uint64(8), k - 1) if k else np.full(len(left), 1 << 56, np.uint64))
            total[left[found]] += values[found]
        total[left] += math.log10(1 / 256)
        return total


def grow(counts: DataFrame) -> SuffixTree:
    """The tree of the byte runs counted by ``count_corpus``.

    The contexts are tested where the counts lie. All that pass are held and come to the driver, where
    each distribution is smoothed with that of the longest shorter context held. So the tree, which is
    sent to every task, grows with the variety of the corpus.
    """
    grams = counts.where(F.col("kind") == _BYTES)
    by_depth = grams.select(F.explode(F.expr(f"sequence(0, {DEPTH})")).alias("depth"), "key", "n").select(
        "depth", F.expr("key & 255").alias("symbol"), "n",
        F.expr("shiftright(key, 8) & (shiftleft(1L, 8 * depth) - 1)").alias("context"),
    ).groupBy("depth", "context", "symbol").agg(F.sum("n").alias("n"))
    totals = by_depth.groupBy("depth", "context").agg(F.sum("n").alias("total"), F.count("*").alias("symbols"))
    nodes = saved(by_depth.join(totals, ["depth", "context"]), "tree-nodes")
    shorter = nodes.select((F.col("depth") + 1).alias("depth"), F.col("context").alias("suffix"), "symbol",
                           (F.col("n") / F.col("total")).alias("expected"))
    gains = nodes.where((F.col("depth") > 0) & (F.col("total") >= LEAST_COUNT)).withColumn(
        "suffix", F.expr("context & (shiftleft(1L, 8 * (depth - 1)) - 1)")).join(
        shorter, ["depth", "suffix", "symbol"]).groupBy("depth", "context").agg(
        F.sum(F.col("n") * F.ln(F.col("n") / F.col("total") / F.col("expected"))).alias("gain"),
        F.first("symbols").alias("symbols"))
    held = gains.where(F.col("gain") >= LEAST_GAIN * F.col("symbols")).select("depth", "context")
    rows = nodes.join(held, ["depth", "context"]).unionByName(nodes.where("depth = 0")).toArrow().to_pandas()

    tree = SuffixTree(*(np.empty(0, dtype=t) for t in (np.uint64, np.float32) * 2))
    for depth, level in sorted(rows.groupby("depth")) if len(rows) else []:
        context = level["context"].to_numpy(dtype=np.uint64)
        gram = (context << np.uint64(8)) | level["symbol"].to_numpy(dtype=np.uint64)
        base = 10 ** tree.log_probabilities(gram, depth - 1) if depth else np.full(len(gram), 1 / 256)
        n, total, symbols = (level[c].to_numpy(dtype=float) for c in ("n", "total", "symbols"))
        first = level.drop_duplicates("context")
        tree = SuffixTree(
            np.append(tree.keys, _key(gram, depth)),
            np.append(tree.seen, np.log10((n + symbols * base) / (total + symbols)).astype(np.float32)),
            np.append(tree.contexts, _key(first["context"].to_numpy(dtype=np.uint64), depth - 1) if depth
                      else np.array([1 << 56], dtype=np.uint64)),
            np.append(tree.unseen, np.log10(first["symbols"] / (first["total"] + first["symbols"])).astype(np.float32)))
    return tree


def score(docs: DataFrame, training: DataFrame, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with its scores under models of ``training``.

    A text's tokens are its words, A to Z in lower case, and one end. ``n_tokens`` counts them and
    ``n_known`` those seen in training; ``train_tokens`` counts the training tokens. ``word_score`` is the
    log10 probability of the tokens by their frequency, with half a count added, and ``score`` that of
    the text's bytes, with single spaces, by the suffix tree. NULL counts as empty, which has only an end. Repeated
    rows are scored each. Without training texts every word is unknown and every byte equally likely.
    """
    counts = saved(count_corpus(training, text), "corpus-counts")
    tree = grow(counts)
    words = counts.where(F.col("kind") == _WORD)
    n_texts = training.count()
    n_words, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens = n_words + n_texts
    whole = max(tokens + 0.5 * (distinct + (n_texts > 0) + 1), 1.0)
    frequent = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).select("key", "n").toArrow().to_pandas()
    table = _Table(frequent["key"].to_numpy(dtype=np.int64).view(np.uint64),
                   np.log10((frequent["n"].to_numpy(dtype=float) + 0.5) / whole))
    end_score = math.log10((n_texts + 0.5) / whole)
    columns = "score double, word_score double, n_words long, n_frequent long, rare array<bigint>"

    @F.arrow_udf(f"struct<{columns.replace(' ', ': ').replace(',:', ',')}>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [_scored(TextBatch(part["text"]), tree, table, end_score)
                     for part in slices(pa.RecordBatch.from_arrays([batch], names=["text"]))]
            yield pa.concat_arrays(parts)

    rows = saved(docs.select(F.struct("*").alias("doc"), scored(F.col(text)).alias("s"))
                 .select("doc", "s.*", F.monotonically_increasing_id().alias("row")), "scored-texts")
    rare = rows.select("row", F.explode("rare").alias("key")).join(words.select("key", "n"), "key", "left").groupBy("row").agg(
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / whole)).alias("rare_score"), F.count("n").alias("n_rare"))
    return rows.join(rare, "row", "left").select(
        "doc", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("word_score") + F.coalesce("rare_score", F.lit(0.0))).alias("word_score"), "score")


def _scored(batch: TextBatch, tree: SuffixTree, table: _Table, end_score: float) -> pa.Array:
    symbols, bounds = _symbols(batch)
    by_byte = np.add.reduceat(tree.log_probabilities(_grams(symbols, bounds)), bounds[:-1])
    hashes = batch.word_hashes()
    values, frequent = table.find(hashes)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(batch.first_word))
    # Summed text by text, since differences of sums over the whole batch lose digits.
    by_word = np.bincount(text, np.where(frequent, values, 0), minlength=len(bounds) - 1)
    known = np.append(0, np.cumsum(frequent))
    first, last = batch.first_word[:-1], batch.first_word[1:]
    rare = np.append(0, np.cumsum(~frequent))[batch.first_word]
    return pa.StructArray.from_arrays(
        [pa.array(by_byte), pa.array(by_word + end_score), pa.array(last - first),
         pa.array(known[last] - known[first]),
         pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(hashes[~frequent].view(np.int64)))],
        names=["score", "word_score", "n_words", "n_frequent", "rare"])
