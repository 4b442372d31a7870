"""Pack documents into training sequences of a fixed number of tokens.

Every task tokenises and packs the documents it reads, by best-fit decreasing, and holds the
number of its sequences against a lower bound. Where the bound is missed, the task gives up its
emptiest sequences. Their pieces, a small part of the data, are dealt to fewer tasks and packed
again, until one task holds the rest. So texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wharf.llm.batches import slices
from wharf.llm.bins import best_fit_decreasing, fewest_bins
from wharf.llm.saved import saved

#: Id that ends every document.
END_ID = 0
#: A task packs this many tokens at a time, and the last task at most this many pieces.
TOKENS_AT_ONCE = 1 << 23
PIECES_AT_ONCE = 50_000
#: Words whose ids a Python process remembers.
WORDS_KEPT = 1_000_000
#: Texts are tokenised in slices of about this many bytes: more in a slice are fewer words to look up again.
TOKENIZED_AT_ONCE = 1 << 22

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
])


def _joined(values: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of ``values`` numbered by ``which`` one after another, and their ends. ``ends`` has a 0 first, then each part's end."""
    sizes = np.diff(ends)[which]
    new_ends = np.append(0, np.cumsum(sizes))
    return values[np.arange(new_ends[-1]) + np.repeat(ends[which] - new_ends[:-1], sizes)], new_ends


class _WordIds:
    """The ids of texts, from remembered ids of their words, which are held in flat arrays.

    Most words are a known part and the punctuation behind it. ASCII words are looked up in lower case,
    if the tokenizer ignores case.
    """

    #: ASCII punctuation other than the apostrophe, behind a letter or digit, from which the tokenizer parts it.
    PUNCTUATION = r"([\pL\pN])([!-&(-/:-@\[-`{-~]+)$"
    #: What marks the last token of a word in the vocabulary.
    WORD_END = "</w>"
    WORDS_AT_ONCE = 2000

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[k for token, k in vocabulary.items() if token.endswith(self.WORD_END)]] = True
        upper, lower = self.tokenizer.encode_batch_fast([ascii_uppercase, ascii_lowercase], add_special_tokens=False)
        self.ignores_case = upper.ids == lower.ids
        self.words = pa.array([""], pa.large_string())
        self.ids, self.ends, self.uses = np.empty(0, dtype="<u4"), np.zeros(2, dtype=np.int64), np.ones(1, dtype=np.int64)

    def _tokenized(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, and where those of each end. Plain words are tokenised as one text, which their last tokens divide."""
        if all(map(str.isalpha, words)):
            found = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0]
            ids = np.array(found.ids, dtype="<u4")
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(words):
                return ids, ends
        each = [found.ids for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([k for ids in each for k in ids], dtype="<u4"), np.cumsum([len(ids) for ids in each])

    def _learn(self, new: pa.Array) -> None:
        """Remember the ids of ``new`` words."""
        words = new.to_pylist()
        plain = np.array([word.isalpha() for word in words], dtype=bool)
        for some in (np.flatnonzero(plain), np.flatnonzero(~plain)):
            for k in range(0, len(some), self.WORDS_AT_ONCE):
                which = some[k:k + self.WORDS_AT_ONCE]
                ids, ends = self._tokenized([words[i] for i in which.tolist()])
                self.ends = np.append(self.ends, len(self.ids) + ends)
                self.ids = np.append(self.ids, ids)
        self.words = pa.concat_arrays([self.words, new.take(pa.array(np.append(np.flatnonzero(plain), np.flatnonzero(~plain))))])
        self.uses = np.append(self.uses, np.zeros(len(new), dtype=np.int64))

    def _forget(self) -> None:
        """Keep the half of ``WORDS_KEPT`` words that were of most use, later uses counting more."""
        kept = np.append(0, 1 + np.sort(np.argsort(-self.uses[1:], kind="stable")[:WORDS_KEPT // 2]))
        self.words, self.uses = self.words.take(pa.array(kept)), self.uses[kept] // 2
        self.ids, self.ends = _joined(self.ids, self.ends, kept)

    def of(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers. NULL has none."""
        split = pc.split_pattern(pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), "\n", " "), " ")
        found = split.flatten().dictionary_encode()
        parts = pc.split_pattern(pc.replace_substring_regex(found.dictionary, self.PUNCTUATION, r"\1 \2"), " ")
        flat = parts.flatten()
        if self.ignores_case:
            flat = pc.if_else(pc.string_is_ascii(flat), pc.ascii_lower(flat), flat)
        if len(self.words) > WORDS_KEPT:
            self._forget()
        which, known = pc.index_in(flat, value_set=self.words), len(self.words)
        if which.null_count:
            self._learn(flat.filter(which.is_null()).unique())
            which = pc.coalesce(which, pc.add(pc.index_in(flat, value_set=self.words[known:]), pa.scalar(known, pa.int32())))
        which = which.to_numpy()
        self.uses[which] += 1
        ids, ends = _joined(self.ids, self.ends, which)
        ids, ends = _joined(ids, ends[np.append(0, np.cumsum(pc.list_value_length(parts).to_numpy()))], found.indices.to_numpy())
        ends = ends[np.append(0, np.cumsum(pc.list_value_length(split).to_numpy()))].tolist()
        for start, end in zip(ends, ends[1:], strict=False):
            yield ids[start:end].tobytes()


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> _WordIds:
    """One for each Python process, so that later tasks know the words of earlier ones."""
    return _WordIds(tokenizer_json)


def tokenize(docs: DataFrame, tokenizer_json: str, capacity: int = 2048) -> DataFrame:
    """The pieces of each document: ``doc_id, piece, start, length, ids``.

    ``tokenizer_json`` is the content of a ``tokenizers`` file whose pre-tokenizer drops white
    space and parts words from punctuation, so that a text's ids are those of these parts in order. An end id follows; documents
    longer than ``capacity`` are cut into pieces of that length, the last one possibly shorter.
    NULL and empty texts give one piece holding the end id. Rows with equal or NULL ``doc_id``
    are separate documents. ``ids`` holds little-endian 32-bit numbers.
    """
    end, width = np.array([END_ID], dtype="<u4").tobytes(), capacity * 4

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _word_ids(tokenizer_json)
        for part in (part for batch in batches for part in slices(batch, size=TOKENIZED_AT_ONCE)):
            out: list[tuple] = []
            for doc_id, ids in zip(part["doc_id"].to_pylist(), word_ids.of(part["text"]), strict=True):
                ids += end
                out.extend((doc_id, k, at // 4, min(width, len(ids) - at) // 4, ids[at:at + width])
                           for k, at in enumerate(range(0, len(ids), width)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(),
                                                                        pa.binary()), strict=True)],
                names=PIECES.names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def _packed(pieces: pa.Table, capacity: int, first_id: int, last: bool) -> tuple[pa.Table, int]:
    """``pieces`` with their place, NULL for those given up; and the number of sequences."""
    lengths = pieces["length"].to_numpy()
    bin_of, room = best_fit_decreasing(lengths, capacity)
    given_up = np.zeros(len(room), dtype=bool)
    gap = len(room) - fewest_bins(lengths, capacity)
    if gap > 1e-9 and not last:
        given_up[np.argsort(-room, kind="stable")[: 2 * math.ceil(gap) + 2]] = True
        given_up &= room > 0
    order = np.argsort(bin_of, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    starts = np.concatenate([[True], np.diff(bin_of[order]) > 0]) if len(order) else np.empty(0, dtype=bool)
    offset = np.empty(len(order), dtype=np.int64)
    offset[order] = before - np.maximum.accumulate(np.where(starts, before, 0)) if len(order) else before
    free = given_up[bin_of]
    pieces = pieces.drop_columns(["sequence_id", "offset"]) if "offset" in pieces.column_names else pieces
    return (pieces.append_column("sequence_id", pa.array(first_id + bin_of, pa.int64(), mask=free))
            .append_column("offset", pa.array(offset, pa.int64(), mask=free))), len(room)


def _pack_in_tasks(pieces: DataFrame, capacity: int, turn: int, last: bool) -> DataFrame:
    """Each task's pieces with ``sequence_id`` and ``offset``, both NULL for pieces given up."""
    schema = T.StructType([f for f in pieces.schema.fields if f.name not in ("sequence_id", "offset")]
                          + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = (turn << 56) + (TaskContext.get().partitionId() << 32)
        held: list[pa.Table] = []
        tokens = 0
        for batch in batches:
            held.append(pa.Table.from_batches([batch]))
            tokens += int(np.sum(batch["length"].to_numpy()))
            if tokens >= TOKENS_AT_ONCE and not last:
                table, used = _packed(pa.concat_tables(held), capacity, next_id, last=False)
                next_id += used
                is_free = table["offset"].is_null()
                yield from table.filter(pc.invert(is_free)).to_batches()
                held = [table.filter(is_free).drop_columns(["sequence_id", "offset"]).combine_chunks()]
                tokens = int(np.sum(held[0]["length"].to_numpy()))
        if held:
            names = [n for n in held[0].column_names if n not in ("sequence_id", "offset")]
            table, _ = _packed(pa.concat_tables([t.select(names) for t in held]), capacity, next_id, last)
            yield from table.to_batches()

    return pieces.mapInArrow(pack, schema)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each was packed into and its ``offset`` there.

    ``pieces`` has a ``length`` between 1 and ``capacity`` in each row; its other columns are
    carried along. Offsets of a sequence run from 0 without gaps. Repeated rows are packed each.
    An empty table gives an empty result.
    """
    turn, done = 0, None
    todo = saved(_pack_in_tasks(pieces, capacity, turn, last=False), "packed")
    while True:
        packed = todo.where("sequence_id IS NOT NULL")
        done = packed if done is None else done.unionByName(packed)
        rest = todo.where("sequence_id IS NULL")
        left = rest.count()
        if not left:
            return done
        turn += 1
        tasks = -(-left // PIECES_AT_ONCE)
        todo = saved(_pack_in_tasks(rest.repartition(tasks), capacity, turn, last=tasks == 1), "packed")
