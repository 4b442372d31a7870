"""Find short licence notices in texts, spelling errors included.

A notice with k errors still holds one of its k + 1 parts unchanged. So whole batches of texts are
searched for all parts at once, and only the surroundings of a hit are matched with errors allowed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.batches import TextBatch, slices

#: Phrases that name a licence wherever their words follow each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Characters of a notice for each wrong one that it may have.
CHARACTERS_PER_ERROR = 11


@dataclass(frozen=True)
class Notice:
    """A notice in lower case without punctuation.

    The words of ``name`` must stand unchanged, since other short words are one letter away from them.
    """

    label: str
    text: str
    name: str = ""

    @property
    def errors(self) -> int:
        """How many characters may be wrong, missing or added."""
        return max(1, len(self.text) // CHARACTERS_PER_ERROR)

    @property
    def parts(self) -> list[str]:
        """The text in one part more than it may have errors, so one part is always unchanged."""
        edges = [len(self.text) * k // (self.errors + 1) for k in range(self.errors + 2)]
        return [self.text[a:b] for a, b in zip(edges, edges[1:], strict=False)]


#: Names of licences, the opening words of their notices, and their tags in source files.
NOTICES = (
    Notice("mit", "mit license", "mit"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("mit", "spdx license identifier mit", "mit"),
    Notice("apache", "apache license"),
    Notice("apache", "spdx license identifier apache"),
    Notice("gpl", "general public license"),
    Notice("gpl", "spdx license identifier gpl", "gpl"),
    Notice("lgpl", "lesser general public license"),
    Notice("lgpl", "spdx license identifier lgpl", "lgpl"),
    Notice("mpl", "mozilla public license"),
    Notice("mpl", "spdx license identifier mpl", "mpl"),
    Notice("epl", "eclipse public license"),
    Notice("bsd", "bsd license", "bsd"),
    Notice("bsd", "bsd 2 clause license", "bsd 2"),
    Notice("bsd", "bsd 3 clause license", "bsd 3"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("bsd", "spdx license identifier bsd", "bsd"),
    Notice("isc", "isc license", "isc"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose"),
    Notice("isc", "spdx license identifier isc", "isc"),
    Notice("bsl", "boost software license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
    Notice("cc", "licensed under cc by", "cc by"),
    Notice("cc", "creative commons attribution"),
)

#: Word characters are ASCII letters and digits and all other scripts; letters become lower case.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

FOUND = ("struct<n_words: bigint, phrases: array<struct<label: string, word: bigint>>, "
         "notices: array<struct<label: string, start: bigint, end: bigint, likeness: double>>>")
_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("phrases", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))),
    ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                    ("likeness", pa.float64())]))),
])


class _Words:
    """The words of a batch with a space between them and a line break after each text, whatever stood there."""

    def __init__(self, texts: pa.Array):
        self.batch = batch = TextBatch(texts, _FOLD)
        sizes = batch.ends - batch.starts
        self.at = np.append(0, np.cumsum(sizes + 1))
        joined = np.full(self.at[-1], 32, dtype=np.uint8)
        word = np.repeat(np.arange(len(sizes)), sizes)
        joined[np.arange(len(word)) + word] = batch.bytes[batch.in_word]
        joined[self.at[batch.first_word[batch.first_word > 0]] - 1] = 10
        self.text = joined.tobytes()

    def word_at(self, place: int) -> int:
        return int(np.searchsorted(self.at, place, side="right")) - 1

    def row_of(self, word: int) -> int:
        return int(np.searchsorted(self.batch.first_word, word, side="right")) - 1

    @cached_property
    def _characters(self) -> np.ndarray:
        """Characters of the batch before each byte."""
        return np.append(0, np.cumsum((np.frombuffer(self.batch.raw, dtype=np.uint8) & 0xC0) != 0x80))

    def span(self, row: int, start: int, end: int) -> tuple[int, int]:
        """Where the joined text's ``start`` to ``end`` lies in the row's own text, in characters."""
        first, last = self.word_at(start), self.word_at(end - 1)
        edges = self.batch.starts[first] + start - self.at[first], self.batch.starts[last] + end - self.at[last]
        before = self._characters[self.batch.bounds[row]]
        return tuple(int(self._characters[edge] - before) for edge in edges)


class _Search:
    """Phrases and notices, and one automaton for the phrases and all parts of notices."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = [(n, regex.compile(rb"(?e)(?<![^ ])(?:%s){e<=%d}(?![^ ])" % (n.text.encode(), n.errors)))
                        for n in notices]
        wanted: dict[str, tuple[list[str], list[int]]] = defaultdict(lambda: ([], []))
        for phrase, label in PHRASES.items():
            wanted[phrase][0].append(label)
        for k, notice in enumerate(notices):
            for part in notice.parts:
                wanted[part][1].append(k)
        self.automaton = ahocorasick.Automaton()
        for text, (labels, numbers) in wanted.items():
            self.automaton.add_word(text, (len(text), labels, numbers))
        self.automaton.make_automaton()

    def in_batch(self, texts: pa.Array) -> pa.Array:
        words = _Words(texts)
        first_word = words.batch.first_word
        found = [{"n_words": int(n), "phrases": [], "notices": []} for n in np.diff(first_word)]
        hits: dict[tuple[int, int], list[int]] = defaultdict(list)
        # Latin-1 keeps one character for each byte.
        for last, (size, labels, numbers) in self.automaton.iter(words.text.decode("latin-1")):
            start = last + 1 - size
            word = words.word_at(start)
            row = words.row_of(word)
            if start == words.at[word] and words.text[last + 1] <= 32:
                found[row]["phrases"].extend({"label": label, "word": word - int(first_word[row])} for label in labels)
            for k in numbers:
                hits[row, k].append(start)
        for (row, k), places in sorted(hits.items()):
            found[row]["notices"].extend(self._near(words, row, k, places))
        return pa.array(found, _FOUND)

    def _near(self, words: _Words, row: int, k: int, places: list[int]) -> Iterator[dict]:
        """Matches of notice ``k`` around ``places``, in windows of whole words that hold every match there."""
        notice, pattern = self.notices[k]
        reach = len(notice.text) + notice.errors + 1
        first, last = (int(w) for w in words.batch.first_word[row:row + 2])
        ordered = np.sort(places)
        for group in np.split(ordered, np.flatnonzero(np.diff(ordered) > 2 * reach) + 1):
            start = int(words.at[max(first, words.word_at(max(0, int(group[0]) - reach)))])
            end = int(words.at[min(last, words.word_at(int(group[-1]) + reach) + 1)]) - 1
            for match in pattern.finditer(words.text[start:end]):
                if set(notice.name.encode().split()) <= set(match.group().split()):
                    first_character, end_character = words.span(row, start + match.start(), start + match.end())
                    yield {"label": notice.label, "start": first_character, "end": end_character,
                           "likeness": 1 - sum(match.fuzzy_counts) / len(notice.text)}


def scan_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with its words and the licence notices in it.

    ``n_words`` counts the words, ``phrases`` has the label and first word of each place where a
    phrase's words follow each other, and ``notices`` the matches with errors: label, span in
    characters (end exclusive) and likeness, 1 for a match without error. Any amount of white space and
    punctuation between words is ignored. A NULL text counts as empty and holds nothing. Repeated rows are
    searched each; an empty table gives an empty result.
    """
    search = _Search(notices)

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = slices(pa.RecordBatch.from_arrays([batch], names=["text"]))
            yield pa.concat_arrays([pa.array([], _FOUND), *(search.in_batch(part["text"]) for part in parts)])

    return docs.select(F.struct("*").alias("doc"), scan(F.col(text)).alias("found")).select("doc", "found.*")
