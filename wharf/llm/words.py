"""Word splitting and hashing shared by the text operators, as built-in column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are maximal runs of characters other than the ASCII white space matched here.
WORD_GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word of ``text`` in order."""
    return F.transform(words(text), lambda word: F.xxhash64(word))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it.

    A plain column reference inside ``transform`` or ``filter`` may be replaced by its
    definition and then computed again for every array element.
    """
    return F.transform(F.array(value), body)[0]
