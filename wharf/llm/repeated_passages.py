"""Find passages of 50 words or more that texts share, small changes included.

For each of four hash functions, a text's five-word shingles form a Cartesian tree, whose larger nodes
are compact windows: all passages around the window's least shingle that stay within it have the same
min-hash. Texts whose windows share a min-hash under any function are aligned there and compared word
by word. All texts with a min-hash are compared with the first of them, so a passage in many texts
costs a pair for each. That first text may hold the shingle without the passage. So windows that lie in
no unchanged passage of the first text are compared with the last text of their hash too. And the parts of texts
that are in shared windows, but in no such passage, are looked up once more: two passages
of 50 words that differ in one word have 25 words in a row in common, and are equal without that word.
All texts that share such a passage without a word are compared with the first of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.batches import TextBatch, few_rows_at_once, mixed, powers, slices
from wharf.llm.near_duplicates import SHINGLE, shingle_hashes
from wharf.llm.saved import only_last_kept, saved, shuffles_removed

#: Words of the shortest passage, and the least share of its shingles that both texts have.
LEAST_WORDS = 50
LEAST_SIMILARITY = 0.8
#: At similarity 0.8, all four hash functions miss a passage once in 600.
FUNCTIONS = 4
#: Words of texts whose windows are made at once.
WORDS_AT_ONCE = 100_000
#: Changed words between two equal runs of one passage.
MOST_CHANGED = 8

#: Equal words in a row that two passages have at least, if one word of ``LEAST_WORDS`` is changed.
_HALF = LEAST_WORDS // 2
#: Parts of a passage that may hold its changed word.
GAPS = [(0, 12), (12, 25), (25, 37), (37, 50)]
_WIDTH = LEAST_WORDS - SHINGLE + 1
#: ``at`` packs a window into one number: see ``_packed``.
WINDOWS = "array<struct<hash: bigint, at: bigint>>"
#: ``at`` of a half passage is its doubled place, and one more if it is known.
HALVES = "array<struct<hash: bigint, at: int>>"
#: Passages without a gap, with their start times 64 plus the start of the gap in ``at``.
PARTS = "array<struct<hash: bigint, at: int>>"
#: Passages without one of their words, with their first and last other word.
RUNS = "array<struct<hash: bigint, first: int, last: int>>"
#: Passages that two texts share, and the parts of them that are equal word for word and long enough.
ALIGNED = ("struct<passages: array<struct<start: int, end: int, source_start: int, source_end: int>>, "
           "equal: array<struct<start: int, end: int>>>")
_RANGE = [("start", pa.int32()), ("end", pa.int32())]
_ALIGNED = pa.struct([
    ("passages", pa.list_(pa.struct([*_RANGE, ("source_start", pa.int32()), ("source_end", pa.int32())]))),
    ("equal", pa.list_(pa.struct(_RANGE)))])


def _sliding(values: np.ndarray, combine: np.ufunc, fill: int) -> np.ndarray:
    """``combine`` over each run of ``_WIDTH`` values, from sums within blocks of that length."""
    blocks = np.append(values, np.full(-len(values) % _WIDTH + _WIDTH, fill, dtype=values.dtype)).reshape(-1, _WIDTH)
    ahead = combine.accumulate(blocks, axis=1).reshape(-1)
    behind = combine.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return combine(behind[:len(values)], ahead[_WIDTH - 1:_WIDTH - 1 + len(values)])


def _least_before(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each value the nearest smaller one before it in its text, or -1: its parent or grandparent in the tree."""
    near = np.arange(len(values)) - 1
    while True:
        over = (near >= 0) & (text[near] == text) & (values[near] >= values)
        if not over.any():
            return np.where((near >= 0) & (text[near] == text), near, -1)
        near[over] = near[near[over]]


def compact_windows(shingles: np.ndarray, text: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, least shingle, its place, and the window's shingles before and after it, of all wide windows.

    ``bounds`` has the first shingle of each text. Windows narrower than a passage are left out.
    """
    place = np.arange(len(shingles))
    least = _sliding(shingles, np.minimum, np.iinfo(np.uint64).max)
    least[place + _WIDTH > bounds[text + 1]] = 0
    # A shingle heads a wide window if it is the least of some run around it.
    best = _sliding(np.append(np.zeros(_WIDTH - 1, dtype=np.uint64), least), np.maximum, 0)[:len(shingles)]
    heads = np.flatnonzero((best == shingles) & (best > 0))
    values, owner = shingles[heads], text[heads]
    left = _least_before(values, owner)
    right = len(heads) - 1 - _least_before(values[::-1], owner[::-1])[::-1]
    begin = np.where(left >= 0, heads[left] + 1, bounds[owner])
    end = np.where(right < len(heads), heads[np.minimum(right, len(heads) - 1)], bounds[owner + 1])
    return owner, values, heads - bounds[owner], heads - begin, end - heads - 1


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all ``texts``, and the number of words before each."""
    words = texts.flatten().to_numpy(zero_copy_only=False).view(np.uint32).astype(np.uint64)
    return words, np.append(0, np.cumsum(texts.value_lengths().to_numpy(zero_copy_only=False)))


def _packed(place: np.ndarray, before: np.ndarray, after: np.ndarray, function: int) -> np.ndarray:
    """Place of the least shingle, shingles before and after it, and hash function, in 64 bits.

    What lies further away than a passage is long makes no difference, so six bits are enough for each side.
    """
    near = [np.minimum(side, _WIDTH - 1).astype(np.int64) for side in (before, after)]
    return (place.astype(np.int64) << 14) | (near[0] << 8) | (near[1] << 2) | function


def _place(at: Column) -> Column:
    return F.shiftright(at, 14)


def _wide(a: Column, b: Column) -> Column:
    """Whether a passage fits in both windows, if their least shingles are laid on each other."""
    before, after = (F.least(*(F.shiftright(at, bits).bitwiseAND(63) for at in (a, b))) for bits in (8, 2))
    return before + after + 1 >= _WIDTH


def _windows_of(texts: pa.Array) -> pa.Array:
    words, first_word = _flat(texts)
    shingles, text = shingle_hashes(mixed(words), first_word)
    bounds = np.append(0, np.cumsum(np.bincount(text, minlength=len(texts))))
    found = []
    for k in range(FUNCTIONS):
        # The lowest bits name the function, so hashes of different ones never meet.
        hashes = (mixed(shingles + np.uint64(k + 1)) & ~np.uint64(3)) | np.uint64(k)
        owner, values, *sides = compact_windows(hashes, text, bounds)
        found.append((owner, values, _packed(*sides, k)))
    owner, values, at = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.argsort(owner, kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts))))
    rows = pa.StructArray.from_arrays([pa.array(values[order].view(np.int64)), pa.array(at[order])], names=["hash", "at"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)


def _words_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        parts = []
        for part in slices(pa.RecordBatch.from_arrays([batch], names=["text"])):
            flat = TextBatch(part["text"])
            words = (flat.word_hashes() >> np.uint64(32)).astype(np.uint32).view(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(flat.first_word, pa.int32()), pa.array(words)))
        yield pa.concat_arrays(parts)


def _parts(texts: pa.Array) -> Iterator[slice]:
    """Ranges of ``texts`` with about ``WORDS_AT_ONCE`` words each."""
    part = np.cumsum(texts.value_lengths().to_numpy(zero_copy_only=False)) // WORDS_AT_ONCE
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return (slice(start, end) for start, end in zip(edges, edges[1:], strict=False))


def _windows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.concat_arrays([_windows_of(texts[part]) for part in _parts(texts)])


def _covered(low: np.ndarray, high: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a range from ``low`` to ``high``, both included."""
    return np.cumsum(np.bincount(low, minlength=size + 1) - np.bincount(high + 1, minlength=size + 1))[:size] > 0


def _joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The ranges of each text, those joined that overlap so far that no shingle of both together lies in neither."""
    for batch in batches:
        rows = []
        for ranges in batch:
            start, end = (ranges.values.field(name).to_numpy() for name in ("start", "end"))
            order = np.argsort(start, kind="stable")
            start, reach = start[order], np.maximum.accumulate(end[order])
            new = np.flatnonzero(start[1:] > reach[:-1] - (SHINGLE - 1)) + 1
            rows.append([{"start": s, "end": e} for s, e in zip(start[np.append(0, new)].tolist(), reach[np.append(new - 1, -1)].tolist(), strict=True)])
        yield pa.array(rows, pa.list_(pa.struct(_RANGE)))


def _open_places(windows: np.ndarray, equal: pa.Array | None, found: pa.Array | None) -> np.ndarray:
    """Where halves of passages start that lie in ``windows``, but in no ``equal`` range.

    Each place is doubled, and one more if the half lies in a ``found`` passage.
    """

    def inside(ranges: pa.Array | None, length: int) -> np.ndarray:
        if ranges is None:
            return np.zeros(size, dtype=bool)
        start = np.minimum(ranges.field("start").to_numpy().astype(np.int64), size)
        end = np.minimum(ranges.field("end").to_numpy().astype(np.int64) - length, size - 1)
        return _covered(start[start <= end], end[start <= end], size)

    place, before, after = windows >> 14, (windows >> 8) & 63, (windows >> 2) & 63
    low, high = place - before, place + after - _WIDTH + 1
    size = int(high.max(initial=0)) + LEAST_WORDS
    starts = np.flatnonzero(_covered(low, high, size) & ~inside(equal, LEAST_WORDS))
    halves = np.union1d(starts, starts + LEAST_WORDS - _HALF)
    return 2 * halves + inside(found, _HALF)[np.minimum(halves, size - 1)]


def _places(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    for columns in batches:
        yield pa.array([_open_places(w.values.to_numpy(), e.values, f.values).astype(np.int32)
                        for w, e, f in zip(*columns, strict=True)], pa.list_(pa.int32()))


def _sums(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of a polynomial of the ``words`` before each place, and what moves a part of it to the front."""
    bases, inverses = powers(len(words) + 1)
    return np.append(np.uint64(0), np.cumsum(mixed(words + np.uint64(1)) * bases[:len(words)])), inverses


def _listed(sizes: np.ndarray, **columns: np.ndarray) -> pa.Array:
    rows = pa.StructArray.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), rows)


def _halves(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Hash and place of the half passages that begin at given places of each text."""
    for texts, places in batches:
        words, first_word = _flat(texts)
        sums, inverses = _sums(words)
        packed, text = places.flatten().to_numpy(), np.repeat(np.arange(len(texts)), places.value_lengths().to_numpy())
        at = first_word[text] + (packed >> 1)
        fits = at + _HALF <= first_word[text + 1]
        at, packed, text = at[fits], packed[fits], text[fits]
        hashes = mixed((sums[at + _HALF] - sums[at]) * inverses[at])
        yield _listed(np.bincount(text, minlength=len(texts)), hash=hashes.view(np.int64), at=packed)


def _without(words: np.ndarray, start: np.ndarray, low: np.ndarray, high: np.ndarray, size: np.ndarray, names: list[str]) -> pa.Array:
    """Passages of ``size`` words without those from ``low`` to ``high``: their hash and the columns ``names``.

    These are of ``first`` and ``last``, the first and last other word, and ``at``. Equal rows are given once: without its first
    word, a passage is the same as the one before without its last, and it doesn't matter which of two equal words in a row is left out.
    """
    fits = (start >= 0) & (start + size <= len(words))
    start, low, high, size = (x[fits] for x in (start, low, high, size))
    sums, inverses = _sums(words)
    total = (sums[start + low] - sums[start] + (sums[start + size] - sums[start + high]) * inverses[high - low]) * inverses[start]
    first, last = np.where(low == 0, start + high, start), np.where(high == size, start + low, start + size) - 1
    columns = {"first": first, "last": last, "at": start * 64 + low}
    rows = [mixed(total).view(np.int64), *(columns[name].astype(np.int32) for name in names)]
    order = np.lexsort(rows)
    rows = [column[order] for column in rows]
    new = np.append(True, np.any([column[1:] != column[:-1] for column in rows], axis=0))[:len(order)]
    return pa.StructArray.from_arrays([pa.array(column[new]) for column in rows], names=["hash", *names])


def _each(texts: pa.Array, places: pa.Array, passages: Callable[[np.ndarray], tuple[np.ndarray, ...]], *names: str) -> pa.Array:
    found = [_without(words.values.to_numpy().view(np.uint32).astype(np.uint64), *passages(at.values.to_numpy().astype(np.int64)), list(names))
             for words, at in zip(texts, places, strict=True)]
    ends = np.append(0, np.cumsum([len(x) for x in found]))
    kind = pa.struct([("hash", pa.int64()), *((name, pa.int32()) for name in names)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(found)) if found else pa.array([], pa.list_(kind))


def _gaps(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """The passages around given halves, without each quarter of their other half, which may be a word longer in one text.

    Halves that are known from found passages are only lengthened, for passages without a change.
    """
    def passages(at: np.ndarray) -> tuple[np.ndarray, ...]:
        half, known = at >> 1, (at & 1) > 0
        parts = [(half[known], LEAST_WORDS - 1, LEAST_WORDS, LEAST_WORDS)]
        for low, high in GAPS:
            start = half[~known] - (0 if low >= _HALF else LEAST_WORDS - _HALF)
            parts += [(start, low, high + more, LEAST_WORDS + more) for more in (0, 1)]
        return tuple(np.concatenate([np.broadcast_to(part[k], part[0].shape) for part in parts]) for k in range(4))

    return (_each(texts, places, passages, "at") for texts, places in batches)


def _runs(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Given passages without each of the words of a gap in turn, and without their first and last word."""
    ends = dict(GAPS)

    def passages(at: np.ndarray) -> tuple[np.ndarray, ...]:
        start, gap = np.divmod(at, 64)
        out = [np.unique([0, LEAST_WORDS - 1, *range(low, ends.get(low, low))]) for low in gap.tolist()]
        keys = np.unique(np.repeat(start, [len(x) for x in out]) * 64 + np.concatenate([*out, np.empty(0, np.int64)]).astype(np.int64))
        start, low = np.divmod(keys, 64)
        return start, low, low + 1, np.full(len(low), LEAST_WORDS)

    return (_each(texts, places, passages, "first", "last") for texts, places in batches)


def _in_several(places: DataFrame, *place: str, **more: Column) -> DataFrame:
    """The ``places`` whose hash several rows have, with the first and last of them as ``source`` and ``latest``, and ``more`` about all.

    The places are dealt out by hash once, for the groups and for the join with them. So both have to read the same columns.
    """
    at, dealt = F.struct("row", *place), places.select("hash", "row", *place).repartition("hash")
    ends = dealt.groupBy("hash").agg(F.min(at).alias("source"), F.max(at).alias("latest"), *(column.alias(name) for name, column in more.items()))
    return dealt.join(ends.where("source.row <> latest.row"), "hash")


def _with_ends(places: DataFrame, *place: str) -> DataFrame:
    """The ``places`` whose hash several rows have, with the first such row as ``source``, the last as ``latest``, and their places."""
    return _in_several(places, *place).select("row", *place, *(
        column for end in ("source", "latest") for column in (
            F.col(f"{end}.row").alias(end), *(F.col(f"{end}.{name}").alias(f"{end}_{name}") for name in place))))


def _equal_runs(a: np.ndarray, b: np.ndarray, shift: int) -> list[tuple[int, int, int]]:
    """Start in ``a``, start in ``b`` and length of equal runs of at least a shingle, ``b`` lying ``shift`` later."""
    start, end = max(0, -shift), min(len(a), len(b) - shift)
    if end - start < SHINGLE:
        return []
    edges = np.flatnonzero(np.diff(np.concatenate([[False], a[start:end] == b[start + shift:end + shift], [False]])))
    return [(start + s, start + s + shift, e - s) for s, e in edges.reshape(-1, 2).tolist() if e - s >= SHINGLE]


def shared_passages(a: np.ndarray, b: np.ndarray, equal: list[list[tuple[int, int, int]]]) -> list[tuple[int, int, int, int]]:
    """Start and end in ``b`` and in ``a`` of the passages that the words of both share, from the ``equal`` runs at each shift.

    The runs are chained across a few changed words, first at one shift, then across words
    put in or left out. No part of ``b`` is in two passages.
    """

    def alike(part: tuple[int, ...]) -> bool:
        sizes = part[1] - part[0] + part[3] - part[2] - 2 * (SHINGLE - 1)
        return part[4] >= LEAST_SIMILARITY * (sizes - part[4])

    def chained(parts: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
        chains: list[tuple[int, ...]] = []
        for part in parts:
            to, to_end, at, at_end, n = part
            last = chains[-1] if chains else (0, 0, 0, 0, 0)
            longer = (last[0], to_end, last[2], at_end, last[4] + n)
            if 0 <= to - last[1] <= MOST_CHANGED and 0 <= at - last[3] <= MOST_CHANGED and last[4] and alike(longer):
                chains[-1] = longer
            elif to >= last[1]:
                chains.append(part)
            elif to_end - to > last[1] - last[0]:
                chains[-1] = part
        return chains

    parts = [part for runs in equal for part in chained([(to, to + n, at, at + n, n - SHINGLE + 1) for at, to, n in runs])]
    def lengthened(part: tuple[int, ...]) -> tuple[int, ...]:
        """A part that is a little too short, with the changed words at its ends that make it long enough."""
        to, to_end, at, at_end, n = part
        missing = LEAST_WORDS - min(to_end - to, at_end - at)
        if missing <= 0:
            return part
        ahead = min(missing, to, at)
        behind = min(missing - ahead, len(b) - to_end, len(a) - at_end)
        return to - ahead, to_end + behind, at - ahead, at_end + behind, n

    def is_long(part: tuple[int, ...]) -> bool:
        return min(part[1] - part[0], part[3] - part[2]) >= LEAST_WORDS

    found = chained(sorted(parts))
    passages = [part for part in found if is_long(part)]
    for part in map(lengthened, [part for part in found if not is_long(part)]):
        if is_long(part) and alike(part) and all(part[0] >= p[1] or part[1] <= p[0] for p in passages):
            passages.append(part)
    return sorted(part[:4] for part in passages)


def _aligned(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Passages of pairs of texts, of which the words from ``source_from`` and ``text_from`` on are given."""
    for columns in batches:
        rows = []
        for source, text, of_pair, *begin in zip(*columns, strict=True):
            source_from, text_from = (n.as_py() for n in begin)
            a, b, shifts = source.values.to_numpy(), text.values.to_numpy(), [s + source_from - text_from for s in of_pair.as_py()]
            runs = [_equal_runs(a, b, shift) for shift in set(shifts)]
            passages = shared_passages(a, b, runs)
            equal = [(to, to + n) for of_shift in runs for _, to, n in of_shift if n >= LEAST_WORDS]
            rows.append({
                "passages": [{"start": p[0] + text_from, "end": p[1] + text_from,
                              "source_start": p[2] + source_from, "source_end": p[3] + source_from} for p in passages],
                "equal": [{"start": s + text_from, "end": e + text_from} for s, e in equal
                          if any(p[0] <= s and e <= p[1] for p in passages)]})
        yield pa.array(rows, _ALIGNED)


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` of ``source, row, shifts`` that share passages, with these and the ids of both.

    The shorter text of a pair is sent to the longer one, of which only the part that it can lie on is compared.
    So a long text in many pairs isn't repeated for each.
    """
    sizes = texts.select("row", "size")
    sized = pairs.join(sizes, "row").join(sizes.toDF("source", "source_size"), "source")
    source_moves = F.col("source_size") < F.col("size")
    moving = sized.select("source", "row", "shifts", source_moves.alias("source_moves"),
                          F.when(source_moves, F.col("source")).otherwise(F.col("row")).alias("short"),
                          F.when(source_moves, F.col("row")).otherwise(F.col("source")).alias("long"))
    both = moving.join(texts.select(F.col("row").alias("short"), F.struct("id", "words").alias("s")), "short").join(
        texts.select(F.col("row").alias("long"), F.struct("id", "words").alias("l")), "long")
    moves, low, high = F.col("source_moves"), F.array_min("shifts"), F.array_max("shifts")
    begin = F.greatest(F.when(moves, low).otherwise(-high), F.lit(0))
    end = F.size("s.words") + F.when(moves, high).otherwise(-low)
    part = both.select("source", "row", "shifts", "source_moves", "s", F.col("l.id").alias("long_id"), begin.alias("begin"),
                       F.slice("l.words", begin + 1, F.greatest(end - begin, F.lit(0))).alias("part"))
    whole, cut = F.col("s.words"), F.col("part")
    found = F.arrow_udf(_aligned, ALIGNED)(
        F.when(moves, whole).otherwise(cut), F.when(moves, cut).otherwise(whole), "shifts",
        F.when(moves, 0).otherwise(F.col("begin")), F.when(moves, F.col("begin")).otherwise(0))
    return part.select("source", "row", F.when(moves, F.col("s.id")).otherwise(F.col("long_id")).alias("source_id"),
                       F.when(moves, F.col("long_id")).otherwise(F.col("s.id")).alias("id"), found.alias("found")).select(
        "source", "row", "source_id", "id", "found.*").where(F.size("passages") > 0)


def _pairs(places: DataFrame) -> DataFrame:
    return places.groupBy("source", "row").agg(F.collect_set(F.col("shift").cast("int")).alias("shifts"))


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, start, end, source_id, source_start, source_end`` for each passage that a text shares with an earlier one.

    Places are word numbers, ends exclusive. Both passages have 50 words or more and, as sets of five-word
    shingles, a Jaccard similarity of about 0.8 or more. White space and the case of A to Z are
    ignored. Repeated rows are texts that share everything; NULL, empty and short texts share nothing.
    """
    with only_last_kept(docs.sparkSession), few_rows_at_once(docs.sparkSession), shuffles_removed(docs.sparkSession):
        return _passages(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")))


def _passages(docs: DataFrame) -> DataFrame:
    # Rows are numbered in a single read, since another one may split the files differently.
    texts = saved(docs.select(F.monotonically_increasing_id().alias("row"), "id",
                              F.arrow_udf(_words_of, "array<int>")("text").alias("words")).withColumn("size", F.size("words")), "passage-words")
    windows = texts.select("row", F.explode(F.arrow_udf(_windows, WINDOWS)("words")).alias("w")).select("row", "w.*")
    shared = saved(_with_ends(windows, "at"), "shared-windows")
    at, source_at, latest_at = F.col("at"), F.col("source_at"), F.col("latest_at")
    pairs = saved(_pairs(shared.where((F.col("row") != F.col("source")) & _wide(at, source_at)).select(
        "source", "row", (_place(at) - _place(source_at)).alias("shift"))), "passage-pairs")
    found = saved(_compared(pairs, texts), "first-passages")

    equal = found.where(F.size("equal") > 0).groupBy("row").agg(F.flatten(F.collect_list("equal")).alias("equal")).select(
        "row", F.arrow_udf(_joined, "array<struct<start: int, end: int>>")("equal").alias("equal"))
    in_equal = F.exists("equal", lambda e: (e["start"] <= _place(at)) & (_place(at) + SHINGLE <= e["end"]))
    with_latest = shared.where((F.col("row") != F.col("latest")) & (F.col("row") != F.col("source")) & _wide(at, latest_at)).join(
        equal, "row", "left").where(~F.coalesce(in_equal, F.lit(False))).select(
        F.col("row").alias("source"), F.col("latest").alias("row"), (_place(latest_at) - _place(at)).alias("shift"))
    more = _pairs(with_latest.unionByName(_changed_runs(texts, shared, found))).join(pairs.withColumnRenamed("shifts", "before"), ["source", "row"], "left")
    # Pairs that come up again at other shifts are compared anew, at all of them.
    before = F.coalesce("before", F.array().cast("array<int>"))
    more = saved(more.where(F.size(F.array_except("shifts", before)) > 0).select(
        "source", "row", F.array_union("shifts", before).alias("shifts")), "more-pairs")
    passages = found.join(more, ["source", "row"], "left_anti").unionByName(_compared(more, texts))
    return saved(passages.select("id", "source_id", F.explode("passages").alias("p")).select(
        "id", "p.start", "p.end", "source_id", "p.source_start", "p.source_end"), "passages")


def _changed_runs(texts: DataFrame, shared: DataFrame, found: DataFrame) -> DataFrame:
    """``source, row, shift`` of texts that share a passage but for one word, where ``found`` does not show it yet.

    Texts whose passages are all found already, with the same first text, are not looked up among themselves.
    """
    def ranges(of: DataFrame) -> DataFrame:
        return of.groupBy("row").agg(F.flatten(F.collect_list("equal")).alias("equal"), F.flatten(F.collect_list("found")).alias("found"))

    both = found.select("row", "equal", F.transform("passages", lambda p: F.struct(p["start"], p["end"])).alias("found")).unionByName(
        found.select(F.col("source").alias("row"), F.slice("equal", 1, 0).alias("equal"),
                     F.transform("passages", lambda p: F.struct(p["source_start"].alias("start"), p["source_end"].alias("end"))).alias("found")).distinct())

    def passages(places: DataFrame, of: Callable[..., Iterator[pa.Array]], kind: str, label: str) -> DataFrame:
        listed = F.explode(F.arrow_udf(of, kind)("words", "places")).alias("r")
        return saved(texts.join(places, "row").select("row", listed).select("row", "r.*"), label)

    # Each list of places is made from a much larger table, which is removed before the next one is written.
    with only_last_kept(texts.sparkSession):
        places = shared.groupBy("row").agg(F.collect_list("at").alias("windows")).join(ranges(both), "row", "left").select(
            "row", F.arrow_udf(_places, "array<int>")("windows", "equal", "found").alias("places"))
        halves = passages(saved(places.where(F.size("places") > 0), "open-places"), _halves, HALVES, "passage-halves")
        known = F.col("at").bitwiseAND(1)
        common = _in_several(halves, "at", all_known=F.min(known))
        wanted = saved(common.groupBy("row").agg(F.collect_set(F.col("at") - known + F.col("all_known")).alias("places")), "common-halves")
    with only_last_kept(texts.sparkSession):
        gaps = passages(wanted, _gaps, PARTS, "passage-gaps")
        common = _in_several(gaps, "at")
        wanted = saved(common.groupBy("row").agg(F.collect_set("at").alias("places")), "common-gaps")
    runs = passages(wanted, _runs, RUNS, "passage-runs")
    same = _with_ends(runs, "first", "last").where("row <> source")
    # A word put in or left out moves what comes after it.
    return same.select("source", "row", F.explode(F.array(F.col("first") - F.col("source_first"), F.col("last") - F.col("source_last"))).alias("shift"))
