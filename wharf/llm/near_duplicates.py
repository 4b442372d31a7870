"""Group near-duplicate texts: BagMinHash signatures, banding, and exact overlap of word shingles.

Texts are compared as bags of five-word shingles by weighted Jaccard similarity. Pairs to verify
come from buckets of equal signature bands. Within a bucket the most central text is compared with the
others, so a large group of copies costs a few pairs for each copy. Where that leaves a bucket in several
classes, its texts are compared by their rarest shingles, so no link between classes is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wharf.llm.batches import TextBatch, mixed, runs, slices
from wharf.llm.components import components
from wharf.llm.saved import saved

#: Words of a shingle, and the least similarity of near-duplicates.
SHINGLE = 5
LEAST_SIMILARITY = 0.8
#: At similarity 0.8, twenty bands of four registers miss a pair once in 38,000.
BANDS, ROWS = 20, 4

#: Bits of the table that tells which texts' shingles are wanted; with more texts than bits it only leaves out fewer.
MARKS = 1 << 24

#: Points of Poisson processes drawn at a time.
POINTS_AT_ONCE = 1 << 18

_REGISTERS = BANDS * ROWS
_STEP = np.uint64(0x9E3779B97F4A7C15)
SIGNATURE = "struct<content: binary, bands: array<bigint>, shingles: array<int>>"


def shingle_hashes(words: np.ndarray, first_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of ``SHINGLE`` words and its text; a shorter text is one shingle."""
    sizes = np.diff(first_word)
    padded = np.append(words, np.zeros(SHINGLE, dtype=np.uint64))
    n = np.where(sizes >= SHINGLE, sizes - SHINGLE + 1, np.minimum(sizes, 1))
    text = np.repeat(np.arange(len(n)), n)
    at = first_word[text] + np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(SHINGLE):
        inside = at + k < first_word[text + 1]
        total = total * _STEP + np.where(inside, padded[at + k], 1)
    return mixed(total), text


def _numbered(shingles: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles ordered by text and hash, with how many equal ones of the text come before each."""
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    first = np.append(len(text) > 0, (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1]))[:len(text)]
    place = np.arange(len(text))
    return shingles, text, place - np.maximum.accumulate(np.where(first, place, 0))


def signatures(shingles: np.ndarray, text: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """BagMinHash registers of each text, from its different ``shingles`` and their ``weights``.

    Weights are cut into the levels [0, 1), [1, 2), [2, 4), ... Each shingle and level has its own
    Poisson process, whose points fall on a register and a weight of that level; those above the
    shingle's weight don't count. A register keeps its earliest point, so two texts agree on it with
    the probability of their weighted Jaccard similarity. Processes run until they are later than all
    registers of their text.
    """
    registers = np.full((n_texts, _REGISTERS), np.inf)
    levels = np.ceil(np.log2(weights)).astype(np.int64) + 1
    source = np.repeat(np.arange(len(weights)), levels)
    level = np.arange(len(source)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 2.0 ** (level - 1))
    width = np.where(level == 0, 1, low)
    state = mixed(shingles[source] + level.astype(np.uint64) * _STEP)
    room, row, time = weights[source] - low, text[source], np.zeros(len(source))
    step, points = 0, 1
    while len(state):
        count = np.arange(step + 1, step + points + 1, dtype=np.uint64)
        random = mixed(state[:, None] + count * _STEP)
        gaps = -np.log(((random >> np.uint64(20)) + np.uint64(1)) * 2.0 ** -44)
        gaps /= width[:, None]
        gaps[:, 0] += time
        # Added one by one, so that the times don't depend on how many points are drawn at once.
        times = np.cumsum(gaps, axis=1)
        register = (((random & np.uint64(0xFFFFF)) * np.uint64(_REGISTERS)) >> np.uint64(20)).astype(np.int64)
        weight = (mixed(random) >> np.uint64(11)) * 2.0 ** -53 * width[:, None]
        counts = weight < room[:, None]
        np.minimum.at(registers, (np.broadcast_to(row[:, None], counts.shape)[counts], register[counts]), times[counts])
        time = times[:, -1]
        going = time < registers.max(axis=1)[row]
        state, room, row, time, width = (x[going] for x in (state, room, row, time, width))
        step += points
        points = max(1, min(64, 2 * points, POINTS_AT_ONCE // max(1, len(state)))) if step > 3 else 1
    return registers


def _signed(batch: TextBatch) -> pa.Array:
    words, n_texts = batch.word_hashes(), len(batch.bounds) - 1
    shingles, text, repeat = _numbered(*shingle_hashes(words, batch.first_word))
    # The n-th copy of a shingle in a text becomes an element of its own, so sets stand for bags.
    elements = (mixed(shingles + repeat.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    first = np.flatnonzero(repeat == 0)
    weights = np.diff(np.append(first, len(text))).astype(float)
    registers = signatures(shingles[first], text[first], weights, n_texts).view(np.uint64).reshape(n_texts, BANDS, ROWS)
    keys = np.zeros((n_texts, BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        keys = mixed(keys * _STEP + registers[:, :, k])
    filled = np.bincount(text, minlength=n_texts) > 0
    ends = np.append(0, np.cumsum(np.bincount(text, minlength=n_texts)))
    content = [blake2b(words[a:b].tobytes(), digest_size=16).digest()
               for a, b in zip(batch.first_word, batch.first_word[1:], strict=False)]
    return pa.StructArray.from_arrays(
        [pa.array(content, pa.binary()),
         pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(filled * BANDS)), pa.int32()),
                                  pa.array(keys[filled].reshape(-1).view(np.int64))),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(elements))],
        names=["content", "bands", "shingles"])


def _signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        parts = slices(pa.RecordBatch.from_arrays([batch], names=["text"]))
        yield pa.concat_arrays([_signed(TextBatch(part["text"])) for part in parts])


def _marked(shingles: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``shingles`` of ``nodes``, and of a few others.

    Shingles are as large as the texts, and most texts are like no other. So each node sets a bit in a
    table of at most ``MARKS`` bits, and only rows whose bit is set go on to be shuffled.
    """
    bit = F.pmod(F.xxhash64("node"), F.lit(MARKS))
    marks = nodes.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("group")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits"))
    return shingles.withColumn("bit", bit).withColumn("group", F.shiftright("bit", 6)).join(F.broadcast(marks), "group").where(
        "shiftright(bits, int(bit & 63)) & 1 = 1").select(*shingles.columns)


def _verified(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The ``pairs`` of nodes ``a, b`` that are similar enough."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = saved(_marked(shingles, nodes), "duplicate-shingles")
    both = pairs.join(wanted.toDF("a", "of_a"), "a").join(wanted.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(shared >= LEAST_SIMILARITY * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _other_pairs(nodes: DataFrame, shingles: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of ``node, label`` rows of different labels that may be similar enough, none left out.

    If every text's shingles are put in the same order, rarest first, similar texts share one of the
    first few. So texts that have only a common passage in common don't meet.
    """
    items = saved(_marked(shingles, nodes).join(nodes, "node").select(
        "node", "label", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")), "duplicate-items")
    common = items.groupBy("shingle").agg(
        F.count("*").alias("texts"), F.min("label").alias("low"), F.max("label").alias("high"))
    rarest = Window.partitionBy("node").orderBy("texts", "shingle")
    first = saved(items.join(common, "shingle").withColumn("place", F.row_number().over(rarest)).where(
        (F.col("place") <= F.col("size") - F.ceil(F.col("size") * LEAST_SIMILARITY) + 1) & (F.col("low") != F.col("high")))
        .select("shingle", "node", "label", "size", (F.col("size") - F.col("place") + 1).alias("ahead")), "duplicate-prefixes")
    other = first.toDF("shingle", "b", "label_b", "size_b", "ahead_b")
    # The first shingle that two texts share has all other shared ones after it, in both.
    needed = (F.col("size") + F.col("size_b")) * (LEAST_SIMILARITY / (1 + LEAST_SIMILARITY)) - 1e-6
    return first.join(other, "shingle").where(
        (F.col("label") < F.col("label_b")) & (F.least("ahead", "ahead_b") >= needed)).select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()


def _linked(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """The ``node, label`` of nodes linked to others, from the ``band, node`` of shared buckets and their ``count`` of nodes.

    First the most central node of each bucket, which shares most buckets with others, is compared with
    the others there. That settles all buckets whose nodes are then in one class. The nodes of the
    others are compared by their rarest shingles.
    """
    members = saved(members.withColumn("weight", F.sum("count").over(Window.partitionBy("node"))), "duplicate-buckets")
    leaders = members.groupBy("band").agg(F.expr("max_by(node, struct(weight, -node))").alias("leader"))
    pairs = members.join(leaders, "band").where("node <> leader").select(
        F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    links = saved(_verified(saved(pairs, "duplicate-pairs"), shingles), "duplicate-links")
    labels = components(links)

    rest = members.join(leaders, "band").where("node <> leader").join(labels, "node", "left").select(
        "band", "node", F.coalesce("label", "node").alias("label"))
    several = rest.groupBy("band").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    open_nodes = saved(rest.join(several, "band", "left_semi").select("node", "label").distinct(), "duplicate-rest")
    more = saved(_verified(saved(_other_pairs(open_nodes, shingles), "duplicate-pairs"), shingles), "duplicate-links")
    return components(links.unionByName(more)) if more.head(1) else labels


def _classes(docs: DataFrame) -> DataFrame:
    """``row, id, class_id, class_row`` of the ``row, id, text`` of ``docs``, which are read once."""
    rows = saved(docs.select("row", "id", F.arrow_udf(_signature, SIGNATURE)("text").alias("s")).select("row", "id", "s.*"), "duplicate-signatures")
    nodes = saved(rows.groupBy("content").agg(F.min("row").alias("node"), F.min("id").alias("least")), "duplicate-contents")
    firsts = rows.join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
    keys = saved(firsts.select(F.col("row").alias("node"), F.explode("bands").alias("band")), "duplicate-bands")
    shared = keys.groupBy("band").count().where("count > 1")
    labels = _linked(keys.join(shared, "band"), rows.select(F.col("row").alias("node"), "shingles"))
    labelled = nodes.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = labelled.groupBy("label").agg(F.min("least").alias("class_id"))
    classes = labelled.join(least, "label").select("content", "class_id", F.col("label").alias("class_row"))
    return rows.select("row", "id", "content").join(classes, "content").select("row", "id", "class_id", "class_row")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``row, id, class_id, class_row`` for each row of ``docs``: the least id of its class, and the class itself.

    Texts are near-duplicates if the bags of their five-word shingles have a Jaccard similarity of 0.8 or
    more; classes join all that are linked by such pairs. White space and the case of A to Z are
    ignored. Texts under five words are alike only if equal; so are NULL and empty ones. Rows with equal
    or NULL ids are documents of their own; a class without any id has none. ``row`` tells the rows of this
    result apart; another read of ``docs`` may number them differently.
    """
    return _classes(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text).alias("text")))


def keep_one(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without further members of a class of near-duplicates, with their own columns.

    The row with the least id stays, a row with an id before one without, and of equal ids the first.
    The rows are saved with their numbers, since a second read may split the files differently.
    """
    docs = saved(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "duplicate-documents")
    classes = saved(_classes(docs.select("row", F.col("doc")[id_column].alias("id"), F.col("doc")[text].alias("text"))).select(
        "class_row", F.struct(F.col("id").isNull().alias("no_id"), "id", "row").alias("rank")), "duplicate-classes")
    classes = classes.select("class_row", "rank", F.col("rank.row").alias("row"))
    firsts = classes.groupBy("class_row").agg(F.min("rank").alias("first")).select(F.col("first.row").alias("row"))
    extra = classes.join(firsts, "row", "left_anti").select("row")
    return docs.join(extra, "row", "left_anti").select("doc.*")
