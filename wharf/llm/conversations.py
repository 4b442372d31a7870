"""Repair of conversations whose turns were lost, repeated, emptied, cut off or given to the wrong speaker.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. ``repair`` finds the cheapest edits that make one, in four steps:

1. Each turn becomes a symbol: the first letter of its role and its fault. Equal neighbours are
   collapsed into a run.
2. The parts of a sound conversation are the states of a small automaton. A symbol's transition
   says what it costs to get from state to state over one turn; in min-plus algebra the transition over a run
   is a power of it, put together from cached squares.
3. From the end to the start, each run gets the least cost that is left after it.
4. From the start, the edits are unrolled; of equally cheap ones the first in alphabetical order.

Spark brings the turns of a conversation together in order, with repeats marked. Only symbols and,
beyond a few megabytes, a temporary file with the texts are held for the conversation at hand, so
its length is not limited by memory. One task repairs a whole conversation, because the digest of
the repaired text can only be taken in order.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
DELETE_COST, CHANGE_COST, TRUNCATED_COST = 3, 2, 1
ENDS = ".!?"
SPACES = " \t\n\x0b\x0c\r"
HELD_BYTES = 1 << 23

Costs = tuple[int, int, int, int]
#: States: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEVER = 1 << 60
#: The next speaker in each state other than the system, and the state after that turn.
_NEXT_ROLE = ("user", "user", "assistant", "user")
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
#: What is left to insert after the last turn.
_AT_END: Costs = (0, 2 * CHANGE_COST, CHANGE_COST, 0)


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn that is kept as it is, or None if it can't stand here."""
    if state == _START and initial == "s":
        return _SYSTEM
    return _NEXT[state] if _NEXT_ROLE[state][0] == initial else None


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with one turn: the edit's letter, its cost and the state after it."""
    initial, fault = symbol[:1], symbol[1:]
    yield "D", DELETE_COST, state
    if fault not in (BLANK, DUPLICATE):
        left = TRUNCATED_COST if fault == TRUNCATED else 0
        after = _kept(state, initial)
        if after is not None:
            yield "K", left, after
        yield "R", CHANGE_COST + left, _NEXT[state]


def _product(a: tuple[Costs, ...], b: tuple[Costs, ...]) -> tuple[Costs, ...]:
    return tuple(tuple(min(x + y for x, y in zip(row, column, strict=True)) for column in zip(*b, strict=True)) for row in a)


@lru_cache(maxsize=4096)
def _squared(symbol: str, times: int) -> tuple[Costs, ...]:
    """The transition over ``2 ** times`` turns of one symbol, insertions before them included."""
    if times:
        half = _squared(symbol, times - 1)
        return _product(half, half)
    inserts = [[_NEVER] * 4 for _ in range(4)]
    turn = [[_NEVER] * 4 for _ in range(4)]
    for state in range(4):
        after, cost = state, 0
        for _ in range(3):
            inserts[state][after] = min(inserts[state][after], cost)
            after, cost = _NEXT[after], cost + CHANGE_COST
        for _, cost, after in _edits(symbol, state):
            turn[state][after] = min(turn[state][after], cost)
    return _product(tuple(map(tuple, inserts)), tuple(map(tuple, turn)))


@lru_cache(maxsize=1 << 16)
def _before(symbol: str, length: int, after: Costs) -> Costs:
    """The least costs left before a run, from those left after it."""
    for times in range(length.bit_length()):
        if length >> times & 1:
            after = tuple(min(x + y for x, y in zip(row, after, strict=True)) for row in _squared(symbol, times))
    return after


def _unroll(symbol: str, length: int, state: int, after: Costs) -> Iterator[tuple[str, int]]:
    """The edits of a run and the state after each, halving long runs so that few costs are held."""
    if length > 1:
        half = length // 2
        for edit, state in _unroll(symbol, half, state, _before(symbol, length - half, after)):
            yield edit, state
        yield from _unroll(symbol, length - half, state, after)
        return
    before = _before(symbol, 1, after)
    while True:
        options = {edit: (cost + after[then], then) for edit, cost, then in _edits(symbol, state)}
        options["I"] = CHANGE_COST + before[_NEXT[state]], _NEXT[state]
        edit = min(e for e, (cost, _) in options.items() if cost == before[state])
        state = options[edit][1]
        yield edit, state
        if edit != "I":
            return


def cheapest_edits(symbols: Iterable[str]) -> tuple[int, Iterator[tuple[str, int]]]:
    """The cost of the best repair, and its edits in order with the state after each.

    A symbol is a role's first letter followed by the turn's fault, if any. Edits are K (keep), R
    (give to the other speaker), D (delete) and I (insert an empty turn).
    """
    left, runs = _AT_END, []
    for symbol, run in reversed([(s, sum(1 for _ in run)) for s, run in groupby(symbols)]):
        runs.append((symbol, run, left))
        left = _before(symbol, run, left)

    def edits() -> Iterator[tuple[str, int]]:
        state = _START
        for symbol, length, after in reversed(runs):
            for edit, state in _unroll(symbol, length, state, after):
                yield edit, state
        while _AT_END[state]:
            state = _NEXT[state]
            yield "I", state

    return left[_START], edits()


class _Conversation:
    """The turns of one conversation, in order: what the report needs, and the texts for the repair."""

    def __init__(self, key: object):
        self.key, self.symbols, self.texts = key, [], tempfile.SpooledTemporaryFile(HELD_BYTES)
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.illegal, self.first_turn, self.last_turn, self.n_turns, self.initial = 0, None, None, 0, None

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if fault:
            self.faults[fault] += 1
        initial = role[:1]
        self.illegal += bool(self.symbols) and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.symbols.append(_interned(initial, fault))
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.n_turns = turn, self.n_turns + 1
        pickle.dump((role, text), self.texts)

    def repaired(self, audit: list[str], edits: Iterable[tuple[str, int]]) -> Iterator[tuple[str, str]]:
        """The turns after the edits, whose letters are added to ``audit``."""
        self.texts.seek(0)
        for edit, state in edits:
            audit.append(edit)
            role, text = ("", "") if edit == "I" else pickle.load(self.texts)
            if edit != "D":
                yield role if edit == "K" else "user" if state == _USER else "assistant", text
        self.texts.close()


@lru_cache(maxsize=4096)
def _interned(initial: str, fault: str) -> str:
    return initial.ljust(1, "\0") + fault


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[_Conversation]:
    current = None
    for batch in batches:
        for key, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or key != current.key:
                if current is not None:
                    yield current
                current = _Conversation(key)
            current.add(*turn)
    if current is not None:
        yield current


#: Columns of the results after the conversation's name, as Spark types.
REPORT = {"gaps": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint", "illegal": "bigint",
          "cost": "bigint", "audit": "string", "repaired_sha256": "string"}
TURNS = {"turn": "bigint", "role": "string", "text": "string"}
_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
_OUT_ROWS, _OUT_CHARS = 10_000, 1 << 22


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for one in _conversations(batches):
        cost, edits = cheapest_edits(one.symbols)
        audit, digest, between = [], hashlib.sha256(), b""
        for role, text in one.repaired(audit, edits):
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        gaps = one.last_turn - one.first_turn + 1 - one.n_turns if one.n_turns else 0
        yield one.key, gaps, *one.faults.values(), one.illegal, cost, "".join(audit), digest.hexdigest()


def _repaired_turns(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for one in _conversations(batches):
        for place, (role, text) in enumerate(one.repaired([], cheapest_edits(one.symbols)[1])):
            yield one.key, place, role, text


def _in_batches(rows: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]], columns: dict[str, str]):
    """A function for ``mapInArrow`` that hands on what ``rows`` yields, in batches of bounded size."""
    def batch(held: list[tuple]) -> pa.RecordBatch:
        arrays = [pa.array(values, _ARROW[kind]) for values, kind in zip(zip(*held, strict=True), columns.values(), strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names=list(columns))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows(batches):
            held.append(row)
            size += sum(len(value) for value in row if isinstance(value, str))
            if len(held) >= _OUT_ROWS or size >= _OUT_CHARS:
                yield batch(held)
                held, size = [], 0
        if held:
            yield batch(held)

    return run


def _in_order(turns: DataFrame, key: str) -> DataFrame:
    """The turns of each conversation together and in order, each with its first fault.

    Turns of equal number are ordered by role and text. All steps after the first one work within
    the partitions that it makes.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select(F.col(key).alias("key"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.repartition("key")
    same = Window.partitionBy("key", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    said = F.rtrim(F.col("text"), F.lit(SPACES))
    fault = (F.when(said == "", BLANK).when(F.col("nth") > 1, DUPLICATE)
             .when(~F.right(said, F.lit(1)).isin(*ENDS), TRUNCATED).otherwise(""))
    marked = rows.withColumn("nth", F.row_number().over(same)).select("key", "turn", "role", "text", fault.alias("fault"))
    return marked.sortWithinPartitions("key", F.col("turn").asc_nulls_first(), "role", "text", F.col("fault") == DUPLICATE)


def _run(turns: DataFrame, key: str, rows: Callable, columns: dict[str, str]) -> DataFrame:
    kind = turns.schema[key].dataType.simpleString()
    if kind not in _ARROW:
        raise TypeError(f"conversations must be named by whole numbers or text, not {kind}")
    columns = {"key": kind} | columns
    schema = ", ".join(f"{name} {of}" for name, of in columns.items())
    return _in_order(turns, key).mapInArrow(_in_batches(rows, columns), schema).withColumnRenamed("key", key)


def repair(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: what is wrong with it, the cheapest repair and a digest of the result.

    ``turns`` has the columns ``key``, ``turn``, ``role`` and ``text``; others are left out. NULL
    text or role counts as empty, NULL turns come first, and a NULL ``key`` is a conversation of
    its own. Each turn has at most one fault: ``blank`` without anything but white space,
    ``duplicate`` if role and text stood earlier, ``truncated`` if it doesn't end with . ! or ?
    ``gaps`` counts missing turn numbers and ``illegal`` neighbours whose roles don't follow
    each other. ``audit`` has a letter for each edit, see ``cheapest_edits``. ``repaired_sha256`` is
    taken over the lines ``role:text``. An empty table gives no rows.
    """
    return _run(turns, key, _reports, REPORT)


def repaired_turns(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The conversations after their repair: ``key``, ``turn`` counted from 0, ``role`` and ``text``.

    Takes the same rows as ``repair``. A conversation of which nothing is left has no row.
    """
    return _run(turns, key, _repaired_turns, TURNS)
