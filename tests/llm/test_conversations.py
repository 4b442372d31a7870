"""Conversation repair against exhaustive search, on made-up turns."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from wharf.llm.conversations import cheapest_edits, repair, repaired_turns

FAULTS = ["", "blank", "duplicate", "truncated"]
SYMBOLS = [initial + fault for initial in "suax" for fault in FAULTS]
SOUND = re.compile("(s?(ua)+)?")


def exhaustive(symbols) -> tuple[int, str]:
    """The best of all edits with up to two insertions in each gap."""
    inserts = [(2 * k, "I" * k, "".join(roles)) for k in range(3) for roles in itertools.product("ua", repeat=k)]
    options = [inserts]
    for symbol in symbols:
        left = symbol.endswith("truncated")
        turn = [(3, "D", "")]
        if not symbol.endswith(("blank", "duplicate")):
            turn += [(int(left), "K", symbol[0]), (2 + left, "R", "u"), (2 + left, "R", "a")]
        options += [turn, inserts]
    return min((sum(c for c, _, _ in way), "".join(e for _, e, _ in way)) for way in itertools.product(*options)
               if SOUND.fullmatch("".join(r for _, _, r in way)))


def step_by_step(symbols) -> tuple[int, str]:
    """The same for any length: the best edits up to each turn, for each state of the pattern."""
    after = {("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u", ("", "s"): "s"}

    def with_inserts(best):
        for _ in range(3):
            for state, (cost, audit) in list(best.items()):
                for role in "ua":
                    if (state, role) in after:
                        best[after[state, role]] = min(best.get(after[state, role], (9**9, "")), (cost + 2, audit + "I"))
        return best

    best = with_inserts({"": (0, "")})
    for symbol in symbols:
        then = {}
        for state, (cost, audit) in best.items():
            ways = [(3, "D", state)]
            if not symbol.endswith(("blank", "duplicate")):
                left = symbol.endswith("truncated")
                ways += [(left + 2 * (e == "R"), e, after[state, r]) for e, r in [("K", symbol[0]), ("R", "u"), ("R", "a")]
                         if (state, r) in after]
            for more, edit, to in ways:
                then[to] = min(then.get(to, (9**9, "")), (cost + more, audit + edit))
        best = with_inserts(then)
    return min(best[state] for state in ("", "a") if state in best)


def found(symbols) -> tuple[int, str]:
    cost, edits = cheapest_edits(symbols)
    return cost, "".join(edit for edit, _ in edits)


def test_edits_equal_exhaustive_search():
    for n in range(3):
        for symbols in itertools.product(SYMBOLS, repeat=n):
            assert found(symbols) == exhaustive(symbols) == step_by_step(symbols), symbols


def test_long_runs_equal_a_step_by_step_search():
    rng = random.Random(4)
    for _ in range(300):
        symbols = [s for _ in range(rng.randint(1, 6)) for s in [rng.choice(SYMBOLS)] * rng.choice([1, 1, 2, 3, 9, 40])]
        assert found(symbols) == step_by_step(symbols), symbols


def _turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id BIGINT, turn INT, role STRING, text STRING, audit STRING")


def test_report_and_repaired_turns(spark):
    rows = [(1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Yes?", None), (1, 1, "assistant", "Yes?", None), (1, 4, "user", "no end", None),
            (2, None, None, None, None), (None, 3, "system", "Be kind.", None), (None, 4, "user", "a.", None), (3, 1, "user", "a. \n", None),
            (3, 2, "user", "b!", None)]
    got = {r.conv_id: r for r in repair(_turns(spark, rows).repartition(5)).collect()}
    assert {k: tuple(r)[1:8] for k, r in got.items()} == {
        1: (2, 0, 1, 1, 1 + 0, 6, "KKDD"), 2: (0, 1, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 2, "KKI"), 3: (0, 0, 0, 0, 1, 2, "KR")}
    turns = sorted((str(r.conv_id), r.turn, r.role, r.text) for r in repaired_turns(_turns(spark, rows)).collect())
    assert turns == [("1", 0, "user", "Hi."), ("1", 1, "assistant", "Yes?"), ("3", 0, "user", "a. \n"), ("3", 1, "assistant", "b!"),
                     ("None", 0, "system", "Be kind."), ("None", 1, "user", "a."), ("None", 2, "assistant", "")]
    for key, row in got.items():
        lines = "\n".join(f"{role}:{text}" for k, _, role, text in turns if k == str(key))
        assert row.repaired_sha256 == hashlib.sha256(lines.encode()).hexdigest()


def test_long_conversations_texts_and_other_names(spark):
    text = "word " * 2_000_000
    rows = [("user" if k % 2 else "system", k, text if k < 3 else f"{k}.") for k in range(20_000)]
    turns = spark.createDataFrame(rows, "role STRING, turn BIGINT, text STRING").selectExpr("'one' AS name", "*")
    row = repair(turns, "name").first()
    assert (row["name"], row.gaps, row.blank, row.duplicate, row.truncated) == ("one", 0, 0, 1, 2)
    assert repair(turns.limit(0), "name").count() == 0
    with pytest.raises(TypeError):
        repair(turns.selectExpr("1.5D AS conv_id", "*"))
