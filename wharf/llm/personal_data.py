"""Find and mask e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find the well-formed ones. A linear-chain conditional random field over word
shapes adds those they miss, such as phone numbers without a country code. Only words with a digit
or an at sign may be personal data; the others part the chain into short pieces, which are
decoded together by Viterbi.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: A word is outside, or begins or continues an item of a kind.
STATES = ("-", *(f"{part}{kind}" for kind in KINDS for part in "BI"))
#: Most labelled rows that training reads.
LABELLED_ROWS = 10_000

# Addresses and numbers in these lines are made up. Marked items are personal data.
LABELLED = (
    "write to <email>jo.li@example.org</email> before noon",
    "contact: <email>sales-7@shop.example.com</email>, or call <phone>(212) 555-0147</phone>",
    "mail <email>a_b+c@mail2.example.net</email>. thanks",
    "reply to <email>max@intranet</email> or <email>r2d2@localhost</email>",
    "call <phone>(030) 555-0188</phone> in the morning",
    "call me at <phone>(415) 555-0102</phone>.",
    "our number is <phone>1 (800) 555-0199</phone> on weekdays",
    "phone <phone>212-555-0123</phone> or <phone>646-555-0177</phone>",
    "fax <phone>020 7946 0018</phone> and phone <phone>020 7946 0991</phone>",
    "tel. <phone>+1 (017) 555-0113</phone> or <phone>+44 20 7946 0000</phone>",
    "<phone>(917) 555-0166</phone> is the number of the office",
    "the server <ip>10.20.30.40</ip> did not answer",
    "from <ip>192.0.2.17</ip> to <ip>198.51.100.23:8080</ip>",
    "host <ip>203.0.113.9/24</ip> was blocked",
    "paid with <card>4000 1234 5678 9017</card> today",
    "card <card>4000-1234-5678-9010</card>, valid until 12/27",
    "card number <card>5100 2200 3300 4409</card> was charged 25.00",
    "use <card>3700 123456 12345</card> for the order",
    "in 2021 there were 365 days and 12 months",
    "the meeting is at 10:30 on 2021-03-14 in room 204",
    "on 14.03.2021 the price rose from 1,299.00 to 1,349.50",
    "version 2.4.1 replaces version 2.3.17 of the library",
    "see pages 112-118 and chapter 3.2 of the 2nd edition",
    "order 20210314 holds 3 items of 25 kg each",
    "serial 9981234567890123 and batch 8812345678901234 were returned",
    "part 4512345678901234567 costs 17 euros",
    "reference 1203948576123 was closed in 1998",
    "id 5f3a9c0b7e1d4a2f8c6b was written to the log",
    "token = \"f00dfeedf00dfeed0123456789abcdef01234567\" is not valid",
    "the ratio was 16:9 and the score 3-2 after 90 minutes",
    "meet @ 5 or @ 6 at the gate",
    "between 1914-1918 and 1939-1945 about 50% were lost",
    "isbn 978-3-16-148410-0 has 400 pages",
    "section 1.2.3.4.5 and figure 7b show 1000 samples",
    "it weighs 5.5 kg, 20% less than the 1st one",
    "flight 447 leaves at 08:15 from gate 22",
    "12345 23456 34567 45678 are the winning numbers",
    "1 2 3 4 5 6 7 8 9 10",
    "follow @made_up_name99 for 10 more tips",
)

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_MARKED = re.compile(r"<(\w+)>(.*?)</\1>")
_MAYBE = re.compile(r"[0-9@]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats: text that can't match is passed over in one go.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SPANS = "array<struct<kind: string, start: bigint, end: bigint, strict: boolean>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("strict", pa.bool_())]))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before it."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", at + 1)


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """Well-formed items: leftmost first and without overlap within each kind."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


@lru_cache(maxsize=100_000)
def _shape(word: str) -> str:
    """Digits as 9 and letters as a, with runs of letters and of over six digits shortened."""
    core = word.strip("\"'`,;:!?#*$%&|<>[]{}").rstrip(".")
    core = re.sub(r"[0-9]", "9", re.sub(r"[^\W\d_]+", "a", core[:64]))
    return re.sub(r"9{7,}", lambda m: f"9x{min(len(m[0]), 20)}", core)


def _features(words: list[str], i: int) -> tuple[str, ...]:
    before = _shape(words[i - 1]) if i else "^"
    after = _shape(words[i + 1]) if i + 1 < len(words) else "$"
    shape = _shape(words[i])
    return (f"is {shape}", f"kind {re.sub(r'9x?[0-9]*', '9', shape)}", f"at {'@' in shape}", f"dots {shape.count('.')}",
            f"before {before}", f"after {after}", f"both {before} {shape}", f"next {shape} {after}", "any")


@dataclass(frozen=True)
class Model:
    """Weights of a linear-chain conditional random field over ``STATES``."""

    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, words: list[str], i: int) -> np.ndarray:
        known = [k for f in _features(words, i) if (k := self.features.get(f)) is not None]
        return self.weights[known].sum(axis=0)

    def decode(self, chains: list[np.ndarray]) -> list[np.ndarray]:
        """The likeliest states of each chain of scores; chains of like length are decoded together."""
        out: list[np.ndarray] = [np.empty(0, dtype=np.int64)] * len(chains)
        order = sorted(range(len(chains)), key=lambda k: len(chains[k]))
        for size in sorted({len(c) for c in chains}):
            same = [k for k in order if len(chains[k]) == size]
            for states, k in zip(_viterbi(np.stack([chains[k] for k in same]), self.moves), same, strict=True):
                out[k] = states
        return out


def _allowed() -> np.ndarray:
    """0 for moves between states that may follow each other, else a large penalty."""
    penalty = np.zeros((len(STATES), len(STATES)))
    for k, state in enumerate(STATES):
        if state[0] == "I":
            penalty[[j for j, s in enumerate(STATES) if s[1:] != state[1:]], k] = -1e4
    return penalty


def _viterbi(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The best path through each of ``scores`` (chain, place, state); chains start and end outside."""
    best, back = scores[:, 0] + moves[0], []
    for t in range(1, scores.shape[1]):
        paths = best[:, :, None] + moves
        back.append(paths.argmax(axis=1))
        best = paths.max(axis=1) + scores[:, t]
    state = (best + moves[:, 0]).argmax(axis=1)
    path = [state]
    for step in reversed(back):
        state = step[np.arange(len(state)), state]
        path.append(state)
    return np.stack(path[::-1], axis=1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def _labelled_words(line: str) -> tuple[list[str], list[int]]:
    """The words of a marked line and their states."""
    text, spans = "", []
    at = 0
    for m in _MARKED.finditer(line):
        text += line[at:m.start()]
        spans.append((m[1], len(text), len(text) + len(m[2])))
        text += m[2]
        at = m.end()
    text += line[at:]
    words, states = [], []
    for m in _WORD.finditer(text):
        kind = next((s for s in spans if m.start() < s[2] and m.end() > s[1]), None)
        words.append(m[0])
        states.append(0 if kind is None else STATES.index(("B" if m.start() <= kind[1] else "I") + kind[0]))
    return words, states


def train(labelled: DataFrame, turns: int = 300, rate: float = 0.5, decay: float = 1e-3) -> Model:
    """Fit a model to column ``line`` of a small table whose items are marked like ``<ip>1.2.3.4</ip>``.

    At most ``LABELLED_ROWS`` rows are read. The likelihood is raised by gradient steps from zero, so
    the same rows always give the same model.
    """
    chains = []
    for row in labelled.where("line IS NOT NULL").orderBy("line").limit(LABELLED_ROWS).collect():
        words, states = _labelled_words(row["line"])
        inside = [i for i, w in enumerate(words) if _MAYBE.search(w)]
        for group in np.split(np.array(inside), np.flatnonzero(np.diff(inside) > 1) + 1) if inside else []:
            chains.append(([_features(words, i) for i in group], [states[i] for i in group]))
    names = {f: k for k, f in enumerate(sorted({f for fs, _ in chains for g in fs for f in g}))}
    n, longest, n_states = len(chains), max((len(s) for _, s in chains), default=1), len(STATES)
    # One more feature without weight, and outside states, fill up the shorter chains.
    at = np.full((n, longest, 9), len(names))
    gold = np.zeros((n, longest + 2), dtype=np.int64)
    for k, (features, states) in enumerate(chains):
        at[k, :len(states)] = [[names[f] for f in g] for g in features]
        gold[k, 1:len(states) + 1] = states
    filled = np.arange(longest)[None, :] >= np.array([len(s) for _, s in chains], dtype=np.int64)[:, None]
    outside = np.where(np.arange(n_states) == 0, 0.0, -1e4)
    weights, moves, fixed = np.zeros((len(names) + 1, n_states)), np.zeros((n_states, n_states)), _allowed()
    eye = np.eye(n_states)
    for _ in range(turns if n else 0):
        weights[-1] = 0
        scores = np.where(filled[:, :, None], outside, weights[at].sum(axis=2))
        steps = moves + fixed
        ahead = [scores[:, 0] + steps[0]]
        for t in range(1, longest):
            ahead.append(_log_sum(ahead[-1][:, :, None] + steps, 1) + scores[:, t])
        behind = [np.broadcast_to(steps[:, 0], (n, n_states))]
        for t in range(longest - 1, 0, -1):
            behind.append(_log_sum(steps + (scores[:, t] + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _log_sum(ahead[-1] + steps[:, 0], 1)[:, None]
        gap = eye[gold[:, 1:-1]] - np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - total[:, :, None])
        change = np.zeros_like(weights)
        np.add.at(change, at, np.broadcast_to(gap[:, :, None, :], (*at.shape, n_states)))
        move = np.zeros_like(moves)
        for t in range(1, longest):
            both = np.exp(ahead[t - 1][:, :, None] + steps + (scores[:, t] + behind[t])[:, None, :] - total[:, :, None])
            both[filled[:, t]] = 0
            np.add.at(move, (gold[~filled[:, t], t], gold[~filled[:, t], t + 1]), 1)
            move -= both.sum(axis=0)
        weights += rate * (change / max(1, n) ** 0.5 - decay * weights)
        moves += rate * (move / max(1, n) ** 0.5 - decay * moves)
    return Model(names, weights[:-1], moves + fixed)


def _loose_spans(texts: list[str], model: Model) -> list[list[tuple[str, int, int]]]:
    """Items that the model sees in each text."""
    chains, places = [], []
    for row, text in enumerate(texts):
        found = list(_WORD.finditer(text))
        words = [m[0] for m in found]
        inside = [i for i, w in enumerate(words) if _MAYBE.search(w)]
        for group in np.split(np.array(inside), np.flatnonzero(np.diff(inside) > 1) + 1) if inside else []:
            chains.append(np.stack([model.scores(words, i) for i in group]))
            places.append((row, [found[i].span() for i in group]))
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for (row, spans), states in zip(places, model.decode(chains), strict=True):
        for (start, end), state in zip(spans, states.tolist(), strict=True):
            if STATES[state][0] == "B":
                out[row].append((STATES[state][1:], start, end))
            elif state:
                out[row][-1] = (*out[row][-1][:2], end)
    return [[_trimmed(text, *item) for item in items] for text, items in zip(texts, out, strict=True)]


def _trimmed(text: str, kind: str, start: int, end: int) -> tuple[str, int, int]:
    """The item without punctuation around it; an opening bracket of a phone number stays."""
    while end - start > 1 and not text[end - 1].isalnum():
        end -= 1
    while end - start > 1 and not (text[start].isalnum() or text[start] in "(+"):
        start += 1
    return kind, start, end


def _spans(texts: list[str], model: Model) -> list[list[dict]]:
    """Strict spans, and the model's where no strict one lies, by start and kind."""
    maybe = [k for k, text in enumerate(texts) if _MAYBE.search(text)]
    out: list[list[dict]] = [[] for _ in texts]
    for k, loose in zip(maybe, _loose_spans([texts[k] for k in maybe], model), strict=True):
        strict = strict_spans(texts[k])
        starts = np.array(sorted(s for _, s, _ in strict), dtype=np.int64)
        ends = np.array(sorted(e for _, _, e in strict), dtype=np.int64)
        # A span is free if as many strict ones end before it as start before its end.
        free = [s for s in loose if np.searchsorted(starts, s[2]) == np.searchsorted(ends, s[1], side="right")]
        rows = [(start, KINDS.index(kind), end, True) for kind, start, end in strict]
        rows += [(start, KINDS.index(kind), end, False) for kind, start, end in free]
        out[k] = [{"kind": KINDS[kind], "start": s, "end": e, "strict": t} for s, kind, e, t in sorted(rows)]
    return out


def _masked(text: str, spans: list[dict]) -> str:
    parts, at = [], 0
    for span in spans:
        if span["end"] > at:
            parts += [text[at:max(at, span["start"])], f"[{span['kind']}]"] if span["start"] >= at else []
            at = span["end"]
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with the personal data in it as ``spans``.

    A span has a kind, a start and an end (exclusive) in characters, and ``strict`` if a pattern
    found it rather than the model; spans are ordered by start, then by kind as in ``KINDS``. A NULL
    text counts as empty and has none. Repeated rows are searched each; an empty table gives an
    empty result.
    """

    @F.arrow_udf(SPANS)
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(_spans(batch.fill_null("").to_pylist(), model), _SPANS)

    return docs.select(F.struct("*").alias("doc"), spans(F.col(text)).alias("spans"))


def mask_personal_data(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with each item of personal data in ``text`` replaced by its kind, as in ``[email]``."""

    @F.arrow_udf("string")
    def masked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            found = _spans([t or "" for t in texts], model)
            yield pa.array([_masked(t, s) if s else t for t, s in zip(texts, found, strict=True)], pa.string())

    return docs.withColumn(text, masked(F.col(text)))
