"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every figure is a built-in expression over the document's own text, so a document is
judged without a shuffle and the plan is the same for any number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wharf.llm.words import let, words

#: Very common words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or",
    "that", "the", "this", "to", "was", "with",
    "auf", "das", "den", "der", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "aux", "avec", "dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "par", "pour",
    "que", "qui", "sur", "un", "une",
    "con", "del", "el", "las", "los", "no", "para", "por", "se", "su", "y",
)

#: A document fails outright with fewer words, or with a larger share of words in repeated windows.
LEAST_WORDS = 10
WINDOW = 5
MOST_REPEATED_PERCENT = 20


@dataclass(frozen=True)
class Rule:
    """Keeps texts whose ``ratio`` lies in [``low``, ``high``]; texts under ``from_words`` words pass.

    Ratios of short texts say little: one sentence may well hold no stop word.
    """

    ratio: str
    low: float = 0.0
    high: float = float("inf")
    from_words: int = 0


#: Each rule names one of ``RATIOS``.
RULES = (
    Rule("mean_word_length", low=2, high=12),
    Rule("symbols_per_word", high=0.1),
    Rule("stop_word_share", low=0.06, from_words=50),
    Rule("duplicate_line_share", high=0.4),
)


def _windows(hashes: Column, width: int) -> Column:
    """A hash of every run of ``width`` words; empty where the text is shorter."""
    return let(hashes, lambda h: F.when(F.size(h) >= width, F.transform(
        F.sequence(F.lit(0), F.size(h) - width),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)]),
    )).otherwise(F.array().cast("array<bigint>")))


def _covered(windows: Column, width: int) -> Column:
    """Words lying in a window that occurs at least twice, by sorting the windows with their places."""
    marked = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    repeated = let(marked, lambda m: F.filter(
        m,
        lambda x, j: (F.coalesce(F.get(m, j - 1)["w"] == x["w"], F.lit(False))
                      | F.coalesce(F.get(m, j + 1)["w"] == x["w"], F.lit(False))),
    ))
    starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
    steps = let(starts, lambda s: F.transform(
        s, lambda start, j: F.least(F.lit(width), F.coalesce(F.get(s, j + 1) - start, F.lit(width)))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with counts over its whole text (NULL counts as empty).

    Words, lines and windows are columns of their own, each computed once and used several times.
    """
    parts = docs.select(F.struct("*").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "doc", "text", words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    ).select("*", _windows(F.transform("words", lambda word: F.xxhash64(word)), WINDOW).alias("windows"))
    return parts.select(
        "doc",
        F.size("words").alias("n_words"),
        F.char_length(F.concat_ws("", "words")).alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.filter("words", lambda word: F.lower(word).isin(*STOP_WORDS))).alias("n_stop_words"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _covered(F.col("windows"), WINDOW))
        .otherwise(0).alias("n_repeat_words"),
    )


#: The ratios that rules name; NULL where the text has no word.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
}


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """All rules as one expression over the columns of ``measure``."""

    def passed(rule: Rule) -> Column:
        part, whole = RATIOS[rule.ratio]
        ratio = F.col(part) / F.nullif(F.col(whole), F.lit(0))
        return (F.col("n_words") < rule.from_words) | ratio.between(rule.low, rule.high)

    return F.coalesce(reduce(and_, map(passed, rules), F.lit(True)), F.lit(False))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The columns of ``measure`` with ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over a fifth of the words lie in repeated 5-word
    windows. ``kept``: not so, and every rule holds. NULL and empty texts have no words and fail.
    Rows are judged one by one: repeated rows get equal verdicts, an empty table gives an empty
    result, and further columns of ``docs`` stay inside ``doc`` whatever their names.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED_PERCENT)
    return measure(docs, text).withColumns({"base_failed": failed, "kept": ~failed & verdict(rules)})


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their own columns."""
    # Spark would move a plain filter below the measures and take these again for every use in it. It
    # moves none below a row number, which is never negative.
    kept = F.col("kept") & (F.monotonically_increasing_id() >= 0)
    return judge(docs, rules, text).select("doc", kept.alias("kept")).where("kept").select("doc.*")
