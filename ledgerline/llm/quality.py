"""Quality rules for texts as a short-circuit cascade.

Every rule is a Spark SQL condition under which a text is rejected. A sample
shows what each rule costs and how many texts it rejects; rules run in the
order of rejections per cost, and a text that one rule rejects is spared the
rest. The order changes how long the cascade takes, never its verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import WORD, session_of, texts_of

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def word_chars(text: Column, words: Column) -> Column:
    """Characters in words."""
    return F.length(F.translate(text, SPACES, "")).cast("long")


def symbols(text: Column, words: Column) -> Column:
    return (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")


def repeated_lines(text: Column, words: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bound(lines, lambda own: (F.size(own) - F.size(F.array_distinct(own))).cast("long"))


def repeated_words(text: Column, words: Column) -> Column:
    """Words in windows of eight words that occur twice or more, the first occurrence included.

    Windows are compared by hash. Most texts repeat none, which counting the
    distinct ones shows; for the others, equal windows become neighbours by
    sorting, and the places they cover are added up without counting overlaps
    twice.
    """
    count = F.size(words) - WINDOW_WORDS + 1
    windows = F.when(
        count > 0, F.transform(F.sequence(F.lit(1), count), lambda at: F.xxhash64(F.slice(words, at, WINDOW_WORDS)))
    )

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda key, at: F.struct(key.alias("key"), at.alias("at"))))
        twice = bound(
            ordered,
            lambda own: F.filter(
                own,
                lambda entry, at: (entry["key"] == F.get(own, at - 1)["key"]).eqNullSafe(True)
                | (entry["key"] == F.get(own, at + 1)["key"]).eqNullSafe(True),
            ),
        )
        places = F.array_sort(F.transform(twice, lambda entry: entry["at"]))
        start = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("words"))
        return F.aggregate(
            places,
            start,
            lambda sofar, at: F.struct(
                at.alias("last"), (sofar["words"] + F.least(F.lit(WINDOW_WORDS), at - sofar["last"])).alias("words")
            ),
            lambda sofar: sofar["words"].cast("long"),
        )

    return bound(
        windows,
        lambda own: F.when(F.size(F.array_distinct(own)) < F.size(own), covered(own)).otherwise(F.lit(0).cast("long")),
    )


#: What rules measure; each takes the text and its words.
MEASURES: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words).cast("long"),
    "word_chars": word_chars,
    "n_symbols": symbols,
    "n_dup_lines": repeated_lines,
    "n_repeat_words": repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """Rejects a text if ``rejects`` holds for the measures, given as a function of their names."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


#: Too short or repetitive to learn from.
BASE_RULES = (
    Rule("short", lambda of: of("n_words") < 20),
    Rule("repetitive", lambda of: 100 * of("n_repeat_words") > 30 * of("n_words")),
)
#: Symbols instead of prose, words of implausible length, pages of equal lines.
MORE_RULES = (
    Rule("symbols", lambda of: 10 * of("n_symbols") > of("n_words") * 5),
    Rule("word_length", lambda of: ~of("word_chars").between(2 * of("n_words"), 20 * of("n_words"))),
    Rule("equal_lines", lambda of: 4 * of("n_dup_lines") > of("n_words")),
)


def with_words(docs: DataFrame) -> DataFrame:
    """(doc_id, text, words): a NULL text as the empty one, and its words."""
    return texts_of(docs, "doc_id").select(
        "doc_id", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words")
    )


def measured(name: str) -> Column:
    return MEASURES[name](F.col("text"), F.col("words"))


def on_words(use: Callable[[Callable[[str], Column]], Column]) -> Column:
    """``use`` of the measures of column ``text``, whose words are found once.

    As a filter's condition the words would otherwise be searched for anew at
    every place that mentions them.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return bound(words, lambda own: use(lambda name: MEASURES[name](text, own)))


def ranked(docs: DataFrame, rules: tuple[Rule, ...], sample_rows: int = 500) -> list[Rule]:
    """The rules by rejected texts per second, measured on the first ``sample_rows`` rows.

    Spark reads no more partitions than these rows need, and sends one
    boolean a row to the driver.
    """
    rates = []
    for rule in rules:
        judged = docs.select(F.coalesce(on_words(rule.rejects), F.lit(False)).alias("rejected"))
        began = time.perf_counter()
        rejected = sum(row.rejected for row in judged.take(sample_rows))
        rates.append((rejected + 0.5) / (time.perf_counter() - began))
    return [rule for _, rule in sorted(zip(rates, rules, strict=True), key=lambda pair: -pair[0])]


def verdict(rules: list[Rule], of: Callable[[str], Column]) -> Column:
    """Whether a text is kept: the first rule that rejects it ends the cascade."""
    kept = F.lit(True)
    for rule in reversed(rules):
        kept = F.when(rule.rejects(of), F.lit(False)).otherwise(kept)
    return kept


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, all columns unchanged. NULL texts have no words and go."""
    session_of(docs)
    rules = ranked(docs, BASE_RULES + MORE_RULES)
    return docs.where(on_words(lambda of: verdict(rules, of)))


def quality_report(docs: DataFrame) -> DataFrame:
    """Every row's doc_id with all measures, whether a base rule rejects it, and the cascade's verdict."""
    session_of(docs)
    rules = ranked(docs, BASE_RULES + MORE_RULES)
    measures = with_words(docs).select("doc_id", *[measured(name).alias(name) for name in MEASURES])
    failed = BASE_RULES[0].rejects(F.col) | BASE_RULES[1].rejects(F.col)
    return measures.select("*", failed.alias("base_failed"), verdict(rules, F.col).alias("kept"))
