"""Quality rules for documents: a table of thresholds compiled into one Spark projection.

The measures are lengths, symbol, stop-word and line ratios of the whole text. Everything
is a built-in expression; repeated three-word windows are found by sorting a text's windows
and comparing neighbours, so the work per text grows as n log n and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.common import SPACES, whole_text, words_of

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it with for on as was by at from this be or are he "
    "le la les de des du et en un une que qui est pour dans par sur au avec "
    "der die das und den von zu mit sich auf ist im dem nicht ein eine für "
    "el los las del y se por con no su para al lo como"
).split()


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``low`` and ``high``, bounds included; None leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None


# Ratios per word or per line that has a word.
RULES = (
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.25),
    Rule("stop_word_ratio", 0.05, None),
    Rule("dup_line_ratio", None, 0.5),
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression that is true where every rule holds."""
    verdict = F.lit(True)
    for rule in rules:
        if rule.low is not None:
            verdict = verdict & (F.col(rule.measure) >= rule.low)
        if rule.high is not None:
            verdict = verdict & (F.col(rule.measure) <= rule.high)
    return verdict


def _chars_matching(text: Column, others: str) -> Column:
    return F.char_length(F.regexp_replace(text, others, "")).cast("long")


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with one struct column ``quality`` of all measures and the verdicts.

    Holds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (long), the ratios
    named in the rules, ``base_failed`` and ``kept``. A null or empty text has no words, so
    it fails. Columns of the input are kept as they are; an input column called ``quality``
    is replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "quality"]).alias("row")
    text = F.col("t")
    size = F.greatest(F.col("n") - 2, F.lit(0))
    df = docs.select(row, whole_text(text_col).alias("t"))
    df = df.select("row", "t", words_of(text).alias("w"), F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    df = df.withColumn("n", F.size("w"))
    df = df.select(
        "row", "t", "w", "n", "lines",
        F.slice("w", 1, size).alias("w1"), F.slice("w", 2, size).alias("w2"), F.slice("w", 3, size).alias("w3"),
        F.when(F.col("n") > 2, F.sequence(F.lit(0), F.col("n") - 3)).otherwise(F.array().cast("array<int>")).alias("at"),
    )
    df = df.withColumn("s", F.sort_array(F.arrays_zip("w1", "w2", "w3", "at"))).drop("w1", "w2", "w3", "at")
    df = df.withColumn("s2", F.slice("s", 2, F.greatest(F.size("s"), F.lit(1))))
    same = lambda p: (p.s.w3 == p.s2.w3) & (p.s.w2 == p.s2.w2) & (p.s.w1 == p.s2.w1)
    df = df.withColumn("twice", F.filter(F.arrays_zip("s", "s2"), same)).drop("s", "s2")
    at = F.concat(F.transform("twice", lambda p: p.s["at"]), F.transform("twice", lambda p: p.s2["at"]))
    df = df.withColumn("at", F.sort_array(F.array_distinct(at))).drop("twice")
    df = df.withColumn("next", F.slice("at", 2, F.greatest(F.size("at"), F.lit(1))))
    repeated = F.aggregate(
        F.arrays_zip("at", "next"), F.lit(0), lambda sum_, p: sum_ + F.least(F.lit(3), F.coalesce(p.next - p["at"], F.lit(3)))
    )
    df = df.select(
        "row", F.col("n").cast("long").alias("n_words"),
        _chars_matching(text, SPACES).alias("word_chars"),
        _chars_matching(text, "[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("w", lambda x: x.isin(STOP_WORDS))).alias("n_stop"),
    )
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    df = df.select(
        "*", (F.col("word_chars") / words).alias("mean_word_chars"), (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("n_stop") / words).alias("stop_word_ratio"), (F.col("n_dup_lines") / lines).alias("dup_line_ratio"),
        ((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))).alias("base_failed"),
    )
    quality = [
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "mean_word_chars", "symbols_per_word", "stop_word_ratio", "dup_line_ratio", "base_failed",
    ]
    verdict = F.struct(*quality, (~F.col("base_failed") & compile_rules()).alias("kept"))
    # A filter on the verdict must not be pushed into the steps above, which would then run many
    # times for each text; no filter on its output passes below an explode.
    return df.select("row", F.explode(F.array(verdict)).alias("quality")).select("row.*", "quality")
