"""Quality rules: a threshold table compiled into one Spark projection.

``RULES`` lists a ratio, the range it must stay in and why.  ``measure`` turns
a text into its counts with built-in array functions, and ``verdict`` compiles
the table into one boolean expression, so the whole filter is a scan with a
projection: nothing is shuffled and no Python runs on the executors.

A null text counts as an empty one and an empty text fails (it has too few
words).  Repeated rows are judged alike; other columns are never read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm.shared import SPACE_CLASS, read_table, text_or_empty, words_of

SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "as", "on", "be",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "ist", "nicht", "ein", "im",
    "le", "la", "les", "de", "des", "et", "du", "un", "une", "que", "qui", "dans", "en", "est",
    "el", "los", "las", "del", "y", "se", "una", "por", "con", "no", "su", "para", "al", "lo",
)

#: As they stand in a sentence, and at its start.
STOP_FORMS = STOP_WORDS + tuple(w.capitalize() for w in STOP_WORDS)


@dataclass(frozen=True)
class Rule:
    name: str
    ratio: str
    low: float
    high: float


#: A text is kept if every ratio lies within its range (bounds included).
RULES = (
    Rule("few_words", "n_words", 50, float("inf")),
    Rule("repeated_windows", "try_divide(n_repeat_words, n_words)", 0.0, 0.5),
    Rule("word_length", "try_divide(word_chars, n_words)", 2.0, 15.0),
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.0, 0.3),
    Rule("stop_words", "try_divide(n_stop_words, n_words)", 0.02, 1.0),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.0, 0.5),
    Rule("ellipsis_lines", "try_divide(n_ellipsis_lines, n_lines)", 0.0, 0.3),
)
BASE_RULES = ("few_words", "repeated_windows")


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """The table as one expression; a ratio over nothing (no words, no lines) fails its rule."""
    checks = [F.coalesce(F.expr(rule.ratio).between(rule.low, rule.high), F.lit(False))
              for rule in rules]
    return reduce(lambda a, b: a & b, checks)


def _covered(starts: Column, width: int) -> Column:
    """Number of positions covered by windows of ``width`` that begin at the sorted ``starts``."""
    step = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-width).alias("last")),
        lambda acc, at: F.struct((acc["n"] + F.least(F.lit(width), at - acc["last"])).alias("n"),
                                 at.alias("last")))
    return step["n"]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` as column ``row`` plus the counts that the rules read.

    Windows of three words are compared by a 64-bit hash; sorting them with
    their positions puts equal ones side by side, so a very long text costs
    n log n, not a comparison of all its windows.
    """
    has_word = f"[^{SPACE_CLASS[1:]}"
    words = docs.select(F.struct("*").alias("row"), text_or_empty(text).alias("text")).select(
        "row", "text", words_of(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(has_word)).alias("lines"))
    word = lambda i: F.get("words", i)
    windows = words.select(
        "row", F.size("words").alias("n_words"), F.size("lines").alias("n_lines"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.filter("lines", lambda x: F.rtrim(x).rlike(r"(\.\.\.|…)$"))).alias("n_ellipsis_lines"),
        F.size(F.filter("words", lambda x: x.isin(*STOP_FORMS))).alias("n_stop_words"),
        F.when(F.size("words") >= 3, F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2)))).alias("hashes"))
    ordered = windows.withColumn("ordered", F.when(
        F.size(F.array_distinct("hashes")) < F.size("hashes"),
        F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    at = lambda j: F.get("ordered", j)["h"]
    same = lambda x, j: x["h"].eqNullSafe(at(j - 1)) | x["h"].eqNullSafe(at(j + 1))
    repeated = ordered.withColumn("starts", F.sort_array(
        F.transform(F.filter("ordered", same), lambda x: x["i"])))
    return repeated.withColumn("n_repeat_words", F.coalesce(_covered(F.col("starts"), 3), F.lit(0))) \
        .drop("hashes", "ordered", "starts")


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """``row``, the counts, ``base_failed`` (too short, or mostly repeated) and ``kept``."""
    base = verdict(tuple(r for r in rules if r.name in BASE_RULES))
    return measure(docs, text).withColumns({"base_failed": ~base, "kept": verdict(rules)})


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge(read_table(spark, folder, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), *(F.col(c).cast("long").alias(c) for c in counts),
        "base_failed", "kept")
