"""Repeated passages: windows of one to three lines, removed after their first occurrence.

Every run of three consecutive lines is hashed (128 bits), and so is every line
and pair of lines of more than ``LONG_WORDS`` words: a long passage counts
whatever stands around it.  A window found more than once in the corpus is kept
where it first occurs, in order of document id and position; everywhere else its
lines go.  Overlapping windows cover a longer passage, whose lines are removed
as one merged set of positions.  Three-line windows below ``MIN_WINDOW_CHARS``
(blank lines, rules, list marks) never count as a passage.

Rows that share both id and text are one document delivered twice and are
treated alike.  A null or empty text has no window and stays as it is; documents
without an id come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm.shared import read_table, text_or_empty, words_of

WINDOW_LINES = 3
MIN_WINDOW_CHARS = 60
LONG_WORDS = 50


def windows(docs: DataFrame) -> DataFrame:
    """One row per window: the document, its first and last line's position and the window's hash."""
    lines = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("version"),
                        F.split(text_or_empty(), "\n").alias("lines"))
    sized = lines.withColumn("sizes", F.transform("lines", lambda line: F.struct(
        F.length(line).alias("chars"), F.size(words_of(line)).alias("words"))))

    def of_width(width: int) -> Column:
        total = lambda i, size: sum(F.get("sizes", i + k)[size] for k in range(width))  # null beyond the last line
        counts = lambda i: total(i, "chars") >= MIN_WINDOW_CHARS if width == WINDOW_LINES else total(i, "words") > LONG_WORDS
        parts = lambda i: [F.lit(width), *(F.get("lines", i + k) for k in range(width))]
        return F.transform(F.filter(F.sequence(F.lit(0), F.size("lines") - 1), counts), lambda i: F.struct(
            i.alias("at"), (i + width - 1).alias("end"), F.xxhash64(*parts(i)).alias("h1"),
            F.xxhash64(F.lit("second"), *parts(i)).alias("h2")))

    return sized.select("doc_id", "version", F.inline(F.concat(*map(of_width, range(1, WINDOW_LINES + 1)))))


def covered_lines(docs: DataFrame) -> DataFrame:
    """Per document with a repeated passage: the positions of the lines to remove."""
    found = windows(docs)
    place = F.struct("doc_id", "version", "at")
    repeated = found.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min(place).alias("first")) \
        .where("n > 1").drop("n")
    later = found.join(repeated, ["h1", "h2"]).where(~place.eqNullSafe(F.col("first")))
    return later.groupBy("doc_id", "version").agg(F.collect_set(F.struct("at", "end")).alias("found")).select(
        "doc_id", "version", F.array_distinct(F.flatten(F.transform(
            "found", lambda w: F.sequence(w["at"], w["end"])))).alias("covered"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``row`` (the input row), ``text`` without repeated passages, ``n_lines``, ``n_removed``."""
    covered = covered_lines(docs).select(
        F.col("doc_id").alias("covered_id"), F.col("version").alias("covered_version"), "covered")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       F.xxhash64(text_or_empty()).alias("version"))
    joined = rows.join(covered, F.col("id").eqNullSafe(F.col("covered_id"))
                       & (F.col("version") == F.col("covered_version")), "left")
    split = joined.select("row", "covered", F.split(F.col("row.text"), "\n").alias("lines"))
    kept = split.withColumn("kept", F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "covered"))
    rest = F.array_join(F.transform("kept", lambda i: F.get("lines", i)), "\n")
    return kept.select(
        "row", F.when(F.col("covered").isNull(), F.col("row.text")).otherwise(rest).alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.when(F.col("covered").isNull(), 0).otherwise(F.size("covered")).alias("n_removed"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text after the removal, with the number of lines it had and lost."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        F.col("row.doc_id").alias("doc_id"), "n_lines", "n_removed", "text")
