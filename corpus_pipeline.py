"""From raw documents to token ids: five stages, each an operator of ``claimweave.llm``.

A stage takes (spark, docs, folder) and returns a DataFrame.  ``run`` writes
each stage's result under the shared folder and hands the next one the written
table, so a lost executor never repeats an earlier stage.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm import line_dedup, mixing, near_duplicates, pieces, quality_rules
from claimweave.llm.shared import read_table, rows_where, text_or_empty, written


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return rows_where(quality_rules.judge(docs), F.col("kept"), F.col("row"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occur earlier; those with no text left go."""
    cleaned = line_dedup.remove_repeats(docs)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    row = F.struct(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
    return rows_where(cleaned, (F.col("n_removed") == 0) | F.col("text").rlike(r"\S"), row)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first row of each group of near copies, by document id; rows without an id come last.

    Rows are told apart by a written number, so different texts under one id, or
    without any, all stay.
    """
    rows = written(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered-documents")
    found = near_duplicates.near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text")).select(
        F.col("doc_id").alias("number"), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number")
    first = rows.select("number", "row.doc_id").join(found, "number").groupBy("component_id").agg(F.min(place).alias("first"))
    return rows.join(first.select("first.number"), "number", "left_semi").select("row.*")


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents drawn at the rates that meet the target weights, each at most once."""
    drawn = mixing.drawn(mixing.mixing_rates(docs, read_table(spark, folder, "labels"))).select(
        F.col("doc_id").alias("drawn_id"), F.col("version").alias("drawn_version"))
    # Different texts under one id are drawn one by one.
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("drawn_id"))
                     & (F.xxhash64(text_or_empty()) == F.col("drawn_version")), "left_semi")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document."""
    return pieces.encode_documents(docs, pieces.read_model())


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_passages),
    ("near-duplicate documents", keep_one_of_each_group),
    ("domain mixing", mix_domains),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
