"""Helpers that several text operators use: readers, word splitting, written tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.session import shared_dir

#: The ASCII white space that separates words.
SPACE_CLASS = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def written(df: DataFrame, name: str, *folders: str) -> DataFrame:
    """``df`` written once under the cluster's shared folder and read back.

    The written table cuts lineage: a lost executor costs a re-read, not a
    recomputation, and values such as row numbers stay as they were written.
    The last columns can be named as ``folders``, one for each value.
    """
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.partitionBy(*folders).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words_of(text: Column) -> Column:
    """Array of the words of a text: runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, f"{SPACE_CLASS}+"), "")


def rows_where(judged: DataFrame, condition: Column, row: Column) -> DataFrame:
    """The fields of ``row`` where ``condition`` holds.

    A plain filter is moved below the projection that computes its columns and
    repeats their expressions there; this one takes their values as they are.
    """
    kept = judged.select(F.explode_outer(F.when(condition, F.array(row))).alias("row"))
    return kept.where("row is not null").select("row.*")


def stretches(batches: Iterator[pa.RecordBatch], column: int, most: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes in a text column; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(at, end - at)
            at = end
