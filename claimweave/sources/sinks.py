"""Table sinks: snapshot overwrite, append, CSV export and a row-count log.

Parquet has no in-place UPDATE and a folder cannot be overwritten while a
plan still reads it, so every rewrite goes to a new snapshot folder and then
adds a small pointer file that names it.  Names begin with their time, and
readers open the latest one named; pointers are never replaced, so a write that
fails at any step leaves the previous snapshot current.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

POINTER = "_CURRENT"


def _read_pointer(spark: SparkSession, table_dir: str) -> str | None:
    try:
        row = spark.read.text(os.path.join(table_dir, POINTER)).agg({"value": "max"}).first()
    except AnalysisException:
        return None
    return row[0] if row else None


def _write_pointer(spark: SparkSession, table_dir: str, name: str) -> None:
    (spark.createDataFrame([(name,)], "value string").coalesce(1)
     .write.mode("append").text(os.path.join(table_dir, POINTER)))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet folder."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def current_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the current snapshot of a table, or None when it has none."""
    name = _read_pointer(spark, table_dir)
    return os.path.join(table_dir, name) if name else None


def read_snapshot(spark: SparkSession, table_dir: str, schema: T.StructType | None = None):
    """Current snapshot as a DataFrame, or None when the table is absent."""
    snap = current_snapshot(spark, table_dir)
    if snap is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(snap)


def write_snapshot(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new snapshot of ``table_dir`` and make it current."""
    spark = df.sparkSession
    name = f"snapshot-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    target = os.path.join(table_dir, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    _write_pointer(spark, table_dir, name)
    return target


def append_part(df: DataFrame, table_dir: str) -> str:
    """Add ``df`` to a table of parts: all of its rows or, if the write fails, none.

    The part is a folder of its own, which is returned; it belongs to the
    table once a pointer names it.
    """
    return write_snapshot(df, table_dir)


def read_parts(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame | None:
    """All committed parts of a table and the files that lie in its folder itself; None when it has neither."""
    reader = spark.read.schema(schema)
    found = [reader.parquet(table_dir)] if path_exists(spark, table_dir) else []
    try:
        names = spark.read.text(os.path.join(table_dir, POINTER)).collect()  # one per load
    except AnalysisException:
        names = []
    if names:
        found.append(reader.parquet(*[os.path.join(table_dir, r["value"]) for r in names]))
    return reduce(DataFrame.unionByName, found) if found else None


def append_rows(df: DataFrame, table_dir: str) -> None:
    """Append rows to a log-style table folder (never overwrites)."""
    df.write.mode("append").parquet(table_dir)


# Marks a null in CSV files; a text that begins with a backslash gets a second one, so it never looks like the mark.
CSV_NULL = "\\N"
CSV_OPTIONS = {"header": True, "nullValue": CSV_NULL, "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def _each_text(df: DataFrame, schema: T.StructType, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    return df.select(*[change(df[f.name]).alias(f.name) if isinstance(f.dataType, T.StringType) else df[f.name] for f in schema])


def export_csv(df: DataFrame, path: str) -> None:
    """Header CSV export, one folder of part files; ``import_csv`` reads every value back as it was."""
    marked = _each_text(df, df.schema, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    marked.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def import_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export with its declared schema; texts may hold line breaks and quotes."""
    raw = spark.read.schema(schema).options(**CSV_OPTIONS, multiLine=True).csv(path)
    return _each_text(raw, schema, lambda c: F.when(c.startswith("\\"), F.substring(c, 2, 2 ** 31 - 1)).otherwise(c))


RUN_LOG_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("value", T.LongType()), T.StructField("logged_at", T.TimestampType()),
])


def log_counts(spark: SparkSession, log_dir: str, job: str, counts: dict[str, int]) -> None:
    """Append row counts of one job run to a run-log table."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = [(job, k, int(v), now) for k, v in counts.items()]
    append_rows(spark.createDataFrame(rows, RUN_LOG_SCHEMA), log_dir)
