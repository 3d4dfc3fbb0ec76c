"""Streaming ingest of change-request lines into the attribute log.

New line files arriving in a folder are read with Structured Streaming
(declared schema, file source).  Each micro-batch appends the newest version
of its lines to the table and never touches what is there, so its cost is
that of the batch, whatever the size of the table.  Readers take the newest
version of every line.

Progress lives in the query's checkpoint folder: a stopped job resumes with
the files it has not yet committed.  A batch that failed while it was being
appended is appended again as a whole; the rows it had left behind are equal
versions, of which readers take one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.plans.changes import ATTRIBUTE_LOG_COLUMNS
from claimweave.operators.picks import first_per_group
from claimweave.sources import sinks
from claimweave.sources.tables import SCHEMAS

LOG_SCHEMA = ("dcr_id string, source_crm_id string, attribute_name string, old_value string, "
              "new_value string, status string, steward_comment string, updated_at timestamp, "
              "line_id string")


def _as_log(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("modified_date").isNotNull()).select(
        F.col("name").alias("dcr_id"), F.col("request_id").alias("source_crm_id"),
        F.col("field_name").alias("attribute_name"), "old_value", "new_value", "status",
        F.col("resolution_note").alias("steward_comment"),
        F.col("modified_date").alias("updated_at"), F.col("id").alias("line_id"))


ORDER = ["dcr_id", "source_crm_id", "attribute_name", "new_value", "old_value", "steward_comment"]


def newest_versions(log: DataFrame) -> DataFrame:
    """The newest version of every line."""
    return first_per_group(log, ["line_id"], [
        F.col("updated_at").desc(), F.col("status").asc_nulls_last()]
        + [F.col(c).asc_nulls_last() for c in ORDER])


def append_versions(batch: DataFrame, table_dir: str) -> None:
    """Add the newest version of each of a batch's lines to the table."""
    sinks.append_rows(newest_versions(_as_log(batch)), table_dir)


def start_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 available_now: bool = True):
    """Start the stream from ``source_dir`` (Parquet files) into ``table_dir``."""
    stream = spark.readStream.schema(SCHEMAS["change_lines"]).parquet(source_dir)
    writer = (stream.writeStream.foreachBatch(lambda df, epoch: append_versions(df, table_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current attribute log written by the stream, in the log's business columns."""
    if not sinks.path_exists(spark, table_dir):
        return spark.createDataFrame([], LOG_SCHEMA).select(*ATTRIBUTE_LOG_COLUMNS)
    versions = spark.read.schema(LOG_SCHEMA).parquet(table_dir)
    return newest_versions(versions).select(*ATTRIBUTE_LOG_COLUMNS)


def run_to_completion(spark: SparkSession, source_dir: str, out_dir: str) -> DataFrame:
    """Process every file currently in ``source_dir`` and return the attribute log."""
    query = start_ingest(spark, source_dir, os.path.join(out_dir, "attribute_log"),
                         os.path.join(out_dir, "_checkpoint"))
    query.awaitTermination()
    return read_log(spark, os.path.join(out_dir, "attribute_log"))
