"""How key measures are distributed, month by month, and how far each month drifts from the last.

A distribution is a table of whole numbers and how often each occurs, so it is
exact, small whatever the number of claims, and kept in a log.  A later run
counts only the months since the last logged one, which may have grown; all
others are compared from the log, without reading their claims again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimweave.plans.kpi import latest_invoices
from claimweave.sources import sinks

LOG_SCHEMA = T.StructType([
    T.StructField("run_month", T.StringType()), T.StructField("measure", T.StringType()),
    T.StructField("value", T.LongType()), T.StructField("items", T.LongType()), T.StructField("logged_at", T.TimestampType())])
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def measured_items(claims: DataFrame, demographics: DataFrame, shipments: DataFrame, since: dt.date) -> DataFrame:
    """``run_month``, ``measure``, ``value`` (null: unknown) and ``items`` from the month of ``since`` on."""
    month = lambda date: F.date_format(date, "yyyy-MM").alias("run_month")
    rows = claims.where(F.col("event_date") >= F.lit(since)).select(
        "patient_id", month("event_date"), F.year("event_date").alias("year"), F.size("diagnosis_codes").alias("codes"))
    # Reduced to patient and month before the join; every measure of the claims comes from this table.
    per_patient = rows.groupBy("patient_id", "run_month", "year", "codes").agg(F.count("*").alias("items"))
    aged = per_patient.join(demographics.select("patient_id", "birth_year"), "patient_id", "left")
    orders = latest_invoices(shipments).where(F.col("order_date") >= F.lit(since))
    parts = [
        aged.select("run_month", F.lit("AGE").alias("measure"), (F.col("year") - F.col("birth_year")).alias("value"), "items"),
        per_patient.select("run_month", F.lit("CODES"), "codes", "items"),
        per_patient.groupBy("patient_id", "run_month").agg(F.sum("items").alias("claims")).select(
            "run_month", F.lit("CLAIMS"), "claims", F.lit(1)),
        orders.select(month("order_date"), F.lit("QUANTITY"), "quantity_shipped", F.lit(1))]
    every = reduce(DataFrame.union, parts)
    return every.groupBy("run_month", "measure", F.col("value").cast("long").alias("value")).agg(F.sum("items").alias("items"))


def drift(counts: DataFrame) -> DataFrame:
    """Quantiles of each month's distribution and the greatest gap to the month before, over all values."""
    key = ["run_month", "measure"]
    known = counts.where(F.col("value").isNotNull())
    shares = known.join(known.groupBy(*key).agg(F.sum("items").alias("n")), key).select(
        *key, "value", (F.col("items") / F.col("n")).alias("share"))
    next_month = F.date_format(F.add_months(F.to_date(F.concat("run_month", F.lit("-01"))), 1), "yyyy-MM")
    both = shares.select("*", F.col("share").alias("step"), F.lit(1).alias("own")).unionByName(
        shares.select(next_month.alias("run_month"), "measure", "value", F.lit(0.0).alias("share"), (-F.col("share")).alias("step"),
                      F.lit(0).alias("own")))
    upward = Window.partitionBy(*key).orderBy("value")  # one row for each value that occurs
    summed = both.groupBy(*key, "value").agg(F.sum("share").alias("share"), F.sum("step").alias("step"),
                                            F.max("own").alias("own"), F.min("own").alias("before"))
    reached = summed.select(*key, "value", "own", "before", F.sum("share").over(upward).alias("share"),
                            F.sum("step").over(upward).alias("gap"))
    found = reached.groupBy(*key).agg(
        *[F.min(F.when(F.col("share") >= q - 1e-9, F.col("value"))).cast("double").alias(name) for name, q in QUANTILES.items()],
        F.when((F.max("own") == 1) & (F.min("before") == 0), F.max(F.abs("gap"))).alias("drift"))
    totals = counts.groupBy(*key).agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("items"))), F.lit(0)).alias("value_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("items"))), F.lit(0)).alias("missing_count"))
    return totals.join(found, key, "left").select(*key, "value_count", "missing_count", *QUANTILES, "drift")


def logged_counts(spark: SparkSession, log_dir: str) -> DataFrame | None:
    """The newest logged distribution of every month."""
    log = sinks.read_parts(spark, log_dir, LOG_SCHEMA)
    if log is None:
        return None
    newest = log.groupBy("run_month").agg(F.max("logged_at").alias("logged_at"))
    return log.join(newest, ["run_month", "logged_at"]).select("run_month", "measure", "value", "items")


def run_distribution_log(claims: DataFrame, demographics: DataFrame, shipments: DataFrame, log_dir: str,
                         first: dt.date = dt.date(1900, 1, 1)) -> DataFrame:
    """Log the distributions since the last logged month and return the drift of all months."""
    spark = claims.sparkSession
    known = logged_counts(spark, log_dir)
    last = known and known.agg(F.max("run_month")).first()[0]
    since = dt.date.fromisoformat(f"{last}-01") if last else first
    counts = measured_items(claims, demographics, shipments, since)
    sinks.append_part(counts.withColumn("logged_at", F.current_timestamp()).select(*LOG_SCHEMA.names), log_dir)
    return drift(logged_counts(spark, log_dir))
