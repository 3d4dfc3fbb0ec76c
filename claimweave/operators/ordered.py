"""Previous-row values in a total order without a per-key window.

A window partitioned by key sends every row of a key to one task, so a key
holding a third of the data becomes one task sorting a third of the data.
Here the rows are range-partitioned on (keys, order) instead: a hot key is
spread over many consecutive partitions.  Each partition is scanned in
order by an Arrow-batched pandas function that takes the previous row's
value within the partition; only the first row of each partition needs the
last row of the previous non-empty partition, and those last rows (one per
partition) form a table bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROW, LAST = "R", "L"


def _same(a: pd.Series, b: pd.Series) -> pd.Series:
    return (a == b).fillna(False) | (a.isna() & b.isna())


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   out: str = "prev_value", num_partitions: int | None = None) -> DataFrame:
    """``df`` plus ``out``: the ``value`` of the previous row of the same key in ``order``.

    NULL for the first row of a key.  ``order`` must make rows of a key
    unique (end it with a unique column).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = list(keys) + list(order)
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    fields = [T.StructField(f.name, f.dataType, True) for f in df.schema.fields]
    schema = T.StructType(fields + [
        T.StructField(out, T.DoubleType(), True), T.StructField("_pid", T.IntegerType(), True),
        T.StructField("_first", T.BooleanType(), True),
        T.StructField("_kind", T.StringType(), True)])
    names = df.columns

    def scan(batches):
        pid = TaskContext.get().partitionId()
        carry = None
        for pdf in batches:
            if pdf.empty:
                continue
            vals = pdf[value].astype("Float64")
            same = pd.Series(True, index=pdf.index)
            for k in keys:
                same &= _same(pdf[k], pdf[k].shift(1))
            prev = vals.shift(1).where(same)
            first = pd.Series(False, index=pdf.index)
            if carry is None:
                first.iloc[0] = True
            else:
                head_same = all(
                    (pd.isna(carry[k]) and pd.isna(pdf[k].iloc[0]))
                    or (not pd.isna(carry[k]) and carry[k] == pdf[k].iloc[0]) for k in keys)
                prev.iloc[0] = carry[value] if head_same else pd.NA
            body = pdf[names].copy()
            body[out] = prev.astype("Float64")
            body["_pid"] = pid
            body["_first"] = first
            body["_kind"] = ROW
            carry = pdf.iloc[-1].to_dict()
            carry[value] = vals.iloc[-1]
            yield body
        if carry is not None:
            last = {c: None for c in names}
            last.update({k: carry[k] for k in keys})
            last[value] = carry[value]
            tail = pd.DataFrame([last])[names]
            tail[out] = pd.Series([pd.NA], dtype="Float64")
            tail["_pid"] = pid
            tail["_first"] = False
            tail["_kind"] = LAST
            yield tail

    scanned = ranged.mapInPandas(scan, schema).persist(StorageLevel.MEMORY_AND_DISK)
    rows = scanned.where(F.col("_kind") == ROW)
    lasts = scanned.where(F.col("_kind") == LAST).select("_pid", *keys, value)
    w = Window.orderBy("_pid")
    before = lasts.select("_pid", *[F.lag(k).over(w).alias(f"_pk_{k}") for k in keys],
                          F.lag(value).over(w).alias("_pv"))
    heads = rows.where("_first").join(F.broadcast(before), "_pid", "left")
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"_pk_{k}"))
    heads = heads.withColumn(out, F.when(same_key, F.col("_pv")))
    fixed = heads.select(*names, out).unionByName(rows.where(~F.col("_first"))
                                                   .select(*names, out))
    return fixed
