"""Per-group picks and rankings.

``first_per_group`` and ``top_k_per_group`` filter a ``row_number`` window
right next to the window, which lets Spark insert a partial group limit
before the shuffle: every map task keeps only the best k rows of each group,
so even a group holding a third of all rows reaches one reducer as at most
k rows per map task.  Every ordering ends in a unique key so that picks are
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order``."""
    return top_k_per_group(df, keys, order, 1, rank_col=None)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows per key in ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    if rank_col is None:
        return ranked.drop("_rn")
    return ranked.withColumnRenamed("_rn", rank_col)


def dense_id(df: DataFrame, col: str, base: int, out: str) -> DataFrame:
    """Attach ``base + dense rank`` of ``col`` as a stable id.

    The ranking runs over the distinct values only (a small dimension), then
    joins back, so no window ever runs over the whole table in one task.
    """
    distinct = df.select(col).distinct()
    ranked = distinct.withColumn(
        out, (F.lit(base) + F.dense_rank().over(Window.orderBy(F.col(col).asc_nulls_last())))
        .cast("bigint"))
    return df.join(ranked, on=col, how="left")
