"""String similarity scorers for entity matching.

Edit-distance similarity uses Spark's built-in ``levenshtein`` and stays in
the JVM.  The insert/delete ratio family (ratio, token-set and token-sort
ratio, scaled 0 to 100) has no built-in, so it runs as Arrow-batched pandas
UDFs; they are only ever applied to candidate pairs that a blocking join has
already produced, never to a cross product.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def edit_similarity(a, b) -> Column:
    """1 - levenshtein(a, b) / length of the longer; 0 when both are empty."""
    a, b = F.coalesce(F.col(a) if isinstance(a, str) else a, F.lit("")), \
        F.coalesce(F.col(b) if isinstance(b, str) else b, F.lit(""))
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(0.0)).otherwise(
        1.0 - F.levenshtein(a, b).cast("double") / longest.cast("double"))


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common character subsequence (bit-parallel)."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def ratio(a: str, b: str) -> float:
    """200 x LCS / (len a + len b); 0 when both are empty."""
    total = len(a) + len(b)
    if total == 0:
        return 0.0
    return 200.0 * lcs_length(a, b) / total


def token_set_ratio(a: str | None, b: str | None) -> float:
    """Best ratio among the shared tokens and the shared tokens plus each remainder.

    A token set that is a subset of the other scores 100; an empty side scores 0.
    """
    ta, tb = set((a or "").split()), set((b or "").split())
    if not ta or not tb:
        return 0.0
    inter = " ".join(sorted(ta & tb))
    s2 = (inter + " " + " ".join(sorted(ta - tb))).strip()
    s3 = (inter + " " + " ".join(sorted(tb - ta))).strip()
    return max(ratio(inter, s2), ratio(inter, s3), ratio(s2, s3))


def token_sort_ratio(a: str | None, b: str | None) -> float:
    """Ratio of the two strings with their tokens sorted."""
    sa = " ".join(sorted((a or "").split()))
    sb = " ".join(sorted((b or "").split()))
    return ratio(sa, sb)


@F.pandas_udf(T.DoubleType())
def token_set_ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([token_set_ratio(x, y) for x, y in zip(a, b)], dtype="float64")


@F.pandas_udf(T.DoubleType())
def token_sort_ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([token_sort_ratio(x, y) for x, y in zip(a, b)], dtype="float64")
