"""I-Match document fingerprints over randomised subsets of a corpus lexicon.

The lexicon holds the terms whose inverse document frequency lies within a
band: neither words of every text nor one-off strings.  A document's distinct
lexicon terms are sorted and hashed once for each of several random subsets of
the lexicon, and the fingerprint is the list of these hashes.  A change of text
alters only the hashes whose subset holds a changed term.

Subsets come in several rates, ``SUBSETS`` at each, so that short and long
texts both have subsets that pick a few of their terms.  The likeness of two
fingerprints is the share of equal hashes at the rate where they agree most;
subsets that pick nothing from either text don't count.

Terms are known by a hash into 2^20 numbers, so the lexicon is a bitmap of
128 KB whatever the corpus, small enough to stand in the query as a constant.
Everything is built-in functions: no Python runs on the executors.

A null text is an empty one.  A text without lexicon terms is fingerprinted by
all of its terms; one without terms has only empty hashes and is like no other
text but an equal one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimweave.llm.shared import words_of

TERM_BITS = 20
#: Natural logarithm of (documents / documents with the term), bounds included.
IDF_BAND = (1.5, 7.0)
#: One in so many lexicon terms belongs to a subset.
RATES = (8, 32, 128, 512)
SUBSETS = 8
EMPTY = "00000000"


def _terms(text: Column) -> Column:
    """Sorted numbers of the distinct terms of a text."""
    return F.sort_array(F.array_distinct(F.transform(
        words_of(text), lambda w: F.xxhash64(w).bitwiseAND(F.lit((1 << TERM_BITS) - 1)))))


def lexicon(docs: DataFrame, band: tuple[float, float] = IDF_BAND) -> Column:
    """Constant array of 64-bit words with a bit for each term number, set if its frequency is in the band."""
    text = F.coalesce("text", F.lit(""))
    total = docs.agg(F.count("*").alias("n_docs"))
    counted = docs.select(F.explode_outer(_terms(text)).alias("term")).where("term is not null").groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log(total.scalar() / F.col("df"))
    words = counted.where(idf.between(*band)).select(
        F.shiftright("term", 6).alias("word"), F.expr("shiftleft(1L, cast(term & 63 AS int))").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    found = {r["word"]: r["bits"] for r in words.collect()}  # 2^14 words at most
    return F.split(F.lit(",".join(str(found.get(i, 0)) for i in range(1 << (TERM_BITS - 6)))), ",").cast("array<bigint>")


def _member(rate: int, number: int) -> Callable[[Column], Column]:
    """Whether a term belongs to one random subset of the lexicon."""
    return lambda term: F.xxhash64(term, F.lit(number)).bitwiseAND(F.lit(rate - 1)) == 0


def with_fingerprints(docs: DataFrame, columns: dict[str, str], bitmap: Column) -> DataFrame:
    """``docs`` plus a fingerprint (string) for each text column: ``columns`` maps new names to text columns."""
    for out, column in columns.items():
        in_lexicon = lambda t: F.getbit(F.get(bitmap, F.shiftright(t, 6).cast("int")), t.bitwiseAND(F.lit(63)).cast("int")) == 1
        docs = docs.withColumn(" all", _terms(F.coalesce(column, F.lit(""))))
        docs = docs.withColumn(" some", F.filter(" all", in_lexicon))
        docs = docs.withColumn(" terms", F.when(F.size(" some") > 0, F.col(" some")).otherwise(F.col(" all")))
        subsets = [F.filter(" terms", _member(rate, number)) for rate in RATES for number in range(SUBSETS)]
        digest = lambda c: F.when(F.size(c) == 0, EMPTY).otherwise(
            F.lpad(F.hex(F.xxhash64(c).bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
        docs = docs.withColumn(" chosen", F.array(*subsets))
        docs = docs.withColumn(out, F.array_join(F.transform(" chosen", digest), "-")).drop(" all", " some", " terms", " chosen")
    return docs


def likeness(a: Column, b: Column) -> Column:
    """0 to 1; 1 for equal fingerprints."""
    pairs = F.arrays_zip(F.split(a, "-").alias("a"), F.split(b, "-").alias("b"))
    shares = []
    for k in range(len(RATES)):
        part = F.slice(pairs, k * SUBSETS + 1, SUBSETS)
        used = F.size(F.filter(part, lambda x: (x["a"] != EMPTY) | (x["b"] != EMPTY)))
        same = F.size(F.filter(part, lambda x: (x["a"] == x["b"]) & (x["a"] != EMPTY)))
        shares.append(F.when(used > 0, same / used).otherwise(0.0))
    return F.when(a == b, 1.0).otherwise(F.greatest(*shares))
