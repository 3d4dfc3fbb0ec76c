"""Mixing documents to target token weights through soft domain membership.

A classifier trained on the labelled table gives every document a posterior
over domains.  A document then gets a rate (how often it should be drawn), and
the rates are the nonnegative least-squares fit whose expected token total of
each domain meets its target.

The fit is a projected gradient descent from rate 1.  Its direction is scaled
by the domain-by-domain matrix of the documents still above zero, so it takes a
handful of passes; each pass is one aggregation over (tokens, posterior) that
returns a few sums, however many documents there are.  The gradient steps add
up to one number per domain, from which each document's rate follows.

The only sampled part is the classifier's training set: at most
``TRAINING_ROWS`` labelled documents, chosen by a hash of their id.

A null or empty text has no tokens and does not move the fit.  Rows without a
label, or with a label for an unknown document, are not trained on.  Without
any labels all rates are 1.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm.shared import read_table, text_or_empty, words_of, written

TRAINING_ROWS = 12_000
#: Tasks of a training pass over these few rows; each sends the driver a dense gradient of all features.
TRAINING_PARTS = 1
FEATURES = 1 << 16
#: Domains in the order of the classifier's classes.
DOMAINS = ("clean", "toxic", "poor")
#: Token weight of each domain in the mixture.
TARGET_WEIGHTS = {"clean": 0.98, "toxic": 0.01, "poor": 0.01}
TOLERANCE = 1e-9
#: Posterior of the first domain above which a document is always drawn.
CERTAINLY_CLEAN = 0.9


def domain_of(quality: Column, toxic: Column) -> Column:
    """Domain number of a labelled document; null if a label is missing."""
    return F.when(toxic == 1, 1).when((toxic == 0) & (quality == 1), 0).when((toxic == 0) & (quality == 0), 2)


def _features(docs: DataFrame) -> DataFrame:
    """Hashed distinct words, with one made-up word each for the text's length and variety."""
    words = docs.select("*", words_of(text_or_empty()).alias("all_words")).drop("text")
    distinct = words.withColumn("n_tokens", F.size("all_words").cast("double")).withColumn(
        "words", F.array_distinct("all_words"))
    variety = F.floor(10 * F.size("words") / F.greatest("n_tokens", F.lit(1.0))).cast("string")
    length = F.floor(F.log2(F.col("n_tokens") + 1)).cast("string")
    described = distinct.withColumn("words", F.concat(
        "words", F.array(F.concat(F.lit(" variety "), variety), F.concat(F.lit(" length "), length))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features") \
        .transform(described).drop("words", "all_words")


def posteriors(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame | None:
    """``doc_id``, ``version``, ``n_tokens`` and ``posterior`` (an array over DOMAINS); None without labels."""
    known = labels.select("doc_id", domain_of(F.col("quality"), F.col("toxic")).cast("double").alias("label")) \
        .where("doc_id is not null and label is not null").dropDuplicates(["doc_id"])
    n_known = known.count()
    if not n_known:
        return None
    share = min(1.0, training_rows / n_known)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select("doc_id", "text")
    training = written(_features(texts.join(chosen, "doc_id")), "mixing-training")
    classes = [r["label"] for r in training.select("label").distinct().collect()]
    rows = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("version"), "text")
    if len(classes) < 2:
        only = int(classes[0]) if classes else 0
        posterior = F.array(*[F.lit(float(k == only)) for k in range(len(DOMAINS))])
        return _features(rows).select("doc_id", "version", "n_tokens", posterior.alias("posterior"))
    model = LogisticRegression(family="multinomial", regParam=0.00003, maxIter=40, standardization=False) \
        .fit(training.coalesce(TRAINING_PARTS))
    scored = model.transform(_features(rows))
    probability = vector_to_array("probability")
    padded = F.array(*[F.coalesce(F.get(probability, F.lit(k)), F.lit(0.0)) for k in range(len(DOMAINS))])
    return scored.select("doc_id", "version", "n_tokens", padded.alias("posterior"))


def rate_column(shifts: np.ndarray) -> Column:
    """A document's rate after gradient steps that add up to ``shifts``, projected to zero or more."""
    step = sum(F.col("posterior")[k] * float(s) for k, s in enumerate(shifts))
    return F.greatest(F.lit(0.0), F.lit(1.0) + step)


def fit_rates(members: DataFrame, weights: Mapping[str, float], anchor: str = DOMAINS[0]) -> np.ndarray:
    """Accumulated gradient steps whose rates meet the weights while ``anchor`` keeps its tokens."""
    k = len(DOMAINS)
    wanted = np.array([weights[d] for d in DOMAINS]) / sum(weights.values())

    def totals(shifts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rate, part = rate_column(shifts), lambda d: F.col("n_tokens") * F.col("posterior")[d]
        sums = [F.sum(part(a) * rate) for a in range(k)]
        sums += [F.sum(F.when(rate > 0, part(a) * F.col("posterior")[b])) for a in range(k) for b in range(k)]
        values = np.array([x or 0.0 for x in members.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()])
        return values[:k], values[k:].reshape(k, k)

    shifts = np.zeros(k)
    reached, scale = totals(shifts)
    targets = wanted * reached[DOMAINS.index(anchor)] / wanted[DOMAINS.index(anchor)]
    size = max(targets.sum(), 1.0)
    step, error = 1.0, np.linalg.norm(reached - targets) / size
    while error > TOLERANCE and step > 1e-6:
        direction = np.linalg.lstsq(scale + np.eye(k) * 1e-9 * size, targets - reached, rcond=None)[0]
        tried = shifts + step * direction
        now, now_scale = totals(tried)
        now_error = np.linalg.norm(now - targets) / size
        if now_error < error * (1 - 1e-3):
            shifts, reached, scale, error, step = tried, now, now_scale, now_error, min(1.0, 2 * step)
        else:
            step /= 4
    return shifts


def mixing_rates(docs: DataFrame, labels: DataFrame,
                 weights: Mapping[str, float] = TARGET_WEIGHTS) -> DataFrame:
    """``doc_id``, ``version`` (hash of the text), ``n_tokens``, ``posterior`` and ``rate``."""
    found = posteriors(docs, labels)
    if found is None:
        return _features(docs.select("doc_id", F.xxhash64(text_or_empty()).alias("version"), "text")).select(
            "doc_id", "version", "n_tokens", F.lit(None).cast("array<double>").alias("posterior"),
            F.lit(1.0).alias("rate"))
    members = written(found, "mixing-members")
    return members.withColumn("rate", rate_column(fit_rates(members, weights)))


def drawn(rates: DataFrame) -> DataFrame:
    """The documents to keep: each at most once, with its rate as probability.

    Documents that are clean beyond doubt (``CERTAINLY_CLEAN``) have rates near 1
    and always stay; all others, likely clean ones too, are drawn by their rate, so
    the drawn tokens keep to the targets.  The draw is a hash of the document: a
    repeated run draws the same.
    """
    point = F.pmod(F.xxhash64("version", "doc_id", F.lit("draw")), F.lit(1 << 30)) / float(1 << 30)
    clean = F.coalesce(F.col("posterior")[0] > CERTAINLY_CLEAN, F.lit(False))
    return rates.where(clean | (point < F.col("rate")))


def mixing_rate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Domain posteriors and rate of every document."""
    rates = mixing_rates(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return rates.select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens"),
                        *[F.col("posterior")[k].alias(f"p_{d}") for k, d in enumerate(DOMAINS)], "rate")
