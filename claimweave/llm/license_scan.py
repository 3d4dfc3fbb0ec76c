"""Licence notices in documents: a trained classifier, confirmed by templates.

A notice stands on one line or is wrapped over lines of its paragraph.  Each line
that holds a legal term, and each run of lines around it that a wrapped notice can
fill, is a passage.  Passages are scored by a logistic regression over word
unigrams and bigrams.  It is trained on variants of the notices below (words
dropped at random) and on an "unknown" class: lines of the corpus, and
sentences that use the same words without granting one of these licences.  The
probability that a family must reach is calibrated on variants kept out of
training, so that at most ``FALSE_SHARE`` of the unknown ones pass.  A passage that
passes is confirmed if it holds at least ``CONFIRMED_SHARE`` of the words of one
of the family's notices.  Of passages that overlap, the one that ends first counts,
and of those the shortest.

Every notice holds a legal term, so a passage without any could not be confirmed
and isn't scored.  All lines of all texts are looked at.  The only sample is
that of corpus lines for the unknown class: about ``CORPUS_LINES``.

Everything runs as DataFrame operations and Spark's own regression.  A null or
empty text has no notice; rows that share id and text get the same answer.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.llm.shared import read_table, text_or_empty, written

#: Short notices as they stand in files and on pages.
NOTICES = {
    "Apache": ("Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "SPDX-License-Identifier: Apache-2.0"),
    "MIT": ("Released under the MIT License.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "SPDX-License-Identifier: GPL-3.0-or-later"),
    "LGPL": ("This library is licensed under the GNU Lesser General Public License, version 2.1.",
             "SPDX-License-Identifier: LGPL-2.1-only"),
    "AGPL": ("This program is licensed under the GNU Affero General Public License, version 3.",
             "SPDX-License-Identifier: AGPL-3.0-only"),
    "BSD": ("Released under the BSD License.", "SPDX-License-Identifier: BSD-3-Clause",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    "MPL": ("This file is subject to the terms of the Mozilla Public License, version 2.0.", "SPDX-License-Identifier: MPL-2.0"),
    "CC-BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC0": ("Dedicated to the public domain under CC0 1.0.", "This is free and unencumbered software released into the public domain."),
}
UNKNOWN = "unknown"
#: Sentences with legal terms that grant none of the licences above.
OTHER_SENTENCES = (
    "The driver had to renew his license before the end of the year.", "All rights reserved. Copyright by the author.",
    "Ask the owner for permission before you enter.", "She studied at MIT and released a paper on the topic.",
    "The warranty does not cover damage from water.", "Licensed under the terms of the vendor agreement.",
    "This product is licensed, not sold.", "The apache helicopter was released in 1984.",
    "A fishing license is required in this state.", "The general public may use the library without a license.",
)
#: Every notice has one of these on one of its lines, wherever it is wrapped.
LEGAL_TERMS = ("licenc", "licens", "copyright", "copyleft", "permission", "permitted", "redistribut", "domain", "spdx", "gnu ",
               "creative commons", "cc by", "cc-by", "cc0")
VARIANTS = 60
CORPUS_LINES = 3_000
FEATURES = 1 << 14
FALSE_SHARE = 0.01
CONFIRMED_SHARE = 0.6
#: No notice has more words.
NOTICE_WORDS = max(len(text.split()) for texts in NOTICES.values() for text in texts) + 5
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def has_legal_term(text: Column) -> Column:
    """Whether a text holds a legal term, in capitals or small letters."""
    return F.exists(F.array(F.lower(text)), lambda small: reduce(or_, map(small.contains, LEGAL_TERMS)))


def _words(line: Column) -> Column:
    """Lower-case words and numbers; versions stay whole."""
    plain = F.regexp_replace(F.translate(line, CAPITALS, SMALL), r"[^a-z0-9.]+|\.(?![0-9])", " ")
    return F.array_remove(F.split(plain, " +"), "")


def _features(lines: DataFrame) -> DataFrame:
    """``words`` turned into hashed unigrams and bigrams."""
    follows = F.transform("words", lambda w, i: F.concat(w, F.lit(" "), F.coalesce(F.get("words", i + 1), F.lit(""))))
    grams = lines.withColumn("grams", F.concat("words", follows))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams).drop("grams")


def passages(docs: DataFrame) -> DataFrame:
    """Lines with a legal term, alone and with the lines around them: ``position``, ``last`` and ``words``.

    A notice leaves fewer than ``NOTICE_WORDS`` words to the lines between its first and
    last one, and to either of these.  A line without words ends the paragraph.
    """
    texts = docs.select("doc_id", F.xxhash64(text_or_empty()).alias("version"), text_or_empty().alias("text"))
    lines = texts.where(has_legal_term(F.col("text"))).select("doc_id", "version", F.split("text", "\n").alias("lines"))
    spots = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: has_legal_term(F.get("lines", i)))
    first = lambda i: F.greatest(i - NOTICE_WORDS, F.lit(0))
    around = lines.select("doc_id", "version", F.inline(F.transform(spots, lambda i: F.struct(
        i.alias("spot"), first(i).alias("offset"), F.slice("lines", first(i) + 1, i - first(i) + 1 + NOTICE_WORDS).alias("near")))))
    worded = written(around.select("doc_id", "version", "offset", (F.col("spot") - F.col("offset")).alias("at"),
                                   F.transform("near", _words).alias("near")), "licence-surroundings")

    def fits(i: Column, j: Column) -> Column:
        """Whether a notice can reach from line i to line j."""
        part = F.slice("near", i + 1, j - i + 1)
        inner = F.flatten(F.slice("near", i + 2, F.greatest(j - i - 1, F.lit(0))))
        return F.forall(part, lambda line: F.size(line) > 0) & (F.size(inner) < NOTICE_WORDS)

    at = F.col("at")
    reach = worded.withColumns({
        "starts": F.filter(F.sequence(F.lit(0), at), lambda i: fits(i, at)),
        "ends": F.filter(F.sequence(at, F.size("near") - 1), lambda j: fits(at, j))})
    runs = reach.select("doc_id", "version", "offset", "near", F.explode("starts").alias("i"), "ends").select(
        "doc_id", "version", "offset", "near", "i", F.explode("ends").alias("j")).where(fits(F.col("i"), F.col("j")))
    i, j = F.col("i"), F.col("j")
    head, tail = F.get("near", i), F.get("near", j)
    wrapped = F.concat(F.slice(head, F.greatest(F.size(head) - NOTICE_WORDS + 1, F.lit(1)), F.lit(NOTICE_WORDS)),
                       F.flatten(F.slice("near", i + 2, F.greatest(j - i - 1, F.lit(0)))), F.slice(tail, 1, NOTICE_WORDS))
    return runs.select("doc_id", "version", (F.col("offset") + i).alias("position"), (F.col("offset") + j).alias("last"),
                       F.when(i == j, head).otherwise(wrapped).alias("words"))


def separate(found: DataFrame) -> DataFrame:
    """Of a family's overlapping passages in a text, the one that ends first, and of those the shortest."""
    ordered = F.array_sort(F.collect_set(F.struct("last", (-F.col("position")).alias("back"), "probability")))
    grouped = found.groupBy("doc_id", "version", "family").agg(ordered.alias("found"))
    nothing = F.struct(F.lit(-1).alias("end"), F.filter("found", lambda p: F.lit(False)).alias("kept"))
    picked = F.aggregate("found", nothing, lambda done, p: F.when(-p["back"] > done["end"], F.struct(
        p["last"].alias("end"), F.concat(done["kept"], F.array(p)).alias("kept"))).otherwise(done), lambda done: done["kept"])
    return grouped.select("doc_id", "version", "family", F.inline(picked)).select(
        "doc_id", "version", (-F.col("back")).alias("position"), "family", "probability")


def training_rows(docs: DataFrame) -> DataFrame:
    """``label``, ``words`` and ``fold``: variants of the notices, other sentences and corpus lines."""
    spark = docs.sparkSession
    names = [*NOTICES, UNKNOWN]
    rows = [(float(k), text) for k, name in enumerate(names) for text in NOTICES.get(name, OTHER_SENTENCES)]
    variants = spark.createDataFrame(rows, "label double, line string").select(
        "label", _words(F.col("line")).alias("all"), F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1))).alias("variant"))
    varied = variants.select("label", F.filter("all", lambda w, i: (F.col("variant") == 0) | (
        F.pmod(F.xxhash64(w, i, "variant"), F.lit(100)) >= 12)).alias("words"), F.col("variant").alias("fold"))
    n_docs = max(1, docs.count())
    share = min(1.0, CORPUS_LINES / n_docs)
    corpus = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).select(
        F.lit(float(len(NOTICES))).alias("label"), F.element_at(F.split(text_or_empty(), "\n"), 1).alias("line"), "doc_id")
    plain = corpus.where(~has_legal_term(F.col("line"))).select(
        "label", _words(F.col("line")).alias("words"), F.pmod(F.xxhash64("doc_id"), F.lit(VARIANTS)).cast("int").alias("fold"))
    return varied.union(plain)


def scan(docs: DataFrame) -> DataFrame:
    """Confirmed notices: ``doc_id``, ``version``, ``position`` (first line's number), ``family``, ``probability``."""
    spark, names = docs.sparkSession, [*NOTICES, UNKNOWN]
    # a few thousand rows whatever the corpus: in one partition, each pass of the fit is one task
    rows = written(_features(training_rows(docs)), "licence-training").coalesce(1)
    held_out = F.col("fold") % 5 == 4
    model = LogisticRegression(family="multinomial", regParam=0.001, maxIter=60).fit(rows.where(~held_out))

    def best(scored: DataFrame) -> DataFrame:
        chances = F.slice(vector_to_array("probability"), 1, len(NOTICES))
        most = F.array_max(chances)
        return scored.withColumns({"probability": most, "family": F.get(
            F.array(*map(F.lit, NOTICES)), (F.array_position(chances, most) - 1).cast("int"))})

    unknown = best(model.transform(rows.where(held_out & (F.col("label") == len(NOTICES)))))
    cut = unknown.agg(F.percentile("probability", F.lit(1 - FALSE_SHARE))).first()[0] or 0.5
    templates = F.broadcast(spark.createDataFrame(  # as many rows as there are notices
        [(name, text) for name in NOTICES for text in NOTICES[name]], "family string, notice string").select(
        "family", F.array_distinct(_words(F.col("notice"))).alias("notice")))
    # written, because a filter on the model's output repeats the expressions below it, once per word
    likely = best(model.transform(_features(written(passages(docs), "licence-passages")))).where(F.col("probability") > min(cut, 0.9))
    share = F.size(F.array_intersect("words", "notice")) / F.size("notice")
    return separate(likely.join(templates, "family").where(share >= CONFIRMED_SHARE).groupBy(
        "doc_id", "version", "position", "last", "family").agg(F.max("probability").alias("probability")))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its licence families, the number of notices and the least certain one's probability."""
    docs = read_table(spark, folder, "documents")
    notices = scan(docs).groupBy("doc_id", "version").agg(
        F.array_join(F.array_sort(F.collect_set("family")), ",").alias("licenses"),
        F.count_distinct("position").alias("n_notices"), F.min("probability").alias("probability"))
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64(text_or_empty()).alias("text_version"))
    return rows.join(notices, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("text_version") == F.col("version")), "left").select(
        F.col("id").alias("doc_id"), F.coalesce("licenses", F.lit("")).alias("licenses"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"), "probability")
