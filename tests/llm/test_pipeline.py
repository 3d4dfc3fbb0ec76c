"""The whole corpus pipeline on a small folder; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimweave.llm import mixing, pieces

LABELS = "doc_id long, quality int, toxic int"


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", f"word{rng.randrange(3_000)}", f"story{rng.randrange(3_000)}", f"river{rng.randrange(3_000)}"]) for _ in range(words))


def run(spark, documents, folder, rows, labels=()):
    documents(rows).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(list(labels), LABELS).write.parquet(str(folder / "labels.parquet"))
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_stages_in_a_row(spark, documents, tmp_path):
    shared = prose(999, 60)
    rows = [(i, prose(i)) for i in range(20)] + [(30, prose(3)), (31, prose(3) + " end"), (32, None), (33, ""), (34, "too short"),
            (None, prose(40)), (None, prose(41)), (5, prose(42)), (50, f"{prose(50)}\n{shared}"), (51, f"{shared}\n{prose(51)}")]
    found = run(spark, documents, tmp_path, rows)
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == sorted([*range(20), 5, 50, 51])
    assert sum(r.doc_id is None for r in found) == 2
    encoder = pieces.encoder(pieces.read_model())
    texts = {encoder.library.decode(list(r.ids)) for r in found}
    assert prose(7) in texts and prose(42) in texts
    assert f"{prose(50)}\n{shared}" in texts and prose(51) in texts  # the passage stays where it came first


def test_no_documents(spark, documents, tmp_path):
    assert run(spark, documents, tmp_path, []) == []


def test_drawn_tokens_keep_to_the_targets(spark, documents):
    kinds = {"clean": "calm kind river garden", "toxic": "vile nasty awful hateful", "poor": "buy click free winner"}
    rng, rows, labels = random.Random(9), [], []
    for i in range(1_500):
        kind = rng.choices(list(kinds), [6, 2, 2])[0]
        rows.append((i, " ".join(rng.choices(kinds[kind].split() + ["the", "and"], k=40)) + f" n{i}"))
        labels.append((i, int(kind != "poor"), int(kind == "toxic")))
    rates = mixing.mixing_rates(documents(rows), spark.createDataFrame(labels, LABELS), {"clean": 0.8, "toxic": 0.1, "poor": 0.1})
    shares = mixing.drawn(rates).agg(*[F.sum(F.col("n_tokens") * F.col("posterior")[k]) / F.sum("n_tokens") for k in range(3)]).first()
    assert list(shares) == pytest.approx([0.8, 0.1, 0.1], abs=0.03)
    clean = {i for i, quality, toxic in labels if quality and not toxic}
    assert clean <= {r.doc_id for r in mixing.drawn(rates).select("doc_id").collect()}
