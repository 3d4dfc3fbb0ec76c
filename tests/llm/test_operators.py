"""Operators against brute force, round trips and held-out rows, on small odd tables."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimweave.llm import (chat_format, document_fingerprints, hidden_markov, license_scan, line_dedup, main_text, mixing,
                            near_duplicates, pieces, quality_rules)


def test_quality_counts_match_brute_force(spark, documents, odd_rows):
    rows = [*odd_rows, (7, "a b c a b c\na b c a b c\n#tag $5 &\n#tag $5 &")]
    for r in quality_rules.judge(documents(rows)).collect():
        text = r["row"]["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if count[g] > 1 for k in range(3)}
        assert (r["n_words"], r["n_repeat_words"], r["word_chars"]) == (len(words), len(covered), sum(map(len, words)))
        assert r["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))
        assert not (r["base_failed"] and r["kept"])


def test_repeated_passages_stay_where_they_first_occur(documents, odd_rows):
    passage = [f"a shared line number {i} with enough letters" for i in range(4)]
    rows = [*odd_rows, (10, "\n".join(["first", *passage])), (11, "\n".join(["own", *passage, "end"])), (12, "\n".join(passage[:2]))]
    found = {r["row"]["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.remove_repeats(documents(rows)).collect()}
    assert found[10] == ("\n".join(["first", *passage]), 0) and found[11] == ("own\nend", 4)
    assert found[12][1] == 0 and found[2] == (None, 0) and found[1][1] == 0


def test_long_lines_and_pairs_are_passages_whatever_stands_around_them(documents):
    line, half = " ".join(f"w{i}" for i in range(51)), [" ".join(f"{k}{i}" for i in range(26)) for k in "ab"]
    rows = [(1, f"one\n{line}\ntwo"), (2, f"three\n{line}\nfour"), (3, line), (4, "\n".join(["x", *half, "y"])),
            (5, "\n".join(["z", *half])), (6, half[0])]
    found = {r["row"]["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.remove_repeats(documents(rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("three\nfour", 1), 3: ("", 1), 4: (rows[3][1], 0), 5: ("z", 2), 6: (half[0], 0)}


def test_fuzzy_keys_meet_for_all_close_fingerprints():
    draw = random.Random(3)
    for _ in range(300):
        a = draw.getrandbits(64)
        b = a ^ sum(1 << i for i in draw.sample(range(64), draw.randint(0, near_duplicates.MAX_BITS)))
        rows, keys = near_duplicates.fuzzy_keys(np.array([a, b], np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_links_connect_what_brute_force_connects(spark):
    draw = random.Random(5)
    group = [draw.getrandbits(63)]
    for _ in range(60):  # a chain of near copies, larger than a block
        group.append(group[-1] ^ 1 << draw.randrange(60) ^ 1 << draw.randrange(60))
    bits = sorted({*group, *(draw.getrandbits(63) for _ in range(40)), 0})
    frame = spark.createDataFrame([(b,) for b in bits], "bits long")
    found = near_duplicates.components(near_duplicates.links(frame, block=8)).collect()
    component = {b: b for b in bits} | {r["node"]: r["component"] for r in found}
    expected = {b: b for b in bits}
    for _ in bits:
        for a, b in combinations(bits, 2):
            if (a ^ b).bit_count() <= near_duplicates.MAX_BITS:
                expected[a] = expected[b] = min(expected[a], expected[b])
    assert component == expected


def test_near_duplicates_of_odd_rows(documents, odd_rows):
    found = {r["doc_id"]: (r["bits"], r["component_id"]) for r in near_duplicates.near_duplicates(documents(odd_rows)).collect()}
    assert found[2] == found[3] == found[4] == (0, 2) and found[1][1] == 1
    assert near_duplicates.near_duplicates(documents([])).count() == 0


def test_one_row_of_each_group_stays_with_or_without_ids(spark, documents):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("red", "green", "blue", "grey")]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (4, texts[3]), (None, texts[2])]
    kept = corpus_pipeline.keep_one_of_each_group(spark, documents(rows), "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in kept) == Counter([rows[0], rows[1], rows[2], rows[4]])


@pytest.fixture(scope="module")
def encoder():
    return pieces.PieceEncoder(pieces.read_model())


def test_pieces_equal_the_librarys(encoder):
    draw = random.Random(1)
    parts = ["a", "the", " ", "   ", "▁", "\n", "é", "漢", "😀", "ing", "12", "aaaa", "====", "</s>", "<0x41>", "\x00"]
    for _ in range(3_000):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(0, 25)))
        assert encoder.encode(text)[0] == encoder.library.encode(text)
    assert encoder.encode("a" * 50_000)[0] == encoder.library.encode("a" * 50_000)


def test_frequent_words_are_encoded_once_among_many_rare_ones(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 100)
    encoder, encoded = pieces.PieceEncoder(pieces.read_model()), Counter()
    encode_chunk = encoder.encode_chunk
    monkeypatch.setattr(encoder, "encode_chunk", lambda chunk: encoded.update([chunk]) or encode_chunk(chunk))
    text = " ".join(f"the rare{i}" for i in range(1_000))
    assert encoder.encode(text)[0] == encoder.library.encode(text)
    assert encoded["▁the"] == 1 and len(encoder) + len(encoder.earlier) <= 200


def test_chat_spans_read_back_hostile_texts():
    draw = random.Random(2)
    parts = [*chat_format.CONTROL, "<", "[", "\\", "|end|>", "/s>", "ok", "\n", "", ""]
    for _ in range(500):
        turns = [(draw.choice(["user", "assistant", ""]), "".join(draw.choices(parts, k=draw.randint(0, 6)))) for _ in range(4)]
        done = chat_format.render(turns)
        assert not done.rewrites_history
        assert [chat_format.unescape(done.text[s.text_start:s.text_end]) for s in done.spans] == [t for _, t in turns]


def test_chat_template_that_rewrites_history_is_detected():
    last_two = lambda turns: "".join(f"<{text}>" for _, text in turns[-2:])
    assert chat_format.render([("user", c) for c in "abc"], last_two).rewrites_history


def test_main_text_drops_what_recurs_on_a_host(spark):
    page = "<body><div class=x1><p>Win a prize today</p></div><article><h1>T{0}</h1><p>Own &amp; long text {0}<p>More {0}</article>"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(6)] + [(7, None, None), (8, "x", "plain"), (9, "http://h.example/0", page.format(0))]
    found = {r["page_id"]: r["text"] for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "T3\nOwn & long text 3\nMore 3" and found[9] == found[0] and found[7] == "" and found[8] == "plain"


def test_main_text_drops_what_recurs_in_one_section_of_a_large_host(spark):
    notice = "<div><p>Our summer offer ends on Sunday</p></div>"
    rows = [(i, f"http://h.example/{i}", f"<body><article><p>Own text {i}</p>{notice * (i < 12)}<p>Yes.</p></article>"
             if i < 40 else f"<body><article><p>Own text {i}</p></article>") for i in range(80)]
    found = {r["page_id"]: r["text"] for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Own text {i}" + "\nYes." * (i < 40) for i in range(80)}


@pytest.mark.parametrize("page", [
    "<div class='content has-sidebar'><article>Own text</article></div>", "<article class='post comments-open'>Own text</article>",
    "<form><div class=widget><main>Own text<span class=ad>Buy</span></main></div><div class=share>Share</div></form>",
    "<main>Own text</main><div class='x related'><article>A teaser</article></div><aside><article>Another</article></aside>"])
def test_main_text_keeps_the_article_whatever_stands_around_it(page):
    assert main_text.parse_page(f"<body><nav>Home</nav>{page}</body>")[0] == ["Own text"]


def test_fingerprints_follow_edits(spark, documents, odd_rows):
    words = [f"term{i}" for i in range(300)]
    rows = [*odd_rows, (20, " ".join(words)), (21, " ".join(words[:290] + ["new"] * 10)), (22, " ".join(f"other{i}" for i in range(300)))]
    docs = documents(rows)
    marked = document_fingerprints.with_fingerprints(docs, {"print": "text"}, document_fingerprints.lexicon(docs))
    found = {r["doc_id"]: r["print"] for r in marked.collect()}
    near = lambda a, b: spark.createDataFrame([(found[a], found[b])], "a string, b string").select(
        document_fingerprints.likeness(*map(document_fingerprints.F.col, "ab"))).first()[0]
    assert near(20, 20) == 1 and near(20, 21) > 0.6 > 0.1 > near(20, 22)


def test_hidden_markov_likelihood_sums_over_all_paths():
    draw = np.random.default_rng(0)
    model = hidden_markov.maximised(np.ones(2), np.array([[3.0, 1], [1, 2]]), draw.random((hidden_markov.CLASSES, 2)))
    codes = np.array([5, 9, 5], "<u2")
    total = sum(model.start[a] * model.move[a, b] * model.move[b, c] * model.emit[5, a] * model.emit[9, b] * model.emit[5, c]
                for a in (0, 1) for b in (0, 1) for c in (0, 1))
    assert np.allclose(hidden_markov.forward(model, [codes.tobytes(), b""]), [np.log10(total), 0])


def test_hidden_markov_beats_word_counts_on_held_out_texts(spark, data_root):
    found = hidden_markov.likelihood_report(spark, os.path.join(data_root, "sf0.01")).where("held_out").toPandas()
    assert found["score"].sum() > found["base_score"].sum()


def test_mixing_meets_its_targets_and_keeps_clean_texts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rates = mixing.mixing_rate_report(spark, folder).toPandas()
    tokens = [(rates["n_tokens"] * rates[f"p_{d}"] * rates["rate"]).sum() for d in mixing.DOMAINS]
    assert np.allclose(np.array(tokens) / sum(tokens), [mixing.TARGET_WEIGHTS[d] for d in mixing.DOMAINS], atol=1e-4)


def test_license_lines(spark, documents, odd_rows):
    rows = [*odd_rows, (30, "text\nReleased under the MIT License.\nmore"), (31, "She lost her driver's license at MIT."),
            (32, "Licensed under the Apache License, Version 2.0.")]
    found = {r["doc_id"]: r["family"] for r in license_scan.scan(documents(rows)).collect()}
    assert found == {30: "MIT", 32: "Apache"}


def test_license_notices_wrapped_over_lines(documents):
    bsd = ("# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the "
           "following conditions are met:")
    rows = [(1, f"# A tool\n#\n{bsd}\n#\n# 1. Keep this list."), (2, "This is free and unencumbered software released into the public\ndomain."),
            (3, "Released under the MIT License.\nReleased under the MIT License."), (4, "Redistribution and use in source\n\nare permitted")]
    found = sorted((r["doc_id"], r["position"], r["family"]) for r in license_scan.scan(documents(rows)).collect())
    assert found == [(1, 2, "BSD"), (2, 0, "CC0"), (3, 0, "MIT"), (3, 1, "MIT")]


def test_training_counts_every_text_and_settles(spark):
    texts = [("a b " * 40, False), ("x y z " * 30, False), ("", False), (None, False), ("a x " * 20, True)] * 9
    rows = spark.createDataFrame([(i, t, h) for i, (t, h) in enumerate(texts)], "doc_id long, text string, held_out boolean")
    found = hidden_markov.score(rows, F.col("held_out")).toPandas().set_index("doc_id")
    assert (found.train_tokens == 9 * (81 + 91 + 1 + 1)).all()
    assert found.score.notna().all() and found.loc[2, "score"] == found.loc[3, "score"] > found.loc[0, "score"]
    nothing = hidden_markov.score(rows.where("held_out"), F.col("held_out")).toPandas()
    assert len(nothing) == 9 and (nothing.n_known == 0).all() and nothing.score.nunique() == 1
    assert hidden_markov.score(rows.limit(0), F.col("held_out")).collect() == []


def test_a_task_splits_a_bounded_stretch_of_text_at_a_time():
    texts = [None, "", "Über alles a", *["some words of a text " * 10_000] * 80, "long " * 900_000, None, "a b"]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array([False] * len(texts)), pa.array(texts)], ["doc_id", "held_out", "text"])
    vocab = hidden_markov.Vocabulary({"a": 3, "Über": 1}, {"a": 0}, np.zeros(hidden_markov.CLASSES), 4, 2)
    tracemalloc.start()
    try:
        parts = list(hidden_markov.encode(SimpleNamespace(mapInArrow=lambda run, schema: run(iter([batch]))), vocab))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    found = pa.Table.from_batches(parts)
    assert found["doc_id"].to_pylist() == list(range(len(texts)))
    assert found["n_tokens"].to_pylist() == [len((t or "").split()) + 1 for t in texts]
    assert found["rare"][2].as_py() == ["alles", "\n"] and found["n_known"].to_pylist()[:4] == [0, 0, 2, 10_000]
    assert peak < 25 * hidden_markov.TEXT_AT_ONCE


def test_frequent_words_are_those_above_one_count(spark):
    counts = spark.createDataFrame([("a", 90), ("b", 7), ("c", 7), ("d", 1), ("e", 1)], "word string, n long")
    assert hidden_markov.frequent_words(counts, 4) == {"a": 90, "b": 7, "c": 7}
    assert hidden_markov.frequent_words(counts, 2) == {"a": 90} and hidden_markov.frequent_words(counts.limit(0), 2) == {}
