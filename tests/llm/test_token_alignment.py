"""Token alignment against offsets compared one by one; all texts are made up for the tests."""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimweave.llm import token_alignment
from claimweave.llm.shared import written

TEXTS = ["The cat sat on the mat.", "the cat  sat\n\n on übergroße Wörter — naïve 東京都 🙂🙂", "x" * 400, " leading and trailing ",
         "<|endoftext|> </s> 12345678901234567890", "========= ------ ~~~~", "the cat sat", "can't won't I'm", "▁ a mark", "tab\tand no-break", "é" * 3_000]


@pytest.fixture(scope="module")
def files():
    return token_alignment.read_tokenizers()


def slow_groups(tool, text: str):
    """Groups of tokens by comparing all end offsets."""
    a, b = tool.byte_level.encode_ordinary(" " + text), tool.pieces.encode(text)
    whole = (" " + text).encode()
    if not text or b"".join(tool.piece_bytes[i] for i in b) != whole:
        return [], [], []
    ends = [], []
    for found, ids, size in zip(ends, (a, b), (lambda i: len(tool.byte_level.decode_single_token_bytes(i)), lambda i: len(tool.piece_bytes[i]))):
        for i in ids:
            found.append((found[-1] if found else 0) + size(i))
    groups, before = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for i, e in zip(ids, found) if before < e <= end] for ids, found in zip((a, b), ends)])
        before = end
    return a, b, groups


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 12, 0])
def test_groups_and_scores(documents, files, frequent):
    tool = token_alignment.aligner(*files)
    rows = list(enumerate(TEXTS)) + [(50, None), (51, ""), (None, TEXTS[0]), (0, TEXTS[0])]
    links = [[(x, y) for left, right in slow_groups(tool, text or "")[2] for x in left for y in right] for _, text in rows]
    counts = Counter(pair for found in links for pair in set(found))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    expected = []
    for (doc_id, text), found in zip(rows, links):
        a, b, groups = slow_groups(tool, text or "")
        shown = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        expected.append((doc_id, len(a), len(b), len(groups), shown,
                         sum(counts[p] == highest[p[0]] for p in found), sum(counts[p] for p in found)))
    aligned = written(token_alignment.align_documents(documents(rows), *files).withColumn("row", F.monotonically_increasing_id()), "test")
    found = token_alignment.score_documents(aligned, frequent).select(
        "doc_id", "n_a", "n_b", "n_groups", "groups", "n_best", "count_sum")
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, expected))


def test_ids_of_the_byte_level_file(files, tmp_path):
    """The ids are those that the file's own library gives."""
    from tokenizers import Tokenizer
    own = Tokenizer.from_str(files[0].decode())
    own.encode_special_tokens = True
    tool = token_alignment.aligner(*files)
    for text in TEXTS:
        assert own.encode(" " + text, add_special_tokens=False).ids == tool.byte_level.encode_ordinary(" " + text)


def test_no_rows(documents, files):
    assert token_alignment.align_documents(documents([]), *files).collect() == []


def aligned_here(files, texts: list[str]) -> pa.Table:
    """The rows that a task makes of one batch, without a task."""
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts, pa.string())], ["doc_id", "text"])
    docs = SimpleNamespace(select=lambda *columns: SimpleNamespace(mapInArrow=lambda run, schema: run(iter([batch]))))
    return pa.Table.from_batches(token_alignment.align_documents(docs, *files))


def test_words_are_not_aligned_one_by_one(spark, files):
    """The interpreter makes as many calls for a long text of ever new words as for a short one."""
    def calls(text: str) -> int:
        seen = []
        sys.setprofile(lambda frame, event, value: seen.append(event) if event.endswith("call") else None)
        try:
            aligned_here(files, [text])
        finally:
            sys.setprofile(None)
        return len(seen)

    aligned_here(files, ["loads the tokenizers"])
    short, long = (" ".join(f"w{i}x{i * 7}" for i in range(n)) for n in (5, 5_000))
    assert calls(long) < calls(short) + 50


def test_texts_aligned_together_or_alone(spark, files, monkeypatch):
    texts = [*TEXTS, "", *TEXTS, "ﬁ is not kept", ""]
    together = aligned_here(files, texts).to_pylist()
    monkeypatch.setattr(token_alignment, "TEXT_AT_ONCE", 1)
    assert aligned_here(files, texts).to_pylist() == together and len(together) == len(texts)
