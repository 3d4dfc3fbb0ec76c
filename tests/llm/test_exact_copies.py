"""Exact copies and the filter behind them; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from claimweave.llm.digest_index import CuckooFilter, exact_copies, text_digests, update

ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def digest(text) -> bytes:
    return hashlib.sha256(str(text).encode()).digest()


def test_filter_agrees_with_a_set_through_growth_and_deletion():
    rng, live, known = random.Random(3), CuckooFilter(buckets=1), set()
    for _ in range(30_000):
        key = digest(rng.randrange(4_000))
        if rng.random() < 0.4:
            assert live.delete(key) == (key in known)
            known.discard(key)
        elif live.find(key) is None:
            assert key not in known
            live.insert([key])
            known.add(key)
    assert {entry[0] for entry in live} == known and len(live) == len(known)


def test_every_row_of_equal_texts(documents, odd_rows):
    rows = odd_rows + [(10, "Straße ONE"), (11, "straße one"), (12, "STRASSE one"), (13, "STRAßE ÉTÉ"), (14, "straße été")]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").translate(ASCII_LOWER)].append(doc_id)
    expected = sorted((repr(i), repr(max((x for x in ids if x is not None), default=None)), len(ids))
                      for ids in groups.values() for i in ids)
    found = exact_copies(documents(rows)).collect()
    assert sorted((repr(r.doc_id), repr(r.keep_id), r.group_size) for r in found) == expected
    assert sorted(r.digest for r in found if r.kept) == sorted(map(digest, groups))  # one row of each text


def test_no_rows(documents):
    assert exact_copies(documents([])).collect() == []


def test_withdrawn_texts_count_as_new(documents):
    first = update(arrives=text_digests(documents([(1, "a"), (2, "a"), (3, "b"), (4, "c")])))
    after = update(first, arrives=text_digests(documents([(5, "B"), (6, "d"), (7, "A")])),
                   leaves=text_digests(documents([(1, "a"), (9, "not there"), (4, "c")])))
    assert {bytes(r.digest): (r.keep_id, r.group_size) for r in after.collect()} == {
        digest("a"): (7, 1), digest("b"): (5, 2), digest("d"): (6, 1)}
