"""Periodic runs against a search over all periods; all texts are made up for the tests."""

from __future__ import annotations

import random

from claimweave.llm.periodic_runs import find_runs, periodic_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch of each period that has no smaller one."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            stretch = words[at - period:end]
            if len(stretch) >= max(24, 3 * period) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, period)):
                found.append((at - period, len(stretch), period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_of_random_texts():
    rng, total = random.Random(5), 0
    for _ in range(400):
        words = []
        while len(words) < rng.randrange(30, 400):
            unit = [rng.choice("abc" if rng.random() < 0.7 else "ab") for _ in range(rng.randrange(1, 40))]
            words += (unit * rng.randrange(1, 9))[:rng.randrange(1, 200)]
        runs = all_runs(words)
        assert find_runs(words) == runs
        total += len(runs)
    assert total > 400


def test_a_very_long_text_is_one_run():
    assert find_runs(["x", "y"] * 300_000) == [(0, 600_000, 2)]


def test_documents(spark, documents, odd_rows):
    rows = odd_rows + [(20, "start " + "one two three four " * 8 + "one end")]
    found = {(r.doc_id, r.collapsed): [tuple(run) for run in r.runs] for r in periodic_runs(documents(rows)).collect()}
    assert found[20, "start one two three four end"] == [(1, 25, 3)]
    assert found[6, "x y"] == [(0, 18_000, 2)]
    assert found[2, ""] == found[3, ""] == found[4, ""] == found[None, "no id"] == []
    assert len(found) == len(set(rows)) and periodic_runs(documents([])).collect() == []
