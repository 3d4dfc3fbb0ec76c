"""Account profiles, reported patients and monthly distributions; rows built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from claimweave.plans import distributions
from claimweave.sources import sinks
from claimweave.sources.tables import SCHEMAS
from .test_records import day, frame


def shares(values: list[int]) -> dict[int, float]:
    return {v: n / len(values) for v, n in Counter(values).items()}


def test_drift_is_the_greatest_gap_between_two_months(spark):
    months = {"2023-12": [1, 1, 2, 5], "2024-01": [2, 2, 3, 9, 9], "2024-02": [], "2024-03": [4]}
    rows = [(m, "X", v, n) for m, values in months.items() for v, n in Counter(values).items()] + [("2024-02", "X", None, 3)]
    found = {r.run_month: r for r in distributions.drift(
        spark.createDataFrame(rows, "run_month string, measure string, value bigint, items bigint")).collect()}
    up_to = lambda values, x: sum(s for v, s in shares(values).items() if v <= x)
    gap = max(abs(up_to(months["2023-12"], x) - up_to(months["2024-01"], x)) for x in range(10))
    assert found["2024-01"].drift == pytest.approx(gap)
    assert [found[m].drift for m in ("2023-12", "2024-02", "2024-03")] == [None] * 3
    assert tuple(found["2024-01"])[2:7] == (5, 0, 2.0, 3.0, 9.0) and tuple(found["2024-02"])[2:7] == (0, 3, None, None, None)
    assert set(found) == set(months)


def test_later_runs_read_new_months_only(spark, tmp_path):
    claims = lambda *rows: spark.createDataFrame(
        [(p, dt.date(2024, m, 1), ["x"] * n) for p, m, n in rows], "patient_id string, event_date date, diagnosis_codes array<string>")
    people = spark.createDataFrame([("a", 2000)], "patient_id string, birth_year int")
    orders = spark.createDataFrame([], SCHEMAS["shipments"])
    run = lambda frame: {(r.run_month, r.measure): r for r in distributions.run_distribution_log(
        frame, people, orders, str(tmp_path)).collect()}
    first = run(claims(("a", 1, 1), ("b", 1, 2), ("a", 2, 1)))
    assert first["2024-01", "AGE"].missing_count == 1 and first["2024-02", "CODES"].drift == pytest.approx(0.5)
    # January's claims are gone, February has grown: January comes from the log.
    later = run(claims(("a", 2, 1), ("a", 2, 2), ("c", 3, 2)))
    assert later["2024-01", "CLAIMS"] == first["2024-01", "CLAIMS"]
    assert later["2024-02", "CODES"].value_count == 2 and later["2024-02", "CODES"].drift == pytest.approx(0.0)
    assert later["2024-02", "CLAIMS"].p50 == 2.0 and ("2024-03", "CODES") in later
    assert len(os.listdir(tmp_path)) == 3 and sinks.read_parts(spark, str(tmp_path), distributions.LOG_SCHEMA).count() > 0
