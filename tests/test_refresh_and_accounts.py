"""Silhouettes, match log, cohort refreshes and organisations; rows built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from claimweave import jobs
from claimweave.functions.params import DEFAULT_PARAMS
from claimweave.plans import attribution, cohort, comorbidity, kpi
from claimweave.plans.attribution import PRIMARY_PROVIDER_SQL
from claimweave.plans.cohort import TIERED_COHORT_SQL
from claimweave.sources.tables import SCHEMAS

from .conftest import assert_same_rows, duckdb_rows


def _matrix(spark, rows: dict[str, list[int]], names: list[str]):
    return spark.createDataFrame([(i, dict(zip(names, x)), sum(x)) for i, x in rows.items()],
                                 "patient_id string, flags map<string, int>, total int")


def test_silhouettes_equal_those_of_all_pairs(spark):
    rng, names = random.Random(11), list("abcdefgh")
    rows = {f"p{i}": [int(rng.random() < (0.8 if j % 3 == i % 3 else 0.1)) for j in range(8)] for i in range(200)}
    found = comorbidity.cluster_silhouettes(spark, _matrix(spark, rows, names), names).collect()
    patients = [i for i, x in rows.items() if any(x)]
    apart = lambda a, b: sum(x != y for x, y in zip(rows[a], rows[b]))
    for k in range(2, 7):
        own = {r.patient_id: r for r in found if r.k == k}
        assert sorted(own) == sorted(patients) and {r.cluster for r in own.values()} == set(range(k))
        members = defaultdict(list)
        for i, r in own.items():
            members[r.cluster].append(i)
        total = 0.0
        for i, r in own.items():
            mean = {c: sum(apart(i, j) for j in ids) / (len(ids) - (c == r.cluster)) for c, ids in members.items()
                    if ids != [i]}
            a, b = mean.get(r.cluster), min(m for c, m in mean.items() if c != r.cluster)
            expected = 0.0 if a is None or max(a, b) == 0 else (b - a) / max(a, b)
            assert r.silhouette == pytest.approx(expected, abs=1e-9)
            total += expected
        assert {round(r.mean_silhouette, 9) for r in own.values()} == {round(total / len(own), 9)}


def test_silhouettes_without_a_second_cluster_are_zero(spark):
    rows = _matrix(spark, {"p1": [1, 0], "p2": [1, 0], "p3": [0, 0]}, ["a", "b"])
    assert {tuple(r)[3:] for r in comorbidity.cluster_silhouettes(spark, rows, ["a", "b"]).collect()} == {(0.0, 0.0)}
    assert comorbidity.cluster_silhouettes(spark, rows.where("total > 5"), ["a", "b"]).collect() == []


def test_refresh_delta_against_sql(spark, sf):
    """The earlier refresh is the same statement with its three dates moved."""
    def earlier(sql: str) -> str:
        for now, before in (("2020-08-01", "2020-07-01"), ("2023-08-01", "2023-07-01"), ("2024-02-29", "2024-01-31")):
            assert "2024-02-29" in sql or now != "2024-02-29"
            sql = sql.replace(now, before)
        return sql

    side = lambda move: f"""(SELECT c.patient_id, c.tier, p.npi FROM ({move(TIERED_COHORT_SQL)}) c
                             LEFT JOIN ({move(PRIMARY_PROVIDER_SQL)}) p ON p.patient_id = c.patient_id)"""
    assert_same_rows(jobs.cohort_refresh_delta(spark, sf), duckdb_rows(sf, f"""
        SELECT coalesce(b.patient_id, a.patient_id), b.tier, a.tier, b.npi, a.npi,
               CASE WHEN b.patient_id IS NULL THEN 'ADDED' WHEN a.patient_id IS NULL THEN 'DROPPED'
                    WHEN b.npi IS DISTINCT FROM a.npi THEN 'PROVIDER_CHANGED' WHEN b.tier <> a.tier THEN 'TIER_CHANGED'
                    ELSE 'UNCHANGED' END
        FROM {side(earlier)} b FULL JOIN {side(str)} a ON a.patient_id = b.patient_id"""))


def test_refresh_delta_of_each_kind(spark):
    side = lambda rows: spark.createDataFrame(rows, "patient_id string, tier string, npi string")
    found = cohort.refresh_delta(
        side([("gone", "S", "1"), ("same", "S", None), ("tier", "S", "1"), ("npi", "S", "1"), ("lost", "S", "1")]),
        side([("new", "S", "1"), ("same", "S", None), ("tier", "I", "1"), ("npi", "I", "2"), ("lost", "S", None)]))
    assert {r.patient_id: r.change for r in found.collect()} == {
        "gone": "DROPPED", "new": "ADDED", "same": "UNCHANGED", "tier": "TIER_CHANGED", "npi": "PROVIDER_CHANGED",
        "lost": "PROVIDER_CHANGED"}


def test_organizations_with_patients_and_orders(spark):
    make = lambda schema, *rows: spark.createDataFrame(rows, schema)
    invoice = lambda number, name, date, units: tuple({
        "invoice_number": number, "facility_name": name, "order_date": date, "quantity_shipped": units,
        "ingestion_date": dt.datetime(2024, 3, 1)}.get(c) for c in SCHEMAS["shipments"].names)
    shipments = spark.createDataFrame([
        invoice("1", "Acme LLC", dt.date(2024, 2, 3), 5), invoice("2", "ACME", dt.date(2024, 1, 3), 7),
        invoice("3", "acme", dt.date(2023, 5, 1), -2), invoice("4", "acme", dt.date(2024, 3, 1), 100),
        invoice("5", "Other", dt.date(2024, 2, 3), 50)], SCHEMAS["shipments"])
    orders = kpi.organization_orders(shipments, make("name_norm string, npi string", ("ACME", "H1")), DEFAULT_PARAMS)
    providers = spark.createDataFrame([tuple({"npi": npi, "hco_primary_npi": hco}.get(c) for c in SCHEMAS["providers"].names)
                                       for npi, hco in (("D1", " H1"), ("D2", "H2"), ("D3", "-"))], SCHEMAS["providers"])
    found = attribution.organization_patient_360(
        make("patient_id string", *[(f"p{i}",) for i in range(6)]),
        make("patient_id string, npi string", ("p0", "D1"), ("p1", "D1"), ("p2", "D2"), ("p3", "D3"), ("p4", "D9")), providers,
        make("patient_id string, current string", ("p0", "NEW"), ("p1", "INCUMBENT"), ("p2", "OTHER"), ("p5", "NEW")),
        make("patient_id string, age int", ("p0", 16), ("p1", 17), ("p2", None), ("p5", 3)), orders)
    assert {tuple(r) for r in found.collect()} == {
        ("H1", 2, 1, 1, 1, 1, 0, 10, 12, 5, True), ("H2", 1, 0, 0, 0, 0, 0, 0, 0, 0, False),
        (None, 3, 1, 0, 1, 1, 0, 0, 0, 0, False)}
