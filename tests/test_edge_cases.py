"""Hand-built edge cases for the claims, cohort, interval and change rules.

All rows below are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimweave.functions.params import StudyParams
from claimweave.functions.text import normalize_text, zip5
from claimweave.plans import attribution, claims, cohort, kpi, master, patient
from claimweave.session import table_dir
from claimweave.sources import sinks
from claimweave.sources.tables import SCHEMAS

D = dt.date
P = StudyParams()


def med_rows(spark, rows):
    cols = SCHEMAS["medical_events"].fieldNames()
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["medical_events"])


def rx_rows(spark, rows):
    cols = SCHEMAS["pharmacy_events"].fieldNames()
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["pharmacy_events"])


def test_reporting_cutoff_is_month_end_before_earlier_feed(spark):
    med = med_rows(spark, [{"medical_event_id": "m1", "service_date": D(2024, 3, 15)},
                           {"medical_event_id": "m2", "service_date": None}])
    rx = rx_rows(spark, [{"pharmacy_event_id": "r1", "fill_date": D(2024, 4, 2)}])
    row = claims.reporting_cutoff(med, rx).first()
    assert row["cutoff_date"] == D(2024, 2, 29)


def test_same_day_medical_and_pharmacy_dx_is_one_date(spark):
    med = med_rows(spark, [{"medical_event_id": "m1", "patient_id": "p1",
                            "service_date": D(2022, 1, 5), "diagnosis_codes": "|E7521|"}])
    rx = rx_rows(spark, [{"pharmacy_event_id": "r1", "patient_id": "p1",
                          "fill_date": D(2022, 1, 5), "diagnosis_code": "e75.21"}])
    ev = claims.select_claims(claims.claims_base(med, rx), P)
    assert ev.count() == 2
    assert cohort.min_distinct_dates(ev).count() == 0


def test_paid_rule_and_whole_token_codes(spark):
    rx = rx_rows(spark, [
        {"pharmacy_event_id": "a", "patient_id": "p", "fill_date": D(2023, 9, 1),
         "ndc11": "72140011201", "transaction_result": "Paid"},
        {"pharmacy_event_id": "b", "patient_id": "p", "fill_date": D(2023, 9, 2),
         "ndc11": "72140011201", "transaction_result": "PAID "},
        {"pharmacy_event_id": "c", "patient_id": "p", "fill_date": D(2023, 9, 3),
         "ndc11": "72140011201", "transaction_result": "REJECTED"},
        {"pharmacy_event_id": "d", "patient_id": "p", "fill_date": D(2023, 9, 4),
         "diagnosis_code": "E75210"},
    ])
    med = med_rows(spark, [])
    ev = claims.select_claims(claims.claims_base(med, rx), P)
    kinds = sorted((r["event_date"].day, r["kind"]) for r in ev.collect())
    assert kinds == [(1, "TX_INCUMBENT"), (2, "TX_INCUMBENT")]


def test_generic_code_is_new_therapy_only_from_launch(spark):
    med = med_rows(spark, [
        {"medical_event_id": "a", "patient_id": "p", "service_date": D(2023, 5, 31),
         "procedure_code": "J3590", "rendering_npi": " 1"},
        {"medical_event_id": "b", "patient_id": "p", "service_date": D(2023, 6, 1),
         "procedure_code": "j3590", "rendering_npi": "-", "referring_npi": "2"},
    ])
    base = claims.claims_base(med, rx_rows(spark, []))
    cls = {r["claim_id"]: (r["therapy"], r["code_type"])
           for r in claims.classify_claims(base, P).collect()}
    assert cls == {"a": ("OTHER", None), "b": ("NEW", "PROCEDURE")}
    ev = claims.select_claims(base, P).collect()
    assert [(r["kind"], r["npi"]) for r in ev] == [("TX_NEW", None)]


def test_primary_provider_prefers_geneticist_then_lowest_npi(spark):
    providers = spark.createDataFrame(
        [("10", "INDIVIDUAL", "Medical Genetics", None), ("20", "INDIVIDUAL", "Pediatrics", None),
         ("05", "individual", "Pediatrics", None), ("30", "INDIVIDUAL", "Radiology", None)],
        "npi string, provider_type string, primary_specialty string, secondary_specialty string")
    rows = [("p", "10", D(2023, 1, 1), "DX_SPECIFIC", "MEDICAL")]
    rows += [("p", "20", D(2023, 1, d), "DX_SPECIFIC", "MEDICAL") for d in range(2, 11)]
    rows += [("q", "20", D(2023, 2, 1), "DX_SPECIFIC", "MEDICAL"),
             ("q", "05", D(2023, 2, 1), "DX_SPECIFIC", "MEDICAL"),
             ("q", "30", D(2023, 2, 2), "DX_SPECIFIC", "MEDICAL")]
    ev = spark.createDataFrame(rows, "patient_id string, npi string, event_date date, "
                                     "kind string, source string")
    coh = spark.createDataFrame([("p",), ("q",)], "patient_id string")
    got = {r["patient_id"]: r["npi"] for r in
           attribution.primary_provider(ev, coh, providers).collect()}
    assert got == {"p": "10", "q": "05"}


def test_merge_intervals_nested_and_adjacent(spark):
    rows = [("a", D(2020, 1, 1), D(2020, 12, 31)), ("a", D(2020, 2, 1), D(2020, 2, 10)),
            ("a", D(2020, 3, 1), D(2020, 3, 5)), ("a", D(2020, 3, 1), D(2020, 3, 5)),
            ("b", D(2021, 1, 1), D(2021, 1, 31)), ("b", D(2021, 2, 1), D(2021, 2, 28)),
            ("c", D(2021, 1, 1), D(2021, 1, 31)), ("c", D(2021, 2, 2), None),
            ("d", D(2021, 5, 1), D(2021, 4, 1))]
    spans = spark.createDataFrame(rows, "patient_id string, start_date date, end_date date")
    got = sorted(tuple(r) for r in cohort.merge_intervals(spans).collect())
    assert got == [("a", D(2020, 1, 1), D(2020, 12, 31)), ("b", D(2021, 1, 1), D(2021, 2, 28)),
                   ("c", D(2021, 1, 1), D(2021, 1, 31)), ("c", D(2021, 2, 2), None)]


def test_repeat_within_days_boundary(spark):
    rows = [("in", D(2021, 1, 1)), ("in", D(2021, 4, 1)),
            ("out", D(2021, 1, 1)), ("out", D(2021, 4, 2))]
    ev = spark.createDataFrame([(p, d, "DX_SPECIFIC") for p, d in rows],
                               "patient_id string, event_date date, kind string")
    got = [r["patient_id"] for r in cohort.repeat_within_days(ev).collect()]
    assert got == ["in"]


def test_therapy_switch_statuses(spark):
    rows = [("n", D(2023, 7, 1), "TX_NEW"), ("s", D(2023, 7, 1), "TX_INCUMBENT"),
            ("s", D(2023, 8, 1), "TX_NEW"), ("i", D(2023, 7, 1), "TX_INCUMBENT")]
    ev = spark.createDataFrame(rows, "patient_id string, event_date date, kind string")
    got = {r["patient_id"]: (r["status"], r["switch_date"])
           for r in patient.therapy_switch(ev).collect()}
    assert got == {"n": ("New", None), "s": ("Switched", D(2023, 8, 1)),
                   "i": ("Not on new therapy", None)}


@pytest.mark.parametrize("raw,expected", [("2115", "02115"), ("02115-1234", "02115"),
                                          ("-", None), ("", None), (None, None),
                                          ("AB123", None), (" 7030 ", "07030")])
def test_zip5(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "z string")
    assert df.select(zip5(F.col("z"))).first()[0] == expected


def test_normalize_text(spark):
    df = spark.createDataFrame(
        [("St. Mary's Méd Ctr & Hosp, LLC",), ("12 Main St Suite 400",), (None,)], "s string")
    got = [r[0] for r in df.select(normalize_text(F.col("s"))).collect()]
    assert got == ["STREET MARYS MEDICAL CENTER AND HOSPITAL", "12 MAIN STREET", ""]


def test_cumulative_to_daily_keeps_negatives(spark):
    rows = [(1, dt.datetime(2024, 1, 1), 7, "click", 10.0, None),
            (2, dt.datetime(2024, 1, 2), 7, "click", 15.0, None),
            (3, dt.datetime(2024, 1, 3), 7, "click", 12.0, None),
            (4, dt.datetime(2024, 1, 4), 7, "click", None, None)]
    ev = spark.createDataFrame(rows, SCHEMAS["events"])
    got = [r["delta"] for r in kpi.cumulative_to_daily(ev).orderBy("event_id").collect()]
    assert got == [10.0, 5.0, -3.0, None]


def test_second_run_replaces_the_table_and_adds_to_the_log(spark, tmp_path):
    folder = str(tmp_path / "log")
    for _ in range(2):
        sinks.write_snapshot(spark.range(3).toDF("id"), str(tmp_path / "table"))
        sinks.log_counts(spark, folder, "job", {"rows": 3})
    assert sinks.read_snapshot(spark, str(tmp_path / "table")).count() == 3
    assert spark.read.parquet(folder).count() == 2
    assert table_dir(spark, "job", "/data/a") == table_dir(spark, "job", "/data/a/") != table_dir(spark, "job", "/data/b")


def test_hierarchy_closure_detects_cycles(spark):
    from claimweave.session import shared_dir
    shared_dir(spark)
    rows = [("A", "ORGANIZATION", "B"), ("B", "ORGANIZATION", "C"), ("C", "ORGANIZATION", None),
            ("X", "ORGANIZATION", "Y"), ("Y", "ORGANIZATION", "Z"), ("Z", "ORGANIZATION", "Y"),
            ("S", "ORGANIZATION", "S")]
    providers = spark.createDataFrame(rows, "npi string, provider_type string, "
                                            "immediate_parent_npi string")
    got = {r["npi"]: (r["root_npi"], r["depth"], r["cycle"])
           for r in master.hco_hierarchy_closure(providers).collect()}
    assert got == {"A": ("C", 2, False), "B": ("C", 1, False), "C": ("C", 0, False),
                   "X": ("Y", 2, True), "Y": ("Y", 1, True), "Z": ("Y", 1, True),
                   "S": ("S", 0, False)}
