"""Directory records and surveys on small invented rows."""

from __future__ import annotations

import datetime as dt
import json

from claimweave.plans import master, survey

TS = dt.datetime


def test_best_address_prefers_record_and_keeps_street_with_zip(spark):
    providers = spark.createDataFrame(
        [("O1", "ORGANIZATION", "1 Dir St", "02115"), ("O2", "ORGANIZATION", "2 Dir St", "7030"),
         ("O3", "ORGANIZATION", " ", None)],
        "npi string, provider_type string, provider_address string, provider_zip string")
    addresses = spark.createDataFrame(
        [("O1", "HCO", "VALID", "ACTIVE", "VERIFIED", "9 New Rd", "10001", TS(2023, 5, 1)),
         ("O1", "HCO", "VALID", "ACTIVE", "VERIFIED", "8 Old Rd", "10002", TS(2022, 5, 1)),
         ("O2", "HCO", "VALID", "INACTIVE", "VERIFIED", "7 Gone Rd", "10003", TS(2023, 5, 1))],
        master.ADDRESS_SCHEMA)
    got = {r["npi"]: (r["address_line_1"], r["postal_code"], r["source"])
           for r in master.best_address(providers, addresses).collect()}
    assert got == {"O1": ("9 New Rd", "10001", "ADDRESS_RECORD"),
                   "O2": ("2 Dir St", "07030", "DIRECTORY"), "O3": (None, None, None)}


def test_best_license_order(spark):
    lic = spark.createDataFrame(
        [("A", "HCP", "STATE", "2", "ACTIVE", "VALID", dt.date(2025, 1, 1), TS(2023, 1, 1)),
         ("A", "HCP", "STATE", "1", "ACTIVE", "VALID", dt.date(2025, 1, 1), TS(2023, 1, 1)),
         ("A", "HCP", "STATE", "0", "ACTIVE", "INVALID", dt.date(2026, 1, 1), TS(2024, 1, 1)),
         ("B", "HCP", "STATE", "5", "INACTIVE", "VALID", dt.date(2026, 1, 1), TS(2024, 1, 1))],
        master.LICENSE_SCHEMA)
    got = {r["entity_npi"]: r["number"] for r in master.best_license(lic).collect()}
    assert got == {"A": "1"}


def test_id_crosswalk_override_wins(spark):
    ids = spark.createDataFrame(
        [("A", "A", "HCP", True), ("A", "X-A", "HCP", False), ("B", "B", "HCP", True),
         ("B", "X-B", "HCP", False)], master.IDENTIFIER_SCHEMA)
    overrides = spark.createDataFrame([("B", "X-B")], "entity_npi string, displayed_id string")
    got = sorted((r["secondary_id"], r["displayed_id"], r["mapping_source"])
                 for r in master.id_crosswalk(ids, overrides).collect())
    assert got == [("A", "A", "DISPLAYED"), ("B", "X-B", "OVERRIDE"),
                   ("X-A", "A", "DISPLAYED"), ("X-B", "X-B", "OVERRIDE")]


def test_flatten_registry_primary_then_first(spark):
    # Invented registry documents.
    doc1 = {"number": "1", "taxonomies": [{"code": "a", "desc": "A", "primary": False},
                                          {"code": "b", "desc": "B", "primary": True}],
            "addresses": [{"address_purpose": "MAILING", "address_1": "PO 1",
                           "postal_code": "1"},
                          {"address_purpose": "LOCATION", "address_1": "Main 1",
                           "postal_code": "2"}]}
    doc2 = {"number": "2", "taxonomies": [{"code": "c", "desc": "C", "primary": False}]}
    rows = [("1", json.dumps(doc1)), ("2", json.dumps(doc2)), ("3", "not json")]
    df = spark.createDataFrame(rows, "npi string, json string")
    got = {r["npi"]: (r["taxonomy_code"], r["location_address"], r["mailing_zip"],
                      r["taxonomy_count"], r["address_count"])
           for r in master.flatten_registry(df).collect()}
    assert got == {"1": ("b", "Main 1", "1", 2, 2), "2": ("c", None, None, 1, 0),
                   "3": (None, None, None, 0, 0)}


def _responses(spark, rows):
    return spark.createDataFrame(rows, survey.SURVEY_SCHEMA)


def test_survey_latest_sections_and_reconcile(spark):
    t1, t2 = TS(2023, 1, 1), TS(2023, 6, 1)
    q = survey.PATIENT_COUNT_QUESTION
    rows = [("O", "HCO Patient Count", "H1", "PATIENT COUNTS", 1, None, None, None, t1),
            ("O", "HCO Patient Count", q, "How many?", 2, None, 4.0, None, t1),
            ("O", "HCO Patient Count", "H2", "PRACTICE", 3, None, None, None, t1),
            ("O", "HCO Patient Count", "S", "Specialty?", 4, "Genetics", None, "x", t1),
            ("I1", "HCP Patient Count", q, "How many?", 2, None, 3.0, None, t1),
            ("I1", "HCP Patient Count", q, "How many?", 2, "5", None, None, t2),
            ("I2", "HCP Patient Count", q, "How many?", 2, None, 2.0, None, t1)]
    answers = survey.latest_answers(_responses(spark, rows))
    by = {(r["survey_target"], r["question_id"]): r["answer"] for r in answers.collect()}
    assert by[("I1", q)] == "5" and by[("O", "S")] == "Genetics" and by[("O", q)] == "4.0"
    long = {(r["survey_target"], r["question_no"]): (r["section"], r["question_text"])
            for r in survey.sections_long(answers).collect()}
    assert long[("O", 1)] == ("PATIENT COUNTS", "How many?")
    assert long[("O", 2)] == ("PRACTICE", "Specialty?")
    wide = survey.survey_sections(answers).where("survey_target = 'O'").first()
    assert (wide["q_1"], wide["q_2"]) == ("4.0", "Genetics")
    links = spark.createDataFrame([("I1", "O"), ("I2", "O")],
                                  "entity_npi string, parent_hco_npi string")
    rec = survey.survey_reconcile(answers, links).first()
    assert (rec["hco_npi"], rec["patient_count"], rec["winning_source"]) == ("O", 7.0, "HCP_SUM")


def test_engagement_flags(spark):
    targets = spark.createDataFrame([("A",), ("B",)], "account_id string")
    calls = spark.createDataFrame(
        [("A", dt.date(2023, 5, 1), "Completed"), ("C", dt.date(2023, 6, 1), "COMPLETED"),
         ("B", dt.date(2020, 1, 1), "COMPLETED")],
        "account_id string, call_date date, status string")
    surveyed = spark.createDataFrame([("B",)], "account_id string")
    got = {r["account_id"]: (r["is_target"], r["called"], r["surveyed"],
                             r["missing_from_targets"])
           for r in survey.engagement_flags(targets, calls, surveyed, dt.date(2023, 1, 1),
                                            dt.date(2023, 12, 31)).collect()}
    assert got == {"A": (True, True, False, False), "B": (True, False, True, False),
                   "C": (False, True, False, True)}
