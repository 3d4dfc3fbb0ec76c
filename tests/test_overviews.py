"""Claims extract, therapy features, territories, accounts and exact CSV files; rows built here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimweave import jobs
from claimweave.functions.params import DEFAULT_PARAMS
from claimweave.plans import overviews
from claimweave.sources import sinks
from claimweave.sources.tables import SCHEMAS

from .conftest import assert_same_rows, duckdb_rows

STATEMENTS = {
    "patient_therapy_360": overviews.PATIENT_THERAPY_360_SQL,
    "cohort_claims_extract": overviews.COHORT_CLAIMS_EXTRACT_SQL,
    "territory_overview": overviews.TERRITORY_OVERVIEW_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_report_matches_statement(spark, data_root, name, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, base), duckdb_rows(base, STATEMENTS[name]))


def test_therapies_do_not_touch_each_other(spark):
    day = lambda d: dt.date(2023, 7, d)
    event = lambda npi, d, kind: ("p1", npi, day(d), kind, "MEDICAL")
    new = [event("8", 1, "TX_NEW"), event("7", 2, "TX_NEW"), event("9", 2, "TX_NEW"), event("9", 3, "TX_NEW"),
           event(None, 31, "TX_NEW"), event("1", 30, "DX_SPECIFIC")]
    old = [event("5", 1, "TX_INCUMBENT")]
    cohort = spark.createDataFrame([("p1",), ("p2",)], "patient_id string")
    columns = "patient_id string, npi string, event_date date, kind string, source string"
    run = lambda rows: {r.patient_id: r.asDict() for r in overviews.patient_therapy_360(spark.createDataFrame(rows, columns), cohort).collect()}
    both, alone = run(new + old), run(new)
    assert {k: v for k, v in both["p1"].items() if k.startswith("new_")} == {
        "new_first_date": day(1), "new_latest_date": day(31), "new_tx_dates": 4, "new_months_on": 1,
        "new_first_npi": "8", "new_latest_npi": "9", "new_most_seen_npi": "9"}
    assert all(both["p1"][k] == v for k, v in alone["p1"].items() if k.startswith("new_"))
    assert alone["p1"]["inc_tx_dates"] == 0 and alone["p1"]["inc_first_npi"] is None
    assert {v for k, v in both["p2"].items() if k != "patient_id"} == {0, None}


def test_accounts_count_once_over_all_territories(spark):
    level = spark.createDataFrame([("p1", "T1"), ("p2", "UNKNOWN")], "patient_id string, territory_id string")
    therapy = spark.createDataFrame([("p1", "NEW"), ("p9", "NEW")], "patient_id string, current string")
    zips = spark.createDataFrame([(501, "T1"), (502, "T2")], "zipcode long, territory_id string").select(
        "*", *[F.lit("x").alias(c) for c in ("territory_name", "region_id", "region_name")])
    order = lambda number, facility_zip, kind, units: {
        "invoice_number": number, "account_id": "a", "account_type": kind, "facility_zip": facility_zip,
        "quantity_shipped": units, "order_date": dt.date(2024, 1, 5), "ingestion_date": dt.datetime(2024, 1, 6)}
    names = SCHEMAS["shipments"].fieldNames()
    rows = [order("1", "501", "Specialty Pharmacy", 3), order("2", "00502-1234", None, 5), order("3", "-", "CLINIC", -8)]
    shipments = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["shipments"])
    found = {r[0]: tuple(r)[1:] for r in overviews.territory_overview(level, therapy, shipments, zips, DEFAULT_PARAMS).collect()}
    assert found == {"T1": (1, 1, 1, 3, 3, 100.0), "T2": (0, 0, 1, 5, 0, 0.0), "UNKNOWN": (1, 0, 0, -8, 0, 0.0),
                     "ALL": (2, 1, 1, 0, 3, None)}
    nothing = overviews.territory_overview(level.limit(0), therapy, shipments.limit(0), zips, DEFAULT_PARAMS).collect()
    assert [tuple(r) for r in nothing] == [("ALL", 0, 0, 0, 0, 0, None)]


def test_account_rows_agree_with_their_sources(spark, sf):
    accounts = {r.npi: r for r in jobs.account_360(spark, sf).collect()}
    profile = {r.npi: r for r in jobs.account_engagement_profile(spark, sf).collect()}
    assert accounts.keys() == profile.keys()
    for npi, row in accounts.items():
        assert all(row[c] == profile[npi][c] for c in ("dea_number", "individuals", "engaged_individuals", "is_engaged", "is_profiled", "org_type"))
        assert row.target_individuals <= row.individuals and row.own_answer <= row.survey_patients
    assert any(r.is_target for r in accounts.values()) and any(r.target_individuals for r in accounts.values())


def test_reference_file_holds_every_provider_once(spark, sf):
    rows = jobs.provider_reference_file(spark, sf).collect()
    directory = {r.npi: r for r in jobs.Tables(spark, sf).providers.collect()}
    people = {r.hcp_npi: r for r in jobs.hcp_reference_file(spark, sf).collect()}
    assert len({r.npi for r in rows}) == len(rows)
    assert {r.npi for r in rows if r.in_directory} == {n for n, r in directory.items()
                                                       if (r.provider_type or "").strip().upper() in ("INDIVIDUAL", "ORGANIZATION")}
    for r in rows:
        if r.provider_type == "INDIVIDUAL":
            assert (r.reference_npi, r.territory_id, r.is_target) == (people[r.npi].hco_npi, people[r.npi].territory_id, people[r.npi].is_target)
        else:
            assert r.reference_npi and (r.reference_source == "KNOWN") == r.in_directory and (r.in_directory or r.in_claims)


def test_csv_files_keep_every_value(spark, tmp_path):
    texts = ["", None, " a ", "a\nb", 'say "x", y', '"', "\\N", "\\", "\\\\N", "a\\", "\\\"", "\r\n", "-", "é\t", "#", ","]
    df = spark.createDataFrame([(t, i, None if i % 2 else i / 7) for i, t in enumerate(texts)], "t string, i int, x double")
    sinks.export_csv(df, str(tmp_path / "out"))
    back = sinks.import_csv(spark, str(tmp_path / "out"), df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[1]) == [tuple(r) for r in df.collect()]
    only = df.select("t")
    sinks.export_csv(only, str(tmp_path / "one"))
    assert sorted(map(repr, sinks.import_csv(spark, str(tmp_path / "one"), only.schema).collect())) == sorted(map(repr, only.collect()))
