"""Rules that hand-built rows can break: schema drift, empty feeds, clusters, names, pointers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimweave.functions.text import normalize_text
from claimweave.plans import comorbidity, master, quality
from claimweave.sources import sinks
from claimweave.sources.tables import SCHEMAS, Tables, file_columns


def test_schema_check_sees_the_files_columns(spark, tmp_path):
    """A dropped and an added column are both found, although readers declare a schema."""
    kept = [f.name for f in SCHEMAS["medical_events"] if f.name != "plan_id"]
    spark.createDataFrame([], SCHEMAS["medical_events"]).select(*kept, F.lit(1).alias("extra")) \
        .write.parquet(str(tmp_path / "medical_events.parquet"))
    found = quality.dq_schema(spark, "medical_events", file_columns(spark, str(tmp_path), "medical_events"),
                              quality.EXPECTED_COLUMNS["medical_events"])
    findings = {r["column_name"]: r["finding"] for r in found.collect()}
    assert (findings["plan_id"], findings["extra"], findings["patient_id"]) == ("MISSING", "UNEXPECTED", "OK")


def test_empty_feed_keeps_its_freshness_rows(spark, sf_small):
    medical = Tables(spark, sf_small).medical
    empty = spark.createDataFrame([], SCHEMAS["pharmacy_events"])
    rows = quality.dq_freshness(medical, empty).collect()
    assert len(rows) == 6
    assert {r["status"] for r in rows if r["table_name"] == "pharmacy_events"} == {"FAIL"}
    grain = quality.dq_unique_grain({"pharmacy_events": empty}, {"pharmacy_events": "pharmacy_event_id"}).first()
    assert (grain["status"], grain["total_row_count"]) == ("PASS", 0)


def _matrix(spark, rows):
    return spark.createDataFrame([(f"p{i}", dict(zip("abc", r)), sum(r)) for i, r in enumerate(rows)],
                                 "patient_id string, flags map<string,int>, total int")


def test_clusters_are_filled_and_survive_few_vectors(spark):
    one = comorbidity.kmeans_assign(spark, _matrix(spark, [(1, 0, 0)] * 5), ["a", "b", "c"], 4)
    assert {r["cluster"] for r in one.collect()} == {0} or one.select("cluster").distinct().count() == 1
    four = [(1, 0, 0)] * 50 + [(0, 1, 0), (0, 0, 1), (1, 1, 1)]
    assert comorbidity.kmeans_assign(spark, _matrix(spark, four), ["a", "b", "c"], 4).select("cluster").distinct().count() == 4


def test_accents_as_characters_of_their_own(spark):
    row = spark.createDataFrame([("Mérida", "Mérida")], "a string, b string").select(
        normalize_text("a"), normalize_text("b")).first()
    assert row[0] == row[1] == "MERIDA"


def test_only_individuals_have_a_primary_affiliation(spark, sf_small):
    t = Tables(spark, sf_small)
    found = master.primary_affiliation(t.providers, t.affiliations)
    kinds = found.join(t.providers, "npi").select(F.upper(F.trim("provider_type"))).distinct().collect()
    assert [r[0] for r in kinds] == ["INDIVIDUAL"]


def test_latest_snapshot_wins_and_pointers_stay(spark, tmp_path):
    for n in (1, 2):
        sinks.write_snapshot(spark.range(n), str(tmp_path / "t"))
    assert sinks.read_snapshot(spark, str(tmp_path / "t")).count() == 2
    assert len(list((tmp_path / "t" / sinks.POINTER).glob("part-*"))) == 2


def test_two_runs_in_one_second_stay_apart(spark, sf_small, tmp_path):
    t = Tables(spark, sf_small)
    runs = [quality.run_claims_checks(spark, t.medical, t.pharmacy, str(tmp_path / "log")) for _ in range(2)]
    assert runs[0].count() == runs[1].count() == spark.read.parquet(str(tmp_path / "log")).count() // 2
    assert runs[0].first()["run_timestamp"] < dt.datetime.now() + dt.timedelta(days=1)
