"""Invariants the reports must satisfy on the sample data."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from claimweave import jobs
from claimweave.plans import claims
from claimweave.sources.tables import Tables


def test_ingest_accounts_for_every_row(spark, sf, tmp_path):
    out = str(tmp_path / "ingest")
    clean = jobs.run_claims_ingest(spark, sf, out)
    t = Tables(spark, sf)
    _, quarantined = claims.validate_claims(t.medical, t.pharmacy, *_window())
    n_in = t.medical.count() + t.pharmacy.count()
    n_clean, n_q = clean.count(), quarantined.count()
    raw_clean = n_in - n_q
    assert clean.select("source", "claim_id").distinct().count() == n_clean
    assert n_clean <= raw_clean
    assert {r["reason"] for r in quarantined.select("reason").distinct().collect()} <= {
        "NO_PATIENT", "NO_DATE", "OUT_OF_RANGE"}
    again = jobs.run_claims_ingest(spark, sf, out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, clean.collect()))
    assert os.path.isdir(os.path.join(out, "run_log"))


def _window():
    import datetime as dt
    return dt.date(2019, 1, 1), dt.date(2024, 4, 15)


def test_co_occurrence_diagonal_is_prevalence(spark, sf):
    pairs = jobs.co_occurrence(spark, sf)
    matrix = jobs.condition_matrix(spark, sf)
    prevalence = {r["k"]: r["n"] for r in matrix.select(F.explode("flags").alias("k", "v"))
                  .where("v = 1").groupBy("k").agg(F.count("*").alias("n")).collect()}
    rows = pairs.collect()
    diag = {r["condition_a"]: r["patients"] for r in rows
            if r["condition_a"] == r["condition_b"]}
    assert diag == prevalence
    for r in rows:
        assert r["patients"] <= min(diag[r["condition_a"]], diag[r["condition_b"]])


def test_payer_rollup_levels_sum_to_cohort(spark, sf):
    rollup = jobs.payer_rollup(spark, sf).collect()
    cohort = jobs.tiered_cohort(spark, sf).count()
    national = [r for r in rollup if r["level"] == "NATIONAL"]
    assert len(national) == 1 and national[0]["patients"] == cohort
    for level in ("TERRITORY", "PAYER", "TERRITORY_PAYER"):
        assert sum(r["patients"] for r in rollup if r["level"] == level) == cohort
    for r in rollup:
        assert r["pediatric_patients"] + r["adult_patients"] + r["unknown_age_patients"] \
            == r["patients"]


def test_dense_series_grid_is_complete(spark, sf):
    series = jobs.dense_time_series(spark, sf)
    t = Tables(spark, sf)
    territories = t.zip_territory.select("territory_id").distinct().count() + 1
    per_grain = {r["grain"]: r["n"] for r in series.groupBy("grain")
                 .agg(F.countDistinct("period_start").alias("n")).collect()}
    assert per_grain == {"MONTH": 9, "WEEK": 40}
    assert series.count() == (9 + 40) * territories * 2
    assert series.select("grain", "period_start", "territory_id", "metric").distinct().count() \
        == series.count()


def test_funnel_never_increases_and_matches_study_cohort(spark, sf):
    funnel = sorted(jobs.cohort_funnel(spark, sf).collect(), key=lambda r: r["step_order"])
    counts = [r["patients"] for r in funnel]
    assert counts == sorted(counts, reverse=True)
    assert counts[-1] == jobs.comorbidity_study_cohort(spark, sf).count()


def test_burden_and_prevalence_percentages(spark, sf):
    burden = jobs.burden_distribution(spark, sf).collect()
    population = jobs.condition_matrix(spark, sf).count()
    assert sum(r["patients"] for r in burden) == population
    assert abs(sum(r["pct"] for r in burden) - 100.0) < 0.1
    cohort_compare = jobs.cohort_compare(spark, sf).groupBy("status").count().collect()
    by = {r["status"]: r["count"] for r in cohort_compare}
    assert by.get("BOTH", 0) + by.get("OLD_ONLY", 0) == jobs.tiered_cohort(spark, sf).count()
    assert by.get("BOTH", 0) + by.get("NEW_ONLY", 0) == jobs.active_cohort(spark, sf).count()


def test_merge_intervals_spans_do_not_touch(spark, sf):
    spans = jobs.merge_intervals(spark, sf).orderBy("patient_id", "span_start").collect()
    prev = None
    for r in spans:
        if prev is not None and prev["patient_id"] == r["patient_id"]:
            assert prev["span_end"] is not None
            assert (r["span_start"] - prev["span_end"]).days > 1
        prev = r


def test_total_lives_approx_within_bounds(spark, sf):
    keys = ("level", "territory_id", "payer_key")
    exact = {tuple(r[k] for k in keys): r["lives"] for r in jobs.total_lives(spark, sf).collect()}
    approx = {tuple(r[k] for k in keys): r["lives_estimate"]
              for r in jobs.total_lives_approx(spark, sf).collect()}
    assert set(exact) == set(approx)
    for key, lives in exact.items():
        allowed = 5 if lives < 100 else 0.05 * lives
        assert abs(approx[key] - lives) <= allowed, (key, lives, approx[key])
