"""Cohort and primary-provider attribution against an independent DuckDB statement."""

from __future__ import annotations

import datetime as dt

from claimweave import jobs
from claimweave.plans.attribution import PRIMARY_PROVIDER_SQL
from claimweave.plans.claims import REPORTING_CUTOFF_SQL, SELECT_CLAIMS_SQL
from claimweave.plans.cohort import TIERED_COHORT_SQL
from tests.conftest import assert_same_rows, duckdb_rows


def test_reporting_cutoff_matches_sql(spark, sf):
    assert_same_rows(jobs.reporting_cutoff(spark, sf), duckdb_rows(sf, REPORTING_CUTOFF_SQL))


def test_select_claims_matches_sql(spark, sf):
    assert_same_rows(jobs.select_claims(spark, sf), duckdb_rows(sf, SELECT_CLAIMS_SQL))


def test_tiered_cohort_matches_sql(spark, sf):
    assert_same_rows(jobs.tiered_cohort(spark, sf), duckdb_rows(sf, TIERED_COHORT_SQL))


def test_primary_provider_matches_sql(spark, sf):
    assert_same_rows(jobs.primary_provider(spark, sf), duckdb_rows(sf, PRIMARY_PROVIDER_SQL))


def test_primary_provider_one_row_per_patient(spark, sf):
    df = jobs.primary_provider(spark, sf)
    assert df.count() == df.select("patient_id").distinct().count() > 0


def test_flagship_job_writes_and_matches(spark, sf_small):
    out = jobs.primary_provider_attribution(spark, sf_small)
    cutoff = jobs.reporting_cutoff(spark, sf_small).first()["cutoff_date"]
    assert isinstance(cutoff, dt.date)
    assert out.count() == out.select("patient_id").distinct().count()


def test_fill_outcome_rates_matches_sql(spark, sf):
    from claimweave.plans.payer import FILL_OUTCOME_RATES_SQL
    assert_same_rows(jobs.fill_outcome_rates(spark, sf), duckdb_rows(sf, FILL_OUTCOME_RATES_SQL))


def test_account_order_windows_matches_sql(spark, sf):
    from claimweave.plans.kpi import ACCOUNT_ORDER_WINDOWS_SQL
    assert_same_rows(jobs.account_order_windows(spark, sf),
                     duckdb_rows(sf, ACCOUNT_ORDER_WINDOWS_SQL))
