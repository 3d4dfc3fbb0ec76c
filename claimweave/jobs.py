"""Runnable reports: each takes (spark, data folder) and returns a DataFrame.

A data folder holds the raw tables as ``<name>.parquet``.  These functions
are what a scheduler or notebook calls; the logic lives in
``claimweave.plans`` and takes DataFrames, so it can also run on tables
from a catalog.  Jobs that must persist results write them under the
session's shared folder (``spark.checkpoint.dir``) and return what they
wrote.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.functions.params import DEFAULT_PARAMS, StudyParams
from claimweave.plans import (attribution, changes, claims, cohort, comorbidity, distributions, kpi,
                              master, matching, overviews, patient, payer, quality, records)
from claimweave.plans.workspace import Workspace
from claimweave.session import output_dir, table_dir
from claimweave.sources import sinks
from claimweave.sources.tables import file_columns, Tables


# Claims outside these dates go to quarantine.
VALID_FROM, VALID_TO = dt.date(2019, 1, 1), dt.date(2024, 4, 15)


def _ws(spark: SparkSession, base: str) -> Workspace:
    """Workspace of a composite report: shared intermediates are written once."""
    return Workspace(spark, base, materialize=True)


def _lazy(spark: SparkSession, base: str) -> Workspace:
    """Workspace of a single-pass report: everything stays one lazy plan."""
    return Workspace(spark, base)


def _territory(ws: Workspace) -> DataFrame:
    return master.zip_territory_assign(ws.t.providers, ws.t.zip_territory)


def _matches(ws: Workspace) -> DataFrame:
    return ws.matches


def _diagnosed(ws: Workspace) -> DataFrame:
    return comorbidity.diagnosed_patients(ws.study_events)


def _matrix(ws: Workspace) -> DataFrame:
    return comorbidity.condition_matrix(_matches(ws), _diagnosed(ws),
                                        comorbidity.condition_list(ws.t.code_map))


def _names(ws: Workspace) -> DataFrame:
    return matching.normalize_names(ws.t.providers, ws.t.shipments)


def _patient_level(ws: Workspace) -> DataFrame:
    return ws.once("payer_patient_level", lambda: payer.payer_patient_level(
        ws.cohort_claims, ws.cohort, ws.t.plans, ws.primary, _territory(ws), ws.p))


def _rollup(ws: Workspace) -> DataFrame:
    return ws.once("payer_rollup", lambda: payer.payer_rollup(
        _patient_level(ws), ws.demographics, ws.primary, ws.cohort_claims, ws.p))


def _lives(ws: Workspace) -> DataFrame:
    return ws.once("total_lives", lambda: payer.total_lives(
        ws.unified, ws.t.plans, _territory(ws), ws.p))


# -- flagship ---------------------------------------------------------------
def run_primary_provider_attribution(spark: SparkSession, base: str, out_dir: str,
                                     params: StudyParams = DEFAULT_PARAMS) -> DataFrame:
    """Read both feeds, derive the cutoff and cohort, write each patient's primary provider.

    The cutoff is computed from the data (one small aggregate) and then used
    as a literal, so every date filter reaches the Parquet scan.  The result
    replaces the previous snapshot of ``<out_dir>/primary_provider``, and
    input and output row counts are appended to ``<out_dir>/run_log``.
    """
    t = Tables(spark, base)
    cutoff = claims.reporting_cutoff(t.medical, t.pharmacy).first()["cutoff_date"]
    ws = Workspace(spark, base, params.with_cutoff(cutoff))
    written = sinks.write_snapshot(ws.primary, os.path.join(out_dir, "primary_provider"))
    result = spark.read.parquet(written)
    sinks.log_counts(spark, os.path.join(out_dir, "run_log"), "primary_provider_attribution", {
        "medical_rows_read": t.medical.count(), "pharmacy_rows_read": t.pharmacy.count(),
        "rows_written": result.count()})
    return result


def primary_provider_attribution(spark: SparkSession, base: str) -> DataFrame:
    return run_primary_provider_attribution(
        spark, base, table_dir(spark, "primary_provider_attribution", base))


# -- claims -----------------------------------------------------------------
def reporting_cutoff(spark, base):
    t = Tables(spark, base)
    return claims.reporting_cutoff(t.medical, t.pharmacy)


def unify_claims(spark, base):
    return _lazy(spark, base).unified


def select_claims(spark, base):
    return _lazy(spark, base).events


def run_claims_ingest(spark: SparkSession, base: str, out_dir: str,
                      valid_from: dt.date = VALID_FROM, valid_to: dt.date = VALID_TO) -> DataFrame:
    """Validate both feeds, quarantine bad rows and write one clean claims table.

    Clean claims are written partitioned by event month as a new snapshot
    (replacing the previous output), quarantined rows go to their own table
    with the reason, and row counts are appended to the run log.
    """
    t = Tables(spark, base)
    clean, quarantined = claims.validate_claims(t.medical, t.pharmacy, valid_from, valid_to)
    sinks.write_snapshot(quarantined, os.path.join(out_dir, "claims_quarantine"))
    written = sinks.write_snapshot(
        clean.withColumn("event_month", F.date_format("event_date", "yyyy-MM")),
        os.path.join(out_dir, "claims"), partition_by=["event_month"])
    result = spark.read.parquet(written).select(*claims.UNIFIED_COLUMNS)
    totals = claims.validated_rows(t.medical, t.pharmacy, valid_from, valid_to).agg(
        F.count("*").alias("n"), F.count_if(F.col("reason").isNotNull()).alias("q")).first()
    n_read, n_quarantined = totals["n"], totals["q"]
    n_written = result.count()
    sinks.log_counts(spark, os.path.join(out_dir, "run_log"), "claims_ingest", {
        "rows_read": n_read, "rows_quarantined": n_quarantined, "rows_written": n_written,
        "rows_repeated": n_read - n_quarantined - n_written})
    return result


def claims_ingest(spark, base):
    return run_claims_ingest(spark, base, table_dir(spark, "claims_ingest", base))


def classify_claims(spark, base):
    ws = _lazy(spark, base)
    return claims.classify_claims(ws.base, ws.p)


# -- cohorts ----------------------------------------------------------------
def min_distinct_dates(spark, base):
    return cohort.min_distinct_dates(_lazy(spark, base).events)


def tiered_cohort(spark, base):
    return _lazy(spark, base).cohort


def active_cohort(spark, base):
    return _ws(spark, base).active_cohort


def cohort_compare(spark, base):
    ws = _ws(spark, base)
    return cohort.cohort_compare(ws.cohort, ws.active_cohort)


def evidence_segments(spark, base):
    ws = _ws(spark, base)
    return cohort.evidence_segments(ws.study_events, ws.demographics)


def untreated_patients(spark, base):
    ws = _ws(spark, base)
    return cohort.untreated_patients(ws.base, ws.events, ws.study_events, ws.p)


def index_lookback(spark, base):
    return _ws(spark, base).index


def repeat_within_days(spark, base):
    return cohort.repeat_within_days(_ws(spark, base).study_events)


def merge_intervals(spark, base):
    return _lazy(spark, base).spans


def continuous_enrollment(spark, base):
    return _ws(spark, base).enrolled


def cohort_funnel(spark, base):
    ws = _ws(spark, base)
    return cohort.cohort_funnel(ws.study_events, ws.index, ws.demographics, ws.enrolled)


def run_comorbidity_study_cohort(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write the study cohort and its funnel counts side by side; return the cohort."""
    ws = _ws(spark, base)
    study = cohort.comorbidity_study_cohort(ws.index, ws.demographics, ws.enrolled,
                                            ws.study_events)
    written = sinks.write_snapshot(study, os.path.join(out_dir, "study_cohort"))
    funnel = cohort.cohort_funnel(ws.study_events, ws.index, ws.demographics, ws.enrolled)
    sinks.write_snapshot(funnel, os.path.join(out_dir, "study_funnel"))
    return spark.read.parquet(written)


def comorbidity_study_cohort(spark, base):
    return run_comorbidity_study_cohort(spark, base, table_dir(spark, "comorbidity_study", base))


# -- attribution ------------------------------------------------------------
def eligible_providers(spark, base):
    return attribution.eligible_providers(Tables(spark, base).providers)


def specialty_priority(spark, base):
    return attribution.specialty_priority(Tables(spark, base).providers)


def primary_provider(spark, base):
    return _ws(spark, base).primary


def attribution_strategies(spark, base):
    ws = _ws(spark, base)
    return attribution.attribution_strategies(ws.events, ws.cohort, ws.t.providers)


def first_last_provider(spark, base):
    return _ws(spark, base).first_last


def recent_treating_provider(spark, base):
    return attribution.recent_treating_provider(_lazy(spark, base).study_events)


def top_providers_wide(spark, base):
    return _ws(spark, base).top_wide


def lookback_attribution(spark, base):
    ws = _ws(spark, base)
    return attribution.lookback_attribution(ws.cohort_claims, ws.cohort, ws.p)


def provider_role_counts(spark, base):
    ws = _ws(spark, base)
    return attribution.provider_role_counts(ws.first_last, ws.top_wide, ws.cohort_claims, ws.cohort,
                                            ws.p)


def provider_inclusion_reason(spark, base):
    ws = _ws(spark, base)
    return attribution.provider_inclusion_reason(ws.events, ws.cohort)


def provider_targeting(spark, base):
    ws = _ws(spark, base)
    every_claim = claims.claims_base(ws.t.medical, ws.t.pharmacy, keep_blank_patients=True)
    return attribution.provider_targeting(ws.events, every_claim, ws.p)


def site_of_care_mix(spark, base):
    ws = _ws(spark, base)
    return attribution.site_of_care_mix(ws.base, ws.t.providers, ws.p)


def code_volume(spark, base):
    ws = _ws(spark, base)
    return attribution.code_volume(ws.t.medical, ws.t.code_map, ws.p)


def account_patient_counts(spark, base):
    ws = _ws(spark, base)
    return attribution.account_patient_counts(ws.cohort_claims, ws.events, ws.cohort,
                                              ws.primary, ws.t.providers, ws.p)


def billing_provider_summary(spark, base):
    ws = _ws(spark, base)
    return attribution.billing_provider_summary(ws.cohort_claims, ws.cohort, _territory(ws),
                                                ws.p)


def patient_provider_long(spark, base):
    ws = _ws(spark, base)
    return attribution.patient_provider_long(ws.primary, ws.first_last, ws.t.providers)


def provider_account_360(spark, base):
    ws = _ws(spark, base)
    return attribution.provider_account_360(ws.cohort, ws.primary, ws.therapy, ws.demographics)


# -- patient features -------------------------------------------------------
def journey_milestones(spark, base):
    ws = _ws(spark, base)
    return patient.journey_milestones(ws.study_events, ws.cohort)


def current_therapy(spark, base):
    return _ws(spark, base).therapy


def therapy_switch(spark, base):
    return patient.therapy_switch(_lazy(spark, base).study_events)


def patient_demographics(spark, base):
    return _lazy(spark, base).demographics


def current_geography(spark, base):
    return _lazy(spark, base).geography


def severity_flag(spark, base):
    return _ws(spark, base).severity


def patient_category(spark, base):
    ws = _ws(spark, base)
    return patient.patient_category(ws.cohort, ws.demographics, ws.severity)


def primary_secondary_payer(spark, base):
    ws = _ws(spark, base)
    return patient.primary_secondary_payer(ws.cohort_claims, ws.cohort, ws.t.plans, ws.p)


def latest_insurance(spark, base):
    ws = _ws(spark, base)
    return patient.latest_insurance(ws.cohort_claims, ws.cohort, ws.t.plans, ws.p)


def latest_site_of_care(spark, base):
    ws = _ws(spark, base)
    return patient.latest_site_of_care(ws.base, ws.p)


def quarterly_frequency(spark, base):
    return patient.quarterly_frequency(_lazy(spark, base).events)


# -- comorbidity ------------------------------------------------------------
def code_set_match(spark, base):
    return _matches(_lazy(spark, base))


def comorbidity_profile(spark, base):
    return comorbidity.comorbidity_profile(_matches(_ws(spark, base)))


def prevalence_by_band(spark, base):
    ws = _ws(spark, base)
    return comorbidity.prevalence_by_band(_matches(ws), _diagnosed(ws), ws.demographics)


def age_at_onset(spark, base):
    ws = _ws(spark, base)
    return comorbidity.age_at_onset(_matches(ws), _diagnosed(ws), ws.demographics)


def symptoms_by_age(spark, base):
    ws = _ws(spark, base)
    return comorbidity.symptoms_by_age(_matches(ws), _diagnosed(ws), ws.demographics)


def recurrence_distribution(spark, base):
    ws = _ws(spark, base)
    return comorbidity.recurrence_distribution(_matches(ws), _diagnosed(ws))


def condition_matrix(spark, base):
    return _matrix(_ws(spark, base))


def burden_distribution(spark, base):
    return comorbidity.burden_distribution(_matrix(_ws(spark, base)))


def co_occurrence(spark, base):
    return comorbidity.co_occurrence(_matrix(_ws(spark, base)))


def top_combinations(spark, base):
    return comorbidity.top_combinations(_matrix(_ws(spark, base)))


def patient_clusters(spark, base, k: int = 4):
    ws = _ws(spark, base)
    conds = comorbidity.condition_list(ws.t.code_map)
    return comorbidity.kmeans_assign(spark, _matrix(ws), conds, k)


def cluster_profiles(spark, base, k: int = 4):
    ws = _ws(spark, base)
    conds = comorbidity.condition_list(ws.t.code_map)
    matrix = _matrix(ws)
    assignment = comorbidity.kmeans_assign(spark, matrix, conds, k)
    return comorbidity.cluster_profiles(assignment, matrix, conds)


# -- payer ------------------------------------------------------------------
def cluster_silhouettes(spark, base):
    """Exact silhouette of every patient's comorbidity cluster for two to six clusters."""
    ws = _ws(spark, base)
    return comorbidity.cluster_silhouettes(spark, _matrix(ws), comorbidity.condition_list(ws.t.code_map))


def payer_canonicalize(spark, base):
    return payer.payer_canonicalize(Tables(spark, base).plans)


def payer_patient_level(spark, base):
    return _patient_level(_ws(spark, base))


def total_lives(spark, base):
    return _lives(_ws(spark, base))


def total_lives_approx(spark, base):
    ws = _ws(spark, base)
    return payer.total_lives(ws.unified, ws.t.plans, _territory(ws), ws.p, approximate=True)


def new_patient_flags(spark, base):
    ws = _ws(spark, base)
    return payer.new_patient_flags(ws.study_events, ws.p)


def fill_outcome_rates(spark, base):
    ws = _ws(spark, base)
    return payer.fill_outcome_rates(ws.t.pharmacy, ws.p)


def payer_rollup(spark, base):
    return _rollup(_ws(spark, base))


def market_share_rank(spark, base):
    ws = _ws(spark, base)
    return payer.market_share_rank(_lives(ws), _rollup(ws))


def payer_provider_detail(spark, base):
    ws = _ws(spark, base)
    return payer.payer_provider_detail(_patient_level(ws), ws.primary, ws.t.providers,
                                       ws.cohort_claims, ws.events, ws.p)


def payer_mix(spark, base):
    ws = _ws(spark, base)
    return payer.payer_mix(ws.cohort_claims, ws.cohort, ws.t.plans, ws.demographics, ws.p)


def payer_360_master(spark, base):
    ws = _ws(spark, base)
    lives, rollup = _lives(ws), _rollup(ws)
    return payer.payer_360_master(rollup, lives, payer.market_share_rank(lives, rollup),
                                  _patient_level(ws), payer.new_patient_flags(ws.study_events,
                                                                              ws.p),
                                  ws.t.pharmacy, ws.p)


# -- provider master data and matching --------------------------------------
def zip_territory_assign(spark, base):
    return _territory(_lazy(spark, base))


def best_affiliation(spark, base):
    t = Tables(spark, base)
    return master.best_affiliation(t.providers, t.affiliations)


def primary_affiliation(spark, base):
    t = Tables(spark, base)
    return master.primary_affiliation(t.providers, t.affiliations)


def affiliation_spread(spark, base):
    ws = _ws(spark, base)
    return master.affiliation_spread(ws.t.providers, ws.t.affiliations, _territory(ws))


def resolve_parent(spark, base):
    return master.resolve_parent(Tables(spark, base).providers)


def expand_children(spark, base):
    ws = _ws(spark, base)
    return master.expand_children(ws.t.providers, ws.base, ws.p)


def hco_hierarchy_closure(spark, base):
    return master.hco_hierarchy_closure(Tables(spark, base).providers)


def standardize_names(spark, base):
    t = Tables(spark, base)
    return master.standardize_names(t.change_requests, t.providers)


def specialty_roster(spark, base):
    ws = _ws(spark, base)
    return master.specialty_roster(ws.t.providers, ws.t.affiliations, _territory(ws))


def source_overlap(spark, base):
    t = Tables(spark, base)
    return master.source_overlap(t.medical, t.pharmacy, t.providers)


def normalize_names(spark, base):
    return _names(_lazy(spark, base))


def keyword_tag_all(spark, base):
    return matching.keyword_tag_all(_names(_ws(spark, base)))


def keyword_tag_best(spark, base):
    return matching.keyword_tag_best(_names(_ws(spark, base)))


def edit_distance_match(spark, base):
    return matching.edit_distance_match(_names(_ws(spark, base)))


def match_shortlist(spark, base):
    return matching.match_shortlist(_names(_ws(spark, base)))


def run_token_match_blocked(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Match accounts to organisations within a ZIP; write the accepted matches and export them as CSV beside the table."""
    written = sinks.write_snapshot(matching.token_match_blocked(_names(_ws(spark, base))), os.path.join(out_dir, "matches"))
    matches = spark.read.parquet(written)
    sinks.export_csv(matches, os.path.join(out_dir, "matches.csv"))
    return matches


def token_match_blocked(spark, base):
    return run_token_match_blocked(spark, base, output_dir(spark, "token_match"))


def token_match_rerank(spark, base):
    return matching.token_match_rerank(_names(_ws(spark, base)))


def canonical_lookup(spark, base):
    ws = _ws(spark, base)
    return matching.canonical_lookup(ws.t.shipments, _names(ws))


def person_name_lookup(spark, base):
    ws = _ws(spark, base)
    return matching.person_name_lookup(ws.t.change_requests, ws.t.providers, _territory(ws))


def dq_near_duplicates(spark, base):
    return matching.near_duplicates(_names(_ws(spark, base)))


# -- KPIs and time series ---------------------------------------------------
def metric_fact(spark, base):
    ws = _ws(spark, base)
    return kpi.metric_fact(ws.study_events, _territory(ws),
                           payer.new_patient_flags(ws.study_events, ws.p), ws.t.shipments,
                           ws.t.zip_territory, ws.p)


def period_to_date(spark, base):
    ws = _ws(spark, base)
    return kpi.period_to_date(ws.events, _territory(ws), ws.t.zip_territory, ws.p)


def account_order_windows(spark, base):
    ws = _ws(spark, base)
    return kpi.account_order_windows(ws.t.shipments, ws.p)


def first_order_accounts(spark, base):
    ws = _ws(spark, base)
    return kpi.first_order_accounts(ws.t.shipments, ws.p)


def channel_split(spark, base):
    ws = _ws(spark, base)
    return kpi.channel_split(ws.t.shipments, ws.p)


def net_dispensed(spark, base):
    t = Tables(spark, base)
    return kpi.net_dispensed(t.shipments, t.zip_territory)


def target_account_activity(spark, base):
    ws = _ws(spark, base)
    return kpi.target_account_activity(ws.t.shipments, ws.p)


def dense_time_series(spark, base):
    ws = _ws(spark, base)
    return kpi.dense_time_series(ws.events, _territory(ws), ws.t.zip_territory, ws.p)


def cumulative_to_daily(spark, base):
    return kpi.cumulative_to_daily(Tables(spark, base).events)


def web_metrics(spark, base):
    return kpi.web_metrics(Tables(spark, base).events)


# -- change requests --------------------------------------------------------
def change_request_control_tower(spark, base):
    return changes.run_control_tower(spark, Tables(spark, base).change_requests,
                                     output_dir(spark, "control_tower"))


def change_line_attribute_log(spark, base):
    return changes.run_attribute_log(spark, Tables(spark, base).change_lines,
                                     output_dir(spark, "attribute_log"))


def route_changes(spark, base):
    t = Tables(spark, base)
    return changes.run_route_changes(spark, t.change_requests, t.change_lines,
                                     output_dir(spark, "route_changes"))


def status_transitions(spark, base):
    return changes.run_status_transitions(spark, Tables(spark, base).change_lines,
                                          output_dir(spark, "status_transitions"))


def completion_rollup(spark, base):
    t = Tables(spark, base)
    return changes.run_completion_rollup(spark, t.change_requests, t.change_lines,
                                         output_dir(spark, "completion_rollup"))


def change_request_flow(spark, base):
    t = Tables(spark, base)
    return changes.run_change_request_flow(spark, t.change_requests, t.change_lines,
                                           output_dir(spark, "change_request_flow"))


def weighted_match(spark, base):
    ws = _ws(spark, base)
    return changes.weighted_match(ws.t.change_requests, ws.t.providers, _territory(ws))


def match_score_log(spark, base):
    """Score the candidates of all change requests and add them to the match log."""
    ws = _ws(spark, base)
    points = changes.match_points(ws.t.change_requests, ws.t.providers, _territory(ws))
    return changes.run_match_log(changes.score_matches(points), os.path.join(table_dir(spark, "match_score", base), "match_log"))


def match_decision(spark, base):
    ws = _ws(spark, base)
    scored = changes.weighted_match(ws.t.change_requests, ws.t.providers, _territory(ws))
    return changes.match_decision(ws.t.change_requests, scored)


# -- data quality -----------------------------------------------------------
def dq_schema(spark, base):
    frames = [quality.dq_schema(spark, name, file_columns(spark, base, name), cols)
              for name, cols in quality.EXPECTED_COLUMNS.items()]
    return frames[0].unionByName(frames[1])


def dq_row_rules(spark, base):
    return quality.dq_row_rules(Tables(spark, base).medical)


def dq_unique_grain(spark, base):
    t = Tables(spark, base)
    return quality.dq_unique_grain({name: t.read(name) for name in quality.GRAINS})


def dq_freshness(spark, base):
    t = Tables(spark, base)
    return quality.dq_freshness(t.medical, t.pharmacy)


def dq_dependencies(spark, base):
    t = Tables(spark, base)
    return quality.dq_dependencies({n: t.read(n) for n in
                                    ("zip_territory", "shipments", "affiliations")})


def dq_reconcile(spark, base):
    ws = _ws(spark, base)
    return quality.dq_reconcile(_lives(ws), _rollup(ws), ws.cohort, ws.unified,
                                ws.p.history_start, ws.p.as_of)


def dq_claims_checks(spark, base):
    t = Tables(spark, base)
    return quality.run_claims_checks(spark, t.medical, t.pharmacy,
                                     os.path.join(table_dir(spark, "dq", base), "dq_results"),
                                     columns={name: file_columns(spark, base, name)
                                              for name in quality.EXPECTED_COLUMNS})


def dq_report(spark, base):
    return quality.dq_report(dq_claims_checks(spark, base))


# -- wide marts -------------------------------------------------------------
def run_patient_360_mart(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Build the Patient 360 mart and write it once as a new table snapshot."""
    ws = _ws(spark, base)
    matches = comorbidity.code_set_match(ws.cohort_claims, ws.t.code_map, ws.p)
    features = [
        ("primary", ws.primary.drop("dx_visits", "tx_visits")),
        ("journey", patient.journey_milestones(ws.study_events, ws.cohort)),
        ("roles", ws.first_last),
        ("therapy", ws.therapy),
        ("switch", patient.therapy_switch(ws.study_events)),
        ("demo", ws.demographics),
        ("geo", ws.geography),
        ("insurance", patient.latest_insurance(ws.cohort_claims, ws.cohort, ws.t.plans, ws.p)),
        ("payer", _patient_level(ws).drop("insurance_group")),
        ("severity", ws.severity),
        ("category", patient.patient_category(ws.cohort, ws.demographics, ws.severity)),
        ("comorbidity", comorbidity.comorbidity_profile(matches)),
    ]
    mart = patient.patient_360(ws.cohort, features)
    return spark.read.parquet(sinks.write_snapshot(mart, os.path.join(out_dir, "patient_360")))


def patient_360_mart(spark, base):
    return run_patient_360_mart(spark, base, table_dir(spark, "patient_360", base))


# -- records from outside the directory --------------------------------------
def affiliation_history(spark, base):
    return records.affiliation_history(Tables(spark, base).affiliations)


def registry_directory_audit(spark, base):
    t = Tables(spark, base)
    return records.run_registry_audit(t.registry_records, t.providers, table_dir(spark, "registry_audit", base))


def _reference(ws: Workspace) -> DataFrame:
    return ws.once("hcp_reference", lambda: records.hcp_reference_file(
        ws.t.providers, ws.t.affiliations, ws.t.provider_records, ws.t.zip_territory, ws.base, ws.p))


def run_hcp_reference_file(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Build the provider-level reference file and make it the current one."""
    found = _reference(_lazy(spark, base))
    return spark.read.parquet(sinks.write_snapshot(found, os.path.join(out_dir, "hcp_reference")))


def hcp_reference_file(spark, base):
    return run_hcp_reference_file(spark, base, table_dir(spark, "hcp_reference", base))


def _engagement(ws: Workspace) -> DataFrame:
    return records.account_engagement_profile(ws.t.providers, _reference(ws), ws.t.provider_records, ws.t.registry_records,
                                              ws.t.survey_answers, ws.t.crm_calls, ws.p)


def account_engagement_profile(spark, base):
    return _engagement(_lazy(spark, base))


def _reported(ws: Workspace) -> DataFrame:
    counts = attribution.attributed_patients(ws.primary, ws.t.providers)
    return records.account_patient_triangulation(ws.t.providers, _reference(ws), ws.t.survey_answers, counts)


def account_patient_triangulation(spark, base):
    return _reported(_ws(spark, base))


def _targets(ws: Workspace) -> DataFrame:
    return master.expand_children(ws.t.providers, ws.base, ws.p)


def provider_reference_file(spark, base):
    ws = _ws(spark, base)
    return overviews.provider_reference_file(ws.t.providers, _reference(ws), ws.t.provider_records, _territory(ws), _targets(ws),
                                             ws.base, ws.t.change_requests, ws.p)


def account_360(spark, base):
    ws = _ws(spark, base)
    return overviews.account_360(ws.t.providers, _territory(ws), _reference(ws), _engagement(ws), _reported(ws), _targets(ws), ws.events)


# -- overviews ----------------------------------------------------------------
def run_cohort_claims_extract(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Write the claims extract of the cohort as a new snapshot and return it."""
    ws = _ws(spark, base)
    clean = ws.base.where(claims.quarantine_reason(VALID_FROM, VALID_TO).isNull())
    extract = overviews.cohort_claims_extract(clean, ws.cohort, ws.t.providers, _territory(ws), payer.payer_canonicalize(ws.t.plans),
                                              ws.demographics, ws.p)
    return spark.read.parquet(sinks.write_snapshot(extract, os.path.join(out_dir, "cohort_claims")))


def cohort_claims_extract(spark, base):
    return run_cohort_claims_extract(spark, base, table_dir(spark, "cohort_claims_extract", base))


def patient_therapy_360(spark, base):
    ws = _ws(spark, base)
    return overviews.patient_therapy_360(ws.study_events, ws.cohort)


def territory_overview(spark, base):
    ws = _ws(spark, base)
    therapy = patient.current_therapy(ws.study_events, ws.cohort_claims, ws.p)
    return overviews.territory_overview(_patient_level(ws), therapy, ws.t.shipments, ws.t.zip_territory, ws.p)


# -- monthly comparisons -----------------------------------------------------
def cohort_refresh_delta(spark, base):
    """This month's cohort and primary providers against last month's, from one scan of the claims."""
    ws = _ws(spark, base)

    def refresh(p: StudyParams) -> DataFrame:
        events = ws.study_events.where(F.col("event_date") <= F.lit(p.as_of))
        found = cohort.tiered_cohort(events, p)
        primary = attribution.primary_provider(events.where(F.col("event_date") >= F.lit(p.history_start)), found, ws.t.providers)
        return found.join(primary.select("patient_id", "npi"), "patient_id", "left")

    # The earlier window begins before the usual history, which the study period includes.
    return cohort.refresh_delta(refresh(ws.p.one_month_earlier()), refresh(ws.p))


def organization_patient_360(spark, base):
    ws = _ws(spark, base)
    orders = kpi.organization_orders(ws.t.shipments, matching.canonical_lookup(ws.t.shipments, _names(ws)), ws.p)
    return attribution.organization_patient_360(ws.cohort, ws.primary, ws.t.providers,
                                                patient.current_therapy(ws.study_events, ws.cohort_claims, ws.p), ws.demographics, orders)


def distribution_drift(spark, base):
    """Log how claims and orders are distributed by month, and compare each month with the one before."""
    ws = _lazy(spark, base)
    clean, _ = claims.validate_claims(ws.t.medical, ws.t.pharmacy, VALID_FROM, VALID_TO)
    return distributions.run_distribution_log(clean, ws.demographics, ws.t.shipments,
                                              os.path.join(table_dir(spark, "distributions", base), "log"))
