"""Wide rows for analysts and account leads: claims extract, therapy features, territories, accounts, providers.

Each report joins frames that other reports define, so a number means the same here as there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimweave.functions.params import StudyParams
from claimweave.functions.text import blank_to_null, zip5
from claimweave.plans.attribution import decode_site
from claimweave.plans.claims import (CLAIM_EVENTS_CTE, CLAIMS_INGEST_SQL, CLASSIFY_CLAIMS_SQL, MEDICAL, TX_INCUMBENT, TX_KINDS,
                                     TX_NEW, therapy_class)
from claimweave.plans.cohort import TIERED_COHORT_CTE, TIERED_COHORT_SQL
from claimweave.plans.kpi import latest_invoices
from claimweave.plans.master import ZIP_TERRITORY_ASSIGN_SQL, organizations, resolve_parent, territory_of_zip
from claimweave.plans.patient import CURRENT_THERAPY_SQL, PATIENT_DEMOGRAPHICS_SQL, months_between_dates
from claimweave.plans.payer import PAYER_CANONICALIZE_SQL, PAYER_PATIENT_LEVEL_SQL, UNKNOWN
from claimweave.plans.records import merged_ids, remapped

THERAPY_PREFIXES = ((TX_INCUMBENT, "inc_"), (TX_NEW, "new_"))
THERAPY_FEATURES = ("first_date", "latest_date", "tx_dates", "months_on", "first_npi", "latest_npi", "most_seen_npi")


def cohort_claims_extract(clean: DataFrame, cohort: DataFrame, providers: DataFrame, territory: DataFrame,
                          payers: DataFrame, demographics: DataFrame, p: StudyParams) -> DataFrame:
    """Every clean claim of cohort patients with therapy, provider, account, site, payer, territory and age.

    ``clean`` holds valid rows of the unified claims, repeats included.  They
    are cut to the cohort before repeats are removed, and every table joined
    has one row per key, so no match drops or repeats a claim.
    """
    mine = clean.where(F.col("event_date") <= F.lit(p.as_of)).join(cohort.select("patient_id"), "patient_id", "left_semi") \
        .dropDuplicates(["source", "claim_id"])
    person = F.concat_ws(" ", blank_to_null("first_name"), blank_to_null("last_name"))
    seen = providers.select("npi", F.when(person != "", person).otherwise(blank_to_null("organization_name")).alias("provider_name")) \
        .join(territory.select("npi", "territory_id"), "npi", "left")
    accounts = providers.select(F.col("npi").alias("account_npi"), F.trim("organization_name").alias("account_name"))
    therapy, code_type = therapy_class(mine, p)
    wide = mine.select(
        "source", "claim_id", "patient_id", "event_date", therapy.alias("therapy"), code_type.alias("code_type"), "npi",
        "account_npi", "plan_id", F.when(F.col("source") == MEDICAL, decode_site(F.col("place_of_service"))).alias("site"))
    for table, key in ((seen, "npi"), (accounts, "account_npi"), (payers.select("plan_id", F.col("parent_payer").alias("payer")), "plan_id"),
                       (demographics.select("patient_id", "birth_year"), "patient_id")):
        wide = wide.join(table, key, "left")
    return wide.select("source", "claim_id", "patient_id", "event_date", "therapy", "code_type", "npi", "provider_name", "account_npi",
                       "account_name", "site", "payer", "territory_id", (F.year("event_date") - F.col("birth_year")).alias("age"))


def patient_therapy_360(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """The same treatment features of each cohort patient once per therapy.

    Events are counted per provider first; a patient's providers then meet in one small group.
    """
    day, key = F.col("event_date"), ["patient_id", "kind"]
    treated = events.where(F.col("kind").isin(*TX_KINDS)).join(cohort.select("patient_id"), "patient_id", "left_semi")
    dates = treated.groupBy(*key).agg(F.min(day).alias("first_date"), F.max(day).alias("latest_date"),
                                      F.count_distinct(day).alias("tx_dates"))
    seen = treated.where(F.col("npi").isNotNull()).groupBy(*key, "npi").agg(
        F.min(day).alias("first"), F.unix_date(F.max(day)).alias("latest"), F.count_distinct(day).alias("days"))
    lowest = lambda *order: F.min(F.struct(*order, F.col("npi")))["npi"]
    picks = seen.groupBy(*key).agg(
        lowest("first").alias("first_npi"), lowest((-F.col("latest")).alias("l")).alias("latest_npi"),
        lowest((-F.col("days")).alias("d"), (-F.col("latest")).alias("l")).alias("most_seen_npi"))
    features = dates.join(picks, key, "left").withColumn("months_on", months_between_dates("first_date", "latest_date"))
    by_patient = features.groupBy("patient_id").agg(*[
        F.max(F.when(F.col("kind") == kind, F.struct(*THERAPY_FEATURES))).alias(prefix) for kind, prefix in THERAPY_PREFIXES])
    return cohort.select("patient_id").join(by_patient, "patient_id", "left").select(
        "patient_id", *[F.col(f"{prefix}.{name}").alias(prefix + name) for _, prefix in THERAPY_PREFIXES
                        for name in THERAPY_FEATURES]).fillna(0, [prefix + "tx_dates" for _, prefix in THERAPY_PREFIXES])


def territory_overview(patient_level: DataFrame, therapy: DataFrame, shipments: DataFrame, zip_territory: DataFrame,
                       p: StudyParams) -> DataFrame:
    """Patients, ordering accounts and units of every territory and, in the row ``ALL``, of all together.

    Orders are summed per territory and account first, so counting an account
    once over all territories needs no second pass over the invoices.
    """
    new = therapy.where(F.col("current") == "NEW").select("patient_id", F.lit(1).alias("new"))
    patients = patient_level.join(new, "patient_id", "left").groupBy("territory_id").agg(
        F.count("*").alias("patients"), F.count("new").alias("new_therapy_patients"))
    quantity = F.col("quantity_shipped")
    placed = territory_of_zip(latest_invoices(shipments).where(F.col("order_date") <= F.lit(p.as_of))
                              .withColumn("_zip5", zip5(F.col("facility_zip"))), "_zip5", zip_territory)
    accounts = placed.groupBy(F.coalesce("territory_id", F.lit(UNKNOWN)).alias("territory_id"), "account_id").agg(
        F.max(quantity > 0).alias("ordered"), F.sum(quantity).alias("units"),
        F.sum(F.when(F.upper(F.trim("account_type")) == "SPECIALTY PHARMACY", quantity)).alias("sp_units"))
    orders = [F.count_distinct(F.when(F.col("ordered"), F.col("account_id"))).alias("ordering_accounts"),
              F.sum("units").alias("units"), F.sum("sp_units").alias("sp_units")]
    total = lambda frame: frame.withColumn("territory_id", F.lit("ALL"))
    parts = [patients, total(patients.agg(F.sum("patients").alias("patients"), F.sum("new_therapy_patients").alias("new_therapy_patients"))),
             accounts.groupBy("territory_id").agg(*orders), total(accounts.agg(*orders))]
    counts = ["patients", "new_therapy_patients", "ordering_accounts", "units", "sp_units"]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("territory_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    share = F.when(F.col("units") != 0, F.round(F.lit(100.0) * F.col("sp_units") / F.col("units"), 2))
    return rows.select("territory_id", *counts, share.alias("sp_pct"))


def account_360(providers: DataFrame, territory: DataFrame, reference: DataFrame, profile: DataFrame, reported: DataFrame,
                targets: DataFrame, events: DataFrame) -> DataFrame:
    """One row per organisation: parent, place, licence, individuals, calls, surveys, patients and target flags.

    ``reference`` is the provider-level reference file, ``profile`` the
    engagement profile and ``reported`` the reported against claimed patients.
    A target individual is one that a disease or therapy event names.
    """
    active = events.where(F.col("npi").isNotNull()).select(F.col("npi").alias("hcp_npi")).distinct()
    people = reference.join(active, "hcp_npi", "left_semi").where(F.col("hco_npi").isNotNull()).groupBy(
        F.col("hco_npi").alias("npi")).agg(F.count("*").alias("target_individuals"))
    wide = organizations(providers).select("npi", F.trim("organization_name").alias("organization_name"))
    for part in (resolve_parent(providers).select("npi", "parent_npi", "parent_level", "parent_name"),
                 territory.select("npi", "zip5", "territory_id", "region_id"), profile, people,
                 targets.where("is_target").select("npi", "is_target"),
                 reported.select("npi", "own_answer", "survey_patients", "claims_patients")):
        wide = wide.join(part, "npi", "left")
    return wide.fillna(0, ["target_individuals", "own_answer", "survey_patients", "claims_patients"]).fillna(False, ["is_target"]).select(
        "npi", "organization_name", "org_type", "parent_npi", "parent_level", "parent_name", "zip5", "territory_id", "region_id",
        "dea_number", "is_target", "individuals", "target_individuals", "engaged_individuals", "is_engaged", "is_profiled",
        "own_answer", "survey_patients", "claims_patients")


def provider_reference_file(providers: DataFrame, reference: DataFrame, records: DataFrame, territory: DataFrame, targets: DataFrame,
                            base: DataFrame, change_requests: DataFrame, p: StudyParams) -> DataFrame:
    """Every provider with the organisation it reports under, the sources that know it, its place and target flag.

    Individuals come from the provider-level reference file.  Organisations
    report under the identifier displayed for them; those that claims bill but
    the directory lacks are added as ``BACKFILLED``.
    """
    ids = merged_ids(records)
    found = lambda frame, column, flag: frame.select(blank_to_null(column).alias("npi")).where(
        F.col("npi").isNotNull()).distinct().withColumn(flag, F.lit(True))
    claims = base.where(F.col("event_date").between(F.lit(p.history_start), F.lit(p.as_of)))
    billed = found(claims, "billing_npi", "billed")
    directory = providers.select("npi", F.concat_ws(" ", blank_to_null("first_name"), blank_to_null("last_name")).alias("person"),
                                 F.trim("organization_name").alias("organization_name"), F.lit(True).alias("in_directory"))
    people = reference.select(F.col("hcp_npi").alias("npi"), F.lit("INDIVIDUAL").alias("provider_type"), F.col("hco_npi").alias("reference_npi"),
                              F.col("hco_source").alias("reference_source"), "zip5", "territory_id", "is_target")
    own = organizations(providers).select("npi", F.lit("KNOWN").alias("reference_source")).unionByName(
        billed.join(providers.select("npi"), "npi", "left_anti").select("npi", F.lit("BACKFILLED").alias("reference_source")))
    places = remapped(own, "npi", ids, "reference_npi").join(territory.select("npi", "zip5", "territory_id"), "npi", "left").join(
        targets.where("is_target").select("npi", "is_target"), "npi", "left").withColumn("provider_type", F.lit("ORGANIZATION"))
    rows = people.unionByName(places).join(directory, "npi", "left")
    named = found(claims, "npi", "named").join(billed, "npi", "full").select("npi", F.lit(True).alias("in_claims"))
    rows = rows.join(named, "npi", "left").join(found(change_requests, "entity_npi", "in_crm"), "npi", "left")
    flags = ["in_directory", "in_claims", "in_crm", "is_target"]
    return rows.fillna(False, flags).select(
        "npi", "provider_type", F.when(F.col("provider_type") == "INDIVIDUAL", F.col("person")).otherwise(F.col("organization_name")).alias("name"),
        "reference_npi", "reference_source", *flags, "zip5", "territory_id")


PATIENT_THERAPY_360_SQL = f"""
WITH {CLAIM_EVENTS_CTE},{TIERED_COHORT_CTE}
SELECT patient_id, {', '.join(f'''
  (SELECT min(event_date) {tx}), (SELECT max(event_date) {tx}), (SELECT count(DISTINCT event_date) {tx}),
  (SELECT CAST(floor((max(event_date) - min(event_date)) / 30.4375 + 0.5) AS INT) {tx}),
  (SELECT min(npi) {tx} AND event_date = (SELECT min(event_date) {tx} AND npi IS NOT NULL)),
  (SELECT min(npi) {tx} AND event_date = (SELECT max(event_date) {tx} AND npi IS NOT NULL)),
  (SELECT arg_min(npi, (-days, -latest, npi)) FROM (
     SELECT npi, count(DISTINCT event_date) AS days, max(event_date) - DATE '1970-01-01' AS latest {tx} AND npi IS NOT NULL GROUP BY npi))'''
    for tx in (f"FROM events e WHERE e.patient_id = c.patient_id AND kind = '{kind}'" for kind, _ in THERAPY_PREFIXES))}
FROM cohort c
"""

_KNOWN = "CASE WHEN upper(trim({c})) NOT IN ('', '-', 'UNKNOWN') THEN trim({c}) END"
COHORT_CLAIMS_EXTRACT_SQL = f"""
WITH clean AS ({CLAIMS_INGEST_SQL}), members AS ({TIERED_COHORT_SQL}), classes AS (SELECT DISTINCT * FROM ({CLASSIFY_CLAIMS_SQL})),
plan_names AS ({PAYER_CANONICALIZE_SQL}), places AS ({ZIP_TERRITORY_ASSIGN_SQL}), people AS ({PATIENT_DEMOGRAPHICS_SQL}),
sites AS (SELECT DISTINCT 'MEDICAL' AS source, medical_event_id AS claim_id, {_KNOWN.format(c='billing_npi')} AS account_npi,
                 CASE coalesce(trim(place_of_service), '') WHEN '' THEN 'Unknown' WHEN '02' THEN 'Telehealth' WHEN '11' THEN 'Office'
                      WHEN '12' THEN 'Home' WHEN '19' THEN 'Off-campus outpatient hospital' WHEN '21' THEN 'Inpatient hospital'
                      WHEN '22' THEN 'On-campus outpatient hospital' WHEN '23' THEN 'Emergency room' WHEN '49' THEN 'Independent clinic'
                      WHEN '81' THEN 'Independent laboratory' ELSE 'Other' END AS site FROM medical_events
          UNION ALL SELECT DISTINCT 'PHARMACY', pharmacy_event_id, {_KNOWN.format(c='pharmacy_npi')}, NULL FROM pharmacy_events)
SELECT c.source, c.claim_id, c.patient_id, c.event_date, t.therapy, t.code_type, c.npi,
       coalesce(nullif(concat_ws(' ', {_KNOWN.format(c='d.first_name')}, {_KNOWN.format(c='d.last_name')}), ''),
                {_KNOWN.format(c='d.organization_name')}),
       s.account_npi, trim(a.organization_name), s.site, n.parent_payer, z.territory_id, year(c.event_date) - b.birth_year
FROM clean c JOIN classes t USING (source, claim_id) JOIN sites s USING (source, claim_id) LEFT JOIN providers d ON d.npi = c.npi
LEFT JOIN providers a ON a.npi = s.account_npi LEFT JOIN plan_names n ON n.plan_id = c.plan_id LEFT JOIN places z ON z.npi = c.npi
LEFT JOIN people b ON b.patient_id = c.patient_id
WHERE c.event_date <= DATE '2024-02-29' AND c.patient_id IN (SELECT patient_id FROM members)
"""

TERRITORY_OVERVIEW_SQL = f"""
WITH level AS ({PAYER_PATIENT_LEVEL_SQL}), therapy AS ({CURRENT_THERAPY_SQL}),
invoices AS (SELECT * FROM shipments QUALIFY row_number() OVER (
               PARTITION BY invoice_number ORDER BY ingestion_date DESC, quantity_shipped DESC, order_date NULLS LAST,
               invoice_date NULLS LAST, account_id, account_type NULLS LAST) = 1),
orders AS (SELECT i.*, coalesce((SELECT min(territory_id) FROM zip_territory z WHERE z.zipcode = TRY_CAST(
                    CASE WHEN regexp_full_match(trim(split_part(trim(facility_zip), '-', 1)), '[0-9]{{1,5}}')
                         THEN trim(split_part(trim(facility_zip), '-', 1)) END AS BIGINT)), 'UNKNOWN') AS territory_id
           FROM invoices i WHERE order_date <= DATE '2024-02-29'),
names AS (SELECT territory_id FROM level UNION SELECT territory_id FROM orders UNION SELECT 'ALL')
SELECT territory_id, patients, new_patients, accounts, units, sp_units,
       CASE WHEN units <> 0 THEN round(100.0::DOUBLE * sp_units / units, 2) END
FROM (SELECT n.territory_id,
        (SELECT count(*) FROM level l WHERE n.territory_id IN (l.territory_id, 'ALL')) AS patients,
        (SELECT count(*) FROM level l JOIN therapy t ON t.patient_id = l.patient_id AND t.current = 'NEW'
         WHERE n.territory_id IN (l.territory_id, 'ALL')) AS new_patients,
        (SELECT count(DISTINCT account_id) FROM orders o WHERE quantity_shipped > 0 AND n.territory_id IN (o.territory_id, 'ALL')) AS accounts,
        (SELECT coalesce(sum(quantity_shipped), 0) FROM orders o WHERE n.territory_id IN (o.territory_id, 'ALL'))::BIGINT AS units,
        (SELECT coalesce(sum(quantity_shipped), 0) FROM orders o WHERE upper(trim(account_type)) = 'SPECIALTY PHARMACY'
         AND n.territory_id IN (o.territory_id, 'ALL'))::BIGINT AS sp_units
      FROM names n)
"""
