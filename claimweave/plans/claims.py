"""Claims: one patient timeline from both feeds and the disease/therapy events.

``unify_claims`` is a pair of narrow projections and a union (no shuffle).
``select_claims`` tags each claim with the event kinds it carries and keeps
the distinct (patient, npi, date, kind, source) rows; the distinct is a
partial (map-side) aggregate, so repeated rows collapse before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimweave.functions.params import StudyParams
from claimweave.functions.text import blank_to_null, clean_code, diagnosis_tokens

MEDICAL, PHARMACY = "MEDICAL", "PHARMACY"
DX_SPECIFIC, DX_UNSPECIFIC = "DX_SPECIFIC", "DX_UNSPECIFIC"
TX_INCUMBENT, TX_NEW = "TX_INCUMBENT", "TX_NEW"
DX_KINDS = (DX_SPECIFIC, DX_UNSPECIFIC)
TX_KINDS = (TX_INCUMBENT, TX_NEW)

UNIFIED_COLUMNS = ["source", "claim_id", "patient_id", "event_date", "npi", "plan_id",
                   "diagnosis_codes", "ndc11", "procedure_code", "paid"]


def reporting_cutoff(medical: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """Latest date of each feed and the cutoff derived from them (one row).

    The cutoff is the last day of the month before the month of the earlier
    of the two feeds' latest dates.  Every row counts, repeats and
    future-dated rows included.  One global aggregate over a union: partial
    maxima per task, one tiny final merge.
    """
    dates = (medical.select(F.col("service_date").alias("d"), F.lit(MEDICAL).alias("src"))
             .unionByName(pharmacy.select(F.col("fill_date").alias("d"),
                                          F.lit(PHARMACY).alias("src"))))
    maxima = dates.agg(
        F.max(F.when(F.col("src") == MEDICAL, F.col("d"))).alias("medical_max_date"),
        F.max(F.when(F.col("src") == PHARMACY, F.col("d"))).alias("pharmacy_max_date"))
    return maxima.select(
        "medical_max_date", "pharmacy_max_date",
        F.last_day(F.add_months(F.least("medical_max_date", "pharmacy_max_date"), -1))
        .alias("cutoff_date"))


def claims_base(medical: DataFrame, pharmacy: DataFrame,
                keep_blank_patients: bool = False) -> DataFrame:
    """Unified claims plus medical-only columns used by provider reports.

    ``tx_npi`` is the treating (rendering) npi used by treatment events;
    referring and billing npis (blanks as NULL), billing confidence and
    place of service are NULL on pharmacy rows.  ``account_npi`` is the
    organisation that bills or dispenses.  Blank patient ids are dropped;
    repeated rows stay.
    """
    if not keep_blank_patients:
        medical = medical.where(blank_to_null("patient_id").isNotNull())
        pharmacy = pharmacy.where(blank_to_null("patient_id").isNotNull())
    med = medical.select(
        F.lit(MEDICAL).alias("source"),
        F.col("medical_event_id").alias("claim_id"),
        F.col("patient_id"),
        F.col("service_date").alias("event_date"),
        F.coalesce(blank_to_null("rendering_npi"), blank_to_null("referring_npi")).alias("npi"),
        blank_to_null("plan_id").alias("plan_id"),
        diagnosis_tokens("diagnosis_codes").alias("diagnosis_codes"),
        clean_code("ndc11").alias("ndc11"),
        clean_code("procedure_code").alias("procedure_code"),
        F.lit(None).cast("boolean").alias("paid"),
        blank_to_null("rendering_npi").alias("tx_npi"),
        blank_to_null("referring_npi").alias("referring_npi"),
        blank_to_null("billing_npi").alias("billing_npi"),
        F.col("billing_npi_confidence"),
        F.col("place_of_service"),
        blank_to_null("billing_npi").alias("account_npi"),
    )
    rx = pharmacy.select(
        F.lit(PHARMACY).alias("source"),
        F.col("pharmacy_event_id").alias("claim_id"),
        F.col("patient_id"),
        F.col("fill_date").alias("event_date"),
        blank_to_null("prescriber_npi").alias("npi"),
        F.coalesce(blank_to_null("primary_plan_id"), blank_to_null("secondary_plan_id"))
        .alias("plan_id"),
        diagnosis_tokens("diagnosis_code", single=True).alias("diagnosis_codes"),
        clean_code("ndc11").alias("ndc11"),
        F.lit(None).cast("string").alias("procedure_code"),
        F.coalesce(F.upper(F.trim("transaction_result")) == "PAID", F.lit(False)).alias("paid"),
        blank_to_null("prescriber_npi").alias("tx_npi"),
        F.lit(None).cast("string").alias("referring_npi"),
        F.lit(None).cast("string").alias("billing_npi"),
        F.lit(None).cast("string").alias("billing_npi_confidence"),
        F.lit(None).cast("string").alias("place_of_service"),
        blank_to_null("pharmacy_npi").alias("account_npi"),
    )
    return med.unionByName(rx)


def quarantine_reason(valid_from: dt.date, valid_to: dt.date) -> F.Column:
    """First failed validation of a unified claim row, or NULL when it is clean."""
    d = F.col("event_date")
    return (F.when(blank_to_null("patient_id").isNull(), "NO_PATIENT")
            .when(d.isNull(), "NO_DATE")
            .when((d < F.lit(valid_from)) | (d > F.lit(valid_to)), "OUT_OF_RANGE"))


def validate_claims(medical: DataFrame, pharmacy: DataFrame, valid_from: dt.date,
                    valid_to: dt.date) -> tuple[DataFrame, DataFrame]:
    """Split every input row into clean claims and quarantined rows with a reason.

    Clean claims keep one row per (source, claim_id): repeated input rows are
    exact copies and collapse (a partial aggregate before the shuffle).
    """
    rows = validated_rows(medical, pharmacy, valid_from, valid_to)
    clean = (rows.where(F.col("reason").isNull()).select(*UNIFIED_COLUMNS)
             .dropDuplicates(["source", "claim_id"]))
    quarantined = rows.where(F.col("reason").isNotNull()).select(*UNIFIED_COLUMNS, "reason")
    return clean, quarantined


def validated_rows(medical: DataFrame, pharmacy: DataFrame, valid_from: dt.date,
                   valid_to: dt.date) -> DataFrame:
    """Every input row of both feeds, unified, with its quarantine reason (or NULL)."""
    return (claims_base(medical, pharmacy, keep_blank_patients=True)
            .withColumn("reason", quarantine_reason(valid_from, valid_to)))


def unify_claims(medical: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """One row per claim of either feed with source, provider, plan, date and codes."""
    return claims_base(medical, pharmacy).select(*UNIFIED_COLUMNS)


def therapy_flags(claims: DataFrame, p: StudyParams):
    """Incumbent and new-therapy recognition flags of a unified claim.

    Returns (incumbent_by_ndc, incumbent_by_procedure, new_by_ndc,
    new_by_procedure); the generic procedure is new therapy only from launch.
    """
    ndc, proc, date = F.col("ndc11"), F.col("procedure_code"), F.col("event_date")
    inc_ndc = F.coalesce(ndc.isin(*p.incumbent_ndcs), F.lit(False))
    inc_proc = F.coalesce(proc.isin(*p.incumbent_procedures), F.lit(False))
    new_ndc = F.coalesce(ndc.isin(*p.new_ndcs), F.lit(False))
    new_proc = F.coalesce(proc.isin(*p.new_generic_procedures) & (date >= F.lit(p.new_launch)),
                          F.lit(False))
    return inc_ndc, inc_proc, new_ndc, new_proc


def tag_events(base: DataFrame, p: StudyParams, start: dt.date, end: dt.date) -> DataFrame:
    """Claim-level event tags inside [start, end]: one row per claim and kind.

    Keeps every base column (the claim's own npi as ``claim_npi``) and adds
    ``kind`` and the event's ``npi``.

    Diagnosis kinds match whole tokens; pharmacy treatment rows count only
    when paid; medical treatment rows name the rendering provider only.
    """
    dated = base.where(F.col("event_date").between(F.lit(start), F.lit(end)))
    dx = F.col("diagnosis_codes")
    spec = F.arrays_overlap(dx, F.array(*[F.lit(c) for c in p.dx_specific]))
    unspec = F.arrays_overlap(dx, F.array(*[F.lit(c) for c in p.dx_unspecific]))
    inc_ndc, inc_proc, new_ndc, new_proc = therapy_flags(dated, p)
    tx_ok = (F.col("source") == MEDICAL) | F.col("paid")
    tx_npi = F.when(F.col("source") == MEDICAL, F.col("tx_npi")).otherwise(F.col("npi"))

    def tag(cond: F.Column, kind: str, npi: F.Column) -> F.Column:
        return F.when(cond, F.struct(F.lit(kind).alias("kind"), npi.alias("npi")))

    tags = F.array(
        tag(spec, DX_SPECIFIC, F.col("npi")),
        tag(unspec, DX_UNSPECIFIC, F.col("npi")),
        tag(tx_ok & (inc_ndc | inc_proc), TX_INCUMBENT, tx_npi),
        tag(tx_ok & (new_ndc | new_proc), TX_NEW, tx_npi),
    )
    # explode_outer: a plain explode makes the optimiser infer a "non-empty
    # array" filter and push it below this projection, which would evaluate
    # the token parsing twice; the array always has four slots anyway.
    return (dated.withColumn("_tags", tags).withColumnRenamed("npi", "claim_npi")
            .select("*", F.explode_outer("_tags").alias("t")).where(F.col("t").isNotNull())
            .withColumn("npi", F.col("t.npi")).withColumn("kind", F.col("t.kind"))
            .drop("t", "_tags"))


def select_claims(base: DataFrame, p: StudyParams, start: dt.date | None = None,
                  end: dt.date | None = None) -> DataFrame:
    """Distinct disease diagnosis and treatment events in a date window.

    One row per distinct (patient_id, npi, event_date, kind, source); npi may
    be null.  The window defaults to the diagnosis history up to the cutoff.
    """
    start = start or p.history_start
    end = end or p.as_of
    return (tag_events(base, p, start, end)
            .select("patient_id", "npi", "event_date", "kind", "source").distinct())


def therapy_class(claims: DataFrame, p: StudyParams) -> tuple[F.Column, F.Column]:
    """Therapy class of a unified claim and how it was recognised, as two columns.

    NEW (new-therapy NDC, or the generic procedure on or after launch), else
    INCUMBENT, else OTHER; the second is BOTH, DRUG or PROCEDURE for the chosen
    therapy and null for OTHER.
    """
    inc_ndc, inc_proc, new_ndc, new_proc = therapy_flags(claims, p)

    def code_type(by_ndc: F.Column, by_proc: F.Column) -> F.Column:
        return (F.when(by_ndc & by_proc, "BOTH").when(by_ndc, "DRUG")
                .when(by_proc, "PROCEDURE"))

    is_new = new_ndc | new_proc
    is_inc = inc_ndc | inc_proc
    return (F.when(is_new, "NEW").when(is_inc, "INCUMBENT").otherwise("OTHER"),
            F.when(is_new, code_type(new_ndc, new_proc)).when(is_inc, code_type(inc_ndc, inc_proc)))


def classify_claims(base: DataFrame, p: StudyParams) -> DataFrame:
    """Therapy class of every claim; repeats stay and paid status is ignored."""
    therapy, code_type = therapy_class(base, p)
    return base.select("source", "claim_id", "patient_id", "event_date",
                       therapy.alias("therapy"), code_type.alias("code_type"))


# DuckDB statement of the claim timeline and event rules, used by tests to
# check the Spark plans independently (default study dates and code sets).
# CTEs: claims (unified timeline with the treating npi) and events (distinct
# disease/therapy events of the whole study period).
_BLANK = "CASE WHEN upper(trim({c})) IN ('', '-', 'UNKNOWN') THEN NULL ELSE trim({c}) END"
CLAIM_EVENTS_CTE = f"""
claims AS (
  SELECT 'MEDICAL' AS source, medical_event_id AS claim_id, patient_id,
         service_date AS event_date,
         coalesce({_BLANK.format(c='rendering_npi')}, {_BLANK.format(c='referring_npi')}) AS npi,
         {_BLANK.format(c='rendering_npi')} AS tx_npi,
         {_BLANK.format(c='plan_id')} AS plan_id,
         list_transform(string_split(coalesce(diagnosis_codes, ''), '|'),
                        lambda x: replace(upper(trim(x)), '.', '')) AS dx,
         upper({_BLANK.format(c='ndc11')}) AS ndc11,
         upper({_BLANK.format(c='procedure_code')}) AS procedure_code,
         NULL::BOOLEAN AS paid
  FROM medical_events
  WHERE {_BLANK.format(c='patient_id')} IS NOT NULL
  UNION ALL
  SELECT 'PHARMACY', pharmacy_event_id, patient_id, fill_date,
         {_BLANK.format(c='prescriber_npi')}, {_BLANK.format(c='prescriber_npi')},
         coalesce({_BLANK.format(c='primary_plan_id')}, {_BLANK.format(c='secondary_plan_id')}),
         [replace(upper(trim(coalesce(diagnosis_code, ''))), '.', '')],
         upper({_BLANK.format(c='ndc11')}), NULL,
         coalesce(upper(trim(transaction_result)) = 'PAID', false)
  FROM pharmacy_events
  WHERE {_BLANK.format(c='patient_id')} IS NOT NULL
),
tagged AS (
  SELECT patient_id, npi, event_date, 'DX_SPECIFIC' AS kind, source FROM claims
   WHERE list_has_any(dx, ['E7521', 'E7522'])
  UNION ALL
  SELECT patient_id, npi, event_date, 'DX_UNSPECIFIC', source FROM claims
   WHERE list_contains(dx, 'E7529')
  UNION ALL
  SELECT patient_id, CASE WHEN source = 'MEDICAL' THEN tx_npi ELSE npi END, event_date,
         'TX_INCUMBENT', source FROM claims
   WHERE (source = 'MEDICAL' OR paid)
     AND (ndc11 IN ('72140011201', '72140011205') OR procedure_code = 'J3285')
  UNION ALL
  SELECT patient_id, CASE WHEN source = 'MEDICAL' THEN tx_npi ELSE npi END, event_date,
         'TX_NEW', source FROM claims
   WHERE (source = 'MEDICAL' OR paid)
     AND (ndc11 IN ('81766020101', '81766020110')
          OR (procedure_code = 'J3590' AND event_date >= DATE '2023-06-01'))
),
events AS (
  SELECT DISTINCT * FROM tagged
  WHERE event_date BETWEEN DATE '2019-01-01' AND DATE '2024-02-29'
)"""

REPORTING_CUTOFF_SQL = """
SELECT m AS medical_max_date, r AS pharmacy_max_date,
       last_day(least(m, r) - INTERVAL 1 MONTH)::DATE AS cutoff_date
FROM (SELECT max(service_date) AS m FROM medical_events),
     (SELECT max(fill_date) AS r FROM pharmacy_events)
"""

SELECT_CLAIMS_SQL = f"""
WITH {CLAIM_EVENTS_CTE}
SELECT patient_id, npi, event_date, kind, source FROM events
WHERE event_date >= DATE '2020-08-01'
"""

# DuckDB statement of the unified claim timeline.
UNIFY_CLAIMS_SQL = f"""
SELECT 'MEDICAL' AS source, medical_event_id AS claim_id, patient_id, service_date AS event_date,
       coalesce({_BLANK.format(c='rendering_npi')}, {_BLANK.format(c='referring_npi')}) AS npi,
       {_BLANK.format(c='plan_id')} AS plan_id,
       list_sort(list_distinct(list_filter(
         list_transform(string_split(coalesce(diagnosis_codes, ''), '|'),
                        lambda x: replace(upper(trim(x)), '.', '')),
         lambda x: x <> ''))) AS diagnosis_codes,
       upper({_BLANK.format(c='ndc11')}) AS ndc11,
       upper({_BLANK.format(c='procedure_code')}) AS procedure_code, NULL::BOOLEAN AS paid
FROM medical_events WHERE {_BLANK.format(c='patient_id')} IS NOT NULL
UNION ALL
SELECT 'PHARMACY', pharmacy_event_id, patient_id, fill_date,
       {_BLANK.format(c='prescriber_npi')},
       coalesce({_BLANK.format(c='primary_plan_id')}, {_BLANK.format(c='secondary_plan_id')}),
       CASE WHEN coalesce(replace(upper(trim(diagnosis_code)), '.', ''), '') = ''
            THEN []::VARCHAR[] ELSE [replace(upper(trim(diagnosis_code)), '.', '')] END,
       upper({_BLANK.format(c='ndc11')}), NULL,
       coalesce(upper(trim(transaction_result)) = 'PAID', false)
FROM pharmacy_events WHERE {_BLANK.format(c='patient_id')} IS NOT NULL
"""

# DuckDB statement of therapy classification of every claim.
CLASSIFY_CLAIMS_SQL = f"""
WITH u AS ({UNIFY_CLAIMS_SQL}),
f AS (
  SELECT *, coalesce(ndc11 IN ('81766020101', '81766020110'), false) AS nn,
         coalesce(procedure_code = 'J3590' AND event_date >= DATE '2023-06-01', false) AS np,
         coalesce(ndc11 IN ('72140011201', '72140011205'), false) AS inn,
         coalesce(procedure_code = 'J3285', false) AS ip
  FROM u
)
SELECT source, claim_id, patient_id, event_date,
       CASE WHEN nn OR np THEN 'NEW' WHEN inn OR ip THEN 'INCUMBENT' ELSE 'OTHER' END AS therapy,
       CASE WHEN nn OR np THEN (CASE WHEN nn AND np THEN 'BOTH' WHEN nn THEN 'DRUG'
                                     ELSE 'PROCEDURE' END)
            WHEN inn OR ip THEN (CASE WHEN inn AND ip THEN 'BOTH' WHEN inn THEN 'DRUG'
                                      ELSE 'PROCEDURE' END) END AS code_type
FROM f
"""

# DuckDB statement of the clean claims an ingest run writes (2019-01-01..2024-04-15).
CLAIMS_INGEST_SQL = f"""
SELECT DISTINCT * FROM ({UNIFY_CLAIMS_SQL})
WHERE event_date BETWEEN DATE '2019-01-01' AND DATE '2024-04-15'
"""
