"""Patient features: demographics, geography, journey, therapy and payer.

Each feature is keyed by patient_id (one row per patient) so the wide mart
is a chain of left joins of unique-keyed frames with no fan-out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimweave.functions.params import StudyParams
from claimweave.functions.text import blank_to_null, empty_to_null
from claimweave.operators.picks import first_per_group, top_k_per_group
from claimweave.plans.attribution import decode_site, medical_tx_claims
from claimweave.plans.claims import (DX_KINDS, MEDICAL, TX_INCUMBENT, TX_KINDS, TX_NEW,
                                     therapy_flags)

# States flagged for newborn screening follow-up.
SCREENING_STATES = ("IL", "MO", "NY", "NJ", "PA", "TN")
# Infusion administration procedure codes (other infused treatments).
INFUSION_PROCEDURES = ("96365", "96366")
# Severe-phenotype condition subcategories.
SEVERE_SUBCATEGORIES = ("Cognitive decline", "Developmental delay", "Seizures", "Hydrocephalus")


def age_band(age: Column) -> Column:
    return (F.when(age.isNull(), "Unknown").when(age < 5, "<5").when(age <= 10, "5-10")
            .when(age <= 16, "11-16").otherwise("17+"))


def current_geography(profiles: DataFrame, p: StudyParams) -> DataFrame:
    """Each patient's current region: a row still valid at the cutoff, else the latest.

    Ties are settled by the values as recorded; only the chosen row's are cleaned.
    """
    state = empty_to_null("patient_state")
    zip3 = F.when(F.trim("patient_zip3").isin("000", ""), F.lit(None)) \
        .otherwise(F.trim("patient_zip3"))
    valid = F.col("valid_to_date").isNull() | (F.col("valid_to_date") >= F.lit(p.as_of))
    rows = profiles.select("patient_id", "patient_state", "patient_zip3", "valid_to_date",
                           valid.alias("is_valid"))
    best = first_per_group(rows, ["patient_id"], [
        F.col("is_valid").desc(), F.col("valid_to_date").desc_nulls_first(),
        F.col("patient_state").asc_nulls_last(), F.col("patient_zip3").asc_nulls_last()])
    return best.select("patient_id", state.alias("patient_state"), zip3.alias("patient_zip3"),
                       "valid_to_date", "is_valid")


def patient_demographics(profiles: DataFrame, geography: DataFrame, p: StudyParams) -> DataFrame:
    """One birth year, gender, age and age band per patient, plus a screening flag.

    Conflicting rows resolve to the latest birth year, then the smallest
    gender code; age is the calendar-year difference to the cutoff year.
    """
    gender = F.upper(F.trim("patient_gender"))
    rows = profiles.select("patient_id", "patient_yob", gender.alias("g"))
    best = first_per_group(rows, ["patient_id"], [
        F.col("patient_yob").desc_nulls_last(), F.col("g").asc_nulls_last()])
    birth = F.year("patient_yob")
    age = (F.lit(p.as_of.year) - birth).cast("int")
    demo = best.select(
        "patient_id", birth.cast("int").alias("birth_year"),
        F.when(F.col("g").isin("M", "F"), F.col("g")).otherwise("Unknown").alias("gender"),
        age.alias("age"), age_band(age).alias("age_band"))
    screen = geography.select("patient_id",
                              F.col("patient_state").isin(*SCREENING_STATES).alias("scr"))
    return (demo.join(screen, "patient_id", "left")
            .select("patient_id", "birth_year", "gender", "age", "age_band",
                    F.coalesce("scr", F.lit(False)).alias("screening_state")))


def months_between_dates(a: str, b: str) -> Column:
    """Whole months of 30.4375 days from date ``a`` to date ``b``, rounded half up."""
    return F.round(F.datediff(b, a) / F.lit(30.4375), 0).cast("int")


def journey_milestones(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """First Dx, first Tx, first Tx on or after Dx, latest Tx and months between."""
    pts = cohort.select("patient_id")
    ev = events.join(pts, "patient_id", "left_semi")
    k, d = F.col("kind"), F.col("event_date")
    firsts = ev.groupBy("patient_id").agg(
        F.min(F.when(k.isin(*DX_KINDS), d)).alias("first_dx_date"),
        F.min(F.when(k.isin(*TX_KINDS), d)).alias("first_tx_date"),
        F.max(F.when(k.isin(*TX_KINDS), d)).alias("latest_tx_date"),
        F.count_distinct(F.when(k.isin(*TX_KINDS), d)).alias("tx_dates"))
    after = (ev.where(k.isin(*TX_KINDS)).select("patient_id", "event_date")
             .join(firsts.select("patient_id", "first_dx_date"), "patient_id")
             .where(d >= F.col("first_dx_date"))
             .groupBy("patient_id").agg(F.min(d).alias("first_tx_after_dx")))
    out = pts.join(firsts, "patient_id", "left").join(after, "patient_id", "left")
    return out.select(
        "patient_id", "first_dx_date", "first_tx_date", "first_tx_after_dx", "latest_tx_date",
        months_between_dates("first_dx_date", "first_tx_after_dx").alias("months_to_tx"),
        months_between_dates("first_tx_date", "latest_tx_date").alias("months_on_tx"),
        F.coalesce("tx_dates", F.lit(0)).cast("bigint").alias("tx_dates"))


def current_therapy(study_events: DataFrame, base: DataFrame, p: StudyParams) -> DataFrame:
    """Each treated patient's current therapy: NEW, INCUMBENT or OTHER by latest dates."""
    k, d = F.col("kind"), F.col("event_date")
    tx = study_events.where(k.isin(*TX_KINDS)).groupBy("patient_id").agg(
        F.max(F.when(k == TX_NEW, d)).alias("latest_new_date"),
        F.max(F.when(k == TX_INCUMBENT, d)).alias("latest_incumbent_date"))
    inc_ndc, inc_proc, new_ndc, new_proc = therapy_flags(base, p)
    other = (base.where((F.col("source") == MEDICAL)
                        & d.between(F.lit(p.study_start), F.lit(p.as_of))
                        & F.col("procedure_code").isin(*INFUSION_PROCEDURES)
                        & ~(inc_ndc | inc_proc | new_ndc | new_proc))
             .groupBy("patient_id").agg(F.max(d).alias("latest_other_date")))
    both = tx.join(other, "patient_id", "full")
    ln, li, lo = F.col("latest_new_date"), F.col("latest_incumbent_date"), \
        F.col("latest_other_date")
    current = (F.when(ln.isNotNull() & (li.isNull() | (li <= ln)), "NEW")
               .when(li.isNotNull() & (lo.isNull() | (lo <= li)), "INCUMBENT")
               .otherwise("OTHER"))
    return both.select("patient_id", current.alias("current"), "latest_new_date",
                       "latest_incumbent_date", "latest_other_date")


def therapy_switch(study_events: DataFrame) -> DataFrame:
    """New-only, switched, or not on the new therapy, with the first new-therapy date."""
    k, d = F.col("kind"), F.col("event_date")
    agg = study_events.where(k.isin(*TX_KINDS)).groupBy("patient_id").agg(
        F.min(F.when(k == TX_NEW, d)).alias("first_new_date"),
        F.max(k == TX_INCUMBENT).alias("has_inc"))
    has_new = F.col("first_new_date").isNotNull()
    status = (F.when(has_new & ~F.col("has_inc"), "New").when(has_new, "Switched")
              .otherwise("Not on new therapy"))
    return agg.select("patient_id", status.alias("status"),
                      F.when(has_new & F.col("has_inc"), F.col("first_new_date"))
                      .alias("switch_date"), "first_new_date")


def normalized_code_map(code_map: DataFrame) -> DataFrame:
    """Code map with codes trimmed, upper-cased and stripped of dots."""
    return code_map.select(
        "bucket", "subcategory",
        F.regexp_replace(F.upper(F.trim("code")), r"\.", "").alias("code"),
        F.upper(F.trim("code_type")).alias("code_type"))


def severity_flag(base: DataFrame, cohort: DataFrame, code_map: DataFrame, p: StudyParams,
                  subcategories=SEVERE_SUBCATEGORIES, min_dates: int = 2) -> DataFrame:
    """Severe when severe-phenotype diagnoses fall on >= ``min_dates`` distinct dates."""
    severe = (normalized_code_map(code_map)
              .where((F.col("code_type") == "ICD10") & F.col("subcategory").isin(*subcategories))
              .select(F.col("code").alias("token")).distinct())
    pts = cohort.select("patient_id")
    tokens = (base.where(F.col("event_date").between(F.lit(p.history_start), F.lit(p.as_of)))
              .join(pts, "patient_id", "left_semi")
              .select("patient_id", "event_date", F.explode("diagnosis_codes").alias("token")))
    dates = (tokens.join(severe, "token", "left_semi").groupBy("patient_id")
             .agg(F.count_distinct("event_date").alias("severe_dates")))
    out = pts.join(dates, "patient_id", "left")
    n = F.coalesce("severe_dates", F.lit(0)).cast("bigint")
    return out.select("patient_id", n.alias("severe_dates"),
                      F.when(n >= min_dates, "Severe").otherwise("Attenuated").alias("severity"))


def patient_category(cohort: DataFrame, demographics: DataFrame,
                     severity: DataFrame) -> DataFrame:
    """Marketing category by age and severity (first matching rule)."""
    j = (cohort.select("patient_id").join(demographics.select("patient_id", "age"),
                                          "patient_id", "left")
         .join(severity.select("patient_id", "severity"), "patient_id", "left"))
    age = F.col("age")
    cat = (F.when(age.isNull(), "Unknown").when(age < 5, "Newly Diagnosed")
           .when(age <= 10, "Seeking New Treatment")
           .when(F.col("severity") == "Severe", "Disengaged").otherwise("Status Quo"))
    return j.select("patient_id", cat.alias("category"))


def primary_secondary_payer(claims: DataFrame, cohort: DataFrame, plans: DataFrame,
                            p: StudyParams) -> DataFrame:
    """Each cohort patient's top two payers by distinct claims."""
    pts = cohort.select("patient_id")
    c = (claims.where(F.col("event_date").between(F.lit(p.history_start), F.lit(p.as_of)))
         .join(pts, "patient_id", "left_semi")
         .join(plans.select("plan_id", "payer_id"), "plan_id"))
    per = c.groupBy("patient_id", "payer_id").agg(F.count_distinct("claim_id").alias("n"))
    top = top_k_per_group(per, ["patient_id"], [F.col("n").desc(),
                                                F.col("payer_id").asc_nulls_last()], 2)
    wide = top.groupBy("patient_id").agg(
        F.max(F.when(F.col("rank") == 1, F.col("payer_id"))).alias("primary_payer_id"),
        F.max(F.when(F.col("rank") == 1, F.col("n"))).alias("primary_claims"),
        F.max(F.when(F.col("rank") == 2, F.col("payer_id"))).alias("secondary_payer_id"),
        F.max(F.when(F.col("rank") == 2, F.col("n"))).alias("secondary_claims"))
    return pts.join(wide, "patient_id", "left")


def insurance_group(col) -> Column:
    """Trimmed insurance group; blanks and 'UNKNOWN' in any case become 'Unknown'."""
    g = blank_to_null(col)
    return F.coalesce(g, F.lit("Unknown"))


def latest_plan_claim(claims: DataFrame, cohort: DataFrame, plans: DataFrame,
                      p: StudyParams) -> DataFrame:
    """Each cohort patient's latest claim whose plan is known, with that plan."""
    c = (claims.where(F.col("event_date") <= F.lit(p.as_of))
         .join(cohort.select("patient_id"), "patient_id", "left_semi")
         .join(plans, "plan_id"))
    return first_per_group(c, ["patient_id"], [
        F.col("event_date").desc(), F.col("npi").asc_nulls_last(), F.col("claim_id").desc()])


def latest_insurance(claims: DataFrame, cohort: DataFrame, plans: DataFrame,
                     p: StudyParams) -> DataFrame:
    """Insurance group of each cohort patient's latest claim with a known plan."""
    latest = latest_plan_claim(claims, cohort, plans.select("plan_id", "insurance_group"), p)
    out = cohort.select("patient_id").join(
        latest.select("patient_id", "plan_id", F.col("event_date").alias("claim_date"),
                      "insurance_group"), "patient_id", "left")
    return out.select("patient_id", "plan_id", "claim_date",
                      insurance_group("insurance_group").alias("insurance_group"))


def latest_site_of_care(base: DataFrame, p: StudyParams) -> DataFrame:
    """Place of service of each patient's latest medical treatment claim, decoded."""
    tx = medical_tx_claims(base, p).select(
        "patient_id", "event_date", empty_to_null("place_of_service").alias("pos"))
    best = first_per_group(tx, ["patient_id"], [F.col("event_date").desc(),
                                                 F.col("pos").asc_nulls_last()])
    return best.select("patient_id", F.col("event_date").alias("latest_tx_date"),
                       F.col("pos").alias("place_of_service"),
                       decode_site(F.col("pos"), unknown=None).alias("site"))


def quarterly_frequency(events: DataFrame) -> DataFrame:
    """Distinct diagnosis dates per patient and calendar quarter."""
    dx = events.where(F.col("kind").isin(*DX_KINDS))
    return (dx.groupBy("patient_id",
                       F.trunc("event_date", "quarter").alias("quarter_start"))
            .agg(F.count_distinct("event_date").alias("dx_dates")))


def patient_360(cohort: DataFrame, features: list[tuple[str, DataFrame]]) -> DataFrame:
    """One wide row per cohort patient from unique-keyed feature frames.

    Each feature frame is keyed by patient_id (one row per patient), so the
    left joins never fan out; its columns are prefixed with its name.
    """
    out = cohort
    for prefix, frame in features:
        cols = [F.col(c).alias(f"{prefix}_{c}") for c in frame.columns if c != "patient_id"]
        out = out.join(frame.select("patient_id", *cols), "patient_id", "left")
    return out


def _events_cohort(body: str) -> str:
    from claimweave.plans.claims import CLAIM_EVENTS_CTE
    from claimweave.plans.cohort import TIERED_COHORT_CTE
    return f"WITH {CLAIM_EVENTS_CTE},{TIERED_COHORT_CTE},{body}"


# DuckDB statement of the journey milestones (study-period events, cohort).
JOURNEY_MILESTONES_SQL = _events_cohort("""
ev AS (SELECT e.* FROM events e JOIN cohort c ON c.patient_id = e.patient_id),
f AS (
  SELECT patient_id,
         min(CASE WHEN kind LIKE 'DX%' THEN event_date END) AS first_dx_date,
         min(CASE WHEN kind LIKE 'TX%' THEN event_date END) AS first_tx_date,
         max(CASE WHEN kind LIKE 'TX%' THEN event_date END) AS latest_tx_date,
         count(DISTINCT CASE WHEN kind LIKE 'TX%' THEN event_date END) AS tx_dates
  FROM ev GROUP BY patient_id
),
a AS (
  SELECT ev.patient_id, min(ev.event_date) AS first_tx_after_dx
  FROM ev JOIN f ON f.patient_id = ev.patient_id
  WHERE ev.kind LIKE 'TX%' AND ev.event_date >= f.first_dx_date GROUP BY ev.patient_id
)
SELECT c.patient_id, f.first_dx_date, f.first_tx_date, a.first_tx_after_dx, f.latest_tx_date,
       CAST(round((a.first_tx_after_dx - f.first_dx_date) / 30.4375) AS INTEGER) AS months_to_tx,
       CAST(round((f.latest_tx_date - f.first_tx_date) / 30.4375) AS INTEGER) AS months_on_tx,
       coalesce(f.tx_dates, 0) AS tx_dates
FROM cohort c LEFT JOIN f ON f.patient_id = c.patient_id
LEFT JOIN a ON a.patient_id = c.patient_id
""")

# DuckDB statement of the current therapy (study period).
CURRENT_THERAPY_SQL = _events_cohort("""
tx AS (
  SELECT patient_id, max(CASE WHEN kind = 'TX_NEW' THEN event_date END) AS ln,
         max(CASE WHEN kind = 'TX_INCUMBENT' THEN event_date END) AS li
  FROM events WHERE kind LIKE 'TX%' GROUP BY patient_id
),
oth AS (
  SELECT patient_id, max(event_date) AS lo FROM claims
  WHERE source = 'MEDICAL' AND event_date BETWEEN DATE '2019-01-01' AND DATE '2024-02-29'
    AND procedure_code IN ('96365', '96366')
    AND NOT coalesce(ndc11 IN ('72140011201', '72140011205', '81766020101', '81766020110'),
                     false)
  GROUP BY patient_id
)
SELECT patient_id,
       CASE WHEN ln IS NOT NULL AND (li IS NULL OR li <= ln) THEN 'NEW'
            WHEN li IS NOT NULL AND (lo IS NULL OR lo <= li) THEN 'INCUMBENT'
            ELSE 'OTHER' END AS current,
       ln AS latest_new_date, li AS latest_incumbent_date, lo AS latest_other_date
FROM tx FULL JOIN oth USING (patient_id)
""")

# DuckDB statement of the latest insurance group of cohort patients.
LATEST_INSURANCE_SQL = _events_cohort("""
l AS (
  SELECT * FROM (
    SELECT c.patient_id, c.plan_id, c.event_date, p.insurance_group,
           row_number() OVER (PARTITION BY c.patient_id
                              ORDER BY c.event_date DESC, c.npi ASC NULLS LAST,
                                       c.claim_id DESC) AS rn
    FROM claims c JOIN cohort co ON co.patient_id = c.patient_id
    JOIN plans p ON p.plan_id = c.plan_id
    WHERE c.event_date <= DATE '2024-02-29') WHERE rn = 1
)
SELECT co.patient_id, l.plan_id, l.event_date AS claim_date,
       coalesce(CASE WHEN upper(trim(l.insurance_group)) IN ('', '-', 'UNKNOWN') THEN NULL
                     ELSE trim(l.insurance_group) END, 'Unknown') AS insurance_group
FROM cohort co LEFT JOIN l ON l.patient_id = co.patient_id
""")


# DuckDB statement of the current geography (cutoff 2024-02-29).
CURRENT_GEOGRAPHY_SQL = """
WITH r AS (
  SELECT patient_id, CASE WHEN trim(patient_state) = '' THEN NULL ELSE trim(patient_state) END
           AS patient_state,
         CASE WHEN trim(patient_zip3) IN ('000', '') THEN NULL ELSE trim(patient_zip3) END
           AS patient_zip3,
         patient_state AS raw_state, patient_zip3 AS raw_zip3, valid_to_date,
         (valid_to_date IS NULL OR valid_to_date >= DATE '2024-02-29') AS is_valid
  FROM patient_profiles
)
SELECT patient_id, patient_state, patient_zip3, valid_to_date, is_valid FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id
                               ORDER BY is_valid DESC, valid_to_date DESC NULLS FIRST,
                                        raw_state ASC NULLS LAST,
                                        raw_zip3 ASC NULLS LAST) AS rn
  FROM r) WHERE rn = 1
"""

# DuckDB statement of one demographic row per patient.
PATIENT_DEMOGRAPHICS_SQL = f"""
WITH g AS ({CURRENT_GEOGRAPHY_SQL}),
d AS (
  SELECT patient_id, year(patient_yob) AS birth_year, gg FROM (
    SELECT patient_id, patient_yob, upper(trim(patient_gender)) AS gg,
           row_number() OVER (PARTITION BY patient_id
                              ORDER BY patient_yob DESC NULLS LAST,
                                       upper(trim(patient_gender)) ASC NULLS LAST) AS rn
    FROM patient_profiles) WHERE rn = 1
)
SELECT d.patient_id, CAST(birth_year AS INTEGER) AS birth_year,
       CASE WHEN gg IN ('M', 'F') THEN gg ELSE 'Unknown' END AS gender,
       CAST(2024 - birth_year AS INTEGER) AS age,
       CASE WHEN birth_year IS NULL THEN 'Unknown' WHEN 2024 - birth_year < 5 THEN '<5'
            WHEN 2024 - birth_year <= 10 THEN '5-10' WHEN 2024 - birth_year <= 16 THEN '11-16'
            ELSE '17+' END AS age_band,
       coalesce(g.patient_state IN ('IL', 'MO', 'NY', 'NJ', 'PA', 'TN'), false)
         AS screening_state
FROM d LEFT JOIN g ON g.patient_id = d.patient_id
"""


def _events_only(body: str) -> str:
    from claimweave.plans.claims import CLAIM_EVENTS_CTE
    return f"WITH {CLAIM_EVENTS_CTE}\n{body}"


# DuckDB statement of therapy switching (study period).
THERAPY_SWITCH_SQL = _events_only("""
SELECT patient_id,
       CASE WHEN fn IS NOT NULL AND NOT inc THEN 'New' WHEN fn IS NOT NULL THEN 'Switched'
            ELSE 'Not on new therapy' END AS status,
       CASE WHEN fn IS NOT NULL AND inc THEN fn END AS switch_date, fn AS first_new_date
FROM (SELECT patient_id, min(CASE WHEN kind = 'TX_NEW' THEN event_date END) AS fn,
             bool_or(kind = 'TX_INCUMBENT') AS inc
      FROM events WHERE kind LIKE 'TX%' GROUP BY patient_id)
""")

# DuckDB statement of distinct diagnosis dates per patient and quarter.
QUARTERLY_FREQUENCY_SQL = _events_only("""
SELECT patient_id, CAST(date_trunc('quarter', event_date) AS DATE) AS quarter_start,
       count(DISTINCT event_date) AS dx_dates
FROM events WHERE kind LIKE 'DX%' AND event_date >= DATE '2020-08-01'
GROUP BY patient_id, date_trunc('quarter', event_date)
""")

# DuckDB statement of the two payers with most claims per cohort patient.
PRIMARY_SECONDARY_PAYER_SQL = _events_cohort("""
pc AS (SELECT k.patient_id, p.payer_id, count(DISTINCT k.claim_id) AS n FROM claims k
       JOIN cohort c ON c.patient_id = k.patient_id JOIN plans p ON p.plan_id = k.plan_id
       WHERE k.event_date BETWEEN DATE '2020-08-01' AND DATE '2024-02-29' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY n DESC,
                                   payer_id ASC NULLS LAST) AS rn FROM pc)
SELECT c.patient_id, max(CASE WHEN rn = 1 THEN payer_id END) AS primary_payer_id,
       max(CASE WHEN rn = 1 THEN n END) AS primary_claims,
       max(CASE WHEN rn = 2 THEN payer_id END) AS secondary_payer_id,
       max(CASE WHEN rn = 2 THEN n END) AS secondary_claims
FROM cohort c LEFT JOIN r ON r.patient_id = c.patient_id AND r.rn <= 2 GROUP BY c.patient_id
""")

# DuckDB statement of the severity flag of cohort patients.
SEVERITY_FLAG_SQL = _events_cohort("""
sev AS (SELECT DISTINCT replace(upper(trim(code)), '.', '') AS code FROM code_map
        WHERE upper(trim(code_type)) = 'ICD10'
          AND subcategory IN ('Cognitive decline', 'Developmental delay', 'Seizures',
                              'Hydrocephalus')),
d AS (SELECT k.patient_id, count(DISTINCT k.event_date) AS n FROM (
        SELECT patient_id, event_date, unnest(dx) AS code FROM claims
        WHERE event_date BETWEEN DATE '2020-08-01' AND DATE '2024-02-29') k
      JOIN sev ON sev.code = k.code GROUP BY 1)
SELECT c.patient_id, coalesce(d.n, 0) AS severe_dates,
       CASE WHEN coalesce(d.n, 0) >= 2 THEN 'Severe' ELSE 'Attenuated' END AS severity
FROM cohort c LEFT JOIN d ON d.patient_id = c.patient_id
""")


def _site_category_mix_sqls():
    from claimweave.plans.attribution import PLACE_OF_SERVICE
    from claimweave.plans.cohort import TIERED_COHORT_SQL
    b = "CASE WHEN upper(trim({c})) IN ('', '-', 'UNKNOWN') THEN NULL ELSE trim({c}) END"
    sites = "\n".join(f"       WHEN '{k}' THEN '{v}'" for k, v in PLACE_OF_SERVICE.items())
    site = f"""
WITH t AS (
  SELECT patient_id, service_date,
         CASE WHEN trim(place_of_service) = '' THEN NULL ELSE trim(place_of_service) END AS pos
  FROM medical_events
  WHERE {b.format(c='patient_id')} IS NOT NULL
    AND service_date BETWEEN DATE '2020-08-01' AND DATE '2024-02-29'
    AND (coalesce(upper({b.format(c='ndc11')}) IN ('72140011201', '72140011205',
                                                   '81766020101', '81766020110'), false)
         OR coalesce(upper({b.format(c='procedure_code')}) = 'J3285', false)
         OR coalesce(upper({b.format(c='procedure_code')}) = 'J3590'
                     AND service_date >= DATE '2023-06-01', false))
)
SELECT patient_id, service_date AS latest_tx_date, pos AS place_of_service,
       CASE WHEN pos IS NULL THEN NULL ELSE (CASE pos
{sites}
       ELSE 'Other' END) END AS site
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id
                                   ORDER BY service_date DESC, pos ASC NULLS LAST) AS rn FROM t)
WHERE rn = 1
"""
    category = f"""
WITH c AS ({TIERED_COHORT_SQL}), d AS ({PATIENT_DEMOGRAPHICS_SQL}), s AS ({SEVERITY_FLAG_SQL})
SELECT c.patient_id,
       CASE WHEN d.age IS NULL THEN 'Unknown' WHEN d.age < 5 THEN 'Newly Diagnosed'
            WHEN d.age <= 10 THEN 'Seeking New Treatment'
            WHEN s.severity = 'Severe' THEN 'Disengaged' ELSE 'Status Quo' END AS category
FROM c LEFT JOIN d ON d.patient_id = c.patient_id LEFT JOIN s ON s.patient_id = c.patient_id
"""
    mix = _events_cohort(f"""
d AS ({PATIENT_DEMOGRAPHICS_SQL}),
x AS (SELECT k.source, k.claim_id, k.patient_id, upper(trim(p.insurance_group)) AS g, d.age
      FROM claims k JOIN cohort c ON c.patient_id = k.patient_id
      JOIN plans p ON p.plan_id = k.plan_id LEFT JOIN d ON d.patient_id = k.patient_id
      WHERE k.event_date BETWEEN DATE '2020-08-01' AND DATE '2024-02-29')
SELECT CASE WHEN g LIKE '%MEDICAID%' THEN 'Medicaid' WHEN g LIKE '%MEDICARE%' THEN 'Medicare'
            WHEN g LIKE '%COMMERCIAL%' THEN 'Commercial' WHEN g LIKE '%TRICARE%' THEN 'Military'
            WHEN g LIKE '%CASH%' THEN 'Cash' ELSE 'Unknown' END AS insurance_group,
       CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 18 THEN 'Pediatric' ELSE 'Adult' END
         AS age_class,
       count(DISTINCT source || '#' || claim_id) AS claims, count(DISTINCT patient_id) AS patients
FROM x GROUP BY 1, 2
""")
    return site, category, mix


# DuckDB statements of the latest site of care, the marketing category and the payer mix.
LATEST_SITE_OF_CARE_SQL, PATIENT_CATEGORY_SQL, PAYER_MIX_SQL = _site_category_mix_sqls()
