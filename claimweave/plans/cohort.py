"""Disease cohorts, look-back rules and enrollment continuity.

Cohort rules are one conditional aggregate per patient over the event table
(partial aggregation before the shuffle), and membership is then applied
with semi joins.  Windows only run over per-patient distinct dates or
enrollment spans, whose size is bounded by the calendar, not by claim volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimweave.functions.params import StudyParams
from claimweave.plans.claims import (DX_KINDS, DX_SPECIFIC, DX_UNSPECIFIC, MEDICAL,
                                     TX_INCUMBENT, TX_KINDS, TX_NEW, tag_events)

OPEN_END = "9999-12-31"


def min_distinct_dates(events: DataFrame, kind: str = DX_SPECIFIC, n: int = 2) -> DataFrame:
    """Patients with events of ``kind`` on at least ``n`` distinct dates."""
    return (events.where(F.col("kind") == kind)
            .groupBy("patient_id")
            .agg(F.count_distinct("event_date").alias("dx_dates"),
                 F.min("event_date").alias("first_dx_date"),
                 F.max("event_date").alias("last_dx_date"))
            .where(F.col("dx_dates") >= n))


def tiered_cohort(events: DataFrame, p: StudyParams, min_dx_dates: int = 2) -> DataFrame:
    """Two-tier disease cohort from events of the whole study period.

    SPECIFIED: >= 2 distinct specific-diagnosis dates in the diagnosis
    history and a treatment in the recent window.  INCREMENTAL: not
    specified, >= 2 distinct unspecific-diagnosis dates in the history and
    the incumbent therapy at any time up to the cutoff.
    """
    d, k = F.col("event_date"), F.col("kind")
    in_hist = d >= F.lit(p.history_start)
    per_patient = events.groupBy("patient_id").agg(
        F.count_distinct(F.when((k == DX_SPECIFIC) & in_hist, d)).alias("spec_dates"),
        F.count_distinct(F.when((k == DX_UNSPECIFIC) & in_hist, d)).alias("unspec_dates"),
        F.max(k.isin(*TX_KINDS) & (d >= F.lit(p.recent_tx_start))).alias("recent_tx"),
        F.max(k == TX_INCUMBENT).alias("ever_incumbent"),
    )
    specified = (F.col("spec_dates") >= min_dx_dates) & F.col("recent_tx")
    incremental = (F.col("unspec_dates") >= min_dx_dates) & F.col("ever_incumbent")
    return (per_patient
            .select("patient_id", F.when(specified, "SPECIFIED")
                    .when(incremental, "INCREMENTAL").alias("tier"))
            .where(F.col("tier").isNotNull()))


def active_cohort(base: DataFrame, events: DataFrame, demographics: DataFrame,
                  p: StudyParams) -> DataFrame:
    """Newer cohort rule with the generic-code exclusion for female patients.

    Keep (>= 2 specific-diagnosis dates in the history, or the incumbent
    therapy ever) and a treatment in the recent window; then drop a female
    patient when every treatment claim on her latest treatment date is a
    medical claim recognised only by the generic procedure code.
    """
    d, k = F.col("event_date"), F.col("kind")
    per_patient = events.groupBy("patient_id").agg(
        F.count_distinct(F.when((k == DX_SPECIFIC) & (d >= F.lit(p.history_start)), d))
        .alias("spec_dates"),
        F.max(k == TX_INCUMBENT).alias("ever_incumbent"),
        F.max(k.isin(*TX_KINDS) & (d >= F.lit(p.recent_tx_start))).alias("recent_tx"),
        F.max(F.when(k.isin(*TX_KINDS), d)).alias("latest_tx_date"),
    ).where(((F.col("spec_dates") >= 2) | F.col("ever_incumbent")) & F.col("recent_tx"))

    tx_claims = (tag_events(base, p, p.study_start, p.as_of)
                 .where(F.col("kind").isin(*TX_KINDS))
                 .select("patient_id", "event_date", "source", "claim_id",
                         ((F.col("source") == MEDICAL)
                          & F.coalesce(F.col("procedure_code")
                                       .isin(*p.new_generic_procedures), F.lit(False))
                          & ~F.coalesce(F.col("ndc11").isin(*p.therapy_ndcs), F.lit(False)))
                         .alias("generic_only")))
    per_day = (tx_claims.groupBy("patient_id", "event_date")
               .agg(F.bool_and("generic_only").alias("all_generic")))
    latest_day = (per_day.groupBy("patient_id")
                  .agg(F.max_by("all_generic", "event_date").alias("latest_all_generic")))
    female = demographics.where(F.col("gender") == "F").select("patient_id")
    excluded = latest_day.where("latest_all_generic").join(female, "patient_id", "left_semi")
    return (per_patient.join(excluded, "patient_id", "left_anti")
            .select("patient_id", "latest_tx_date"))


def cohort_compare(old: DataFrame, new: DataFrame) -> DataFrame:
    """Patient-by-patient membership under two cohort definitions."""
    o = old.select("patient_id", F.lit(True).alias("in_old")).distinct()
    n = new.select("patient_id", F.lit(True).alias("in_new")).distinct()
    joined = o.join(n, "patient_id", "full")
    in_old = F.coalesce("in_old", F.lit(False))
    in_new = F.coalesce("in_new", F.lit(False))
    return joined.select(
        "patient_id", in_old.alias("in_old"), in_new.alias("in_new"),
        F.when(in_old & in_new, "BOTH").when(in_old, "OLD_ONLY").otherwise("NEW_ONLY")
        .alias("status"))


def refresh_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """What changed between two refreshes of the cohort, patient by patient.

    Both frames hold ``patient_id``, ``tier`` and ``npi`` (the primary provider, or
    null).  A changed provider counts before a changed tier, and two missing
    providers are the same.
    """
    side = lambda frame, name: frame.select("patient_id", F.struct("tier", "npi").alias(name))
    both = side(before, "before").join(side(after, "after"), "patient_id", "full")
    same = lambda field: F.col(f"before.{field}").eqNullSafe(F.col(f"after.{field}"))
    return both.select(
        "patient_id", F.col("before.tier").alias("tier_before"), F.col("after.tier").alias("tier_after"),
        F.col("before.npi").alias("npi_before"), F.col("after.npi").alias("npi_after"),
        F.when(F.col("before").isNull(), "ADDED").when(F.col("after").isNull(), "DROPPED")
        .when(~same("npi"), "PROVIDER_CHANGED").when(~same("tier"), "TIER_CHANGED").otherwise("UNCHANGED").alias("change"))


def evidence_segments(events: DataFrame, demographics: DataFrame) -> DataFrame:
    """Segment diagnosed patients by sex and age and test their evidence threshold.

    Boys up to five need 2 diagnosis dates, everyone else 20; one diagnosis
    plus two treatment dates qualifies anyone.
    """
    k, d = F.col("kind"), F.col("event_date")
    counts = events.groupBy("patient_id").agg(
        F.count_distinct(F.when(k.isin(*DX_KINDS), d)).alias("dx_dates"),
        F.count_distinct(F.when(k.isin(*TX_KINDS), d)).alias("tx_dates"),
    ).where(F.col("dx_dates") >= 1)
    demo = demographics.select("patient_id", "gender", "age")
    g, age = F.col("gender"), F.col("age")
    segment = (F.when((g == "M") & (age <= 5), "MALE_0_5")
               .when((g == "M") & (age > 5), "MALE_6_PLUS")
               .when(g == "F", "FEMALE").otherwise("UNKNOWN"))
    seg = counts.join(demo, "patient_id", "left").withColumn("segment", segment)
    qualifies = (((F.col("segment") == "MALE_0_5") & (F.col("dx_dates") >= 2))
                 | ((F.col("segment") != "MALE_0_5") & (F.col("dx_dates") >= 20))
                 | ((F.col("dx_dates") >= 1) & (F.col("tx_dates") >= 2)))
    return seg.select("patient_id", "segment", "dx_dates", "tx_dates",
                      qualifies.alias("qualifies"))


def untreated_patients(base: DataFrame, hist_events: DataFrame, study_events: DataFrame,
                       p: StudyParams) -> DataFrame:
    """All distinct claims of diagnosed patients who never had a treatment."""
    diagnosed = hist_events.where(F.col("kind").isin(*DX_KINDS)).select("patient_id")
    treated = study_events.where(F.col("kind").isin(*TX_KINDS)).select("patient_id")
    claims = (base.where(F.col("event_date") <= F.lit(p.as_of))
              .select("source", "claim_id", "patient_id", "event_date", "npi"))
    return (claims.join(diagnosed, "patient_id", "left_semi")
            .join(treated, "patient_id", "left_anti")
            .dropDuplicates(["source", "claim_id"])
            .select("source", "claim_id", "patient_id", "event_date", "npi"))


def index_lookback(events: DataFrame, days: int = 365) -> DataFrame:
    """Index date = first treatment; keep patients diagnosed in the look-back.

    The look-back runs from index minus ``days`` to the index date, both
    ends included.  index_therapy says which therapy started on the index
    date (BOTH when both did).
    """
    k, d = F.col("kind"), F.col("event_date")
    tx = events.where(k.isin(*TX_KINDS)).groupBy("patient_id").agg(
        F.min(d).alias("index_date"),
        F.min(F.when(k == TX_INCUMBENT, d)).alias("first_inc"),
        F.min(F.when(k == TX_NEW, d)).alias("first_new"))
    therapy = (F.when((F.col("first_inc") == F.col("index_date"))
                      & (F.col("first_new") == F.col("index_date")), "BOTH")
               .when(F.col("first_inc") == F.col("index_date"), "INCUMBENT")
               .otherwise("NEW"))
    dx = events.where(k.isin(*DX_KINDS)).select("patient_id", "event_date").distinct()
    in_window = (dx.join(tx, "patient_id")
                 .where(d.between(F.date_sub("index_date", days), F.col("index_date")))
                 .groupBy("patient_id", "index_date", "first_inc", "first_new")
                 .agg(F.min(d).alias("first_lookback_dx_date")))
    return in_window.select("patient_id", "index_date", therapy.alias("index_therapy"),
                            "first_lookback_dx_date")


def repeat_within_days(events: DataFrame, days: int = 90) -> DataFrame:
    """Patients with two consecutive distinct diagnosis dates at most ``days`` apart.

    Reports the earliest such pair.  The window runs over distinct dates per
    patient, at most one row per calendar day.
    """
    dates = (events.where(F.col("kind").isin(*DX_KINDS))
             .select("patient_id", "event_date").distinct())
    w = Window.partitionBy("patient_id").orderBy("event_date")
    pairs = (dates.withColumn("first_date", F.lag("event_date").over(w))
             .where(F.datediff("event_date", "first_date") <= days))
    return (pairs.groupBy("patient_id")
            .agg(F.min_by(F.struct("first_date", F.col("event_date").alias("second_date")),
                          "first_date").alias("p"))
            .select("patient_id", "p.first_date", "p.second_date"))


def merge_intervals(spans: DataFrame, gap_days: int = 1) -> DataFrame:
    """Merge overlapping, nested or adjacent inclusive spans per patient.

    Spans ending before they start are dropped; a null end is open.  A span
    starts a new group when it begins more than ``gap_days`` after the
    running maximum end of all earlier spans (not just the previous one), so
    nested spans never split a group.  Repeated rows are removed first.
    """
    clean = (spans.where(F.col("start_date").isNotNull())
             .where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
             .select("patient_id", "start_date",
                     F.coalesce("end_date", F.lit(OPEN_END).cast("date")).alias("end_key"))
             .distinct())
    w = Window.partitionBy("patient_id").orderBy("start_date", "end_key")
    prev_end = F.max("end_key").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = clean.withColumn(
        "new_group",
        F.when(prev_end.isNull() | (F.datediff("start_date", prev_end) > gap_days), 1)
        .otherwise(0))
    grouped = flagged.withColumn(
        "grp", F.sum("new_group").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = grouped.groupBy("patient_id", "grp").agg(
        F.min("start_date").alias("span_start"), F.max("end_key").alias("end_key"))
    return merged.select(
        "patient_id", "span_start",
        F.when(F.col("end_key") == F.lit(OPEN_END).cast("date"), F.lit(None).cast("date"))
        .otherwise(F.col("end_key")).alias("span_end"))


def continuous_enrollment(index: DataFrame, spans: DataFrame, months_before: int = 6,
                          months_after: int = 6) -> DataFrame:
    """Indexed patients whose one merged span covers index -/+ the given months."""
    joined = index.select("patient_id", "index_date").join(spans, "patient_id")
    covers = ((F.col("span_start") <= F.add_months("index_date", -months_before))
              & (F.col("span_end").isNull()
                 | (F.col("span_end") >= F.add_months("index_date", months_after))))
    return (joined.where(covers)
            .dropDuplicates(["patient_id"])
            .select("patient_id", "index_date", "span_start", "span_end"))


def cohort_funnel(study_events: DataFrame, index: DataFrame, demographics: DataFrame,
                  enrolled: DataFrame) -> DataFrame:
    """Patients left after each study criterion: exposed, diagnosed, male, enrolled."""
    exposed = (study_events.where(F.col("kind").isin(*TX_KINDS))
               .select("patient_id").distinct())
    flags = (exposed
             .join(index.select("patient_id", F.lit(True).alias("diag")), "patient_id", "left")
             .join(demographics.where(F.col("gender") == "M")
                   .select("patient_id", F.lit(True).alias("male")), "patient_id", "left")
             .join(enrolled.select("patient_id", F.lit(True).alias("enr")), "patient_id",
                   "left"))
    d = F.coalesce("diag", F.lit(False))
    m = d & F.coalesce("male", F.lit(False))
    e = m & F.coalesce("enr", F.lit(False))
    counts = flags.agg(F.count("*").alias("s1"), F.count_if(d).alias("s2"),
                       F.count_if(m).alias("s3"), F.count_if(e).alias("s4"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit(1).alias("step_order"), F.lit("EXPOSED").alias("step"),
                 F.col("s1").alias("patients")),
        F.struct(F.lit(2).alias("step_order"), F.lit("DIAGNOSED").alias("step"),
                 F.col("s2").alias("patients")),
        F.struct(F.lit(3).alias("step_order"), F.lit("MALE").alias("step"),
                 F.col("s3").alias("patients")),
        F.struct(F.lit(4).alias("step_order"), F.lit("ENROLLED").alias("step"),
                 F.col("s4").alias("patients")),
    )).alias("r")).select("r.*")


def comorbidity_study_cohort(index: DataFrame, demographics: DataFrame,
                             enrolled: DataFrame, study_events: DataFrame) -> DataFrame:
    """Treated, recently diagnosed, male, continuously enrolled patients."""
    exposed = (study_events.where(F.col("kind").isin(*TX_KINDS))
               .select("patient_id").distinct())
    male = demographics.where(F.col("gender") == "M").select("patient_id", "birth_year")
    return (enrolled.join(exposed, "patient_id", "left_semi")
            .join(index.select("patient_id"), "patient_id", "left_semi")
            .join(male, "patient_id")
            .select("patient_id", "index_date",
                    (F.year("index_date") - F.col("birth_year")).cast("int").alias("index_age"),
                    "span_start", "span_end"))


# DuckDB statement of the two-tier cohort rule (default dates and codes).
TIERED_COHORT_CTE = """
cohort AS (
  SELECT patient_id,
         CASE WHEN count(DISTINCT CASE WHEN kind = 'DX_SPECIFIC'
                                        AND event_date >= DATE '2020-08-01'
                                       THEN event_date END) >= 2
                   AND bool_or(kind IN ('TX_INCUMBENT', 'TX_NEW')
                               AND event_date >= DATE '2023-08-01') THEN 'SPECIFIED'
              WHEN count(DISTINCT CASE WHEN kind = 'DX_UNSPECIFIC'
                                        AND event_date >= DATE '2020-08-01'
                                       THEN event_date END) >= 2
                   AND bool_or(kind = 'TX_INCUMBENT') THEN 'INCREMENTAL' END AS tier
  FROM events GROUP BY patient_id
  HAVING tier IS NOT NULL
)"""


def _tiered_cohort_sql() -> str:
    from claimweave.plans.claims import CLAIM_EVENTS_CTE
    return f"WITH {CLAIM_EVENTS_CTE},{TIERED_COHORT_CTE}\nSELECT patient_id, tier FROM cohort"


TIERED_COHORT_SQL = _tiered_cohort_sql()


# DuckDB statement of enrollment span merging (gaps and islands over the
# running maximum end).
MERGE_INTERVALS_SQL = """
WITH s AS (
  SELECT DISTINCT patient_id, start_date, coalesce(end_date, DATE '9999-12-31') AS e
  FROM enrollment
  WHERE start_date IS NOT NULL AND (end_date IS NULL OR end_date >= start_date)
),
f AS (
  SELECT *, max(e) OVER (PARTITION BY patient_id ORDER BY start_date, e
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM s
),
g AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR start_date - prev_end > 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY patient_id ORDER BY start_date, e
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM f
)
SELECT patient_id, min(start_date) AS span_start,
       CASE WHEN max(e) = DATE '9999-12-31' THEN NULL ELSE max(e) END AS span_end
FROM g GROUP BY patient_id, grp
"""


def _events_sql(body: str) -> str:
    from claimweave.plans.claims import CLAIM_EVENTS_CTE
    if body.startswith(","):
        return f"WITH {CLAIM_EVENTS_CTE}{body}"
    return f"WITH {CLAIM_EVENTS_CTE}\n{body}"


# DuckDB statement of the two-diagnosis rule (history window).
MIN_DISTINCT_DATES_SQL = _events_sql("""
SELECT patient_id, count(DISTINCT event_date) AS dx_dates, min(event_date) AS first_dx_date,
       max(event_date) AS last_dx_date
FROM events WHERE kind = 'DX_SPECIFIC' AND event_date >= DATE '2020-08-01'
GROUP BY patient_id HAVING count(DISTINCT event_date) >= 2
""")

# DuckDB statement of the index date and 365-day diagnosis look-back.
INDEX_LOOKBACK_SQL = _events_sql(""",
tx AS (
  SELECT patient_id, min(event_date) AS idx,
         min(CASE WHEN kind = 'TX_INCUMBENT' THEN event_date END) AS fi,
         min(CASE WHEN kind = 'TX_NEW' THEN event_date END) AS fn
  FROM events WHERE kind LIKE 'TX%' GROUP BY patient_id
)
SELECT tx.patient_id, idx AS index_date,
       CASE WHEN fi = idx AND fn = idx THEN 'BOTH' WHEN fi = idx THEN 'INCUMBENT'
            ELSE 'NEW' END AS index_therapy,
       min(e.event_date) AS first_lookback_dx_date
FROM tx JOIN events e ON e.patient_id = tx.patient_id AND e.kind LIKE 'DX%'
                     AND e.event_date BETWEEN idx - 365 AND idx
GROUP BY tx.patient_id, idx, fi, fn
""")


# DuckDB statement of the 90-day repeat diagnosis rule.
REPEAT_WITHIN_DAYS_SQL = _events_sql("""
SELECT patient_id, arg_min(prev, prev) AS first_date, arg_min(event_date, prev) AS second_date
FROM (SELECT patient_id, event_date,
             lag(event_date) OVER (PARTITION BY patient_id ORDER BY event_date) AS prev
      FROM (SELECT DISTINCT patient_id, event_date FROM events WHERE kind LIKE 'DX%'))
WHERE event_date - prev <= 90
GROUP BY patient_id
""")

# DuckDB statement of evidence segments (age as of 2024).
def _evidence_segments_sql() -> str:
    from claimweave.plans.patient import PATIENT_DEMOGRAPHICS_SQL
    return _events_sql(f""",
demo AS ({PATIENT_DEMOGRAPHICS_SQL}),
c AS (
  SELECT patient_id,
         count(DISTINCT CASE WHEN kind LIKE 'DX%' THEN event_date END) AS dx_dates,
         count(DISTINCT CASE WHEN kind LIKE 'TX%' THEN event_date END) AS tx_dates
  FROM events GROUP BY patient_id
),
s AS (
  SELECT c.*, CASE WHEN d.gender = 'M' AND d.age <= 5 THEN 'MALE_0_5'
                   WHEN d.gender = 'M' AND d.age > 5 THEN 'MALE_6_PLUS'
                   WHEN d.gender = 'F' THEN 'FEMALE' ELSE 'UNKNOWN' END AS segment
  FROM c LEFT JOIN demo d ON d.patient_id = c.patient_id WHERE c.dx_dates >= 1
)
SELECT patient_id, segment, dx_dates, tx_dates,
       (segment = 'MALE_0_5' AND dx_dates >= 2) OR (segment <> 'MALE_0_5' AND dx_dates >= 20)
       OR (dx_dates >= 1 AND tx_dates >= 2) AS qualifies
FROM s
""")


EVIDENCE_SEGMENTS_SQL = _evidence_segments_sql()


def _active_cohort_sql() -> str:
    from claimweave.plans.patient import PATIENT_DEMOGRAPHICS_SQL
    return _events_sql(f""",
demo AS ({PATIENT_DEMOGRAPHICS_SQL}),
pp AS (
  SELECT patient_id,
         count(DISTINCT CASE WHEN kind = 'DX_SPECIFIC' AND event_date >= DATE '2020-08-01'
                             THEN event_date END) AS sd,
         bool_or(kind = 'TX_INCUMBENT') AS inc,
         bool_or(kind LIKE 'TX%' AND event_date >= DATE '2023-08-01') AS rtx,
         max(CASE WHEN kind LIKE 'TX%' THEN event_date END) AS latest_tx_date
  FROM events GROUP BY patient_id
),
txc AS (
  SELECT patient_id, event_date,
         source = 'MEDICAL' AND coalesce(procedure_code = 'J3590', false)
         AND NOT coalesce(ndc11 IN ('72140011201', '72140011205', '81766020101',
                                    '81766020110'), false) AS generic_only
  FROM claims
  WHERE event_date BETWEEN DATE '2019-01-01' AND DATE '2024-02-29' AND (source = 'MEDICAL' OR paid)
    AND (coalesce(ndc11 IN ('72140011201', '72140011205', '81766020101', '81766020110'), false)
         OR coalesce(procedure_code = 'J3285', false)
         OR coalesce(procedure_code = 'J3590' AND event_date >= DATE '2023-06-01', false))
),
dayx AS (SELECT patient_id, event_date, bool_and(generic_only) AS allg FROM txc GROUP BY 1, 2),
lat AS (SELECT patient_id, arg_max(allg, event_date) AS lg FROM dayx GROUP BY 1)
SELECT k.patient_id, k.latest_tx_date FROM pp k
WHERE (k.sd >= 2 OR k.inc) AND k.rtx
  AND NOT EXISTS (SELECT 1 FROM lat JOIN demo d ON d.patient_id = lat.patient_id
                  WHERE lat.patient_id = k.patient_id AND lat.lg AND d.gender = 'F')
""")


# DuckDB statement of the newer cohort rule with the generic-code exclusion.
ACTIVE_COHORT_SQL = _active_cohort_sql()

# DuckDB statement of all claims of diagnosed, untreated patients.
UNTREATED_PATIENTS_SQL = _events_sql("""
SELECT DISTINCT source, claim_id, patient_id, event_date, npi FROM claims
WHERE event_date <= DATE '2024-02-29'
  AND patient_id IN (SELECT patient_id FROM events
                     WHERE kind LIKE 'DX%' AND event_date >= DATE '2020-08-01')
  AND patient_id NOT IN (SELECT patient_id FROM events WHERE kind LIKE 'TX%')
""")


def _composed_sqls():
    from claimweave.plans.patient import PATIENT_DEMOGRAPHICS_SQL
    compare = f"""
WITH o AS ({TIERED_COHORT_SQL}), n AS ({ACTIVE_COHORT_SQL})
SELECT coalesce(o.patient_id, n.patient_id) AS patient_id, o.patient_id IS NOT NULL AS in_old,
       n.patient_id IS NOT NULL AS in_new,
       CASE WHEN o.patient_id IS NOT NULL AND n.patient_id IS NOT NULL THEN 'BOTH'
            WHEN o.patient_id IS NOT NULL THEN 'OLD_ONLY' ELSE 'NEW_ONLY' END AS status
FROM o FULL JOIN n ON o.patient_id = n.patient_id
"""
    enrolled = f"""
WITH i AS ({INDEX_LOOKBACK_SQL}), s AS ({MERGE_INTERVALS_SQL})
SELECT i.patient_id, i.index_date, s.span_start, s.span_end
FROM i JOIN s ON s.patient_id = i.patient_id
WHERE s.span_start <= CAST(i.index_date - INTERVAL 6 MONTH AS DATE)
  AND (s.span_end IS NULL OR s.span_end >= CAST(i.index_date + INTERVAL 6 MONTH AS DATE))
"""
    funnel = _events_sql(f""",
i AS ({INDEX_LOOKBACK_SQL}), d AS ({PATIENT_DEMOGRAPHICS_SQL}), ce AS ({enrolled}),
e1 AS (SELECT DISTINCT patient_id FROM events WHERE kind LIKE 'TX%'),
e2 AS (SELECT * FROM e1 WHERE patient_id IN (SELECT patient_id FROM i)),
e3 AS (SELECT * FROM e2 WHERE patient_id IN (SELECT patient_id FROM d WHERE gender = 'M')),
e4 AS (SELECT * FROM e3 WHERE patient_id IN (SELECT patient_id FROM ce))
SELECT 1 AS step_order, 'EXPOSED' AS step, count(*) AS patients FROM e1
UNION ALL SELECT 2, 'DIAGNOSED', count(*) FROM e2
UNION ALL SELECT 3, 'MALE', count(*) FROM e3
UNION ALL SELECT 4, 'ENROLLED', count(*) FROM e4
""")
    return compare, enrolled, funnel


# DuckDB statements of the cohort comparison, continuous enrollment and funnel.
COHORT_COMPARE_SQL, CONTINUOUS_ENROLLMENT_SQL, COHORT_FUNNEL_SQL = _composed_sqls()


def _study_cohort_sql() -> str:
    from claimweave.plans.patient import PATIENT_DEMOGRAPHICS_SQL
    return _events_sql(f""",
d AS ({PATIENT_DEMOGRAPHICS_SQL}), ce AS ({CONTINUOUS_ENROLLMENT_SQL})
SELECT ce.patient_id, ce.index_date, CAST(year(ce.index_date) - d.birth_year AS INTEGER)
         AS index_age, ce.span_start, ce.span_end
FROM ce JOIN d ON d.patient_id = ce.patient_id AND d.gender = 'M'
WHERE ce.patient_id IN (SELECT patient_id FROM events WHERE kind LIKE 'TX%')
""")


# DuckDB statement of the comorbidity study cohort.
COMORBIDITY_STUDY_COHORT_SQL = _study_cohort_sql()
