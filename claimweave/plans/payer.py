"""Payer analytics: lives, rollups, share and rank by territory and payer.

All four rollup levels (territory x payer, payer, territory, national) come
from one grouping-sets aggregate instead of four unioned passes, and claims
are first reduced to distinct (patient, territory, payer) rows so the
distinct counts run on that much smaller input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimweave.functions.params import StudyParams
from claimweave.functions.text import collapse_spaces
from claimweave.operators.picks import dense_id
from claimweave.plans.claims import TX_KINDS, TX_NEW
from claimweave.plans.patient import insurance_group, latest_plan_claim

# Payer families in matching order (first contained family wins).
PAYER_FAMILIES = (
    "CRESTLINE HEALTH", "NORTHWIND MUTUAL", "BLUEWATER CARE", "SUMMIT SHIELD",
    "GRANITE BENEFIT", "HARBORVIEW HEALTH PLAN", "LAKESHORE ASSURANCE", "PINECONE MEDICAL",
    "REDSTONE HEALTH", "SILVERLEAF CARE", "MEADOWBROOK HEALTH", "IRONWOOD BENEFITS",
    "CLEARPATH MEDICAID", "FEDERAL ELDER PROGRAM", "STATE CHILD HEALTH",
)
# Insurance-group keywords in matching order and their labels.
INSURANCE_KEYWORDS = (("MEDICAID", "Medicaid"), ("MEDICARE", "Medicare"),
                      ("COMMERCIAL", "Commercial"), ("TRICARE", "Military"), ("CASH", "Cash"))
UNKNOWN = "UNKNOWN"

# Rollup levels: name and which keys are rolled up to 'ALL'.
LEVELS = (("TERRITORY_PAYER", False, False), ("PAYER", True, False),
          ("TERRITORY", False, True), ("NATIONAL", True, True))


def _level_sets(extra: list[str]) -> list[list[str]]:
    return [["territory_id", "payer_key"] + extra, ["payer_key"] + extra,
            ["territory_id"] + extra, list(extra)]


def _label_levels(df: DataFrame) -> DataFrame:
    """Turn grouping() flags of territory/payer into a level name and 'ALL' labels."""
    gt, gp = F.col("g_t") == 1, F.col("g_p") == 1
    level = (F.when(gt & gp, "NATIONAL").when(gt, "PAYER").when(gp, "TERRITORY")
             .otherwise("TERRITORY_PAYER"))
    return (df.withColumn("level", level)
            .withColumn("territory_id", F.when(gt, "ALL").otherwise(F.col("territory_id")))
            .withColumn("payer_key", F.when(gp, "ALL").otherwise(F.col("payer_key")))
            .drop("g_t", "g_p"))


def payer_canonicalize(plans: DataFrame, families=PAYER_FAMILIES) -> DataFrame:
    """Parent payer family of each plan and a stable id (1000 + dense rank of the name)."""
    clean = F.upper(collapse_spaces(F.col("payer_name")))
    parent = None
    for fam in families:
        parent = (F.when(clean.contains(fam), F.lit(fam)) if parent is None
                  else parent.when(clean.contains(fam), F.lit(fam)))
    parent = F.when(F.col("payer_name").isNull(), F.lit(UNKNOWN)).otherwise(
        parent.otherwise(clean))
    named = plans.select("plan_id", "payer_name", parent.alias("parent_payer"))
    return dense_id(named, "parent_payer", 1000, "canonical_payer_id").select(
        "plan_id", "payer_name", "parent_payer", "canonical_payer_id")


def claim_territory_payer(claims: DataFrame, plans: DataFrame, territory: DataFrame,
                          p: StudyParams) -> DataFrame:
    """Distinct (patient, territory, payer) of the claims in the history window."""
    slim = (claims.where(F.col("event_date").between(F.lit(p.history_start), F.lit(p.as_of)))
            .select("patient_id", "npi", "plan_id").distinct())
    terr = territory.select("npi", "territory_id")
    payer = plans.select("plan_id", F.col("payer_id").cast("string").alias("pk"))
    j = slim.join(terr, "npi", "left").join(payer, "plan_id", "left")
    return j.select("patient_id",
                    F.coalesce("territory_id", F.lit(UNKNOWN)).alias("territory_id"),
                    F.coalesce("pk", F.lit(UNKNOWN)).alias("payer_key")).distinct()


def total_lives(claims: DataFrame, plans: DataFrame, territory: DataFrame, p: StudyParams,
                approximate: bool = False) -> DataFrame:
    """Distinct patients at the four territory and payer levels.

    With ``approximate`` the counts are HyperLogLog estimates (about 1%
    relative error), for dashboards that refresh often.
    """
    rows = claim_territory_payer(claims, plans, territory, p)
    measure = (F.approx_count_distinct("patient_id", rsd=0.01).cast("double")
               .alias("lives_estimate") if approximate
               else F.count_distinct("patient_id").alias("lives"))
    agg = rows.groupingSets(_level_sets([]), "territory_id", "payer_key").agg(
        measure, F.grouping("territory_id").alias("g_t"), F.grouping("payer_key").alias("g_p"))
    out = _label_levels(agg)
    name = "lives_estimate" if approximate else "lives"
    return out.select("level", "territory_id", "payer_key", name)


def new_patient_flags(study_events: DataFrame, p: StudyParams) -> DataFrame:
    """First treatment dates and whether they fall one or three months before the cutoff."""
    k, d = F.col("kind"), F.col("event_date")
    agg = study_events.where(k.isin(*TX_KINDS)).groupBy("patient_id").agg(
        F.min(d).alias("first_tx_date"), F.min(F.when(k == TX_NEW, d)).alias("first_new_date"))
    m1, m3 = F.add_months(F.lit(p.as_of), -1), F.add_months(F.lit(p.as_of), -3)
    return agg.select(
        "patient_id", "first_tx_date", (F.col("first_tx_date") >= m1).alias("new_1m"),
        (F.col("first_tx_date") >= m3).alias("new_3m"), "first_new_date",
        F.coalesce(F.col("first_new_date") >= m1, F.lit(False)).alias("new_therapy_1m"),
        F.coalesce(F.col("first_new_date") >= m3, F.lit(False)).alias("new_therapy_3m"))


def fill_outcome_rates(pharmacy: DataFrame, p: StudyParams) -> DataFrame:
    """Paid, rejected and reversed fills and denial rate per therapy."""
    ndc = F.trim("ndc11")
    therapy = (F.when(ndc.isin(*p.incumbent_ndcs), "INCUMBENT")
               .when(ndc.isin(*p.new_ndcs), "NEW"))
    fills = (pharmacy.where(F.col("fill_date").between(F.lit(p.study_start), F.lit(p.as_of)))
             .select("pharmacy_event_id", therapy.alias("therapy"),
                     F.upper(F.trim("transaction_result")).alias("outcome"))
             .where(F.col("therapy").isNotNull()).dropDuplicates(["pharmacy_event_id"]))
    agg = fills.groupBy("therapy").agg(
        F.count_if(F.col("outcome") == "PAID").alias("paid"),
        F.count_if(F.col("outcome") == "REJECTED").alias("rejected"),
        F.count_if(F.col("outcome") == "REVERSED").alias("reversed"),
        F.count("*").alias("total"))
    decided = F.col("paid") + F.col("rejected") + F.col("reversed")
    rate = F.when(decided == 0, F.lit(0.0)).otherwise(
        F.round(F.lit(100.0) * F.col("rejected") / decided, 2))
    return agg.select("therapy", "paid", "rejected", "reversed", "total",
                      rate.alias("denial_rate_pct"))


def payer_patient_level(claims: DataFrame, cohort: DataFrame, plans: DataFrame,
                        primary: DataFrame, territory: DataFrame, p: StudyParams) -> DataFrame:
    """One row per cohort patient with latest known plan, payer, group and territory."""
    known = plans.where(F.col("payer_name").isNotNull()).select(
        "plan_id", "payer_id", "insurance_group")
    latest = latest_plan_claim(claims, cohort, known, p).select(
        "patient_id", "plan_id", "payer_id", "insurance_group")
    terr = primary.select("patient_id", "npi").join(
        territory.select("npi", "territory_id"), "npi", "left")
    j = (cohort.select("patient_id").join(latest, "patient_id", "left")
         .join(terr.select("patient_id", "territory_id"), "patient_id", "left"))
    return j.select("patient_id", "plan_id", "payer_id",
                    insurance_group("insurance_group").alias("insurance_group"),
                    F.coalesce("territory_id", F.lit(UNKNOWN)).alias("territory_id"))


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def payer_rollup(patient_level: DataFrame, demographics: DataFrame, primary: DataFrame,
                 claims: DataFrame, p: StudyParams) -> DataFrame:
    """Cohort patient, age, provider and claim measures at the four levels."""
    pts = (patient_level.select(
        "patient_id", "territory_id",
        F.coalesce(F.col("payer_id").cast("string"), F.lit(UNKNOWN)).alias("payer_key"))
        .join(demographics.select("patient_id", "age"), "patient_id", "left")
        .join(primary.select("patient_id", "npi"), "patient_id", "left"))
    measures = pts.groupingSets(_level_sets([]), "territory_id", "payer_key").agg(
        F.count_distinct("patient_id").alias("patients"),
        _count_if(F.col("age") < 18).alias("pediatric_patients"),
        _count_if(F.col("age") >= 18).alias("adult_patients"),
        _count_if(F.col("age").isNull()).alias("unknown_age_patients"),
        F.count_distinct("npi").alias("hcps"),
        F.grouping("territory_id").alias("g_t"), F.grouping("payer_key").alias("g_p"))
    cl = (claims.where(F.col("event_date").between(F.lit(p.history_start), F.lit(p.as_of)))
          .select("patient_id", "source", "claim_id")
          .join(pts.select("patient_id", "territory_id", "payer_key"), "patient_id"))
    claim_counts = cl.groupingSets(_level_sets([]), "territory_id", "payer_key").agg(
        F.count_distinct("source", "claim_id").alias("claims"),
        F.grouping("territory_id").alias("g_t"), F.grouping("payer_key").alias("g_p"))
    keys = ["level", "territory_id", "payer_key"]
    out = _label_levels(measures).join(_label_levels(claim_counts), keys, "left")
    return out.select(*keys, "patients", "pediatric_patients", "adult_patients",
                      "unknown_age_patients", "hcps",
                      F.coalesce("claims", F.lit(0)).cast("bigint").alias("claims"))


def market_share_rank(lives: DataFrame, rollup: DataFrame) -> DataFrame:
    """Share of territory lives and rank by cohort patients, Unknown after all known payers.

    The rank window runs per territory over its payers (a bounded dimension).
    """
    tp = lives.where(F.col("level") == "TERRITORY_PAYER")
    terr = lives.where(F.col("level") == "TERRITORY").select(
        "territory_id", F.col("lives").alias("territory_lives"))
    cohort = rollup.where(F.col("level") == "TERRITORY_PAYER").select(
        "territory_id", "payer_key", F.col("patients").alias("cohort_patients"))
    j = (tp.join(terr, "territory_id", "left")
         .join(cohort, ["territory_id", "payer_key"], "left")
         .withColumn("cohort_patients", F.coalesce("cohort_patients", F.lit(0)).cast("bigint")))
    known = F.col("payer_key") != UNKNOWN
    n_known = F.count_if(known).over(Window.partitionBy("territory_id"))
    ranked = (j.withColumn("k", known).withColumn("r", F.rank().over(
        Window.partitionBy("territory_id", "k").orderBy(F.col("cohort_patients").desc())))
        .withColumn("n_known", n_known))
    return ranked.select(
        "territory_id", "payer_key", "lives",
        F.round(F.lit(100.0) * F.col("lives") / F.col("territory_lives"), 2).alias("share_pct"),
        "cohort_patients",
        F.when(F.col("k"), F.col("r")).otherwise(F.col("n_known") + 1).cast("int")
        .alias("payer_rank"))


def payer_provider_detail(patient_level: DataFrame, primary: DataFrame,
                          providers: DataFrame, claims: DataFrame, events: DataFrame,
                          p: StudyParams) -> DataFrame:
    """The four rollup levels per attributed provider, with patients, claims and last Tx."""
    from claimweave.functions.text import blank_to_null
    pts = (patient_level.select(
        "patient_id", "territory_id",
        F.coalesce(F.col("payer_id").cast("string"), F.lit(UNKNOWN)).alias("payer_key"))
        .join(primary.select("patient_id", F.col("npi").alias("hcp_npi")), "patient_id")
        .join(providers.select(F.col("npi").alias("hcp_npi"),
                               blank_to_null("hco_primary_npi").alias("hco_npi")),
              "hcp_npi", "left"))
    cl = (claims.where(F.col("event_date").between(F.lit(p.history_start), F.lit(p.as_of)))
          .select("patient_id", F.col("npi").alias("hcp_npi"), "source", "claim_id"))
    tx = (events.where(F.col("kind").isin(*TX_KINDS))
          .select("patient_id", F.col("npi").alias("hcp_npi"), "event_date"))
    keyed = ["patient_id", "hcp_npi"]
    facts = (pts.join(cl, keyed, "left")
             .join(tx.groupBy(*keyed).agg(F.max("event_date").alias("last_tx")), keyed, "left"))
    agg = facts.groupingSets(_level_sets(["hcp_npi"]), "territory_id", "payer_key",
                             "hcp_npi").agg(
        F.max("hco_npi").alias("hco_npi"),
        F.count_distinct("patient_id").alias("patient_count"),
        F.count_distinct("source", "claim_id").alias("claims_count"),
        F.max("last_tx").alias("last_treatment_date"),
        F.grouping("territory_id").alias("g_t"), F.grouping("payer_key").alias("g_p"))
    out = _label_levels(agg)
    return out.select(F.col("level").alias("rollup_level"), "territory_id", "payer_key",
                      "hcp_npi", "hco_npi", "patient_count", "claims_count",
                      "last_treatment_date")


def payer_mix(claims: DataFrame, cohort: DataFrame, plans: DataFrame,
              demographics: DataFrame, p: StudyParams) -> DataFrame:
    """Cohort claims and patients by normalised insurance group and age class."""
    g = F.upper(F.trim("insurance_group"))
    group = None
    for kw, label in INSURANCE_KEYWORDS:
        cond = F.coalesce(g.contains(kw), F.lit(False))
        group = F.when(cond, label) if group is None else group.when(cond, label)
    group = group.otherwise("Unknown")
    age = F.col("age")
    age_class = F.when(age.isNull(), "Unknown").when(age < 18, "Pediatric").otherwise("Adult")
    c = (claims.where(F.col("event_date").between(F.lit(p.history_start), F.lit(p.as_of)))
         .join(cohort.select("patient_id"), "patient_id", "left_semi")
         .join(plans.select("plan_id", "insurance_group"), "plan_id")
         .join(demographics.select("patient_id", "age"), "patient_id", "left"))
    return (c.groupBy(group.alias("insurance_group"), age_class.alias("age_class"))
            .agg(F.count_distinct("source", "claim_id").alias("claims"),
                 F.count_distinct("patient_id").alias("patients")))


def payer_360_master(rollup: DataFrame, lives: DataFrame, share: DataFrame,
                     patient_level: DataFrame, new_flags: DataFrame, pharmacy: DataFrame,
                     p: StudyParams) -> DataFrame:
    """The Payer 360 table: rollups with lives, share, rank, new patients and fill outcomes."""
    pts = patient_level.select(
        "patient_id", "territory_id",
        F.coalesce(F.col("payer_id").cast("string"), F.lit(UNKNOWN)).alias("payer_key"))
    ndc = F.trim("ndc11")
    fills = (pharmacy.where(F.col("fill_date").between(F.lit(p.study_start), F.lit(p.as_of))
                            & ndc.isin(*p.therapy_ndcs))
             .select("patient_id", "pharmacy_event_id",
                     F.upper(F.trim("transaction_result")).alias("outcome"))
             .dropDuplicates(["pharmacy_event_id"]))
    facts = (pts.join(new_flags.select("patient_id", "new_1m", "new_3m"), "patient_id", "left")
             .join(fills, "patient_id", "left"))
    extra = facts.groupingSets(_level_sets([]), "territory_id", "payer_key").agg(
        F.count_distinct(F.when(F.col("new_1m"), F.col("patient_id"))).alias("new_patients_1m"),
        F.count_distinct(F.when(F.col("new_3m"), F.col("patient_id"))).alias("new_patients_3m"),
        F.count_distinct(F.when(F.col("outcome") == "PAID", F.col("pharmacy_event_id")))
        .alias("paid_fills"),
        F.count_distinct(F.when(F.col("outcome") == "REJECTED", F.col("pharmacy_event_id")))
        .alias("rejected_fills"),
        F.count_distinct(F.when(F.col("outcome") == "REVERSED", F.col("pharmacy_event_id")))
        .alias("reversed_fills"),
        F.grouping("territory_id").alias("g_t"), F.grouping("payer_key").alias("g_p"))
    keys = ["level", "territory_id", "payer_key"]
    sh = share.select("territory_id", "payer_key", "share_pct", "payer_rank") \
        .withColumn("level", F.lit("TERRITORY_PAYER"))
    return (rollup.join(lives, keys, "left").join(_label_levels(extra), keys, "left")
            .join(sh, keys, "left"))


# DuckDB statement of the fill-outcome report (default dates and drug codes).
FILL_OUTCOME_RATES_SQL = """
WITH fills AS (
  SELECT DISTINCT pharmacy_event_id,
         CASE WHEN trim(ndc11) IN ('72140011201', '72140011205') THEN 'INCUMBENT'
              WHEN trim(ndc11) IN ('81766020101', '81766020110') THEN 'NEW' END AS therapy,
         upper(trim(transaction_result)) AS outcome
  FROM pharmacy_events
  WHERE fill_date BETWEEN DATE '2019-01-01' AND DATE '2024-02-29'
)
SELECT therapy,
       count(*) FILTER (WHERE outcome = 'PAID') AS paid,
       count(*) FILTER (WHERE outcome = 'REJECTED') AS rejected,
       count(*) FILTER (WHERE outcome = 'REVERSED') AS reversed,
       count(*) AS total,
       CASE WHEN count(*) FILTER (WHERE outcome IN ('PAID', 'REJECTED', 'REVERSED')) = 0
            THEN 0.0
            ELSE round(100.0 * count(*) FILTER (WHERE outcome = 'REJECTED')
                       / count(*) FILTER (WHERE outcome IN ('PAID', 'REJECTED', 'REVERSED')),
                       2) END AS denial_rate_pct
FROM fills WHERE therapy IS NOT NULL GROUP BY therapy
"""


def _payer_canonicalize_sql() -> str:
    cases = "\n".join(f"              WHEN clean LIKE '%{f}%' THEN '{f}'" for f in PAYER_FAMILIES)
    return f"""
WITH c AS (
  SELECT plan_id, payer_name,
         upper(trim(regexp_replace(payer_name, '\\s+', ' ', 'g'))) AS clean
  FROM plans
),
p AS (
  SELECT plan_id, payer_name,
         CASE WHEN payer_name IS NULL THEN 'UNKNOWN'
{cases}
              ELSE clean END AS parent_payer
  FROM c
)
SELECT plan_id, payer_name, parent_payer,
       1000 + dense_rank() OVER (ORDER BY parent_payer) AS canonical_payer_id
FROM p
"""


# DuckDB statement of payer-family folding.
PAYER_CANONICALIZE_SQL = _payer_canonicalize_sql()


def _total_lives_sql() -> str:
    from claimweave.plans.claims import CLAIM_EVENTS_CTE
    from claimweave.plans.master import ZIP_TERRITORY_ASSIGN_SQL
    return f"""
WITH {CLAIM_EVENTS_CTE},
terr AS ({ZIP_TERRITORY_ASSIGN_SQL}),
r AS (
  SELECT DISTINCT k.patient_id, coalesce(t.territory_id, 'UNKNOWN') AS territory_id,
         coalesce(CAST(p.payer_id AS VARCHAR), 'UNKNOWN') AS payer_key
  FROM claims k LEFT JOIN terr t ON t.npi = k.npi LEFT JOIN plans p ON p.plan_id = k.plan_id
  WHERE k.event_date BETWEEN DATE '2020-08-01' AND DATE '2024-02-29'
)
SELECT 'TERRITORY_PAYER' AS level, territory_id, payer_key, count(DISTINCT patient_id) AS lives
FROM r GROUP BY territory_id, payer_key
UNION ALL SELECT 'PAYER', 'ALL', payer_key, count(DISTINCT patient_id) FROM r GROUP BY payer_key
UNION ALL SELECT 'TERRITORY', territory_id, 'ALL', count(DISTINCT patient_id) FROM r
GROUP BY territory_id
UNION ALL SELECT 'NATIONAL', 'ALL', 'ALL', count(DISTINCT patient_id) FROM r
"""


# DuckDB statement of lives at the four territory and payer levels.
TOTAL_LIVES_SQL = _total_lives_sql()


def _new_patient_flags_sql() -> str:
    from claimweave.plans.claims import CLAIM_EVENTS_CTE
    return f"""
WITH {CLAIM_EVENTS_CTE}
SELECT patient_id, ft AS first_tx_date, ft >= DATE '2024-01-29' AS new_1m,
       ft >= DATE '2023-11-29' AS new_3m, fn AS first_new_date,
       coalesce(fn >= DATE '2024-01-29', false) AS new_therapy_1m,
       coalesce(fn >= DATE '2023-11-29', false) AS new_therapy_3m
FROM (SELECT patient_id, min(event_date) AS ft,
             min(CASE WHEN kind = 'TX_NEW' THEN event_date END) AS fn
      FROM events WHERE kind LIKE 'TX%' GROUP BY patient_id)
"""


# DuckDB statement of new-patient flags (cutoff 2024-02-29).
NEW_PATIENT_FLAGS_SQL = _new_patient_flags_sql()


def _payer_sqls():
    from claimweave.plans.attribution import _PRIMARY_CTE, _attribution_ctes
    from claimweave.plans.master import ZIP_TERRITORY_ASSIGN_SQL
    from claimweave.plans.patient import PATIENT_DEMOGRAPHICS_SQL
    base = _attribution_ctes() + _PRIMARY_CTE + f""",
terr AS ({ZIP_TERRITORY_ASSIGN_SQL}),
l AS (SELECT * FROM (
        SELECT k.patient_id, k.plan_id, p.payer_id, p.insurance_group,
               row_number() OVER (PARTITION BY k.patient_id ORDER BY k.event_date DESC,
                                  k.npi ASC NULLS LAST, k.claim_id DESC) AS rn
        FROM claims k JOIN cohort c ON c.patient_id = k.patient_id
        JOIN plans p ON p.plan_id = k.plan_id
        WHERE p.payer_name IS NOT NULL AND k.event_date <= DATE '2024-02-29') WHERE rn = 1),
ppl AS (SELECT c.patient_id, l.plan_id, l.payer_id,
               coalesce(CASE WHEN upper(trim(l.insurance_group)) IN ('', '-', 'UNKNOWN') THEN NULL
                             ELSE trim(l.insurance_group) END, 'Unknown') AS insurance_group,
               coalesce(t.territory_id, 'UNKNOWN') AS territory_id
        FROM cohort c LEFT JOIN l ON l.patient_id = c.patient_id
        LEFT JOIN pp ON pp.patient_id = c.patient_id LEFT JOIN terr t ON t.npi = pp.npi)"""
    level = base + "\nSELECT * FROM ppl"
    m = """count(DISTINCT patient_id) AS patients,
           count(*) FILTER (WHERE age < 18) AS pediatric_patients,
           count(*) FILTER (WHERE age >= 18) AS adult_patients,
           count(*) FILTER (WHERE age IS NULL) AS unknown_age_patients,
           count(DISTINCT npi) AS hcps"""
    rollup = base + f""",
d AS ({PATIENT_DEMOGRAPHICS_SQL}),
pts AS (SELECT ppl.patient_id, ppl.territory_id,
               coalesce(CAST(ppl.payer_id AS VARCHAR), 'UNKNOWN') AS payer_key, d.age, pp.npi
        FROM ppl LEFT JOIN d ON d.patient_id = ppl.patient_id
        LEFT JOIN pp ON pp.patient_id = ppl.patient_id),
cl AS (SELECT DISTINCT p.territory_id, p.payer_key, k.source || '#' || k.claim_id AS cid
       FROM claims k JOIN pts p ON p.patient_id = k.patient_id
       WHERE k.event_date BETWEEN DATE '2020-08-01' AND DATE '2024-02-29'),
mm AS (SELECT 'TERRITORY_PAYER' AS level, territory_id, payer_key, {m} FROM pts GROUP BY 2, 3
       UNION ALL SELECT 'PAYER', 'ALL', payer_key, {m} FROM pts GROUP BY 3
       UNION ALL SELECT 'TERRITORY', territory_id, 'ALL', {m} FROM pts GROUP BY 2
       UNION ALL SELECT 'NATIONAL', 'ALL', 'ALL', {m} FROM pts),
cc AS (SELECT 'TERRITORY_PAYER' AS level, territory_id, payer_key, count(DISTINCT cid) AS claims
       FROM cl GROUP BY 2, 3
       UNION ALL SELECT 'PAYER', 'ALL', payer_key, count(DISTINCT cid) FROM cl GROUP BY 3
       UNION ALL SELECT 'TERRITORY', territory_id, 'ALL', count(DISTINCT cid) FROM cl GROUP BY 2
       UNION ALL SELECT 'NATIONAL', 'ALL', 'ALL', count(DISTINCT cid) FROM cl)
SELECT mm.*, coalesce(cc.claims, 0) AS claims
FROM mm LEFT JOIN cc ON cc.level = mm.level AND cc.territory_id = mm.territory_id
                     AND cc.payer_key = mm.payer_key
"""
    share = f"""
WITH lv AS ({TOTAL_LIVES_SQL}), ro AS ({rollup}),
j AS (SELECT tp.territory_id, tp.payer_key, tp.lives, t.lives AS tl,
             coalesce(ro.patients, 0) AS cohort_patients
      FROM lv tp LEFT JOIN lv t ON t.level = 'TERRITORY' AND t.territory_id = tp.territory_id
      LEFT JOIN ro ON ro.level = 'TERRITORY_PAYER' AND ro.territory_id = tp.territory_id
                  AND ro.payer_key = tp.payer_key
      WHERE tp.level = 'TERRITORY_PAYER')
SELECT territory_id, payer_key, lives, round(100.0 * lives / tl, 2) AS share_pct, cohort_patients,
       CAST(CASE WHEN payer_key <> 'UNKNOWN'
                 THEN rank() OVER (PARTITION BY territory_id, payer_key <> 'UNKNOWN'
                                   ORDER BY cohort_patients DESC)
                 ELSE sum(CASE WHEN payer_key <> 'UNKNOWN' THEN 1 ELSE 0 END)
                        OVER (PARTITION BY territory_id) + 1 END AS INTEGER) AS payer_rank
FROM j
"""
    return level, rollup, share


# DuckDB statements of the payer patient level, the rollups and market share.
PAYER_PATIENT_LEVEL_SQL, PAYER_ROLLUP_SQL, MARKET_SHARE_RANK_SQL = _payer_sqls()


def _provider_detail_sql() -> str:
    head = PAYER_PATIENT_LEVEL_SQL[:PAYER_PATIENT_LEVEL_SQL.rindex("SELECT * FROM ppl")]
    b = "CASE WHEN upper(trim({c})) IN ('', '-', 'UNKNOWN') THEN NULL ELSE trim({c}) END"
    agg = """max(hco_npi) AS hco_npi, count(DISTINCT patient_id) AS patient_count,
             count(DISTINCT cid) AS claims_count, max(lt) AS last_treatment_date"""
    return head + f""",
pts AS (SELECT ppl.patient_id, ppl.territory_id,
               coalesce(CAST(ppl.payer_id AS VARCHAR), 'UNKNOWN') AS payer_key,
               pp.npi AS hcp_npi, {b.format(c='p.hco_primary_npi')} AS hco_npi
        FROM ppl JOIN pp ON pp.patient_id = ppl.patient_id
        LEFT JOIN providers p ON p.npi = pp.npi),
cl AS (SELECT patient_id, npi AS hcp_npi, source || '#' || claim_id AS cid FROM claims
       WHERE event_date BETWEEN DATE '2020-08-01' AND DATE '2024-02-29'),
tx AS (SELECT patient_id, npi AS hcp_npi, max(event_date) AS lt FROM events
       WHERE kind LIKE 'TX%' AND event_date >= DATE '2020-08-01' GROUP BY 1, 2),
f AS (SELECT pts.*, cl.cid, tx.lt FROM pts
      LEFT JOIN cl ON cl.patient_id = pts.patient_id AND cl.hcp_npi = pts.hcp_npi
      LEFT JOIN tx ON tx.patient_id = pts.patient_id AND tx.hcp_npi = pts.hcp_npi)
SELECT 'TERRITORY_PAYER' AS rollup_level, territory_id, payer_key, hcp_npi, {agg}
FROM f GROUP BY 2, 3, 4
UNION ALL SELECT 'PAYER', 'ALL', payer_key, hcp_npi, {agg} FROM f GROUP BY 3, 4
UNION ALL SELECT 'TERRITORY', territory_id, 'ALL', hcp_npi, {agg} FROM f GROUP BY 2, 4
UNION ALL SELECT 'NATIONAL', 'ALL', 'ALL', hcp_npi, {agg} FROM f GROUP BY 4
"""


# DuckDB statement of the provider-level payer rollups.
PAYER_PROVIDER_DETAIL_SQL = _provider_detail_sql()
