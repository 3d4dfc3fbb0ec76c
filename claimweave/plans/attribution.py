"""Provider attribution: who treats and diagnoses each patient.

Every report first reduces events to one row per (patient, npi) with a
partial aggregate, so joins to the provider directory and per-patient
picks run on that much smaller grain.  Per-patient picks use a row_number
filtered to the top rows, which Spark turns into a partial group limit
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimweave.functions.params import StudyParams
from claimweave.functions.text import blank_to_null, clean_code, collapse_spaces
from claimweave.operators.picks import first_per_group, top_k_per_group
from claimweave.plans.claims import DX_KINDS, MEDICAL, TX_KINDS

# Primary specialties that never receive attribution (whole-value match).
EXCLUDED_PRIMARY_SPECIALTIES = ("Anesthesiology", "Emergency Medicine", "Radiology",
                                "Pathology", "Urology", "Obstetrics & Gynecology", "Dentist")
# Secondary-specialty words that make a provider eligible anyway (substring match).
ALLOWED_SECONDARY_WORDS = ("Pediatric", "Genetic", "Neurology")

# Specialty groups in priority order: (priority, group, primary substrings,
# primary-or-secondary substrings, secondary-only substrings).
SPECIALTY_RULES = (
    (1, "Geneticist", (), ("Genetic",), ()),
    (2, "Psychiatry & Neurology", ("Psychiatry & Neurology", "Neurological Surgery"), (),
     ("Neurodevelopmental Disabilities",)),
    (3, "Pediatrician", ("Pediatrics",), (), ()),
    (4, "PCP", (), ("Internal Medicine", "Family Medicine"), ()),
    (5, "NPPA", ("Nurse Practitioner", "Physician Assistant"), (), ()),
)
OTHER_GROUP = (6, "Others")

# Place-of-service codes and their site-of-care labels.
PLACE_OF_SERVICE = {
    "02": "Telehealth", "11": "Office", "12": "Home", "19": "Off-campus outpatient hospital",
    "21": "Inpatient hospital", "22": "On-campus outpatient hospital", "23": "Emergency room",
    "49": "Independent clinic", "81": "Independent laboratory",
}


def is_individual(col: str = "provider_type") -> Column:
    return F.upper(F.trim(col)) == "INDIVIDUAL"


def is_organization(col: str = "provider_type") -> Column:
    return F.upper(F.trim(col)) == "ORGANIZATION"


def eligible_providers(providers: DataFrame) -> DataFrame:
    """Individuals eligible for attribution by primary and secondary specialty."""
    prim = F.upper(F.trim("primary_specialty"))
    sec = F.upper(F.trim("secondary_specialty"))
    ok_primary = prim.isNotNull() & ~prim.isin(*[s.upper() for s in EXCLUDED_PRIMARY_SPECIALTIES])
    ok_secondary = F.lit(False)
    for word in ALLOWED_SECONDARY_WORDS:
        ok_secondary = ok_secondary | F.coalesce(sec.contains(word.upper()), F.lit(False))
    keep = is_individual() & (F.coalesce(ok_primary, F.lit(False)) | ok_secondary)
    return providers.where(keep).select("npi", "primary_specialty", "secondary_specialty")


def specialty_priority(providers: DataFrame, rules=SPECIALTY_RULES,
                       other=OTHER_GROUP) -> DataFrame:
    """Specialty group and attribution priority of every provider (first rule wins)."""
    prim = F.upper(F.col("primary_specialty"))
    sec = F.upper(F.col("secondary_specialty"))

    def any_contains(col: Column, words) -> Column:
        cond = F.lit(False)
        for w in words:
            cond = cond | F.coalesce(col.contains(w.upper()), F.lit(False))
        return cond

    group = priority = None
    for prio, name, p_words, ps_words, s_words in rules:
        cond = any_contains(prim, p_words) | any_contains(prim, ps_words) \
            | any_contains(sec, ps_words) | any_contains(sec, s_words)
        group = (F.when(cond, F.lit(name)) if group is None
                 else group.when(cond, F.lit(name)))
        priority = (F.when(cond, F.lit(prio)) if priority is None
                    else priority.when(cond, F.lit(prio)))
    return providers.select("npi", group.otherwise(other[1]).alias("specialty_group"),
                            priority.otherwise(other[0]).alias("priority"))


def provider_visits(events: DataFrame) -> DataFrame:
    """Per (patient, npi): distinct visit dates overall, for Dx and Tx, first and last."""
    d, k = F.col("event_date"), F.col("kind")
    return events.groupBy("patient_id", "npi").agg(
        F.count_distinct(d).alias("visits"),
        F.count_distinct(F.when(k.isin(*DX_KINDS), d)).alias("dx_visits"),
        F.count_distinct(F.when(k.isin(*TX_KINDS), d)).alias("tx_visits"),
        F.min(d).alias("first_visit"),
        F.max(d).alias("last_visit"))


def attributable_visits(events: DataFrame, cohort: DataFrame, providers: DataFrame) -> DataFrame:
    """Visit measures of cohort patients with eligible providers, with priority."""
    visits = provider_visits(events.join(cohort.select("patient_id"), "patient_id", "left_semi")
                             .where(F.col("npi").isNotNull()))
    ranked = (eligible_providers(providers).select("npi")
              .join(specialty_priority(providers), "npi"))
    return visits.join(ranked, "npi")


def primary_provider(events: DataFrame, cohort: DataFrame, providers: DataFrame) -> DataFrame:
    """One primary provider per cohort patient.

    Order: specialty priority, then distinct visit dates (more first), then
    last visit (later first), then lowest npi.
    """
    visits = attributable_visits(events, cohort, providers)
    best = first_per_group(visits, ["patient_id"], [
        F.col("priority").asc(), F.col("visits").desc(), F.col("last_visit").desc(),
        F.col("npi").asc()])
    return best.select("patient_id", "npi", "specialty_group", "priority", "visits",
                       "dx_visits", "tx_visits", "last_visit")


def attribution_strategies(events: DataFrame, cohort: DataFrame,
                           providers: DataFrame) -> DataFrame:
    """First-incidence, most-visits and specialty-then-recency winners side by side."""
    visits = attributable_visits(events, cohort, providers)
    first = first_per_group(visits, ["patient_id"], [F.col("first_visit").asc(),
                                                     F.col("npi").asc()])
    most = first_per_group(visits, ["patient_id"], [
        F.col("visits").desc(), F.col("last_visit").desc(), F.col("npi").asc()])
    spec = first_per_group(visits, ["patient_id"], [
        F.col("priority").asc(), F.col("last_visit").desc(), F.col("visits").desc(),
        F.col("npi").asc()])
    return (first.select("patient_id", F.col("npi").alias("first_npi"))
            .join(most.select("patient_id", F.col("npi").alias("most_visits_npi")), "patient_id")
            .join(spec.select("patient_id", F.col("npi").alias("specialty_npi")), "patient_id"))


def first_last_provider(events: DataFrame, claims: DataFrame, cohort: DataFrame,
                        p: StudyParams) -> DataFrame:
    """Provider and date of first Dx, first Tx, latest claim and latest Tx.

    Events with null npi are ignored; date ties go to the lowest npi.
    """
    pts = cohort.select("patient_id")
    ev = events.where(F.col("npi").isNotNull()).join(pts, "patient_id", "left_semi")
    cl = (claims.where(F.col("npi").isNotNull()
                       & F.col("event_date").between(F.lit(p.history_start), F.lit(p.as_of)))
          .join(pts, "patient_id", "left_semi").select("patient_id", "npi", "event_date"))

    def pick(df: DataFrame, latest: bool, prefix: str) -> DataFrame:
        date_order = F.col("event_date").desc() if latest else F.col("event_date").asc()
        best = first_per_group(df.select("patient_id", "npi", "event_date").distinct(),
                               ["patient_id"], [date_order, F.col("npi").asc()])
        return best.select("patient_id", F.col("npi").alias(f"{prefix}_npi"),
                           F.col("event_date").alias(f"{prefix}_date"))

    dx = ev.where(F.col("kind").isin(*DX_KINDS))
    tx = ev.where(F.col("kind").isin(*TX_KINDS))
    out = pts
    for frame in (pick(dx, False, "first_dx"), pick(tx, False, "first_tx"),
                  pick(cl, True, "latest"), pick(tx, True, "latest_tx")):
        out = out.join(frame, "patient_id", "left")
    return out.select("patient_id", "first_dx_npi", "first_dx_date", "first_tx_npi",
                      "first_tx_date", "latest_npi", "latest_date", "latest_tx_npi",
                      "latest_tx_date")


def recent_treating_provider(study_events: DataFrame) -> DataFrame:
    """Provider on each patient's latest treatment that names one, with visit stats.

    Date ties go to the highest npi; visits count distinct dates of any
    disease or therapy event of the patient with that provider.
    """
    named = study_events.where(F.col("npi").isNotNull())
    latest = first_per_group(
        named.where(F.col("kind").isin(*TX_KINDS)).select("patient_id", "npi", "event_date"),
        ["patient_id"], [F.col("event_date").desc(), F.col("npi").desc()])
    stats = named.groupBy("patient_id", "npi").agg(
        F.count_distinct("event_date").alias("visits"), F.max("event_date").alias("last_visit"))
    return (latest.join(stats, ["patient_id", "npi"])
            .select("patient_id", "npi", F.col("event_date").alias("latest_tx_date"),
                    "visits", "last_visit"))


def _years_back(as_of: dt.date, years: int) -> Column:
    """First day of a look-back of ``years`` ending on ``as_of`` (month-end clamped)."""
    return F.date_add(F.add_months(F.lit(as_of), -12 * years), 1)


def top_providers_wide(claims: DataFrame, cohort: DataFrame, p: StudyParams, k: int = 5,
                       rank_years: int = 3, stats_years: int = 5) -> DataFrame:
    """Each cohort patient's ``k`` most-seen providers in numbered columns.

    Ranked on the ``rank_years`` look-back (distinct dates, then latest date,
    then npi) and reported with distinct dates of the ``stats_years`` window.
    """
    pts = cohort.select("patient_id")
    visits = (claims.where(F.col("npi").isNotNull())
              .join(pts, "patient_id", "left_semi")
              .where(F.col("event_date").between(_years_back(p.as_of, stats_years),
                                                 F.lit(p.as_of)))
              .select("patient_id", "npi", "event_date").distinct())
    rank_start = _years_back(p.as_of, rank_years)
    per_npi = visits.groupBy("patient_id", "npi").agg(
        F.count_distinct(F.when(F.col("event_date") >= rank_start, F.col("event_date")))
        .alias("rank_dates"),
        F.max(F.when(F.col("event_date") >= rank_start, F.col("event_date"))).alias("rank_last"),
        F.count("*").alias("visits"))
    top = top_k_per_group(per_npi.where(F.col("rank_dates") > 0), ["patient_id"], [
        F.col("rank_dates").desc(), F.col("rank_last").desc(), F.col("npi").asc()], k)
    cols = []
    for i in range(1, k + 1):
        cols += [F.max(F.when(F.col("rank") == i, F.col("npi"))).alias(f"npi_{i}"),
                 F.max(F.when(F.col("rank") == i, F.col("visits"))).alias(f"visits_{i}")]
    wide = top.groupBy("patient_id").agg(*cols)
    return pts.join(wide, "patient_id", "left")


def lookback_attribution(claims: DataFrame, cohort: DataFrame, p: StudyParams,
                         max_years: int = 5) -> DataFrame:
    """Most-visits provider per cohort patient for look-backs of 1..max_years years.

    Each claim date is expanded to the windows that contain it (an array,
    not a join), then one aggregate and one top-1 pick per (patient, years).
    """
    days = (claims.where(F.col("npi").isNotNull())
            .join(cohort.select("patient_id"), "patient_id", "left_semi")
            .where(F.col("event_date").between(_years_back(p.as_of, max_years), F.lit(p.as_of)))
            .select("patient_id", "npi", "event_date").distinct())
    expanded = (days.select("patient_id", "npi", "event_date",
                            F.explode(F.sequence(F.lit(1), F.lit(max_years))).alias("years"))
                .where(F.col("event_date")
                       > F.add_months(F.lit(p.as_of), F.col("years") * F.lit(-12))))
    per_npi = expanded.groupBy("patient_id", "years", "npi").agg(
        F.count("*").alias("visits"), F.max("event_date").alias("last_visit"))
    best = first_per_group(per_npi, ["patient_id", "years"], [
        F.col("visits").desc(), F.col("last_visit").desc(), F.col("npi").asc()])
    return best.select("patient_id", F.col("years").cast("int"), "npi", "visits", "last_visit")


def provider_role_counts(first_last: DataFrame, top_wide: DataFrame, claims: DataFrame,
                         cohort: DataFrame, p: StudyParams, k: int = 5) -> DataFrame:
    """Per provider: cohort patients as first-Dx, first-Tx, top-k and any-claim provider."""
    roles = first_last.select("patient_id", F.explode(F.array(
        F.struct(F.lit("FIRST_DX").alias("role"), F.col("first_dx_npi").alias("npi")),
        F.struct(F.lit("FIRST_TX").alias("role"), F.col("first_tx_npi").alias("npi"))))
        .alias("r"))
    roles = roles.select("patient_id", "r.role", "r.npi")
    top = top_wide.select("patient_id", F.explode(F.array(
        *[F.col(f"npi_{i}") for i in range(1, k + 1)])).alias("npi"),
        F.lit("TOP").alias("role"))
    seen = (claims.where(F.col("npi").isNotNull()
                         & F.col("event_date").between(F.lit(p.study_start), F.lit(p.as_of)))
            .join(cohort.select("patient_id"), "patient_id", "left_semi")
            .select("patient_id", "npi", F.lit("ALL").alias("role")))
    long = (roles.unionByName(top.select("patient_id", "role", "npi")).unionByName(seen)
            .where(F.col("npi").isNotNull()).distinct())

    def n(role: str) -> Column:
        return F.count_distinct(F.when(F.col("role") == role, F.col("patient_id")))

    return long.groupBy("npi").agg(
        n("FIRST_DX").alias("first_dx_patients"), n("FIRST_TX").alias("first_tx_patients"),
        n("TOP").alias("top5_patients"), n("ALL").alias("all_patients"))


# Precedence of provider roles, highest first.
ROLE_PRECEDENCE = ("FIRST_TX", "FIRST_DX", "SECOND_TX", "SECOND_DX", "THIRD_TX", "THIRD_DX")


def provider_inclusion_reason(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Each provider's highest role over all cohort patients and how many patients."""
    ev = (events.where(F.col("npi").isNotNull())
          .join(cohort.select("patient_id"), "patient_id", "left_semi")
          .withColumn("grp", F.when(F.col("kind").isin(*TX_KINDS), "TX").otherwise("DX")))
    firsts = ev.groupBy("patient_id", "grp", "npi").agg(F.min("event_date").alias("first_date"))
    top = top_k_per_group(firsts, ["patient_id", "grp"],
                          [F.col("first_date").asc(), F.col("npi").asc()], 3)
    ordinal = F.element_at(F.array(F.lit("FIRST"), F.lit("SECOND"), F.lit("THIRD")),
                           F.col("rank"))
    role = F.concat(ordinal, F.lit("_"), F.col("grp"))
    prec = F.array_position(F.array(*[F.lit(r) for r in ROLE_PRECEDENCE]), role)
    held = top.select("patient_id", "npi", role.alias("reason"), prec.alias("prec"))
    per_role = held.groupBy("npi", "prec", "reason").agg(
        F.count_distinct("patient_id").alias("patients"))
    best = first_per_group(per_role, ["npi"], [F.col("prec").asc()])
    return best.select("npi", "reason", "patients")


def provider_targeting(events: DataFrame, base: DataFrame, p: StudyParams) -> DataFrame:
    """Per provider: treated, diagnosed, first-diagnosed and both patients; referral reach.

    ``base`` also holds claims without a patient id: they show who refers to whom.
    """
    ev = events.where(F.col("npi").isNotNull())
    is_dx = F.col("kind").isin(*DX_KINDS)
    first_dx = (ev.where(is_dx).groupBy("patient_id")
                .agg(F.min("event_date").alias("first_dx_date")))
    per_pair = (ev.join(first_dx, "patient_id", "left").groupBy("npi", "patient_id").agg(
        F.max(F.col("kind").isin(*TX_KINDS)).alias("tx"),
        F.max(is_dx).alias("dx"),
        F.max(is_dx & (F.col("event_date") == F.col("first_dx_date"))).alias("first_dx")))
    counts = per_pair.groupBy("npi").agg(
        F.count_if("tx").alias("tx_patients"), F.count_if("dx").alias("dx_patients"),
        F.count_if("first_dx").alias("first_dx_patients"),
        F.count_if(F.col("tx") & F.col("dx")).alias("dx_and_tx_patients"))
    med = (base.where((F.col("source") == MEDICAL)
                      & F.col("event_date").between(F.lit(p.history_start), F.lit(p.as_of))
                      & F.arrays_overlap("diagnosis_codes",
                                         F.array(*[F.lit(c) for c in p.dx_codes]))))
    referrers = (med.where(F.col("tx_npi").isNotNull() & F.col("referring_npi").isNotNull())
                 .groupBy(F.col("tx_npi").alias("npi"))
                 .agg(F.count_distinct("referring_npi").alias("referrers")))
    referred = (med.where(F.col("referring_npi").isNotNull())
                .groupBy(F.col("referring_npi").alias("npi"))
                .agg(F.count_distinct(blank_to_null("patient_id")).alias("referred_patients")))
    out = counts.join(referrers, "npi", "full").join(referred, "npi", "full")
    cols = ["tx_patients", "dx_patients", "first_dx_patients", "dx_and_tx_patients",
            "referrers", "referred_patients"]
    out = out.select("npi", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in cols])
    return out.where(F.greatest(*[F.col(c) for c in cols]) > 0)


def decode_site(col: Column, unknown: str | None = "Unknown") -> Column:
    """Site-of-care label of a trimmed place-of-service code."""
    code = F.trim(col)
    expr = F.when(code.isNull() | (code == ""), F.lit(unknown))
    for k, v in PLACE_OF_SERVICE.items():
        expr = expr.when(code == k, F.lit(v))
    return expr.otherwise(F.lit("Other"))


def medical_tx_claims(base: DataFrame, p: StudyParams) -> DataFrame:
    """Medical claims in the history window that carry a treatment kind."""
    from claimweave.plans.claims import tag_events
    return (tag_events(base, p, p.history_start, p.as_of)
            .where((F.col("source") == MEDICAL) & F.col("kind").isin(*TX_KINDS))
            .drop("kind", "npi").withColumnRenamed("claim_npi", "npi")
            .dropDuplicates(["claim_id", "patient_id", "event_date", "place_of_service",
                             "billing_npi"]))


def site_of_care_mix(base: DataFrame, providers: DataFrame, p: StudyParams) -> DataFrame:
    """Treated patients and claims by place of service and billing organisation type."""
    tx = medical_tx_claims(base, p)
    hco = providers.select(F.col("npi").alias("billing_npi"),
                           F.col("primary_specialty").alias("hco_type_raw"))
    joined = tx.join(hco, "billing_npi", "left")
    return (joined.groupBy(decode_site(F.col("place_of_service")).alias("site"),
                           F.coalesce("hco_type_raw", F.lit("Unknown")).alias("hco_type"))
            .agg(F.count_distinct("patient_id").alias("patients"),
                 F.count_distinct("claim_id").alias("claims")))


def code_volume(medical: DataFrame, code_map: DataFrame, p: StudyParams) -> DataFrame:
    """Patients and claims per procedure code with the best available description."""
    claims = (medical.where(F.col("service_date").between(F.lit(p.history_start),
                                                          F.lit(p.as_of)))
              .select(clean_code("procedure_code").alias("procedure_code"), "patient_id",
                      "medical_event_id")
              .where(F.col("procedure_code").isNotNull()))
    per_code = claims.groupBy("procedure_code").agg(
        F.count_distinct("patient_id").alias("patients"),
        F.count_distinct("medical_event_id").alias("claims"))
    cpt = (code_map.where(F.upper(F.trim("code_type")) == "CPT")
           .select(F.regexp_replace(F.upper(F.trim("code")), r"\.", "").alias("procedure_code"),
                   "subcategory")
           .groupBy("procedure_code").agg(F.min("subcategory").alias("cpt_desc")))
    desc = F.when(F.col("procedure_code").isin(*p.incumbent_procedures), "Incumbent therapy") \
        .when(F.col("procedure_code").isin(*p.new_generic_procedures),
              "New therapy (generic code)") \
        .otherwise(F.col("cpt_desc"))
    return (per_code.join(cpt, "procedure_code", "left")
            .select("procedure_code", desc.alias("description"), "patients", "claims"))


def attributed_patients(primary: DataFrame, providers: DataFrame) -> DataFrame:
    """Patients of each organisation, by the main organisation of their primary provider."""
    homes = providers.select("npi", blank_to_null("hco_primary_npi").alias("hco_npi"))
    return primary.select("patient_id", "npi").join(homes, "npi").where(F.col("hco_npi").isNotNull()) \
        .groupBy("hco_npi").agg(F.count_distinct("patient_id").alias("attributed_patients"))


def account_patient_counts(base: DataFrame, events_hist: DataFrame, cohort: DataFrame,
                           primary: DataFrame, providers: DataFrame, p: StudyParams) -> DataFrame:
    """Diagnosed, treated and all cohort patients per billing organisation.

    Non-unique counts credit every organisation a patient's claims name;
    attributed counts credit only the organisation of the patient's primary
    provider.
    """
    pts = cohort.select("patient_id")
    med = (base.where((F.col("source") == MEDICAL) & F.col("billing_npi").isNotNull()
                      & F.col("event_date").between(F.lit(p.history_start), F.lit(p.as_of)))
           .join(pts, "patient_id", "left_semi"))
    dx_tok = F.arrays_overlap("diagnosis_codes", F.array(*[F.lit(c) for c in p.dx_codes]))
    from claimweave.plans.claims import tag_events
    tx_ids = (tag_events(med, p, p.history_start, p.as_of)
              .where(F.col("kind").isin(*TX_KINDS)).select("claim_id").distinct()
              .withColumn("is_tx", F.lit(True)))
    claims = med.join(tx_ids, "claim_id", "left")
    contact = claims.groupBy(F.col("billing_npi").alias("hco_npi")).agg(
        F.count_distinct(F.when(dx_tok, F.col("patient_id"))).alias("dx_patients"),
        F.count_distinct(F.when(F.col("is_tx"), F.col("patient_id"))).alias("tx_patients"),
        F.count_distinct("patient_id").alias("all_patients"))
    out = contact.join(attributed_patients(primary, providers), "hco_npi", "full")
    cols = ["dx_patients", "tx_patients", "all_patients", "attributed_patients"]
    out = out.select("hco_npi", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                  for c in cols])
    return out.where(F.greatest(*[F.col(c) for c in cols]) > 0)


# Billing confidence levels, best first, and their initials.
CONFIDENCE_ORDER = ("HIGH", "MEDIUM", "LOW")


def billing_provider_summary(base: DataFrame, cohort: DataFrame, territory: DataFrame,
                             p: StudyParams) -> DataFrame:
    """Per billing provider: cohort patients, 'patient:confidence' list and territory.

    The list is bounded by the cohort size, not by claim volume: claims are
    first reduced to one row per (billing provider, patient).
    """
    med = (base.where((F.col("source") == MEDICAL) & F.col("billing_npi").isNotNull()
                      & F.col("event_date").between(F.lit(p.history_start), F.lit(p.as_of)))
           .join(cohort.select("patient_id"), "patient_id", "left_semi"))
    conf = F.upper(F.trim("billing_npi_confidence"))
    rank = F.coalesce(F.array_position(F.array(*[F.lit(c) for c in CONFIDENCE_ORDER]), conf),
                      F.lit(len(CONFIDENCE_ORDER) + 1))
    per_pair = med.groupBy("billing_npi", "patient_id").agg(F.min(rank).alias("conf_rank"))
    initial = F.element_at(F.array(F.lit("H"), F.lit("M"), F.lit("L"), F.lit("N")),
                           F.col("conf_rank").cast("int"))
    items = per_pair.select("billing_npi", "patient_id",
                            F.concat("patient_id", F.lit(":"), initial).alias("item"))
    summary = items.groupBy("billing_npi").agg(
        F.count_distinct("patient_id").alias("patients"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("patient_id", "item"))),
                                 lambda s: s["item"]), ",").alias("patient_list"))
    terr = territory.select(F.col("npi").alias("billing_npi"), "territory_id")
    return summary.join(terr, "billing_npi", "left").select(
        "billing_npi", "patients", "patient_list", "territory_id")


def provider_display(providers: DataFrame) -> DataFrame:
    """Display name and organisation of each provider."""
    name = F.when(is_individual(),
                  F.concat_ws(", ", collapse_spaces(F.col("last_name")),
                              collapse_spaces(F.col("first_name"))))\
        .otherwise(collapse_spaces(F.col("organization_name")))
    return providers.select("npi", name.alias("provider_name"),
                            F.col("hco_primary_npi").alias("hco_npi"))


def organization_patient_360(cohort: DataFrame, primary: DataFrame, providers: DataFrame, therapy: DataFrame,
                             demographics: DataFrame, orders: DataFrame, child_age: int = 17) -> DataFrame:
    """Cohort patients of each organisation by therapy and age, beside the units it ordered.

    A patient belongs to the main organisation of its primary provider; patients
    without one form the group whose ``hco_npi`` is null.
    """
    homes = providers.select("npi", blank_to_null("hco_primary_npi").alias("hco_npi"))
    people = (cohort.select("patient_id").join(primary.select("patient_id", "npi"), "patient_id", "left")
              .join(homes, "npi", "left").join(therapy.select("patient_id", "current"), "patient_id", "left")
              .join(demographics.select("patient_id", "age"), "patient_id", "left"))
    child = F.coalesce(F.col("age") < child_age, F.lit(False))
    on = lambda name: F.coalesce(F.col("current") == name, F.lit(False))
    counted = people.groupBy("hco_npi").agg(
        F.count("*").alias("patients"), F.count_if(on("NEW")).alias("new_patients"),
        F.count_if(on("INCUMBENT")).alias("incumbent_patients"), F.count_if(child).alias("under_17"),
        F.count_if(child & on("NEW")).alias("new_under_17"), F.count_if(child & on("INCUMBENT")).alias("incumbent_under_17"))
    units = ("units_to_date", "units_ytd", "units_mtd")
    return counted.join(orders.withColumnRenamed("npi", "hco_npi"), "hco_npi", "left").select(
        *counted.columns, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in units],
        F.coalesce("has_ordered", F.lit(False)).alias("has_ordered"))


def patient_provider_long(primary: DataFrame, first_last: DataFrame,
                          providers: DataFrame) -> DataFrame:
    """One row per cohort patient and provider role with display name and organisation."""
    roles = (primary.select("patient_id", F.lit("PRIMARY").alias("role"), "npi")
             .unionByName(first_last.select(
                 "patient_id", F.explode(F.array(
                     F.struct(F.lit("FIRST_DX").alias("role"), F.col("first_dx_npi").alias("npi")),
                     F.struct(F.lit("FIRST_TX").alias("role"),
                              F.col("first_tx_npi").alias("npi")),
                     F.struct(F.lit("LATEST_TX").alias("role"),
                              F.col("latest_tx_npi").alias("npi")))).alias("r"))
                 .select("patient_id", "r.role", "r.npi"))
             .where(F.col("npi").isNotNull()))
    return roles.join(provider_display(providers), "npi", "left").select(
        "patient_id", "role", "npi", "provider_name", "hco_npi")


def provider_account_360(cohort: DataFrame, primary: DataFrame, therapy: DataFrame,
                         demographics: DataFrame) -> DataFrame:
    """Cohort patients per primary provider by therapy and age band, zero-filled.

    Patients without a primary provider form one unattributed (null npi) row.
    """
    pts = (cohort.select("patient_id")
           .join(primary.select("patient_id", "npi"), "patient_id", "left")
           .join(therapy.select("patient_id", "current"), "patient_id", "left")
           .join(demographics.select("patient_id", "age_band"), "patient_id", "left"))
    band = F.coalesce("age_band", F.lit("Unknown"))

    def n(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")

    return pts.groupBy("npi").agg(
        F.count("*").alias("patients"),
        n(F.col("current") == "NEW").alias("new_patients"),
        n(F.col("current") == "INCUMBENT").alias("incumbent_patients"),
        n(F.col("current") == "OTHER").alias("other_patients"),
        n(band == "<5").alias("age_lt5"), n(band == "5-10").alias("age_5_10"),
        n(band == "11-16").alias("age_11_16"), n(band == "17+").alias("age_17_plus"),
        n(band == "Unknown").alias("age_unknown"))


# DuckDB statement of primary-provider attribution (default dates, codes and
# specialty rules), used by tests as an independent check.
def _attribution_ctes() -> str:
    from claimweave.plans.claims import CLAIM_EVENTS_CTE
    from claimweave.plans.cohort import TIERED_COHORT_CTE
    excluded = ", ".join(f"'{s.upper()}'" for s in EXCLUDED_PRIMARY_SPECIALTIES)
    return f"""
WITH {CLAIM_EVENTS_CTE},{TIERED_COHORT_CTE},
spec AS (
  SELECT npi, upper(primary_specialty) AS p, upper(secondary_specialty) AS s,
         upper(trim(provider_type)) AS t,
         upper(trim(primary_specialty)) AS pt, upper(trim(secondary_specialty)) AS st
  FROM providers
),
ranked AS (
  SELECT npi,
    CASE WHEN p LIKE '%GENETIC%' OR s LIKE '%GENETIC%' THEN 1
         WHEN p LIKE '%PSYCHIATRY & NEUROLOGY%' OR p LIKE '%NEUROLOGICAL SURGERY%'
              OR s LIKE '%NEURODEVELOPMENTAL DISABILITIES%' THEN 2
         WHEN p LIKE '%PEDIATRICS%' THEN 3
         WHEN p LIKE '%INTERNAL MEDICINE%' OR p LIKE '%FAMILY MEDICINE%'
              OR s LIKE '%INTERNAL MEDICINE%' OR s LIKE '%FAMILY MEDICINE%' THEN 4
         WHEN p LIKE '%NURSE PRACTITIONER%' OR p LIKE '%PHYSICIAN ASSISTANT%' THEN 5
         ELSE 6 END AS priority
  FROM spec
  WHERE t = 'INDIVIDUAL'
    AND ((pt IS NOT NULL AND pt NOT IN ({excluded}))
         OR coalesce(st LIKE '%PEDIATRIC%' OR st LIKE '%GENETIC%' OR st LIKE '%NEUROLOGY%',
                     false))
),
visits AS (
  SELECT e.patient_id, e.npi, count(DISTINCT e.event_date) AS visits,
         count(DISTINCT CASE WHEN kind LIKE 'DX%' THEN event_date END) AS dx_visits,
         count(DISTINCT CASE WHEN kind LIKE 'TX%' THEN event_date END) AS tx_visits,
         min(event_date) AS first_visit, max(event_date) AS last_visit
  FROM events e JOIN cohort c ON c.patient_id = e.patient_id
  WHERE e.event_date >= DATE '2020-08-01' AND e.npi IS NOT NULL
  GROUP BY e.patient_id, e.npi
),
vr AS (SELECT v.*, r.priority FROM visits v JOIN ranked r ON r.npi = v.npi)"""


def _primary_provider_sql() -> str:
    return _attribution_ctes() + """
SELECT patient_id, npi,
       CASE priority WHEN 1 THEN 'Geneticist' WHEN 2 THEN 'Psychiatry & Neurology'
                     WHEN 3 THEN 'Pediatrician' WHEN 4 THEN 'PCP' WHEN 5 THEN 'NPPA'
                     ELSE 'Others' END AS specialty_group,
       priority, visits, dx_visits, tx_visits, last_visit
FROM (SELECT vr.*, row_number() OVER (PARTITION BY patient_id
                                      ORDER BY priority, visits DESC, last_visit DESC,
                                               npi) AS rn
      FROM vr)
WHERE rn = 1
"""


def _attribution_strategies_sql() -> str:
    def pick(order: str, out: str) -> str:
        return (f"(SELECT patient_id, npi AS {out} FROM (SELECT patient_id, npi, row_number() "
                f"OVER (PARTITION BY patient_id ORDER BY {order}) AS rn FROM vr) WHERE rn = 1)")
    return _attribution_ctes() + f"""
SELECT a.patient_id, a.first_npi, b.most_visits_npi, c.specialty_npi
FROM {pick("first_visit, npi", "first_npi")} a
JOIN {pick("visits DESC, last_visit DESC, npi", "most_visits_npi")} b
  ON b.patient_id = a.patient_id
JOIN {pick("priority, last_visit DESC, visits DESC, npi", "specialty_npi")} c
  ON c.patient_id = a.patient_id
"""


ATTRIBUTION_STRATEGIES_SQL = _attribution_strategies_sql()
PRIMARY_PROVIDER_SQL = _primary_provider_sql()


def _first_last_provider_sql() -> str:
    from claimweave.plans.claims import CLAIM_EVENTS_CTE
    from claimweave.plans.cohort import TIERED_COHORT_CTE
    roles = (("first_dx", "ev WHERE kind LIKE 'DX%'", "event_date, npi"),
             ("first_tx", "ev WHERE kind LIKE 'TX%'", "event_date, npi"),
             ("latest", "cl", "event_date DESC, npi"),
             ("latest_tx", "ev WHERE kind LIKE 'TX%'", "event_date DESC, npi"))
    picks = "\n  UNION ALL\n".join(
        f"  SELECT '{r}' AS role, patient_id, npi, event_date, row_number() OVER "
        f"(PARTITION BY patient_id ORDER BY {o}) AS rn FROM {src}" for r, src, o in roles)
    cols = ",\n       ".join(
        f"max(CASE WHEN role = '{r}' THEN npi END) AS {r}_npi, "
        f"max(CASE WHEN role = '{r}' THEN event_date END) AS {r}_date" for r, _, _ in roles)
    return f"""
WITH {CLAIM_EVENTS_CTE},{TIERED_COHORT_CTE},
ev AS (SELECT DISTINCT e.patient_id, e.npi, e.event_date, e.kind FROM events e
       JOIN cohort c ON c.patient_id = e.patient_id
       WHERE e.npi IS NOT NULL AND e.event_date >= DATE '2020-08-01'),
cl AS (SELECT DISTINCT k.patient_id, k.npi, k.event_date FROM claims k
       JOIN cohort c ON c.patient_id = k.patient_id
       WHERE k.npi IS NOT NULL AND k.event_date BETWEEN DATE '2020-08-01' AND DATE '2024-02-29'),
picks AS (
{picks}
)
SELECT c.patient_id,
       {cols}
FROM cohort c LEFT JOIN (SELECT * FROM picks WHERE rn = 1) p ON p.patient_id = c.patient_id
GROUP BY c.patient_id
"""


# DuckDB statement of the first and latest providers of cohort patients.
FIRST_LAST_PROVIDER_SQL = _first_last_provider_sql()


def _cohort_sql(body: str) -> str:
    from claimweave.plans.claims import CLAIM_EVENTS_CTE
    from claimweave.plans.cohort import TIERED_COHORT_CTE
    return f"WITH {CLAIM_EVENTS_CTE},{TIERED_COHORT_CTE},{body}"


# DuckDB statement of the latest treating provider with visit statistics.
RECENT_TREATING_PROVIDER_SQL = _cohort_sql("""
n AS (SELECT * FROM events WHERE npi IS NOT NULL),
l AS (SELECT * FROM (SELECT patient_id, npi, event_date,
                            row_number() OVER (PARTITION BY patient_id
                                               ORDER BY event_date DESC, npi DESC) AS rn
                     FROM n WHERE kind LIKE 'TX%') WHERE rn = 1),
s AS (SELECT patient_id, npi, count(DISTINCT event_date) AS visits, max(event_date) AS last_visit
      FROM n GROUP BY 1, 2)
SELECT l.patient_id, l.npi, l.event_date AS latest_tx_date, s.visits, s.last_visit
FROM l JOIN s ON s.patient_id = l.patient_id AND s.npi = l.npi
""")


def _top_providers_sql() -> str:
    cols = ",\n       ".join(f"max(CASE WHEN rn = {i} THEN npi END) AS npi_{i}, "
                              f"max(CASE WHEN rn = {i} THEN visits END) AS visits_{i}"
                              for i in range(1, 6))
    return _cohort_sql(f"""
v AS (SELECT DISTINCT k.patient_id, k.npi, k.event_date FROM claims k
      JOIN cohort c ON c.patient_id = k.patient_id
      WHERE k.npi IS NOT NULL AND k.event_date BETWEEN DATE '2019-03-01' AND DATE '2024-02-29'),
p AS (SELECT patient_id, npi, count(*) FILTER (WHERE event_date >= DATE '2021-03-01') AS rd,
             max(event_date) FILTER (WHERE event_date >= DATE '2021-03-01') AS rl,
             count(*) AS visits FROM v GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY rd DESC, rl DESC, npi) AS rn
      FROM p WHERE rd > 0)
SELECT c.patient_id,
       {cols}
FROM cohort c LEFT JOIN r ON r.patient_id = c.patient_id AND r.rn <= 5
GROUP BY c.patient_id
""")


# DuckDB statement of the five most-seen providers per cohort patient.
TOP_PROVIDERS_WIDE_SQL = _top_providers_sql()

# DuckDB statement of most-visits attribution over 1..5-year look-backs.
LOOKBACK_ATTRIBUTION_SQL = _cohort_sql("""
d AS (SELECT DISTINCT k.patient_id, k.npi, k.event_date FROM claims k
      JOIN cohort c ON c.patient_id = k.patient_id
      WHERE k.npi IS NOT NULL AND k.event_date <= DATE '2024-02-29'),
w AS (SELECT years, CAST(DATE '2024-02-29' - to_months(12 * years) AS DATE) + 1 AS start
      FROM range(1, 6) t(years)),
p AS (SELECT d.patient_id, w.years, d.npi, count(*) AS visits, max(d.event_date) AS last_visit
      FROM d JOIN w ON d.event_date >= w.start GROUP BY 1, 2, 3)
SELECT patient_id, CAST(years AS INTEGER) AS years, npi, visits, last_visit FROM (
  SELECT *, row_number() OVER (PARTITION BY patient_id, years
                               ORDER BY visits DESC, last_visit DESC, npi) AS rn FROM p)
WHERE rn = 1
""")

# DuckDB statement of each provider's highest role over cohort patients.
PROVIDER_INCLUSION_REASON_SQL = _cohort_sql("""
ev AS (SELECT e.* FROM events e JOIN cohort c ON c.patient_id = e.patient_id
       WHERE e.npi IS NOT NULL AND e.event_date >= DATE '2020-08-01'),
f AS (SELECT patient_id, CASE WHEN kind LIKE 'TX%' THEN 'TX' ELSE 'DX' END AS grp, npi,
             min(event_date) AS fd FROM ev GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY patient_id, grp ORDER BY fd, npi) AS rn FROM f),
h AS (SELECT patient_id, npi,
             CASE rn WHEN 1 THEN 'FIRST' WHEN 2 THEN 'SECOND' ELSE 'THIRD' END || '_' || grp
               AS reason FROM r WHERE rn <= 3),
p AS (SELECT *, CASE reason WHEN 'FIRST_TX' THEN 1 WHEN 'FIRST_DX' THEN 2
                            WHEN 'SECOND_TX' THEN 3 WHEN 'SECOND_DX' THEN 4
                            WHEN 'THIRD_TX' THEN 5 ELSE 6 END AS prec FROM h),
b AS (SELECT npi, min(prec) AS mp FROM p GROUP BY npi)
SELECT p.npi, p.reason, count(DISTINCT p.patient_id) AS patients
FROM p JOIN b ON b.npi = p.npi AND p.prec = b.mp GROUP BY p.npi, p.reason
""")


def _site_mix_sql() -> str:
    b = "CASE WHEN upper(trim({c})) IN ('', '-', 'UNKNOWN') THEN NULL ELSE trim({c}) END"
    sites = "\n".join(f"       WHEN '{k}' THEN '{v}'" for k, v in PLACE_OF_SERVICE.items())
    return f"""
WITH t AS (
  SELECT medical_event_id, patient_id, trim(place_of_service) AS pos,
         {b.format(c='billing_npi')} AS bn
  FROM medical_events
  WHERE {b.format(c='patient_id')} IS NOT NULL
    AND service_date BETWEEN DATE '2020-08-01' AND DATE '2024-02-29'
    AND (coalesce(upper({b.format(c='ndc11')}) IN ('72140011201', '72140011205',
                                                   '81766020101', '81766020110'), false)
         OR coalesce(upper({b.format(c='procedure_code')}) = 'J3285', false)
         OR coalesce(upper({b.format(c='procedure_code')}) = 'J3590'
                     AND service_date >= DATE '2023-06-01', false))
)
SELECT CASE WHEN pos IS NULL OR pos = '' THEN 'Unknown'
            ELSE (CASE pos
{sites}
                  ELSE 'Other' END) END AS site,
       coalesce(p.primary_specialty, 'Unknown') AS hco_type,
       count(DISTINCT t.patient_id) AS patients, count(DISTINCT t.medical_event_id) AS claims
FROM t LEFT JOIN providers p ON p.npi = t.bn GROUP BY 1, 2
"""


# DuckDB statement of treated patients by site of care and organisation type.
SITE_OF_CARE_MIX_SQL = _site_mix_sql()

# DuckDB statement of patients and claims per procedure code.
CODE_VOLUME_SQL = """
WITH c AS (
  SELECT upper(CASE WHEN upper(trim(procedure_code)) IN ('', '-', 'UNKNOWN') THEN NULL
                    ELSE trim(procedure_code) END) AS pc, patient_id, medical_event_id
  FROM medical_events WHERE service_date BETWEEN DATE '2020-08-01' AND DATE '2024-02-29'
),
cpt AS (SELECT replace(upper(trim(code)), '.', '') AS pc, min(subcategory) AS d FROM code_map
        WHERE upper(trim(code_type)) = 'CPT' GROUP BY 1)
SELECT c.pc AS procedure_code,
       CASE WHEN c.pc = 'J3285' THEN 'Incumbent therapy'
            WHEN c.pc = 'J3590' THEN 'New therapy (generic code)' ELSE min(cpt.d) END
         AS description,
       count(DISTINCT c.patient_id) AS patients, count(DISTINCT c.medical_event_id) AS claims
FROM c LEFT JOIN cpt ON cpt.pc = c.pc WHERE c.pc IS NOT NULL GROUP BY c.pc
"""


def _provider_targeting_sql() -> str:
    from claimweave.plans.claims import CLAIM_EVENTS_CTE
    b = "CASE WHEN upper(trim({c})) IN ('', '-', 'UNKNOWN') THEN NULL ELSE trim({c}) END"
    cols = ["tx_patients", "dx_patients", "first_dx_patients", "dx_and_tx_patients",
            "referrers", "referred_patients"]
    return f"""
WITH {CLAIM_EVENTS_CTE},
ev AS (SELECT * FROM events WHERE npi IS NOT NULL AND event_date >= DATE '2020-08-01'),
fd AS (SELECT patient_id, min(event_date) AS f FROM ev WHERE kind LIKE 'DX%' GROUP BY 1),
pp AS (SELECT ev.npi, ev.patient_id, bool_or(kind LIKE 'TX%') AS tx, bool_or(kind LIKE 'DX%') AS dx,
              bool_or(kind LIKE 'DX%' AND ev.event_date = fd.f) AS fdx
       FROM ev LEFT JOIN fd ON fd.patient_id = ev.patient_id GROUP BY 1, 2),
c AS (SELECT npi, count(*) FILTER (WHERE tx) AS tx_patients,
             count(*) FILTER (WHERE dx) AS dx_patients,
             count(*) FILTER (WHERE fdx) AS first_dx_patients,
             count(*) FILTER (WHERE tx AND dx) AS dx_and_tx_patients FROM pp GROUP BY 1),
med AS (SELECT {b.format(c='patient_id')} AS patient_id, {b.format(c='rendering_npi')} AS rnd, {b.format(c='referring_npi')} AS ref
        FROM medical_events
        WHERE service_date BETWEEN DATE '2020-08-01' AND DATE '2024-02-29'
          AND list_has_any(list_transform(string_split(coalesce(diagnosis_codes, ''), '|'),
                                          lambda x: replace(upper(trim(x)), '.', '')),
                           ['E7521', 'E7522', 'E7529'])),
r1 AS (SELECT rnd AS npi, count(DISTINCT ref) AS referrers FROM med
       WHERE rnd IS NOT NULL AND ref IS NOT NULL GROUP BY 1),
r2 AS (SELECT ref AS npi, count(DISTINCT patient_id) AS referred_patients FROM med
       WHERE ref IS NOT NULL GROUP BY 1),
u AS (SELECT npi FROM c UNION SELECT npi FROM r1 UNION SELECT npi FROM r2),
o AS (SELECT u.npi, {", ".join(f"coalesce({x}, 0) AS {x}" for x in cols)}
      FROM u LEFT JOIN c ON c.npi = u.npi LEFT JOIN r1 ON r1.npi = u.npi
      LEFT JOIN r2 ON r2.npi = u.npi)
SELECT * FROM o WHERE greatest({", ".join(cols)}) > 0
"""


# DuckDB statement of per-provider targeting metrics.
PROVIDER_TARGETING_SQL = _provider_targeting_sql()


_PRIMARY_CTE = """,
pp AS (SELECT * FROM (SELECT vr.*, row_number() OVER (PARTITION BY patient_id
                      ORDER BY priority, visits DESC, last_visit DESC, npi) AS rn FROM vr)
       WHERE rn = 1)"""
_B = "CASE WHEN upper(trim({c})) IN ('', '-', 'UNKNOWN') THEN NULL ELSE trim({c}) END"


def _provider_sqls():
    from claimweave.plans.master import ZIP_TERRITORY_ASSIGN_SQL
    from claimweave.plans.patient import CURRENT_THERAPY_SQL, PATIENT_DEMOGRAPHICS_SQL
    base = _attribution_ctes() + _PRIMARY_CTE
    roles = base + f""",
fl AS ({FIRST_LAST_PROVIDER_SQL}), tw AS ({TOP_PROVIDERS_WIDE_SQL}),
lng AS (SELECT patient_id, 'FIRST_DX' AS role, first_dx_npi AS npi FROM fl
        UNION ALL SELECT patient_id, 'FIRST_TX', first_tx_npi FROM fl
        UNION ALL SELECT patient_id, 'TOP', unnest([npi_1, npi_2, npi_3, npi_4, npi_5]) FROM tw
        UNION ALL SELECT k.patient_id, 'ALL', k.npi FROM claims k
                  JOIN cohort c ON c.patient_id = k.patient_id
                  WHERE k.npi IS NOT NULL
                    AND k.event_date BETWEEN DATE '2019-01-01' AND DATE '2024-02-29'),
l2 AS (SELECT DISTINCT * FROM lng WHERE npi IS NOT NULL)
SELECT npi, count(DISTINCT patient_id) FILTER (WHERE role = 'FIRST_DX') AS first_dx_patients,
       count(DISTINCT patient_id) FILTER (WHERE role = 'FIRST_TX') AS first_tx_patients,
       count(DISTINCT patient_id) FILTER (WHERE role = 'TOP') AS top5_patients,
       count(DISTINCT patient_id) FILTER (WHERE role = 'ALL') AS all_patients
FROM l2 GROUP BY npi
"""
    coll = "trim(regexp_replace({c}, '\\s+', ' ', 'g'))"
    long = base + f""",
fl AS ({FIRST_LAST_PROVIDER_SQL}),
r AS (SELECT patient_id, 'PRIMARY' AS role, npi FROM pp
      UNION ALL SELECT patient_id, 'FIRST_DX', first_dx_npi FROM fl
      UNION ALL SELECT patient_id, 'FIRST_TX', first_tx_npi FROM fl
      UNION ALL SELECT patient_id, 'LATEST_TX', latest_tx_npi FROM fl)
SELECT r.patient_id, r.role, r.npi,
       CASE WHEN p.npi IS NULL THEN NULL
            WHEN upper(trim(p.provider_type)) = 'INDIVIDUAL'
              THEN concat_ws(', ', {coll.format(c='p.last_name')}, {coll.format(c='p.first_name')})
            ELSE {coll.format(c='p.organization_name')} END AS provider_name,
       p.hco_primary_npi AS hco_npi
FROM r LEFT JOIN providers p ON p.npi = r.npi WHERE r.npi IS NOT NULL
"""
    bands = (("<5", "age_lt5"), ("5-10", "age_5_10"), ("11-16", "age_11_16"),
             ("17+", "age_17_plus"), ("Unknown", "age_unknown"))
    account = base + f""",
th AS ({CURRENT_THERAPY_SQL}), d AS ({PATIENT_DEMOGRAPHICS_SQL}),
x AS (SELECT c.patient_id, pp.npi, th.current, coalesce(d.age_band, 'Unknown') AS band
      FROM cohort c LEFT JOIN pp ON pp.patient_id = c.patient_id
      LEFT JOIN th ON th.patient_id = c.patient_id LEFT JOIN d ON d.patient_id = c.patient_id)
SELECT npi, count(*) AS patients, count(*) FILTER (WHERE current = 'NEW') AS new_patients,
       count(*) FILTER (WHERE current = 'INCUMBENT') AS incumbent_patients,
       count(*) FILTER (WHERE current = 'OTHER') AS other_patients,
       {", ".join(f"count(*) FILTER (WHERE band = '{b}') AS {n}" for b, n in bands)}
FROM x GROUP BY npi
"""
    med = f"""
med AS (
  SELECT medical_event_id, patient_id, {_B.format(c='billing_npi')} AS bn,
         upper(trim(billing_npi_confidence)) AS conf,
         list_has_any(list_transform(string_split(coalesce(diagnosis_codes, ''), '|'),
                                     lambda x: replace(upper(trim(x)), '.', '')),
                      ['E7521', 'E7522', 'E7529']) AS dx,
         (coalesce(upper({_B.format(c='ndc11')}) IN ('72140011201', '72140011205',
                                                     '81766020101', '81766020110'), false)
          OR coalesce(upper({_B.format(c='procedure_code')}) = 'J3285', false)
          OR coalesce(upper({_B.format(c='procedure_code')}) = 'J3590'
                      AND service_date >= DATE '2023-06-01', false)) AS tx
  FROM medical_events
  WHERE {_B.format(c='patient_id')} IS NOT NULL AND {_B.format(c='billing_npi')} IS NOT NULL
    AND service_date BETWEEN DATE '2020-08-01' AND DATE '2024-02-29'
    AND patient_id IN (SELECT patient_id FROM cohort))"""
    cols = ["dx_patients", "tx_patients", "all_patients", "attributed_patients"]
    counts = base + f""",{med},
contact AS (SELECT bn AS hco_npi,
                   count(DISTINCT patient_id) FILTER (WHERE dx) AS dx_patients,
                   count(DISTINCT patient_id) FILTER (WHERE tx) AS tx_patients,
                   count(DISTINCT patient_id) AS all_patients FROM med GROUP BY 1),
attr AS (SELECT {_B.format(c='p.hco_primary_npi')} AS hco_npi,
                count(DISTINCT pp.patient_id) AS attributed_patients
         FROM pp JOIN providers p ON p.npi = pp.npi
         WHERE {_B.format(c='p.hco_primary_npi')} IS NOT NULL GROUP BY 1),
o AS (SELECT coalesce(c.hco_npi, a.hco_npi) AS hco_npi,
             {", ".join(f"coalesce({x}, 0) AS {x}" for x in cols)}
      FROM contact c FULL JOIN attr a ON a.hco_npi = c.hco_npi)
SELECT * FROM o WHERE greatest({", ".join(cols)}) > 0
"""
    billing = base + f""",{med},
terr AS ({ZIP_TERRITORY_ASSIGN_SQL}),
pr AS (SELECT bn, patient_id, min(CASE conf WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2
                                            WHEN 'LOW' THEN 3 ELSE 4 END) AS r
       FROM med GROUP BY 1, 2),
it AS (SELECT bn, patient_id,
              patient_id || ':' || CASE r WHEN 1 THEN 'H' WHEN 2 THEN 'M' WHEN 3 THEN 'L'
                                          ELSE 'N' END AS item FROM pr)
SELECT bn AS billing_npi, count(DISTINCT patient_id) AS patients,
       string_agg(item, ',' ORDER BY patient_id) AS patient_list, any_value(t.territory_id)
         AS territory_id
FROM it LEFT JOIN terr t ON t.npi = it.bn GROUP BY bn
"""
    return roles, long, account, counts, billing


# DuckDB statements of provider role counts, long provider roles, provider
# account counts, organisation patient counts and the billing summary.
(PROVIDER_ROLE_COUNTS_SQL, PATIENT_PROVIDER_LONG_SQL, PROVIDER_ACCOUNT_360_SQL,
 ACCOUNT_PATIENT_COUNTS_SQL, BILLING_PROVIDER_SUMMARY_SQL) = _provider_sqls()
