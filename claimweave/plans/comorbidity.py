"""Comorbidity analytics over the code map's buckets and subcategories.

Claims are matched to the code map with equi-joins on the code (the code
map is a fixed code set, small enough for Spark's own size-checked
broadcast).  Per-patient sets of conditions are bounded by the number of
subcategories in the code map, never by claim volume, which is what makes
the condition matrix, co-occurrence and combination reports safe to build
per patient.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimweave.functions.params import StudyParams
from claimweave.plans.claims import DX_KINDS
from claimweave.plans.patient import normalized_code_map
from claimweave.session import shared_dir


def code_set_match(base: DataFrame, code_map: DataFrame, p: StudyParams) -> DataFrame:
    """Distinct (patient, date, bucket, subcategory, code) matches in the study period.

    Diagnosis tokens match ICD10 codes and procedure codes match CPT codes,
    both by equality after upper-casing and removing dots.
    """
    cm = normalized_code_map(code_map)
    claims = base.where(F.col("event_date").between(F.lit(p.study_start), F.lit(p.as_of)))
    dx = (claims.select("patient_id", "event_date", F.explode("diagnosis_codes").alias("code"))
          .join(cm.where(F.col("code_type") == "ICD10").drop("code_type"), "code"))
    proc = (claims.where(F.col("procedure_code").isNotNull())
            .select("patient_id", "event_date",
                    F.regexp_replace("procedure_code", r"\.", "").alias("code"))
            .join(cm.where(F.col("code_type") == "CPT").drop("code_type"), "code"))
    return (dx.unionByName(proc)
            .select("patient_id", "event_date", "bucket", "subcategory", "code").distinct())


def diagnosed_patients(study_events: DataFrame) -> DataFrame:
    """Patients with any disease diagnosis event in the study period."""
    return study_events.where(F.col("kind").isin(*DX_KINDS)).select("patient_id").distinct()


def comorbidity_profile(matches: DataFrame) -> DataFrame:
    """Per patient: sorted condition and category lists and their counts."""
    agg = matches.groupBy("patient_id").agg(
        F.array_sort(F.collect_set("subcategory")).alias("c"),
        F.array_sort(F.collect_set("bucket")).alias("b"))
    return agg.select("patient_id", F.array_join("c", ", ").alias("conditions"),
                      F.size("c").cast("int").alias("condition_count"),
                      F.array_join("b", ", ").alias("categories"),
                      F.size("b").cast("int").alias("category_count"))


def _pct(num: Column, den: Column) -> Column:
    return F.round(F.lit(100.0) * num / den, 2)


def prevalence_by_band(matches: DataFrame, population: DataFrame,
                       demographics: DataFrame) -> DataFrame:
    """Patients and percent per condition and age band, with 'ALL' subtotals.

    One grouping-sets aggregate produces the four grains in a single pass.
    """
    pop = (population.join(demographics.select("patient_id", "age_band"), "patient_id", "left")
           .select("patient_id", F.coalesce("age_band", F.lit("Unknown")).alias("age_band")))
    m = (matches.join(pop, "patient_id").select("patient_id", "bucket", "subcategory",
                                                "age_band").distinct())
    grouped = (m.groupingSets(
        [["bucket", "subcategory", "age_band"], ["bucket", "subcategory"],
         ["bucket", "age_band"], ["bucket"]], "bucket", "subcategory", "age_band")
        .agg(F.count_distinct("patient_id").alias("patients"),
             F.grouping("subcategory").alias("g_sub"), F.grouping("age_band").alias("g_band")))
    labelled = grouped.select(
        "bucket",
        F.when(F.col("g_sub") == 1, "ALL").otherwise(F.col("subcategory")).alias("subcategory"),
        F.when(F.col("g_band") == 1, "ALL").otherwise(F.col("age_band")).alias("age_band"),
        "patients")
    dens = (pop.groupingSets([["age_band"], []], "age_band")
            .agg(F.count("*").alias("denominator"), F.grouping("age_band").alias("g"))
            .select(F.when(F.col("g") == 1, "ALL").otherwise(F.col("age_band")).alias("age_band"),
                    "denominator"))
    return (labelled.join(dens, "age_band").where(F.col("patients") > 0)
            .select("bucket", "subcategory", "age_band", "patients", "denominator",
                    _pct(F.col("patients"), F.col("denominator")).alias("pct")))


def age_at_onset(matches: DataFrame, population: DataFrame,
                 demographics: DataFrame) -> DataFrame:
    """Mean and median age at first occurrence of each condition, beside current age."""
    demo = demographics.where(F.col("birth_year").isNotNull()).select(
        "patient_id", "birth_year", "age")
    first = (matches.join(population, "patient_id", "left_semi")
             .groupBy("patient_id", "bucket", "subcategory")
             .agg(F.min("event_date").alias("onset")))
    onset = first.join(demo, "patient_id").withColumn(
        "onset_age", F.year("onset") - F.col("birth_year"))
    return onset.groupBy("bucket", "subcategory").agg(
        F.count_distinct("patient_id").alias("patients"),
        F.avg("onset_age").alias("mean_onset_age"),
        F.median("onset_age").cast("double").alias("median_onset_age"),
        F.avg("age").alias("mean_current_age"))


def symptoms_by_age(matches: DataFrame, population: DataFrame,
                    demographics: DataFrame) -> DataFrame:
    """Distinct matched codes per patient, age at service and condition."""
    m = (matches.join(population, "patient_id", "left_semi")
         .join(demographics.select("patient_id", "birth_year"), "patient_id", "left"))
    age = (F.year("event_date") - F.col("birth_year")).cast("int")
    return (m.groupBy("patient_id", age.alias("age_at_service"), "bucket", "subcategory")
            .agg(F.count_distinct("code").alias("distinct_codes")))


def recurrence_distribution(matches: DataFrame, population: DataFrame) -> DataFrame:
    """Patients with each condition on 1, 2 or 3+ distinct dates, with percentages."""
    per = (matches.join(population, "patient_id", "left_semi")
           .groupBy("patient_id", "bucket", "subcategory")
           .agg(F.count_distinct("event_date").alias("n")))
    band = F.when(F.col("n") >= 3, "3+").otherwise(F.col("n").cast("string"))
    counts = per.groupBy("bucket", "subcategory", band.alias("dates_band")).agg(
        F.count("*").alias("patients"))
    totals = per.groupBy("bucket", "subcategory").agg(F.count("*").alias("total"))
    return (counts.join(totals, ["bucket", "subcategory"])
            .select("bucket", "subcategory", "dates_band", "patients",
                    _pct(F.col("patients"), F.col("total")).alias("pct")))


def condition_list(code_map: DataFrame) -> list[str]:
    """Distinct subcategories of the code map, sorted (a fixed code-set dimension)."""
    return [r[0] for r in code_map.select("subcategory").distinct()
            .orderBy("subcategory").collect() if r[0] is not None]


def condition_matrix(matches: DataFrame, population: DataFrame,
                     conditions: list[str]) -> DataFrame:
    """Zero-one patient x condition map over every condition, with the row total."""
    sets = matches.groupBy("patient_id").agg(F.collect_set("subcategory").alias("s"))
    pop = population.join(sets, "patient_id", "left")
    names = F.array(*[F.lit(c) for c in conditions])
    have = F.coalesce(F.col("s"), F.array().cast("array<string>"))
    flags = F.transform(names, lambda c: F.when(F.array_contains(have, c), 1).otherwise(0))
    return pop.select(
        "patient_id", F.map_from_arrays(names, flags).alias("flags"),
        F.size(F.array_intersect(have, names)).cast("int").alias("total"))


def burden_distribution(matrix: DataFrame) -> DataFrame:
    """Histogram of conditions per patient (11+ top band) with mean and median burden."""
    band = F.when(F.col("total") >= 11, "11+").otherwise(F.col("total").cast("string"))
    bands = matrix.groupBy(band.alias("burden_band")).agg(F.count("*").alias("patients"))
    stats = matrix.agg(F.count("*").alias("population"),
                       F.avg("total").alias("mean_burden"),
                       F.median("total").cast("double").alias("median_burden"))
    one = F.lit(1).alias("_k")
    return (bands.select("*", one).join(stats.select("*", one), "_k")
            .select("burden_band", "patients",
                    _pct(F.col("patients"), F.col("population")).alias("pct"),
                    "mean_burden", "median_burden"))


def flagged_conditions(matrix: DataFrame) -> DataFrame:
    """Patients with at least one condition and their sorted flagged conditions."""
    return matrix.where(F.col("total") >= 1).select(
        "patient_id", F.array_sort(F.map_keys(F.map_filter("flags", lambda k, v: v == 1)))
        .alias("conds"))


def co_occurrence(matrix: DataFrame) -> DataFrame:
    """Patients sharing each pair of conditions (a <= b); the diagonal is prevalence.

    Pairs are formed within one patient's condition set, which the code map
    bounds (at most n(n+1)/2 pairs for n subcategories).
    """
    conds = flagged_conditions(matrix)
    pairs = conds.select("patient_id", F.explode("conds").alias("a"), "conds") \
        .select("patient_id", "a", F.explode(F.filter("conds", lambda b: b >= F.col("a")))
                .alias("b"))
    return pairs.groupBy(F.col("a").alias("condition_a"), F.col("b").alias("condition_b")) \
        .agg(F.count("*").alias("patients"))


def top_combinations(matrix: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most common exact condition sets among patients with any condition."""
    combos = flagged_conditions(matrix).select(
        F.array_join("conds", " + ").alias("combination"),
        F.size("conds").cast("int").alias("n_conditions"))
    counts = combos.groupBy("combination", "n_conditions").agg(F.count("*").alias("patients"))
    top = counts.orderBy(F.col("patients").desc(), F.col("combination").asc()).limit(k)
    w = Window.orderBy(F.col("patients").desc(), F.col("combination").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "combination",
                      "n_conditions", "patients")


def _vectors(matrix: DataFrame, conditions: list[str]) -> DataFrame:
    arr = F.array(*[F.col("flags")[c].cast("double") for c in conditions])
    return matrix.where(F.col("total") >= 1).select("patient_id", arr.alias("x"))


def _nearest(centers: list[list[float]]) -> Column:
    """Index ``i`` of the nearest center (squared Euclidean, lowest index on ties) and its distance ``d``."""
    dists = []
    for i, c in enumerate(centers):
        d = F.aggregate(F.zip_with("x", F.array(*[F.lit(v) for v in c]),
                                   lambda a, b: (a - b) * (a - b)),
                        F.lit(0.0), lambda acc, v: acc + v)
        dists.append(F.struct(d.alias("d"), F.lit(i).alias("i")))
    return F.least(*dists) if len(dists) > 1 else dists[0]


def _assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """The cluster of every point and its distance to the center."""
    return points.withColumn("nearest", _nearest(centers)).select(
        *points.columns, F.col("nearest.i").cast("int").alias("cluster"), F.col("nearest.d").alias("distance"))


def _next_centers(assigned: DataFrame, centers: list[list[float]]) -> list[list[float]]:
    """Weighted member means; an empty cluster restarts at the vector farthest from its center."""
    dim = len(centers[0])
    means = {r["cluster"]: [float(r[f"m{j}"]) for j in range(dim)] for r in assigned.groupBy("cluster").agg(
        *[(F.sum(F.col("x")[j] * F.col("n")) / F.sum("n")).alias(f"m{j}") for j in range(dim)]).collect()}
    moved = [means.get(i, center) for i, center in enumerate(centers)]
    empty = [i for i in range(len(centers)) if i not in means]
    if empty:
        farthest = assigned.where(F.col("distance") > 0).orderBy(F.desc("distance"), "x").select("x").first()
        if farthest:
            moved[empty[0]] = list(farthest["x"])
    return moved


def settled_centers(vectors: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Centers of a k-means clustering of distinct vectors ``x`` that stand for ``n`` patients each.

    MLlib k-means (k-means|| start, seed) finds the clustering; refinement passes
    then run until no center moves, so every patient is nearest to its own
    cluster's mean and no cluster is empty while there are enough distinct
    vectors.  Each pass moves only k x d center values through the Spark driver.
    """
    few = vectors.select("x").orderBy("x").limit(k + 1).collect()
    if len(few) <= k:  # each distinct vector is a cluster
        centers = [list(r["x"]) for r in few]
    else:
        model = KMeans(k=k, seed=seed, featuresCol="v", weightCol="n") \
            .fit(vectors.select(array_to_vector("x").alias("v"), "n"))
        centers = [list(map(float, c)) for c in model.clusterCenters()]
        centers += [centers[0]] * (k - len(centers))  # an empty cluster restarts below
    while True:
        moved = _next_centers(_assign(vectors, centers), centers)
        settled = all(abs(a - b) < 1e-9 for old, new in zip(centers, moved) for a, b in zip(old, new))
        centers = moved
        if settled:
            return centers


def _weighted_vectors(points: DataFrame) -> DataFrame:
    return points.groupBy("x").agg(F.count("*").cast("double").alias("n"))


def kmeans_assign(spark: SparkSession, matrix: DataFrame, conditions: list[str], k: int,
                  seed: int = 42) -> DataFrame:
    """K-means cluster of every patient with at least one condition."""
    shared_dir(spark)
    points = _vectors(matrix, conditions).persist(StorageLevel.MEMORY_AND_DISK)
    if not conditions or points.isEmpty():
        points.unpersist()
        return matrix.where(F.lit(False)).select("patient_id", F.lit(0).alias("cluster"))
    vectors = _weighted_vectors(points).persist(StorageLevel.MEMORY_AND_DISK)
    result = _assign(points, settled_centers(vectors, k, seed)).select("patient_id", "cluster").checkpoint()
    vectors.unpersist()
    points.unpersist()
    return result


def _silhouette(sizes: dict[int, float], members: dict[int, list[float]], cluster: Column) -> Column:
    """Exact silhouette of a zero-one vector ``x`` in ``cluster``.

    Two patients are as far apart as the number of conditions in which they
    differ.  Of a cluster's ``n`` patients, ``m`` have a condition: a patient who
    has it too differs from ``n - m`` of them there, any other from ``m``.  The
    distances to a whole cluster therefore add up to a sum over the conditions.
    """
    own, others = F.lit(None).cast("double"), []
    for c, size in sizes.items():
        step = F.array(*[F.lit(size - 2 * m) for m in members[c]])
        total = F.aggregate(F.zip_with("x", step, lambda x, s: x * s), F.lit(float(sum(members[c]))), lambda t, v: t + v)
        if size > 1:
            own = F.when(cluster == c, total / (size - 1)).otherwise(own)
        others.append(F.when(cluster != c, total / size))
    nearest = F.array_min(F.array(*others))  # nulls are skipped
    return F.coalesce(F.try_divide(nearest - own, F.greatest(own, nearest)), F.lit(0.0))


def cluster_silhouettes(spark: SparkSession, matrix: DataFrame, conditions: list[str], ks: Iterable[int] = range(2, 7),
                        seed: int = 42) -> DataFrame:
    """Cluster and exact silhouette of every patient for each number of clusters, and the mean for each.

    No pair of patients is formed: sizes and condition counts of the clusters (one
    small row each) give every distance sum, and patients with equal conditions
    are clustered and averaged as one weighted vector.
    """
    shared_dir(spark)
    points = _vectors(matrix, conditions).persist(StorageLevel.MEMORY_AND_DISK)
    if not conditions or points.isEmpty():
        points.unpersist()
        return matrix.where(F.lit(False)).select(
            F.lit(0).alias("k"), "patient_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("silhouette"),
            F.lit(0.0).alias("mean_silhouette"))
    vectors = _weighted_vectors(points).persist(StorageLevel.MEMORY_AND_DISK)
    clusters = {k: _nearest(settled_centers(vectors, k, seed))["i"].cast("int") for k in ks}
    placed = vectors.select("x", "n", F.inline(F.array(*[
        F.struct(F.lit(k).alias("k"), c.alias("cluster")) for k, c in clusters.items()])))
    counts = placed.groupBy("k", "cluster").agg(F.sum("n").alias("size"), F.array(*[
        F.sum(F.col("x")[j] * F.col("n")) for j in range(len(conditions))]).alias("members")).collect()  # one row a cluster
    scores = []
    for k, cluster in clusters.items():
        own = [r for r in counts if r["k"] == k]
        score = _silhouette({r["cluster"]: r["size"] for r in own}, {r["cluster"]: r["members"] for r in own}, F.col(f"c{k}"))
        scores.append(F.struct(F.lit(k).alias("k"), F.col(f"c{k}").alias("cluster"), score.alias("silhouette")))
    scored = vectors.select("*", *[c.alias(f"c{k}") for k, c in clusters.items()]) \
        .select("x", "n", F.explode(F.array(*scores)).alias("s")).select("x", "n", "s.*").persist(StorageLevel.MEMORY_AND_DISK)
    means = scored.groupBy("k").agg((F.sum(F.col("silhouette") * F.col("n")) / F.sum("n")).alias("mean_silhouette"))
    result = points.join(scored.drop("n"), "x").join(F.broadcast(means), "k").select(  # one mean for each k
        "k", "patient_id", "cluster", "silhouette", "mean_silhouette").checkpoint()
    for frame in (scored, vectors, points):
        frame.unpersist()
    return result


def cluster_profiles(assignment: DataFrame, matrix: DataFrame, conditions: list[str],
                     threshold: float = 50.0) -> DataFrame:
    """Cluster size, percent with each condition and a threshold-rule label."""
    joined = assignment.join(matrix.select("patient_id", "flags"), "patient_id")
    aggs = [F.count("*").alias("patients")] + [
        F.sum(F.col("flags")[c]).alias(f"c{i}") for i, c in enumerate(conditions)]
    per = joined.groupBy("cluster").agg(*aggs)
    long = per.select("cluster", "patients", F.explode(F.array(*[
        F.struct(F.lit(c).alias("condition"), F.col(f"c{i}").alias("n"))
        for i, c in enumerate(conditions)])).alias("r")) \
        .select("cluster", "patients", "r.condition",
                _pct(F.col("r.n"), F.col("patients")).alias("pct"))
    label = (long.where(F.col("pct") >= threshold).groupBy("cluster")
             .agg(F.array_sort(F.collect_list(F.struct((-F.col("pct")).alias("neg"),
                                                       F.col("condition"))))
                  .alias("items"))
             .select("cluster", F.array_join(F.transform("items", lambda s: s["condition"]),
                                             " + ").alias("label")))
    return (long.join(label, "cluster", "left")
            .select(F.col("cluster").cast("int"), "condition", "patients", "pct",
                    F.coalesce("label", F.lit("Low burden")).alias("label")))


def _code_set_match_sql() -> str:
    from claimweave.plans.claims import CLAIM_EVENTS_CTE
    return f"""
WITH {CLAIM_EVENTS_CTE},
cm AS (SELECT bucket, subcategory, replace(upper(trim(code)), '.', '') AS code,
              upper(trim(code_type)) AS code_type FROM code_map),
c AS (SELECT * FROM claims WHERE event_date BETWEEN DATE '2019-01-01' AND DATE '2024-02-29'),
t AS (SELECT patient_id, event_date, unnest(dx) AS code FROM c)
SELECT DISTINCT t.patient_id, t.event_date, cm.bucket, cm.subcategory, cm.code
FROM t JOIN cm ON cm.code = t.code AND cm.code_type = 'ICD10'
UNION
SELECT DISTINCT c.patient_id, c.event_date, cm.bucket, cm.subcategory, cm.code
FROM c JOIN cm ON cm.code = replace(c.procedure_code, '.', '') AND cm.code_type = 'CPT'
"""


# DuckDB statement of claim codes matched to the comorbidity code map.
CODE_SET_MATCH_SQL = _code_set_match_sql()


def _matched(body: str) -> str:
    from claimweave.plans.claims import CLAIM_EVENTS_CTE
    return f"""
WITH {CLAIM_EVENTS_CTE},
m AS ({CODE_SET_MATCH_SQL.replace(f"WITH {CLAIM_EVENTS_CTE},", "WITH ")}),
pop AS (SELECT DISTINCT patient_id FROM events WHERE kind LIKE 'DX%')
{body}"""


# DuckDB statement of per-patient condition and category lists.
COMORBIDITY_PROFILE_SQL = _matched("""
SELECT patient_id, array_to_string(list_sort(list_distinct(list(subcategory))), ', ')
         AS conditions,
       CAST(count(DISTINCT subcategory) AS INTEGER) AS condition_count,
       array_to_string(list_sort(list_distinct(list(bucket))), ', ') AS categories,
       CAST(count(DISTINCT bucket) AS INTEGER) AS category_count
FROM m GROUP BY patient_id
""")

# DuckDB statement of the recurrence distribution of conditions.
RECURRENCE_DISTRIBUTION_SQL = _matched("""
SELECT * FROM (WITH per AS (
  SELECT patient_id, bucket, subcategory, count(DISTINCT event_date) AS n FROM m
  WHERE patient_id IN (SELECT patient_id FROM pop) GROUP BY 1, 2, 3
)
SELECT bucket, subcategory, CASE WHEN n >= 3 THEN '3+' ELSE CAST(n AS VARCHAR) END AS dates_band,
       count(*) AS patients,
       round(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY bucket, subcategory), 2) AS pct
FROM per GROUP BY 1, 2, 3)
""")


def _comorbidity_sqls():
    from claimweave.plans.patient import PATIENT_DEMOGRAPHICS_SQL as demo
    flags = """flags AS (
  SELECT pop.patient_id,
         coalesce(list_sort(list_distinct(list(m.subcategory)
                                          FILTER (WHERE m.subcategory IS NOT NULL))), [])
           AS conds
  FROM pop LEFT JOIN m ON m.patient_id = pop.patient_id GROUP BY pop.patient_id)"""
    prevalence = _matched(f"""
SELECT * FROM (WITH d AS ({demo}),
pb AS (SELECT pop.patient_id, coalesce(d.age_band, 'Unknown') AS band
       FROM pop LEFT JOIN d ON d.patient_id = pop.patient_id),
mm AS (SELECT DISTINCT m.patient_id, bucket, subcategory, pb.band FROM m
       JOIN pb ON pb.patient_id = m.patient_id),
g AS (SELECT bucket, subcategory, band AS age_band, count(DISTINCT patient_id) AS patients
      FROM mm GROUP BY 1, 2, 3
      UNION ALL SELECT bucket, subcategory, 'ALL', count(DISTINCT patient_id) FROM mm GROUP BY 1, 2
      UNION ALL SELECT bucket, 'ALL', band, count(DISTINCT patient_id) FROM mm GROUP BY 1, 3
      UNION ALL SELECT bucket, 'ALL', 'ALL', count(DISTINCT patient_id) FROM mm GROUP BY 1),
den AS (SELECT band AS age_band, count(*) AS denominator FROM pb GROUP BY 1
        UNION ALL SELECT 'ALL', count(*) FROM pb)
SELECT g.bucket, g.subcategory, g.age_band, g.patients, den.denominator,
       round(100.0 * g.patients / den.denominator, 2) AS pct
FROM g JOIN den ON den.age_band = g.age_band WHERE g.patients > 0)
""")
    symptoms = _matched(f"""
SELECT * FROM (WITH d AS ({demo})
SELECT m.patient_id, CAST(year(m.event_date) - d.birth_year AS INTEGER) AS age_at_service,
       bucket, subcategory, count(DISTINCT code) AS distinct_codes
FROM m LEFT JOIN d ON d.patient_id = m.patient_id
WHERE m.patient_id IN (SELECT patient_id FROM pop) GROUP BY 1, 2, 3, 4)
""")
    onset = _matched(f"""
SELECT * FROM (WITH d AS ({demo}),
f AS (SELECT patient_id, bucket, subcategory, min(event_date) AS onset FROM m
      WHERE patient_id IN (SELECT patient_id FROM pop) GROUP BY 1, 2, 3),
o AS (SELECT f.*, year(f.onset) - d.birth_year AS onset_age, d.age FROM f
      JOIN d ON d.patient_id = f.patient_id WHERE d.birth_year IS NOT NULL)
SELECT bucket, subcategory, count(DISTINCT patient_id) AS patients,
       avg(onset_age) AS mean_onset_age, CAST(median(onset_age) AS DOUBLE) AS median_onset_age,
       avg(age) AS mean_current_age
FROM o GROUP BY 1, 2)
""")
    co = _matched(f"""
SELECT * FROM (WITH {flags},
x AS (SELECT patient_id, unnest(conds) AS a FROM flags),
y AS (SELECT patient_id, unnest(conds) AS b FROM flags)
SELECT a AS condition_a, b AS condition_b, count(*) AS patients
FROM x JOIN y ON x.patient_id = y.patient_id WHERE a <= b GROUP BY 1, 2)
""")
    top = _matched(f"""
SELECT * FROM (WITH {flags},
c AS (SELECT array_to_string(conds, ' + ') AS combination,
             CAST(len(conds) AS INTEGER) AS n_conditions, count(*) AS patients
      FROM flags WHERE len(conds) >= 1 GROUP BY 1, 2),
r AS (SELECT CAST(row_number() OVER (ORDER BY patients DESC, combination) AS INTEGER) AS rank,
             combination, n_conditions, patients FROM c)
SELECT * FROM r WHERE rank <= 20)
""")
    burden = _matched(f"""
SELECT * FROM (WITH {flags},
t AS (SELECT len(conds) AS total FROM flags),
s AS (SELECT count(*) AS pop, avg(total) AS mean_burden,
             CAST(median(total) AS DOUBLE) AS median_burden FROM t)
SELECT CASE WHEN total >= 11 THEN '11+' ELSE CAST(total AS VARCHAR) END AS burden_band,
       count(*) AS patients, round(100.0 * count(*) / any_value(s.pop), 2) AS pct,
       any_value(s.mean_burden) AS mean_burden, any_value(s.median_burden) AS median_burden
FROM t, s GROUP BY 1)
""")
    return prevalence, symptoms, onset, co, top, burden


# DuckDB statements of the comorbidity summaries.
(PREVALENCE_BY_BAND_SQL, SYMPTOMS_BY_AGE_SQL, AGE_AT_ONSET_SQL, CO_OCCURRENCE_SQL,
 TOP_COMBINATIONS_SQL, BURDEN_DISTRIBUTION_SQL) = _comorbidity_sqls()
