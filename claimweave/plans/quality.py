"""Data-quality checks that return rows of one results schema.

Each check family is a single aggregate pass over its table (``count_if``
per rule, then an unpivot), so adding rules never adds table scans.  The
claim-feed run appends its rows to a results log with one run timestamp.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimweave.functions.text import blank_to_null
from claimweave.sources import sinks

# Expected columns of the two claim feeds.
EXPECTED_COLUMNS = {
    "medical_events": ["medical_event_id", "patient_id", "service_date", "rendering_npi",
                       "referring_npi", "billing_npi", "billing_npi_confidence",
                       "diagnosis_codes", "ndc11", "procedure_code", "procedure_code_type",
                       "place_of_service", "plan_id"],
    "pharmacy_events": ["pharmacy_event_id", "patient_id", "fill_date", "prescriber_npi",
                        "pharmacy_npi", "diagnosis_code", "ndc11", "transaction_result",
                        "transaction_status", "primary_plan_id", "secondary_plan_id"],
}
# Declared grain (key column) of each table.
GRAINS = {"medical_events": "medical_event_id", "pharmacy_events": "pharmacy_event_id",
          "providers": "npi", "plans": "plan_id", "zip_territory": "zipcode"}
# Functional dependencies expected to hold: (table, key column, value column).
DEPENDENCIES = (("zip_territory", "zipcode", "territory_id"),
                ("zip_territory", "zipcode", "state"),
                ("shipments", "account_id", "account_type"),
                ("shipments", "account_id", "facility_name"),
                ("affiliations", "affiliation_id", "entity_npi"))
WARN_RATIO = 0.01

RESULT_COLUMNS = ["run_month", "table_name", "check_category", "check_name", "status",
                  "failed_row_count", "total_row_count", "failure_threshold", "run_timestamp"]


def dq_schema(spark: SparkSession, table_name: str, actual: list[str],
              expected: list[str]) -> DataFrame:
    """Missing and unexpected column names of a table (case-insensitive)."""
    exp = {c.lower() for c in expected}
    act = {c.lower() for c in actual}
    rows = [(table_name, c, "OK" if c in exp and c in act else
             "MISSING" if c in exp else "UNEXPECTED") for c in sorted(exp | act)]
    return spark.createDataFrame(rows, "table_name string, column_name string, finding string")


def _status(failed: Column, total: Column) -> Column:
    return (F.when(failed == 0, "PASS").when(failed <= total * F.lit(WARN_RATIO), "WARN")
            .otherwise("FAIL"))


def dq_row_rules(medical: DataFrame, valid_from: dt.date = dt.date(2019, 1, 1),
                 valid_to: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Row-level rules on the medical feed with failure counts and status."""
    pos = F.trim("place_of_service")
    dx = F.col("diagnosis_codes")
    rules = {
        "patient_id_present": blank_to_null("patient_id").isNull(),
        "service_date_present": F.col("service_date").isNull(),
        "service_date_range": ~F.col("service_date").between(F.lit(valid_from), F.lit(valid_to)),
        "place_of_service_format": pos.isNotNull() & (pos != "") & ~pos.rlike("^[0-9]{2}$"),
        "diagnosis_codes_wrapped": dx.isNotNull() & ~(dx.startswith("|") & dx.endswith("|")),
        "procedure_code_type_domain": F.col("procedure_code_type").isNotNull()
        & ~F.col("procedure_code_type").isin("CPT", "HCPCS"),
    }
    counts = medical.agg(F.count("*").alias("total"),
                         *[F.count_if(F.coalesce(c, F.lit(False))).alias(n)
                           for n, c in rules.items()])
    long = counts.unpivot(["total"], list(rules), "check_name", "failed")
    return long.select(F.lit("medical_events").alias("table_name"),
                       F.lit("ROW").alias("check_category"), "check_name",
                       _status(F.col("failed"), F.col("total")).alias("status"),
                       F.col("failed").cast("bigint").alias("failed_row_count"),
                       F.col("total").cast("bigint").alias("total_row_count"),
                       F.lit(str(WARN_RATIO)).alias("failure_threshold"))


def dq_unique_grain(tables: dict[str, DataFrame], grains=GRAINS) -> DataFrame:
    """Duplicated keys and surplus rows of each table's declared grain."""
    out = None
    for name, key in grains.items():
        per_key = tables[name].groupBy(key).agg(F.count("*").alias("n"))
        agg = per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count("*").alias("keys"),
                          F.count_if(F.col("n") > 1).alias("dup"))
        row = agg.select(F.lit(name).alias("table_name"), F.lit("GRAIN").alias("check_category"),
                         F.lit(f"unique_{key}").alias("check_name"),
                         F.when(F.col("total") == F.col("keys"), "PASS").otherwise("FAIL")
                         .alias("status"),
                         F.col("dup").cast("bigint").alias("duplicated_keys"),
                         (F.col("total") - F.col("keys")).cast("bigint").alias("failed_row_count"),
                         F.col("total").cast("bigint").alias("total_row_count"))
        out = row if out is None else out.unionByName(row)
    return out


def dq_freshness(medical: DataFrame, pharmacy: DataFrame,
                 as_of: dt.date = dt.date(2024, 4, 15), months: int = 2) -> DataFrame:
    """Each feed's latest date is recent, not in the future, and aligned with the other."""
    # Aggregates without keys, so an empty feed still has its row (and fails).
    def summary(df: DataFrame, name: str, date: str) -> DataFrame:
        return df.agg(F.max(date).alias("latest_date"), F.count("*").alias("total"),
                      F.count_if(F.col(date) > F.lit(as_of)).alias("future")).select(
            F.lit(name).alias("table_name"), "*")

    per = summary(medical, "medical_events", "service_date").unionByName(
        summary(pharmacy, "pharmacy_events", "fill_date"))
    other = per.select(F.col("table_name").alias("other"),
                       F.col("latest_date").alias("other_latest"))
    j = per.join(other, F.col("table_name") != F.col("other"))
    recent = F.col("latest_date") >= F.add_months(F.lit(as_of), -months)
    not_future = F.col("latest_date") <= F.lit(as_of)
    aligned = F.trunc("latest_date", "month") == F.trunc("other_latest", "month")

    def status(c: Column) -> Column:
        return F.when(F.coalesce(c, F.lit(False)), "PASS").otherwise("FAIL")

    checks = F.array(
        F.struct(F.lit("recent").alias("check_name"), status(recent).alias("status"),
                 F.lit(0).cast("bigint").alias("failed_row_count")),
        F.struct(F.lit("not_future").alias("check_name"), status(not_future).alias("status"),
                 F.col("future").cast("bigint").alias("failed_row_count")),
        F.struct(F.lit("aligned").alias("check_name"), status(aligned).alias("status"),
                 F.lit(0).cast("bigint").alias("failed_row_count")))
    return j.select("table_name", "latest_date", "total", F.explode(checks).alias("c")).select(
        "table_name", F.lit("FRESHNESS").alias("check_category"), "c.check_name", "c.status",
        "latest_date", "c.failed_row_count", F.col("total").cast("bigint")
        .alias("total_row_count"))


def dq_dependencies(tables: dict[str, DataFrame], deps=DEPENDENCIES) -> DataFrame:
    """Keys that map to more than one value where one value is expected."""
    out = None
    for table, key, value in deps:
        df = tables[table].where(F.col(key).isNotNull() & F.col(value).isNotNull())
        agg = (df.groupBy(F.col(key).cast("string").alias("key_value"))
               .agg(F.count_distinct(value).alias("n_values"),
                    F.array_join(F.array_sort(F.collect_set(F.col(value).cast("string"))), " | ")
                    .alias("sample_values"))
               .where(F.col("n_values") > 1)
               .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                       F.lit(value).alias("value_column"), "key_value", "n_values",
                       "sample_values"))
        out = agg if out is None else out.unionByName(agg)
    return out


def dq_reconcile(lives: DataFrame, rollup: DataFrame, cohort: DataFrame, claims: DataFrame,
                 history_start: dt.date, as_of: dt.date) -> DataFrame:
    """Totals that must agree across rollup levels and marts; each frame is read once."""
    def at(level: str, value: str) -> Column:
        return F.sum(F.when(F.col("level") == level, F.col(value)))

    seen = (claims.where(F.col("event_date").between(F.lit(history_start), F.lit(as_of))
                         & F.col("patient_id").isNotNull())
            .select("patient_id").distinct().withColumn("seen", F.lit(True)))
    members = cohort.select("patient_id", F.lit(True).alias("member"))
    totals = [
        lives.agg(at("NATIONAL", "lives").alias("lives")),
        rollup.agg(*[at(level, "patients").alias(level) for level in ("NATIONAL", "TERRITORY", "PAYER")]),
        seen.join(members, "patient_id", "full").agg(
            F.count("seen").alias("seen"), F.count("member").alias("members"),
            F.count_if(F.col("seen") & F.col("member")).alias("seen_members")),
    ]
    named = reduce(DataFrame.unionByName, [
        t.select(F.inline(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("bigint").alias("value"))
                                    for c in t.columns]))) for t in totals])
    value = F.col("values")
    pairs = [("national_lives", "lives", "seen"), ("rollup_territory_sum", "TERRITORY", "NATIONAL"),
             ("rollup_payer_sum", "PAYER", "NATIONAL"), ("cohort_size", "NATIONAL", "members"),
             ("lives_cover_cohort", "seen_members", "members")]
    checks = named.agg(F.map_from_entries(F.collect_list(F.struct("name", "value"))).alias("values")).select(
        F.inline(F.array(*[F.struct(F.lit(check).alias("check_name"), value[left].alias("left_value"),
                                    value[right].alias("right_value")) for check, left, right in pairs])))
    return checks.withColumn("status", F.when(F.col("left_value") == F.col("right_value"), "PASS").otherwise("FAIL"))


def claims_check_rows(spark: SparkSession, medical: DataFrame, pharmacy: DataFrame,
                      run_month: str, run_ts: dt.datetime,
                      columns: dict[str, list[str]] | None = None) -> DataFrame:
    """All claim-feed checks of one run, shaped as results-log rows.

    ``columns`` lists the columns that each feed's files hold; by default those
    of the frames, which a declared schema hides.
    """
    schema_rows = None
    for name, df in (("medical_events", medical), ("pharmacy_events", pharmacy)):
        s = dq_schema(spark, name, (columns or {}).get(name, df.columns), EXPECTED_COLUMNS[name])
        schema_rows = s if schema_rows is None else schema_rows.unionByName(s)
    schema_rows = schema_rows.where(F.col("finding") != "OK").select(
        "table_name", F.lit("SCHEMA").alias("check_category"),
        F.concat(F.lit("column:"), "column_name").alias("check_name"),
        F.lit("FAIL").alias("status"), F.lit(None).cast("bigint").alias("failed_row_count"),
        F.lit(None).cast("bigint").alias("total_row_count"),
        F.lit(None).cast("string").alias("failure_threshold"))
    grain = dq_unique_grain({"medical_events": medical, "pharmacy_events": pharmacy},
                            {k: GRAINS[k] for k in ("medical_events", "pharmacy_events")}) \
        .drop("duplicated_keys").withColumn("failure_threshold", F.lit(None).cast("string"))
    fresh = dq_freshness(medical, pharmacy).drop("latest_date") \
        .withColumn("failure_threshold", F.lit(None).cast("string"))
    rows = (schema_rows.unionByName(dq_row_rules(medical)).unionByName(grain)
            .unionByName(fresh))
    return rows.select(F.lit(run_month).alias("run_month"), "table_name", "check_category",
                       "check_name", "status", "failed_row_count", "total_row_count",
                       "failure_threshold", F.lit(run_ts).alias("run_timestamp"))


def run_claims_checks(spark: SparkSession, medical: DataFrame, pharmacy: DataFrame,
                      results_dir: str, run_month: str = "2024-02",
                      columns: dict[str, list[str]] | None = None) -> DataFrame:
    """Run the claim-feed checks and append them to the results log; return this run."""
    run_ts = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = claims_check_rows(spark, medical, pharmacy, run_month, run_ts, columns)
    sinks.append_rows(rows, results_dir)
    log = spark.read.parquet(results_dir)
    return log.where(F.col("run_timestamp") == F.lit(run_ts))


def dq_report(results: DataFrame) -> DataFrame:
    """Checks, failures, warnings and passes per table and check category."""
    return results.groupBy("table_name", "check_category").agg(
        F.count("*").alias("checks"), F.count_if(F.col("status") == "FAIL").alias("failures"),
        F.count_if(F.col("status") == "WARN").alias("warnings"),
        F.count_if(F.col("status") == "PASS").alias("passes"))


# DuckDB statement of the medical row rules.
DQ_ROW_RULES_SQL = """
WITH c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE patient_id IS NULL
                     OR upper(trim(patient_id)) IN ('', '-', 'UNKNOWN')) AS patient_id_present,
    count(*) FILTER (WHERE service_date IS NULL) AS service_date_present,
    count(*) FILTER (WHERE service_date NOT BETWEEN DATE '2019-01-01' AND DATE '2024-03-31')
      AS service_date_range,
    count(*) FILTER (WHERE trim(place_of_service) <> ''
                     AND NOT regexp_full_match(trim(place_of_service), '[0-9]{2}'))
      AS place_of_service_format,
    count(*) FILTER (WHERE diagnosis_codes IS NOT NULL
                     AND NOT (starts_with(diagnosis_codes, '|')
                              AND ends_with(diagnosis_codes, '|'))) AS diagnosis_codes_wrapped,
    count(*) FILTER (WHERE procedure_code_type IS NOT NULL
                     AND procedure_code_type NOT IN ('CPT', 'HCPCS'))
      AS procedure_code_type_domain
  FROM medical_events
),
u AS (
  UNPIVOT c ON patient_id_present, service_date_present, service_date_range,
               place_of_service_format, diagnosis_codes_wrapped, procedure_code_type_domain
  INTO NAME check_name VALUE failed
)
SELECT 'medical_events' AS table_name, 'ROW' AS check_category, check_name,
       CASE WHEN failed = 0 THEN 'PASS' WHEN failed <= total * 0.01 THEN 'WARN'
            ELSE 'FAIL' END AS status,
       failed AS failed_row_count, total AS total_row_count, '0.01' AS failure_threshold
FROM u
"""

# DuckDB statement of grain checks.
DQ_UNIQUE_GRAIN_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, 'GRAIN' AS check_category, 'unique_{k}' AS check_name,
       CASE WHEN sum(n) = count(*) THEN 'PASS' ELSE 'FAIL' END AS status,
       count(*) FILTER (WHERE n > 1) AS duplicated_keys,
       CAST(sum(n) - count(*) AS BIGINT) AS failed_row_count,
       CAST(sum(n) AS BIGINT) AS total_row_count
FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY {k})""" for t, k in GRAINS.items())

# DuckDB statement of feed freshness (as of 2024-04-15).
DQ_FRESHNESS_SQL = """
WITH f AS (
  SELECT 'medical_events' AS table_name, max(service_date) AS latest, count(*) AS total,
         count(*) FILTER (WHERE service_date > DATE '2024-04-15') AS future
  FROM medical_events
  UNION ALL
  SELECT 'pharmacy_events', max(fill_date), count(*),
         count(*) FILTER (WHERE fill_date > DATE '2024-04-15')
  FROM pharmacy_events
),
j AS (SELECT a.*, b.latest AS other FROM f a JOIN f b ON a.table_name <> b.table_name)
SELECT table_name, 'FRESHNESS' AS check_category, 'recent' AS check_name,
       CASE WHEN latest >= DATE '2024-02-15' THEN 'PASS' ELSE 'FAIL' END AS status,
       latest AS latest_date, 0::BIGINT AS failed_row_count, total AS total_row_count FROM j
UNION ALL
SELECT table_name, 'FRESHNESS', 'not_future',
       CASE WHEN latest <= DATE '2024-04-15' THEN 'PASS' ELSE 'FAIL' END, latest, future, total
FROM j
UNION ALL
SELECT table_name, 'FRESHNESS', 'aligned',
       CASE WHEN date_trunc('month', latest) = date_trunc('month', other) THEN 'PASS'
            ELSE 'FAIL' END, latest, 0::BIGINT, total
FROM j
"""

# DuckDB statement of functional-dependency violations.
DQ_DEPENDENCIES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, '{k}' AS key_column, '{v}' AS value_column,
       CAST({k} AS VARCHAR) AS key_value, count(DISTINCT {v}) AS n_values,
       array_to_string(list_sort(list_distinct(list(CAST({v} AS VARCHAR)))), ' | ')
         AS sample_values
FROM {t} WHERE {k} IS NOT NULL AND {v} IS NOT NULL
GROUP BY {k} HAVING count(DISTINCT {v}) > 1""" for t, k, v in DEPENDENCIES)

# DuckDB statement of the schema comparison of the claim feeds.
DQ_SCHEMA_SQL = f"""
WITH ex(table_name, column_name) AS (VALUES
  {", ".join(f"('{t}', '{c}')" for t, cols in EXPECTED_COLUMNS.items() for c in cols)}),
act AS (SELECT table_name, lower(column_name) AS column_name FROM information_schema.columns
        WHERE table_name IN ('medical_events', 'pharmacy_events'))
SELECT coalesce(e.table_name, a.table_name) AS table_name,
       coalesce(e.column_name, a.column_name) AS column_name,
       CASE WHEN e.column_name IS NOT NULL AND a.column_name IS NOT NULL THEN 'OK'
            WHEN e.column_name IS NOT NULL THEN 'MISSING' ELSE 'UNEXPECTED' END AS finding
FROM ex e FULL JOIN act a ON a.table_name = e.table_name AND a.column_name = e.column_name
"""


def _reconcile_sql() -> str:
    from claimweave.plans.claims import CLAIM_EVENTS_CTE
    from claimweave.plans.cohort import TIERED_COHORT_SQL
    from claimweave.plans.payer import PAYER_ROLLUP_SQL, TOTAL_LIVES_SQL
    return f"""
WITH {CLAIM_EVENTS_CTE},
lv AS ({TOTAL_LIVES_SQL}), ro AS ({PAYER_ROLLUP_SQL}), co AS ({TIERED_COHORT_SQL}),
w AS (SELECT DISTINCT patient_id FROM claims
      WHERE event_date BETWEEN DATE '2020-08-01' AND DATE '2024-02-29'),
v AS (
  SELECT 'national_lives' AS check_name,
         (SELECT sum(lives) FROM lv WHERE level = 'NATIONAL') AS l, (SELECT count(*) FROM w) AS r
  UNION ALL SELECT 'rollup_territory_sum', (SELECT sum(patients) FROM ro WHERE level = 'TERRITORY'),
                   (SELECT sum(patients) FROM ro WHERE level = 'NATIONAL')
  UNION ALL SELECT 'rollup_payer_sum', (SELECT sum(patients) FROM ro WHERE level = 'PAYER'),
                   (SELECT sum(patients) FROM ro WHERE level = 'NATIONAL')
  UNION ALL SELECT 'cohort_size', (SELECT sum(patients) FROM ro WHERE level = 'NATIONAL'),
                   (SELECT count(*) FROM co)
  UNION ALL SELECT 'lives_cover_cohort',
                   (SELECT count(*) FROM co WHERE patient_id IN (SELECT patient_id FROM w)),
                   (SELECT count(*) FROM co)
)
SELECT check_name, CAST(l AS BIGINT) AS left_value, CAST(r AS BIGINT) AS right_value,
       CASE WHEN l = r THEN 'PASS' ELSE 'FAIL' END AS status
FROM v
"""


# DuckDB statement of the reconciliation checks.
DQ_RECONCILE_SQL = _reconcile_sql()
