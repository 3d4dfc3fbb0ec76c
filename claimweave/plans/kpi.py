"""Dashboard feeds: daily facts, period-to-date KPIs, dense series and shipments.

Period and calendar spines are computed from the study dates (bounded by
the calendar, not by data) and laid over the territory dimension with
``explode`` rather than a cross join.  Distributor shipments are reduced to
the latest version of each invoice first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimweave.functions.params import StudyParams
from claimweave.functions.text import normalize_text, zip5
from claimweave.operators.ordered import previous_value
from claimweave.operators.picks import first_per_group
from claimweave.plans.claims import TX_KINDS, TX_NEW
from claimweave.plans.master import territory_of_zip

UNKNOWN = "UNKNOWN"
TARGET_ACCOUNT_TYPES = ("HOSPITAL", "CLINIC", "HOME INFUSION")
# Final tie-breakers between invoice versions that tie on ingestion and quantity.
INVOICE_TIEBREAK = ("order_date", "invoice_date", "account_id", "account_type", "ndc",
                    "ship_to_postal_code", "is_current")


def latest_invoices(shipments: DataFrame, current_only: bool = False) -> DataFrame:
    """Latest version of each invoice: latest ingestion, then the larger quantity."""
    rows = shipments.where(F.col("is_current")) if current_only else shipments
    return first_per_group(rows, ["invoice_number"], [
        F.col("ingestion_date").desc(), F.col("quantity_shipped").desc()]
        + [F.col(c).asc_nulls_last() for c in INVOICE_TIEBREAK])


def last_saturday(as_of: dt.date) -> dt.date:
    return as_of - dt.timedelta(days=(as_of.weekday() - 5) % 7)


def account_order_windows(shipments: DataFrame, p: StudyParams) -> DataFrame:
    """Units per account to date, last full Sunday-Saturday week, 30 and 90 days."""
    sat = last_saturday(p.as_of)
    rows = (latest_invoices(shipments)
            .where(F.col("order_date").isNotNull() & (F.col("order_date") <= F.lit(p.as_of))))
    d, q = F.col("order_date"), F.col("quantity_shipped")

    def units(start: dt.date) -> Column:
        return F.coalesce(F.sum(F.when(d.between(F.lit(start), F.lit(sat)), q)), F.lit(0))

    return rows.groupBy("account_id").agg(
        F.coalesce(F.sum(q), F.lit(0)).alias("units_to_date"),
        units(sat - dt.timedelta(days=6)).alias("units_last_week"),
        units(sat - dt.timedelta(days=29)).alias("units_30d"),
        units(sat - dt.timedelta(days=89)).alias("units_90d"))


def organization_orders(shipments: DataFrame, matches: DataFrame, p: StudyParams) -> DataFrame:
    """Net units that each directory organisation ordered: to date, this year and this month.

    ``matches`` (``name_norm``, ``npi``) names one organisation for a facility name at most,
    so no invoice counts twice.
    """
    orders = latest_invoices(shipments).where(F.col("order_date") <= F.lit(p.as_of)).select(
        normalize_text(F.col("facility_name")).alias("name_norm"), "order_date", "quantity_shipped")
    since = lambda start: F.sum(F.when(F.col("order_date") >= F.lit(start), F.col("quantity_shipped")))
    return orders.join(matches.select("name_norm", "npi"), "name_norm").groupBy("npi").agg(
        F.sum("quantity_shipped").alias("units_to_date"), since(p.as_of.replace(month=1, day=1)).alias("units_ytd"),
        since(p.as_of.replace(day=1)).alias("units_mtd"), F.lit(True).alias("has_ordered"))


def first_order_accounts(shipments: DataFrame, p: StudyParams) -> DataFrame:
    """New ordering accounts per month and account type, on their first order date."""
    orders = (latest_invoices(shipments)
              .where((F.col("quantity_shipped") > 0) & F.col("order_date").isNotNull()
                     & (F.col("order_date") <= F.lit(p.as_of)))
              .select("account_id", "order_date",
                      F.upper(F.trim("account_type")).alias("account_type")))
    first = first_per_group(orders, ["account_id"], [F.col("order_date").asc(),
                                                      F.col("account_type").asc_nulls_last()])
    return (first.groupBy(F.trunc("order_date", "month").alias("month_start"), "account_type")
            .agg(F.count("*").alias("new_accounts")))


def channel_split(shipments: DataFrame, p: StudyParams) -> DataFrame:
    """Units and yearly share through specialty pharmacies versus provider organisations."""
    rows = latest_invoices(shipments).where(
        F.col("order_date").between(F.lit(p.study_start), F.lit(p.as_of)))
    channel = F.when(F.upper(F.trim("account_type")) == "SPECIALTY PHARMACY",
                     "SPECIALTY_PHARMACY").otherwise("HCO")
    per = rows.groupBy(F.year("order_date").alias("year"), channel.alias("channel")) \
        .agg(F.sum("quantity_shipped").alias("units"))
    total = F.sum("units").over(Window.partitionBy("year"))
    return per.select("year", "channel", "units",
                      F.when(total == 0, F.lit(None).cast("double"))
                      .otherwise(F.round(F.lit(100.0) * F.col("units") / total, 2))
                      .alias("share_pct"))


def _ship_territory(df: DataFrame, zips: DataFrame) -> DataFrame:
    with_zip = df.withColumn("_zip5", zip5(F.col("ship_to_postal_code")))
    return territory_of_zip(with_zip, "_zip5", zips).withColumn(
        "territory_id", F.coalesce("territory_id", F.lit(UNKNOWN)))


def net_dispensed(shipments: DataFrame, zips: DataFrame) -> DataFrame:
    """Units and invoices per invoice day and territory from current rows, no returns."""
    rows = (latest_invoices(shipments, current_only=True)
            .where((F.col("quantity_shipped") > 0) & F.col("invoice_date").isNotNull()))
    return (_ship_territory(rows, zips).groupBy("invoice_date", "territory_id")
            .agg(F.sum("quantity_shipped").alias("units"),
                 F.count_distinct("invoice_number").alias("invoices")))


def target_account_activity(shipments: DataFrame, p: StudyParams) -> DataFrame:
    """Target accounts per type: total, active in the last year, this and last month."""
    t = F.upper(F.trim("account_type"))
    targets = (shipments.where(t.isin(*TARGET_ACCOUNT_TYPES))
               .select("account_id", t.alias("account_type")).distinct())
    orders = (latest_invoices(shipments).where(F.col("quantity_shipped") > 0)
              .select("account_id", "order_date"))
    month = p.as_of.replace(day=1)
    prev = (month - dt.timedelta(days=1)).replace(day=1)
    d = F.col("order_date")
    acct = orders.groupBy("account_id").agg(
        F.max(d.between(F.date_add(F.add_months(F.lit(p.as_of), -12), 1), F.lit(p.as_of)))
        .alias("active"),
        F.max(d.between(F.lit(month), F.lit(p.as_of))).alias("this_month"),
        F.max(d.between(F.lit(prev), F.lit(month - dt.timedelta(days=1)))).alias("last_month"))
    j = targets.join(acct, "account_id", "left")

    def n(c: str) -> Column:
        return F.count_if(F.coalesce(F.col(c), F.lit(False))).cast("bigint")

    return j.groupBy("account_type").agg(
        F.count("*").alias("targets"), n("active").alias("active"),
        n("this_month").alias("this_month"), n("last_month").alias("last_month"))


def events_with_territory(study_events: DataFrame, territory: DataFrame,
                          kinds=TX_KINDS) -> DataFrame:
    """Treatment events with the territory of their provider (UNKNOWN when none)."""
    ev = study_events.where(F.col("kind").isin(*kinds))
    return (ev.join(territory.select("npi", "territory_id"), "npi", "left")
            .withColumn("territory_id", F.coalesce("territory_id", F.lit(UNKNOWN))))


def metric_fact(study_events: DataFrame, territory: DataFrame, new_flags: DataFrame,
                shipments: DataFrame, zips: DataFrame, p: StudyParams) -> DataFrame:
    """Long daily fact of treated patients, new patients, prescribers and units."""
    ev = events_with_territory(study_events, territory)
    daily = ev.groupBy(F.col("event_date"), "territory_id").agg(
        F.count_distinct("patient_id").alias("TX_PATIENTS"),
        F.count_distinct("npi").alias("PRESCRIBERS"))
    first = new_flags.select("patient_id", F.col("first_tx_date").alias("event_date"))
    new = (ev.join(first, ["patient_id", "event_date"], "left_semi")
           .groupBy("event_date", "territory_id")
           .agg(F.count_distinct("patient_id").alias("NEW_PATIENTS")))
    ships = latest_invoices(shipments).where(
        F.col("order_date").between(F.lit(p.study_start), F.lit(p.as_of)))
    units = (_ship_territory(ships, zips)
             .groupBy(F.col("order_date").alias("event_date"), "territory_id")
             .agg(F.sum("quantity_shipped").alias("UNITS")))

    def long(df: DataFrame, metrics: list[str]) -> DataFrame:
        return df.unpivot(["event_date", "territory_id"], metrics, "metric", "value")

    out = (long(daily, ["TX_PATIENTS", "PRESCRIBERS"])
           .unionByName(long(new, ["NEW_PATIENTS"]))
           .unionByName(long(units, ["UNITS"])))
    return out.where(F.col("value") != 0).select(
        "event_date", "territory_id", "metric", F.col("value").cast("bigint"))


def _territory_grid(zips: DataFrame, extra: list[str]) -> DataFrame:
    ids = zips.select("territory_id").distinct()
    for label in extra:
        ids = ids.unionByName(ids.sparkSession.createDataFrame([(label,)], "territory_id string"))
    return ids.distinct()


def period_to_date(study_events: DataFrame, territory: DataFrame, zips: DataFrame,
                   p: StudyParams) -> DataFrame:
    """Launch-, year-, quarter- and month-to-date new-therapy patients and prescribers."""
    starts = {"ltd": p.new_launch, "ytd": p.as_of.replace(month=1, day=1),
              "qtd": p.as_of.replace(month=3 * ((p.as_of.month - 1) // 3) + 1, day=1),
              "mtd": p.as_of.replace(day=1)}
    ev = (events_with_territory(study_events, territory, kinds=(TX_NEW,))
          .where(F.col("event_date") <= F.lit(p.as_of)))
    aggs = []
    for name, start in starts.items():
        in_p = F.col("event_date") >= F.lit(start)
        aggs += [F.count_distinct(F.when(in_p, F.col("patient_id"))).alias(f"pat_{name}"),
                 F.count_distinct(F.when(in_p, F.col("npi"))).alias(f"npi_{name}")]
    agg = ev.groupingSets([["territory_id"], []], "territory_id").agg(
        *aggs, F.grouping("territory_id").alias("g"))
    agg = agg.withColumn("territory_id", F.when(F.col("g") == 1, "ALL")
                         .otherwise(F.col("territory_id"))).drop("g")
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), *[
        F.col(f"{prefix}_{n}").alias(n) for n in starts])
        for m, prefix in (("NEW_THERAPY_PATIENTS", "pat"), ("NEW_THERAPY_PRESCRIBERS", "npi"))])
    long = agg.select("territory_id", F.explode(metrics).alias("m")).select("territory_id",
                                                                              "m.*")
    grid = _territory_grid(zips, [UNKNOWN, "ALL"]).select(
        "territory_id", F.explode(F.array(F.lit("NEW_THERAPY_PATIENTS"),
                                          F.lit("NEW_THERAPY_PRESCRIBERS"))).alias("metric"))
    out = grid.join(long, ["territory_id", "metric"], "left")
    return out.select("territory_id", "metric",
                      *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in starts])


def _periods(p: StudyParams) -> tuple[list[dt.date], list[dt.date]]:
    months, m = [], p.new_launch.replace(day=1)
    while m <= p.as_of:
        months.append(m)
        m = (m + dt.timedelta(days=32)).replace(day=1)
    weeks, w = [], p.new_launch - dt.timedelta(days=(p.new_launch.weekday() - 4) % 7)
    while w <= p.as_of:
        weeks.append(w)
        w += dt.timedelta(days=7)
    return months, weeks


def dense_time_series(study_events: DataFrame, territory: DataFrame, zips: DataFrame,
                      p: StudyParams) -> DataFrame:
    """Zero-filled monthly and Friday-start weekly new-therapy series per territory."""
    months, weeks = _periods(p)
    ev = (events_with_territory(study_events, territory, kinds=(TX_NEW,))
          .where(F.col("event_date") <= F.lit(p.as_of)))
    week_start = F.date_sub("event_date", (F.dayofweek("event_date") + 1) % 7)
    month_start = F.trunc("event_date", "month")
    tagged = ev.select("patient_id", "npi", "event_date", "territory_id", F.explode(F.array(
        F.struct(F.lit("MONTH").alias("grain"), month_start.alias("period_start")),
        F.struct(F.lit("WEEK").alias("grain"), week_start.alias("period_start")))).alias("g")) \
        .select("patient_id", "npi", "event_date", "territory_id", "g.*")
    tagged = tagged.where(
        ((F.col("grain") == "MONTH") & F.col("period_start").isin(*months))
        | ((F.col("grain") == "WEEK") & F.col("period_start").isin(*weeks)))
    tx = (tagged.groupBy("grain", "period_start", "territory_id")
          .agg(F.count_distinct("patient_id").alias("value"))
          .withColumn("metric", F.lit("TX_PATIENTS")))
    first_day = first_per_group(ev.select("patient_id", "npi", "event_date", "territory_id"),
                                ["patient_id"], [F.col("event_date").asc(),
                                                 F.col("npi").asc_nulls_last()])
    first_tagged = tagged.join(first_day.select("patient_id", "event_date", "territory_id"),
                               ["patient_id", "event_date", "territory_id"], "left_semi")
    new = (first_tagged.groupBy("grain", "period_start", "territory_id")
           .agg(F.count_distinct("patient_id").alias("value"))
           .withColumn("metric", F.lit("NEW_PATIENTS")))
    periods = F.array(*[F.struct(F.lit("MONTH").alias("grain"), F.lit(m).alias("period_start"))
                        for m in months],
                      *[F.struct(F.lit("WEEK").alias("grain"), F.lit(w).alias("period_start"))
                        for w in weeks])
    grid = (_territory_grid(zips, [UNKNOWN])
            .select("territory_id", F.explode(periods).alias("pr"))
            .select("territory_id", "pr.*",
                    F.explode(F.array(F.lit("TX_PATIENTS"), F.lit("NEW_PATIENTS")))
                    .alias("metric")))
    keys = ["grain", "period_start", "territory_id", "metric"]
    facts = tx.unionByName(new)
    return (grid.join(facts, keys, "left")
            .select(*keys, F.coalesce("value", F.lit(0)).cast("bigint").alias("value")))


def cumulative_to_daily(events: DataFrame) -> DataFrame:
    """Per-reading increments of cumulative counters per (user, event type).

    The first reading, or one after a null, keeps its own value; decreases
    stay negative.  The previous reading comes from a range-partitioned scan
    in (user, event type, ts, event_id) order, so one very active user is
    spread over many tasks instead of one window partition.
    """
    cols = ["event_id", "user_id", "event_type", "ts", "value"]
    with_prev = previous_value(events.select(*cols), ["user_id", "event_type"],
                               ["ts", "event_id"], "value", "prev")
    prev = F.col("prev")
    return with_prev.select(*cols, F.when(prev.isNull(), F.col("value"))
                            .otherwise(F.col("value") - prev).alias("delta"))


def web_metrics(events: DataFrame) -> DataFrame:
    """Daily web metrics: users, engagement per user and day-over-day deltas.

    Sessions are views, form submissions signups and downloads purchases; a
    user with any event counts for the day.  Deltas compare each day with the
    previous day present (a window over calendar days only).
    """
    of_type = lambda name: F.col("event_type") == name
    daily = events.groupBy(F.to_date("ts").alias("load_date")).agg(
        F.count_distinct("user_id").alias("daily_users"),
        F.coalesce(F.sum(F.when(of_type("view"), F.col("value"))), F.lit(0.0)).alias("engaged_value"),
        F.count_if(of_type("click")).alias("clicks"),
        F.count_if(of_type("purchase")).alias("downloads"),
        F.count_if(of_type("signup")).alias("form_submissions"))
    w = Window.orderBy("load_date")
    out = daily.withColumn("engagement_per_user",
                           F.try_divide(F.col("engaged_value"), F.col("daily_users")))
    for c in ("clicks", "downloads", "form_submissions"):
        out = out.withColumn(f"{c}_delta", F.col(c) - F.coalesce(F.lag(c).over(w), F.lit(0)))
    return out


# DuckDB statement of the account order windows (cutoff 2024-02-29, last
# Saturday 2024-02-24).
ACCOUNT_ORDER_WINDOWS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_number
                                 ORDER BY ingestion_date DESC, quantity_shipped DESC,
                                          order_date ASC NULLS LAST, invoice_date ASC NULLS LAST,
                                          account_id, account_type, ndc,
                                          ship_to_postal_code ASC NULLS LAST,
                                          is_current ASC NULLS LAST) AS rn
    FROM shipments) WHERE rn = 1
)
SELECT account_id,
       sum(quantity_shipped)::BIGINT AS units_to_date,
       coalesce(sum(quantity_shipped) FILTER (
         WHERE order_date BETWEEN DATE '2024-02-18' AND DATE '2024-02-24'), 0)::BIGINT
         AS units_last_week,
       coalesce(sum(quantity_shipped) FILTER (
         WHERE order_date BETWEEN DATE '2024-01-26' AND DATE '2024-02-24'), 0)::BIGINT
         AS units_30d,
       coalesce(sum(quantity_shipped) FILTER (
         WHERE order_date BETWEEN DATE '2023-11-27' AND DATE '2024-02-24'), 0)::BIGINT
         AS units_90d
FROM latest
WHERE order_date IS NOT NULL AND order_date <= DATE '2024-02-29'
GROUP BY account_id
"""

_LATEST_INVOICES_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_number
                                 ORDER BY ingestion_date DESC, quantity_shipped DESC,
                                          order_date ASC NULLS LAST, invoice_date ASC NULLS LAST,
                                          account_id, account_type, ndc,
                                          ship_to_postal_code ASC NULLS LAST,
                                          is_current ASC NULLS LAST) AS rn
    FROM shipments) WHERE rn = 1
)"""

# DuckDB statement of new ordering accounts per month and type.
FIRST_ORDER_ACCOUNTS_SQL = f"""
WITH {_LATEST_INVOICES_CTE},
o AS (SELECT account_id, order_date, upper(trim(account_type)) AS account_type FROM latest
      WHERE quantity_shipped > 0 AND order_date IS NOT NULL AND order_date <= DATE '2024-02-29'),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id
                     ORDER BY order_date, account_type ASC NULLS LAST) AS rn FROM o) WHERE rn = 1)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, account_type,
       count(*) AS new_accounts
FROM f GROUP BY 1, 2
"""

# DuckDB statement of the yearly channel split.
CHANNEL_SPLIT_SQL = f"""
WITH {_LATEST_INVOICES_CTE},
p AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year,
         CASE WHEN upper(trim(account_type)) = 'SPECIALTY PHARMACY' THEN 'SPECIALTY_PHARMACY'
              ELSE 'HCO' END AS channel,
         CAST(sum(quantity_shipped) AS BIGINT) AS units
  FROM latest WHERE order_date BETWEEN DATE '2019-01-01' AND DATE '2024-02-29'
  GROUP BY 1, 2
)
SELECT year, channel, units,
       CASE WHEN sum(units) OVER (PARTITION BY year) = 0 THEN NULL
            ELSE round(100.0 * units / sum(units) OVER (PARTITION BY year), 2) END AS share_pct
FROM p
"""

# DuckDB statement of target-account activity (cutoff 2024-02-29).
TARGET_ACCOUNT_ACTIVITY_SQL = f"""
WITH {_LATEST_INVOICES_CTE},
t AS (SELECT DISTINCT account_id, upper(trim(account_type)) AS account_type FROM shipments
      WHERE upper(trim(account_type)) IN ('HOSPITAL', 'CLINIC', 'HOME INFUSION')),
a AS (
  SELECT account_id,
         bool_or(order_date BETWEEN DATE '2023-03-01' AND DATE '2024-02-29') AS active,
         bool_or(order_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29') AS this_month,
         bool_or(order_date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31') AS last_month
  FROM latest WHERE quantity_shipped > 0 GROUP BY account_id
)
SELECT t.account_type, count(*) AS targets,
       count(*) FILTER (WHERE a.active) AS active,
       count(*) FILTER (WHERE a.this_month) AS this_month,
       count(*) FILTER (WHERE a.last_month) AS last_month
FROM t LEFT JOIN a ON a.account_id = t.account_id GROUP BY t.account_type
"""


def _net_dispensed_sql() -> str:
    from claimweave.plans.master import _ZIP5
    return f"""
WITH zt AS (
  SELECT zipcode, territory_id FROM (
    SELECT *, row_number() OVER (PARTITION BY zipcode
                                 ORDER BY territory_id, territory_name, region_id,
                                          region_name) AS rn
    FROM zip_territory) WHERE rn = 1
),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_number
                                 ORDER BY ingestion_date DESC, quantity_shipped DESC,
                                          order_date ASC NULLS LAST, invoice_date ASC NULLS LAST,
                                          account_id, account_type, ndc,
                                          ship_to_postal_code ASC NULLS LAST,
                                          is_current ASC NULLS LAST) AS rn
    FROM shipments WHERE is_current) WHERE rn = 1
)
SELECT invoice_date, coalesce(zt.territory_id, 'UNKNOWN') AS territory_id,
       CAST(sum(quantity_shipped) AS BIGINT) AS units, count(DISTINCT invoice_number) AS invoices
FROM l LEFT JOIN zt ON zt.zipcode = TRY_CAST({_ZIP5.format(c='ship_to_postal_code')} AS BIGINT)
WHERE quantity_shipped > 0 AND invoice_date IS NOT NULL
GROUP BY 1, 2
"""


# DuckDB statement of net dispensed units per day and territory.
NET_DISPENSED_SQL = _net_dispensed_sql()


def _period_to_date_sql() -> str:
    from claimweave.plans.claims import CLAIM_EVENTS_CTE
    from claimweave.plans.master import ZIP_TERRITORY_ASSIGN_SQL
    starts = {"ltd": "2023-06-01", "ytd": "2024-01-01", "qtd": "2024-01-01", "mtd": "2024-02-01"}
    counts = ", ".join(
        f"count(DISTINCT CASE WHEN event_date >= DATE '{d}' THEN {col} END) AS {pre}_{n}"
        for pre, col in (("p", "patient_id"), ("n", "npi")) for n, d in starts.items())
    return f"""
WITH {CLAIM_EVENTS_CTE},
terr AS ({ZIP_TERRITORY_ASSIGN_SQL}),
ev AS (SELECT e.patient_id, e.npi, e.event_date, coalesce(t.territory_id, 'UNKNOWN') AS territory_id
       FROM events e LEFT JOIN terr t ON t.npi = e.npi
       WHERE e.kind = 'TX_NEW' AND e.event_date >= DATE '2020-08-01'),
agg AS (SELECT territory_id, {counts} FROM ev GROUP BY territory_id
        UNION ALL SELECT 'ALL', {counts} FROM ev),
lng AS (SELECT territory_id, 'NEW_THERAPY_PATIENTS' AS metric, p_ltd AS ltd, p_ytd AS ytd,
               p_qtd AS qtd, p_mtd AS mtd FROM agg
        UNION ALL SELECT territory_id, 'NEW_THERAPY_PRESCRIBERS', n_ltd, n_ytd, n_qtd, n_mtd
        FROM agg),
grid AS (SELECT territory_id FROM zip_territory UNION SELECT 'UNKNOWN' UNION SELECT 'ALL')
SELECT g.territory_id, m.metric, coalesce(l.ltd, 0) AS ltd, coalesce(l.ytd, 0) AS ytd,
       coalesce(l.qtd, 0) AS qtd, coalesce(l.mtd, 0) AS mtd
FROM grid g
JOIN (VALUES ('NEW_THERAPY_PATIENTS'), ('NEW_THERAPY_PRESCRIBERS')) m(metric) ON true
LEFT JOIN lng l ON l.territory_id = g.territory_id AND l.metric = m.metric
"""


# DuckDB statement of period-to-date new-therapy patients and prescribers.
PERIOD_TO_DATE_SQL = _period_to_date_sql()

# DuckDB statement of counter increments (nulls first in ascending order, as in Spark).
CUMULATIVE_TO_DAILY_SQL = """
SELECT event_id, user_id, event_type, ts, value,
       CASE WHEN lag(value) OVER w IS NULL THEN value ELSE value - lag(value) OVER w END AS delta
FROM events
WINDOW w AS (PARTITION BY user_id, event_type ORDER BY ts ASC NULLS FIRST,
             event_id ASC NULLS FIRST)
"""


def _series_sqls():
    from claimweave.plans.claims import CLAIM_EVENTS_CTE
    from claimweave.plans.master import _ZIP5, ZIP_TERRITORY_ASSIGN_SQL
    head = f"""
WITH {CLAIM_EVENTS_CTE},
terr AS ({ZIP_TERRITORY_ASSIGN_SQL})"""
    zt = """
zt AS (SELECT zipcode, territory_id FROM (
         SELECT *, row_number() OVER (PARTITION BY zipcode ORDER BY territory_id, territory_name,
                                      region_id, region_name) AS rn FROM zip_territory)
       WHERE rn = 1)"""
    fact = head + f""",{zt},{_LATEST_INVOICES_CTE},
ev AS (SELECT e.patient_id, e.npi, e.event_date, coalesce(t.territory_id, 'UNKNOWN') AS territory_id
       FROM events e LEFT JOIN terr t ON t.npi = e.npi WHERE e.kind LIKE 'TX%'),
fi AS (SELECT patient_id, min(event_date) AS fd FROM events WHERE kind LIKE 'TX%' GROUP BY 1),
d1 AS (SELECT event_date, territory_id, 'TX_PATIENTS' AS metric,
              count(DISTINCT patient_id) AS value FROM ev GROUP BY 1, 2
       UNION ALL SELECT event_date, territory_id, 'PRESCRIBERS', count(DISTINCT npi)
       FROM ev GROUP BY 1, 2
       UNION ALL SELECT ev.event_date, ev.territory_id, 'NEW_PATIENTS',
                        count(DISTINCT ev.patient_id)
       FROM ev JOIN fi ON fi.patient_id = ev.patient_id AND fi.fd = ev.event_date GROUP BY 1, 2),
u AS (SELECT order_date AS event_date, coalesce(zt.territory_id, 'UNKNOWN') AS territory_id,
             'UNITS' AS metric, sum(quantity_shipped) AS value
      FROM latest LEFT JOIN zt
        ON zt.zipcode = TRY_CAST({_ZIP5.format(c='ship_to_postal_code')} AS BIGINT)
      WHERE order_date BETWEEN DATE '2019-01-01' AND DATE '2024-02-29' GROUP BY 1, 2)
SELECT event_date, territory_id, metric, CAST(value AS BIGINT) AS value
FROM (SELECT * FROM d1 UNION ALL SELECT * FROM u) WHERE value <> 0
"""
    dense = head + """,
ev AS (SELECT e.patient_id, e.npi, e.event_date, coalesce(t.territory_id, 'UNKNOWN') AS territory_id
       FROM events e LEFT JOIN terr t ON t.npi = e.npi
       WHERE e.kind = 'TX_NEW' AND e.event_date >= DATE '2020-08-01'),
months AS (SELECT CAST(generate_series AS DATE) AS ps FROM
           generate_series(DATE '2023-06-01', DATE '2024-02-01', INTERVAL 1 MONTH)),
weeks AS (SELECT CAST(generate_series AS DATE) AS ps FROM
          generate_series(DATE '2023-05-26', DATE '2024-02-23', INTERVAL 7 DAY)),
tg AS (SELECT patient_id, npi, event_date, territory_id, 'MONTH' AS grain,
              CAST(date_trunc('month', event_date) AS DATE) AS ps FROM ev
       UNION ALL
       SELECT patient_id, npi, event_date, territory_id, 'WEEK',
              CAST(event_date - CAST((dayofweek(event_date) + 2) % 7 AS INTEGER) AS DATE) FROM ev),
tv AS (SELECT * FROM tg WHERE (grain = 'MONTH' AND ps IN (SELECT ps FROM months))
                           OR (grain = 'WEEK' AND ps IN (SELECT ps FROM weeks))),
fd AS (SELECT patient_id, event_date, territory_id FROM (
         SELECT *, row_number() OVER (PARTITION BY patient_id
                                      ORDER BY event_date, npi ASC NULLS LAST) AS rn FROM ev)
       WHERE rn = 1),
facts AS (SELECT grain, ps, territory_id, 'TX_PATIENTS' AS metric,
                 count(DISTINCT patient_id) AS value FROM tv GROUP BY 1, 2, 3
          UNION ALL
          SELECT tv.grain, tv.ps, tv.territory_id, 'NEW_PATIENTS', count(DISTINCT tv.patient_id)
          FROM tv JOIN fd ON fd.patient_id = tv.patient_id AND fd.event_date = tv.event_date
                         AND fd.territory_id = tv.territory_id
          GROUP BY 1, 2, 3),
periods AS (SELECT 'MONTH' AS grain, ps FROM months UNION ALL SELECT 'WEEK', ps FROM weeks),
tids AS (SELECT territory_id FROM zip_territory UNION SELECT 'UNKNOWN'),
mets AS (SELECT * FROM (VALUES ('TX_PATIENTS'), ('NEW_PATIENTS')) v(metric))
SELECT p.grain, p.ps AS period_start, t.territory_id, m.metric,
       coalesce(f.value, 0) AS value
FROM periods p JOIN tids t ON true JOIN mets m ON true
LEFT JOIN facts f ON f.grain = p.grain AND f.ps = p.ps AND f.territory_id = t.territory_id
                 AND f.metric = m.metric
"""
    return fact, dense


# DuckDB statements of the daily metric fact and the dense series.
METRIC_FACT_SQL, DENSE_TIME_SERIES_SQL = _series_sqls()
