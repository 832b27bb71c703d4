"""Subscription jobs over a plan-change log.

``subscriptions`` has one row per plan change (customer_id, plan_id,
start_date); a plan holds until the customer's next row. Exact repeated rows
are data errors and count once. A customer's history is ordered by
start_date, then plan_id, so two changes on one day still have an order.
"""

from __future__ import annotations

import calendar
import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import month_start
from tessera.functions.numeric import percent, trunc_div
from tessera.operators.history import date_state_key, decode_date_state, first_times, latest_date_state, moves, state_as_of, with_neighbours
from tessera.operators.storage import replace_table, table_root
from tessera.plans.sqltext import pct_sql
from tessera.sources import read_table

# Plan ids and their names.
PLAN_NAMES = {0: "trial", 1: "basic monthly", 2: "pro monthly", 3: "pro annual", 4: "churn"}
TRIAL, BASIC, PRO, ANNUAL, CHURN = 0, 1, 2, 3, 4
ORDER = ["start_date", "plan_id"]
# Price of each paid plan and the months it covers.
PRICES = {BASIC: (Decimal("9.90"), 1), PRO: (Decimal("19.90"), 1), ANNUAL: (Decimal("199.00"), 12)}
LAST_DAY = dt.date(2025, 12, 31)


def plan_name(col: str = "plan_id"):
    expr = None
    for pid, name in PLAN_NAMES.items():
        expr = (F.when if expr is None else expr.when)(F.col(col) == pid, F.lit(name))
    return expr


def distinct_changes(subs: DataFrame) -> DataFrame:
    return subs.select("customer_id", "plan_id", "start_date").dropDuplicates()


def journey(subs: DataFrame) -> DataFrame:
    """Plan history with days and calendar months since the previous change."""
    n = with_neighbours(distinct_changes(subs), "customer_id", ORDER, "plan_id")
    prev = F.col("prev_start_date")
    months = (F.year("start_date") - F.year(prev)) * 12 + (F.month("start_date") - F.month(prev))
    return n.select(
        "customer_id",
        "plan_id",
        plan_name().alias("plan_name"),
        "start_date",
        F.datediff("start_date", prev).alias("days_since_previous"),
        months.cast("int").alias("months_since_previous"),
    )


def churn_overview(subs: DataFrame) -> DataFrame:
    """Customers seen, customers who ever churned, churn share to one place."""
    per = subs.groupBy("customer_id").agg(F.max(F.col("plan_id") == CHURN).alias("churned"))
    return per.agg(F.count(F.lit(1)).alias("customers"), F.count_if("churned").alias("churned")).select(
        "customers", "churned", percent("churned", "customers", places=1).alias("churn_percent")
    )


def trials_by_month(subs: DataFrame) -> DataFrame:
    """Distinct customers starting a trial per calendar month."""
    return (
        subs.where(F.col("plan_id") == TRIAL)
        .groupBy(month_start("start_date").alias("month_start"))
        .agg(F.count_distinct("customer_id").alias("trials"))
    )


def starts_after(subs: DataFrame, year: int = 2024) -> DataFrame:
    """Distinct plan starts dated after 31 December of ``year``, per plan."""
    return (
        distinct_changes(subs)
        .where(F.col("start_date") > F.lit(dt.date(year, 12, 31)))
        .groupBy("plan_id")
        .agg(F.count(F.lit(1)).alias("starts"))
        .select("plan_id", plan_name().alias("plan_name"), "starts")
    )


def _with_total_customers(df: DataFrame, subs: DataFrame) -> DataFrame:
    """Attach the number of distinct customers as column ``_all`` (a scalar subquery)."""
    return df.withColumn("_all", subs.agg(F.count_distinct("customer_id")).scalar())


def after_trial(subs: DataFrame) -> DataFrame:
    """The plan that directly follows each customer's first trial, with shares."""
    w = Window.partitionBy("customer_id").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, 0)
    n = with_neighbours(distinct_changes(subs), "customer_id", ORDER, "plan_id").withColumn(
        "_trials", F.sum((F.col("plan_id") == TRIAL).cast("int")).over(w)
    )
    nxt = n.where((F.col("plan_id") == TRIAL) & (F.col("_trials") == 1) & F.col("next_plan_id").isNotNull())
    counts = nxt.groupBy(F.col("next_plan_id").alias("plan_id")).agg(F.count(F.lit(1)).alias("customers"))
    return _with_total_customers(counts, subs).select(
        "plan_id",
        plan_name().alias("plan_name"),
        "customers",
        percent("customers", "_all", places=1).alias("percent"),
    )


def trial_churn(subs: DataFrame) -> DataFrame:
    """Customers whose first trial is directly followed by churn, and their share of all customers."""
    moved = after_trial(subs).agg(
        F.coalesce(F.sum(F.when(F.col("plan_id") == CHURN, F.col("customers"))), F.lit(0)).alias("customers")
    )
    return _with_total_customers(moved, subs).select(
        "customers", percent("customers", "_all", places=1).alias("percent")
    )


def plan_mix(subs: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Customers holding each plan on ``as_of`` and their share of all customers."""
    held = state_as_of(distinct_changes(subs), "customer_id", ORDER, "plan_id", as_of)
    counts = held.groupBy("plan_id").agg(F.count(F.lit(1)).alias("customers"))
    return _with_total_customers(counts, subs).select(
        "plan_id",
        plan_name().alias("plan_name"),
        "customers",
        percent("customers", "_all", places=1).alias("percent"),
    )


def annual_upgrades(subs: DataFrame, until: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Distinct customers with an annual plan start on or before ``until``."""
    return subs.where((F.col("plan_id") == ANNUAL) & (F.col("start_date") <= F.lit(until))).agg(
        F.count_distinct("customer_id").alias("customers")
    )


def trial_to_annual_days(subs: DataFrame) -> DataFrame:
    """Days from earliest trial start to earliest annual start, per converting customer."""
    firsts = first_times(subs, "customer_id", "start_date", "plan_id", {"trial": TRIAL, "annual": ANNUAL})
    return firsts.where(F.col("trial").isNotNull() & F.col("annual").isNotNull()).select(
        "customer_id", F.datediff("annual", "trial").alias("days")
    )


def days_to_annual(subs: DataFrame) -> DataFrame:
    """Converting customers and their mean whole days from trial to annual."""
    return trial_to_annual_days(subs).agg(
        F.count(F.lit(1)).alias("customers"),
        trunc_div(F.sum(F.col("days").cast("long")), F.count(F.lit(1))).cast("int").alias("mean_days"),
    )


def conversion_buckets(subs: DataFrame, width: int = 30) -> DataFrame:
    """Histogram of trial-to-annual days in buckets of ``width`` days."""
    b = (
        trial_to_annual_days(subs)
        .where(F.col("days") >= 0)
        .groupBy(F.floor(F.col("days") / F.lit(width)).cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    low = F.col("bucket") * width
    label = F.concat(low.cast("string"), F.lit("-"), (low + width - 1).cast("string"), F.lit(" days"))
    return b.select("bucket", label.alias("label"), "customers")


def downgrades(
    subs: DataFrame, source: int = PRO, target: int = BASIC, until: dt.date = dt.date(2024, 12, 31)
) -> DataFrame:
    """Direct moves from ``source`` to ``target`` dated on or before ``until``."""
    n = with_neighbours(distinct_changes(subs), "customer_id", ORDER, "plan_id")
    m = n.where(
        (F.col("plan_id") == source)
        & (F.col("next_plan_id") == target)
        & (F.col("next_start_date") <= F.lit(until))
    )
    return m.agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("customer_id").alias("customers"))


def monthly_flows(subs: DataFrame) -> DataFrame:
    """Moves from each plan to the next per calendar month of the later row."""
    m = moves(distinct_changes(subs), "customer_id", ORDER, "plan_id")
    return m.groupBy(
        month_start("moved_at").alias("month_start"),
        F.col("from_state").alias("from_plan"),
        F.col("to_state").alias("to_plan"),
    ).agg(F.count(F.lit(1)).alias("moves"))


def months_between(earlier, later):
    """Calendar months from one date's month to another's."""
    return (F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)


def payments(subs: DataFrame, prices: dict[int, tuple[Decimal, int]] = PRICES, until: dt.date = LAST_DAY) -> DataFrame:
    """Every payment due up to ``until``, numbered per customer by date.

    A plan is paid on the day it starts and on that day of every later month
    (or every 12 months), on the month's last day where it has no such day,
    for as long as the plan holds. Nothing is credited or refunded.
    """
    n = with_neighbours(distinct_changes(subs), "customer_id", ORDER, "plan_id")
    price, every = F.lit(None).cast("decimal(10,2)"), F.lit(None).cast("int")
    for plan, (amount, months) in prices.items():
        price = F.when(F.col("plan_id") == plan, F.lit(amount).cast("decimal(10,2)")).otherwise(price)
        every = F.when(F.col("plan_id") == plan, months).otherwise(every)
    held = n.withColumn("_end", F.least(F.lit(until), F.date_sub("next_start_date", 1))).withColumn("_every", every)
    held = held.where(F.col("_every").isNotNull() & (F.col("start_date") <= F.col("_end")))
    times = F.sequence(F.lit(0), F.floor(months_between("start_date", "_end") / F.col("_every")).cast("int"))
    due = held.withColumn("_time", F.explode(times)).withColumn("payment_date", F.add_months("start_date", F.col("_time") * F.col("_every")))
    number = F.row_number().over(Window.partitionBy("customer_id").orderBy("payment_date")).cast("int")
    return due.where(F.col("payment_date") <= F.col("_end")).select(
        "customer_id", "payment_date", "plan_id", price.alias("amount"), number.alias("payment_no")
    )


PAYMENTS_SQL = """
WITH h AS (SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS e FROM (SELECT DISTINCT * FROM subscriptions)),
p AS (SELECT customer_id, plan_id, e, start_date + to_months(CAST(k * CASE plan_id WHEN 3 THEN 12 ELSE 1 END AS INT)) AS d
      FROM h, range(0, 60) r(k) WHERE plan_id IN (1, 2, 3))
SELECT customer_id, CAST(d AS DATE) AS payment_date, plan_id, CAST(CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 ELSE 199 END AS DECIMAL(10, 2)) AS amount,
       CAST(row_number() OVER (PARTITION BY customer_id ORDER BY d) AS INT) AS payment_no
FROM p WHERE d <= DATE '2025-12-31' AND (e IS NULL OR d < e)
"""


def retention(subs: DataFrame, until: dt.date = LAST_DAY) -> DataFrame:
    """Of the customers who started in each month, those still subscribed at the end of each later month.

    A customer's state at a month's end is their last row up to then. Months in
    which it holds are not listed one by one: each stretch of subscribed months
    adds one at its first and takes one away after its last, and running sums
    over the cohorts give the table.
    """
    complete = until.day == calendar.monthrange(until.year, until.month)[1]
    last = until.replace(day=1) if complete else (until.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    changes = subs.withColumn("month", month_start("start_date"))
    latest = changes.groupBy("customer_id", "month").agg(F.max(date_state_key("start_date", "plan_id")).alias("_k"))
    of_customer = Window.partitionBy("customer_id")
    states = latest.select(
        F.min("month").over(of_customer).alias("cohort_month"),
        "month",
        F.lead("month").over(of_customer.orderBy("month")).alias("next_month"),
        (decode_date_state(F.col("_k"))[1] != CHURN).alias("subscribed"),
    )
    sizes = states.where(F.col("month") == F.col("cohort_month")).groupBy("cohort_month").agg(F.count(F.lit(1)).alias("customers"))
    starts = F.struct(months_between("cohort_month", "month").alias("months_after"), F.lit(1).alias("change"))
    ends = F.struct(months_between("cohort_month", "next_month").alias("months_after"), F.lit(-1).alias("change"))
    moved = states.where("subscribed").select("cohort_month", F.inline(F.array(starts, ends)))
    moved = moved.groupBy("cohort_month", "months_after").agg(F.sum("change").alias("change"))
    table = sizes.where(F.col("cohort_month") <= F.lit(last)).withColumn(
        "months_after", F.explode(F.sequence(F.lit(0), months_between("cohort_month", F.lit(last))))
    )
    so_far = Window.partitionBy("cohort_month").orderBy("months_after").rowsBetween(Window.unboundedPreceding, 0)
    held = F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("retained")
    out = table.join(moved, ["cohort_month", "months_after"], "left").select("cohort_month", "months_after", "customers", held)
    return out.withColumn("percent", 100 * F.col("retained") / F.col("customers"))


RETENTION_SQL = """
WITH s AS (SELECT DISTINCT * FROM subscriptions), c AS (SELECT customer_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS cohort_month FROM s GROUP BY 1),
m AS (SELECT *, last_day(CAST(cohort_month + to_months(CAST(k AS INT)) AS DATE)) AS e FROM c, range(0, 60) r(k)),
a AS (SELECT m.cohort_month, m.k, m.customer_id, arg_max(s.plan_id, (s.start_date, s.plan_id)) AS p
      FROM m JOIN s ON s.customer_id = m.customer_id AND s.start_date <= m.e WHERE m.e <= DATE '2025-12-31' GROUP BY ALL)
SELECT cohort_month, CAST(k AS INT) AS months_after, count(*) AS customers, count(*) FILTER (p <> 4) AS retained, 100.0 * count(*) FILTER (p <> 4) / count(*) AS percent
FROM a GROUP BY 1, 2
"""


def churn_risk(
    subs: DataFrame, as_of: dt.date = dt.date(2025, 9, 30), days: int = 90, step: int = 30, steps: int = 24, trust: float = 20.0
) -> DataFrame:
    """Chance of every current subscriber to churn within ``days`` after ``as_of``.

    Learned from the same question asked in the past: at up to ``steps``
    earlier dates, ``step`` days apart and old enough for the answer to be
    known by ``as_of``, who subscribed, to which plan and for how long, and did
    they churn in time? Answers count half after half a year. The chance is the
    share that churned among those with the same plan and time on it (in
    stretches of 30 days); the fewer there were, the more it leans on the share
    of the whole plan, and that on the share of all. Rows dated after ``as_of``
    are never read.
    """
    known = distinct_changes(subs).where(F.col("start_date") <= F.lit(as_of))
    order = Window.partitionBy("customer_id").orderBy(*ORDER)
    rows = known.select(
        "customer_id", "plan_id", "start_date",
        F.lead("start_date").over(order).alias("next_date"),
        F.min(F.when(F.col("plan_id") == CHURN, F.col("start_date"))).over(order.rowsBetween(1, Window.unboundedFollowing)).alias("churn_date"),
    ).where(F.col("plan_id") != CHURN)

    def stretch(at):
        return F.floor(F.datediff(at, "start_date") / 30)

    asked = rows.withColumn("time", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
    asked = asked.withColumn("at", F.date_sub(F.lit(as_of), F.col("time") * step + days))
    asked = asked.where((F.col("start_date") <= F.col("at")) & (F.col("next_date").isNull() | (F.col("at") < F.col("next_date"))))
    weight = F.pow(F.lit(0.5), F.col("time") * step / 182.0)
    churned = F.coalesce(F.col("churn_date") <= F.date_add("at", days), F.lit(False)).cast("int")
    cells = asked.groupBy("plan_id", stretch("at").alias("stretch")).agg(F.sum(weight).alias("n"), F.sum(weight * churned).alias("churned"))
    plans = cells.groupBy("plan_id").agg(F.sum("n").alias("plan_n"), F.sum("churned").alias("plan_churned"))
    overall = cells.agg((F.coalesce(F.sum("churned"), F.lit(0.0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0.0)) + 10)).scalar()

    def leaning(churned: str, n: str, on):
        return (F.coalesce(churned, F.lit(0.0)) + trust * on) / (F.coalesce(n, F.lit(0.0)) + trust)

    current = rows.where(F.col("next_date").isNull()).withColumn("stretch", stretch(F.lit(as_of)))
    current = current.join(plans, "plan_id", "left").join(cells, ["plan_id", "stretch"], "left")
    chance = leaning("churned", "n", leaning("plan_churned", "plan_n", overall))
    return current.select("customer_id", "plan_id", chance.alias("churn_probability"))


def current_plans(subs: DataFrame) -> DataFrame:
    """Each customer's latest row by (start_date, plan_id)."""
    latest = latest_date_state(subs, "customer_id", "start_date", "plan_id")
    return latest.select("customer_id", "plan_id", plan_name().alias("plan_name"), "start_date")


def _subs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscriptions")


def journey_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return journey(_subs(spark, data_dir))


def churn_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_overview(_subs(spark, data_dir))


def trials_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trials_by_month(_subs(spark, data_dir))


def starts_after_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return starts_after(_subs(spark, data_dir))


def after_trial_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return after_trial(_subs(spark, data_dir))


def trial_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trial_churn(_subs(spark, data_dir))


def plan_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_mix(_subs(spark, data_dir))


def annual_upgrades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_upgrades(_subs(spark, data_dir))


def days_to_annual_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return days_to_annual(_subs(spark, data_dir))


def conversion_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion_buckets(_subs(spark, data_dir))


def downgrades_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return downgrades(_subs(spark, data_dir))


def monthly_flows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_flows(_subs(spark, data_dir))


# Reference SQL (DuckDB dialect, raw tables as views).

_PLAN_NAME_SQL = (
    "CASE {c} WHEN 0 THEN 'trial' WHEN 1 THEN 'basic monthly' WHEN 2 THEN 'pro monthly' "
    "WHEN 3 THEN 'pro annual' WHEN 4 THEN 'churn' END"
)
_DISTINCT_SQL = "(SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions)"
_ORDERED_SQL = f"""
SELECT customer_id, plan_id, start_date,
       lag(plan_id) OVER w AS prev_plan, lag(start_date) OVER w AS prev_start,
       lead(plan_id) OVER w AS next_plan, lead(start_date) OVER w AS next_start,
       row_number() OVER w AS rn
FROM {_DISTINCT_SQL} s WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)
"""
_ALL_CUSTOMERS_SQL = "(SELECT COUNT(DISTINCT customer_id) FROM subscriptions)"

JOURNEY_SQL = f"""
SELECT customer_id, plan_id, {_PLAN_NAME_SQL.format(c='plan_id')} AS plan_name, start_date,
       CAST(start_date - prev_start AS INTEGER) AS days_since_previous,
       CAST(12 * (year(start_date) - year(prev_start)) + month(start_date) - month(prev_start) AS INTEGER)
         AS months_since_previous
FROM ({_ORDERED_SQL})
"""

CHURN_OVERVIEW_SQL = f"""
WITH c AS (SELECT COUNT(DISTINCT customer_id) AS customers,
                  COUNT(DISTINCT customer_id) FILTER (WHERE plan_id = 4) AS churned FROM subscriptions)
SELECT customers, churned, {pct_sql('churned', 'customers', places=1)} AS churn_percent FROM c
"""

TRIALS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, COUNT(DISTINCT customer_id) AS trials
FROM subscriptions WHERE plan_id = 0 GROUP BY 1
"""

STARTS_AFTER_SQL = f"""
SELECT plan_id, {_PLAN_NAME_SQL.format(c='plan_id')} AS plan_name, COUNT(*) AS starts
FROM {_DISTINCT_SQL} d WHERE start_date > DATE '2024-12-31' GROUP BY plan_id
"""

AFTER_TRIAL_SQL = f"""
WITH o AS ({_ORDERED_SQL}),
ft AS (SELECT customer_id, MIN(rn) AS rn FROM o WHERE plan_id = 0 GROUP BY 1),
nx AS (SELECT o.plan_id FROM o JOIN ft ON o.customer_id = ft.customer_id AND o.rn = ft.rn + 1),
c AS (SELECT plan_id, COUNT(*) AS customers FROM nx GROUP BY 1)
SELECT plan_id, {_PLAN_NAME_SQL.format(c='plan_id')} AS plan_name, customers,
       {pct_sql('customers', _ALL_CUSTOMERS_SQL, places=1)} AS percent FROM c
"""

PLAN_MIX_SQL = f"""
WITH r AS (SELECT customer_id, plan_id, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS k
      FROM {_DISTINCT_SQL} d WHERE start_date <= DATE '2024-12-31'),
c AS (SELECT plan_id, COUNT(*) AS customers FROM r WHERE k = 1 GROUP BY 1)
SELECT plan_id, {_PLAN_NAME_SQL.format(c='plan_id')} AS plan_name, customers,
       {pct_sql('customers', _ALL_CUSTOMERS_SQL, places=1)} AS percent FROM c
"""

ANNUAL_UPGRADES_SQL = """
SELECT COUNT(DISTINCT customer_id) AS customers FROM subscriptions
WHERE plan_id = 3 AND start_date <= DATE '2024-12-31'
"""

_TRIAL_TO_ANNUAL_SQL = """
SELECT customer_id, CAST(MIN(start_date) FILTER (WHERE plan_id = 3) - MIN(start_date) FILTER (WHERE plan_id = 0) AS BIGINT) AS days
FROM subscriptions GROUP BY 1
HAVING COUNT(*) FILTER (WHERE plan_id = 0) > 0 AND COUNT(*) FILTER (WHERE plan_id = 3) > 0
"""

DAYS_TO_ANNUAL_SQL = f"""
SELECT COUNT(*) AS customers,
       CAST(CASE WHEN COUNT(*) > 0 THEN (CASE WHEN SUM(days) < 0 THEN -((-SUM(days)) // COUNT(*)) ELSE SUM(days) // COUNT(*) END) END AS INTEGER) AS mean_days
FROM ({_TRIAL_TO_ANNUAL_SQL})
"""

CONVERSION_BUCKETS_SQL = f"""
SELECT CAST(days // 30 AS INTEGER) AS bucket,
       CAST((days // 30) * 30 AS VARCHAR) || '-' || CAST((days // 30) * 30 + 29 AS VARCHAR) || ' days' AS label,
       COUNT(*) AS customers
FROM ({_TRIAL_TO_ANNUAL_SQL}) WHERE days >= 0 GROUP BY 1, 2
"""

DOWNGRADES_SQL = f"""
SELECT COUNT(*) AS moves, COUNT(DISTINCT customer_id) AS customers FROM ({_ORDERED_SQL})
WHERE plan_id = 2 AND next_plan = 1 AND next_start <= DATE '2024-12-31'
"""

MONTHLY_FLOWS_SQL = f"""
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, prev_plan AS from_plan,
       plan_id AS to_plan, COUNT(*) AS moves
FROM ({_ORDERED_SQL}) WHERE rn > 1 GROUP BY 1, 2, 3
"""

CURRENT_PLANS_SQL = f"""
SELECT customer_id, plan_id, {_PLAN_NAME_SQL.format(c='plan_id')} AS plan_name, start_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS r FROM subscriptions)
WHERE r = 1
"""

TRIAL_CHURN_SQL = f"""
WITH a AS ({AFTER_TRIAL_SQL}),
c AS (SELECT CAST(COALESCE(SUM(customers), 0) AS BIGINT) AS customers FROM a WHERE plan_id = 4)
SELECT customers, {pct_sql('customers', _ALL_CUSTOMERS_SQL, places=1)} AS percent FROM c
"""


def payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the payments as a new version and return them."""
    return replace_table(payments(_subs(spark, data_dir)), table_root(spark, "payments"))


def retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention(_subs(spark, data_dir))


def churn_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_risk(_subs(spark, data_dir))
