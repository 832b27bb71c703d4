"""Bank ledger jobs: node allocations and customer transaction balances.

Inputs are ``customer_nodes`` (allocation intervals of a customer to a node,
both ends inclusive, ``9999-12-31`` meaning still open) and
``customer_transactions`` (one row per transaction; identical rows are
separate transactions, so they are never deduplicated).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import month_start
from tessera.functions.numeric import percent, trunc_div
from tessera.operators.percentiles import approx_percentiles, discrete_percentiles
from tessera.operators.tasks import tasks_for
from tessera.plans.sqltext import pct_sql
from tessera.sources import read_table

OPEN_END = dt.date(9999, 12, 31)
# Transaction types and the sign each gives its amount.
TYPE_SIGNS = {"deposit": 1, "purchase": -1, "withdrawal": -1}


def normalised_type(col: str = "txn_type"):
    return F.lower(F.trim(F.col(col)))


def signed_amount():
    """What a transaction adds to its customer's balance; NULL if its type is unknown or its amount missing."""
    t = normalised_type()
    return F.when(t == "deposit", 1).when(t.isin("purchase", "withdrawal"), -1) * F.col("txn_amount").cast("long")


def signed_transactions(transactions: DataFrame) -> DataFrame:
    """Counted transactions with a signed amount and their month.

    Known types only, non-NULL amounts only; identical rows stay separate.
    """
    return transactions.select("customer_id", month_start("txn_date").alias("month_start"), signed_amount().alias("amount")).where(
        F.col("amount").isNotNull()
    )


def monthly_closing_balances(transactions: DataFrame) -> DataFrame:
    """Net change and running closing balance per customer and active month.

    The month totals are combined map-side before the shuffle; the running
    window then only sees one row per customer-month, so a heavy customer
    adds months, not rows, to its window partition.
    """
    monthly = signed_transactions(transactions).groupBy("customer_id", "month_start").agg(
        F.sum("amount").alias("net_change")
    )
    w = Window.partitionBy("customer_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "customer_id", "month_start", "net_change", F.sum("net_change").over(w).alias("closing_balance")
    )


def daily_balances(transactions: DataFrame) -> DataFrame:
    """Lowest, highest, mean and closing daily balance of every customer and month, months without activity included.

    A balance holds until the customer's next transaction date, so each one is
    weighted by its days in the month instead of being repeated for every day.
    Months run from the customer's first counted transaction to the month of
    the latest one of any customer.
    """
    counted = transactions.select("customer_id", "txn_date", signed_amount().alias("amount")).where(F.col("amount").isNotNull())
    daily = counted.groupBy("customer_id", "txn_date").agg(F.sum("amount").alias("amount"))
    end = counted.agg(F.last_day(F.max("txn_date"))).scalar()
    order = Window.partitionBy("customer_id").orderBy("txn_date")
    held = daily.select(
        "customer_id",
        F.col("txn_date").alias("since"),
        F.coalesce(F.date_sub(F.lead("txn_date").over(order), 1), end).alias("until"),
        F.sum("amount").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("balance"),
    )
    months = F.sequence(month_start("since"), month_start("until"), F.expr("INTERVAL 1 MONTH"))
    parts = held.withColumn("month_start", F.explode(months)).withColumn("month_end", F.last_day("month_start"))
    parts = parts.withColumn("days", F.datediff(F.least("until", "month_end"), F.greatest("since", "month_start")) + 1)
    return parts.groupBy("customer_id", "month_start").agg(
        F.sum("days").cast("int").alias("days"),
        F.min("balance").alias("min_balance"),
        F.max("balance").alias("max_balance"),
        (F.sum(F.col("balance") * F.col("days")) / F.sum("days")).alias("mean_balance"),
        F.sum(F.when(F.col("until") >= F.col("month_end"), F.col("balance"))).alias("closing_balance"),
    )


DAILY_BALANCES_SQL = """
WITH t AS (SELECT customer_id, txn_date, CASE lower(trim(txn_type)) WHEN 'deposit' THEN 1 WHEN 'purchase' THEN -1 WHEN 'withdrawal' THEN -1 END * CAST(txn_amount AS BIGINT) AS a
           FROM customer_transactions),
c AS (SELECT * FROM t WHERE a IS NOT NULL),
d AS (SELECT customer_id, CAST(unnest(generate_series(min(txn_date), (SELECT last_day(max(txn_date)) FROM c), INTERVAL 1 DAY)) AS DATE) AS day FROM c GROUP BY 1),
s AS (SELECT customer_id, txn_date AS day, sum(a) AS a FROM c GROUP BY ALL),
b AS (SELECT d.customer_id, d.day, sum(s.a) OVER (PARTITION BY d.customer_id ORDER BY d.day) AS b FROM d LEFT JOIN s USING (customer_id, day))
SELECT customer_id, CAST(date_trunc('month', day) AS DATE) AS month_start, CAST(count(*) AS INT) AS days, CAST(min(b) AS BIGINT) AS min_balance,
       CAST(max(b) AS BIGINT) AS max_balance, avg(b) AS mean_balance, CAST(arg_max(b, day) AS BIGINT) AS closing_balance FROM b GROUP BY 1, 2
"""


def balance_growth(balances: DataFrame, threshold_percent: int = 5) -> DataFrame:
    """Share of customers whose last closing balance beats the first by the threshold.

    A zero or negative first balance never counts as growth.
    """
    ends = balances.groupBy("customer_id").agg(
        F.min_by("closing_balance", "month_start").alias("first"),
        F.max_by("closing_balance", "month_start").alias("last"),
    )
    grows = (F.col("first") > 0) & (F.col("last") * 100 >= F.col("first") * (100 + threshold_percent))
    return ends.agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(grows).alias("growing")
    ).select("customers", "growing", percent("growing", "customers").alias("percent"))


def type_totals(transactions: DataFrame) -> DataFrame:
    """Transactions and total amount per normalised type, unknown types included."""
    return transactions.groupBy(normalised_type().alias("txn_type")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(F.col("txn_amount").cast("long")), F.lit(0)).alias("total_amount"),
    )


def deposit_profile(transactions: DataFrame) -> DataFrame:
    """Mean deposit count and mean deposit amount per depositing customer, truncated."""
    per_customer = (
        transactions.where((normalised_type() == "deposit") & F.col("txn_amount").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            trunc_div(F.sum(F.col("txn_amount").cast("long")), F.count(F.lit(1))).alias("amount"),
        )
    )
    return per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        trunc_div(F.sum("n"), F.count(F.lit(1))).alias("mean_deposits"),
        trunc_div(F.sum("amount"), F.count(F.lit(1))).alias("mean_amount"),
    )


def active_customers(
    transactions: DataFrame, min_deposits: int = 2, purchases: int = 1, withdrawals: int = 1, at_least: bool = False
) -> DataFrame:
    """Customers per month with at least ``min_deposits`` deposits and exactly one
    purchase or exactly one withdrawal (``at_least=True``: that many or more)."""
    t = normalised_type()
    per = transactions.groupBy("customer_id", month_start("txn_date").alias("month_start")).agg(
        F.count_if(t == "deposit").alias("d"),
        F.count_if(t == "purchase").alias("p"),
        F.count_if(t == "withdrawal").alias("w"),
    )
    if at_least:
        ok = (F.col("d") >= min_deposits) & ((F.col("p") >= purchases) | (F.col("w") >= withdrawals))
    else:
        ok = (F.col("d") >= min_deposits) & ((F.col("p") == purchases) | (F.col("w") == withdrawals))
    return per.where(ok).groupBy("month_start").agg(F.count(F.lit(1)).alias("customers"))


def distinct_allocations(nodes: DataFrame) -> DataFrame:
    """Allocation rows with exact repeats removed."""
    return nodes.dropDuplicates()


def region_summary(nodes: DataFrame) -> DataFrame:
    """Allocation rows, distinct nodes and distinct customers per region."""
    return distinct_allocations(nodes).groupBy("region_id").agg(
        F.count(F.lit(1)).alias("allocations"),
        F.count_distinct("node_id").alias("nodes"),
        F.count_distinct("customer_id").alias("customers"),
    )


def node_count(nodes: DataFrame) -> DataFrame:
    """Distinct node ids across all regions."""
    return nodes.agg(F.count_distinct("node_id").alias("nodes"))


def closed_stays(nodes: DataFrame) -> DataFrame:
    """Days on a node for each closed allocation."""
    return (
        distinct_allocations(nodes)
        .where(F.col("end_date") != F.lit(OPEN_END))
        .select("region_id", F.datediff("end_date", "start_date").alias("days"))
    )


def mean_stay(nodes: DataFrame) -> DataFrame:
    """Closed allocations and their mean days, truncated toward zero."""
    return closed_stays(nodes).agg(
        F.count(F.lit(1)).alias("allocations"),
        trunc_div(F.sum(F.col("days").cast("long")), F.count(F.lit(1))).cast("int").alias("mean_days"),
    )


def stay_percentiles(nodes: DataFrame) -> DataFrame:
    """Exact discrete 50th, 80th and 95th percentile of stay days per region."""
    out = discrete_percentiles(closed_stays(nodes), ["region_id"], "days", {"p50": 50, "p80": 80, "p95": 95})
    return out.select("region_id", *[F.col(c).cast("int").alias(c) for c in ("p50", "p80", "p95")])


def stay_percentiles_approx(nodes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based percentiles of stay days per region (rank error ~1/accuracy)."""
    out = approx_percentiles(
        closed_stays(nodes), ["region_id"], "days", {"p50": 0.5, "p80": 0.8, "p95": 0.95}, accuracy
    )
    return out.select("region_id", *[F.col(c).cast("int").alias(c) for c in ("p50", "p80", "p95")])


# Jobs over the raw tables in ``data_dir``.


def closing_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_closing_balances(read_table(spark, data_dir, "customer_transactions"))


def balance_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_growth(monthly_closing_balances(read_table(spark, data_dir, "customer_transactions")))


def type_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_totals(read_table(spark, data_dir, "customer_transactions"))


def deposit_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deposit_profile(read_table(spark, data_dir, "customer_transactions"))


def active_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_customers(read_table(spark, data_dir, "customer_transactions"))


def region_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_summary(read_table(spark, data_dir, "customer_nodes"))


def node_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return node_count(read_table(spark, data_dir, "customer_nodes"))


def mean_stay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_stay(read_table(spark, data_dir, "customer_nodes"))


def stay_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_percentiles(read_table(spark, data_dir, "customer_nodes"))


def stay_percentiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stay_percentiles_approx(read_table(spark, data_dir, "customer_nodes"))


# Reference SQL (DuckDB dialect, raw tables as views) stating what each job returns.

SIGNED_TRANSACTIONS_SQL = """
SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start,
       CAST(CASE lower(trim(txn_type)) WHEN 'deposit' THEN txn_amount
            WHEN 'purchase' THEN -txn_amount WHEN 'withdrawal' THEN -txn_amount END AS BIGINT) AS amount
FROM customer_transactions
"""

CLOSING_BALANCE_SQL = f"""
WITH t AS ({SIGNED_TRANSACTIONS_SQL}),
m AS (SELECT customer_id, month_start, CAST(SUM(amount) AS BIGINT) AS net_change
      FROM t WHERE amount IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, month_start, net_change,
       CAST(SUM(net_change) OVER (PARTITION BY customer_id ORDER BY month_start) AS BIGINT) AS closing_balance
FROM m
"""

BALANCE_GROWTH_SQL = f"""
WITH b AS ({CLOSING_BALANCE_SQL}),
e AS (SELECT customer_id, arg_min(closing_balance, month_start) AS f, arg_max(closing_balance, month_start) AS l
      FROM b GROUP BY 1),
c AS (SELECT COUNT(*) AS customers, COUNT(*) FILTER (WHERE f > 0 AND l * 100 >= f * 105) AS growing FROM e)
SELECT customers, growing,
       {pct_sql('growing', 'customers')} AS percent
FROM c
"""

TYPE_TOTALS_SQL = """
SELECT lower(trim(txn_type)) AS txn_type, COUNT(*) AS transactions,
       CAST(COALESCE(SUM(txn_amount), 0) AS BIGINT) AS total_amount
FROM customer_transactions GROUP BY 1
"""

DEPOSIT_PROFILE_SQL = """
WITH c AS (SELECT customer_id, COUNT(*) AS n, SUM(txn_amount) // COUNT(*) AS amount
           FROM customer_transactions
           WHERE lower(trim(txn_type)) = 'deposit' AND txn_amount IS NOT NULL GROUP BY 1)
SELECT COUNT(*) AS customers, CAST(SUM(n) // COUNT(*) AS BIGINT) AS mean_deposits,
       CAST(SUM(amount) // COUNT(*) AS BIGINT) AS mean_amount FROM c
"""

ACTIVE_CUSTOMERS_SQL = """
WITH c AS (SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start,
                  COUNT(*) FILTER (WHERE lower(trim(txn_type)) = 'deposit') AS d,
                  COUNT(*) FILTER (WHERE lower(trim(txn_type)) = 'purchase') AS p,
                  COUNT(*) FILTER (WHERE lower(trim(txn_type)) = 'withdrawal') AS w
           FROM customer_transactions GROUP BY 1, 2)
SELECT month_start, COUNT(*) AS customers FROM c WHERE d >= 2 AND (p = 1 OR w = 1) GROUP BY 1
"""

REGION_SUMMARY_SQL = """
WITH n AS (SELECT DISTINCT * FROM customer_nodes)
SELECT region_id, COUNT(*) AS allocations, COUNT(DISTINCT node_id) AS nodes,
       COUNT(DISTINCT customer_id) AS customers FROM n GROUP BY 1
"""

CLOSED_STAYS_SQL = """
SELECT region_id, CAST(end_date - start_date AS BIGINT) AS days
FROM (SELECT DISTINCT * FROM customer_nodes) WHERE end_date <> DATE '9999-12-31'
"""

MEAN_STAY_SQL = f"""
SELECT COUNT(*) AS allocations, CAST(SUM(days) // NULLIF(COUNT(*), 0) AS INTEGER) AS mean_days
FROM ({CLOSED_STAYS_SQL})
"""

STAY_PERCENTILES_SQL = f"""
SELECT region_id,
       CAST(quantile_disc(days, 0.5) AS INTEGER) AS p50,
       CAST(quantile_disc(days, 0.8) AS INTEGER) AS p80,
       CAST(quantile_disc(days, 0.95) AS INTEGER) AS p95
FROM ({CLOSED_STAYS_SQL}) GROUP BY 1
"""

NODE_COUNT_SQL = "SELECT COUNT(DISTINCT node_id) AS nodes FROM customer_nodes"


def daily_balances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_balances(read_table(spark, data_dir, "customer_transactions"))


def node_load(nodes: DataFrame, transactions: DataFrame) -> DataFrame:
    """Customers on every node and day, and the sum of their balances; a negative balance counts as 0.

    Nobody's days are written out: a customer changes a node's totals when they
    come, when their balance changes and when they leave. The changes are summed
    per node and day, and running totals fill the days between. Both tables are
    dealt out by customer once, into the same tasks.
    """
    counted = transactions.select("customer_id", "txn_date", signed_amount().alias("amount")).where(F.col("amount").isNotNull())
    last = counted.agg(F.max("txn_date")).scalar()
    node = ["region_id", "node_id"]
    tasks = tasks_for(nodes, transactions)
    nodes, counted = nodes.repartition(tasks, "customer_id"), counted.repartition(tasks, "customer_id")

    # Overlapping rows of a customer on the same node become one stay.
    rows = nodes.select("customer_id", *node, "start_date", F.least("end_date", last).alias("end_date")).where("start_date <= end_date")
    order = Window.partitionBy("customer_id", *node).orderBy("start_date", "end_date")
    before = F.max("end_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("begins", F.when(F.col("start_date") <= before, 0).otherwise(1))
    rows = rows.withColumn("stay", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    stays = rows.groupBy("customer_id", *node, "stay").agg(F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))

    order = Window.partitionBy("customer_id").orderBy("txn_date")
    held = counted.groupBy("customer_id", "txn_date").agg(F.sum("amount").alias("amount")).select(
        "customer_id",
        F.col("txn_date").alias("since"),
        F.coalesce(F.date_sub(F.lead("txn_date").over(order), 1), last).alias("until"),
        F.greatest(F.sum("amount").over(order.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)).alias("balance"),
    )
    funded = stays.join(held.where("balance > 0"), "customer_id").where("since <= end_date AND until >= start_date")
    funded = funded.select(*node, F.greatest("start_date", "since").alias("a"), F.least("end_date", "until").alias("b"), F.lit(0).alias("n"), "balance")
    present = stays.select(*node, F.col("start_date").alias("a"), F.col("end_date").alias("b"), F.lit(1).alias("n"), F.lit(0).cast("long").alias("balance"))

    comes = F.struct(F.col("a").alias("day"), F.col("n").alias("n"), F.col("balance").alias("money"))
    goes = F.struct(F.date_add("b", 1).alias("day"), (-F.col("n")).alias("n"), (-F.col("balance")).alias("money"))
    changes = present.union(funded).select(*node, F.inline(F.array(comes, goes)))
    changes = changes.groupBy(*node, "day").agg(F.sum("n").alias("n"), F.sum("money").alias("money"))
    order = Window.partitionBy(*node).orderBy("day")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select(
        *node,
        "day",
        F.date_sub(F.lead("day").over(order), 1).alias("until"),
        F.sum("n").over(so_far).alias("customers"),
        F.sum("money").over(so_far).alias("balance"),
    )
    return totals.where("customers > 0").select(*node, F.explode(F.sequence("day", "until")).alias("day"), "customers", "balance")


def node_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return node_load(read_table(spark, data_dir, "customer_nodes"), read_table(spark, data_dir, "customer_transactions"))


NODE_LOAD_SQL = """
WITH t AS (SELECT customer_id, txn_date, CASE lower(trim(txn_type)) WHEN 'deposit' THEN 1 WHEN 'purchase' THEN -1 WHEN 'withdrawal' THEN -1 END * CAST(txn_amount AS BIGINT) AS a
           FROM customer_transactions),
s AS (SELECT customer_id, txn_date AS day, sum(a) AS a FROM t WHERE a IS NOT NULL GROUP BY ALL),
d AS (SELECT CAST(unnest(generate_series((SELECT min(start_date) FROM customer_nodes), (SELECT max(day) FROM s), INTERVAL 1 DAY)) AS DATE) AS day),
c AS (SELECT DISTINCT n.customer_id, n.region_id, n.node_id, d.day FROM customer_nodes n JOIN d ON d.day BETWEEN n.start_date AND n.end_date),
b AS (SELECT customer_id, day, sum(a) OVER (PARTITION BY customer_id ORDER BY day) AS b FROM s)
SELECT c.region_id, c.node_id, c.day, count(*) AS customers, CAST(sum(greatest(coalesce(b.b, 0), 0)) AS BIGINT) AS balance
FROM c ASOF LEFT JOIN b ON c.customer_id = b.customer_id AND c.day >= b.day GROUP BY ALL
"""
