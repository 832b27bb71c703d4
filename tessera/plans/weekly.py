"""Weekly retail sales jobs: cleaning, calendar checks, shares and sales impact.

``weekly_sales`` reports sales per slice (region, platform, segment,
customer type) and week, with the week's Monday as day-first ``d/M/yy`` text.
Several rows can report the same slice and week; all of them count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import day_first_date, week_of_year_sunday
from tessera.functions.numeric import ratio_round
from tessera.operators.before_after import window_sums, with_change
from tessera.operators.shares import share_of_total
from tessera.operators.storage import replace_table, table_root
from tessera.plans.sqltext import pct_sql
from tessera.sources import read_table

# Segment digit -> age band, segment letter -> demographic.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
UNKNOWN = "unknown"
PIVOT = dt.date(2024, 6, 17)


def _lookup(key, mapping: dict[str, str]):
    expr = None
    for k, v in mapping.items():
        expr = (F.when if expr is None else expr.when)(key == k, F.lit(v))
    return expr.otherwise(F.lit(UNKNOWN))


def age_band(segment: str = "segment"):
    return _lookup(F.substring(F.trim(F.col(segment)), 2, 1), AGE_BANDS)


def demographic(segment: str = "segment"):
    return _lookup(F.upper(F.substring(F.trim(F.col(segment)), 1, 1)), DEMOGRAPHICS)


def dated(ws: DataFrame) -> DataFrame:
    """Rows whose week_date reads as a day-first date, with the date typed."""
    return ws.withColumn("week_date", day_first_date("week_date")).where(F.col("week_date").isNotNull())


def clean_weekly(ws: DataFrame) -> DataFrame:
    """Typed and enriched weekly sales: calendar fields, age band, demographic, average."""
    d = dated(ws)
    return d.select(
        "week_date",
        week_of_year_sunday("week_date").alias("week_number"),
        F.month("week_date").alias("month_number"),
        F.year("week_date").alias("calendar_year"),
        "region",
        "platform",
        age_band().alias("age_band"),
        demographic().alias("demographic"),
        "customer_type",
        "transactions",
        F.col("sales").cast("long").alias("sales"),
        ratio_round("sales", "transactions").alias("avg_transaction"),
    )


def calendar_checks(ws: DataFrame, first_week: int = 1, last_week: int = 52) -> DataFrame:
    """Day names the weeks start on, and week numbers with no data in any year."""
    d = dated(ws).select(
        F.date_format("week_date", "EEEE").alias("day"), week_of_year_sunday("week_date").alias("wk")
    )
    present = F.count_distinct(F.when(F.col("wk").between(first_week, last_week), F.col("wk")))
    return d.agg(
        F.array_join(F.array_sort(F.collect_set("day")), ", ").alias("week_days"),
        (F.lit(last_week - first_week + 1) - present).cast("long").alias("missing_weeks"),
    )


def yearly_transactions(ws: DataFrame) -> DataFrame:
    return dated(ws).groupBy(F.year("week_date").alias("calendar_year")).agg(
        F.sum(F.col("transactions").cast("long")).alias("transactions")
    )


def region_month_sales(ws: DataFrame) -> DataFrame:
    return dated(ws).groupBy("region", F.month("week_date").alias("month_number")).agg(
        F.sum(F.col("sales").cast("long")).alias("sales")
    )


def platform_transactions(ws: DataFrame) -> DataFrame:
    return ws.groupBy("platform").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("transactions").cast("long")).alias("transactions")
    )


def platform_share(ws: DataFrame) -> DataFrame:
    """Each month's share of its platform's sales in that calendar year."""
    d = dated(ws).select(
        "platform",
        F.year("week_date").alias("calendar_year"),
        F.month("week_date").alias("month_number"),
        F.col("sales").cast("long").alias("sales"),
    )
    return share_of_total(d, ["platform", "calendar_year", "month_number"], "sales", ["platform", "calendar_year"])


def demographic_share(ws: DataFrame) -> DataFrame:
    d = dated(ws).select(
        F.year("week_date").alias("calendar_year"),
        demographic().alias("demographic"),
        F.col("sales").cast("long").alias("sales"),
    )
    return share_of_total(d, ["calendar_year", "demographic"], "sales", ["calendar_year"])


def segment_share(ws: DataFrame) -> DataFrame:
    d = ws.select(age_band().alias("age_band"), demographic().alias("demographic"), F.col("sales").cast("long").alias("sales"))
    return share_of_total(d, ["age_band", "demographic"], "sales")


def transaction_size(ws: DataFrame) -> DataFrame:
    """Mean of row averages beside the pooled sales-per-transaction ratio."""
    d = dated(ws).where(F.col("transactions") != 0)
    return d.groupBy("platform", F.year("week_date").alias("calendar_year")).agg(
        F.avg(ratio_round("sales", "transactions")).alias("mean_row_average"),
        (F.sum(F.col("sales").cast("long")) / F.sum(F.col("transactions").cast("long"))).alias("pooled_average"),
    )


def impact(ws: DataFrame, pivot: dt.date = PIVOT, widths: tuple[int, ...] = (4, 12)) -> DataFrame:
    """Sales in the ``w`` weeks before and from ``pivot``, for each width, in one scan."""
    d = dated(ws)
    sums = []
    for w in widths:
        b, a = window_sums(F.col("week_date"), F.col("sales"), pivot, w)
        sums += [b.alias(f"b{w}"), a.alias(f"a{w}")]
    one = d.agg(*sums)
    rows = F.array(*[F.struct(F.lit(w).alias("width"), F.col(f"b{w}").alias("before_sales"), F.col(f"a{w}").alias("after_sales")) for w in widths])
    return with_change(one.select(F.inline(rows)))


def impact_by_year(ws: DataFrame, pivot: dt.date = PIVOT, widths: tuple[int, ...] = (4, 12)) -> DataFrame:
    """The same before-and-after week numbers compared in every calendar year."""
    pw = (pivot - dt.date(pivot.year, 1, 1)).days
    jan1_sunday0 = (dt.date(pivot.year, 1, 1).isoweekday()) % 7
    week = (pw + jan1_sunday0) // 7 + 1
    d = dated(ws).select(
        F.year("week_date").alias("calendar_year"), week_of_year_sunday("week_date").alias("wk"), F.col("sales").cast("long").alias("sales")
    )
    sums = []
    for w in widths:
        sums.append(F.coalesce(F.sum(F.when(F.col("wk").between(week - w, week - 1), F.col("sales"))), F.lit(0)).alias(f"b{w}"))
        sums.append(F.coalesce(F.sum(F.when(F.col("wk").between(week, week + w - 1), F.col("sales"))), F.lit(0)).alias(f"a{w}"))
    per_year = d.groupBy("calendar_year").agg(*sums)
    rows = F.array(*[F.struct(F.lit(w).alias("width"), F.col(f"b{w}").alias("before_sales"), F.col(f"a{w}").alias("after_sales")) for w in widths])
    return with_change(per_year.select("calendar_year", F.inline(rows)))


SLICE = ["region", "platform", "age_band", "demographic", "customer_type"]


def impact_by_slice(ws: DataFrame, pivot: dt.date = PIVOT, width: int = 12) -> DataFrame:
    """Before-and-after sales change for every known slice with rows in either window."""
    d = dated(ws).select(
        "region", "platform", age_band().alias("age_band"), demographic().alias("demographic"), "customer_type",
        "week_date", F.col("sales").cast("long").alias("sales"),
    ).where((F.col("age_band") != UNKNOWN) & (F.col("demographic") != UNKNOWN))
    p = F.lit(pivot)
    d = d.where((F.col("week_date") >= F.date_sub(p, 7 * width)) & (F.col("week_date") < F.date_add(p, 7 * width)))
    b, a = window_sums(F.col("week_date"), F.col("sales"), pivot, width)
    return with_change(d.groupBy(*SLICE).agg(b.alias("before_sales"), a.alias("after_sales")))


def _ws(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weekly_sales")


def clean_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean weekly table as a new stored version and return it."""
    clean = clean_weekly(_ws(spark, data_dir))
    return replace_table(clean, table_root(spark, "clean_weekly_sales"), partition_by=["calendar_year"])


def calendar_checks_job(spark, data_dir):
    return calendar_checks(_ws(spark, data_dir))


def yearly_transactions_job(spark, data_dir):
    return yearly_transactions(_ws(spark, data_dir))


def region_month_sales_job(spark, data_dir):
    return region_month_sales(_ws(spark, data_dir))


def platform_transactions_job(spark, data_dir):
    return platform_transactions(_ws(spark, data_dir))


def platform_share_job(spark, data_dir):
    return platform_share(_ws(spark, data_dir))


def demographic_share_job(spark, data_dir):
    return demographic_share(_ws(spark, data_dir))


def segment_share_job(spark, data_dir):
    return segment_share(_ws(spark, data_dir))


def transaction_size_job(spark, data_dir):
    return transaction_size(_ws(spark, data_dir))


def impact_job(spark, data_dir):
    return impact(_ws(spark, data_dir))


def impact_by_year_job(spark, data_dir):
    return impact_by_year(_ws(spark, data_dir))


def impact_by_slice_job(spark, data_dir):
    return impact_by_slice(_ws(spark, data_dir))


# Reference SQL (DuckDB dialect, raw tables as views).

_DATED_SQL = """
(SELECT * FROM (
  SELECT *, try_cast(
      CASE WHEN regexp_matches(trim(week_date), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$') THEN
        printf('%04d-%02d-%02d',
          CASE WHEN CAST(split_part(trim(week_date), '/', 3) AS INT) < 50 THEN 2000 ELSE 1900 END
            + CAST(split_part(trim(week_date), '/', 3) AS INT),
          CAST(split_part(trim(week_date), '/', 2) AS INT), CAST(split_part(trim(week_date), '/', 1) AS INT))
      END AS DATE) AS d,
    CASE substr(trim(segment), 2, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
      WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
    CASE upper(substr(trim(segment), 1, 1)) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic
  FROM weekly_sales) WHERE d IS NOT NULL)
"""
_WEEK_SQL = "CAST((dayofyear(d) - 1 + dayofweek(make_date(year(d), 1, 1))) // 7 + 1 AS INTEGER)"

CLEAN_LOAD_SQL = f"""
SELECT d AS week_date, {_WEEK_SQL} AS week_number, CAST(month(d) AS INTEGER) AS month_number,
       CAST(year(d) AS INTEGER) AS calendar_year, region, platform, age_band, demographic, customer_type,
       transactions, CAST(sales AS BIGINT) AS sales, {pct_sql('sales', 'transactions', scale=1)} AS avg_transaction
FROM {_DATED_SQL}
"""

CALENDAR_CHECKS_SQL = f"""
SELECT (SELECT string_agg(n, ', ' ORDER BY n) FROM (SELECT DISTINCT dayname(d) AS n FROM {_DATED_SQL})) AS week_days,
       (SELECT COUNT(*) FROM range(1, 53) r(w)
        WHERE w NOT IN (SELECT {_WEEK_SQL} FROM {_DATED_SQL})) AS missing_weeks
"""

YEARLY_TRANSACTIONS_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS calendar_year, CAST(SUM(transactions) AS BIGINT) AS transactions
FROM {_DATED_SQL} GROUP BY 1
"""

REGION_MONTH_SALES_SQL = f"""
SELECT region, CAST(month(d) AS INTEGER) AS month_number, CAST(SUM(sales) AS BIGINT) AS sales
FROM {_DATED_SQL} GROUP BY 1, 2
"""

PLATFORM_TRANSACTIONS_SQL = """
SELECT platform, COUNT(*) AS records, CAST(SUM(transactions) AS BIGINT) AS transactions
FROM weekly_sales GROUP BY 1
"""

PLATFORM_SHARE_SQL = f"""
WITH a AS (SELECT platform, CAST(year(d) AS INTEGER) AS calendar_year, CAST(month(d) AS INTEGER) AS month_number,
                  CAST(SUM(sales) AS BIGINT) AS sales FROM {_DATED_SQL} GROUP BY 1, 2, 3)
SELECT platform, calendar_year, month_number, sales,
       {pct_sql('sales', 'SUM(sales) OVER (PARTITION BY platform, calendar_year)')} AS percent FROM a
"""

DEMOGRAPHIC_SHARE_SQL = f"""
WITH a AS (SELECT CAST(year(d) AS INTEGER) AS calendar_year, demographic, CAST(SUM(sales) AS BIGINT) AS sales
           FROM {_DATED_SQL} GROUP BY 1, 2)
SELECT calendar_year, demographic, sales,
       {pct_sql('sales', 'SUM(sales) OVER (PARTITION BY calendar_year)')} AS percent FROM a
"""

SEGMENT_SHARE_SQL = f"""
WITH s AS (SELECT CASE substr(trim(segment), 2, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged'
                    WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
                  CASE upper(substr(trim(segment), 1, 1)) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families'
                    ELSE 'unknown' END AS demographic, sales FROM weekly_sales),
a AS (SELECT age_band, demographic, CAST(SUM(sales) AS BIGINT) AS sales FROM s GROUP BY 1, 2)
SELECT age_band, demographic, sales, {pct_sql('sales', 'SUM(sales) OVER ()')} AS percent FROM a
"""

TRANSACTION_SIZE_SQL = f"""
SELECT platform, CAST(year(d) AS INTEGER) AS calendar_year,
       AVG({pct_sql('sales', 'transactions', scale=1)}) AS mean_row_average,
       SUM(sales)::DOUBLE / SUM(transactions) AS pooled_average
FROM {_DATED_SQL} WHERE transactions <> 0 GROUP BY 1, 2
"""


def _impact_select(before: str, after: str) -> str:
    return (
        f"CAST(COALESCE(SUM(sales) FILTER (WHERE {before}), 0) AS BIGINT) AS before_sales, "
        f"CAST(COALESCE(SUM(sales) FILTER (WHERE {after}), 0) AS BIGINT) AS after_sales"
    )


def _window(w: int) -> tuple[str, str]:
    return (
        f"d >= DATE '2024-06-17' - INTERVAL {7 * w} DAY AND d < DATE '2024-06-17'",
        f"d >= DATE '2024-06-17' AND d < DATE '2024-06-17' + INTERVAL {7 * w} DAY",
    )


_CHANGE_SQL = f"after_sales - before_sales AS change, {pct_sql('after_sales - before_sales', 'before_sales')} AS percent"

IMPACT_SQL = f"""
WITH a AS (SELECT 4 AS width, {_impact_select(*_window(4))} FROM {_DATED_SQL}
           UNION ALL SELECT 12, {_impact_select(*_window(12))} FROM {_DATED_SQL})
SELECT width, before_sales, after_sales, {_CHANGE_SQL} FROM a
"""

IMPACT_BY_YEAR_SQL = f"""
WITH x AS (SELECT *, {_WEEK_SQL} AS wk FROM {_DATED_SQL}),
a AS (SELECT CAST(year(d) AS INTEGER) AS calendar_year, 4 AS width,
             {_impact_select('wk BETWEEN 21 AND 24', 'wk BETWEEN 25 AND 28')} FROM x GROUP BY 1
      UNION ALL
      SELECT CAST(year(d) AS INTEGER), 12, {_impact_select('wk BETWEEN 13 AND 24', 'wk BETWEEN 25 AND 36')} FROM x GROUP BY 1)
SELECT calendar_year, width, before_sales, after_sales, {_CHANGE_SQL} FROM a
"""

IMPACT_BY_SLICE_SQL = f"""
WITH a AS (SELECT region, platform, age_band, demographic, customer_type, {_impact_select(*_window(12))}
           FROM {_DATED_SQL}
           WHERE age_band <> 'unknown' AND demographic <> 'unknown'
             AND d >= DATE '2024-06-17' - INTERVAL 84 DAY AND d < DATE '2024-06-17' + INTERVAL 84 DAY
           GROUP BY 1, 2, 3, 4, 5)
SELECT region, platform, age_band, demographic, customer_type, before_sales, after_sales, {_CHANGE_SQL} FROM a
"""
