"""Restaurant loyalty jobs over purchases, a menu and a membership list.

Inputs (any source can feed them):

* ``sales``   one row per purchased item: customer_id, order_date, product_id;
  identical rows are separate purchases;
* ``menu``    product_id, product_name, price (whole currency units);
* ``members`` customer_id, join_date.

Per-customer rankings are computed on aggregated (customer, date) or
(customer, product) rows and joined back, so a customer with a very large
share of purchases adds dates or products to a task, not rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import trunc_div
from tessera.operators.asof import nearest_events
from tessera.operators.extremes import rows_at_max
from tessera.operators.positions import value_positions

RATE = 10
BONUS_ITEM = "red widget"
FACTOR = 2
PROMO_DAYS = 7
CUTOFF = dt.date(1998, 12, 31)


def purchases(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales of products on the menu, with their product_name and price."""
    return sales.join(menu, "product_id").select(*sales.columns, "product_name", "price")


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    p = purchases(sales, menu).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & F.col("price").isNotNull()
    )
    return p.groupBy("customer_id").agg(
        F.sum("price").alias("total_spend"), F.count_distinct("order_date").alias("visit_days")
    )


def value_segments(sales: DataFrame, menu: DataFrame, grades: int = 5) -> DataFrame:
    """Grades of every customer, 1 to ``grades``, for how recently, how often and for how much they bought.

    The best grade goes to customers with more than (grades - 1) / grades of all
    customers strictly worse than them; equal values get equal grades.
    """
    p = purchases(sales, menu).where(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & F.col("price").isNotNull()
    )
    latest = p.agg(F.max("order_date")).scalar()
    per = p.groupBy("customer_id").agg(
        F.datediff(latest, F.max("order_date")).alias("days_since"),
        F.count_distinct("order_date").alias("visit_days"),
        F.sum("price").alias("total_spend"),
    )
    every = per.agg(F.count(F.lit(1))).scalar()
    out = per
    for value, score, worse in (
        ("days_since", "recency_score", every - F.col("below") - F.col("rows")),
        ("visit_days", "frequency_score", F.col("below")),
        ("total_spend", "spend_score", F.col("below")),
    ):
        grade = (1 + trunc_div(grades * worse, every)).cast("int").alias(score)
        out = out.join(value_positions(per, value).select(value, grade), value)
    return out.select("customer_id", "days_since", "visit_days", "total_spend", "recency_score", "frequency_score", "spend_score")


def _items_on(dates: DataFrame, bought: DataFrame) -> DataFrame:
    """Distinct products each customer bought on the given (customer_id, order_date)."""
    return bought.join(dates, ["customer_id", "order_date"], "left_semi").select(
        "customer_id", "order_date", "product_id", "product_name"
    ).distinct()


def first_items(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Distinct items bought on each customer's own first purchase date."""
    p = purchases(sales, menu).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    # the name depends on the product id, so a full-row distinct is a distinct on ids
    days = p.select("customer_id", "order_date", "product_id", "product_name").distinct()
    first = days.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
    return _items_on(first, days).select("customer_id", "product_id", "product_name")


def product_counts(sales: DataFrame, menu: DataFrame, by: list[str]) -> DataFrame:
    p = purchases(sales, menu).where(F.col("customer_id").isNotNull())
    return p.groupBy(*by, "product_id", "product_name").agg(F.count(F.lit(1)).alias("purchases"))


def top_item(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """The most purchased item(s) overall."""
    return rows_at_max(product_counts(sales, menu, []), [], "purchases").select(
        "product_id", "product_name", "purchases"
    )


def favourites(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most bought items, ties kept."""
    counts = product_counts(sales, menu, ["customer_id"])
    return rows_at_max(counts, ["customer_id"], "purchases").select(
        "customer_id", "product_id", "product_name", "purchases"
    )


def _member_purchases(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    p = purchases(sales, menu).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return p.join(members.select("customer_id", "join_date"), "customer_id")


def join_neighbours(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Items bought on the first date on/after joining and on the last date before it."""
    p = purchases(sales, menu).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    anchors = members.select("customer_id", "join_date")
    sides = {
        "first_after": nearest_events(p, anchors, "customer_id", "order_date", "join_date", "forward", True),
        "last_before": nearest_events(p, anchors, "customer_id", "order_date", "join_date", "backward", False),
    }
    out = [
        rows.select("customer_id", F.lit(side).alias("side"), "order_date", "product_id", "product_name").distinct()
        for side, rows in sides.items()
    ]
    return out[0].unionByName(out[1])


def pre_join_totals(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    m = _member_purchases(sales, menu, members).where(
        (F.col("order_date") < F.col("join_date")) & F.col("price").isNotNull()
    )
    return m.groupBy("customer_id").agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("spend"))


def points(sales: DataFrame, menu: DataFrame, rate: int = RATE, bonus_item: str = BONUS_ITEM, factor: int = FACTOR) -> DataFrame:
    """rate points per unit of price, times factor on the bonus item."""
    p = purchases(sales, menu).where(F.col("customer_id").isNotNull() & F.col("price").isNotNull())
    earn = F.col("price") * rate * F.when(F.col("product_name") == bonus_item, factor).otherwise(1)
    return p.groupBy("customer_id").agg(F.sum(earn).cast("long").alias("points"))


def promo_points(
    sales: DataFrame,
    menu: DataFrame,
    members: DataFrame,
    rate: int = RATE,
    bonus_item: str = BONUS_ITEM,
    days: int = PROMO_DAYS,
    cutoff: dt.date = CUTOFF,
) -> DataFrame:
    """Members' points with double points in their first ``days`` days, up to the cutoff month end."""
    m = _member_purchases(sales, menu, members).where(
        F.col("price").isNotNull() & (F.col("order_date") <= F.last_day(F.lit(cutoff)))
    )
    promo = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", days - 1))
    double = promo | (F.col("product_name") == bonus_item)
    earn = F.col("price") * rate * F.when(double, 2).otherwise(1)
    return m.groupBy("customer_id").agg(F.sum(earn).cast("long").alias("points"))


def member_ranking(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every purchase flagged Y/N for membership at the time; member purchases ranked by date.

    The rank of a date is 1 + the customer's member purchases on earlier
    dates, computed from per-(customer, date) counts with a running window,
    then joined back to the purchases. Names and prices come last, so the
    shuffle by customer and date does not carry them.
    """
    dated = sales.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    flagged = dated.join(members.select("customer_id", "join_date"), "customer_id", "left").select(
        *sales.columns, F.coalesce(F.col("order_date") >= F.col("join_date"), F.lit(False)).alias("_m")
    )
    per_day = purchases(flagged.where("_m"), menu).groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("customer_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_day.select(
        "customer_id", "order_date", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias("_rank")
    )
    ranked = flagged.join(ranks, ["customer_id", "order_date"], "left")
    return purchases(ranked, menu).select(
        "customer_id",
        "order_date",
        "product_id",
        "product_name",
        "price",
        F.when(F.col("_m"), "Y").otherwise("N").alias("member"),
        F.when(F.col("_m"), F.col("_rank")).alias("ranking"),
    )
