"""Clickstream jobs: traffic, event mix, product funnel and per-visit summaries.

``web_events`` has one row per event: a visit (``visit_id``) belongs to one
cookie and numbers its events by ``sequence_number``; rows that share
visit_id and sequence_number are copies of one event and count once.
``page_hierarchy`` is the small, fixed page lookup; product pages carry a
product id and category.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.calendar import month_start
from tessera.functions.numeric import percent, round_half_away
from tessera.operators.funnel import item_funnel
from tessera.operators.graphs import components
from tessera.operators.history import version_at
from tessera.operators.intervals import interval_join, interval_label
from tessera.operators.ranking import top_k
from tessera.operators.storage import replace_table, shared_root, table_root
from tessera.operators.tasks import tasks_for
from tessera.plans.sqltext import pct_sql
from tessera.sources import read_table

PAGE_VIEW, ADD_TO_CART, PURCHASE, AD_IMPRESSION, AD_CLICK = 1, 2, 3, 4, 5
# Event type ids and their names.
EVENT_NAMES = {1: "Page View", 2: "Add to Cart", 3: "Purchase", 4: "Ad Impression", 5: "Ad Click"}
# Marketing campaigns: name, first and last moment (inclusive).
CAMPAIGNS = [
    ("New Year Trails", dt.datetime(2024, 1, 8, 0, 0, 0), dt.datetime(2024, 2, 4, 23, 59, 59)),
    ("Spring Thaw", dt.datetime(2024, 2, 19, 0, 0, 0), dt.datetime(2024, 4, 7, 23, 59, 59)),
    ("Trail Season", dt.datetime(2024, 4, 1, 0, 0, 0), dt.datetime(2024, 5, 19, 23, 59, 59)),
]
CHECKOUT_PAGE = "Checkout"


def unique_events(events: DataFrame) -> DataFrame:
    """One row per (visit_id, sequence_number).

    Rows sharing that key are copies of one event, so a whole-row distinct
    removes them; it runs as a hash aggregation (no sort). Events are dealt
    out by visit, so what follows per visit needs no further shuffle; the more
    events, the more tasks share them.
    """
    return events.repartition(tasks_for(events), "visit_id").distinct()


def cookies_per_user(users: DataFrame) -> DataFrame:
    """Users, their distinct cookies and the mean cookies per user.

    ``users`` maps cookies to users (user_id, cookie_id); a cookie that passed
    to another user counts for both.
    """
    per = users.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("cookie_id").alias("_c")
    )
    return per.agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("_c").alias("cookies"),
        (F.sum("_c") / F.count(F.lit(1))).alias("mean_cookies"),
    )


COOKIES_PER_USER_SQL = """
SELECT count(DISTINCT user_id) AS users,
       count(DISTINCT (user_id, cookie_id)) AS cookies,
       count(DISTINCT (user_id, cookie_id)) / count(DISTINCT user_id) AS mean_cookies
FROM users WHERE user_id IS NOT NULL AND cookie_id IS NOT NULL
"""


def cookies_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cookies_per_user(read_table(spark, data_dir, "users"))


def traffic_overview(events: DataFrame) -> DataFrame:
    """Visits, cookies and events per calendar month of the event time."""
    e = unique_events(events).withColumn("month_start", month_start("event_time"))
    return e.groupBy("month_start").agg(
        F.count_distinct("visit_id").alias("visits"),
        F.count_distinct("cookie_id").alias("cookies"),
        F.count(F.lit(1)).alias("events"),
    )


def event_name(col: str = "event_type"):
    expr = None
    for k, v in EVENT_NAMES.items():
        expr = (F.when if expr is None else expr.when)(F.col(col) == k, F.lit(v))
    return expr


def event_counts(events: DataFrame) -> DataFrame:
    return (
        unique_events(events)
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("visit_id").alias("visits"))
        .select("event_type", event_name().alias("event_name"), "events", "visits")
    )


def purchase_rate(events: DataFrame, page_hierarchy: DataFrame) -> DataFrame:
    """Share of visits with a purchase, and of checkout visits without one."""
    checkout_ids = page_hierarchy.where(F.col("page_name") == CHECKOUT_PAGE).select("page_id")
    # Repeated events cannot change what a visit has.
    e = events.join(
        checkout_ids.withColumn("_checkout", F.lit(True)), "page_id", "left"
    )
    per_visit = e.groupBy("visit_id").agg(
        F.max(F.col("event_type") == PURCHASE).alias("p"),
        F.max((F.col("event_type") == PAGE_VIEW) & F.coalesce(F.col("_checkout"), F.lit(False))).alias("c"),
    )
    agg = per_visit.agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if("p").alias("purchase_visits"),
        F.count_if("c").alias("checkout_visits"),
        F.count_if(F.col("c") & ~F.col("p")).alias("_c_np"),
    )
    return agg.select(
        "visits",
        "purchase_visits",
        percent("purchase_visits", "visits").alias("purchase_percent"),
        "checkout_visits",
        percent("_c_np", "checkout_visits").alias("checkout_no_purchase_percent"),
    )


def top_pages(events: DataFrame, page_hierarchy: DataFrame, k: int = 3, event_types: tuple[int, ...] | None = None) -> DataFrame:
    """The k pages with the most events (of ``event_types``, default all types)."""
    e = unique_events(events)
    if event_types:
        e = e.where(F.col("event_type").isin(*event_types))
    per = e.groupBy("page_id").agg(F.count(F.lit(1)).alias("events"))
    known = per.join(page_hierarchy.select("page_id", "page_name"), "page_id")
    return top_k(known, [F.desc("events"), F.asc("page_id")], k).select(
        F.col("rank").cast("int").alias("rank"), "page_id", "page_name", "events"
    )


def category_activity(events: DataFrame, page_hierarchy: DataFrame) -> DataFrame:
    cats = page_hierarchy.where(F.col("product_category").isNotNull()).select("page_id", "product_category")
    e = unique_events(events).join(cats, "page_id")
    return e.groupBy("product_category").agg(
        F.count_if(F.col("event_type") == PAGE_VIEW).alias("page_views"),
        F.count_if(F.col("event_type") == ADD_TO_CART).alias("cart_adds"),
    )


def product_funnel(events: DataFrame, page_hierarchy: DataFrame) -> DataFrame:
    """Views, cart adds, purchased and abandoned adds per product page (zeros kept)."""
    f = item_funnel(unique_events(events), "visit_id", "page_id", "event_type", PAGE_VIEW, ADD_TO_CART, PURCHASE)
    products = page_hierarchy.where(F.col("product_id").isNotNull())
    joined = products.join(f, "page_id", "left")
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("views", "cart_adds", "purchased", "abandoned")]
    return joined.select("product_id", "page_name", "product_category", *counts)


def top_purchased(events: DataFrame, page_hierarchy: DataFrame) -> DataFrame:
    f = product_funnel(events, page_hierarchy)
    w = Window.orderBy(F.desc("purchased"))
    return f.select(
        "product_id", "page_name", F.col("purchased").alias("purchased_adds"), F.rank().over(w).cast("int").alias("rank")
    )


def category_funnel(funnel: DataFrame) -> DataFrame:
    return funnel.groupBy("product_category").agg(
        *[F.sum(c).alias(c) for c in ("views", "cart_adds", "purchased", "abandoned")]
    )


def funnel_leaders(funnel: DataFrame) -> DataFrame:
    """Rank products on each funnel measure and on view-to-purchase conversion."""
    f = funnel.withColumn("conversion_percent", percent("purchased", "views"))
    ranks = {
        "views_rank": "views",
        "adds_rank": "cart_adds",
        "purchased_rank": "purchased",
        "abandoned_rank": "abandoned",
        "conversion_rank": "conversion_percent",
    }
    cols = [F.rank().over(Window.orderBy(F.desc_nulls_last(m))).cast("int").alias(r) for r, m in ranks.items()]
    return f.select(
        "product_id", "page_name", "views", "cart_adds", "purchased", "abandoned", "conversion_percent", *cols
    )


def mean_conversion(funnel: DataFrame) -> DataFrame:
    return funnel.agg(
        round_half_away(F.avg(F.when(F.col("views") > 0, 100.0 * F.col("cart_adds") / F.col("views"))), 2).alias(
            "view_to_add_percent"
        ),
        round_half_away(
            F.avg(F.when(F.col("cart_adds") > 0, 100.0 * F.col("purchased") / F.col("cart_adds"))), 2
        ).alias("add_to_purchase_percent"),
    )


def visit_summary(events: DataFrame, page_hierarchy: DataFrame, campaigns=CAMPAIGNS) -> DataFrame:
    """One row per visit: start, activity counts, purchase flag, campaign, ads and cart.

    ``campaigns`` is a list of (name, first moment, last moment), applied as a
    CASE expression, or a DataFrame (campaign_name, start_date, end_date) of
    any size, applied with a day-bucketed interval join.
    """
    names = page_hierarchy.select("page_id", F.col("page_name").alias("_cart_page"))
    e = unique_events(events).join(names, "page_id", "left").withColumn(
        "_cart_item", F.when(F.col("event_type") == ADD_TO_CART, F.col("_cart_page"))
    )
    v = e.groupBy("visit_id").agg(
        F.min("cookie_id").alias("cookie_id"),
        F.min("event_time").alias("visit_start"),
        F.count_if(F.col("event_type") == PAGE_VIEW).alias("page_views"),
        F.count_if(F.col("event_type") == ADD_TO_CART).alias("cart_adds"),
        F.max((F.col("event_type") == PURCHASE).cast("int")).alias("purchase"),
        F.count_if(F.col("event_type") == AD_IMPRESSION).alias("impressions"),
        F.count_if(F.col("event_type") == AD_CLICK).alias("clicks"),
        F.expr("listagg(_cart_item, ', ') WITHIN GROUP (ORDER BY sequence_number)").alias("cart_products"),
    )
    if isinstance(campaigns, DataFrame):
        named = interval_join(
            v, "visit_id", "visit_start", campaigns, name="campaign_name", start="start_date", end="end_date"
        )
        v = v.join(named, "visit_id", "left")
        campaign = F.col("campaign_name")
    else:
        campaign = interval_label(F.col("visit_start"), campaigns)
    return v.select(
        "visit_id",
        "cookie_id",
        "visit_start",
        "page_views",
        "cart_adds",
        "purchase",
        campaign.alias("campaign_name"),
        "impressions",
        "clicks",
        "cart_products",
    )


def user_profiles(events: DataFrame, users: DataFrame) -> DataFrame:
    """Visits and purchases of every user across their cookies, and the visits it took to the first purchase.

    A visit belongs to whoever had its cookie on the day it started. Users
    without visits have zeros; ``visits_to_purchase`` counts the visits up to
    and including the first that purchased, NULL if none did.
    """
    visits = events.groupBy("visit_id").agg(
        F.min("event_time").alias("start"),
        F.array_min(F.collect_set("cookie_id")).alias("cookie_id"),
        F.max(F.col("event_type") == PURCHASE).alias("purchased"),
    )
    owned = version_at(visits.withColumn("day", F.to_date("start")), users, "cookie_id", "day", "start_date")
    owned = owned.select("user_id", "start", "purchased")
    totals = owned.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if("purchased").alias("purchases"),
        F.min("start").alias("first_visit"),
        F.min(F.when(F.col("purchased"), F.col("start"))).alias("first_purchase"),
    )
    until = totals.where(F.col("first_purchase").isNotNull()).select("user_id", "first_purchase")
    leading = owned.join(until, "user_id").where(F.col("start") <= F.col("first_purchase"))
    leading = leading.groupBy("user_id").agg(F.count(F.lit(1)).alias("visits_to_purchase"))
    every = users.select("user_id").distinct().join(totals, "user_id", "left").join(leading, "user_id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("visits", "purchases")]
    return every.select("user_id", *counts, "first_visit", "first_purchase", "visits_to_purchase")


USER_PROFILES_SQL = """
WITH v AS (SELECT visit_id, min(event_time) AS start, min(cookie_id) AS cookie_id, bool_or(event_type = 3) AS p FROM web_events GROUP BY 1),
o AS (SELECT v.visit_id, any_value(v.start) AS start, any_value(p) AS p, max(struct_pack(d := u.start_date, u := u.user_id)).u AS user_id
      FROM v JOIN users u ON u.cookie_id = v.cookie_id AND u.start_date <= CAST(v.start AS DATE) GROUP BY 1),
f AS (SELECT user_id, min(start) AS first_purchase FROM o WHERE p GROUP BY 1)
SELECT u.user_id, count(o.visit_id) AS visits, count(*) FILTER (o.p) AS purchases, min(o.start) AS first_visit, any_value(f.first_purchase) AS first_purchase,
       CASE WHEN any_value(f.first_purchase) IS NOT NULL THEN count(*) FILTER (o.start <= f.first_purchase) END AS visits_to_purchase
FROM (SELECT DISTINCT user_id FROM users) u LEFT JOIN o ON o.user_id = u.user_id LEFT JOIN f ON f.user_id = u.user_id GROUP BY 1
"""


def page_flow(events: DataFrame, page_hierarchy: DataFrame, stretch: int = 4096) -> DataFrame:
    """Moves from each page to the next one viewed; NULL stands for the outside of a visit.

    Views are linked within stretches of sequence numbers, then the ends of
    neighbouring stretches with each other, so one crawler's endless visit is
    spread over many tasks.
    """
    views = unique_events(events).where(F.col("event_type") == PAGE_VIEW)
    views = views.select("visit_id", "sequence_number", "page_id", F.floor(F.col("sequence_number") / stretch).alias("stretch"))
    onward = Window.partitionBy("visit_id", "stretch").orderBy("sequence_number")
    inside = views.select(F.col("page_id").alias("from_page"), F.lead("page_id").over(onward).alias("to_page"), F.lead("sequence_number").over(onward).alias("next"))
    inside = inside.where(F.col("next").isNotNull()).select("from_page", "to_page")
    ends = views.groupBy("visit_id", "stretch").agg(
        F.min_by("page_id", "sequence_number").alias("first"), F.max_by("page_id", "sequence_number").alias("last")
    )
    order = Window.partitionBy("visit_id").orderBy("stretch")
    arrivals = ends.select(F.lag("last").over(order).alias("from_page"), F.col("first").alias("to_page"))
    departures = ends.select(F.col("last").alias("from_page"), F.lead("first").over(order).alias("to_page"), F.lead("stretch").over(order).alias("more"))
    departures = departures.where(F.col("more").isNull()).select("from_page", "to_page")
    moves = inside.unionByName(arrivals).unionByName(departures).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves"))
    share = 100 * F.col("moves") / F.sum("moves").over(Window.partitionBy("from_page"))
    names = [page_hierarchy.select(F.col("page_id").alias(f"{side}_page"), F.col("page_name").alias(f"{side}_name")) for side in ("from", "to")]
    named = moves.withColumn("percent", share).join(names[0], "from_page", "left").join(names[1], "to_page", "left")
    return named.select("from_page", "to_page", "from_name", "to_name", "moves", "percent")


PAGE_FLOW_SQL = """
WITH v AS (SELECT DISTINCT visit_id, sequence_number, page_id FROM web_events WHERE event_type = 1),
m AS (SELECT page_id AS from_page, lead(page_id) OVER (PARTITION BY visit_id ORDER BY sequence_number) AS to_page FROM v
      UNION ALL SELECT NULL, arg_min(page_id, sequence_number) FROM v GROUP BY visit_id),
c AS (SELECT from_page, to_page, count(*) AS moves FROM m GROUP BY ALL)
SELECT from_page, to_page, a.page_name AS from_name, b.page_name AS to_name, moves, 100.0 * moves / sum(moves) OVER (PARTITION BY from_page) AS percent
FROM c LEFT JOIN page_hierarchy a ON a.page_id = from_page LEFT JOIN page_hierarchy b ON b.page_id = to_page
"""


def campaign_performance(summary: DataFrame) -> DataFrame:
    """Per campaign: visits, ad reach, and purchase rates with and without impressions."""
    imp = F.col("impressions") > 0
    bought = F.col("purchase") == 1
    agg = summary.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(imp).alias("impression_visits"),
        F.count_if(F.col("clicks") > 0).alias("click_visits"),
        F.count_if(bought).alias("_p"),
        F.count_if(bought & imp).alias("_pi"),
        F.count_if(bought & ~imp).alias("_po"),
    )
    return agg.select(
        "campaign_name",
        "visits",
        "impression_visits",
        "click_visits",
        percent("_p", "visits").alias("purchase_percent"),
        percent("_pi", "impression_visits").alias("impression_purchase_percent"),
        percent("_po", F.col("visits") - F.col("impression_visits")).alias("other_purchase_percent"),
    )


def daily_cookies_approx(events: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct cookies per day with a HyperLogLog++ sketch.

    Memory per day is fixed by ``relative_error`` whatever the traffic.
    """
    return events.groupBy(F.to_date("event_time").alias("day")).agg(
        F.approx_count_distinct("cookie_id", relative_error).alias("cookies")
    )


def _ev(spark, data_dir):
    return read_table(spark, data_dir, "web_events")


def _ph(spark, data_dir):
    return read_table(spark, data_dir, "page_hierarchy")


def traffic_overview_job(spark, data_dir):
    return traffic_overview(_ev(spark, data_dir))


def event_counts_job(spark, data_dir):
    return event_counts(_ev(spark, data_dir))


def purchase_rate_job(spark, data_dir):
    return purchase_rate(_ev(spark, data_dir), _ph(spark, data_dir))


def top_pages_job(spark, data_dir):
    return top_pages(_ev(spark, data_dir), _ph(spark, data_dir))


def category_activity_job(spark, data_dir):
    return category_activity(_ev(spark, data_dir), _ph(spark, data_dir))


def product_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the product funnel as a new version and return it."""
    return replace_table(product_funnel(_ev(spark, data_dir), _ph(spark, data_dir)), table_root(spark, "product_funnel"))


def top_purchased_job(spark, data_dir):
    return top_purchased(_ev(spark, data_dir), _ph(spark, data_dir))


def category_funnel_job(spark, data_dir):
    return category_funnel(product_funnel(_ev(spark, data_dir), _ph(spark, data_dir)))


def funnel_leaders_job(spark, data_dir):
    return funnel_leaders(product_funnel(_ev(spark, data_dir), _ph(spark, data_dir)))


def mean_conversion_job(spark, data_dir):
    return mean_conversion(product_funnel(_ev(spark, data_dir), _ph(spark, data_dir)))


def visit_summary_job(spark, data_dir):
    return visit_summary(_ev(spark, data_dir), _ph(spark, data_dir))


def campaign_performance_job(spark, data_dir):
    return campaign_performance(visit_summary(_ev(spark, data_dir), _ph(spark, data_dir)))


def daily_cookies_approx_job(spark, data_dir):
    return daily_cookies_approx(_ev(spark, data_dir))


# Reference SQL (DuckDB dialect, raw tables as views).

_UNIQUE_SQL = """
(SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY visit_id, sequence_number) AS k FROM web_events) WHERE k = 1)
"""

TRAFFIC_OVERVIEW_SQL = f"""
SELECT CAST(date_trunc('month', event_time) AS DATE) AS month_start, COUNT(DISTINCT visit_id) AS visits,
       COUNT(DISTINCT cookie_id) AS cookies, COUNT(*) AS events FROM {_UNIQUE_SQL} u GROUP BY 1
"""

EVENT_COUNTS_SQL = f"""
SELECT event_type, CASE event_type WHEN 1 THEN 'Page View' WHEN 2 THEN 'Add to Cart' WHEN 3 THEN 'Purchase'
         WHEN 4 THEN 'Ad Impression' WHEN 5 THEN 'Ad Click' END AS event_name,
       COUNT(*) AS events, COUNT(DISTINCT visit_id) AS visits FROM {_UNIQUE_SQL} u GROUP BY 1
"""

PURCHASE_RATE_SQL = f"""
WITH v AS (SELECT visit_id, bool_or(event_type = 3) AS p,
                  bool_or(event_type = 1 AND page_id IN (SELECT page_id FROM page_hierarchy WHERE page_name = 'Checkout')) AS c
           FROM {_UNIQUE_SQL} u GROUP BY 1),
a AS (SELECT COUNT(*) AS visits, COUNT(*) FILTER (WHERE p) AS purchase_visits, COUNT(*) FILTER (WHERE c) AS checkout_visits,
             COUNT(*) FILTER (WHERE c AND NOT p) AS cnp FROM v)
SELECT visits, purchase_visits, {pct_sql('purchase_visits', 'visits')} AS purchase_percent, checkout_visits,
       {pct_sql('cnp', 'checkout_visits')} AS checkout_no_purchase_percent FROM a
"""

TOP_PAGES_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, u.page_id) AS INTEGER) AS rank, u.page_id, p.page_name, COUNT(*) AS events
  FROM {_UNIQUE_SQL} u JOIN page_hierarchy p ON u.page_id = p.page_id GROUP BY 2, 3) WHERE rank <= 3
"""

CATEGORY_ACTIVITY_SQL = f"""
SELECT p.product_category, COUNT(*) FILTER (WHERE event_type = 1) AS page_views,
       COUNT(*) FILTER (WHERE event_type = 2) AS cart_adds
FROM {_UNIQUE_SQL} u JOIN page_hierarchy p ON u.page_id = p.page_id WHERE p.product_category IS NOT NULL GROUP BY 1
"""

_FUNNEL_SQL = f"""
(WITH u AS {_UNIQUE_SQL},
 v AS (SELECT visit_id, bool_or(event_type = 3) AS bought FROM u GROUP BY 1),
 c AS (SELECT u.page_id, COUNT(*) FILTER (WHERE event_type = 1) AS views, COUNT(*) FILTER (WHERE event_type = 2) AS cart_adds,
              COUNT(*) FILTER (WHERE event_type = 2 AND bought) AS purchased,
              COUNT(*) FILTER (WHERE event_type = 2 AND NOT bought) AS abandoned
       FROM u JOIN v ON u.visit_id = v.visit_id GROUP BY 1)
 SELECT p.product_id, p.page_name, p.product_category, COALESCE(views, 0) AS views, COALESCE(cart_adds, 0) AS cart_adds,
        COALESCE(purchased, 0) AS purchased, COALESCE(abandoned, 0) AS abandoned
 FROM page_hierarchy p LEFT JOIN c ON p.page_id = c.page_id WHERE p.product_id IS NOT NULL)
"""

PRODUCT_FUNNEL_SQL = f"SELECT * FROM {_FUNNEL_SQL} f"

TOP_PURCHASED_SQL = f"""
SELECT product_id, page_name, purchased AS purchased_adds, CAST(rank() OVER (ORDER BY purchased DESC) AS INTEGER) AS rank
FROM {_FUNNEL_SQL} f
"""

CATEGORY_FUNNEL_SQL = f"""
SELECT product_category, SUM(views)::BIGINT AS views, SUM(cart_adds)::BIGINT AS cart_adds,
       SUM(purchased)::BIGINT AS purchased, SUM(abandoned)::BIGINT AS abandoned FROM {_FUNNEL_SQL} f GROUP BY 1
"""

FUNNEL_LEADERS_SQL = f"""
WITH f AS (SELECT *, {pct_sql('purchased', 'views')} AS conversion_percent FROM {_FUNNEL_SQL} x)
SELECT product_id, page_name, views, cart_adds, purchased, abandoned, conversion_percent,
       CAST(rank() OVER (ORDER BY views DESC) AS INTEGER) AS views_rank,
       CAST(rank() OVER (ORDER BY cart_adds DESC) AS INTEGER) AS adds_rank,
       CAST(rank() OVER (ORDER BY purchased DESC) AS INTEGER) AS purchased_rank,
       CAST(rank() OVER (ORDER BY abandoned DESC) AS INTEGER) AS abandoned_rank,
       CAST(rank() OVER (ORDER BY conversion_percent DESC NULLS LAST) AS INTEGER) AS conversion_rank
FROM f
"""

MEAN_CONVERSION_SQL = f"""
SELECT round(CAST(AVG(CASE WHEN views > 0 THEN 100.0 * cart_adds / views END) AS DECIMAL(38, 12)), 2)::DOUBLE AS view_to_add_percent,
       round(CAST(AVG(CASE WHEN cart_adds > 0 THEN 100.0 * purchased / cart_adds END) AS DECIMAL(38, 12)), 2)::DOUBLE AS add_to_purchase_percent
FROM {_FUNNEL_SQL} f
"""

_VISIT_SUMMARY_SQL = f"""
(WITH u AS {_UNIQUE_SQL},
 v AS (SELECT visit_id, MIN(cookie_id) AS cookie_id, MIN(event_time) AS visit_start,
              COUNT(*) FILTER (WHERE event_type = 1) AS page_views, COUNT(*) FILTER (WHERE event_type = 2) AS cart_adds,
              CAST(MAX(CASE WHEN event_type = 3 THEN 1 ELSE 0 END) AS INTEGER) AS purchase,
              COUNT(*) FILTER (WHERE event_type = 4) AS impressions, COUNT(*) FILTER (WHERE event_type = 5) AS clicks,
              string_agg(CASE WHEN event_type = 2 THEN p.page_name END, ', ' ORDER BY sequence_number) AS cart_products
       FROM u LEFT JOIN page_hierarchy p ON u.page_id = p.page_id GROUP BY 1),
 c AS (SELECT * FROM (VALUES ('New Year Trails', TIMESTAMP '2024-01-08 00:00:00', TIMESTAMP '2024-02-04 23:59:59'),
                             ('Spring Thaw', TIMESTAMP '2024-02-19 00:00:00', TIMESTAMP '2024-04-07 23:59:59'),
                             ('Trail Season', TIMESTAMP '2024-04-01 00:00:00', TIMESTAMP '2024-05-19 23:59:59')) t(name, s, e)),
 m AS (SELECT visit_id, arg_min(name, (-epoch(s), name)) AS campaign_name
       FROM v JOIN c ON v.visit_start BETWEEN c.s AND c.e GROUP BY 1)
 SELECT v.visit_id, cookie_id, visit_start, page_views, cart_adds, purchase, m.campaign_name, impressions, clicks, cart_products
 FROM v LEFT JOIN m ON v.visit_id = m.visit_id)
"""

VISIT_SUMMARY_SQL = f"SELECT * FROM {_VISIT_SUMMARY_SQL} s"

CAMPAIGN_PERFORMANCE_SQL = f"""
WITH a AS (SELECT campaign_name, COUNT(*) AS visits, COUNT(*) FILTER (WHERE impressions > 0) AS impression_visits,
                  COUNT(*) FILTER (WHERE clicks > 0) AS click_visits, COUNT(*) FILTER (WHERE purchase = 1) AS p,
                  COUNT(*) FILTER (WHERE purchase = 1 AND impressions > 0) AS pi,
                  COUNT(*) FILTER (WHERE purchase = 1 AND impressions = 0) AS po
           FROM {_VISIT_SUMMARY_SQL} s GROUP BY 1)
SELECT campaign_name, visits, impression_visits, click_visits, {pct_sql('p', 'visits')} AS purchase_percent,
       {pct_sql('pi', 'impression_visits')} AS impression_purchase_percent,
       {pct_sql('po', 'visits - impression_visits')} AS other_purchase_percent FROM a
"""


def user_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_profiles(read_table(spark, data_dir, "web_events"), read_table(spark, data_dir, "users"))


def page_flow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_flow(read_table(spark, data_dir, "web_events"), read_table(spark, data_dir, "page_hierarchy"))


# ---------------------------------------------------------------- people and returning carts


def linked_users(users: DataFrame) -> DataFrame:
    """Groups of users who share cookies, directly or through other users.

    ``group_id`` is the group's smallest user id; ``users`` and ``cookies``
    count its members and their distinct cookies. Each user of a cookie is
    linked to its smallest one only, so a cookie that very many share adds one
    link a user, not one a pair.
    """
    owned = users.where(F.col("user_id").isNotNull()).select("user_id", "cookie_id").distinct()
    first = owned.groupBy("cookie_id").agg(F.min("user_id").alias("a"))
    roots = components(owned.join(first, "cookie_id").select("a", F.col("user_id").alias("b"))).toDF("user_id", "group_id")
    grouped = owned.join(roots, "user_id", "left").withColumn("group_id", F.coalesce("group_id", "user_id"))
    sizes = grouped.groupBy("group_id").agg(F.count_distinct("user_id").alias("users"), F.count_distinct("cookie_id").alias("cookies"))
    return grouped.select("user_id", "group_id").distinct().join(sizes, "group_id").select("user_id", "group_id", "users", "cookies")


def linked_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_root(spark)  # finding the groups needs a checkpoint folder
    return linked_users(read_table(spark, data_dir, "users"))


LINKED_USERS_SQL = """
WITH RECURSIVE o AS (SELECT DISTINCT user_id, cookie_id FROM users),
l AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM o a JOIN o b USING (cookie_id)),
r(a, b) AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON r.b = l.a),
g AS (SELECT a AS user_id, min(b) AS group_id FROM r GROUP BY 1)
SELECT g.user_id, g.group_id, s.users, s.cookies
FROM g JOIN (SELECT group_id, count(DISTINCT user_id) AS users, count(DISTINCT cookie_id) AS cookies FROM g JOIN o USING (user_id) GROUP BY 1) s USING (group_id)
"""


def cart_recovery(events: DataFrame, page_hierarchy: DataFrame) -> DataFrame:
    """Per product page: cart items left behind, how many a later visit bought, and after how many days.

    An item is abandoned when its visit does not purchase, and recovered when a
    later visit of the same cookie purchases with the same page in its cart.
    Visits that start at the same moment are summed up first; from the latest
    to the earliest moment, the smallest purchase time so far is the next one.
    """
    products = page_hierarchy.where(F.col("product_id").isNotNull()).select("page_id", "page_name")
    visits = events.groupBy("visit_id").agg(
        F.array_min(F.collect_set("cookie_id")).alias("cookie_id"),
        F.min("event_time").alias("start"),
        F.max(F.col("event_type") == PURCHASE).alias("bought"),
    )
    added = events.where(F.col("event_type") == ADD_TO_CART).join(products, "page_id", "left_semi").select("visit_id", "page_id").distinct()
    moments = (
        added.join(visits, "visit_id")
        .withColumn("at", F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "start"))
        .groupBy("cookie_id", "page_id", "at")
        .agg(F.count_if(~F.col("bought")).alias("left"), F.max("bought").alias("bought"))
    )
    later = Window.partitionBy("cookie_id", "page_id").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    waited = moments.withColumn("wait", F.min(F.when(F.col("bought"), F.col("at"))).over(later) - F.col("at"))
    per_page = waited.groupBy("page_id").agg(
        F.sum("left").alias("abandoned"),
        F.sum(F.when(F.col("wait").isNotNull(), F.col("left"))).alias("recovered"),
        F.sum(F.col("left") * F.col("wait") / 86_400_000_000).alias("days"),
    )
    all_pages = products.join(per_page, "page_id", "left").fillna(0, ["abandoned", "recovered"])
    return all_pages.select(
        "page_id",
        "page_name",
        "abandoned",
        "recovered",
        F.try_divide(F.col("recovered") * 100.0, "abandoned").alias("percent"),
        F.try_divide("days", "recovered").alias("mean_days"),
    )


def cart_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cart_recovery(_ev(spark, data_dir), _ph(spark, data_dir))


CART_RECOVERY_SQL = """
WITH v AS (SELECT visit_id, min(cookie_id) AS c, min(event_time) AS t, bool_or(event_type = 3) AS p FROM web_events GROUP BY 1),
i AS (SELECT DISTINCT e.visit_id, e.page_id, v.c, v.t, v.p FROM web_events e JOIN v USING (visit_id) WHERE e.event_type = 2),
a AS (SELECT x.visit_id, x.page_id, x.t, min(y.t) AS next FROM i x LEFT JOIN i y ON y.c = x.c AND y.page_id = x.page_id AND y.p AND y.t > x.t
      WHERE NOT x.p GROUP BY ALL)
SELECT h.page_id, h.page_name, count(a.visit_id) AS abandoned, count(a.next) AS recovered,
       100.0 * count(a.next) / nullif(count(a.visit_id), 0) AS percent, avg(epoch_us(a.next) - epoch_us(a.t)) / 86400e6 AS mean_days
FROM page_hierarchy h LEFT JOIN a USING (page_id) WHERE h.product_id IS NOT NULL GROUP BY 1, 2
"""
