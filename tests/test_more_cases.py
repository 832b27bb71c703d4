"""Small made-up tables with hand-computed answers for panels, campaigns, regions, runners and product levels."""

import datetime as dt
import os
import tempfile

from tessera.plans import audience, clickstream, delivery, ledger, retail

D, T = dt.date, dt.datetime


def _rows(df, *cols):
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=lambda t: tuple((x is not None, x) for x in t))


METRICS = "_month int, _year int, month_year string, interest_id bigint, composition double, index_value double, ranking int, percentile_ranking double"
LOOKUP = "id bigint, interest_name string, interest_summary string, created_at timestamp_ntz, last_modified timestamp_ntz"


def test_panel_months_become_dates_and_rows_without_keys_go(spark):
    rows = [
        (7, 2024, "07-2024", 1, 3.0, 1.5, 1, 99.0), (7, 2024, "07-2024", 1, 3.0, 1.5, 1, 99.0),  # repeated row
        (None, None, None, 1, 2.0, 1.0, 5, 50.0),
        (8, 2024, "08-2024", None, 2.0, 1.0, 5, 50.0),
        (12, 2023, "12-2023", 2, 4.0, 2.0, 2, 98.0),
    ]
    metrics = spark.createDataFrame(rows, METRICS)
    assert _rows(audience.keyed_panel(metrics)) == [(D(2023, 12, 1), 2, 4.0, 2.0, 2, 98.0), (D(2024, 7, 1), 1, 3.0, 1.5, 1, 99.0)]
    created = T(2020, 1, 1)
    lookup = spark.createDataFrame([(1, "Hiking", "On foot", created, created), (2, "Chess", None, created, created)], LOOKUP)
    assert _rows(audience.enrich(metrics, lookup, 1), "month_date", "composition", "interest_name", "interest_summary") == [
        (None, 2.0, "Hiking", "On foot"), (D(2024, 7, 1), 3.0, "Hiking", "On foot")
    ]
    # an interest that the lookup lacks keeps its rows
    assert _rows(audience.enrich(metrics, lookup.where("id = 1"), 2), "month_date", "interest_name") == [(D(2023, 12, 1), None)]


def test_campaign_rates(spark):
    rows = [
        ("A", 1, 0, 1), ("A", 2, 1, 0), ("A", 1, 0, 0), ("A", 0, 0, 1),
        ("B", 0, 0, 0),
        (None, 1, 1, 1),
    ]
    summary = spark.createDataFrame(rows, "campaign_name string, impressions bigint, clicks bigint, purchase int")
    assert _rows(clickstream.campaign_performance(summary)) == [
        (None, 1, 1, 1, 100.0, 100.0, None),
        ("A", 4, 3, 1, 50.0, 33.33, 100.0),
        ("B", 1, 0, 0, 0.0, None, 0.0),
    ]


def test_regions_and_nodes(spark):
    day = D(2024, 1, 1)
    rows = [(1, 1, 1, day, day), (1, 1, 2, day, day), (2, 1, 1, day, day), (2, 2, 1, day, day), (2, 2, 1, day, day)]
    nodes = spark.createDataFrame(rows, "customer_id bigint, region_id int, node_id int, start_date date, end_date date")
    assert _rows(ledger.region_summary(nodes), "region_id", "nodes", "customers") == [(1, 2, 2), (2, 1, 1)]
    assert _rows(ledger.node_count(nodes)) == [(2,)]


def test_registrations_by_week(spark):
    # 1 January 2024 is a Monday
    days = [D(2023, 12, 31), D(2024, 1, 1), D(2024, 1, 7), D(2024, 1, 8)]
    runners = spark.createDataFrame(list(enumerate(days)), "runner_id bigint, registration_date date")
    assert _rows(delivery.signups_per_week(runners)) == [(D(2023, 12, 25), 1), (D(2024, 1, 1), 2), (D(2024, 1, 8), 1)]


def test_ratings_are_typed_and_appended(spark):
    orders = [(1, 1, "2024-01-01 10:00:00", "5km", "20", None), (2, 1, None, None, None, "Cancelled"), (3, 2, "2024-01-01 11:00:00", "5km", "20", "null")]
    runner_orders = spark.createDataFrame(orders, "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string")
    at = T(2024, 1, 2)
    given = [(1, 9, 1, 5, at), (1, 9, 1, 5, at), (2, 9, 1, 1, at), (3, 8, 2, 0, at), (3, 8, 2, None, at), (3, 8, 2, 4, T(2024, 1, 3)), (7, 8, 2, 4, at)]
    ratings = spark.createDataFrame(given, "order_id bigint, customer_id bigint, runner_id bigint, rating bigint, rated_at timestamp_ntz")
    root = os.path.join(tempfile.mkdtemp(prefix="ratings-"), "t")
    once = _rows(delivery.load_ratings(ratings, root, runner_orders))
    assert once == [(1, 9, 1, 5, at), (3, 8, 2, 4, T(2024, 1, 3))]
    assert dict(delivery.load_ratings(ratings.where("order_id = 1"), root, runner_orders).dtypes)["rating"] == "int"
    assert spark.read.parquet(root).count() == 3


def test_totals_of_categories_and_segments(spark):
    rows = [("Mens", "Shirt", "a", 2, 10, 10), ("Mens", "Shirt", "b", 1, 20, 0), ("Mens", "Socks", "c", 3, 5, 20), ("Womens", "Jeans", "d", 1, 40, 5)]
    lines = spark.createDataFrame(rows, "category string, segment string, product string, qty int, price int, discount int")
    assert _rows(retail.level_totals(lines)) == [
        ("category", "Mens", None, 6, 55, 5.0), ("category", "Womens", None, 1, 40, 2.0),
        ("segment", "Mens", "Shirt", 3, 40, 2.0), ("segment", "Mens", "Socks", 3, 15, 3.0), ("segment", "Womens", "Jeans", 1, 40, 2.0),
    ]


def test_users_are_linked_through_others(spark):
    day = D(2024, 1, 1)
    owned = [(5, "a"), (3, "a"), (3, "b"), (9, "b"), (9, "b"), (4, "c"), (7, "A")]
    users = spark.createDataFrame([(u, c, day) for u, c in owned], "user_id bigint, cookie_id string, start_date date")
    assert _rows(clickstream.linked_users(users)) == [(3, 3, 3, 2), (4, 4, 1, 1), (5, 3, 3, 2), (7, 7, 1, 1), (9, 3, 3, 2)]


def test_carts_recovered_by_a_later_visit(spark):
    def visit(name, cookie, day, pages, bought):
        rows = [(name, cookie, page, 2, i, T(2024, 1, day)) for i, page in enumerate(pages)]
        return [*rows, (name, cookie, 9, 3 if bought else 1, 99, T(2024, 1, day))]

    events = [
        *visit("v1", "x", 1, [1, 2], False), *visit("v2", "x", 3, [1, 1], False), *visit("v3", "x", 4, [1], True), *visit("v4", "x", 6, [1, 2], False),
        *visit("v5", "y", 5, [2], True), *visit("v6", "y", 5, [2], False),  # same moment: not later
    ]
    events = spark.createDataFrame([*events, events[0]], "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, event_time timestamp_ntz")
    pages = spark.createDataFrame([(1, "Tent", "Camp", 1), (2, "Stove", "Camp", 2), (3, "Lamp", "Camp", 3), (9, "Home", None, None)], "page_id int, page_name string, product_category string, product_id int")
    assert _rows(clickstream.cart_recovery(events, pages)) == [
        (1, "Tent", 3, 2, 200 / 3, 2.0), (2, "Stove", 3, 0, 0.0, None), (3, "Lamp", 0, 0, None, None)
    ]


def test_node_load_follows_balances_and_moves(spark):
    open_end = D(9999, 12, 31)
    stays = [
        (1, 1, 1, D(2024, 1, 1), D(2024, 1, 2)), (1, 1, 1, D(2024, 1, 2), D(2024, 1, 3)),  # overlapping rows
        (1, 1, 2, D(2024, 1, 4), open_end), (2, 1, 1, D(2024, 1, 3), open_end),
    ]
    nodes = spark.createDataFrame(stays, "customer_id bigint, region_id int, node_id int, start_date date, end_date date")
    txns = [(1, D(2024, 1, 2), "deposit", 10), (1, D(2024, 1, 4), " Purchase", 4), (2, D(2024, 1, 3), "withdrawal", 5), (2, D(2024, 1, 5), "deposit", 7)]
    txns = spark.createDataFrame(txns, "customer_id bigint, txn_date date, txn_type string, txn_amount int")
    assert _rows(ledger.node_load(nodes, txns)) == [
        (1, 1, D(2024, 1, 1), 1, 0), (1, 1, D(2024, 1, 2), 1, 10), (1, 1, D(2024, 1, 3), 2, 10), (1, 1, D(2024, 1, 4), 1, 0), (1, 1, D(2024, 1, 5), 1, 2),
        (1, 2, D(2024, 1, 4), 1, 6), (1, 2, D(2024, 1, 5), 1, 6),
    ]


def test_products_bought_together(spark):
    baskets = {1: "abb", 2: "ab", 3: "ac", 4: "d"}
    lines = spark.createDataFrame([(t, p) for t, ps in baskets.items() for p in ps], "txn_id bigint, product string")
    got = {(r["product"], r["other_product"]): (r["rank"], r["together"], round(r["percent"], 3), round(r["lift"], 3)) for r in retail.also_bought(lines, 1).collect()}
    assert got == {("a", "b"): (1, 2, 66.667, 1.333), ("b", "a"): (1, 2, 100.0, 1.333), ("c", "a"): (1, 1, 100.0, 1.333)}


def test_experience_in_months_since_registration(spark):
    orders = [(1, 1, "2024-01-30 10:00:00", "10km", "30 min", None), (2, 1, "2024-01-31 10:00:00", "5", "0", ""), (3, 1, "2023-12-31 10:00:00", "5", "10", None), (4, 2, "2024-02-01 09:00:00", "20", "60", "null"), (5, 1, "2024-01-31 10:00:00", "5", "10", "Cancelled")]
    runner_orders = spark.createDataFrame(orders, "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string")
    runners = spark.createDataFrame([(1, D(2024, 1, 1)), (2, D(2024, 1, 1))], "runner_id bigint, registration_date date")
    given = [(2, 9, 1, 2, T(2024, 2, 1)), (2, 9, 1, 4, T(2024, 2, 2)), (2, 9, 1, 0, T(2024, 2, 3)), (4, 9, 2, 5, T(2024, 2, 3))]
    ratings = spark.createDataFrame(given, "order_id bigint, customer_id bigint, runner_id bigint, rating int, rated_at timestamp_ntz")
    assert _rows(delivery.experience_curve(runner_orders, runners, ratings)) == [(0, 1, 1, 0, 20.0, None), (1, 2, 2, 2, 20.0, 4.5)]
