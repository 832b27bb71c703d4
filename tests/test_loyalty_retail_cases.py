"""Made-up purchases and sale lines with hand-computed answers."""

import datetime as dt
import re

from tessera.plans import loyalty, retail

D = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is not None, x) for x in t))


def _loyalty(spark):
    menu = spark.createDataFrame(
        [(1, "red widget", 10), (2, "blue widget", 15), (3, "green widget", 12), (4, "grey widget", 9)],
        "product_id bigint, product_name string, price bigint",
    )
    sales = spark.createDataFrame(
        [
            (7, D(2024, 1, 1), 1), (7, D(2024, 1, 1), 2),  # two items on the first day
            (7, D(2024, 1, 5), 2),  # join day
            (7, D(2024, 1, 11), 3),  # join day + 6
            (7, D(2024, 1, 12), 3), (7, D(2024, 1, 12), 1),  # join day + 7, bonus item
            (7, D(2024, 2, 1), 4),  # after the cutoff month
            (8, D(2024, 1, 2), 3), (8, D(2024, 1, 2), 3),  # identical rows, a non-member
        ],
        "customer_id bigint, order_date date, product_id bigint",
    )
    members = spark.createDataFrame([(7, D(2024, 1, 5))], "customer_id bigint, join_date date")
    return sales, menu, members


def test_loyalty_questions(spark):
    sales, menu, members = _loyalty(spark)
    assert _rows(loyalty.first_items(sales, menu)) == [(7, 1, "red widget"), (7, 2, "blue widget"), (8, 3, "green widget")]
    assert _rows(loyalty.customer_spend(sales, menu)) == [(7, 10 + 15 + 15 + 12 + 12 + 10 + 9, 5), (8, 24, 1)]
    # 200 + 150 (before joining) + 300 (join day) + 240 (+6) + 120 (+7) + 200 (bonus); February is past the cutoff
    assert _rows(loyalty.promo_points(sales, menu, members, cutoff=D(2024, 1, 31))) == [(7, 1210)]
    assert _rows(loyalty.points(sales, menu)) == [(7, 200 + 150 + 150 + 120 + 120 + 200 + 90), (8, 240)]
    neighbours = _rows(loyalty.join_neighbours(sales, menu, members))
    assert neighbours == [
        (7, "first_after", D(2024, 1, 5), 2, "blue widget"),
        (7, "last_before", D(2024, 1, 1), 1, "red widget"),
        (7, "last_before", D(2024, 1, 1), 2, "blue widget"),
    ]
    assert _rows(loyalty.pre_join_totals(sales, menu, members)) == [(7, 2, 25)]
    ranks = [(r.order_date, r.member, r.ranking) for r in loyalty.member_ranking(sales, menu, members).collect() if r.customer_id == 7]
    assert sorted(ranks, key=lambda t: (t[0], t[2] or 0)) == [
        (D(2024, 1, 1), "N", None), (D(2024, 1, 1), "N", None), (D(2024, 1, 5), "Y", 1), (D(2024, 1, 11), "Y", 2),
        (D(2024, 1, 12), "Y", 3), (D(2024, 1, 12), "Y", 3), (D(2024, 2, 1), "Y", 5),
    ]
    assert _rows(loyalty.favourites(sales, menu)) == [
        (7, 1, "red widget", 2), (7, 2, "blue widget", 2), (7, 3, "green widget", 2), (8, 3, "green widget", 2)
    ]
    assert _rows(loyalty.top_item(sales, menu)) == [(3, "green widget", 4)]


def test_member_ranking_adds_names_and_prices_last(spark):
    # made-up purchases: an item listed twice, one that is not listed, and rows without a customer or date
    menu = spark.createDataFrame([(1, "red", 10), (1, "rouge", 11), (2, "blue", None)], "product_id bigint, product_name string, price bigint")
    sales = spark.createDataFrame(
        [(7, D(2024, 1, 5), 9), (7, D(2024, 1, 6), 1), (7, D(2024, 1, 7), 2), (7, None, 2), (None, D(2024, 1, 7), 2), (8, D(2024, 1, 7), 2)],
        "customer_id bigint, order_date date, product_id bigint",
    )
    members = spark.createDataFrame([(7, D(2024, 1, 5))], "customer_id bigint, join_date date")
    ranking = loyalty.member_ranking(sales, menu, members)
    assert _rows(ranking) == [
        (7, D(2024, 1, 6), 1, "red", 10, "Y", 1), (7, D(2024, 1, 6), 1, "rouge", 11, "Y", 1),
        (7, D(2024, 1, 7), 2, "blue", None, "Y", 3), (8, D(2024, 1, 7), 2, "blue", None, "N", None),
    ]
    joins = re.findall(r"Join (\w+)", ranking._jdf.queryExecution().optimizedPlan().toString())
    assert joins[0] == "Inner"  # the menu; the ranks are joined below it, on rows without names


def _lines(spark):
    rows = [
        (1, "a", 1, 10, 5, "X", "s1", True), (1, "a", 1, 10, 5, "X", "s1", True), (1, "b", 2, 20, 0, "X", "s2", True),
        (2, "a", 3, 10, 10, "X", "s1", False),
        (3, "a", 1, 10, 0, "X", "s1", False), (3, "b", 1, 20, 0, "X", "s2", False),
        (3, "c", 1, 30, 0, "Y", "s3", False), (3, "d", 1, 40, 0, "Y", "s3", False),
        (4, "b", 1, 20, 0, "X", "s2", True), (4, "c", 1, 30, 0, "Y", "s3", True), (4, "d", 1, 40, 0, "Y", "s3", True),
        (5, "a", 1, 10, 0, "X", "s1", True), (5, "c", 1, 30, 0, "Y", "s3", True), (5, "d", 1, 40, 0, "Y", "s3", True),
    ]
    return spark.createDataFrame(
        rows, "txn_id bigint, product string, qty long, price long, discount int, category string, segment string, member boolean"
    )


def test_retail_questions(spark):
    lines = _lines(spark)
    assert _rows(retail.top_combination(lines)) == [("a", "c", "d", 2), ("b", "c", "d", 2)]
    assert _rows(retail.penetration(lines)) == [("a", 4, 80.0), ("b", 3, 60.0), ("c", 3, 60.0), ("d", 3, 60.0)]
    ov = retail.overview(lines).first()
    # baskets hold 2, 1, 4, 3 and 3 distinct products: 13 / 5 truncates to 2
    assert (ov.quantity, ov.revenue, ov.transactions, ov.basket_size) == (17, 360, 5, 2)
    assert ov.discount == (10 * 5 + 10 * 5 + 30 * 10) / 100
    split = {r.member: r for r in retail.member_split(lines).collect()}
    assert (split[True].transactions, split[True].percent, split[True].mean_revenue) == (3, 60.0, 76)
    assert (split[False].transactions, split[False].percent, split[False].mean_revenue) == (2, 40.0, 65)
    leaders = _rows(retail.level_leaders(lines))
    assert ("category", "X", None, "a", 7, 70) in leaders and ("segment", "Y", "s3", "c", 3, 90) in leaders
    assert ("segment", "Y", "s3", "d", 3, 120) in leaders
    shares = {(r.level, r.category, r.segment, r.product): r.percent for r in retail.revenue_shares(lines).collect()}
    assert shares[("category", "X", None, None)] == 41.67 and shares[("category", "Y", None, None)] == 58.33
    assert _rows(retail.top_products(lines, k=2)) == [(1, "d", 120), (2, "c", 90)]


def test_flat_product_dimension_skips_orphans(spark):
    tree = spark.createDataFrame(
        [(1, None, "Garden", "Category"), (2, 1, "Chairs", "Segment"), (3, 2, "Folding Oak", "Style"), (9, 99, "Lost", "Style")],
        "id bigint, parent_id bigint, level_text string, level_name string",
    )
    prices = spark.createDataFrame([(3, 501, 40), (9, 509, 10)], "id bigint, product_id bigint, price bigint")
    assert _rows(retail.flatten_hierarchy(tree, prices)) == [
        (501, 40, "Folding Oak Chairs - Garden", 1, 2, 3, "Garden", "Chairs", "Folding Oak")
    ]
