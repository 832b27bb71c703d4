"""Hand-worked cases for jobs that follow customers, users and runners over time. All rows are made up."""

import datetime as dt
import random

import pytest

from tessera.operators.positions import interpolated_percentiles, value_positions
from tessera.operators.sweep import daily_peaks
from tessera.plans import clickstream, delivery, ledger, loyalty, subscriptions

D = dt.date


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 5, day, hour, minute)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_an_order_that_ends_when_another_starts_does_not_overlap_it(spark):
    runs = [
        (1, "2024-05-01 12:00:00", "30 minutes", None),
        (1, "2024-05-01 12:00:00", "30 minutes", None),  # a repeated row
        (2, "2024-05-01 12:30:00", "10mins", " "),
        (3, "2024-05-01 12:35:00", "20", "null"),
        (4, " 2024-05-01 23:50:00", "30", ""),  # runs into the next day
        (5, "2024-05-03 09:00:00", "0 minutes", None),
        (6, "2024-05-03 09:00:00", "20", "Customer Cancellation"),
        (7, "null", "20", None),
        (8, "2024-05-04 23:30:00", "30", None),  # back at midnight
    ]
    df = spark.createDataFrame([(o, 1, p, "1km", d, c) for o, p, d, c in runs], "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string")
    assert rows(delivery.peak_deliveries(df), "day") == [
        (D(2024, 5, 1), 4, 2, at(1, 12, 35)),
        (D(2024, 5, 2), 1, 1, at(2)),
        (D(2024, 5, 4), 1, 1, at(4, 23, 30)),
    ]


def test_daily_peaks_equal_counting_at_every_start(spark):
    r = random.Random(1)
    spans = [(at(1 + r.randrange(4), r.randrange(24), r.randrange(60)), r.randrange(0, 3000)) for _ in range(80)]
    spans = [(a, a + dt.timedelta(minutes=m)) for a, m in spans]
    want = {}
    for day in {(a + dt.timedelta(days=k)).date() for a, b in spans for k in range(4)}:
        start, end = dt.datetime.combine(day, dt.time()), dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        here = [(max(a, start), min(b, end)) for a, b in spans if a < end and b > start and a < b]
        if here:
            open_at = {m: sum(a <= m < b for a, b in here) for m, _ in here}
            peak = max(open_at.values())
            want[day] = (len(here), peak, min(m for m, n in open_at.items() if n == peak))
    got = daily_peaks(spark.createDataFrame(spans, "a timestamp_ntz, b timestamp_ntz"), "a", "b")
    assert {x[0]: x[1:] for x in rows(got, "day")} == want


def test_visits_belong_to_whoever_had_the_cookie_then(spark):
    users = [(1, "c", D(2024, 5, 1)), (1, "c", D(2024, 5, 1)), (2, "c", D(2024, 5, 10)), (1, "d", D(2024, 5, 5)), (3, "e", D(2024, 5, 1))]
    visits = [("a", "c", at(2), 1), ("b", "d", at(6), 3), ("f", "c", at(9, 23, 59), 1), ("g", "c", at(10), 1), ("h", "d", at(4), 3), ("i", "x", at(9), 3), ("j", "c", at(12), 3), ("k", "c", at(12), 1)]
    events = [(v, c, 1, kind, n, t + dt.timedelta(minutes=n)) for v, c, t, k in visits for n, kind in ((0, 1), (1, k), (1, k))]
    out = clickstream.user_profiles(
        spark.createDataFrame(events, "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, event_time timestamp_ntz"),
        spark.createDataFrame(users, "user_id bigint, cookie_id string, start_date date"),
    )
    assert rows(out, "user_id") == [(1, 3, 1, at(2), at(6), 2), (2, 3, 1, at(10), at(12), 3), (3, 0, 0, None, None, None)]


@pytest.mark.parametrize("stretch", [4096, 2])
def test_page_flow_links_every_view_to_the_next(spark, stretch):
    views = [("a", 1, 1), ("a", 2, 2), ("a", 2, 2), ("a", 5, 2), ("a", 9, 3), ("b", 4, 1)]
    events = [(v, "c", p, 1, n, at(1)) for v, n, p in views] + [("a", "c", 7, 2, 3, at(1)), ("z", "c", 7, 3, 1, at(1))]
    df = spark.createDataFrame(events, "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, event_time timestamp_ntz")
    pages = spark.createDataFrame([(1, "Home"), (2, "Shop")], "page_id int, page_name string")
    got = {r[:2]: r[2:] for r in rows(clickstream.page_flow(df, pages, stretch), "moves")}
    assert got == {
        (None, 1): (None, "Home", 2, 100.0), (1, 2): ("Home", "Shop", 1, 50.0), (1, None): ("Home", None, 1, 50.0),
        (2, 2): ("Shop", "Shop", 1, 50.0), (2, 3): ("Shop", None, 1, 50.0), (3, None): (None, None, 1, 100.0),
    }


def test_balances_hold_until_the_next_transaction(spark):
    made = [(1, D(2024, 1, 30), "deposit", 10), (1, D(2024, 1, 31), " Purchase", 40), (1, D(2024, 3, 3), "DEPOSIT", 31), (1, D(2024, 2, 5), "refund", 5), (2, D(2024, 3, 31), "deposit", 7), (2, D(2024, 1, 1), "deposit", None)]
    df = spark.createDataFrame(made, "customer_id bigint, txn_date date, txn_type string, txn_amount int")
    assert rows(ledger.daily_balances(df), "customer_id", "month_start") == [
        (1, D(2024, 1, 1), 2, -30, 10, -10.0, -30),
        (1, D(2024, 2, 1), 29, -30, -30, -30.0, -30),
        (1, D(2024, 3, 1), 31, -30, 1, (2 * -30 + 29) / 31, 1),
        (2, D(2024, 3, 1), 1, 7, 7, 7.0, 7),
    ]


def test_closing_balances_of_active_months_agree(spark, edge_dir):
    tx = ledger.read_table(spark, edge_dir, "customer_transactions")
    daily = ledger.daily_balances(tx).withColumnRenamed("closing_balance", "daily_closing")
    both = ledger.monthly_closing_balances(tx).join(daily, ["customer_id", "month_start"], "left")
    assert both.where("not closing_balance <=> daily_closing").count() == 0


SUBS = "customer_id bigint, plan_id int, start_date date"


def test_payments_fall_on_the_anchor_day_or_the_last_of_the_month(spark):
    subs = [(1, 1, D(2025, 1, 31)), (1, 1, D(2025, 1, 31)), (1, 2, D(2025, 4, 30)), (1, 4, D(2025, 5, 30)), (2, 0, D(2025, 12, 1)), (2, 1, D(2025, 12, 8)), (2, 3, D(2025, 12, 8)), (3, 3, D(2024, 2, 29))]
    got = [(c, d, p, str(a), n) for c, d, p, a, n in rows(subscriptions.payments(spark.createDataFrame(subs, SUBS)), "customer_id", "payment_no")]
    assert got == [
        (1, D(2025, 1, 31), 1, "9.90", 1), (1, D(2025, 2, 28), 1, "9.90", 2), (1, D(2025, 3, 31), 1, "9.90", 3), (1, D(2025, 4, 30), 2, "19.90", 4),
        (2, D(2025, 12, 8), 3, "199.00", 1), (3, D(2024, 2, 29), 3, "199.00", 1), (3, D(2025, 2, 28), 3, "199.00", 2),
    ]


def test_retention_counts_customers_who_come_back(spark):
    subs = [(1, 0, D(2025, 9, 1)), (1, 4, D(2025, 10, 31)), (1, 1, D(2025, 12, 1)), (2, 0, D(2025, 9, 30)), (2, 4, D(2025, 9, 30)), (3, 1, D(2025, 12, 31)), (4, 1, D(2026, 1, 1))]
    df = spark.createDataFrame(subs, SUBS)
    assert rows(subscriptions.retention(df), "cohort_month", "months_after") == [
        (D(2025, 9, 1), 0, 2, 1, 50.0), (D(2025, 9, 1), 1, 2, 0, 0.0), (D(2025, 9, 1), 2, 2, 0, 0.0), (D(2025, 9, 1), 3, 2, 1, 50.0), (D(2025, 12, 1), 0, 1, 1, 100.0),
    ]
    assert subscriptions.retention(df, D(2025, 12, 30)).where("months_after = 3 or month(cohort_month) = 12").count() == 0


def test_churn_risk_beats_the_flat_share_and_never_reads_the_future(spark, data_root):
    subs = subscriptions.read_table(spark, f"{data_root}/sf0.01", "subscriptions")
    for as_of in (D(2025, 9, 30), D(2025, 3, 31)):
        risk = {r[0]: r[2] for r in subscriptions.churn_risk(subs, as_of).collect()}
        late = subs.where(f"plan_id = 4 and start_date > '{as_of}' and start_date <= date_add('{as_of}', 90)")
        churned = {r[0] for r in late.select("customer_id").collect()}
        share = sum(c in churned for c in risk) / len(risk)
        assert len(risk) >= 900 and 0 < share < 1 and all(0 <= p <= 1 for p in risk.values())
        assert sum((p - (c in churned)) ** 2 for c, p in risk.items()) / len(risk) < share * (1 - share)
    past = subs.where(f"start_date <= '{as_of}'")
    changed = past.union(past.selectExpr("customer_id", "4", f"date_add('{as_of}', 1)"))
    assert {r[0]: r[2] for r in subscriptions.churn_risk(changed, as_of).collect()} == pytest.approx(risk)


def test_churn_risk_without_a_past(spark):
    df = spark.createDataFrame([(1, 1, D(2025, 9, 29)), (2, 4, D(2025, 9, 1)), (3, 1, D(2025, 10, 1))], SUBS)
    assert [(r[0], r[1], 0 <= r[2] <= 1) for r in subscriptions.churn_risk(df).collect()] == [(1, 1, True)]


def test_equal_customers_get_equal_grades(spark):
    bought = [(c, D(2024, 1, d), 1) for c, days in enumerate([(1,), (1, 2), (1, 2), (3, 4, 5), (5, 5)], 1) for d in days] + [(None, D(2024, 2, 1), 1), (6, None, 1)]
    menu = spark.createDataFrame([(1, "tea", 3)], "product_id bigint, product_name string, price bigint")
    out = loyalty.value_segments(spark.createDataFrame(bought, "customer_id bigint, order_date date, product_id bigint"), menu)
    assert rows(out, "customer_id") == [(1, 4, 1, 3, 1, 1, 1), (2, 3, 2, 6, 2, 3, 2), (3, 3, 2, 6, 2, 3, 2), (4, 0, 3, 9, 4, 5, 5), (5, 0, 1, 6, 4, 1, 2)]


@pytest.mark.parametrize("ranges", [1, 3, 64])
def test_positions_and_percentiles_equal_a_sorted_list(spark, ranges):
    r = random.Random(ranges)
    values = sorted(int(r.paretovariate(0.7)) for _ in range(500))
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v bigint").repartition(5)
    got = {v: (n, b) for v, n, b in rows(value_positions(df, "v", ranges), "v")}
    assert got == {v: (values.count(v), values.index(v)) for v in values}
    want = []
    for p in (0.0, 0.25, 0.5, 0.9, 1.0):
        k = p * (len(values) - 1)
        want.append(values[int(k)] + (values[min(int(k) + 1, 499)] - values[int(k)]) * (k - int(k)))
    out = interpolated_percentiles(df, "v", {f"p{i}": p for i, p in enumerate((0.0, 0.25, 0.5, 0.9, 1.0))}).first()
    assert list(out) == pytest.approx(want)
    assert list(interpolated_percentiles(df.limit(0), "v", {"p": 0.5}).first()) == [None]
