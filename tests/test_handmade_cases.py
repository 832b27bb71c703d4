"""Small made-up tables with hand-computed answers, one block per domain."""

import datetime as dt

from tessera.plans import audience, clickstream, ledger, subscriptions, weekly

D = dt.date


def _rows(df, *cols):
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=lambda t: tuple((x is not None, x) for x in t))


# ---------------------------------------------------------------- subscriptions


def _subs(spark):
    rows = [
        (1, 0, D(2024, 1, 1)), (1, 1, D(2024, 1, 8)), (1, 2, D(2024, 3, 1)), (1, 1, D(2024, 5, 1)),  # real downgrade
        (2, 0, D(2024, 1, 1)), (2, 4, D(2024, 1, 8)), (2, 4, D(2024, 1, 8)),  # trial then churn, repeated row
        (3, 0, D(2024, 2, 1)),  # trial only
        (4, 0, D(2024, 1, 1)), (4, 3, D(2024, 1, 30)),  # annual after 29 days
        (5, 0, D(2024, 1, 1)), (5, 3, D(2024, 1, 31)),  # annual after 30 days
        (6, 0, D(2024, 1, 31)), (6, 1, D(2024, 2, 1)),  # 31 January to 1 February
        (7, 0, D(2024, 12, 24)), (7, 2, D(2024, 12, 31)),  # change on the cutoff date
    ]
    return spark.createDataFrame(rows, "customer_id bigint, plan_id int, start_date date")


def test_subscription_questions(spark):
    subs = _subs(spark)
    assert _rows(subscriptions.downgrades(subs)) == [(1, 1)]
    assert _rows(subscriptions.after_trial(subs)) == [
        (1, "basic monthly", 2, 28.6), (2, "pro monthly", 1, 14.3), (3, "pro annual", 2, 28.6), (4, "churn", 1, 14.3)
    ]
    assert _rows(subscriptions.conversion_buckets(subs)) == [(0, "0-29 days", 1), (1, "30-59 days", 1)]
    assert _rows(subscriptions.days_to_annual(subs)) == [(2, 29)]
    assert _rows(subscriptions.plan_mix(subs), "plan_id", "customers") == [(0, 1), (1, 2), (2, 1), (3, 2), (4, 1)]
    assert _rows(subscriptions.churn_overview(subs)) == [(7, 1, 14.3)]
    j = [r for r in subscriptions.journey(subs).collect() if r.customer_id == 6 and r.plan_id == 1][0]
    assert (j.days_since_previous, j.months_since_previous) == (1, 1)
    assert _rows(subscriptions.trial_churn(subs)) == [(1, 14.3)]


# ---------------------------------------------------------------- ledger


def _txns(spark):
    rows = [
        (1, D(2024, 11, 3), "deposit", 100), (1, D(2025, 1, 2), "purchase", 30), (1, D(2025, 1, 9), "purchase", 20),
        (2, D(2024, 10, 1), "deposit", 50), (2, D(2024, 10, 2), "withdrawal", 50), (2, D(2024, 11, 1), "deposit", 10),
        (3, D(2024, 10, 1), " Purchase", 40), (3, D(2024, 11, 1), "deposit", 100),
        (4, D(2024, 10, 1), "DEPOSIT ", 100), (4, D(2024, 11, 1), "deposit", 5), (4, D(2024, 11, 2), "refund", 999),
        (4, D(2024, 11, 3), "deposit", None),
        (5, D(2024, 10, 1), "deposit", 1), (5, D(2024, 10, 1), "deposit", 1), (5, D(2024, 10, 5), "withdrawal", 1),
    ]
    return spark.createDataFrame(rows, "customer_id bigint, txn_date date, txn_type string, txn_amount int")


def test_ledger_balances_growth_and_activity(spark):
    tx = _txns(spark)
    bal = _rows(ledger.monthly_closing_balances(tx).where("customer_id = 1"))
    assert bal == [(1, D(2024, 11, 1), 100, 100), (1, D(2025, 1, 1), -50, 50)]  # idle December has no row
    # first balances: 100 (shrinks), 0 (never grows), -40 (never grows), 100 -> 105 (exactly 5%), 1 (one month)
    assert _rows(ledger.balance_growth(ledger.monthly_closing_balances(tx))) == [(5, 1, 20.0)]
    assert _rows(ledger.active_customers(tx)) == [(D(2024, 10, 1), 1)]
    totals = dict((r[0], r[1:]) for r in _rows(ledger.type_totals(tx)))
    assert totals["refund"] == (1, 999) and totals["deposit"] == (9, 367) and totals["purchase"] == (3, 90)


def test_stay_percentiles_of_an_even_group(spark):
    rows = [(1, 1, 1, D(2024, 1, 1), D(2024, 1, 1) + dt.timedelta(days=d)) for d in (1, 2, 3, 4)]
    rows += [(2, 1, 2, D(2024, 1, 1), D(9999, 12, 31))]  # open interval
    nodes = spark.createDataFrame(rows, "customer_id bigint, region_id int, node_id int, start_date date, end_date date")
    assert _rows(ledger.stay_percentiles(nodes)) == [(1, 2, 4, 4)]
    assert _rows(ledger.mean_stay(nodes)) == [(4, 2)]


# ---------------------------------------------------------------- weekly sales


def test_weekly_calendar_segments_and_big_totals(spark):
    rows = [
        ("1/1/24", "ASIA", "Retail", "C4", "New", 10, 2_000_000_000),
        ("31/12/23", "ASIA", "Retail", "null", "New", 0, 2_000_000_000),
        ("7/1/24", "ASIA", "Online", " f1 ", "Guest", 4, 10),
        ("5/7/99", "ASIA", "Online", None, "Guest", 3, 10),
        ("30/2/24", "ASIA", "Online", "C1", "Guest", 3, 10),
    ]
    ws = spark.createDataFrame(
        rows, "week_date string, region string, platform string, segment string, customer_type string, transactions int, sales int"
    )
    clean = _rows(weekly.clean_weekly(ws), "week_date", "week_number", "calendar_year", "age_band", "demographic", "avg_transaction")
    assert clean == [
        (D(1999, 7, 5), 28, 1999, "unknown", "unknown", 3.33),
        (D(2023, 12, 31), 53, 2023, "unknown", "unknown", None),
        (D(2024, 1, 1), 1, 2024, "Retirees", "Couples", 200000000.0),
        (D(2024, 1, 7), 2, 2024, "Young Adults", "Families", 2.5),
    ]
    assert _rows(weekly.region_month_sales(ws)) == [("ASIA", 1, 2_000_000_010), ("ASIA", 7, 10), ("ASIA", 12, 2_000_000_000)]
    impact = _rows(weekly.impact(ws, pivot=D(2024, 1, 1), widths=(1,)))
    assert impact == [(1, 2_000_000_000, 2_000_000_010, 10, 0.0)]
    by_slice = _rows(weekly.impact_by_slice(ws, pivot=D(2023, 12, 31), width=2))
    assert [r[1:2] + r[-4:] for r in by_slice] == [("Online", 0, 10, 10, None), ("Retail", 0, 2_000_000_000, 2_000_000_000, None)]


# ---------------------------------------------------------------- clickstream

T = dt.datetime


def _click(spark):
    pages = spark.createDataFrame(
        [(1, "Home", None, None), (3, "Tin Kettle", "Camp Gear", 1), (4, "Rope Ladder", "Camp Gear", 2), (5, "Oil Lamp", "Camp Gear", 3),
         (12, "Checkout", None, None), (13, "Confirmation", None, None)],
        "page_id int, page_name string, product_category string, product_id int",
    )
    ev = [
        # v1: two purchases, adds on two pages, starts in the overlap of two campaigns
        ("v1", "c1", 3, 1, 1, T(2024, 4, 2, 10, 0, 0)), ("v1", "c1", 3, 2, 2, T(2024, 4, 2, 10, 1, 0)),
        ("v1", "c1", 4, 2, 3, T(2024, 4, 2, 10, 2, 0)), ("v1", "c1", 13, 3, 4, T(2024, 4, 2, 10, 3, 0)),
        ("v1", "c1", 13, 3, 5, T(2024, 4, 2, 10, 4, 0)), ("v1", "c1", 4, 2, 3, T(2024, 4, 2, 10, 2, 0)),
        # v2: checkout view, abandoned add, starts on a campaign's last second
        ("v2", "c2", 4, 1, 1, T(2024, 2, 4, 23, 59, 59)), ("v2", "c2", 4, 2, 2, T(2024, 2, 5, 0, 0, 5)),
        ("v2", "c2", 12, 1, 3, T(2024, 2, 5, 0, 1, 0)), ("v2", "c2", 99, 4, 4, T(2024, 2, 5, 0, 2, 0)),
        # v3: a purchase without a checkout view and an empty cart
        ("v3", "c3", 1, 1, 1, T(2024, 6, 1, 9, 0, 0)), ("v3", "c3", 13, 3, 2, T(2024, 6, 1, 9, 5, 0)),
    ]
    events = spark.createDataFrame(
        ev, "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, event_time timestamp_ntz"
    )
    return events, pages


def test_clickstream_funnel_and_visits(spark):
    events, pages = _click(spark)
    funnel = _rows(clickstream.product_funnel(events, pages))
    assert funnel == [(1, "Tin Kettle", "Camp Gear", 1, 1, 1, 0), (2, "Rope Ladder", "Camp Gear", 1, 2, 1, 1), (3, "Oil Lamp", "Camp Gear", 0, 0, 0, 0)]
    visits = {r.visit_id: r for r in clickstream.visit_summary(events, pages).collect()}
    assert (visits["v1"].campaign_name, visits["v1"].purchase, visits["v1"].cart_products) == ("Trail Season", 1, "Tin Kettle, Rope Ladder")
    assert (visits["v2"].campaign_name, visits["v2"].purchase, visits["v2"].impressions) == ("New Year Trails", 0, 1)
    assert (visits["v3"].campaign_name, visits["v3"].cart_products, visits["v3"].page_views) == (None, None, 1)
    rate = clickstream.purchase_rate(events, pages).first()
    assert (rate.visits, rate.purchase_visits, rate.checkout_visits, rate.checkout_no_purchase_percent) == (3, 2, 1, 100.0)


# ---------------------------------------------------------------- audience panel


def _panel(spark):
    months = ["07-2023", "08-2023", "09-2023", "10-2023", "11-2023", "12-2023"]
    rows = []
    for i, m in enumerate(months):
        rows.append((m, 1, 6.0 + i, 2.0, 10, 50.0 + i))  # six months
        if i < 5:
            rows.append((m, 2, 3.0 * (2.0 + i), 3.0, 20, 10.0))  # five months, ties interest 1 in July
    rows += [(None, 1, 1.0, 1.0, 1, 1.0), ("07-2023", None, 9.0, 1.0, 1, 1.0), ("08-2023", 3, 5.0, 0.0, 1, 1.0)]
    rows.append(rows[0])  # repeated row
    metrics = spark.createDataFrame(
        [(None, None, m, i, c, x, r, p) for m, i, c, x, r, p in rows],
        "_month int, _year int, month_year string, interest_id bigint, composition double, index_value double, "
        "ranking int, percentile_ranking double",
    )
    imap = spark.createDataFrame(
        [(1, "Runners", None, T(2023, 7, 15), T(2023, 7, 15)), (2, "Runners", "", T(2023, 1, 1), T(2023, 1, 1))],
        "id bigint, interest_name string, interest_summary string, created_at timestamp_ntz, last_modified timestamp_ntz",
    )
    return metrics, imap


def test_audience_coverage_and_leaders(spark):
    m, imap = _panel(spark)
    assert _rows(audience.dense_panel(m), "interest_id").count((1,)) == 6
    assert {r[0] for r in _rows(audience.dense_panel(m), "interest_id")} == {1}
    assert _rows(audience.coverage_curve(m)) == [(1, 1, 100.0), (5, 1, 66.67), (6, 1, 33.33)]
    assert _rows(audience.before_creation(m, imap)) == [(1, 1)]
    lead = {r.month_date: r for r in audience.leader_trend(m, imap).collect()}
    # interest 1 scores 3.0, 3.5, 4.0, ...; interest 2 scores 2.0, 3.0, 4.0, 5.0, 6.0: September ties at 4.0
    assert sorted(lead) == [D(2023, 9, 1), D(2023, 10, 1), D(2023, 11, 1), D(2023, 12, 1)]
    assert [lead[d].interest_id for d in sorted(lead)] == [1, 2, 2, 1]
    assert lead[D(2023, 9, 1)].two_months_ago == "Runners: 3.00"
    assert lead[D(2023, 11, 1)].moving_avg == 5.0
    top = _rows(audience.monthly_top(m, k=1))
    assert (D(2023, 9, 1), 1, 4.0, 1) in top and (D(2023, 9, 1), 2, 4.0, 1) in top
    assert all(r[1] != 3 for r in top)  # the zero-index row is left out
    assert _rows(audience.rows_by_month(m))[0][:2] == (None, 1)


def test_cookies_per_user(spark):
    # made-up cookie-to-user mapping
    users = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, "b"), (2, "c"), (3, "d"), (3, "e"), (3, "f"), (None, "g")], "user_id int, cookie_id string"
    )
    assert _rows(clickstream.cookies_per_user(users)) == [(3, 6, 2.0)]


def test_parameter_variants(spark):
    tx = _txns(spark)
    more = spark.createDataFrame(
        [(9, D(2024, 10, 1), "deposit", 5), (9, D(2024, 10, 2), "deposit", 5), (9, D(2024, 10, 3), "purchase", 1),
         (9, D(2024, 10, 4), "purchase", 1)],
        "customer_id bigint, txn_date date, txn_type string, txn_amount int",
    )
    assert _rows(ledger.active_customers(tx.unionByName(more))) == [(D(2024, 10, 1), 1)]
    assert _rows(ledger.active_customers(tx.unionByName(more), at_least=True)) == [(D(2024, 10, 1), 2)]
    m, imap = _panel(spark)
    peaks = _rows(audience.composition_extremes(m, imap, k=3, peak_only=True).where("side = 'top'"))
    assert [r[3] for r in peaks] == [1]


def test_plan_starts_and_flows(spark):
    subs = _subs(spark)
    assert _rows(subscriptions.trials_by_month(subs)) == [(D(2024, 1, 1), 5), (D(2024, 2, 1), 1), (D(2024, 12, 1), 1)]
    assert _rows(subscriptions.starts_after(subs, 2023), "plan_id", "starts") == [(0, 7), (1, 3), (2, 2), (3, 2), (4, 1)]
    assert _rows(subscriptions.starts_after(subs, 2024)) == []
    assert _rows(subscriptions.annual_upgrades(subs)) == [(2,)]
    assert _rows(subscriptions.annual_upgrades(subs, D(2024, 1, 30))) == [(1,)]
    assert _rows(subscriptions.monthly_flows(subs)) == [
        (D(2024, 1, 1), 0, 1, 1), (D(2024, 1, 1), 0, 3, 2), (D(2024, 1, 1), 0, 4, 1), (D(2024, 2, 1), 0, 1, 1),
        (D(2024, 3, 1), 1, 2, 1), (D(2024, 5, 1), 2, 1, 1), (D(2024, 12, 1), 0, 2, 1),
    ]
    # mean amounts per customer: 100, 30, 100, 52 (of 52.5) and 1
    assert _rows(ledger.deposit_profile(_txns(spark))) == [(5, 1, 56)]


def test_weekly_shares_and_sizes(spark):
    rows = [
        ("1/1/24", "ASIA", "Retail", "C4", "New", 10, 100), ("8/1/24", "ASIA", "Retail", "F1", "Guest", 5, 300), ("5/2/24", "ASIA", "Retail", None, "New", 0, 400),
        ("1/1/24", "ASIA", "Online", "C1", "New", 4, 50), ("unreadable", "ASIA", "Online", "C1", "New", 1, 1000),
    ]
    ws = spark.createDataFrame(rows, "week_date string, region string, platform string, segment string, customer_type string, transactions int, sales int")
    assert _rows(weekly.calendar_checks(ws, 1, 10)) == [("Monday", 7)]  # weeks 1, 2 and 6 have data
    assert _rows(weekly.yearly_transactions(ws)) == [(2024, 19)]
    assert _rows(weekly.platform_transactions(ws)) == [("Online", 2, 5), ("Retail", 3, 15)]
    assert [r[:3] + r[-1:] for r in _rows(weekly.platform_share(ws))] == [("Online", 2024, 1, 100.0), ("Retail", 2024, 1, 50.0), ("Retail", 2024, 2, 50.0)]
    assert [r[1:2] + r[-1:] for r in _rows(weekly.demographic_share(ws))] == [("Couples", 17.65), ("Families", 35.29), ("unknown", 47.06)]
    assert [r[:2] + r[-1:] for r in _rows(weekly.segment_share(ws))] == [
        ("Retirees", "Couples", 5.41), ("Young Adults", "Couples", 56.76), ("Young Adults", "Families", 16.22), ("unknown", "unknown", 21.62)
    ]
    assert _rows(weekly.transaction_size(ws)) == [("Online", 2024, 12.5, 12.5), ("Retail", 2024, 35.0, 400 / 15)]
    assert _rows(weekly.impact_by_year(ws, D(2024, 1, 8), (1,))) == [(2024, 1, 150, 300, 150, 100.0)]


def test_traffic_pages_and_product_ranks(spark):
    events, pages = _click(spark)
    assert _rows(clickstream.traffic_overview(events)) == [(D(2024, 2, 1), 1, 1, 4), (D(2024, 4, 1), 1, 1, 5), (D(2024, 6, 1), 1, 1, 2)]
    assert _rows(clickstream.event_counts(events)) == [(1, "Page View", 4, 3), (2, "Add to Cart", 3, 2), (3, "Purchase", 3, 2), (4, "Ad Impression", 1, 1)]
    assert _rows(clickstream.top_pages(events, pages)) == [(1, 4, "Rope Ladder", 3), (2, 13, "Confirmation", 3), (3, 3, "Tin Kettle", 2)]
    assert _rows(clickstream.category_activity(events, pages)) == [("Camp Gear", 2, 3)]
    assert _rows(clickstream.top_purchased(events, pages)) == [(1, "Tin Kettle", 1, 1), (2, "Rope Ladder", 1, 1), (3, "Oil Lamp", 0, 3)]
    funnel = clickstream.product_funnel(events, pages)
    assert _rows(clickstream.category_funnel(funnel)) == [("Camp Gear", 2, 3, 2, 1)]
    assert _rows(clickstream.funnel_leaders(funnel)) == [
        (1, "Tin Kettle", 1, 1, 1, 0, 100.0, 1, 2, 1, 2, 1), (2, "Rope Ladder", 1, 2, 1, 1, 100.0, 1, 1, 1, 1, 1), (3, "Oil Lamp", 0, 0, 0, 0, None, 3, 3, 3, 2, 3)
    ]
    assert _rows(clickstream.mean_conversion(funnel)) == [(150.0, 75.0)]


def test_interests_by_coverage_and_rank(spark):
    july, august, september = (D(2023, m, 1) for m in (7, 8, 9))
    rows = [
        (7, 2023, "07-2023", 1, 10.0, 2.0, 1, 90.0), (7, 2023, "07-2023", 2, 6.0, 3.0, 2, 50.0), (7, 2023, "07-2023", 3, 9.0, 1.0, 3, 10.0),
        (7, 2023, "07-2023", 3, 9.0, 1.0, 3, 10.0), (8, 2023, "08-2023", 1, 8.0, 2.0, 2, 70.0), (8, 2023, "08-2023", 2, 4.0, 2.0, 5, 20.0),
        (9, 2023, "09-2023", 1, 6.0, 2.0, 1, 80.0), (None, None, None, None, 1.0, 1.0, 9, 1.0),
    ]
    panel = spark.createDataFrame(
        rows, "_month int, _year int, month_year string, interest_id bigint, composition double, index_value double, ranking int, percentile_ranking double"
    )
    lookup = spark.createDataFrame([(1, "Kites"), (2, "Chess"), (4, "Opera"), (5, "Chess")], "id bigint, interest_name string")
    assert _rows(audience.orphans(panel, lookup)) == [("map_only", 4, 0), ("map_only", 5, 0), ("metrics_only", 3, 1)]
    assert _rows(audience.lookup_size(lookup)) == [(4, 4, 3)]
    assert _rows(audience.always_present(panel)) == [(1, 3)]
    assert _rows(audience.sparse_rows(panel, 2)) == [(1, 1)]
    assert _rows(audience.retained(panel, 2)) == [(july, 2), (august, 2), (september, 1)]
    assert _rows(audience.composition_extremes(panel, lookup, 1, 2)) == [("bottom", 1, august, 2, "Chess", 4.0), ("top", 1, july, 1, "Kites", 10.0)]
    assert _rows(audience.worst_rank(panel, lookup, 1, 2)) == [(2, "Chess", 3, 1)]
    assert _rows(audience.volatile(panel, 1, 2)) == [(2, 21.21, "max", july, 50.0), (2, 21.21, "min", august, 20.0)]
    assert _rows(audience.top_frequency(panel, lookup, 1)) == [(1, "Kites", 2), (3, None, 1)]
    assert _rows(audience.top_mean(panel, 2)) == [(july, 7.0), (august, 3.0), (september, 3.0)]
