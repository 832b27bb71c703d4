"""Hand-made order lines for the topping jobs (all names and ids are made up)."""

import datetime as dt

from tessera.plans import delivery

T = dt.datetime(2024, 3, 1, 12, 0, 0)


def _inputs(spark):
    recipes = spark.createDataFrame(
        [(1, "Three Cheese", "1, 2,3"), (2, "Garden", " 4 ,5")], "pizza_id int, pizza_name string, toppings string"
    )
    toppings = spark.createDataFrame(
        [(1, "Cheddar"), (2, "Mozzarella"), (3, "Basil"), (4, "Ham"), (5, "Capers"), (6, "Jalapeño")],
        "topping_id int, topping_name string",
    )
    orders = spark.createDataFrame(
        [
            (10, 7, 1, "3", "1, 6", T),
            (10, 7, 1, "3", "1, 6", T),
            (11, 8, 2, "null", " ", T),
            (11, 8, 9, None, "4", T),
            (12, 8, 2, "4,5", "4", T),
        ],
        "order_id bigint, customer_id bigint, pizza_id int, exclusions string, extras string, order_time timestamp_ntz",
    )
    runners = spark.createDataFrame(
        [(10, 1, "2024-03-01 12:20:00", "10km", "20 mins", None), (10, 1, "2024-03-01 12:20:00", "10km", "20 mins", None),
         (11, 2, "null", "null", "null", "Customer Cancellation"), (12, 1, "2024-03-01 12:05:00", "5", "0", " ")],
        "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string",
    )
    return orders, runners, recipes, toppings


def test_line_components_and_labels(spark):
    orders, _, recipes, toppings = _inputs(spark)
    comps = {(r[0], r[1]): r[2] for r in delivery.line_components(orders, recipes, toppings).collect()}
    assert comps[(10, 1)] == "Three Cheese: 2xCheddar, Jalapeño, Mozzarella"
    assert comps[(10, 2)] == comps[(10, 1)]
    assert comps[(11, 1)] == "Garden: Capers, Ham"
    assert comps[(12, 1)] == "Garden: "
    labels = {(r[0], r[1]): r[2] for r in delivery.line_labels(orders, recipes, toppings).collect()}
    assert labels[(10, 1)] == "Three Cheese - Exclude Basil - Extra Cheddar, Jalapeño"
    assert labels[(12, 1)] == "Garden - Exclude Capers, Ham - Extra Ham"
    assert (11, 2) not in labels


def test_topping_usage_revenue_and_runner_stats(spark):
    orders, runners, recipes, toppings = _inputs(spark)
    usage = {r[0]: r[2] for r in delivery.topping_usage(orders, runners, recipes, toppings).collect()}
    # order 10: two units of recipe {1,2,3} minus 3, extras {1,6}; order 12: all excluded
    assert usage == {1: 4, 2: 2, 6: 2}
    rev = delivery.revenue(orders, runners, recipes).first()
    assert (rev.units, rev.revenue, rev.extras, rev.revenue_with_extras) == (3, 34, 5, 39)
    card = {r.runner_id: r for r in delivery.runner_scorecard(orders, runners).collect()}
    assert (card[1].dispatched, card[1].delivered, card[1].success_percent) == (2, 2, 100)
    assert card[1].mean_pickup_minutes == 12.5 and card[1].mean_speed_kmh == 30.0 and card[1].total_km == 15.0
    assert (card[2].delivered, card[2].success_percent, card[2].total_km) == (0, 0, 0.0)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is not None, x) for x in t))


def test_order_and_runner_questions(spark):
    _, _, recipes, toppings = _inputs(spark)
    later = dt.datetime(2024, 3, 2, 13, 30)
    orders = spark.createDataFrame(
        [(10, 7, 1, "3", "1, 6", T), (10, 7, 1, None, None, T), (11, 8, 2, "null", " ", T + dt.timedelta(hours=1)), (12, 8, 2, "4", None, later), (13, 7, 1, "", "", T)],
        "order_id bigint, customer_id bigint, pizza_id int, exclusions string, extras string, order_time timestamp_ntz",
    )
    runners = spark.createDataFrame(
        [(10, 1, "2024-03-01 12:20:00", "10km", "20 mins", None), (10, 1, "2024-03-01 12:20:00", "10km", "20 mins", None),
         (11, 2, "null", "null", "null", "Customer Cancellation"), (12, 1, "2024-03-02 13:35:00", "5 km", "15minutes", "null")],
        "order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, cancellation string",
    )
    first, second = dt.datetime(2024, 3, 1, 12, 20), dt.datetime(2024, 3, 2, 13, 35)
    assert _rows(delivery.clean_deliveries(runners)) == [
        (10, 1, first, 10.0, 20, None, True), (11, 2, None, None, None, "Customer Cancellation", False), (12, 1, second, 5.0, 15, None, True)
    ]
    assert [r[1:2] + r[4:6] for r in _rows(delivery.order_lines(orders)) if r[0] == 10] == [(1, None, None), (2, [3], [1, 6])]
    assert _rows(delivery.order_counts(orders, runners)) == [(5, 4, 2, 1)]  # order 13 was never dispatched
    assert _rows(delivery.by_runner(runners)) == [(1, 2)]
    assert _rows(delivery.by_pizza(orders, runners, recipes)) == [(1, "Three Cheese", 2), (2, "Garden", 1)]
    assert _rows(delivery.customer_mix(orders, recipes)) == [(7, 1, "Three Cheese", 3), (8, 2, "Garden", 2)]
    assert _rows(delivery.largest_order(orders, runners)) == [(10, 2)]
    assert _rows(delivery.changed_lines(orders, runners)) == [(7, 1, 1, 1), (8, 1, 0, 0)]
    assert _rows(delivery.by_hour(orders)) == [(12, 3), (13, 2)]
    assert _rows(delivery.by_weekday(orders)) == [("Friday", 4), ("Saturday", 1)]
    assert _rows(delivery.pickup_minutes(orders, runners)) == [(1, 2, 12.5)]
    assert _rows(delivery.prep_by_size(orders, runners)) == [(1, 1, 5.0, 5.0), (2, 1, 20.0, 10.0)]
    assert _rows(delivery.customer_distance(orders, runners)) == [(7, 10.0), (8, 5.0)]
    assert _rows(delivery.duration_range(runners)) == [(20, 15, 5)]
    assert _rows(delivery.speed(orders, runners)) == [(10, 1, 10.0, 20, 30.0, 2), (12, 1, 5.0, 15, 20.0, 1)]
    assert _rows(delivery.success_rate(runners)) == [(1, 2, 2, 100), (2, 1, 0, 0)]
    assert _rows(delivery.order_report(orders, runners)) == [(10, 7, 1, T, first, 20, 20, 30.0, 2), (12, 8, 1, later, second, 5, 15, 20.0, 1)]
    assert _rows(delivery.profit(orders, runners, recipes, per_km=2.0)) == [(34, 30.0, 4.0)]
    assert _rows(delivery.recipe_names(recipes, toppings)) == [(1, "Three Cheese", "Basil, Cheddar, Mozzarella"), (2, "Garden", "Capers, Ham")]
    assert _rows(delivery.modifier_counts(orders, toppings)) == [
        ("exclusion", 3, "Basil", 1), ("exclusion", 4, "Ham", 1), ("extra", 1, "Cheddar", 1), ("extra", 6, "Jalapeño", 1)
    ]
    bridges = _rows(delivery.component_bridges(orders, recipes, toppings))
    assert ("exclusion", None, 10, 2, 3, "Basil") in bridges and ("recipe", 2, None, None, 5, "Capers") in bridges and len(bridges) == 9
    assert _rows(delivery.extend_menu(recipes, 3, "Both", (2, 1)))[-1] == (3, "Both", "1, 2")
    assert delivery.extend_menu(recipes, 2, "Taken", (1,)).count() == 2
