"""The demand forecast against simple guesses, and what may influence it."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import delivery
from tests.oracle import duck

START = dt.datetime(2025, 6, 17)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_week_and_the_mean(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r[0]: r[1] for r in delivery.demand_forecast_job(spark, data_dir).collect()}
    hours = [START + dt.timedelta(hours=h) for h in range(336)]
    assert sorted(got) == hours and min(got.values()) >= 0
    units = dict(duck(data_dir).execute("SELECT date_trunc('hour', order_time), count(*) FROM customer_orders GROUP BY 1").fetchall())
    if sum(units.get(h, 0) for h in hours) < 1000:
        pytest.skip("too few orders to compare")
    past = {h: n for h, n in units.items() if h < START}
    mean = sum(past.values()) / ((START - min(past)).total_seconds() / 3600)
    week = {h: past.get(START - dt.timedelta(days=7) + (h - START) % dt.timedelta(days=7), 0) for h in hours}

    def error(guess):
        return sum((guess[h] - units.get(h, 0)) ** 2 for h in hours)

    assert error(got) < min(error(week), error(dict.fromkeys(hours, mean)))


def test_forecast_ignores_later_orders_and_follows_a_pattern(spark):
    # made-up orders: 50 pizzas every Friday at 18:00, for four weeks
    fridays = [dt.datetime(2025, 5, 23, 18, 30) + dt.timedelta(days=7 * w) for w in range(4)]
    orders = spark.createDataFrame([(t,) for t in fridays for _ in range(50)], "order_time timestamp_ntz")
    got = delivery.demand_forecast(orders, "2025-06-20 00:00:00", days=7).collect()
    best = max(got, key=lambda r: r.expected_units)
    assert best.hour_start == dt.datetime(2025, 6, 20, 18) and best.expected_units > 40
    later = orders.union(spark.createDataFrame([(dt.datetime(2025, 6, 20, 3),)] * 99, orders.schema))
    assert sorted(delivery.demand_forecast(later, "2025-06-20 00:00:00", days=7).collect()) == sorted(got)
    none = delivery.demand_forecast(orders.limit(0), days=1)
    assert none.count() == 24 and none.agg(F.max("expected_units")).first()[0] == 0
