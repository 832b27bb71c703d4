"""Large tables are shared by more tasks, so that one task's memory does not grow with them."""

import re

import pytest
from pyspark.sql import functions as F

from tessera.operators import tasks
from tessera.operators.graphs import components
from tessera.plans import clickstream as c
from tessera.plans.ledger import node_load
from tessera.sources.tables import SCHEMAS
from tessera.streaming.jobs import current_visit_summaries


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 250)


def most_in_a_task(df) -> int:
    return df.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]


def events_of(spark, visits: int):
    """Made-up visits of five events each."""
    rows = spark.range(visits * 5).selectExpr(
        "CAST(id DIV 5 AS STRING) AS visit_id", "'c' AS cookie_id", "CAST(id % 3 AS INT) AS page_id", "1 AS event_type",
        "CAST(id % 5 AS INT) AS sequence_number", "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS event_time",
    )
    return rows.to(spark.createDataFrame([], SCHEMAS["web_events"]).schema)


def test_more_events_do_not_make_larger_tasks(spark, small_tasks):
    events = c.unique_events(events_of(spark, 2_000))
    assert events.count() == 10_000
    assert most_in_a_task(events) < 600


PAGES = "page_id INT, page_name STRING, product_category STRING, product_id INT"
QUERIES = {
    "category_funnel": lambda e, p: c.category_funnel(c.product_funnel(e, p)),
    "funnel_leaders": lambda e, p: c.funnel_leaders(c.product_funnel(e, p)),
    "mean_conversion": lambda e, p: c.mean_conversion(c.product_funnel(e, p)),
    "product_funnel": c.product_funnel,
    "top_purchased": c.top_purchased,
    "event_counts": lambda e, p: c.event_counts(e),
    "traffic_overview": lambda e, p: c.traffic_overview(e),
    "category_activity": c.category_activity,
    "top_pages": c.top_pages,
    "visit_summary": c.visit_summary,
}


def shares(df, column: str) -> set[int]:
    """Into how many tasks the plan deals rows by ``column``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(rf"hashpartitioning\({column}#\d+L?, (\d+)\)", plan)}


@pytest.mark.parametrize("name", QUERIES)
def test_query_deals_many_visits_to_many_tasks(spark, small_tasks, name):
    pages = F.broadcast(spark.createDataFrame([(1, "Tent", "Camp", 1)], PAGES))
    assert shares(QUERIES[name](events_of(spark, 2_000), pages), "visit_id") == {40}


def test_stored_stream_deals_many_visits_to_many_tasks(spark, small_tasks, tmp_path):
    events_of(spark, 2_000).write.parquet(f"{tmp_path}/rows")
    pages = F.broadcast(spark.createDataFrame([(1, "Tent", "Camp", 1)], PAGES))
    assert shares(current_visit_summaries(spark, str(tmp_path), pages), "visit_id") == {40}


def test_node_load_deals_many_customers_to_many_tasks(spark, small_tasks):
    nodes = spark.range(3_000).selectExpr("id AS customer_id", "1 AS region_id", "1 AS node_id", "DATE '2024-01-01' AS start_date", "DATE '9999-12-31' AS end_date")
    paid = spark.range(3_000).selectExpr("id AS customer_id", "DATE '2024-01-02' AS txn_date", "'deposit' AS txn_type", "5 AS txn_amount")
    load = node_load(nodes, paid)
    assert shares(load, "customer_id") == {24}
    assert [(r.customers, r.balance) for r in load.orderBy("day").collect()] == [(3_000, 0), (3_000, 15_000)]


@pytest.fixture
def many_partitions(spark):
    """Shuffles that stay in 64 partitions, however few their rows."""
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_few_rows_are_read_by_few_tasks_and_many_by_more(spark, small_tasks, many_partitions):
    cores = spark.sparkContext.defaultParallelism
    few, many = (tasks.gathered(spark.range(n).repartition(64, "id").checkpoint()) for n in (100, 250 * (cores + 3)))
    assert few.rdd.getNumPartitions() == cores and few.count() == 100
    assert many.rdd.getNumPartitions() == cores + 3 and many.count() == 250 * (cores + 3)


def test_components_of_few_links_do_not_spread_over_all_partitions(spark, many_partitions):
    chain = [(i, i + 1) for i in range(40)]
    found = components(spark.createDataFrame([*chain, (100, 101), (101, 100), (102, 101), (7, 7), (200, 200)], "a long, b long"))
    assert found.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert sorted(map(tuple, found.collect())) == [(i, 0) for i in range(41)] + [(i, 100) for i in (100, 101, 102)]
