"""Raw table schemas and a reader that applies them.

Every raw table is read with its declared schema instead of an inferred one,
so that a file with a drifting physical type fails loudly at the scan and the
jobs see the same column types on every cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # delivery
    "customer_orders": (
        "order_id BIGINT, customer_id BIGINT, pizza_id INT, exclusions STRING, "
        "extras STRING, order_time TIMESTAMP_NTZ"
    ),
    "runner_orders": (
        "order_id BIGINT, runner_id BIGINT, pickup_time STRING, distance STRING, "
        "duration STRING, cancellation STRING"
    ),
    "pizza_recipes": "pizza_id INT, pizza_name STRING, toppings STRING",
    "pizza_toppings": "topping_id INT, topping_name STRING",
    "runners": "runner_id BIGINT, registration_date DATE",
    "ratings": "order_id BIGINT, customer_id BIGINT, runner_id BIGINT, rating INT, rated_at TIMESTAMP_NTZ",
    # subscriptions
    "subscriptions": "customer_id BIGINT, plan_id INT, start_date DATE",
    # ledger
    "customer_nodes": "customer_id BIGINT, region_id INT, node_id INT, start_date DATE, end_date DATE",
    "customer_transactions": "customer_id BIGINT, txn_date DATE, txn_type STRING, txn_amount INT",
    # weekly sales
    "weekly_sales": (
        "week_date STRING, region STRING, platform STRING, segment STRING, "
        "customer_type STRING, transactions INT, sales INT"
    ),
    # clickstream
    "web_events": (
        "visit_id STRING, cookie_id STRING, page_id INT, event_type INT, "
        "sequence_number INT, event_time TIMESTAMP_NTZ"
    ),
    "users": "user_id BIGINT, cookie_id STRING, start_date DATE",
    "page_hierarchy": "page_id INT, page_name STRING, product_category STRING, product_id INT",
    # audience panel
    "interest_metrics": (
        "_month INT, _year INT, month_year STRING, interest_id BIGINT, "
        "composition DOUBLE, index_value DOUBLE, ranking INT, percentile_ranking DOUBLE"
    ),
    "interest_map": (
        "id BIGINT, interest_name STRING, interest_summary STRING, "
        "created_at TIMESTAMP_NTZ, last_modified TIMESTAMP_NTZ"
    ),
    # order-entry tables used to stand in for purchase logs
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
        "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
        "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"
    ),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "part": (
        "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
        "p_retailprice DOUBLE"
    ),
    "customer": (
        "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, "
        "c_mktsegment STRING"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of raw table ``name`` below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
