"""Streaming versions of the ledger balance, visit summary and current-plan jobs.

Each job reads its table as a file stream and processes everything available
(``availableNow``). It can be stopped and started again at any time: the
checkpoint in the job's ``home`` folder records which files were consumed.
Balances and visits append their rows with Spark's Parquet sink, which commits
each micro-batch once, and current values are grouped queries over what is
stored, so rows may arrive late by any amount of time and in any order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.storage import complete_versions, read_current, replace_table, shared_root
from tessera.plans.clickstream import visit_summary
from tessera.plans.ledger import signed_transactions
from tessera.plans.subscriptions import current_plans
from tessera.sources import SCHEMAS, read_table


def table_stream(spark: SparkSession, data_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Read raw table ``table`` in ``data_dir`` as a stream with the declared schema.

    The table can be one file (``<table>.parquet``), several numbered ones
    (``<table>-001.parquet``), or a folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{data_dir.rstrip('/')}/{table}{{,-[0-9]*}}.parquet")


def new_home(spark: SparkSession, name: str) -> str:
    """A new folder for one stream's checkpoint and rows, in the cluster's shared folder."""
    return f"{shared_root(spark)}/streams/{name}/{uuid.uuid4().hex}"


def append_rows(rows: DataFrame, home: str) -> None:
    """Append what a stream has not delivered yet to the rows stored in ``home``."""
    writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{home}/checkpoint")
    writer.trigger(availableNow=True).start(f"{home}/rows").awaitTermination()


# ---------------------------------------------------------------- ledger


def add_transactions(spark: SparkSession, data_dir: str, home: str, max_files: int | None = None) -> None:
    """Store the signed amount and month of every transaction that has arrived."""
    signed = signed_transactions(table_stream(spark, data_dir, "customer_transactions", max_files))
    append_rows(signed.select("customer_id", "month_start", "amount"), home)


def current_balances(spark: SparkSession, home: str) -> DataFrame:
    """Net change and closing balance of every customer-month stored so far."""
    nets = spark.read.parquet(f"{home}/rows").groupBy("customer_id", "month_start").agg(F.sum("amount").alias("net_change"))
    w = Window.partitionBy("customer_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    return nets.select("customer_id", "month_start", "net_change", F.sum("net_change").over(w).alias("closing_balance"))


def balance_stream_job(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Closing balances; ``home`` continues an earlier run, without it all files are read."""
    home = home or new_home(spark, "monthly_balances")
    add_transactions(spark, data_dir, home)
    return current_balances(spark, home)


# ---------------------------------------------------------------- clickstream


def add_events(spark: SparkSession, data_dir: str, home: str, max_files: int | None = None) -> None:
    """Store every event that has arrived, repeated ones included."""
    append_rows(table_stream(spark, data_dir, "web_events", max_files), home)


def current_visit_summaries(spark: SparkSession, home: str, page_hierarchy: DataFrame) -> DataFrame:
    """One summary row per visit from the events stored so far; repeated events count once."""
    return visit_summary(spark.read.schema(SCHEMAS["web_events"]).parquet(f"{home}/rows"), page_hierarchy)


def visit_summary_stream_job(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Visit summaries; ``home`` continues an earlier run, without it all files are read."""
    home = home or new_home(spark, "visit_summaries")
    add_events(spark, data_dir, home)
    return current_visit_summaries(spark, home, read_table(spark, data_dir, "page_hierarchy"))


# ---------------------------------------------------------------- subscriptions

CURRENT_PLAN_SCHEMA = "customer_id BIGINT, plan_id INT, plan_name STRING, start_date DATE"


def read_current_plans(spark: SparkSession, root: str) -> DataFrame:
    """The current-plan table (empty when nothing was merged yet)."""
    return read_current(spark, root) if complete_versions(spark, root) else spark.createDataFrame([], CURRENT_PLAN_SCHEMA)


def upsert_current_plans(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Merge subscription ``rows`` into the current-plan table at ``root``, as its new version.

    The merge keeps each customer's latest (start_date, plan_id), so it does
    not depend on the order of batches, and merging one twice changes nothing.
    """
    columns = ["customer_id", "plan_id", "start_date"]
    return replace_table(current_plans(read_current_plans(spark, root).select(columns).union(rows.select(columns))), root)


def maintain_current_plans(spark: SparkSession, data_dir: str, home: str, max_files: int | None = None) -> None:
    """Merge every subscription row that has arrived."""
    writer = table_stream(spark, data_dir, "subscriptions", max_files).writeStream.option("checkpointLocation", f"{home}/checkpoint")
    merging = writer.foreachBatch(lambda rows, _: upsert_current_plans(spark, f"{home}/current_plans", rows))
    merging.trigger(availableNow=True).start().awaitTermination()


def current_plan_upsert_job(spark: SparkSession, data_dir: str, home: str | None = None) -> DataFrame:
    """Current plans; ``home`` continues an earlier run, without it all files are read."""
    home = home or new_home(spark, "current_plans")
    maintain_current_plans(spark, data_dir, home)
    return read_current_plans(spark, f"{home}/current_plans")
