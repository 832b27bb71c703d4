"""How many tasks share a shuffled table, so that none of them grows with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Hash tables and sort buffers over this many rows take a few hundred MB at most.
ROWS_PER_TASK = 500_000


def tasks_for(*tables: DataFrame) -> int:
    """Partitions to deal ``tables`` into by a common key: one for every core, more for many rows.

    Left to itself, Spark merges shuffle partitions until there is about one
    for each core, and a task's hash tables grow with the table. It keeps the
    number given to ``repartition``. The rows are counted at once; for stored
    Parquet tables that reads file footers only.
    """
    return tasks_of(tables[0].sparkSession, sum(table.count() for table in tables))


def tasks_of(spark: SparkSession, rows: int) -> int:
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def gathered(stored: DataFrame) -> DataFrame:
    """A checkpointed table of a few numbers a row, read by no more tasks than its rows need.

    Every task that reads it writes files of its own for the next shuffle. A
    small table in hundreds of partitions would take far more disk for these
    than for its rows, and they add up where many joins follow each other.
    """
    spark = stored.sparkSession
    return stored.coalesce(tasks_of(spark, stored.coalesce(tasks_of(spark, 0)).count()))
