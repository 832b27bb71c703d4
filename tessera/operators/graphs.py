"""Connected components of large graphs, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.tasks import tasks_of


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected links (a, b); the root is the component's least node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the least node it knows. Each step
    keeps the components and shortens the paths; what is left are stars. A
    node's links are never gathered in one row. The session needs a checkpoint
    folder.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    state = F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    before = None
    while before != (before := edges.coalesce(tasks_of(spark, 0)).agg(*state).first()):
        tasks = tasks_of(spark, before[0])  # few links in many partitions would leave many small shuffle files
        edges = edges.coalesce(tasks)
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct().coalesce(tasks)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        # The least neighbour keeps its link to the node itself, the others get one to the least.
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        edges = small.distinct().checkpoint()
    tasks = tasks_of(spark, before[0])
    edges = edges.coalesce(tasks)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct().coalesce(tasks)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)
