"""Item funnels over event logs: views, cart adds, and adds in converting visits.

Visits are groups of events; a visit converts when it holds any purchase
event, before or after its adds. Events are first combined per (visit,
item) with a partial aggregation, so a very large visit contributes one
partial row per task and item, never its raw events to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def item_funnel(
    events: DataFrame, visit: str, item: str, kind: str, view, add, purchase
) -> DataFrame:
    """Per item: views, cart_adds, purchased adds and abandoned adds."""
    per_visit_item = events.groupBy(visit, item).agg(
        F.count_if(F.col(kind) == view).alias("v"),
        F.count_if(F.col(kind) == add).alias("a"),
        F.max(F.col(kind) == purchase).alias("p"),
    )
    # one pass over the events: the visit's purchase flag is a window over
    # its per-item rows, at most one per item, so the window stays small
    flagged = per_visit_item.withColumn("purchased", F.max("p").over(Window.partitionBy(visit)))
    return flagged.groupBy(item).agg(
        F.sum("v").alias("views"),
        F.sum("a").alias("cart_adds"),
        F.sum(F.when(F.col("purchased"), F.col("a")).otherwise(0)).alias("purchased"),
        F.sum(F.when(F.col("purchased"), 0).otherwise(F.col("a"))).alias("abandoned"),
    )
