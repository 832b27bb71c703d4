"""Global positions of values in sorted order, without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_positions(df: DataFrame, value: str, ranges: int = 64) -> DataFrame:
    """(value, rows, below) for each distinct value: its rows, and the rows with a smaller one.

    Rows are counted per value. The values are then cut into ranges of about
    equal size at approximate quantiles; a running count inside each range is
    added to the total of the ranges before it. The cuts only balance the work:
    the counts are exact wherever they fall. NULL values are left out.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("rows"))
    cuts = counts.agg(F.percentile_approx(value, [i / ranges for i in range(ranges)], 1000)).scalar()
    placed = counts.withColumn("_cuts", cuts).select(value, "rows", F.size(F.filter("_cuts", lambda c: c < F.col(value))).alias("_range"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    totals = placed.groupBy("_range").agg(F.sum("rows").alias("_n"))
    totals = totals.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    running = placed.withColumn("_below", F.sum("rows").over(inside) - F.col("rows"))
    return running.join(totals, "_range").select(value, "rows", (F.col("_below") + F.col("_before")).alias("below"))


def interpolated_percentiles(df: DataFrame, value: str, fractions: dict[str, float]) -> DataFrame:
    """One row with the exact percentiles of ``value``, interpolated between the two nearest values.

    The percentile ``p`` of n values sits at position p * (n - 1), counted from
    0 in ascending order. All are NULL when there are no values.
    """
    placed = value_positions(df, value)
    last = df.agg(F.count(value) - 1).scalar()
    aggs, results = [], []
    for name, p in fractions.items():
        at = F.lit(float(p)) * last
        for side, position in (("low", F.floor(at)), ("high", F.ceil(at))):
            here = (F.col("below") <= position) & (position < F.col("below") + F.col("rows"))
            aggs.append(F.max(F.when(here, F.col(value))).alias(f"_{name}_{side}"))
        low, high = F.col(f"_{name}_low"), F.col(f"_{name}_high")
        results.append((low + (high - low) * (at - F.floor(at))).cast("double").alias(name))
    return placed.agg(*aggs).select(*results)
