"""Before-and-after comparison of a measure around a pivot date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import percent


def window_sums(date: Column, value: Column, pivot: dt.date, weeks: int) -> tuple[Column, Column]:
    """Aggregates summing ``value`` in the ``weeks`` weeks before and from ``pivot``."""
    p = F.lit(pivot)
    before = (date >= F.date_sub(p, 7 * weeks)) & (date < p)
    after = (date >= p) & (date < F.date_add(p, 7 * weeks))
    return (
        F.coalesce(F.sum(F.when(before, value)), F.lit(0)).cast("long"),
        F.coalesce(F.sum(F.when(after, value)), F.lit(0)).cast("long"),
    )


def with_change(df: DataFrame) -> DataFrame:
    """Add change = after - before and its percent of before."""
    return df.withColumn("change", F.col("after_sales") - F.col("before_sales")).withColumn(
        "percent", percent("change", "before_sales")
    )
