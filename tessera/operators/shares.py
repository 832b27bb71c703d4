"""Shares of a total: each group's value as a percent of its parent group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numeric import percent


def share_of_total(
    df: DataFrame, by: list[str], value: str, within: list[str] | None = None, out: str = "percent"
) -> DataFrame:
    """Sum ``value`` per ``by`` and add its percent of the ``within`` group's sum.

    ``within`` must be a subset of ``by``; empty means the grand total. The
    window runs over the aggregated rows only, whose number is the number of
    groups, never over the input rows.
    """
    agg = df.groupBy(*by).agg(F.sum(value).alias(value))
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return agg.withColumn(out, percent(F.col(value), F.sum(value).over(w)))
