"""Rows holding a group's extreme value, ties kept, without per-group windows.

The group maximum is a partial aggregation and the rows are matched back with
an equi-join, so a group holding a large share of all rows is never sorted or
buffered inside one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_at_max(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Rows of ``df`` whose ``value`` equals the maximum of their ``by`` group, or of all rows if ``by`` is empty.

    The maximum is joined, not read as a scalar subquery: within one join Spark
    computes ``df`` up to its last shuffle once for both sides.
    """
    best = df.groupBy(*by).agg(F.max(value).alias(value))
    return df.join(best, [*by, value]).select(*df.columns)


def rows_at_min(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Rows of ``df`` whose ``value`` equals the minimum of their ``by`` group."""
    if not by:
        return df.where(F.col(value) == df.agg(F.min(value)).scalar())
    best = df.groupBy(*by).agg(F.min(value).alias(value))
    return df.join(best, [*by, value]).select(*df.columns)
