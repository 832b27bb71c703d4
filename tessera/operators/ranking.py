"""Top-k selections: per group with ties, and global with a unique order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame, by: list[str], order: list[Column], k: int = 1, rank_col: str | None = None
) -> DataFrame:
    """Rows ranked at most ``k`` within each ``by`` group; ties share a rank (gaps after).

    Spark turns the rank filter into a per-partition group limit before the
    shuffle, so only candidate rows are exchanged.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    name = rank_col or "_rank"
    out = df.withColumn(name, F.rank().over(w)).where(F.col(name) <= k)
    return out if rank_col else out.drop(name)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered 1..k.

    ``order`` must end in a unique key so the cut is deterministic. Planned as
    a per-partition take-ordered followed by a single small merge.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
