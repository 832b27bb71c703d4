"""Coverage of a periodic panel: how many periods each entity appears in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def periods_per_entity(df: DataFrame, entity: str, period: str) -> DataFrame:
    """Distinct periods per entity, as column ``periods``."""
    return df.groupBy(entity).agg(F.count_distinct(period).alias("periods"))


def dense_entities(df: DataFrame, entity: str, period: str, min_periods: int) -> DataFrame:
    """Entities covering at least ``min_periods`` distinct periods (one column)."""
    return periods_per_entity(df, entity, period).where(F.col("periods") >= min_periods).select(entity)


def keep_dense(df: DataFrame, entity: str, period: str, min_periods: int) -> DataFrame:
    """Rows of ``df`` whose entity covers at least ``min_periods`` periods (semi join)."""
    kept = df.join(dense_entities(df, entity, period, min_periods), entity, "left_semi")
    return kept.select(*df.columns)
