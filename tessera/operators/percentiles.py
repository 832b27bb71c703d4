"""Percentiles of small-domain values computed from a histogram.

Spark's exact percentile aggregates buffer every value of a group in one
task. When the measured values take few distinct values (day counts, for
instance) the exact discrete percentile can instead be read off a per-group
histogram: the histogram is pre-aggregated map-side, its size is bounded by
the number of distinct values, and the cumulative count is a window over that
small table only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def discrete_percentiles(
    df: DataFrame, by: list[str], value: str, percents: dict[str, int]
) -> DataFrame:
    """Smallest observed ``value`` v per group with share(value <= v) >= p.

    ``percents`` maps an output column to a whole percent, such as
    ``{"p50": 50}``. Exact, equal to ``percentile_disc``.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    w_cum = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*by)
    cum = hist.select(
        *by,
        value,
        F.sum("_n").over(w_cum).alias("_cum"),
        F.sum("_n").over(w_all).alias("_total"),
    )
    aggs = [
        F.min(F.when(F.col("_cum") * 100 >= F.col("_total") * p, F.col(value))).alias(name)
        for name, p in percents.items()
    ]
    return cum.groupBy(*by).agg(*aggs)


def approx_percentiles(
    df: DataFrame, by: list[str], value: str, fractions: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate percentiles with rank error about ``1 / accuracy``.

    Uses Spark's mergeable quantile sketch, so memory per group is bounded
    by ``accuracy`` regardless of group size, and results are observed values.
    """
    names = list(fractions)
    probs = F.array(*[F.lit(float(fractions[n])) for n in names])
    agg = df.where(F.col(value).isNotNull()).groupBy(*by).agg(
        F.percentile_approx(value, probs, accuracy).alias("_q")
    )
    return agg.select(*by, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
