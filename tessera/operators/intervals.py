"""Point-in-interval lookups against a short list of named intervals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interval_label(
    point: Column, intervals: Sequence[tuple[str, dt.datetime, dt.datetime]]
) -> Column:
    """Name of the interval holding ``point`` (bounds inclusive), else NULL.

    On overlap the interval with the latest start wins, then the smaller name.
    The intervals are a parameter list (such as marketing campaigns), so the
    lookup is a CASE expression evaluated inside whole-stage codegen rather
    than a join.
    """
    ordered = sorted(intervals, key=lambda iv: (-iv[1].timestamp(), iv[0]))
    expr = None
    for name, start, end in ordered:
        # literals from text, so the bounds do not depend on any time zone
        lo = F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz")
        hi = F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")
        hit = (point >= lo) & (point <= hi)
        expr = (F.when if expr is None else expr.when)(hit, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def interval_join(
    points: DataFrame,
    key: str,
    point: str,
    intervals: DataFrame,
    name: str = "name",
    start: str = "start",
    end: str = "end",
) -> DataFrame:
    """Name of the interval holding each point, for an interval table of any size.

    Returns (``key``, ``name``) for points inside at least one interval
    (bounds inclusive); on overlap the latest start wins, then the smaller
    name. Each interval is spread over the calendar days it covers and joined
    to points on their day, an equi-join Spark can shuffle or broadcast by
    size, instead of a nested-loop join of every point with every interval.
    """
    days = intervals.select(
        name, start, end,
        F.explode(F.sequence(F.to_date(F.col(start)), F.to_date(F.col(end)))).alias("_day"),
    )
    hits = (
        points.select(key, point, F.to_date(F.col(point)).alias("_day"))
        .join(days, "_day")
        .where((F.col(point) >= F.col(start)) & (F.col(point) <= F.col(end)))
    )
    # latest start first, then the smaller name
    latest = hits.groupBy(key).agg(F.max(start).alias("_s"))
    ranked = hits.join(latest, key).where(F.col(start) == F.col("_s"))
    return ranked.groupBy(key).agg(F.min(name).alias(name))
