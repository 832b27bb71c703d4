"""How many intervals are open at once, from their starts and ends in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_peaks(spans: DataFrame, start: str, end: str) -> DataFrame:
    """Per day touched by an interval: (day, spans, peak, peak_start).

    Intervals hold from ``start`` up to but excluding ``end``, both
    ``timestamp_ntz``; empty ones are left out. ``peak`` is the largest number
    open at one moment of the day and ``peak_start`` the first such moment. An
    interval that runs past midnight is cut there and counts in each day.
    Starts and ends are summed per moment first, so a day's window has at most
    one row for each distinct moment, however many intervals it holds.
    """
    last_moment = F.col(end) - F.expr("INTERVAL '0.000001' SECOND")
    cut = spans.where(F.col(start) < F.col(end)).select(
        start, end, F.explode(F.sequence(F.to_date(start), F.to_date(last_moment))).alias("day")
    )
    begins = F.struct(F.greatest(start, F.col("day").cast("timestamp_ntz")).alias("moment"), F.lit(1).alias("change"), F.lit(1).alias("spans"))
    ends = F.struct(F.col(end).alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("spans"))
    changes = (
        cut.select("day", F.inline(F.array(begins, ends)))
        .where(F.to_date("moment") == F.col("day"))
        .groupBy("day", "moment")
        .agg(F.sum("change").alias("change"), F.sum("spans").alias("spans"))
    )
    so_far = Window.partitionBy("day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("open", F.sum("change").over(so_far))
    highest = running.withColumn("peak", F.max("open").over(Window.partitionBy("day")))
    return highest.groupBy("day").agg(
        F.sum("spans").alias("spans"),
        F.max("peak").alias("peak"),
        F.min(F.when(F.col("open") == F.col("peak"), F.col("moment"))).alias("peak_start"),
    )
