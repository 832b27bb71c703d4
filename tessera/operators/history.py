"""Per-entity state histories: ordered state changes and the moves between them.

A history is a log of (entity, time, state) rows where a state holds until
the entity's next row. Windows are partitioned by the entity, so their size
is bounded by one entity's number of changes, not by the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbours(df: DataFrame, key: str, order: list[str], state: str) -> DataFrame:
    """Add the previous and next row's state and time to every history row.

    Rows are ordered by ``order`` within ``key``; the first element of
    ``order`` is the time column.
    """
    w = Window.partitionBy(key).orderBy(*order)
    time = order[0]
    return df.select(
        "*",
        F.lag(state).over(w).alias(f"prev_{state}"),
        F.lag(time).over(w).alias(f"prev_{time}"),
        F.lead(state).over(w).alias(f"next_{state}"),
        F.lead(time).over(w).alias(f"next_{time}"),
    )


def moves(df: DataFrame, key: str, order: list[str], state: str) -> DataFrame:
    """One row per pair of consecutive history rows: from_state, to_state and its time."""
    time = order[0]
    n = with_neighbours(df, key, order, state)
    return n.where(F.col(f"prev_{state}").isNotNull() | F.col(f"prev_{time}").isNotNull()).select(
        key,
        F.col(f"prev_{state}").alias("from_state"),
        F.col(state).alias("to_state"),
        F.col(time).alias("moved_at"),
    )


def date_state_key(date: str, state: str) -> Column:
    """A 64-bit key ordering rows by (date, int state), so "latest row" is a plain max.

    A numeric key keeps the aggregation hash-based; struct-valued maxima
    would force a sort of all rows.
    """
    return F.unix_date(F.col(date)).cast("long") * F.lit(1 << 32) + (F.col(state).cast("long") + F.lit(1 << 31))


def decode_date_state(k: Column) -> tuple[Column, Column]:
    """The (date, state) pair encoded by :func:`date_state_key`."""
    date = F.date_from_unix_date(F.floor(k / F.lit(1 << 32)).cast("int"))
    state = (F.pmod(k, F.lit(1 << 32)) - F.lit(1 << 31)).cast("int")
    return date, state


def latest_date_state(df: DataFrame, key: str, date: str, state: str) -> DataFrame:
    """Each entity's last (date, state) row, ties on date broken by the larger state."""
    latest = df.groupBy(key).agg(F.max(date_state_key(date, state)).alias("_k"))
    d, s = decode_date_state(F.col("_k"))
    return latest.select(key, s.alias(state), d.alias(date))


def state_as_of(df: DataFrame, key: str, order: list[str], state: str, at) -> DataFrame:
    """Each entity's state at date ``at`` (inclusive): its last row on or before it.

    ``order`` is (date column, state column).
    """
    time = order[0]
    return latest_date_state(df.where(F.col(time) <= F.lit(at)), key, time, state).select(key, state)


def first_times(df: DataFrame, key: str, time: str, state: str, states: dict[str, int]) -> DataFrame:
    """Earliest time of each given state per entity, as columns named by ``states``."""
    return df.groupBy(key).agg(
        *[F.min(F.when(F.col(state) == v, F.col(time))).alias(name) for name, v in states.items()]
    )


def version_at(events: DataFrame, versions: DataFrame, key: str, time: str, since: str) -> DataFrame:
    """Each event with the columns of its key's version that was valid at ``time``.

    A version holds from ``since`` (inclusive) until the key's next version;
    repeated version rows change nothing. Events before the first version, or
    whose key has none, are left out. Turning versions into periods first means
    that an event meets one version only, so nothing is regrouped after the join.
    """
    following = Window.partitionBy(key).orderBy(since)
    periods = versions.distinct().withColumn("_until", F.lead(since).over(following))
    valid = (F.col(time) >= F.col(since)) & (F.col("_until").isNull() | (F.col(time) < F.col("_until")))
    return events.join(periods, key).where(valid).drop("_until", since)
