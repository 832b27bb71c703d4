"""As-of joins: the events nearest to a per-key anchor time, ties kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nearest_events(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    time: str,
    anchor_time: str,
    direction: str = "forward",
    inclusive: bool = True,
) -> DataFrame:
    """Events of each anchored key at the time nearest its anchor.

    ``direction="forward"`` takes the earliest event time on or after the
    anchor (after it, when not ``inclusive``); ``"backward"`` the latest
    time before it (on or before, when ``inclusive``). Every event at that
    time is returned once. The nearest time per key is an aggregate matched
    back with an equi-join, so a key with a very large history is never
    sorted within one task.
    """
    a = F.col(anchor_time)
    t = F.col(time)
    if direction == "forward":
        cond = t >= a if inclusive else t > a
    elif direction == "backward":
        cond = t <= a if inclusive else t < a
    else:
        raise ValueError(f"unknown direction {direction!r}")
    nearest = F.min if direction == "forward" else F.max
    times = events.join(anchors.select(key, anchor_time), key).where(cond).groupBy(key).agg(nearest(time).alias(time))
    return events.join(times, [key, time], "left_semi")
