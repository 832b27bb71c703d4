"""Calendar expressions: day-first dates, week numbers, month starts, minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_first_date(text: Column | str, pivot_year: int = 50) -> Column:
    """Read ``d/M/yy`` text as a date; two-digit years below ``pivot_year`` are 20yy, others 19yy.

    Text that is not of that shape, or names no real day, gives NULL. One
    parse per row: the pattern reads years as 20yy, then years from
    20``pivot_year`` on move back a century (leap days agree, since 2000 stays).
    """
    d = F.try_to_date(F.trim(_col(text)), "d/M/yy")
    return F.when(F.year(d) >= 2000 + pivot_year, F.add_months(d, -1200)).otherwise(d)


def month_year_date(text: Column | str) -> Column:
    """Read ``MM-yyyy`` text as the first day of that month, NULL if unreadable."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^[0-9]{1,2}-[0-9]{4}$"), F.try_to_date(F.concat(F.lit("01-"), t), "dd-M-yyyy"))


def week_of_year(date: Column | str, week_start: str = "sunday") -> Column:
    """Week number of the year where week 1 holds 1 January.

    ``week_start`` is ``"sunday"`` or ``"monday"`` (calendar weeks that begin
    on that day) or ``"blocks"`` (plain 7-day blocks counted from 1 January).
    """
    d = _col(date)
    jan1 = F.trunc(d, "year")
    if week_start == "sunday":
        offset = F.dayofweek(jan1) - 1
    elif week_start == "monday":
        offset = F.weekday(jan1)
    elif week_start == "blocks":
        offset = F.lit(0)
    else:
        raise ValueError(f"unknown week_start {week_start!r}")
    return (F.call_function("div", F.dayofyear(d) - 1 + offset, F.lit(7)) + 1).cast("int")


def week_of_year_sunday(date: Column | str) -> Column:
    """Week number where week 1 holds 1 January and weeks start on Sunday."""
    return week_of_year(date, "sunday")


def week_start_monday(date: Column | str) -> Column:
    """The Monday on or before ``date``."""
    d = _col(date)
    return F.date_sub(d, F.weekday(d))


def month_start(value: Column | str) -> Column:
    """First day of the calendar month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(value)), "month")


def minute_number(ts: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a zone-less timestamp.

    The difference of two minute numbers counts the minute boundaries crossed
    between them, independent of the session time zone.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    t = _col(ts).cast("timestamp_ntz")
    secs = F.timestamp_diff("SECOND", epoch, t)
    return F.floor(secs / F.lit(60)).cast("long")


def minutes_crossed(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (both cut to the minute)."""
    return minute_number(end) - minute_number(start)
