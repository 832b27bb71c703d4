"""Cleaning of free-text columns: missing tokens, id lists, numbers with units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that mean "no value" once trimmed and lower-cased.
MISSING_TOKENS = ("", "null")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(text: Column | str) -> Column:
    """True when ``text`` is NULL or a missing token after trim and lower-case."""
    t = _col(text)
    return t.isNull() | F.lower(F.trim(t)).isin(*MISSING_TOKENS)


def clear_missing(text: Column | str) -> Column:
    """``text`` with missing tokens turned into NULL; other text is kept as is."""
    t = _col(text)
    return F.when(~is_missing(t), t)


def id_list(text: Column | str) -> Column:
    """Comma-separated ids as a sorted array of distinct ints.

    Pieces are trimmed and kept when they are whole numbers; the result is
    NULL (never an empty array) when no piece is one.
    """
    pieces = F.transform(F.split(F.coalesce(_col(text), F.lit("")), ","), lambda p: F.trim(p))
    digits = F.filter(pieces, lambda p: p.rlike(r"^[0-9]+$"))
    ids = F.filter(F.transform(digits, lambda p: p.try_cast("int")), lambda i: i.isNotNull())
    arr = F.array_sort(F.array_distinct(ids))
    return F.when(F.size(arr) > 0, arr)


def leading_decimal(text: Column | str) -> Column:
    """Leading decimal number of the trimmed text as a double, else NULL.

    Any trailing unit such as ``km`` is ignored.
    """
    m = F.regexp_extract(F.trim(_col(text)), r"^([0-9]+(\.[0-9]+)?)", 1)
    return F.when(m != "", m.try_cast("double"))


def leading_integer(text: Column | str) -> Column:
    """Leading whole number of the trimmed text as an int, else NULL."""
    m = F.regexp_extract(F.trim(_col(text)), r"^([0-9]+)", 1)
    return F.when(m != "", m.try_cast("int"))
