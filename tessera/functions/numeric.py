"""Exact integer arithmetic and rounding helpers.

Ratios of integers are rounded with integer arithmetic so the result does not
depend on binary floating point: ``1.005`` style ties always round away from
zero, the way a decimal calculator does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trunc_div(num: Column | str, den: Column | str) -> Column:
    """Integer division truncated toward zero; NULL when ``den`` is 0 or NULL."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, F.call_function("div", n, d))


def ratio_round(num: Column | str, den: Column | str, places: int = 2, scale: int = 1) -> Column:
    """``scale * num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` must be integral. The result is a double, NULL when
    ``den`` is 0 or either side is NULL.
    """
    # Decimals hold the products of sums near the 64-bit limit.
    n = _col(num).cast("decimal(20,0)") * F.lit(scale)
    d = _col(den).cast("decimal(20,0)")
    unit = 10**places
    q = F.call_function("div", F.abs(n) * (2 * unit) + F.abs(d), F.abs(d) * 2)
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(unit)))


def percent(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``100 * num / den`` rounded half away from zero; NULL when ``den`` is 0."""
    return ratio_round(num, den, places=places, scale=100)


def round_half_away(value: Column | str, places: int = 2) -> Column:
    """Round a double half away from zero, as the decimal value it stands for.

    The value first becomes a 12-place decimal, which absorbs binary noise
    such as ``6.25 / 2.0`` landing just below ``3.125``; the decimal is then
    rounded half away from zero.
    """
    return F.round(_col(value).cast("decimal(38,12)"), places).cast("double")
