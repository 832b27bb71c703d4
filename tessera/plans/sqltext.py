"""Text builders for the reference SQL kept beside each job (DuckDB dialect)."""

from __future__ import annotations


def pct_sql(num: str, den: str, places: int = 2, scale: int = 100) -> str:
    """``scale * num / den`` rounded half away from zero with integer arithmetic."""
    unit = 10**places
    n = f"(CAST({num} AS HUGEINT) * {scale})"
    d = f"CAST({den} AS HUGEINT)"
    return (
        f"(CASE WHEN {d} <> 0 THEN CAST(sign({n}) * sign({d}) * "
        f"((2 * {unit} * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {float(unit)} END)"
    )
