"""Price change arithmetic, exact in decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def comparable(latest: Column, prev: Column) -> Column:
    """A change exists only against a known, non-zero previous close."""
    return latest.isNotNull() & prev.isNotNull() & (prev != 0)


def change_amount(latest: Column, prev: Column) -> Column:
    """``latest - prev`` as DECIMAL(13,2); NULL when not comparable."""
    return F.when(comparable(latest, prev), latest - prev).cast("decimal(13,2)")


def change_percent(latest: Column, prev: Column) -> Column:
    """``(latest - prev) * 100 / prev`` rounded half away from zero to cents.

    Multiplying before dividing keeps 15 decimals ahead of the final rounding,
    which is exact for DECIMAL(12,2) inputs. NULL when not comparable.
    """
    pct = F.round((latest - prev) * F.lit(100).cast("decimal(3,0)") / prev, 2)
    return F.when(comparable(latest, prev), pct).cast("decimal(20,2)")


def simple_return(close: Column, prev: Column) -> Column:
    """``close / prev - 1`` in DOUBLE; NULL when either is NULL or ``prev`` is 0."""
    ok = close.isNotNull() & prev.isNotNull() & (prev != 0)
    return F.when(ok, close.cast("double") / prev.cast("double") - F.lit(1.0))


def zero_as_null(c: Column) -> Column:
    """Published numbers show 0 as missing."""
    return F.when(c != 0, c)


def correlation(a: str, b: str) -> Column:
    """Aggregate: Pearson correlation of two columns; NULL where one never varies (``corr`` fails on such groups)."""
    spread = F.stddev_pop(F.when(F.col(b).isNotNull(), F.col(a))) * F.stddev_pop(F.when(F.col(a).isNotNull(), F.col(b)))
    return F.try_divide(F.covar_pop(a, b), spread)
