"""Trailing price history with simple moving averages.

The range filter runs before the averages, so a bar's averages only see bars
inside the requested range. All average lengths share one window node: one
shuffle by instrument and one sort by date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.schemas import MEASURES, PRICE

DEFAULT_LENGTHS = (5, 20, 60)
"""Moving-average lengths in bars."""

DEFAULT_DAYS = 180
MIN_DAYS, MAX_DAYS = 30, 730
"""A trailing range holds 30 to 730 calendar days; 180 by default."""


def check_days(days: int) -> int:
    """Reject a range length outside 30..730 days."""
    if isinstance(days, bool) or not isinstance(days, int) or not MIN_DAYS <= days <= MAX_DAYS:
        raise ValueError(f"days must be an integer from {MIN_DAYS} to {MAX_DAYS}, got {days!r}")
    return days


def with_moving_averages(bars: DataFrame, lengths: Sequence[int] = DEFAULT_LENGTHS) -> DataFrame:
    """Add ``sma_<n>`` for each length; all share one window specification.

    The window holds one instrument's history, which has at most one bar a day.
    """
    lengths = [int(n) for n in lengths]
    if not lengths or any(n < 1 for n in lengths):
        raise ValueError(f"lengths must be positive bar counts, got {lengths!r}")
    w = Window.partitionBy("stock_code").orderBy("date")
    avgs = [
        F.round(F.avg("close").over(w.rowsBetween(-(n - 1), Window.currentRow)), 2).cast(PRICE).alias(f"sma_{n}")
        for n in lengths
    ]
    return bars.select("*", *avgs)


def moving_averages(bars: DataFrame, lengths: Sequence[int] = DEFAULT_LENGTHS) -> DataFrame:
    """Averages of every bar of every code over its whole stored history."""
    return with_moving_averages(bars.select("stock_code", "date", "close"), lengths)


def instrument_lookup(instruments: DataFrame, requested: DataFrame | Sequence[str]) -> DataFrame:
    """Resolve requested codes exactly; unknown ones come back with found false.

    ``requested`` is a list of codes or a DataFrame with a ``code`` column.
    """
    if not isinstance(requested, DataFrame):
        spark = instruments.sparkSession
        requested = spark.createDataFrame([(c,) for c in dict.fromkeys(requested)], "code string")
    wanted = requested.select("code").distinct()
    found = instruments.select("code", "name", "type", F.lit(True).alias("found"))
    return wanted.join(found, "code", "left").select(
        "code", F.coalesce("found", F.lit(False)).alias("found"), "name", "type"
    )


def unknown_codes(instruments: DataFrame, codes: Sequence[str]) -> list[str]:
    """The requested codes that no instrument has."""
    known = {r.code for r in instruments.filter(F.col("code").isin(list(codes))).select("code").collect()}
    return [c for c in dict.fromkeys(codes) if c not in known]


def history_range(
    instruments: DataFrame,
    bars: DataFrame,
    as_of: dt.date,
    days: int = DEFAULT_DAYS,
    codes: Sequence[str] | None = None,
) -> DataFrame:
    """Bars of the chosen codes dated on or after ``as_of - days``, later bars kept.

    ``codes=None`` chooses every instrument. A code no instrument has is an
    error, as is a range outside 30..730 days.
    """
    check_days(days)
    start = as_of - dt.timedelta(days=days)
    chosen = bars.filter(F.col("date") >= F.lit(start))
    if codes is None:
        keys = instruments.select(F.col("code").alias("stock_code"))
        chosen = chosen.join(keys, "stock_code", "left_semi")
    else:
        codes = list(codes)
        missing = unknown_codes(instruments, codes)
        if missing:
            raise ValueError(f"unknown instrument codes: {missing}")
        chosen = chosen.filter(F.col("stock_code").isin(codes))
    return chosen.select("stock_code", "date", *MEASURES)


def price_history(
    instruments: DataFrame,
    bars: DataFrame,
    as_of: dt.date,
    days: int = DEFAULT_DAYS,
    codes: Sequence[str] | None = None,
    lengths: Sequence[int] = DEFAULT_LENGTHS,
) -> DataFrame:
    """The trailing range with moving averages computed inside it."""
    return with_moving_averages(history_range(instruments, bars, as_of, days, codes), lengths)


def _sma_sql(n: int) -> str:
    frame = f"OVER (PARTITION BY stock_code ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    s = f"sum(CAST(close * 100 AS BIGINT)) {frame}"
    k = f"count(close) {frame}"
    return (
        f"CAST(CASE WHEN {k} > 0 THEN CAST(sign({s}) * ((2 * abs({s}) + {k}) // (2 * {k})) AS DECIMAL(18,0))"
        f" * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(12,2)) AS sma_{n}"
    )


# Reference SQL for DuckDB. DuckDB averages decimals as doubles, so the means
# are rounded from integer cents, half away from zero.
MOVING_AVERAGES_SQL = f"""
SELECT stock_code, date, close, {_sma_sql(5)}, {_sma_sql(20)}, {_sma_sql(60)}
FROM price_bars
"""

# Default range: 180 days before the newest bar, every instrument.
HISTORY_RANGE_SQL = """
SELECT stock_code, date, open, high, low, close, volume
FROM price_bars
WHERE stock_code IN (SELECT code FROM instruments)
  AND date >= (SELECT max(date) FROM price_bars) - INTERVAL 180 DAY
"""

# Default request: every configured code.
INSTRUMENT_LOOKUP_SQL = """
SELECT w.code, i.code IS NOT NULL AS found, i.name, i.type
FROM (SELECT DISTINCT code FROM watchlist) w LEFT JOIN instruments i ON i.code = w.code
"""

PRICE_HISTORY_SQL = f"""
SELECT stock_code, date, open, high, low, close, volume, {_sma_sql(5)}, {_sma_sql(20)}, {_sma_sql(60)}
FROM ({HISTORY_RANGE_SQL})
"""
