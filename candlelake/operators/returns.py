"""Return-based analytics: daily changes, breadth, volatility, outliers, beta.

Every per-instrument series is a window partitioned by code and ordered by
date, so one shuffle by code serves all its columns. A window group holds one
instrument's daily history, which the trading calendar bounds.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.changes import change_amount, change_percent, simple_return
from candlelake.operators import trailing
from candlelake.session import stored_once


def with_prev_close(bars: DataFrame) -> DataFrame:
    """Add ``prev_close``: the close of the code's previous stored bar, NULL kept.

    Computed per block of each instrument's history with one bar of context,
    so no task holds a whole instrument.
    """
    t = trailing.with_blocks(bars, 1)
    return trailing.drop_context(t.withColumn("prev_close", F.lag("close").over(trailing.block_window())))


def daily_returns(bars: DataFrame) -> DataFrame:
    """Change of every bar against the previous stored bar of its code."""
    t = with_prev_close(bars.select("stock_code", "date", "close"))
    return t.select(
        "stock_code",
        "date",
        "close",
        "prev_close",
        change_amount(F.col("close"), F.col("prev_close")).alias("change_amount"),
        change_percent(F.col("close"), F.col("prev_close")).alias("change_percent"),
    )


def market_breadth(returns: DataFrame) -> DataFrame:
    """Per date: advancers, decliners, unchanged and bars without a change."""
    amount = F.col("change_amount")
    return returns.groupBy("date").agg(
        F.count_if(amount > 0).alias("advancers"),
        F.count_if(amount < 0).alias("decliners"),
        F.count_if(amount == 0).alias("unchanged"),
        F.count_if(amount.isNull()).alias("no_change"),
    )


def return_rank_daily(returns: DataFrame) -> DataFrame:
    """Percentile rank of each code's change among all codes on the same date.

    Ranks come from the number of codes per distinct change, so no window
    holds all instruments of a date.
    """
    moved = returns.filter(F.col("change_percent").isNotNull()).select("stock_code", "date", "change_percent")
    counts = moved.groupBy("date", "change_percent").agg(F.count(F.lit(1)).alias("n"))
    day = Window.partitionBy("date")
    lower = day.orderBy("change_percent").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("n").over(lower), F.lit(0))
    others = F.sum("n").over(day) - 1
    ranks = counts.select("date", "change_percent", F.when(others > 0, below / others).otherwise(0.0).alias("pct_rank"))
    return moved.join(ranks, ["date", "change_percent"]).select("stock_code", "date", "change_percent", "pct_rank")


def _ret(w) -> F.Column:
    return simple_return(F.col("close"), F.lag("close").over(w))


def with_return(bars: DataFrame) -> DataFrame:
    """Add ``ret``: close over the previous stored close, minus 1, in DOUBLE."""
    t = trailing.with_blocks(bars, 1)
    return trailing.drop_context(t.withColumn("ret", _ret(trailing.block_window())))


def rolling_volatility(bars: DataFrame, length: int = 20) -> DataFrame:
    """Sample standard deviation of the returns of this and the previous bars.

    The earliest return of a frame needs the close before it, so each block
    carries ``length`` bars of context.
    """
    w = trailing.block_window()
    t = trailing.with_blocks(bars.select("stock_code", "date", "close"), length).withColumn("ret", _ret(w))
    vol = F.stddev_samp("ret").over(w.rowsBetween(-(length - 1), Window.currentRow))
    return trailing.drop_context(t.select("stock_code", "date", "ret", vol.alias(f"vol_{length}"), "_pos", "_block", "_context"))


def return_outliers(bars: DataFrame, lookback: int = 60, min_count: int = 20, threshold: float = 4.0) -> DataFrame:
    """Bars whose return is over ``threshold`` deviations from the trailing mean.

    The trailing statistics use the ``lookback`` bars before the row, not the
    row itself, and need at least ``min_count`` returns.
    """
    w = trailing.block_window()
    t = trailing.with_blocks(bars.select("stock_code", "date", "close"), lookback + 1).withColumn("ret", _ret(w))
    before = w.rowsBetween(-lookback, -1)
    t = t.select(
        "stock_code",
        "date",
        "ret",
        F.count("ret").over(before).alias("n"),
        F.avg("ret").over(before).alias("mean"),
        F.stddev_samp("ret").over(before).alias("sd"),
        "_pos",
        "_block",
        "_context",
    )
    t = trailing.drop_context(t)
    t = t.filter(F.col("ret").isNotNull() & (F.col("n") >= min_count) & (F.col("sd") > 0))
    t = t.withColumn("z", (F.col("ret") - F.col("mean")) / F.col("sd"))
    return t.filter(F.abs("z") > threshold).select("stock_code", "date", "ret", "z")


def index_beta(
    instruments: DataFrame,
    bars: DataFrame,
    as_of: dt.date,
    index_code: str = "MKT01",
    days: int = 365,
    min_pairs: int = 20,
) -> DataFrame:
    """Beta and correlation of every instrument's returns against an index.

    Returns are taken over the whole stored history, then paired by date
    inside ``[as_of - days, as_of]``. The index side has one row per date of
    the window and is written first, so that Spark sees how small it is and broadcasts it.
    """
    start = as_of - dt.timedelta(days=days)
    rets = with_return(bars.select("stock_code", "date", "close")).filter(
        F.col("date").between(F.lit(start), F.lit(as_of)) & F.col("ret").isNotNull()
    )
    series = with_return(bars.filter(F.col("stock_code") == index_code).select("stock_code", "date", "close"))
    series = series.filter(F.col("date").between(F.lit(start), F.lit(as_of)) & F.col("ret").isNotNull())
    market = stored_once(series.select("date", F.col("ret").alias("m")), "index-returns")
    pairs = rets.filter(F.col("stock_code") != index_code).join(market, "date")
    stats = pairs.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.covar_pop("ret", "m").alias("cov"),
        F.var_pop("m").alias("var_m"),
        F.var_pop("ret").alias("var_r"),
    )
    ok = (F.col("n_pairs") >= min_pairs) & (F.col("var_m") > 0) & (F.col("var_r") > 0)
    codes = instruments.filter(F.col("code") != index_code).select("code")
    out = codes.join(stats, codes["code"] == stats["stock_code"], "left")
    return out.select(
        "code",
        F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"),
        F.when(ok, F.col("cov") / F.col("var_m")).alias("beta"),
        F.when(ok, F.col("cov") / F.sqrt(F.col("var_m") * F.col("var_r"))).alias("correlation"),
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Largest fall from a running peak of the close, with peak and trough dates.

    Bars without a positive close are skipped. Ties go to the earliest dates.
    The running peak is built per month of an instrument (a window over one
    month) plus the peak entering that month (a prefix maximum over the
    monthly maxima, one row per month), so no group holds a whole history.
    The peak's date is where its close first occurred, found by an
    aggregation per (code, close) and an equi-join.
    """
    t = bars.filter(F.col("close").isNotNull() & (F.col("close") > 0)).select(
        "stock_code", "date", "close", F.trunc("date", "month").alias("_chunk")
    )
    monthly = t.groupBy("stock_code", "_chunk").agg(F.max("close").alias("_m"))
    earlier = Window.partitionBy("stock_code").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    entering = monthly.select("stock_code", "_chunk", F.max("_m").over(earlier).alias("_enter"))
    in_month = Window.partitionBy("stock_code", "_chunk").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    t = t.join(entering, ["stock_code", "_chunk"]).withColumn(
        "peak", F.greatest(F.max("close").over(in_month), F.coalesce(F.col("_enter"), F.col("close")))
    )
    t = t.withColumn("dd", F.lit(1.0) - F.col("close").cast("double") / F.col("peak").cast("double"))
    # The running peak at a bar is a close seen on or before it, so its first
    # occurrence is the peak's date.
    firsts = bars.filter(F.col("close") > 0).groupBy("stock_code", F.col("close").alias("peak")).agg(
        F.min("date").alias("peak_date")
    )
    t = t.join(firsts, ["stock_code", "peak"])
    best = F.max(F.struct(F.col("dd"), (-F.unix_date("date")).alias("neg_day"), F.col("peak_date")))
    agg = t.groupBy("stock_code").agg(best.alias("b"))
    return agg.select(
        "stock_code",
        F.col("b.dd").alias("max_drawdown"),
        F.col("b.peak_date").alias("peak_date"),
        F.date_from_unix_date(-F.col("b.neg_day")).alias("trough_date"),
    )


def sma_crossovers(averages: DataFrame) -> DataFrame:
    """Dates where the 5-bar average crosses the 20-bar average."""
    t = averages.filter(F.col("sma_5").isNotNull() & F.col("sma_20").isNotNull())
    t = t.withColumn("d", F.col("sma_5") - F.col("sma_20"))
    t = t.withColumn("prev_d", F.lag("d").over(Window.partitionBy("stock_code").orderBy("date")))
    kind = F.when((F.col("d") > 0) & (F.col("prev_d") <= 0), "golden").when(
        (F.col("d") < 0) & (F.col("prev_d") >= 0), "dead"
    )
    return t.select("stock_code", "date", kind.alias("kind"), "sma_5", "sma_20").filter(F.col("kind").isNotNull())


def cumulative_returns(history: DataFrame) -> DataFrame:
    """Return since the first usable close of the range, per bar.

    The base of each code is an aggregate (one row per code) joined back, so
    no window holds a whole instrument.
    """
    usable = F.col("close").isNotNull() & (F.col("close") != 0)
    bases = history.filter(usable).groupBy("stock_code").agg(
        F.min("date").alias("base_date"), F.min_by("close", "date").alias("base")
    )
    t = history.select("stock_code", "date", "close").join(bases, "stock_code", "left")
    cum = F.when(
        F.col("close").isNotNull() & F.col("base").isNotNull() & (F.col("date") >= F.col("base_date")),
        F.col("close").cast("double") / F.col("base").cast("double") - F.lit(1.0),
    )
    return t.select("stock_code", "date", "close", cum.alias("cum_return"))


def _ret_sql(close: str, prev: str) -> str:
    return (
        f"CASE WHEN {close} IS NOT NULL AND {prev} IS NOT NULL AND {prev} <> 0 "
        f"THEN CAST({close} AS DOUBLE) / CAST({prev} AS DOUBLE) - 1 END"
    )


def _reference_sql():
    from candlelake.operators.quotes import change_columns_sql

    daily = f"""
SELECT stock_code, date, close, prev_close, {change_columns_sql('close', 'prev_close')}
FROM (SELECT stock_code, date, close,
             lag(close) OVER (PARTITION BY stock_code ORDER BY date) AS prev_close
      FROM price_bars)
"""
    rets = f"""
SELECT stock_code, date, close,
       {_ret_sql('close', 'lag(close) OVER (PARTITION BY stock_code ORDER BY date)')} AS ret
FROM price_bars
"""
    return daily, rets


# Reference SQL for DuckDB over the stored tables.
DAILY_RETURNS_SQL, RETURNS_SQL = _reference_sql()

MARKET_BREADTH_SQL = f"""
SELECT date, count(*) FILTER (WHERE change_amount > 0) AS advancers, count(*) FILTER (WHERE change_amount < 0) AS decliners,
       count(*) FILTER (WHERE change_amount = 0) AS unchanged, count(*) FILTER (WHERE change_amount IS NULL) AS no_change
FROM ({DAILY_RETURNS_SQL}) GROUP BY date
"""

RETURN_RANK_DAILY_SQL = f"""
SELECT stock_code, date, change_percent,
       percent_rank() OVER (PARTITION BY date ORDER BY change_percent) AS pct_rank
FROM ({DAILY_RETURNS_SQL}) WHERE change_percent IS NOT NULL
"""

ROLLING_VOLATILITY_SQL = f"""
SELECT stock_code, date, ret,
       stddev_samp(ret) OVER (PARTITION BY stock_code ORDER BY date
                              ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS vol_20
FROM ({RETURNS_SQL})
"""

RETURN_OUTLIERS_SQL = f"""
WITH s AS (
  SELECT stock_code, date, ret,
         count(ret) OVER w AS n, avg(ret) OVER w AS mean, stddev_samp(ret) OVER w AS sd
  FROM ({RETURNS_SQL})
  WINDOW w AS (PARTITION BY stock_code ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
)
SELECT stock_code, date, ret, (ret - mean) / sd AS z
FROM s WHERE ret IS NOT NULL AND n >= 20 AND sd > 0 AND abs((ret - mean) / sd) > 4
"""

# Defaults: index MKT01, the year before the newest bar.
INDEX_BETA_SQL = f"""
WITH r AS (
  SELECT * FROM ({RETURNS_SQL})
  WHERE ret IS NOT NULL
    AND date BETWEEN (SELECT max(date) FROM price_bars) - INTERVAL 365 DAY AND (SELECT max(date) FROM price_bars)
),
m AS (SELECT date, ret AS m FROM r WHERE stock_code = 'MKT01'),
s AS (
  SELECT r.stock_code, count(*) AS n, covar_pop(r.ret, m.m) AS cov, var_pop(m.m) AS var_m,
         var_pop(r.ret) AS var_r, corr(r.ret, m.m) AS c
  FROM r JOIN m USING (date) WHERE r.stock_code <> 'MKT01' GROUP BY r.stock_code
)
SELECT i.code, coalesce(s.n, 0) AS n_pairs,
       CASE WHEN s.n >= 20 AND s.var_m > 0 AND s.var_r > 0 THEN s.cov / s.var_m END AS beta,
       CASE WHEN s.n >= 20 AND s.var_m > 0 AND s.var_r > 0 THEN s.c END AS correlation
FROM instruments i LEFT JOIN s ON s.stock_code = i.code WHERE i.code <> 'MKT01'
"""

MAX_DRAWDOWN_SQL = """
WITH t AS (
  SELECT stock_code, date, close,
         max(close) OVER (PARTITION BY stock_code ORDER BY date ROWS UNBOUNDED PRECEDING) AS peak
  FROM price_bars WHERE close IS NOT NULL AND close > 0
),
d AS (
  SELECT *, 1 - CAST(close AS DOUBLE) / CAST(peak AS DOUBLE) AS dd,
         min(date) OVER (PARTITION BY stock_code, peak) AS peak_date
  FROM t
),
best AS (SELECT stock_code, max(dd) AS max_dd FROM d GROUP BY stock_code)
SELECT d.stock_code, b.max_dd AS max_drawdown, min(d.peak_date) AS peak_date, min(d.date) AS trough_date
FROM d JOIN best b ON b.stock_code = d.stock_code AND d.dd = b.max_dd
GROUP BY d.stock_code, b.max_dd
"""


def _sma_crossovers_sql():
    from candlelake.operators.history import MOVING_AVERAGES_SQL

    return f"""
WITH t AS (
  SELECT stock_code, date, sma_5, sma_20, sma_5 - sma_20 AS d
  FROM ({MOVING_AVERAGES_SQL}) WHERE sma_5 IS NOT NULL AND sma_20 IS NOT NULL
),
p AS (SELECT *, lag(d) OVER (PARTITION BY stock_code ORDER BY date) AS prev_d FROM t)
SELECT stock_code, date,
       CASE WHEN d > 0 AND prev_d <= 0 THEN 'golden' WHEN d < 0 AND prev_d >= 0 THEN 'dead' END AS kind,
       sma_5, sma_20
FROM p WHERE (d > 0 AND prev_d <= 0) OR (d < 0 AND prev_d >= 0)
"""


def _cumulative_returns_sql():
    from candlelake.operators.history import HISTORY_RANGE_SQL

    return f"""
WITH h AS ({HISTORY_RANGE_SQL}),
b AS (
  SELECT stock_code, min(date) AS base_date, arg_min(close, date) AS base
  FROM h WHERE close IS NOT NULL AND close <> 0 GROUP BY stock_code
)
SELECT h.stock_code, h.date, h.close,
       CASE WHEN h.close IS NOT NULL AND b.base IS NOT NULL AND h.date >= b.base_date
            THEN CAST(h.close AS DOUBLE) / CAST(b.base AS DOUBLE) - 1 END AS cum_return
FROM h LEFT JOIN b USING (stock_code)
"""


SMA_CROSSOVERS_SQL = _sma_crossovers_sql()
CUMULATIVE_RETURNS_SQL = _cumulative_returns_sql()


def volume_spikes(bars: DataFrame, multiple: float = 3.0, lookback: int = 20, min_count: int = 5) -> DataFrame:
    """Bars whose volume is over ``multiple`` times the code's trailing mean volume.

    The mean is over the non-NULL volumes of the ``lookback`` stored bars
    before the row (the row itself excluded) and needs ``min_count`` of them.
    """
    t = trailing.with_blocks(bars.select("stock_code", "date", "volume"), lookback)
    before = trailing.block_window().rowsBetween(-lookback, -1)
    t = t.select(
        "stock_code",
        "date",
        "volume",
        F.avg("volume").over(before).alias("avg_volume"),
        F.count("volume").over(before).alias("n"),
        "_pos",
        "_block",
        "_context",
    )
    t = trailing.drop_context(t)
    t = t.filter((F.col("n") >= min_count) & (F.col("avg_volume") > 0) & F.col("volume").isNotNull())
    t = t.withColumn("ratio", F.col("volume") / F.col("avg_volume"))
    return t.filter(F.col("ratio") > multiple).select(
        "stock_code", "date", "volume", F.col("avg_volume").alias(f"avg_volume_{lookback}"), "ratio"
    )


def price_gaps(bars: DataFrame, threshold_percent: float = 5.0) -> DataFrame:
    """Bars that opened more than ``threshold_percent`` away from the previous close.

    The exact gap is compared; ``gap_percent`` shows it rounded half away from zero to two decimals. Halted bars (open 0) and bars without a previous close are left out.
    """
    t = with_prev_close(bars.select("stock_code", "date", "open", "close")).filter(F.col("open") != 0)
    gap = change_percent(F.col("open"), F.col("prev_close"))
    t = t.select("stock_code", "date", "prev_close", "open", gap.alias("gap_percent"))
    moved = F.abs(F.col("open") - F.col("prev_close")) * 100
    t = t.filter(F.col("gap_percent").isNotNull() & (moved > F.abs("prev_close") * F.lit(Decimal(str(threshold_percent)))))
    return t.withColumn("direction", F.when(F.col("gap_percent") > 0, "up").otherwise("down"))


# Default parameters: three times the mean of up to 20 earlier volumes (at least 5).
VOLUME_SPIKES_SQL = """
WITH t AS (
  SELECT stock_code, date, volume, avg(volume) OVER w AS avg_volume, count(volume) OVER w AS n
  FROM price_bars
  WINDOW w AS (PARTITION BY stock_code ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT stock_code, date, volume, avg_volume AS avg_volume_20, volume / avg_volume AS ratio
FROM t WHERE n >= 5 AND avg_volume > 0 AND volume IS NOT NULL AND volume / avg_volume > 3
"""


def _price_gaps_sql():
    from candlelake.operators.quotes import change_columns_sql

    return f"""
WITH t AS (
  SELECT stock_code, date, open, lag(close) OVER (PARTITION BY stock_code ORDER BY date) AS prev_close
  FROM price_bars
),
g AS (SELECT stock_code, date, prev_close, open, {change_columns_sql('open', 'prev_close')} FROM t WHERE open <> 0)
SELECT stock_code, date, prev_close, open, change_percent AS gap_percent,
       CASE WHEN change_percent > 0 THEN 'up' ELSE 'down' END AS direction
FROM g WHERE change_percent IS NOT NULL AND abs(open - prev_close) * 100 > 5 * abs(prev_close)
"""


PRICE_GAPS_SQL = _price_gaps_sql()
