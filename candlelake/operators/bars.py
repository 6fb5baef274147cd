"""Bar-level views: resampling, candles, ranges, calendars and coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.positions import with_position

PERIODS = ("week", "month")


def resampled_bars(bars: DataFrame, period: str = "week") -> DataFrame:
    """Weekly (Monday-labelled) or monthly bars from the daily bars of every code.

    One aggregation with map-side combine: open and close come from the
    period's first and last bar, NULLs kept; high, low and volume skip NULLs.
    """
    if period == "week":
        start = F.date_trunc("week", F.col("date")).cast("date")
    elif period == "month":
        start = F.trunc(F.col("date"), "month")
    else:
        raise ValueError(f"period must be one of {PERIODS}, got {period!r}")
    return (
        bars.withColumn("period_start", start)
        .groupBy("stock_code", "period_start")
        .agg(
            F.min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", "date").alias("close"),
            F.sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("bar_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )


def candle_direction(bars: DataFrame) -> DataFrame:
    """up, down or flat from open to close; NULL when either is missing."""
    o, c = F.col("open"), F.col("close")
    d = F.when(c > o, "up").when(c < o, "down").when(c == o, "flat")
    return bars.select("stock_code", "date", d.alias("direction"))


def range_high_low(bars: DataFrame, as_of: dt.date, days: int = 365) -> DataFrame:
    """Highest high and lowest low of each code in ``[as_of - days, as_of]``.

    Zeros mark halted days and are skipped like NULLs; ties go to the earliest date.
    """
    start = as_of - dt.timedelta(days=days)
    t = bars.filter(F.col("date").between(F.lit(start), F.lit(as_of)))
    high = F.when(F.col("high") != 0, F.col("high"))
    low = F.when(F.col("low") != 0, F.col("low"))
    best_high = F.max(F.when(high.isNotNull(), F.struct(high.alias("v"), (-F.unix_date("date")).alias("k"))))
    best_low = F.min(F.when(low.isNotNull(), F.struct(low.alias("v"), F.col("date").alias("d"))))
    agg = t.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("bar_count"), best_high.alias("h"), best_low.alias("l")
    )
    return agg.select(
        "stock_code",
        "bar_count",
        F.col("h.v").alias("period_high"),
        F.date_from_unix_date(-F.col("h.k")).alias("high_date"),
        F.col("l.v").alias("period_low"),
        F.col("l.d").alias("low_date"),
    )


def trading_calendar(bars: DataFrame) -> DataFrame:
    """Per date: instruments with a bar, halted ones, and total volume."""
    halted = (F.col("open") == 0) & (F.col("high") == 0) & (F.col("low") == 0)
    return bars.groupBy("date").agg(
        F.count(F.lit(1)).alias("instrument_count"),
        F.count_if(halted).alias("halted_count"),
        F.sum("volume").alias("total_volume"),
    )


def calendar_index(bars: DataFrame, from_date: dt.date | None = None, to_date: dt.date | None = None) -> DataFrame:
    """Distinct bar dates (in range) numbered from 1 in date order."""
    dates = bars.select("date").distinct()
    if from_date is not None:
        dates = dates.filter(F.col("date") >= F.lit(from_date))
    if to_date is not None:
        dates = dates.filter(F.col("date") <= F.lit(to_date))
    return with_position(dates, [F.col("date")], "idx")


def feed_coverage(instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Span of each instrument's bars and the market trading dates missing in it.

    A code's bars fall on distinct trading dates, so the missing dates are the
    trading dates in its span minus its bar count.
    """
    cal = calendar_index(bars)
    spans = bars.groupBy("stock_code").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("bar_count")
    )
    first = cal.select(F.col("date").alias("first_date"), F.col("idx").alias("i0"))
    last = cal.select(F.col("date").alias("last_date"), F.col("idx").alias("i1"))
    spans = spans.join(first, "first_date").join(last, "last_date")
    spans = spans.withColumn("missing_days", (F.col("i1") - F.col("i0") + 1 - F.col("bar_count")).cast("bigint"))
    out = instruments.select("code").join(spans, instruments["code"] == spans["stock_code"], "left")
    return out.select(
        "code",
        "first_date",
        "last_date",
        F.coalesce("bar_count", F.lit(0)).alias("bar_count"),
        F.coalesce("missing_days", F.lit(0)).cast("bigint").alias("missing_days"),
    )


def stale_instruments(instruments: DataFrame, bars: DataFrame, as_of: dt.date, max_age_days: int = 7) -> DataFrame:
    """Instruments without bars, or whose newest bar is older than ``max_age_days``."""
    newest = bars.groupBy("stock_code").agg(F.max("date").alias("latest_date"))
    out = instruments.join(newest, instruments["code"] == newest["stock_code"], "left")
    limit = as_of - dt.timedelta(days=max_age_days)
    out = out.filter(F.col("latest_date").isNull() | (F.col("latest_date") < F.lit(limit)))
    return out.select(
        "code",
        "name",
        "type",
        "latest_date",
        F.datediff(F.lit(as_of), F.col("latest_date")).cast("int").alias("age_days"),
    )


def dense_daily_closes(bars: DataFrame, from_date: dt.date, to_date: dt.date) -> DataFrame:
    """One close per code for every trading date in range, carrying the last close.

    The grid is built per code from its first usable trading date by
    exploding a range of calendar positions and an equi-join on the position,
    so no code-by-date product is formed beyond the rows returned. Carrying
    runs per month of an instrument, so no window holds a whole history.
    """
    cal = calendar_index(bars, from_date, to_date)
    n_dates = cal.agg(F.max("idx")).first()[0] or 0
    known = bars.filter(F.col("close").isNotNull())
    firsts = known.groupBy("stock_code").agg(F.min("date").alias("first_close_date"))
    prior = (
        known.filter(F.col("date") < F.lit(from_date))
        .groupBy("stock_code")
        .agg(F.max_by("close", "date").alias("carried_in"))
    )
    # Position of the first trading date on or after each code's first close.
    starts = firsts.join(
        cal.select(F.col("date").alias("first_close_date"), "idx"), "first_close_date", "left"
    )
    starts = starts.withColumn(
        "start_idx",
        F.when(F.col("first_close_date") < F.lit(from_date), F.lit(1)).otherwise(F.col("idx")),
    )
    # A first close on a date outside the calendar (after to_date) starts nothing.
    starts = starts.filter(F.col("start_idx").isNotNull() & (F.col("start_idx") <= F.lit(n_dates)))
    grid = starts.select("stock_code", F.explode(F.sequence(F.col("start_idx"), F.lit(n_dates))).alias("idx"))
    grid = grid.join(cal, "idx")
    in_range = bars.filter(F.col("date").between(F.lit(from_date), F.lit(to_date))).select(
        "stock_code", "date", F.col("close").alias("bar_close")
    )
    t = grid.join(in_range, ["stock_code", "date"], "left").withColumn("_chunk", F.trunc("date", "month"))
    # Carry per month of an instrument, plus the last close entering the month
    # (from the monthly summaries, one row per month), plus the close carried
    # into the range.
    monthly = t.groupBy("stock_code", "_chunk").agg(
        F.max_by("bar_close", F.when(F.col("bar_close").isNotNull(), F.col("date"))).alias("_last")
    )
    earlier = Window.partitionBy("stock_code").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    entering = monthly.select("stock_code", "_chunk", F.last("_last", ignorenulls=True).over(earlier).alias("_enter"))
    t = t.join(entering, ["stock_code", "_chunk"]).join(prior, "stock_code", "left")
    in_month = Window.partitionBy("stock_code", "_chunk").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    carried = F.coalesce(
        F.last("bar_close", ignorenulls=True).over(in_month), F.col("_enter"), F.col("carried_in")
    )
    return t.select(
        "stock_code",
        "date",
        carried.alias("close"),
        F.col("bar_close").isNull().alias("filled"),
    )


def approx_volume_quantiles(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of daily volume per code.

    ``percentile_approx`` keeps a mergeable sketch per code, so the work is
    combined map-side; a rank error of 1/accuracy of the count is allowed.
    """
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    agg = bars.groupBy("stock_code").agg(F.count("volume").alias("volume_count"), q.alias("q"))
    return agg.select(
        "stock_code",
        "volume_count",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


# Reference SQL for DuckDB over the stored tables (default parameters).
RESAMPLED_BARS_SQL = """
SELECT stock_code, CAST(date_trunc('week', date) AS DATE) AS period_start,
       first(open ORDER BY date) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date) AS close, sum(volume) AS volume, count(*) AS bar_count,
       min(date) AS first_date, max(date) AS last_date
FROM price_bars GROUP BY ALL
"""

CANDLE_DIRECTION_SQL = """
SELECT stock_code, date,
       CASE WHEN close > open THEN 'up' WHEN close < open THEN 'down' WHEN close = open THEN 'flat' END AS direction
FROM price_bars
"""

RANGE_HIGH_LOW_SQL = """
WITH t AS (
  SELECT stock_code, date, nullif(high, 0) AS high, nullif(low, 0) AS low FROM price_bars
  WHERE date BETWEEN (SELECT max(date) FROM price_bars) - INTERVAL 365 DAY AND (SELECT max(date) FROM price_bars)
),
a AS (SELECT stock_code, count(*) AS bar_count, max(high) AS period_high, min(low) AS period_low FROM t GROUP BY stock_code)
SELECT a.stock_code, a.bar_count, a.period_high,
       (SELECT min(date) FROM t WHERE t.stock_code = a.stock_code AND t.high = a.period_high) AS high_date,
       a.period_low,
       (SELECT min(date) FROM t WHERE t.stock_code = a.stock_code AND t.low = a.period_low) AS low_date
FROM a
"""

TRADING_CALENDAR_SQL = """
SELECT date, count(*) AS instrument_count, count(*) FILTER (WHERE open = 0 AND high = 0 AND low = 0) AS halted_count,
       CAST(sum(volume) AS BIGINT) AS total_volume
FROM price_bars GROUP BY date
"""

FEED_COVERAGE_SQL = """
WITH cal AS (SELECT DISTINCT date FROM price_bars),
s AS (SELECT stock_code, min(date) AS first_date, max(date) AS last_date, count(*) AS bar_count
      FROM price_bars GROUP BY stock_code)
SELECT i.code, s.first_date, s.last_date, coalesce(s.bar_count, 0) AS bar_count,
       coalesce((SELECT count(*) FROM cal WHERE cal.date BETWEEN s.first_date AND s.last_date) - s.bar_count, 0)
       AS missing_days
FROM instruments i LEFT JOIN s ON s.stock_code = i.code
"""

STALE_INSTRUMENTS_SQL = """
WITH n AS (SELECT stock_code, max(date) AS latest_date FROM price_bars GROUP BY stock_code)
SELECT i.code, i.name, i.type, n.latest_date,
       CAST((SELECT max(date) FROM price_bars) - n.latest_date AS INTEGER) AS age_days
FROM instruments i LEFT JOIN n ON n.stock_code = i.code
WHERE n.latest_date IS NULL OR n.latest_date < (SELECT max(date) FROM price_bars) - INTERVAL 7 DAY
"""

DENSE_DAILY_CLOSES_SQL = """
WITH cal AS (SELECT DISTINCT date FROM price_bars),
f AS (SELECT stock_code, min(date) AS first_close FROM price_bars WHERE close IS NOT NULL GROUP BY stock_code),
grid AS (SELECT f.stock_code, cal.date FROM f JOIN cal ON cal.date >= f.first_close),
g AS (
  SELECT grid.stock_code, grid.date, b.close AS bar_close
  FROM grid LEFT JOIN price_bars b ON b.stock_code = grid.stock_code AND b.date = grid.date
)
SELECT stock_code, date,
       last_value(bar_close IGNORE NULLS) OVER (PARTITION BY stock_code ORDER BY date
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS close,
       bar_close IS NULL AS filled
FROM g
"""
