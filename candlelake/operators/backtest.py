"""Backtest of a monthly momentum portfolio over the stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def momentum_backtest(instruments: DataFrame, bars: DataFrame, lookback: int = 6, top_percent: int = 10) -> DataFrame:
    """Hold each month the stocks that rose most over the past months, against holding all.

    A stock's month close is its latest close above 0 in that month. Stocks with
    one in a month and ``lookback`` months earlier are candidates; the best
    ``top_percent`` percent of them, rounded up, are held in equal parts through
    the next month. A stock without a close in that next month returns 0.

    Bars shrink to one row per stock and month before anything is compared. The
    ranking window of a month then holds one narrow row per stock.
    """
    stocks = instruments.where("type = 'stock'").select(F.col("code").alias("stock_code")).distinct()
    month = F.trunc("date", "month").alias("month")
    closes = bars.where("close > 0").join(stocks, "stock_code", "left_semi").groupBy("stock_code", month)
    # Cents as whole numbers divide to equal doubles wherever the ratios are equal.
    closes = closes.agg((F.max_by("close", "date") * 100).cast("long").alias("cents"))

    def shifted(months: int, name: str) -> DataFrame:
        return closes.select("stock_code", F.add_months("month", months).alias("month"), F.col("cents").alias(name))

    t = closes.join(shifted(lookback, "old"), ["stock_code", "month"]).join(shifted(-1, "next"), ["stock_code", "month"], "left")
    by_month = Window.partitionBy("month")
    t = t.select(
        "month",
        F.coalesce(F.col("next") / F.col("cents") - 1, F.lit(0.0)).alias("gain"),
        F.row_number().over(by_month.orderBy((F.col("cents") / F.col("old")).desc(), "stock_code")).alias("place"),
        F.count(F.lit(1)).over(by_month).alias("n"),
    )
    chosen = F.col("place") <= F.ceil(F.col("n") * top_percent / 100)
    months = t.groupBy(F.add_months("month", 1).alias("month")).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(chosen).alias("held"),
        F.avg(F.when(chosen, F.col("gain"))).alias("portfolio_return"),
        F.avg("gain").alias("market_return"),
    )
    last = bars.agg(F.trunc(F.max("date"), "month").alias("last"))
    months = months.join(F.broadcast(last), F.col("month") <= F.col("last")).drop("last")
    # One row a month is left here.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("portfolio_value", F.product(F.col("portfolio_return") + 1).over(so_far))


# Reference SQL for DuckDB with the default parameters.
MOMENTUM_BACKTEST_SQL = """
WITH c AS (
  SELECT stock_code, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, date) AS close
  FROM price_bars WHERE close > 0 AND stock_code IN (SELECT code FROM instruments WHERE type = 'stock')
  GROUP BY ALL
),
t AS (
  SELECT c.month, coalesce(CAST(n.close AS DOUBLE) / CAST(c.close AS DOUBLE) - 1, 0) AS gain,
         row_number() OVER (PARTITION BY c.month ORDER BY CAST(c.close * 100 AS BIGINT) / CAST(o.close * 100 AS BIGINT) DESC, c.stock_code) AS place,
         count(*) OVER (PARTITION BY c.month) AS n
  FROM c JOIN c o ON o.stock_code = c.stock_code AND o.month = c.month - INTERVAL 6 MONTH
  LEFT JOIN c n ON n.stock_code = c.stock_code AND n.month = c.month + INTERVAL 1 MONTH
),
m AS (
  SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, count(*) AS candidates, count(*) FILTER (WHERE place <= (n * 10 + 99) // 100) AS held,
         avg(gain) FILTER (WHERE place <= (n * 10 + 99) // 100) AS portfolio_return, avg(gain) AS market_return
  FROM t GROUP BY month
)
SELECT *, product(1 + portfolio_return) OVER (ORDER BY month) AS portfolio_value
FROM m WHERE month <= (SELECT max(date) FROM price_bars)
"""
