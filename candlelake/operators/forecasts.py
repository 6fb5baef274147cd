"""Forecasts of how strongly prices will swing next month."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.operators.returns import with_return

MIN_RETURNS = 10
"""Returns a month needs to have a swing."""

FIRST_FORECAST = 6
"""Months between the first stored one and the first forecast."""

LEAST_SWING = 1e-4
"""Smaller swings count as this one where logarithms are taken."""

_INPUTS = ["one", "last", "quarter", "year", "market"]


def monthly_swings(bars: DataFrame) -> DataFrame:
    """Standard deviation of each instrument's daily returns per month (``swing``), for months with enough of them."""
    returns = with_return(bars.select("stock_code", "date", "close")).where("ret IS NOT NULL")
    months = returns.groupBy("stock_code", F.trunc("date", "month").alias("month"))
    return months.agg(F.stddev_samp("ret").alias("swing"), F.count("ret").alias("n")).where(F.col("n") >= MIN_RETURNS).drop("n")


def _inputs(swings: DataFrame) -> DataFrame:
    """What is known before each month: logarithms of the last swing, of the usual ones of a quarter and a year, and of the market's."""
    t = swings.withColumn("last", F.log(F.greatest("swing", F.lit(LEAST_SWING)))).withColumn("one", F.lit(1.0))
    t = t.withColumn("number", F.year("month") * 12 + F.month("month"))
    own = Window.partitionBy("stock_code").orderBy("number")
    following = F.when(F.lead("number").over(own) == F.col("number") + 1, F.lead("swing").over(own))
    market = t.groupBy("number").agg(F.avg("last").alias("market"))
    t = t.select(
        "stock_code",
        "number",
        F.add_months("month", 1).alias("month"),
        F.col("swing").alias("last_swing"),
        following.alias("actual_swing"),
        "one",
        "last",
        F.avg("last").over(own.rangeBetween(-2, 0)).alias("quarter"),
        F.avg("last").over(own.rangeBetween(-11, 0)).alias("year"),
    )
    return t.join(market, "number").drop("number")


def volatility_forecast(bars: DataFrame) -> DataFrame:
    """Next month's swing of every instrument, for each month from half a year after the first bar on.

    One linear model for all instruments is fitted anew for each month to the months before it. Spark adds up the products
    it needs, so a few numbers a month are all that reaches the driver.
    """
    spark = bars.sparkSession
    known = _inputs(monthly_swings(bars))
    target = F.log(F.greatest("actual_swing", F.lit(LEAST_SWING)))
    pairs = [(i, j) for i in range(len(_INPUTS)) for j in range(i, len(_INPUTS))]
    products = [F.sum(F.col(_INPUTS[i]) * F.col(_INPUTS[j])) for i, j in pairs] + [F.sum(F.col(name) * target) for name in _INPUTS]
    sums = known.where("actual_swing IS NOT NULL").groupBy("month").agg(F.array(*products).alias("sums")).orderBy("month").collect()
    first = bars.agg(F.add_months(F.trunc(F.min("date"), "month"), FIRST_FORECAST)).first()[0]
    wanted = known.where(F.col("month") >= F.lit(first))
    models = []
    for row in wanted.select("month").distinct().collect():
        total = np.sum([x["sums"] for x in sums if x["month"] < row["month"]] or [np.zeros(len(pairs) + len(_INPUTS))], axis=0)
        squares = np.zeros((len(_INPUTS), len(_INPUTS)))
        for (i, j), value in zip(pairs, total):
            squares[i, j] = squares[j, i] = value
        # The added 1 on the diagonal draws the model towards last month's swing where there is little to learn from.
        unchanged = np.array([name == "last" for name in _INPUTS], dtype=float)
        weights = np.linalg.solve(squares + np.eye(len(_INPUTS)), total[len(pairs) :] + unchanged)
        models.append((row["month"], *weights.tolist()))
    columns = ", ".join(f"w_{name} double" for name in _INPUTS)
    models = F.broadcast(spark.createDataFrame(models, f"month date, {columns}"))
    forecast = F.exp(sum(F.col(name) * F.col(f"w_{name}") for name in _INPUTS))
    return wanted.join(models, "month").select("stock_code", "month", "last_swing", forecast.alias("forecast"), "actual_swing")
