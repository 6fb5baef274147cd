"""The mix of stocks whose joint value swings least."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.operators.factors import matrix, return_series, sum_products
from candlelake.session import stored_once

_WEIGHTS = "code string, weight double, volatility double"


def _shares(batch: pa.RecordBatch, moves: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each stock's scaled returns, its calmness (1 for the calmest) and how far that exceeds its part in the joint ``moves``."""
    rows, calm = matrix(batch.column(1), len(moves)), least / batch.column(2).to_numpy()
    return rows, calm, np.maximum(calm - rows @ moves, 0.0)


def diversified_portfolio(
    instruments: DataFrame, bars: DataFrame, as_of: dt.date, days: int = 365, least_share: float = 0.9, tolerance: float = 1e-4
) -> DataFrame:
    """Weights, 0 or more and 1 in all, that give the least risk over the ``days`` days before ``as_of``.

    Risk is the mean of the variance of the joint return and of the sum of squared weight times squared volatility; the second
    part keeps chance patterns from counting in full. Stocks take part that have returns on ``least_share`` of the dates, not all equal.

    A stock's best share follows from its own returns and the joint return of the portfolio on each date. So Newton's method
    looks for these joint returns alone, one number a date. Each step is one pass over the stocks, and the search ends when
    the risk is proven to be within ``tolerance`` of the least possible.
    """
    spark = bars.sparkSession
    inside = F.col("date").between(F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of))
    dates = [row["date"] for row in bars.where(inside).select("date").distinct().orderBy("date").collect()]
    if not dates:
        return spark.createDataFrame([], _WEIGHTS)
    stocks = instruments.where("type = 'stock'").select(F.col("code").alias("stock_code")).distinct()
    series = stored_once(return_series(bars.join(stocks, "stock_code", "left_semi"), dates, least_share), "stock-returns")
    least, width = series.agg(F.min("size")).first()[0], len(dates)
    if least is None:
        return spark.createDataFrame([], _WEIGHTS)

    def measure(moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float, float]:
        """Products and calm returns of the stocks held at ``moves``, the bound to lower, the portfolio's size and its risk over the least."""

        def held(batch: pa.RecordBatch) -> np.ndarray:
            rows, calm, shares = _shares(batch, moves, least)
            return np.column_stack([rows, calm])[shares > 0]

        sums, _ = sum_products(series, width + 1, held)
        products, calm_rows, calm_squares = sums[:-1, :-1], sums[:-1, -1], sums[-1, -1]
        joint = calm_rows - products @ moves
        squares = calm_squares - 2 * moves @ calm_rows + moves @ products @ moves
        size = calm_squares - calm_rows @ moves
        bound = (moves @ moves + squares) / 2
        return products, calm_rows, bound, size, 2 * bound * (joint @ joint + squares) / size**2 if size > 0 else np.inf

    moves = np.zeros(width)
    products, calm_rows, bound, size, excess = measure(moves)
    while excess > 1 + tolerance:
        step = np.linalg.solve(np.eye(width) + products, calm_rows) - moves
        slope = step @ (moves - calm_rows + products @ moves)
        length = 1.0
        while (found := measure(moves + length * step))[2] > bound + 1e-4 * length * slope and length > 1e-6:
            length /= 2
        moves = moves + length * step
        products, calm_rows, bound, size, excess = found

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, calm, shares = _shares(batch, moves, least)
            volatility = batch.column(2).to_numpy() / np.sqrt(width)
            columns = [batch.column(0), pa.array(shares * calm / size), pa.array(volatility)]
            yield pa.RecordBatch.from_arrays(columns, names=["code", "weight", "volatility"])

    return series.mapInArrow(weigh, _WEIGHTS)
