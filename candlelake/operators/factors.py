"""The common movements behind all instruments' daily returns, by principal components."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.operators.returns import with_return
from candlelake.session import stored_once

FACTOR_VALUES = "factor int, date date, value double"
_LOADINGS = "factor int, stock_code string, loading double, explained_share double"


def return_series(bars: DataFrame, dates: list[dt.date], least_share: float) -> DataFrame:
    """Each instrument's returns on ``dates``, less their mean and scaled to length 1; missing ones are 0. ``size`` is the length before."""
    place = F.array_position(F.array(*[F.lit(day) for day in dates]), F.col("date")) - 1
    returns = with_return(bars.select("stock_code", "date", "close")).where(F.col("date").between(F.lit(dates[0]), F.lit(dates[-1])))
    returns = returns.where("ret IS NOT NULL").select("stock_code", place.cast("int").alias("place"), "ret")
    own = returns.groupBy("stock_code").agg(F.collect_list(F.struct("place", "ret")).alias("rets"), F.min("ret").alias("least"), F.max("ret").alias("most"))
    own = own.where((F.size("rets") >= least_share * len(dates) - 1e-9) & (F.col("least") < F.col("most"))).select("stock_code", "rets")

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes = [], []
            for rets in batch.column(1).to_pylist():
                values = np.array([x["ret"] for x in rets])
                values -= values.mean()
                row = np.zeros(len(dates))
                row[[x["place"] for x in rets]] = values / np.linalg.norm(values)
                rows.append(row)
                sizes.append(np.linalg.norm(values))
            columns = [batch.column(0), pa.array(rows, pa.list_(pa.float64())), pa.array(sizes, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["stock_code", "series", "size"])

    return own.mapInArrow(scale, "stock_code string, series array<double>, size double")


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def sum_products(series: DataFrame, width: int, rows_of: Callable[[pa.RecordBatch], np.ndarray]) -> tuple[np.ndarray, int]:
    """The sum of every row's products of each two of its ``width`` numbers, and the number of rows; ``rows_of`` takes them from a batch.

    Tasks add up their own rows, so one number for each pair is all that leaves them.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((width, width)), 0
        for batch in batches:
            rows = rows_of(batch)
            total, n = total + rows.T @ rows, n + len(rows)
        columns = [pa.array(range(width), pa.int32()), pa.array(list(total), pa.list_(pa.float64())), pa.array([n] * width, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["place", "products", "n"])

    products = series.mapInArrow(multiply, "place int, products array<double>, n long")
    added = [F.sum(F.col("products")[j]).alias(f"p{j}") for j in range(width)]
    sums = products.groupBy("place").agg(F.sum("n").alias("n"), F.array(*added).alias("products")).orderBy("place").collect()
    return np.array([row["products"] for row in sums]), sums[0]["n"] if sums else 0


def return_factors(bars: DataFrame, as_of: dt.date, days: int = 365, k: int = 5, least_share: float = 0.9) -> tuple[DataFrame, DataFrame]:
    """The ``k`` strongest factors of the daily returns from ``days`` days before ``as_of`` on.

    Returns how closely each instrument follows each factor (``factor``, ``stock_code``, ``loading`` and the ``explained_share`` of the
    factor) and the factors' values (``factor``, ``date``, ``value``). Instruments take part that have returns on
    ``least_share`` of the dates, not all equal.

    They come from the sums of all instruments' products of every two dates, however many instruments there are.
    """
    spark = bars.sparkSession
    inside = F.col("date").between(F.lit(as_of - dt.timedelta(days=days)), F.lit(as_of))
    dates = [row["date"] for row in bars.where(inside).select("date").distinct().orderBy("date").collect()]
    nothing = spark.createDataFrame([], _LOADINGS), spark.createDataFrame([], FACTOR_VALUES)
    if not dates:
        return nothing
    series, width = stored_once(return_series(bars, dates, least_share), "return-series"), len(dates)
    products, n = sum_products(series.select("series"), width, lambda batch: matrix(batch.column(0), width))
    if not n:
        return nothing
    squares, vectors = np.linalg.eigh(products)
    factors = vectors[:, ::-1][:, : min(k, n)]
    shares = np.maximum(squares[::-1][: min(k, n)], 0.0) / n

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loadings = matrix(batch.column(1), width) @ factors
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(loadings), pa.list_(pa.float64()))], names=["stock_code", "loadings"])

    loaded = stored_once(series.mapInArrow(load, "stock_code string, loadings array<double>"), "factor-loadings")
    totals = loaded.agg(*[F.sum(F.col("loadings")[j]) for j in range(len(shares))]).first()
    signs = [-1.0 if total < 0 else 1.0 for total in totals]
    facts = F.array(*[F.struct(F.lit(j + 1).alias("factor"), F.lit(signs[j]).alias("sign"), F.lit(float(shares[j])).alias("share")) for j in range(len(shares))])
    rows = loaded.select("stock_code", F.explode(F.arrays_zip("loadings", facts.alias("facts"))).alias("x"))
    rows = rows.select("x.facts.factor", "stock_code", (F.col("x.loadings") * F.col("x.facts.sign")).alias("loading"), F.col("x.facts.share").alias("explained_share"))
    values = [(j + 1, day, float(signs[j] * factors[i, j])) for j in range(len(shares)) for i, day in enumerate(dates)]
    return rows, spark.createDataFrame(values, FACTOR_VALUES)
