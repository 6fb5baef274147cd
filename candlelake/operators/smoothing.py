"""Exponential moving averages as a chunked parallel scan, all in Spark SQL.

``ema_t = a * close_t + (1 - a) * ema_{t-1}`` is sequential, but inside a
stretch of bars it has a closed form. With ``k_t`` the number of closes so
far in the stretch and ``S`` the value entering it,

    ema_t = (1 - a)^k_t * (S + sum_{j <= t} w_j * close_j),  w_j = a * (1 - a)^-k_j

(the instrument's very first close has weight ``(1 - a)^-k_j``, so the
average starts at that close). The history of each instrument is cut into
calendar months: running window sums give every bar's value relative to
the value entering its month, a fold over the monthly summaries of each
instrument (one element per month) chains them, and a join applies the
entering values. No window or group holds more than one month of one
instrument, however long its history is, and the weights stay small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SPANS = (12, 26)
"""EMA lengths in bars; the smoothing factor is ``2 / (n + 1)``."""


def _alpha(n: int) -> float:
    return 2.0 / (n + 1)


def exponential_moving_averages(bars: DataFrame, spans: Sequence[int] = DEFAULT_SPANS) -> DataFrame:
    """``ema_<n>`` of the close for every bar: NULL before the first close,
    that close on its bar, the previous value on a bar without a close."""
    spans = [int(n) for n in spans]
    if not spans or any(n < 2 for n in spans):
        raise ValueError(f"spans must be at least 2 bars, got {spans!r}")
    firsts = bars.filter(F.col("close").isNotNull()).groupBy("stock_code").agg(F.min("date").alias("first_date"))
    t = bars.select("stock_code", "date", "close", F.trunc("date", "month").alias("chunk")).join(
        firsts, "stock_code", "left"
    )
    in_chunk = Window.partitionBy("stock_code", "chunk").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn("k", F.count("close").over(in_chunk))
    x = F.col("close").cast("double")
    summaries = []
    for n in spans:
        keep = 1.0 - _alpha(n)
        weight = F.when(F.col("date") == F.col("first_date"), F.lit(1.0)).otherwise(F.lit(_alpha(n)))
        term = F.when(F.col("close").isNotNull(), weight * F.pow(F.lit(keep), -F.col("k")) * x).otherwise(F.lit(0.0))
        t = t.withColumn(f"s_{n}", F.sum(term).over(in_chunk))
        summaries += [
            F.pow(F.lit(keep), F.max("k")).alias(f"a_{n}"),
            (F.pow(F.lit(keep), F.max("k")) * F.max_by(f"s_{n}", "date")).alias(f"b_{n}"),
        ]
    per_chunk = t.groupBy("stock_code", "chunk").agg(*summaries)
    # Chain the monthly maps s -> a * s + b in month order, per instrument.
    months = per_chunk.groupBy("stock_code").agg(
        F.array_sort(F.collect_list(F.struct("chunk", *[c for n in spans for c in (f"a_{n}", f"b_{n}")]))).alias("m")
    )
    entering = []
    for n in spans:
        start = F.struct(F.lit(0.0).alias("s"), F.array().cast(f"array<struct<chunk:date,enter:double>>").alias("out"))
        folded = F.aggregate(
            F.col("m"),
            start,
            lambda acc, e: F.struct(
                (e[f"a_{n}"] * acc["s"] + e[f"b_{n}"]).alias("s"),
                F.concat(acc["out"], F.array(F.struct(e["chunk"].alias("chunk"), acc["s"].alias("enter")))).alias("out"),
            ),
        )
        entering.append(
            months.select("stock_code", F.explode(folded["out"]).alias("e")).select(
                "stock_code", F.col("e.chunk").alias("chunk"), F.col("e.enter").alias(f"enter_{n}")
            )
        )
    out = t
    for e in entering:
        out = out.join(e, ["stock_code", "chunk"], "left")
    started = F.col("first_date").isNotNull() & (F.col("date") >= F.col("first_date"))
    emas = [
        F.when(
            started,
            F.pow(F.lit(1.0 - _alpha(n)), F.col("k")) * (F.col(f"enter_{n}") + F.col(f"s_{n}")),
        ).alias(f"ema_{n}")
        for n in spans
    ]
    return out.select("stock_code", "date", "close", *emas)
