"""Named candlestick patterns in the order of an instrument's stored bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _patterns(first: Column, second: Column, third: Column, sign: int) -> list[tuple[Column, int]]:
    """Whether the last two or three bars form the rising patterns (``sign`` 1) or their mirror images (-1), and their length.

    A bar is a struct of ``open`` and ``close``, NULL if it cannot be part of a pattern.
    """
    above = lambda a, b: sign * (a - b) > 0
    at_least = lambda a, b: sign * (a - b) >= 0
    with_trend = lambda bar: above(bar["close"], bar["open"])
    against = lambda bar: above(bar["open"], bar["close"])
    engulfing = against(second) & with_trend(third) & at_least(second["close"], third["open"]) & at_least(third["close"], second["open"])
    steps = [with_trend(first), with_trend(second), with_trend(third)]
    for earlier, later in ((first, second), (second, third)):
        inside = at_least(later["open"], earlier["open"]) & at_least(earlier["close"], later["open"])
        steps += [inside, above(later["close"], earlier["close"])]
    marching = steps[0]
    for step in steps[1:]:
        marching = marching & step
    star = against(first) & above(first["close"], second["open"]) & above(first["close"], second["close"])
    star = star & with_trend(third) & above(2 * third["close"], first["open"] + first["close"])
    return [(engulfing, 2), (marching, 3), (star, 3)]


NAMES = {1: ["bullish_engulfing", "three_white_soldiers", "morning_star"], -1: ["bearish_engulfing", "three_black_crows", "evening_star"]}


def bar_patterns(bars: DataFrame) -> DataFrame:
    """Every occurrence of six candlestick patterns: ``stock_code``, ``pattern``, ``start_date`` and ``end_date``.

    A pattern is a run of successive bars. Bars whose open or close is missing or 0 are part of none and are not skipped.
    """
    usable = (F.col("open") != 0) & (F.col("close") != 0)
    t = bars.select("stock_code", "date", F.when(usable, F.struct("open", "close")).alias("bar"))
    order = Window.partitionBy("stock_code").orderBy("date")
    t = t.select("*", *[F.lag(c, k).over(order).alias(f"{c}_{k}") for c in ("bar", "date") for k in (1, 2)])
    found = []
    for sign, names in NAMES.items():
        for name, (holds, length) in zip(names, _patterns(F.col("bar_2"), F.col("bar_1"), F.col("bar"), sign)):
            found.append(F.when(holds, F.struct(F.lit(name).alias("pattern"), F.col(f"date_{length - 1}").alias("start_date"))))
    hits = t.select("stock_code", F.explode(F.array_compact(F.array(*found))).alias("hit"), F.col("date").alias("end_date"))
    return hits.select("stock_code", "hit.pattern", "hit.start_date", "end_date")


# Reference SQL for DuckDB: o, c are the newest bar's open and close, o1, c1 those of the bar before, o2, c2 of the one before that.
BAR_PATTERNS_SQL = """
WITH b AS (
  SELECT stock_code, date, open <> 0 AND close <> 0 AS ok, open AS o, close AS c,
         lag(open) OVER w AS o1, lag(close) OVER w AS c1, lag(date) OVER w AS d1, lag(open <> 0 AND close <> 0) OVER w AS ok1,
         lag(open, 2) OVER w AS o2, lag(close, 2) OVER w AS c2, lag(date, 2) OVER w AS d2, lag(open <> 0 AND close <> 0, 2) OVER w AS ok2
  FROM price_bars WINDOW w AS (PARTITION BY stock_code ORDER BY date)
)
SELECT stock_code, 'bullish_engulfing' AS pattern, d1 AS start_date, date AS end_date FROM b
WHERE ok AND ok1 AND c1 < o1 AND c > o AND o <= c1 AND c >= o1
UNION ALL SELECT stock_code, 'bearish_engulfing', d1, date FROM b WHERE ok AND ok1 AND c1 > o1 AND c < o AND o >= c1 AND c <= o1
UNION ALL SELECT stock_code, 'three_white_soldiers', d2, date FROM b
WHERE ok AND ok1 AND ok2 AND c2 > o2 AND c1 > o1 AND c > o AND o1 BETWEEN o2 AND c2 AND o BETWEEN o1 AND c1 AND c1 > c2 AND c > c1
UNION ALL SELECT stock_code, 'three_black_crows', d2, date FROM b
WHERE ok AND ok1 AND ok2 AND c2 < o2 AND c1 < o1 AND c < o AND o1 BETWEEN c2 AND o2 AND o BETWEEN c1 AND o1 AND c1 < c2 AND c < c1
UNION ALL SELECT stock_code, 'morning_star', d2, date FROM b
WHERE ok AND ok1 AND ok2 AND c2 < o2 AND o1 < c2 AND c1 < c2 AND c > o AND c > (o2 + c2) / 2
UNION ALL SELECT stock_code, 'evening_star', d2, date FROM b
WHERE ok AND ok1 AND ok2 AND c2 > o2 AND o1 > c2 AND c1 > c2 AND c < o AND c < (o2 + c2) / 2
"""
