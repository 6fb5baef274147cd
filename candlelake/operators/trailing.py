"""Trailing row windows that never hold more than a block of one instrument.

A frame of the ``n`` bars before each bar normally needs all bars of an
instrument in one window group. Here every bar first gets its position in
its instrument's date order, computed from per-month counts (a month of one
instrument is one small group, and the counts of an instrument are one row
per month). Bars are then cut into blocks of ``block_rows`` positions, and
the last ``lookback`` bars of each block are copied into the next block as
read-only context. A window partitioned by (instrument, block) and ordered
by position sees exactly the bars a per-instrument window would, for frames
reaching at most ``lookback`` rows back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
"""Positions per block: about sixteen years of daily bars."""


def with_positions(bars: DataFrame, key: str = "stock_code") -> DataFrame:
    """Add ``_pos``: the 0-based position of each bar in its instrument's date order."""
    t = bars.withColumn("_chunk", F.trunc("date", "month"))
    counts = t.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    t = t.withColumn("_rn", F.row_number().over(Window.partitionBy(key, "_chunk").orderBy("date")))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    t = t.join(offsets, [key, "_chunk"])
    return t.withColumn("_pos", F.col("_off") + F.col("_rn") - 1).drop("_chunk", "_rn", "_off")


def with_blocks(
    bars: DataFrame, lookback: int, key: str = "stock_code", block_rows: int | None = None, lookahead: int = 0
) -> DataFrame:
    """Positions, blocks and context copies for frames of up to ``lookback``
    earlier and ``lookahead`` later rows.

    Adds ``_pos``, ``_block`` and ``_context`` (true for a copy that only
    serves as context for a neighbouring block; drop those rows after the
    window).
    """
    block_rows = block_rows or BLOCK_ROWS
    if not 0 <= lookback < block_rows or not 0 <= lookahead < block_rows:
        raise ValueError(f"lookback and lookahead must be below {block_rows} rows, got {lookback}, {lookahead}")
    t = with_positions(bars, key)
    own = F.floor(F.col("_pos") / block_rows)
    offset = F.col("_pos") % block_rows
    shifts = F.array_compact(
        F.array(
            F.lit(0),
            F.when(offset >= block_rows - lookback, F.lit(1)),
            F.when((offset < lookahead) & (own > 0), F.lit(-1)),
        )
    )
    t = t.withColumn("_shift", F.explode(shifts))
    t = t.withColumn("_context", F.col("_shift") != 0)
    return t.withColumn("_block", (own + F.col("_shift")).cast("bigint")).drop("_shift")


def block_window(key: str = "stock_code") -> Window:
    """Bars of one block of one instrument in date order."""
    return Window.partitionBy(key, "_block").orderBy("_pos")


def drop_context(df: DataFrame) -> DataFrame:
    """Keep each bar once, without the context copies and helper columns."""
    return df.filter(~F.col("_context")).drop("_pos", "_block", "_context")
