"""Price history jobs: trailing ranges, moving averages and their exports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators import exports, history
from candlelake.plans.common import newest_bar_date, table
from candlelake.session import new_run_dir
from candlelake.sources.tables import write_new


def _range_args(spark, base_dir, as_of):
    instruments = table(spark, base_dir, "instruments")
    bars = table(spark, base_dir, "price_bars")
    if as_of is None:
        as_of = newest_bar_date(bars) or dt.date.today()
    return instruments, bars, as_of


def history_range(
    spark: SparkSession,
    base_dir: str,
    codes: Sequence[str] | None = None,
    days: int = history.DEFAULT_DAYS,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Stored bars of the chosen codes in a trailing range (default: all, 180 days)."""
    instruments, bars, as_of = _range_args(spark, base_dir, as_of)
    return history.history_range(instruments, bars, as_of, days, codes)


def price_history(
    spark: SparkSession,
    base_dir: str,
    codes: Sequence[str] | None = None,
    days: int = history.DEFAULT_DAYS,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Trailing range with 5, 20 and 60-bar averages computed inside it.

    ``as_of`` defaults to the newest stored bar date.
    """
    instruments, bars, as_of = _range_args(spark, base_dir, as_of)
    return history.price_history(instruments, bars, as_of, days, codes)


def moving_averages(
    spark: SparkSession, base_dir: str, lengths: Sequence[int] = history.DEFAULT_LENGTHS
) -> DataFrame:
    """Averages of every stored bar over its whole history."""
    return history.moving_averages(table(spark, base_dir, "price_bars"), lengths)


def instrument_lookup(spark: SparkSession, base_dir: str, codes: Sequence[str] | None = None) -> DataFrame:
    """Resolve codes to stored instruments; by default every configured code."""
    instruments = table(spark, base_dir, "instruments")
    requested = table(spark, base_dir, "watchlist") if codes is None else codes
    return history.instrument_lookup(instruments, requested)


def _chosen(spark, instruments, codes):
    if codes is None:
        return instruments.select("code")
    missing = history.unknown_codes(instruments, codes)
    if missing:
        raise ValueError(f"unknown instrument codes: {missing}")
    return spark.createDataFrame([(c,) for c in dict.fromkeys(codes)], "code string")


def _exported_history(spark, base_dir, codes, days, as_of) -> DataFrame:
    instruments, bars, as_of = _range_args(spark, base_dir, as_of)
    hist = history.price_history(instruments, bars, as_of, days, codes)
    return exports.history_export(instruments, hist, _chosen(spark, instruments, codes))


def history_export(
    spark: SparkSession,
    base_dir: str,
    codes: Sequence[str] | None = None,
    days: int = history.DEFAULT_DAYS,
    as_of: dt.date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """One history document per chosen instrument; also written as JSON lines.

    Below ``out_dir`` (default: a new folder below the session's shared
    folder) the rows go to ``rows`` as Parquet and the documents, one JSON
    object per line, to ``documents``.
    """
    target = out_dir or new_run_dir(spark, "history_export")
    rows = write_new(_exported_history(spark, base_dir, codes, days, as_of), f"{target}/rows")
    exported = spark.read.parquet(rows)
    exports.history_documents(exported).write.mode("errorifexists").text(f"{target}/documents")
    return exported


def chart_series(
    spark: SparkSession,
    base_dir: str,
    codes: Sequence[str] | None = None,
    days: int = history.DEFAULT_DAYS,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Chart-ready arrays per chosen instrument."""
    return exports.chart_series(_exported_history(spark, base_dir, codes, days, as_of))
