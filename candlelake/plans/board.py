"""Quote board jobs over the stored instrument and price tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators import exports, quotes, reports
from candlelake.plans.common import newest_bar_date, table
from candlelake.session import new_run_dir
from candlelake.sources.tables import write_new


def latest_bar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest stored bar of every code in ``price_bars``."""
    return quotes.latest_bar(table(spark, base_dir, "price_bars"))


def previous_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Close of the bar before each code's newest one."""
    return quotes.previous_close(table(spark, base_dir, "price_bars"))


def price_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day-over-day change of each code's newest close."""
    return quotes.price_change(table(spark, base_dir, "price_bars"))


def quote_board(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quote board of every stored instrument."""
    return quotes.quote_board(table(spark, base_dir, "instruments"), table(spark, base_dir, "price_bars"))


def quote_board_as_of(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The board as of ``as_of``; by default one week before the newest bar."""
    bars = table(spark, base_dir, "price_bars")
    if as_of is None:
        newest = newest_bar_date(bars)
        as_of = newest - dt.timedelta(days=7) if newest else dt.date.min
    return quotes.quote_board_as_of(table(spark, base_dir, "instruments"), bars, as_of)


def _exported(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.board_export(quote_board(spark, base_dir))


def board_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The board in published form; also written as one JSON document.

    Below ``out_dir`` (default: a new folder below the session's shared
    folder) the rows go to ``rows`` as Parquet and the document
    ``{stocks: [...], count}`` to ``document`` as text, one board row per line;
    its part files concatenated in name order are the document.
    """
    target = out_dir or new_run_dir(spark, "board_export")
    rows = write_new(_exported(spark, base_dir), f"{target}/rows")
    exported = spark.read.parquet(rows)
    exports.write_document(exports.board_document(exported), f"{target}/document")
    return exported


def board_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header figures: newest bar date on the board and instrument count."""
    return exports.board_summary(_exported(spark, base_dir))


def board_sorted(spark: SparkSession, base_dir: str, sort_key: str = "price", direction: str = "desc") -> DataFrame:
    """Board positions under a table sort, by default price descending."""
    return reports.board_sorted(_exported(spark, base_dir), sort_key, direction)


def board_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display text of every board row."""
    return reports.board_report(_exported(spark, base_dir))


def instrument_picker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instrument chooser entries."""
    return reports.instrument_picker(_exported(spark, base_dir))


def default_instrument(spark: SparkSession, base_dir: str) -> DataFrame:
    """The instrument a dashboard shows first."""
    return reports.default_instrument(quote_board(spark, base_dir))


def top_movers(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k biggest gainers and losers of the board."""
    return reports.top_movers(quote_board(spark, base_dir), k)
