"""Data-quality jobs over the lists, stored tables, manifest and feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake import schemas
from candlelake.operators import feed, instruments, quality
from candlelake.plans.common import table
from candlelake.session import new_run_dir
from candlelake.sources.tables import read_parquet, table_path, write_new


def constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key, not-null and length violations of the stored schema."""
    return quality.constraint_violations(
        table(spark, base_dir, "watchlist"), table(spark, base_dir, "instruments"), table(spark, base_dir, "price_bars")
    )


def orphan_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored bars without an instrument row."""
    return quality.orphan_prices(table(spark, base_dir, "price_bars"), table(spark, base_dir, "instruments"))


def ohlc_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars with contradictory or negative prices."""
    return quality.ohlc_consistency(table(spark, base_dir, "price_bars"))


def cascade_delete(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove delisted instruments and their bars; both tables are written anew."""
    kept_instruments, kept_bars = instruments.cascade_delete(
        table(spark, base_dir, "instruments"), table(spark, base_dir, "price_bars"), table(spark, base_dir, "delistings")
    )
    target = out_dir or new_run_dir(spark, "cascade_delete")
    write_new(kept_instruments, table_path(target, "instruments"))
    path = write_new(kept_bars, table_path(target, "price_bars"))
    return read_parquet(spark, path, schemas.PRICE_BARS)


def late_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed files overtaken by files of later runs."""
    return quality.late_deliveries(table(spark, base_dir, "deliveries"))


def _normalized(spark, base_dir):
    return feed.feed_normalize(feed.spread(table(spark, base_dir, "feed_rows")))


def delivery_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every landed feed file."""
    normalized = feed.feed_normalize(feed.spread(table(spark, base_dir, "feed_rows")))
    return quality.delivery_stats(table(spark, base_dir, "deliveries"), normalized, table(spark, base_dir, "watchlist"))


def feed_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instrument-days delivered in several versions."""
    return quality.feed_key_conflicts(_normalized(spark, base_dir))


def approx_daily_code_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct codes delivered per bar date."""
    return quality.approx_daily_code_count(_normalized(spark, base_dir))
