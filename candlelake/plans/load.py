"""The daily load and its steps, from landed feed rows to new stored tables.

A load reads the stored tables and the feed from ``base_dir`` (or the stored
tables from ``stored_dir``) and writes every output to a new folder: the
instrument table first, then the parsed feed rows, the batch verdicts and
the quarantined rows, the price table and the load report. Inputs are never overwritten, so a failed
load leaves the previous tables intact and a rerun starts over cleanly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake import schemas
from candlelake.operators import feed, instruments, merge, quality, recovery, versions
from candlelake.plans.common import newest_landing, table
from candlelake.session import new_run_dir
from candlelake.sources.feed import read_landed_files
from candlelake.sources.tables import (
    ensure_table,
    read_parquet,
    table_path,
    write_new,
)


def _load_ts(spark, base_dir, load_ts):
    if load_ts is not None:
        return load_ts
    return newest_landing(table(spark, base_dir, "deliveries")) or dt.datetime(1970, 1, 1)


def feed_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed feed rows of configured instruments."""
    return feed.feed_scan(table(spark, base_dir, "feed_rows"), table(spark, base_dir, "watchlist"))


def feed_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed values of every landed feed row."""
    return feed.feed_normalize(feed.spread(table(spark, base_dir, "feed_rows")))


def feed_lookback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized rows inside their delivery's lookback window."""
    return feed.feed_lookback(_normalized(spark, base_dir), table(spark, base_dir, "deliveries"))


def _normalized(spark, base_dir):
    return feed.feed_normalize(feed.spread(table(spark, base_dir, "feed_rows")))


def load_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch verdicts; the rows of accepted and of rejected batches are written as ``accepted_rows`` and ``rejected_rows``."""
    target = out_dir or new_run_dir(spark, "load_quarantine")
    _write_accepted(spark, base_dir, target)
    return spark.read.parquet(f"{target}/batches")


def feed_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest accepted feed row of every instrument and date."""
    parsed, batches = _write_parsed(spark, base_dir, new_run_dir(spark, "feed_dedup"))
    return feed.feed_dedup(feed.accepted_rows(feed.flag_rows(parsed, batches)))


def instrument_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged stock and index lists."""
    return instruments.instrument_universe(table(spark, base_dir, "watchlist"))


def instrument_upsert(
    spark: SparkSession, base_dir: str, load_ts: dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """The instrument table after upserting the lists; written to a new folder."""
    load_ts = _load_ts(spark, base_dir, load_ts)
    merged = instruments.instrument_upsert(
        table(spark, base_dir, "instruments"), instrument_universe(spark, base_dir), load_ts
    )
    target = out_dir or new_run_dir(spark, "instrument_upsert")
    path = write_new(merged, table_path(target, "instruments"))
    return read_parquet(spark, path, schemas.INSTRUMENTS)


def price_upsert(
    spark: SparkSession, base_dir: str, load_ts: dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """The price table after upserting the deduplicated feed; written to a new folder."""
    load_ts = _load_ts(spark, base_dir, load_ts)
    target = out_dir or new_run_dir(spark, "price_upsert")
    accepted = _write_accepted(spark, base_dir, target)
    since = accepted.agg(F.min("date")).first()[0]
    merged = merge.price_upsert(table(spark, base_dir, "price_bars"), feed.feed_dedup(accepted), load_ts, since)
    path = write_new(merged, table_path(target, "price_bars"))
    return read_parquet(spark, path, schemas.PRICE_BARS)


def bar_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the load's bars change the stored table."""
    return merge.bar_changes(table(spark, base_dir, "price_bars"), feed_dedup(spark, base_dir))


def bar_versions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every bar's successive values and when each was current; written as ``bar_versions``."""
    target = out_dir or new_run_dir(spark, "bar_versions")
    accepted = _write_accepted(spark, base_dir, target)
    found = versions.bar_versions(table(spark, base_dir, "price_bars"), accepted, table(spark, base_dir, "deliveries"))
    return spark.read.parquet(write_new(found, f"{target}/bar_versions"))


def rescaled_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The loaded price history on the scale of each instrument's newest delivery."""
    accepted = _write_accepted(spark, base_dir, out_dir or new_run_dir(spark, "rescaled_history"))
    return versions.rescaled_history(table(spark, base_dir, "price_bars"), accepted)


def correction_reach(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How old bars are when the vendor corrects them, to judge how far back deliveries must reach."""
    accepted = _write_accepted(spark, base_dir, out_dir or new_run_dir(spark, "correction_reach"))
    return versions.correction_reach(table(spark, base_dir, "price_bars"), accepted)


def withdraw_run(
    spark: SparkSession, base_dir: str, run_date: dt.date | None = None, load_ts: dt.datetime | None = None, out_dir: str | None = None
) -> DataFrame:
    """Take the deliveries of one collector run (default: the newest) back out of the loaded prices.

    Returns the bars that change. The price table without the run is written to a new folder as ``price_bars``.
    """
    deliveries, stored = table(spark, base_dir, "deliveries"), table(spark, base_dir, "price_bars")
    run_date = run_date or deliveries.agg(F.max("run_date")).first()[0]
    target = out_dir or new_run_dir(spark, "withdraw_run")
    accepted = _write_accepted(spark, base_dir, target)
    others = accepted.where(F.col("run_date") != F.lit(run_date))
    since = others.agg(F.min("date")).first()[0]
    kept = merge.price_upsert(stored, feed.feed_dedup(others), _load_ts(spark, base_dir, load_ts), since)
    write_new(kept, table_path(target, "price_bars"))
    return versions.withdrawn_bars(stored, accepted, run_date)


def quarantine_recovery(
    spark: SparkSession, base_dir: str, load_ts: dt.datetime = dt.datetime(2025, 1, 10, 7), out_dir: str | None = None
) -> DataFrame:
    """Load every usable row, also those of rejected batches and of codes that lost their leading zeros.

    Writes all feed rows with their verdicts (``judged_rows``), the ones that stay out with the reason
    (``unusable_rows``) and the new price table (``price_bars``), which also says which bars were recovered.
    """
    target = out_dir or new_run_dir(spark, "quarantine_recovery")
    judged = recovery.judge_rows(_normalized(spark, base_dir), table(spark, base_dir, "deliveries"), table(spark, base_dir, "watchlist"))
    judged = spark.read.parquet(write_new(judged, f"{target}/judged_rows"))
    write_new(judged.where("reason IS NOT NULL"), f"{target}/unusable_rows")
    since = judged.where("reason IS NULL").agg(F.min("date")).first()[0]
    merged = recovery.upsert_recovered(table(spark, base_dir, "price_bars"), recovery.recovered_bars(judged), load_ts, since)
    return spark.read.parquet(write_new(merged, table_path(target, "price_bars")))


def load_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored, failed or empty per configured instrument.

    The report and the number of instruments per type are also written below
    ``out_dir`` (default: a new folder below the session's shared folder) as
    ``load_report`` and ``instruments_per_type``.
    """
    batches = feed.load_quarantine(feed_lookback(spark, base_dir), table(spark, base_dir, "watchlist"))
    report = quality.load_report(instrument_universe(spark, base_dir), batches)
    target = out_dir or new_run_dir(spark, "load_report")
    written = spark.read.parquet(write_new(report, f"{target}/load_report"))
    write_new(quality.instruments_per_type(written), f"{target}/instruments_per_type")
    return written


def _write_parsed(spark: SparkSession, base_dir: str, target: str) -> tuple[DataFrame, DataFrame]:
    """The feed's listed rows and their batches' verdicts. Rows are written first, so the feed is parsed once."""
    listed = feed.listed_rows(feed_lookback(spark, base_dir), table(spark, base_dir, "watchlist"))
    parsed = spark.read.parquet(write_new(listed, f"{target}/parsed_rows"))
    return parsed, spark.read.parquet(write_new(feed.batch_status(parsed), f"{target}/batches"))


def _write_accepted(spark: SparkSession, base_dir: str, target: str) -> DataFrame:
    """Write parsed rows, verdicts and, as two tables, accepted and rejected rows; returns the accepted ones."""
    flagged = feed.flag_rows(*_write_parsed(spark, base_dir, target))
    write_new(feed.rejected_rows(flagged), f"{target}/rejected_rows")
    return spark.read.parquet(write_new(feed.accepted_rows(flagged), f"{target}/accepted_rows"))


def ensure_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create the stored tables under ``base_dir`` when absent; report both."""
    rows = []
    for name, schema in [("instruments", schemas.INSTRUMENTS), ("price_bars", schemas.PRICE_BARS)]:
        existed = ensure_table(spark, table_path(base_dir, name), schema)
        rows.append((name, existed, read_parquet(spark, table_path(base_dir, name), schema).count()))
    return spark.createDataFrame(rows, "table_name string, existed boolean, row_count bigint")


def load_market_data(
    spark: SparkSession,
    base_dir: str,
    load_ts: dt.datetime | None = None,
    out_dir: str | None = None,
    stored_dir: str | None = None,
    landed_dir: str | None = None,
) -> DataFrame:
    """Run the daily load and return the new price table.

    Lists and manifest come from ``base_dir``, and so does the feed unless
    ``landed_dir`` names a folder of vendor files, CSV and JSON mixed; the stored tables come from
    ``stored_dir`` (default ``base_dir``), created empty there if absent.
    Everything is written below ``out_dir`` (default: a new folder below the
    session's shared folder): instruments, parsed_rows, batches,
    quarantined_rows, price_bars, load_report and instruments_per_type.
    """
    stored_dir = stored_dir or base_dir
    load_ts = _load_ts(spark, base_dir, load_ts)
    target = out_dir or new_run_dir(spark, "load_market_data")
    for name in ("instruments", "price_bars"):
        ensure_table(spark, table_path(stored_dir, name), schemas.TABLES[name])
    stored_instruments = read_parquet(spark, table_path(stored_dir, "instruments"), schemas.INSTRUMENTS)
    stored_bars = read_parquet(spark, table_path(stored_dir, "price_bars"), schemas.PRICE_BARS)
    watchlist = table(spark, base_dir, "watchlist")

    # 1. Instruments first, so every bar written later has its instrument row.
    universe = instruments.instrument_universe(watchlist)
    write_new(instruments.instrument_upsert(stored_instruments, universe, load_ts), table_path(target, "instruments"))

    # 2. Validate the feed: parse it once into <out>/parsed_rows, judge each
    #    (delivery, code) batch into <out>/batches and keep the rows of
    #    rejected batches in <out>/quarantined_rows.
    landed = table(spark, base_dir, "feed_rows") if landed_dir is None else read_landed_files(spark, landed_dir)
    in_lookback = feed.feed_lookback(feed.feed_normalize(feed.spread(landed)), table(spark, base_dir, "deliveries"))
    listed = feed.listed_rows(in_lookback, watchlist)
    parsed = spark.read.parquet(write_new(listed, f"{target}/parsed_rows"))
    batches_path = write_new(feed.batch_status(parsed), f"{target}/batches")
    flagged = feed.flag_rows(parsed, spark.read.parquet(batches_path))
    write_new(feed.rejected_rows(flagged), f"{target}/quarantined_rows")

    # 3. Newest row per bar, merged into the stored prices. Stored bars older
    #    than the oldest accepted row cannot change and skip the join.
    accepted = flagged.filter(~F.col("rejected"))
    incoming = feed.feed_dedup(accepted)
    since = accepted.agg(F.min("date")).first()[0]
    merged = merge.price_upsert(stored_bars, incoming, load_ts, since)
    prices_path = write_new(merged, table_path(target, "price_bars"))

    # 4. The report of what happened per instrument and per type.
    report = quality.load_report(universe, spark.read.parquet(batches_path))
    report_path = write_new(report, f"{target}/load_report")
    write_new(quality.instruments_per_type(spark.read.parquet(report_path)), f"{target}/instruments_per_type")
    return read_parquet(spark, prices_path, schemas.PRICE_BARS)


# Reference SQL for DuckDB: both stored tables exist in the folder of the views.
ENSURE_TABLES_SQL = """
SELECT 'instruments' AS table_name, true AS existed, count(*) AS row_count FROM instruments
UNION ALL SELECT 'price_bars', true, count(*) FROM price_bars
"""
