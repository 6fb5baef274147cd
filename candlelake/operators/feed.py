"""From landed vendor rows to one accepted bar per instrument and date.

scan -> normalize -> lookback -> quarantine -> dedup. A batch is the rows of
one delivery for one listed code; one bad row rejects its whole batch, and
only its batch. The newest row by ``seq`` wins among accepted rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.functions import parsing
from candlelake.schemas import MEASURES

PRICE_FIELDS = [("Open", "open"), ("High", "high"), ("Low", "low"), ("Close", "close")]


def listed_codes(watchlist: DataFrame) -> DataFrame:
    """Distinct configured codes, as ``code``."""
    return watchlist.select("code").distinct()


def feed_scan(feed_rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Feed rows fetched for a configured code, codes compared exactly; copies kept."""
    return feed_rows.join(listed_codes(watchlist), "code", "left_semi").select(*feed_rows.columns)


def spread(feed_rows: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer splits than that.

    Parsing is the costly step and runs where the rows are; a feed landed as
    a few large files would otherwise parse in a few tasks. Round-robin keeps
    every task the same size whatever the keys.
    """
    cores = feed_rows.sparkSession.sparkContext.defaultParallelism
    if feed_rows.rdd.getNumPartitions() < cores:
        return feed_rows.repartition(cores)
    return feed_rows


def feed_normalize(feed_rows: DataFrame) -> DataFrame:
    """Typed bar values from vendor text, with ``bad`` marking invalid rows.

    Missing values (empty or NaN) become NULL and are not errors; invalid
    ones (not a finite number, too large, a bad date) also become NULL and
    make the row bad.
    """
    t = feed_rows.select(
        "delivery_id",
        "code",
        "seq",
        *[parsing.clean(F.col(src)).alias(f"t_{dst}") for src, dst in [*PRICE_FIELDS, ("Volume", "volume"), ("Date", "date")]],
    )
    t = parsing.with_volume(t, "t_volume", "volume", "bad_volume")
    t = t.withColumn("date", parsing.parse_date(F.col("t_date")))
    t = parsing.with_prices(t, [(f"t_{dst}", dst, f"bad_{dst}") for _, dst in PRICE_FIELDS])
    bad = F.col("date").isNull()
    for m in MEASURES:
        bad = bad | F.col(f"bad_{m}")
    return t.select("delivery_id", "code", "seq", "date", *MEASURES, bad.alias("bad"))


def in_lookback() -> F.Column:
    """Whether a row's date lies in its delivery's lookback window or is unreadable."""
    window_start = F.date_sub(F.col("run_date"), F.col("lookback_days"))
    return F.col("date").isNull() | F.col("date").between(window_start, F.col("run_date"))


def feed_lookback(normalized: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Rows inside their delivery's lookback window, or with an unreadable date.

    Rows of unknown deliveries are dropped. The manifest has one row per file.
    """
    d = deliveries.select("delivery_id", "run_date", "lookback_days")
    t = normalized.join(d, "delivery_id")
    return t.filter(in_lookback()).select(*normalized.columns, "run_date")


def listed_rows(lookback_rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows whose code is configured, compared exactly."""
    return lookback_rows.join(watchlist.select("code"), "code", "left_semi")


def batch_status(rows: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """One row per (delivery, code) batch: accepted or rejected, its rows and bad rows.

    ``apart`` names more columns that keep rows apart, such as the day of their load.

    An aggregation, so Spark combines map-side: a batch as large as a third
    of the feed still reaches the final step as one partial row per task.
    """
    return rows.groupBy("delivery_id", "code", *apart).agg(
        F.when(F.count_if("bad") > 0, "rejected").otherwise("accepted").alias("status"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_if("bad").alias("bad_rows"),
    )


def flag_rows(rows: DataFrame, batches: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """Rows with ``rejected``: their batch holds a bad row.

    The verdicts have one row per batch, far fewer than rows, so Spark can
    broadcast them after checking their size.
    """
    verdict = batches.select("delivery_id", "code", *apart, (F.col("status") == "rejected").alias("rejected"))
    return rows.join(verdict, ["delivery_id", "code", *apart])


def flag_batches(lookback_rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Rows of configured codes, flagged with their batch verdict."""
    rows = listed_rows(lookback_rows, watchlist)
    return flag_rows(rows, batch_status(rows))


def load_quarantine(lookback_rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Batch verdicts of the feed rows inside their lookback."""
    return batch_status(listed_rows(lookback_rows, watchlist))


def accepted_rows(flagged: DataFrame) -> DataFrame:
    """Rows of accepted batches."""
    return flagged.filter(~F.col("rejected"))


def rejected_rows(flagged: DataFrame) -> DataFrame:
    """Rows of rejected batches, kept for inspection."""
    return flagged.filter(F.col("rejected"))


def feed_dedup(accepted: DataFrame, apart: Sequence[str] = ()) -> DataFrame:
    """One row per (code, date): the measures of the row with the highest ``seq``.

    Whole-row copies share a ``seq`` and are identical, so any of them serves.
    Aggregating (rather than ranking) lets Spark combine map-side.
    """
    return accepted.groupBy(F.col("code").alias("stock_code"), "date", *apart).agg(
        *[F.max_by(m, "seq").alias(m) for m in MEASURES],
        F.max("seq").alias("seq"),
    )


def _price_sql(col: str) -> str:
    """DuckDB: cents of the exact binary value of the parsed double, ties to even."""
    t = f"trim({col})"
    x = f"CASE WHEN regexp_full_match({t}, '{_NUMBER_RE}') THEN TRY_CAST({t} AS DOUBLE) END"
    d = f"(CAST(CASE WHEN abs({x}) < 1e15 THEN {x} END AS DECIMAL(38,20)) * 100)"
    fl = f"floor({d})"
    cents = (
        f"(CASE WHEN {d} - {fl} > 0.5 THEN {fl} + 1 WHEN {d} - {fl} < 0.5 THEN {fl} "
        f"WHEN {fl} % 2 = 0 THEN {fl} ELSE {fl} + 1 END)"
    )
    return f"CASE WHEN abs({cents}) < 1e12 THEN CAST(CAST({cents} AS DECIMAL(38,0)) / 100 AS DECIMAL(12,2)) END"


def _missing_sql(col: str) -> str:
    return f"({col} IS NULL OR trim({col}) = '' OR lower(trim({col})) = 'nan')"


_NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"


def _normalize_sql() -> str:
    cols, bad = [], []
    for src, dst in PRICE_FIELDS:
        cols.append(f"CASE WHEN NOT {_missing_sql(src)} THEN {_price_sql(src)} END AS {dst}")
        bad.append(f"(NOT {_missing_sql(src)} AND {_price_sql(src)} IS NULL)")
    vx = f"CASE WHEN regexp_full_match(trim(Volume), '{_NUMBER_RE}') THEN TRY_CAST(trim(Volume) AS DECIMAL(38,18)) END"
    plain = "regexp_full_match(trim(Volume), '[+-]?[0-9]+([.][0-9]*)?')"
    vol = f"(CASE WHEN {plain} THEN TRY_CAST(split_part(trim(Volume), '.', 1) AS BIGINT) ELSE TRY_CAST(trunc({vx}) AS BIGINT) END)"
    cols.append(f"CASE WHEN NOT {_missing_sql('Volume')} THEN {vol} END AS volume")
    bad.append(f"(NOT {_missing_sql('Volume')} AND ({vol}) IS NULL)")
    date = f"CASE WHEN regexp_full_match(trim(Date), '{_DATE_RE}') THEN TRY_CAST(substr(trim(Date), 1, 10) AS DATE) END"
    return (
        f"SELECT delivery_id, code, seq, {date} AS date, {', '.join(cols)}, "
        f"(({date}) IS NULL OR {' OR '.join(bad)}) AS bad FROM feed_rows"
    )


# Reference SQL for DuckDB over the landed feed and lists.
FEED_NORMALIZE_SQL = _normalize_sql()

FEED_SCAN_SQL = "SELECT * FROM feed_rows WHERE code IN (SELECT code FROM watchlist)"

FEED_LOOKBACK_SQL = f"""
SELECT n.*, d.run_date FROM ({FEED_NORMALIZE_SQL}) n JOIN deliveries d USING (delivery_id)
WHERE n.date IS NULL OR n.date BETWEEN d.run_date - d.lookback_days * INTERVAL 1 DAY AND d.run_date
"""

FLAGGED_SQL = f"""
SELECT *, bool_or(bad) OVER (PARTITION BY delivery_id, code) AS rejected
FROM ({FEED_LOOKBACK_SQL}) WHERE code IN (SELECT code FROM watchlist)
"""

LOAD_QUARANTINE_SQL = f"""
SELECT delivery_id, code, CASE WHEN bool_or(rejected) THEN 'rejected' ELSE 'accepted' END AS status,
       count(*) AS row_count, count(*) FILTER (WHERE bad) AS bad_rows
FROM ({FLAGGED_SQL}) GROUP BY delivery_id, code
"""

FEED_DEDUP_SQL = f"""
SELECT code AS stock_code, date, open, high, low, close, volume, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY code, date ORDER BY seq DESC) AS rn
  FROM ({FLAGGED_SQL}) WHERE NOT rejected
) WHERE rn = 1
"""

LOAD_REPORT_SQL = f"""
WITH u AS (
  SELECT code, CASE WHEN bool_or(list_name = 'index') THEN 'index' ELSE 'stock' END AS type
  FROM watchlist GROUP BY code
),
b AS ({LOAD_QUARANTINE_SQL}),
c AS (
  SELECT code, count(*) AS batches, count(*) FILTER (WHERE status = 'rejected') AS rejected_batches,
         coalesce(sum(row_count) FILTER (WHERE status = 'accepted'), 0) AS rows_processed
  FROM b GROUP BY code
)
SELECT u.code, u.type,
       CASE WHEN coalesce(c.batches, 0) = 0 THEN 'empty'
            WHEN c.batches > c.rejected_batches THEN 'stored' ELSE 'failed' END AS status,
       coalesce(c.batches, 0) AS batches, coalesce(c.rejected_batches, 0) AS rejected_batches,
       CAST(coalesce(c.rows_processed, 0) AS BIGINT) AS rows_processed
FROM u LEFT JOIN c USING (code)
"""
