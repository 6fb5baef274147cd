"""Load usable feed rows that a bad neighbour or a code without its leading zeros kept out of the stored prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.functions.text import without_leading_zeros
from candlelake.operators import feed, merge
from candlelake.schemas import MEASURES, PRICE_BARS


def judge_rows(normalized: DataFrame, deliveries: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Every feed row with the listed code it stands for (``stock_code``) and why it cannot be used (``reason``, else NULL).

    A code in no list stands for the listed code that equals it but for leading zeros, if there is exactly one.
    """
    listed = feed.listed_codes(watchlist)
    alike = listed.groupBy(without_leading_zeros(F.col("code")).alias("_short"))
    alike = alike.agg(F.min("code").alias("_alike"), F.count(F.lit(1)).alias("_n"))
    windows = deliveries.select("delivery_id", "run_date", "lookback_days")
    t = normalized.join(windows, "delivery_id", "left").join(listed.withColumn("_listed", F.lit(True)), "code", "left")
    t = t.withColumn("_short", without_leading_zeros(F.col("code"))).join(alike, "_short", "left")
    reason = (
        F.when(F.col("run_date").isNull(), "unknown delivery")
        .when(~feed.in_lookback(), "outside lookback")
        .when(F.col("date").isNull(), "bad date")
        .when(F.col("bad"), "bad value")
        .when(F.col("_listed").isNull() & F.col("_n").isNull(), "unlisted code")
        .when(F.col("_listed").isNull() & (F.col("_n") > 1), "several listed codes")
    )
    stock_code = F.when(F.col("_listed"), F.col("code")).when(F.col("_n") == 1, F.col("_alike"))
    return t.select(*normalized.columns, stock_code.alias("stock_code"), reason.alias("reason"))


def recovered_bars(judged: DataFrame) -> DataFrame:
    """The newest usable row of every bar. ``recovered``: the daily load rejects its batch or does not know its code."""
    spoilt = judged.where("stock_code = code AND reason IN ('bad date', 'bad value')")
    spoilt = spoilt.select("delivery_id", "code").distinct().withColumn("_spoilt", F.lit(True))
    usable = judged.where("reason IS NULL").join(spoilt, ["delivery_id", "code"], "left")
    usable = usable.withColumn("recovered", F.coalesce("_spoilt", F.col("stock_code") != F.col("code")))
    return usable.groupBy("stock_code", "date").agg(*[F.max_by(name, "seq").alias(name) for name in [*MEASURES, "recovered"]])


def upsert_recovered(stored: DataFrame, incoming: DataFrame, load_ts: dt.datetime, since: dt.date | None) -> DataFrame:
    """The stored table after upserting ``incoming``, whose least date is ``since``; ``recovered`` is false for untouched bars."""
    untouched = F.lit(False) if since is None else F.coalesce(F.col("date") < F.lit(since), F.lit(False))
    merged = merge.merge_bars(stored.where(~untouched), incoming, load_ts, carried=["recovered"])
    older = stored.where(untouched).select(*PRICE_BARS.names, F.lit(False).alias("recovered"))
    return older.unionByName(merged.withColumn("recovered", F.coalesce("recovered", F.lit(False))))


# Reference SQL for DuckDB; new bars get the time at the end.
QUARANTINE_RECOVERY_SQL = f"""
WITH listed AS (SELECT DISTINCT code FROM watchlist),
alike AS (SELECT ltrim(code, '0') AS short, min(code) AS code FROM listed GROUP BY 1 HAVING count(*) = 1),
rows AS (
  SELECT f.*, CASE WHEN f.code IN (SELECT code FROM listed) THEN f.code ELSE a.code END AS stock_code,
         f.code IN (SELECT code FROM listed) AND bool_or(f.bad) OVER (PARTITION BY f.delivery_id, f.code) AS rejected
  FROM ({feed.FEED_LOOKBACK_SQL}) f LEFT JOIN alike a ON ltrim(f.code, '0') = a.short
),
newest AS (
  SELECT *, rejected OR stock_code <> code AS recovered FROM rows WHERE NOT bad AND stock_code IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stock_code, date ORDER BY seq DESC) = 1
)
SELECT coalesce(n.stock_code, s.stock_code) AS stock_code, coalesce(n.date, s.date) AS date,
       {', '.join(f'CASE WHEN n.seq IS NOT NULL THEN n.{m} ELSE s.{m} END AS {m}' for m in MEASURES)},
       CASE WHEN s.stock_code IS NOT NULL THEN s.created_at ELSE TIMESTAMP '2025-01-10 07:00:00' END AS created_at,
       coalesce(n.recovered, false) AS recovered
FROM price_bars s FULL JOIN newest n ON n.stock_code = s.stock_code AND n.date = s.date
"""
