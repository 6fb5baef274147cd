"""Data-quality checks of the lists, stored tables and landed feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.operators.feed import listed_codes
from candlelake.schemas import MEASURES

# Stored-schema rules: key columns, required columns and maximum text lengths.
TABLE_RULES = {
    "watchlist": {"key": ["list_name", "code"], "not_null": ["code", "name"], "max_len": {"code": 20, "name": 100}},
    "instruments": {
        "key": ["code"],
        "not_null": ["code", "name", "type"],
        "max_len": {"code": 20, "type": 20, "name": 100},
    },
    "price_bars": {"key": ["stock_code", "date"], "not_null": ["stock_code", "date"], "max_len": {"stock_code": 20}},
}


def _row_key(key: list[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])


def table_violations(df: DataFrame, table_name: str) -> DataFrame:
    """Violations of one table: not-null, duplicate key and length rules."""
    rules = TABLE_RULES[table_name]
    key = rules["key"]
    parts = []
    for c in rules["not_null"]:
        parts.append(df.filter(F.col(c).isNull()).select(_row_key(key).alias("row_key"), F.lit("not_null").alias("rule"), F.lit(c).alias("column_name")))
    for c, n in rules["max_len"].items():
        parts.append(df.filter(F.length(c) > n).select(_row_key(key).alias("row_key"), F.lit("too_long").alias("rule"), F.lit(c).alias("column_name")))
    dups = df.groupBy(*key).count().filter(F.col("count") > 1)
    parts.append(dups.select(_row_key(key).alias("row_key"), F.lit("duplicate_key").alias("rule"), F.lit(",".join(key)).alias("column_name")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(F.lit(table_name).alias("table_name"), "row_key", "rule", "column_name")


def constraint_violations(watchlist: DataFrame, instruments: DataFrame, bars: DataFrame) -> DataFrame:
    """Every distinct violation of the stored schema's rules across the three tables."""
    parts = [
        table_violations(watchlist, "watchlist"),
        table_violations(instruments, "instruments"),
        table_violations(bars, "price_bars"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def orphan_prices(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Stored bars whose code has no instrument row."""
    return bars.join(instruments.select(F.col("code").alias("stock_code")), "stock_code", "left_anti")


def ohlc_consistency(bars: DataFrame) -> DataFrame:
    """Bars whose prices contradict each other or are negative, one row per rule.

    A rule with a NULL among its values is not evaluated; a halted bar (open,
    high and low all 0) is exempt from the range rules.
    """
    o, h, l, c, v = (F.col(x) for x in ["open", "high", "low", "close", "volume"])
    halted = (o == 0) & (h == 0) & (l == 0)
    active = ~F.coalesce(halted, F.lit(False))
    rules = {
        "high_below_low": active & (h < l),
        "open_outside": active & o.isNotNull() & h.isNotNull() & l.isNotNull() & ((o < l) | (o > h)),
        "close_outside": active & c.isNotNull() & h.isNotNull() & l.isNotNull() & ((c < l) | (c > h)),
        "negative": (o < 0) | (h < 0) | (l < 0) | (c < 0) | (v < 0),
    }
    fired = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()])
    return bars.select("stock_code", "date", F.explode(F.array_compact(fired)).alias("rule"))


def late_deliveries(deliveries: DataFrame) -> DataFrame:
    """Files that landed after files of later collector runs, and how many of those.

    A late file is matched with the later runs whose first file landed before
    it (one row per run), not with their files. Those are counted once per
    run by a running count in landing order.
    """
    d = deliveries.select("delivery_id", "run_date", "landed_at")
    runs = d.groupBy(F.col("run_date").alias("run")).agg(F.min("landed_at").alias("first_landed"))
    overtaken = (F.col("run") > F.col("run_date")) & (F.col("first_landed") < F.col("landed_at"))
    late = d.join(runs, overtaken).select("run", "landed_at", "delivery_id", F.lit(0).alias("landed"))
    files = d.select(F.col("run_date").alias("run"), "landed_at", "delivery_id", F.lit(1).alias("landed"))
    # Late files sort before files landed at the same moment, which did not overtake them.
    order = Window.partitionBy("run").orderBy("landed_at", "landed").rowsBetween(Window.unboundedPreceding, 0)
    events = files.where("landed_at IS NOT NULL").unionByName(late).withColumn("before", F.sum("landed").over(order))
    counts = events.where("landed = 0").groupBy("delivery_id").agg(F.sum("before").alias("overtaken_by"))
    return d.join(counts, "delivery_id").select("delivery_id", "run_date", "landed_at", "overtaken_by")


def delivery_stats(deliveries: DataFrame, normalized: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Profile of every landed file: rows, codes, listed codes, bad rows, dates.

    Rows are first combined per (file, code), then per file, so distinct code
    counts need no second pass over the rows.
    """
    listed = listed_codes(watchlist).withColumn("listed", F.lit(True))
    per_code = normalized.groupBy("delivery_id", "code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("bad").alias("bad"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    per_code = per_code.join(listed, "code", "left")
    per_file = per_code.groupBy("delivery_id").agg(
        F.sum("rows").alias("row_count"),
        F.count(F.lit(1)).alias("code_count"),
        F.count_if(F.col("listed").isNotNull()).alias("listed_codes"),
        F.sum("bad").alias("bad_rows"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    out = deliveries.select("delivery_id", "run_date", "landed_at").join(per_file, "delivery_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "delivery_id",
        "run_date",
        "landed_at",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ["row_count", "code_count", "listed_codes", "bad_rows"]],
        "first_date",
        "last_date",
    )


def feed_key_conflicts(normalized: DataFrame) -> DataFrame:
    """Instrument-days delivered in two or more distinct rows, with version counts.

    Rows sharing a ``seq`` are copies, so rows are first reduced to one per
    (code, date, seq) with map-side combine before the distinct counts.
    """
    t = normalized.filter(F.col("date").isNotNull())
    # Exact text of the five measures, NULL marked, so NULL equals NULL.
    version = F.concat_ws("|", *[F.coalesce(F.col(m).cast("string"), F.lit("null")) for m in MEASURES])
    per_seq = t.groupBy("code", "date", "seq").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("delivery_id").alias("delivery_id"),
        F.min(version).alias("version"),
    )
    agg = per_seq.groupBy("code", "date").agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("seq_count"),
        F.count_distinct("delivery_id").alias("delivery_count"),
        F.count_distinct("version").alias("versions"),
    )
    return agg.filter(F.col("seq_count") >= 2).select(
        "code", "date", F.col("row_count").cast("bigint"), "seq_count", "delivery_count", "versions"
    )


def approx_daily_code_count(normalized: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct codes delivered per bar date (HyperLogLog++)."""
    t = normalized.filter(F.col("date").isNotNull())
    est = F.approx_count_distinct("code", rsd)
    return t.groupBy("date").agg(F.greatest(est, F.lit(1)).cast("bigint").alias("approx_codes"))


def load_report(universe: DataFrame, batches: DataFrame) -> DataFrame:
    """Per configured instrument: stored, failed or empty, with batch and row counts."""
    per_code = batches.groupBy("code").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("status") == "rejected").alias("rejected_batches"),
        F.sum(F.when(F.col("status") == "accepted", F.col("row_count")).otherwise(0)).alias("rows_processed"),
    )
    t = universe.select("code", "type").join(per_code, "code", "left")
    batches_n = F.coalesce("batches", F.lit(0)).cast("bigint")
    rejected_n = F.coalesce("rejected_batches", F.lit(0)).cast("bigint")
    status = F.when(batches_n == 0, "empty").when(batches_n > rejected_n, "stored").otherwise("failed")
    return t.select(
        "code",
        "type",
        status.alias("status"),
        batches_n.alias("batches"),
        rejected_n.alias("rejected_batches"),
        F.coalesce("rows_processed", F.lit(0)).cast("bigint").alias("rows_processed"),
    )


def instruments_per_type(report: DataFrame) -> DataFrame:
    """Number of configured instruments per type."""
    return report.groupBy("type").agg(F.count(F.lit(1)).alias("instruments"))


def _violations_sql(table: str) -> str:
    rules = TABLE_RULES[table]
    key = rules["key"]
    row_key = "concat_ws('|', " + ", ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in key) + ")"
    parts = [f"SELECT {row_key} AS row_key, 'not_null' AS rule, '{c}' AS column_name FROM {table} WHERE {c} IS NULL"
             for c in rules["not_null"]]
    parts += [f"SELECT {row_key}, 'too_long', '{c}' FROM {table} WHERE length({c}) > {n}"
              for c, n in rules["max_len"].items()]
    parts.append(
        f"SELECT {row_key}, 'duplicate_key', '{','.join(key)}' FROM {table} GROUP BY {', '.join(key)} HAVING count(*) > 1"
    )
    return f"SELECT '{table}' AS table_name, * FROM ({' UNION ALL '.join(parts)})"


def _reference_sql():
    from candlelake.operators.feed import FEED_NORMALIZE_SQL

    stats = f"""
WITH n AS ({FEED_NORMALIZE_SQL}),
a AS (
  SELECT delivery_id, count(*) AS row_count, count(DISTINCT code) AS code_count,
         count(DISTINCT code) FILTER (WHERE code IN (SELECT code FROM watchlist)) AS listed_codes,
         count(*) FILTER (WHERE bad) AS bad_rows, min(date) AS first_date, max(date) AS last_date
  FROM n GROUP BY delivery_id
)
SELECT d.delivery_id, d.run_date, d.landed_at, coalesce(a.row_count, 0) AS row_count,
       coalesce(a.code_count, 0) AS code_count, coalesce(a.listed_codes, 0) AS listed_codes,
       coalesce(a.bad_rows, 0) AS bad_rows, a.first_date, a.last_date
FROM deliveries d LEFT JOIN a USING (delivery_id)
"""
    conflicts = f"""
SELECT code, date, count(*) AS row_count, count(DISTINCT seq) AS seq_count,
       count(DISTINCT delivery_id) AS delivery_count,
       count(DISTINCT (open, high, low, close, volume)) AS versions
FROM ({FEED_NORMALIZE_SQL}) WHERE date IS NOT NULL
GROUP BY code, date HAVING count(DISTINCT seq) >= 2
"""
    return stats, conflicts


# Reference SQL for DuckDB over the lists, stored tables, manifest and feed.
CONSTRAINT_VIOLATIONS_SQL = "SELECT DISTINCT * FROM (" + " UNION ALL ".join(
    _violations_sql(t) for t in ["watchlist", "instruments", "price_bars"]
) + ")"

ORPHAN_PRICES_SQL = "SELECT * FROM price_bars WHERE stock_code NOT IN (SELECT code FROM instruments)"

OHLC_CONSISTENCY_SQL = """
WITH b AS (SELECT *, coalesce(open = 0 AND high = 0 AND low = 0, false) AS halted FROM price_bars)
SELECT stock_code, date, 'high_below_low' AS rule FROM b WHERE NOT halted AND high < low
UNION ALL SELECT stock_code, date, 'open_outside' FROM b WHERE NOT halted AND (open < low OR open > high)
  AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
UNION ALL SELECT stock_code, date, 'close_outside' FROM b WHERE NOT halted AND (close < low OR close > high)
  AND close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
UNION ALL SELECT stock_code, date, 'negative' FROM b
  WHERE coalesce(open < 0 OR high < 0 OR low < 0 OR close < 0 OR volume < 0, false)
"""

LATE_DELIVERIES_SQL = """
SELECT d.delivery_id, d.run_date, d.landed_at, count(*) AS overtaken_by
FROM deliveries d JOIN deliveries e ON e.run_date > d.run_date AND e.landed_at < d.landed_at
GROUP BY d.delivery_id, d.run_date, d.landed_at
"""

DELIVERY_STATS_SQL, FEED_KEY_CONFLICTS_SQL = _reference_sql()
