"""Published forms of the board and the histories: ISO dates, doubles, JSON.

Published numbers show 0 as missing, so an unchanged price shows no change;
the operators upstream keep zeros, so averages still count them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlelake.functions.changes import zero_as_null
from candlelake.functions.text import strip_first

JSON_OPTIONS = {"ignoreNullFields": "false"}
"""Missing values are written as ``null`` rather than left out."""


def iso_date(c):
    """Dates as ``YYYY-MM-DD`` text."""
    return F.date_format(c, "yyyy-MM-dd")


def published_number(c):
    """A decimal as DOUBLE with 0 shown as NULL."""
    return zero_as_null(c).cast("double")


def board_export(board: DataFrame) -> DataFrame:
    """Quote board rows in published form."""
    return board.select(
        "code",
        "name",
        "type",
        iso_date(F.col("latest_date")).alias("latest_date"),
        published_number(F.col("latest_close")).alias("latest_close"),
        zero_as_null(F.col("latest_volume")).cast("bigint").alias("latest_volume"),
        published_number(F.col("prev_close")).alias("prev_close"),
        published_number(F.col("change_amount")).alias("change_amount"),
        published_number(F.col("change_percent")).alias("change_percent"),
        "board_rank",
    )


def board_document(exported: DataFrame) -> DataFrame:
    """Lines of the JSON document ``{stocks: [rows by board_rank], count}``.

    One line per board row, plus an opening and a closing line, in column
    ``value`` and ordered by ``line``. Written with :func:`write_document`,
    the part files concatenated in name order are the document; no task or
    group ever holds the whole board.
    """
    count = exported.agg(F.count(F.lit(1))).first()[0]
    row = F.to_json(F.struct(*[F.col(c) for c in exported.columns]), JSON_OPTIONS)
    sep = F.when(F.col("board_rank") < F.lit(count), F.lit(",")).otherwise(F.lit(""))
    body = exported.select(F.col("board_rank").cast("bigint").alias("line"), F.concat(row, sep).alias("value"))
    spark = exported.sparkSession
    ends = spark.createDataFrame([(0, '{"stocks":['), (count + 1, f'],"count":{count}}}')], "line bigint, value string")
    return body.unionByName(ends)


def write_document(lines: DataFrame, path: str) -> str:
    """Write document lines in order; the part files in name order form the document."""
    lines.orderBy("line").select("value").write.mode("errorifexists").text(path)
    return path


def board_summary(exported: DataFrame) -> DataFrame:
    """Newest bar date over the board, or 'No data', and the number of instruments."""
    return exported.agg(
        F.coalesce(F.max("latest_date"), F.lit("No data")).alias("last_updated"),
        F.count(F.lit(1)).alias("instrument_count"),
    )


def history_export(instruments: DataFrame, history: DataFrame, chosen: DataFrame) -> DataFrame:
    """One nested document row per chosen instrument, bars oldest first.

    ``history`` is a price history with moving averages; ``chosen`` holds the
    codes asked for. An instrument without bars gets count 0 and ``[]``.
    A document holds at most one trailing range (730 days) of one instrument.
    """
    sma_cols = [c for c in history.columns if c.startswith("sma_")]
    bar = F.struct(
        iso_date(F.col("date")).alias("date"),
        *[published_number(F.col(c)).alias(c) for c in ["open", "high", "low", "close"]],
        zero_as_null(F.col("volume")).cast("bigint").alias("volume"),
        *[published_number(F.col(c)).alias(c) for c in sma_cols],
    )
    docs = history.groupBy("stock_code").agg(
        F.array_sort(F.collect_list(bar)).alias("data"),
        F.count(F.lit(1)).cast("int").alias("bar_count"),
    )
    ident = instruments.join(chosen.select("code"), "code", "left_semi").select("code", "name", "type")
    out = ident.join(docs, ident["code"] == docs["stock_code"], "left")
    return out.select(
        "code",
        "name",
        "type",
        F.coalesce("bar_count", F.lit(0)).alias("bar_count"),
        F.coalesce("data", F.array().cast(docs.schema["data"].dataType)).alias("data"),
    )


def history_documents(exported: DataFrame) -> DataFrame:
    """JSON text ``{stock: {code, name, type}, count, data}`` per instrument."""
    doc = F.struct(
        F.struct("code", "name", "type").alias("stock"),
        F.col("bar_count").alias("count"),
        F.col("data"),
    )
    return exported.select(F.to_json(doc, JSON_OPTIONS).alias("value"))


def chart_series(exported: DataFrame) -> DataFrame:
    """Parallel arrays per instrument for a candlestick chart with averages.

    An average series with no value at all is NULL, so a chart leaves it out.
    """
    data = F.col("data")
    sma_fields = [f.name for f in exported.schema["data"].dataType.elementType.fields if f.name.startswith("sma_")]

    def field(name):
        return F.transform(data, lambda x: x[name])

    def series_or_null(name):
        arr = field(name)
        return F.when(F.exists(arr, lambda v: v.isNotNull()), arr)

    title = F.concat(F.coalesce(F.col("name"), F.col("code")), F.lit(" ("), strip_first(F.col("code"), ".KS"), F.lit(")"))
    return exported.select(
        "code",
        title.alias("title"),
        field("date").alias("dates"),
        field("open").alias("opens"),
        field("high").alias("highs"),
        field("low").alias("lows"),
        field("close").alias("closes"),
        *[series_or_null(n).alias(n) for n in sma_fields],
    )


def _reference_sql():
    from candlelake.operators.history import PRICE_HISTORY_SQL
    from candlelake.operators.quotes import QUOTE_BOARD_SQL

    def pub(c: str) -> str:
        return f"CAST(nullif({c}, 0) AS DOUBLE)"

    export = f"""
SELECT code, name, type, strftime(latest_date, '%Y-%m-%d') AS latest_date, {pub('latest_close')} AS latest_close,
       nullif(latest_volume, 0) AS latest_volume, {pub('prev_close')} AS prev_close,
       {pub('change_amount')} AS change_amount, {pub('change_percent')} AS change_percent, board_rank
FROM ({QUOTE_BOARD_SQL})
"""
    summary = f"""
SELECT coalesce(max(latest_date), 'No data') AS last_updated, count(*) AS instrument_count FROM ({export})
"""
    bar = (
        "{'date': strftime(h.date, '%Y-%m-%d'), "
        + ", ".join(f"'{c}': {pub('h.' + c)}" for c in ["open", "high", "low", "close"])
        + ", 'volume': nullif(h.volume, 0), "
        + ", ".join(f"'{c}': {pub('h.' + c)}" for c in ["sma_5", "sma_20", "sma_60"])
        + "}"
    )
    history_doc = f"""
SELECT i.code, i.name, i.type, CAST(count(h.date) AS INTEGER) AS bar_count,
       coalesce(list({bar} ORDER BY h.date) FILTER (WHERE h.date IS NOT NULL), []) AS data
FROM instruments i LEFT JOIN ({PRICE_HISTORY_SQL}) h ON h.stock_code = i.code
GROUP BY i.code, i.name, i.type
"""

    def arr(f: str) -> str:
        return f"list_transform(data, lambda x: x.{f})"

    def series(f: str) -> str:
        return f"CASE WHEN list_count({arr(f)}) > 0 THEN {arr(f)} END AS {f}"

    chart = f"""
SELECT code, coalesce(name, code) || ' (' || regexp_replace(code, '^(.*?)\\.KS', '\\1') || ')' AS title,
       {arr('date')} AS dates, {arr('open')} AS opens, {arr('high')} AS highs, {arr('low')} AS lows,
       {arr('close')} AS closes, {series('sma_5')}, {series('sma_20')}, {series('sma_60')}
FROM ({history_doc})
"""
    return export, summary, history_doc, chart


# Reference SQL for DuckDB over the stored tables (default parameters).
BOARD_EXPORT_SQL, BOARD_SUMMARY_SQL, HISTORY_EXPORT_SQL, CHART_SERIES_SQL = _reference_sql()
