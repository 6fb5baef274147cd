"""Views a dashboard reads from the published board: sorts, labels, picks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.positions import with_position
from candlelake.functions.text import collated, grouped_number, plain_decimal, short_code, strip_first

NUMERIC_SORT_KEYS = {
    "price": "latest_close",
    "change": "change_amount",
    "change_percent": "change_percent",
    "volume": "latest_volume",
}
TEXT_SORT_KEYS = {"name": "name", "code": "code", "type": "type", "date": "latest_date"}
"""Sort keys of the board table and the export columns they sort."""


def board_sorted(exported: DataFrame, sort_key: str = "price", direction: str = "desc") -> DataFrame:
    """Positions of board rows sorted by ``sort_key``; ties keep board order.

    Missing numbers sort as 0 and missing text as empty text.
    """
    if direction not in ("asc", "desc"):
        raise ValueError(f"direction must be 'asc' or 'desc', got {direction!r}")
    if sort_key in NUMERIC_SORT_KEYS:
        key = F.coalesce(F.col(NUMERIC_SORT_KEYS[sort_key]).cast("double"), F.lit(0.0))
    elif sort_key in TEXT_SORT_KEYS:
        key = collated(F.coalesce(F.col(TEXT_SORT_KEYS[sort_key]), F.lit("")))
    else:
        raise ValueError(f"unknown sort key {sort_key!r}")
    key = key.asc() if direction == "asc" else key.desc()
    return with_position(exported, [key, F.col("board_rank").asc()], "sort_pos").select("code", "sort_pos")


def direction_of(pct):
    """positive, negative or neutral by the sign of the percentage; NULL is neutral."""
    return F.when(pct > 0, "positive").when(pct < 0, "negative").otherwise("neutral")


def board_report(exported: DataFrame) -> DataFrame:
    """Display text of every board row."""
    direction = direction_of(F.col("change_percent"))
    plus = F.when(direction == "positive", F.lit("+")).otherwise(F.lit(""))
    amount = F.col("change_amount")
    pct = F.col("change_percent")
    return exported.select(
        "code",
        short_code(F.col("code")).alias("display_code"),
        F.when(F.col("type") == "index", "index").otherwise("stock").alias("badge"),
        direction.alias("direction"),
        grouped_number(F.col("latest_close")).alias("price_text"),
        F.when(amount.isNull(), "-").otherwise(F.concat(plus, grouped_number(amount))).alias("change_text"),
        F.when(pct.isNull(), "-").otherwise(F.concat(plus, plain_decimal(pct), F.lit("%"))).alias("percent_text"),
        grouped_number(F.col("latest_volume")).alias("volume_text"),
        F.coalesce(F.col("latest_date"), F.lit("-")).alias("date_text"),
    )


def instrument_picker(exported: DataFrame) -> DataFrame:
    """Chooser entries: stocks, then indices, each in board order."""
    entries = exported.filter(F.col("type").isin("stock", "index"))
    label = F.when(
        F.col("type") == "stock",
        F.concat(F.col("name"), F.lit(" ("), strip_first(F.col("code"), ".KS"), F.lit(")")),
    ).otherwise(F.col("name"))
    entries = entries.select("code", F.col("type").alias("group_name"), label.alias("label"), "board_rank")
    order = [(F.col("group_name") == "index").asc(), F.col("board_rank").asc()]
    return with_position(entries, order, "pick_pos").select("code", "group_name", "label", "pick_pos")


def default_instrument(board: DataFrame) -> DataFrame:
    """The first stock in board order, else the first board row; none if empty."""
    return board.orderBy((F.col("type") != "stock").asc(), F.col("board_rank").asc()).limit(1).select("code")


def top_movers(board: DataFrame, k: int = 10) -> DataFrame:
    """The k biggest gainers and k biggest losers by percentage change."""
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    moved = board.filter(F.col("change_percent").isNotNull()).select("code", "name", "change_percent", "latest_date")

    def side(name: str, pct_order):
        top = moved.orderBy(pct_order, F.col("code").asc()).limit(k)
        rank = F.row_number().over(Window.partitionBy(F.lit(name)).orderBy(pct_order, F.col("code").asc()))
        return top.select(F.lit(name).alias("side"), rank.cast("int").alias("rank"), *moved.columns)

    return side("gainer", F.col("change_percent").desc()).unionByName(side("loser", F.col("change_percent").asc()))


def _reference_sql():
    from candlelake.operators.exports import BOARD_EXPORT_SQL
    from candlelake.operators.quotes import QUOTE_BOARD_SQL

    sorted_sql = f"""
SELECT code, CAST(row_number() OVER (ORDER BY coalesce(latest_close, 0) DESC, board_rank) AS INTEGER) AS sort_pos
FROM ({BOARD_EXPORT_SQL})
"""
    picker = f"""
SELECT code, type AS group_name,
       CASE WHEN type = 'stock' THEN name || ' (' || regexp_replace(code, '^(.*?)\\.KS', '\\1') || ')' ELSE name END
       AS label,
       CAST(row_number() OVER (ORDER BY type = 'index', board_rank) AS INTEGER) AS pick_pos
FROM ({BOARD_EXPORT_SQL}) WHERE type IN ('stock', 'index')
"""
    default = f"""
SELECT code FROM ({QUOTE_BOARD_SQL}) ORDER BY type <> 'stock', board_rank LIMIT 1
"""
    movers = f"""
WITH m AS (SELECT code, name, change_percent, latest_date FROM ({QUOTE_BOARD_SQL}) WHERE change_percent IS NOT NULL),
g AS (SELECT 'gainer' AS side, CAST(row_number() OVER (ORDER BY change_percent DESC, code) AS INTEGER) AS rank, * FROM m),
l AS (SELECT 'loser' AS side, CAST(row_number() OVER (ORDER BY change_percent ASC, code) AS INTEGER) AS rank, * FROM m)
SELECT * FROM g WHERE rank <= 10 UNION ALL SELECT * FROM l WHERE rank <= 10
"""

    def grouped(x: str) -> str:
        s = f"format('{{:,.3f}}', CAST({x} AS DOUBLE))"
        return f"coalesce(regexp_replace(regexp_replace({s}, '0+$', ''), '\\.$', ''), '-')"

    def plain(x: str) -> str:
        s = f"CAST(CAST({x} AS DECIMAL(20,2)) AS VARCHAR)"
        return f"regexp_replace(regexp_replace({s}, '0+$', ''), '\\.$', '')"

    direction = "CASE WHEN change_percent > 0 THEN 'positive' WHEN change_percent < 0 THEN 'negative' ELSE 'neutral' END"
    plus = f"CASE WHEN {direction} = 'positive' THEN '+' ELSE '' END"
    report = f"""
SELECT code,
       regexp_replace(regexp_replace(code, '^(.*?)\\.KS', '\\1'), '^(.*?)\\.KQ', '\\1') AS display_code,
       CASE WHEN type = 'index' THEN 'index' ELSE 'stock' END AS badge,
       {direction} AS direction,
       {grouped('latest_close')} AS price_text,
       CASE WHEN change_amount IS NULL THEN '-' ELSE {plus} || {grouped('change_amount')} END AS change_text,
       CASE WHEN change_percent IS NULL THEN '-' ELSE {plus} || {plain('change_percent')} || '%' END AS percent_text,
       {grouped('latest_volume')} AS volume_text,
       coalesce(latest_date, '-') AS date_text
FROM ({BOARD_EXPORT_SQL})
"""
    return sorted_sql, picker, default, movers, report


# Reference SQL for DuckDB over the stored tables (default parameters).
BOARD_SORTED_SQL, INSTRUMENT_PICKER_SQL, DEFAULT_INSTRUMENT_SQL, TOP_MOVERS_SQL, BOARD_REPORT_SQL = _reference_sql()
