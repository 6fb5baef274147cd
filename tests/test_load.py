"""The daily load: laws, creation times, NULL overwrites, deletes and table creation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from candlelake import schemas
from candlelake.plans import load
from candlelake.sources.tables import table_path
from conftest import rows_of_spark

TS = dt.datetime(2025, 1, 4, 7, 0)


def test_loading_the_same_feed_again_changes_nothing(spark, sf01, tmp_path):
    first = load.load_market_data(spark, sf01, TS, out_dir=str(tmp_path / "one"))
    second = load.load_market_data(spark, sf01, TS, out_dir=str(tmp_path / "two"), stored_dir=str(tmp_path / "one"))
    assert rows_of_spark(first) == rows_of_spark(second)
    inst1 = spark.read.parquet(table_path(str(tmp_path / "one"), "instruments"))
    inst2 = spark.read.parquet(table_path(str(tmp_path / "two"), "instruments"))
    assert rows_of_spark(inst1) == rows_of_spark(inst2)


def test_load_writes_every_output(spark, odd, tmp_path):
    out = str(tmp_path / "run")
    prices = load.load_market_data(spark, odd, TS, out_dir=out)
    for name in ["instruments.parquet", "parsed_rows", "batches", "quarantined_rows", "price_bars.parquet", "load_report",
                 "instruments_per_type"]:
        assert spark.read.parquet(f"{out}/{name}").count() >= 0
    assert prices.groupBy("stock_code", "date").count().filter("count > 1").count() == 0
    rejected = spark.read.parquet(f"{out}/quarantined_rows")
    report = spark.read.parquet(f"{out}/batches")
    assert rejected.select("delivery_id", "code").distinct().count() == report.filter("status = 'rejected'").count()


def test_accepted_and_rejected_rows_are_two_tables_even_if_one_is_empty(spark, odd, tmp_path):
    good = str(tmp_path / "good")
    for name in schemas.TABLES:
        table = spark.read.schema(schemas.TABLES[name]).parquet(table_path(odd, name))
        if name == "feed_rows":
            table = table.where("Date RLIKE '^[0-9]{4}-01-0[2-9]$'").withColumns({c: F.lit("5") for c in ("Open", "High", "Low", "Close", "Volume")})
        table.write.parquet(table_path(good, name))
    for base, some_rejected in ((odd, True), (good, False)):
        out = str(tmp_path / f"out-{some_rejected}")
        counts = load.load_quarantine(spark, base, out).groupBy("status").agg(F.sum("row_count")).collect()
        accepted, rejected = (spark.read.parquet(f"{out}/{name}").count() for name in ("accepted_rows", "rejected_rows"))
        assert {"accepted": accepted, "rejected": rejected} == {"accepted": 0, "rejected": 0, **dict(map(tuple, counts))}
        assert accepted + rejected > 0 and (rejected > 0) == some_rejected


def test_result_does_not_depend_on_row_order(spark, sf01, tmp_path):
    base = load.load_market_data(spark, sf01, TS, out_dir=str(tmp_path / "a"))
    shuffled = str(tmp_path / "shuffled")
    for name in schemas.TABLES:
        t = spark.read.schema(schemas.TABLES[name]).parquet(table_path(sf01, name))
        t.orderBy(F.rand(seed=17)).repartition(5).write.parquet(table_path(shuffled, name))
    again = load.load_market_data(spark, shuffled, TS, out_dir=str(tmp_path / "b"))
    assert rows_of_spark(base) == rows_of_spark(again)


def _prices(spark, rows):
    return spark.createDataFrame(
        [(c, d, None, None, None, None if v is None else Decimal(v), vol, ts) for c, d, v, vol, ts in rows], schemas.PRICE_BARS
    )


def test_ensure_tables_creates_absent_and_keeps_existing(spark, sf01, tmp_path):
    base = str(tmp_path / "store")
    spark.read.parquet(table_path(sf01, "instruments")).write.parquet(table_path(base, "instruments"))
    first = {r.table_name: (r.existed, r.row_count) for r in load.ensure_tables(spark, base).collect()}
    assert first == {"instruments": (True, 42), "price_bars": (False, 0)}
    second = {r.table_name: (r.existed, r.row_count) for r in load.ensure_tables(spark, base).collect()}
    assert second == {"instruments": (True, 42), "price_bars": (True, 0)}
    created = spark.read.parquet(table_path(base, "price_bars"))
    assert created.schema == schemas.PRICE_BARS


def test_codes_keep_leading_zeros_after_a_write(spark, tmp_path):
    path = str(tmp_path / "p")
    _prices(spark, [("005930", dt.date(2024, 1, 1), "1", 1, None)]).write.parquet(path)
    assert spark.read.schema(schemas.PRICE_BARS).parquet(path).select(F.col("stock_code")).first()[0] == "005930"
