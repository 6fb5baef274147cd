"""Recovery of rejected feed rows. The damaged feed values are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from candlelake import schemas
from candlelake.plans import load
from candlelake.sources.tables import table_path

RUN, LOADED = dt.date(2024, 6, 10), dt.datetime(2024, 6, 11)


def _store(spark, base, feed_rows, stored=()):
    tables = {
        "watchlist": [("stock", "004512", "A", 1), ("stock", "77", "B", 2), ("stock", "077", "C", 3), ("index", "MKT", "M", 1)],
        "deliveries": [(1, "a", RUN, dt.datetime(2024, 6, 10, 6), 30), (2, "b", RUN, dt.datetime(2024, 6, 10, 7), 30)],
        "feed_rows": [(d, code, seq, day, close, close, close, close, "5") for d, code, seq, day, close in feed_rows],
        "price_bars": [(code, day, *[Decimal(close)] * 4, 1, None) for code, day, close in stored],
        "instruments": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(table_path(base, name))


def test_good_rows_load_and_bad_ones_are_listed_with_their_reason(spark, tmp_path):
    rows = [
        (1, "MKT", 1, "2024-06-03", "10"),
        (1, "MKT", 2, "2024-06-04", "x1"),
        (1, "MKT", 3, "no date", "10"),
        (1, "MKT", 4, "2023-06-04", "10"),
        (2, "MKT", 5, "2024-06-05", "12"),
        (1, "4512", 6, "2024-06-03", "20"),
        (2, "004512", 7, "2024-06-03", "21"),
        (2, "04512", 8, "2024-06-04", "22"),
        (1, "0077", 9, "2024-06-03", "30"),
        (1, "077", 10, "2024-06-03", "31"),
        (1, "other", 11, "2024-06-03", "40"),
        (9, "MKT", 12, "2024-06-03", "50"),
    ]
    base, out = str(tmp_path / "in"), str(tmp_path / "out")
    _store(spark, base, rows, [("MKT", dt.date(2024, 6, 3), "9"), ("MKT", dt.date(2020, 1, 2), "8"), ("gone", dt.date(2024, 6, 3), "7")])
    found = load.quarantine_recovery(spark, base, LOADED, out).collect()
    assert {(r.stock_code, r.date.isoformat()): (int(r.close), r.created_at, r.recovered) for r in found} == {
        ("MKT", "2020-01-02"): (8, None, False),
        ("MKT", "2024-06-03"): (10, None, True),
        ("MKT", "2024-06-05"): (12, LOADED, False),
        ("004512", "2024-06-03"): (21, LOADED, False),
        ("004512", "2024-06-04"): (22, LOADED, True),
        ("077", "2024-06-03"): (31, LOADED, False),
        ("gone", "2024-06-03"): (7, None, False),
    }
    reasons = {r.seq: r.reason for r in spark.read.parquet(f"{out}/unusable_rows").collect()}
    assert reasons == {
        2: "bad value", 3: "bad date", 4: "outside lookback", 9: "several listed codes", 11: "unlisted code", 12: "unknown delivery"
    }


def test_a_clean_feed_gives_the_daily_load_and_a_second_run_changes_nothing(spark, tmp_path):
    base, again = str(tmp_path / "in"), str(tmp_path / "again")
    rows = [(1, "MKT", 1, "2024-06-03", "10"), (2, "MKT", 2, "2024-06-03", "11"), (2, "77", 3, "2024-06-04", "")]
    stored = [("MKT", dt.date(2024, 6, 3), "9"), ("MKT", dt.date(2020, 1, 2), "8")]
    _store(spark, base, rows, stored)
    first = load.quarantine_recovery(spark, base, LOADED)
    daily = load.load_market_data(spark, base, LOADED)
    assert sorted(map(str, first.drop("recovered").collect())) == sorted(map(str, daily.collect()))
    _store(spark, again, rows)
    first.drop("recovered").write.mode("append").parquet(table_path(again, "price_bars"))
    second = load.quarantine_recovery(spark, again, dt.datetime(2025, 1, 1))
    assert sorted(map(str, second.collect())) == sorted(map(str, first.collect()))


def test_nothing_to_load(spark, tmp_path):
    _store(spark, str(tmp_path), [], [("MKT", dt.date(2024, 6, 3), "9")])
    assert [(r.stock_code, r.recovered) for r in load.quarantine_recovery(spark, str(tmp_path)).collect()] == [("MKT", False)]
