"""Edge cases on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from candlelake import schemas
from candlelake.functions import parsing
from candlelake.operators import history, quality, returns
from candlelake.plans import load
from candlelake.plans.common import table
from candlelake.session import new_run_dir
from candlelake.sources.tables import table_path
from conftest import rows_of_spark

DAY = dt.date(2024, 1, 1)


def _bars(spark, rows):
    return spark.createDataFrame(rows, "stock_code string, date date, open decimal(12,2), close decimal(12,2)")


def test_values_ending_in_a_line_break_are_invalid(spark):
    t = spark.createDataFrame([("12.5\n", "2024-01-02\n"), ("12.5", "2024-01-02")], "n string, d string")
    t = t.select(parsing.to_double(t.n), parsing.parse_date(t.d))
    assert [tuple(r) for r in t.collect()] == [(None, None), (12.5, dt.date(2024, 1, 2))]


def test_volumes_are_exact_over_the_64_bit_range(spark):
    want = {
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9007199254740993": 9007199254740993,
        "9223372036854775808": None,
        "12.9": 12,
        "-12.9": -12,
        "1.25e1": 12,
        "1e400": None,
        "7\n": None,
    }
    t = parsing.with_volume(spark.createDataFrame([(x,) for x in want], "v string"), "v", "out", "bad")
    assert {r.v: r.out for r in t.collect()} == want
    assert {r.v for r in t.collect() if r.bad} == {x for x, n in want.items() if n is None}


def test_late_deliveries_count_files_that_land_before_their_run(spark):
    hour = lambda n: None if n is None else dt.datetime(2024, 1, 5) + dt.timedelta(hours=n)
    landed = [30, 2, 2, None, 40, 1, 30, -90, 2, 50]
    rows = [(k, DAY + dt.timedelta(days=k // 2 * 3), hour(n)) for k, n in enumerate(landed)]
    got = quality.late_deliveries(spark.createDataFrame(rows, "delivery_id long, run_date date, landed_at timestamp_ntz"))
    want = {}
    for k, run, at in rows:
        n = sum(other > run and when is not None and at is not None and when < at for _, other, when in rows)
        if n:
            want[k] = n
    assert {r.delivery_id: r.overtaken_by for r in got.collect()} == want


def test_average_lengths_have_no_upper_limit(spark):
    bars = _bars(spark, [("A", DAY + dt.timedelta(days=k), None, Decimal(k % 7)) for k in range(5100)])
    last = history.moving_averages(bars, [5000]).orderBy("date").tail(1)[0]
    assert last.sma_5000 == round(Decimal(sum(k % 7 for k in range(100, 5100))) / 5000, 2)


def test_gaps_are_compared_before_rounding(spark):
    day = lambda n: DAY + dt.timedelta(days=n)
    rows = [("A", day(0), Decimal(1), Decimal("1000.00")), ("A", day(1), Decimal("1050.04"), Decimal("1000.00"))]
    rows += [("A", day(2), Decimal("1050.00"), Decimal("1000.00"))]
    assert [(r.date, r.gap_percent) for r in returns.price_gaps(_bars(spark, rows)).collect()] == [(day(1), Decimal("5.00"))]


def test_an_empty_feed_leaves_the_stored_prices(spark, odd):
    base = new_run_dir(spark, "empty-feed")
    for name in ("watchlist", "deliveries", "instruments", "price_bars"):
        table(spark, odd, name).write.parquet(table_path(base, name))
    spark.createDataFrame([], schemas.FEED_ROWS).write.parquet(table_path(base, "feed_rows"))
    assert rows_of_spark(load.price_upsert(spark, base)) == rows_of_spark(table(spark, odd, "price_bars"))
