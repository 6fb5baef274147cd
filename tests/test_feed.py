"""Feed parsing, lookback, quarantine and dedup."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from decimal import Decimal

import pytest

from candlelake import schemas
from candlelake.operators import feed
from candlelake.plans.common import table
from candlelake.sources.feed import read_landed_files

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$")


def _missing(s):
    return s is None or s.strip(" ") == "" or s.strip(" ").lower() == "nan"


def py_price(s):
    """Plain-Python reading of a vendor price: (value, invalid)."""
    if _missing(s):
        return None, False
    t = s.strip(" ")
    if not NUMBER.match(t):
        return None, True
    x = float(t)
    if not math.isfinite(x):
        return None, True
    r = round(x, 2)
    if abs(r) >= 1e10:
        return None, True
    return Decimal(f"{r:.2f}"), False


def py_volume(s):
    if _missing(s):
        return None, False
    t = s.strip(" ")
    if not NUMBER.match(t):
        return None, True
    x = float(t)
    if not math.isfinite(x) or not -(2**63) <= x < 2**63:
        return None, True
    return int(x), False


def py_date(s):
    t = (s or "").strip(" ")
    if not DATE.match(t):
        return None
    try:
        return dt.date.fromisoformat(t[:10])
    except ValueError:
        return None


def py_normalize(r):
    vals, bad = [], False
    for c in ["Open", "High", "Low", "Close"]:
        v, b = py_price(r[c])
        vals.append(v)
        bad |= b
    vol, b = py_volume(r["Volume"])
    bad |= b
    d = py_date(r["Date"])
    return (r["delivery_id"], r["code"], r["seq"], d, *vals, vol, bad or d is None)


def _feed(spark, rows):
    full = [(1, "A", i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(full, schemas.FEED_ROWS)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2.675", "2.67"),
        ("2.665", "2.67"),
        ("1.005", "1.00"),
        ("0.125", "0.12"),
        ("0.375", "0.38"),
        ("71400.0", "71400.00"),
        (" 12.5 ", "12.50"),
        ("1e3", "1000.00"),
        ("-0.004", "0.00"),
        ("9999999999.994", "9999999999.99"),
    ],
)
def test_price_rounding_follows_the_exact_binary_value(spark, text, expected):
    row = feed.feed_normalize(_feed(spark, [("2024-01-02", text, None, None, None, None)])).collect()[0]
    assert str(row.open) == expected and row.bad is False


@pytest.mark.parametrize(
    "text", ["inf", "Infinity", "--", "x12", "1,234", "1e10", "9999999999.995", "0x1p3", "1d", "-inf"]
)
def test_invalid_prices_make_the_row_bad(spark, text):
    row = feed.feed_normalize(_feed(spark, [("2024-01-02", text, None, None, None, None)])).collect()[0]
    assert row.open is None and row.bad is True


@pytest.mark.parametrize("text", [None, "", "  ", "NaN", "nan", "NAN"])
def test_missing_values_are_null_but_not_bad(spark, text):
    row = feed.feed_normalize(_feed(spark, [("2024-01-02", text, text, text, text, text)])).collect()[0]
    assert (row.open, row.volume, row.bad) == (None, None, False)


@pytest.mark.parametrize(
    "text,expected",
    [("2024-02-29", dt.date(2024, 2, 29)), ("2024-02-28 00:00:00", dt.date(2024, 2, 28)),
     ("2024-02-30", None), ("N/A", None), ("", None), ("2024-2-28", None), ("2024-02-28T00:00:00", None)],
)
def test_dates(spark, text, expected):
    row = feed.feed_normalize(_feed(spark, [(text, "1", "1", "1", "1", "1")])).collect()[0]
    assert row.date == expected and row.bad is (expected is None)


def test_volume_truncates_toward_zero(spark):
    rows = feed.feed_normalize(
        _feed(
            spark,
            [("2024-01-02", None, None, None, None, v) for v in ["12.9", "-12.9", "71400.0", "1e19", "inf", "9223372036854775808"]],
        )
    ).orderBy("seq").collect()
    assert [(r.volume, r.bad) for r in rows] == [
        (12, False), (-12, False), (71400, False), (None, True), (None, True), (None, True)
    ]


def test_volumes_are_cut_exactly(spark):
    cases = {
        "12.9999999999999999999": 12, "-0.99999999999999999999999": 0, ".9": 0, "-.5e0": 0, "+7.": 7, "1.2999999999999999999999e1": 12,
        "9223372036854775807.9": 2**63 - 1, "-9223372036854775808.5": -(2**63), "9223372036854775808": None, "123456e-3": 123,
        "0.00000000000000000000012345e25": 1234, "1e-99999999999": 0, "0e99999999999": 0, "1e99999999999": None, "5E2": 500, "1e18": 10**18,
        "0000000000000000000000000000000000000000042.5": 42, "1e": None,
    }
    rows = feed.feed_normalize(_feed(spark, [("2024-01-02", None, None, None, None, v) for v in cases])).orderBy("seq").collect()
    assert {text: row.volume for text, row in zip(cases, rows)} == cases
    assert [row.bad for row in rows] == [value is None for value in cases.values()]


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_normalize_equals_plain_python_on_every_feed_row(spark, request, which):
    base = request.getfixturevalue(which)
    raw = table(spark, base, "feed_rows")
    want = sorted((py_normalize(r.asDict()) for r in raw.collect()), key=repr)
    got = sorted((tuple(r) for r in feed.feed_normalize(raw).collect()), key=repr)
    assert got == want


def _normalized(spark, rows):
    """rows: (delivery_id, code, seq, date, close, bad)."""
    full = [(d, c, s, dte, None, None, None, Decimal(cl) if cl else None, None, b) for d, c, s, dte, cl, b in rows]
    return spark.createDataFrame(
        full,
        "delivery_id bigint, code string, seq bigint, date date, open decimal(12,2), high decimal(12,2), "
        "low decimal(12,2), close decimal(12,2), volume bigint, bad boolean",
    )


def test_lookback_keeps_unreadable_dates_and_drops_unknown_deliveries(spark):
    deliveries = spark.createDataFrame(
        [(1, "f", dt.date(2024, 12, 31), dt.datetime(2024, 12, 31, 7), 730)], schemas.DELIVERIES
    )
    n = _normalized(
        spark,
        [
            (1, "A", 1, dt.date(2023, 1, 1), "1", False),  # inside, 730 days back
            (1, "A", 2, dt.date(2022, 12, 31), "1", False),  # one day too old
            (1, "A", 3, None, None, True),  # unreadable date stays
            (1, "A", 4, dt.date(2025, 1, 1), "1", False),  # after the run date
            (2, "A", 5, dt.date(2024, 6, 1), "1", False),  # unknown delivery
        ],
    )
    kept = sorted(r.seq for r in feed.feed_lookback(n, deliveries).collect())
    assert kept == [1, 3]


def test_a_bad_row_rejects_only_its_batch_even_if_replaced(spark):
    watch = spark.createDataFrame([("stock", "A", "a", 0), ("stock", "B", "b", 1)], schemas.WATCHLIST)
    d = dt.date(2024, 1, 2)
    rows = _normalized(
        spark,
        [
            (1, "A", 1, d, None, True),
            (1, "A", 2, d, "10", False),
            (1, "B", 3, d, "20", False),
            (2, "A", 4, d, "11", False),
            (2, "Z", 5, d, "30", False),  # not configured
        ],
    )
    lb = rows.withColumn("run_date", rows["date"])
    status = {(r.delivery_id, r.code): (r.status, r.row_count, r.bad_rows) for r in feed.load_quarantine(lb, watch).collect()}
    assert status == {(1, "A"): ("rejected", 2, 1), (1, "B"): ("accepted", 1, 0), (2, "A"): ("accepted", 1, 0)}
    dedup = {(r.stock_code, str(r.close), r.seq) for r in feed.feed_dedup(feed.accepted_rows(feed.flag_batches(lb, watch))).collect()}
    assert dedup == {("A", "11.00", 4), ("B", "20.00", 3)}


def test_dedup_keeps_the_newest_row_even_when_null(spark):
    d = dt.date(2024, 1, 2)
    rows = _normalized(spark, [(1, "A", 1, d, "10", False), (2, "A", 9, d, None, False), (1, "A", 5, d, "12", False)])
    out = feed.feed_dedup(rows).collect()
    assert [(r.close, r.seq) for r in out] == [(None, 9)]


def test_scan_matches_codes_exactly(spark):
    watch = spark.createDataFrame([("stock", "004512", "a", 0), ("index", "004512", "a", 0)], schemas.WATCHLIST)
    fr = spark.createDataFrame(
        [(1, c, i, "2024-01-02", "1", "1", "1", "1", "1") for i, c in enumerate(["004512", "4512", "004512 ", "004512"])],
        schemas.FEED_ROWS,
    )
    assert sorted(r.seq for r in feed.feed_scan(fr, watch).collect()) == [0, 3]


def test_test_data_dir_is_given():
    assert os.environ["TEST_DATA_DIR"]


def test_landed_csv_and_json_files_keep_codes_as_text(spark, tmp_path):
    from candlelake.sources.feed import read_landed

    rows = [(7, "005930", 1, "2024-01-02", "1", "2", "0.5", "1.5", "100")]
    df = spark.createDataFrame(rows, schemas.FEED_ROWS)
    df.write.option("header", "true").csv(str(tmp_path / "csv"))
    df.write.json(str(tmp_path / "json"))
    for fmt in ["csv", "json"]:
        got = read_landed(spark, str(tmp_path / fmt), fmt).collect()
        assert [tuple(r) for r in got] == rows


def test_parsing_is_compiled(spark, capsys):
    """The JVM never compiles methods of over 8,000 bytes, which makes them some five times slower."""
    feed.feed_normalize(_feed(spark, [("2024-01-02", *["1"] * 5)])).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_many_landed_folders_are_listed_in_few_tasks(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    folders = 4 * cores + 40
    for k in range(folders):
        (tmp_path / f"file={k}").mkdir()
        (tmp_path / f"file={k}" / "rows.csv").write_text(f"code,seq\n{k:06d},{k}\n")
    before, group = spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", "10000"), str(tmp_path)
    spark.sparkContext.setJobGroup(group, "reads landed files")
    try:
        landed = read_landed_files(spark, str(tmp_path))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(info.numTasks for stage in stages if (info := tracker.getStageInfo(stage))) <= 4 * cores
    assert sorted(r.code for r in landed.collect()) == [f"{k:06d}" for k in range(folders)]
    assert spark.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism", "10000") == before
