"""Trailing ranges, moving averages and history documents."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from candlelake import schemas
from candlelake.operators import exports, history

D0 = dt.date(2024, 1, 1)


def _bars(spark, closes, code="X", start=D0):
    rows = [
        (code, start + dt.timedelta(days=i), None, None, None, None if c is None else Decimal(str(c)), 1, None)
        for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(rows, schemas.PRICE_BARS)


def _inst(spark, codes):
    return spark.createDataFrame([(c, f"name {c}", "stock", None) for c in codes], schemas.INSTRUMENTS)


def test_moving_averages_skip_null_closes_but_count_their_slot(spark):
    closes = ["10.00", "10.01", None, "12.00", "0.00", "14.00", "15.00"]
    out = history.moving_averages(_bars(spark, closes)).orderBy("date").collect()
    assert [str(r.sma_5) for r in out] == ["10.00", "10.01", "10.01", "10.67", "8.00", "9.00", "10.25"]
    assert [str(r.sma_20) for r in out] == ["10.00", "10.01", "10.01", "10.67", "8.00", "9.20", "10.17"]
    assert [str(r.sma_60) for r in out] == [str(r.sma_20) for r in out]


def test_all_null_frame_gives_null(spark):
    out = history.moving_averages(_bars(spark, [None, None])).collect()
    assert [r.sma_5 for r in out] == [None, None]


@pytest.mark.parametrize(
    "days,rows,first,last5,last20,last60", [(180, 70, "1.00", "68.00", "60.50", "40.50"), (30, 31, "40.00", "68.00", "60.50", "55.00")]
)
def test_range_is_cut_before_averaging(spark, days, rows, first, last5, last20, last60):
    bars = _bars(spark, list(range(1, 71)))
    as_of = D0 + dt.timedelta(days=69)
    out = history.price_history(_inst(spark, ["X"]), bars, as_of, days).orderBy("date").collect()
    assert len(out) == rows
    assert (str(out[0].sma_5), str(out[0].sma_20), str(out[0].sma_60)) == (first, first, first)
    assert (str(out[-1].sma_5), str(out[-1].sma_20), str(out[-1].sma_60)) == (last5, last20, last60)


@pytest.mark.parametrize("days", [29, 731, 30.5, True])
def test_days_out_of_bounds_is_an_error(spark, days):
    with pytest.raises(ValueError):
        history.price_history(_inst(spark, ["X"]), _bars(spark, [1]), D0, days)


def test_unknown_code_is_an_error_and_codes_match_exactly(spark):
    inst = _inst(spark, ["005930"])
    with pytest.raises(ValueError):
        history.history_range(inst, _bars(spark, [1], "005930"), D0, 180, ["5930"])
    assert history.history_range(inst, _bars(spark, [1], "005930"), D0, 180, ["005930"]).count() == 1


def test_bars_after_as_of_are_kept(spark):
    bars = _bars(spark, [1, 2, 3])
    assert history.history_range(_inst(spark, ["X"]), bars, D0, 30).count() == 3


def test_lookup_flags_unknown_codes(spark):
    out = {r.code: (r.found, r.name) for r in history.instrument_lookup(_inst(spark, ["A"]), ["A", "a", "A"]).collect()}
    assert out == {"A": (True, "name A"), "a": (False, None)}


def test_history_document_of_an_instrument_without_bars(spark, tmp_path):
    inst = _inst(spark, ["X", "EMPTY"])
    bars = _bars(spark, ["0", "10.5"])
    hist = history.price_history(inst, bars, D0, 180)
    out = exports.history_export(inst, hist, inst.select("code"))
    rows = {r.code: r for r in out.collect()}
    assert rows["EMPTY"].bar_count == 0 and rows["EMPTY"].data == []
    assert rows["X"].bar_count == 2
    first = rows["X"].data[0]
    assert first.date == "2024-01-01" and first.close is None and first.sma_5 is None
    exports.history_documents(out).write.text(str(tmp_path / "docs"))
    docs = [json.loads(line) for f in (tmp_path / "docs").glob("part-*") for line in f.read_text().splitlines()]
    empty = next(d for d in docs if d["stock"]["code"] == "EMPTY")
    assert empty == {"stock": {"code": "EMPTY", "name": "name EMPTY", "type": "stock"}, "count": 0, "data": []}
    x = next(d for d in docs if d["stock"]["code"] == "X")
    assert x["data"][0]["close"] is None and "open" in x["data"][0]


def test_chart_series_drops_empty_average_series(spark):
    inst = _inst(spark, ["X.KS"])
    bars = _bars(spark, [None, None], "X.KS")
    hist = history.price_history(inst, bars, D0, 180)
    row = exports.chart_series(exports.history_export(inst, hist, inst.select("code"))).collect()[0]
    assert row.title == "name X.KS (X)" and row.closes == [None, None] and row.sma_5 is None
    assert row.dates == ["2024-01-01", "2024-01-02"]
