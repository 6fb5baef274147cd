"""Analytics without reference SQL, checked against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from candlelake import schemas
from candlelake.operators import bars as barops
from candlelake.operators import feed, quality, returns, smoothing
from candlelake.plans.common import table

D0 = dt.date(2023, 12, 20)


def _bars(spark, series):
    """series: code -> closes (None for missing), one per consecutive day."""
    rows = [
        (code, D0 + dt.timedelta(days=i), None, None, None, None if c is None else Decimal(str(c)), 1, None)
        for code, closes in series.items()
        for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(rows, schemas.PRICE_BARS)


def py_ema(closes, n):
    a, e, out = 2 / (n + 1), None, []
    for c in closes:
        if c is not None:
            e = float(c) if e is None else a * float(c) + (1 - a) * e
        out.append(e)
    return out


def test_ema_equals_the_recursion_across_months(spark):
    rng = random.Random(3)
    series = {
        "A": [None, None] + [round(rng.uniform(1, 100), 2) for _ in range(80)],
        "B": [round(rng.uniform(1, 5), 2) if i % 7 else None for i in range(70)],
        "C": [None, None, None],
        "D": [0, 0, 5.5, None, 0],
    }
    out = smoothing.exponential_moving_averages(_bars(spark, series)).collect()
    got = {}
    for r in sorted(out, key=lambda r: (r.stock_code, r.date)):
        got.setdefault(r.stock_code, []).append((r.ema_12, r.ema_26))
    for code, closes in series.items():
        for n, idx in [(12, 0), (26, 1)]:
            want = py_ema(closes, n)
            have = [g[idx] for g in got[code]]
            for w, h in zip(want, have):
                assert (w is None and h is None) or math.isclose(w, h, rel_tol=1e-12, abs_tol=1e-12)


def test_ema_rejects_spans_below_two(spark):
    with pytest.raises(ValueError):
        smoothing.exponential_moving_averages(_bars(spark, {"A": [1]}), [1])


def test_volume_quantiles_are_within_the_rank_tolerance(spark, sf01):
    bars = table(spark, sf01, "price_bars")
    got = {r.stock_code: r for r in barops.approx_volume_quantiles(bars).collect()}
    vols = {}
    for r in bars.select("stock_code", "volume").collect():
        vols.setdefault(r.stock_code, [])
        if r.volume is not None:
            vols[r.stock_code].append(r.volume)
    for code, vs in vols.items():
        vs.sort()
        n = len(vs)
        assert got[code].volume_count == n
        for q, v in [(0.5, got[code].p50), (0.9, got[code].p90), (0.99, got[code].p99)]:
            if n == 0:
                assert v is None
                continue
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            positions = [i + 1 for i, x in enumerate(vs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= slack


def test_daily_code_count_is_close(spark, odd):
    normalized = feed.feed_normalize(table(spark, odd, "feed_rows"))
    exact = {r.date: r.n for r in normalized.filter("date IS NOT NULL").groupBy("date").agg(F.countDistinct("code").alias("n")).collect()}
    approx = {r.date: r.approx_codes for r in quality.approx_daily_code_count(normalized).collect()}
    assert approx.keys() == exact.keys()
    close = sum(1 for d in exact if abs(approx[d] - exact[d]) <= 0.05 * exact[d])
    assert close >= 0.95 * len(exact) and min(approx.values()) >= 1


def test_late_deliveries_equal_the_pairwise_count(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        run = dt.date(2024, 11, 1) + dt.timedelta(days=rng.randrange(20))
        late = rng.choice([0, 0, 0, 1, 2, 5])
        landed = dt.datetime.combine(run, dt.time(7)) + dt.timedelta(days=late, minutes=rng.randrange(600))
        rows.append((i, f"f{i}", run, landed, 730))
    d = spark.createDataFrame(rows, schemas.DELIVERIES)
    want = {}
    for a in rows:
        n = sum(1 for b in rows if b[2] > a[2] and b[3] < a[3])
        if n:
            want[a[0]] = n
    got = {r.delivery_id: r.overtaken_by for r in quality.late_deliveries(d).collect()}
    assert got == want


def test_dense_closes_carry_forward_and_in(spark):
    series = {"A": [1, None, 3, None, None], "B": [None, None, None, 7, None]}
    bars = _bars(spark, series).filter(~((F.col("stock_code") == "A") & (F.col("date") == D0 + dt.timedelta(days=3))))
    start, end = D0 + dt.timedelta(days=1), D0 + dt.timedelta(days=4)
    out = {(r.stock_code, (r.date - D0).days): (r.close, r.filled) for r in barops.dense_daily_closes(bars, start, end).collect()}
    assert out[("A", 1)] == (Decimal("1.00"), True)  # carried in from before the range
    assert out[("A", 2)] == (Decimal("3.00"), False)
    assert out[("A", 3)] == (Decimal("3.00"), True)  # no bar that day
    assert out[("B", 3)] == (Decimal("7.00"), False) and ("B", 2) not in out
    assert out[("B", 4)] == (Decimal("7.00"), True)


def test_max_drawdown_dates(spark):
    bars = _bars(spark, {"A": [10, 12, 9, 12, 6, 8], "B": [1, 2, 3]})
    got = {r.stock_code: r for r in returns.max_drawdown(bars).collect()}
    assert math.isclose(got["A"].max_drawdown, 0.5)
    assert ((got["A"].peak_date - D0).days, (got["A"].trough_date - D0).days) == (1, 4)
    assert (got["B"].max_drawdown, got["B"].peak_date, got["B"].trough_date) == (0.0, D0, D0)


def test_volume_spikes_and_price_gaps_small_case(spark):
    rows = [("A", D0 + dt.timedelta(days=i), Decimal(o), None, None, Decimal(c), v, None)
            for i, (o, c, v) in enumerate([("10", "10", 100)] * 6 + [("11", "10", 500), ("0", "10", 100), ("9", "9", None)])]
    bars = spark.createDataFrame(rows, schemas.PRICE_BARS)
    spikes = [(r.date - D0).days for r in returns.volume_spikes(bars).collect()]
    assert spikes == [6]
    gaps = {(r.date - D0).days: (str(r.gap_percent), r.direction) for r in returns.price_gaps(bars).collect()}
    assert gaps == {6: ("10.00", "up"), 8: ("-10.00", "down")}
