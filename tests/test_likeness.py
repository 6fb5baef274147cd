"""Peers, patterns, portfolios and forecasts against plain searches. Prices are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from candlelake import schemas
from candlelake.operators import forecasts, portfolio
from test_patterns import D0, _bars


def _closes(seed, codes, days):
    """Random walks with a common part, some missing closes, a halted instrument and one that rises evenly."""
    draw = np.random.default_rng(seed)
    common = draw.normal(size=days) * 0.01
    closes = {}
    for k in range(codes):
        walk = 3000 * np.cumprod(1 + common * draw.uniform(-1, 2) + draw.normal(size=days) * 0.01)
        closes[f"S{k:02}"] = [None if draw.random() < 0.02 else round(x, 2) for x in walk.tolist()]
    closes["halted"], closes["short"], closes["zero"] = [500.0] * days, [10.0, 11.0, 12.0], [0.0] * days
    return closes


def _returns(series):
    return [None if a is None or b is None or a == 0 else b / a - 1 for a, b in zip([None, *series], series)]


def test_no_other_portfolio_has_less_risk(spark):
    closes = {code: [x or 3000.0 for x in series] if code[0] == "S" else series for code, series in _closes(3, 20, 80).items()}
    closes["S00"][40] = None
    listed = [(code, code, "index" if code == "S01" else "stock", None) for code in closes]
    instruments = spark.createDataFrame(listed, schemas.INSTRUMENTS)
    rows = portfolio.diversified_portfolio(instruments, _bars(spark, closes), D0 + dt.timedelta(days=79), days=78).collect()
    codes = [f"S{k:02}" for k in range(20) if k != 1]
    assert sorted(r.code for r in rows) == codes
    returns = np.array([_returns(closes[code])[1:] for code in codes], dtype=float)
    returns = np.nan_to_num(returns - np.nanmean(returns, axis=1, keepdims=True))
    covariance = returns @ returns.T / 79
    risk = (covariance + np.diag(np.diag(covariance))) / 2
    found = np.array([r.weight for r in sorted(rows)])
    assert np.allclose([r.volatility for r in sorted(rows)], np.sqrt(np.diag(covariance)))
    assert found.min() >= 0 and found.sum() == pytest.approx(1)
    # No mix can have less risk than the smallest slope at the found one allows.
    slopes = risk @ found
    assert slopes.min() >= 0.998 * (found @ slopes)


def test_forecasts_learn_only_from_the_past_and_beat_no_change(spark):
    draw = np.random.default_rng(5)
    days = 500
    closes = {f"S{k}": (9000 * np.cumprod(1 + draw.normal(size=days) * draw.uniform(0.005, 0.03))).tolist() for k in range(40)}
    rows = forecasts.volatility_forecast(_bars(spark, closes)).collect()
    known = [r for r in rows if r.actual_swing is not None]
    assert min(r.month for r in rows) == dt.date(2024, 7, 1) and max(r.month for r in rows) == dt.date(2025, 6, 1)
    errors = [np.mean([abs(getattr(r, name) - r.actual_swing) for r in known]) for name in ("forecast", "last_swing")]
    assert errors[0] < 0.9 * errors[1] and all(r.forecast >= 0 for r in rows)

    turn = (dt.date(2025, 1, 1) - D0).days
    changed = {code: series[:turn] + [x * (1 + i % 3) for i, x in enumerate(series[turn:])] for code, series in closes.items()}
    again = {(r.stock_code, r.month): r.forecast for r in forecasts.volatility_forecast(_bars(spark, changed)).collect()}
    before = [r for r in rows if r.month <= dt.date(2025, 1, 1)]
    assert len(before) == 280 and all(again[r.stock_code, r.month] == pytest.approx(r.forecast) for r in before)
