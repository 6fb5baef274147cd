"""Regimes and factors against exhaustive search and a whole decomposition. Prices are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from functools import lru_cache

import numpy as np
import pytest

from candlelake import schemas
from candlelake.operators import factors, regimes

D0 = dt.date(2024, 1, 1)


def _bars(spark, closes):
    rows = [
        (code, D0 + dt.timedelta(days=i), None, None, None, None if x is None else Decimal(f"{x:.2f}"), 1, None)
        for code, series in closes.items()
        for i, x in enumerate(series)
    ]
    return spark.createDataFrame(rows, schemas.PRICE_BARS)


def _cost(returns, begins, total):
    parts = [returns[a:b] for a, b in zip(begins, [*begins[1:], len(returns)])]
    return sum(len(x) * math.log(max(float(np.mean(x**2)), 1e-8)) + 2 * math.log(total) for x in parts)


@pytest.mark.parametrize("seed", range(5))
def test_no_other_split_costs_less(seed):
    draw = np.random.default_rng(seed)
    returns = draw.normal(size=26) * np.repeat(draw.choice([0.0, 0.001, 0.01, 0.1], 4), [5, 9, 4, 8])

    @lru_cache(None)
    def least(begin):
        """The least cost of all splits from ``begin`` on."""
        whole = _cost(returns[begin:], [0], len(returns))
        return min([whole, *(_cost(returns[begin:end], [0], len(returns)) + least(end) for end in range(begin + 3, len(returns) - 2))])

    found = regimes.split_regimes(returns, least=3)
    assert min(np.diff([*found, len(returns)])) >= 3 and abs(_cost(returns, found, len(returns)) - least(0)) < 1e-6


def test_regimes_of_calm_and_wild_times(spark):
    draw = np.random.default_rng(1)
    swings = 1 + draw.normal(size=120) * np.repeat([0.002, 0.05], 60)
    closes = {"X": (1000 * np.cumprod(np.append(1, swings))).tolist(), "short": [10.0, 11.0, None, 12.0], "none": [5.0]}
    rows = regimes.regime_changes(_bars(spark, closes)).collect()
    found = sorted((r.stock_code, r.regime, r.ret_count) for r in rows)
    assert [x[:2] for x in found] == [("X", 1), ("X", 2), ("short", 1)] and found[2][2] == 1
    assert abs(found[0][2] - 60) <= 3 and found[0][2] + found[1][2] == 120


def test_factors_equal_a_whole_decomposition(spark):
    draw = np.random.default_rng(4)
    common = draw.normal(size=(2, 40)) * 0.02
    closes = {}
    for k in range(12):
        moves = 1 + draw.normal(size=2) @ common + draw.normal(size=40) * 0.004
        closes[f"S{k}"] = (5000 * np.cumprod(np.append(1, moves))).tolist()
    closes["flat"], closes["late"] = [10.0] * 41, [None] * 20 + [10.0, 11.0] * 10 + [9.0]
    closes["S0"][7] = None
    loadings, values = factors.return_factors(_bars(spark, closes), D0 + dt.timedelta(days=40), days=39, k=3)

    series = []
    for k in range(12):
        x = [None if x is None else round(x, 2) for x in closes[f"S{k}"]]
        returns = np.array([np.nan if a is None or b is None else b / a - 1 for a, b in zip(x, x[1:])])
        returns = returns - np.nanmean(returns)
        series.append(np.nan_to_num(returns / np.sqrt(np.nansum(returns**2))))
    _, sizes, axes = np.linalg.svd(np.array(series), full_matrices=False)
    found = {(r.factor, r.stock_code): r for r in loadings.collect()}
    assert len(found) == 36
    for j in range(3):
        own = np.array([found[j + 1, f"S{k}"].loading for k in range(12)])
        assert own.sum() >= 0 and np.allclose(np.abs(own), np.abs(np.array(series) @ axes[j]), atol=1e-6)
        assert found[j + 1, "S0"].explained_share == pytest.approx(sizes[j] ** 2 / 12) == pytest.approx(np.mean(own**2))
    assert [round(r[0], 9) for r in values.groupBy("factor").agg({"value": "count"}).select("count(value)").collect()] == [40] * 3


def test_factors_of_nothing(spark):
    empty = _bars(spark, {"A": [1.0]})
    assert all(x.count() == 0 for x in factors.return_factors(empty, D0)) and factors.return_factors(empty.where("false"), D0)[0].count() == 0
