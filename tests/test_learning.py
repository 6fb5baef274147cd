"""Learned views: held-out skill on planted signals, and planted clusters."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

from pyspark.sql import functions as F

from candlelake import schemas
from candlelake.operators import learning

D0 = dt.date(2022, 1, 3)


def _bars(spark, series):
    rows = [
        (code, D0 + dt.timedelta(days=i), None, None, None, Decimal(f"{c:.2f}"), 100, None)
        for code, closes in series.items()
        for i, c in enumerate(closes)
    ]
    return spark.createDataFrame(rows, schemas.PRICE_BARS)


def test_classifier_learns_a_mean_reverting_series(spark):
    # Made-up prices for the test: they swing around a level, so a close far
    # above its averages is usually followed by a fall.
    rng = random.Random(11)
    series = {}
    for k in range(6):
        level, closes = 100.0 + 10 * k, []
        x = level
        for _ in range(500):
            x = level + 0.3 * (x - level) + rng.gauss(0, 2)
            closes.append(max(x, 1.0))
        series[f"S{k}"] = closes
    out = learning.direction_classifier(_bars(spark, series), holdout_days=120).collect()
    assert len(out) == 6
    assert all(0.0 <= r.prob_up <= 1.0 for r in out)
    acc, base = out[0].holdout_accuracy, out[0].holdout_base_rate
    assert acc > max(base, 1 - base) + 0.1


def test_clusters_separate_calm_and_wild_instruments(spark):
    # Made-up prices for the test: three calm and three wild random walks.
    rng = random.Random(4)
    series = {}
    for k in range(6):
        sd = 0.002 if k < 3 else 0.05
        x, closes = 100.0, []
        for _ in range(300):
            x *= math.exp(rng.gauss(0, sd))
            closes.append(x)
        series[f"S{k}"] = closes
    out = {r.stock_code: r.cluster for r in learning.instrument_clusters(_bars(spark, series), k=2).collect()}
    assert len({out["S0"], out["S1"], out["S2"]}) == 1 and len({out["S3"], out["S4"], out["S5"]}) == 1
    assert out["S0"] != out["S3"]


def test_instruments_that_cannot_be_clustered_are_listed_without_a_cluster(spark):
    rng = random.Random(9)
    series = {"long": [100 + rng.random() for _ in range(60)], "wild": [100 + 50 * rng.random() for _ in range(60)], "short": [100.0, 101.0, 102.0], "flat": [50.0] * 60, "single": [7.0]}
    out = {r.stock_code: r for r in learning.instrument_clusters(_bars(spark, series), k=2).collect()}
    assert {code: r.cluster is None for code, r in out.items()} == {"long": False, "wild": False, "short": True, "flat": True, "single": True}
    assert out["short"].n_returns == 2 and out["single"].n_returns == 0


def test_an_incomplete_newest_bar_is_listed_without_a_score(spark):
    rng = random.Random(3)
    series = {code: [100 + rng.gauss(0, 2) for _ in range(300)] for code in ("A", "B")}
    bars = _bars(spark, series)
    newest = bars.groupBy().agg({"date": "max"}).first()[0]
    bars = bars.withColumn("close", F.when((F.col("stock_code") == "A") & (F.col("date") == newest), None).otherwise(F.col("close")))
    out = {r.stock_code: r for r in learning.direction_classifier(bars, holdout_days=60).collect()}
    assert out["A"].date == out["B"].date == newest and out["A"].prob_up is None and 0 <= out["B"].prob_up <= 1
