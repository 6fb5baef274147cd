"""Randomised cross-checks of the two roundings: feed cents and change percentages."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from candlelake import schemas
from candlelake.functions.changes import change_amount, change_percent
from candlelake.operators import feed


def test_cents_follow_pythons_round_on_random_texts(spark):
    rng = random.Random(2024)
    texts = []
    for _ in range(3000):
        kind = rng.randrange(4)
        if kind == 0:  # three decimals, many exact or near ties
            texts.append(f"{rng.randrange(0, 10**7)}.{rng.randrange(1000):03d}")
        elif kind == 1:  # halves of cents that are exact in binary
            texts.append(repr(rng.randrange(0, 4000) / 8))
        elif kind == 2:  # full double precision
            texts.append(repr(rng.uniform(-1e6, 1e6)))
        else:  # exponent form
            texts.append(f"{rng.uniform(1, 10):.6f}e{rng.randrange(-3, 8)}")
    rows = [(1, "A", i, "2024-01-02", t, None, None, None, None) for i, t in enumerate(texts)]
    got = {r.seq: (r.open, r.bad) for r in feed.feed_normalize(spark.createDataFrame(rows, schemas.FEED_ROWS)).collect()}
    for i, t in enumerate(texts):
        r = round(float(t), 2)
        want = (None, True) if abs(r) >= 1e10 else (Decimal(f"{r:.2f}"), False)
        assert got[i] == want, (t, got[i], want)


def test_change_percent_is_exact_half_up(spark):
    rng = random.Random(99)
    pairs = []
    for _ in range(3000):
        prev = Decimal(rng.randrange(-10**9, 10**12)) / 100
        close = Decimal(rng.randrange(0, 10**12)) / 100 if rng.random() < 0.8 else prev + Decimal(rng.randrange(-5, 6)) / 100
        pairs.append((close, prev))
    df = spark.createDataFrame(
        [("X", dt.date(2024, 1, 1), c, p) for c, p in pairs],
        "code string, date date, close decimal(12,2), prev decimal(12,2)",
    )
    out = df.select(
        "close", "prev", change_amount(df.close, df.prev).alias("a"), change_percent(df.close, df.prev).alias("p")
    ).collect()
    for r in out:
        if r.prev == 0:
            assert r.a is None and r.p is None
            continue
        want = ((r.close - r.prev) * 100 / r.prev).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r.a == r.close - r.prev and r.p == want, (r.close, r.prev, r.p, want)
