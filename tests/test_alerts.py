"""The watch for overdue instruments against a plain walk over all arrivals. Landings are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import uuid

from candlelake import schemas
from candlelake.session import shared_dir
from candlelake.sources.tables import table_path
from candlelake.streaming import alerts

DAY = dt.timedelta(days=1)


def _expected(listed, landings, limit):
    start, end = min(at for at, _ in landings), max(at for at, _ in landings)
    for code in listed:
        times = [start, *sorted(at for at, codes in landings if code in codes)]
        for before, after in zip(times, [*times[1:], None]):
            if (after or end) - before > limit:
                yield code, before, before + limit, after


def test_alerts_equal_a_walk_over_all_arrivals(spark, tmp_path):
    draw = random.Random(2)
    listed = ["A", "B", "C", "never"]
    at, landings = dt.datetime(2024, 1, 1, 7), []
    for _ in range(9):
        landings.append((at, [code for code in ("A", "B", "C", "other") if draw.random() < 0.5] or ["other"]))
        at += draw.choice([DAY, 3 * DAY, 7 * DAY, 8 * DAY])
    base, state = str(tmp_path / "tables"), f"{shared_dir(spark)}/watch-{uuid.uuid4().hex}"
    watch = [("stock", code, code, k) for k, code in enumerate([*listed, "A"])]
    spark.createDataFrame(watch, schemas.WATCHLIST).write.parquet(table_path(base, "watchlist"))
    files = [(k, f"{k}", at.date(), at, 730) for k, (at, _) in enumerate(landings)]
    spark.createDataFrame(files, schemas.DELIVERIES).write.parquet(table_path(base, "deliveries"))

    found = lambda: sorted(map(tuple, alerts.overdue_alerts(spark, state, fan_out=2).collect()), key=str)
    for k, (_, codes) in enumerate(landings):
        rows = [(k, code, n, *[None] * 6) for n, code in enumerate(codes * 2)]
        batch = spark.createDataFrame(rows, schemas.FEED_ROWS)
        for _ in range(1 + (k in (3, 4))):  # some batches are replayed after a restart
            alerts.overdue_handler(spark, base, state, fan_out=2)(batch, k)
        if k in (4, len(landings) - 1):
            assert found() == sorted(_expected(listed, landings[: k + 1], 7 * DAY), key=str)


def test_one_batch_may_hold_many_landings(spark, tmp_path):
    base, state = str(tmp_path / "tables"), f"{shared_dir(spark)}/watch-{uuid.uuid4().hex}"
    start = dt.datetime(2024, 1, 1, 7)
    landings = [(start + day * DAY, codes) for day, codes in [(0, ["A"]), (3, ["B"]), (12, ["A"]), (15, ["A", "B"]), (24, ["B"])]]
    spark.createDataFrame([("stock", code, code, k) for k, code in enumerate("ABC")], schemas.WATCHLIST).write.parquet(table_path(base, "watchlist"))
    files = [(k, f"{k}", at.date(), at, 730) for k, (at, _) in enumerate(landings)]
    spark.createDataFrame(files, schemas.DELIVERIES).write.parquet(table_path(base, "deliveries"))
    for number, part in enumerate([range(0, 3), range(3, 5)]):
        rows = [(k, code, k, *[None] * 6) for k in part for code in landings[k][1]]
        alerts.overdue_handler(spark, base, state)(spark.createDataFrame(rows, schemas.FEED_ROWS), number)
    found = sorted(map(tuple, alerts.overdue_alerts(spark, state).collect()), key=str)
    assert found == sorted(_expected("ABC", landings, 7 * DAY), key=str)
