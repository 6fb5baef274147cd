"""Physical plans: pushdown, pruning, partial limits, shared windows, no Python UDFs."""

from __future__ import annotations

import datetime as dt

from candlelake.operators import history
from candlelake.plans import analytics, board, load
from candlelake.plans import history as history_jobs
from candlelake.plans.common import table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_pushes_the_date_filter_and_prunes_columns(spark, sf01):
    plan = _plan(history.history_range(table(spark, sf01, "instruments"), table(spark, sf01, "price_bars"), dt.date(2024, 10, 31), 180))
    assert "GreaterThanOrEqual(date,2024-05-04)" in plan
    assert "created_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_price_history_shares_one_window_and_one_shuffle_of_bars(spark, sf01):
    plan = _plan(history_jobs.price_history(spark, sf01))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 1
    assert plan.count("hashpartitioning(stock_code") == 1


def test_dedup_combines_map_side(spark, sf01):
    plan = _plan(load.feed_dedup(spark, sf01))
    assert "partial_max_by" in plan


def test_no_python_in_the_hot_paths(spark, sf01):
    for df in [
        board.latest_bar(spark, sf01),
        history_jobs.price_history(spark, sf01),
        load.feed_dedup(spark, sf01),
        analytics.daily_returns(spark, sf01),
        analytics.exponential_moving_averages(spark, sf01),
    ]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "FlatMapGroupsInPandas" not in plan
