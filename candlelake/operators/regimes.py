"""Periods in which an instrument's daily price swings stayed about as large."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlelake.operators.returns import with_return

_REGIMES = "stock_code string, regime int, start_date date, end_date date, ret_count long, volatility double"


def split_regimes(returns: np.ndarray, least: int = 20, floor: float = 1e-8) -> list[int]:
    """Where the regimes of a return series begin.

    A regime of ``n`` returns with mean square ``v`` (``floor`` at least) costs ``n * ln(v)`` plus twice the logarithm of
    the whole series' length. The split with the least total cost is built up return by return:
    the best split of the first returns ends with the regime that goes best with the best split before it.
    """
    size = len(returns)
    if size < 2 * least:
        return [0]
    squares = np.concatenate([[0.0], np.cumsum(returns**2)])
    cost, begin = np.full(size + 1, np.inf), np.zeros(size + 1, dtype=int)
    cost[0] = 0.0
    for end in range(least, size + 1):
        starts = np.arange(end - least + 1)
        count = end - starts
        total = cost[starts] + count * np.log(np.maximum((squares[end] - squares[starts]) / count, floor)) + 2 * np.log(size)
        begin[end] = total.argmin()
        cost[end] = total[begin[end]]
    found = [int(begin[size])]
    while found[0]:
        found.insert(0, int(begin[found[0]]))
    return found


def regime_changes(bars: DataFrame, least: int = 20) -> DataFrame:
    """Every instrument's regimes: dates, number of returns and volatility (the root of their mean square).

    A regime has ``least`` returns or more, unless the instrument has fewer. A task handles one
    instrument's returns at a time, of which there is one a trading day at most.
    """

    def split(own: pa.Table) -> pa.Table:
        own = own.sort_by("date")
        returns = own["ret"].to_numpy()
        begins = split_regimes(returns, least)
        ends = [*begins[1:], len(returns)]
        columns = [
            own["stock_code"].take(begins),
            pa.array(range(1, len(begins) + 1), pa.int32()),
            own["date"].take(begins),
            own["date"].take([end - 1 for end in ends]),
            pa.array([end - begin for begin, end in zip(begins, ends)], pa.int64()),
            pa.array([float(np.sqrt(np.mean(returns[begin:end] ** 2))) for begin, end in zip(begins, ends)]),
        ]
        return pa.Table.from_arrays(columns, names=[field.split()[0] for field in _REGIMES.split(", ")])

    returns = with_return(bars.select("stock_code", "date", "close")).where("ret IS NOT NULL").select("stock_code", "date", "ret")
    return returns.groupBy("stock_code").applyInArrow(split, _REGIMES)
