"""Analytics jobs over the stored price table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlelake.operators import bars as barops
from candlelake.operators import backtest, factors, forecasts, history, likeness, patterns, portfolio, regimes, returns, smoothing
from candlelake.plans.common import newest_bar_date, table
from candlelake.session import new_run_dir
from candlelake.sources.tables import write_new


def _bars(spark, base_dir):
    return table(spark, base_dir, "price_bars")


def _as_of(bars, as_of):
    return as_of if as_of is not None else (newest_bar_date(bars) or dt.date.today())


def daily_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change of every stored bar against the previous one of its code."""
    return returns.daily_returns(_bars(spark, base_dir))


def market_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advancers, decliners and unchanged per trading date."""
    return returns.market_breadth(returns.daily_returns(_bars(spark, base_dir)))


def return_rank_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentile rank of each code's change per date."""
    return returns.return_rank_daily(returns.daily_returns(_bars(spark, base_dir)))


def rolling_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 20-bar volatility of daily returns."""
    return returns.rolling_volatility(_bars(spark, base_dir))


def return_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars more than four deviations from their trailing 60-bar mean return."""
    return returns.return_outliers(_bars(spark, base_dir))


def index_beta(
    spark: SparkSession, base_dir: str, index_code: str = "MKT01", as_of: dt.date | None = None, days: int = 365
) -> DataFrame:
    """Beta and correlation against an index over a trailing year."""
    bars = _bars(spark, base_dir)
    return returns.index_beta(table(spark, base_dir, "instruments"), bars, _as_of(bars, as_of), index_code, days)


def max_drawdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each code's close."""
    return returns.max_drawdown(_bars(spark, base_dir))


def sma_crossovers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Golden and dead crosses of the 5 and 20-bar averages."""
    return returns.sma_crossovers(history.moving_averages(_bars(spark, base_dir), (5, 20)))


def cumulative_returns(
    spark: SparkSession,
    base_dir: str,
    codes: Sequence[str] | None = None,
    days: int = history.DEFAULT_DAYS,
    as_of: dt.date | None = None,
) -> DataFrame:
    """Return since the start of the trailing range, per bar."""
    bars = _bars(spark, base_dir)
    hist = history.history_range(table(spark, base_dir, "instruments"), bars, _as_of(bars, as_of), days, codes)
    return returns.cumulative_returns(hist)


def exponential_moving_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """12 and 26-bar exponential averages of every stored bar."""
    return smoothing.exponential_moving_averages(_bars(spark, base_dir))


def resampled_bars(spark: SparkSession, base_dir: str, period: str = "week") -> DataFrame:
    """Weekly (default) or monthly bars."""
    return barops.resampled_bars(_bars(spark, base_dir), period)


def candle_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rising, falling or flat candle of every bar."""
    return barops.candle_direction(_bars(spark, base_dir))


def range_high_low(spark: SparkSession, base_dir: str, as_of: dt.date | None = None, days: int = 365) -> DataFrame:
    """Trailing-year high and low of every code with their dates."""
    bars = _bars(spark, base_dir)
    return barops.range_high_low(bars, _as_of(bars, as_of), days)


def trading_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instruments traded and halted, and volume, per date."""
    return barops.trading_calendar(_bars(spark, base_dir))


def feed_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Span and missing trading dates of every instrument."""
    return barops.feed_coverage(table(spark, base_dir, "instruments"), _bars(spark, base_dir))


def stale_instruments(
    spark: SparkSession, base_dir: str, as_of: dt.date | None = None, max_age_days: int = 7
) -> DataFrame:
    """Instruments without a bar in the last ``max_age_days`` before ``as_of``."""
    bars = _bars(spark, base_dir)
    return barops.stale_instruments(table(spark, base_dir, "instruments"), bars, _as_of(bars, as_of), max_age_days)


def dense_daily_closes(
    spark: SparkSession, base_dir: str, from_date: dt.date | None = None, to_date: dt.date | None = None
) -> DataFrame:
    """Carried-forward closes on every trading date; by default the whole history."""
    bars = _bars(spark, base_dir)
    if from_date is None or to_date is None:
        lo, hi = bars.agg(F.min("date"), F.max("date")).first()
        from_date = from_date or lo or dt.date.today()
        to_date = to_date or hi or dt.date.today()
    return barops.dense_daily_closes(bars, from_date, to_date)


def approx_volume_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate volume percentiles per code."""
    return barops.approx_volume_quantiles(_bars(spark, base_dir))


def volume_spikes(spark: SparkSession, base_dir: str, multiple: float = 3.0) -> DataFrame:
    """Bars trading over ``multiple`` times their trailing 20-bar mean volume."""
    return returns.volume_spikes(_bars(spark, base_dir), multiple)


def price_gaps(spark: SparkSession, base_dir: str, threshold_percent: float = 5.0) -> DataFrame:
    """Bars opening more than ``threshold_percent`` away from the previous close."""
    return returns.price_gaps(_bars(spark, base_dir), threshold_percent)


def momentum_backtest(spark: SparkSession, base_dir: str, lookback: int = 6, top_percent: int = 10) -> DataFrame:
    """Monthly returns of the stocks that rose most, against all stocks."""
    return backtest.momentum_backtest(table(spark, base_dir, "instruments"), _bars(spark, base_dir), lookback, top_percent)


def bar_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classic candlestick patterns in every instrument's stored bars."""
    return patterns.bar_patterns(_bars(spark, base_dir))


def regime_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Periods of lastingly larger or smaller daily price swings, per instrument."""
    return regimes.regime_changes(_bars(spark, base_dir))


def return_factors(
    spark: SparkSession, base_dir: str, as_of: dt.date | None = None, days: int = 365, k: int = 5, out_dir: str | None = None
) -> DataFrame:
    """How closely each instrument follows the few common movements of all; the movements are written as ``factor_values``."""
    bars = _bars(spark, base_dir)
    loadings, values = factors.return_factors(bars, _as_of(bars, as_of), days, k)
    write_new(values, f"{out_dir or new_run_dir(spark, 'return_factors')}/factor_values")
    return loadings


def correlated_peers(
    spark: SparkSession, base_dir: str, as_of: dt.date | None = None, days: int = 365, min_dates: int = 120, k: int = 10
) -> DataFrame:
    """The instruments whose daily returns move most like each one's own."""
    bars = _bars(spark, base_dir)
    return likeness.correlated_peers(bars, _as_of(bars, as_of), days, min_dates, k)


def similar_patterns(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Past price stretches that looked most like each instrument's newest 20 bars, and what followed them."""
    return likeness.similar_patterns(_bars(spark, base_dir), k)


def volatility_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """How strongly each instrument's price will swing next month, beside what past months brought."""
    return forecasts.volatility_forecast(_bars(spark, base_dir))


def diversified_portfolio(spark: SparkSession, base_dir: str, as_of: dt.date | None = None, days: int = 365) -> DataFrame:
    """The mix of stocks whose joint value swings least from day to day."""
    bars = _bars(spark, base_dir)
    return portfolio.diversified_portfolio(table(spark, base_dir, "instruments"), bars, _as_of(bars, as_of), days)
