"""Blocked trailing windows equal plain per-instrument windows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from candlelake.operators import history, trailing
from candlelake.plans.common import table
from conftest import rows_of_spark


def test_positions_number_each_instruments_bars(spark, odd):
    bars = table(spark, odd, "price_bars")
    got = trailing.with_positions(bars).select("stock_code", "date", "_pos")
    want = bars.select("stock_code", "date", (F.row_number().over(Window.partitionBy("stock_code").orderBy("date")) - 1).alias("_pos"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_lookback_must_fit_in_a_block(spark, sf01):
    import pytest

    with pytest.raises(ValueError):
        trailing.with_blocks(table(spark, sf01, "price_bars"), 64, block_rows=64)


def test_return_analytics_with_small_blocks_match_reference_sql(spark, sf01, monkeypatch):
    from candlelake.operators import returns
    from candlelake.plans import analytics
    from candlelake.plans import history as history_jobs
    from conftest import assert_same_rows, duck

    monkeypatch.setattr(trailing, "BLOCK_ROWS", 97)
    con = duck(sf01)
    for job, sql in [
        (analytics.daily_returns, returns.DAILY_RETURNS_SQL),
        (analytics.rolling_volatility, returns.ROLLING_VOLATILITY_SQL),
        (analytics.return_outliers, returns.RETURN_OUTLIERS_SQL),
        (analytics.sma_crossovers, returns.SMA_CROSSOVERS_SQL),
        (analytics.volume_spikes, returns.VOLUME_SPIKES_SQL),
        (analytics.index_beta, returns.INDEX_BETA_SQL),
        (history_jobs.moving_averages, history.MOVING_AVERAGES_SQL),
    ]:
        assert_same_rows(job(spark, sf01), con, sql)


def test_lookahead_context_gives_the_same_next_close(spark, sf01):
    bars = table(spark, sf01, "price_bars").select("stock_code", "date", "close")
    plain = bars.select("stock_code", "date", F.lead("close").over(Window.partitionBy("stock_code").orderBy("date")).alias("n"))
    t = trailing.with_blocks(bars, 3, block_rows=50, lookahead=1)
    blocked = trailing.drop_context(t.withColumn("n", F.lead("close").over(trailing.block_window()))).select("stock_code", "date", "n")
    assert rows_of_spark(blocked) == rows_of_spark(plain)


def test_learning_features_do_not_depend_on_blocks(spark, sf01, monkeypatch):
    from candlelake.operators import learning

    bars = table(spark, sf01, "price_bars")
    wide = rows_of_spark(learning.direction_features(bars))
    monkeypatch.setattr(trailing, "BLOCK_ROWS", 97)
    assert rows_of_spark(learning.direction_features(bars)) == wide
