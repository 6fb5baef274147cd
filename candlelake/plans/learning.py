"""Learning jobs over the stored price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlelake.operators import learning
from candlelake.plans.common import table


def direction_classifier(spark: SparkSession, base_dir: str, holdout_days: int = 90) -> DataFrame:
    """Next-close direction scores of every code's newest bar."""
    return learning.direction_classifier(table(spark, base_dir, "price_bars"), holdout_days)


def instrument_clusters(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Clusters of instruments by the shape of their daily returns."""
    return learning.instrument_clusters(table(spark, base_dir, "price_bars"), k)
