"""Learned views of the price history: a next-day direction classifier and
instrument clusters by return behaviour, both with Spark ML.

Features come from window and aggregate expressions over all bars; the
models train with Spark ML's distributed optimisers, so no step gathers the
history in one place.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlelake.functions.changes import correlation, simple_return
from candlelake.operators import trailing
from candlelake.schemas import PRICE
from candlelake.session import stored_once

DIRECTION_FEATURES = ["gap_5", "gap_20", "gap_60", "trend_5_20", "ret", "vol_20"]
"""Close against its 5, 20 and 60-bar averages, the 5-20 spread, the return and its volatility."""


def direction_features(bars: DataFrame) -> DataFrame:
    """Per bar: moving-average features and ``label`` (1 when the next close is higher).

    Computed per block of each instrument's history with 60 bars of context
    before and one after, so no window holds a whole instrument. Features that a bar lacks history or prices for are NULL.
    """
    t = trailing.with_blocks(bars.select("stock_code", "date", "close"), 60, lookahead=1)
    w = trailing.block_window()

    def avg_of(n):
        return F.round(F.avg("close").over(w.rowsBetween(-(n - 1), Window.currentRow)), 2).cast(PRICE)

    t = t.select(
        "*",
        avg_of(5).alias("sma_5"),
        avg_of(20).alias("sma_20"),
        avg_of(60).alias("sma_60"),
        simple_return(F.col("close"), F.lag("close").over(w)).alias("ret"),
        F.lead("close").over(w).alias("next_close"),
    )
    t = t.withColumn("vol_20", F.stddev_samp("ret").over(w.rowsBetween(-19, 0)))
    t = trailing.drop_context(t)

    def gap(a, b):
        return F.when(F.col(b) != 0, F.col(a).cast("double") / F.col(b).cast("double") - 1.0)

    return t.select(
        "stock_code",
        "date",
        "close",
        gap("close", "sma_5").alias("gap_5"),
        gap("close", "sma_20").alias("gap_20"),
        gap("close", "sma_60").alias("gap_60"),
        gap("sma_5", "sma_20").alias("trend_5_20"),
        "ret",
        "vol_20",
        F.when(F.col("next_close").isNotNull() & F.col("close").isNotNull(), (F.col("next_close") > F.col("close")).cast("double")).alias("label"),
    )


def _direction_pipeline(reg_param: float) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=DIRECTION_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
        ]
    )


def direction_classifier(bars: DataFrame, holdout_days: int = 90, reg_param: float = 0.01) -> DataFrame:
    """Train on bars older than the last ``holdout_days`` days, then score.

    Returns every code's newest bar with ``prob_up``, ``predicted_up`` and the
    model's accuracy on the held-out days (``holdout_accuracy``) beside the
    share of rises there (``holdout_base_rate``), so a reader can tell skill
    from the base rate. A newest bar without all features has no score. The features
    are computed once and written to the shared folder.
    """
    feats = stored_once(direction_features(bars), "direction-features")
    complete = F.forall(F.array(*DIRECTION_FEATURES), lambda x: x.isNotNull() & ~F.isnan(x))
    newest = feats.filter(complete).agg(F.max("date")).first()[0]
    if newest is None:
        return bars.sparkSession.createDataFrame(
            [], "stock_code string, date date, close decimal(12,2), prob_up double, predicted_up boolean, "
            "holdout_accuracy double, holdout_base_rate double"
        )
    cutoff = F.date_sub(F.lit(newest), holdout_days)
    labelled = feats.filter(complete & F.col("label").isNotNull())
    model = _direction_pipeline(reg_param).fit(labelled.filter(F.col("date") < cutoff))
    held = model.transform(labelled.filter(F.col("date") >= cutoff)).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("holdout_accuracy"),
        F.avg("label").alias("holdout_base_rate"),
    )
    latest = feats.withColumn("rn", F.row_number().over(Window.partitionBy("stock_code").orderBy(F.col("date").desc())))
    latest = latest.filter(F.col("rn") == 1).drop("rn")
    scored = model.transform(latest.filter(complete)).select(
        "stock_code",
        vector_to_array("probability")[1].alias("prob_up"),
        (F.col("prediction") == 1.0).alias("predicted_up"),
    )
    scored = latest.select("stock_code", "date", "close").join(scored, "stock_code", "left")
    # ``held`` is a single row of two metrics.
    return scored.join(F.broadcast(held), how="cross")


CLUSTER_FEATURES = ["log_vol", "market_corr", "autocorr"]
"""Shape of a daily return series: log volatility, correlation with the market, lag-1 autocorrelation.

They share a natural scale (a unit of log volatility is a large change, as is
a correlation change of one), so they are used unscaled: standardising would
blow up features that barely vary across instruments into noise.
"""

PROFILE_COLUMNS = ["n_returns", "mean_ret", "vol", "skew", "kurt", "down_share"]


def return_profile(bars: DataFrame, index_code: str = "MKT01") -> DataFrame:
    """One row per code with the shape features of its daily return series."""
    t = trailing.with_blocks(bars.select("stock_code", "date", "close"), 2)
    w = trailing.block_window()
    t = t.withColumn("ret", simple_return(F.col("close"), F.lag("close").over(w)))
    t = stored_once(trailing.drop_context(t.withColumn("prev_ret", F.lag("ret").over(w))), "returns")
    market = t.filter((F.col("stock_code") == index_code) & F.col("ret").isNotNull()).select("date", F.col("ret").alias("m"))
    # Written first, so that Spark sees how small the index series is and does not shuffle all returns by date.
    t = t.join(stored_once(market, "index-returns"), "date", "left")
    return t.groupBy("stock_code").agg(
        F.count("ret").alias("n_returns"),
        F.avg("ret").alias("mean_ret"),
        F.stddev_samp("ret").alias("vol"),
        F.skewness("ret").alias("skew"),
        F.kurtosis("ret").alias("kurt"),
        correlation("ret", "prev_ret").alias("autocorr"),
        correlation("ret", "m").alias("market_corr"),
        F.avg((F.col("ret") < 0).cast("double")).alias("down_share"),
    ).withColumn("log_vol", F.when(F.col("vol") > 0, F.log("vol")))


def instrument_clusters(bars: DataFrame, k: int = 4, min_returns: int = 20, seed: int = 7) -> DataFrame:
    """K-means clusters of codes by return shape.

    Codes with fewer than ``min_returns`` returns, or whose price never moves, have no cluster; with
    fewer than two others, none has.
    Returns every code, its cluster, the distance to the cluster centre, the
    clustering features and the descriptive profile of its returns.
    """
    profiles = stored_once(return_profile(bars), "return-profiles")
    prof = profiles.filter((F.col("n_returns") >= min_returns) & (F.col("vol") > 0))
    for c in CLUSTER_FEATURES:
        prof = prof.withColumn(c, F.when(F.isnan(c), None).otherwise(F.col(c)))
    prof = prof.fillna(0.0, subset=CLUSTER_FEATURES)
    n = prof.count()
    names = ["stock_code", "cluster", "distance", *CLUSTER_FEATURES, *PROFILE_COLUMNS]
    left_out = profiles.withColumns({"cluster": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")}).select(*names)
    if n < 2:
        return left_out
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="features"),
            KMeans(featuresCol="features", predictionCol="cluster", k=min(k, n), seed=seed),
        ]
    )
    model = pipe.fit(prof)
    centers = model.stages[-1].clusterCenters()
    spark = bars.sparkSession
    # One row per cluster centre: at most k rows.
    centre_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centers)], "cluster int, centre array<double>"
    )
    scored = model.transform(prof).withColumn("f", vector_to_array("features"))
    scored = scored.join(F.broadcast(centre_df), "cluster")
    sq = F.zip_with("f", "centre", lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))
    scored = scored.withColumn("distance", dist).withColumn("cluster", F.col("cluster").cast("int")).select(*names)
    return scored.unionByName(left_out.join(scored.select("stock_code"), "stock_code", "left_anti"))
