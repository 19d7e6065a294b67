"""Market regime detection by clustering the hourly bars of all symbols."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    lit,
    log,
    stddev_pop,
    struct,
    timestamp_micros,
    when,
)

from tapewatch.functions.epoch import HOUR
from tapewatch.operators.bars import build_bars
from tapewatch.workspace import checkpoint_df

_FEATURE_COLUMNS = ("trade_count", "mean_trade_value", "range_ratio")


def market_regimes(
    trades: DataFrame, regime_count: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster symbol-hours with k-means on the standardised logs of activity, trade size and price range."""
    hourly_df = checkpoint_df(
        build_bars(trades, HOUR).select(
            "symbol",
            timestamp_micros("start").alias("hour"),
            "trade_count",
            (F.col("value") / F.col("trade_count")).alias("mean_trade_value"),
            (F.col("high") / F.col("low")).alias("range_ratio"),
        )
    )
    log_cols = [log(name) for name in _FEATURE_COLUMNS]
    scaling_stats = hourly_df.agg(
        *[
            struct(avg(col), when(F.min(col) < F.max(col), stddev_pop(col)))
            for col in log_cols
        ]
    )
    features = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_cols, scaling_stats.first())
        if stddev
    ]
    if not features:
        return hourly_df.withColumn("regime", lit(0))
    features_df = hourly_df.withColumn("features", array_to_vector(array(*features)))
    model = KMeans(
        k=regime_count, seed=seed, maxIter=100, tol=0.01, predictionCol="regime"
    ).fit(features_df)
    return model.transform(features_df).drop("features")
