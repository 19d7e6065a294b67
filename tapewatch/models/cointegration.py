"""Cointegration testing of price pairs with the two-step method of Engle and Granger (1987)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lag,
    log,
    sqrt,
    try_divide,
    when,
)

from tapewatch.functions.epoch import HOUR
from tapewatch.operators.bars import build_bars
from tapewatch.operators.watchlists import align_pair_series
from tapewatch.workspace import checkpoint_df

MIN_HOURS = 30
# The test's critical value at 5% for two series with an intercept.
CRITICAL_VALUE = -3.34
_SPREAD_EPSILON = 1e-9


def pair_cointegration(trades: DataFrame, pairs: DataFrame) -> DataFrame:
    """Estimate each pair's hedge ratio on log closes, and the residual spread's mean-reversion rate and test statistic."""
    log_closes = checkpoint_df(
        build_bars(trades, HOUR).select("symbol", "start", log("close").alias("level"))
    )
    pair_window = Window.partitionBy("pair_id")
    centred_a, centred_b = (
        col(name) - avg(name).over(pair_window) for name in ("level_a", "level_b")
    )
    can_fit = count("*").over(pair_window) >= MIN_HOURS
    for name in ("level_a", "level_b"):
        can_fit &= F.min(name).over(pair_window) < F.max(name).over(pair_window)
    spreads = (
        align_pair_series(pairs, log_closes, "start")
        .select(
            "pair_id",
            "start",
            centred_a.alias("a"),
            when(can_fit, centred_b).alias("b"),
        )
        .withColumn(
            "hedge_ratio",
            try_divide(
                expr("sum(a * b)").over(pair_window),
                expr("sum(b * b)").over(pair_window),
            ),
        )
        .withColumn("spread", expr("a - hedge_ratio * b"))
        .withColumn("earlier", lag("spread").over(pair_window.orderBy("start")))
        .withColumn("scatter", expr("sum(earlier * earlier)").over(pair_window))
        .withColumn(
            "reversion",
            try_divide(
                expr("sum(earlier * (spread - earlier))").over(pair_window), "scatter"
            ),
        )
    )
    reversion = when(F.max(F.abs("spread")) > _SPREAD_EPSILON, F.max("reversion"))
    variance = expr(
        "try_divide(sum(pow(spread - earlier - reversion * earlier, 2)), (count(*) - 2) * max(scatter))"
    )
    estimates = spreads.groupBy("pair_id").agg(
        count("*").alias("common_hours"),
        F.max("hedge_ratio").alias("hedge_ratio"),
        reversion.alias("reversion"),
        try_divide(reversion, sqrt(variance)).alias("test_statistic"),
    )
    results = estimates.withColumn(
        "cointegrated", col("test_statistic") < CRITICAL_VALUE
    )
    return (
        pairs.select("pair_id")
        .join(results, "pair_id", "left")
        .fillna({"common_hours": 0, "cointegrated": False})
    )
