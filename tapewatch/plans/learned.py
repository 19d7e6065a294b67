"""Models fitted on historical trades."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tapewatch.functions.epoch import SECOND
from tapewatch.models import anomalies, factors, forecasts, garch, regimes
from tapewatch.sources.tables import read_table

TRAIN_UNTIL = datetime(2025, 3, 1, tzinfo=UTC)


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each symbol-hour to one of four learned trading regimes."""
    return regimes.market_regimes(read_table(spark, data_dir, "trades"))


def liquidity_crisis_forecast(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Return the predicted liquidity crisis probability and actual outcome per symbol-hour after ``train_until``."""
    return forecasts.crisis_forecast(
        read_table(spark, data_dir, "trades"), int(train_until.timestamp()) * SECOND
    )


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Return the predicted and actual log traded value per symbol-hour after ``train_until``."""
    return forecasts.volume_forecast(
        read_table(spark, data_dir, "trades"), int(train_until.timestamp()) * SECOND
    )


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract three common factors from all symbols' returns, with their loadings and explained variance ratios."""
    return factors.market_factors(read_table(spark, data_dir, "trades"))


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH model of volatility clustering for each symbol."""
    return garch.fit_garch(read_table(spark, data_dir, "trades"))


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each live trade for size, price and timing anomalies against historical baselines."""
    profiles = anomalies.build_baseline_profiles(read_table(spark, data_dir, "trades"))
    return anomalies.score_anomalies(
        read_table(spark, data_dir, "live_trades"), profiles
    )
