"""Detect trades that are outliers relative to their symbol's history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, sqrt, struct, try_divide

from tapewatch.functions.epoch import utc_month
from tapewatch.operators.latest import get_latest_per_key
from tapewatch.operators.statistics import (
    mean,
    sample_variance,
    compute_trade_statistics,
)
from tapewatch.operators.trades import (
    filter_complete_records,
    trade_value,
    filter_valid_trades,
)
from tapewatch.workspace import prepare_lookup_side

SPIKE_STDDEVS = 3.0


def _valid_trades_with_month(trades: DataFrame) -> DataFrame:
    return filter_valid_trades(trades).withColumn("month", utc_month("trade_time"))


def _compute_monthly_value_stats(trades: DataFrame) -> DataFrame:
    return compute_trade_statistics(
        _valid_trades_with_month(trades), "month", "symbol"
    ).withColumns(
        {"value_mean": mean("value"), "value_stddev": sqrt(sample_variance("value"))}
    )


def detect_trade_spikes(
    trades: DataFrame, num_stddevs: float = SPIKE_STDDEVS
) -> DataFrame:
    """Return trades whose value is more than ``num_stddevs`` standard deviations above their symbol's monthly mean."""
    monthly_stats = prepare_lookup_side(
        _compute_monthly_value_stats(trades).select(
            "symbol", "month", "value_mean", "value_stddev"
        )
    )
    z_score = try_divide(col("trade_value") - col("value_mean"), "value_stddev")
    return (
        _valid_trades_with_month(trades)
        .join(monthly_stats, ["symbol", "month"])
        .select(
            "symbol", "trade_id", "trade_time", "trade_value", z_score.alias("z_score")
        )
        .filter(col("z_score") > num_stddevs)
    )


def compute_alert_thresholds(
    trades: DataFrame, num_stddevs: float = SPIKE_STDDEVS
) -> DataFrame:
    """Compute each symbol's spike threshold and price range from its latest month with trades."""
    thresholds = _compute_monthly_value_stats(trades).select(
        "symbol",
        "month",
        (col("value_mean") + num_stddevs * col("value_stddev")).alias("spike_value"),
        col("price_max").alias("high"),
        col("price_min").alias("low"),
    )
    return get_latest_per_key(thresholds, ["symbol"], ["month"])


def detect_threshold_breaches(records: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return one row per live record and breached threshold. ``records`` may be a streaming DataFrame."""

    def build_check(
        alert: str, observed: Column, threshold_col: str, direction: int
    ) -> Column:
        is_breached = observed * direction > col(threshold_col) * direction
        fields = {
            "alert": lit(alert),
            "observed": observed,
            "threshold": col(threshold_col),
            "passed": is_breached,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    checks = array(
        build_check("spike", trade_value(), "spike_value", 1),
        build_check("above_high", col("price"), "high", 1),
        build_check("below_low", col("price"), "low", -1),
    )
    check_results = (
        filter_complete_records(records)
        .join(prepare_lookup_side(thresholds), "symbol")
        .select("seq_no", "symbol", inline(checks))
    )
    return check_results.filter("passed").select(
        "seq_no", "alert", "symbol", "observed", "threshold"
    )
