"""One-hour-ahead forecasts for each symbol.

Models and per-symbol baselines are fitted on the hours before ``train_until`` (epoch microseconds,
aligned to the hour) and applied to the hours from then on. Features come only from earlier hours
and the calendar. Symbols without training data get no forecast.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    lit,
    log,
    pmod,
    sin,
    stddev_pop,
    timestamp_micros,
    weekday,
    when,
)

from tapewatch.functions.columns import fill_null
from tapewatch.functions.epoch import DAY, HOUR, period_start, utc_date
from tapewatch.functions.ratings import DEFAULT_LIQUIDITY_RULE
from tapewatch.operators.trades import filter_valid_trades
from tapewatch.workspace import checkpoint_df

LOOKBACK_HOURS = (1, 3, 8, 24, 96)
_REG_PARAM = 1e-3


def crisis_forecast(trades: DataFrame, train_until: int) -> DataFrame:
    """Predict the probability that an hour's mean trade value is below half the symbol's baseline (logistic regression)."""
    baseline_value = _training_sum("value", train_until) / _training_sum(
        "trade_count", train_until
    )
    hourly_df = _build_hourly_features(trades, train_until).withColumn(
        "crisis",
        col("value") / col("trade_count")
        < DEFAULT_LIQUIDITY_RULE.warning * baseline_value,
    )
    label = col("crisis").cast("double")
    smoothed_rate = (_training_sum(label, train_until) + 1) / (
        col("training_hours") + 2
    )
    hourly_df = hourly_df.withColumns({"label": label, "share": smoothed_rate})
    features = [
        log(col("share") / (1 - col("share"))),
        *_lookback_features(col("label") - col("share")),
    ]
    train_df, test_df = _train_test_split(hourly_df, ["crisis"], features, train_until)

    crisis_rate = train_df.agg(avg("label")).first()[0]
    if crisis_rate in (None, 0.0, 1.0):
        return test_df.select(
            "symbol", "hour", "crisis", lit(crisis_rate or 0.0).alias("probability")
        )
    predictions = (
        LogisticRegression(regParam=_REG_PARAM, maxIter=30, tol=1e-4)
        .fit(train_df)
        .transform(test_df)
    )
    return predictions.select(
        "symbol",
        "hour",
        "crisis",
        vector_to_array("probability")[1].alias("probability"),
    )


def volume_forecast(trades: DataFrame, train_until: int) -> DataFrame:
    """Predict an hour's log traded value as the symbol's training mean plus a ridge regression on recent hours."""
    hourly_df = _build_hourly_features(trades, train_until).withColumn(
        "log_volume", log("value")
    )
    hourly_df = hourly_df.withColumn(
        "level", _training_sum("log_volume", train_until) / col("training_hours")
    )
    hourly_df = hourly_df.withColumn("label", col("log_volume") - col("level"))
    train_df, test_df = _train_test_split(
        hourly_df,
        ["log_volume", "level"],
        _lookback_features(col("label")),
        train_until,
    )

    if not train_df.agg(stddev_pop("label")).first()[0]:
        return test_df.select(
            "symbol", "hour", "log_volume", col("level").alias("forecast")
        )
    predictions = (
        LinearRegression(regParam=_REG_PARAM, solver="normal")
        .fit(train_df)
        .transform(test_df)
    )
    return predictions.select(
        "symbol",
        "hour",
        "log_volume",
        (col("level") + col("prediction")).alias("forecast"),
    )


def _training_sum(value: Column | str, train_until: int) -> Column:
    value = col(value) if isinstance(value, str) else value
    return F.sum(when(col("start") < train_until, value)).over(
        Window.partitionBy("symbol")
    )


def _build_hourly_features(trades: DataFrame, train_until: int) -> DataFrame:
    """Aggregate trades by symbol and hour, centring log ``size`` and ``activity`` on the symbol's training means."""
    hourly_df = (
        filter_valid_trades(trades)
        .groupBy(period_start("trade_time", HOUR).alias("start"), "symbol")
        .agg(
            F.sum("trade_value").alias("value"),
            count("*").alias("trade_count"),
            avg(log("trade_value")).alias("size"),
            log(count("*")).alias("activity"),
        )
        .withColumn("training_hours", _training_sum(lit(1), train_until))
        .filter(col("training_hours").isNotNull())
    )
    training_means = {
        name: _training_sum(name, train_until) / col("training_hours")
        for name in ("size", "activity")
    }
    return hourly_df.withColumns(
        {name: col(name) - mean for name, mean in training_means.items()}
    )


def _lookback_features(deviation: Column) -> list[Column]:
    """Average ``deviation`` over each lookback window before the current hour, shrinking sparse windows towards 0."""
    symbol_window = Window.partitionBy("symbol").orderBy("start")
    frames = [
        symbol_window.rangeBetween(-hours * HOUR, -HOUR) for hours in LOOKBACK_HOURS
    ]
    return [
        fill_null(F.sum(deviation).over(frame) / (count("*").over(frame) + 1), 0.0)
        for frame in frames
    ]


def _calendar_features() -> list[Column]:
    angle = pmod("start", lit(DAY)) * (2 * math.pi / DAY)
    is_weekend = (weekday(utc_date("start")) >= 5).cast("double")
    return [sin(angle), cos(angle), sin(2 * angle), cos(2 * angle), is_weekend]


def _train_test_split(
    hourly_df: DataFrame,
    passthrough_cols: list[str],
    model_features: list[Column],
    train_until: int,
) -> tuple[DataFrame, DataFrame]:
    """Assemble ``model_features`` and the shared features, then split into train and test sets at ``train_until``."""
    features = array(
        *model_features,
        *_lookback_features(col("size")),
        *_lookback_features(col("activity")),
        *_calendar_features()
    )
    hour = timestamp_micros("start").alias("hour")
    features_df = checkpoint_df(
        hourly_df.select(
            "symbol",
            "start",
            hour,
            "label",
            *passthrough_cols,
            features.alias("features")
        )
    )
    features_df = features_df.withColumn("features", array_to_vector("features"))
    return features_df.filter(col("start") < train_until), features_df.filter(
        col("start") >= train_until
    )
