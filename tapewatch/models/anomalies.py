"""Anomaly scoring of live trades against per-symbol baselines from the archive.

Each trade is scored on three features:

* ``size``: the log of its value;
* ``price``: the log return since the symbol's previous distinct trade timestamp;
* ``timing``: the log of the milliseconds since that timestamp.

Each feature's median and spread are estimated per symbol from the archive. Both come from quantiles,
so they are robust to price and size outliers in the archive itself.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    log,
    percentile_approx,
    sqrt,
    struct,
)

from tapewatch.functions.columns import fill_null
from tapewatch.functions.epoch import MILLISECOND
from tapewatch.functions.numeric import floor_div
from tapewatch.operators.ordered import WindowFrame, RunningTotal, with_running_totals
from tapewatch.operators.sketches import build_quantile_sketches
from tapewatch.operators.trades import (
    filter_complete_records,
    trade_value,
    filter_valid_trades,
)
from tapewatch.workspace import checkpoint_df, prepare_lookup_side

# Minimum spread per feature, so that a symbol with no historical variance doesn't flag every change.
MIN_SPREAD = {"size": 0.1, "price": 1e-4, "timing": 0.1}
ANOMALY_THRESHOLD = 5.0
MIN_PROFILE_TRADES = 30

# The 5th and 95th percentiles of a normal distribution lie this many standard deviations apart.
_QUANTILES = [0.05, 0.5, 0.95]
_DEVIATIONS_APART = 3.29
# Lower bound for prices and values. Non-positive ones have no log and should score as extreme outliers.
_EPSILON = 1e-12


def build_baseline_profiles(trades: DataFrame) -> DataFrame:
    """Compute ``<feature>_centre`` and ``<feature>_spread`` for every symbol with enough archived trades."""
    # Truncate archive timestamps to match the live stream's millisecond precision.
    ticks = filter_valid_trades(trades).withColumn(
        "trade_time", floor_div("trade_time", MILLISECOND)
    )
    feature_cols = [f"{feature}_trait" for feature in MIN_SPREAD]
    sketches = build_quantile_sketches(
        _with_features(ticks, "trade_id"), ["symbol"], feature_cols
    )
    stat_cols = []
    for feature, min_spread in MIN_SPREAD.items():
        low, median, high = (
            kll_sketch_get_quantile_double(f"{feature}_trait", lit(q))
            for q in _QUANTILES
        )
        spread = greatest((high - low) / _DEVIATIONS_APART, lit(min_spread))
        stat_cols += [
            median.alias(f"{feature}_centre"),
            spread.alias(f"{feature}_spread"),
        ]
    return sketches.filter(
        kll_sketch_get_n_double("timing_trait") >= MIN_PROFILE_TRADES
    ).select("symbol", *stat_cols)


def score_anomalies(
    live: DataFrame, profiles: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score every complete live record.

    ``<feature>_score`` is the feature's robust z-score, and ``anomaly_score`` is the Euclidean norm
    of the three scores. A symbol without a profile falls back to the market's median profile and has
    ``own_profile`` set to false. A feature that can't be computed scores 0.
    """
    profiles = checkpoint_df(profiles)
    stat_cols = [name for name in profiles.columns if name != "symbol"]
    market_profile = profiles.agg(
        *[percentile_approx(name, 0.5).alias(name) for name in stat_cols]
    ).first()
    baseline = {name: coalesce(name, lit(market_profile[name])) for name in stat_cols}
    scores = {
        feature: fill_null(
            (col(f"{feature}_trait") - baseline[f"{feature}_centre"])
            / baseline[f"{feature}_spread"],
            0.0,
        )
        for feature in MIN_SPREAD
    }
    anomaly_score = sqrt(sum(score * score for score in scores.values()))
    top_feature = greatest(
        *[
            struct(F.abs(score), lit(feature).alias("trait"))
            for feature, score in scores.items()
        ]
    )
    records = _with_features(filter_complete_records(live), "seq_no").join(
        prepare_lookup_side(profiles), "symbol", "left"
    )
    return records.select(
        *("seq_no", "symbol", "trade_time", "price", "quantity"),
        *[score.alias(f"{feature}_score") for feature, score in scores.items()],
        anomaly_score.alias("anomaly_score"),
        (anomaly_score > threshold).alias("is_anomaly"),
        top_feature["trait"].alias("main_trait"),
        col("size_spread").isNotNull().alias("own_profile"),
    )


def _with_features(ticks: DataFrame, tiebreaker_col: str) -> DataFrame:
    ticks = ticks.withColumn("log_price", log(greatest("price", lit(_EPSILON))))
    previous_tick = RunningTotal(
        F.max, struct("trade_time", tiebreaker_col, "log_price"), WindowFrame.BEFORE
    )
    return with_running_totals(
        ticks, ["symbol"], "trade_time", {"previous": previous_tick}
    ).withColumns(
        {
            "size_trait": log(greatest(trade_value(), lit(_EPSILON))),
            "price_trait": col("log_price") - col("previous.log_price"),
            "timing_trait": log(col("trade_time") - col("previous.trade_time")),
        }
    )
