"""Validate models and estimates against brute-force results, accuracy bounds, and held-out data."""

import math
import random
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tapewatch import schemas
from tapewatch.functions.epoch import DAY, HOUR, SECOND
from tapewatch.models import analogues
from tapewatch.models.factors import market_factors
from tapewatch.models import anomalies, forecasts, regimes
from tapewatch.operators import sketches
from tapewatch.plans import contagion, history, learned
from tapewatch.sources.tables import read_table
from tests.support import (
    assert_near_rank,
    assert_rows_equal,
    make_dataframe,
    to_epoch_micros,
    collect_sorted_rows,
)

MARCH_START = to_epoch_micros("2025-03-01 00:00:00")


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_valid_trades(data_dir: str) -> pd.DataFrame:
    trades = pd.read_parquet(Path(data_dir, "trades.parquet")).query(
        "trade_time.notna() & price > 0 & quantity > 0"
    )
    trades = trades.sort_values(
        ["trade_time", "trade_id", "price"], na_position="first"
    )
    timestamps = pd.to_datetime(trades["trade_time"].astype("int64"), unit="us")
    return trades.assign(
        value=trades["price"] * trades["quantity"],
        hour=timestamps.dt.floor("h"),
        date=timestamps.dt.date,
    )


def compute_hourly_bars(data_dir: str) -> pd.DataFrame:
    aggregations = {
        "count": ("price", "size"),
        "value": ("value", "sum"),
        "close": ("price", "last"),
    }
    return (
        load_valid_trades(data_dir)
        .groupby(["symbol", "hour"])
        .agg(high=("price", "max"), low=("price", "min"), **aggregations)
    )


def compute_return_matrix(data_dir: str) -> pd.DataFrame:
    closes = compute_hourly_bars(data_dir)["close"]
    return (
        np.log(closes / closes.groupby("symbol").shift())
        .unstack("symbol")
        .dropna(how="all")
    )


def index_by_symbol_hour(df) -> pd.DataFrame:
    return (
        pd.DataFrame(collect_sorted_rows(df), columns=df.columns)
        .set_index(["symbol", "hour"])
        .sort_index()
    )


def split_train_test(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    bars = compute_hourly_bars(data_dir)
    train_bars = bars.query("hour < '2025-03-01'")
    known_symbol_bars = bars[
        bars.index.isin(train_bars.index.get_level_values("symbol"), level="symbol")
    ]
    return train_bars, known_symbol_bars.query("hour >= '2025-03-01'")


def test_centrality_matches_random_walk_stationary_distribution(spark, data_dir):
    correlation = compute_return_matrix(data_dir).corr(min_periods=5)
    symbols = correlation.columns
    symbol_count = len(correlation)
    weights = np.where(
        (correlation >= 0.5) & ~np.eye(symbol_count, dtype=bool), correlation, 0.0
    )
    degrees = (weights > 0).sum(axis=1)
    weights[degrees == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    pagerank = np.linalg.solve(
        np.eye(symbol_count) - 0.85 * transition_matrix.T,
        np.full(symbol_count, 0.15 / symbol_count),
    )
    assert degrees.any()
    assert_rows_equal(
        contagion.contagion_centrality(spark, data_dir),
        zip(symbols, degrees.tolist(), pagerank.tolist()),
    )


def test_factors_match_leading_eigenvectors(spark, data_dir):
    returns = compute_return_matrix(data_dir).fillna(0.0)
    returns = returns.loc[:, returns.nunique() > 1]
    eigenvalues, eigenvectors = np.linalg.eigh(np.corrcoef(returns.T))
    result = learned.market_factors(spark, data_dir).toPandas()
    assert len(result) == 3 * len(eigenvalues)
    for factor_no, factor in result.set_index("symbol").groupby("factor"):
        loadings = factor["loading"][returns.columns].to_numpy()
        expected = eigenvectors[:, -factor_no]
        assert factor["variance_share"].to_numpy() == pytest.approx(
            eigenvalues[-factor_no] / len(eigenvalues)
        )
        assert loadings == pytest.approx(
            expected * np.sign(expected @ loadings), abs=1e-6
        )


def test_factors_match_svd_for_6000_symbols(spark):
    rng = np.random.default_rng(0)
    returns = 0.01 * (
        rng.normal(size=(6000, 3)) * [3, 2, 1] @ rng.normal(size=(3, 70))
        + rng.normal(size=(6000, 70))
    )
    prices = np.exp(np.pad(returns.cumsum(axis=1), [(0, 0), (1, 0)]))
    symbol, hour = np.indices(prices.shape).reshape(2, -1)
    columns = {
        "symbol": symbol.astype(str),
        "trade_time": hour * 3_600_000_000,
        "price": prices.ravel(),
    }
    trades = spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "1d AS quantity", "0L AS trade_id"
    )
    result = market_factors(trades)
    centred = returns - returns.mean(axis=1, keepdims=True)
    left_vectors, singular_values, _ = np.linalg.svd(
        centred / np.linalg.norm(centred, axis=1, keepdims=True), full_matrices=False
    )
    for factor_no, factor in result.toPandas().groupby("factor"):
        loadings = factor["loading"].to_numpy()
        expected = left_vectors[factor["symbol"].astype(int), factor_no - 1]
        assert factor["variance_share"].to_numpy() == pytest.approx(
            [singular_values[factor_no - 1] ** 2 / 6000] * 6000
        )
        assert loadings == pytest.approx(
            expected * np.sign(expected @ loadings), abs=1e-6
        )


def test_analogues_are_nearest_neighbours_among_earlier_windows(spark, monkeypatch):
    monkeypatch.setattr(analogues, "PATTERNS_PER_BLOCK", 1)
    rng = np.random.default_rng(0)
    historical_prices = {
        symbol: np.exp(rng.normal(size=30)).tolist() for symbol in "AB"
    }
    live_prices = {
        symbol: np.exp(rng.normal(size=size)).tolist()
        for symbol, size in [("A", 6), ("C", 4), ("D", 3)]
    }
    schema = "symbol string, trade_time bigint, price double, quantity double, trade_id bigint, seq_no bigint"
    trades = [
        (s, hour * 3_600_000_000, p, 1.0, 0, 0)
        for s in historical_prices
        for hour, p in enumerate(historical_prices[s])
    ]
    live_trades = [
        (s, hour * 3_600_000, p, 1.0, 0, 0)
        for s in live_prices
        for hour, p in enumerate(live_prices[s], 20)
    ]
    expected = []
    for symbol, start_hour in [("A", 23), ("C", 21)]:
        pattern = np.diff(np.log(live_prices[symbol][-4:]))
        candidates = [
            (
                float(np.linalg.norm(np.diff(np.log(p[end - 3 : end + 1])) - pattern)),
                match_symbol,
                end,
                p[end + 1] / p[end],
            )
            for match_symbol, p in historical_prices.items()
            for end in range(3, start_hour - 1)
        ]
        expected += [
            (symbol, rank, *candidate)
            for rank, candidate in enumerate(sorted(candidates)[:5], 1)
        ]
    result = analogues.find_historical_analogues(
        make_dataframe(spark, live_trades, schema),
        make_dataframe(spark, trades, schema),
        length=3,
    )
    hour_expr = "unix_seconds(match_hour) div 3600"
    assert_rows_equal(
        result.selectExpr(
            "symbol", "rank", "distance", "match_symbol", hour_expr, "next_move"
        ),
        expected,
    )


def test_garch_fit_is_no_worse_than_grid_search(spark, data_dir):
    grid = [(a / 20, b / 20) for a in range(20) for b in range(20 - a)]
    squared_by_symbol = {
        symbol: column.dropna().to_numpy() ** 2
        for symbol, column in compute_return_matrix(data_dir).items()
    }
    fits = learned.garch_volatility_fit(spark, data_dir).collect()
    assert {fit.symbol for fit in fits} == {
        symbol for symbol, sq in squared_by_symbol.items() if len(sq) >= 30 and sq.any()
    }
    for fit in fits:
        squared_returns = squared_by_symbol[fit.symbol]
        alpha, beta = np.array([(fit.alpha, fit.beta), *grid]).T
        variance, loss = squared_returns.mean(), 0
        for squared_return in squared_returns:
            loss = loss + (np.log(variance) + squared_return / variance) / len(
                squared_returns
            )
            variance = (
                (1 - alpha - beta) * squared_returns.mean()
                + alpha * squared_return
                + beta * variance
            )
        assert (fit.return_count, fit.mean_square) == (
            len(squared_returns),
            pytest.approx(squared_returns.mean()),
        )
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        assert loss[0] <= loss.min() + 1e-9


def test_regimes_are_compact_clusters(spark, data_dir):
    bars = compute_hourly_bars(data_dir)
    result = index_by_symbol_hour(learned.market_regimes(spark, data_dir))
    features = np.column_stack(
        [bars["count"], bars["value"] / bars["count"], bars["high"] / bars["low"]]
    )
    assert list(result.index) == list(bars.index)
    np.testing.assert_allclose(result.drop(columns="regime"), features)
    scaled = (np.log(features) - np.log(features).mean(0)) / np.log(features).std(0)
    labels = result["regime"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    squared_distances = np.array(
        [((scaled - scaled[labels == label].mean(0)) ** 2).sum(1) for label in range(4)]
    )
    assert (squared_distances.argmin(0) == labels).mean() >= 0.95
    assert np.choose(labels, squared_distances).sum() <= 0.65 * (scaled**2).sum()


@pytest.mark.parametrize("kinds", [1, 2])
def test_regimes_handle_fewer_distinct_points_than_clusters(spark, kinds):
    rows = [
        {
            "symbol": "A",
            "price": 1.0,
            "quantity": 1.0 + n % kinds,
            "trade_time": n * HOUR,
        }
        for n in range(6)
    ]
    assert (
        regimes.market_regimes(make_dataframe(spark, rows, schemas.TRADES_SCHEMA))
        .select("regime")
        .distinct()
        .count()
        == kinds
    )


def test_crisis_forecast_beats_base_rate_on_held_out_hours(spark, sample_dir):
    train_bars, test_bars = split_train_test(sample_dir)
    totals = train_bars.groupby("symbol").sum()
    train_labels, test_labels = (
        bars["value"] / bars["count"] / (totals["value"] / totals["count"]) < 0.5
        for bars in (train_bars, test_bars)
    )
    result = index_by_symbol_hour(learned.liquidity_crisis_forecast(spark, sample_dir))
    assert result["crisis"].to_dict() == test_labels.to_dict()
    assert result["probability"].between(0, 1).all()
    brier_score = ((result["probability"] - result["crisis"]) ** 2).mean()
    assert brier_score <= 0.97 * ((train_labels.mean() - test_labels) ** 2).mean()


def test_volume_forecast_beats_per_symbol_mean_on_held_out_hours(spark, sample_dir):
    train_log_volume, test_log_volume = (
        np.log(bars["value"]) for bars in split_train_test(sample_dir)
    )
    result = index_by_symbol_hour(learned.hourly_volume_forecast(spark, sample_dir))
    assert result["log_volume"].to_dict() == pytest.approx(test_log_volume.to_dict())
    mse = ((result["forecast"] - result["log_volume"]) ** 2).mean(skipna=False)
    assert (
        mse
        <= 0.98
        * ((test_log_volume - train_log_volume.groupby("symbol").mean()) ** 2).mean()
    )


@pytest.mark.parametrize(
    "forecast", [forecasts.crisis_forecast, forecasts.volume_forecast]
)
def test_forecast_has_no_lookahead_leakage(spark, odd_dir, forecast):
    trades = read_table(spark, odd_dir, "trades")
    cutoff = MARCH_START + DAY
    perturbed = trades.withColumn(
        "quantity",
        col("quantity") * when(col("trade_time") >= cutoff, 0.01).otherwise(1),
    )
    before, after = (
        index_by_symbol_hour(forecast(df, MARCH_START)).iloc[:, -1]
        for df in (trades, perturbed)
    )
    up_to_cutoff = before.index.get_level_values("hour") <= pd.Timestamp(
        cutoff, unit="us"
    )
    np.testing.assert_allclose(
        before[up_to_cutoff], after[up_to_cutoff], atol=1e-9, equal_nan=False
    )
    assert not np.allclose(before[~up_to_cutoff], after[~up_to_cutoff])


def test_injected_anomalies_are_detected_and_attributed_to_features(spark):
    rng = random.Random(3)
    price = 100.0
    trade_time = MARCH_START
    trades = []
    for trade_id in range(3000):
        price *= math.exp(rng.gauss(0, 0.001)) * (1.05 if trade_id == 2500 else 1)
        trade_time += int(rng.lognormvariate(0, 0.5) * SECOND) + (
            HOUR if trade_id == 2700 else 0
        )
        trades.append(
            (
                trade_id,
                price,
                rng.lognormvariate(0, 0.5) * (1000 if trade_id == 2300 else 1),
                trade_time,
            )
        )
    historical_df = make_dataframe(
        spark,
        [(n, p, q, None, t, None, None, "A") for n, p, q, t in trades[:2000]],
        schemas.TRADES_SCHEMA,
    )
    live_rows = [(n, "A", p, q, t // 1000, n, t) for n, p, q, t in trades[2000:]] + [
        (1, "NEW", 1.0, 0.0, 1, None, 1)
    ]
    scores = anomalies.score_anomalies(
        make_dataframe(spark, live_rows, schemas.LIVE_TRADES_SCHEMA),
        anomalies.build_baseline_profiles(historical_df),
    )
    assert_rows_equal(
        scores.where("is_anomaly").select("seq_no", "main_trait", "own_profile"),
        [
            (1, "size", False),
            (2300, "size", True),
            (2500, "price", True),
            (2700, "timing", True),
        ],
    )


def test_every_complete_live_record_gets_a_finite_anomaly_score(spark, odd_dir):
    live_trades = (
        pd.read_parquet(Path(odd_dir, "live_trades.parquet"))
        .drop(columns="trade_id")
        .dropna()
    )
    scores = learned.trade_anomaly_scores(spark, odd_dir).toPandas()
    assert sorted(scores["seq_no"]) == sorted(live_trades["seq_no"])
    assert np.isfinite(scores["anomaly_score"]).all()


def test_value_quantiles_are_within_rank_tolerance(spark, data_dir):
    trades = load_valid_trades(data_dir)
    values = trades.groupby(["symbol", trades["hour"].dt.strftime("%Y-%m")])[
        "value"
    ].agg(sorted)
    result = collect_sorted_rows(history.approx_trade_value_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == [
        (*key, len(group)) for key, group in values.items()
    ]
    for symbol, month, _, *estimates in result:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert_near_rank(estimate, values[symbol, month], quantile, 0.001)


def test_price_levels_approximate_exact_distinct_counts(spark, data_dir):
    daily_prices = (
        load_valid_trades(data_dir)
        .groupby(["symbol", "date"])["price"]
        .agg(list)
        .to_dict()
    )
    result = collect_sorted_rows(history.approx_weekly_price_levels(spark, data_dir))
    assert [row[:2] for row in result] == sorted(daily_prices)
    for symbol, date, weekly_trade_count, price_levels in result:
        prices = [
            price
            for days_ago in range(7)
            for price in daily_prices.get((symbol, date - timedelta(days_ago)), [])
        ]
        assert weekly_trade_count == len(prices)
        assert price_levels == pytest.approx(len(set(prices)), rel=0.05, abs=2)


def test_sketches_stay_accurate_at_high_cardinality(spark):
    row_count = 2_000_000
    trades = spark.range(row_count, numPartitions=70).selectExpr(
        "'A' AS symbol",
        "id AS trade_time",
        f"double(id * 7919 % {row_count} + 1) AS price",
        "1D AS quantity",
    )
    quantiles = sketches.estimate_value_quantiles(trades).first()
    assert quantiles.trade_count == row_count
    assert quantiles[-3:] == pytest.approx(
        (0.5 * row_count, 0.9 * row_count, 0.99 * row_count), abs=0.001 * row_count
    )
    daily_sketches = sketches.build_daily_price_sketches(trades)
    assert len(daily_sketches.first().prices) < 20_000
    assert sketches.estimate_trailing_distinct_prices(
        daily_sketches
    ).first().price_levels == pytest.approx(row_count, rel=0.05)
