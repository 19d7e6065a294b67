"""Tests with hand-calculated expected results, to catch bugs shared by a query and its SQL equivalent."""

import math
from datetime import date
from itertools import accumulate

import pytest

from tapewatch import schemas
from tapewatch.functions.epoch import DAY, HOUR, MINUTE
from tapewatch.operators import (
    backtests,
    order_flow,
    panels,
    quality,
    risk,
    rolling,
    views,
)
from tapewatch.operators.statistics import (
    compute_hourly_statistics,
    merge_statistics,
    compute_monthly_statistics,
)
from tests.support import (
    QUERIES,
    assert_rows_equal,
    make_dataframe,
    to_epoch_micros,
    collect_sorted_rows,
    write_tables,
)

MARCH_START = to_epoch_micros("2025-03-01 00:00:00")
BUY, SELL = False, True


def make_trade(offset, price, quantity=1.0, side=None, **overrides):
    """Build a trade record timestamped ``offset`` microseconds after ``MARCH_START``."""
    trade_time = None if offset is None else MARCH_START + offset
    return {
        "symbol": "A",
        "trade_time": trade_time,
        "price": price,
        "quantity": quantity,
        "is_buyer_maker": side,
    } | overrides


def make_trades_df(spark, *trades):
    return make_dataframe(spark, trades, schemas.TRADES_SCHEMA)


def make_trades_from_returns(symbol, interval, log_returns):
    """Build trades ``interval`` microseconds apart whose prices start at 1 and follow ``log_returns``."""
    log_prices = accumulate(log_returns, initial=0)
    return [
        make_trade(i * interval, math.exp(log_price), symbol=symbol)
        for i, log_price in enumerate(log_prices)
    ]


def live(seq_no, offset, price, **overrides):
    return make_trade(offset, price, seq_no=seq_no, **overrides) | {
        "trade_time": (MARCH_START + offset) // 1000
    }


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given tables and runs a named query on them."""
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_tables(tables, tmp_path)
    )


def test_open_and_close_order_by_time_then_id_including_null_prices(spark):
    opening_trades = [make_trade(0, 5.0, trade_id=1), make_trade(0, None)]
    monthly_stats = compute_monthly_statistics(
        make_trades_df(
            spark,
            *opening_trades,
            make_trade(1, 9.0, trade_id=2),
            make_trade(1, 4.0, trade_id=3),
            make_trade(None, 7.0, 0.0),
        )
    )
    assert_rows_equal(
        views.ohlcv(monthly_stats), [("A", "2025-03", None, 9.0, 4.0, 4.0, 4.0)]
    )
    assert_rows_equal(
        views.vwap(monthly_stats), [("A", "2025-03", 4.5), ("A", None, None)]
    )


def test_merged_variance_is_numerically_stable_for_large_near_constant_prices(spark):
    hourly_stats = compute_hourly_statistics(
        make_trades_df(
            spark, *[make_trade(i // 2 * HOUR, 1e9 + i / 8) for i in range(5)]
        )
    )
    result = views.volatility(merge_statistics(hourly_stats, "symbol"), "trade_count")
    assert_rows_equal(result.select("price_variance"), [(2.5 / 64,)])


def test_liquidity_health_treats_null_volume_as_zero_in_latest_fifty_records(spark):
    volumes = [9999.0, *[60.0, None] * 25]
    rows = [("A", trade_time, volume) for trade_time, volume in enumerate(volumes)]
    items = make_dataframe(
        spark, rows, "symbol string, trade_time bigint, volume_usd double"
    )
    empty_baselines = make_dataframe(spark, [], schemas.DEFAULT_BASELINES_SCHEMA)
    markets = make_dataframe(spark, [("A", 1)], schemas.MARKETS_SCHEMA)
    assert_rows_equal(
        panels.liquidity_health(items, empty_baselines, markets),
        [("A", 0.6, "Warning", "yellow", 50.0)],
    )


def test_max_drawdown_is_measured_from_prior_peak_only(spark):
    prices = [50.0, 100.0, 60.0, 200.0, 120.0, 150.0]
    trades = make_trades_df(
        spark, *[make_trade(i * 25 * MINUTE, price) for i, price in enumerate(prices)]
    )
    assert_rows_equal(
        risk.compute_max_drawdown(trades),
        [("A", "2025-03", 100.0, 60.0, MARCH_START + 50 * MINUTE, 0.4)],
    )


def test_price_impact_window_excludes_trade_timestamp_and_includes_horizon(spark):
    trades = make_trades_df(
        spark,
        make_trade(-HOUR, 8.0),
        make_trade(0, 9.0),
        make_trade(0, 10.0, 500.0),
        make_trade(MINUTE, 12.0),
        make_trade(HOUR, 1.0),
    )
    assert_rows_equal(
        rolling.compute_price_impact(trades),
        [("A", None, MARCH_START, 5000.0, 8.0, 12.0, 1.5)],
    )


def test_effective_spread_compares_buy_and_sell_prices_within_same_minute(spark):
    trades = make_trades_df(
        spark,
        make_trade(0, 100.5, 3.0, BUY),
        make_trade(1, 99.5, 1.0, SELL),
        make_trade(MINUTE, 500.0, 1.0, BUY),
    )
    assert_rows_equal(
        order_flow.estimate_effective_spread(trades),
        [("A", date(2025, 3, 1), 1, 100.0)],
    )


def test_flow_impact_recovers_known_slope(spark):
    buy_price = math.exp(0.002)
    sell_price = math.exp(-0.004)
    trades = make_trades_df(
        spark,
        make_trade(0, 1.0),
        make_trade(HOUR, buy_price, 1e6 / buy_price, BUY),
        make_trade(2 * HOUR, sell_price, 3e6 / sell_price, SELL),
    )
    assert_rows_equal(
        order_flow.estimate_flow_impact(trades), [("A", "2025-03", 2, 20.0)]
    )


def test_toxicity_bucket_size_uses_trading_days_not_archive_date_range(spark):
    balanced_trades = [
        make_trade(-MARCH_START, 1.0, 10.0, BUY),
        make_trade(-MARCH_START, 1.0, 10.0, SELL),
    ]
    trades = make_trades_df(
        spark,
        *balanced_trades,
        make_trade(0, 1.0, 15.0, BUY),
        make_trade(MINUTE, 1.0, 5.0, SELL),
    )
    toxicity = order_flow.compute_flow_toxicity(trades, buckets_per_day=2)
    assert_rows_equal(
        toxicity, [("A", date(1970, 1, 1), 2.0, 0.0), ("A", date(2025, 3, 1), 2.0, 0.5)]
    )


def test_tail_risk_distinguishes_market_correlated_asset_from_hedge(spark):
    returns = {"follower": [-0.4, -0.2, 0.1, 0.3], "hedge": [0.1, 0.0, -0.05, -0.15]}
    rows = [
        (symbol, hour, value)
        for symbol, values in returns.items()
        for hour, value in enumerate(values)
    ]
    result = risk.compute_tail_risk(
        make_dataframe(spark, rows, "symbol string, start bigint, log_return double"),
        tail=0.5,
    )
    assert_rows_equal(
        result, [("follower", 0.2, 0.3, 2, 0.3), ("hedge", 0.05, 0.1, 2, -0.05)]
    )


def test_market_stress_compares_each_symbol_to_its_previous_month_baseline(spark):
    trades = make_trades_df(
        spark,
        make_trade(-1, 1000.0),
        make_trade(0, 100.0),
        make_trade(0, 100.0, symbol="B"),
        make_trade(0, 25.0, symbol="C"),
    )
    assert_rows_equal(
        backtests.market_stress(trades).drop("hour"),
        [(1, 0, 0.0, 20.0), (3, 1, 1 / 3, 0.5)],
    )


def test_repair_corrects_outlier_price_but_ignores_quantity_mismatch(spark):
    raw_rows = [
        (0, 10.0, 2.0),
        (1, 99.0, 2.0),
        (2, 10.0, 8.0),
        (3, None, 2.0),
        (MARCH_START // 1000 + 1 - MARCH_START, 10.0, 2.0),
    ]
    repaired = quality.repair_trades(
        make_trades_df(
            spark, *[make_trade(*row, quote_quantity=20.0) for row in raw_rows]
        )
    )
    assert_rows_equal(
        repaired.select("trade_time", "price"),
        [(MARCH_START + offset, 10.0) for offset in (0, 1, 2, 3, 1000)],
    )


def make_price_shock_trades(**minutes_by_symbol):
    log_returns = {
        symbol: [0.1 * (minute in shock_minutes) for minute in range(1, 200)]
        for symbol, shock_minutes in minutes_by_symbol.items()
    }
    return [
        row
        for symbol in log_returns
        for row in make_trades_from_returns(symbol, MINUTE, log_returns[symbol])
    ]


def test_shock_spillover_matches_shocks_one_to_sixty_minutes_later(run):
    result = run(
        "shock_spillover", trades=make_price_shock_trades(A=[10, 100], B=[70, 100, 161])
    )
    assert_rows_equal(result, [("A", "B", 2, 1, 0.5), ("B", "A", 3, 1, 1 / 3)])


def test_shock_cascade_propagates_through_watch_pairs_within_fifteen_minutes(run):
    trades = make_price_shock_trades(A=[10], B=[25], C=[40, 56], D=[25])
    pairs = [(1, "A", "B"), (2, "C", "B")]
    result = run("shock_cascades", trades=trades, watch_pairs=pairs)
    minute_offset_exprs = [
        f"(unix_micros({column}) - {MARCH_START}) div {MINUTE}"
        for column in ("first_minute", "last_minute")
    ]
    actual = result.selectExpr(
        "origin_symbol", *minute_offset_exprs, "shock_count", "symbol_count"
    )
    assert_rows_equal(
        actual, [("A", 10, 40, 3, 3), ("C", 56, 56, 1, 1), ("D", 25, 25, 1, 1)]
    )


def test_positive_lag_means_first_symbol_leads(run):
    log_returns = [0.1, -0.3, 0.2, 0.5, -0.1]
    trades = make_trades_from_returns(
        "A", HOUR, log_returns
    ) + make_trades_from_returns("B", HOUR, [0, 0, *log_returns])
    result = run("pair_lead_lag", trades=trades, watch_pairs=[(1, "A", "B")])
    assert_rows_equal(
        result.filter("lag_hours IN (-2, 2, 3)"),
        [(1, -2, 3, None), (1, 2, 5, 1.0), (1, 3, 4, None)],
    )


def test_ewma_volatility_continues_across_day_boundaries_and_trading_gaps(run):
    result = run(
        "ewma_volatility",
        trades=make_trades_from_returns("A", 10 * HOUR, [0.1, -0.2, 0.3]),
    )
    assert_rows_equal(
        result,
        [
            ("A", date(2025, 3, 1), 2, 0.0118**0.5),
            ("A", date(2025, 3, 2), 1, 0.016492**0.5),
        ],
    )


def test_ewma_volatility_matches_recursive_formula_beyond_lookback_window(spark):
    decay = 0.01
    log_returns = [0.1 * math.sin(day) for day in range(1, 400)]
    variances = accumulate(
        [value**2 for value in log_returns],
        lambda acc, x: decay * acc + (1 - decay) * x,
    )
    result = risk.ewma_volatility(
        make_trades_df(spark, *make_trades_from_returns("A", DAY, log_returns)), decay
    )
    assert [row[-1] for row in collect_sorted_rows(result)] == pytest.approx(
        [variance**0.5 for variance in variances], rel=1e-9
    )


def test_reconciliation_matches_any_trade_version_on_overlapping_days_only(run):
    archived_trades = [
        make_trade(0, price, trade_id=trade_id)
        for trade_id, price in [(1, 5.0), (1, 6.0), (2, 5.0), (3, 5.0)]
    ]
    live_rows = [
        (0, 6.0, 1),
        (0, 7.0, 2),
        (0, 5.0, 4),
        (0, 5.0, 4),
        (0, 5.0, 5),
        (DAY, 5.0, 3),
    ]
    live_trades = [
        live(seq_no, offset, price, trade_id=trade_id)
        for seq_no, (offset, price, trade_id) in enumerate(live_rows)
    ]
    result = run(
        "batch_speed_reconcile", trades=archived_trades, live_trades=live_trades
    )
    assert_rows_equal(result, [("A", date(2025, 3, 1), 1, 1, 1, 2)])


def test_daily_view_uses_latest_live_records_after_global_archive_cutoff(run):
    archived_trades = [make_trade(0, 2.0), make_trade(HOUR, 9.0, symbol="B")]
    live_trades = [
        live(1, HOUR, 100.0),
        live(2, 2 * HOUR, 50.0),
        live(3, 2 * HOUR, 4.0),
    ]
    result = run(
        "merged_daily_view", trades=archived_trades, live_trades=live_trades
    ).drop("trade_date")
    assert_rows_equal(
        result, [("A", 1, 1, 2.0, 3.0, 4.0, 2.0), ("B", 1, 0, 1.0, 9.0, 9.0, 9.0)]
    )


def test_contagion_history_compares_forward_filled_prices_to_previous_month(run):
    trades = [
        make_trade(-2 * HOUR, 100.0),
        make_trade(-HOUR, 50.0, symbol="B"),
        make_trade(0, 102.0),
        make_trade(HOUR, 49.5, symbol="B"),
    ]
    result = run(
        "contagion_history", trades=trades, watch_pairs=[(1, "A", "B")]
    ).orderBy("hour")
    assert [row[2:] for row in result.collect()] == [
        (0.5, "Medium"),
        (0.35, "Low"),
        (0.65, "Medium"),
        (0.8, "High"),
    ]


def test_ingest_rate_counts_distinct_records_in_minute_ending_at_probe(run):
    arrivals = [(1, 0), (2, 1), (3, 5), (3, 5), (4, MINUTE)]
    records = [
        {"seq_no": seq_no, "arrived_at": MARCH_START + offset}
        for seq_no, offset in arrivals
    ]
    responses = enumerate(
        [(MINUTE, 10.0), (MINUTE, 30.0), (MINUTE, None), (2 * MINUTE, 7.0)]
    )
    probes = [
        {
            "probe_id": probe_id,
            "finished_at": MARCH_START + offset,
            "response_ms": response_ms,
        }
        for probe_id, (offset, response_ms) in responses
    ]
    result = run("latency_by_ingest_rate", stream_records=records, api_probes=probes)
    assert_rows_equal(result, [(0, 1, 0, 7.0, 7.0), (2, 3, 1, 20.0, 30.0)])


def test_liquidation_includes_all_trades_at_completion_timestamp(run):
    trades = [
        make_trade(0, 4000.0),
        make_trade(HOUR, 6000.0),
        make_trade(HOUR, 2000.0),
        make_trade(HOUR + 1, 1000.0),
    ]
    result = (
        run("liquidation_horizon", trades=trades)
        .filter("position_usd = 1000")
        .drop("hour", "position_usd")
    )
    assert_rows_equal(
        result,
        [("A", MARCH_START + HOUR, 3, 4000.0, 2000.0), ("A", None, 3, 3000.0, 1000.0)],
    )


def test_wash_trade_screen_matches_within_time_and_price_tolerance_across_months(run):
    trades = [
        make_trade(-1, 100.0, side=BUY),
        make_trade(MINUTE - 1, 100.0, side=SELL),
        make_trade(MINUTE, 100.0, side=SELL),
    ]
    result = run("wash_trade_screen", trades=[*trades, make_trade(0, 200.0, side=SELL)])
    assert_rows_equal(
        result, [("A", "2025-02", 1, 1, 1.0, None), ("A", "2025-03", 3, 1, 0.25, 150.0)]
    )


def test_market_index_forward_fills_inactive_constituents_and_chain_links_months(run):
    trades = [
        make_trade(-1, 30.0),
        make_trade(-1, 10.0, symbol="B"),
        make_trade(0, 60.0),
        make_trade(31 * DAY, 30.0),
    ]
    result = run("market_index", trades=trades, markets=[("A", 1), ("B", 2)])
    assert_rows_equal(result.drop("hour"), [(2, 1, 175.0), (1, 1, 87.5)])
