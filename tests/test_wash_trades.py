"""Test mirrored trade detection against a brute-force pairwise comparison, and check its shuffle volume."""

import random

import pytest

from tapewatch import schemas
from tapewatch.functions.epoch import HOUR, MINUTE, SECOND
from tapewatch.operators import wash_trades
from tests.support import assert_rows_equal, make_dataframe


def make_trade(trade_time, side, price=100.0, quantity=1.0, symbol="A"):
    return dict(
        trade_id=1,
        symbol=symbol,
        trade_time=trade_time,
        price=price,
        quantity=quantity,
        is_buyer_maker=side,
    )


def is_offsetting_pair(trade, other, max_time_gap):
    low, high = sorted([trade["price"], other["price"]])
    return (
        trade["symbol"] is not None
        and (trade["symbol"], trade["quantity"]) == (other["symbol"], other["quantity"])
        and {trade["is_buyer_maker"], other["is_buyer_maker"]} == {False, True}
        and abs(trade["trade_time"] - other["trade_time"]) <= max_time_gap
        and high <= 1.001 * low
    )


def count_shuffled_rows(node) -> int:
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


@pytest.fixture
def screen(spark, monkeypatch):
    """Provide a function that runs the wash trade screen and returns (mirrored trade count, total rows shuffled)."""
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )

    def run_screen(trades):
        result = wash_trades.wash_trade_screen(
            make_dataframe(spark, trades, schemas.TRADES_SCHEMA)
        )
        mirrored_count = sum(row.mirrored_trades for row in result.collect())
        return mirrored_count, sum(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
            for df in [*checkpointed_dfs, result]
        )

    return run_screen


@pytest.mark.parametrize(
    ("span", "crowd"), [(MINUTE, 10_000), (MINUTE, 120), (MINUTE, 0), (7, 10_000)]
)
def test_flags_match_brute_force_at_block_boundaries_with_nulls_and_duplicates(
    spark, monkeypatch, span, crowd
):
    monkeypatch.setattr(wash_trades, "_CROWDED_BLOCK", crowd)
    rng = random.Random(0)
    trades = [make_trade(None, True), make_trade(None, False)]
    for _ in range(1500):
        period = rng.choice(
            [-1, 0, 0, 0, 1, 2]
        ) * wash_trades._PERIODS_PER_BLOCK + rng.randint(-3, 2)
        trade_time = period * span + rng.choice([0, 1, span // 2, span - 1])
        price = rng.choice(
            [100.0, 100.05, 100.1, 100.11, 100.2, 250.0] * 2 + [0.0, None]
        )
        quantity = rng.choice([*map(float, range(-1, 12)), None])
        side = rng.choice([False, True] * 4 + [None])
        symbol = rng.choice(["A", "A", "A", "a", "", None])
        trades += [make_trade(trade_time, side, price, quantity, symbol)] * rng.choice(
            [1, 1, 1, 2]
        )
    valid_trades = [
        trade
        for trade in trades
        if trade["trade_time"] is not None
        and min(trade["price"] or 0, trade["quantity"] or 0) > 0
    ]
    expected = [
        (
            *trade.values(),
            any(is_offsetting_pair(trade, other, span) for other in valid_trades),
        )
        for trade in valid_trades
    ]
    assert 100 < sum(row[-1] for row in expected) < len(expected) - 100
    flagged_df = wash_trades.flag_mirrored_trades(
        make_dataframe(spark, trades, schemas.TRADES_SCHEMA), span
    )
    assert_rows_equal(flagged_df.select(*trades[0], "mirrored"), expected)


def test_finds_offsetting_pair_despite_intervening_trades_at_other_prices(screen):
    intervening_trades = [
        make_trade(HOUR, True, 200.0),
        make_trade(HOUR + 1, False, 300.0),
    ]
    mirrored_count, _ = screen(
        [
            make_trade(HOUR - 1, False),
            *intervening_trades,
            make_trade(HOUR + MINUTE - 1, True),
        ]
    )
    assert mirrored_count == 2


def test_unmatched_trades_are_shuffled_once(screen):
    trades = [
        make_trade(i * SECOND, i % 2 == 0, quantity=1.0 + i % 97) for i in range(5000)
    ]
    mirrored_count, shuffled_count = screen([*trades, make_trade(0, False)])
    assert mirrored_count == 2
    assert len(trades) <= shuffled_count < 1.1 * len(trades)


def test_skewed_block_is_pre_aggregated_before_shuffle(screen, monkeypatch):
    monkeypatch.setattr(wash_trades, "_CROWDED_BLOCK", 1000)
    mirrored_count, shuffled_count = screen(
        [make_trade(HOUR + i, i % 2 == 0) for i in range(5000)]
    )
    assert mirrored_count == 5000
    assert shuffled_count < 1000
