"""Test the physical plan properties that performance on large tables depends on."""

import re

import pytest

from tapewatch.operators.bars import build_candles
from tapewatch.operators.statistics import compute_hourly_statistics
from tapewatch.plans.catalog import QUERIES
from tapewatch.sources.tables import read_table


@pytest.fixture
def plan(spark, sample_dir, capsys):
    """Provide a function that returns the formatted physical plan of a DataFrame or named query."""

    def explain(query) -> str:
        (
            QUERIES[query](spark, sample_dir) if isinstance(query, str) else query
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan_text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    ["symbol_summary", "monthly_vwap", "monthly_volatility", "taker_flow_imbalance"],
)
def test_view_uses_one_scan_and_one_shuffle_with_partial_hash_aggregation(plan, name):
    nodes = [
        node
        for node in operators(plan(name))
        if node not in ("Project", "Filter", "AdaptiveSparkPlan")
    ]
    assert nodes == ["Scan", "HashAggregate", "Exchange", "HashAggregate"]


def test_hourly_statistics_plan_has_no_sort(spark, sample_dir, plan):
    assert "Sort" not in plan(
        compute_hourly_statistics(read_table(spark, sample_dir, "trades"))
    )


def test_scan_uses_column_pruning_and_predicate_pushdown(plan):
    plan_text = plan("baseline_drift")
    assert (
        "ReadSchema: struct<price:double,quantity:double,trade_time:bigint,symbol:string>"
        in plan_text
    )
    assert "GreaterThan(price,0.0), GreaterThan(quantity,0.0)" in plan_text


@pytest.mark.parametrize("name", ["latest_50_items", "live_ticker", "top_trades"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    nodes = operators(plan(name))
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")


@pytest.mark.parametrize(
    "name",
    [
        "rolling_50_trades",
        "rolling_5min_trades",
        "intraday_running_vwap",
        "order_sweeps",
    ],
)
def test_trade_level_queries_shuffle_once(plan, name):
    assert operators(plan(name)).count("Exchange") == 1


def test_candles_of_all_resolutions_share_one_scan(spark, sample_dir, plan):
    result = build_candles(read_table(spark, sample_dir, "trades"))
    result.toArrow()
    final_plan, _ = plan(result).split("== Initial Plan ==")
    assert final_plan.count("Scan parquet") == 1
