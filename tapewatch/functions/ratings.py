"""Liquidity and contagion scoring rules and their status tiers."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, try_divide, when

from tapewatch.functions.columns import ColumnOrName, as_column, fill_null
from tapewatch.functions.numeric import clamp, round_two_decimals


def _classify_score(
    score: ColumnOrName, upper: float, lower: float, labels: tuple[str, str, str]
) -> Column:
    score = as_column(score)
    return (
        when(score >= upper, labels[0])
        .when(score >= lower, labels[1])
        .when(score < lower, labels[2])
    )


@dataclass(frozen=True)
class LiquidityRule:
    """Scores liquidity by comparing a symbol's recent average trade value with its baseline."""

    window_trades: int = 50
    default_baseline: float = 50.0
    floor: float = 0.1
    ceiling: float = 1.0
    healthy: float = 0.8
    warning: float = 0.5

    def baseline(self, average_trade_value: ColumnOrName) -> Column:
        """Return the average trade value, falling back to the default baseline if it is null."""
        return fill_null(average_trade_value, self.default_baseline)

    def ratio(self, live_mean: ColumnOrName, baseline: ColumnOrName) -> Column:
        """Return the clamped, rounded ratio of recent to baseline trade value, or null for a zero baseline."""
        return round_two_decimals(
            clamp(try_divide(live_mean, baseline), self.floor, self.ceiling)
        )

    def status(self, ratio: ColumnOrName) -> Column:
        """Map a rounded ratio to its status label."""
        labels = ("Healthy", "Warning", "Liquidity Crisis")
        return fill_null(
            _classify_score(ratio, self.healthy, self.warning, labels), "No Data"
        )

    def badge(self, ratio: ColumnOrName) -> Column:
        """Map a rounded ratio to its badge colour."""
        return fill_null(
            _classify_score(
                ratio, self.healthy, self.warning, ("green", "yellow", "red")
            ),
            "gray",
        )


@dataclass(frozen=True)
class ContagionRule:
    """Scores a symbol pair by how far each price deviates from its historical VWAP.

    The score is published as ``correlation`` but is not a statistical correlation.
    """

    offset: float = 0.35
    gain: float = 15.0
    floor: float = 0.15
    ceiling: float = 0.99
    no_data: float = 0.5
    high: float = 0.8
    medium: float = 0.5

    @staticmethod
    def deviation(price: ColumnOrName, vwap: ColumnOrName) -> Column:
        """Return the absolute relative deviation from VWAP: 0 for a null VWAP, null for a null price or zero VWAP."""
        reference_price = coalesce(vwap, price)
        return try_divide(F.abs(as_column(price) - reference_price), reference_price)

    def score(self, deviation_a: ColumnOrName, deviation_b: ColumnOrName) -> Column:
        """Return the pair's clamped, rounded score, or the neutral ``no_data`` score if either deviation is null."""
        raw_score = (
            as_column(deviation_a) + as_column(deviation_b)
        ) * self.gain + self.offset
        return fill_null(
            round_two_decimals(clamp(raw_score, self.floor, self.ceiling)), self.no_data
        )

    def status(self, score: ColumnOrName) -> Column:
        """Map a rounded score to its status label."""
        return _classify_score(score, self.high, self.medium, ("High", "Medium", "Low"))

    def badge(self, score: ColumnOrName) -> Column:
        """Map a rounded score to its badge colour."""
        return _classify_score(
            score, self.high, self.medium, ("red", "yellow", "green")
        )


DEFAULT_LIQUIDITY_RULE = LiquidityRule()
DEFAULT_CONTAGION_RULE = ContagionRule()
