"""Boundary-value tests for column functions."""

from datetime import date

from pyspark.sql.functions import lit, struct, timestamp_micros, unix_micros

from tapewatch.functions import epoch
from tapewatch.functions.numeric import floor_div, round_two_decimals
from tapewatch.functions.ratings import DEFAULT_CONTAGION_RULE, DEFAULT_LIQUIDITY_RULE
from tests.support import make_dataframe, to_epoch_micros


def assert_expression_results(spark, input_type: str, expression, cases: dict) -> None:
    """Assert that an expression over column ``x`` maps each input in ``cases`` to its expected value."""
    rows = (
        make_dataframe(spark, [(value,) for value in cases], f"x {input_type}")
        .select("x", expression)
        .collect()
    )
    assert dict(rows) == cases


def test_rounding_is_half_up_despite_floating_point_error(spark):
    cases = {
        0.495: 0.5,
        0.145: 0.15,
        0.125: 0.13,
        0.7949999: 0.79,
        0.35 + 0.445: 0.8,
        -0.125: -0.13,
        None: None,
    }
    assert_expression_results(spark, "double", round_two_decimals("x"), cases)


def test_floor_division_is_exact(spark):
    assert_expression_results(
        spark,
        "bigint",
        floor_div("x", 7),
        {x: x // 7 for x in (-8, -7, -1, 0, 6, 7, 2**63 - 1, -(2**63))},
    )


def test_calendar_columns_are_utc(spark):
    march_start = to_epoch_micros("2024-03-01 00:00:00")
    cases = {
        march_start - 1: (date(2024, 2, 29), "2024-02", march_start - epoch.HOUR),
        march_start: (date(2024, 3, 1), "2024-03", march_start),
        -1: (date(1969, 12, 31), "1969-12", -epoch.HOUR),
        None: (None, None, None),
    }
    columns = (
        epoch.utc_date("x"),
        epoch.format_month(epoch.utc_month("x")),
        unix_micros(epoch.utc_hour("x")),
    )
    assert_expression_results(spark, "bigint", struct(*columns), cases)


def test_parses_only_iso_timestamps_with_offset(spark):
    noon = to_epoch_micros("2025-04-01 12:00:00")
    valid_cases = {
        "2025-04-01T12:00:00Z": noon,
        "2025-04-01T17:30:00.000025+05:30": noon + 25,
        "2025-04-01T07:00-05": noon,
        "20250401T130000,5+0100": noon + 500_000,
    }
    invalid_inputs = [
        "2025-04-01T12:00:00",
        "2025-04-01",
        "2025-02-30T00:00:00Z",
        "1743508800000",
        "N/A",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        "string",
        unix_micros(epoch.parse_iso_timestamp("x")),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_formats_timestamps_in_utc_with_microseconds(spark):
    # The second timestamp falls in a daylight saving time gap in the session time zone.
    timestamps = ["2025-04-01T07:26:30.025388", "2025-03-09T02:30:00.000000"]
    cases = {
        to_epoch_micros(timestamp): f"{timestamp}+00:00" for timestamp in timestamps
    }
    assert_expression_results(
        spark, "bigint", epoch.format_iso_timestamp(timestamp_micros("x")), cases
    )


def test_liquidity_tiers_use_rounded_ratio(spark):
    ratio = DEFAULT_LIQUIDITY_RULE.ratio("x", lit(100.0))
    cases = {
        0.0: (0.1, "Liquidity Crisis", "red"),
        49.4: (0.49, "Liquidity Crisis", "red"),
        49.5: (0.5, "Warning", "yellow"),
        79.4: (0.79, "Warning", "yellow"),
        79.5: (0.8, "Healthy", "green"),
        500.0: (1.0, "Healthy", "green"),
        None: (None, "No Data", "gray"),
    }
    assert_expression_results(
        spark,
        "double",
        struct(
            ratio,
            DEFAULT_LIQUIDITY_RULE.status(ratio),
            DEFAULT_LIQUIDITY_RULE.badge(ratio),
        ),
        cases,
    )


def test_contagion_tiers_use_rounded_score(spark):
    score = DEFAULT_CONTAGION_RULE.score(
        DEFAULT_CONTAGION_RULE.deviation("x", lit(1500.0)), lit(0.0)
    )
    cases = {
        1500.0: (0.35, "Low", "green"),
        1486.0: (0.49, "Low", "green"),
        1514.5: (0.5, "Medium", "yellow"),
        1544.0: (0.79, "Medium", "yellow"),
        1544.5: (0.8, "High", "red"),
        0.0: (0.99, "High", "red"),
        None: (0.5, "Medium", "yellow"),
    }
    assert_expression_results(
        spark,
        "double",
        struct(
            score,
            DEFAULT_CONTAGION_RULE.status(score),
            DEFAULT_CONTAGION_RULE.badge(score),
        ),
        cases,
    )
