"""Data quality checks and repairs for the trade archive."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    from_csv,
    get,
    getbit,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftright,
    struct,
    try_add,
    try_divide,
    try_subtract,
    when,
)

from tapewatch import schemas
from tapewatch.functions.columns import prevent_inlining, fill_null
from tapewatch.functions.epoch import MILLISECOND, utc_month
from tapewatch.functions.numeric import INTEGER_PATTERN, NUMBER_PATTERN, finite_or_null
from tapewatch.operators.ordered import WindowFrame, RunningTotal, with_running_totals
from tapewatch.operators.statistics import (
    compute_trade_statistics,
    volume_weighted_price,
)
from tapewatch.operators.trades import trade_value, filter_valid_trades
from tapewatch.workspace import prepare_lookup_side, materialize_to_parquet

QUOTE_TOLERANCE = 1e-6
# Timestamps from this century are above this threshold in epoch microseconds and below it in milliseconds.
MIN_PLAUSIBLE_MICROS = 10**14

_BOOLEAN_PATTERN = "(?i:true|false)"
_FIELD_PATTERNS = (
    INTEGER_PATTERN,
    *[NUMBER_PATTERN] * 3,
    INTEGER_PATTERN,
    _BOOLEAN_PATTERN,
    _BOOLEAN_PATTERN,
)
_LINE_PATTERN = rf"\A{','.join(_FIELD_PATTERNS)}\z"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Label every raw line with an ``outcome``: ``loaded``, ``rejected``, or ``skipped`` if it is blank.

    A loaded line has exactly seven correctly typed fields, which replace its raw text in the result.
    """
    line = col("line")
    parsed = lines.withColumn(
        "trade",
        prevent_inlining(
            when(line.rlike(_LINE_PATTERN), from_csv(line, schemas.TRADE_FILE_SCHEMA))
        ),
    )
    # A field that matches the pattern can still overflow its type.
    is_valid = col("trade.trade_id").isNotNull() & col("trade.trade_time").isNotNull()
    for name in ("price", "quantity", "quote_quantity"):
        is_valid &= finite_or_null(f"trade.{name}").isNotNull()
    validated = parsed.withColumns(
        {
            "outcome": when(is_valid, "loaded")
            .when(line.rlike(r"(?U)\A\s*\z"), "skipped")
            .otherwise("rejected"),
            "line": when(~is_valid, line),
            "trade": when(is_valid, col("trade")),
        }
    )
    return validated.select(*lines.columns, "outcome", "trade.*")


def deduplicate(trades: DataFrame) -> DataFrame:
    """Return the latest record for each symbol and trade id.

    ``copies`` counts the trade's rows and ``conflicting`` indicates whether they differ.
    Rows with a null id can't be matched and are dropped.
    """
    version = struct("trade_time", "quantity", "price")
    grouped = (
        trades.filter(col("trade_id").isNotNull())
        .groupBy("symbol", "trade_id")
        .agg(
            F.max(version).alias("last"),
            F.min(version).alias("first"),
            count("*").alias("copies"),
        )
    )
    conflicting = (col("first") != col("last")).alias("conflicting")
    return grouped.select("symbol", "trade_id", "last.*", "copies", conflicting)


def build_quality_report(trades: DataFrame) -> DataFrame:
    """Count each symbol's duplicates and rows with missing or nonpositive values, quote mismatches or wrong time units."""
    violations = {
        "incomplete_rows": col("trade_id").isNull()
        | col("trade_time").isNull()
        | trade_value().isNull(),
        "nonpositive_rows": least("price", "quantity") <= 0,
        "quote_mismatch_rows": _has_quote_mismatch(),
        "wrong_unit_rows": col("trade_time") < MIN_PLAUSIBLE_MICROS,
    }
    distinct_rows = trades.groupBy(trades.columns).agg(count("*").alias("copies"))
    return distinct_rows.groupBy("symbol").agg(
        F.sum("copies").alias("total_rows"),
        *[
            F.sum(when(condition, col("copies")).otherwise(0)).alias(name)
            for name, condition in violations.items()
        ],
        F.sum(col("copies") - 1).alias("repeated_rows"),
    )


def repair_trades(trades: DataFrame) -> DataFrame:
    """Convert millisecond timestamps to microseconds and correct prices inconsistent with ``quote_quantity``.

    When ``quote_quantity`` implies a different price, the quantity could be wrong instead. So the
    implied price is used only if it is closer to the VWAP of the month's consistent trades.
    The original values are preserved in ``stated_time`` and ``stated_price``.
    """
    time, price = col("trade_time"), col("price")
    is_in_millis = time.between(
        MIN_PLAUSIBLE_MICROS // MILLISECOND, MIN_PLAUSIBLE_MICROS - 1
    )
    normalized = (
        trades.withColumns({"stated_time": time, "stated_price": price})
        .withColumn(
            "trade_time", when(is_in_millis, time * MILLISECOND).otherwise(time)
        )
        .withColumn("month", utc_month(time))
    )
    is_consistent = coalesce(~_has_quote_mismatch(), lit(False))
    monthly_vwap = compute_trade_statistics(
        filter_valid_trades(normalized).filter(is_consistent), "symbol", "month"
    ).select("symbol", "month", volume_weighted_price().alias("vwap"))
    implied_price = try_divide("quote_quantity", "quantity")
    implied_deviation, stated_deviation = (
        F.abs(log(try_divide(candidate, "vwap")))
        for candidate in (implied_price, price)
    )
    needs_price_repair = ~is_consistent & (
        implied_deviation < fill_null(stated_deviation, math.inf)
    )
    return (
        normalized.join(prepare_lookup_side(monthly_vwap), ["symbol", "month"], "left")
        .withColumn("price", when(needs_price_repair, implied_price).otherwise(price))
        .select(*trades.columns, "stated_time", "stated_price")
    )


def _has_quote_mismatch() -> Column:
    return F.abs(col("quote_quantity") - trade_value()) > QUOTE_TOLERANCE


def find_id_gaps(trades: DataFrame) -> DataFrame:
    """Return the ranges of missing trade ids between each symbol's minimum and maximum id.

    Ids are packed into 64-bit bitmaps before the shuffle, which shrinks it up to 64 times and
    removes duplicates. A gap ends just before every id whose predecessor is missing.
    """
    trade_id = col("trade_id")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), trade_id.bitwiseAND(63).cast("int")
    )
    bitmaps = (
        trades.filter(trade_id.isNotNull())
        .groupBy("symbol", shiftright(trade_id, 6).alias("word"))
        .agg(
            bit_or(bit_mask).alias("bits"),
            F.min(trade_id).alias("least"),
            F.max(trade_id).alias("greatest"),
        )
    )
    with_previous_id = with_running_totals(
        materialize_to_parquet(bitmaps, "ids"),
        ["symbol"],
        "word",
        {"previous": RunningTotal(F.max, col("greatest"), WindowFrame.BEFORE)},
    )
    has_gaps = bit_count("bits") <= col("greatest") - col("least")
    unpacked_ids = F.filter(
        sequence("least", "greatest"),
        lambda n: getbit("bits", n.bitwiseAND(63).cast("int")) == 1,
    )
    adjacent_ids = (
        with_previous_id.withColumn(
            "ids", when(has_gaps, unpacked_ids).otherwise(array("least"))
        )
        .select("symbol", "previous", "ids", posexplode("ids").alias("place", "higher"))
        .withColumn("lower", coalesce(get("ids", col("place") - 1), "previous"))
    )
    gaps = adjacent_ids.filter(col("lower") + 1 < col("higher")).select(
        "symbol",
        (col("lower") + 1).alias("gap_start"),
        (col("higher") - 1).alias("gap_end"),
    )
    return gaps.withColumn(
        "missing_ids", try_add(try_subtract("gap_end", "gap_start"), lit(1))
    )
