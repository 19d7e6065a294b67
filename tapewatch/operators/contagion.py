"""Contagion analysis: correlation networks, price shock spillover and shock cascades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    lag,
    sequence,
    sqrt,
    struct,
    timestamp_micros,
)

from tapewatch.functions.columns import fill_null
from tapewatch.functions.epoch import DAY, HOUR, MINUTE, format_month, utc_month
from tapewatch.functions.numeric import floor_div
from tapewatch.operators.bars import bar_returns, non_null_returns
from tapewatch.operators.comovement import compute_pairwise_correlations
from tapewatch.operators.graphs import compute_pagerank, with_connected_components
from tapewatch.operators.watchlists import build_symbol_pairs, explode_pair_legs
from tapewatch.workspace import checkpoint_df

SHOCK_RMS_MULTIPLIER = 3.0


def _node_id(period_col: str, symbol_col: str) -> Column:
    return concat_ws("/", col(period_col).cast("string"), symbol_col)


def find_correlation_clusters(
    trades: DataFrame, min_correlation: float = 0.8
) -> DataFrame:
    """Cluster symbols per month into connected components of the hourly return correlation graph."""
    hourly_returns = checkpoint_df(bar_returns(trades, HOUR))
    pairs = compute_pairwise_correlations(hourly_returns, per_month=True).filter(
        col("correlation") >= min_correlation
    )
    edges = pairs.select(
        "month",
        _node_id("month", "coin_a").alias("a"),
        _node_id("month", "coin_b").alias("b"),
    )
    nodes = hourly_returns.select(
        utc_month("start").alias("month"), "symbol"
    ).distinct()
    cluster_window = Window.partitionBy("component")
    return with_connected_components(
        nodes.withColumn("node", _node_id("month", "symbol")), edges, col("month")
    ).select(
        format_month("month").alias("trade_month"),
        "symbol",
        F.min("symbol").over(cluster_window).alias("cluster_id"),
        count("*").over(cluster_window).alias("cluster_size"),
    )


def compute_centrality(trades: DataFrame, min_correlation: float = 0.5) -> DataFrame:
    """Compute each symbol's systemic importance as its PageRank in the hourly return correlation graph."""
    hourly_returns = checkpoint_df(bar_returns(trades, HOUR))
    pairs = compute_pairwise_correlations(hourly_returns).filter(
        col("correlation") >= min_correlation
    )
    edges = pairs.select("coin_a", "coin_b", "correlation").toDF("a", "b", "weight")
    nodes = hourly_returns.select(col("symbol").alias("node")).distinct()
    return compute_pagerank(nodes, edges).withColumnRenamed("node", "symbol")


def detect_shocks(
    trades: DataFrame, rms_multiplier: float = SHOCK_RMS_MULTIPLIER
) -> DataFrame:
    """Return ``symbol`` and epoch ``minute`` of absolute returns above ``rms_multiplier`` times the symbol's RMS."""
    rms = sqrt(avg(F.pow("log_return", 2)).over(Window.partitionBy("symbol")))
    return (
        non_null_returns(trades, MINUTE)
        .withColumn("usual", rms)
        .filter(F.abs("log_return") > rms_multiplier * col("usual"))
        .select("symbol", floor_div("start", MINUTE).alias("minute"))
    )


def compute_spillover(trades: DataFrame, within_minutes: int = 60) -> DataFrame:
    """Compute how often a shock in one symbol is followed by a shock in another within ``within_minutes``.

    Each shock is exploded into its lookback minutes, excluding those covered by the symbol's earlier shocks.
    An equi-join on the minute then matches each source shock at most once per target symbol.
    """
    shocks = checkpoint_df(detect_shocks(trades))
    minute = col("minute")
    prev_shock_minute = lag(minute).over(Window.partitionBy("symbol").orderBy(minute))
    lookback_minutes = shocks.withColumn(
        "since", greatest(minute - within_minutes, prev_shock_minute)
    ).select(
        col("symbol").alias("target_symbol"),
        explode(sequence("since", minute - 1)).alias("minute"),
    )
    sources = shocks.withColumnRenamed("symbol", "source_symbol")
    pair_keys = ["source_symbol", "target_symbol"]
    followed_counts = (
        sources.join(lookback_minutes, "minute")
        .groupBy(pair_keys)
        .agg(count("*").alias("followed"))
    )
    source_counts = sources.groupBy("source_symbol").agg(
        count("*").alias("source_shocks")
    )

    pairs = build_symbol_pairs(shocks.select("symbol").distinct())
    directed_pairs = pairs.union(pairs.select("coin_b", "coin_a")).toDF(*pair_keys)
    matrix = directed_pairs.join(source_counts, "source_symbol").join(
        followed_counts, pair_keys, "left"
    )
    followed_shocks = fill_null("followed", 0)
    return matrix.select(
        *pair_keys,
        "source_shocks",
        followed_shocks.alias("followed_shocks"),
        (followed_shocks / col("source_shocks")).alias("spillover_rate"),
    )


def detect_cascades(
    trades: DataFrame, pairs: DataFrame, within_minutes: int = 15
) -> DataFrame:
    """Find chains of shocks at most ``within_minutes`` apart, within one symbol or across a watched pair.

    The shocks of each pair or single symbol are sorted by time, and only consecutive shocks get an
    edge. This yields the same connected components as linking all shocks within the time limit.
    """
    shocks = checkpoint_df(detect_shocks(trades)).withColumn(
        "node", _node_id("minute", "symbol")
    )
    self_paired = shocks.withColumns({"coin_a": col("symbol"), "coin_b": col("symbol")})
    pair_shocks = self_paired.unionByName(
        shocks.join(explode_pair_legs(pairs.select("coin_a", "coin_b")), "symbol")
    )
    pair_window = Window.partitionBy("coin_a", "coin_b").orderBy("minute", "symbol")
    edges = pair_shocks.select(
        "minute",
        col("node").alias("a"),
        lag("node").over(pair_window).alias("b"),
        (col("minute") - lag("minute").over(pair_window)).alias("distance"),
    ).filter(col("distance") <= within_minutes)
    return (
        with_connected_components(shocks, edges, floor_div("minute", DAY // MINUTE))
        .groupBy("component")
        .agg(
            F.min(struct("minute", "symbol"))["symbol"].alias("origin_symbol"),
            timestamp_micros(F.min("minute") * MINUTE).alias("first_minute"),
            timestamp_micros(F.max("minute") * MINUTE).alias("last_minute"),
            count("*").alias("shock_count"),
            count_distinct("symbol").alias("symbol_count"),
        )
        .drop("component")
    )
