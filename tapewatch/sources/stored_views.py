"""Read and write the historical views, each stored as a Parquet table partitioned by symbol.

Views are published atomically as a set, so readers always see either the complete previous set or the new one.
"""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapewatch.operators.statistics import STATISTICS_SCHEMA
from tapewatch.sources import filesystem
from tapewatch.sources.manifest import Manifest
from tapewatch.sources.tables import create_empty_df, read_by_symbol, overwrite_table

VIEW_SCHEMAS = {
    "summary": (
        "symbol string, total_trades bigint, average_price double, minimum_price double, maximum_price double, "
        "total_quantity double, total_trade_value double"
    ),
    "vwap": "symbol string, trade_month string, vwap double",
    "volatility": (
        "symbol string, trade_month string, price_stddev double, price_variance double, avg_trade_value double, "
        "trade_value_stddev double"
    ),
    "liquidity_metrics": (
        "symbol string, trade_month string, number_of_trades bigint, total_trade_value double, "
        "average_trade_value double, largest_trade_value double"
    ),
    "monthly_ohlcv": (
        "symbol string, trade_month string, open double, high double, low double, close double, volume double"
    ),
    "top_trades": (
        "symbol string, rank int, trade_id bigint, price double, quantity double, trade_value double, "
        "timestamp timestamp"
    ),
    "top_hourly_volume": "rank int, symbol string, hour timestamp, hourly_volume_usd double, hourly_trade_count bigint",
}
# Partial aggregates per source file, used to merge new files into the views incrementally.
CONTRIBUTIONS_VIEW = "contributions"
_SCHEMAS = VIEW_SCHEMAS | {
    CONTRIBUTIONS_VIEW: f"symbol string, trade_month string, file_name string, {STATISTICS_SCHEMA}"
}


class ViewSet:
    """A snapshot of the currently published views. Manifest keys are either a view name or ``view/symbol``."""

    def __init__(self, spark: SparkSession, views_dir: str):
        self._spark = spark
        self._folder = views_dir
        self._slots = Manifest.load(spark, views_dir).slots
        self.names = {key.partition("/")[0] for key in self._slots}

    def read(self, name: str) -> DataFrame:
        """Read a view with its declared schema, or return an empty DataFrame if it was never published."""
        symbols_by_slot: dict[int, list[str]] = {}
        for key, slot in self._slots.items():
            if key.startswith(f"{name}/"):
                symbols_by_slot.setdefault(slot, []).append(
                    key.removeprefix(f"{name}/")
                )
        dfs = [
            self._read_slot(slot, name).filter(col("symbol").isin(symbols))
            for slot, symbols in symbols_by_slot.items()
        ]
        if name in self._slots:
            superseded_symbols = [
                symbol for symbols in symbols_by_slot.values() for symbol in symbols
            ]
            dfs.append(
                self._read_slot(self._slots[name], name).filter(
                    ~col("symbol").isin(superseded_symbols)
                )
            )
        return reduce(
            DataFrame.union, dfs or [create_empty_df(self._spark, _SCHEMAS[name])]
        )

    def _read_slot(self, slot: int, name: str) -> DataFrame:
        path = f"{self._folder}/slot-{slot}/{name}"
        if not filesystem.exists(self._spark, path):
            raise FileNotFoundError(f"the published view {path} is gone")
        return read_by_symbol(self._spark, path, _SCHEMAS[name])


def write_views(
    views: Mapping[str, DataFrame], views_dir: str, symbols: Sequence[str] | None = None
) -> None:
    """Replace the whole set, or only ``symbols`` in the given views. Views are small, so writes run concurrently."""
    spark = next(iter(views.values())).sparkSession
    manifest = Manifest.load(spark, views_dir)
    slot = manifest.free_slot

    def write_view(name: str) -> None:
        partition_cols = ["symbol"] if name in VIEW_SCHEMAS else []
        overwrite_table(
            views[name].repartition("symbol"),
            f"{views_dir}/slot-{slot}/{name}",
            *partition_cols,
        )

    with ThreadPoolExecutor(len(views)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_view), name)
            for name in views
        ]
    for future in futures:
        future.result()
    if symbols is None:
        manifest.commit(dict.fromkeys(views, slot))
    else:
        manifest.commit(
            manifest.slots
            | {f"{name}/{symbol}": slot for name in views for symbol in symbols}
        )


def read_view(spark: SparkSession, views_dir: str, name: str) -> DataFrame:
    """Read the currently published version of a view."""
    return ViewSet(spark, views_dir).read(name)
