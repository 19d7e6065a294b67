"""Read and write the report as a single JSON document with a fixed name, which dashboards can fetch as a static file.

Each entry is on its own line, so neither reads nor writes need to hold an entire section in one row.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    explode,
    from_json,
    inline,
    length,
    lit,
    ltrim,
    posexplode,
    struct,
    substring,
    to_json,
    when,
)

from tapewatch.operators.panels import Report
from tapewatch.operators.watchlists import assign_display_positions, join_both_coins
from tapewatch.sources import filesystem
from tapewatch.sources.tables import create_empty_df
from tapewatch.workspace import checkpoint_df

REPORT_FILE = "report.json"

_SECTION_DELIMITERS = [
    '{"liquidity_health": {',
    '}, "contagion": [',
    '], "live_ticker": [',
    '], "batch_trends": {',
    "}}",
]
_HEALTH_TYPE = (
    "struct<ratio: double, status: string, badge: string, historical_baseline: double>"
)
_PAIR_SCHEMA = "coin_a string, coin_b string, pair string, correlation double, status string, badge string"
_TICKER_SCHEMA = (
    "symbol string, price double, quantity double, volume_usd double, timestamp string"
)
_TRENDS_TYPE = "struct<vwap: double, average_trade_value: double, monthly_volume: double, high: double, low: double>"


def write_report(report: Report, markets: DataFrame, report_dir: str) -> None:
    """Atomically overwrite the report, sorting each section by the display order of ``markets``."""
    spark = markets.sparkSession
    positions = checkpoint_df(assign_display_positions(markets, "list_pos"))
    sections = [
        spark.range(1)
        .select(posexplode(lit(_SECTION_DELIMITERS)))
        .select("pos", lit(0), lit(0), "col")
    ]
    for index, (name, panel) in enumerate(report._asdict().items()):
        if name == "contagion":
            ranked_df = join_both_coins(panel, positions)
            sort_cols = ("place_a", "place_b")
            is_first = col("place_b") == 2
        else:
            ranked_df = panel.join(positions, "symbol")
            sort_cols = ("place", "place")
            is_first = col("place") == 1
        entry = _to_json_entry(
            panel.columns, keyed=_SECTION_DELIMITERS[index].endswith("{")
        )
        sections.append(
            ranked_df.select(
                lit(index), *sort_cols, concat(when(is_first, "").otherwise(","), entry)
            )
        )
    lines = checkpoint_df(
        reduce(DataFrame.union, sections).toDF("section", "major", "minor", "line")
    )
    parts_dir = f"{report_dir}/_report_parts"
    lines.orderBy("section", "major", "minor").select("line").write.mode(
        "overwrite"
    ).text(parts_dir, compression="none")
    part_names = sorted(
        filesystem.glob_names(spark, parts_dir, "part-*"),
        key=lambda name: (len(name), name),
    )
    filesystem.concatenate(
        spark,
        [f"{parts_dir}/{name}" for name in part_names],
        f"{report_dir}/{REPORT_FILE}",
    )


def _to_json_entry(columns: list[str], keyed: bool) -> Column:
    json_options = {"ignoreNullFields": "false"}
    if not keyed:
        return to_json(struct(*columns), json_options)
    entry_json = to_json(
        create_map("symbol", struct(*columns).dropFields("symbol")), json_options
    )
    return substring(entry_json, 2, length(entry_json) - 2)


def read_report(spark: SparkSession, report_dir: str) -> Report:
    """Read the report sections, which are empty if no report exists."""
    path = f"{report_dir}/{REPORT_FILE}"
    lines = (
        spark.read.text(path)
        if filesystem.exists(spark, path)
        else create_empty_df(spark, "value string")
    )
    entry = ltrim("value", lit(","))

    def parse_array_section(schema: str) -> DataFrame:
        entries = lines.filter(entry.startswith(f'{{"{schema.split()[0]}"'))
        return entries.select(inline(array(from_json(entry, schema))))

    def parse_object_section(value_type: str) -> DataFrame:
        entry_map = from_json(
            concat(lit("{"), entry, lit("}")), f"map<string, {value_type}>"
        )
        entries = lines.filter(entry.startswith('"')).select(
            explode(entry_map).alias("symbol", "entry")
        )
        return entries.select("symbol", "entry.*").dropna(thresh=2)

    return Report(
        parse_object_section(_HEALTH_TYPE),
        parse_array_section(_PAIR_SCHEMA),
        parse_array_section(_TICKER_SCHEMA),
        parse_object_section(_TRENDS_TYPE),
    )
