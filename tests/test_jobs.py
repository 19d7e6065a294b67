"""Tests for batch job outputs, including idempotency and failure recovery. All file contents are synthetic."""

import json
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapewatch import schemas
from tapewatch.jobs import (
    archive,
    backfill,
    batch_views,
    end_to_end,
    serving,
    view_merge,
)
from tapewatch.plans import batch as batch_plans
from tapewatch.plans import serving as serving_plans
from tapewatch.plans.archive import ARCHIVE_BACKFILL_JOB_SQL
from tapewatch.sources.stored_views import VIEW_SCHEMAS, read_view
from tapewatch.sources.streams import stream_table
from tapewatch.sources.tables import read_table, table_path
from tapewatch.sources.trade_files import read_trade_files, restore_trade_files
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_rows_equal,
    make_dataframe,
    to_epoch_micros,
    run_sql,
)

FEBRUARY = to_epoch_micros("2025-02-01 00:00:00")
MARCH = to_epoch_micros("2025-03-01 00:00:00")


def write_trade_file(directory: Path, file_name: str, *rows: str | tuple) -> str:
    """Write a trade CSV from raw lines or (id, price, quantity, time) tuples and return its path."""
    lines = [
        row if isinstance(row, str) else "{},{},{},0,{},True,True".format(*row)
        for row in rows
    ]
    (directory / file_name).write_text("".join(f"{line}\n" for line in lines))
    return str(directory / file_name)


def list_partitions(table_dir: Path) -> list[str]:
    return sorted(path.name for path in table_dir.glob("*=*"))


def read_report(output_dir: Path) -> dict:
    return json.loads((output_dir / "report.json").read_text())


def test_malformed_lines_parse_to_trades_with_null_fields(spark, tmp_path):
    lines = [
        "id,price",
        "",
        '3,"unclosed,5,0,8',
        "1,2.5,1E1,0,7,TRUE,false,extra",
        "2,abc,NaN",
        "4,2d,0x1p3",
    ]
    trades_df = read_trade_files(
        spark,
        write_trade_file(tmp_path, "A B+%USD-trades-2025-03.csv", *lines),
        unit="ms",
    )
    assert {row.symbol for row in trades_df.collect()} == {"A B+%USD"}
    assert_rows_equal(
        trades_df.select(
            "trade_id", "price", "quantity", "trade_time", "is_buyer_maker"
        ),
        [
            (None,) * 5,
            (1, 2.5, 10.0, 7000, True),
            (2, *[None] * 4),
            (3, None, 5.0, 8000, None),
            (4, *[None] * 4),
        ],
    )


def test_extra_fields_are_ignored_and_nonstandard_values_are_null(spark, tmp_path):
    lines = [
        "1,2,3,6,7,True,fAlSe" + "," * 300_000,
        " 2,2,3,6,7 ,yes,0",
        "+3,2,3,6,7.0,,",
        " \t",
        "junk",
    ]
    trades_df = read_trade_files(
        spark, write_trade_file(tmp_path, "A-trades.csv", *lines)
    )
    assert_rows_equal(
        trades_df.select(
            "trade_id", "price", "trade_time", "is_buyer_maker", "is_best_match"
        ),
        [
            (1, 2.0, 7, True, False),
            (None, 2.0, None, None, None),
            (3, 2.0, None, None, None),
            (None,) * 5,
        ],
    )


def test_published_views_match_reference_sql(spark, odd_dir, tmp_path):
    trades_df = read_table(spark, odd_dir, "trades")
    report = batch_views.publish_views(trades_df, str(tmp_path))
    assert report.total_records == trades_df.count()
    assert report.records_per_second == report.total_records / report.seconds
    statements = {
        "summary": batch_plans.SYMBOL_SUMMARY_SQL,
        "vwap": batch_plans.MONTHLY_VWAP_SQL,
        "volatility": batch_plans.MONTHLY_VOLATILITY_SQL,
        "liquidity_metrics": batch_plans.MONTHLY_LIQUIDITY_SQL,
        "monthly_ohlcv": batch_plans.MONTHLY_OHLCV_SQL,
        "top_trades": batch_plans.TOP_TRADES_SQL,
        "top_hourly_volume": batch_plans.TOP_HOURLY_VOLUME_SQL,
    }
    for name in VIEW_SCHEMAS:
        assert_rows_equal(
            read_view(spark, str(tmp_path), name), run_sql(statements[name], odd_dir)
        )


def test_rerun_after_failure_overwrites_only_views(spark, tmp_path, stop_at_write):
    old_file, new_file = (
        write_trade_file(tmp_path, f"{symbol}-trades.csv", (1, 2, 3, MARCH))
        for symbol in ("OLD", "NEW")
    )
    stop_at_write(3)
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        batch_views.run_batch_views(spark, old_file, str(tmp_path))
    batch_views.run_batch_views(spark, new_file, str(tmp_path))
    assert [list_partitions(tmp_path / "slot-0" / name) for name in VIEW_SCHEMAS] == [
        ["symbol=NEW"]
    ] * 7
    assert Path(old_file).exists()


def test_archive_load_is_idempotent(spark, tmp_path):
    first_file = write_trade_file(
        tmp_path,
        "A-trades-2025-03.csv",
        (1, 2, 3, FEBRUARY),
        (2, 2, 3, MARCH),
        "id,price",
        " ",
    )
    second_file = write_trade_file(tmp_path, "A-late.csv", (3, 2, 3, MARCH))
    archive_dir = str(tmp_path / "archive")
    for file in (first_file, second_file, first_file):
        archive.load_archive(spark, file, archive_dir)
    loaded_df = archive.read_archive(spark, archive_dir).select(
        "symbol", "trade_month", "trade_id"
    )
    assert_rows_equal(
        loaded_df, [("A", "2025-02", 1), ("A", "2025-03", 2), ("A", "2025-03", 3)]
    )
    assert_rows_equal(
        archive.read_quarantine(spark, archive_dir),
        [("A-trades-2025-03.csv", "id,price")],
    )


def test_deduplication_accounts_for_every_row(spark, odd_dir, tmp_path):
    trades_df = read_table(spark, odd_dir, "trades")
    deduplicated_df = archive.deduplicate_archive(trades_df, str(tmp_path))
    assert "symbol=HOTUSD" in list_partitions(tmp_path / "trades")
    assert (
        deduplicated_df.agg(F.sum("copies")).first()[0]
        == trades_df.filter("trade_id IS NOT NULL").count()
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "quarantine")),
        trades_df.filter("trade_id IS NULL"),
    )


def test_merge_is_idempotent_across_failures_and_reruns(spark, tmp_path, stop_at_write):
    seed_file = write_trade_file(
        tmp_path, "A-old.csv", (1, 1, 1, FEBRUARY), (2, 2, 1, MARCH + 5)
    )
    files = [
        write_trade_file(tmp_path, "A-new.csv", (3, 4, 3, MARCH)),
        write_trade_file(tmp_path, "B-new.csv", (1, 9, 1, MARCH)),
    ]
    views_dir = str(tmp_path / "store")
    view_merge.seed_monthly_views(read_trade_files(spark, seed_file), views_dir)
    stop_at_write(2)
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        view_merge.merge_trade_files(spark, files, views_dir)
    for _ in range(2):
        view_merge.merge_trade_files(spark, files, views_dir)
    merged_df = view_merge.read_merged_views(spark, views_dir)
    assert_rows_equal(
        merged_df.select(
            "symbol",
            "trade_month",
            "number_of_trades",
            "vwap",
            "open",
            "close",
            "outcome",
        ),
        [
            ("A", "2025-02", 1, 1.0, 1.0, 1.0, "kept"),
            ("A", "2025-03", 2, 3.5, 4.0, 2.0, "updated"),
            ("B", "2025-03", 1, 9.0, 9.0, 9.0, "inserted"),
        ],
    )


def test_incremental_merge_matches_full_rebuild_without_rewriting_other_symbols(
    spark, tmp_path
):
    old_files = [
        write_trade_file(
            tmp_path, f"{symbol}-02.csv", (1, 2, 3, FEBRUARY), (2, 4, 1, MARCH), "junk"
        )
        for symbol in "AB"
    ]
    merged_dir = str(tmp_path / "merged")
    rebuilt_dir = str(tmp_path / "rebuilt")
    batch_views.run_batch_views(spark, old_files, merged_dir)
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("merged/**/symbol=A/*")
    }
    new_files = [
        write_trade_file(tmp_path, "B-02.csv", (2, 5, 1, MARCH)),
        write_trade_file(tmp_path, "B-03.csv", (3, 9, 2, MARCH + 1)),
    ]
    view_merge.merge_trade_files(spark, new_files, merged_dir)
    batch_views.run_batch_views(spark, [old_files[0], *new_files], rebuilt_dir)
    for name in ("summary", "vwap", "volatility", "liquidity_metrics", "monthly_ohlcv"):
        assert_rows_equal(
            read_view(spark, merged_dir, name), read_view(spark, rebuilt_dir, name)
        )
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("merged/**/symbol=A/*")
    } == mtimes_before


def test_failed_refresh_preserves_active_views_and_merge_requires_statistics(
    spark, tmp_path, stop_at_write
):
    old_file, new_file = (
        write_trade_file(tmp_path, f"{symbol}-trades.csv", (1, 2, 3, MARCH))
        for symbol in ("OLD", "NEW")
    )
    serving.publish_baseline_views(read_trade_files(spark, old_file), str(tmp_path))
    stop_at_write(2)
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        serving.publish_baseline_views(read_trade_files(spark, new_file), str(tmp_path))
    with pytest.raises(ValueError, match="no statistics"):
        view_merge.merge_trade_files(spark, new_file, str(tmp_path))
    assert_rows_equal(
        serving.load_baselines(spark, str(tmp_path)),
        [("OLD", "2025-03", 2.0, 6.0, 3.0, 2.0, 2.0)],
    )


def test_reloading_corrected_file_replaces_its_previous_rows(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    file_name = "A B-trades.csv"
    archive.load_archive(
        spark,
        write_trade_file(
            tmp_path, file_name, (1, 2, 3, FEBRUARY), (2, 2, 3, MARCH), "3,x"
        ),
        archive_dir,
    )
    archive.load_archive(
        spark,
        write_trade_file(
            tmp_path, file_name, *[(trade_id, 2, 3, MARCH) for trade_id in (1, 2, 3)]
        ),
        archive_dir,
    )
    assert_rows_equal(
        archive.summarize_archive(spark, archive_dir),
        [(file_name, "A B", 3, 0, 9.0, MARCH, MARCH)],
    )
    assert (
        archive.read_archive(spark, archive_dir).count() == 3
        and archive.read_quarantine(spark, archive_dir).isEmpty()
    )


def test_backfill_is_idempotent_across_failures_and_reruns(
    spark, odd_dir, tmp_path, stop_at_write
):
    live_trades_df = read_table(spark, odd_dir, "live_trades")
    archive_dir = str(tmp_path)
    backfill.write_archive(read_table(spark, odd_dir, "trades"), archive_dir)
    stop_at_write(2)
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        backfill.backfill(live_trades_df, archive_dir)
    for _ in range(2):
        backfill.backfill(live_trades_df, archive_dir)
    assert_rows_equal(
        backfill.summarize_backfill(spark, archive_dir),
        run_sql(ARCHIVE_BACKFILL_JOB_SQL, odd_dir),
    )
    assert "missing_trade_id" in {
        row.reason for row in spark.read.parquet(f"{archive_dir}/quarantine").collect()
    }


def test_large_report_writes_one_short_line_per_entry(spark, tmp_path):
    markets_df = make_dataframe(
        spark,
        [(f"C{position}", position) for position in range(1000)],
        schemas.MARKETS_SCHEMA,
    )
    serving.run_serving_report(
        spark,
        str(tmp_path / "live"),
        str(tmp_path / "views"),
        markets_df,
        str(tmp_path),
    )
    pairs = [
        (entry["coin_a"], entry["coin_b"])
        for entry in read_report(tmp_path)["contagion"]
    ]
    assert pairs == list(combinations([f"C{position}" for position in range(1000)], 2))
    assert max(map(len, (tmp_path / "report.json").read_text().splitlines())) < 200


def test_report_contains_all_panels_in_display_order(spark, odd_dir, tmp_path):
    markets_df = read_table(spark, odd_dir, "markets")
    defaults_df = read_table(spark, odd_dir, "default_baselines")
    views_dir = str(tmp_path / "views")
    speed_items_path = table_path(odd_dir, "speed_items")
    serving.publish_baseline_views(read_table(spark, odd_dir, "trades"), views_dir)
    serving.run_serving_report(
        spark, speed_items_path, views_dir, markets_df, str(tmp_path), defaults_df
    )
    report = read_report(tmp_path)
    symbol_order = [
        row.symbol for row in markets_df.orderBy("list_pos", "symbol").collect()
    ]
    assert list(report) == [
        "liquidity_health",
        "contagion",
        "live_ticker",
        "batch_trends",
    ]
    assert (
        list(report["liquidity_health"])
        == [entry["symbol"] for entry in report["live_ticker"]]
        == symbol_order
    )
    statements = (
        serving_plans.LIQUIDITY_HEALTH_SQL,
        serving_plans.CONTAGION_MATRIX_SQL,
        serving_plans.LIVE_TICKER_SQL,
        serving_plans.BATCH_TRENDS_SQL,
    )
    for section, statement in zip(report.values(), statements, strict=True):
        entries = (
            section
            if isinstance(section, list)
            else [{"symbol": key} | row for key, row in section.items()]
        )
        expected = run_sql(statement, odd_dir).to_pylist()
        expected.sort(
            key=lambda row: [
                symbol_order.index(row[key])
                for key in ("symbol", "coin_a", "coin_b")
                if key in row
            ]
        )
        assert entries == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize("views", ["missing", "empty"])
def test_serving_without_views_or_live_table_reports_defaults_and_no_data(
    spark, tmp_path, views
):
    (tmp_path / "empty" / "vwap").mkdir(parents=True)
    markets_df = make_dataframe(
        spark, [("AUSD", 1), ("BUSD", 2)], schemas.MARKETS_SCHEMA
    )
    defaults_df = make_dataframe(
        spark, [{"symbol": "AUSD", "vwap": 7.0}], schemas.DEFAULT_BASELINES_SCHEMA
    )
    serving.run_serving_report(
        spark,
        str(tmp_path / "live"),
        str(tmp_path / views),
        markets_df,
        str(tmp_path),
        defaults_df,
    )
    report = read_report(tmp_path)
    assert list(report["liquidity_health"]["AUSD"].values()) == [
        0.0,
        "No Data",
        "gray",
        0.0,
    ]
    assert [(pair["pair"], pair["correlation"]) for pair in report["contagion"]] == [
        ("A <-> B", 0.5)
    ]
    assert [entry["timestamp"] for entry in report["live_ticker"]] == ["N/A", "N/A"]
    assert [metrics["vwap"] for metrics in report["batch_trends"].values()] == [
        7.0,
        0.0,
    ]


def test_baselines_can_be_pinned_to_a_month(spark, tmp_path):
    trades_df = read_trade_files(
        spark,
        write_trade_file(tmp_path, "A-x.csv", (1, 2, 1, FEBRUARY), (2, 5, 1, MARCH)),
    )
    serving.publish_baseline_views(trades_df, str(tmp_path))
    vwaps = [
        serving.load_baselines(spark, str(tmp_path), month=month).first().vwap
        for month in (None, "2025-02")
    ]
    assert vwaps == [5.0, 2.0]


def test_end_to_end_job_recovers_from_failures(spark, odd_dir, tmp_path, stop_at_write):
    files = restore_trade_files(
        read_table(spark, odd_dir, "trade_lines"), str(tmp_path / "files")
    )
    markets_df = read_table(spark, odd_dir, "markets")
    defaults_df = read_table(spark, odd_dir, "default_baselines")
    job_args = (
        files,
        stream_table(spark, odd_dir, "feed_messages"),
        markets_df,
        str(tmp_path),
        defaults_df,
    )
    for write_number in (1, len(VIEW_SCHEMAS) + 2):
        stop_at_write(write_number)
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            end_to_end.run_all_layers(*job_args)
    end_to_end.run_all_layers(*job_args)
    ratios = {
        symbol: entry["ratio"]
        for symbol, entry in read_report(tmp_path)["liquidity_health"].items()
    }
    expected = run_sql(serving_plans.END_TO_END_JOB_SQL, odd_dir).to_pylist()
    assert ratios == {row["symbol"]: row["ratio"] for row in expected}
