"""Tests for the CLI commands documented in the README, using synthetic trades and messages."""

import base64
import json
import shlex

import pyarrow.parquet as pq
import pytest

from tapewatch.cli import main
from tapewatch.plans.catalog import QUERIES
from tapewatch.plans.live import LIVE_JOBS, STREAM_CONTAGION_SQL
from tapewatch.sources.stored_views import read_view
from tests.support import assert_rows_equal, run_sql

MESSAGE = json.dumps(
    {"data": {"s": "AUSDT", "p": "101", "q": "1.2", "T": 1743465600000}}
)


@pytest.fixture
def run(spark, tmp_path, odd_dir, capsys):
    """Return a CLI runner that expands ``@`` to a directory with one small file of each input type."""
    (tmp_path / "AUSDT-trades-2025-03.csv").write_text(
        "1,100,2,200,1740787200000000,True,True\n" * 2
    )
    (tmp_path / "defaults.json").write_text('{"symbol": "BUSDT", "vwap": 5}')
    (tmp_path / "messages.json").write_text(
        json.dumps({"message_id": 1, "body": MESSAGE}) + '\n{"message_id": 2}'
    )
    envelope = {"data": base64.b64encode(MESSAGE.encode()).decode()}
    (tmp_path / "records.json").write_text(
        json.dumps({"seq_no": 1, "kinesis": envelope})
    )

    def run_command(command: str) -> str:
        main(
            shlex.split(
                command.replace("@", f"{tmp_path}/").replace("TABLES", odd_dir)
            ),
            spark,
        )
        return capsys.readouterr().out

    return run_command


def assert_report(output_dir):
    report = json.loads((output_dir / "report.json").read_text())
    assert [entry["ratio"] for entry in report["liquidity_health"].values()] == [
        0.61,
        0.0,
    ]
    assert report["contagion"][0]["pair"] == "A <-> B"
    assert report["batch_trends"]["BUSDT"]["vwap"] == 5


def test_run_all_writes_report(run, tmp_path):
    options = "--symbols AUSDT BUSDT --defaults @defaults.json --quote-currency USDT"
    run(f"run-all @*.csv --source @messages.json --format json {options} --output @all")
    assert_report(tmp_path / "all")


def test_archive_maintenance_commands(spark, run, tmp_path):
    run("load-archive @*.csv --output @archive")
    run("deduplicate --source @archive/outcome=loaded --output @clean")
    assert pq.read_table(tmp_path / "clean" / "trades")["copies"].to_pylist() == [2]
    run("merge-views @*.csv --views @views")
    assert_rows_equal(
        read_view(spark, f"{tmp_path}/views", "vwap"), [("AUSDT", "2025-03", 100.0)]
    )


def test_query_and_streaming_commands(spark, run, tmp_path, odd_dir):
    assert [line.split()[0] for line in run("list").splitlines()] == list(QUERIES)
    assert "HOTUSD" in run("query symbol_summary --data TABLES")
    run("query top_hourly_volume --data TABLES --save @hours")
    assert pq.read_table(tmp_path / "hours").num_rows == 10
    run("probe-metrics --source TABLES/api_probes.parquet --output @")
    assert spark.read.json(f"{tmp_path}/probe_metrics").count() == 20
    run(
        "watch contagion --source TABLES/live_trades.parquet --data TABLES --output @watch"
    )
    contagion_df = LIVE_JOBS["contagion"].read(spark, f"{tmp_path}/watch")
    assert_rows_equal(
        contagion_df.drop("badge"), run_sql(STREAM_CONTAGION_SQL, odd_dir)
    )
