"""Test that sinks tolerate replays and interrupted writes, and that the workspace uses shared storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, length

from tapewatch import workspace
from tapewatch.sources import filesystem
from tapewatch.sources.sinks import BatchLog, KeyedTable, Snapshot
from tests.support import INJECTED_FAILURE_MESSAGE, assert_rows_equal, make_dataframe

SCHEMA = "symbol string, seq_no bigint, note string"


def test_batch_log_overwrites_replayed_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA)
    assert log.read().isEmpty()
    for batch_no, note in [(0, "first"), (1, "lost"), (1, "replayed")]:
        log.append(make_dataframe(spark, [("A", batch_no, note)], SCHEMA), batch_no)
    assert_rows_equal(log.read(), [("A", 0, "first", 0), ("A", 1, "replayed", 1)])


def test_snapshot_updates_from_previous_version_and_survives_failed_write(
    spark, tmp_path, stop_at_write
):
    snapshot = Snapshot(spark, str(tmp_path), SCHEMA)
    snapshot.replace(
        make_dataframe(
            spark, [("007", 0, None), ("", 0, None), ("a/b", 0, None)], SCHEMA
        )
    )
    for batch_no in range(4):
        snapshot.replace(
            snapshot.read().withColumn("seq_no", col("seq_no") + 1), batch_no
        )
    stop_at_write(1)
    with pytest.raises(RuntimeError, match=INJECTED_FAILURE_MESSAGE):
        snapshot.replace(snapshot.read().limit(0), 4)
    assert snapshot.version().batch_no == 3
    assert_rows_equal(
        snapshot.read(), [("007", 4, None), ("", 4, None), ("a/b", 4, None)]
    )


def test_path_with_glob_characters_raises_instead_of_reading_as_empty(spark, tmp_path):
    with pytest.raises(ValueError, match="as a pattern"):
        Snapshot(spark, str(tmp_path / "odd [name]*"), SCHEMA).read()


def test_keyed_table_upserts_match_reference_dict_across_replays_and_compactions(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["symbol"],
        length("symbol"),
        ["seq_no"],
        compact_after=2,
    )
    expected = {}
    for batch_no in range(9):
        rows = [
            (f"new{batch_no}", 0, None),
            ("same", 1, f"n{9 - batch_no}"),
            ("jumpy", batch_no % 4, str(batch_no)),
        ]
        previous_rows = list(expected.values())
        expected |= {
            row[0]: row for row in rows if row[1] >= expected.get(row[0], row)[1]
        }
        for _ in range(2):
            table.upsert(make_dataframe(spark, rows, SCHEMA), batch_no)
        assert_rows_equal(table.read(before=batch_no), previous_rows)
    assert_rows_equal(table.read(), expected.values())
    assert len(list((tmp_path / "changes").iterdir())) == 6


def test_compaction_and_expiry_do_not_rewrite_unaffected_partitions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["symbol", "seq_no"],
        col("seq_no"),
        (),
        True,
        compact_after=1,
    )
    old_rows = [("007", 1, "old"), ("", 1, "old"), ("a/b", 1, "old")]
    table.replace(make_dataframe(spark, [*old_rows, ("A", 2, "expired")], SCHEMA))
    old_files = set(table.read(periods=[1]).inputFiles())
    for batch_no in range(5):
        table.upsert(
            make_dataframe(spark, [("A", 3, str(batch_no))], SCHEMA),
            batch_no,
            drop=col("note") == "expired",
        )
    assert_rows_equal(table.read(), [*old_rows, ("A", 3, "4")])
    assert set(table.read(periods=[1]).inputFiles()) == old_files
    assert (
        len(list(tmp_path.glob("base/*/period=1"))) == 1
        and len(list(tmp_path.glob("base/*"))) == 4
    )


def test_keyed_table_rejects_stream_with_lost_checkpoint(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["symbol"], length("symbol"))
    df = make_dataframe(spark, [("A", 1, None)], SCHEMA)
    table.upsert(df, 5)
    with pytest.raises(ValueError, match="restore its checkpoint"):
        table.upsert(df, 0)


def test_scratch_folders_are_created_under_checkpoint_dir(spark):
    assert workspace.make_scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_existing_folder_is_never_marked_for_deletion(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.make_temporary_folder(spark, str(tmp_path))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("rows", "is_broadcast"), [(10, True), (workspace.MAX_BROADCAST_ROWS + 1, False)]
)
def test_lookup_side_is_broadcast_only_within_row_limit(
    spark, capsys, rows, is_broadcast
):
    workspace.prepare_lookup_side(spark.range(rows)).explain(extended=True)
    assert ("broadcast" in capsys.readouterr().out) == is_broadcast
