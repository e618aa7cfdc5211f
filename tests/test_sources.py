"""Test table storage, saved results and the scratch directory."""

import csv
import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.comparison import assert_same_rows, count_scanned_rows
from tests.made_up import collect_row_counts, day, files_under
from wattlake.operators import skew
from wattlake.operators.frames import literal_frame
from wattlake.session import run_concurrently
from wattlake.sources import scratch
from wattlake.sources.dated_table import DatePartitionedTable
from wattlake.sources.keyed_table import (
    COMMIT_MARKER_PREFIX,
    LogStructuredTable,
    KeyedTable,
)
from wattlake.sources.results import read_result, save_and_reread, save_result
from wattlake.sources.task_files import TaskFiles

KEY_VALUE_SCHEMA = "key string, value int"


def inject_failure(df):
    return df.withColumn("value", raise_error("stopped").cast("int"))


@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.none() | st.floats(width=32)), max_size=30
    )
)
@example(
    [
        (text, None)
        for text in ['""', " a ", "a\r\nb", "\r", "\\", '\\"', "#", "\0", "", None]
    ]
)
def test_saved_result_round_trips(spark, lake, rows):
    schema = "text string, number float"
    result_df = literal_frame(spark, rows, schema)
    saved = save_result(result_df, lake, "report")
    expected_df = literal_frame(
        spark, [(text or None, number) for text, number in rows], schema
    )
    assert saved.row_count == len(rows)
    assert_same_rows(
        read_result(spark, saved.folder, result_df.schema).toArrow(),
        expected_df.toArrow(),
    )
    assert_same_rows(
        save_and_reread(result_df, lake, "report").toArrow(), result_df.toArrow()
    )


def test_saved_files_are_standard_csv_with_header(spark, lake):
    texts = ['say "hi", twice', "two\nlines", None]
    saved = save_result(
        literal_frame(spark, [[text] for text in texts], "a string"), lake, "r"
    )
    values = []
    for path in Path(saved.folder).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file, strict=True)
        assert header == ["a"]
        values += [value for (value,) in records]
    assert sorted(values) == sorted(text or "" for text in texts)


def test_replace_clears_date_partitions_without_new_rows(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path))
    schema = "value int, load_date date"
    table.publish(literal_frame(spark, [(n, day(n)) for n in range(3)], schema))
    table.replace(literal_frame(spark, [(9, day(1))], schema), [day(1), day(2), day(3)])
    assert collect_row_counts(table.read()) == {(0, day(0)): 1, (9, day(1)): 1}


def test_failed_publish_preserves_existing_partition(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.publish(literal_frame(spark, [(1, day(0))], "value int, load_date date"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.publish(inject_failure(table.read()), grouped=True)
    assert collect_row_counts(table.read()) == {(1, day(0)): 1}


def test_keyed_table_upsert_keeps_latest_value_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_changes=2)
    expected = {}
    batches = [
        ["a", "b", None],
        ["b"],
        [None, "b"],
        ["c"],
        [],
        ["a"],
        ["d"],
        ["b"],
        ["c"],
    ]
    for batch_id, keys in enumerate(batches):
        table.upsert(
            literal_frame(spark, [(key, batch_id) for key in keys], KEY_VALUE_SCHEMA)
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert collect_row_counts(table.read()) == dict.fromkeys(expected.items(), 1)
    assert len(list(tmp_path.iterdir())) == 6
    lookup_keys_df = literal_frame(spark, [[None], ["a"], ["z"]], "key string")
    assert dict(table.read(only=lookup_keys_df).collect()) == {None: 2, "a": 5}


def test_keyed_table_ignores_uncommitted_and_replayed_writes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(literal_frame(spark, [("a", 0)], KEY_VALUE_SCHEMA), version=0)
    table.upsert(literal_frame(spark, [("half", 1)], KEY_VALUE_SCHEMA), version=1)
    next(tmp_path.glob(f"0-1/{COMMIT_MARKER_PREFIX}*")).unlink()
    assert dict(table.read().collect()) == {"a": 0}

    table.upsert(literal_frame(spark, [("b", 1)], KEY_VALUE_SCHEMA), version=1)
    table.upsert(literal_frame(spark, [("replayed", 1)], KEY_VALUE_SCHEMA), version=1)
    assert dict(table.read().collect()) == {"a": 0, "b": 1}


def test_small_writes_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    table, expected = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]
    ), dict.fromkeys("0123456", -1)
    table.upsert(literal_frame(spark, expected.items(), KEY_VALUE_SCHEMA))
    snapshot_files = files_under(tmp_path)
    for batch_id in range(11):
        upserted_key, deleted_key = str(batch_id % 5), str(5 + batch_id % 3)
        deleted_df = literal_frame(spark, [[deleted_key]], "key string")
        table.upsert(
            literal_frame(spark, [(upserted_key, batch_id)], KEY_VALUE_SCHEMA),
            deleted=deleted_df,
        )
        expected = {
            key: value for key, value in expected.items() if key != deleted_key
        } | {upserted_key: batch_id}
    assert collect_row_counts(table.read()) == dict.fromkeys(expected.items(), 1)
    assert snapshot_files.items() <= files_under(tmp_path).items()
    assert len(table.read().inputFiles()) == 4


@pytest.mark.parametrize("kind", [LogStructuredTable, KeyedTable])
def test_point_lookup_scans_small_fraction_of_table(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.append(
        spark.range(1_000_000).selectExpr("string(id) AS key", "int(id) AS value")
    )
    result_df = table.read(only=literal_frame(spark, [["77"]], "key string"))
    assert 0 < count_scanned_rows(result_df) <= 50_000
    assert result_df.collect() == [("77", 77)]


def test_append_splits_hot_key_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 1_000)
    table = LogStructuredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    ids_df = spark.range(0, 8_000, numPartitions=16)
    skewed_df = ids_df.selectExpr(
        "if(id % 2 = 0, 'hot', string(id)) AS key", "1 AS value"
    )
    table.append(skewed_df)
    assert (
        max(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        < 2_000
    )
    assert collect_row_counts(table.read()) == collect_row_counts(skewed_df)
    assert (
        table.read(only=literal_frame(spark, [["hot"]], "key string")).count() == 4_000
    )


def test_task_files_accesses_object_store_by_hadoop_uri(tmp_path, monkeypatch):
    connections = []

    def fake_from_uri(uri):
        connections.append(uri)
        return (
            fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()),
            urlparse(uri).netloc,
        )

    monkeypatch.setattr(fs, "FileSystem", SimpleNamespace(from_uri=fake_from_uri))
    files = TaskFiles()
    partition_uri = "s3a://made-up-bucket/raw zone/load_date=2024-01-01"
    files.put(pa.BufferReader(b"content"), f"{partition_uri}/100% #1?.csv")
    assert files.names_in(partition_uri) == ["100% #1?.csv"]
    assert files.holds(f"{partition_uri}/100% #1?.csv", pa.BufferReader(b"content"))
    assert not files.holds(f"{partition_uri}/100% #1?.csv", pa.BufferReader(b"Content"))
    assert list(files_under(tmp_path)) == [
        f"{partition_uri.removeprefix('s3a://')}/100% #1?.csv"
    ]
    assert connections == ["s3://made-up-bucket/"]


def test_shuffle_files_are_cleaned_up_after_query(spark):
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            path
            for root in disk_block_manager.localDirsString()
            for path in Path(root).rglob("*.data")
        }

    files_before = list_shuffle_files()
    with scratch.shuffles_released(spark):
        scratch.materialize(spark.range(1000).repartition(3))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert list_shuffle_files() <= files_before
    assert spark.conf.get(scratch.SHUFFLE_CLEANUP) == "false"


def test_rebuild_overwrites_table_atomically(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    for key in "abc":
        table.upsert(literal_frame(spark, [(key, 0)], KEY_VALUE_SCHEMA))
    for key in "de":
        table.rebuild(literal_frame(spark, [(key, 1)], KEY_VALUE_SCHEMA))
        assert dict(table.read().collect()) == {key: 1}
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.rebuild(inject_failure(table.read()))
    table.upsert(literal_frame(spark, [("f", 2)], KEY_VALUE_SCHEMA))
    assert dict(table.read().collect()) == {"e": 1, "f": 2}


def test_materialize_writes_to_shared_directory(spark):
    (path,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert scratch.shared_root(spark).removeprefix("file:") in path


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_file(_=None):
        (uri,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
        return Path(urlparse(uri).path)

    existing_path = create_scratch_file()
    with scratch.scratch_scope():
        scoped_paths = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file, range(2)),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert existing_path.exists() and create_scratch_file().exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.shared_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(sparkContext=context, conf={}))
