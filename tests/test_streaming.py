"""Test that streams match batch results across micro-batches, restarts, replays and late data."""

from hashlib import sha256
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql
from tests.made_up import (
    append_parquet_file,
    collect_row_counts,
    day,
    files_under,
    make_timestamp,
    generate_edge_case_tables,
    raw,
    make_sale_row,
)
from wattlake.entities import CUSTOMERS, TRANSACTIONS
from wattlake.expected_sql import load_expected_sql
from wattlake.operators.standardize import standardize
from wattlake.plans.maintenance import compact, describe_files
from wattlake.plans.staging import read_staged, stage_tables
from wattlake.sources import storage
from wattlake.sources.tables import CORRECTIONS, EXPORT_FILES, Tables
from wattlake.streaming import landing, live_tables, sales_pairs, staged_zone
from wattlake.streaming.runner import start
from wattlake.streaming.spells import ActivitySpells


class StreamingSource:
    """A folder of source tables that receives new files between runs of a streaming job."""

    def __init__(self, spark, lake, folder):
        self.spark = spark
        self.lake = lake
        self.folder = folder

    def stream(self, name):
        return Tables(self.spark, self.folder).stream(name, files_per_batch=1)

    def deliver(self, job, **tables):
        """Append one file to each table, then restart the job and wait for it to finish."""
        for name, rows in tables.items():
            append_parquet_file(self.folder, name, rows)
        job(*map(self.stream, tables)).awaitTermination()

    def lose_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between write and commit."""
        (commits_dir,) = Path(self.lake.path("progress")).glob("*/commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def deliver_odd_tables(self, job, *table_names):
        """Stream the edge-case tables in three batches, newest first, replaying the second."""
        tables = generate_edge_case_tables()
        for batch_index in range(3):
            self.deliver(
                job,
                **{name: tables[name][::-1][batch_index::3] for name in table_names},
            )
            if batch_index == 1:
                self.lose_last_commit()


@pytest.fixture
def feed(spark, lake, tmp_path):
    return StreamingSource(spark, lake, tmp_path / "feed")


def assert_matches_expected_sql(
    result_df, query_name, data_dir, package="wattlake.streaming"
):
    assert_matches_sql(result_df, load_expected_sql(package, query_name), data_dir)


def test_streamed_table_supports_corrections_and_compaction(spark, lake, feed):
    def stream_sales(*sales):
        feed.deliver(
            lambda df: staged_zone.start_staging_stream(df, lake), transacciones=sales
        )

    def get_file_counts():
        return dict(describe_files(spark, lake).select("load_date", "files").collect())

    stage_tables(
        spark,
        lake,
        {TRANSACTIONS: raw(spark, TRANSACTIONS, [make_sale_row("batch", 0)])},
    )
    stream_sales(*[make_sale_row("first", i % 2) for i in range(100)])
    assert get_file_counts() == {day(0): 2, day(1): 1}

    feed.lose_last_commit()
    compact(spark, lake)
    correction = {CORRECTIONS: [(*make_sale_row("corrected", 1), make_timestamp(5))]}
    feed.deliver(
        lambda df: staged_zone.start_corrections_stream(df, lake), **correction
    )
    stream_sales(make_sale_row("late", 0), make_sale_row("superseded", 1))

    name_counts = collect_row_counts(
        read_staged(spark, lake, TRANSACTIONS).select("nombre_entidad")
    )
    assert name_counts == {
        ("batch",): 1,
        ("first",): 50,
        ("corrected",): 1,
        ("late",): 1,
    }
    assert get_file_counts() == {day(0): 2, day(1): 1}
    assert spark.read.parquet(lake.quarantine("transacciones_superseded")).count() == 1


def test_batch_interrupted_between_file_moves_is_written_exactly_once(
    spark, lake, feed, monkeypatch
):
    original_move_file = storage.move_file

    def move_then_fail(*args):
        original_move_file(*args)
        raise InterruptedError

    def run_stream():
        stream_df = Tables(spark, feed.folder).stream(TRANSACTIONS, files_per_batch=9)
        staged_zone.start_staging_stream(stream_df, lake).awaitTermination()

    for file_index in range(8):
        append_parquet_file(
            feed.folder,
            TRANSACTIONS,
            [make_sale_row(f"n{file_index}", i) for i in range(5)],
        )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(storage, "move_file", move_then_fail)
        run_stream()
    run_stream()
    assert collect_row_counts(
        describe_files(spark, lake).select("files", "row_count")
    ) == {(1, 8): 5}


def test_file_sink_table_ignores_uncommitted_files_and_rejects_batch_writes(
    spark, lake, feed
):
    def start_file_sink(df):
        writer = standardize(df).writeStream.option("path", lake.staged(TRANSACTIONS))
        return start(writer.partitionBy("load_date"), lake, "file_sink", None)

    sales = [make_sale_row("Ana", 0), make_sale_row("Bea", 1)]
    feed.deliver(start_file_sink, transacciones=sales)
    (committed_file,) = Path(lake.staged(TRANSACTIONS)).glob(
        f"load_date={day(0)}/*.parquet"
    )
    committed_file.with_name("left-by-a-lost-task.parquet").write_bytes(
        committed_file.read_bytes()
    )

    assert read_staged(spark, lake, TRANSACTIONS, [day(0)]).count() == 1
    with pytest.raises(ValueError, match="stream owns"):
        stage_tables(spark, lake, {TRANSACTIONS: raw(spark, TRANSACTIONS, sales)})


def test_weekly_totals(spark, lake, feed, odd_dir):
    feed.deliver_odd_tables(
        lambda df: live_tables.start_weekly_totals_stream(df, lake), TRANSACTIONS
    )
    assert_matches_expected_sql(
        live_tables.weekly_totals(spark, lake).read(), "stream_weekly_totals", odd_dir
    )


def test_sales_pairs(spark, lake, feed, odd_dir):
    def start_job(*streams):
        return sales_pairs.start_sales_pairs_stream(*streams, lake)

    feed.deliver_odd_tables(start_job, TRANSACTIONS, CUSTOMERS)
    assert_matches_expected_sql(
        sales_pairs.read_pairs(spark, lake), "stream_sales_with_customers", odd_dir
    )

    last_batch_dir = Path(lake.curated(sales_pairs.PAIRS_TABLE), "batch=2")
    (last_batch_dir / "_SUCCESS").unlink()
    batches_read = {
        Path(file).parent.name
        for file in sales_pairs.read_pairs(spark, lake).inputFiles()
    }
    assert batches_read == {"batch=0", "batch=1"}


def test_sales_pairs_reads_each_batch_once(spark, lake, feed):
    sales = [
        make_sale_row("Ana", 0),
        make_sale_row("Ana", 0),
        make_sale_row("Bea", 0),
        make_sale_row(None, 0),
    ]
    customers = [("cc", "1-2", "Ana", None, day(1))] * 2 + [
        (None, None, None, None, day(1))
    ]
    queries = []

    def start_job(*streams):
        queries.append(sales_pairs.start_sales_pairs_stream(*streams, lake))
        return queries[-1]

    feed.deliver(start_job, transacciones=sales, clientes=customers)

    input_row_count = sum(
        progress.numInputRows for progress in queries[0].recentProgress
    )
    assert 0 < input_row_count <= len(sales) + len(customers)
    expected_pair = ("Ana", "CC", "12", None, "solar", day(0), day(1))
    assert collect_row_counts(sales_pairs.read_pairs(spark, lake)) == {expected_pair: 4}


def test_sales_pairs_handles_empty_inputs(spark, lake, feed):
    def start_job(*streams):
        return sales_pairs.start_sales_pairs_stream(*streams, lake)

    feed.deliver(start_job, transacciones=[], clientes=[])
    feed.deliver(start_job, transacciones=[make_sale_row("", 0)], clientes=[])
    assert not collect_row_counts(sales_pairs.read_pairs(spark, lake))
    feed.deliver(
        start_job,
        transacciones=[make_sale_row(None, 1)],
        clientes=[(None, None, "", None, day(1))],
    )
    expected_pair = ("", None, None, None, "solar", day(0), day(1))
    assert collect_row_counts(sales_pairs.read_pairs(spark, lake)) == {expected_pair: 1}


def test_activity_sessions(spark, lake, feed, odd_dir):
    sessions = ActivitySpells(spark, lake)
    feed.deliver_odd_tables(sessions.follow, TRANSACTIONS)
    assert_matches_expected_sql(
        sessions.read(), "stream_customer_activity_spells", odd_dir
    )


def test_late_sale_merges_two_activity_sessions(spark, lake, feed):
    sessions = ActivitySpells(spark, lake)
    feed.deliver(
        sessions.follow,
        transacciones=[
            make_sale_row("Ana", 0),
            make_sale_row("Ana", 14),
            make_sale_row("Ana", 22),
        ],
    )
    assert sessions.read().count() == 3
    feed.deliver(sessions.follow, transacciones=[make_sale_row("Ana", 7)])
    assert set(collect_row_counts(sessions.read())) == {
        ("Ana", day(0), day(14), 3, True),
        ("Ana", day(22), day(22), 1, False),
    }


def test_landing(spark, lake, feed, odd_dir):
    feed.deliver_odd_tables(
        lambda df: landing.start_landing_stream(df, lake), EXPORT_FILES
    )
    manifest = landing.get_manifest_table(spark, lake).read()
    assert_matches_expected_sql(
        manifest.drop("run_at"), "stream_ingest_exports", odd_dir
    )
    assert {str(Path(row.raw_key)): row.sha256 for row in manifest.collect()} == {
        f"raw/{name}": sha256(content).hexdigest()
        for name, content in files_under(lake.path("raw")).items()
    }


def test_landing_fails_on_unwritable_path_and_recovers_on_restart(spark, lake, feed):
    def land_files(*files):
        feed.deliver(
            lambda df: landing.start_landing_stream(df, lake), export_files=files
        )

    target_path = Path(lake.raw(CUSTOMERS), f"load_date={day(0)}", "clientes.csv")
    target_path.mkdir(parents=True)
    with pytest.raises(StreamingQueryException, match="Could not write"):
        land_files((2, make_timestamp(0, 2), "clientes.csv", "newer"))

    target_path.rmdir()
    land_files((1, make_timestamp(0, 1), "clientes.csv", "older, and late"))
    assert target_path.read_text() == "newer"


def test_corrections_keep_latest_version_per_partition(spark, lake, feed):
    original = raw(
        spark,
        TRANSACTIONS,
        [make_sale_row("other day", 0), make_sale_row("original", 1)],
    )
    stage_tables(spark, lake, {TRANSACTIONS: original})
    unaffected_partition = Path(lake.staged(TRANSACTIONS), f"load_date={day(0)}")
    files_before = files_under(unaffected_partition)

    def correct_and_read_names(*corrections):
        rows = [
            (*make_sale_row(name, 1), make_timestamp(version))
            for name, version in corrections
        ]
        feed.deliver(
            lambda df: staged_zone.start_corrections_stream(df, lake),
            **{CORRECTIONS: rows},
        )
        staged_df = read_staged(spark, lake, TRANSACTIONS, [day(1)])
        return sorted(row.nombre_entidad for row in staged_df.collect())

    assert correct_and_read_names(("3a", 3)) == ["3a"]
    assert correct_and_read_names(("2a", 2)) == ["3a"]
    assert correct_and_read_names(("3b", 3), ("2b", 2)) == ["3a", "3b"]
    feed.lose_last_commit()
    assert correct_and_read_names() == ["3a", "3b"]
    assert correct_and_read_names(("3c", 3), ("4a", 4)) == ["4a"]
    assert staged_zone.get_correction_versions_table(spark, lake).read().count() == 3
    assert files_under(unaffected_partition) == files_before
