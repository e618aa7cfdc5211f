"""Test staging from the raw zone: reruns, missing loads, edge-case files, recovery and compaction."""

import io
import json
import re
from itertools import chain
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, date_add, lit, spark_partition_id, when

from tests.comparison import assert_same_rows, get_physical_plan
from tests.made_up import (
    collect_row_counts,
    day,
    files_under,
    make_timestamp,
    generate_edge_case_exports,
    write_raw_csv,
    raw,
    make_sale_row,
    staged,
)
from wattlake.entities import CUSTOMERS, ENTITIES, SUPPLIERS, TRANSACTIONS
from wattlake.operators.frames import map_columns
from wattlake.operators.standardize import standardize
from wattlake.plans import maintenance, staging
from wattlake.plans.evolution import replay_days
from wattlake.plans.ingest import land_exports
from wattlake.plans.staging import StagingReport, read_staged, staged_table
from wattlake.quality.load_checks import load_sizes
from wattlake.sources import raw_files, raw_zone, task_files
from wattlake.sources.dated_table import (
    DatePartitionedTable,
    FileLayout,
    is_clustered_by_date,
)
from wattlake.sources.listing import LoadFiles
from wattlake.sources.raw_zone import RESCUED_COLUMN, read_raw_loads, write_raw_loads
from wattlake.sources.tables import CORRECTIONS, EXPORT_FILES, Tables

PARAMETRIZE_MULTILINE = pytest.mark.parametrize("multiline", [False, True])


def stage_customers(spark, lake, *day_offsets, **options) -> StagingReport:
    dates = [day(offset) for offset in day_offsets] or None
    return staging.stage_loads(spark, lake, dates, entities=[CUSTOMERS], **options)[0]


def collect_staged_names(spark, lake):
    return collect_row_counts(
        read_staged(spark, lake, CUSTOMERS).select("nombre", "load_date")
    )


def test_tables_round_trip_through_csv(spark, lake, odd_dir):
    raw_dfs = Tables(spark, odd_dir).raw_entities()
    for entity, raw_df in raw_dfs.items():
        write_raw_loads(raw_df, lake, entity)

    reports = staging.stage_loads(spark, lake, multiline=True)

    for report, (entity, raw_df) in zip(reports, raw_dfs.items()):
        empty_as_null_df = map_columns(
            raw_df, lambda _, column: when(column.cast("string") != "", column)
        )
        staged_df = staged_table(spark, lake, entity).read()
        assert staged_df.columns == raw_df.columns
        assert report.row_count == raw_df.count()
        assert_same_rows(staged_df.toArrow(), standardize(empty_as_null_df).toArrow())
    assert staging.read_staged_zone(spark, lake).count() == sum(
        r.row_count for r in reports
    )
    assert not [path for path in Path(lake.root).rglob("[._]*") if path.is_dir()]


@PARAMETRIZE_MULTILINE
def test_rerun_overwrites_only_requested_partition(spark, lake, multiline):
    write_raw_csv(lake, CUSTOMERS, 0, "nombre\nAna\n")
    write_raw_csv(lake, CUSTOMERS, 1, "nombre\nBea\nCris\n")
    stage_customers(spark, lake, multiline=multiline)
    untouched_partition = Path(lake.staged(CUSTOMERS), f"load_date={day(0)}")
    files_before = files_under(untouched_partition)
    write_raw_csv(lake, CUSTOMERS, 0, "nombre\nNot asked for\n")
    write_raw_csv(lake, CUSTOMERS, 1, "nombre\nDani\n")

    stage_customers(spark, lake, 1, multiline=multiline)

    assert collect_staged_names(spark, lake) == {
        ("Ana", day(0)): 1,
        ("Dani", day(1)): 1,
    }
    assert files_under(untouched_partition) == files_before


@PARAMETRIZE_MULTILINE
def test_missing_and_empty_loads_are_reported_and_skipped(spark, lake, multiline):
    write_raw_csv(lake, CUSTOMERS, 0, "nombre\nAna\n")
    stage_customers(spark, lake, multiline=multiline)
    write_raw_csv(lake, CUSTOMERS, 0, "nombre\n")
    write_raw_csv(lake, CUSTOMERS, 1, "")

    report = stage_customers(spark, lake, 0, 1, 2, multiline=multiline)

    assert report == StagingReport(CUSTOMERS, 0, [], [day(0), day(1)], [day(2)])
    assert collect_staged_names(spark, lake) == {("Ana", day(0)): 1}


def test_stage_day_resolves_current_date_once(spark, lake, monkeypatch):
    dates = iter([day(0), day(1), day(2)])
    monkeypatch.setattr(staging, "today_utc", lambda: next(dates))
    assert [report.missing for report in staging.stage_day(spark, lake)] == [
        [day(0)]
    ] * 3


@PARAMETRIZE_MULTILINE
def test_staging_preserves_per_day_schema_and_rescues_invalid_column_names(
    spark, lake, multiline
):
    write_raw_csv(lake, CUSTOMERS, 0, "\ufeffnombre,identificacion\r\nAna,00-7")
    write_raw_csv(
        lake, CUSTOMERS, 1, "estrato,Nombre,nombre,nombre,load_date\n3,BEA,Bea,Other,\n"
    )

    stage_customers(spark, lake, multiline=multiline)

    day0_row, day1_row = (
        staged_table(spark, lake, CUSTOMERS).read([day(n)]).first() for n in (0, 1)
    )
    assert day0_row.asDict() == {
        "nombre": "Ana",
        "identificacion": "007",
        "load_date": day(0),
    }
    assert (day1_row.estrato, day1_row.nombre, day1_row.load_date) == (
        "3",
        "Bea",
        day(1),
    )
    assert json.loads(day1_row[RESCUED_COLUMN]) == {"Nombre": "BEA", "load_date": None}


def test_source_column_name_does_not_collide_with_rescued_column(spark, lake, database):
    write_raw_csv(lake, CUSTOMERS, 0, "_rescued,Odd\nown,other\n")
    columns_df = replay_days(spark, lake, database).select("column_name", "filled_rows")
    assert columns_df.collect() == [("_rescued", 1)]


def test_large_file_is_split_across_tasks_and_only_header_is_dropped(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(raw_files, "SPLIT_BYTES", 32768)
    lines = [f"n{i},c" for i in range(120_000)]
    write_raw_csv(
        lake, CUSTOMERS, 0, "\n".join(["", "nombre,ciudad", *lines, "nombre,ciudad"])
    )
    (batch,) = read_raw_loads(spark, lake, CUSTOMERS).batches
    rows = batch.rows.withColumn("task", spark_partition_id()).collect()
    assert sorted(f"{row.nombre},{row.ciudad}" for row in rows) == sorted(
        [*lines, "nombre,ciudad"]
    )
    assert len({row.task for row in rows}) > 5
    assert "Exchange" not in get_physical_plan(batch.rows)


def test_read_raw_loads_is_independent_of_split_size(spark, lake, monkeypatch):
    land_exports(raw(spark, EXPORT_FILES, generate_edge_case_exports()), lake)
    write_raw_csv(lake, CUSTOMERS, 9, "nombre\nAna\r\nAna\r")

    def read_with_split_size(split_bytes):
        monkeypatch.setattr(raw_files, "SPLIT_BYTES", split_bytes)
        loads = read_raw_loads(spark, lake, CUSTOMERS)
        return [
            collect_row_counts(loads.malformed),
            *[(batch.dates, collect_row_counts(batch.rows)) for batch in loads.batches],
        ]

    unsplit_result = read_with_split_size(10_000)
    assert unsplit_result == read_with_split_size(90) == read_with_split_size(1)
    assert unsplit_result[-1] == ([day(9)], {("Ana", day(9)): 1, ("Ana\r", day(9)): 1})


@settings(max_examples=500)
@given(st.text('a,"\r\n\ufeff'), st.integers(1, 12))
def test_iter_line_chunks_yields_same_lines_for_any_split_size(text, split_bytes):
    content, lines = text.encode(), []
    for start in range(0, len(content) + 1, split_bytes):
        file = io.BytesIO(content)
        header = task_files.read_next_line(file)
        lines += chain(*task_files.iter_line_chunks(file, start, start + split_bytes))
    expected = re.split("\r?\n", text.removeprefix("\ufeff"))
    assert [line.decode() for line in [header, *lines] if line] == list(
        filter(None, expected)
    )


def test_invalid_utf8_lines_are_quarantined(spark, lake):
    write_raw_csv(
        lake, CUSTOMERS, 0, "nombre,ciudad\nPeña,Bogotá\nAna,Alba\n", encoding="cp1252"
    )
    assert stage_customers(spark, lake).quarantined_lines == 1
    quarantine_df = DatePartitionedTable(
        spark, lake.quarantine("clientes_lines")
    ).read()
    assert quarantine_df.first()[1:3] == ("bad_encoding", "Pe\ufffda,Bogot\ufffd")
    assert collect_staged_names(spark, lake) == {("Ana", day(0)): 1}


def test_driver_collect_is_bounded_for_headerless_files(spark, lake, monkeypatch):
    for i in range(60):
        write_raw_csv(
            lake, CUSTOMERS, 0, f"Ana {i},Alba\nBea,Alba\n", f"clientes.{i}.csv"
        )
    dataframe_cls = type(spark.range(0))
    collected_sizes = []
    original_collect = dataframe_cls.collect

    def collect_spy(df):
        collected_sizes.append(len(rows := original_collect(df)))
        return rows

    monkeypatch.setattr(dataframe_cls, "collect", collect_spy)
    assert stage_customers(spark, lake).row_count == 60
    with pytest.raises(ValueError, match="one sound header"):
        stage_customers(spark, lake, multiline=True)
    assert max(collected_sizes) == 1


def test_malformed_lines_are_quarantined_until_corrected(spark, lake):
    # Synthetic input with deliberately malformed lines.
    write_raw_csv(lake, CUSTOMERS, 0, 'nombre,ciudad\n"Ana,x\nBea,x\nshort\nshort\n')
    assert stage_customers(spark, lake).quarantined_lines == 3
    quarantine_table = DatePartitionedTable(spark, lake.quarantine("clientes_lines"))
    assert set(
        collect_row_counts(
            quarantine_table.read().select("reason", "line_text", "copies")
        )
    ) == {
        ("bad_quotes", '"Ana,x', 1),
        ("too_few_fields", "short", 2),
    }
    assert collect_staged_names(spark, lake) == {("Bea", day(0)): 1}

    write_raw_csv(lake, CUSTOMERS, 0, "nombre,ciudad\nAna,x\n")
    stage_customers(spark, lake)
    assert quarantine_table.read().isEmpty()


def test_multiline_loads_reject_mixed_headers_and_malformed_records(spark, lake):
    write_raw_csv(lake, CUSTOMERS, 0, "nombre,ciudad\nAna,Alba\n")
    write_raw_csv(lake, CUSTOMERS, 0, "ciudad,nombre\nAlba,Bea\n", "clientes.2.csv")
    write_raw_csv(lake, CUSTOMERS, 1, "nombre,ciudad\nAna\n")
    with pytest.raises(ValueError, match="one sound header"):
        stage_customers(spark, lake, 0, multiline=True)
    with pytest.raises((Py4JJavaError, PySparkException)):
        stage_customers(spark, lake, 1, multiline=True)
    assert not collect_staged_names(spark, lake)


def test_interrupted_backfill_resumes_from_failed_entity(spark, lake):
    for entity, column in zip(
        ENTITIES, ["nombre", "nombre_proveedor", "nombre_entidad"]
    ):
        write_raw_csv(lake, entity, 0, f"{column}\nAna\nAna\n")
    write_raw_csv(
        lake, TRANSACTIONS, 1, "nombre_entidad\nWithdrawn before the restart\n"
    )

    def fail_on_transactions(entity, draft):
        if entity == TRANSACTIONS:
            raise InterruptedError

    def collect_load_sizes():
        return set(
            collect_row_counts(
                load_sizes({name: read_staged(spark, lake, name) for name in ENTITIES})
            )
        )

    with pytest.raises(InterruptedError):
        staging.backfill(spark, lake, "one", audit=fail_on_transactions, multiline=True)
    assert collect_load_sizes() == {
        (CUSTOMERS, day(0), 2, 1),
        (SUPPLIERS, day(0), 2, 1),
    }
    assert files_under(lake.path("temp"))

    write_raw_csv(lake, TRANSACTIONS, 1, "")
    assert staging.backfill(spark, lake, "one") == [TRANSACTIONS]
    assert collect_load_sizes() == {(entity, day(0), 2, 1) for entity in ENTITIES}
    assert not list(Path(lake.path("temp")).iterdir())


def test_is_clustered_by_date_distinguishes_contiguous_from_interleaved_dates(spark):
    def create_load_dates_df(day_offset):
        load_date = date_add(lit(day(0)), day_offset.cast("int"))
        return spark.range(1_000_000, numPartitions=5).select(
            load_date.alias("load_date")
        )

    assert is_clustered_by_date(create_load_dates_df(col("id") / 250_000))
    assert not is_clustered_by_date(create_load_dates_df(col("id") % 4))


def test_corrections_overwrite_whole_partitions_and_are_idempotent(spark, lake):
    original_df = raw(
        spark,
        TRANSACTIONS,
        [make_sale_row("kept", 0), make_sale_row("a", 1), make_sale_row("b", 1)],
    )
    staging.stage_tables(spark, lake, {TRANSACTIONS: original_df})
    untouched_partition = Path(lake.staged(TRANSACTIONS), f"load_date={day(0)}")
    files_before = files_under(untouched_partition)
    versions = [
        (*make_sale_row("new", 1), make_timestamp(3)),
        (*make_sale_row("older", 1), make_timestamp(2)),
    ]

    for corrections in (versions, versions, []):
        maintenance.apply_corrections(staged(spark, CORRECTIONS, corrections), lake)
        names_df = read_staged(spark, lake, TRANSACTIONS).select("nombre_entidad")
        assert collect_row_counts(names_df) == {("kept",): 1, ("new",): 1}
    assert files_under(untouched_partition) == files_before


@pytest.mark.parametrize(
    ("layout", "codec"),
    [
        (maintenance.SINGLE_UNCOMPRESSED_LAYOUT, "UNCOMPRESSED"),
        (FileLayout(2, "zstd"), "ZSTD"),
    ],
)
def test_compaction_rewrites_files_and_preserves_rows(spark, lake, layout, codec):
    raw_df = raw(
        spark, TRANSACTIONS, [make_sale_row(f"n{n}", n % 2, n) for n in range(200)]
    )
    staging.stage_tables(
        spark, lake, {TRANSACTIONS: raw_df}, layout=FileLayout(files=5)
    )

    report = maintenance.compact(spark, lake, layout).collect()

    files = files_under(lake.root)
    assert {
        (load.files_before, load.files_after, load.row_count) for load in report
    } == {(5, layout.files, 100)}
    assert len(files) == 2 * layout.files
    assert sum(load.bytes_after for load in report) == sum(map(len, files.values()))
    for name in files:
        assert (
            pq.read_metadata(Path(lake.root, name)).row_group(0).column(0).compression
            == codec
        )
    assert collect_row_counts(
        read_staged(spark, lake, TRANSACTIONS)
    ) == collect_row_counts(standardize(raw_df))


def test_task_listing_matches_spark_files_and_versions(spark, lake):
    file_names = [
        "a.csv",
        "100% #1?.csv",
        "ñ\xa0[x]{y}+;=@&'.csv",
        "9:30.csv",
        "_a=b.csv",
    ]
    for file_name in [*file_names, "_hidden.csv", ".hidden.csv", "b.CSV", "c.csv.bak"]:
        write_raw_csv(lake, CUSTOMERS, 0, "nombre\nAna\n", file_name)
    write_raw_csv(lake, CUSTOMERS, 1, "")
    task_index = raw_files.RawFiles(spark, lake.raw(CUSTOMERS))
    spark_index = LoadFiles(spark, lake.raw(CUSTOMERS), "*.csv")

    assert task_index.listing.count() == len(file_names)
    assert collect_row_counts(
        task_index.listing[spark_index.listing.columns]
    ) == collect_row_counts(spark_index.listing)
    assert task_index.versions() == spark_index.versions()
    assert not [
        path for path in task_index.chunks().inputFiles() if path.endswith(".csv")
    ]


def test_large_load_of_small_files_is_parsed_by_multiple_tasks(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(raw_zone, "MIN_ROWS_PER_FILE", 100)
    for i in range(40):
        write_raw_csv(
            lake, CUSTOMERS, 0, "nombre\n" + "Ana\n" * 10, f"clientes.{i}.csv"
        )
    (batch,) = read_raw_loads(spark, lake, CUSTOMERS).batches
    assert (
        list(
            collect_row_counts(
                batch.rows.select(spark_partition_id(), "nombre")
            ).values()
        )
        == [100] * 4
    )
