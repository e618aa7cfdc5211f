"""Erasure removes every occurrence of an expired name and leaves all other data unchanged.

All names and malformed lines here are synthetic test data.
"""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, nullif

from tests.comparison import count_input_rows, count_shuffled_rows
from tests.made_up import (
    TRANSACTION_HEADER,
    collect_row_counts,
    day,
    files_under,
    write_raw_csv,
)
from wattlake.entities import CUSTOMERS, TRANSACTIONS
from wattlake.operators.frames import literal_frame
from wattlake.operators.joins import MAX_BROADCAST_BYTES, Lookup
from wattlake.operators.redaction import Redactor
from wattlake.plans.catalog import register_tables
from wattlake.plans.catch_up import stage_changed_loads
from wattlake.plans.erasure import erase_expired
from wattlake.plans.maintenance import SINGLE_UNCOMPRESSED_LAYOUT
from wattlake.plans.reports import STANDARD_REPORTS, run_report
from wattlake.plans.staging import quarantined_lines, stage_loads, staged_table
from wattlake.sources import raw_files, results
from wattlake.sources.dated_table import DatePartitionedTable
from wattlake.sources.lake import Lake
from wattlake.sources.raw_zone import (
    OPEN_FILES_SETTING,
    read_raw_loads,
    write_raw_loads,
)


def find_files_containing(lake, name):
    files = [path for path in Path(lake.root).rglob("*") if path.is_file()]
    return [path for path in files if name.encode() in path.read_bytes()]


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize("multiline", [False, True])
def test_rerun_completes_interrupted_erasure(
    spark, lake, database, monkeypatch, multiline
):
    write_raw_csv(lake, CUSTOMERS, 0, "nombre,ciudad\nExpired,Alba\n")
    write_raw_csv(lake, CUSTOMERS, 1, "nombre,ciudad\nExpired,Alba\nActive, Zumba\n")
    write_raw_csv(
        lake,
        TRANSACTIONS,
        2,
        f"{TRANSACTION_HEADER}\nVENTA,Expired,2,n/a,\nventa,Other,,,\n",
    )
    write_raw_csv(
        lake, TRANSACTIONS, 30, f"{TRANSACTION_HEADER}\nventa,Active,1,1,solar\n"
    )
    stage_loads(spark, lake, layout=SINGLE_UNCOMPRESSED_LAYOUT)
    register_tables(spark, lake, database, declare_documented=True)
    for report in STANDARD_REPORTS:
        run_report(spark, lake, database, report)
    assert len(find_files_containing(lake, "Expired")) == 8

    for target, attribute in ((results, "csv_writer"), (DatePartitionedTable, "clear")):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(target, attribute, stop)
            erase_expired(spark, lake, 28, multiline=multiline)
    erase_expired(spark, lake, 28, multiline=multiline)

    assert find_files_containing(lake, "Expired") == []
    assert find_files_containing(lake, "VENTA,,2,n/a,") and find_files_containing(
        lake, "Active, Zumba"
    )
    assert collect_row_counts(
        spark.table(f"{database}.transacciones").select("nombre_entidad", "load_date")
    ) == {
        (None, day(2)): 1,
        ("Other", day(2)): 1,
        ("Active", day(30)): 1,
    }
    (totals_dir,) = Path(lake.results("transaction_totals")).iterdir()
    assert results.read_result(spark, str(totals_dir)).count() == 3
    assert erase_expired(spark, lake, 28, multiline=multiline).collect() == []
    assert not any(report.published for report in stage_changed_loads(spark, lake))


def test_erases_only_expired_data_from_malformed_files(
    spark, lake, tmp_path, monkeypatch
):
    # Angle brackets mark the text that should be erased.
    files = {
        "clientes.1.csv": '\ufeffnombre,ciudad\r\n<Peña,Alba\r\n>\r\n"Active",Peña\r\n<Peña,A,B>',
        "clientes.2.csv": 'ciudad,nombre\n<Alba,"Luz ""Sol"", S.A."\nAlba,"Peña\n>total\n',
        "clientes.3.csv": "Nombre;ciudad\n<Peña;Alba\n>Peña Ruiz;Alba\n",
        "transacciones.1.csv": 'precio,nombre_entidad\n"1",<"Luz ""Sol"", S.A.">\n2,<Peña>,3\n',
        "transacciones.2.csv": "precio;nombre_entidad;x\n"
        + "1;<Peña>;a\n2;Active;b\n" * 30,
        "transacciones.3.csv": "Nombre,Precio\n<Peña>,4\n",
        "transacciones.latin.csv": "nombre_entidad,tipo_energia\n<Peña>,eólica\n",
        "_transacciones.csv": "nombre_entidad,precio\n<Peña>,5\n",
        "respaldo.Clientes.csv": "nombre\n<Peña\n>Active\n",
        "respaldo.clientes.vacío.csv": "",
        "respaldo.proveedores.csv": "nombre_proveedor\nPeña\n",
    }

    def populate_lake(target_lake, strip_pattern):
        for name, content in files.items():
            path = Path(
                target_lake.raw(name.partition(".")[0]), f"load_date={day(0)}", name
            )
            path.parent.mkdir(parents=True, exist_ok=True)
            encoding = "latin-1" if "latin" in name else "utf-8"
            path.write_bytes(re.sub(strip_pattern, "", content).encode(encoding))
        write_raw_csv(target_lake, TRANSACTIONS, 30, "nombre_entidad\nActive\n")
        stage_loads(spark, target_lake)

    def read_contents(source_lake, entity):
        quarantined_df = (
            quarantined_lines(spark, source_lake, entity).read().drop("file_path")
        )
        staged_df = staged_table(spark, source_lake, entity).read()
        return (
            files_under(source_lake.path("raw")),
            collect_row_counts(quarantined_df),
            collect_row_counts(staged_df[sorted(staged_df.columns)]),
        )

    expected_lake = Lake(str(tmp_path / "expected"))
    populate_lake(expected_lake, "<[^>]*>")
    populate_lake(lake, "[<>]")
    monkeypatch.setattr(raw_files, "SPLIT_BYTES", 100)

    summary_df = erase_expired(spark, lake, 28)

    for entity in (CUSTOMERS, TRANSACTIONS):
        assert read_contents(lake, entity) == read_contents(expected_lake, entity)
    erased_by_zone = dict(summary_df.groupBy("zone").sum().collect())
    assert erased_by_zone == {"raw": 41, "staged": 35, "quarantine": 4}
    assert not any(report.published for report in stage_changed_loads(spark, lake))


def test_only_whole_fields_are_redacted(spark):
    names_df = literal_frame(spark, [["Ana"], ["Sol, S.A."], ['""']], "name string")
    expected = {
        "Ana": "",
        'x;"Ana;Ana,': "x;;,",
        'a,"Sol, S.A.",b': "a,,b",
        "Ana Ruiz,,Sol,ana": None,
        None: None,
    }
    texts_df = literal_frame(spark, zip(expected), "text string")
    assert (
        dict(Redactor(names_df).add_to(texts_df, texts_df.text).collect()) == expected
    )


def test_fails_fast_when_multiline_load_cannot_be_rewritten(spark, lake):
    write_raw_csv(lake, CUSTOMERS, 0, "nombre,Ciudad\nExpired,Alba\n")
    with pytest.raises(ValueError, match="written back"):
        erase_expired(spark, lake, 28, multiline=True)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize("broadcast_bytes", [MAX_BROADCAST_BYTES, 0])
def test_loads_are_written_and_erased_without_a_shuffle(
    spark, lake, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(Lookup.__init__, "__defaults__", (broadcast_bytes,))
    sales_df = spark.range(0, 20_000, numPartitions=2).select(
        nullif(col("id") % 5_000, lit(0)).cast("string").alias("nombre_entidad"),
        col("id").cast("string").alias("tipo_energia"),
        lit(day(0)).alias("load_date"),
    )
    assert (
        count_shuffled_rows(
            spark, lambda: write_raw_loads(sales_df, lake, TRANSACTIONS)
        )
        < 100
    )
    write_raw_csv(lake, CUSTOMERS, 0, "nombre\n7\n")
    write_raw_csv(lake, CUSTOMERS, 30, "nombre\n8\n")
    write_raw_csv(lake, CUSTOMERS, 90, "nombre\n")
    stage_loads(spark, lake, multiline=True)

    assert (
        count_shuffled_rows(
            spark, lambda: erase_expired(spark, lake, 28, multiline=True)
        )
        < 1_000
    )

    (raw_batch,) = read_raw_loads(spark, lake, TRANSACTIONS, multiline=True).batches
    expected = collect_row_counts(sales_df.replace("7", None, "nombre_entidad"))
    assert (
        collect_row_counts(raw_batch.rows)
        == collect_row_counts(staged_table(spark, lake, TRANSACTIONS).read())
        == expected
    )
    (raw_batch,) = read_raw_loads(spark, lake, CUSTOMERS, multiline=True).batches
    assert collect_row_counts(raw_batch.rows) == {("8", day(30)): 1}
    assert spark.conf.get(OPEN_FILES_SETTING) == "0"


def test_report_stays_compressed_after_interrupted_erasure(spark, lake, monkeypatch):
    write_raw_csv(lake, CUSTOMERS, 0, "nombre\nExpired\n")
    write_raw_csv(lake, CUSTOMERS, 30, "nombre\nActive\n")
    report_df = literal_frame(
        spark, [("Expired", 1), ("Active", 2)], "nombre_entidad string, n int"
    )
    saved = results.save_result(report_df.coalesce(1), lake, "sales_report", gzip=True)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(results, "csv_writer", stop)
        erase_expired(spark, lake, 28, multiline=True)
    erase_expired(spark, lake, 28, multiline=True)

    (part_file,) = Path(saved.folder).glob("part-*")
    assert gzip.decompress(part_file.read_bytes()) == b"nombre_entidad,n\nActive,2\n"


def test_erasure_limits_scans_of_loads_and_reports(spark, lake):
    old_count = recent_count = report_count = 1_000
    write_raw_csv(lake, CUSTOMERS, 0, "nombre\nExpired\n")
    write_raw_csv(
        lake, TRANSACTIONS, 0, "nombre_entidad,precio\n" + "Expired,1\n" * old_count
    )
    write_raw_csv(
        lake, TRANSACTIONS, 30, "nombre_entidad,precio\n" + "Active,1\n" * recent_count
    )
    stage_loads(spark, lake, multiline=True)
    report_df = literal_frame(
        spark, [("Expired", 1)] * report_count, "nombre_entidad string, n int"
    )
    results.save_result(report_df, lake, "sales_report")

    rows_read = count_input_rows(
        spark, lambda: erase_expired(spark, lake, 28, multiline=True)
    )

    assert rows_read < 4 * old_count + 4 * recent_count + report_count + 500


def test_erasure_counts_duplicates_and_keeps_rows_with_null_names(spark, lake):
    write_raw_csv(
        lake, CUSTOMERS, 2, "nombre,ciudad\nExpired,Alba\nExpired,Alba\n,\nActive,\n"
    )
    write_raw_csv(
        lake, TRANSACTIONS, 2, "nombre_entidad,precio\nExpired,1\nExpired,1\n,\n"
    )
    write_raw_csv(lake, TRANSACTIONS, 3, "nombre_entidad,precio\nActive,1\n")
    write_raw_csv(lake, TRANSACTIONS, 30, "nombre_entidad,precio\n,\n")
    stage_loads(spark, lake, multiline=True)
    runs = [[("Expired", 1), ("Expired", 1), (None, 2)], [("Active", 3)], []]
    report_dfs = (
        literal_frame(spark, rows, "nombre_entidad string, n int") for rows in runs
    )
    affected_dir, *unaffected_dirs = (
        results.save_result(df, lake, "sales_report").folder for df in report_dfs
    )
    files_before = list(map(files_under, unaffected_dirs))

    assert set(collect_row_counts(erase_expired(spark, lake, 28, multiline=True))) == {
        ("raw", CUSTOMERS, day(2), 2),
        ("raw", TRANSACTIONS, day(2), 2),
        ("staged", CUSTOMERS, day(2), 2),
        ("staged", TRANSACTIONS, day(2), 2),
        ("results", "sales_report", None, 2),
    }
    assert collect_row_counts(results.read_result(spark, affected_dir)) == {
        (None, "2"): 1
    }
    assert list(map(files_under, unaffected_dirs)) == files_before


@pytest.mark.parametrize("customer", ["Expired", "Active"])
def test_malformed_multiline_record_aborts_erasure_before_any_change(
    spark, lake, customer
):
    write_raw_csv(lake, CUSTOMERS, 0, f"nombre,ciudad\n{customer},Alba\n")
    write_raw_csv(lake, CUSTOMERS, 30, "nombre,ciudad\nActive,Alba,surplus\n")
    write_raw_csv(lake, TRANSACTIONS, 0, f"nombre_entidad,precio\n{customer},1\n")
    files_before = files_under(lake.root)

    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        erase_expired(spark, lake, 28, multiline=True)

    assert files_under(lake.root) == files_before


def test_name_in_rescued_data_is_erased_within_retention_period(spark, lake):
    write_raw_csv(lake, CUSTOMERS, 0, "nombre\nExpired\n")
    write_raw_csv(lake, TRANSACTIONS, 30, "Nombre,precio\nExpired,1\n")
    stage_loads(spark, lake)

    assert ("staged", TRANSACTIONS, day(30), 1) in collect_row_counts(
        erase_expired(spark, lake, 28)
    )
