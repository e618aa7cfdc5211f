"""End-to-end CLI tests, from ingesting export files to saving reports."""

import re
import shutil
from pathlib import Path

import pytest

from tests.made_up import (
    CUSTOMER_HEADER,
    TRANSACTION_HEADER,
    append_parquet_file,
    collect_row_counts,
    files_under,
    make_timestamp,
    make_sale_row,
)
from wattlake import Lake
from wattlake.cli import main
from wattlake.customers.records import current_customers, history
from wattlake.customers.sales_table import SalesTable
from wattlake.entities import CUSTOMERS, NAME_COLUMN, TRANSACTIONS
from wattlake.market.monthly_totals import MonthlyTotals
from wattlake.plans.catch_up import stage_changed_loads
from wattlake.plans.ingest import LANDING_REPORT
from wattlake.plans.staging import read_staged
from wattlake.sources import scratch, storage
from wattlake.sources.tables import CORRECTIONS
from wattlake.streaming.live_tables import weekly_totals

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def exports(tmp_path) -> str:
    # Synthetic customers and transactions.
    folder = tmp_path / "exports"
    folder.mkdir()
    (folder / "clientes.csv").write_text(
        f"{CUSTOMER_HEADER}\ncc,0-1,Ana,Alba\nNIT,2,Sol,Zumba\n"
    )
    (folder / "transacciones.csv").write_text(
        f"{TRANSACTION_HEADER}\nVENTA,Ana,2,3.5,Solar\ncompra,Sol,5,1,solar\n"
    )
    return str(folder)


def read_saved_lines(lake, result_name) -> list[str]:
    file_contents = files_under(lake.results(result_name)).values()
    return sorted(
        line for content in file_contents for line in content.decode().splitlines()[1:]
    )


def test_run_command_executes_full_pipeline(lake, exports, capsys):
    assert main(["run", exports, "--lake", lake.root, "--database", "one_command"]) == 0
    assert read_saved_lines(lake, "sales_with_customers") == ["Ana,CC,01,Alba,solar"]
    assert read_saved_lines(lake, "transaction_totals")[1] == "venta,Ana,2.0,3.5,7.0"
    assert "proveedores: the raw load of" in capsys.readouterr().out


def test_each_step_runs_as_separate_command(spark, lake, database, exports):
    def run_cli(*args):
        return main([*args, "--lake", lake.root])

    load_dates = ["2024-01-01", "2024-01-02"]
    assert [run_cli("land", exports, "--date", date) for date in load_dates] == [0, 0]
    assert run_cli("stage", "--dates", *load_dates) == 0
    assert (
        run_cli(
            "compact", "--dates", load_dates[0], "--files", "1", "--compression", "none"
        )
        == 0
    )
    assert run_cli("register", "--database", database) == 0
    assert run_cli("report", "--database", database) == 0
    assert len(read_saved_lines(lake, "customers_by_id_type")) == 2
    assert len(read_saved_lines(lake, "sales_with_customers")) == 4

    assert (
        run_cli(
            "sql", "SELEKT", "SELECT count(*) FROM clientes", "--database", database
        )
        == 1
    )
    assert read_saved_lines(lake, "statement_2") == ['"4"']

    assert run_cli("query", "top_customers_by_energy", "--params", '{"count": 1}') == 0
    assert read_saved_lines(lake, "top_customers_by_energy") == [
        "2024-01-01,solar,1,Ana,14.0"
    ]

    assert run_cli("refresh", "--dates", *load_dates) == 0
    assert current_customers(spark, lake).read().count() == 2
    assert SalesTable(spark, lake).read().count() == 4
    assert set(
        collect_row_counts(MonthlyTotals(spark, lake).read().select("total_amount"))
    ) == {(14.0,), (10.0,)}


def test_corrections_apply_to_load_staged_by_catch_up(spark, lake, exports, tmp_path):
    append_parquet_file(
        tmp_path, CORRECTIONS, [(*make_sale_row("Bea", 0), make_timestamp(1))]
    )
    assert main(["land", exports, "--date", "2024-01-01", "--lake", lake.root]) == 0
    assert main(["catch-up", "--lake", lake.root]) == 0
    assert read_staged(spark, lake, TRANSACTIONS).count() == 2
    assert main(["correct", str(tmp_path), "--lake", lake.root]) == 0
    assert collect_row_counts(
        read_staged(spark, lake, TRANSACTIONS).select("nombre_entidad")
    ) == {("Bea",): 1}


def test_corrections_persist_across_jobs_in_same_session(
    spark, lake, database, exports, tmp_path
):
    def run_cli(*args, root=lake.root):
        assert main([*args, "--lake", root]) == 0

    def collect_names(entity):
        return {
            row[NAME_COLUMN[entity]]
            for row in spark.table(f"{database}.{entity}").collect()
        }

    def collect_curated_tables(target_lake):
        tables = (current_customers, history, MonthlyTotals, SalesTable)
        return [
            collect_row_counts(table(spark, target_lake).read()) for table in tables
        ]

    daily_run_args = ("run", exports, "--date", "2024-01-01", "--database", database)
    refresh_args = ("refresh", "--dates", "2024-01-01")
    run_cli(*daily_run_args)
    run_cli(*refresh_args)
    assert collect_names(TRANSACTIONS) == collect_names(CUSTOMERS) == {"Ana", "Sol"}

    append_parquet_file(
        tmp_path, CORRECTIONS, [(*make_sale_row("Abel", 0), make_timestamp(1))]
    )
    run_cli("correct", str(tmp_path))
    assert collect_names(TRANSACTIONS) == {"Abel"}
    assert not any(report.published for report in stage_changed_loads(spark, lake))

    Path(exports, "clientes.csv").write_text(f"{CUSTOMER_HEADER}\ncc,0-1,Abel,Alba\n")
    run_cli(*daily_run_args)
    run_cli(*refresh_args)
    assert collect_names(TRANSACTIONS) == collect_names(CUSTOMERS) == {"Abel"}

    rebuilt_lake = Lake(str(tmp_path / "rebuilt"))
    shutil.copytree(lake.path("staged"), rebuilt_lake.path("staged"))
    run_cli(*refresh_args, root=rebuilt_lake.root)
    assert collect_curated_tables(lake) == collect_curated_tables(rebuilt_lake)


def test_land_command_saves_all_outcomes_and_prints_all_failures(
    lake, tmp_path, capsys
):
    folder = tmp_path / "many"
    filenames = [f"clientes.{index}.csv" for index in range(200)]
    folder.mkdir()
    for filename in filenames:
        (folder / filename).write_text("nombre\nAna\n")
    for filename in filenames[::3]:
        Path(lake.raw(CUSTOMERS), "load_date=2024-01-01", filename, "in the way").mkdir(
            parents=True
        )

    assert main(["land", str(folder), "--date", "2024-01-01", "--lake", lake.root]) == 1

    assert re.findall(r"failed: (\S+):", capsys.readouterr().out) == sorted(
        filenames[::3]
    )
    assert len(read_saved_lines(lake, LANDING_REPORT)) == 200


def test_stream_resumes_across_invocations(spark, lake, tmp_path):
    for expected_count in (1, 2):
        append_parquet_file(tmp_path, TRANSACTIONS, [make_sale_row("Ana", 0)])
        assert (
            main(["stream", "weekly_totals", str(tmp_path), "--lake", lake.root]) == 0
        )
        assert [
            week.row_count for week in weekly_totals(spark, lake).read().collect()
        ] == [expected_count]


def test_missing_export_folder_fails_with_single_line_error(lake, tmp_path, capsys):
    assert main(["land", str(tmp_path / "nowhere"), "--lake", lake.root]) == 1
    (message,) = capsys.readouterr().err.splitlines()
    assert "nowhere" in message


def test_query_saves_result_and_cleans_up_temporary_resources(
    spark, lake, odd_dir, monkeypatch
):
    # Other sessions may be writing to the checkpoint folder, so use an isolated subfolder.
    scratch_root = scratch.create_scratch_folder(spark, "query")
    monkeypatch.setattr(scratch, "shared_root", lambda spark: scratch_root)

    def snapshot_resources():
        return spark.sql("SHOW DATABASES").count(), storage.list_child_names(
            spark, scratch_root
        )

    resources_before = snapshot_resources()
    assert (
        main(
            ["query", "customers_by_id_type", "--tables", odd_dir, "--lake", lake.root]
        )
        == 0
    )
    assert read_saved_lines(lake, "customers_by_id_type")
    assert snapshot_resources() == resources_before
