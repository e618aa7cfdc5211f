"""Tests that catch-up staging automatically detects new and changed load dates."""

from pathlib import Path

import pytest

from tests.made_up import collect_row_counts, day, files_under, write_raw_csv
from wattlake.entities import CUSTOMERS
from wattlake.plans.catch_up import stage_changed_loads
from wattlake.plans.staging import read_staged


def run_catch_up(spark, lake, **options):
    (report,) = stage_changed_loads(spark, lake, entities=[CUSTOMERS], **options)
    return report.published


def test_only_new_and_changed_loads_are_staged(spark, lake):
    assert run_catch_up(spark, lake) == []
    for day_offset, name in enumerate(["Ana", "Bea", "Cris"]):
        write_raw_csv(lake, CUSTOMERS, day_offset, f"nombre\n{name}\n")
    assert run_catch_up(spark, lake) == [day(0), day(1), day(2)]
    unchanged_partition = Path(lake.staged(CUSTOMERS), f"load_date={day(0)}")
    files_before = files_under(unchanged_partition)
    assert run_catch_up(spark, lake) == []

    write_raw_csv(lake, CUSTOMERS, 1, "nombre\nRewritten\n")
    write_raw_csv(lake, CUSTOMERS, 2, "nombre\nLate\n", "clientes.2.csv")

    assert run_catch_up(spark, lake) == [day(1), day(2)]
    name_counts = collect_row_counts(
        read_staged(spark, lake, CUSTOMERS).select("nombre")
    )
    assert name_counts == dict.fromkeys(zip(["Ana", "Rewritten", "Cris", "Late"]), 1)
    assert files_under(unchanged_partition) == files_before


def test_load_stays_pending_if_interrupted_or_modified_during_staging(spark, lake):
    def interrupt_run(name):
        raise InterruptedError

    def land_another_file(name):
        write_raw_csv(lake, CUSTOMERS, 0, "nombre\nBea\n", "clientes.2.csv")
        return name

    write_raw_csv(lake, CUSTOMERS, 0, "nombre\nAna\n")
    with pytest.raises(InterruptedError):
        run_catch_up(spark, lake, rules={"nombre": interrupt_run})
    assert run_catch_up(spark, lake, rules={"nombre": land_another_file}) == [day(0)]
    assert run_catch_up(spark, lake) == [day(0)]
    assert read_staged(spark, lake, CUSTOMERS).count() == 2
