"""Tests for landing export files in the raw zone."""

from pathlib import Path

import pytest

from tests.made_up import collect_row_counts, files_under, make_timestamp, raw
from wattlake import Lake
from wattlake.plans.ingest import land_exports
from wattlake.sources.exports import list_export_folder
from wattlake.sources.tables import EXPORT_FILES

LOAD_PARTITION = "load_date=2024-01-01"


def land(spark, lake, *files):
    rows = [
        (file_id, make_timestamp(0, file_id), *file)
        for file_id, file in enumerate(files)
    ]
    report_df = land_exports(raw(spark, EXPORT_FILES, rows), lake).orderBy("file_id")
    return [(row.status, row.is_current) for row in report_df.collect()]


def test_content_lands_unchanged_under_the_raw_prefix(spark, tmp_path):
    content = '\ufeffa,b\r\n"é\n'
    land(
        spark,
        Lake(str(tmp_path), "in"),
        ("clientes.1.csv", content),
        ("_Clientes 1%.csv", ""),
    )
    assert files_under(tmp_path) == {
        f"in/clientes/{LOAD_PARTITION}/clientes.1.csv": content.encode(),
        f"in/_Clientes 1%/{LOAD_PARTITION}/_Clientes 1%.csv": b"",
    }


def test_rerun_overwrites_only_file_with_same_name(spark, lake):
    land(spark, lake, ("clientes.csv", "old"), ("clientes.2.csv", "other"))
    land(spark, lake, ("clientes.csv", "new"), ("clientes.2.csv", None))
    assert files_under(lake.raw("clientes")) == {
        f"{LOAD_PARTITION}/clientes.csv": b"new",
        f"{LOAD_PARTITION}/clientes.2.csv": b"other",
    }


def test_latest_readable_upload_is_current(spark, lake):
    versions = [("clientes.csv", content) for content in ("first", "second", None)]
    outcomes = land(spark, lake, *versions)
    assert outcomes == [("uploaded", False), ("uploaded", True), ("failed", False)]
    assert list(files_under(lake.root).values()) == [b"second"]


def test_write_failure_is_isolated_and_leaves_no_partial_file(spark, lake):
    conflicting_dir = Path(
        lake.raw("clientes"), LOAD_PARTITION, "clientes.csv", "a folder is in the way"
    )
    conflicting_dir.mkdir(parents=True)
    outcomes = land(spark, lake, ("clientes.csv", "a"), ("clientes.2.csv", "b"))
    assert outcomes == [("failed", False), ("uploaded", True)]
    written_files = [path.name for path in Path(lake.root).rglob("*") if path.is_file()]
    assert written_files == ["clientes.2.csv"]


def test_export_folder_is_copied_byte_for_byte(spark, lake, tmp_path):
    folder = tmp_path / "exports"
    (folder / "clientes.old.csv").mkdir(parents=True)
    files = {
        "clientes.csv": b"\xff\x00latin",
        "_clientes.csv": b"",
        "x.csv": b"x",
        "a.txt": b"x",
    }
    for name, content in files.items():
        (folder / name).write_bytes(content)

    report_df = land_exports(
        list_export_folder(spark, str(folder), make_timestamp(0)), lake
    )

    assert set(collect_row_counts(report_df.select("file_path", "status"))) == {
        ("clientes.csv", "uploaded"),
        ("_clientes.csv", "uploaded"),
        ("x.csv", "skipped"),
    }
    assert files_under(lake.root) == {
        f"raw/clientes/{LOAD_PARTITION}/clientes.csv": files["clientes.csv"],
        f"raw/_clientes/{LOAD_PARTITION}/_clientes.csv": b"",
    }


def test_missing_folder_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        list_export_folder(spark, str(tmp_path / "nowhere"))
