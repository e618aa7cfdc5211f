"""Tests for lossless WARC round trips and recovery of intact records from corrupt archives.

The pages are synthetic, and the archives are corrupted on purpose.
"""

import gzip
import io
import random
from collections import Counter
from datetime import UTC, datetime
from itertools import accumulate, pairwise

import pytest

from tests.comparison import assert_matches_sql
from tests.llm.made_up import generate_text, add_conflicting_columns
from tests.made_up import collect_row_counts, files_under
from wattlake.expected_sql import load_expected_sql
from wattlake.llm import queries, warc, warc_records
from wattlake.llm.warc_records import Gap, Record, encode_record, gzip_member
from wattlake.operators.frames import literal_frame


def make_warc_record(record_id, block):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:x:{record_id}>",
        "WARC-Date": "2024",
    }
    return encode_record(fields, block)


def salvage_records(data, **options):
    return list(warc_records.recover_records(io.BytesIO(data), **options))


def create_pages_df(spark, rows):
    return literal_frame(spark, rows, "page_id long, url string, html string")


@pytest.mark.parametrize("store", [bytes, gzip_member])
@pytest.mark.parametrize("seed", range(3))
def test_recovers_intact_records_after_random_corruption(store, seed, monkeypatch):
    monkeypatch.setattr(warc_records, "READ_BYTES", 97)
    rng = random.Random(seed)
    blocks = [generate_text(rng, rng.randrange(1, 200)).encode() for _ in range(12)]
    encoded_records = [
        store(make_warc_record(*indexed_block)) for indexed_block in enumerate(blocks)
    ]
    byte_ranges = list(pairwise(accumulate(map(len, encoded_records), initial=0)))
    archive = b"".join(encoded_records)
    for _ in range(100):
        start = rng.randrange(len(archive))
        end = start + rng.choice([1, 5, 900])
        corrupted = (
            archive[:start] + rng.randbytes(rng.choice([0, 1, 300])) + archive[end:]
        )

        items = salvage_records(corrupted)

        recovered_blocks = [item.block for item in items if isinstance(item, Record)]
        intact_blocks = [
            block
            for block, (a, b) in zip(blocks, byte_ranges)
            if b <= start or end <= a
        ]
        assert set(intact_blocks) <= set(recovered_blocks) <= set(blocks)
        assert [item.start for item in items] + [len(corrupted)] == [0] + [
            i.end for i in items
        ]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (b"stray bytes", "no_version_line"),
        (make_warc_record(1, b"abc").replace(b"WARC-Date", b"Other"), "bad_header"),
        (
            make_warc_record(1, b"abc").replace(b"Length: 3", b"Length: -3"),
            "bad_header",
        ),
        (
            make_warc_record(1, b"abc").replace(b"Length: 3", b"Length: 30"),
            "wrong_length",
        ),
        (
            make_warc_record(1, b"abc").replace(b"Length: 3", b"Length: 900"),
            "truncated",
        ),
        (make_warc_record(1, b"abc").replace(b"abc", b"abd"), "wrong_digest"),
        (gzip_member(make_warc_record(1, b"abc"))[:-8] + bytes(8), "corrupt_member"),
        (gzip_member(make_warc_record(1, bytes(10**6))), "oversized"),
    ],
)
def test_gap_reports_byte_range_and_failure_reason(damaged, reason):
    gap, valid_record = salvage_records(
        damaged + make_warc_record(2, b"after"), max_record_bytes=5000
    )
    assert (gap, valid_record.block) == (Gap(0, len(damaged), reason), b"after")


def test_records_nested_in_block_are_not_parsed():
    inner = make_warc_record(1, b"inner") + gzip_member(make_warc_record(2, b"inner"))
    gzipped_file = gzip.compress(make_warc_record(3, inner) + make_warc_record(4, b""))
    assert [item.block for item in salvage_records(gzipped_file)] == [inner, b""]


def test_pages_round_trip_with_revisit_records(spark, tmp_path, rng):
    large_html = "é" * 500
    small_html = "x" * 999
    long_text = generate_text(rng, 400_000)
    rows = [(n, f"http://example.test/{n}", large_html) for n in range(40)] + [
        (39, "a\r\nb é", large_html)
    ]
    rows += [
        (50, None, small_html),
        (51, None, small_html),
        (52, "u", None),
        (53, "u", long_text),
    ]
    rows += [rows[0], (None, "u", large_html), (54, "u", "\r\n\r\nWARC/1.1\r\n")]
    pages_df = add_conflicting_columns(
        create_pages_df(spark, rows), "payload", "group", "original"
    )

    archives_df = warc.write_archives(pages_df, str(tmp_path), archive_bytes=2000)

    records = warc.read_archives(spark, str(tmp_path)).collect()
    assert (
        sum(row.records for row in archives_df.collect()) == len(records) == len(rows)
    )
    responses = {
        r.fields["warc-record-id"]: r for r in records if r.record_type == "response"
    }
    restored = Counter()
    for record in records:
        original = responses[
            record.fields.get("warc-refers-to", record.fields["warc-record-id"])
        ]
        assert record.sha1 == original.sha1
        restored[record.fields.get("page-id", "None"), original.payload.decode()] += 1
    assert restored == Counter((str(page_id), html or "") for page_id, _, html in rows)
    revisits = [r for r in records if r.record_type == "revisit"]
    assert [(r.fields["refers-to-page-id"], r.payload) for r in revisits] == [
        ("39", b"")
    ] * 40


def test_archives_are_deterministic_standard_gzip_and_never_overwritten(
    spark, tmp_path
):
    pages_df = create_pages_df(spark, [(1, "u", "<p>")])
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    for name in "ab":
        warc.write_archives(pages_df, str(tmp_path / name), captured_at=captured_at)
    (content,) = files_under(tmp_path / "a").values()
    assert files_under(tmp_path / "a") == files_under(tmp_path / "b")
    assert b"WARC-Date: 2024-05-06T00:00:00Z\r\n" in gzip.decompress(content)
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path / "a"))


def test_non_utf8_bytes_are_preserved(spark, tmp_path):
    url = "http://example.org/año".encode("latin-1")
    html = "ñ".encode("latin-1") * 1000
    rows = [(1, url, html), (2, url, html)]
    binary_df = literal_frame(spark, rows, "page_id long, url binary, html binary")
    warc.write_archives(
        binary_df.selectExpr("page_id", "string(url)", "string(html)"), str(tmp_path)
    )
    records = warc.read_archives(spark, str(tmp_path)).collect()
    assert {row.fields["warc-target-uri"] for row in records} == {
        "http://example.org/a%F1o"
    }
    assert sorted(row.payload for row in records) == [b"", html]


def test_gaps_are_logged(spark, tmp_path):
    first_member = gzip_member(make_warc_record(1, b"one"))
    folder = tmp_path / "the crawl"
    folder.mkdir()
    (folder / "a.warc.gz").write_bytes(
        first_member + first_member[:30] + gzip_member(make_warc_record(2, b"two"))
    )
    records_df = warc.quarantine_gaps(
        warc.read_archives(spark, str(folder)), str(tmp_path / "log")
    )
    assert sorted(row.payload for row in records_df.collect()) == [b"one", b"two"]
    log_df = spark.read.parquet(str(tmp_path / "log"))
    assert collect_row_counts(log_df.select("start", "end")) == {
        (len(first_member), len(first_member) + 30): 1
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        warc.write_archives(create_pages_df(spark, []), str(tmp_path)).collect() == []
    )
    assert warc.read_archives(spark, str(tmp_path)).collect() == []


def test_query_matches_expected_sql(spark, small_dir, tmp_path):
    rows = [(n, "u", [None, "é" * 500, "x" * 999][n % 3]) for n in range(9)]
    create_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    for folder in (small_dir, str(tmp_path)):
        sql = load_expected_sql("wattlake.llm", "archived_pages")
        assert_matches_sql(queries.archived_pages(spark, folder), sql, folder)
