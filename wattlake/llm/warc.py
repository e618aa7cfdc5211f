"""Write web pages to WARC archives and read them back, tolerating corrupt records."""

from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from wattlake.llm import warc_records
from wattlake.llm.batches import map_records
from wattlake.llm.rows import row_key, with_group_summary
from wattlake.llm.warc_records import BLANK_LINE, MAX_RECORD_BYTES, Gap, Record
from wattlake.operators.skew import get_shuffle_parallelism
from wattlake.sources import storage
from wattlake.sources.scratch import materialize
from wattlake.sources.task_files import TaskFiles

MIN_REVISIT_BYTES = 1000
# Each task buffers one archive in memory before writing it.
TARGET_ARCHIVE_BYTES = 64 * 1024 * 1024

HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
# The standard WARC profile for a revisit with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
DEFAULT_URI = "about:blank"

LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
ITEM_SCHEMA = (
    "path string, start long, end long, gap_reason string, "
    "record_type string, fields map<string, string>, http_head string, payload binary, sha1 string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = TARGET_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per page to an empty folder and return each `path` and its `records` count.

    `pages` needs `page_id`, `url` and `html`; other columns are ignored. Identical payloads of at
    least `min_revisit_bytes` are deduplicated: the page with the largest id is stored as a
    response, and the others as revisits of it. The ids are stored in the `Page-ID` and
    `Refers-To-Page-ID` fields.

    Null html becomes an empty payload and a null url becomes `about:blank`. Other urls are
    percent-encoded byte by byte, so they need not be valid UTF-8. A page without an id is always
    a response. Duplicate rows produce duplicate records. A retried task overwrites its own
    archives.
    """
    spark = pages.sparkSession
    if storage.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    payload = coalesce("html", lit("")).cast("binary")
    may_revisit = col("page_id").isNotNull() & (length(payload) >= min_revisit_bytes)
    # Ineligible pages use their row hash as the group key; these groups are never summarized.
    row_hash = xxhash64("page_id", "url", "html").cast("string").cast("binary")
    keyed_pages = pages.select(
        "page_id",
        col("url").cast("binary"),
        payload.alias("payload"),
        may_revisit.alias("may_revisit"),
        when(may_revisit, unhex(sha2(payload, 256))).otherwise(row_hash).alias("group"),
        row_key("page_id", "url").alias("page"),
    )
    pages_with_original = with_group_summary(
        keyed_pages,
        "group",
        spread_by="page",
        having=count_if("may_revisit") > 1,
        how="left",
        original=F.max(struct("page_id", "url")),
    )
    write = partial(
        _write_partition,
        folder=storage.qualify_path(spark, folder),
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes=archive_bytes,
    )
    sorted_pages = pages_with_original.sortWithinPartitions("page", "url", "group")
    records = sorted_pages.select("page_id", "url", "payload", "original")
    return materialize(map_records(records, write, "path string, records long"))


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return one row per valid record or gap in the folder's `.warc` and `.warc.gz` files.

    Every row has the file `path` and a byte range from `start` to `end`. Gaps (unreadable ranges)
    add only a `gap_reason`. Records add `record_type`, `fields` keyed by lowercase name, `payload`
    and the payload's declared `sha1` in hex. For HTTP messages, the headers are split from the
    payload into `http_head`. Each task streams one file at a time. A folder with no archives
    yields an empty DataFrame.
    """
    reader = spark.read.schema(LISTING_SCHEMA).option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    paths = reader.format("binaryFile").load(folder).select("path")
    read = partial(_read_files, max_record_bytes=max_record_bytes)
    return map_records(
        paths.repartition(get_shuffle_parallelism(spark)), read, ITEM_SCHEMA
    )


def quarantine_gaps(items: DataFrame, log_folder: str) -> DataFrame:
    """Append the gaps from `read_archives` to a Parquet log and return the valid records."""
    items = materialize(items)
    is_gap = col("gap_reason").isNotNull()
    gaps = items.filter(is_gap).select("path", "start", "end", "gap_reason")
    gaps.write.parquet(log_folder, mode="append")
    return items.filter(~is_gap).drop("gap_reason")


def _write_partition(
    pages: Iterator[dict], folder: str, date: str, archive_bytes: int
) -> Iterator[dict]:
    members = (
        warc_records.gzip_member(_encode_page_record(page, date)) for page in pages
    )
    files = TaskFiles()
    partition_id = TaskContext.get().partitionId()
    for archive_index, archive in enumerate(_batch_by_size(members, archive_bytes)):
        path = f"{folder}/pages-{partition_id:05}-{archive_index:04}.warc.gz"
        files.put(pa.BufferReader(b"".join(archive)), path)
        yield {"path": path, "records": len(archive)}


def _batch_by_size(
    members: Iterator[bytes], archive_bytes: int
) -> Iterator[list[bytes]]:
    batch, batch_bytes = [], 0
    for member in members:
        batch.append(member)
        batch_bytes += len(member)
        if batch_bytes >= archive_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _encode_page_record(page: Mapping, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = warc_records.sha1_label(payload)
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": digest,
        "Content-Type": HTTP_RESPONSE_CONTENT_TYPE,
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    if is_revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_header = HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + BLANK_LINE
    return warc_records.encode_record(
        fields, http_header if is_revisit else http_header + payload
    )


def _record_id(page: Mapping, digest: str, date: str) -> str:
    name = f"{page['page_id']} {_target_uri(page)} {digest} {date}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _target_uri(page: Mapping) -> str:
    return quote(page["url"] or DEFAULT_URI, safe=URI_SAFE_CHARS)


def _read_files(listed: Iterator[dict], max_record_bytes: int) -> Iterator[dict]:
    files = TaskFiles()
    for file in listed:
        with files.open(file["path"]) as stream:
            for item in warc_records.recover_records(stream, max_record_bytes):
                details = (
                    {"gap_reason": item.reason}
                    if isinstance(item, Gap)
                    else _record_to_dict(item)
                )
                yield {
                    "path": file["path"],
                    "start": item.start,
                    "end": item.end,
                    **details,
                }


def _record_to_dict(record: Record) -> dict:
    details = {
        "record_type": record.fields["warc-type"],
        "fields": record.fields,
        "sha1": warc_records.sha1_as_hex(record.fields.get("warc-payload-digest", "")),
    }
    if not record.fields.get("content-type", "").startswith("application/http"):
        return {**details, "payload": record.block}
    http_header, _, payload = record.block.partition(BLANK_LINE)
    return {**details, "http_head": http_header.decode("latin-1"), "payload": payload}
