"""Executor-side file I/O for operations that Spark's readers and writers do not support.

Spark does not allow custom output file names, and its split scans cannot identify a file's first
or last line. The raw zone needs both, so these helpers access the same storage through Arrow's
file systems.
"""

import codecs
import io
import posixpath
import re
import shutil
import sys
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from itertools import batched, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
COPY_BUFFER_BYTES = 8 * 1024 * 1024
CHUNK_BYTES, CHUNKS_PER_BATCH = 32 * 1024, 128
LINES_PER_WRITE = 10_000
FILES_PER_BATCH = 10_000
COPY_COLUMNS = ("content", "source", "target")
# File and folder names that Spark's readers ignore, and characters that Spark escapes in URIs.
HIDDEN_NAME = re.compile(r"/\.|/_[^/=]*(/|\Z)|\._COPYING_/")
URI_ESCAPED = re.compile(r'[\s\x00-\x1f\x7f-\x9f"#%<>?\[\\\]^`{|}]')


class TaskFiles:
    """Reads and writes files by qualified Hadoop path, caching one connection per file system."""

    def __init__(self) -> None:
        self._connect = cache(fs.FileSystem.from_uri)

    def open(self, uri: str) -> pa.NativeFile:
        filesystem, path = self._locate(uri)
        return filesystem.open_input_file(path)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of the files directly inside a folder."""
        filesystem, path = self._locate(folder)
        children = filesystem.get_file_info(fs.FileSelector(path))
        return sorted(child.base_name for child in children if child.is_file)

    def files_below(self, folder: str) -> dict[str, fs.FileInfo]:
        """List files recursively, keyed by URI suffix after `folder`. Empty for a file path."""
        filesystem, path = self._locate(folder)
        if filesystem.get_file_info(path).is_file:
            return {}
        entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        return {file.path.removeprefix(path): file for file in entries if file.is_file}

    def sizes_below(self, folder: str) -> dict[str, int]:
        """List file sizes recursively, keyed by URI."""
        return {
            folder + name: file.size for name, file in self.files_below(folder).items()
        }

    def put(self, source: pa.NativeFile, uri: str) -> None:
        with self.create(uri) as target:
            shutil.copyfileobj(source, target, COPY_BUFFER_BYTES)

    @contextmanager
    def create(self, uri: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temp file and rename it, so task retries never expose partial files."""
        filesystem, path = self._locate(uri)
        folder = posixpath.dirname(path)
        filesystem.create_dir(folder)
        temp_path = f"{folder}/.{uuid4().hex}.part"
        target = filesystem.open_output_stream(temp_path, compression=None)
        try:
            with target:
                yield target
            filesystem.move(temp_path, path)
        except (OSError, pa.ArrowInvalid):
            filesystem.delete_file(temp_path)
            raise

    def holds(self, uri: str, source: pa.NativeFile) -> bool:
        """Return whether the file at `uri` exists and is byte-identical to `source`."""
        filesystem, path = self._locate(uri)
        if filesystem.get_file_info(path).size != source.size():
            return False
        with self.open(uri) as existing:
            return all(
                existing.read_at(COPY_BUFFER_BYTES, offset)
                == source.read_at(COPY_BUFFER_BYTES, offset)
                for offset in range(0, source.size(), COPY_BUFFER_BYTES)
            )

    def _locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = uri.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + rest.lstrip("/")
        authority, _, path = rest.removeprefix("//").partition("/")
        filesystem, base = self._connect(
            f"{ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        )
        return filesystem, f"{base.rstrip('/')}/{path}"


def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the `file_path` and a sequential `file_id` for every file in each `folder`."""
    for batch in batches:
        for names in filter(
            None, map(TaskFiles().names_in, batch["folder"].to_pylist())
        ):
            yield pa.record_batch({"file_id": range(len(names)), "file_path": names})


def walk_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the `path` and `length` of every file under each `folder`, recursively."""
    for batch in batches:
        for sizes in filter(
            None, map(TaskFiles().sizes_below, batch["folder"].to_pylist())
        ):
            yield pa.record_batch({"path": list(sizes), "length": list(sizes.values())})


def list_loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the non-hidden, non-empty .csv files under the `folder` of each `load_date`."""
    files = TaskFiles()
    csv_files = (
        {
            "load_date": load["load_date"],
            "path": load["folder"] + name,
            "file_path": URI_ESCAPED.sub(
                lambda match: quote(match[0]), load["folder"] + name
            ),
            "length": file.size,
            "modified_ms": file.mtime_ns // 1_000_000,
        }
        for batch in batches
        for load in batch.to_pylist()
        for name, file in files.files_below(load["folder"]).items()
        if file.size and name.endswith(".csv") and not HIDDEN_NAME.search(name)
    )
    for rows in batched(csv_files, FILES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows)


def split_lines(data: bytes) -> list[bytes]:
    """Split on LF or CRLF and drop empty lines. A bare CR is not a line terminator."""
    return list(filter(None, data.replace(b"\r\n", b"\n").split(b"\n")))


def read_next_line(file: BinaryIO) -> bytes | None:
    """Return the next non-empty line, skipping a byte order mark at the start of the file."""
    bom = b"" if file.tell() else codecs.BOM_UTF8
    for line in file:
        if lines := split_lines(line.removeprefix(bom)):
            return lines[0]
        bom = b""
    return None


def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the `header` line and a `has_data` flag for the file at each row's `path`."""
    files = TaskFiles()

    def read_first_two_lines(uri: str) -> tuple[bytes | None, bytes | None]:
        with io.BufferedReader(files.open(uri)) as file:
            return read_next_line(file), read_next_line(file)

    for batch in batches:
        first_lines = list(map(read_first_two_lines, batch["path"].to_pylist()))
        headers = pa.array([header for header, _ in first_lines], pa.binary())
        has_data = pa.array([line is not None for _, line in first_lines], pa.bool_())
        yield batch.append_column("header", headers).append_column("has_data", has_data)


def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each split (`path`, `start`, `end`) into chunks of `lines` with the file's `header`."""
    files = TaskFiles()

    def read_chunks(
        path: str, start: int, end: int, **extra_columns: object
    ) -> Iterator[dict]:
        raw_file = files.open(path)
        with io.BufferedReader(
            raw_file, min(raw_file.size() + 1, COPY_BUFFER_BYTES // 8)
        ) as file:
            header = read_next_line(file)
            for lines in iter_line_chunks(file, start, end):
                chunk_location = {"path": path, "chunk_end": file.tell()}
                yield {
                    **extra_columns,
                    **chunk_location,
                    "header": header,
                    "lines": lines,
                }

    chunks = (
        chunk
        for batch in batches
        for split in batch.to_pylist()
        for chunk in read_chunks(**split)
    )
    for rows in batched(chunks, CHUNKS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows)


def iter_line_chunks(file: BinaryIO, start: int, end: int) -> Iterator[list[bytes]]:
    """Yield chunks of the unread, non-empty lines that begin in the byte range `[start, end)`."""
    if start > file.tell():
        file.seek(start - 1)
        file.readline()
    while (remaining_bytes := end - file.tell()) > 0:
        if not (
            data := file.read(min(remaining_bytes, CHUNK_BYTES) - 1) + file.readline()
        ):
            break
        if lines := split_lines(data):
            yield lines


def draft_edited_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Apply sorted edits to a copy of each `path` in `folder`, yielding its URI as `source`."""
    files = TaskFiles()
    edits = (edit for batch in batches for edit in batch.to_pylist())
    for path, file_edits in groupby(edits, itemgetter("path")):
        draft_path = f"{folder}/{uuid4().hex}"
        with io.BufferedReader(files.open(path)) as file, files.create(
            draft_path
        ) as target:
            for lines in batched(apply_line_edits(file, file_edits), LINES_PER_WRITE):
                target.write(b"".join(lines))
        yield pa.record_batch({"path": [path], "source": [draft_path]})


def apply_line_edits(file: BinaryIO, edits: Iterable[Mapping]) -> Iterator[bytes]:
    """Yield a file's bytes, replacing each edit's `line` after the header and up to `chunk_end`."""
    read_next_line(file)
    offset = file.tell()
    file.seek(0)
    yield file.read(offset)
    for chunk_end, chunk_edits in groupby(edits, itemgetter("chunk_end")):
        replacements = {edit["line"]: edit["replacement"] for edit in chunk_edits}
        while offset < chunk_end and (raw_line := file.readline()):
            offset += len(raw_line)
            line = b"".join(split_lines(raw_line))
            if (replacement := replacements.get(line, line)) is not None:
                yield replacement + raw_line[len(line) :]
    yield from file


def put_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each row's `content`, or the file at its `source`, to its `target`, if set.

    Those columns are replaced by `error`, which is null unless the write failed. A target with
    identical content is skipped, so its load is not detected as modified.
    """
    files = TaskFiles()

    def write_if_changed(
        target: str | None, content: bytes = b"", source: str | None = None
    ) -> str | None:
        try:
            if target:
                with files.open(source) if source else pa.BufferReader(content) as data:
                    if not files.holds(target, data):
                        data.seek(0)
                        files.put(data, target)
        except (OSError, pa.ArrowInvalid) as error:
            return str(error)
        return None

    for batch in batches:
        copy_columns = [name for name in batch.column_names if name in COPY_COLUMNS]
        errors = pa.array(
            [write_if_changed(**row) for row in batch.select(copy_columns).to_pylist()],
            pa.string(),
        )
        yield batch.drop_columns(copy_columns).append_column("error", errors)
