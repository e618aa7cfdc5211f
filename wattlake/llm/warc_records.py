"""WARC 1.1 record serialization, and a parser that recovers from corrupt records."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Signatures that mark the start of a gzip member and of a WARC record.
GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINES = (b"WARC/1.1\r\n", b"WARC/1.0\r\n")
BLANK_LINE = b"\r\n\r\n"
MANDATORY_FIELDS = {"warc-record-id", "warc-type", "warc-date", "content-length"}
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (GZIP_MAGIC, *VERSION_LINES)))
)
FIELD_PATTERN = re.compile(r"([!-9;-~]+):[ \t]*(.*)")
FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")

GZIP_WBITS = 16 + zlib.MAX_WBITS
COMPRESSION_LEVEL = 3
MAX_HEADER_BYTES = 4 * 1024 * 1024
MAX_RECORD_BYTES = 256 * 1024 * 1024
READ_BYTES, INFLATE_BYTES = 1024 * 1024, 4096


class Record(NamedTuple):
    """A valid record spanning bytes `start` to `end`. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """An unreadable byte range and the first validation check that it failed."""

    start: int
    end: int
    reason: str


class CorruptRecordError(Exception):
    """Raised when the bytes at the current offset are not a valid record."""


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest to the header fields."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(f"{name}: {value}" for name, value in all_fields.items())
    return b"".join([VERSION_LINES[0], header.encode(), BLANK_LINE, block, BLANK_LINE])


def gzip_member(record: bytes) -> bytes:
    return zlib.compress(record, COMPRESSION_LEVEL, GZIP_WBITS)


def sha1_label(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def sha1_as_hex(label: str) -> str | None:
    """Return the hex digest from a base32 or hex SHA-1 label, or None for any other input."""
    if match := re.fullmatch("SHA1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", label.upper()):
        return base64.b32decode(match[1]).hex() if match[1] else match[2].lower()
    return None


def recover_records(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[Record | Gap]:
    """Yield the valid records and the gaps between them, which together cover the whole archive.

    After a validation failure, scanning resumes one byte past the start of the record, since its
    declared length cannot be trusted. Records may be uncompressed or in gzip members. A record
    larger than `max_record_bytes` becomes a gap, so a corrupt length cannot exhaust memory.
    """
    return _recover_records(_LookaheadBuffer(stream), max_record_bytes, in_member=False)


class _LookaheadBuffer:
    """A buffered stream that allows repeated reads of the unconsumed bytes from `offset` onward."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._held = bytearray()
        self.offset = 0

    def peek(self, start: int, size: int) -> bytes:
        while len(self._held) < start + size and self._read_more():
            continue
        return bytes(self._held[start : start + size])

    def find(self, delimiter: bytes, within: int) -> int:
        while (index := self._held.find(delimiter, 0, within)) < 0:
            if len(self._held) >= within or not self._read_more():
                break
        return index

    def consume(self, size: int) -> None:
        del self._held[:size]
        self.offset += size

    def skip_to_next_start(self) -> None:
        self.consume(1)
        while not (match := RECORD_START_PATTERN.search(self._held)):
            self.consume(max(0, len(self._held) - len(VERSION_LINES[0])))
            if not self._read_more():
                return self.consume(len(self._held))
        return self.consume(match.start())

    def _read_more(self) -> bool:
        chunk = self._stream.read(READ_BYTES)
        self._held += chunk
        return bool(chunk)


def _recover_records(
    source: _LookaheadBuffer, max_bytes: int, in_member: bool
) -> Iterator[Record | Gap]:
    gap = None
    while prefix := source.peek(0, len(GZIP_MAGIC)):
        start = source.offset
        try:
            is_member = prefix == GZIP_MAGIC and not in_member
            items = (
                _read_member(source, max_bytes)
                if is_member
                else [_read_record(source, max_bytes)]
            )
        except CorruptRecordError as error:
            source.skip_to_next_start()
            gap = (gap or Gap(start, start, str(error)))._replace(end=source.offset)
            continue
        if gap:
            yield gap
            gap = None
        yield from items
    if gap:
        yield gap


def _read_member(source: _LookaheadBuffer, max_bytes: int) -> list[Record | Gap]:
    """Return the records and gaps in one gzip member, each with the whole member's byte range."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    content = io.BytesIO()
    bytes_read = 0
    while not decompressor.eof:
        chunk = source.peek(bytes_read, INFLATE_BYTES)
        bytes_read += len(chunk)
        _require(chunk, "truncated")
        try:
            content.write(decompressor.decompress(chunk))
        except zlib.error as error:
            raise CorruptRecordError("corrupt_member") from error
        _require(max(content.tell(), bytes_read - len(chunk)) <= max_bytes, "oversized")
    start = source.offset
    source.consume(bytes_read - len(decompressor.unused_data))
    content.seek(0)
    items = _recover_records(_LookaheadBuffer(content), max_bytes, in_member=True)
    return [item._replace(start=start, end=source.offset) for item in items]


def _read_record(source: _LookaheadBuffer, max_bytes: int) -> Record:
    version = source.peek(0, len(VERSION_LINES[0]))
    _require(version in VERSION_LINES, "no_version_line")
    header_end = source.find(BLANK_LINE, MAX_HEADER_BYTES)
    _require(header_end > len(version), "bad_header")
    fields = _parse_fields(source.peek(len(version), header_end - len(version)))

    block_start = header_end + len(BLANK_LINE)
    length = int(fields["content-length"])
    _require(length <= max_bytes, "oversized")
    trailer = source.peek(block_start + length, len(BLANK_LINE))
    _require(len(trailer) == len(BLANK_LINE), "truncated")
    _require(trailer == BLANK_LINE, "wrong_length")
    block = source.peek(block_start, length)
    _require(
        _digest_matches(fields.get("warc-block-digest", ""), block), "wrong_digest"
    )

    start = source.offset
    source.consume(block_start + length + len(BLANK_LINE))
    return Record(start, source.offset, fields, block)


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse header fields, keeping the first value of each.

    Mandatory fields must occur exactly once; a duplicate indicates two concatenated headers.
    """
    lines = FOLDED_LINE_PATTERN.sub(" ", header.decode(errors="replace")).split("\r\n")
    matches = [FIELD_PATTERN.fullmatch(line) for line in lines]
    _require(all(matches), "bad_header")
    pairs = [(match[1].lower(), match[2].rstrip(" \t")) for match in reversed(matches)]
    fields = dict(pairs)
    mandatory = [name for name, _ in pairs if name in MANDATORY_FIELDS]
    _require(sorted(mandatory) == sorted(MANDATORY_FIELDS), "bad_header")
    _require(re.fullmatch("[0-9]{1,18}", fields["content-length"]), "bad_header")
    return fields


def _digest_matches(label: str, block: bytes) -> bool:
    """Check the block against a base32 or hex digest. A missing or unsupported digest passes."""
    algorithm, _, expected = label.lower().partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return expected.rstrip("=") in (base32_digest.rstrip("="), digest.hex())


def _require(condition: object, reason: str) -> None:
    if not condition:
        raise CorruptRecordError(reason)
