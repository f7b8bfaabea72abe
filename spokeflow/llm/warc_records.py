"""Executor-side helpers to serialize WARC 1.1 records, and locate and parse them in a byte range.

An archive is a chain of *entries*: uncompressed records, or gzip members holding complete records.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
from pyarrow import fs

_VERSION = re.compile(rb"WARC/\d\.\d+\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_RECORD_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_GZIP_BITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 3
_MAGIC_BYTES = 16
_MAX_FIELDS = 256
_MAX_LINE_BYTES = 64 * 1024 * 1024


class InvalidRecordError(Exception):
    """Raised when the bytes at an offset are not a complete, valid record."""


def sha1_base32(content: bytes) -> str:
    """Return the base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(page_id: str | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id!r} {digest}')}>"


def _escape_header_value(value: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), value)


def format_record(page: dict, date: str, compress: bool) -> bytes:
    """Serialize a page (id, url, payload) as a response, or a revisit if ``refers_to`` is set."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    digest = sha1_base32(payload)
    block = (
        _HTTP_HEAD % len(payload)
        + _RECORD_TERMINATOR
        + (b"" if is_revisit else payload)
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["refers_to"], digest)
    if page["id"] is not None:
        fields["Page-ID"] = _escape_header_value(page["id"])
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header.encode(), _RECORD_TERMINATOR, block, _RECORD_TERMINATOR])
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_BITS) if compress else record


class _GzipMemberReader(io.RawIOBase):
    """A stream that decompresses the gzip member at a file's current position.

    Once the member is fully read, the file is positioned immediately after it.
    """

    def __init__(self, file: io.BufferedReader):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_BITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        inflater, content = self._inflater, b""
        while not content and not inflater.eof:
            compressed = inflater.unconsumed_tail or self._file.read1(
                io.DEFAULT_BUFFER_SIZE
            )
            try:
                content = inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise InvalidRecordError(str(error)) from error
            if inflater.eof:
                self._file.seek(-len(inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not content:
                raise InvalidRecordError("the gzip member is cut off")
        buffer[: len(content)] = content
        return len(content)


def _read_head(stream: io.BufferedReader) -> tuple[dict[str, str], int]:
    """Parse a record header and return its fields, keyed by lower-case name, and block length."""
    if not _VERSION.fullmatch(stream.readline(_MAGIC_BYTES)):
        raise InvalidRecordError("there is no version line")
    fields, name = {}, None
    for _ in range(_MAX_FIELDS):
        line = stream.readline(_MAX_LINE_BYTES).decode(errors="replace")
        if line == "\r\n" and re.fullmatch(
            "[0-9]{1,18}", fields.get("content-length", "")
        ):
            return fields, int(fields["content-length"])
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif ":" in line:
            name = line.partition(":")[0].lower()
            fields[name] = line.partition(":")[2].strip(" \t\r\n")
        else:
            break
    raise InvalidRecordError("the header is malformed")


def _read_block(stream: io.BufferedReader, length: int) -> bytes:
    """Read a record's block in chunks, since an invalid header may declare an arbitrary length."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1024 * 1024))):
        chunks.append(chunk)
        length -= len(chunk)
    if stream.read(len(_RECORD_TERMINATOR)) != _RECORD_TERMINATOR:
        raise InvalidRecordError("the block does not end where its header says")
    return b"".join(chunks)


class ArchiveReader:
    """A random-access reader for an archive of ``size`` bytes at a URI."""

    def __init__(self, uri: str, size: int):
        filesystem, path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
        self._file = io.BufferedReader(filesystem.open_input_file(path), 1024 * 1024)
        self._size = size
        self._compressed = path.endswith(".gz") or bool(
            _GZIP_MAGIC.match(self._file.peek())
        )

    def __enter__(self) -> ArchiveReader:
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def candidates(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets in a range that parse as a complete entry, and their successors."""
        self._file.seek(start)
        magic = _GZIP_MAGIC if self._compressed else _VERSION
        offset_pairs = []
        for match in magic.finditer(self._file.read(stop - start + _MAGIC_BYTES)):
            offset = start + match.start()
            if offset < stop and (successor := self._successor(offset)):
                offset_pairs.append((offset, successor))
        return tuple(np.array(offset_pairs, np.int64).reshape(-1, 2).T)

    def records(
        self, offset: int, stop: int
    ) -> Iterator[tuple[int, dict[str, str], bytes]]:
        """Yield (offset, fields, block) for each record of the entries starting in [offset, stop).

        ``offset`` must be the start of a real entry. Raises :class:`InvalidRecordError` with the
        reason and offset if an entry is invalid.
        """
        self._file.seek(offset)
        while (offset := self._file.tell()) < stop:
            try:
                yield from ((offset, *record) for record in self._link())
            except InvalidRecordError as error:
                raise InvalidRecordError(str(error), offset) from error

    def _link(self) -> Iterator[tuple[dict[str, str], bytes]]:
        stream = (
            io.BufferedReader(_GzipMemberReader(self._file))
            if self._compressed
            else self._file
        )
        has_more = True
        while has_more:
            fields, length = _read_head(stream)
            block = _read_block(stream, length)
            # Peeking past a gzip member's last record triggers checksum verification.
            has_more = self._compressed and stream.peek(1)
            yield fields, block

    def _successor(self, offset: int) -> int | None:
        self._file.seek(offset)
        try:
            if self._compressed:
                for _ in self._link():
                    pass
            else:
                _, length = _read_head(self._file)
                self._file.seek(min(self._file.tell() + length, self._size))
                _read_block(self._file, 0)
        except InvalidRecordError:
            return None
        return self._file.tell()


def resolve_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Follow each candidate's successor chain to the first offset not in the sorted ``offsets``."""
    next_indices = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    pointers = np.where(
        offsets[next_indices] == successors, next_indices, np.arange(len(offsets))
    )
    while not np.array_equal(pointers, next_pointers := pointers[pointers]):
        pointers = next_pointers
    return successors[pointers]


def record_to_row(fields: dict[str, str], block: bytes) -> dict:
    """Convert a record to a row. The payload is the HTTP body, or the whole block if not HTTP."""
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_RECORD_TERMINATOR)[2] if is_http else block
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "page_id": fields.get("page-id"),
        "url": fields.get("warc-target-uri"),
        "fields": list(fields.items()),
        "payload": payload,
        "payload_digest": sha1_base32(payload),
    }
