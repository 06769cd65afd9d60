"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import NamedTuple

END_OF_RECORD = b"\r\n\r\n"
# A gzip member ends with its little-endian uncompressed size, so the last byte is 0 under 16 MiB.
END_OF_MEMBER = b"\0"

_MAX_MEMBER_BYTES = 2**24 - 1
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_READ_BYTES = 2**20
_INFLATE_BYTES = 2**13


class MalformedRecordError(ValueError):
    """Raised when a record's content does not match its headers."""


class Record(NamedTuple):
    """A WARC record: header ``fields`` by lowercase name, content ``block`` and any parse error."""

    fields: dict[str, str]
    block: bytes
    error: str | None = None


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_http_response(payload: bytes, chunk_bytes: int) -> tuple[bytes, bytes]:
    """Return the response headers and body, using chunked encoding above ``chunk_bytes``."""
    headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if len(payload) <= chunk_bytes:
        return headers + b"Content-Length: %d\r\n\r\n" % len(payload), payload
    chunks = [payload[i : i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    body = b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])
    return headers + b"Transfer-Encoding: chunked\r\n\r\n", body


def serialize_record(fields: dict[str, str], block: bytes) -> bytes:
    """Serialize a record without the trailing ``END_OF_RECORD``."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block
    )


def compress_record(record: bytes) -> bytes:
    """Gzip a record from :func:`serialize_record` independently, allowing random access by offset.

    Records of 16 MiB or more are split across members so the output ends in ``END_OF_MEMBER``.
    """
    data = record + END_OF_RECORD
    parts = (
        data[i : i + _MAX_MEMBER_BYTES] for i in range(0, len(data), _MAX_MEMBER_BYTES)
    )
    return b"".join(gzip.compress(part, zlib.Z_BEST_SPEED, mtime=0) for part in parts)


def iter_records(chunks: Iterable[bytes], compressed: bool) -> Iterator[Record]:
    """Yield records from the byte chunks of a file: uncompressed, or gzipped whole or per record.

    Extra lines between records are skipped. A missing or invalid content length, a truncated record
    or a corrupt gzip member yields a record with ``error`` set, and parsing resumes after it.
    """
    stream = io.BufferedReader(
        _ChunkStream(_decompress_members(iter(chunks)) if compressed else iter(chunks))
    )
    while True:
        fields = {}
        try:
            line = stream.readline(_READ_BYTES)
            if not line:
                return
            if line.startswith(b"WARC/"):
                fields = _read_header_fields(stream)
                yield _read_record_block(fields, stream)
        except _CorruptMemberError as exc:
            yield Record(fields or exc.fields, b"", f"damaged gzip stream: {exc}")


def parse_int_field(fields: dict[str, str], name: str) -> int | None:
    """Parse a header as an unsigned integer of at most 18 digits, or return None."""
    value = fields.get(name, "")
    return (
        int(value) if value.isascii() and value.isdigit() and len(value) <= 18 else None
    )


def decode_http_response(block: bytes) -> tuple[int, bytes]:
    """Return the status code and payload of an HTTP response, decoding any chunked encoding."""
    stream = io.BytesIO(block)
    version, status, *_ = [*stream.readline().split(), b"", b""]
    if not version.startswith(b"HTTP/") or not status.isdigit() or len(status) != 3:
        raise MalformedRecordError("no HTTP status line")
    chunked = (
        _read_header_fields(stream)
        .get("transfer-encoding", "")
        .lower()
        .endswith("chunked")
    )
    body = stream.read()
    return int(status), _decode_chunked_body(body) if chunked and body else body


def verify_digest(fields: dict[str, str], payload: bytes) -> None:
    """Check the payload against the header's base32 or hex SHA-1. Other algorithms are skipped."""
    algorithm, _, expected = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if algorithm == "SHA1":
        digest = hashlib.sha1(payload).digest()
        if expected.encode() not in (
            base64.b32encode(digest),
            base64.b16encode(digest),
        ):
            raise MalformedRecordError("payload digest differs")


class _CorruptMemberError(Exception):
    """A corrupt gzip member. ``fields`` holds any headers recovered from its first record."""

    def __init__(self, cause: Exception, member_prefix: bytes):
        super().__init__(cause)
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        recovered = b""
        with suppress(zlib.error):
            for i in range(len(member_prefix)):
                recovered += decompressor.decompress(member_prefix[i : i + 1])
        stream = io.BytesIO(recovered)
        self.fields = (
            _read_header_fields(stream)
            if stream.readline().startswith(b"WARC/")
            else {}
        )


class _ChunkStream(io.RawIOBase):
    """A stream over byte chunks that raises interleaved errors in order and remains readable."""

    def __init__(self, chunks: Iterator[bytes | _CorruptMemberError]):
        self._pieces, self._current = chunks, io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not (size := self._current.readinto(buffer)):
            chunk = next(self._pieces, None)
            if chunk is None:
                break
            if isinstance(chunk, _CorruptMemberError):
                raise chunk
            self._current = io.BytesIO(chunk)
        return size


def _decompress_members(
    chunks: Iterator[bytes],
) -> Iterator[bytes | _CorruptMemberError]:
    """Decompress gzip members, resynchronizing on the next magic bytes after a corrupt one.

    A member's content is buffered until its checksum is verified, unless it is very large.
    """
    buffer, is_resyncing = bytearray(), False

    def fill_buffer() -> bool:
        chunk = next(filter(None, chunks), b"")
        buffer.extend(chunk)
        return bool(chunk)

    while buffer or fill_buffer():
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        offset = 0
        content = bytearray()
        try:
            while not decompressor.eof:
                if len(content) > _READ_BYTES:
                    yield bytes(content)
                    del content[:], buffer[: max(offset - _READ_BYTES, 0)]
                    offset = min(offset, _READ_BYTES)
                if offset == len(buffer) and not fill_buffer():
                    raise EOFError("the file ends within a member")
                content += decompressor.decompress(
                    buffer[offset : offset + _INFLATE_BYTES]
                )
                offset = min(offset + _INFLATE_BYTES, len(buffer))
        except (EOFError, zlib.error) as exc:
            error = _CorruptMemberError(exc, bytes(buffer[:_INFLATE_BYTES]))
            # Zero padding and false magic-byte matches are not data loss, so don't report them.
            if error.fields or (any(buffer) and not is_resyncing):
                yield error
            is_resyncing = True
            while (start := buffer.find(_GZIP_MAGIC, 1)) < 0:
                del buffer[: -len(_GZIP_MAGIC)]
                if not fill_buffer():
                    return
            del buffer[:start]
        else:
            is_resyncing = False
            del buffer[: offset - len(decompressor.unused_data)]
            yield bytes(content)


def _read_header_fields(stream: io.BufferedIOBase) -> dict[str, str]:
    fields, name = {}, None
    for raw_line in stream:
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields


def _read_record_block(fields: dict[str, str], stream: io.BufferedIOBase) -> Record:
    remaining = parse_int_field(fields, "content-length")
    if remaining is None:
        return Record(fields, b"", "no content length")
    parts = []
    while part := stream.read(min(remaining, _READ_BYTES)):
        parts.append(part)
        remaining -= len(part)
    return Record(fields, b"".join(parts), "block cut short" if remaining else None)


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body, dropping chunk extensions and trailer fields."""
    stream, chunks = io.BytesIO(body), []
    while True:
        try:
            size = int(stream.readline().partition(b";")[0], 16)
        except ValueError:
            raise MalformedRecordError("bad chunk size") from None
        if size == 0:
            return b"".join(chunks)
        chunks.append(stream.read(min(size, len(body))))
        if len(chunks[-1]) != size or stream.readline() not in (b"\r\n", b"\n"):
            raise MalformedRecordError("chunk cut short")
