"""Record encoder and streaming reader for the WARC format (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

OK = "ok"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 2**24


class Record(NamedTuple):
    """A WARC record whose gzip member starts at byte `offset` in its file. Header names are lowercased.

    `status` is "ok", "bad_digest", or one of the following, for which `block` is empty: "bad_header", "bad_length",
    "bad_gzip" and "truncated".
    """

    offset: int
    status: str
    headers: dict[str, str]
    block: bytes = b""

    def http_parts(self) -> tuple[dict[str, str], bytes]:
        """Return the HTTP headers and the payload. The headers are empty if the block is not an HTTP message."""
        if not self.headers.get("content-type", "").startswith("application/http"):
            return {}, self.block
        raw_header, _, payload = self.block.partition(_BLANK_LINE)
        return _parse_header_fields(raw_header), payload


def compute_digest(content: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding the block's digest and length to the headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    compressor = zlib.compressobj(wbits=_GZIP_WBITS)
    return (
        compressor.compress(
            b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
        )
        + compressor.flush()
    )


def read_records(file: BinaryIO, read_bytes: int = 2**16) -> Iterator[Record]:
    """Stream a file's records one at a time. After a corrupt gzip member, reading resumes at the next valid one."""
    reader = _GzipMemberReader(file, read_bytes)
    is_resyncing = False
    while reader.open_next():
        offset, headers = reader.offset, {}
        try:
            headers, block_prefix = _read_header(reader)
            record = Record(
                offset, OK, headers, _read_block(reader, headers, block_prefix)
            )
        except _CorruptMemberError as error:
            if not is_resyncing or headers:
                yield Record(offset, str(error), headers)
            reader.search_from(offset + 1)
            is_resyncing = True
        else:
            yield (
                record
                if _has_valid_digests(record)
                else record._replace(status="bad_digest")
            )
            is_resyncing = False


class _CorruptMemberError(Exception):
    """Raised when a gzip member cannot be read. The message is used as the record's status."""


class _GzipMemberReader:
    """Incrementally decompresses the members of a gzip file in order."""

    def __init__(self, file: BinaryIO, read_bytes: int):
        self._file = file
        self._read_bytes = read_bytes
        self._pending = b""

    def open_next(self) -> bool:
        self._pending = self._pending or self._file.read(self._read_bytes)
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self.offset = self._file.tell() - len(self._pending)
        return bool(self._pending)

    def read(self, size: int) -> bytes:
        """Read `size` decompressed bytes from the current member, or fewer if it ends first."""
        chunks = []
        while size > 0 and not self._inflater.eof:
            compressed = self._pending or self._file.read(self._read_bytes)
            try:
                chunks.append(self._inflater.decompress(compressed, min(size, 2**24)))
            except zlib.error as error:
                raise _CorruptMemberError("bad_gzip") from error
            if not compressed and not chunks[-1]:
                raise _CorruptMemberError("truncated")
            self._pending = (
                self._inflater.unused_data
                if self._inflater.eof
                else self._inflater.unconsumed_tail
            )
            size -= len(chunks[-1])
        return b"".join(chunks)

    def search_from(self, offset: int) -> None:
        """Advance to the next gzip magic number at or after `offset`, which may be the start of a member."""
        self._file.seek(offset)
        buffer = b""
        while _GZIP_MAGIC not in buffer and (
            chunk := self._file.read(self._read_bytes)
        ):
            buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        self._pending = b"".join(buffer.partition(_GZIP_MAGIC)[1:])


def _read_header(reader: _GzipMemberReader) -> tuple[dict[str, str], bytes]:
    """Return the parsed WARC header fields and any bytes already decompressed past the header."""
    buffer = b""
    while (
        _BLANK_LINE not in buffer
        and len(buffer) < _MAX_HEADER_BYTES
        and (chunk := reader.read(len(buffer) + 1024))
    ):
        buffer += chunk
    raw_header, separator, block_prefix = buffer.partition(_BLANK_LINE)
    if not separator or not raw_header.startswith(b"WARC/"):
        raise _CorruptMemberError("bad_header")
    return _parse_header_fields(raw_header), block_prefix


def _read_block(
    reader: _GzipMemberReader, headers: Mapping[str, str], block_prefix: bytes
) -> bytes:
    """Read a block of Content-Length bytes, which must be followed by a blank line and the end of the member."""
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal() or len(content_length) > 18:
        raise _CorruptMemberError("bad_length")
    length = int(content_length)
    buffer = block_prefix + reader.read(
        length + len(_BLANK_LINE) + 1 - len(block_prefix)
    )
    if buffer[length:] != _BLANK_LINE:
        raise _CorruptMemberError("bad_length")
    return buffer[:length]


def _parse_header_fields(raw_header: bytes) -> dict[str, str]:
    lines = (
        raw_header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _has_valid_digests(record: Record) -> bool:
    """Verify the digests. Revisit and truncated records lack the full payload, so their payload digest is skipped."""
    has_payload = (
        record.headers.get("warc-type") != "revisit"
        and "warc-truncated" not in record.headers
    )
    payload_digest = record.headers.get("warc-payload-digest") if has_payload else None
    block_digest = record.headers.get("warc-block-digest")
    return _digest_matches(block_digest, record.block) and _digest_matches(
        payload_digest, record.http_parts()[1]
    )


def _digest_matches(expected_digest: str | None, content: bytes) -> bool:
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.lower().partition(":")
    if (algorithm := algorithm.replace("-", "")) not in (
        "md5",
        "sha1",
        "sha256",
        "sha512",
    ):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )
