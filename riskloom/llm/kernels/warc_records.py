"""Write WARC records (ISO 28500) as individual gzip members, and read them starting from any byte offset."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_MAX_STORED_BLOCK_BYTES = 65_535
_CHUNK_BYTES = 2**13
_BUFFER_BYTES = 2**20


class Member(NamedTuple):
    """A record and its byte range in the file. A corrupt range has empty headers."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_member(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    """Return a gzipped response record, or a revisit record if the payload duplicates that of page ``original_id``."""
    digest = payload_digest(payload)
    is_revisit = original_id is not None
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block += b"" if is_revisit else payload
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return zlib.compress(
        b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]),
        wbits=_GZIP_WBITS,
    )


def member_to_record(member: Member) -> dict:
    """Convert a member to a dict of the reader's output fields."""
    get_header = member.headers.get
    is_http = get_header("content-type", "").startswith("application/http")
    payload = member.block.partition(_BLANK_LINE)[2] if is_http else member.block
    algorithm, _, digest = get_header("warc-payload-digest", "").partition(":")
    can_verify_digest = algorithm == "sha1" and get_header("warc-type") == "response"
    return {
        "offset": member.start,
        "stored_bytes": member.end - member.start,
        "record_type": get_header("warc-type", "damaged"),
        "record_id": get_header("warc-record-id"),
        "refers_to": get_header("warc-refers-to"),
        "page_id": (
            int(get_header("page-id"))
            if re.fullmatch(r"-?[0-9]+", get_header("page-id", ""))
            else None
        ),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "payload_digest": digest or None,
        "digest_matches": (
            payload_digest(payload) == digest if can_verify_digest else None
        ),
        "payload": payload,
    }


class ArchiveReader:
    """A splittable WARC reader. Each record belongs to exactly one split, regardless of the split boundaries."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def members(self, start: int, end: int) -> Iterator[Member]:
        """Yield the records that start in a split. Records shortly before corrupt data belong to the previous split."""
        position = (
            next(filter(self._is_boundary, self._magic_between(start, end)), None)
            if start
            else 0
        )
        while (
            position is not None
            and position < self._size
            and (position < end or not self._is_boundary(position))
        ):
            member = self._decode(position)
            if member is None:
                next_start = next(
                    filter(self._decode, self._magic_between(position + 1, self._size)),
                    self._size,
                )
                member = Member(position, next_start, {}, b"")
            yield member
            position = member.end

    def _is_boundary(self, start: int) -> bool:
        """Return whether a top-level record starts at this offset, rather than one nested in another's payload.

        A nested archive may be stored verbatim, so its members also decode. However, deflate limits stored blocks
        to 65,535 bytes, and the outer member's trailer follows them. Only top-level records can therefore form a
        contiguous sequence that exceeds that length or reaches the end of the file.
        """
        position = start
        while position < self._size and position - start <= _MAX_STORED_BLOCK_BYTES:
            if (member := self._decode(position)) is None:
                return False
            position = member.end
        return True

    def _magic_between(self, start: int, end: int) -> Iterator[int]:
        for chunk_start in range(start, end, _CHUNK_BYTES):
            chunk = self._read(
                chunk_start, min(_CHUNK_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1
            )
            yield from (
                chunk_start + match.start() for match in re.finditer(GZIP_MAGIC, chunk)
            )

    def _decode(self, start: int) -> Member | None:
        """Decode the member at ``start``. Return ``None`` unless it has exactly one record and a valid checksum."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        record = bytearray()
        position = start
        headers, block_slice = None, None
        while not decompressor.eof:
            chunk = self._read(position, _CHUNK_BYTES)
            position += len(chunk)
            try:
                record += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not b"WARC/".startswith(record[:5]):
                return None
            if headers is None and (header_end := record.find(_BLANK_LINE)) >= 0:
                headers = _parse_headers(record[:header_end])
                if (
                    "warc-type" not in headers
                    or not headers.get("content-length", "").isdecimal()
                ):
                    return None
                block_slice = slice(
                    header_end + len(_BLANK_LINE),
                    header_end + len(_BLANK_LINE) + int(headers["content-length"]),
                )
            if block_slice and len(record) > block_slice.stop + len(_BLANK_LINE):
                return None
        if block_slice is None or record[block_slice.stop :] != _BLANK_LINE:
            return None
        return Member(
            start,
            position - len(decompressor.unused_data),
            headers,
            bytes(record[block_slice]),
        )

    def _read(self, position: int, num_bytes: int) -> bytes:
        offset = position - self._buffer_start
        if offset < 0 or offset + min(num_bytes, self._size - position) > len(
            self._buffer
        ):
            self._buffer, self._buffer_start, offset = (
                self._file.read_at(_BUFFER_BYTES, position),
                position,
                0,
            )
        return self._buffer[offset : offset + num_bytes]


def _parse_headers(raw_headers: bytearray) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"
