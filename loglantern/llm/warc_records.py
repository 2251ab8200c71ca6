"""Encode and decode WARC 1.1 records (ISO 28500), with one gzip member per record."""

import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

# The standard profile URI for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 31
_DECOMPRESS_CHUNK_BYTES = 2**14


def make_record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record id for a page and payload, stable across tasks and reruns."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}')}>"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode any characters in the URL that could break a header."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=") if url else "about:blank"


def encode_record(
    fields: dict[str, object], payload: bytes, payload_bytes: int
) -> bytes:
    """Encode an HTTP response as a gzipped record. Revisits keep the length but omit the body."""
    block = (
        _HTTP_HEADER_TEMPLATE.format(payload_bytes).encode()
        + _HEADER_TERMINATOR
        + payload
    )
    fields = fields | {
        "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE,
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1"]
    lines += [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return compress_gzip_member(
        "\r\n".join(lines).encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR
    )


def compress_gzip_member(data: bytes) -> bytes:
    """Compress `data` into a single gzip member with no timestamp."""
    compressor = zlib.compressobj(1, wbits=_GZIP_WBITS)
    return compressor.compress(data) + compressor.flush()


def decode_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and payload of each record in a plain or gzip archive.

    Field names are lowercased. Raises `ValueError` if the archive is truncated or not a WARC file.
    """
    for data in (
        _decompress_gzip_members(archive)
        if archive.startswith(b"\x1f\x8b")
        else [archive]
    ):
        offset = 0
        while offset < len(data):
            header_end = data.find(_HEADER_TERMINATOR, offset)
            if header_end < 0 or not data.startswith(b"WARC/", offset):
                raise ValueError("expected a WARC record")
            lines = data[offset:header_end].decode(errors="replace").split("\r\n")[1:]
            pairs = (line.partition(":") for line in lines)
            fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
            block_start = header_end + len(_HEADER_TERMINATOR)
            block_end = block_start + int(fields.get("content-length", ""))
            if block_end < block_start or not data.startswith(
                _HEADER_TERMINATOR, block_end
            ):
                raise ValueError("a WARC record is cut off")
            block = data[block_start:block_end]
            is_http = fields.get("content-type", "").startswith("application/http")
            yield fields, block.partition(_HEADER_TERMINATOR)[2] if is_http else block
            offset = block_end + len(_HEADER_TERMINATOR)


def _decompress_gzip_members(archive: bytes) -> Iterator[bytes]:
    view, offset = memoryview(archive), 0
    while offset < len(view):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        while not decompressor.eof:
            chunk = view[offset : offset + _DECOMPRESS_CHUNK_BYTES]
            if not chunk:
                raise ValueError("a gzip member is cut off")
            parts.append(decompressor.decompress(chunk))
            offset += len(chunk)
        offset -= len(decompressor.unused_data)
        yield b"".join(parts)
