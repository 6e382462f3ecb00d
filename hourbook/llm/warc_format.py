"""Streaming reader and writer for WARC 1.1 files with one gzip member per record."""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote, unquote

from pyarrow import fs

SUFFIX = ".warc.gz"

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_LEVEL = 4
_READ_BYTES = 2**15


@dataclass(frozen=True)
class Record:
    """A WARC record: header `fields` by lowercase name, content `block`, and its gzip member's offset and length."""

    fields: dict[str, str]
    block: bytes
    offset: int
    length: int

    def split_http(self) -> tuple[bytes, bytes]:
        """Return the HTTP header, with its trailing blank line, and the payload. A non-HTTP block's header is empty."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return b"", self.block
        header, terminator, payload = self.block.partition(_HEADER_TERMINATOR)
        return header + terminator, payload


def sha1_base32(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers, without the `sha1:` prefix."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def record_id(archive: str, position: object) -> str:
    """Return a deterministic id that is unique to a position in an archive and stable across task retries."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{position}')}>"


def encode_target_uri(url: str | None) -> str:
    """Percent-encode spaces, control and non-ASCII characters so that the URL is safe in a header line."""
    return quote(url, safe=string.punctuation) if url else "about:blank"


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, computing its content length and block digest and omitting null fields."""
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header.encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        _GZIP_LEVEL,
        _GZIP_WBITS,
    )


def _parse_record(content: bytes, offset: int, length: int) -> Record:
    header, _, body = content.partition(_HEADER_TERMINATOR)
    version, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    block_size = fields.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not block_size.isdecimal()
        or body[int(block_size) :] != _HEADER_TERMINATOR
    ):
        raise ValueError(
            f"The gzip member at byte {offset} is not exactly one WARC record."
        )
    return Record(fields, body[: int(block_size)], offset, length)


def decode_records(stream: BinaryIO, offset: int = 0) -> Iterator[Record]:
    """Yield records from a stream already positioned at `offset`. Raise if the archive is corrupt or truncated."""
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(buffer)
        chunks = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (buffer := stream.read(_READ_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at byte {offset}."
                )
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer)
        buffer = decompressor.unused_data
        yield _parse_record(b"".join(chunks), offset, length - len(buffer))
        offset += length - len(buffer)


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def open_archive(uri: str) -> BinaryIO:
    """Open an archive as a raw byte stream, without decompression."""
    file_system, path = _locate(uri)
    return file_system.open_input_stream(path, compression=None, buffer_size=2**20)


def read_records_at(uri: str, offsets: Iterable[int]) -> Iterator[Record]:
    """Yield the record at each of the given byte offsets. Consecutive duplicate offsets share a single read."""
    file_system, path = _locate(uri)
    with file_system.open_input_file(path) as file:
        for offset, group in groupby(offsets):
            file.seek(offset)
            record = next(decode_records(file, offset))
            yield from (record for _ in group)


@contextmanager
def new_archive(uri: str, date: str) -> Iterator[BinaryIO]:
    """Open a new archive for writing, starting with a `warcinfo` record.

    Output goes to a hidden temporary file that is renamed on success. A failed task leaves only that file, which
    readers ignore, and a retried task writes the same records to the same path.
    """
    file_system, path = _locate(uri)
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id(uri, "info"),
        "WARC-Date": date,
        "WARC-Filename": unquote(uri.rpartition("/")[2]),
        "Content-Type": "application/warc-fields",
    }
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        stream.write(
            encode_record(
                fields, b"software: hourbook\r\nformat: WARC File Format 1.1\r\n"
            )
        )
        yield stream
    file_system.move(temp_path, path)
