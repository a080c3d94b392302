"""Serialize and parse WARC records and Zstandard archive frames according to the IIPC specifications.

An archive may start with a skippable frame that holds a dictionary. Each record is then one
Zstandard frame, which allows random access by offset. Other skippable frames are ignored.
"""

import hashlib
import io
import re
import struct
from base64 import b32encode
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

RECORD_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
VERSIONS = (b"WARC/1.0", b"WARC/1.1")
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")

_SKIPPABLE_HEADER = struct.Struct("<II")
_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)")
# Bounds memory use: a chunk of this size decompresses to at most tens of megabytes.
_READ_CHUNK_BYTES = 2048


class ArchiveError(ValueError):
    """Raised when an archive or one of its records is malformed."""


class Record(NamedTuple):
    """A parsed record: header ``fields`` keyed by lowercase name, and the block split into HTTP head and payload."""

    fields: dict[str, str]
    http_head: bytes
    payload: bytes


def skippable_frame(magic: int, content: bytes = b"") -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    lines = [
        f"{name}: {value}".encode()
        for name, value in {**fields, "Content-Length": len(block)}.items()
    ]
    return b"\r\n".join([VERSIONS[-1], *lines]) + _BLANK_LINE + block + _BLANK_LINE


def parse_record(data: bytes) -> Record:
    """Parse a decompressed frame as a record, validating its version, mandatory fields, length and digests."""
    header, _, body = data.partition(_BLANK_LINE)
    version, *lines = re.sub(rb"\r\n[ \t]+", b" ", header).split(b"\r\n")
    if version not in VERSIONS:
        raise ArchiveError("the record does not start with a WARC version")
    matches = [
        _FIELD_PATTERN.fullmatch(line.decode(errors="replace")) for line in lines
    ]
    if not all(matches):
        raise ArchiveError("a header line is not a named field")
    fields = {match[1].lower(): match[2].strip() for match in matches}
    if missing := [name for name in MANDATORY_FIELDS if not fields.get(name)]:
        raise ArchiveError(f"the header lacks {', '.join(missing)}")
    if not body.endswith(_BLANK_LINE):
        raise ArchiveError("the record does not end with two line breaks")
    block = body.removesuffix(_BLANK_LINE)
    if not re.fullmatch(f"0*{len(block)}", fields["content-length"]):
        raise ArchiveError(
            f"content-length is {fields['content-length']}, but the block has {len(block)} bytes"
        )

    http_head, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
    _check_digest(fields, "warc-block-digest", block)
    # For revisit, truncated and segmented records, the payload digest does not describe the stored bytes.
    is_partial = fields["warc-type"] == "revisit" or {
        "warc-truncated",
        "warc-segment-number",
    } & set(fields)
    if not is_partial and b"transfer-encoding" not in http_head.lower():
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, http_head, payload)


def read_frames(
    archive: BinaryIO, max_record_bytes: int
) -> Iterator[tuple[int, int, Record | ArchiveError]]:
    """Yield the offset, compressed length and parsed record (or error) for each frame of a seekable archive.

    After a corrupt frame, reading resumes at the next Zstandard magic number.
    """
    size = archive.seek(0, io.SEEK_END)
    try:
        decompressor, offset = _load_dictionary(archive, max_record_bytes)
    except ArchiveError as error:
        yield 0, size, error
        return
    while offset < size:
        end = None
        try:
            if skip_bytes := _skippable_length(archive, offset):
                offset += skip_bytes
                continue
            data, end = _decode_frame(decompressor, archive, offset, max_record_bytes)
            result = parse_record(data)
        except ArchiveError as error:
            result, end = error, end or _find_next_frame(archive, offset + 1)
        yield offset, end - offset, result
        offset = end


def _read_at(archive: BinaryIO, offset: int, size: int) -> bytes:
    archive.seek(offset)
    return archive.read(size)


def _find_next_frame(archive: BinaryIO, offset: int) -> int:
    """Return the offset of the next magic number (a likely frame start), or the end of the archive."""
    while (
        len(data := _read_at(archive, offset, _READ_CHUNK_BYTES)) == _READ_CHUNK_BYTES
        and RECORD_MAGIC not in data
    ):
        offset += _READ_CHUNK_BYTES - len(RECORD_MAGIC)
    return offset + len(data.partition(RECORD_MAGIC)[0])


def _load_dictionary(
    archive: BinaryIO, max_bytes: int
) -> tuple[zstandard.ZstdDecompressor, int]:
    """Return a decompressor for the archive and the offset of its first record. The dictionary may be compressed."""
    if int.from_bytes(_read_at(archive, 0, 4), "little") != DICTIONARY_MAGIC:
        return zstandard.ZstdDecompressor(), 0
    end = _skippable_length(archive, 0)
    dictionary = _read_at(archive, _SKIPPABLE_HEADER.size, end - _SKIPPABLE_HEADER.size)
    if dictionary.startswith(RECORD_MAGIC):
        dictionary, _ = _decode_frame(
            zstandard.ZstdDecompressor(), io.BytesIO(dictionary), 0, max_bytes
        )
    try:
        return (
            zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary)),
            end,
        )
    except zstandard.ZstdError as error:
        raise ArchiveError(f"the dictionary is damaged: {error}") from error


def _skippable_length(archive: BinaryIO, offset: int) -> int:
    """Return the length of the skippable frame at ``offset``, including its header, or zero if there is none."""
    header = _read_at(archive, offset, _SKIPPABLE_HEADER.size).ljust(
        _SKIPPABLE_HEADER.size, b"\0"
    )
    magic, size = _SKIPPABLE_HEADER.unpack(header)
    if magic not in SKIPPABLE_MAGICS:
        return 0
    if size and offset + _SKIPPABLE_HEADER.size + size > archive.seek(0, io.SEEK_END):
        raise ArchiveError("a skippable frame is cut off")
    return _SKIPPABLE_HEADER.size + size


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor,
    archive: BinaryIO,
    offset: int,
    max_bytes: int,
) -> tuple[bytes, int]:
    """Return the content and end offset of the frame at ``offset``. Zstandard verifies its size and checksum."""
    decoder = decompressor.decompressobj()
    content = bytearray()
    while not decoder.eof:
        if not (chunk := _read_at(archive, offset, _READ_CHUNK_BYTES)):
            raise ArchiveError("a frame is cut off")
        try:
            content += decoder.decompress(chunk)
        except zstandard.ZstdError as error:
            raise ArchiveError(f"a frame is damaged: {error}") from error
        if len(content) > max_bytes:
            raise ArchiveError(f"a frame holds more than {max_bytes} bytes")
        offset += len(chunk)
    return bytes(content), offset - len(decoder.unused_data)


def _check_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = (
        fields.get(name, "").lower().replace("-", "").partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            b32encode(digest).decode().lower().rstrip("="),
        ):
            raise ArchiveError(f"{name} does not match the content")
