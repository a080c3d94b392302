"""Tests for WARC reading and writing, using synthetic pages and archives, some deliberately corrupted."""

import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException

from meterbook.llm import queries, warc, warc_format
from meterbook.operators import joins
from tests.comparison import assert_equals_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "page_id long, url string, html string"
HEADER = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Date: 2020-01-01T00:00:00Z\r\nWARC-Record-ID:\r\n <urn:x>\r\n"
VALID_RECORD = HEADER + b"Content-Length: 5\r\n\r\nhello\r\n\r\n"


def outcomes(archive: bytes) -> list:
    frames = warc_format.read_frames(io.BytesIO(archive), max_record_bytes=10_000)
    return [getattr(result, "payload", None) or str(result) for _, _, result in frames]


def frame(data: bytes) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True).compress(data)


def make_edge_case_pages() -> list[tuple]:
    payloads = [
        *EDGE_CASE_TEXTS,
        "x" * 99,
        "é" * 50,
        generate_text(1, 30_000),
        "\r\n\r\n",
        VALID_RECORD.decode(),
        "P*M\x18\0\0\0\0",
    ] * 3
    urls = [None, "", "http://example.org/a b\r\nWARC-Type: x", "http://example.org/é"]
    rows = [(500 - 11 * i, urls[i % 4], html) for i, html in enumerate(payloads)]
    return [*rows, *rows[-5:], *rows[5:8]]


def test_archived_pages_match_sql_on_sample_data(spark, sample_dir):
    assert_equals_sql(
        queries.archived_pages(spark, sample_dir),
        queries.ARCHIVED_PAGES_SQL,
        sample_dir,
    )


@pytest.mark.parametrize("rows", [make_edge_case_pages(), []], ids=["odd", "empty"])
def test_archived_pages_match_sql_on_edge_cases(spark, tmp_path, monkeypatch, rows):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_equals_sql(
        queries.archived_pages(spark, tmp_path), queries.ARCHIVED_PAGES_SQL, tmp_path
    )


def test_pages_round_trip_and_frames_decompress_independently(spark, tmp_path):
    rows = [
        *make_edge_case_pages(),
        (None, None, "x" * 200),
        *[(1000 + i, "http://example.org", generate_text(i)) for i in range(900)],
    ]
    archive_dir = tmp_path / "archives"
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), str(archive_dir))
    records_df = warc.read_archives(spark, archive_dir)
    assert_same_rows(
        warc.restore_pages(records_df).drop("url"),
        [(page_id, html or "") for page_id, _, html in rows],
    )

    record = records_df.filter(warc.extract_page_id("warc-record-id") == 1007).first()
    content = (archive_dir / record.archive.rsplit("/")[-1]).read_bytes()
    magic, dict_size = struct.unpack_from("<II", content)
    assert magic == 0x184D2A5D
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(content[8 : 8 + dict_size])
    )
    assert generate_text(7).encode() in decompressor.decompress(
        content[record.offset : record.offset + record.length]
    )


@pytest.mark.parametrize("pack", [bytes, frame], ids=["plain", "compressed"])
def test_loads_dictionary_from_first_frame(pack):
    dictionary = zstandard.train_dictionary(
        2000, [VALID_RECORD + generate_text(seed, 20).encode() for seed in range(100)]
    )
    dict_bytes = pack(dictionary.as_bytes())
    record = zstandard.ZstdCompressor(dict_data=dictionary).compress(VALID_RECORD)
    extension_frame = struct.pack("<II", 0x184D2A51, 3) + b"abc"
    archive = (
        struct.pack("<II", 0x184D2A5D, len(dict_bytes))
        + dict_bytes
        + record
        + extension_frame
        + record
    )
    assert outcomes(archive) == [b"hello", b"hello"]
    assert "damaged" in outcomes(record)[0]
    assert "cut off" in outcomes(archive[:50])[0]


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (frame(VALID_RECORD.replace(b"WARC/1.0", b"HTTP/1.0")), "version"),
        (frame(VALID_RECORD.replace(b"WARC-Date", b"WARC-Day")), "lacks warc-date"),
        (frame(VALID_RECORD.replace(b"Type: ", b"Type ")), "not a named field"),
        (frame(VALID_RECORD.replace(b"Length: 5", b"Length: 4")), "content-length"),
        (frame(VALID_RECORD + VALID_RECORD), "content-length"),
        (frame(VALID_RECORD[:-2]), "two line breaks"),
        (
            frame(
                VALID_RECORD.replace(
                    b"Content-", b"WARC-Block-Digest: sha1:AAAA\r\nContent-"
                )
            ),
            "does not match",
        ),
        (frame(VALID_RECORD)[:-1] + b"?", "damaged"),
        (frame(bytes(20_000)), "more than 10000 bytes"),
        (b"no frame at all" * 500, "damaged"),
    ],
)
def test_reports_invalid_frame_and_continues_reading(damaged, complaint):
    before, error, after = outcomes(frame(VALID_RECORD) + damaged + frame(VALID_RECORD))
    assert before == after == b"hello" and complaint in error


def test_streaming_large_archives_matches_whole_file_read(spark, tmp_path, monkeypatch):
    (tmp_path / "a small one.warc.zst").write_bytes(frame(VALID_RECORD))
    (tmp_path / "100% large.warc.zst").write_bytes(frame(VALID_RECORD) * 99 + b"junk")
    whole_file_rows = (
        warc.read_archives(spark, tmp_path, strict=False).drop("fields").collect()
    )
    monkeypatch.setattr(warc, "WHOLE_FILE_BYTES", 1000)
    assert len(whole_file_rows) == 101
    assert_same_rows(
        warc.read_archives(spark, tmp_path, strict=False).drop("fields"),
        map(tuple, whole_file_rows),
    )


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.zst").write_bytes(
        frame(VALID_RECORD) + frame(VALID_RECORD)[:-9]
    )
    (tmp_path / "empty.warc.zst").touch()
    permissive_df = warc.read_archives(spark, tmp_path, strict=False)
    assert_same_rows(
        permissive_df.select("payload", "error"),
        [(b"hello", None), (None, "a frame is cut off")],
    )
    with pytest.raises(PythonException, match="cut off"):
        warc.read_archives(spark, tmp_path).collect()
