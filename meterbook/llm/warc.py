"""Read and write web pages as Zstandard-compressed WARC archives on any file system that Spark supports."""

import io
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_extract, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from meterbook.files import Folder
from meterbook.llm import warc_format
from meterbook.llm.frames import choose_bucket_count
from meterbook.llm.warc_format import ArchiveError, Record
from meterbook.llm.workers import ship_package
from meterbook.operators.joins import join_aggregates, broadcast_if_small
from meterbook.runtime import checkpoint

SUFFIX = ".warc.zst"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

DICTIONARY_BYTES = 32 << 10
DICTIONARY_SAMPLE_BYTES = 2 << 20
# Spark loads each file fully into memory, so larger archives are streamed from the file system instead.
WHOLE_FILE_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20
_HEADER_BYTES = 512
_PAGE_URN = "urn:page:"


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 64 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row (``page_id``, ``url``, ``html``) to ``folder``, which must not exist yet.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` becomes the
    response record and the others become revisit records that refer to it. Each archive holds about
    ``archive_bytes`` of records before compression, plus a dictionary trained on its first records.
    Spark commits the files, so task retries leave no duplicates.

    A null ``html`` is written as an empty payload and a null ``url`` as ``about:blank``. Rows with a null
    ``page_id`` are always responses, duplicate rows produce duplicate records, and other columns are ignored.
    Pages are never truncated, and an empty DataFrame produces no records.
    """
    spark = pages.sparkSession
    ship_package(spark)
    df = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    df = df.withColumns({"size": F.length("payload"), "digest": sha2("payload", 256)})
    payload_stats = checkpoint(
        df.groupBy("digest", "size").agg(
            F.min("page_id").alias("first"), count("*").alias("n")
        )
    )
    should_dedupe = (col("n") > 1) & (col("size") >= min_revisit_bytes)
    stored_copies = when(should_dedupe, 1).otherwise(col("n"))
    (stored_bytes,) = payload_stats.select(
        F.sum(col("size") * stored_copies + _HEADER_BYTES * col("n"))
    ).first()

    original_ids = broadcast_if_small(
        payload_stats.where(should_dedupe).select("digest", "first")
    )
    refers_to = when(col("page_id") > col("first"), col("first"))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    frames = (
        join_aggregates(df, original_ids, ["digest"], "left")
        .withColumns(
            {
                "refers_to": refers_to,
                "payload": when(refers_to.isNull(), col("payload")),
            }
        )
        .repartition(
            choose_bucket_count(spark, stored_bytes or 0, archive_bytes),
            "page_id",
            "url",
        )
        .mapInArrow(partial(_compress_archive, date=date), "frame binary")
    )
    # Spark's text writer passes bytes through but appends a separator to each value. Use an empty
    # skippable frame as the separator, since the format allows those between records.
    separator = warc_format.skippable_frame(warc_format.SKIPPABLE_MAGICS[0]).decode(
        "ascii"
    )
    frames.select(col("frame").cast("string")).write.text(
        folder, compression="none", lineSep=separator
    )
    output_dir = Folder(spark, folder)
    for name in output_dir.names():
        if name.endswith(".txt") and not output_dir.rename(
            name, name.removesuffix(".txt") + SUFFIX
        ):
            raise OSError(f"cannot rename {output_dir / name}")


def read_archives(
    spark: SparkSession,
    folder: str,
    *,
    strict: bool = True,
    max_record_bytes: int = 256 << 20,
) -> DataFrame:
    """Read the ``*.warc.zst`` files in ``folder`` as one row per record, with the `RECORDS` schema.

    ``offset`` and ``length`` locate the record's frame in its ``archive``, and ``fields`` holds its headers keyed
    by lowercase name. A corrupt frame or invalid record fails the job if ``strict`` is set; otherwise it produces
    a row with an ``error`` and no content. An empty folder or file produces no rows. Files larger than
    `WHOLE_FILE_BYTES` must be on a file system that pyarrow can open.
    """
    ship_package(spark)
    files = spark.read.load(str(folder), "binaryFile", pathGlobFilter=f"*{SUFFIX}")
    is_small = col("length") <= WHOLE_FILE_BYTES
    uri = col("_metadata.file_path").alias("address")
    files = (
        files.where(is_small)
        .select(uri, "content")
        .union(files.where(~is_small).select(uri, lit(None)))
    )
    decode = partial(
        _decompress_archives, strict=strict, max_record_bytes=max_record_bytes
    )
    return files.mapInArrow(decode, from_arrow_schema(RECORDS))


def extract_page_id(field: str) -> Column:
    """Extract the ``page_id`` from a header field written by `write_archives`, or null if it has none."""
    return regexp_extract(col("fields")[field], rf"<{_PAGE_URN}(-?\d+)>", 1).try_cast(
        "long"
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for all responses and revisits, resolving revisit payloads by digest."""
    fields = col("fields")
    pages = records.select(
        extract_page_id("warc-record-id").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        col("payload").cast("string").alias("html"),
        fields["warc-payload-digest"].alias("digest"),
        fields["warc-type"].alias("type"),
    )
    responses = pages.where("type = 'response'")
    revisits = pages.where("type = 'revisit'").drop("html")
    originals = responses.select("digest", "html").dropDuplicates(["digest"])
    return responses.unionByName(
        join_aggregates(revisits, originals, ["digest"], "left")
    ).select("page_id", "url", "html")


def _compress_archive(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    """Yield one archive's frames: the dictionary, if there are enough records to train one, then the records."""
    records = (
        _format_page(page, date) for batch in batches for page in batch.to_pylist()
    )
    chunks = _batch_by_size(
        ((record, len(record)) for record in records), DICTIONARY_SAMPLE_BYTES
    )
    sample = next(chunks, [])
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8)
    except zstandard.ZstdError:
        dictionary = None
    else:
        frame = warc_format.skippable_frame(
            warc_format.DICTIONARY_MAGIC, dictionary.as_bytes()
        )
        yield pa.record_batch({"frame": [frame]})
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for chunk in chain([sample], chunks):
        yield pa.record_batch(
            {"frame": pa.array(map(compressor.compress, chunk), pa.binary())}
        )


def _format_page(page: dict, date: str) -> bytes:
    record_id = (
        f"sha256:{page['digest']}" if page["page_id"] is None else page["page_id"]
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{_PAGE_URN}{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="!#$%&'()*+,/:;=?@[]"
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is not None:
        original_urn = f"<{_PAGE_URN}{page['refers_to']}>"
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_urn,
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}\r\n\r\n"
    return warc_format.format_record(
        fields, http_head.encode() + (page["payload"] or b"")
    )


def _decompress_archives(
    batches: Iterator[pa.RecordBatch], strict: bool, max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_rows_with_size(uri: str, archive: BinaryIO) -> Iterator[tuple[dict, int]]:
        for offset, length, result in warc_format.read_frames(
            archive, max_record_bytes
        ):
            row = {"archive": uri, "offset": offset, "length": length}
            if isinstance(result, Record):
                row |= result._replace(
                    http_head=result.http_head.decode("latin-1")
                )._asdict()
            elif strict:
                raise ArchiveError(f"{uri} at offset {offset}: {result}")
            else:
                row["error"] = str(result)
            yield row, _HEADER_BYTES + len(row.get("payload", b""))

    for batch in batches:
        for uri, content in zip(batch["address"].to_pylist(), batch["content"]):
            with (
                io.BytesIO(content.as_py()) if content.is_valid else _stream(uri)
            ) as archive:
                for rows in _batch_by_size(
                    iter_rows_with_size(uri, archive), _BATCH_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(rows, RECORDS)


def _stream(uri: str) -> BinaryIO:
    file_system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return io.BufferedReader(file_system.open_input_file(path), _BATCH_BYTES)


def _batch_by_size(
    sized_items: Iterable[tuple[object, int]], target_size: int
) -> Iterator[list]:
    """Group items into batches, yielding each batch as soon as its total size reaches ``target_size``."""
    batch, total_size = [], 0
    for item, size in sized_items:
        batch.append(item)
        if (total_size := total_size + size) >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch
