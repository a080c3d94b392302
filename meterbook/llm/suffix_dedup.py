"""Remove passages that occur in an earlier document, using a distributed merge sort of suffixes.

1. Documents are shuffled once into blocks of a few megabytes, which all later stages read.
2. Blocks exchange short hashes of their anchors (see `suffixes`) to find those that occur more than once.
   A suffix with a unique anchor cannot start a repeat, so it is never shuffled.
3. Each block sorts its remaining suffixes and emits them as front-coded runs, one per bucket. Only
   suffixes with equal anchors need to be co-located, so the anchor is the partition key.
4. Each bucket merges its runs with loser trees, finds repeats from the longest common prefix (LCP)
   lengths and sends them back to the blocks as spans to remove.

Hashes are only used for routing and filtering; every removal is based on a byte comparison. A passage
shared by many documents is sent once per block. If its context varies enough for its anchor to become
a hot key, its windows are sent as separate suffixes and spread across all buckets to avoid skew.

Hashes and runs are routed to their bucket in as many hops as needed to limit each task to `MAX_PEERS`
peers; two hops suffice for 250 TB. Each relay sums the counts and merges the runs, so even a passage
that occurs in every block is partially deduplicated before it arrives. Based on Kurpicz, Mehnert,
Sanders and Schimek, "Scalable Distributed String Sorting" (2024).
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from meterbook.llm import suffixes
from meterbook.llm.expressions import let
from meterbook.llm.frames import (
    quoted,
    choose_bucket_count,
    hash_bucket,
    unique_column_name,
)
from meterbook.llm.string_runs import (
    Run,
    front_code,
    front_decode,
    merge,
    common_prefix_lengths,
)
from meterbook.llm.suffixes import ORIGIN_DTYPE, SPAN_DTYPE, Block, WindowShape
from meterbook.llm.workers import (
    binary_array,
    flat_bytes,
    sizes_to_offsets,
    is_run_start,
    ship_package,
    slices_by_weight,
    sanitized_text,
)

BLOCK_BYTES = 4 << 20
CROWDED_ANCHOR = 20_000
MAX_PEERS = 8192
SUFFIXES_AT_ONCE = 300_000

_UNIQUE, _REPEATED, _CROWDED = range(3)
_LAST_ID = 2**63 - 1
_QUESTIONS = "receiver int, sender int, keys binary, counts binary"
_VERDICTS = "receiver int, sender int, verdicts binary"
_RUNS = pa.schema(
    {
        "receiver": pa.int32(),
        **dict.fromkeys(["shared", "tails", "origins", "spans"], pa.binary()),
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_FINDINGS = pa.schema(
    {"removed_spans": pa.list_(_SPAN_TYPE), "kept_bytes": pa.binary()}
)


class _DedupPlan(NamedTuple):
    """Settings shared by all tasks of a deduplication job."""

    shape: WindowShape
    buckets: int
    crowded_anchor: int
    suffixes_at_once: int


class _KeyCounts:
    """The sorted distinct ``keys`` in a task's requests, with their ``counts`` summed over all senders."""

    def __init__(self, requests: pa.Table, key_dtype: str):
        self._return_addresses = {
            "receiver": requests["sender"],
            "sender": requests["receiver"],
        }
        keys, self._bounds = _unpack(requests["keys"], key_dtype)
        self.keys, self._key_numbers = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(
            self._key_numbers, _unpack(requests["counts"], "<u2")[0]
        )

    def answers(self, verdicts: np.ndarray) -> pa.Table:
        """Build the responses to the senders, given one verdict for each of the ``keys``."""
        return pa.table(
            {
                **self._return_addresses,
                "verdicts": binary_array(verdicts[self._key_numbers], self._bounds),
            }
        )


def find_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Add ``removed_spans``, the maximal byte ranges to remove from each ``text``, and ``kept_bytes``.

    A byte is removed if it lies in a substring of ``min_bytes`` UTF-8 bytes that also occurs in a document
    with a smaller ``doc_id``. Matching uses the original input, so the first occurrence is always kept.

    Null text is treated as empty. Rows with the same ``doc_id`` are not deduplicated against each other,
    and a null ``doc_id`` sorts last. The two output columns replace existing columns of the same name.
    Texts are never truncated, and an empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shape = WindowShape(min_bytes)
    (total_bytes,) = docs.select(
        F.sum(coalesce(octet_length("text"), lit(0)) + 16)
    ).first()
    block_count = choose_bucket_count(spark, total_bytes or 0, BLOCK_BYTES)
    plan = _DedupPlan(shape, block_count, CROWDED_ANCHOR, SUFFIXES_AT_ONCE)
    first_stride, *relay_strides = hop_strides(block_count, MAX_PEERS)

    # Every stage reads the same columns so that Spark reuses a single shuffle of the documents.
    other_columns = [quoted(name) for name in docs.drop("text").columns]
    blocks = docs.select(
        hash_bucket(block_count, "doc_id", "text").alias("block"),
        coalesce(col("doc_id").cast("long"), lit(_LAST_ID)).alias("doc_id"),
        when(col("text").isNotNull(), sanitized_text()).alias("text"),
        struct(*other_columns).alias("others"),
    )

    def cogroup_with_blocks(messages: DataFrame):
        return blocks.groupBy("block").cogroup(messages.groupBy("receiver"))

    def find_bucket_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        run, duplicate_spans = _merge_runs(batches, plan)
        yield _route_spans_to_blocks(
            suffixes.merge_spans(
                np.concatenate(
                    [duplicate_spans, suffixes.find_repeated_spans(run, shape)]
                )
            )
        )

    requests = blocks.groupBy("block").applyInArrow(
        lambda rows: _count_anchors(rows, plan, first_stride), _QUESTIONS
    )
    runs = cogroup_with_blocks(
        _answer_requests(requests, plan, relay_strides)
    ).applyInArrow(
        lambda rows, responses: _build_sorted_runs(rows, responses, plan, first_stride),
        from_arrow_schema(_RUNS),
    )
    for stride in relay_strides:
        runs = _relay_runs(runs, plan, stride)
    spans = runs.groupBy("receiver").applyInArrow(
        find_bucket_spans, "receiver int, spans binary"
    )
    # Tasks receive timestamps tagged with the session time zone, but must return them tagged as UTC.
    output_schema = blocks.select("text", "others").schema.add(
        "findings", from_arrow_schema(_FINDINGS)
    )
    annotated = cogroup_with_blocks(spans).applyInArrow(
        lambda rows, responses: _attach_repeat_spans(rows, responses, plan).cast(
            to_arrow_schema(output_schema)
        ),
        output_schema,
    )

    findings_column = unique_column_name(docs, "findings")
    flattened = annotated.select(
        "others.*", "text", col("findings").alias(findings_column)
    )
    new_columns = {name: col(findings_column)[name] for name in _FINDINGS.names}
    return (
        flattened.select(*map(quoted, docs.columns), findings_column)
        .withColumns(new_columns)
        .drop(findings_column)
    )


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove the spans found by `find_repeats` from ``text``, preserving all rows and other columns.

    A character is removed if any of its bytes is, so the text remains valid UTF-8. Null text remains null.
    """
    other_columns = [quoted(name) for name in docs.drop("text").columns]
    annotated = find_repeats(
        docs.select("doc_id", "text", struct(*other_columns).alias("row")), min_bytes
    )
    text = let(
        col("text").cast("binary"),
        lambda data: _remove_spans_from_text(data, col("removed_spans")),
    )
    return (
        annotated.withColumn("text", text)
        .select("row.*", "text")
        .select(*map(quoted, docs.columns))
    )


def hop_strides(bucket_count: int, max_peers: int) -> list[int]:
    """Return the stride of each routing hop, using the fewest hops with a fan-out of at most ``max_peers``.

    Strides are the place values of a bucket ID written with one digit per hop. Each hop sets one more
    leading digit of a message's address to that of its destination bucket.
    """
    hops = next(hops for hops in count(1) if max_peers**hops >= bucket_count)
    base = next(base for base in count(1) if base**hops >= bucket_count)
    return [base**hop for hop in reversed(range(hops))]


def next_hop(buckets: np.ndarray, sender: int, stride: int) -> np.ndarray:
    """Return the next receiver on the route from ``sender`` to each bucket; with stride 1, the bucket itself."""
    return buckets - buckets % stride + sender % stride


def _remove_spans_from_text(data: Column, spans: Column) -> Column:
    def align_to_char_boundary(offset: Column, direction: int) -> Column:
        """Return the nearest offset in ``direction`` that does not point to a UTF-8 continuation byte."""
        candidates = [offset.cast("int") + direction * step for step in range(4)]
        return coalesce(
            *[
                when(~substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
                for pos in candidates
            ]
        )

    starts = array_prepend(
        transform(spans["end"], lambda end: align_to_char_boundary(end, 1)), 0
    )
    ends = array_append(
        transform(spans["start"], lambda start: align_to_char_boundary(start, -1)),
        length(data),
    )
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return when(data.isNotNull(), array_join(segments, ""))


def _count_anchors(rows: pa.Table, plan: _DedupPlan, stride: int) -> pa.Table:
    """Count each anchor hash in a block and build the requests to classify the hashes."""
    _, block = _build_block(rows, plan)
    keys, counts = np.unique(
        _routing_keys(block.anchors_at(block.anchored_suffixes()), plan),
        return_counts=True,
    )
    return _build_requests(keys, counts, block.number, stride)


def _build_requests(
    keys: np.ndarray, counts: np.ndarray, sender: int, stride: int
) -> pa.Table:
    """Partition sorted keys by next hop. The last hop sends only the low 32 bits, as the bucket ID is implied."""
    receivers, offsets = _group_by_receiver(next_hop(keys >> 32, sender, stride))
    return pa.table(
        {
            "receiver": receivers,
            "sender": np.full(len(receivers), sender, np.int32),
            "keys": binary_array(keys.astype("<u4" if stride == 1 else "<i8"), offsets),
            "counts": binary_array(np.minimum(counts, 0xFFFF).astype("<u2"), offsets),
        }
    )


def _answer_requests(
    requests: DataFrame, plan: _DedupPlan, relay_strides: Sequence[int]
) -> DataFrame:
    """Return one verdict per hash to each sender, in request order. Relays forward requests before responding."""

    def classify_keys(request_group: pa.Table) -> pa.Table:
        key_counts = _KeyCounts(request_group, "<u4")
        conditions = [key_counts.counts == 1, key_counts.counts <= plan.crowded_anchor]
        return key_counts.answers(
            np.select(conditions, [_UNIQUE, _REPEATED], _CROWDED).astype(np.uint8)
        )

    def forward_requests(request_group: pa.Table) -> pa.Table:
        key_counts = _KeyCounts(request_group, "<i8")
        return _build_requests(
            key_counts.keys,
            key_counts.counts,
            request_group["receiver"][0].as_py(),
            relay_strides[0],
        )

    def relay_responses(request_group: pa.Table, responses: pa.Table) -> pa.Table:
        return _KeyCounts(request_group, "<i8").answers(_unpack_responses(responses))

    grouped_requests = requests.groupBy("receiver")
    if not relay_strides:
        return grouped_requests.applyInArrow(classify_keys, _VERDICTS)
    responses = _answer_requests(
        grouped_requests.applyInArrow(forward_requests, _QUESTIONS),
        plan,
        relay_strides[1:],
    )
    return grouped_requests.cogroup(responses.groupBy("receiver")).applyInArrow(
        relay_responses, _VERDICTS
    )


def _unpack_responses(responses: pa.Table) -> np.ndarray:
    return _unpack(responses.sort_by("sender")["verdicts"], np.uint8)[0]


def _build_sorted_runs(
    rows: pa.Table, responses: pa.Table, plan: _DedupPlan, stride: int
) -> pa.Table:
    """Sort a block's suffixes into runs. Duplicates within the block are resolved locally and emitted as spans."""
    _, block = _build_block(rows, plan)
    origins = block.anchored_suffixes()
    keys, key_indices = np.unique(
        _routing_keys(block.anchors_at(origins), plan), return_inverse=True
    )
    verdicts = _unpack_responses(responses)

    def route_to_buckets(
        strings: np.ndarray, tags: np.ndarray, routing_keys: np.ndarray
    ) -> pa.Table:
        tags["bucket"] = routing_keys >> 32
        return _encode_runs(strings, tags, block.number, stride)

    run, duplicate_spans = suffixes.deduplicate_run(
        block.sorted_run(origins[verdicts[key_indices] != _UNIQUE])
    )
    run_keys = _routing_keys(run.strings[:, : plan.shape.anchor], plan)
    is_hot_key = np.isin(run_keys, keys[verdicts == _CROWDED])
    messages = [
        route_to_buckets(
            run.strings[~is_hot_key], run.tags[~is_hot_key], run_keys[~is_hot_key]
        )
    ]
    spans = [duplicate_spans]
    hot_origins = run.tags[is_hot_key]
    for batch_slice in slices_by_weight(
        np.full(len(hot_origins), plan.shape.reach + 1), plan.suffixes_at_once
    ):
        windows, duplicate_spans = suffixes.deduplicate_run(
            block.sorted_run(
                suffixes.expand_to_windows(hot_origins[batch_slice], plan.shape)
            )
        )
        messages.append(
            route_to_buckets(
                windows.strings, windows.tags, _routing_keys(windows.strings, plan)
            )
        )
        spans.append(duplicate_spans)
    return pa.concat_tables(
        [
            *messages,
            _build_span_message(
                suffixes.merge_spans(np.concatenate(spans)), block.number
            ),
        ]
    )


def _relay_runs(runs: DataFrame, plan: _DedupPlan, stride: int) -> DataFrame:
    """Forward runs by one hop, merging and deduplicating them at each relay."""

    def merge_and_forward(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        run, duplicate_spans = _merge_runs(batches, plan)
        yield from _encode_runs(
            run.strings, run.tags, key[0].as_py(), stride
        ).to_batches()
        yield from _build_span_message(duplicate_spans, key[0].as_py()).to_batches()

    return runs.groupBy("receiver").applyInArrow(
        merge_and_forward, from_arrow_schema(_RUNS)
    )


def _encode_runs(
    strings: np.ndarray, origins: np.ndarray, sender: int, stride: int
) -> pa.Table:
    """Partition sorted strings into one front-coded run per receiver."""
    next_hops = next_hop(origins["bucket"], sender, stride)
    order = np.argsort(next_hops, kind="stable")
    strings, (receivers, offsets) = strings[order], _group_by_receiver(next_hops[order])
    prefix_lengths = common_prefix_lengths(strings)
    prefix_lengths[offsets[:-1]] = 0
    tails = binary_array(
        front_code(strings, prefix_lengths),
        sizes_to_offsets(strings.shape[1] - prefix_lengths)[offsets],
    )
    compressed = [_compress(tails), _compress(binary_array(origins[order], offsets))]
    return pa.table(
        [
            receivers,
            binary_array(prefix_lengths, offsets),
            *compressed,
            pa.nulls(len(receivers), pa.binary()),
        ],
        _RUNS,
    )


def _build_span_message(spans: np.ndarray, sender: int) -> pa.Table:
    return pa.Table.from_pylist([{"receiver": sender, "spans": spans.tobytes()}], _RUNS)


def _merge_runs(
    batches: Iterator[pa.RecordBatch], plan: _DedupPlan
) -> tuple[Run, np.ndarray]:
    """Merge runs incrementally so memory scales with the distinct suffixes; return duplicates as spans."""
    pending_runs, run_sizes, spans, distinct_count = [], [], [], 0

    def merge_pending_runs() -> Run:
        run, duplicate_spans = suffixes.deduplicate_run(
            merge(Run(*map(np.concatenate, zip(*pending_runs))), run_sizes)
        )
        spans.append(duplicate_spans)
        return run

    for batch in batches:
        prefix_lengths, offsets = _unpack(batch["shared"], np.int16)
        strings = front_decode(
            _decompress(batch["tails"], np.uint8), prefix_lengths, plan.shape.width
        )
        pending_runs.append(
            Run(strings, prefix_lengths, _decompress(batch["origins"], ORIGIN_DTYPE))
        )
        run_sizes.extend(np.diff(offsets))
        spans.append(suffixes.merge_spans(_unpack(batch["spans"], SPAN_DTYPE)[0]))
        if sum(run_sizes) > 2 * distinct_count + plan.suffixes_at_once:
            run = merge_pending_runs()
            pending_runs, run_sizes, distinct_count = (
                [run],
                [len(run.tags)],
                len(run.tags),
            )
    run = merge_pending_runs()
    return run, suffixes.merge_spans(np.concatenate(spans))


def _route_spans_to_blocks(spans: np.ndarray) -> pa.RecordBatch:
    block_ids, offsets = _group_by_receiver(spans["block"])
    return pa.record_batch(
        {"receiver": block_ids, "spans": binary_array(spans, offsets)}
    )


def _attach_repeat_spans(
    rows: pa.Table, responses: pa.Table, plan: _DedupPlan
) -> pa.Table:
    rows, block = _build_block(rows, plan)
    spans = suffixes.merge_spans(_unpack(responses["spans"], SPAN_DTYPE)[0])
    span_offsets = np.append(np.searchsorted(spans["start"], block.starts), len(spans))
    text_starts = np.repeat(block.starts, np.diff(span_offsets))
    relative_spans = pa.StructArray.from_arrays(
        [spans[field] - text_starts for field in _SPAN_TYPE.names], _SPAN_TYPE.names
    )

    is_boundary = np.zeros(len(block.data), bool)
    is_boundary[spans["start"]] = is_boundary[spans["end"]] = True
    kept_bytes = block.data[
        ~np.logical_xor.accumulate(is_boundary)
        & (block.data != suffixes.SEPARATOR_BYTE)
    ]
    kept_offsets = (
        sizes_to_offsets(block.ends - block.starts)
        - sizes_to_offsets(spans["end"] - spans["start"])[span_offsets]
    )
    findings = [
        pa.ListArray.from_arrays(span_offsets.astype(np.int32), relative_spans),
        binary_array(kept_bytes, kept_offsets),
    ]
    findings = pa.StructArray.from_arrays(findings, _FINDINGS.names)
    return rows.select(["text", "others"]).append_column("findings", findings)


def _build_block(rows: pa.Table, plan: _DedupPlan) -> tuple[pa.Table, Block]:
    """Build a block from rows sorted by content, so positions are deterministic across stages and retries."""
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = rows["text"].combine_chunks().fill_null("")
    return rows, Block(
        rows["block"][0].as_py(), rows["doc_id"].to_numpy(), texts, plan.shape
    )


def _routing_keys(strings: np.ndarray, plan: _DedupPlan) -> np.ndarray:
    """Return keys with the bucket ID in the high 32 bits and a within-bucket string hash in the low 32 bits."""
    hashes = suffixes.hash_strings(strings)
    return ((((hashes >> 32) % plan.buckets) << 32) | (hashes & 0xFFFF_FFFF)).astype(
        np.int64
    )


def _group_by_receiver(sorted_receivers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct receiver IDs and the offsets that delimit their groups."""
    starts = np.flatnonzero(is_run_start(sorted_receivers))
    return sorted_receivers[starts].astype(np.int32), np.append(
        starts, len(sorted_receivers)
    )


def _compress(values: pa.Array) -> pa.Array:
    """Compress each value with Zstandard, which applies entropy coding.

    Spark's default shuffle codec only compresses repeated sequences, and few remain after front coding.
    """
    return pa.array(
        map(zstandard.ZstdCompressor(level=1).compress, values.to_pylist()), pa.binary()
    )


def _decompress(values: pa.Array, dtype) -> np.ndarray:
    parts = map(zstandard.ZstdDecompressor().decompress, values.drop_null().to_pylist())
    return np.frombuffer(b"".join(parts), dtype)


def _unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column into a flat ``dtype`` array and the element offsets that delimit each value."""
    data, offsets = flat_bytes(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return data.view(dtype), offsets // np.dtype(dtype).itemsize
