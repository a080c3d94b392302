import random
import zlib
from collections import defaultdict

import pytest

from meterbook.llm import queries
from meterbook.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import read_sample_rows, with_conflicting_columns

SCHEMA = "doc_id long, source string, n_chars double, size long"


def group_by_shard(rows) -> dict[int, list]:
    """Group rows by shard, asserting that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in group) == list(range(len(group)))
        for group in shards.values()
    )
    return shards


def get_shard_sizes(shards: dict[int, list]) -> list[int]:
    return [
        sum(row.size or 0 for row in shards[shard_id])
        for shard_id in range(len(shards))
    ]


def test_sample_shard_sizes_are_within_one_document_of_mean(spark, sample_dir):
    rows = queries.document_shards(spark, sample_dir).collect()
    texts = {
        doc_id: (text or "").encode() for doc_id, text in read_sample_rows(sample_dir)
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(t) + 8, zlib.crc32(t)) for doc_id, t in texts.items()
    )
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
    sizes = get_shard_sizes(group_by_shard(rows))
    assert sizes == pytest.approx(
        [sum(sizes) / 24] * 24, abs=max(row.size for row in rows)
    )


def test_shards_are_balanced_with_hot_key_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (i, f"s{rng.randrange(9)}", rng.lognormvariate(5, 2), rng.randint(1, 50))
        for i in range(4000)
    ]
    docs_df = spark.createDataFrame(
        [*rows, *[(i, "hot", 100.0, 25) for i in range(4000, 6000)]], SCHEMA
    )
    expected, actual = [
        assign_shards(docs_df.repartition(n), ["source", "n_chars"], shards=7).collect()
        for n in (1, 5)
    ]
    sizes = get_shard_sizes(group_by_shard(expected))
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, rel=0.01)
    assert sorted(expected) == sorted(actual)


def test_range_partitions_on_widest_dimension_and_writes_one_file_per_shard(
    spark, tmp_path
):
    docs_df = spark.createDataFrame(
        [(i, "same", float(i), 10) for i in range(400)], SCHEMA
    )
    write_shards(
        assign_shards(docs_df, ["source", "n_chars"], target_bytes=1000),
        str(tmp_path / "shards"),
    )
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == 4
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert len(written_rows) == 400 and all(
        row.shard == row.doc_id // 100 for row in written_rows
    )


EDGE_CASE_ROWS = [
    (None, None, None, None),
    (1, "a", float("nan"), 5),
    (1, "a", float("nan"), 5),
    (2, None, -3.0, 10**12),
]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:1], []], ids=["odd", "nulls", "empty"]
)
def test_assigns_every_edge_case_row_to_a_shard(spark, rows):
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    sharded_df = assign_shards(docs_df, ["source", "n_chars"], shards=5)
    assert sharded_df.columns == docs_df.columns
    shards = group_by_shard(sharded_df.collect())
    assert sum(map(len, shards.values())) == len(rows) and set(shards) <= set(range(5))


def test_requires_shard_count_or_target_size(spark):
    with pytest.raises(ValueError):
        assign_shards(spark.createDataFrame([], SCHEMA), ["source"])
