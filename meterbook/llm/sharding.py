"""Partition rows with a k-d tree whose leaves are shards of nearly equal byte size that co-locate similar metadata."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    lit,
    log1p,
    shiftleft,
    shiftrightunsigned,
    signum,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from meterbook.functions.arrays import long_array
from meterbook.llm.frames import with_group_index, quoted, unique_column_name
from meterbook.llm.workers import equal_value_slices
from meterbook.runtime import checkpoint

# A position along a dimension packs the coordinate into the high bits and a tie-breaker hash into the low bits.
_COORDINATE_BITS = 30
_TIE_BITS = 32
_CELLS_PER_PASS = 1 << 15
_CELLS_PER_NODE = range(16, 4097)


class Node(NamedTuple):
    """A k-d tree node with ``weight`` bytes to be split into ``leaves`` shards, numbered from ``first``."""

    first: int
    leaves: int
    weight: int


@dataclass
class Split:
    """Search state for a node's weighted median, which lies in [``low``, ``high``] with ``below`` bytes before ``low``.

    Once the search finishes, rows at or above position ``low`` belong to the right child.
    """

    node: Node
    dimension: int
    low: int
    high: int
    below: int = 0
    is_found: bool = False

    def narrow(
        self,
        weights: np.ndarray,
        mins: np.ndarray,
        maxs: np.ndarray,
        tolerance_bytes: float,
    ) -> None:
        """Narrow the search to the median's histogram bin, and stop at its nearest edge if that is within tolerance."""
        target_weight = self.node.weight * (self.node.leaves // 2) / self.node.leaves
        idx = min(
            np.searchsorted(self.below + weights.cumsum(), target_weight),
            len(weights) - 1,
        )
        self.below, self.low, self.high = (
            self.below + int(weights[:idx].sum()),
            int(mins[idx]),
            int(maxs[idx]),
        )
        deficit = target_weight - self.below
        excess = self.below + weights[idx] - target_weight
        self.is_found = self.low == self.high or min(deficit, excess) <= tolerance_bytes
        if self.is_found and excess < deficit:
            self.below, self.low = self.below + int(weights[idx]), self.high + 1

    def children(self) -> list[Node]:
        first, leaves, weight = self.node
        num_left = leaves // 2
        return [
            Node(first, num_left, self.below),
            Node(first + num_left, leaves - num_left, weight - self.below),
        ]


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    size_col: str = "size",
    key_col: str = "doc_id",
    tolerance: float = 0.001,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous row index within the shard, ordered pseudo-randomly by ``key_col``.

    Specify either the number of ``shards`` or the ``target_bytes`` per shard. Rows are weighted by ``size_col``.
    A node larger than the target is split along the widest of the metadata ``dimensions`` at its weighted
    median, or at a nearby quantile if it must produce an odd number of shards. Numeric values are log-scaled
    and other values are hashed. Medians are estimated from histograms over all rows, refined until they are
    within ``tolerance`` of the target. Each pass covers all nodes of a tree level.

    Ties between rows with identical metadata, such as duplicate texts, are broken by ``key_col``, so even
    heavily skewed data is balanced. Rows that also share a key always go to the same shard. Null metadata
    sorts first and a null size counts as zero. The result does not depend on the input's partitioning.
    Existing ``shard`` and ``slot`` columns are overwritten.
    A row larger than the target may leave other shards empty. Empty input produces an empty result.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give some dimensions, and a positive value for either shards or target_bytes"
        )
    raw_coords = array(*[_raw_coordinate(df, name) for name in dimensions])
    tie_breaker = shiftrightunsigned(
        xxhash64(lit("tie"), quoted(key_col)), 64 - _TIE_BITS
    )
    weight = coalesce(col(quoted(size_col)).cast("long"), lit(0))
    points = checkpoint(
        df.select(
            raw_coords.alias("raw"), tie_breaker.alias("tie"), weight.alias("weight")
        )
    )
    num_rows, total_bytes, mins, maxs = points.select(
        count("*"), F.sum("weight"), *_min_max_aggregates("raw", dimensions)
    ).first()
    total_bytes = total_bytes or 0
    shards = shards or max(1, math.ceil(total_bytes / target_bytes))

    position_col = unique_column_name(df, "position")
    shard_col = unique_column_name(df, "shard")
    points = points.select(
        _normalize_coordinates(col("raw"), col("tie"), mins, maxs).alias(position_col),
        "weight",
    )
    points = points.withColumn(shard_col, lit(0))
    sharded_df = df.withColumns(
        {
            position_col: _normalize_coordinates(raw_coords, tie_breaker, mins, maxs),
            shard_col: lit(0),
        }
    )
    nodes = [Node(0, shards, total_bytes)]
    while nodes := [node for node in nodes if node.leaves > 1]:
        level_df = points.select(
            col(shard_col).alias("node"), col(position_col).alias("position"), "weight"
        )
        splits = _find_medians(
            level_df, nodes, dimensions, shards, tolerance * total_bytes / shards
        )
        child_id = _assign_child_node(col(shard_col), col(position_col), splits, shards)
        points = points.withColumn(shard_col, child_id)
        sharded_df = sharded_df.withColumn(shard_col, child_id)
        nodes = [node for split in splits for node in split.children()]
    indexed_df = with_group_index(
        sharded_df.drop(position_col), "slot", shard_col, [quoted(key_col)], num_rows
    )
    return indexed_df.withColumn("shard", col(shard_col)).drop(shard_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` as Parquet, partitioned by shard and sorted by slot across files."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.parquet(output_dir, partitionBy="shard")


def _raw_coordinate(df: DataFrame, col_name: str) -> Column:
    value = col(quoted(col_name))
    if isinstance(df.select(value).schema[0].dataType, NumericType):
        number = value.cast("double")
        return when(F.abs(number) < math.inf, signum(number) * log1p(F.abs(number)))
    return when(value.isNotNull(), F.hash(value).cast("double"))


def _min_max_aggregates(array_col: str, dimensions: Sequence[str]) -> list[Column]:
    """Build aggregate expressions for the element-wise minimum and maximum of an array column."""
    return [
        array(*[agg_fn(col(array_col)[i]) for i in range(len(dimensions))])
        for agg_fn in (F.min, F.max)
    ]


def _normalize_coordinates(
    raw_coords: Column,
    tie_breaker: Column,
    mins: Sequence[float | None],
    maxs: Sequence[float | None],
) -> Column:
    """Min-max scale every dimension to the same range using table-wide bounds, and append the tie-breaker bits."""
    positions = []
    for i, (low, high) in enumerate(zip(mins, maxs)):
        scale = (2**_COORDINATE_BITS - 2) / (high - low) if low != high else 0.0
        coordinate = coalesce(floor((raw_coords[i] - lit(low)) * scale) + 1, lit(0))
        positions.append(shiftleft(coordinate, _TIE_BITS) + tie_breaker)
    return array(*positions)


def _find_medians(
    points: DataFrame,
    nodes: Sequence[Node],
    dimensions: Sequence[str],
    shards: int,
    tolerance_bytes: float,
) -> list[Split]:
    """Find the split for each non-empty node. Only min/max bounds and bounded-size histograms are collected."""
    nodes_by_id = {node.first: node for node in nodes}
    splits = {}
    for node_id, mins, maxs in (
        points.groupBy("node")
        .agg(*_min_max_aggregates("position", dimensions))
        .collect()
    ):
        if node_id in nodes_by_id:
            widest_dim = int(np.argmax(np.subtract(maxs, mins)))
            splits[node_id] = Split(
                nodes_by_id[node_id], widest_dim, mins[widest_dim], maxs[widest_dim]
            )

    while pending := [split for split in splits.values() if not split.is_found]:
        num_bins = int(
            np.clip(
                _CELLS_PER_PASS // len(pending), _CELLS_PER_NODE[0], _CELLS_PER_NODE[-1]
            )
        )
        dimension, low, high = _lookup_split_values(
            col("node"), pending, shards, lambda s: (s.dimension, s.low, s.high)
        )
        axis_position = col("along")
        histogram = (
            points.select(
                "node", "weight", get("position", dimension.cast("int")).alias("along")
            )
            .filter(axis_position.between(low, high))
            .groupBy(
                "node",
                floor((axis_position - low) / (high - low + 1) * num_bins).alias(
                    "cell"
                ),
            )
            .agg(F.sum("weight"), F.min(axis_position), F.max(axis_position))
            .toArrow()
            .sort_by([("node", "ascending"), ("cell", "ascending")])
        )
        node_ids, _, *bin_stats = [column.to_numpy() for column in histogram.columns]
        for node_slice in equal_value_slices(node_ids):
            splits[node_ids[node_slice.start]].narrow(
                *[column[node_slice] for column in bin_stats], tolerance_bytes
            )
    return list(splits.values())


def _assign_child_node(
    node_id: Column, position: Column, splits: Sequence[Split], shards: int
) -> Column:
    """Return each row's child node id. A node's id is its first shard, so the left child keeps its parent's id."""
    if not splits:
        return node_id
    dimension, threshold, right_id = _lookup_split_values(
        node_id, splits, shards, lambda s: (s.dimension, s.low, s.children()[1].first)
    )
    # explode() blocks predicate pushdown, which would otherwise multiply the filter's size at every tree level.
    return explode(
        array(
            when(
                get(position, dimension.cast("int")) >= threshold, right_id.cast("int")
            ).otherwise(node_id)
        )
    )


def _lookup_split_values(
    node_id: Column, splits: Sequence[Split], shards: int, get_values
) -> list[Column]:
    """Return one column per value that ``get_values`` extracts from a row's split, or nulls if its node has none."""
    values_by_node = {split.node.first: get_values(split) for split in splits}
    nulls = [None] * len(get_values(splits[0]))
    return [
        get(long_array(values), node_id)
        for values in zip(*[values_by_node.get(i, nulls) for i in range(shards)])
    ]
