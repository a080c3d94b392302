"""Range-partition an ordered table into slices of roughly equal size, regardless of key skew.

``repartitionByRange`` does the same but does not expose its boundaries. Explicit boundaries let two
passes over a table use the same slices, and identify the row immediately before each slice.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, struct, to_json
from pyspark.sql.types import ArrayType

from meterbook.functions.arrays import with_count_below

SLICES_PER_SHUFFLE_PARTITION = 4
MIN_SLICE_ROWS = 10_000
# Limits the size of the sample, the boundary list and any table with one or two rows per slice.
MAX_SLICES = 16_384
SAMPLES_PER_SLICE = 16

_EXACT_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class Slicing(NamedTuple):
    """A table's range boundaries. Each element of ``cuts`` is the sort key of the last row in a slice.

    ``leading_values`` holds the value of the first ``order`` column at each boundary.
    """

    order: Sequence[str]
    cuts: Column
    leading_values: list

    @classmethod
    def of(cls, df: DataFrame, sort_columns: Sequence[str]) -> "Slicing":
        """Pick evenly spaced boundaries from a sorted sample. A table too small for two slices has no boundaries."""
        sort_keys = df.select(struct(*sort_columns).alias("position"))
        row_count = df.count()
        shuffle_partitions = int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        slice_count = min(
            row_count // MIN_SLICE_ROWS,
            shuffle_partitions * SLICES_PER_SHUFFLE_PARTITION,
            MAX_SLICES,
        )
        boundaries_json, leading_values = "[]", []
        if slice_count > 1:
            is_boundary = f"place > 0 AND bigint(place) * {slice_count} % size(sample) < {slice_count}"
            boundaries_json, leading_values = (
                sort_keys.sample(
                    min(1.0, slice_count * SAMPLES_PER_SLICE / row_count), seed=0
                )
                .selectExpr("sort_array(collect_list(position)) AS sample")
                .selectExpr(f"filter(sample, (cut, place) -> {is_boundary}) AS cuts")
                .select(to_json("cuts", _EXACT_JSON), f"cuts.{sort_columns[0]}")
                .first()
            )
        boundaries = from_json(
            lit(boundaries_json),
            ArrayType(sort_keys.schema["position"].dataType),
            _EXACT_JSON,
        )
        return cls(sort_columns, boundaries, leading_values)

    @property
    def slice_count(self) -> int:
        return len(self.leading_values) + 1

    def place(self, df: DataFrame, condition: str = "true") -> DataFrame:
        """Add the sort key ``_position`` and zero-based ``_slice`` index. Rows that fail ``condition`` get slice 0."""
        keyed = df.selectExpr(
            "*", f"if({condition}, struct({', '.join(self.order)}), NULL) AS _position"
        )
        return with_count_below(
            keyed, "_slice", col("_position"), self.cuts, self.slice_count - 1
        )
