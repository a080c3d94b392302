"""Sequential id generation for hierarchies, such as bills, their subtotals and their items."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count_if, expr, get, lag, struct, when

from meterbook.functions.arrays import long_array
from meterbook.operators.slicing import Slicing
from meterbook.runtime import checkpoint


class IdLevel(NamedTuple):
    """Id sequence for the distinct values of ``key``, a prefix of the sort order, starting at ``after + 1``.

    A key whose rows fail the SQL predicate ``kept`` gets null and does not consume an id.
    """

    key: Sequence[str]
    kept: str = "true"
    after: int = 0


def assign_ids(df: DataFrame, slicing: Slicing, **levels: IdLevel) -> DataFrame:
    """Add a gapless, increasing id column per level, in the sort order of a ``slicing`` built from ``df``.

    All levels are numbered in a single shuffle, so rows get their parent ids without a join. Each slice
    is numbered independently and then offset by the counts of the preceding slices. The ids depend on
    neither the partitioning nor the slice boundaries, and the result is checkpointed in sort order.
    """
    slice_window = Window.partitionBy("_slice").orderBy(*slicing.order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    previous_key = coalesce(
        lag(struct(*slicing.order)).over(slice_window),
        get(slicing.cuts, expr("_slice - 1")),
    )
    is_multi_slice = slicing.slice_count > 1
    sliced_df = slicing.place(df)
    numbered_df = checkpoint(
        (
            sliced_df.repartitionById(slicing.slice_count, "_slice")
            if is_multi_slice
            else sliced_df
        )
        .withColumn("_previous", previous_key)
        .withColumns(
            {
                name: count_if(_needs_new_id(level)).over(running_window)
                for name, level in levels.items()
            }
        )
        .drop("_position", "_previous")
    )

    slice_totals = (
        numbered_df.groupBy("_slice").max(*levels).toDF("_slice", *levels).collect()
        if is_multi_slice
        else []
    )
    id_columns = {}
    for name, level in levels.items():
        id_counts = {row["_slice"]: row[name] for row in slice_totals}
        offsets = accumulate(
            (id_counts.get(index, 0) for index in range(slicing.slice_count)),
            initial=level.after,
        )
        id_columns[name] = when(
            expr(level.kept), col(name) + get(long_array(offsets), "_slice")
        )
    return numbered_df.withColumns(id_columns).drop("_slice")


def _needs_new_id(level: IdLevel) -> Column:
    same_key = " AND ".join(f"_previous.{column} <=> {column}" for column in level.key)
    return expr(f"({level.kept}) AND (_previous IS NULL OR NOT ({same_key}))")
