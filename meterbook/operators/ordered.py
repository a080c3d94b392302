"""Skew-resistant window functions over ordered groups of any size.

A standard window sorts each group in one task, which fails for a client with a third of all rows and
for a global ordering. :func:`with_window_measures` range-partitions the rows into slices of roughly
equal size, evaluates the window within each slice, and corrects groups that span a slice boundary
using a small table of per-slice summaries. The boundaries are sampled but affect only load balancing;
the result is identical to that of a standard window.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from meterbook.functions.money import plus
from meterbook.operators.joins import join_aggregates
from meterbook.operators.slicing import Slicing


class WindowMeasure(NamedTuple):
    """A window function decomposed into four steps so that it can be evaluated per slice.

    ``within`` computes the local value within a slice. ``summary`` aggregates a slice, ``across`` derives
    each slice's carry-over from the other slices' summaries, and ``combine`` merges it into the local value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def running_sum(
    value: Column | str, add: Callable[[Column, Column], Column] = operator.add
) -> WindowMeasure:
    """Return a measure for the sum of a non-nullable ``value`` up to and including the current row."""
    return WindowMeasure(
        lambda window: F.sum(value).over(_cumulative_frame(window, 0)),
        F.sum(value),
        lambda summary, window: F.sum(summary).over(_cumulative_frame(window, -1)),
        lambda local_sum, carry_over: coalesce(add(local_sum, carry_over), local_sum),
    )


def running_count() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return running_sum(lit(1))


def running_money(amount: Column | str) -> WindowMeasure:
    """Return an exact :func:`running_sum` for monetary amounts."""
    return running_sum(amount, plus)


def running_min(value: Column | str) -> WindowMeasure:
    """Return a measure for the minimum ``value`` up to and including the current row."""
    return WindowMeasure(
        lambda window: F.min(value).over(_cumulative_frame(window, 0)),
        F.min(value),
        lambda summary, window: F.min(summary).over(_cumulative_frame(window, -1)),
        least,
    )


def last_non_null(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null ``value`` up to and including the current row (forward fill)."""
    return WindowMeasure(
        lambda window: last(value, ignorenulls=True).over(_cumulative_frame(window, 0)),
        max_by(value, when(value.isNotNull(), col("_position"))),
        lambda summary, window: last(summary, ignorenulls=True).over(
            _cumulative_frame(window, -1)
        ),
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a measure for the previous row's ``columns`` as a struct; null on the first row of a group."""
    value = struct(*columns)
    return WindowMeasure(
        lambda window: lag(value).over(window),
        max_by(value, "_position"),
        lambda summary, window: lag(summary).over(window),
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return a measure for the next row's ``columns`` as a struct; null on the last row of a group."""
    value = struct(*columns)
    return WindowMeasure(
        lambda window: lead(value).over(window),
        min_by(value, "_position"),
        lambda summary, window: lead(summary).over(window),
    )


def with_window_measures(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add a column per measure, partitioned by ``group_keys`` and ordered by ``sort_keys`` ascending.

    Empty ``group_keys`` means a global window. ``sort_keys`` must be unique within a group. The input
    is shuffled once but scanned several times, so pass a stored or checkpointed DataFrame.
    """
    hashed_df, slicing, boundary_predicate = _slice_by_group_hash(
        df, group_keys, sort_keys
    )
    slice_window = Window.partitionBy("_slice", *group_keys).orderBy(*sort_keys)
    local_columns = {
        name: measure.within(slice_window) for name, measure in measures.items()
    }
    windowed_df = slicing.place(hashed_df, boundary_predicate).withColumns(
        local_columns
    )
    if slicing.slice_count > 1:
        summary_window = Window.partitionBy(*group_keys).orderBy("_slice")
        # A slice shares at most two groups with adjacent slices, which bounds the size of this window and broadcast.
        carry_over_df = (
            slicing.place(hashed_df.filter(boundary_predicate))
            .groupBy("_slice", *group_keys)
            .agg(*[measure.summary.alias(name) for name, measure in measures.items()])
            .withColumns(
                {
                    f"_carried_{name}": measure.across(col(name), summary_window)
                    for name, measure in measures.items()
                }
            )
            .drop(*measures)
        )
        merged_columns = {
            name: measure.combine(col(name), col(f"_carried_{name}"))
            for name, measure in measures.items()
        }
        windowed_df = join_aggregates(
            windowed_df, broadcast(carry_over_df), ["_slice", *group_keys], "left"
        ).withColumns(merged_columns)
    return windowed_df.selectExpr(*df.columns, *measures)


def with_slices(
    df: DataFrame, group_keys: Sequence[str], sort_keys: Sequence[str]
) -> DataFrame:
    """Add ``_slice`` as in :func:`with_window_measures`, and ``_is_cut``, which flags groups at a slice boundary.

    Intended for callers that aggregate each slice and then merge the few boundary groups themselves.
    """
    hashed_df, slicing, boundary_predicate = _slice_by_group_hash(
        df, group_keys, sort_keys
    )
    return slicing.place(hashed_df, boundary_predicate).selectExpr(
        *df.columns, "_slice", f"({boundary_predicate}) IS TRUE AS _is_cut"
    )


def _slice_by_group_hash(
    df: DataFrame, group_keys: Sequence[str], sort_keys: Sequence[str]
) -> tuple[DataFrame, Slicing, str]:
    """Return ``df`` with a group hash, a slicing ordered by that hash, and a predicate for boundary groups.

    Only the few groups that match the predicate need their rows assigned to slices by sort key.
    """
    hashed_df = df.selectExpr(
        "*", f"xxhash64({', '.join(['0', *group_keys])}) AS _group_hash"
    )
    slicing = Slicing.of(hashed_df, ["_group_hash", *sort_keys])
    return (
        hashed_df,
        slicing,
        f"_group_hash IN ({', '.join(map(str, set(slicing.leading_values))) or 'NULL'})",
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
