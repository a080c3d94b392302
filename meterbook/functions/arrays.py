"""Small array literals embedded in the query plan, and binary search over them."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, from_json, get, lit, when


def array_literal(values: list, array_type: str) -> Column:
    """Build a constant array from a single literal; ``F.lit`` would create one expression per element."""
    return from_json(lit(json.dumps(values)), array_type)


def long_array(values: Iterable[int]) -> Column:
    return array_literal(list(values), "array<bigint>")


def with_count_below(
    df: DataFrame, output_col: str, value: Column, bounds: Column, num_bounds: int
) -> DataFrame:
    """Add ``output_col`` with the number of ``bounds`` less than ``value``. ``bounds`` must be sorted ascending.

    Each binary search step is a separate projection, which keeps the search inside generated code.
    """
    count_below = col(output_col)
    df = df.withColumn(output_col, lit(0))
    for power in reversed(range(num_bounds.bit_length())):
        step = 2**power
        is_below = get(bounds, count_below + (step - 1)) < value
        df = df.withColumn(
            output_col, when(is_below, count_below + step).otherwise(count_below)
        )
    # The generator blocks predicate pushdown. Without it, a filter on the result would be pushed
    # through every step and its expression would triple in size each time.
    return df.withColumn(output_col, explode(array(count_below)))
