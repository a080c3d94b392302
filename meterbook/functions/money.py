"""Decimal arithmetic on money amounts without precision loss.

The money type has a scale of 12. Spark silently reduces the scale when a result needs more than 38
digits, which happens even when adding two amounts. These helpers are exact over the full range of
the type and raise an overflow error for results outside it.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, expr, floor, lit, pmod, struct

from meterbook.schemas import MONEY

_MONEY_TYPE = MONEY.simpleString()
# This type reserves one digit of precision for the carry, so Spark adds its values exactly.
_HEADROOM_TYPE = f"decimal({MONEY.precision - 1},{MONEY.scale})"
_INTEGRAL_TYPE = f"decimal({MONEY.precision},0)"


def line_cost(quantity: str = "quantity", price: str = "price") -> Column:
    """Return the cost of one usage row, treating a null price as zero."""
    return expr(f"CAST({quantity} * coalesce({price}, 0) AS {_MONEY_TYPE})")


def group_cost(quantity: str = "quantity", price: str = "price") -> Column:
    """Return the cost of an aggregated quantity at one price, equal to the sum of the per-row costs.

    Plain multiplication would reduce the scale to 6. Quantities with up to 13 integer digits leave room
    for the full scale of 12; for larger ones, both operands are scaled to integers before multiplying.
    """
    rate = f"coalesce({price}, 0)"
    unscaled = f"CAST({quantity} * 1000000 AS {_INTEGRAL_TYPE}) * CAST({rate} * 1000000 AS {_INTEGRAL_TYPE})"
    return expr(
        f"coalesce(try_cast({quantity} AS DECIMAL(19,6)) * {rate}, CAST({unscaled} || 'E-12' AS {_MONEY_TYPE}))"
    )


def zero_money() -> Column:
    return expr(f"CAST(0 AS {_MONEY_TYPE})")


def coalesce_zero(amount: Column | str) -> Column:
    return coalesce(amount, zero_money())


def plus(left: Column | str, right: Column | str) -> Column:
    return _combine_exact(operator.add, _to_column(left), _to_column(right))


def subtract_money(left: Column | str, right: Column | str) -> Column:
    return _combine_exact(operator.sub, _to_column(left), _to_column(right))


def weighted_sum_sort_key(*terms: tuple[int, Column | str]) -> Column:
    """Return an exact sort key for a weighted sum of amounts, even if the sum would overflow the money type."""
    parts = [(weight, *_split_decimal(_to_column(amount))) for weight, amount in terms]
    whole_sum = sum(whole * weight for weight, whole, _ in parts)
    fraction_sum = sum(fraction * weight for weight, _, fraction in parts)
    return struct(
        (whole_sum + floor(fraction_sum)).alias("whole"),
        pmod(fraction_sum, 1).alias("fraction"),
    )


def _combine_exact(
    op: Callable[[Column, Column], Column], left: Column, right: Column
) -> Column:
    """Apply ``op`` exactly, falling back to unscaled integers for amounts that use the type's full precision."""
    unscaled = op(_to_unscaled(left), _to_unscaled(right))
    rescaled = concat(unscaled.cast("string"), lit(f"E-{MONEY.scale}")).cast(
        _MONEY_TYPE
    )
    return coalesce(
        op(left.try_cast(_HEADROOM_TYPE), right.try_cast(_HEADROOM_TYPE)), rescaled
    )


def _to_unscaled(amount: Column) -> Column:
    whole, fraction = _split_decimal(amount)
    return whole * 10**MONEY.scale + (fraction * 10**MONEY.scale).cast(_INTEGRAL_TYPE)


def _split_decimal(amount: Column) -> tuple[Column, Column]:
    fraction = amount % 1
    return (amount - fraction).cast(_INTEGRAL_TYPE), fraction


def _to_column(amount: Column | str) -> Column:
    return col(amount) if isinstance(amount, str) else amount
