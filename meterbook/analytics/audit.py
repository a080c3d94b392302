"""Audit sampling of bills."""

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, floor, get, inline, least, lit

from meterbook.functions.arrays import array_literal
from meterbook.functions.money import subtract_money
from meterbook.operators.aggregates import costs_by
from meterbook.operators.ordered import running_money, with_window_measures
from meterbook.runtime import checkpoint
from meterbook.schemas import BILL, MONEY, PERIOD_KEYS

_MONTH_THRESHOLDS_TYPE = f"array<struct<bill_year: int, bill_month: int, step: double, marks: array<{MONEY.simpleString()}>>>"


def monetary_unit_sample(usages: DataFrame, num_points: int = 100) -> DataFrame:
    """Draw a deterministic systematic sample of bills, weighted by cost.

    Each month's positive bills are accumulated in client order, and ``num_points`` evenly spaced sampling
    points are placed along the total, starting at half an interval. ``hits`` counts the points within a bill.
    """
    bills = checkpoint(costs_by(usages, BILL).filter("cost > 0"))
    # One row per month, so this is small enough to collect and broadcast.
    threshold_rows = [
        {
            "bill_year": year,
            "bill_month": month,
            "step": float(total) / num_points,
            "marks": _sampling_thresholds(total, num_points),
        }
        for year, month, total in bills.groupBy(*PERIOD_KEYS).sum("cost").collect()
    ]
    thresholds = bills.sparkSession.range(1).select(
        inline(array_literal(threshold_rows, _MONTH_THRESHOLDS_TYPE))
    )
    cumulative = with_window_measures(
        bills, PERIOD_KEYS, ["client_id"], running_cost=running_money("cost")
    )

    def count_points_up_to(amount: Column) -> Column:
        """Count the points at or below ``amount``, using an exact comparison for the point in its own interval."""
        interval_index = least(
            floor(amount.cast("double") / col("step")), lit(num_points - 1)
        ).cast("int")
        return interval_index + (get("marks", interval_index) <= amount).cast("int")

    hits = count_points_up_to(col("running_cost")) - count_points_up_to(
        subtract_money("running_cost", "cost")
    )
    return (
        cumulative.join(broadcast(thresholds), PERIOD_KEYS)
        .withColumn("hits", hits)
        .filter("hits > 0")
        .drop("step", "marks")
    )


def _sampling_thresholds(total: Decimal, num_points: int) -> list[str]:
    """Return each sampling point as a decimal string, rounded up to the ``MONEY`` scale."""
    half_interval = Fraction(total) * 10**MONEY.scale / (2 * num_points)
    return [
        f"{math.ceil(half_interval * multiplier)}E-{MONEY.scale}"
        for multiplier in range(1, 2 * num_points, 2)
    ]
