"""Policies for billing items with a missing price.

A bill's items are ordered by unit, type and price, with null prices last. The unit and type of the
first unpriced item form the bill's *stop key*. Each policy is a set of predicates on an item group and
its bill's stop key, so no policy needs to collect a client's items in a single task.
"""

from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, row_number

from meterbook.operators.joins import join_aggregates
from meterbook.schemas import BILL


class Policy(str, Enum):
    """How a run handles a client with a missing price. No policy aborts the run."""

    ZERO_FILL = "zero_fill"
    """Bill all items, treat missing prices as zero, and log every unpriced item."""

    REJECT = "reject"
    """Skip the client's entire bill and log the first unpriced item."""

    PARTIAL = "partial"
    """Log the first unpriced item; keep the total, the subtotals through its unit and the items before it."""


DEFAULT_POLICY = Policy.REJECT

# SQL predicates on the item groups returned by `with_stop_key`.
NO_STOP = "stop IS NULL"
UP_TO_STOP_UNIT = f"{NO_STOP} OR unit_of_measure <= stop.unit_of_measure"
BEFORE_STOP = f"{NO_STOP} OR (unit_of_measure, type_id, price IS NULL) < (stop.unit_of_measure, stop.type_id, true)"


class BillingConditions(NamedTuple):
    """SQL predicates that select the item groups billed at the total, subtotal and item levels."""

    total: str = "true"
    subtotal: str = "true"
    item: str = "true"


KEPT = {
    Policy.ZERO_FILL: BillingConditions(),
    Policy.REJECT: BillingConditions(total=NO_STOP, subtotal=NO_STOP, item=NO_STOP),
    Policy.PARTIAL: BillingConditions(subtotal=UP_TO_STOP_UNIT, item=BEFORE_STOP),
}
# Equivalent predicates for item groups with a per-row `policy` column.
KEPT_BY_NAMED_POLICY = BillingConditions(
    *[
        " OR ".join(
            f"policy = '{policy.value}' AND ({condition})"
            for policy, condition in zip(KEPT, conditions)
        )
        for conditions in zip(*KEPT.values())
    ]
)


def unpriced(df: DataFrame) -> DataFrame:
    """Return the usage rows or item groups with a null price. Zero is a valid price."""
    return df.filter("price IS NULL")


def zero_fill_price(groups: DataFrame) -> DataFrame:
    """Replace null prices with zero. Apply after grouping to keep unpriced and zero-priced items separate."""
    return groups.withColumn("price", expr("coalesce(price, 0)"))


def first_row_per_bill(df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return each bill's first row by unit, then type. Each task keeps one row per bill before the shuffle."""
    window = Window.partitionBy(*BILL).orderBy(
        "unit_of_measure", "type_id", *tie_breakers
    )
    return (
        df.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def first_unpriced_per_bill(groups: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the first unpriced item group of each bill."""
    return first_row_per_bill(unpriced(groups), *tie_breakers)


def with_stop_key(
    groups: DataFrame, first_unpriced: DataFrame | None = None
) -> DataFrame:
    """Add ``stop`` to each item group: the unit and type of its bill's first unpriced item, or null if none.

    Pass ``first_unpriced`` to reuse an existing result of :func:`first_unpriced_per_bill`.
    """
    first_unpriced = (
        first_unpriced_per_bill(groups) if first_unpriced is None else first_unpriced
    )
    return join_aggregates(
        groups,
        first_unpriced.selectExpr(*BILL, "struct(unit_of_measure, type_id) AS stop"),
        BILL,
        "left",
    )


def billed_items(groups: DataFrame, policy: Policy) -> DataFrame:
    """Return the item groups that become bill items under ``policy``."""
    return with_stop_key(groups).filter(KEPT[policy].item).drop("stop")
