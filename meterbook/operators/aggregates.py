"""Aggregations for the three bill levels: items per type and price, subtotals per unit, totals per client.

Every function is a plain hash aggregation, so a very large client is partially aggregated in the
scan tasks before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.money import group_cost, line_cost
from meterbook.functions.periods import month_number, with_period
from meterbook.schemas import BILL, ITEM, ITEM_GROUPS, QUANTITY_SUM, SUBTOTAL_KEYS

# SQL expressions that re-aggregate each metric to a coarser grain.
ROLLUP_EXPRS = {
    "first_usage_date": "min(first_usage_date)",
    "last_usage_date": "max(last_usage_date)",
    "quantity": f"CAST(sum(quantity) AS {QUANTITY_SUM.simpleString()})",
    "cost": "sum(cost)",
    "usage_count": "sum(usage_count)",
}
GROUP_METRICS = list(ROLLUP_EXPRS)


def rate_usage(usages: DataFrame) -> DataFrame:
    """Add the billing period and exact ``cost`` to each usage row."""
    return with_period(usages).withColumn("cost", line_cost())


def usage_date_bounds() -> list[Column]:
    """Return the ``first_usage_date`` and ``last_usage_date`` aggregate expressions for usage rows."""
    return [
        F.expr("min(u_date) AS first_usage_date"),
        F.expr("max(u_date) AS last_usage_date"),
    ]


def costs_by(usages: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Sum the exact ``cost`` by ``group_keys``, which may include the period columns."""
    return rate_usage(usages).groupBy(*group_keys).agg(F.expr("sum(cost) AS cost"))


def monthly_costs(usages: DataFrame, *group_keys: str) -> DataFrame:
    """Sum ``cost`` by client, ``group_keys`` and ``month`` (a :func:`month_number`).

    The result has a monthly grain, so a window partitioned by client stays small regardless of usage volume.
    """
    return costs_by(
        with_period(usages).withColumn("month", month_number()),
        ["client_id", *group_keys, "month"],
    )


def totals(usages: DataFrame) -> DataFrame:
    """Aggregate usage by month and client. Quantity is omitted because it is not additive across units."""
    return (
        rate_usage(usages)
        .groupBy(*BILL)
        .agg(*usage_date_bounds(), F.expr("sum(cost) AS cost"))
    )


def subtotals(usages: DataFrame) -> DataFrame:
    """Aggregate usage by month, client and unit."""
    return roll_up(rate_usage(usages), SUBTOTAL_KEYS, "quantity", "cost")


def item_groups(usages: DataFrame) -> DataFrame:
    """Aggregate usage by month, client, unit, type and price. A missing price stays null, distinct from 0."""
    metrics = [
        *usage_date_bounds(),
        F.expr("sum(quantity) AS quantity"),
        F.expr("count(*) AS usage_count"),
    ]
    return with_group_cost(with_period(usages).groupBy(*ITEM).agg(*metrics))


def with_group_cost(groups: DataFrame) -> DataFrame:
    """Add ``cost`` to item groups, multiplying once per group instead of once per usage row."""
    return groups.withColumn("cost", group_cost()).selectExpr(*ITEM_GROUPS.fieldNames())


def roll_up(
    groups: DataFrame, group_keys: Sequence[str], *metrics: str | Column
) -> DataFrame:
    """Re-aggregate by ``group_keys``. Each metric is a name from ``GROUP_METRICS`` or an aggregate expression."""
    return groups.groupBy(*group_keys).agg(*_rollup_columns(metrics))


def expand_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Emit each row once per grouping set, with null in the grouping columns outside that set.

    Unlike ``groupingSets``, this preserves partitioning. Rows partitioned by client can therefore be
    expanded and re-aggregated per client without shuffling the expanded data.
    """
    group_columns = list(dict.fromkeys(name for keys in grouping_sets for name in keys))
    key_exprs = [
        ", ".join(name if name in keys else f"NULL AS {name}" for name in group_columns)
        for keys in grouping_sets
    ]
    other_columns = [name for name in df.columns if name not in group_columns]
    return df.selectExpr(
        f"inline(array({', '.join(f'struct({expr})' for expr in key_exprs)}))",
        *other_columns,
    )


def build_rollup_hierarchy(groups: DataFrame) -> DataFrame:
    """Return item groups with their subtotals and totals in one DataFrame.

    ``level`` distinguishes a missing price from a null introduced by the rollup.
    """
    hierarchy = groups.groupingSets([BILL, SUBTOTAL_KEYS, ITEM], *ITEM).agg(
        F.expr(
            "CASE WHEN grouping(unit_of_measure) = 1 THEN 'total'"
            " WHEN grouping(type_id) = 1 THEN 'subtotal' ELSE 'item' END AS level"
        ),
        *_rollup_columns(GROUP_METRICS),
    )
    return hierarchy.selectExpr(
        "level",
        *ITEM,
        "if(level = 'subtotal', NULL, first_usage_date) AS first_usage_date",
        "if(level = 'subtotal', NULL, last_usage_date) AS last_usage_date",
        "if(level = 'total', NULL, quantity) AS quantity",
        "cost",
        "usage_count",
    )


def _rollup_columns(metrics: Sequence[str | Column]) -> list[Column]:
    return [
        (
            F.expr(f"{ROLLUP_EXPRS[metric]} AS {metric}")
            if isinstance(metric, str)
            else metric
        )
        for metric in metrics
    ]
