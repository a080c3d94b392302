"""Batch view lookups, resolved with joins instead of one query per lookup.

A lookup is a ``lookup_id`` with a year, month, client and unit, any of which may be null. For
aggregate results, usage is aggregated before it is joined to the lookups, so a large client is
aggregated only once however many times it is looked up.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterbook.functions.money import coalesce_zero
from meterbook.operators.aggregates import (
    item_groups,
    rate_usage,
    roll_up,
    subtotals,
    totals,
    usage_date_bounds,
    expand_grouping_sets,
)
from meterbook.operators.joins import join_aggregates, broadcast_if_small, semi_join
from meterbook.schemas import BILL, PERIOD_KEYS, DATE_RANGE_COLUMNS, SUBTOTAL_KEYS


def lookup_usage_rows(lookups: DataFrame, usages: DataFrame) -> DataFrame:
    """Return the usage rows of each requested subtotal. A null parameter matches nothing."""
    return (
        rate_usage(usages)
        .join(broadcast_if_small(lookups.dropna(subset=SUBTOTAL_KEYS)), SUBTOTAL_KEYS)
        .selectExpr(
            "lookup_id",
            "id AS usage_id",
            "type_id",
            "u_date",
            "quantity",
            "price",
            "cost",
        )
    )


def lookup_bill_totals(lookups: DataFrame, usages: DataFrame) -> DataFrame:
    """Return the total of each requested bill. The lookup's unit is ignored."""
    return _join_lookups(lookups, totals(usages), BILL)


def lookup_bill_subtotals(lookups: DataFrame, usages: DataFrame) -> DataFrame:
    """Return the subtotals of each requested bill. The lookup's unit is ignored."""
    return _join_lookups(lookups, subtotals(usages), BILL)


def lookup_subtotal_items(lookups: DataFrame, usages: DataFrame) -> DataFrame:
    """Return the item groups of each requested subtotal."""
    return _join_lookups(lookups, item_groups(usages), SUBTOTAL_KEYS)


def lookup_usage_summaries(lookups: DataFrame, usages: DataFrame) -> DataFrame:
    """Return one usage summary per lookup, treating null parameters as wildcards.

    Comparing each lookup with each row would require a cross join. Instead, usage is aggregated for
    every combination of set and unset parameters, with null for the unset ones, so each lookup
    matches at most one summary in a null-safe equi-join.
    """
    metrics = ["usage_count", *DATE_RANGE_COLUMNS, "cost"]
    dimensions = [*PERIOD_KEYS, "unit_of_measure"]
    grouping_sets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    base_agg = roll_up(
        rate_usage(usages),
        SUBTOTAL_KEYS,
        expr("count(*) AS usage_count"),
        *usage_date_bounds(),
        "cost",
    )
    # Each client now has one row per month and unit, regardless of its usage volume.
    client_agg = roll_up(
        expand_grouping_sets(base_agg.repartition("client_id"), grouping_sets),
        SUBTOTAL_KEYS,
        *metrics,
    )
    requested_groups = semi_join(
        expand_grouping_sets(client_agg, [["client_id"], []]),
        lookups.select(*SUBTOTAL_KEYS).distinct(),
    )
    summaries = roll_up(
        requested_groups, SUBTOTAL_KEYS, *metrics, expr("count(*) AS client_count")
    )
    return join_aggregates(lookups, summaries, SUBTOTAL_KEYS, "left").select(
        "lookup_id",
        expr("coalesce(usage_count, 0) AS usage_count"),
        expr("coalesce(client_count, 0) AS client_count"),
        *DATE_RANGE_COLUMNS,
        coalesce_zero("cost").alias("cost"),
    )


def _join_lookups(
    lookups: DataFrame, groups: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    # Catalyst pushes the semi join below the aggregation when the lookups are small enough to broadcast.
    requested_groups = groups.join(
        lookups.select(*join_keys).distinct(), list(join_keys), "left_semi"
    )
    return join_aggregates(
        lookups.select("lookup_id", *join_keys).dropna(), requested_groups, join_keys
    ).drop(*join_keys)
