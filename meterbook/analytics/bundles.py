"""Frequent itemset mining (Apriori) for services that are often billed together.

FP-growth would avoid the level-wise passes, but it cannot cap the itemset size: a few large clients
that use nearly every service would make it enumerate exponentially many large itemsets.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterbook.functions.periods import with_period
from meterbook.operators.joins import broadcast_if_small, union_all
from meterbook.runtime import checkpoint
from meterbook.schemas import BILL


def find_service_bundles(
    usages: DataFrame, min_support: Fraction = Fraction(2, 100), max_size: int = 4
) -> DataFrame:
    """Find all sets of two to ``max_size`` types that appear on at least ``min_support`` of all bills.

    Bills with the same frequent types are collapsed into one weighted basket. Only a basket's frequent
    itemsets are extended, and the resulting candidates are counted map-side before the shuffle.
    """
    bill_types = checkpoint(with_period(usages).select(*BILL, "type_id").distinct())
    bill_count = bill_types.select(*BILL).distinct().count()
    is_frequent = f"bill_count >= {ceil(bill_count * min_support)}"

    frequent_types = checkpoint(
        bill_types.groupBy("type_id")
        .agg(expr("count(*) AS bill_count"))
        .filter(is_frequent)
    )
    baskets = (
        bill_types.join(broadcast_if_small(frequent_types), "type_id", "left_semi")
        .groupBy(*BILL)
        .agg(expr("sort_array(collect_list(type_id)) AS later_types"))
        .filter("size(later_types) > 1")
        .groupBy("later_types")
        .agg(expr("count(*) AS bills"))
    )
    itemsets = _extend_itemsets(
        checkpoint(baskets).withColumn(
            "members", expr("CAST(array() AS ARRAY<BIGINT>)")
        )
    )

    frequent_by_level = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(itemsets)
        counts = candidates.groupBy("members").agg(expr("sum(bills) AS bill_count"))
        frequent_by_level.append(checkpoint(counts.filter(is_frequent)))
        itemsets = candidates.join(
            broadcast_if_small(frequent_by_level[-1]), "members", "left_semi"
        )

    return union_all(frequent_by_level).selectExpr(
        "array_join(members, ',') AS bundle",
        "CAST(size(members) AS BIGINT) AS type_count",
        "bill_count",
        f"bill_count / {max(bill_count, 1)} AS support",
    )


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate one candidate per itemset and later type in its basket by appending that type."""
    return itemsets.selectExpr(
        "*", "posexplode(later_types) AS (place, type_id)"
    ).selectExpr(
        "array_append(members, type_id) AS members",
        "slice(later_types, place + 2, size(later_types)) AS later_types",
        "bills",
    )
