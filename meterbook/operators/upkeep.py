"""Maintenance operations for stored bills whose subtotals and items are linked only by parent id."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterbook.operators.bills import Bills
from meterbook.operators.joins import join_aggregates, union_all
from meterbook.runtime import checkpoint
from meterbook.schemas import BILL


def propagate_total_columns(bills: Bills, *columns: str) -> Bills:
    """Copy ``columns`` from each total to its subtotals and items. Orphaned rows get nulls."""
    totals = checkpoint(bills.totals)
    subtotals = checkpoint(
        _join_parent_columns(bills.subtotals, totals, "bill_total_id", columns)
    )
    return Bills(
        totals,
        subtotals,
        _join_parent_columns(bills.items, subtotals, "bill_subtotal_id", columns),
        bills.price_log,
    )


def deduplicate_reruns(bills: Bills) -> tuple[Bills, DataFrame]:
    """Keep the total with the highest id per client-month; return the deduplicated bills and the removed rows.

    Removing an older total cascades to its subtotals and items, so no new orphans are created.
    Existing orphans are kept.
    """
    latest_ids = bills.totals.groupBy(*BILL).agg(expr("max(id) AS newest_id"))
    totals = join_aggregates(bills.totals, latest_ids, BILL).withColumn(
        "kept_total_id", expr("nullif(newest_id, id)")
    )
    flagged_levels = propagate_total_columns(
        bills._replace(totals=totals.drop("newest_id")), *BILL, "kept_total_id"
    ).levels()
    deduplicated = [
        df.filter("kept_total_id IS NULL").drop("kept_total_id")
        for df in flagged_levels.values()
    ]
    removed = union_all(
        df.filter("kept_total_id IS NOT NULL").selectExpr(
            f"'{level}' AS level", "id", "cost", "kept_total_id"
        )
        for level, df in flagged_levels.items()
    )
    return Bills(*deduplicated, bills.price_log), removed


def _join_parent_columns(
    children: DataFrame, parents: DataFrame, foreign_key: str, columns: tuple[str, ...]
) -> DataFrame:
    return join_aggregates(
        children.drop(*columns),
        parents.selectExpr(f"id AS {foreign_key}", *columns),
        [foreign_key],
        "left",
    )
