"""Data integrity checks for constraints that a database would enforce but file storage does not."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from meterbook.functions.money import coalesce_zero
from meterbook.operators.aggregates import roll_up
from meterbook.operators.bills import Bills
from meterbook.operators.joins import join_aggregates, broadcast_if_small, union_all
from meterbook.runtime import checkpoint
from meterbook.schemas import BILL, MONEY


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the total ``row_count`` and the null count (``violations``) per ``column_name``, in a single scan."""
    null_counts = [count_if(isnull(name)).alias(name) for name in columns]
    counts = df.agg(expr("count(*) AS _rows"), *null_counts).unpivot(
        "_rows", list(columns), "column_name", "violations"
    )
    return counts.selectExpr("column_name", "_rows AS row_count", "violations")


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicate ``key`` value with its ``row_count`` and distinct row count (``variant_count``).

    Only the key is shuffled for the whole table; full rows are compared only for duplicate keys.
    """
    key_counts = df.groupBy(*key).agg(expr("count(*) AS _rows"))
    duplicate_keys = broadcast_if_small(
        checkpoint(key_counts.filter("_rows > 1").select(*key))
    )
    variants = (
        join_aggregates(df, duplicate_keys, key, "left_semi")
        .groupBy(*df.columns)
        .agg(expr("count(*) AS _copies"))
    )
    return variants.groupBy(*key).agg(
        expr("sum(_copies) AS row_count"), expr("count(*) AS variant_count")
    )


def find_orphans(
    children: DataFrame, parents: DataFrame, foreign_key: str
) -> DataFrame:
    """Return the child rows whose ``foreign_key`` column matches no ``id`` in ``parents``."""
    return join_aggregates(
        children, parents.selectExpr(f"id AS {foreign_key}"), [foreign_key], "left_anti"
    )


def find_orphaned_bill_rows(bills: Bills) -> DataFrame:
    """Return the subtotals and items whose direct parent is missing."""
    relationships = [
        ("subtotal", bills.subtotals, bills.totals, "bill_total_id"),
        ("item", bills.items, bills.subtotals, "bill_subtotal_id"),
    ]
    return union_all(
        find_orphans(children, parents, fk).selectExpr(
            f"'{level}' AS level", "id", f"{fk} AS parent_id", "cost"
        )
        for level, children, parents, fk in relationships
    )


def find_rollup_mismatches(bills: Bills) -> DataFrame:
    """Return the stored amounts that differ from the sum of their direct children.

    ``logged`` indicates whether the bill has a missing-price record, which may explain the mismatch.
    """
    logged_bills = (
        bills.price_log.select(*BILL).distinct().withColumn("logged", lit(True))
    )
    totals = join_aggregates(bills.totals, logged_bills, BILL, "left")
    total_mismatches = _find_amount_mismatches(
        "total", totals, bills.subtotals, ["cost"]
    )
    subtotal_mismatches = join_aggregates(
        _find_amount_mismatches(
            "subtotal", bills.subtotals, bills.items, ["cost", "quantity"]
        ),
        totals.selectExpr("id AS bill_total_id", "logged"),
        ["bill_total_id"],
        "left",
    )
    columns = [
        "check_name",
        "id",
        "stored_amount",
        "children_amount",
        "logged IS NOT NULL AS logged",
    ]
    return union_all(
        df.selectExpr(*columns) for df in [total_mismatches, subtotal_mismatches]
    )


def find_constraint_violations(bills: Bills) -> DataFrame:
    """Check not-null, unique id and foreign key constraints, returning one row per violated ``rule``."""
    null_violations = [
        count_nulls(df, df.columns).selectExpr(
            f"'{name}.' || column_name || ' is required' AS rule", "violations"
        )
        for name, df in bills._asdict().items()
    ]
    # A single shuffle of the ids covers both the uniqueness and foreign key checks at all levels.
    key_violations = (
        bills.id_mentions()
        .groupBy("level", "id")
        .agg(expr("count_if(NOT is_link) AS owners"))
        .filter("owners != 1")
        .groupBy(
            expr(
                "if(owners = 0, 'every linked ' || level || ' exists', level || ' ids are unique') AS rule"
            )
        )
        .agg(expr("count(*) AS violations"))
    )
    return union_all([*null_violations, key_violations]).filter("violations > 0")


def _find_amount_mismatches(
    level: str, parents: DataFrame, children: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    fk = f"bill_{level}_id"
    child_sums = roll_up(children, [fk], *metrics).selectExpr(
        f"{fk} AS id", f"struct({', '.join(metrics)}) AS sums"
    )
    checks = [
        struct(
            lit(f"{level}_{metric}").alias("check_name"),
            col(metric).cast(MONEY).alias("stored_amount"),
            coalesce_zero(col(f"sums.{metric}").cast(MONEY)).alias("children_amount"),
        )
        for metric in metrics
    ]
    comparisons = parents.join(child_sums, "id", "left").select(
        "*", inline(array(*checks))
    )
    return comparisons.filter("stored_amount != children_amount")
