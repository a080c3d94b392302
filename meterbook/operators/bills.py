"""Build linked bill tables from item groups and derive views from them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from meterbook import schemas
from meterbook.functions.periods import Period, collect_periods
from meterbook.operators import policies
from meterbook.operators.aggregates import GROUP_METRICS, roll_up
from meterbook.operators.joins import broadcast_if_small, union_all
from meterbook.operators.numbering import IdLevel, assign_ids
from meterbook.operators.policies import BillingConditions, Policy
from meterbook.operators.price_log import PROVENANCE_COLUMNS, build_log_records
from meterbook.operators.slicing import Slicing
from meterbook.runtime import checkpoint
from meterbook.schemas import BILL, ITEM, DATE_RANGE_COLUMNS, SUBTOTAL_KEYS

SUMMARY_METRICS = [*DATE_RANGE_COLUMNS, "cost", "subtotal_count", "item_count"]


class MaxIds(NamedTuple):
    """The highest id in use at each level."""

    total: int = 0
    subtotal: int = 0
    item: int = 0


class Bills(NamedTuple):
    """The three bill levels, linked by foreign keys, and their missing-price log."""

    totals: DataFrame
    subtotals: DataFrame
    items: DataFrame
    price_log: DataFrame

    def levels(self) -> dict[str, DataFrame]:
        return {"total": self.totals, "subtotal": self.subtotals, "item": self.items}

    def periods(self) -> list[Period]:
        """Return the billing periods that have a bill or a log record."""
        return collect_periods(union_all([self.totals, self.price_log]))

    def id_mentions(self) -> DataFrame:
        """Return every occurrence of an ``id`` per ``level``, as a primary key or a foreign key (``is_link``)."""
        id_occurrences = [
            self.totals.selectExpr("'total'", "id", "false"),
            self.subtotals.selectExpr(
                "stack(2, 'subtotal', id, false, 'total', bill_total_id, true)"
            ),
            self.items.selectExpr(
                "stack(2, 'item', id, false, 'subtotal', bill_subtotal_id, true)"
            ),
        ]
        return union_all(df.toDF("level", "id", "is_link") for df in id_occurrences)

    def highest_ids(self) -> MaxIds:
        """Return the maximum id per level across both primary and foreign keys.

        Including foreign keys prevents a new parent from reusing an id that orphaned rows still reference.
        """
        return MaxIds(**dict(self.id_mentions().groupBy("level").max("id").collect()))

    def numbered_after(self, max_ids: MaxIds) -> "Bills":
        """Offset the primary and foreign keys of bills numbered from 1 so that they start after ``max_ids``."""

        def offset_ids(df: DataFrame, **offsets: int) -> DataFrame:
            return df.withColumns(
                {name: expr(f"{name} + {offset}") for name, offset in offsets.items()}
            )

        return Bills(
            offset_ids(self.totals, id=max_ids.total),
            offset_ids(
                self.subtotals, id=max_ids.subtotal, bill_total_id=max_ids.total
            ),
            offset_ids(self.items, id=max_ids.item, bill_subtotal_id=max_ids.subtotal),
            self.price_log,
        )

    def above(self, max_ids: MaxIds) -> "Bills":
        """Drop the rows at each level whose id is at or below that level's value in ``max_ids``."""
        filtered_tables = [
            df.filter(f"(id <= {max_id}) IS NOT TRUE")
            for df, max_id in zip(self, max_ids)
        ]
        return Bills(*filtered_tables, self.price_log)

    def stacked(self) -> DataFrame:
        """Union all four tables, adding a ``level`` discriminator and each row's ``parent_id``."""
        return union_all(
            [
                self.totals.selectExpr("'total' AS level", "*"),
                self.subtotals.selectExpr(
                    "'subtotal' AS level", "*", "bill_total_id AS parent_id"
                ),
                self.items.selectExpr(
                    "'item' AS level", "*", "bill_subtotal_id AS parent_id"
                ),
                self.price_log.selectExpr("'log' AS level", "*"),
            ]
        ).drop("bill_total_id", "bill_subtotal_id")

    def summaries(self, *extra_columns: str) -> DataFrame:
        """Return one row per total, with its subtotal and item counts and any ``extra_columns``."""
        item_counts = self.items.groupBy(expr("bill_subtotal_id AS id")).agg(
            expr("count(*) AS item_count")
        )
        child_counts = (
            self.subtotals.join(item_counts, "id", "left")
            .groupBy(expr("bill_total_id AS id"))
            .agg(
                expr("count(*) AS subtotal_count"),
                expr("sum(item_count) AS item_count"),
            )
        )
        totals_with_counts = self.totals.join(child_counts, "id", "left").fillna(
            0, ["subtotal_count", "item_count"]
        )
        return totals_with_counts.selectExpr(*BILL, *SUMMARY_METRICS, *extra_columns)

    def outcomes(self) -> DataFrame:
        """Return a 'billed' row per total and a 'rejected' row per log record. Assumes the ``reject`` policy."""
        billed = self.summaries().selectExpr(
            *BILL, "'billed' AS status", *SUMMARY_METRICS
        )
        return union_all(
            [billed, self.price_log.selectExpr(*BILL, "'rejected' AS status")]
        )

    def items_with_parents(self) -> DataFrame:
        """Join each item to the amounts of its parent subtotal and total."""
        totals = self.totals.selectExpr("id AS bill_total_id", "cost AS total_cost")
        subtotals = self.subtotals.selectExpr(
            "id AS bill_subtotal_id",
            "bill_total_id",
            "quantity AS subtotal_quantity",
            "cost AS subtotal_cost",
        )
        return self.items.join(
            subtotals.join(totals, "bill_total_id"), "bill_subtotal_id"
        ).selectExpr(
            *ITEM,
            *DATE_RANGE_COLUMNS,
            "quantity",
            "cost",
            "subtotal_quantity",
            "subtotal_cost",
            "total_cost",
        )

    def control_totals(self, *group_keys: str) -> DataFrame:
        """Return the row count, id range and total cost by level and ``group_keys``."""
        all_levels = union_all(
            df.selectExpr(f"'{level}' AS level", *group_keys, "id", "cost")
            for level, df in self.levels().items()
        )
        return all_levels.groupBy("level", *group_keys).agg(
            expr("count(*) AS row_count"),
            expr("min(id) AS lowest_id"),
            expr("max(id) AS highest_id"),
            expr("sum(cost) AS cost"),
        )


def assign_group_ids(
    groups: DataFrame,
    conditions: BillingConditions = BillingConditions(),
    stop_keys: DataFrame | None = None,
) -> DataFrame:
    """Assign ``id``, ``bill_subtotal_id`` and ``bill_total_id`` to materialized item groups.

    Each level is numbered from 1 in bill order. An id is null where the row fails that level's
    predicate in ``conditions``.
    """
    flagged_groups = groups.withColumn("is_unpriced", isnull("price"))
    slicing = Slicing.of(
        flagged_groups, [*SUBTOTAL_KEYS, "type_id", "is_unpriced", "price"]
    )
    groups_with_ids = assign_ids(
        (
            flagged_groups
            if stop_keys is None
            else policies.with_stop_key(flagged_groups, stop_keys)
        ),
        slicing,
        id=IdLevel(slicing.order, conditions.item),
        bill_subtotal_id=IdLevel(SUBTOTAL_KEYS, conditions.subtotal),
        bill_total_id=IdLevel(BILL, conditions.total),
    )
    return groups_with_ids.drop("is_unpriced", "stop")


def build_bills(source_groups: Sequence[DataFrame], policy: Policy) -> Bills:
    """Build bills numbered from 1 from the materialized item groups of one or more sources.

    Items with the same key are merged across sources but logged per source. Totals and subtotals
    include all their groups, even those that the policy does not bill as items.
    """
    groups = groups_by_source = union_all(source_groups)
    if len(source_groups) > 1:
        groups = checkpoint(roll_up(groups_by_source, ITEM, *GROUP_METRICS))
    price_log = checkpoint(build_log_records(groups_by_source, policy))
    # For every policy except ZERO_FILL, the log holds exactly the keys at which billing stops.
    stop_keys = None if policy is Policy.ZERO_FILL else broadcast_if_small(price_log)
    return _assemble_bills(
        assign_group_ids(
            groups.drop(*PROVENANCE_COLUMNS), policies.KEPT[policy], stop_keys
        ),
        price_log,
    )


def build_mixed_bills(groups: DataFrame) -> Bills:
    """Build bills like :func:`build_bills`, reading each bill's policy from the ``policy`` column.

    The groups must be materialized and have a single source each.
    """
    stop_keys = broadcast_if_small(checkpoint(policies.first_unpriced_per_bill(groups)))
    price_log = union_all(
        build_log_records(groups.filter(col("policy") == policy.value), policy)
        for policy in Policy
    )
    return _assemble_bills(
        assign_group_ids(
            groups.drop(*PROVENANCE_COLUMNS), policies.KEPT_BY_NAMED_POLICY, stop_keys
        ),
        price_log,
    )


def _assemble_bills(groups_with_ids: DataFrame, price_log: DataFrame) -> Bills:
    def select_level(id_column: str) -> DataFrame:
        return groups_with_ids.withColumn("id", col(id_column)).filter("id IS NOT NULL")

    totals = roll_up(
        select_level("bill_total_id"), ["id", *BILL], *DATE_RANGE_COLUMNS, "cost"
    )
    subtotals = roll_up(
        select_level("bill_subtotal_id"),
        ["id", "bill_total_id", *SUBTOTAL_KEYS],
        "quantity",
        "cost",
    )
    return Bills(
        totals.selectExpr(*schemas.TOTALS.fieldNames()),
        subtotals.selectExpr(*schemas.SUBTOTALS.fieldNames()),
        policies.zero_fill_price(select_level("id")).selectExpr(
            *schemas.ITEMS.fieldNames()
        ),
        price_log,
    )
