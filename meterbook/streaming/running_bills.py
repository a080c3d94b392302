"""Streaming jobs that incrementally update bills and the missing-price log.

Both jobs store item groups, which can be merged in any order, and recompute derived tables only for the
bills affected by a micro-batch. Files are clustered by client range, so files of unaffected clients are skipped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from meterbook import schemas
from meterbook.operators.aggregates import GROUP_METRICS, item_groups, roll_up
from meterbook.operators.keys import KeySet
from meterbook.operators.policies import unpriced
from meterbook.runtime import checkpoint
from meterbook.schemas import (
    BILL,
    BILL_KEY_SCHEMA,
    BOOLEAN,
    ITEM,
    LONG,
    MONEY,
    QUANTITY_SUM,
    DATE_RANGE_COLUMNS,
    SUBTOTAL_KEYS,
    build_schema,
)
from meterbook.sinks.store import Snapshot, Table, Write
from meterbook.streaming.job import UPDATED_FILE_ROWS, StreamJob

ITEMS = Table(
    "items",
    schemas.ITEM_GROUPS,
    ["client_id", "unit_of_measure", "type_id", "price"],
    UPDATED_FILE_ROWS,
)
SUBTOTALS = Table(
    "subtotals",
    build_schema(
        BILL_KEY_SCHEMA, unit_of_measure=LONG, quantity=QUANTITY_SUM, cost=MONEY
    ),
    ["client_id", "unit_of_measure"],
    UPDATED_FILE_ROWS,
)
TOTALS = Table(
    "totals",
    build_schema(
        BILL_KEY_SCHEMA,
        schemas.DATE_RANGE_SCHEMA,
        cost=MONEY,
        subtotal_count=LONG,
        item_count=LONG,
        on_hold=BOOLEAN,
    ),
    ["client_id"],
    UPDATED_FILE_ROWS,
)
PRICE_LOG = Table(
    "price_log",
    build_schema(schemas.UNPRICED_GROUPS, group_count=LONG),
    ["client_id"],
    UPDATED_FILE_ROWS,
)


class RunningBills(StreamJob):
    """Maintains every client's totals, subtotals and items. A bill with a missing price is flagged ``on_hold``."""

    tables = [TOTALS, SUBTOTALS, ITEMS]

    def transform(self, usages: DataFrame) -> DataFrame:
        return usages.drop("id")

    def writes(self, batch: DataFrame, snapshot: Snapshot) -> list[Write]:
        bill_keys, items = _merge_affected_bill_items(batch, snapshot)
        subtotals = roll_up(
            items,
            SUBTOTAL_KEYS,
            *GROUP_METRICS,
            expr("count(*) AS item_count"),
            expr("any(price IS NULL) AS on_hold"),
        )
        totals = roll_up(
            subtotals,
            BILL,
            *DATE_RANGE_COLUMNS,
            "cost",
            expr("count(*) AS subtotal_count"),
            expr("sum(item_count) AS item_count"),
            expr("any(on_hold) AS on_hold"),
        )
        return [
            snapshot.upsert(table, df, bill_keys)
            for table, df in zip(self.tables, [totals, subtotals, items])
        ]

    def result(self) -> DataFrame:
        return self.store.read(TOTALS)


class MissingPriceLog(StreamJob):
    """Maintains the first unpriced item group and the count of unpriced groups for each bill with a missing price."""

    tables = [PRICE_LOG, ITEMS]

    def transform(self, usages: DataFrame) -> DataFrame:
        return unpriced(usages).drop("id")

    def writes(self, batch: DataFrame, snapshot: Snapshot) -> list[Write]:
        bill_keys, items = _merge_affected_bill_items(batch, snapshot)
        first_unpriced_item = F.min(
            struct(
                "unit_of_measure",
                "type_id",
                *DATE_RANGE_COLUMNS,
                "quantity",
                "usage_count",
            )
        )
        log_entries = items.groupBy(*BILL).agg(
            first_unpriced_item.alias("stop"), expr("count(*) AS group_count")
        )
        return [
            snapshot.upsert(PRICE_LOG, log_entries.select("*", "stop.*"), bill_keys),
            snapshot.upsert(ITEMS, items, bill_keys),
        ]

    def result(self) -> DataFrame:
        return self.store.read(PRICE_LOG)


def _merge_affected_bill_items(
    usages: DataFrame, snapshot: Snapshot
) -> tuple[KeySet, DataFrame]:
    """Return the keys of the bills affected by ``usages`` and all their item groups with ``usages`` merged in."""
    new_items = checkpoint(item_groups(usages))
    bill_keys = KeySet.of(new_items.select(*BILL).distinct())
    existing_items = bill_keys.rows_in(snapshot.read(ITEMS, bill_keys.periods))
    return bill_keys, checkpoint(
        roll_up(new_items.unionByName(existing_items), ITEM, *GROUP_METRICS)
    )
