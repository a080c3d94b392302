"""Individual billing pipeline steps, run over the full usage history to trace how a bill is computed."""

from pyspark.sql import DataFrame, SparkSession

from meterbook.functions import money
from meterbook.functions.periods import with_period
from meterbook.operators import aggregates, numbering, policies, scope
from meterbook.operators.bills import Bills, assign_group_ids
from meterbook.operators.policies import Policy
from meterbook.operators.slicing import Slicing
from meterbook.plans.billing import backfill, calculate_bills
from meterbook.queries import sql_parts as sql
from meterbook.queries.common import (
    BILLING_MONTH,
    most_frequent_key,
    read_month_usages,
    new_ledger,
)
from meterbook.runtime import checkpoint
from meterbook.schemas import ITEM
from meterbook.sources.tables import read_table, read_usages, table_path
from meterbook.sources.usage import LocalSource, open_source


def scan_usages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usage table with its declared schema."""
    return read_usages(spark, data_dir)


SCAN_USAGES_SQL = f"SELECT {sql.USAGE_COLUMNS} FROM usages"


def scan_dynamic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read branch usage from a source that is resolved and validated at runtime."""
    return open_source(spark, table_path(data_dir, "branch_usages")).usages


SCAN_DYNAMIC_SOURCE_SQL = f"SELECT {sql.USAGE_COLUMNS} FROM branch_usages"


def period_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the billing year and month to each usage row."""
    return with_period(read_usages(spark, data_dir))


PERIOD_COLUMNS_SQL = f"SELECT * EXCLUDE (cost) FROM {sql.RATED}"


def line_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cost of each usage row."""
    return read_usages(spark, data_dir).select(
        "id", "quantity", "price", money.line_cost().alias("cost")
    )


LINE_COST_SQL = f"SELECT id, quantity, price, cost FROM {sql.RATED}"


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter usage to the billing month."""
    return scope.filter_period(read_usages(spark, data_dir), *BILLING_MONTH)


FILTER_PERIOD_SQL = f"SELECT {sql.USAGE_COLUMNS} FROM {sql.MONTH_ROWS}"


def filter_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all usage for the client with the most rows in the billing month."""
    return scope.filter_client(
        read_usages(spark, data_dir),
        *most_frequent_key(read_month_usages(spark, data_dir), "client_id"),
    )


FILTER_CLIENT_SQL = f"SELECT * FROM usages WHERE client_id = {sql.busiest('client_id')}"


def filter_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all usage for the unit of measure with the most rows in the billing month."""
    return scope.filter_unit(
        read_usages(spark, data_dir),
        *most_frequent_key(read_month_usages(spark, data_dir), "unit_of_measure"),
    )


FILTER_UNIT_SQL = (
    f"SELECT * FROM usages WHERE unit_of_measure = {sql.busiest('unit_of_measure')}"
)


def unpriced_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item groups with a null price."""
    return policies.unpriced(_read_item_groups(spark, data_dir))


UNPRICED_ITEMS_SQL = f"SELECT * FROM {sql.item_groups()} WHERE price IS NULL"


def zero_fill_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all item groups, replacing null prices with zero."""
    return policies.zero_fill_price(_read_item_groups(spark, data_dir))


ZERO_FILL_PRICE_SQL = (
    f"SELECT * REPLACE (coalesce(price, 0) AS price) FROM {sql.item_groups()}"
)


def drop_rejected_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item groups for client-months with no missing prices."""
    return policies.billed_items(_read_item_groups(spark, data_dir), Policy.REJECT)


_ORDERED_ITEMS = (
    f"SELECT * EXCLUDE (unpriced_in_bill, unpriced_so_far) FROM {sql.ordered_items()}"
)
DROP_REJECTED_CLIENTS_SQL = f"{_ORDERED_ITEMS} WHERE unpriced_in_bill = 0"


def first_unpriced_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bill's first unpriced item group, where processing of that bill stops."""
    return policies.first_unpriced_per_bill(_read_item_groups(spark, data_dir))


FIRST_UNPRICED_ITEM_SQL = (
    f"{_ORDERED_ITEMS} WHERE price IS NULL AND unpriced_so_far = 1"
)


def items_before_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bill's item groups, stopping before the first unpriced group, if any."""
    return policies.billed_items(_read_item_groups(spark, data_dir), Policy.PARTIAL)


ITEMS_BEFORE_FAILURE_SQL = f"{_ORDERED_ITEMS} WHERE unpriced_so_far = 0"


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to item groups, starting after the maximum archived item ID."""
    (max_id,) = (
        read_table(spark, data_dir, "bill_item")
        .selectExpr("coalesce(max(id), 0)")
        .first()
    )
    groups_df = checkpoint(_read_item_groups(spark, data_dir))
    return numbering.assign_ids(
        groups_df, Slicing.of(groups_df, ITEM), id=numbering.IdLevel(ITEM, after=max_id)
    )


ASSIGN_IDS_SQL = f"""
SELECT *, (SELECT coalesce(max(id), 0) FROM bill_item) + row_number() OVER (ORDER BY {sql.ITEM_KEYS} NULLS FIRST) AS id
FROM {sql.item_groups()}
"""


def link_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subtotal with the foreign key to its bill total."""
    return calculate_bills(
        LocalSource.of_table(spark, data_dir), policy=Policy.ZERO_FILL
    ).subtotals.drop("id")


LINK_SUBTOTALS_SQL = f"SELECT *, dense_rank() OVER (ORDER BY {sql.BILL_KEYS}) AS bill_total_id FROM {sql.subtotals()}"


def link_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item group with the foreign key to its subtotal."""
    return assign_group_ids(checkpoint(_read_item_groups(spark, data_dir))).drop(
        "id", "bill_total_id"
    )


LINK_ITEMS_SQL = f"SELECT *, dense_rank() OVER (ORDER BY {sql.SUBTOTAL_KEYS}) AS bill_subtotal_id FROM {sql.item_groups()}"


def write_bill_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new ledger from the usage history and return its totals table."""
    return _backfill_history(spark, data_dir).totals


WRITE_BILL_TOTAL_SQL = (
    f"SELECT *, row_number() OVER (ORDER BY {sql.BILL_KEYS}) AS id FROM {sql.totals()}"
)


def write_bill_subtotal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new ledger from the usage history and return its subtotals table."""
    return _backfill_history(spark, data_dir).subtotals


WRITE_BILL_SUBTOTAL_SQL = f"""
SELECT * EXCLUDE (bill_total_id), row_number() OVER (ORDER BY {sql.SUBTOTAL_KEYS}) AS id, bill_total_id
FROM ({LINK_SUBTOTALS_SQL})
"""


def write_bill_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new ledger from the usage history and return its items table."""
    return _backfill_history(spark, data_dir).items


WRITE_BILL_ITEM_SQL = f"""
SELECT * EXCLUDE (usage_count, bill_subtotal_id) REPLACE (coalesce(price, 0) AS price), bill_subtotal_id
FROM (SELECT *, row_number() OVER (ORDER BY {sql.ITEM_KEYS} NULLS LAST) AS id FROM ({LINK_ITEMS_SQL}))
"""


def write_price_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new ledger from the usage history and return its missing-price log."""
    return _backfill_history(spark, data_dir).price_log


WRITE_PRICE_LOG_SQL = f"""
SELECT * EXCLUDE (price, cost), 'usages' AS source_name, 'LOCAL' AS source_link FROM ({UNPRICED_ITEMS_SQL})
"""


def _read_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.item_groups(read_usages(spark, data_dir))


def _backfill_history(spark: SparkSession, data_dir: str) -> Bills:
    return backfill(
        new_ledger(spark),
        LocalSource.of_table(spark, data_dir),
        policy=Policy.ZERO_FILL,
    )
