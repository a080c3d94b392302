"""Constants and helpers shared by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from meterbook.functions.periods import Period
from meterbook.operators.bills import Bills
from meterbook.operators.scope import filter_period
from meterbook.runtime import new_scratch_dir
from meterbook.schemas import DATE_RANGE_COLUMNS
from meterbook.sinks.ledger import Ledger
from meterbook.sinks.usage_store import UsageStore
from meterbook.sources.tables import read_usages

BILLING_MONTH = Period(2021, 3)
DELIVERY_MONTH = Period(2021, 5)
USAGE_TABLES = ["usages", "branch_usages"]

STORED_ROW_COLUMNS = [
    "level",
    "client_id",
    "unit_of_measure",
    "type_id",
    "price",
    *DATE_RANGE_COLUMNS,
    "quantity",
    "cost",
    "usage_count",
]


def new_ledger(spark: SparkSession) -> Ledger:
    return Ledger(spark, new_scratch_dir(spark, "ledger"))


def new_usage_store(spark: SparkSession) -> UsageStore:
    return UsageStore(spark, new_scratch_dir(spark, "usages"))


def read_month_usages(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_period(read_usages(spark, data_dir), *BILLING_MONTH)


def most_frequent_key(
    usages: DataFrame, *key_columns: str, having: str = "true"
) -> tuple:
    """Return the most frequent key, choosing the lowest on ties, or a tuple of ``None`` if no key qualifies."""
    counts = usages.groupBy(*key_columns).agg(
        expr("count(*) AS row_count"), expr(f"{having} AS eligible")
    )
    top_key = (
        counts.filter("eligible")
        .orderBy(desc("row_count"), *key_columns)
        .select(*key_columns)
        .first()
    )
    return tuple(top_key or [None] * len(key_columns))


def to_client_filter(usages: DataFrame, client_id: int | None) -> int | DataFrame:
    """Return ``client_id``, or an empty DataFrame for ``None``, which a billing run would treat as all clients."""
    return usages.limit(0) if client_id is None else client_id


def union_bill_tables(bills: Bills, *extra_exprs: str) -> DataFrame:
    """Union the four tables of a billing run into a common schema."""
    return bills.stacked().selectExpr(*STORED_ROW_COLUMNS, *extra_exprs)
