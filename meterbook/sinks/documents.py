"""Export bills as nested JSON documents for printing or sending."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType

from meterbook.operators.bills import Bills
from meterbook.schemas import (
    INT,
    LONG,
    MONEY,
    PERIOD_KEYS,
    PRICE,
    QUANTITY_SUM,
    build_schema,
)

SALT_BUCKETS_PER_MONTH = 32

_ITEM_SCHEMA = build_schema(
    usage_type_id=LONG, price=PRICE, quantity=QUANTITY_SUM, cost=MONEY
)
_SUBTOTAL_SCHEMA = build_schema(
    unit_of_measure=LONG,
    quantity=QUANTITY_SUM,
    cost=MONEY,
    items=ArrayType(_ITEM_SCHEMA),
)
DOCUMENT_SCHEMA = build_schema(
    bill_id=LONG,
    client_id=LONG,
    bill_year=INT,
    bill_month=INT,
    cost=MONEY,
    subtotals=ArrayType(_SUBTOTAL_SCHEMA),
)


def build_bill_documents(bills: Bills) -> DataFrame:
    """Return one row per total, with its subtotals and their items nested in id order. Values are not recalculated."""
    items = bills.items.withColumnRenamed("type_id", "usage_type_id")
    subtotals = _nest_children(
        bills.subtotals, items, "bill_subtotal_id", "items", _ITEM_SCHEMA.fieldNames()
    )
    totals = _nest_children(
        bills.totals,
        subtotals,
        "bill_total_id",
        "subtotals",
        _SUBTOTAL_SCHEMA.fieldNames(),
    )
    return totals.withColumnRenamed("id", "bill_id").select(
        *DOCUMENT_SCHEMA.fieldNames()
    )


def write_documents(bills: Bills, path: str) -> None:
    """Write one JSON line per bill, partitioned by ``year`` and ``month``. ``path`` must not already exist."""
    # Salting spreads each month across several tasks, and Spark splits any partition that is still too large.
    salted_df = build_bill_documents(bills).selectExpr(
        "*", f"pmod(xxhash64(bill_id), {SALT_BUCKETS_PER_MONTH}) AS salt"
    )
    documents_df = salted_df.hint("rebalance", *PERIOD_KEYS, "salt").drop("salt")
    # Spark omits partition columns from the files, so partition by copies to keep the period in each document.
    output_df = documents_df.selectExpr("*", "bill_year AS year", "bill_month AS month")
    output_df.write.partitionBy("year", "month").json(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read bill documents with an explicit schema, since inference would parse the amounts as doubles."""
    return spark.read.json(path, DOCUMENT_SCHEMA, mode="FAILFAST").select(
        *DOCUMENT_SCHEMA.fieldNames()
    )


def _nest_children(
    parent_df: DataFrame,
    child_df: DataFrame,
    foreign_key: str,
    array_col: str,
    fields: list[str],
) -> DataFrame:
    # Filter out orphaned rows first to avoid aggregating children that the final join would drop.
    matched_df = child_df.join(
        parent_df.selectExpr(f"id AS {foreign_key}"), foreign_key, "left_semi"
    )
    grouped_df = matched_df.groupBy(foreign_key).agg(
        expr(
            f"sort_array(collect_list(struct(id, struct({', '.join(fields)}) AS child))).child AS {array_col}"
        )
    )
    nested_df = parent_df.join(
        grouped_df.withColumnRenamed(foreign_key, "id"), "id", "left"
    )
    return nested_df.withColumn(array_col, expr(f"coalesce({array_col}, array())"))
