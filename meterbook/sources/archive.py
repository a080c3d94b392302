"""Read archived bill files and map their columns to the ledger's column names."""

from pyspark.sql import DataFrame, SparkSession

from meterbook.operators.bills import Bills
from meterbook.sources.tables import read_table

_LEDGER_COLUMN_MAPPING = {
    "bt_year": "bill_year",
    "bt_month": "bill_month",
    "usage_type_id": "type_id",
    "u_year": "bill_year",
    "u_month": "bill_month",
    "first_ud": "first_usage_date",
    "last_ud": "last_usage_date",
    "c_times": "usage_count",
    "um_schema": "source_name",
    "db_link": "source_link",
}


def read_archive(spark: SparkSession, data_dir: str) -> Bills:
    """Read the archived bills, deduplicated by id. Rows with the same id are exact duplicates.

    Archived subtotals and items have no period or client columns. The missing-price log is not deduplicated.
    """
    level_dfs = [
        _read(spark, data_dir, table_name)
        for table_name in ["bill_total", "bill_subtotal", "bill_item"]
    ]
    return Bills(
        *[df.dropDuplicates(["id"]) for df in level_dfs],
        read_archived_log(spark, data_dir)
    )


def read_archived_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "log_missing_prices")


def _read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    df = read_table(spark, data_dir, table_name)
    return df.toDF(
        *[_LEDGER_COLUMN_MAPPING.get(column, column) for column in df.columns]
    )
