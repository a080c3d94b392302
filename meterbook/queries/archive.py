"""Queries that validate, clean up and export stored tables, primarily the bill archive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from meterbook.operators import integrity
from meterbook.operators.joins import union_all
from meterbook.operators.upkeep import propagate_total_columns, deduplicate_reruns
from meterbook.queries import sql_parts as sql
from meterbook.queries.common import new_ledger
from meterbook.runtime import run_concurrently, new_scratch_dir
from meterbook.schemas import BILL, PERIOD_KEYS, REQUIRED_USAGE_VALUE_COLUMNS
from meterbook.sinks.documents import read_documents, write_documents
from meterbook.sinks.ledger import read_bills
from meterbook.sources.archive import read_archive
from meterbook.sources.tables import INPUT_TABLES, read_table

PRIMARY_KEYS = {
    "usages": ["id"],
    "usage_changes": ["change_id"],
    "bill_total": ["id"],
    "bill_subtotal": ["id"],
    "bill_item": ["id"],
    "log_missing_prices": ["u_year", "u_month", "client_id"],
}
REQUIRED_COLUMNS = {
    "usages": ["id", *REQUIRED_USAGE_VALUE_COLUMNS],
    "usage_changes": REQUIRED_USAGE_VALUE_COLUMNS,
    "bill_total": INPUT_TABLES["bill_total"].fieldNames(),
    "bill_subtotal": INPUT_TABLES["bill_subtotal"].fieldNames(),
    "bill_item": INPUT_TABLES["bill_item"].fieldNames(),
    "log_missing_prices": [
        name
        for name in INPUT_TABLES["log_missing_prices"].fieldNames()
        if name != "db_link"
    ],
}
# Delete records carry no values, so they are exempt from the not-null check.
NOT_NULL_CHECK_FILTERS = {"usage_changes": "NOT is_delete"}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the stored tables."""

    def check_table(table_name: str) -> DataFrame:
        df = read_table(spark, data_dir, table_name).filter(
            NOT_NULL_CHECK_FILTERS.get(table_name, "true")
        )
        return integrity.count_nulls(df, REQUIRED_COLUMNS[table_name]).select(
            lit(table_name).alias("table_name"), "*"
        )

    return union_all(check_table(table_name) for table_name in REQUIRED_COLUMNS)


CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS violations
        FROM {table_name} WHERE {NOT_NULL_CHECK_FILTERS.get(table_name, "true")}"""
    for table_name, columns in REQUIRED_COLUMNS.items()
    for column in columns
)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys, with the total and distinct row counts for each."""

    def check_table(table_name: str) -> DataFrame:
        key_columns = PRIMARY_KEYS[table_name]
        return integrity.find_duplicate_keys(
            read_table(spark, data_dir, table_name), key_columns
        ).select(
            lit(table_name).alias("table_name"),
            concat_ws("/", *key_columns).alias("key_value"),
            "row_count",
            "variant_count",
        )

    return union_all(
        run_concurrently(
            spark, [partial(check_table, table_name) for table_name in PRIMARY_KEYS]
        )
    )


CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, concat_ws('/', {", ".join(key_columns)}) AS key_value,
               count(*) AS row_count, count(DISTINCT whole_row) AS variant_count
        FROM {table_name} whole_row GROUP BY key_value HAVING count(*) > 1"""
    for table_name, key_columns in PRIMARY_KEYS.items()
)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived subtotals and items whose parent row is missing."""
    return integrity.find_orphaned_bill_rows(read_archive(spark, data_dir))


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'subtotal' AS level, id, bill_total_id AS parent_id, cost
FROM bill_subtotal WHERE bill_total_id NOT IN (SELECT id FROM bill_total)
UNION
SELECT 'item', id, bill_subtotal_id, cost FROM bill_item WHERE bill_subtotal_id NOT IN (SELECT id FROM bill_subtotal)
"""


def reconcile_bill_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived totals and subtotals that do not equal the sum of their child rows."""
    return integrity.find_rollup_mismatches(read_archive(spark, data_dir))


RECONCILE_BILL_LEVELS_SQL = f"""
WITH {sql.ARCHIVE_CTES},
checks (check_name, id, total_id, stored_amount, children_amount) AS (
    SELECT 'total_cost', id, id, cost, (SELECT coalesce(sum(cost), 0) FROM subtotals WHERE bill_total_id = t.id)
    FROM totals t
    UNION ALL
    SELECT 'subtotal_cost', id, bill_total_id, cost,
           (SELECT coalesce(sum(cost), 0) FROM items WHERE bill_subtotal_id = s.id)
    FROM subtotals s
    UNION ALL
    SELECT 'subtotal_quantity', id, bill_total_id, CAST(quantity AS DECIMAL(38,12)),
           (SELECT CAST(coalesce(sum(quantity), 0) AS DECIMAL(38,12)) FROM items WHERE bill_subtotal_id = s.id)
    FROM subtotals s),
logged_totals AS (
    SELECT id FROM totals t JOIN log_missing_prices l
    ON (bt_year, bt_month, t.client_id) = (u_year, u_month, l.client_id))
SELECT check_name, id, stored_amount, children_amount, total_id IN (FROM logged_totals) AS logged
FROM checks WHERE stored_amount != children_amount
"""


def partition_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into a ledger partitioned by month and return control totals for the stored rows."""
    snapshot = new_ledger(spark).adopt(
        propagate_total_columns(read_archive(spark, data_dir), *BILL)
    )
    return read_bills(snapshot).control_totals(*PERIOD_KEYS)


_ARCHIVED_ROWS = """
    archived AS (
        SELECT 'total' AS level, id, cost, id AS total_id FROM totals
        UNION ALL SELECT 'subtotal', id, cost, bill_total_id FROM subtotals
        UNION ALL SELECT 'item', i.id, i.cost, bill_total_id
                  FROM items i LEFT JOIN subtotals s ON s.id = bill_subtotal_id)"""

PARTITION_BILLS_SQL = f"""
WITH {sql.ARCHIVE_CTES}, {_ARCHIVED_ROWS}
SELECT level, bt_year AS bill_year, bt_month AS bill_month, count(*) AS row_count,
       min(a.id) AS lowest_id, max(a.id) AS highest_id, sum(a.cost) AS cost
FROM archived a LEFT JOIN totals t ON t.id = total_id GROUP BY level, bt_year, bt_month
"""


def remove_rerun_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive without the older duplicates left by reruns and return the removed rows."""
    deduplicated_bills, removed_rows = deduplicate_reruns(read_archive(spark, data_dir))
    new_ledger(spark).adopt(deduplicated_bills)
    return removed_rows


REMOVE_RERUN_BILLS_SQL = f"""
WITH {sql.ARCHIVE_CTES}, {_ARCHIVED_ROWS},
runs AS (SELECT id AS total_id, max(id) OVER (PARTITION BY bt_year, bt_month, client_id) AS kept_total_id FROM totals)
SELECT level, id, cost, kept_total_id FROM archived JOIN runs USING (total_id) WHERE total_id != kept_total_id
"""


def export_bill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each archived bill as one nested JSON document and read the documents back."""
    output_dir = new_scratch_dir(spark, "documents")
    write_documents(read_archive(spark, data_dir), output_dir)
    return read_documents(spark, output_dir)


EXPORT_BILL_DOCUMENTS_SQL = f"""
WITH {sql.ARCHIVE_CTES},
item_lists AS (
    SELECT bill_subtotal_id AS id, list(struct_pack(usage_type_id, price, quantity, cost) ORDER BY items.id) AS found
    FROM items GROUP BY bill_subtotal_id),
subtotal_lists AS (
    SELECT bill_total_id AS id,
           list(struct_pack(unit_of_measure, quantity, cost, items := coalesce(found, []))
                ORDER BY subtotals.id) AS found
    FROM subtotals LEFT JOIN item_lists USING (id) GROUP BY bill_total_id)
SELECT id AS bill_id, client_id, bt_year AS bill_year, bt_month AS bill_month, cost, coalesce(found, []) AS subtotals
FROM totals LEFT JOIN subtotal_lists USING (id)
"""
