"""Queries that store, load and correct usage data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterbook.functions.periods import Period
from meterbook.operators.aggregates import rate_usage, usage_date_bounds
from meterbook.operators.scope import filter_before, filter_from
from meterbook.plans.closing import close_month
from meterbook.plans.loading import (
    load_delivery,
    merge_changes,
    offer_usages,
    usages_with_origin,
)
from meterbook.queries import sql_parts as sql
from meterbook.queries.common import DELIVERY_MONTH, new_usage_store
from meterbook.runtime import new_scratch_dir
from meterbook.schemas import PERIOD_KEYS, USAGE_VALUE_COLUMNS
from meterbook.sources.tables import read_table, read_usages

NEW_PERIOD = Period(2021, 4)


def partition_usages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition historical usage by month, append new months incrementally, and profile each partition."""
    usages = read_usages(spark, data_dir)
    store = new_usage_store(spark)
    store.append(filter_before(usages, NEW_PERIOD))
    store.append(filter_from(usages, NEW_PERIOD))
    return (
        rate_usage(store.usages())
        .groupBy(*PERIOD_KEYS)
        .agg(
            expr("count(*) AS usage_count"),
            expr("count(DISTINCT client_id) AS client_count"),
            expr("min(id) AS lowest_id"),
            expr("max(id) AS highest_id"),
            *usage_date_bounds(),
            expr("count_if(price IS NULL) AS unpriced_count"),
            expr("sum(cost) AS cost"),
        )
    )


PARTITION_USAGES_SQL = f"""
SELECT bill_year, bill_month, count(*) AS usage_count, count(DISTINCT client_id) AS client_count,
       min(id) AS lowest_id, max(id) AS highest_id, {sql.DATE_RANGE_AGGS}, count(*) - count(price) AS unpriced_count, {sql.COST_AGG}
FROM {sql.RATED} GROUP BY bill_year, bill_month
"""


def load_usage_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered lines into a copy of the usage table and return each line's load status."""
    store = new_usage_store(spark)
    store.append(read_usages(spark, data_dir))
    return load_delivery(store, read_table(spark, data_dir, "usage_lines"))


LOAD_USAGE_DELIVERY_SQL = f"SELECT * FROM {sql.VALIDATED_LINES}"


def append_usage_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and insert non-delete changes into a copy of the usage table and return each one's load status."""
    store = new_usage_store(spark)
    store.append(read_usages(spark, data_dir))
    candidates = (
        read_table(spark, data_dir, "usage_changes")
        .filter("NOT is_delete")
        .withColumnRenamed("usage_id", "id")
    )
    loaded_value_exprs = [
        f"if(status = 'loaded', {column}, NULL) AS {column}"
        for column in USAGE_VALUE_COLUMNS
    ]
    statuses = offer_usages(store, candidates, offer_id="change_id")
    return statuses.selectExpr(
        "offer_id AS change_id", "status", "copies", "id", *loaded_value_exprs
    )


APPEND_USAGE_CHECKED_SQL = f"""
WITH offers AS (
    SELECT change_id, {sql.USAGE_COLUMNS}, count(*) AS copies,
           client_id IS NULL OR type_id IS NULL OR u_date IS NULL OR quantity IS NULL OR unit_of_measure IS NULL AS gap
    FROM (SELECT usage_id AS id, * FROM usage_changes WHERE NOT is_delete) GROUP BY change_id, {sql.USAGE_COLUMNS}),
judged AS (
    SELECT *, CASE WHEN gap THEN 'missing' WHEN id IN (SELECT id FROM usages) THEN 'known_id'
                   WHEN change_id > min(change_id) OVER (PARTITION BY id, gap) THEN 'repeat' ELSE 'loaded' END AS status
    FROM offers)
SELECT change_id, status, copies, {sql.USAGE_COLUMNS} FROM judged WHERE status = 'loaded'
UNION ALL BY NAME
SELECT change_id, status, copies, id FROM judged WHERE status != 'loaded'
"""


def merge_usage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changes into a copy of the usage table and return the result with each row's origin."""
    store = new_usage_store(spark)
    store.append(read_usages(spark, data_dir))
    return usages_with_origin(
        merge_changes(store, read_table(spark, data_dir, "usage_changes"))
    )


MERGE_USAGE_CHANGES_SQL = f"SELECT * FROM {sql.CORRECTED_USAGES}"


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the month-end close for the delivery month and report whether each client was billed or rejected."""
    bills = close_month(
        spark,
        delivery=read_table(spark, data_dir, "usage_lines"),
        history=read_usages(spark, data_dir),
        output=new_scratch_dir(spark, "close"),
        **DELIVERY_MONTH._asdict(),
    )
    return bills.outcomes().drop(*PERIOD_KEYS)


MONTH_END_CLOSE_SQL = f"""
SELECT * EXCLUDE (bill_year, bill_month) FROM {sql.outcomes(sql.rated(sql.USAGES_AFTER_LOAD))}
WHERE bill_year = 2021 AND bill_month = 5
"""
