"""Queries that run each streaming job to completion by replaying the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from meterbook.queries import sql_parts as sql
from meterbook.runtime import new_scratch_dir
from meterbook.sources.tables import read_table, read_usages
from meterbook.streaming.corrections import CorrectedTotals, PriceFixTracker
from meterbook.streaming.loading import UsageLoad
from meterbook.streaming.monitoring import HourlyRevenue, SpendAlerts
from meterbook.streaming.replay import Feed, replay
from meterbook.streaming.running_bills import MissingPriceLog, RunningBills


def stream_load_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of raw usage lines, loading each record exactly once."""
    job = UsageLoad(
        spark,
        new_scratch_dir(spark, "landed-usage"),
        history=read_usages(spark, data_dir),
    )
    return replay(job, Feed(read_table(spark, data_dir, "usage_lines"), "line_id"))


STREAM_LOAD_USAGE_SQL = f"SELECT {sql.USAGE_COLUMNS}, line_id FROM {sql.VALIDATED_LINES} WHERE status = 'loaded'"


def stream_running_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each client's monthly bill from the usage stream."""
    return replay(
        RunningBills(spark, new_scratch_dir(spark, "running-bills")),
        _usage_feed(spark, data_dir),
    )


STREAM_RUNNING_BILLS_SQL = f"SELECT * FROM {sql.summaries()}"


def stream_missing_price_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the missing-price log so prices can be supplied before the billing run."""
    return replay(
        MissingPriceLog(spark, new_scratch_dir(spark, "price-log")),
        _usage_feed(spark, data_dir),
    )


STREAM_MISSING_PRICE_LOG_SQL = f"""
SELECT * EXCLUDE (price, cost, unpriced_in_bill, unpriced_so_far), unpriced_in_bill AS group_count
FROM {sql.ordered_items()} WHERE price IS NULL AND unpriced_so_far = 1
"""


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streaming usage, missing-price counts and revenue by hour and unit."""
    return replay(
        HourlyRevenue(spark, new_scratch_dir(spark, "hourly-revenue")),
        _usage_feed(spark, data_dir),
    )


STREAM_HOURLY_REVENUE_SQL = f"""
SELECT date_trunc('hour', u_date) AS hour_start, unit_of_measure, count(*) AS usage_count,
       count(*) - count(price) AS unpriced_count, {sql.QUANTITY_AGG}, {sql.COST_AGG}
FROM {sql.RATED} GROUP BY hour_start, unit_of_measure
"""


def stream_spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert the first time a client's running monthly cost reaches each spending limit."""
    return replay(
        SpendAlerts(spark, new_scratch_dir(spark, "spend-alerts")),
        _usage_feed(spark, data_dir),
    )


STREAM_SPEND_ALERTS_SQL = f"""
SELECT {sql.BILL_KEYS}, spend_limit, id AS usage_id, u_date, running_cost
FROM (SELECT *, sum(cost) OVER (PARTITION BY {sql.BILL_KEYS} ORDER BY id) AS running_cost FROM {sql.RATED})
JOIN (VALUES (100), (1000), (10000)) limits (spend_limit) ON running_cost >= spend_limit
QUALIFY row_number() OVER (PARTITION BY {sql.BILL_KEYS}, spend_limit ORDER BY id) = 1
"""


def stream_corrected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update bill totals from the change stream, handling duplicate and out-of-order corrections."""
    job = CorrectedTotals(
        spark, new_scratch_dir(spark, "corrected-totals"), read_usages(spark, data_dir)
    )
    return replay(job, _change_feed(spark, data_dir))


STREAM_CORRECTED_TOTALS_SQL = f"""
SELECT {sql.BILL_KEYS}, count(*) AS usage_count, {sql.DATE_RANGE_AGGS}, {sql.COST_AGG}
FROM {sql.rated(sql.CORRECTED_USAGES)} GROUP BY {sql.BILL_KEYS}
"""


def stream_price_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the usage and change streams to track whether each missing price is supplied within 30 days."""
    job = PriceFixTracker(spark, new_scratch_dir(spark, "price-fixes"))
    return replay(job, _usage_feed(spark, data_dir), _change_feed(spark, data_dir))


STREAM_PRICE_FIXES_SQL = """
SELECT u.id AS usage_id, u.client_id, u.u_date, change_id, changed_at AS fixed_at, c.price
FROM usages u LEFT JOIN usage_changes c
  ON c.usage_id = u.id AND NOT is_delete AND c.price IS NOT NULL
 AND changed_at BETWEEN u.u_date AND u.u_date + INTERVAL 720 HOURS
WHERE u.price IS NULL
QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY change_id) = 1
"""


def _usage_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(read_usages(spark, data_dir), "id")


def _change_feed(spark: SparkSession, data_dir: str) -> Feed:
    """Build a change feed in hash order to simulate out-of-order arrival."""
    return Feed(read_table(spark, data_dir, "usage_changes"), "hash(change_id)")
