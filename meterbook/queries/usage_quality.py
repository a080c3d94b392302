"""Data quality checks on usage records before billing."""

from pyspark.sql import DataFrame, SparkSession

from meterbook.analytics import usage_quality
from meterbook.queries import sql_parts as sql
from meterbook.sources.tables import read_usages


def double_recorded_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate usage records that differ only by ID and would be billed twice."""
    return usage_quality.double_recorded(read_usages(spark, data_dir))


DOUBLE_RECORDED_USAGE_SQL = f"""
SELECT id, min(id) OVER (PARTITION BY client_id, type_id, u_date, quantity, unit_of_measure, price) AS original_id,
       client_id, u_date, cost AS overcharge
FROM {sql.RATED} QUALIFY id != original_id
"""


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to its original charge, flagging unmatched and duplicate reversals."""
    return usage_quality.match_reversals(read_usages(spark, data_dir))


MATCH_REVERSALS_SQL = f"""
WITH matched AS (
    SELECT r.*, c.id AS charge_id, c.u_date AS charged_at
    FROM {sql.RATED} r LEFT JOIN usages c
      ON c.client_id = r.client_id AND c.type_id = r.type_id AND c.unit_of_measure = r.unit_of_measure
     AND c.price IS NOT DISTINCT FROM r.price AND c.quantity = -r.quantity AND c.u_date <= r.u_date
    WHERE r.quantity < 0
    QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY c.u_date DESC, c.id DESC) = 1)
SELECT id AS reversal_id, client_id,
       CASE WHEN charge_id IS NULL THEN 'unmatched'
            WHEN row_number() OVER (PARTITION BY charge_id ORDER BY u_date, id) > 1 THEN 'repeated'
            ELSE 'matched' END AS status,
       charge_id, date_trunc('month', charged_at) != date_trunc('month', u_date) AS crosses_month, cost
FROM matched
"""


def usage_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing usage record IDs."""
    return usage_quality.find_id_gaps(read_usages(spark, data_dir))


USAGE_ID_GAPS_SQL = """
SELECT lag(id) OVER by_id + 1 AS first_missing_id, id - 1 AS last_missing_id,
       id - lag(id) OVER by_id - 1 AS missing_count, lag(u_date) OVER by_id AS date_before, u_date AS date_after
FROM usages WINDOW by_id AS (ORDER BY id) QUALIFY missing_count > 0
"""


def late_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each month's usage by how many months late it arrived."""
    return usage_quality.summarize_late_usage(read_usages(spark, data_dir))


LATE_USAGE_REPORT_SQL = f"""
SELECT bill_year, bill_month, months_late,
       count(*) AS usage_count, count(DISTINCT client_id) AS client_count, {sql.COST_AGG}
FROM (SELECT *, max({sql.MONTH_NUMBER}) OVER (ORDER BY id) - ({sql.MONTH_NUMBER}) AS months_late FROM {sql.RATED})
GROUP BY bill_year, bill_month, months_late
"""
