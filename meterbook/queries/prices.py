"""Queries for price history, missing prices and the impact of missing-price policies."""

from pyspark.sql import DataFrame, SparkSession

from meterbook.analytics import missing_prices, prices
from meterbook.operators.aggregates import item_groups
from meterbook.operators.previews import compare_policies, request_outcomes
from meterbook.operators.price_log import flag_blocking_records, with_message
from meterbook.plans.billing import backfill, log_missing_prices
from meterbook.plans.notices import write_notices
from meterbook.queries import sql_parts as sql
from meterbook.queries.common import USAGE_TABLES, new_ledger
from meterbook.runtime import new_scratch_dir
from meterbook.schemas import UNPRICED_GROUPS
from meterbook.sources.archive import read_archived_log
from meterbook.sources.tables import read_table, read_usages
from meterbook.sources.usage import DEFAULT_SOURCE, LocalSource

_BOTH_SOURCES = sql.rated(
    "(SELECT 'usages' AS source_name, * FROM usages UNION ALL SELECT 'branch_usages', * FROM branch_usages)"
)


def price_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every unpriced item group in both sources, flagging the one that would block each bill."""
    sources = [
        LocalSource.of_table(spark, data_dir, table_name) for table_name in USAGE_TABLES
    ]
    log_records = flag_blocking_records(
        log_missing_prices(*sources, output=new_scratch_dir(spark, "price-log"))
    )
    return log_records.selectExpr(
        "source_name", *UNPRICED_GROUPS.fieldNames(), "source_link", "stops_bill"
    )


PRICE_LOG_SQL = f"""
SELECT source_name, {sql.SUBTOTAL_KEYS}, type_id, {sql.DATE_RANGE_AGGS}, {sql.QUANTITY_AGG}, count(*) AS usage_count,
       'LOCAL' AS source_link,
       row_number() OVER (PARTITION BY source_name, {sql.BILL_KEYS} ORDER BY unit_of_measure, type_id) = 1 AS stops_bill
FROM {_BOTH_SOURCES} WHERE price IS NULL GROUP BY source_name, {sql.SUBTOTAL_KEYS}, type_id
"""


def price_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format a human-readable message for each record in the archived missing-price log."""
    return with_message(read_archived_log(spark, data_dir)).selectExpr(
        "bill_year AS u_year",
        "bill_month AS u_month",
        "client_id",
        "type_id",
        "unit_of_measure",
        "message",
    )


PRICE_LOG_MESSAGES_SQL = """
SELECT u_year, u_month, client_id, type_id, unit_of_measure,
       concat('Client ', client_id, ', month ', u_month, ' of ', u_year, ': type ', type_id, ' needs a price.',
              ' Unpriced records: ', c_times, ', from ', strftime(first_ud, '%Y-%m-%d %H:%M:%S'),
              ' to ', strftime(last_ud, '%Y-%m-%d %H:%M:%S'), ', quantity ', quantity,
              ' in unit ', unit_of_measure, ' altogether.') AS message
FROM log_missing_prices
"""


def bill_run_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bills, then write a notice listing the missing prices for each rejected client-month."""
    ledger = new_ledger(spark)
    source = LocalSource.of_table(spark, data_dir)
    backfill(ledger, source)
    return write_notices(ledger, source, new_scratch_dir(spark, "notices"))


BILL_RUN_NOTICES_SQL = f"""
SELECT {sql.BILL_KEYS}, unit_of_measure, type_id,
       concat('Client ', client_id, ', month ', bill_month, ' of ', bill_year, ': type ', type_id, ' needs a price.',
              ' Unpriced records: ', usage_count, ', from ', strftime(first_usage_date, '%Y-%m-%d %H:%M:%S'),
              ' to ', strftime(last_usage_date, '%Y-%m-%d %H:%M:%S'),
              ', quantity ', quantity, ' in unit ', unit_of_measure, ' altogether.') AS message,
       list_sort(list(struct_pack(unit_of_measure, type_id, usage_count)) OVER (PARTITION BY {sql.BILL_KEYS})) AS to_supply
FROM {sql.ordered_items()} WHERE price IS NULL QUALIFY unpriced_so_far = 1
"""


def policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly bill, item and log counts and costs across the three missing-price policies."""
    return compare_policies(item_groups(read_usages(spark, data_dir)))


POLICY_IMPACT_SQL = " UNION ALL ".join(
    f"""SELECT bill_year, bill_month, '{policy}' AS price_policy,
               count(DISTINCT client_id) FILTER ({bill_filter}) AS bill_count,
               count(*) FILTER ({item_filter}) AS item_count,
               count(*) FILTER (price IS NULL AND {log_filter}) AS log_count,
               coalesce(sum(cost) FILTER ({bill_filter}), 0) AS total_cost,
               coalesce(sum(cost) FILTER ({item_filter}), 0) AS item_cost
        FROM {sql.ordered_items()} GROUP BY bill_year, bill_month"""
    for policy, bill_filter, item_filter, log_filter in [
        ("zero_fill", "true", "true", "true"),
        (
            "reject",
            "unpriced_in_bill = 0",
            "unpriced_in_bill = 0",
            "unpriced_so_far = 1",
        ),
        ("partial", "true", "unpriced_so_far = 0", "unpriced_so_far = 1"),
    ]
)


def bill_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the bill count, log count and cost of each queued billing request, or mark it as refused."""
    groups_by_source = {
        table_name: item_groups(read_table(spark, data_dir, table_name))
        for table_name in USAGE_TABLES
    }
    return request_outcomes(
        read_table(spark, data_dir, "bill_requests"), groups_by_source, DEFAULT_SOURCE
    )


BILL_REQUEST_OUTCOMES_SQL = f"""
WITH bills AS (
    SELECT source_name AS source, {sql.BILL_KEYS}, {sql.COST_AGG},
           count(DISTINCT (unit_of_measure, type_id)) FILTER (price IS NULL) AS unpriced
    FROM {_BOTH_SOURCES} GROUP BY ALL),
asked AS {sql.REQUESTS}
SELECT request_id, 'ok' AS status, count(cost) FILTER (policy != 'reject' OR unpriced = 0) AS bill_count,
       CAST(coalesce(sum(if(policy = 'zero_fill', unpriced, sign(unpriced))), 0) AS BIGINT) AS log_count,
       coalesce(sum(cost) FILTER (policy != 'reject' OR unpriced = 0), 0) AS cost
FROM asked a LEFT JOIN bills b
  ON a.source = b.source AND a.bill_year = b.bill_year AND a.bill_month = b.bill_month
 AND coalesce(a.client_id = b.client_id, true)
WHERE accepted GROUP BY request_id
UNION ALL BY NAME
SELECT request_id, 'refused' AS status FROM asked WHERE NOT accepted
"""


def fill_last_known_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last known price for each unpriced row and the revenue it would recover."""
    return missing_prices.fill_last_known_price(read_usages(spark, data_dir))


FILL_LAST_KNOWN_PRICE_SQL = f"""
SELECT taker.id, taker.client_id,
       CASE WHEN donor.id IS NULL THEN 'none'
            WHEN donor.client_id = taker.client_id THEN 'client' ELSE 'service' END AS basis,
       donor.id AS donor_id, donor.price AS proposed_price,
       {sql.exact_cost("taker.quantity", "donor.price")} AS recovered_cost
FROM usages taker LEFT JOIN usages donor
  ON donor.price IS NOT NULL AND donor.type_id = taker.type_id AND donor.unit_of_measure = taker.unit_of_measure
 AND donor.u_date <= taker.u_date
WHERE taker.price IS NULL
QUALIFY row_number() OVER (
    PARTITION BY taker.id ORDER BY donor.client_id = taker.client_id DESC, donor.u_date DESC, donor.id DESC) = 1
"""


def missing_price_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive days on which most rows of a usage type had no price."""
    return missing_prices.find_price_outages(read_usages(spark, data_dir))


MISSING_PRICE_OUTAGES_SQL = """
WITH dated AS (SELECT *, u_date::DATE AS d FROM usages),
bad_days AS (
    SELECT type_id, d, d - CAST(row_number() OVER (PARTITION BY type_id ORDER BY d) AS INT) AS run
    FROM dated GROUP BY type_id, d HAVING 2 * count(price) < count(*))
SELECT type_id, min(d) AS first_day, max(d) AS last_day, count(*) AS usage_count,
       count(*) - count(price) AS unpriced_count, count(DISTINCT client_id) FILTER (price IS NULL) AS client_count
FROM dated JOIN bad_days USING (type_id, d) GROUP BY type_id, run
"""


def missing_price_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients with missing prices in consecutive months, across the archived log and current usage."""
    return missing_prices.find_missing_price_streaks(
        read_usages(spark, data_dir), read_archived_log(spark, data_dir)
    )


MISSING_PRICE_STREAKS_SQL = f"""
WITH affected AS (
    SELECT client_id, {sql.MONTH_NUMBER} AS m FROM {sql.RATED} WHERE price IS NULL
    UNION SELECT client_id, u_year * 12 + u_month - 1 FROM log_missing_prices WHERE u_month BETWEEN 1 AND 12)
SELECT client_id, {sql.year_and_month("min(m)", "first")}, {sql.year_and_month("max(m)", "last")},
       count(*) AS month_count
FROM (SELECT *, m - row_number() OVER (PARTITION BY client_id ORDER BY m) AS run FROM affected)
GROUP BY client_id, run HAVING count(*) >= 2
"""


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each client's price history from the usage rows as validity intervals."""
    return prices.build_price_intervals(read_usages(spark, data_dir))


PRICE_SPELLS_SQL = f"""
WITH marked AS (
    SELECT *, row_number() OVER history = 1 OR price IS DISTINCT FROM lag(price) OVER history AS opens
    FROM usages WINDOW history AS (PARTITION BY client_id, type_id, unit_of_measure ORDER BY u_date, id)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY client_id, type_id, unit_of_measure ORDER BY u_date, id) AS spell_number
    FROM marked)
SELECT client_id, type_id, unit_of_measure, spell_number, price, {sql.DATE_RANGE_AGGS},
       lead(min(u_date)) OVER (PARTITION BY client_id, type_id, unit_of_measure ORDER BY spell_number) AS valid_until,
       count(*) AS usage_count, {sql.QUANTITY_AGG}
FROM numbered GROUP BY client_id, type_id, unit_of_measure, spell_number, price
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier prices that suggest a misplaced decimal point."""
    return prices.find_price_outliers(read_usages(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
WITH priced AS (SELECT * FROM {sql.RATED} WHERE price > 0),
medians AS (
    SELECT bill_year, bill_month, type_id, unit_of_measure,
           list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price
    FROM priced GROUP BY bill_year, bill_month, type_id, unit_of_measure)
SELECT id, client_id, type_id, price, usual_price, {sql.exact_cost("quantity", "price - usual_price")} AS excess_cost
FROM priced JOIN medians USING (bill_year, bill_month, type_id, unit_of_measure)
WHERE price >= 10 * usual_price::DECIMAL(28,6) OR 10 * price::DECIMAL(28,6) <= usual_price
"""


def reprice_at_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalculate each historical bill at the client's latest prices."""
    return prices.reprice_at_latest_prices(read_usages(spark, data_dir))


REPRICE_AT_LATEST_PRICES_SQL = f"""
WITH latest AS (
    SELECT client_id, type_id, unit_of_measure, price AS latest_price FROM usages WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id, type_id, unit_of_measure ORDER BY u_date DESC, id DESC) = 1)
SELECT {sql.BILL_KEYS}, {sql.COST_AGG}, sum({sql.exact_cost("quantity", "coalesce(latest_price, 0)")}) AS repriced_cost,
       count(*) - count(latest_price) AS never_priced_count
FROM {sql.RATED} LEFT JOIN latest USING (client_id, type_id, unit_of_measure) GROUP BY {sql.BILL_KEYS}
"""
