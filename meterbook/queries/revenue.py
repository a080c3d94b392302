"""Revenue and client account reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from meterbook.analytics import accounts, audit, bundles, revenue
from meterbook.queries import sql_parts as sql
from meterbook.sources.tables import read_usages

_MONTHLY_COSTS = f"(SELECT client_id, {sql.MONTH_NUMBER} AS m, {sql.COST_AGG} FROM {sql.RATED} GROUP BY client_id, m)"


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, usage and distinct clients by period, unit and type, with subtotals and a grand total."""
    return revenue.build_revenue_cube(read_usages(spark, data_dir))


REVENUE_CUBE_SQL = f"""
SELECT bill_year, bill_month, unit_of_measure, type_id, count(*) AS usage_count,
       count(*) - count(price) AS unpriced_count, count(DISTINCT client_id) AS client_count,
       CAST(if(unit_of_measure IS NULL, NULL, sum(quantity)) AS DECIMAL(28,6)) AS quantity, {sql.COST_AGG}
FROM {sql.RATED} GROUP BY ROLLUP (bill_year, bill_month), CUBE (unit_of_measure, type_id) HAVING count(*) > 0
"""


def top_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clients by revenue for each usage type and month."""
    return revenue.get_top_clients(read_usages(spark, data_dir))


TOP_CLIENTS_SQL = f"""
SELECT bill_year, bill_month, type_id, CAST(row_number() OVER (market ORDER BY cost DESC, client_id) AS INT) AS place,
       client_id, cost, sum(cost) OVER market AS service_cost
FROM (SELECT {sql.BILL_KEYS}, type_id, {sql.COST_AGG} FROM {sql.RATED} GROUP BY ALL)
WINDOW market AS (PARTITION BY bill_year, bill_month, type_id)
QUALIFY place <= 10
"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all paying clients by revenue and compute the cumulative revenue share."""
    return revenue.compute_revenue_concentration(read_usages(spark, data_dir))


REVENUE_CONCENTRATION_SQL = f"""
SELECT client_id, row_number() OVER ranking AS place, cost, sum(cost) OVER ranking AS running_cost,
       CAST(sum(cost) OVER ranking AS DOUBLE) / CAST(sum(cost) OVER () AS DOUBLE) AS running_share
FROM (SELECT client_id, {sql.COST_AGG} FROM {sql.RATED} GROUP BY client_id) WHERE cost > 0
WINDOW ranking AS (ORDER BY cost DESC, client_id)
"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-over-month revenue change by new, returning, grown, shrunk, flat and lost clients."""
    return revenue.build_revenue_bridge(read_usages(spark, data_dir))


REVENUE_BRIDGE_SQL = f"""
WITH monthly AS {_MONTHLY_COSTS},
pairs AS (
    SELECT * FROM monthly FULL JOIN (SELECT client_id, m + 1 AS m, cost AS was FROM monthly) USING (client_id, m)
    WHERE m <= (SELECT max(m) FROM monthly)),
moves AS (
    SELECT *, CASE WHEN cost IS NULL THEN 'lost' WHEN m = min(m) OVER (PARTITION BY client_id) THEN 'new'
                   WHEN was IS NULL THEN 'returning' WHEN cost > was THEN 'grown'
                   WHEN cost < was THEN 'shrunk' ELSE 'flat' END AS movement
    FROM pairs)
SELECT {sql.year_and_month("m")}, movement, count(*) AS client_count,
       coalesce(sum(was), 0) AS previous_cost, coalesce(sum(cost), 0) AS cost
FROM moves GROUP BY m, movement
"""


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client retention and revenue by cohort, based on each client's first month of usage."""
    return revenue.compute_cohort_revenue(read_usages(spark, data_dir))


COHORT_REVENUE_SQL = f"""
WITH monthly AS (SELECT *, min(m) OVER (PARTITION BY client_id) AS cohort FROM {_MONTHLY_COSTS}),
calendar AS (
    SELECT cohort, cohort_size, unnest(generate_series(cohort, (SELECT max(m) FROM monthly))) AS m
    FROM (SELECT cohort, count(DISTINCT client_id) AS cohort_size FROM monthly GROUP BY cohort))
SELECT {sql.year_and_month("cohort", "cohort")}, CAST(m - cohort AS INT) AS months_since, cohort_size,
       count(client_id) AS client_count, coalesce(sum(cost), 0) AS cost
FROM calendar LEFT JOIN monthly USING (cohort, m) GROUP BY cohort, m, cohort_size
"""


def price_volume_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each service's month-over-month revenue change into price and volume effects."""
    return revenue.compute_price_volume_effects(read_usages(spark, data_dir))


PRICE_VOLUME_EFFECTS_SQL = f"""
WITH months AS (
    SELECT {sql.MONTH_NUMBER} AS m, type_id, unit_of_measure, {sql.QUANTITY_AGG}, {sql.COST_AGG}
    FROM {sql.RATED} WHERE price IS NOT NULL GROUP BY m, type_id, unit_of_measure),
earlier AS (
    SELECT m + 1 AS m, type_id, unit_of_measure, quantity AS previous_quantity, cost AS previous_cost FROM months)
SELECT {sql.year_and_month("m")}, type_id, unit_of_measure, quantity, cost, previous_quantity, previous_cost,
       quantity::DOUBLE * previous_cost::DOUBLE / nullif(previous_quantity, 0)::DOUBLE AS cost_at_previous_price
FROM months JOIN earlier USING (m, type_id, unit_of_measure)
"""


def client_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's monthly cost with its previous-month, year-ago and year-to-date costs."""
    return accounts.compute_client_cost_trend(read_usages(spark, data_dir))


CLIENT_COST_TREND_SQL = f"""
WITH monthly AS {_MONTHLY_COSTS},
calendar AS (SELECT client_id, unnest(generate_series(min(m), max(m))) AS m FROM monthly GROUP BY client_id),
filled AS (SELECT client_id, m, coalesce(cost, 0) AS cost FROM calendar LEFT JOIN monthly USING (client_id, m))
SELECT {sql.year_and_month("m")}, client_id, cost,
       lag(cost) OVER history AS previous_cost, lag(cost, 12) OVER history AS year_ago_cost,
       sum(cost) OVER (PARTITION BY client_id, m // 12 ORDER BY m) AS year_to_date_cost
FROM filled WINDOW history AS (PARTITION BY client_id ORDER BY m)
"""


def carry_credit_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount due on each bill after applying credit from earlier negative bills."""
    return accounts.carry_credit_forward(read_usages(spark, data_dir))


CARRY_CREDIT_FORWARD_SQL = f"""
WITH RECURSIVE bills AS (SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY m) AS n FROM {_MONTHLY_COSTS}),
carried AS (
    SELECT *, CAST(0 AS DECIMAL(38,12)) AS credit_in FROM bills WHERE n = 1
    UNION ALL
    SELECT bills.*, greatest(carried.credit_in - carried.cost, 0)
    FROM carried JOIN bills ON bills.client_id = carried.client_id AND bills.n = carried.n + 1)
SELECT {sql.year_and_month("m")}, client_id, cost, credit_in,
       greatest(cost - credit_in, 0) AS amount_due, greatest(credit_in - cost, 0) AS credit_out
FROM carried
"""


def daily_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's daily and month-to-date accrued cost."""
    return accounts.compute_daily_accrual(read_usages(spark, data_dir))


DAILY_ACCRUAL_SQL = f"""
WITH calendar AS (
    SELECT client_id,
           CAST(unnest(generate_series(min(u_date)::DATE, last_day(min(u_date)), INTERVAL 1 DAY)) AS DATE) AS usage_day
    FROM {sql.RATED} GROUP BY {sql.BILL_KEYS}),
days AS (
    SELECT client_id, u_date::DATE AS usage_day, {sql.COST_AGG}, bool_or(price IS NULL) AS unpriced
    FROM {sql.RATED} GROUP BY client_id, usage_day)
SELECT client_id, usage_day, coalesce(cost, 0) AS day_cost,
       sum(cost) OVER so_far AS accrued_cost, bool_or(unpriced) OVER so_far AS on_hold
FROM calendar LEFT JOIN days USING (client_id, usage_day)
WINDOW so_far AS (PARTITION BY client_id, last_day(usage_day) ORDER BY usage_day)
"""


def bill_shock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bills that exceed the client's previous three months combined, and the usage type driving the increase."""
    return accounts.detect_bill_shocks(read_usages(spark, data_dir))


BILL_SHOCK_SQL = f"""
WITH monthly AS {_MONTHLY_COSTS},
by_type AS (SELECT client_id, {sql.MONTH_NUMBER} AS m, type_id, {sql.COST_AGG} FROM {sql.RATED} GROUP BY ALL),
shocks AS (
    SELECT now.client_id, now.m, now.cost, sum(was.cost) AS prior_cost
    FROM monthly now JOIN monthly was ON now.client_id = was.client_id AND now.m - was.m BETWEEN 1 AND 3
    GROUP BY ALL HAVING count(*) = 3 AND prior_cost > 0 AND now.cost > prior_cost),
rises AS (
    SELECT now.client_id, now.m, now.type_id, now.cost, 3 * now.cost - coalesce(sum(was.cost), 0) AS rise
    FROM by_type now LEFT JOIN by_type was
      ON now.client_id = was.client_id AND now.type_id = was.type_id AND now.m - was.m BETWEEN 1 AND 3
    GROUP BY now.client_id, now.m, now.type_id, now.cost)
SELECT {sql.year_and_month("m")}, client_id, shocks.cost, prior_cost,
       type_id AS driver_type_id, rises.cost AS driver_cost
FROM shocks JOIN rises USING (client_id, m)
QUALIFY row_number() OVER (PARTITION BY client_id, m ORDER BY rise DESC, type_id) = 1
"""


def sample_bills_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select bills by monetary-unit sampling, using 100 sampling points per month."""
    return audit.monetary_unit_sample(read_usages(spark, data_dir))


SAMPLE_BILLS_FOR_AUDIT_SQL = f"""
WITH bills AS (
    SELECT {sql.BILL_KEYS}, cost, sum(cost) OVER (in_month ORDER BY client_id) AS running_cost,
           sum(cost) OVER in_month AS month_cost
    FROM {sql.totals()} WHERE cost > 0 WINDOW in_month AS (PARTITION BY bill_year, bill_month))
SELECT {sql.BILL_KEYS}, cost, running_cost, CAST(count(*) AS INT) AS hits
FROM bills JOIN generate_series(1, 100) points(k)
  ON (2 * k - 1) * month_cost > 200 * (running_cost - cost) AND (2 * k - 1) * month_cost <= 200 * running_cost
GROUP BY ALL
"""


def service_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four usage types that appear in at least 2% of all bills."""
    return bundles.find_service_bundles(read_usages(spark, data_dir))


SERVICE_BUNDLES_SQL = f"""
WITH RECURSIVE holdings AS (SELECT DISTINCT {sql.BILL_KEYS}, type_id FROM {sql.RATED}),
bills AS (SELECT count(*) AS n FROM {sql.totals()}),
held AS (
    SELECT {sql.BILL_KEYS}, [type_id] AS members FROM holdings
    UNION ALL
    SELECT {sql.BILL_KEYS}, list_append(members, type_id) FROM held JOIN holdings USING ({sql.BILL_KEYS})
    WHERE type_id > members[-1] AND len(members) < 4
    QUALIFY 50 * count(*) OVER (PARTITION BY members, type_id) >= (SELECT n FROM bills))
SELECT array_to_string(members, ',') AS bundle, len(members) AS type_count, count(*) AS bill_count,
       count(*) / (SELECT n FROM bills) AS support
FROM held WHERE len(members) > 1 GROUP BY members
"""
