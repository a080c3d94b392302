"""Read-only billing views computed from usage without persisting bills."""

from pyspark.sql import DataFrame, SparkSession

from meterbook.operators import aggregates, lookups, views
from meterbook.operators.joins import union_all
from meterbook.queries import sql_parts as sql
from meterbook.queries.common import BILLING_MONTH, most_frequent_key, read_month_usages
from meterbook.sources.tables import read_table, read_usages

# Maps each SQL view to its argument list.
_VIEW_ARGUMENTS = {
    "totals_all_periods": "",
    "totals_optional": ":year, :month",
    "totals_month": ":year, :month",
    "subtotals_optional": ":year, :month, :client",
    "subtotals_client": ":year, :month, :client",
    "items_optional": ":year, :month, :client, :unit",
    "items_client_unit": ":year, :month, :client, :unit",
}


def rated_usages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the billing period and exact cost to each usage row."""
    return aggregates.rate_usage(read_usages(spark, data_dir))


RATED_USAGES_SQL = f"SELECT * FROM {sql.RATED}"


def active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct clients to bill in each month."""
    return views.active_clients(read_usages(spark, data_dir))


ACTIVE_CLIENTS_SQL = f"SELECT DISTINCT {sql.BILL_KEYS} FROM {sql.RATED}"


def totals_all_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's monthly totals over the full usage history."""
    return views.totals_all_periods(read_usages(spark, data_dir))


TOTALS_ALL_PERIODS_SQL = f"SELECT * FROM {sql.totals()}"


def totals_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bill totals for the same calendar month across all years."""
    return views.totals_optional(
        read_usages(spark, data_dir), month=BILLING_MONTH.month
    )


TOTALS_OPTIONAL_SQL = f"SELECT * FROM {sql.totals()} WHERE bill_month = 3"


def totals_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each client's total for the billing month."""
    return views.totals_month(read_usages(spark, data_dir), **BILLING_MONTH._asdict())


TOTALS_MONTH_SQL = (
    f"SELECT * EXCLUDE (bill_year, bill_month) FROM {sql.totals(sql.MONTH_ROWS)}"
)


def total_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bill total matching each lookup request."""
    return lookups.lookup_bill_totals(
        read_table(spark, data_dir, "usage_lookups"), read_usages(spark, data_dir)
    )


TOTAL_CLIENT_SQL = f"""
SELECT lookup_id, first_usage_date, last_usage_date, cost FROM usage_lookups JOIN {sql.totals()} USING ({sql.BILL_KEYS})
"""


def subtotals_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity and cost by bill and unit for the calendar year preceding the billing year."""
    return views.subtotals_optional(
        read_usages(spark, data_dir), year=BILLING_MONTH.year - 1
    )


SUBTOTALS_OPTIONAL_SQL = f"SELECT * FROM {sql.subtotals()} WHERE bill_year = 2020"


def subtotals_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subtotals of the bill matching each lookup request."""
    return lookups.lookup_bill_subtotals(
        read_table(spark, data_dir, "usage_lookups"), read_usages(spark, data_dir)
    )


SUBTOTALS_CLIENT_SQL = f"""
SELECT lookup_id, found.unit_of_measure, quantity, cost
FROM usage_lookups JOIN {sql.subtotals()} found USING ({sql.BILL_KEYS})
"""


def items_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all item groups in the usage history with their raw price and row count."""
    return views.items_optional(read_usages(spark, data_dir))


ITEMS_OPTIONAL_SQL = f"SELECT * FROM {sql.item_groups()}"


def items_client_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item groups of the subtotal matching each lookup request."""
    return lookups.lookup_subtotal_items(
        read_table(spark, data_dir, "usage_lookups"), read_usages(spark, data_dir)
    )


ITEMS_CLIENT_UNIT_SQL = f"""
SELECT lookup_id, found.* EXCLUDE ({sql.SUBTOTAL_KEYS})
FROM usage_lookups JOIN {sql.item_groups()} found USING ({sql.SUBTOTAL_KEYS})
"""


def bill_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the full usage history into one table of totals, subtotals and items."""
    return aggregates.build_rollup_hierarchy(
        aggregates.item_groups(read_usages(spark, data_dir))
    )


BILL_HIERARCHY_SQL = f"""
SELECT 'item' AS level, * FROM {sql.item_groups()}
UNION ALL BY NAME
SELECT 'subtotal' AS level, {sql.SUBTOTAL_KEYS}, {sql.QUANTITY_AGG}, {sql.COST_AGG}, count(*) AS usage_count
FROM {sql.RATED} GROUP BY {sql.SUBTOTAL_KEYS}
UNION ALL BY NAME
SELECT 'total' AS level, {sql.BILL_KEYS}, {sql.DATE_RANGE_AGGS}, {sql.COST_AGG}, count(*) AS usage_count
FROM {sql.RATED} GROUP BY {sql.BILL_KEYS}
"""


def scope_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usage rows matching each lookup request on all subtotal keys."""
    return lookups.lookup_usage_rows(
        read_table(spark, data_dir, "usage_lookups"), read_usages(spark, data_dir)
    )


SCOPE_STRICT_SQL = f"""
SELECT lookup_id, id AS usage_id, type_id, u_date, quantity, price, cost
FROM usage_lookups JOIN {sql.RATED} USING ({sql.SUBTOTAL_KEYS})
"""


def scope_optional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage for each lookup request, treating null parameters as wildcards."""
    return lookups.lookup_usage_summaries(
        read_table(spark, data_dir, "usage_lookups"), read_usages(spark, data_dir)
    )


SCOPE_OPTIONAL_SQL = f"""
SELECT lookup_id, count(id) AS usage_count, count(DISTINCT u.client_id) AS client_count, {sql.DATE_RANGE_AGGS},
       coalesce(sum(cost), 0) AS cost
FROM usage_lookups l LEFT JOIN {sql.RATED} u
  ON coalesce(l.bill_year = u.bill_year, true) AND coalesce(l.bill_month = u.bill_month, true)
 AND coalesce(l.client_id = u.client_id, true) AND coalesce(l.unit_of_measure = u.unit_of_measure, true)
GROUP BY lookup_id
"""


def sql_scoped_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query all seven views through Spark SQL, once with all parameters set and once with only the month."""
    views.register_sql_views(read_usages(spark, data_dir))
    client_id, unit = most_frequent_key(
        read_month_usages(spark, data_dir), "client_id", "unit_of_measure"
    )
    scopes = {
        "full": {**BILLING_MONTH._asdict(), "client": client_id, "unit": unit},
        "month_only": {
            "year": None,
            "month": BILLING_MONTH.month,
            "client": None,
            "unit": None,
        },
    }
    statement = " UNION ALL ".join(
        f"SELECT :scope AS scope_name, '{view}' AS view_name, count(*) AS row_count,"
        f" coalesce(sum(cost), 0) AS cost FROM {view}({arguments})"
        for view, arguments in _VIEW_ARGUMENTS.items()
    )
    return union_all(
        spark.sql(statement, {"scope": name, **parameters})
        for name, parameters in scopes.items()
    )


SQL_SCOPED_VIEWS_SQL = f"""
WITH pair AS {sql.busiest("client_id, unit_of_measure")},
scopes (scope_name, wanted) AS (
    SELECT 'full', [2021, 3, (SELECT client_id FROM pair), (SELECT unit_of_measure FROM pair)]
    UNION ALL SELECT 'month_only', [NULL, 3, NULL, NULL]),
views (view_name, level, parameters, optional) AS (VALUES
    ('totals_all_periods', 'total', 0, true),
    ('totals_optional', 'total', 2, true), ('totals_month', 'total', 2, false),
    ('subtotals_optional', 'subtotal', 3, true), ('subtotals_client', 'subtotal', 3, false),
    ('items_optional', 'item', 4, true), ('items_client_unit', 'item', 4, false)),
calls AS (SELECT * FROM scopes, views)
SELECT scope_name, view_name, count(cost) AS row_count, coalesce(sum(cost), 0) AS cost
FROM calls LEFT JOIN ({BILL_HIERARCHY_SQL}) found
  ON calls.level = found.level
 AND (parameters < 1 OR coalesce(bill_year = wanted[1], optional))
 AND (parameters < 2 OR coalesce(bill_month = wanted[2], optional))
 AND (parameters < 3 OR coalesce(client_id = wanted[3], optional))
 AND (parameters < 4 OR coalesce(unit_of_measure = wanted[4], optional))
GROUP BY scope_name, view_name
"""
