"""Revenue breakdowns and period-over-period analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lead, row_number, struct

from meterbook.functions.money import coalesce_zero
from meterbook.functions.periods import month_number, year_and_month
from meterbook.operators.aggregates import (
    costs_by,
    monthly_costs,
    rate_usage,
    roll_up,
    expand_grouping_sets,
)
from meterbook.operators.joins import join_aggregates
from meterbook.operators.ordered import (
    running_count,
    running_money,
    with_window_measures,
)
from meterbook.runtime import checkpoint
from meterbook.schemas import BILL, PERIOD_KEYS, SERVICE_KEYS


def build_revenue_cube(usages: DataFrame) -> DataFrame:
    """Aggregate usage, exact distinct clients and cost by month or year, unit and type, with all subtotals.

    Sums roll up from the finest grain. For the distinct counts, only client keys are expanded into the twelve
    grouping sets, within each client's partition. Subtotals across units have a null quantity.
    """
    dimensions = [*PERIOD_KEYS, "unit_of_measure", "type_id"]
    grouping_sets = [
        [*period_keys, *unit_keys, *type_keys]
        for period_keys in (PERIOD_KEYS, ["bill_year"], [])
        for unit_keys in (["unit_of_measure"], [])
        for type_keys in (["type_id"], [])
    ]
    counts = [
        expr("count(*) AS usage_count"),
        expr("count_if(price IS NULL) AS unpriced_count"),
    ]
    sums = [
        "usage_count",
        expr("sum(unpriced_count) AS unpriced_count"),
        "quantity",
        "cost",
    ]
    per_client = checkpoint(
        roll_up(
            rate_usage(usages), [*dimensions, "client_id"], *counts, "quantity", "cost"
        )
    )
    totals = roll_up(
        expand_grouping_sets(roll_up(per_client, dimensions, *sums), grouping_sets),
        dimensions,
        *sums,
    )
    distinct_clients = expand_grouping_sets(
        per_client.select(*dimensions, "client_id").repartition("client_id"),
        grouping_sets,
    ).distinct()
    client_counts = distinct_clients.groupBy(*dimensions).agg(
        expr("count(*) AS client_count")
    )
    return join_aggregates(totals, client_counts, dimensions).selectExpr(
        *dimensions,
        "usage_count",
        "unpriced_count",
        "client_count",
        "if(unit_of_measure IS NULL, NULL, quantity) AS quantity",
        "cost",
    )


def get_top_clients(usages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` clients by cost for each type and month, with the type's total cost that month.

    Each task keeps only its local top clients before the shuffle, so popular types do not cause skew.
    """
    group_keys = [*PERIOD_KEYS, "type_id"]
    costs = costs_by(usages, [*BILL, "type_id"])
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("cost"), "client_id")
    top_clients = costs.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    totals = costs.groupBy(*group_keys).agg(expr("sum(cost) AS service_cost"))
    return top_clients.join(totals, group_keys).select(
        *group_keys, "place", "client_id", "cost", "service_cost"
    )


def compute_revenue_concentration(usages: DataFrame) -> DataFrame:
    """Rank paying clients by descending cost and compute their cumulative share of revenue."""
    paying_clients = checkpoint(costs_by(usages, ["client_id"]).filter("cost > 0"))
    ranked = with_window_measures(
        paying_clients.withColumn("descending", -col("cost")),
        [],
        ["descending", "client_id"],
        place=running_count(),
        running_cost=running_money("cost"),
    )
    total_revenue = paying_clients.selectExpr("CAST(sum(cost) AS DOUBLE)").scalar()
    share = col("running_cost").cast("double") / total_revenue
    return ranked.select(
        "client_id", "place", "cost", "running_cost", share.alias("running_share")
    )


def build_revenue_bridge(usages: DataFrame) -> DataFrame:
    """Break down each month's revenue change by new, returning, grown, shrunk, flat and lost clients.

    Each active month emits one row, plus a 'lost' row for the next month if the client is inactive
    then. Further inactive months emit no rows.
    """
    client_window = Window.partitionBy("client_id").orderBy("month")
    monthly = checkpoint(monthly_costs(usages))
    active_months = monthly.withColumns(
        {
            "months_back": col("month") - lag("month").over(client_window),
            "months_ahead": lead("month").over(client_window) - col("month"),
            "earlier_cost": lag("cost").over(client_window),
        }
    )
    movement_sql = """CASE WHEN months_back IS NULL THEN 'new' WHEN months_back > 1 THEN 'returning'
                       WHEN cost > earlier_cost THEN 'grown' WHEN cost < earlier_cost THEN 'shrunk' ELSE 'flat' END"""
    movements = active_months.selectExpr(f"""stack(2,
            month,     {movement_sql},                             if(months_back = 1, earlier_cost, NULL), cost,
            month + 1, if(months_ahead <=> 1, NULL, 'lost'),   cost,                                    NULL
        ) AS (month, movement, previous_cost, cost)""")
    return (
        movements.filter(
            col("movement").isNotNull() & (col("month") <= _last_month(monthly))
        )
        .groupBy(*year_and_month("month"), "movement")
        .agg(
            expr("count(*) AS client_count"),
            coalesce_zero(F.sum("previous_cost")).alias("previous_cost"),
            coalesce_zero(F.sum("cost")).alias("cost"),
        )
    )


def compute_cohort_revenue(usages: DataFrame) -> DataFrame:
    """Compute monthly active clients and revenue per cohort, defined by a client's first month of usage."""
    monthly = checkpoint(monthly_costs(usages))
    cohort_metrics = (
        monthly.withColumn(
            "cohort", F.min("month").over(Window.partitionBy("client_id"))
        )
        .groupBy("cohort", "month")
        .agg(expr("struct(count(*) AS client_count, sum(cost) AS cost) AS figures"))
    )
    cohorts = cohort_metrics.groupBy("cohort").agg(
        expr("map_from_entries(collect_list(struct(month, figures))) AS by_month")
    )
    month_spine = cohorts.withColumn("last_month", _last_month(monthly)).selectExpr(
        "*", "posexplode(sequence(cohort, last_month)) AS (months_since, month)"
    )
    return month_spine.select(
        *year_and_month("cohort", "cohort"),
        "months_since",
        expr("by_month[cohort].client_count AS cohort_size"),
        expr("coalesce(by_month[month].client_count, 0) AS client_count"),
        coalesce_zero(expr("by_month[month].cost")).alias("cost"),
    )


def compute_price_volume_effects(usages: DataFrame) -> DataFrame:
    """Compare each service's priced usage with the previous month for price-volume analysis.

    The volume effect is ``cost_at_previous_price - previous_cost`` and the price effect is
    ``cost - cost_at_previous_price``.
    """
    monthly = roll_up(
        rate_usage(usages.filter("price IS NOT NULL")),
        [*PERIOD_KEYS, *SERVICE_KEYS],
        "quantity",
        "cost",
    )
    service_window = Window.partitionBy(*SERVICE_KEYS).orderBy("month")
    with_previous = monthly.withColumn("month", month_number()).withColumn(
        "earlier", lag(struct("month", "quantity", "cost")).over(service_window)
    )
    return with_previous.filter("earlier.month = month - 1").selectExpr(
        *monthly.columns,
        "earlier.quantity AS previous_quantity",
        "earlier.cost AS previous_cost",
        "try_divide(double(quantity) * double(earlier.cost), double(earlier.quantity)) AS cost_at_previous_price",
    )


def _last_month(monthly: DataFrame) -> Column:
    return monthly.selectExpr("max(month)").scalar()
