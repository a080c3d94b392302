"""Per-client cost time series.

Usage is first aggregated by client and month or day, so window partitions hold one row per
calendar period regardless of how many usage rows a client has.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, greatest, lag, last_day, lead

from meterbook.functions.money import (
    line_cost,
    subtract_money,
    zero_money,
    coalesce_zero,
    weighted_sum_sort_key,
)
from meterbook.functions.periods import year_and_month
from meterbook.operators.aggregates import monthly_costs

# A bill shock is a bill that exceeds the combined cost of this many preceding months.
SHOCK_MONTHS = 3


def compute_client_cost_trend(usages: DataFrame) -> DataFrame:
    """Return each client's monthly cost with its previous-month, year-ago and year-to-date costs.

    Inactive months between a client's first and last month are filled with zero cost.
    """
    client_window = Window.partitionBy("client_id").orderBy("month")
    filled_months = (
        monthly_costs(usages)
        .withColumn(
            "quiet_until", coalesce(lead("month").over(client_window) - 1, "month")
        )
        .selectExpr(
            "client_id",
            "cost",
            "posexplode(sequence(month, quiet_until)) AS (quiet_for, month)",
        )
        .select(
            "client_id",
            "month",
            *year_and_month("month"),
            expr("if(quiet_for = 0, cost, 0) AS cost"),
        )
    )
    ytd_window = Window.partitionBy("client_id", "bill_year").orderBy("month")
    return filled_months.select(
        "bill_year",
        "bill_month",
        "client_id",
        "cost",
        lag("cost").over(client_window).alias("previous_cost"),
        lag("cost", 12).over(client_window).alias("year_ago_cost"),
        F.sum("cost").over(ytd_window).alias("year_to_date_cost"),
    )


def carry_credit_forward(usages: DataFrame) -> DataFrame:
    """Compute the amount due on each bill after applying credit from earlier negative bills.

    A client's total paid is the running maximum of its cumulative cost, and its credit is the total
    paid minus the cumulative cost. This lets two window functions replace a recursive calculation.
    """
    client_window = Window.partitionBy("client_id").orderBy("month")
    balances = (
        monthly_costs(usages)
        .withColumn("charged", F.sum("cost").over(client_window))
        .withColumn(
            "paid", greatest(F.max("charged").over(client_window), zero_money())
        )
        .withColumn("credit_out", subtract_money("paid", "charged"))
    )
    return balances.select(
        *year_and_month("month"),
        "client_id",
        "cost",
        coalesce_zero(lag("credit_out").over(client_window)).alias("credit_in"),
        subtract_money("paid", coalesce_zero(lag("paid").over(client_window))).alias(
            "amount_due"
        ),
        "credit_out",
    )


def compute_daily_accrual(usages: DataFrame) -> DataFrame:
    """Compute each client's month-to-date cost for every day from its first usage in a month to month end.

    ``on_hold`` is true from the day of the month's first missing price onward.
    """
    daily_costs = usages.groupBy("client_id", expr("CAST(u_date AS DATE) AS day")).agg(
        F.sum(line_cost()).alias("cost"), expr("any(price IS NULL) AS unpriced")
    )
    mtd_window = Window.partitionBy("client_id", "month_end").orderBy("day")
    accrued = daily_costs.withColumn("month_end", last_day("day")).withColumns(
        {
            "accrued_cost": F.sum("cost").over(mtd_window),
            "on_hold": F.max("unpriced").over(mtd_window),
            "quiet_until": coalesce(lead("day").over(mtd_window) - 1, "month_end"),
        }
    )
    return accrued.selectExpr(
        "*", "explode(sequence(0, datediff(quiet_until, day))) AS quiet_for"
    ).selectExpr(
        "client_id",
        "date_add(day, quiet_for) AS usage_day",
        "if(quiet_for = 0, cost, 0) AS day_cost",
        "accrued_cost",
        "on_hold",
    )


def detect_bill_shocks(usages: DataFrame) -> DataFrame:
    """Find bills that exceed the client's previous three months combined, and the type that increased most."""

    def trailing_window(*keys: str):
        return (
            Window.partitionBy(*keys).orderBy("month").rangeBetween(-SHOCK_MONTHS, -1)
        )

    # Repartition by client so both windows and the aggregation between them share one shuffle.
    type_costs = monthly_costs(usages, "type_id").repartition("client_id")
    prior_type_cost = coalesce_zero(
        F.sum("cost").over(trailing_window("client_id", "type_id"))
    )
    bills = (
        type_costs.withColumn(
            "fall", weighted_sum_sort_key((1, prior_type_cost), (-SHOCK_MONTHS, "cost"))
        )
        .groupBy("client_id", "month")
        .agg(
            expr("sum(cost) AS cost"), expr("min(struct(fall, type_id, cost)) AS riser")
        )
        .withColumns(
            {
                "prior_cost": F.sum("cost").over(trailing_window("client_id")),
                "prior_bills": count("cost").over(trailing_window("client_id")),
            }
        )
    )
    return bills.filter(
        f"prior_bills = {SHOCK_MONTHS} AND prior_cost > 0 AND cost > prior_cost"
    ).select(
        *year_and_month("month"),
        "client_id",
        "cost",
        "prior_cost",
        expr("riser.type_id AS driver_type_id"),
        expr("riser.cost AS driver_cost"),
    )
