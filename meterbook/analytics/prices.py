"""Price history derived from usage rows, since there is no tariff table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from meterbook.functions.money import group_cost, line_cost, subtract_money
from meterbook.functions.periods import recency, with_period
from meterbook.operators.aggregates import roll_up
from meterbook.operators.joins import join_aggregates, broadcast_if_small
from meterbook.operators.ordered import running_sum, with_window_measures, with_slices
from meterbook.runtime import checkpoint, stage
from meterbook.schemas import BILL, CLIENT_SERVICE_KEYS, ITEM, PERIOD_KEYS, SERVICE_KEYS

# A price that differs from the median by this factor suggests a misplaced decimal point.
OUTLIER_FACTOR = 10


def build_price_intervals(usages: DataFrame) -> DataFrame:
    """Build intervals of constant price per client and service, ordering usage by timestamp and id.

    Usage is shuffled once into slices, and each slice collapses its rows into intervals. Only boundary
    intervals, at most four per slice, are shuffled again to be merged across slices.
    """
    slice_intervals = stage(_build_intervals_per_slice(usages), "spells")
    is_boundary = expr("_is_cut AND (number = 1 OR is_last)")
    window = Window.partitionBy(*CLIENT_SERVICE_KEYS).orderBy("_slice", "number")
    previous = lag(struct("number", "price")).over(window)
    # Numbering continues from the previous slice. An interval spans both slices if the price is unchanged.
    increment = when(
        col("number") == 1,
        previous["number"] - previous["price"].eqNullSafe(col("price")).cast("int"),
    )
    boundaries = checkpoint(
        slice_intervals.filter(is_boundary)
        .withColumn("passed", coalesce(increment, lit(0)))
        .withColumn(
            "valid_until",
            coalesce("valid_until", lead("first_usage_date").over(window)),
        )
        .withColumn("shift", F.sum("passed").over(window))
    )
    interval_number = (col("number") + coalesce("shift", lit(0))).alias("spell_number")
    merged = boundaries.groupBy(*CLIENT_SERVICE_KEYS, interval_number, "price").agg(
        F.min("first_usage_date").alias("first_usage_date"),
        F.max("last_usage_date").alias("last_usage_date"),
        max_by("valid_until", "_slice").alias("valid_until"),
        F.sum("usage_count").alias("usage_count"),
        F.sum("quantity").alias("quantity"),
    )
    slice_keys = ["_slice", *CLIENT_SERVICE_KEYS]
    offsets = broadcast(boundaries.filter("number = 1").select(*slice_keys, "shift"))
    interior = (
        join_aggregates(
            slice_intervals.filter(~is_boundary), offsets, slice_keys, "left"
        )
        .select("*", interval_number)
        .select(merged.columns)
    )
    return interior.unionByName(merged).withColumn(
        "quantity", col("quantity").cast("decimal(28,6)")
    )


def _build_intervals_per_slice(usages: DataFrame) -> DataFrame:
    """Build and number the price intervals within each slice. Windows and aggregation share one shuffle and sort."""
    order_by = ["u_date", "id"]
    slice_keys = ["_slice", *CLIENT_SERVICE_KEYS]
    window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    starts_interval = ~lag(struct("price")).over(window).eqNullSafe(struct("price"))
    is_last = bool_or(col("next_date").isNull())
    return (
        with_slices(usages, CLIENT_SERVICE_KEYS, order_by)
        .withColumns(
            {
                "opens": starts_interval.cast("int"),
                "next_date": lead("u_date").over(window),
            }
        )
        .withColumn("number", F.sum("opens").over(running_window))
        .groupBy(*slice_keys, "_is_cut", "number", "price")
        .agg(
            F.min("u_date").alias("first_usage_date"),
            F.max("u_date").alias("last_usage_date"),
            when(~is_last, F.max("next_date")).alias("valid_until"),
            count("*").alias("usage_count"),
            F.sum("quantity").alias("quantity"),
            is_last.alias("is_last"),
        )
    )


def find_price_outliers(usages: DataFrame) -> DataFrame:
    """Find rows whose price differs from their service's monthly median by a factor of ten or more.

    The exact lower median is computed from counts per distinct price, which avoids sorting the rows.
    """
    group_keys = [*PERIOD_KEYS, *SERVICE_KEYS]
    priced = with_period(usages.filter("price > 0"))
    price_counts = checkpoint(
        priced.groupBy(*group_keys, "price").agg(expr("count(*) AS uses"))
    )
    group_sizes = price_counts.groupBy(*group_keys).agg(expr("sum(uses) AS all_uses"))
    ranked = with_window_measures(
        price_counts, group_keys, ["price"], uses_so_far=running_sum("uses")
    )
    medians = (
        join_aggregates(ranked, group_sizes, group_keys)
        .filter("2 * uses_so_far >= all_uses AND 2 * (uses_so_far - uses) < all_uses")
        .selectExpr(*group_keys, "price AS usual_price")
    )
    excess_cost = subtract_money(line_cost(), line_cost(price="usual_price"))
    return (
        priced.join(broadcast_if_small(checkpoint(medians)), group_keys)
        .filter(
            f"price >= {OUTLIER_FACTOR} * usual_price OR {OUTLIER_FACTOR} * price <= usual_price"
        )
        .select(
            "id",
            "client_id",
            "type_id",
            "price",
            "usual_price",
            excess_cost.alias("excess_cost"),
        )
    )


def reprice_at_latest_prices(usages: DataFrame) -> DataFrame:
    """Compare each bill's actual cost with its cost at the client's latest known price for each service."""
    measures = [expr("count(*) AS usage_count"), F.max(recency()).alias("recency")]
    items = checkpoint(roll_up(with_period(usages), ITEM, "quantity", *measures))
    priced = items.filter("price IS NOT NULL")
    latest_prices = priced.groupBy(*CLIENT_SERVICE_KEYS).agg(
        expr("max_by(price, recency) AS latest_price")
    )
    return roll_up(
        join_aggregates(items, latest_prices, CLIENT_SERVICE_KEYS, "left"),
        BILL,
        F.sum(group_cost()).alias("cost"),
        F.sum(group_cost(price="latest_price")).alias("repriced_cost"),
        expr("sum(if(latest_price IS NULL, usage_count, 0)) AS never_priced_count"),
    )
