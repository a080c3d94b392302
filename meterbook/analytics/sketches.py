"""Approximate metrics from mergeable sketches that each task builds locally."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    map_from_arrays,
    percentile,
    percentile_approx,
    sequence,
    spark_partition_id,
)

from meterbook.functions.arrays import array_literal
from meterbook.functions.periods import (
    Period,
    month_number,
    with_period,
    year_and_month,
)
from meterbook.schemas import BILL, PERIOD_KEYS, SERVICE_KEYS

# 2**14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14
# Percentile rank error is at most 0.1% from the sketch plus 0.1% from the quantile grid.
PERCENTILE_ACCURACY = 1_000
PERCENTILE_STEPS = 500
# Maximum number of tasks that merge one service's sketches in parallel.
MERGE_BUCKETS = 64


def client_sketches(usages: DataFrame) -> DataFrame:
    """Return the row count and a storable HyperLogLog sketch of client ids (``clients``) per month and type."""
    return (
        with_period(usages)
        .groupBy(*PERIOD_KEYS, "type_id")
        .agg(
            expr("count(*) AS usage_count"),
            hll_sketch_agg("client_id", SKETCH_PRECISION).alias("clients"),
        )
    )


def estimate_distinct_clients(
    sketches: DataFrame, start: Period, end: Period
) -> DataFrame:
    """Estimate distinct clients per type over an inclusive range of months. A null type marks the overall total."""
    in_range = sketches.filter(month_number().between(start.number, end.number))
    return in_range.rollup("type_id").agg(
        expr("hll_sketch_estimate(hll_union_agg(clients)) AS client_count")
    )


def estimate_rolling_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients for each month and for the rolling three-month window ending in it.

    A null type marks the total across all types.
    """
    exploded = sketches.select("*", explode(sequence(lit(0), lit(2))).alias("age"))
    return (
        exploded.withColumn("month", month_number() + col("age"))
        .groupingSets([["month", "type_id"], ["month"]], "month", "type_id")
        .agg(
            expr("sum(usage_count) FILTER (WHERE age = 0) AS usage_count"),
            expr(
                "hll_sketch_estimate(hll_union_agg(clients) FILTER (WHERE age = 0)) AS month_clients"
            ),
            expr("hll_sketch_estimate(hll_union_agg(clients)) AS quarter_clients"),
        )
        .filter("usage_count IS NOT NULL")
        .select(
            *year_and_month("month"),
            "type_id",
            "usage_count",
            "month_clients",
            "quarter_clients",
        )
    )


def estimate_quantity_percentiles(
    usages: DataFrame, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each service's positive quantities, for use as thresholds on later loads.

    Every scan task builds a sketch per service, too many for one task to merge. They are therefore merged
    in buckets, and each bucket is reduced to evenly spaced quantiles weighted by its row count.
    """
    quantile_grid = array_literal(
        [(step + 0.5) / PERCENTILE_STEPS for step in range(PERCENTILE_STEPS)],
        "array<double>",
    )
    quantiles = percentile_approx(
        col("quantity").cast("double"), quantile_grid, PERCENTILE_ACCURACY
    )
    estimates = percentile(
        "quantile", [percent / 100 for percent in percents], col("weight")
    )
    return (
        usages.filter("quantity > 0")
        .withColumn("share", spark_partition_id() % MERGE_BUCKETS)
        .groupBy(*SERVICE_KEYS, "share")
        .agg(expr("count(*) AS weight"), explode(quantiles).alias("quantile"))
        .groupBy(*SERVICE_KEYS)
        .agg(
            expr(f"sum(weight) div {PERCENTILE_STEPS} AS usage_count"),
            map_from_arrays(lit(list(percents)), estimates).alias("estimates"),
        )
        .selectExpr("*", "explode(estimates) AS (pct, quantity)")
        .select(*SERVICE_KEYS, "pct", "usage_count", "quantity")
    )


def find_heavy_hitter_clients(usages: DataFrame, min_percent: int = 1) -> DataFrame:
    """Find clients that account for at least ``min_percent`` percent of a month's rows.

    Counts are partially aggregated per client before the shuffle, which is exact and as cheap as a sketch here.
    """
    counts = with_period(usages).groupBy(*BILL).agg(expr("count(*) AS estimated_count"))
    monthly_totals = counts.groupBy(*PERIOD_KEYS).agg(
        expr("sum(estimated_count) AS month_usage_count")
    )
    # One row per month, so the totals are small enough to broadcast.
    with_totals = counts.join(broadcast(monthly_totals), PERIOD_KEYS)
    heavy_hitters = with_totals.filter(
        col("estimated_count") * 100 >= col("month_usage_count") * min_percent
    )
    return heavy_hitters.select(*BILL, "month_usage_count", "estimated_count")
