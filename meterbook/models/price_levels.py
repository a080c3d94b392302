"""Estimate each client's price level relative to the market price, controlling for its mix of services."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, lit

from meterbook.functions.periods import with_period
from meterbook.operators.joins import BROADCAST_ROW_LIMIT
from meterbook.runtime import checkpoint
from meterbook.schemas import PERIOD_KEYS, SERVICE_KEYS

MARKET_KEY = [*PERIOD_KEYS, *SERVICE_KEYS]


def fit_client_price_levels(usages: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Fit ``log(price) = market effect + client effect`` by alternating mean updates, starting with the markets.

    ``price_level`` is the client's multiplier on the market price. Usage is aggregated to one row per
    client and market, partitioned by client and cached. As long as the market effects are small enough to
    broadcast, each iteration is a single pass over the cached rows that shuffles only per-market sums.
    """
    stats = (
        with_period(usages.filter("price > 0"))
        .groupBy("client_id", *MARKET_KEY)
        .agg(expr("count(*) AS uses"), expr("sum(ln(double(price))) AS log_sum"))
        .repartition("client_id")
        .sortWithinPartitions("client_id")
        .persist()
    )
    residual = expr("log_sum - uses * effect")
    mean_residual = F.sum(residual) / F.sum("uses")
    window = Window.partitionBy("client_id")
    client_effect = F.sum(residual).over(window) / F.sum("uses").over(window)

    def fit_market_effects(stats_with_client_effect: DataFrame) -> DataFrame:
        return checkpoint(
            stats_with_client_effect.groupBy(*MARKET_KEY).agg(
                mean_residual.alias("effect")
            )
        )

    try:
        markets = fit_market_effects(stats.withColumn("effect", lit(0.0)))
        join_hint = "broadcast" if markets.count() <= BROADCAST_ROW_LIMIT else "merge"
        for _ in range(num_iterations - 1):
            markets = fit_market_effects(
                stats.join(markets.hint(join_hint), MARKET_KEY).withColumn(
                    "effect", client_effect
                )
            )
        by_client = stats.join(markets.hint(join_hint), MARKET_KEY).groupBy("client_id")
        price_levels = by_client.agg(
            F.sum("uses").alias("priced_count"), exp(mean_residual).alias("price_level")
        )
        return checkpoint(price_levels)
    finally:
        stats.unpersist()
