"""Impute missing prices from priced usage records."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from meterbook.functions.periods import month_number
from meterbook.operators.joins import join_aggregates, broadcast_if_small
from meterbook.runtime import checkpoint
from meterbook.schemas import CLIENT_SERVICE_KEYS, SERVICE_KEYS

_SLOT_KEY = [*SERVICE_KEYS, "month", "night"]


class PriceModel(NamedTuple):
    """Models a price as the service's market price at the time of use, multiplied by a client-specific factor.

    All components are modes or medians, so they are robust to promotions and misplaced decimal points.
    """

    going_prices: DataFrame
    service_factors: DataFrame
    client_factors: DataFrame
    night_ends: int

    @classmethod
    def fit(cls, usages: DataFrame, night_ends: int = 8) -> "PriceModel":
        """Fit the model on rows with a positive price. Clients are weighted equally in each market price.

        Prices before the hour ``night_ends`` are fitted separately, for tariffs with a night rate; 0 disables this.
        """
        client_prices = checkpoint(
            _most_frequent_price(
                _with_slot(usages.filter("price > 0"), night_ends),
                ["client_id", *_SLOT_KEY],
            )
        )
        market_prices = checkpoint(
            _most_frequent_price(client_prices, _SLOT_KEY).selectExpr(
                *_SLOT_KEY, "double(price) AS going_price"
            )
        )
        service_factors = checkpoint(
            client_prices.join(broadcast_if_small(market_prices), _SLOT_KEY)
            .groupBy(*CLIENT_SERVICE_KEYS)
            .agg(expr("median(double(price) / going_price) AS service_factor"))
        )
        client_factors = service_factors.groupBy("client_id").agg(
            expr("median(service_factor) AS client_factor")
        )
        return cls(
            market_prices, service_factors, checkpoint(client_factors), night_ends
        )

    def predict(self, usages: DataFrame) -> DataFrame:
        """Add ``predicted_price``, which is null only if there was no training data.

        The market price comes from the nearest month with the same time of day. Unseen services fall back
        to the median for their unit of measure, then to the global median. Unseen clients get the market price.
        """
        market_prices = self.going_prices
        slot_prices = market_prices.groupBy(*SERVICE_KEYS).agg(
            expr("collect_list(struct(month, night, going_price)) AS slots")
        )
        unit_medians = market_prices.groupBy("unit_of_measure").agg(
            expr("median(going_price) AS unit_price")
        )
        global_median = market_prices.selectExpr("median(going_price)").scalar()
        nearest_slot = expr(
            "array_min(transform(slots, s -> struct(s.night != night, abs(s.month - month), s.month, s.going_price)))"
        )
        df = _with_slot(usages, self.night_ends)
        price_lookup = (
            df.select(*_SLOT_KEY)
            .distinct()
            .join(slot_prices, SERVICE_KEYS, "left")
            .join(unit_medians, "unit_of_measure", "left")
            .select(
                *_SLOT_KEY,
                coalesce(
                    nearest_slot["going_price"], "unit_price", global_median
                ).alias("going_price"),
            )
        )
        df = join_aggregates(
            df, broadcast_if_small(checkpoint(price_lookup)), _SLOT_KEY
        )
        df = join_aggregates(
            df, broadcast_if_small(self.service_factors), CLIENT_SERVICE_KEYS, "left"
        )
        df = join_aggregates(
            df, broadcast_if_small(self.client_factors), ["client_id"], "left"
        )
        price_expr = "going_price * coalesce(service_factor, client_factor, 1)"
        return df.selectExpr(*usages.columns, f"{price_expr} AS predicted_price")


def _with_slot(usages: DataFrame, night_ends: int) -> DataFrame:
    month = month_number("year(u_date)", "month(u_date)")
    return usages.withColumns(
        {"month": month, "night": expr(f"hour(u_date) < {night_ends:d}")}
    )


def _most_frequent_price(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most frequent ``price`` for each group of ``keys``, breaking ties by the highest price."""
    counts = df.groupBy(*keys, "price").agg(expr("count(*) AS uses"))
    return counts.groupBy(*keys).agg(expr("max(struct(uses, price)).price AS price"))
