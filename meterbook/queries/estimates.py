"""Sketch- and model-based queries. Most have no exact expected result, so their tests measure the error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from meterbook.analytics import sketches
from meterbook.functions.money import coalesce_zero
from meterbook.models import anomalies, outlook, price_levels
from meterbook.models.missing_prices import PriceModel
from meterbook.models.segments import segment_clients
from meterbook.operators.aggregates import costs_by
from meterbook.operators.scope import filter_before, filter_period
from meterbook.queries import sql_parts as sql
from meterbook.queries.common import BILLING_MONTH
from meterbook.runtime import new_scratch_dir
from meterbook.schemas import CLIENT_SERVICE_KEYS
from meterbook.sources.tables import read_usages

# Models are trained on usage before this month and evaluated on this month.
HOLDOUT_MONTH = BILLING_MONTH.shifted(1)


def approx_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per usage type for each month and trailing quarter from stored sketches."""
    client_sketches = sketches.client_sketches(read_usages(spark, data_dir))
    sketch_dir = new_scratch_dir(spark, "client-sketches")
    client_sketches.write.parquet(sketch_dir)
    return sketches.estimate_rolling_distinct_clients(
        spark.read.schema(client_sketches.schema).parquet(sketch_dir)
    )


def approx_quantity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantity percentiles for each service."""
    return sketches.estimate_quantity_percentiles(read_usages(spark, data_dir))


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: clients that account for at least one percent of a month's usage rows."""
    return sketches.find_heavy_hitter_clients(read_usages(spark, data_dir))


APPROX_HEAVY_CLIENTS_SQL = f"""
SELECT {sql.BILL_KEYS}, CAST(sum(count(*)) OVER (PARTITION BY bill_year, bill_month) AS BIGINT) AS month_usage_count,
       count(*) AS estimated_count
FROM {sql.RATED} GROUP BY {sql.BILL_KEYS} QUALIFY 100 * estimated_count >= month_usage_count
"""


def client_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each client's price multiplier relative to the baseline price."""
    return price_levels.fit_client_price_levels(read_usages(spark, data_dir))


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into six segments by service mix and save the centroids for assigning new clients."""
    assignments, model = segment_clients(read_usages(spark, data_dir))
    model.save(spark, new_scratch_dir(spark, "segments"))
    return assignments


def predict_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for unpriced rows, and for priced holdout rows so the error can be measured."""
    usages = read_usages(spark, data_dir)
    model = PriceModel.fit(filter_before(usages, HOLDOUT_MONTH))
    usages_to_score = usages.filter(
        f"price IS NULL OR price > 0 AND u_date >= TIMESTAMP_NTZ '{HOLDOUT_MONTH.start}'"
    )
    return model.predict(usages_to_score).select(
        "id", *CLIENT_SERVICE_KEYS, "price", "predicted_price"
    )


def forecast_client_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each billed client's forecast and actual cost for the holdout month."""
    usages = read_usages(spark, data_dir)
    forecasts_with_actuals = outlook.forecast_costs(usages, BILLING_MONTH).join(
        _holdout_costs(usages), "client_id", "left"
    )
    return forecasts_with_actuals.select(
        "client_id",
        "last_cost",
        coalesce_zero("cost").alias("actual_cost"),
        "predicted_cost",
    )


def predict_client_lapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each billed client's probability of churn (no usage in the holdout month) and the actual outcome."""
    usages = read_usages(spark, data_dir)
    predictions_with_actuals = outlook.predict_churn_probabilities(
        usages, BILLING_MONTH
    ).join(_holdout_costs(usages), "client_id", "left")
    return predictions_with_actuals.select(
        "client_id", "usage_count", isnull("cost").alias("lapsed"), "lapse_probability"
    )


def usage_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily usage anomaly scores for each client and service."""
    return anomalies.daily_anomaly_scores(read_usages(spark, data_dir))


def _holdout_costs(usages: DataFrame) -> DataFrame:
    return costs_by(filter_period(usages, *HOLDOUT_MONTH), ["client_id"])
