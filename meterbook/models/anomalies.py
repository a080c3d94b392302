"""Detect days on which a client's usage of a service deviates from its own baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, median

from meterbook.schemas import CLIENT_SERVICE_KEYS

# Converts the median absolute deviation (MAD) of a normal distribution to its standard deviation.
MAD_TO_SIGMA = 1.4826
# Prior for short histories: daily usage is assumed to vary by about a factor of e. The prior
# has the same weight as PRIOR_DAYS observed days.
PRIOR_SPREAD = 1.0
PRIOR_DAYS = 5
ANOMALY_THRESHOLD = 3.5


def daily_anomaly_scores(usages: DataFrame) -> DataFrame:
    """Score each day on which a client was charged a positive quantity of a service.

    ``score`` is a robust z-score of the log daily quantity against the client's history for that service:
    strongly positive for a spike, strongly negative for near-zero usage. Using the median and MAD
    keeps outliers from skewing the baseline and masking themselves. Window partitions hold one row per day.
    """
    daily_usage = (
        usages.filter("quantity > 0")
        .groupBy(*CLIENT_SERVICE_KEYS, expr("CAST(u_date AS DATE) AS usage_day"))
        .agg(expr("count(*) AS usage_count"), expr("sum(quantity) AS quantity"))
    )
    window = Window.partitionBy(*CLIENT_SERVICE_KEYS)
    with_baseline = (
        daily_usage.withColumn("size", expr("ln(double(quantity))"))
        .withColumns(
            {
                "usual_size": median("size").over(window),
                "history_days": count("size").over(window),
            }
        )
        .withColumn(
            "spread", MAD_TO_SIGMA * median(expr("abs(size - usual_size)")).over(window)
        )
    )
    variance = f"(history_days * spread * spread + {PRIOR_DAYS * PRIOR_SPREAD**2}) / (history_days + {PRIOR_DAYS})"
    scores = with_baseline.selectExpr(
        *daily_usage.columns,
        "exp(usual_size) AS usual_quantity",
        "history_days",
        f"(size - usual_size) / sqrt({variance}) AS score",
    )
    return scores.withColumn("is_anomaly", F.abs("score") >= ANOMALY_THRESHOLD)
