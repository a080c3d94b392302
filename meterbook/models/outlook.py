"""Predict next-month cost and churn for the clients active in a given month. No data after that month is read."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lead,
    lit,
    percentile,
    row_number,
)

from meterbook.functions.periods import Period, month_number, with_period
from meterbook.operators.aggregates import monthly_costs
from meterbook.operators.scope import filter_before
from meterbook.runtime import checkpoint


def forecast_costs(
    usages: DataFrame, period: Period, recent_bills: int | None = None
) -> DataFrame:
    """Return ``last_cost`` and next month's ``predicted_cost`` for each client active in ``period``.

    Individual bills are noisy, so the baseline is the median of all the client's bills, or of its latest
    ``recent_bills``. It is scaled by the historical median ratio of next-month cost to baseline, which
    accounts for churn.
    """
    window = Window.partitionBy("client_id").orderBy("month")
    window_start = (
        Window.unboundedPreceding if recent_bills is None else 1 - recent_bills
    )
    median_cost = percentile(col("cost").cast("double"), 0.5).over(
        window.rowsBetween(window_start, 0)
    )
    next_cost = coalesce(
        F.sum("cost").over(window.rangeBetween(1, 1)).cast("double"), lit(0.0)
    )
    costs = monthly_costs(filter_before(usages, period.shifted(1)))
    bills = checkpoint(
        costs.withColumns({"level": median_cost, "next_cost": next_cost})
    )
    # Clamping to [0, 2] and rounding to two decimals keeps cardinality low, so the exact median needs little memory.
    ratio = "round(least(greatest(next_cost / level, 0), 2), 2)"
    scale = (
        bills.filter(f"month < {period.number} AND level > 0")
        .selectExpr(f"coalesce(median({ratio}), 1)")
        .scalar()
    )
    return bills.filter(f"month = {period.number}").select(
        "client_id",
        col("cost").alias("last_cost"),
        (col("level") * scale).alias("predicted_cost"),
    )


def predict_churn_probabilities(usages: DataFrame, period: Period) -> DataFrame:
    """Return ``usage_count`` and the probability of no usage next month for each client active in ``period``.

    Trains a logistic regression on all earlier client-months. Features are binned and identical rows are
    aggregated into sample weights, so the training set stays small regardless of the number of clients.
    """
    client_months = checkpoint(
        _build_churn_features(filter_before(usages, period.shifted(1)))
    )
    train_df = (
        client_months.filter(f"month < {period.number}")
        .groupBy("signs", "label")
        .agg(expr("count(*) AS weight"))
    )
    train_df = checkpoint(train_df.sortWithinPartitions("signs", "label"))
    current_df = client_months.filter(f"month = {period.number}")

    num_samples, num_churned = train_df.selectExpr(
        "coalesce(sum(weight), 0)", "coalesce(sum(weight * label), 0)"
    ).first()
    if 0 < num_churned < num_samples:
        features = {"features": array_to_vector("signs")}
        model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
            train_df.withColumns(features)
        )
        current_df = model.transform(current_df.withColumns(features))
        probability = vector_to_array(col("probability"))[1]
    else:
        probability = lit((num_churned + 1) / (num_samples + 2))
    # Round for reproducibility: further digits depend on the order in which the training tasks finish.
    return current_df.select(
        "client_id", "usage_count", F.round(probability, 6).alias("lapse_probability")
    )


def _build_churn_features(usages: DataFrame) -> DataFrame:
    """Build features (``signs``) for each active client-month, with ``label`` 1 if the next month has no usage."""
    window = Window.partitionBy("client_id").orderBy("month")
    client_months = (
        with_period(usages)
        .groupBy("client_id", month_number().alias("month"))
        .agg(
            expr("count(*) AS usage_count"),
            expr("datediff(last_day(max(u_date)), max(u_date)) AS idle_days"),
        )
        .withColumns(
            {
                "usual_count": avg("usage_count").over(window),
                "presence": row_number().over(window)
                / (col("month") - F.min("month").over(window) + 1),
                "next_month": lead("month").over(window),
            }
        )
    )
    feature_exprs = [
        "round(2 * log2(usage_count))",
        "round(2 * log2(usual_count))",
        "round(1 / usual_count, 1)",
        "round(presence, 1)",
        "idle_days div 3",
    ]
    return client_months.selectExpr(
        "client_id",
        "month",
        "usage_count",
        f"array({', '.join(feature_exprs)}) AS signs",
        "int(NOT next_month <=> month + 1) AS label",
    )
