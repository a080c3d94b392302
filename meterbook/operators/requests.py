"""Validate queued billing requests and select the latest one for each scope."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, translate, trim, when

from meterbook.operators.policies import DEFAULT_POLICY, Policy
from meterbook.schemas import BILL, PERIOD_KEYS

NO_MONTH = "no month"


def validate_requests(
    requests: DataFrame, source_names: Sequence[str], default_source: str
) -> DataFrame:
    """Add normalized ``source`` and ``policy`` columns, and a ``reason`` for each request that cannot be run."""
    normalized = requests.withColumns(
        {
            "source": _normalize_option("source_name", default_source),
            "policy": _normalize_option("price_policy", DEFAULT_POLICY.value),
        }
    )
    return normalized.withColumn(
        "reason",
        when(~col("source").isin(*source_names), "unknown source")
        .when(
            ~col("policy").isin([policy.value for policy in Policy]), "unknown policy"
        )
        .when(expr("bill_year IS NULL OR bill_month IS NULL"), NO_MONTH),
    )


def get_effective_requests(validated: DataFrame) -> DataFrame:
    """Return the latest whole-month ``request`` (null client) and each client's latest one it does not supersede."""
    runnable = validated.filter(
        "reason IS NULL AND bill_year BETWEEN 1 AND 9999 AND bill_month BETWEEN 1 AND 12"
    )
    latest = runnable.groupBy(*BILL).agg(
        expr("max(struct(requested_at, request_id, source, policy)) AS request")
    )
    # Safe to broadcast: at most one row per calendar month.
    month_requests = broadcast(
        latest.filter("client_id IS NULL").selectExpr(
            *PERIOD_KEYS, "request AS month_request"
        )
    )
    return (
        latest.join(month_requests, PERIOD_KEYS, "left")
        .filter("(request < month_request) IS NOT TRUE")
        .drop("month_request")
    )


def _normalize_option(column: str, default: str) -> Column:
    # Lowercase ASCII only: `lower` could make a value with non-ASCII letters match a known name.
    normalized = translate(trim(column), ascii_uppercase, ascii_lowercase)
    return when(normalized != "", normalized).otherwise(default)
