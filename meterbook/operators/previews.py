"""Dry-run previews of the bills, log records and costs that billing runs would produce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from meterbook.functions.money import coalesce_zero
from meterbook.operators.aggregates import roll_up
from meterbook.operators.joins import join_aggregates, union_all
from meterbook.operators.policies import BEFORE_STOP, with_stop_key
from meterbook.operators.requests import NO_MONTH, validate_requests
from meterbook.schemas import BILL, PERIOD_KEYS


def compare_policies(groups: DataFrame) -> DataFrame:
    """Return the costs and the bill, item and log record counts for each month and policy."""
    bill_stats = roll_up(
        with_stop_key(groups),
        BILL,
        "cost",
        expr("count(*) AS items"),
        expr("count_if(price IS NULL) AS unpriced"),
        expr(f"count_if({BEFORE_STOP}) AS early_items"),
        expr(f"sum(cost) FILTER (WHERE {BEFORE_STOP}) AS early_cost"),
    )
    monthly_stats = roll_up(
        bill_stats,
        PERIOD_KEYS,
        *_policy_aggregates(),
        expr("sum(items) AS items"),
        expr("sum(if(unpriced = 0, items, 0)) AS clean_items"),
        expr("sum(early_items) AS early_items"),
        coalesce_zero(F.sum("early_cost")).alias("early_cost"),
    )
    return monthly_stats.selectExpr(
        *PERIOD_KEYS,
        """stack(3,
            'zero_fill', bills,           items,       unpriced, cost,       cost,
            'reject',    bills - stopped, clean_items, stopped,  clean_cost, clean_cost,
            'partial',   bills,           early_items, stopped,  cost,       early_cost
        ) AS (price_policy, bill_count, item_count, log_count, total_cost, item_cost)""",
    )


def request_outcomes(
    requests: DataFrame, groups_by_source: Mapping[str, DataFrame], default_source: str
) -> DataFrame:
    """Preview each queued billing request independently against the item groups of the known sources.

    A request with an unknown source or policy gets status 'refused' and null metrics. Request strings
    are only compared with known names, never used as identifiers or executed as code.
    """
    bill_stats = union_all(
        roll_up(
            groups, BILL, "cost", expr("count_if(price IS NULL) AS unpriced")
        ).withColumn("source", lit(name))
        for name, groups in groups_by_source.items()
    )
    key_columns = ["source", *BILL]
    scope_stats = bill_stats.groupingSets(
        [key_columns, ["source", *PERIOD_KEYS]], *key_columns
    ).agg(*_policy_aggregates())
    validated = validate_requests(requests, list(groups_by_source), default_source)
    is_accepted = expr(f"reason IS NULL OR reason = '{NO_MONTH}'")
    metrics = {
        "bill_count": expr(
            "coalesce(if(policy = 'reject', bills - stopped, bills), 0)"
        ),
        "log_count": expr("coalesce(if(policy = 'zero_fill', unpriced, stopped), 0)"),
        "cost": coalesce_zero(expr("if(policy = 'reject', clean_cost, cost)")),
    }
    return join_aggregates(validated, scope_stats, key_columns, "left").select(
        "request_id",
        when(is_accepted, "ok").otherwise("refused").alias("status"),
        *[when(is_accepted, metric).alias(name) for name, metric in metrics.items()],
    )


def _policy_aggregates() -> list[Column]:
    """Return aggregate expressions over per-bill rows with a ``cost`` and an ``unpriced`` item count."""
    return [
        expr("count(*) AS bills"),
        expr("count_if(unpriced > 0) AS stopped"),
        expr("sum(unpriced) AS unpriced"),
        expr("sum(cost) AS cost"),
        coalesce_zero(expr("sum(cost) FILTER (WHERE unpriced = 0)")).alias(
            "clean_cost"
        ),
    ]
