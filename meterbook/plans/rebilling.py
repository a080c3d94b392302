"""Incrementally update stored bills after corrections, rebilling only the affected client-months."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterbook.functions.money import subtract_money, coalesce_zero
from meterbook.operators.bills import build_bills
from meterbook.operators.joins import join_aggregates
from meterbook.operators.policies import Policy
from meterbook.operators.scope import Scope
from meterbook.plans.billing import calculate_bills
from meterbook.runtime import checkpoint
from meterbook.schemas import BILL
from meterbook.sinks.ledger import TOTALS, Ledger
from meterbook.sources.usage import UsageSource


def rebill(
    ledger: Ledger,
    source: UsageSource,
    affected_keys: DataFrame,
    *,
    policy: Policy | str
) -> DataFrame:
    """Rebill the client-months in ``affected_keys`` from the corrected ``source``.

    ``policy`` has no default, because a policy other than the original would change the stored bills
    even without a correction. All other bills keep their rows and ids. The result has one row per
    bill that was added, removed or changed in cost, with the ``adjustment`` to charge or credit.
    """
    scope = Scope.of_bills(affected_keys)
    bills = calculate_bills(source, scope=scope, policy=policy)
    # Checkpoint the totals because they are both written and compared with the old ones.
    bills = bills._replace(totals=checkpoint(bills.totals))
    stored_totals = scope.filter_listed(ledger.read(TOTALS, scope.periods))
    old_costs = checkpoint(
        stored_totals.groupBy(*BILL).agg(expr("max_by(cost, id) AS old_cost"))
    )
    ledger.replace(bills, scope)
    new_costs = bills.totals.selectExpr(*BILL, "cost AS new_cost")
    changed = old_costs.join(new_costs, BILL, "full").filter(
        "NOT old_cost <=> new_cost"
    )
    return changed.withColumn(
        "adjustment",
        subtract_money(coalesce_zero("new_cost"), coalesce_zero("old_cost")),
    )


def retry_rejected(ledger: Ledger, source: UsageSource) -> DataFrame:
    """Retry the logged client-months that have no bill, and return the outcome of each.

    ``status`` is 'billed', 'rejected' if a price is still missing, or 'no_usage'. Only rejected
    client-months remain in the log, so repeated retries never create duplicate bills.
    """
    stored_bills = ledger.bills()
    scope = Scope.of_bills(
        join_aggregates(
            stored_bills.price_log, stored_bills.totals.select(*BILL), BILL, "left_anti"
        )
    )
    groups = source.read_item_groups(scope)
    bills = build_bills([groups], Policy.REJECT)
    ledger.replace(bills, scope, expect_unbilled=True)
    # Use `try_sum`: a rejected bill's cost is not reported, so an overflow there must not fail the retry.
    bill_stats = groups.groupBy(*BILL).agg(
        expr("sum(if(price IS NULL, usage_count, 0)) AS unpriced"),
        expr("try_sum(cost) AS cost"),
    )
    return scope.listed.keys.join(bill_stats, BILL, "left").selectExpr(
        *BILL,
        "CASE WHEN unpriced = 0 THEN 'billed' WHEN unpriced > 0 THEN 'rejected' ELSE 'no_usage' END AS status",
        "coalesce(unpriced, 0) AS unpriced_after",
        "if(unpriced = 0, cost, NULL) AS cost",
    )
