"""Process a queue of billing requests in a single run."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit, struct

from meterbook.functions.periods import collect_periods, with_period
from meterbook.operators.bills import build_mixed_bills
from meterbook.operators.joins import join_aggregates, broadcast_if_small, union_all
from meterbook.operators.requests import get_effective_requests, validate_requests
from meterbook.operators.scope import Scope
from meterbook.runtime import checkpoint
from meterbook.schemas import BILL, BILL_REQUESTS, PERIOD_KEYS
from meterbook.sinks.ledger import SKIPPED_REQUESTS, Ledger, read_bills
from meterbook.sinks.store import Write
from meterbook.sources.tables import conform_to_schema
from meterbook.sources.usage import DEFAULT_SOURCE, UsageSource


def run_requests(
    requests: DataFrame, ledger: Ledger, sources: Mapping[str, UsageSource]
) -> DataFrame:
    """Update ``ledger`` as if the requests ran sequentially, each replacing the bills and log in its scope.

    Only the latest request covering a client-month takes effect, so each source is read once regardless
    of queue length. Request strings are only compared with known source and policy names. Requests with
    an unknown name or no month are recorded in the ledger's ``skipped_requests`` table.

    The result has one row per billed or logged client-month, with the ``request_id`` that wrote it and
    the stored ``cost``, ``item_count`` and ``log_count``.
    """
    validated = checkpoint(
        validate_requests(
            conform_to_schema(requests, BILL_REQUESTS), list(sources), DEFAULT_SOURCE
        )
    )
    effective = checkpoint(get_effective_requests(validated))
    month_requests = effective.filter("client_id IS NULL")
    client_requests = effective.filter("client_id IS NOT NULL")
    scopes = [Scope(collect_periods(month_requests)), Scope.of_bills(client_requests)]
    periods = sorted({period for scope in scopes for period in scope.periods})
    # The month lookup is safe to broadcast: at most one row per calendar month.
    month_lookup = broadcast(
        month_requests.selectExpr(*PERIOD_KEYS, "request AS month_request")
    )
    client_lookup = broadcast_if_small(client_requests)

    def with_request(df: DataFrame) -> DataFrame:
        joined = join_aggregates(
            df.join(month_lookup, PERIOD_KEYS, "left"), client_lookup, BILL, "left"
        )
        return joined.withColumn("request", coalesce("request", "month_request")).drop(
            "month_request"
        )

    groups = union_all(
        source.read_item_groups(Scope(periods)).withColumn("source", lit(name))
        for name, source in sources.items()
    )
    requested_groups = (
        with_request(groups)
        .filter("source = request.source")
        .select("*", "request.policy")
    )
    bills = build_mixed_bills(checkpoint(requested_groups.drop("request", "source")))
    stored_bills = read_bills(ledger.replace(bills, *scopes), periods)
    _record_skipped_requests(validated.filter("reason IS NOT NULL"), ledger)

    bill_stats = (
        stored_bills.stacked()
        .groupBy(*BILL)
        .agg(
            expr("sum(cost) FILTER (WHERE level = 'total') AS cost"),
            expr("count_if(level = 'item') AS item_count"),
            expr("count_if(level = 'log') AS log_count"),
        )
    )
    written_stats = with_request(bill_stats).filter("request IS NOT NULL")
    return written_stats.select(
        *BILL, "request.request_id", "cost", "item_count", "log_count"
    )


def _record_skipped_requests(skipped: DataFrame, ledger: Ledger) -> None:
    records = skipped.select(
        "request_id",
        "requested_at",
        struct(*BILL_REQUESTS.names).alias("request"),
        "reason",
    )
    records, table = with_period(records, "requested_at"), SKIPPED_REQUESTS
    ledger.commit(
        lambda snapshot: [
            Write(table, records.join(snapshot.read(table), "request_id", "left_anti"))
        ]
    )
