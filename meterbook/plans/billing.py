"""Billing jobs that build the three bill levels and the missing-price log from a single usage scan."""

from collections.abc import Callable, Iterable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from meterbook.functions.periods import Period
from meterbook.operators.aggregates import item_groups
from meterbook.operators.bills import Bills, build_bills
from meterbook.operators.joins import union_all
from meterbook.operators.policies import DEFAULT_POLICY, Policy, unpriced
from meterbook.operators.price_log import with_provenance
from meterbook.operators.scope import Scope
from meterbook.sinks.database import publish_bills
from meterbook.sinks.ledger import PRICE_LOG, Ledger, read_bills
from meterbook.sinks.store import ProgressMarker, Store, Write
from meterbook.sources.links import Link, find_link
from meterbook.sources.tables import SourceError
from meterbook.sources.usage import LOCAL, LocalSource, UsageSource, open_source

Mode = Literal["replace", "append"]


def calculate_bills(
    *sources: UsageSource, scope: Scope = Scope(), policy: Policy | str = DEFAULT_POLICY
) -> Bills:
    """Calculate the bills in ``scope`` from the combined usage of ``sources``, without storing them.

    Each source is read once, and all four outputs derive from that read. The number of Spark jobs
    is independent of the number of clients and months.
    """
    policy = Policy(policy)
    return build_bills([source.read_item_groups(scope) for source in sources], policy)


def run_billing(
    spark: SparkSession,
    *,
    year: int | None,
    month: int | None,
    output: str,
    source: UsageSource | str | None = None,
    link: Link | str | None = None,
    clients: int | DataFrame | None = None,
    policy: Policy | str = DEFAULT_POLICY,
    mode: Mode = "replace",
    zone: str | None = None,
    verify: Callable[[Bills], None] | None = None,
) -> Bills:
    """Write one month's bills to the ledger at ``output`` and return all stored bills for that month.

    ``source``, ``link`` and ``zone`` are resolved by :func:`open_source`. ``clients`` is one client id, a
    DataFrame with a ``client_id`` column, or ``None`` for all clients with usage. ``replace`` mode
    overwrites the stored bills for the same month and clients; ``append`` mode keeps them.
    An empty, unset or invalid month produces no bills, nor does a client without usage.
    ``verify`` is called with the written bills before they are published and can raise to abort the commit.
    """
    should_replace = _is_replace_mode(mode)
    source = open_source(spark, source, link, zone)
    scope = Scope.of_month(year, month, clients)
    bills = calculate_bills(source, scope=scope, policy=policy)
    scopes_to_replace = [scope] if should_replace else []
    return read_bills(
        Ledger(spark, output).replace(bills, *scopes_to_replace, verify=verify),
        scope.periods,
    )


def publish_run(
    spark: SparkSession,
    *,
    year: int | None,
    month: int | None,
    target: Link | str,
    source: UsageSource | str | None = None,
    clients: int | DataFrame | None = None,
    policy: Policy | str = DEFAULT_POLICY,
    mode: Mode = "replace",
) -> int:
    """Like :func:`run_billing`, but write to the database link ``target`` and return the run id in that database."""
    should_replace = _is_replace_mode(mode)
    if (link := find_link(spark, target)) is None:
        raise SourceError("name the link to the database that is to hold the bills")
    scope = Scope.of_month(year, month, clients)
    bills = calculate_bills(open_source(spark, source), scope=scope, policy=policy)
    return publish_bills(bills, link, replacing=scope if should_replace else None)


def backfill(
    ledger: Ledger,
    *sources: UsageSource,
    periods: Iterable[Period] | None = None,
    policy: Policy | str = DEFAULT_POLICY,
) -> Bills:
    """Bill multiple months in one pass and one commit, and return all bills in the ledger.

    If ``periods`` is omitted, every month with usage is billed. Stored bills for other months are
    preserved, since their usage may no longer be retained.
    """
    scope = Scope(None if periods is None else list(periods))
    ledger.replace(calculate_bills(*sources, scope=scope, policy=policy), scope)
    return ledger.bills()


def bill_month_by_month(
    ledger: Ledger,
    source: UsageSource,
    periods: Iterable[Period],
    *,
    policy: Policy | str = DEFAULT_POLICY,
    run_name: str = "billing",
) -> list[Period]:
    """Bill and commit each month sequentially, and return the months billed by this call.

    Each month's progress marker is committed atomically with its bills. A rerun with the same
    arguments skips completed months and retries the interrupted one, whose uncommitted rows were
    never visible to readers. Use a new ``run_name`` to rebill all months.
    """
    policy = Policy(policy)
    billed_periods = []
    for period in periods:
        marker = ProgressMarker(
            f"{run_name}:{source.name}:{policy.value}:{period.year}-{period.month}"
        )
        if not ledger.snapshot().has_reached(marker):
            scope = Scope.of_month(*period)
            ledger.replace(
                calculate_bills(source, scope=scope, policy=policy), scope, mark=marker
            )
            billed_periods.append(period)
    return billed_periods


def log_missing_prices(*sources: LocalSource, output: str) -> DataFrame:
    """Overwrite and return the log of all unpriced item groups in ``sources``, without billing.

    The log is a separate table, so the price log of a ledger in the same folder is unaffected.
    """
    table = PRICE_LOG._replace(name="unpriced_items")
    log = union_all(
        with_provenance(item_groups(unpriced(source.usages)), source.name, LOCAL)
        for source in sources
    )
    store = Store(log.sparkSession, output, [table])
    return store.commit(
        lambda snapshot: [Write(table, log, replaces=snapshot.files_of(table))]
    ).read(table)


def _is_replace_mode(mode: Mode) -> bool:
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    return mode == "replace"
