"""The month-end close: load, bill and verify in one call."""

from pyspark.sql import DataFrame, SparkSession

from meterbook.operators.bills import Bills
from meterbook.operators.integrity import find_constraint_violations
from meterbook.plans.billing import run_billing
from meterbook.plans.loading import load_delivery
from meterbook.sinks.usage_store import UsageStore
from meterbook.sources.usage import LocalSource

# Subfolders of the month-end close output folder.
USAGE_FOLDER = "usages"
LEDGER_FOLDER = "ledger"


class VerificationError(RuntimeError):
    """Raised when stored bills violate a ledger integrity constraint."""


def verify_bills(bills: Bills) -> None:
    """Raise :class:`VerificationError` on missing values, duplicate ids or orphaned rows."""
    if violations := find_constraint_violations(bills).collect():
        raise VerificationError(
            "; ".join(
                f"'{rule}' (violations: {count})" for rule, count in sorted(violations)
            )
        )


def close_month(
    spark: SparkSession,
    *,
    delivery: DataFrame | str,
    year: int,
    month: int,
    output: str,
    history: DataFrame | None = None,
) -> Bills:
    """Load ``delivery``, bill the month under the default policy, and return the verified bills.

    The usage table and ledger persist under ``output`` between runs; ``history`` seeds the usage
    table if it does not exist yet. Bills that fail verification are never published, and every
    step is idempotent, so a failed close can safely be rerun.
    """
    store = UsageStore(spark, f"{output}/{USAGE_FOLDER}")
    if history is not None and store.snapshot().version == 0:
        store.append(history)
    load_delivery(store, delivery)
    source = LocalSource(USAGE_FOLDER, store.usages())
    ledger_path = f"{output}/{LEDGER_FOLDER}"
    return run_billing(
        spark,
        year=year,
        month=month,
        source=source,
        output=ledger_path,
        verify=verify_bills,
    )
