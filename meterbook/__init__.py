"""Monthly usage billing on Spark: aggregates metered usage into bills at three levels of detail."""

from meterbook.functions.periods import Period
from meterbook.operators.bills import Bills
from meterbook.operators.policies import Policy
from meterbook.operators.scope import Scope
from meterbook.plans.billing import (
    backfill,
    bill_month_by_month,
    calculate_bills,
    publish_run,
    run_billing,
)
from meterbook.plans.closing import close_month, verify_bills
from meterbook.plans.notices import write_notices
from meterbook.plans.rebilling import rebill, retry_rejected
from meterbook.plans.requests import run_requests
from meterbook.session import build_session
from meterbook.sinks.documents import write_documents
from meterbook.sinks.ledger import Ledger
from meterbook.sinks.usage_store import UsageStore
from meterbook.sources.links import Link
from meterbook.sources.usage import LocalSource, open_source

__all__ = [
    "Bills",
    "Ledger",
    "Link",
    "LocalSource",
    "Period",
    "Policy",
    "Scope",
    "UsageStore",
    "backfill",
    "bill_month_by_month",
    "build_session",
    "calculate_bills",
    "close_month",
    "open_source",
    "publish_run",
    "rebill",
    "retry_rejected",
    "run_billing",
    "run_requests",
    "verify_bills",
    "write_documents",
    "write_notices",
]
