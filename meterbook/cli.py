"""The command line: ``python -m meterbook COMMAND``."""

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterbook import schemas
from meterbook.files import Folder
from meterbook.functions.periods import Period
from meterbook.operators.policies import DEFAULT_POLICY, Policy
from meterbook.plans.billing import publish_run, run_billing
from meterbook.plans.closing import VerificationError, close_month, verify_bills
from meterbook.plans.loading import load_delivery, merge_changes, offer_usages
from meterbook.plans.notices import write_notices
from meterbook.plans.rebilling import retry_rejected
from meterbook.plans.requests import run_requests
from meterbook.session import build_session
from meterbook.sinks.documents import write_documents
from meterbook.sinks.ledger import Ledger
from meterbook.sinks.usage_store import APPLIED_CHANGES, UsageStore
from meterbook.sources.tables import (
    SourceError,
    conform_to_schema,
    read_external_parquet,
)
from meterbook.sources.usage import UsageSource, open_source

# Exit codes. Python itself exits with 1 on any other error.
EXIT_REJECTED = 2
EXIT_VERIFICATION_FAILED = 3

_OPTIONS = {
    "year": {"type": int, "required": True},
    "month": {"type": int, "required": True},
    "output": {"required": True, "help": "output folder"},
    "ledger": {"required": True, "help": "folder of the ledger"},
    "store": {"required": True, "help": "folder of the usage store"},
    "delivery": {
        "required": True,
        "help": "folder of text files, or a table of lines whose path ends in .parquet",
    },
    "changes": {"required": True, "help": "Parquet table of usage changes"},
    "history": {"help": "usage table or folder with which a new usage store starts"},
    "source": {"help": "usage table name or folder (default: the table usages)"},
    "link": {
        "help": "name of the link to the database that holds the source (default: local)"
    },
    "zone": {"help": "time zone in which to bill a source whose times are instants"},
    "target": {
        "required": True,
        "help": "name of the link to the database that is to hold the bills",
    },
    "requests": {"required": True, "help": "Parquet table of billing requests"},
    "sources": {
        "required": True,
        "nargs": "+",
        "help": "the usage tables or folders that requests may name",
    },
    "period": {
        "type": int,
        "nargs": 2,
        "metavar": ("YEAR", "MONTH"),
        "help": "one month (default: all)",
    },
    "clients": {
        "help": "one client id, or a Parquet table with a client_id column (default: all clients)"
    },
    "policy": {
        "choices": [policy.value for policy in Policy],
        "default": DEFAULT_POLICY.value,
    },
    "mode": {"choices": ["replace", "append"], "default": "replace"},
}


def bill(spark: SparkSession, options: Namespace) -> None:
    """Bill one month into a ledger."""
    bills = run_billing(
        spark,
        year=options.year,
        month=options.month,
        output=options.ledger,
        source=_open_usage_source(spark, options),
        clients=_resolve_clients(spark, options.clients),
        policy=options.policy,
        mode=options.mode,
    )
    _print_counts(bills.stacked(), "level")


def publish(spark: SparkSession, options: Namespace) -> None:
    """Bill one month into another database."""
    run_number = publish_run(
        spark,
        year=options.year,
        month=options.month,
        target=options.target,
        source=_open_usage_source(spark, options),
        clients=_resolve_clients(spark, options.clients),
        policy=options.policy,
        mode=options.mode,
    )
    print(f"run: {run_number}")


def queue(spark: SparkSession, options: Namespace) -> None:
    """Work off a table of billing requests into a ledger."""
    sources = {
        source.name.lower(): source
        for source in (open_source(spark, name) for name in options.sources)
    }
    written_df = run_requests(
        read_external_parquet(spark, options.requests),
        Ledger(spark, options.ledger),
        sources,
    )
    _print_counts(
        written_df.selectExpr("if(cost IS NULL, 'rejected', 'billed') AS status"),
        "status",
    )


def close(spark: SparkSession, options: Namespace) -> None:
    """Load a delivery, bill its month and verify the result."""
    bills = close_month(
        spark,
        delivery=_resolve_delivery(spark, options.delivery),
        year=options.year,
        month=options.month,
        output=options.output,
        history=(
            open_source(spark, options.history, zone=options.zone).usages
            if options.history
            else None
        ),
    )
    _print_counts(bills.stacked(), "level")


def load(spark: SparkSession, options: Namespace) -> None:
    """Load a delivery into a usage store."""
    _print_counts(
        load_delivery(
            UsageStore(spark, options.store), _resolve_delivery(spark, options.delivery)
        ),
        "status",
    )


def offer(spark: SparkSession, options: Namespace) -> None:
    """Load the complete and new rows of a typed usage table into a usage store."""
    _print_counts(
        offer_usages(
            UsageStore(spark, options.store), _open_usage_source(spark, options).usages
        ),
        "status",
    )


def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge corrections into a usage store."""
    changes = conform_to_schema(
        read_external_parquet(spark, options.changes), schemas.USAGE_CHANGES
    )
    _print_counts(
        merge_changes(UsageStore(spark, options.store), changes)
        .additions()
        .read(APPLIED_CHANGES),
        "effect",
    )


def retry(spark: SparkSession, options: Namespace) -> None:
    """Bill the client-months that the missing-price log holds back."""
    _print_counts(
        retry_rejected(
            Ledger(spark, options.ledger), _open_usage_source(spark, options)
        ),
        "status",
    )


def notices(spark: SparkSession, options: Namespace) -> None:
    """Write a notice for each record of a ledger's missing-price log, with the prices to supply."""
    ledger = _open_existing_ledger(spark, options.ledger)
    periods = [Period(*options.period)] if options.period else None
    notices_df = write_notices(
        ledger,
        _open_usage_source(spark, options),
        _require_new_folder(spark, options.output),
        periods,
    )
    print(f"notices: {notices_df.count()}")


def verify(spark: SparkSession, options: Namespace) -> None:
    """Check a ledger for missing values, repeated ids and missing parents."""
    verify_bills(_open_existing_ledger(spark, options.ledger).bills())


def export(spark: SparkSession, options: Namespace) -> None:
    """Write a ledger's bills as JSON documents into a new folder."""
    write_documents(
        _open_existing_ledger(spark, options.ledger).bills(),
        _require_new_folder(spark, options.output),
    )


_SOURCE_OPTIONS = ["source", "link", "zone"]
_COMMANDS: dict[Callable[[SparkSession, Namespace], None], list[str]] = {
    bill: ["year", "month", "ledger", *_SOURCE_OPTIONS, "clients", "policy", "mode"],
    publish: ["year", "month", "target", *_SOURCE_OPTIONS, "clients", "policy", "mode"],
    queue: ["requests", "ledger", "sources"],
    close: ["delivery", "year", "month", "output", "history", "zone"],
    load: ["delivery", "store"],
    offer: [*_SOURCE_OPTIONS, "store"],
    merge: ["changes", "store"],
    retry: ["ledger", *_SOURCE_OPTIONS],
    notices: ["ledger", *_SOURCE_OPTIONS, "period", "output"],
    verify: ["ledger"],
    export: ["ledger", "output"],
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = ArgumentParser(
        prog="meterbook", description="Monthly usage billing on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    for command, option_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in option_names:
            subparser.add_argument(f"--{name}", **_OPTIONS[name])
    options = parser.parse_args(argv)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except (VerificationError, SourceError, FileExistsError) as error:
        print(f"meterbook: {error}", file=sys.stderr)
        return (
            EXIT_VERIFICATION_FAILED
            if isinstance(error, VerificationError)
            else EXIT_REJECTED
        )
    return 0


def _resolve_clients(
    spark: SparkSession, id_or_path: str | None
) -> int | DataFrame | None:
    if id_or_path is None:
        return None
    return (
        int(id_or_path)
        if id_or_path.isdecimal()
        else read_external_parquet(spark, id_or_path)
    )


def _resolve_delivery(spark: SparkSession, path: str) -> DataFrame | str:
    return (
        read_external_parquet(spark, path)
        if path.rstrip("/").endswith(".parquet")
        else path
    )


def _open_usage_source(spark: SparkSession, options: Namespace) -> UsageSource:
    return open_source(spark, options.source, options.link, options.zone)


def _require_new_folder(spark: SparkSession, path: str) -> str:
    if Folder(spark, path).exists():
        raise FileExistsError(f"{path!r} exists already")
    return path


def _open_existing_ledger(spark: SparkSession, path: str) -> Ledger:
    ledger = Ledger(spark, path)
    if ledger.snapshot().version == 0:
        raise SourceError(f"there is no ledger at {path!r}")
    return ledger


def _print_counts(df: DataFrame, column: str) -> None:
    for value, count in sorted(df.groupBy(column).count().collect()):
        print(f"{value}: {count}")
