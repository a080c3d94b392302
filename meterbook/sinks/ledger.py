"""Bill storage: totals, subtotals, items and the missing-price log, committed atomically."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterbook import schemas
from meterbook.functions.periods import Period
from meterbook.operators.bills import Bills, MaxIds
from meterbook.operators.joins import union_all
from meterbook.operators.keys import KeySet
from meterbook.operators.scope import Scope
from meterbook.runtime import run_concurrently
from meterbook.sinks.store import ProgressMarker, Snapshot, Store, Table, Write

# All four tables are keyed by client: a client-month is replaced as a whole, never row by row.
TOTALS = Table("totals", schemas.TOTALS, ["client_id"])
SUBTOTALS = Table("subtotals", schemas.SUBTOTALS, ["client_id"])
ITEMS = Table("items", schemas.ITEMS, ["client_id", "id"])
PRICE_LOG = Table("price_log", schemas.PRICE_LOG, ["client_id"])
TABLES = [TOTALS, SUBTOTALS, ITEMS, PRICE_LOG]
# Partitioned by the month in which the request was made.
SKIPPED_REQUESTS = Table(
    "skipped_requests",
    schemas.build_schema(
        schemas.PERIOD_KEY_SCHEMA,
        request_id=schemas.LONG,
        request=schemas.BILL_REQUESTS,
        reason=schemas.STRING,
    ),
    ["request_id"],
)

_ID_SCAN_VERSION_MARKER = "ids searched up to version"
_HIGHEST_ID_MARKERS = [f"highest {level} id" for level in MaxIds._fields]


def read_bills(snapshot: Snapshot, periods: Collection[Period] | None = None) -> Bills:
    """Read the bills in a ledger snapshot, optionally limited to ``periods``."""
    return Bills(*[snapshot.read(table, periods) for table in TABLES])


class Ledger(Store):
    """Bill tables under one root directory. New bill ids continue from the highest stored ids."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, [*TABLES, SKIPPED_REQUESTS])

    def bills(self, periods: Collection[Period] | None = None) -> Bills:
        return read_bills(self.snapshot(), periods)

    def adopt(self, bills: Bills) -> Snapshot:
        """Initialize an empty ledger with existing bills, preserving their ids."""

        def build_actions(snapshot: Snapshot) -> list[Write]:
            if snapshot.files:
                raise ValueError(
                    f"{self.root.path} already holds bills, whose ids could clash"
                )
            return [Write(table, df) for table, df in zip(TABLES, bills)]

        return self.commit(build_actions)

    def append(self, bills: Bills) -> Snapshot:
        """Append newly calculated bills, even if bills already exist for the same client and month."""
        return self.replace(bills)

    def replace(
        self,
        bills: Bills,
        *scopes: Scope,
        mark: ProgressMarker | None = None,
        verify: Callable[[Bills], None] | None = None,
        expect_unbilled: bool = False,
    ) -> Snapshot:
        """Replace all stored rows in ``scopes`` with newly calculated bills.

        Whole-month scopes overwrite their partitions; client scopes rewrite only the files containing those clients.
        A scope without periods covers the months present in ``bills``. ``verify`` receives the new bills as
        staged, before they are visible to readers, and can abort the commit by raising.

        With ``expect_unbilled``, the commit first checks whether the selected clients have rows at any bill level.
        If they have none, their bills are appended and only the missing-price log is rewritten.
        """

        def build_actions(snapshot: Snapshot) -> list[Write | ProgressMarker]:
            id_markers = _build_id_markers(snapshot)
            full_periods, bill_keys = self._withdrawn(snapshot, bills, scopes)
            is_single_period = [len(scope.periods or ()) for scope in scopes] == [1]
            upsert_log_only = (
                expect_unbilled
                and bill_keys is not None
                and not _contains_any_bill(snapshot, bill_keys)
            )

            def build_write(table: Table, df: DataFrame) -> Write:
                if bill_keys is None or (upsert_log_only and table is not PRICE_LOG):
                    return Write(
                        table,
                        df,
                        snapshot.files_of(table, full_periods),
                        clustered=is_single_period or table is ITEMS,
                    )
                _, df, replaced_files, _ = snapshot.upsert(table, df, bill_keys)
                return Write(
                    table,
                    df,
                    [*replaced_files, *snapshot.files_of(table, full_periods)],
                )

            table_dfs = zip(
                TABLES,
                bills.numbered_after(_highest_ids_from_markers(dict(id_markers))),
            )
            return id_markers + run_concurrently(
                self.spark, [partial(build_write, table, df) for table, df in table_dfs]
            )

        def verify_new_bills(staged: Snapshot) -> None:
            verify(read_bills(staged).above(_highest_ids_from_markers(staged.marks)))

        return self.commit(build_actions, mark, verify_new_bills if verify else None)

    def _withdrawn(
        self, snapshot: Snapshot, bills: Bills, scopes: Sequence[Scope]
    ) -> tuple[set[Period], KeySet | None]:
        """Return the stored periods to overwrite in full, and the keys of the bills to replace in other periods."""
        full_periods, bill_key_dfs = set(), []
        for scope in (
            sorted(scopes, key=lambda scope: not scope.has_all_clients)
            if snapshot.files
            else ()
        ):
            periods = (snapshot.periods() - full_periods) & set(
                bills.periods() if scope.periods is None else scope.periods
            )
            if scope.has_all_clients:
                full_periods |= periods
            elif (
                periods
                and len(scopes) == 1
                and scope.listed
                and scope.listed.periods == periods
            ):
                # Reuse the scope's key set: it matches these bills exactly and its ranges are already computed.
                return full_periods, scope.listed
            elif periods:
                bill_key_dfs.append(scope.bill_keys(self.spark, periods))
        return full_periods, (
            KeySet.of(union_all(bill_key_dfs)) if bill_key_dfs else None
        )


def _contains_any_bill(snapshot: Snapshot, bill_keys: KeySet) -> bool:
    """Return whether a total, subtotal or item exists for any of the given client-months."""
    level_dfs = read_bills(snapshot, bill_keys.periods).levels().values()
    return (
        bill_keys.rows_in(
            union_all(df.select(*schemas.BILL) for df in level_dfs)
        ).count()
        > 0
    )


def _build_id_markers(snapshot: Snapshot) -> list[ProgressMarker]:
    """Build progress markers recording the id high-water mark of each bill level.

    They let the next run scan only the files written since, and prevent it from reusing the id of a bill
    that has been deleted in the meantime.
    """
    unscanned = (
        snapshot.additions()
        if snapshot.marks.get(_ID_SCAN_VERSION_MARKER) == snapshot.version - 1
        else snapshot
    )
    max_ids = read_bills(unscanned).highest_ids() if unscanned.files else MaxIds()
    id_markers = [
        ProgressMarker(name, max(max_id, snapshot.marks.get(name, max_id)))
        for name, max_id in zip(_HIGHEST_ID_MARKERS, max_ids)
    ]
    return [*id_markers, ProgressMarker(_ID_SCAN_VERSION_MARKER, snapshot.version)]


def _highest_ids_from_markers(markers: Mapping[str, int]) -> MaxIds:
    return MaxIds(*[markers[name] for name in _HIGHEST_ID_MARKERS])
