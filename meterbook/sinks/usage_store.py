"""Usage storage, including the reject and change-tracking tables used by loads and merges."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterbook import schemas
from meterbook.functions.periods import Period, with_period
from meterbook.operators.keys import KeySet
from meterbook.schemas import LONG, PERIOD_KEY_SCHEMA, STRING, build_schema
from meterbook.sinks.store import Snapshot, Store, Table, Write
from meterbook.sources.tables import (
    INCOMPLETE_USAGE_PREDICATE,
    SourceError,
    conform_to_schema,
)

# `line_id` identifies the delivered line or the offer that a row came from, if any.
USAGES = Table(
    "usages",
    build_schema(schemas.USAGES, PERIOD_KEY_SCHEMA, line_id=LONG),
    ["client_id", "id"],
    8_000_000,
)
REJECTED_OFFERS = Table(
    "rejected_offers", build_schema(USAGES.schema, reason=STRING), ["line_id"]
)
# Partitioned by the month in which the line was received.
REJECTED_LINES = Table(
    "rejected_lines",
    build_schema(schemas.USAGE_LINES, schemas.USAGES, PERIOD_KEY_SCHEMA, reason=STRING),
    ["line_id"],
)
# Both tables are partitioned by the month in which the change was made.
REJECTED_CHANGES = Table(
    "rejected_changes",
    build_schema(schemas.USAGE_CHANGES, PERIOD_KEY_SCHEMA, reason=STRING),
    ["change_id"],
)
APPLIED_CHANGES = Table(
    "applied_changes",
    build_schema(PERIOD_KEY_SCHEMA, id=LONG, change_id=LONG, effect=STRING),
    ["id"],
)


class UsageStore(Store):
    """Usage stored under one root directory, partitioned by the month of ``u_date`` and clustered by client."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark,
            root,
            [
                USAGES,
                REJECTED_OFFERS,
                REJECTED_LINES,
                REJECTED_CHANGES,
                APPLIED_CHANGES,
            ],
        )

    def usages(self, periods: Collection[Period] | None = None) -> DataFrame:
        """Read usage from the current snapshot. Later loads do not affect the returned DataFrame."""
        return self.read(USAGES, periods).drop("line_id")

    def append(self, usages: DataFrame) -> Snapshot:
        """Atomically append rows for any months without rewriting existing files.

        Raises :class:`SourceError` if a required value is missing, or an id is duplicated or already stored.
        """
        df = with_period(conform_to_schema(usages, schemas.USAGES))
        return self.commit(
            lambda snapshot: [Write(USAGES, df)], verify=self._refuse_broken_rows
        )

    def _refuse_broken_rows(self, staged: Snapshot) -> None:
        ids_df = staged.read(USAGES).selectExpr(
            "id", f"{INCOMPLETE_USAGE_PREDICATE} AS incomplete"
        )
        snapshot = self.snapshot()
        if snapshot.files_of(USAGES):
            ids_df = ids_df.union(
                snapshot.read(USAGES)
                .filter(KeySet.of(ids_df.select("id")).condition())
                .selectExpr("id", "false")
            )
        id_counts_df = ids_df.groupBy("id").agg(
            expr("count(*) AS uses"), expr("any(incomplete) AS incomplete")
        )
        if (
            invalid_row := id_counts_df.filter("uses > 1 OR incomplete")
            .orderBy("id")
            .first()
        ):
            reason = (
                "lacks a required value"
                if invalid_row.incomplete
                else "is not the only one with its id"
            )
            raise SourceError(f"usage {invalid_row.id} {reason}; nothing was stored")
