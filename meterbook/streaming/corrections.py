"""Streaming jobs that process usage corrections, tolerating duplicate and out-of-order changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from meterbook.functions.periods import with_period
from meterbook.operators.aggregates import rate_usage, roll_up, usage_date_bounds
from meterbook.operators.changes import filter_unapplied_changes, get_latest_changes
from meterbook.operators.joins import union_all
from meterbook.operators.keys import KeySet
from meterbook.operators.policies import unpriced
from meterbook.plans.loading import quarantine_changes
from meterbook.runtime import checkpoint
from meterbook.schemas import (
    BILL,
    BILL_KEY_SCHEMA,
    TIMESTAMP_NTZ,
    LONG,
    MONEY,
    PERIOD_KEYS,
    PERIOD_KEY_SCHEMA,
    PRICE,
    build_schema,
)
from meterbook.sinks.store import ProgressMarker, Snapshot, Table, Write
from meterbook.sinks.usage_store import REJECTED_CHANGES
from meterbook.streaming.job import UPDATED_FILE_ROWS, StreamJob

PRICE_FIX_WINDOW_DAYS = 30

TOTALS = Table(
    "totals",
    build_schema(
        BILL_KEY_SCHEMA,
        usage_count=LONG,
        first_usage_date=TIMESTAMP_NTZ,
        last_usage_date=TIMESTAMP_NTZ,
        cost=MONEY,
    ),
    ["client_id"],
    UPDATED_FILE_ROWS,
)
# Both tables are append-only. `change_id` is null for the original usage. A delete adds an index row with a null
# bill key, and a usage removed from a bill gets a tombstone entry (null date and cost) in that bill.
USAGE_BILL_INDEX = Table(
    "places", build_schema(BILL_KEY_SCHEMA, id=LONG, change_id=LONG), ["id"]
)
BILL_ENTRIES = Table(
    "entries",
    build_schema(USAGE_BILL_INDEX.schema, u_date=TIMESTAMP_NTZ, cost=MONEY),
    ["client_id", "id"],
)
# Candidate price fixes are partitioned by the month of the change.
CANDIDATE_FIXES = Table(
    "offers",
    build_schema(
        PERIOD_KEY_SCHEMA, id=LONG, change_id=LONG, fixed_at=TIMESTAMP_NTZ, price=PRICE
    ),
    ["id"],
)
TRACKED_USAGES = Table(
    "tracked",
    build_schema(
        PERIOD_KEY_SCHEMA,
        id=LONG,
        client_id=LONG,
        u_date=TIMESTAMP_NTZ,
        change_id=LONG,
        fixed_at=TIMESTAMP_NTZ,
        price=PRICE,
    ),
    ["id"],
    UPDATED_FILE_ROWS,
)


class CorrectedTotals(StreamJob):
    """Maintains bill totals for a static usage table by applying a stream of changes.

    The first start writes two narrow projections of the usage: one by id, to look up the bill affected by a change,
    and one by client, to recompute that bill. Each micro-batch then reads only the affected ids and clients.
    """

    tables = [TOTALS, USAGE_BILL_INDEX, BILL_ENTRIES, REJECTED_CHANGES]

    def __init__(self, spark: SparkSession, root: str, usages: DataFrame):
        super().__init__(spark, root)
        self.usages = usages

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        rated_usages = rate_usage(self.usages)
        # Sorting the index within each input partition is enough for lookups to skip Parquet pages.
        # Range partitioning by id would need an extra scan to find the bounds and a full shuffle of the usage.
        writes = [
            Write(TOTALS, _aggregate_totals(rated_usages)),
            Write(USAGE_BILL_INDEX, rated_usages, clustered=True),
            Write(BILL_ENTRIES, rated_usages),
        ]
        self.store.commit(lambda snapshot: writes, ProgressMarker("uncorrected totals"))
        return super().start(*streams, **trigger)

    def transform(self, changes: DataFrame) -> DataFrame:
        return changes

    def writes(self, batch: DataFrame, snapshot: Snapshot) -> list[Write]:
        latest_changes = checkpoint(get_latest_changes(batch))
        index_rows = checkpoint(
            KeySet.of(latest_changes.select("id")).rows_in(
                snapshot.read(USAGE_BILL_INDEX)
            )
        )
        unapplied_changes = checkpoint(
            filter_unapplied_changes(latest_changes, index_rows)
        )
        upserts = rate_usage(unapplied_changes.filter("NOT is_delete")).select(
            *BILL_ENTRIES.schema.names
        )
        tombstones = (
            index_rows.dropna(subset=BILL)
            .drop("change_id")
            .join(unapplied_changes.select("id", "change_id"), "id")
        )
        new_entries = checkpoint(_get_latest_entries(union_all([upserts, tombstones])))

        bill_keys = KeySet.of(checkpoint(new_entries.select(*BILL).distinct()))
        current_entries = _get_latest_entries(
            new_entries.unionByName(
                bill_keys.rows_in(snapshot.read(BILL_ENTRIES, bill_keys.periods))
            )
        )
        return [
            snapshot.upsert(
                TOTALS,
                checkpoint(
                    _aggregate_totals(current_entries.filter("u_date IS NOT NULL"))
                ),
                bill_keys,
            ),
            Write(
                USAGE_BILL_INDEX,
                union_all(
                    [
                        upserts,
                        unapplied_changes.filter("is_delete").select("id", "change_id"),
                    ]
                ),
            ),
            Write(BILL_ENTRIES, new_entries),
            quarantine_changes(snapshot, batch),
        ]

    def result(self) -> DataFrame:
        return self.store.read(TOTALS)


class PriceFixTracker(StreamJob):
    """Tracks each unpriced usage row and the first change that priced it within 30 days.

    A fix may arrive before its usage and either may be very late, so neither side can expire. Both are
    stored in tables and looked up by id in each micro-batch, rather than held in stream-stream join state.
    """

    tables = [TRACKED_USAGES, CANDIDATE_FIXES]

    def transform(self, usages: DataFrame, changes: DataFrame) -> DataFrame:
        candidate_fixes = changes.filter("NOT is_delete AND price IS NOT NULL")
        return union_all(
            [
                unpriced(usages).select("id", "client_id", "u_date"),
                candidate_fixes.selectExpr(
                    "usage_id AS id", "change_id", "changed_at AS fixed_at", "price"
                ),
            ]
        )

    def writes(self, batch: DataFrame, snapshot: Snapshot) -> list[Write]:
        batch = checkpoint(batch)
        usage_columns = ["id", "client_id", "u_date"]
        fix_columns = ["id", "change_id", "fixed_at", "price"]
        usage_ids = KeySet.of(batch.select("id"))
        new_fixes = batch.filter("change_id IS NOT NULL").select(*fix_columns)
        candidate_fixes = new_fixes.union(
            usage_ids.rows_in(snapshot.read(CANDIDATE_FIXES)).select(*fix_columns)
        )
        usages = union_all(
            [
                batch.filter("change_id IS NULL"),
                usage_ids.rows_in(snapshot.read(TRACKED_USAGES)),
            ]
        ).select(*usage_columns)
        fixes_in_window = usages.join(candidate_fixes, "id").filter(
            f"fixed_at BETWEEN u_date AND u_date + INTERVAL {PRICE_FIX_WINDOW_DAYS} DAYS"
        )
        tracked_usages = (
            union_all([fixes_in_window, usages])
            .groupBy(*usage_columns)
            .agg(
                expr("min(change_id) AS change_id"),
                expr("min_by(fixed_at, change_id) AS fixed_at"),
                expr("min_by(price, change_id) AS price"),
            )
        )
        return [
            snapshot.upsert(
                TRACKED_USAGES, checkpoint(with_period(tracked_usages)), usage_ids
            ),
            Write(CANDIDATE_FIXES, with_period(new_fixes, "fixed_at")),
        ]

    def result(self) -> DataFrame:
        return (
            self.store.read(TRACKED_USAGES)
            .drop(*PERIOD_KEYS)
            .withColumnRenamed("id", "usage_id")
        )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per bill and usage id.

    A change that leaves a usage in the same bill emits both a tombstone and an upsert; the upsert takes precedence.
    """
    version_expr = f"coalesce(CAST(change_id AS DECIMAL(20,0)) * 2 + int(u_date IS NOT NULL), {-(2**65)})"
    latest_values = [
        expr(f"max_by({name}, {version_expr}) AS {name}")
        for name in ("change_id", "u_date", "cost")
    ]
    return entries.groupBy(*BILL, "id").agg(*latest_values)


def _aggregate_totals(rated_usages: DataFrame) -> DataFrame:
    return roll_up(
        rated_usages,
        BILL,
        expr("count(*) AS usage_count"),
        *usage_date_bounds(),
        "cost",
    )
