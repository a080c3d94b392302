"""Streaming jobs for revenue monitoring and spend alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from meterbook.functions.periods import hour_start, collect_periods, with_period
from meterbook.operators.aggregates import rate_usage, roll_up
from meterbook.operators.joins import union_all
from meterbook.operators.keys import KeySet
from meterbook.operators.ordered import running_money, with_window_measures
from meterbook.runtime import checkpoint
from meterbook.schemas import (
    BILL,
    BILL_KEY_SCHEMA,
    TIMESTAMP_NTZ,
    INT,
    LONG,
    MONEY,
    PERIOD_KEYS,
    PERIOD_KEY_SCHEMA,
    QUANTITY_SUM,
    build_schema,
)
from meterbook.sinks.store import Snapshot, Table, Write
from meterbook.streaming.job import UPDATED_FILE_ROWS, StreamJob

SPEND_LIMITS = (100, 1_000, 10_000)

HOURS = Table(
    "hours",
    build_schema(
        PERIOD_KEY_SCHEMA,
        hour_start=TIMESTAMP_NTZ,
        unit_of_measure=LONG,
        usage_count=LONG,
        unpriced_count=LONG,
        quantity=QUANTITY_SUM,
        cost=MONEY,
    ),
    ["hour_start", "unit_of_measure"],
)
BALANCES = Table(
    "balances",
    build_schema(BILL_KEY_SCHEMA, cost=MONEY),
    ["client_id"],
    UPDATED_FILE_ROWS,
)
ALERTS = Table(
    "alerts",
    build_schema(
        BILL_KEY_SCHEMA,
        spend_limit=INT,
        usage_id=LONG,
        u_date=TIMESTAMP_NTZ,
        running_cost=MONEY,
    ),
    ["client_id", "spend_limit"],
)


class HourlyRevenue(StreamJob):
    """Aggregates usage, missing-price counts and revenue by wall-clock hour and unit.

    Streaming state holds one row per hour and unit, so it grows with time rather than with usage volume.
    """

    tables = [HOURS]
    output_mode = "update"

    def transform(self, usages: DataFrame) -> DataFrame:
        counts = [
            expr("count(*) AS usage_count"),
            expr("count_if(price IS NULL) AS unpriced_count"),
        ]
        rated_usages = rate_usage(usages).withColumn("hour_start", hour_start("u_date"))
        return roll_up(rated_usages, HOURS.key, *counts, "quantity", "cost")

    def writes(self, batch: DataFrame, snapshot: Snapshot) -> list[Write]:
        # A monthly partition has only a few thousand (hour, unit) rows, so it is rewritten in full as one file.
        updates = checkpoint(with_period(batch, "hour_start"))
        periods = collect_periods(updates) if snapshot.files else []
        merged = union_all(
            [
                updates,
                snapshot.read(HOURS, periods).join(updates, HOURS.key, "left_anti"),
            ]
        )
        return [
            Write(
                HOURS,
                merged.repartition(*PERIOD_KEYS),
                snapshot.files_of(HOURS, periods),
                clustered=True,
            )
        ]

    def result(self) -> DataFrame:
        return self.store.read(HOURS).drop(*PERIOD_KEYS)


class SpendAlerts(StreamJob):
    """Records one alert per limit, for the first usage row at which a client's monthly running cost reaches it.

    Usage must arrive in id order across micro-batches. Running costs are computed in slices, starting from
    the stored balances, because per-key streaming state would send all of a large client's rows to one task.
    """

    tables = [ALERTS, BALANCES]

    def __init__(
        self, spark: SparkSession, root: str, limits: Sequence[int] = SPEND_LIMITS
    ):
        super().__init__(spark, root)
        self.limits = list(limits)

    def transform(self, usages: DataFrame) -> DataFrame:
        return rate_usage(usages).select(*BILL, "id", "u_date", "cost")

    def writes(self, batch: DataFrame, snapshot: Snapshot) -> list[Write]:
        batch_costs = checkpoint(roll_up(batch, BILL, "cost"))
        bill_keys = KeySet.of(batch_costs.select(*BILL))
        # An opening balance gets a null id, so it sorts before the bill's new rows.
        opening_balances = checkpoint(
            bill_keys.rows_in(snapshot.read(BALANCES, bill_keys.periods))
        )
        running_costs = with_window_measures(
            union_all([batch, opening_balances]),
            BILL,
            ["id"],
            running_cost=running_money("cost"),
        )
        candidate_alerts = (
            running_costs.withColumn("spend_limit", explode(lit(self.limits)))
            .filter("id IS NOT NULL AND running_cost >= spend_limit")
            .groupBy(*BILL, "spend_limit")
            .agg(
                expr("min(id) AS usage_id"),
                expr("min_by(u_date, id) AS u_date"),
                expr("min_by(running_cost, id) AS running_cost"),
            )
        )
        existing_alerts = snapshot.read(ALERTS, bill_keys.periods).filter(
            bill_keys.condition()
        )
        return [
            Write(
                ALERTS,
                candidate_alerts.join(
                    existing_alerts, [*BILL, "spend_limit"], "left_anti"
                ),
            ),
            snapshot.upsert(
                BALANCES,
                roll_up(batch_costs.unionByName(opening_balances), BILL, "cost"),
                bill_keys,
            ),
        ]

    def result(self) -> DataFrame:
        return self.store.read(ALERTS)
