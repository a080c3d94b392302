"""Queries for reruns, restarts and concurrent billing runs against the same ledger."""

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterbook.files import Folder
from meterbook.functions.periods import Period
from meterbook.operators.changes import (
    apply_changes,
    get_affected_bills,
    get_latest_changes,
)
from meterbook.operators.joins import union_all
from meterbook.operators.policies import Policy, unpriced
from meterbook.operators.scope import Scope
from meterbook.operators.upkeep import propagate_total_columns
from meterbook.plans.billing import backfill, bill_month_by_month, calculate_bills
from meterbook.plans.loading import load_delivery
from meterbook.plans.rebilling import rebill, retry_rejected
from meterbook.plans.requests import run_requests
from meterbook.queries import sql_parts as sql
from meterbook.queries.billing import run_billing_month
from meterbook.queries.common import (
    BILLING_MONTH,
    DELIVERY_MONTH,
    USAGE_TABLES,
    new_ledger,
    new_usage_store,
)
from meterbook.runtime import checkpoint, run_concurrently, new_scratch_dir
from meterbook.schemas import BILL
from meterbook.sinks.ledger import ITEMS, Ledger, read_bills
from meterbook.sinks.store import Write
from meterbook.sources.archive import read_archive
from meterbook.sources.tables import read_table, read_usages
from meterbook.sources.usage import PreaggregatedSource, LocalSource

APPENDED_MONTHS = [Period(2020, 3), Period(2020, 4), Period(2020, 3)]
RESTARTED_MONTHS = Period(2021, 1).through(Period(2021, 4))


def bill_append_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three runs (the last is a rerun) to the archived bills and return control totals for each."""
    ledger = new_ledger(spark)
    source = LocalSource.of_table(spark, data_dir)
    ledger.adopt(propagate_total_columns(read_archive(spark, data_dir), *BILL))
    run_results = run_concurrently(
        spark,
        [
            partial(
                calculate_bills, source, scope=Scope([month]), policy=Policy.ZERO_FILL
            )
            for month in APPENDED_MONTHS
        ],
    )
    reports = [
        read_bills(ledger.append(bills).additions()).control_totals()
        for bills in run_results
    ]
    return union_all(
        report.selectExpr(f"{run_number} AS run_number", "*")
        for run_number, report in enumerate(reports, 1)
    )


BILL_APPEND_TO_LEDGER_SQL = f"""
WITH runs (run_number, bill_year, bill_month) AS (VALUES (1, 2020, 3), (2, 2020, 4), (3, 2020, 3)),
used AS (
    SELECT level, coalesce(max(id), 0) AS last_id FROM (
        SELECT unnest(['total', 'subtotal', 'item']) AS level, NULL AS id
        UNION ALL SELECT 'total', id FROM bill_total
        UNION ALL SELECT 'total', bill_total_id FROM bill_subtotal
        UNION ALL SELECT 'subtotal', id FROM bill_subtotal
        UNION ALL SELECT 'subtotal', bill_subtotal_id FROM bill_item
        UNION ALL SELECT 'item', id FROM bill_item)
    GROUP BY level),
added AS (
    SELECT run_number, level, count(*) AS row_count, {sql.COST_AGG} FROM runs JOIN (
        SELECT 'total' AS level, * FROM {sql.totals()}
        UNION ALL BY NAME SELECT 'subtotal' AS level, * FROM {sql.subtotals()}
        UNION ALL BY NAME SELECT 'item' AS level, * FROM {sql.item_groups()}) USING (bill_year, bill_month)
    GROUP BY run_number, level)
SELECT run_number, level, row_count,
       CAST(last_id + sum(row_count) OVER so_far - row_count + 1 AS BIGINT) AS lowest_id,
       CAST(last_id + sum(row_count) OVER so_far AS BIGINT) AS highest_id, cost
FROM added JOIN used USING (level)
WINDOW so_far AS (PARTITION BY level ORDER BY run_number)
"""


def bill_month_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill two months, then overwrite the second with bills calculated from corrected usage."""
    ledger = new_ledger(spark)
    source = LocalSource.of_table(spark, data_dir)
    backfill(ledger, source, periods=[BILLING_MONTH.shifted(-1), BILLING_MONTH])
    run_billing_month(
        spark,
        ledger.root.path,
        source=_build_corrected_source(source, _read_latest_changes(spark, data_dir)),
    )
    return ledger.bills().summaries()


BILL_MONTH_REPLACE_SQL = f"""
SELECT * EXCLUDE (on_hold) FROM {sql.summaries()} WHERE NOT on_hold AND bill_year = 2021 AND bill_month = 2
UNION ALL
SELECT * EXCLUDE (on_hold) FROM {sql.summaries(sql.rated(sql.CORRECTED_USAGES))}
WHERE NOT on_hold AND {sql.IN_BILLING_MONTH}
"""


def rebill_changed_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bills, rebill only the client-months affected by corrections, and return the adjustments."""
    ledger = new_ledger(spark)
    source = LocalSource.of_table(spark, data_dir)
    latest_changes = _read_latest_changes(spark, data_dir)
    backfill(ledger, source, policy=Policy.ZERO_FILL)
    return rebill(
        ledger,
        _build_corrected_source(source, latest_changes),
        get_affected_bills(source.usages, latest_changes),
        policy=Policy.ZERO_FILL,
    )


REBILL_CHANGED_CLIENTS_SQL = f"""
SELECT {sql.BILL_KEYS}, was.cost AS old_cost, now.cost AS new_cost,
       coalesce(now.cost, 0) - coalesce(was.cost, 0) AS adjustment
FROM {sql.totals()} was FULL JOIN {sql.totals(sql.rated(sql.CORRECTED_USAGES))} now USING ({sql.BILL_KEYS})
WHERE was.cost IS DISTINCT FROM now.cost
"""


def retry_rejected_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bills under the default policy, then retry the rejected client-months with corrected usage."""
    ledger = new_ledger(spark)
    source = LocalSource.of_table(spark, data_dir)
    preaggregated_source = PreaggregatedSource(source)
    backfill(ledger, preaggregated_source)
    outcomes = retry_rejected(
        ledger, _build_corrected_source(source, _read_latest_changes(spark, data_dir))
    )
    initial_unpriced_counts = (
        unpriced(preaggregated_source.groups)
        .groupBy(*BILL)
        .agg(expr("sum(usage_count) AS unpriced_before"))
    )
    return outcomes.join(initial_unpriced_counts, BILL).select(
        *BILL, "status", "unpriced_before", "unpriced_after", "cost"
    )


RETRY_REJECTED_CLIENTS_SQL = f"""
WITH held AS (SELECT {sql.BILL_KEYS}, count(*) AS unpriced_before FROM {sql.RATED} WHERE price IS NULL GROUP BY ALL),
corrected AS (
    SELECT {sql.BILL_KEYS}, count(*) - count(price) AS unpriced, {sql.COST_AGG}
    FROM {sql.rated(sql.CORRECTED_USAGES)} GROUP BY {sql.BILL_KEYS})
SELECT {sql.BILL_KEYS},
       CASE WHEN unpriced IS NULL THEN 'no_usage' WHEN unpriced > 0 THEN 'rejected' ELSE 'billed' END AS status,
       unpriced_before, coalesce(unpriced, 0) AS unpriced_after, if(unpriced = 0, cost, NULL) AS cost
FROM held LEFT JOIN corrected USING ({sql.BILL_KEYS})
"""


def run_bill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the queued billing requests into one ledger and report which request wrote each client-month."""
    sources = {
        table_name: LocalSource.of_table(spark, data_dir, table_name)
        for table_name in USAGE_TABLES
    }
    return run_requests(
        read_table(spark, data_dir, "bill_requests"), new_ledger(spark), sources
    )


RUN_BILL_REQUESTS_SQL = f"""
WITH items AS (
    SELECT 'usages' AS source, * FROM {sql.ordered_items()}
    UNION ALL SELECT 'branch_usages', * FROM {sql.ordered_items(sql.rated("branch_usages"))}),
deciding AS (
    SELECT bills.*, request_id, source, policy
    FROM (SELECT DISTINCT {sql.BILL_KEYS} FROM items) bills JOIN {sql.REQUESTS} asked USING (bill_year, bill_month)
    WHERE accepted AND coalesce(asked.client_id = bills.client_id, true)
    QUALIFY row_number() OVER (
        PARTITION BY bill_year, bill_month, bills.client_id ORDER BY requested_at DESC, request_id DESC) = 1)
SELECT {sql.BILL_KEYS}, request_id, sum(cost) FILTER (policy != 'reject' OR unpriced_in_bill = 0) AS cost,
       count(*) FILTER (policy = 'zero_fill' OR if(policy = 'reject', unpriced_in_bill, unpriced_so_far) = 0)
           AS item_count,
       count(*) FILTER (price IS NULL AND (policy = 'zero_fill' OR unpriced_so_far = 1)) AS log_count
FROM deciding JOIN items USING (source, {sql.BILL_KEYS}) GROUP BY {sql.BILL_KEYS}, request_id
"""


class InjectedFailure(Exception):
    """Raised to simulate a failed run when testing restart recovery."""


class FaultInjectingLedger(Ledger):
    """A ledger for restart testing that fails before writing items once it has ``commits`` commits."""

    def __init__(self, spark: SparkSession, root: str, commits: int):
        super().__init__(spark, root)
        self.commits = commits

    def write_table(self, write: Write, staging_dir: Folder) -> list[str]:
        if write.table is ITEMS and self.snapshot().version >= self.commits:
            raise InjectedFailure
        return super().write_table(write, staging_dir)


def bill_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure partway through the third month of a four-month run, then restart the run."""
    root = new_scratch_dir(spark, "ledger")
    source = LocalSource.of_table(spark, data_dir)
    with suppress(InjectedFailure):
        bill_month_by_month(
            FaultInjectingLedger(spark, root, commits=2), source, RESTARTED_MONTHS
        )
    ledger = Ledger(spark, root)
    bill_month_by_month(ledger, source, RESTARTED_MONTHS)
    return ledger.bills().outcomes()


BILL_RUN_RESTART_SQL = f"SELECT * FROM {sql.outcomes(sql.RATED)} WHERE bill_year = 2021 AND bill_month <= 4"


def bill_during_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill two months concurrently into one ledger while loading late-arriving rows for those months.

    Both runs read a usage snapshot taken before the load starts. Return each stored
    bill's cost at the total, subtotal and item levels.
    """
    store = new_usage_store(spark)
    ledger = new_ledger(spark)
    store.append(read_usages(spark, data_dir))
    source = LocalSource("usages", store.usages())
    billing_tasks = [
        partial(
            backfill,
            ledger,
            source,
            periods=[DELIVERY_MONTH.shifted(-months_back)],
            policy=Policy.ZERO_FILL,
        )
        for months_back in (1, 2)
    ]
    run_concurrently(
        spark,
        [
            partial(load_delivery, store, read_table(spark, data_dir, "usage_lines")),
            *billing_tasks,
        ],
    )
    bills = ledger.bills()
    cost_aggs = [
        expr(f"sum(cost) FILTER (WHERE level = '{level}') AS {level}_cost")
        for level in bills.levels()
    ]
    costs_by_level = bills.stacked().groupBy(*BILL).agg(*cost_aggs)
    return costs_by_level.withColumn(
        "levels_agree",
        expr("total_cost <=> subtotal_cost AND total_cost <=> item_cost"),
    )


BILL_DURING_LOAD_SQL = f"""
SELECT {sql.BILL_KEYS}, cost AS total_cost, cost AS subtotal_cost, cost AS item_cost, true AS levels_agree
FROM {sql.totals()} WHERE bill_year = 2021 AND bill_month IN (3, 4)
"""


def _read_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint(get_latest_changes(read_table(spark, data_dir, "usage_changes")))


def _build_corrected_source(
    source: LocalSource, latest_changes: DataFrame
) -> LocalSource:
    return LocalSource(source.name, apply_changes(source.usages, latest_changes))
