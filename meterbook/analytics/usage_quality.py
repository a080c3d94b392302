"""Data quality checks on usage: duplicates, suspicious reversals, missing records and late-arriving data."""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, xxhash64

from meterbook.functions.arrays import long_array, with_count_below
from meterbook.functions.money import line_cost
from meterbook.functions.periods import month_number
from meterbook.operators.aggregates import rate_usage
from meterbook.operators.joins import semi_join
from meterbook.operators.ordered import (
    last_non_null,
    previous_row,
    running_min,
    with_window_measures,
)
from meterbook.runtime import checkpoint
from meterbook.schemas import (
    CLIENT_SERVICE_KEYS,
    TIMESTAMP_NTZ,
    LONG,
    PERIOD_KEYS,
    USAGE_VALUE_COLUMNS,
    build_schema,
)

_ID_RUN_SCHEMA = build_schema(
    first_id=LONG, first_date=TIMESTAMP_NTZ, last_id=LONG, last_date=TIMESTAMP_NTZ
)


def double_recorded(usages: DataFrame) -> DataFrame:
    """Find rows that duplicate a lower-id row in every other column, with the resulting overcharge.

    Candidates are found by shuffling only row hashes, then confirmed by comparing the actual values.
    """
    hashed = usages.withColumn("digest", xxhash64(*USAGE_VALUE_COLUMNS))
    duplicate_hashes = (
        hashed.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidates = checkpoint(semi_join(hashed, duplicate_hashes))
    with_original_id = with_window_measures(
        candidates, USAGE_VALUE_COLUMNS, ["id"], original_id=running_min("id")
    )
    duplicates = with_original_id.filter("id != original_id")
    return duplicates.select(
        "id", "original_id", "client_id", "u_date", line_cost().alias("overcharge")
    )


def match_reversals(usages: DataFrame) -> DataFrame:
    """Match each negative-quantity row to the latest charge of the opposite quantity at or before its timestamp.

    Charges and reversals with the same client, service, price and amount are scanned in time order. A
    reversal that directly follows another matches the same charge and is marked 'repeated'.
    """
    transactions = usages.filter("quantity != 0").selectExpr(
        "*", "abs(quantity) AS amount", "quantity < 0 AS is_reversal"
    )
    match_keys = [*CLIENT_SERVICE_KEYS, "price", "amount"]
    with_last_charge = with_window_measures(
        checkpoint(
            semi_join(
                transactions,
                transactions.filter("is_reversal").select(*match_keys).distinct(),
            )
        ),
        match_keys,
        ["u_date", "is_reversal", "id"],
        charge=last_non_null(expr("if(is_reversal, NULL, struct(id, u_date))")),
        earlier=previous_row("is_reversal"),
    )
    status_sql = "CASE WHEN charge IS NULL THEN 'unmatched' WHEN earlier.is_reversal THEN 'repeated' ELSE 'matched' END"
    return with_last_charge.filter("is_reversal").select(
        expr("id AS reversal_id"),
        "client_id",
        expr(f"{status_sql} AS status"),
        expr("charge.id AS charge_id"),
        expr("last_day(charge.u_date) != last_day(u_date) AS crosses_month"),
        line_cost().alias("cost"),
    )


def find_id_gaps(usages: DataFrame) -> DataFrame:
    """Find missing id ranges between the minimum and maximum id, with the dates of the adjacent rows."""
    runs = checkpoint(_collapse_id_runs(usages))
    with_previous = with_window_measures(
        runs, [], ["first_id"], lower=previous_row("last_id", "last_date")
    )
    return with_previous.filter("lower.last_id + 1 < first_id").selectExpr(
        "lower.last_id + 1 AS first_missing_id",
        "first_id - 1 AS last_missing_id",
        "first_id - 1 - lower.last_id AS missing_count",
        "lower.last_date AS date_before",
        "first_date AS date_after",
    )


def summarize_late_usage(usages: DataFrame) -> DataFrame:
    """Summarize each month's usage by how many months late it arrived, treating id order as load order.

    Lateness is measured against the latest month loaded so far. This watermark advances only at a month's
    minimum id, so searching a list with one entry per month replaces a running maximum over the whole table.
    """
    rated = rate_usage(usages).withColumn("month", month_number())
    month_starts = sorted(
        rated.groupBy("month")
        .agg(F.min("id").alias("id"))
        .select("id", "month")
        .collect()
    )
    watermarks = long_array(accumulate((start.month for start in month_starts), max))
    id_upper_bounds = [start.id - 1 for start in month_starts[1:]]
    bucketed = with_count_below(
        rated, "opening", col("id"), long_array(id_upper_bounds), len(id_upper_bounds)
    )
    months_late = (get(watermarks, "opening") - col("month")).cast("int")
    return bucketed.groupBy(*PERIOD_KEYS, months_late.alias("months_late")).agg(
        expr("count(*) AS usage_count"),
        expr("count(DISTINCT client_id) AS client_count"),
        expr("sum(cost) AS cost"),
    )


def _collapse_id_runs(usages: DataFrame) -> DataFrame:
    """Collapse consecutive ids into runs within each Arrow batch, before any shuffle.

    Runs may be split anywhere, so correctness does not depend on row order. Input in load order yields few runs.
    """

    def collapse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = batch.sort_by("id")
            breaks = np.flatnonzero(np.diff(rows["id"].to_numpy()) != 1)
            run_starts = rows.take(np.r_[0, breaks + 1])
            run_ends = rows.take(np.r_[breaks, len(rows) - 1])
            yield pa.record_batch(
                [*run_starts.columns, *run_ends.columns],
                names=_ID_RUN_SCHEMA.fieldNames(),
            )

    return usages.select("id", "u_date").mapInArrow(collapse_batches, _ID_RUN_SCHEMA)
