"""Tests for updating stored bills after usage corrections."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import udf

from meterbook import (
    LocalSource,
    Scope,
    backfill,
    calculate_bills,
    rebill,
    retry_rejected,
    schemas,
    verify_bills,
)
from meterbook.functions.periods import with_period
from meterbook.operators import joins
from meterbook.operators.changes import (
    apply_changes,
    get_affected_bills,
    get_latest_changes,
)
from meterbook.queries import reruns
from meterbook.runtime import checkpoint, stage
from meterbook.sources.tables import SourceError
from meterbook.sources.usage import PreaggregatedSource
from tests.builders import (
    SAMPLE_USAGES,
    make_upsert_change,
    make_delete_change,
    make_bulk_usages,
    collect_sorted_rows,
    source,
    table,
    usages,
)

CHANGES = [
    # Fill in both missing prices for client 2, but only one for client 3.
    make_upsert_change(1, (8, 2, 20, "2021-03-05", "2", 2, "1")),
    make_upsert_change(2, (9, 2, 20, "2021-03-09", "3", 2, "1")),
    make_upsert_change(3, (13, 3, 10, "2021-03-03", "5", 1, "0")),
    # Delete client 1's only April row and reassign client 5's only row to client 6.
    make_delete_change(4, 5),
    make_upsert_change(5, (17, 6, 10, "2021-02-08", "2", 1, "2")),
]


@pytest.fixture(scope="module")
def winners(spark):
    return checkpoint(get_latest_changes(table(spark, schemas.USAGE_CHANGES, CHANGES)))


@pytest.fixture(scope="module")
def corrected(spark, winners):
    return LocalSource("usages", apply_changes(usages(spark), winners))


def test_rebilling_affected_bills_matches_full_recompute(
    spark, ledger, winners, corrected
):
    before_df = checkpoint(
        backfill(ledger, source(spark), policy="zero_fill").stacked()
    )
    adjustments_df = rebill(
        ledger,
        corrected,
        get_affected_bills(usages(spark), winners),
        policy="zero_fill",
    )

    smallest_cost = Decimal("1E-12")
    assert collect_sorted_rows(adjustments_df) == [
        (2021, 2, 6, None, 4, 4),
        (2021, 3, 2, 14.5, 19.5, 5),
        (2021, 3, 5, smallest_cost, None, -smallest_cost),
        (2021, 4, 1, 0, None, 0),
    ]
    after_df = ledger.bills().stacked()
    recomputed_df = calculate_bills(corrected, policy="zero_fill").stacked()
    assert collect_sorted_rows(after_df.drop("id", "parent_id")) == collect_sorted_rows(
        recomputed_df.drop("id", "parent_id")
    )
    unaffected_filter = "client_id = 4 OR client_id = 1 AND bill_month = 3"
    assert collect_sorted_rows(
        after_df.filter(unaffected_filter)
    ) == collect_sorted_rows(before_df.filter(unaffected_filter))
    verify_bills(ledger.bills())


def test_rebilling_unchanged_usage_produces_no_adjustments(spark, ledger):
    before_rows = collect_sorted_rows(
        backfill(ledger, source(spark), policy="zero_fill")
        .stacked()
        .drop("id", "parent_id")
    )
    all_usages_df = with_period(usages(spark))
    with pytest.raises(TypeError, match="policy"):
        rebill(ledger, source(spark), all_usages_df)
    assert rebill(ledger, source(spark), all_usages_df, policy="zero_fill").isEmpty()
    assert (
        collect_sorted_rows(ledger.bills().stacked().drop("id", "parent_id"))
        == before_rows
    )


def test_rebilling_handles_duplicate_ids_null_keys_and_no_affected_bills(
    spark, ledger, winners
):
    duplicated_source = source(spark, SAMPLE_USAGES * 2)
    corrected_source = LocalSource(
        "usages", apply_changes(duplicated_source.usages, winners)
    )
    before_rows = collect_sorted_rows(
        backfill(ledger, duplicated_source, policy="zero_fill").stacked()
    )
    assert rebill(
        ledger,
        corrected_source,
        table(spark, schemas.BILL_KEY_SCHEMA, []),
        policy="zero_fill",
    ).isEmpty()
    assert collect_sorted_rows(ledger.bills().stacked()) == before_rows

    affected_bills_df = table(
        spark,
        schemas.BILL_KEY_SCHEMA,
        [(2021, 3, 2), (2021, 3, 2), (2021, 3, None), (None, None, 1)],
    )
    assert collect_sorted_rows(
        rebill(ledger, corrected_source, affected_bills_df, policy="zero_fill")
    ) == [(2021, 3, 2, 29, 34, 5)]
    assert collect_sorted_rows(
        ledger.bills().price_log, "client_id", "usage_count"
    ) == [(1, 2), (3, 2), (3, 2)]
    verify_bills(ledger.bills())


@pytest.mark.parametrize("column", ["id", "type_id", "quantity", "unit_of_measure"])
def test_rebilling_fails_when_affected_bill_has_incomplete_usage(spark, ledger, column):
    invalid_df = usages(spark).selectExpr(
        f"* EXCEPT ({column})", f"if(id = 7, NULL, {column}) AS {column}"
    )
    affected_bills_df = table(spark, schemas.BILL_KEY_SCHEMA, [(2021, 3, 2)])
    with pytest.raises(SourceError, match="required value"):
        rebill(
            ledger,
            LocalSource("usages", stage(invalid_df, "usages")),
            affected_bills_df,
            policy="zero_fill",
        )
    assert not ledger.root.exists()


def test_only_in_scope_usage_is_aggregated(spark, configure, winners, rows_shuffled):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    corrected_source = LocalSource(
        "usages",
        apply_changes(stage(make_bulk_usages(spark, 20_000), "history"), winners),
    )
    scope = Scope.of_bills(
        table(
            spark,
            schemas.BILL_KEY_SCHEMA,
            [(2021, 3, client_id) for client_id in range(0, 2_000, 20)],
        )
    )
    baseline = rows_shuffled()
    item_groups_df = corrected_source.read_item_groups(scope)
    assert rows_shuffled() - baseline == item_groups_df.count() == 1_000


def test_max_id_lookup_reads_each_stored_row_once(spark, ledger, rows_read):
    stored_bills = backfill(ledger, source(spark), policy="zero_fill")
    row_counts = tuple(df.count() for df in stored_bills.levels().values())
    baseline = rows_read()
    assert stored_bills.highest_ids() == row_counts
    assert rows_read() - baseline == sum(row_counts)


def test_appending_bills_does_not_rescan_item_groups(spark, ledger, rows_read):
    bills = calculate_bills(source(spark), policy="zero_fill")
    baseline = rows_read()
    ledger.append(bills)
    assert rows_read() == baseline


def test_retry_bills_fully_priced_clients_exactly_once(spark, ledger, corrected):
    before_rows = collect_sorted_rows(
        backfill(ledger, source(spark)).stacked().filter("level != 'log'")
    )

    assert collect_sorted_rows(retry_rejected(ledger, corrected)) == [
        (2021, 3, 2, "billed", 0, 19.5),
        (2021, 3, 3, "rejected", 1, None),
        (2021, 4, 1, "no_usage", 0, None),
    ]
    after_rows = collect_sorted_rows(ledger.bills().stacked())
    assert set(before_rows) < set(after_rows)
    assert collect_sorted_rows(ledger.bills().price_log, "client_id", "type_id") == [
        (3, 20)
    ]

    assert collect_sorted_rows(
        retry_rejected(ledger, corrected), "client_id", "status"
    ) == [(3, "rejected")]
    assert collect_sorted_rows(ledger.bills().stacked()) == after_rows
    verify_bills(ledger.bills())


@pytest.mark.parametrize("limit", [1_000, 10], ids=["broadcast", "sieve"])
def test_retry_does_not_rewrite_existing_bill_files(spark, ledger, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", limit)
    priced_rows = [(n, n, 10, "2021-03-01", "1", 1, "2") for n in range(100)]
    backfill(
        ledger,
        source(
            spark, [(*row[:-1], None) if row[0] % 2 else row for row in priced_rows]
        ),
    )
    existing_files = {
        file for file in ledger.snapshot().files if not file.startswith("price_log/")
    }

    assert (
        collect_sorted_rows(
            retry_rejected(ledger, source(spark, priced_rows)), "status", "cost"
        )
        == [("billed", 2)] * 50
    )
    assert existing_files < set(ledger.snapshot().files)
    assert [df.count() for df in ledger.bills()] == [100, 100, 100, 0]
    verify_bills(ledger.bills())


def test_retry_replaces_orphan_rows_of_bill_with_missing_total(
    spark, ledger, corrected
):
    bills = calculate_bills(source(spark), policy="zero_fill")
    ledger.adopt(bills._replace(totals=bills.totals.filter("client_id != 2")))
    assert collect_sorted_rows(retry_rejected(ledger, corrected)) == [
        (2021, 3, 2, "billed", 0, 19.5)
    ]
    verify_bills(ledger.bills())


def test_concurrent_retries_do_not_create_duplicate_bills(spark, ledger, corrected):
    class ConcurrentRetrySource(LocalSource):
        def read_item_groups(self, scope):
            retry_rejected(ledger, corrected)
            return super().read_item_groups(scope)

    backfill(ledger, source(spark))
    retry_rejected(ledger, ConcurrentRetrySource("usages", corrected.usages))
    assert collect_sorted_rows(
        ledger.bills().totals.filter("client_id = 2"), "cost"
    ) == [(19.5,)]


def test_retry_succeeds_when_rejected_bill_total_would_overflow(spark, ledger):
    max_value = "999999999999"
    overflow_source = source(
        spark,
        [
            (n, 1, n, "2021-03-01", max_value, 1, max_value if n else None)
            for n in range(200)
        ],
    )
    backfill(ledger, overflow_source)
    assert collect_sorted_rows(retry_rejected(ledger, overflow_source)) == [
        (2021, 3, 1, "rejected", 1, None)
    ]


def test_retry_report_scans_usage_twice_and_counts_duplicate_ids(
    spark, tmp_path, monkeypatch
):
    read_counter = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read(client_id):
        read_counter.add(1)
        return True

    duplicated_source = LocalSource(
        "usages",
        usages(spark, SAMPLE_USAGES * 2).filter(
            count_read.asNondeterministic()("client_id")
        ),
    )
    monkeypatch.setattr(
        LocalSource, "of_table", lambda spark, data_dir: duplicated_source
    )
    changes_df = table(
        spark, schemas.USAGE_CHANGES, [*CHANGES * 2, make_delete_change(6, None)]
    )
    changes_df.write.parquet(f"{tmp_path}/usage_changes.parquet")
    assert collect_sorted_rows(reruns.retry_rejected_clients(spark, tmp_path)) == [
        (2021, 3, 2, "billed", 4, 0, 34),
        (2021, 3, 3, "rejected", 4, 2, None),
        (2021, 4, 1, "no_usage", 2, 0, None),
    ]
    assert read_counter.value == 2 * len(SAMPLE_USAGES * 2)


def test_preaggregated_source_respects_narrower_scope(spark):
    scope = Scope.of_month(2021, 3, 2)
    raw_source = source(spark)
    preaggregated_source = PreaggregatedSource(source(spark))
    assert collect_sorted_rows(
        preaggregated_source.read_item_groups(scope)
    ) == collect_sorted_rows(raw_source.read_item_groups(scope))
