"""Tests for processing the billing request queue and writing notices after a run."""

from meterbook import (
    Period,
    Scope,
    backfill,
    calculate_bills,
    run_requests,
    schemas,
    verify_bills,
    write_notices,
)
from meterbook.sinks.ledger import SKIPPED_REQUESTS
from tests.builders import SAMPLE_USAGES, collect_sorted_rows, source, table

# The source name containing SQL injection is synthetic test data.
REQUESTS = [
    (9, "2021-04-01", 2021, 3, 4, "branch", None),
    (1, "2021-04-02", 2021, 3, None, None, " Zero_Fill "),
    (3, "2021-04-03", 2021, 3, 2, "", "partial"),
    (2, "2021-04-03", 2021, 3, 2, "usages", "reject"),
    (4, "2021-04-03", 2021, 3, 3, "BRANCH", ""),
    (5, "2021-04-03", 2021, 3, 5, "branch", None),
    (6, "2021-04-04", 2021, 4, 1, "branch", None),
    (7, "2021-04-05", 2021, 13, None, None, None),
    (10, "2021-04-05", 2021, 3, None, "usages; drop table usages", None),
    (11, "2021-04-05", 2021, 3, None, None, "skip"),
    (12, "2021-04-05", None, 3, 1, None, None),
]


def test_latest_request_per_client_month_applies_even_with_empty_result(spark, ledger):
    sources = {
        "usages": source(spark),
        "branch": source(spark, SAMPLE_USAGES[13:15], "branch"),
    }
    prior_year_rows = collect_sorted_rows(
        backfill(ledger, source(spark), policy="zero_fill")
        .stacked()
        .filter("bill_year = 2020")
    )
    for _ in range(2):
        summary_rows = collect_sorted_rows(
            run_requests(table(spark, schemas.BILL_REQUESTS, REQUESTS), ledger, sources)
        )
    assert summary_rows == [
        (2021, 3, 1, 1, 20.5, 3, 0),
        (2021, 3, 2, 3, 14.5, 2, 1),
        (2021, 3, 3, 4, None, 0, 1),
        (2021, 3, 4, 1, 0, 1, 0),
    ]

    stored_bills = ledger.bills()
    verify_bills(stored_bills)
    assert (
        collect_sorted_rows(
            stored_bills.stacked().filter("bill_year = 2020 OR bill_month = 4")
        )
        == prior_year_rows
    )
    assert collect_sorted_rows(
        stored_bills.price_log, "client_id", "type_id", "source_name"
    ) == [(2, 20, "usages"), (3, 20, "branch")]
    single_client_df = calculate_bills(
        source(spark), scope=Scope.of_month(2021, 3, 2), policy="partial"
    ).stacked()
    assert collect_sorted_rows(
        stored_bills.stacked().filter("client_id = 2").drop("id", "parent_id")
    ) == collect_sorted_rows(single_client_df.drop("id", "parent_id"))
    skipped_requests = collect_sorted_rows(
        ledger.read(SKIPPED_REQUESTS), "request_id", "reason"
    )
    assert skipped_requests == [
        (10, "unknown source"),
        (11, "unknown policy"),
        (12, "no month"),
    ]


def test_notices_describe_price_log_and_list_all_missing_prices(
    spark, ledger, tmp_path
):
    backfill(ledger, source(spark))
    initial_snapshot = ledger.snapshot()
    notices_df = write_notices(
        ledger, source(spark), str(tmp_path / "march"), [Period(2021, 3)]
    )
    assert collect_sorted_rows(notices_df, "client_id", "type_id", "to_supply") == [
        (2, 20, [(2, 20, 2)]),
        (3, 10, [(1, 10, 1), (2, 20, 1)]),
    ]
    assert (
        "2021-03-05 00:00:00 to 2021-03-09 00:00:00"
        in notices_df.filter("client_id = 2").first().message
    )
    assert write_notices(
        ledger, source(spark), str(tmp_path / "clean"), [Period(2020, 3)]
    ).isEmpty()
    assert ledger.snapshot() == initial_snapshot
