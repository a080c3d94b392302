"""Tests for ledger writes across repeated, partial, interrupted and concurrent runs."""

from functools import partial
from pathlib import Path

import duckdb
import pytest

from meterbook import (
    Period,
    Scope,
    bill_month_by_month,
    calculate_bills,
    run_billing,
    verify_bills,
)
from meterbook.queries.reruns import FaultInjectingLedger, InjectedFailure
from meterbook.runtime import run_concurrently
from meterbook.sources.tables import SourceError
from tests.builders import (
    SAMPLE_USAGES,
    collect_sorted_rows,
    source,
    usages,
    collect_sorted_values,
)

MARCH = Period(2021, 3)
SAMPLE_MONTHS = [Period(2020, 3), MARCH, Period(2021, 4)]


@pytest.fixture(scope="module")
def march_bills(spark):
    return calculate_bills(source(spark), scope=Scope([MARCH]), policy="zero_fill")


@pytest.fixture(scope="module")
def all_bills(spark):
    return calculate_bills(source(spark), policy="zero_fill")


@pytest.fixture
def run(spark, ledger):
    return partial(
        run_billing,
        spark,
        year=2021,
        month=3,
        output=ledger.root.path,
        source=source(spark),
    )


def test_stored_bills_match_calculated_bills(ledger, all_bills):
    ledger.append(all_bills)
    for stored_df, calculated_df in zip(ledger.bills(), all_bills):
        assert stored_df.dtypes == calculated_df.dtypes
        assert collect_sorted_rows(stored_df) == collect_sorted_rows(calculated_df)


def test_single_month_read_prunes_other_partitions(ledger, all_bills):
    ledger.append(all_bills)
    for df in ledger.bills([MARCH]):
        assert df.inputFiles() and all(
            "/bill_year=2021/bill_month=3/" in path for path in df.inputFiles()
        )


def test_appending_twice_duplicates_bills_with_new_ids(ledger, march_bills, run):
    ledger.append(march_bills)
    bills = run(policy="zero_fill", mode="append")
    assert collect_sorted_values(bills.totals, "id") == list(range(1, 11))
    assert collect_sorted_values(bills.items, "id") == list(range(1, 25))
    assert (
        min(collect_sorted_values(bills.subtotals.filter("id > 9"), "bill_total_id"))
        == 6
    )
    assert (
        min(collect_sorted_values(bills.items.filter("id > 12"), "bill_subtotal_id"))
        == 10
    )


def test_new_ids_skip_ids_referenced_by_orphan_rows(ledger, march_bills):
    ledger.adopt(march_bills._replace(totals=march_bills.totals.filter("id < 4")))
    ledger.append(march_bills)
    assert collect_sorted_values(ledger.bills().totals, "id") == [
        1,
        2,
        3,
        6,
        7,
        8,
        9,
        10,
    ]
    with pytest.raises(ValueError, match="already holds bills"):
        ledger.adopt(march_bills)


def test_replace_is_idempotent_and_preserves_other_months(
    ledger, all_bills, march_bills
):
    ledger.append(all_bills)
    for _ in range(2):
        ledger.replace(march_bills, Scope([MARCH]))
    stored_df = ledger.bills().stacked()
    original_df = all_bills.stacked()
    assert collect_sorted_rows(
        stored_df.drop("id", "parent_id")
    ) == collect_sorted_rows(original_df.drop("id", "parent_id"))
    other_months_filter = "bill_year = 2020 OR bill_month = 4"
    assert collect_sorted_rows(
        stored_df.filter(other_months_filter)
    ) == collect_sorted_rows(original_df.filter(other_months_filter))
    verify_bills(ledger.bills())


def test_external_parquet_readers_see_each_current_bill_once(
    spark, ledger, march_bills, run
):
    for _ in range(2):
        ledger.replace(march_bills, Scope([MARCH]))
    stored_bills = run(clients=2, policy="partial")
    for name, df in stored_bills._asdict().items():
        assert collect_sorted_rows(
            spark.read.parquet(ledger.root / name), *df.columns
        ) == collect_sorted_rows(df)
    duckdb_rows = duckdb.sql(
        f"SELECT client_id, cost FROM '{ledger.root / 'totals'}/*/*/*.parquet' ORDER BY ALL"
    ).fetchall()
    assert duckdb_rows == collect_sorted_rows(march_bills.totals, "client_id", "cost")


@pytest.mark.parametrize("place", range(6))
def test_run_fails_on_null_in_required_usage_column(
    spark, ledger, run, tmp_path, place
):
    invalid_row = [
        None if index == place else value
        for index, value in enumerate((99, 1, 10, "2021-03-01", "1", 1, "1"))
    ]
    usages(spark, [*SAMPLE_USAGES, invalid_row]).write.parquet(str(tmp_path / "usages"))
    with pytest.raises(SourceError, match="lacks a required value"):
        run(source=tmp_path / "usages", clients=1 if place % 2 else None)
    assert not ledger.root.exists()


def test_deleted_bill_ids_are_not_reused(spark, ledger, march_bills, run):
    ledger.append(march_bills)
    run(source=source(spark, []))
    ledger.append(march_bills)
    assert collect_sorted_values(ledger.bills().totals, "id") == [6, 7, 8, 9, 10]


def test_replacing_one_client_preserves_other_clients(ledger, march_bills, run):
    ledger.append(march_bills)
    stored_df = run(clients=3, policy="reject").stacked()
    assert collect_sorted_rows(
        stored_df.filter("client_id = 3"), "level", "type_id"
    ) == [("log", 10)]
    assert collect_sorted_rows(
        stored_df.filter("client_id != 3")
    ) == collect_sorted_rows(march_bills.stacked().filter("client_id != 3"))


@pytest.mark.parametrize(
    "arguments", [{"month": 5}, {"month": 13}, {"year": None}, {"clients": 99}]
)
def test_run_without_matching_usage_returns_no_bills(run, arguments):
    assert run(**arguments).stacked().isEmpty()


@pytest.mark.parametrize(
    "arguments, error",
    [
        ({"source": "no_such_table"}, SourceError),
        ({"policy": "skip"}, ValueError),
        ({"mode": "merge"}, ValueError),
    ],
)
def test_invalid_argument_raises_before_any_write(ledger, run, arguments, error):
    with pytest.raises(error):
        run(**arguments)
    assert not ledger.root.exists()


def test_interrupted_run_resumes_from_last_commit(spark, ledger):
    with pytest.raises(InjectedFailure):
        bill_month_by_month(
            FaultInjectingLedger(spark, ledger.root.path, commits=1),
            source(spark),
            SAMPLE_MONTHS,
        )
    root = Path(ledger.root.path)
    assert list(root.glob("_staged/*/totals/bill_year=2021/bill_month=3/*.parquet"))
    assert not list(root.glob("**/items/bill_year=2021"))
    assert ledger.bills([MARCH]).stacked().isEmpty()

    assert (
        bill_month_by_month(ledger, source(spark), SAMPLE_MONTHS) == SAMPLE_MONTHS[1:]
    )
    assert collect_sorted_rows(ledger.bills().stacked()) == collect_sorted_rows(
        calculate_bills(source(spark)).stacked()
    )
    assert bill_month_by_month(ledger, source(spark), SAMPLE_MONTHS) == []


def test_concurrent_runs_get_distinct_ids(spark, ledger, march_bills):
    run_concurrently(spark, [partial(ledger.append, march_bills)] * 3)
    assert collect_sorted_values(ledger.bills().totals, "id") == list(range(1, 16))
    verify_bills(ledger.bills())
