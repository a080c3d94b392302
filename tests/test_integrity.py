"""Tests for integrity checks and table maintenance, using deliberately corrupted bills."""

import json

import pytest

from meterbook import Scope, calculate_bills, verify_bills
from meterbook.operators import integrity
from meterbook.operators.upkeep import deduplicate_reruns
from meterbook.plans.closing import VerificationError
from tests.builders import (
    SAMPLE_USAGES,
    collect_sorted_rows,
    source,
    usages,
    collect_sorted_values,
)


@pytest.fixture(scope="module")
def bills(spark):
    return calculate_bills(
        source(spark), scope=Scope.of_month(2021, 3), policy="zero_fill"
    )


def test_nulls_are_counted_per_column(spark):
    assert collect_sorted_rows(
        integrity.count_nulls(usages(spark), ["id", "price"])
    ) == [("id", 17, 0), ("price", 17, 5)]


def test_distinguishes_exact_duplicates_from_key_conflicts(spark):
    null_id_row = (None, *SAMPLE_USAGES[0][1:])
    rows = [
        *SAMPLE_USAGES,
        SAMPLE_USAGES[4],
        (1, *SAMPLE_USAGES[1][1:]),
        null_id_row,
        null_id_row,
    ]
    assert collect_sorted_rows(
        integrity.find_duplicate_keys(usages(spark, rows), ["id"])
    ) == [(1, 2, 2), (5, 2, 1), (None, 2, 1)]


def test_verification_reports_all_violated_constraints(bills):
    corrupted_bills = bills._replace(
        totals=bills.totals.filter("id != 2"),
        items=bills.items.union(bills.items.filter("id = 1")),
        price_log=bills.price_log.replace("usages", None),
    )
    with pytest.raises(VerificationError) as exc_info:
        verify_bills(corrupted_bills)
    assert str(exc_info.value).split("; ") == [
        "'every linked total exists' (violations: 1)",
        "'item ids are unique' (violations: 1)",
        "'price_log.source_name is required' (violations: 3)",
    ]


def test_partial_bill_rollup_mismatches_are_explained_by_price_log(spark, bills):
    assert integrity.find_rollup_mismatches(bills).isEmpty()
    partial_bills = calculate_bills(
        source(spark), scope=Scope.of_month(2021, 3, 2), policy="partial"
    )
    assert collect_sorted_rows(integrity.find_rollup_mismatches(partial_bills)) == [
        ("subtotal_cost", 2, 8, 0, True),
        ("subtotal_quantity", 2, 8, 1, True),
        ("total_cost", 1, 14.5, 9.5, True),
    ]


def test_deduplicate_reruns_returns_valid_bills_and_is_idempotent(ledger, bills):
    ledger.append(bills)
    ledger.append(bills)
    deduplicated_bills, removed_df = deduplicate_reruns(ledger.bills())
    assert collect_sorted_rows(
        removed_df.filter("level = 'total'"), "id", "kept_total_id"
    ) == [(n, n + 5) for n in range(1, 6)]
    assert collect_sorted_values(deduplicated_bills.items, "id") == list(range(13, 25))
    verify_bills(deduplicated_bills)
    assert deduplicate_reruns(deduplicated_bills)[1].isEmpty()
