"""Tests for the billing rules, using hand-calculated results and property-based checks."""

from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterbook import Policy, Scope, calculate_bills, schemas
from tests.builders import at, collect_sorted_rows, source, table, collect_sorted_values

MARCH = Scope.of_month(2021, 3)

# Each expected row ends with the policies that produce it: z = zero_fill, r = reject, p = partial.
# client, first usage, last usage, cost
EXPECTED_TOTALS = [
    (1, at("2021-03-01"), at("2021-03-31 23:59:59"), 20.5, "zrp"),
    (2, at("2021-03-02"), at("2021-03-18"), 14.5, "zp"),
    (3, at("2021-03-03"), at("2021-03-04"), 0, "zp"),
    (4, at("2021-03-06"), at("2021-03-07"), 0, "zrp"),
    (5, at("2021-03-08"), at("2021-03-08"), Decimal("1E-12"), "zrp"),
]
# client, unit, quantity, cost
EXPECTED_SUBTOTALS = [
    (1, 1, 9, 15.5, "zrp"),
    (1, 2, 0.5, 5, "zrp"),
    (2, 1, 1, 1.5, "zp"),
    (2, 2, 8, 8, "zp"),
    (2, 3, 1, 5, "z"),
    (3, 1, 5, 0, "zp"),
    (3, 2, 6, 0, "z"),
    (4, 1, 0, 0, "zrp"),
    (5, 1, Decimal("1E-6"), Decimal("1E-12"), "zrp"),
]
# client, unit, type, price, quantity, cost
EXPECTED_ITEMS = [
    (1, 1, 10, 1.5, 5, 7.5, "zrp"),
    (1, 1, 10, 2, 4, 8, "zrp"),
    (1, 2, 20, 10, 0.5, 5, "zrp"),
    (2, 1, 10, 1.5, 1, 1.5, "zp"),
    (2, 2, 20, 0, 1, 0, "zp"),
    (2, 2, 20, 0, 5, 0, "z"),
    (2, 2, 30, 4, 2, 8, "z"),
    (2, 3, 40, 5, 1, 5, "z"),
    (3, 1, 10, 0, 5, 0, "z"),
    (3, 2, 20, 0, 6, 0, "z"),
    (4, 1, 10, 1.5, 0, 0, "zrp"),
    (5, 1, 10, Decimal("1E-6"), Decimal("1E-6"), Decimal("1E-12"), "zrp"),
]
# client, unit, type, first usage, last usage, quantity, row count
EXPECTED_PRICE_LOG = [
    (2, 2, 20, at("2021-03-05"), at("2021-03-09"), 5, 2, "zrp"),
    (3, 1, 10, at("2021-03-03"), at("2021-03-03"), 5, 1, "zrp"),
    (3, 2, 20, at("2021-03-04"), at("2021-03-04"), 6, 1, "z"),
]


@pytest.mark.parametrize("policy", Policy)
def test_sample_month_matches_expected_bills(spark, thin_slices, policy):
    def filter_by_policy(rows):
        return [row[:-1] for row in rows if policy.value[0] in row[-1]]

    def filter_and_add_ids(rows):
        return [(row_id, *row) for row_id, row in enumerate(filter_by_policy(rows), 1)]

    bills = calculate_bills(source(spark), scope=MARCH, policy=policy)
    total_ids = {row[1]: row[0] for row in filter_and_add_ids(EXPECTED_TOTALS)}
    subtotal_ids = {row[1:3]: row[0] for row in filter_and_add_ids(EXPECTED_SUBTOTALS)}

    assert collect_sorted_rows(
        bills.totals, "id", "client_id", *schemas.DATE_RANGE_COLUMNS, "cost"
    ) == filter_and_add_ids(EXPECTED_TOTALS)
    assert collect_sorted_rows(
        bills.subtotals,
        "id",
        "client_id",
        "unit_of_measure",
        "quantity",
        "cost",
        "bill_total_id",
    ) == [(*row, total_ids[row[1]]) for row in filter_and_add_ids(EXPECTED_SUBTOTALS)]
    item_columns = [
        "id",
        "client_id",
        "unit_of_measure",
        "type_id",
        "price",
        "quantity",
        "cost",
        "bill_subtotal_id",
    ]
    assert collect_sorted_rows(bills.items, *item_columns) == [
        (*row, subtotal_ids[row[1:3]]) for row in filter_and_add_ids(EXPECTED_ITEMS)
    ]
    assert collect_sorted_rows(bills.price_log) == [
        (2021, 3, *row, "usages", "LOCAL")
        for row in filter_by_policy(EXPECTED_PRICE_LOG)
    ]


def test_default_policy_rejects_bills_with_missing_prices(spark):
    assert collect_sorted_values(
        calculate_bills(source(spark), scope=MARCH).totals, "client_id"
    ) == [1, 4, 5]


def test_client_filter_bills_each_listed_client_once(spark):
    clients_df = table(
        spark,
        schemas.build_schema(client_id=schemas.LONG),
        [(2,), (2,), (None,), (99,), (4,)],
    )
    bills = calculate_bills(
        source(spark), scope=Scope.of_month(2021, 3, clients_df), policy="zero_fill"
    )
    assert collect_sorted_rows(bills.totals, "client_id", "cost") == [(2, 14.5), (4, 0)]


def test_items_are_aggregated_across_sources_and_logged_per_source(spark):
    rows = [
        (1, 1, 10, "2021-03-01", "2", 1, "3"),
        (2, 1, 20, "2021-03-02", "5", 1, None),
    ]
    bills = calculate_bills(
        source(spark, rows, "main"), source(spark, rows, "branch"), policy="zero_fill"
    )
    assert collect_sorted_rows(bills.items, "type_id", "quantity", "cost") == [
        (10, 4, 12),
        (20, 10, 0),
    ]
    assert collect_sorted_rows(bills.price_log, "source_name", "quantity") == [
        ("branch", 5),
        ("main", 5),
    ]


USAGE_VALUES = st.tuples(
    st.integers(1, 6),
    st.integers(1, 3),
    st.datetimes(at("2021-02-27"), at("2021-03-02")),
    st.decimals(-1000, 1000, places=6),
    st.integers(1, 3),
    st.sampled_from([None, "0", "0.000001", "1.5", "1.5", "2", "-2", "999.999999"]),
)


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(USAGE_VALUES, min_size=10, max_size=60))
def test_every_client_month_is_either_billed_in_full_or_logged(spark, values):
    bills = calculate_bills(
        source(spark, [(usage_id, *row) for usage_id, row in enumerate(values)])
    )
    totals, subtotals, items, price_log = (df.collect() for df in bills)

    expected_costs, rejected_keys = Counter(), set()
    for client_id, _, timestamp, quantity, _, price in values:
        expected_costs[timestamp.month, client_id] += quantity * Decimal(price or 0)
        if price is None:
            rejected_keys.add((timestamp.month, client_id))
    assert sorted((row.bill_month, row.client_id) for row in price_log) == sorted(
        rejected_keys
    )
    assert {(row.bill_month, row.client_id): row.cost for row in totals} == {
        bill_key: cost
        for bill_key, cost in expected_costs.items()
        if bill_key not in rejected_keys
    }

    for parents, children, foreign_key in [
        (totals, subtotals, "bill_total_id"),
        (subtotals, items, "bill_subtotal_id"),
    ]:
        cost_by_parent = Counter()
        for child in children:
            cost_by_parent[child[foreign_key]] += child.cost
        assert dict(cost_by_parent) == {parent.id: parent.cost for parent in parents}
        assert sorted(child.id for child in children) == list(
            range(1, len(children) + 1)
        )
