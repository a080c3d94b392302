"""Edge-case tests for the analytics reports, checked against hand-calculated results."""

import random
from collections import Counter
from datetime import date
from fractions import Fraction
from itertools import combinations, groupby

import pytest

from meterbook.analytics import (
    accounts,
    audit,
    bundles,
    missing_prices,
    prices,
    usage_quality,
)
from tests.builders import at, collect_sorted_rows, usages

pytestmark = pytest.mark.usefixtures("thin_slices")


def make_usage(usage_id, clock="2021-03-01", quantity=1, price="1", client=1, kind=10):
    return (usage_id, client, kind, clock, quantity, 1, price)


def test_finds_id_gaps_regardless_of_row_order(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    ids = [*range(-3, 40), 41, *range(100, 130)]
    random.Random(0).shuffle(ids)
    gaps_df = usage_quality.find_id_gaps(
        usages(spark, [make_usage(usage_id) for usage_id in ids])
    )
    assert collect_sorted_rows(
        gaps_df, "first_missing_id", "last_missing_id", "missing_count"
    ) == [(40, 40, 1), (42, 99, 58)]


def test_duplicates_match_on_all_values_and_distinguish_null_from_zero(spark):
    rows = [make_usage(n, price=None) for n in range(5, 30)] + [
        make_usage(1, price="0"),
        make_usage(2, client=2, price=None),
    ]
    duplicates_df = usage_quality.double_recorded(usages(spark, rows))
    assert collect_sorted_rows(duplicates_df, "id", "original_id") == [
        (n, 5) for n in range(6, 30)
    ]


def test_reversals_match_latest_charge_and_repeats_are_flagged(spark):
    rows = [
        make_usage(1, "2021-02-01", -1),
        make_usage(2, "2021-02-02", -1),
        make_usage(3, "2021-02-02", 1),
        make_usage(4, "2021-02-02", 1),
        make_usage(5, "2021-03-01", -1),
        make_usage(6, "2021-03-01", -1, price=None),
    ]
    reversals_df = usage_quality.match_reversals(usages(spark, rows))
    assert collect_sorted_rows(
        reversals_df, "reversal_id", "status", "charge_id", "crosses_month"
    ) == [
        (1, "unmatched", None, None),
        (2, "matched", 4, False),
        (5, "repeated", 4, True),
        (6, "unmatched", None, None),
    ]


def test_reverting_to_earlier_price_starts_new_interval(spark):
    price_history = ["1", "1", None, None, "0", "1"]
    rows = [
        make_usage(day, f"2021-03-0{day}", day, price)
        for day, price in enumerate(price_history, 1)
    ]
    intervals_df = prices.build_price_intervals(usages(spark, rows))
    assert collect_sorted_rows(
        intervals_df,
        "spell_number",
        "price",
        "first_usage_date",
        "valid_until",
        "usage_count",
        "quantity",
    ) == [
        (1, 1, at("2021-03-01"), at("2021-03-03"), 2, 3),
        (2, None, at("2021-03-03"), at("2021-03-05"), 2, 7),
        (3, 0, at("2021-03-05"), at("2021-03-06"), 1, 5),
        (4, 1, at("2021-03-06"), None, 1, 6),
    ]


@pytest.mark.parametrize("longest", [1, 6, 150])
def test_price_intervals_merge_across_any_number_of_slices(spark, longest):
    rng, price_history = random.Random(longest), []
    while len(price_history) < 500:
        price_history += [rng.choice([None, 0, 1])] * rng.randint(1, longest)
    days = [f"2021-03-{1 + i // 25:02}" for i in range(len(price_history))]
    rows = [
        make_usage(i, day, price=price)
        for i, (day, price) in enumerate(zip(days, price_history))
    ]
    timestamps, expected = [*map(at, days), None], []
    for interval_number, (price, indices) in enumerate(
        groupby(range(len(price_history)), price_history.__getitem__), 1
    ):
        indices = list(indices)
        expected.append(
            (
                interval_number,
                price,
                timestamps[indices[0]],
                timestamps[indices[-1]],
                timestamps[indices[-1] + 1],
                len(indices),
                len(indices),
            )
        )
    intervals_df = prices.build_price_intervals(usages(spark, rows))
    assert (
        collect_sorted_rows(
            intervals_df.drop("client_id", "type_id", "unit_of_measure")
        )
        == expected
    )


def test_outlier_threshold_is_inclusive_at_factor_of_ten_from_lower_median(spark):
    unit_prices = ["0.2", "0.200001", "2", "3", "19.999999", "20", "0", "-500"]
    outliers_df = prices.find_price_outliers(
        usages(
            spark, [make_usage(n, price=price) for n, price in enumerate(unit_prices)]
        )
    )
    assert collect_sorted_rows(outliers_df, "id", "usual_price") == [(0, 2), (5, 2)]


def test_forward_fill_prefers_client_price_over_newer_service_price(spark):
    rows = [
        make_usage(1, "2020-01-01", price=None),
        make_usage(2, "2020-06-01", price="0"),
        make_usage(3, price=None),
        make_usage(4, price=None, client=3),
        make_usage(5, price="7", client=2),
    ]
    filled_df = missing_prices.fill_last_known_price(usages(spark, rows))
    assert collect_sorted_rows(
        filled_df, "id", "basis", "donor_id", "recovered_cost"
    ) == [
        (1, "none", None, None),
        (3, "client", 2, 0),
        (4, "service", 5, 7),
    ]


def test_price_outage_spans_months_but_splits_on_half_priced_day(spark):
    days = ["2021-02-28", "2021-03-01", "2021-03-02", "2021-03-03"]
    rows = [make_usage(n, day, price=None, client=n) for n, day in enumerate(days)] + [
        make_usage(9, "2021-03-02")
    ]
    assert collect_sorted_rows(
        missing_prices.find_price_outages(usages(spark, rows)),
        "first_day",
        "last_day",
        "client_count",
    ) == [
        (date(2021, 2, 28), date(2021, 3, 1), 2),
        (date(2021, 3, 3), date(2021, 3, 3), 1),
    ]


def test_sampling_point_on_boundary_selects_bill_ending_there(spark):
    costs = ["0.499999", "0.000001", "0.999999", "-50", "98.500001"]
    sample_df = audit.monetary_unit_sample(
        usages(
            spark, [make_usage(n, price=cost, client=n) for n, cost in enumerate(costs)]
        )
    )
    assert collect_sorted_rows(sample_df, "client_id", "hits") == [(1, 1), (4, 99)]


def test_sampling_and_bill_shock_detection_are_exact_for_max_amounts(spark):
    max_value = "999999999999"
    rows = [
        make_usage(n, quantity=max_value, price=max_value, client=n // 45)
        for n in range(90)
    ]
    assert collect_sorted_rows(
        audit.monetary_unit_sample(usages(spark, rows)), "client_id", "hits"
    ) == [(0, 50), (1, 50)]

    prior_rows = [
        make_usage(100 + n, f"{month}-01")
        for n, month in enumerate(["2020-12", "2021-01", "2021-02"])
    ]
    other_type_rows = [
        make_usage(200 + n, quantity=max_value, price=max_value, kind=20)
        for n in range(45)
    ]
    shocks_df = accounts.detect_bill_shocks(
        usages(spark, [*rows, *prior_rows, *other_type_rows])
    )
    assert collect_sorted_rows(
        shocks_df, "client_id", "prior_cost", "driver_type_id"
    ) == [(1, 3, 20)]


def test_donor_candidates_exclude_rows_that_cannot_supply_a_price(spark):
    priced_rows = [
        make_usage(day, f"2021-03-0{day}", price=day) for day in range(1, 10)
    ] + [make_usage(20, client=2), make_usage(21, kind=9)]
    unpriced_df = usages(
        spark,
        [
            make_usage(30, "2021-03-04 12:00", price=None),
            make_usage(31, "2021-03-06", price=None),
        ],
    )
    donors_df = missing_prices.find_donor_candidates(
        unpriced_df, usages(spark, priced_rows), ["client_id", "type_id"]
    )
    assert collect_sorted_rows(donors_df, "id", "price") == [(4, 4), (5, 5), (6, 6)]


def test_service_bundles_match_brute_force_itemset_counts(spark):
    rng = random.Random(0)
    baskets = [
        sorted(rng.sample([2, 9, 10, 11, 30, 100], rng.randint(1, 5)))
        for _ in range(49)
    ] + [range(40)]
    rows = [
        make_usage(0, client=client_id, kind=type_id)
        for client_id, basket in enumerate(baskets)
        for type_id in basket
    ] * 2
    counts = Counter(
        bundle
        for basket in baskets
        for size in (2, 3, 4)
        for bundle in combinations(basket, size)
    )
    bundles_df = bundles.find_service_bundles(
        usages(spark, rows), min_support=Fraction(1, 10)
    )
    assert dict(collect_sorted_rows(bundles_df, "bundle", "bill_count")) == {
        ",".join(map(str, bundle)): count
        for bundle, count in counts.items()
        if count >= 5
    }
