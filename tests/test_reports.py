"""Tests comparing reports on sample usage and synthetic client histories with hand-calculated results."""

from datetime import date

from meterbook import schemas
from meterbook.analytics import accounts
from meterbook.operators import lookups, previews
from meterbook.operators.aggregates import build_rollup_hierarchy, item_groups
from tests.builders import SAMPLE_USAGES, at, collect_sorted_rows, table, usages

# Client 1 totals 20.5 for March 2021, 9 for March 2020 and 0 for April. Client 2 totals 14.5 for March, and
# partial billing stops after two items that cost 1.5. Client 3's March contains only two unpriced items.
THREE_CLIENT_USAGES = SAMPLE_USAGES[:14]


def make_usage_history(spark, *bills: tuple):
    """Build a DataFrame with one usage row per (client ID, month of 2021, cost, type ID) tuple."""
    rows = [
        (0, client_id, type_id, f"2021-0{month}-27", cost, 1, "1")
        for client_id, month, cost, type_id in bills
    ]
    return usages(spark, rows)


def test_compare_policies_summarizes_bills_and_logs_per_policy(spark):
    impact_df = previews.compare_policies(
        item_groups(usages(spark, THREE_CLIENT_USAGES))
    )
    assert collect_sorted_rows(
        impact_df.filter("bill_year = 2021 AND bill_month = 3").drop(
            *schemas.PERIOD_KEYS
        )
    ) == [
        ("partial", 3, 5, 2, 35, 22),
        ("reject", 1, 3, 2, 20.5, 20.5),
        ("zero_fill", 3, 10, 3, 35, 35),
    ]


def test_preview_reports_outcome_per_request(spark):
    request_params = [
        (2021, 3, None, None, None),
        (2021, 3, None, " USAGES", "zero_fill"),
        (2021, 3, 2, "", "Partial"),
        (None, 3, 1, None, None),
        (2021, 3, 1, "elsewhere", None),
        (2021, 3, 1, None, "skip"),
    ]
    requests_df = table(
        spark,
        schemas.BILL_REQUESTS,
        [(n, "2021-04-01", *row) for n, row in enumerate(request_params)],
    )
    outcomes_df = previews.request_outcomes(
        requests_df,
        {"usages": item_groups(usages(spark, THREE_CLIENT_USAGES))},
        "usages",
    )
    assert [row[1:] for row in collect_sorted_rows(outcomes_df)] == [
        ("ok", 1, 2, 20.5),
        ("ok", 3, 3, 35),
        ("ok", 1, 1, 14.5),
        ("ok", 0, 0, 0),
        *[("refused", None, None, None)] * 2,
    ]


def test_null_lookup_parameter_acts_as_wildcard(spark):
    scopes = [
        (None, None, None, None),
        (None, 3, 1, None),
        (2021, None, None, 2),
        (2021, 13, None, None),
    ]
    lookups_df = table(
        spark, schemas.USAGE_LOOKUPS, [(n, *scope) for n, scope in enumerate(scopes)]
    )
    assert collect_sorted_rows(
        lookups.lookup_usage_summaries(lookups_df, usages(spark, THREE_CLIENT_USAGES))
    ) == [
        (0, 14, 3, at("2020-03-10"), at("2021-04-01"), 44),
        (1, 5, 1, at("2020-03-10"), at("2021-03-31 23:59:59"), 29.5),
        (2, 6, 3, at("2021-03-04"), at("2021-03-31 23:59:59"), 13),
        (3, 0, 0, None, None, 0),
    ]


def test_hierarchy_distinguishes_missing_price_from_rollup_null(spark):
    hierarchy_df = build_rollup_hierarchy(
        item_groups(usages(spark, SAMPLE_USAGES[7:11]))
    )
    assert collect_sorted_rows(
        hierarchy_df,
        "level",
        "type_id",
        "price",
        "first_usage_date",
        "quantity",
        "cost",
        "usage_count",
    ) == [
        ("item", 20, 0, at("2021-03-12"), 1, 0, 1),
        ("item", 20, None, at("2021-03-05"), 5, 0, 2),
        ("item", 30, 4, at("2021-03-14"), 2, 8, 1),
        ("subtotal", None, None, None, 8, 8, 4),
        ("total", None, None, at("2021-03-05"), None, 8, 4),
    ]


def test_bill_shock_exceeds_prior_three_month_total_and_reports_largest_increase(spark):
    baseline_bills = [
        (client_id, month, 10, 1)
        for client_id in (1, 2, 3)
        for month in (1, 2, 3)
        if (client_id, month) != (3, 2)
    ]
    history_df = make_usage_history(
        spark,
        *baseline_bills,
        (1, 4, 20, 1),
        (1, 4, 11, 2),
        (2, 4, 30, 1),
        (3, 4, 99, 1),
    )
    assert collect_sorted_rows(accounts.detect_bill_shocks(history_df)) == [
        (2021, 4, 1, 31, 30, 2, 11)
    ]


def test_daily_accrual_fills_date_gaps_through_month_end(spark):
    rows = [
        (1, 1, 1, "2021-02-25 23:59:59", 2, 1, "3"),
        (2, 1, 1, "2021-02-27", 1, 1, None),
    ]
    assert collect_sorted_rows(
        accounts.compute_daily_accrual(usages(spark, rows)).drop("client_id")
    ) == [
        (date(2021, 2, 25), 6, 6, False),
        (date(2021, 2, 26), 0, 6, False),
        (date(2021, 2, 27), 0, 6, True),
        (date(2021, 2, 28), 0, 6, True),
    ]
