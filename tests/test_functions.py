"""Tests for exact monetary arithmetic and timezone-independent date functions."""

from bisect import bisect_left
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col

from meterbook import Period
from meterbook.functions.arrays import long_array, with_count_below
from meterbook.functions.money import (
    group_cost,
    line_cost,
    subtract_money,
    plus,
    weighted_sum_sort_key,
)
from meterbook.functions.periods import (
    hour_start,
    month_number,
    recency,
    year_and_month,
)
from meterbook.schemas import (
    TIMESTAMP_NTZ,
    LONG,
    MONEY,
    PERIOD_KEY_SCHEMA,
    PRICE,
    QUANTITY,
    QUANTITY_SUM,
    build_schema,
)
from tests.builders import at, collect_sorted_rows, table

MAX_DECIMAL = Decimal("999999999999.999999")
HUGE = Decimal("8" * 26 + ".999999999999")
TINY = Decimal("1E-12")


def decimals(precision: int, places: int):
    return st.integers(1 - 10**precision, 10**precision - 1).map(
        lambda unscaled: Decimal(f"{unscaled}E-{places}")
    )


def pairs(left, right):
    return st.lists(st.tuples(left, right), min_size=30, max_size=60)


@settings(max_examples=4, deadline=None, database=None)
@given(pairs(decimals(18, 6), st.none() | decimals(18, 6)))
@example([(MAX_DECIMAL, -MAX_DECIMAL), (Decimal("0.000001"), Decimal("0.000001"))])
def test_line_cost_is_exact(spark, rows):
    result_df = table(spark, build_schema(quantity=QUANTITY, price=PRICE), rows).select(
        "*", line_cost()
    )
    for quantity, price, cost in result_df.collect():
        assert Fraction(cost) == Fraction(quantity) * Fraction(price or 0)


@settings(max_examples=4, deadline=None, database=None)
@given(pairs(decimals(24, 6), st.none() | decimals(13, 6)))
@example(
    [
        (Decimal("-9999999999999.999999"), MAX_DECIMAL),
        (Decimal("-0.000001"), Decimal("0.000001")),
    ]
)
@example([(Decimal("99999999999999.999999"), MAX_DECIMAL)])
def test_group_cost_is_exact(spark, rows):
    result_df = table(
        spark, build_schema(quantity=QUANTITY_SUM, price=PRICE), rows
    ).select("*", group_cost())
    assert result_df.schema[-1].dataType == MONEY
    for quantity, price, cost in result_df.collect():
        assert Fraction(cost) == Fraction(quantity) * Fraction(price or 0)


@settings(max_examples=4, deadline=None, database=None)
@given(pairs(decimals(34, 12), decimals(37, 12)))
@example(
    [
        (HUGE, TINY),
        (TINY, HUGE),
        (HUGE.copy_negate(), Decimal("1E25")),
        (HUGE, Decimal("-0.999999999999")),
    ]
)
def test_money_arithmetic_preserves_twelve_decimal_places(spark, rows):
    amounts_df = table(spark, build_schema(a=MONEY, b=MONEY), rows)
    result_df = amounts_df.orderBy(weighted_sum_sort_key((200, "a"), (-3, "b"))).select(
        "a", "b", plus("a", "b"), subtract_money("a", "b")
    )
    assert {field.dataType for field in result_df.schema} == {MONEY}
    results = [list(map(Fraction, row)) for row in result_df.collect()]
    assert all(
        [total, difference] == [a + b, a - b] for a, b, total, difference in results
    )
    assert results == sorted(results, key=lambda row: 200 * row[0] - 3 * row[1])


def test_money_overflow_raises(spark):
    with pytest.raises(ArithmeticException):
        table(spark, build_schema(a=MONEY), [("9" * 26,)]).select(
            plus("a", "a")
        ).collect()


@pytest.mark.parametrize(
    "year, month", [(None, 3), (2021, None), (2021, 0), (2021, 13), (0, 1)]
)
def test_exists_is_false_for_invalid_periods(year, month):
    assert not Period(year, month).exists


def test_month_numbers_round_trip_across_year_boundary(spark):
    months = Period(2020, 11).through(Period(2021, 2))
    assert months == [(2020, 11), (2020, 12), (2021, 1), (2021, 2)]
    month_numbers_df = table(spark, PERIOD_KEY_SCHEMA, months).select(
        month_number().alias("number")
    )
    assert collect_sorted_rows(
        month_numbers_df.select("number", *year_and_month("number"))
    ) == [(month.number, *month) for month in months]


def test_hour_start_handles_timestamps_in_dst_gap(spark):
    timestamps_df = table(
        spark,
        build_schema(clock=TIMESTAMP_NTZ),
        [("2021-03-14 02:30:00",), ("2021-03-28 02:59:59",)],
    )
    assert collect_sorted_rows(timestamps_df.select(hour_start("clock"))) == [
        (at("2021-03-14 02:00"),),
        (at("2021-03-28 02:00"),),
    ]


def test_recency_orders_by_timestamp_then_id(spark):
    dst_timestamps = [
        f"2021-03-28 {time}"
        for time in ["01:59:59", "02:30", "02:30:00.000001", "03:00"]
    ]
    timestamps = ["1900-01-01", *dst_timestamps, "9000-01-01"]
    expected = [
        (at(timestamp), usage_id)
        for timestamp in timestamps
        for usage_id in [-(2**63), -1, 0, 2**63 - 1]
    ]
    df = table(spark, build_schema(u_date=TIMESTAMP_NTZ, id=LONG), reversed(expected))
    assert [tuple(row) for row in df.orderBy(recency()).collect()] == expected


@pytest.mark.parametrize("bounds", [[], [5], [2, 2, 7], list(range(0, 64, 4))])
def test_count_below_matches_bisect_left(spark, bounds):
    result_df = with_count_below(
        spark.range(-1, 70), "below", col("id"), long_array(bounds), len(bounds)
    )
    assert collect_sorted_rows(result_df) == [
        (value, bisect_left(bounds, value)) for value in range(-1, 70)
    ]
