"""Tests for loading deliveries and merging corrections. The corrupt lines are synthetic test data."""

from decimal import Decimal

import pytest

from meterbook import schemas
from meterbook.operators.delivery import parse_lines
from meterbook.sources.delivery import read_delivery
from meterbook.sources.tables import SourceError
from tests.builders import at, make_delivery_lines, collect_sorted_rows, table, usages

EXPECTED_FAULTS_BY_LINE = {
    "1,2,3,2021-05-01 00:00:00,4,5,6": None,
    " 001 ,2,3, 2020-02-29 23:59:59 ,-0.5,5,  ": None,
    "999999999999999999,2,3,2021-03-28 02:30:00,999999999999.999999,5,-0.000001": None,
    None: "malformed",
    "": "malformed",
    "1,2,3,2021-05-01 00:00:00,4,5": "malformed",
    "1,2,3,2021-05-01 00:00:00,4,5,6,": "malformed",
    "1,2,3,2021-05-01 00:00:00,4,5,6" * 800: "malformed",
    ",,,,,,": "missing",
    "x,2,3, ,4,5,6": "missing",
    "id,client_id,type_id,u_date,quantity,unit_of_measure,price": "bad_value",
    "-1,2,3,2021-05-01 00:00:00,4,5,6": "bad_value",
    "1.0,2,3,2021-05-01 00:00:00,4,5,6": "bad_value",
    "1000000000000000000,2,3,2021-05-01 00:00:00,4,5,6": "bad_value",
    '"1",2,3,2021-05-01 00:00:00,4,5,6': "bad_value",
    "١,2,3,2021-05-01 00:00:00,4,5,6": "bad_value",
    "1,2,3,2021-02-29 00:00:00,4,5,6": "bad_value",
    "1,2,3,2021-05-01 24:00:00,4,5,6": "bad_value",
    "1,2,3,0000-05-01 00:00:00,4,5,6": "bad_value",
    "1,2,3,2021-05-01,4,5,6": "bad_value",
    "1,2,3,2021-05-01 00:00:00,4.,5,6": "bad_value",
    "1,2,3,2021-05-01 00:00:00,+4,5,6": "bad_value",
    "1,2,3,2021-05-01 00:00:00,1000000000000,5,6": "bad_value",
    "1,2,3,2021-05-01 00:00:00,4,5,0.1234567": "bad_value",
    "1,2,3,2021-05-01 00:00:00,4,5,NaN": "bad_value",
    "1,2,3,2021-05-01 00:00:00,4,5,\t6": "bad_value",
    "1,2,3,2021-05-01 00:00:00,4,5,6\n": "bad_value",
}

DELIVERY = [
    "id,client_id,type_id,u_date,quantity,unit_of_measure,price",
    "100,1,10,2021-05-32 00:00:00,1,1,1",
    "100,1,10,2021-05-01 00:00:00,2,1,0.000001",
    "0100,1,10,2021-05-01 00:00:00,3,1,1",
    "17,1,10,2021-05-01 00:00:00,4,1,1",
    "17,1,10,2021-05-01 00:00:00,5,1,1",
    "101,1,10,2021-03-31 23:59:59,6,1,",
]


def lines(spark, raw_lines):
    return table(spark, schemas.USAGE_LINES, make_delivery_lines(raw_lines))


def test_parse_lines_classifies_each_fault(spark):
    parsed_df = parse_lines(lines(spark, EXPECTED_FAULTS_BY_LINE))
    assert (
        dict(collect_sorted_rows(parsed_df, "raw_line", "fault"))
        == EXPECTED_FAULTS_BY_LINE
    )
    assert collect_sorted_rows(parsed_df.select(*schemas.USAGE_COLUMNS).distinct()) == [
        (1, 2, 3, at("2020-02-29 23:59:59"), -0.5, 5, None),
        (1, 2, 3, at("2021-05-01"), 4, 5, 6),
        (
            10**18 - 1,
            2,
            3,
            at("2021-03-28 02:30"),
            Decimal("999999999999.999999"),
            5,
            Decimal("-0.000001"),
        ),
        (None,) * 7,
    ]


def make_parsed_usage(usage_id, quantity="1"):
    return (usage_id, 1, 10, "2021-05-01", quantity, 1, None)


@pytest.mark.parametrize(
    "broken",
    [
        make_parsed_usage(17),
        make_parsed_usage(100, "2"),
        make_parsed_usage(101, None),
        make_parsed_usage(None),
    ],
)
def test_append_with_invalid_row_writes_nothing(spark, usage_store, broken):
    usage_store.append(usages(spark))
    with pytest.raises(SourceError, match=f"usage {broken[0]} "):
        usage_store.append(usages(spark, [make_parsed_usage(100), broken]))
    assert (
        usage_store.usages().count()
        == spark.read.parquet(usage_store.root / "usages").count()
        == 17
    )


def test_line_ids_follow_file_order_across_input_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "512",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    lines_by_file = {
        "a.csv": [f"a{n}" for n in range(300)],
        "b.csv": ["", *[f"b{n}" for n in range(700)]],
    }
    for name, raw_lines in lines_by_file.items():
        (tmp_path / name).write_text("\r\n".join(raw_lines))
    expected = [
        (name, raw_line)
        for name, raw_lines in lines_by_file.items()
        for raw_line in raw_lines
    ]
    actual = collect_sorted_rows(
        read_delivery(spark, tmp_path), "line_id", "file_name", "raw_line"
    )
    assert actual == [(line_id, *line) for line_id, line in enumerate(expected, 1)]
