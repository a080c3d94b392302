"""Builders for small test tables. All data is synthetic."""

from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType, TimestampNTZType

from meterbook import LocalSource, schemas

# id, client, type, time, quantity, unit, price
SAMPLE_USAGES = [
    # Client 1: a price that changes and reverts, two units, and both month boundaries.
    (1, 1, 10, "2021-03-01 00:00:00", "2", 1, "1.5"),
    (2, 1, 10, "2021-03-15 12:30:00", "4", 1, "2"),
    (3, 1, 10, "2021-03-20 08:00:00", "3", 1, "1.5"),
    (4, 1, 20, "2021-03-31 23:59:59", "0.5", 2, "10"),
    (5, 1, 10, "2021-04-01 00:00:00", "7", 1, None),
    (6, 1, 10, "2020-03-10", "9", 1, "1"),
    # Client 2: a null price alongside a zero price, with items and units that sort before and after it.
    (7, 2, 10, "2021-03-02", "1", 1, "1.5"),
    (8, 2, 20, "2021-03-05", "2", 2, None),
    (9, 2, 20, "2021-03-09", "3", 2, None),
    (10, 2, 20, "2021-03-12", "1", 2, "0"),
    (11, 2, 30, "2021-03-14", "2", 2, "4"),
    (12, 2, 40, "2021-03-18", "1", 3, "5"),
    # Client 3: only two items, both unpriced.
    (13, 3, 10, "2021-03-03", "5", 1, None),
    (14, 3, 20, "2021-03-04", "6", 2, None),
    # Client 4: a charge and its reversal. Client 5: the smallest possible cost.
    (15, 4, 10, "2021-03-06", "5", 1, "1.5"),
    (16, 4, 10, "2021-03-07", "-5", 1, "1.5"),
    (17, 5, 10, "2021-03-08", "0.000001", 1, "0.000001"),
]


def at(clock: str) -> datetime:
    return datetime.fromisoformat(clock)


def make_arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows, parsing decimals and timestamps given as strings."""

    def coerce_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(value)
        return (
            at(value)
            if isinstance(data_type, TimestampNTZType) and isinstance(value, str)
            else value
        )

    records = [
        {
            field.name: coerce_value(value, field.dataType)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def usages(
    spark: SparkSession, rows: Iterable[tuple] = tuple(SAMPLE_USAGES)
) -> DataFrame:
    return table(spark, schemas.USAGES, rows)


def make_bulk_usages(spark: SparkSession, num_rows: int) -> DataFrame:
    """Generate one month of usage with ten rows per client, each a distinct item. Half the rows are unpriced."""
    return spark.range(num_rows).selectExpr(
        "id",
        f"id % {num_rows // 10} AS client_id",
        f"id div {num_rows // 10} AS type_id",
        "TIMESTAMP_NTZ '2021-03-01 00:00:00' AS u_date",
        "CAST(1 AS DECIMAL(18,6)) AS quantity",
        "1L AS unit_of_measure",
        f"CAST(nullif(id div {num_rows // 10} % 2, 0) AS DECIMAL(18,6)) AS price",
    )


def source(
    spark: SparkSession,
    rows: Iterable[tuple] = tuple(SAMPLE_USAGES),
    name: str = "usages",
) -> LocalSource:
    return LocalSource(name, usages(spark, rows))


def make_delivery_lines(
    raw_lines: Iterable[str | None], first_line_id: int = 1
) -> list[tuple]:
    return [
        (line_id, "delivery.csv", "2021-06-01", text)
        for line_id, text in enumerate(raw_lines, first_line_id)
    ]


def make_upsert_change(
    change_id: int, row: tuple, changed_at: str = "2021-04-05"
) -> tuple:
    """Build a change record that upserts ``row`` by usage id."""
    return (change_id, changed_at, False, *row)


def make_delete_change(
    change_id: int, usage_id: int, changed_at: str = "2021-04-05"
) -> tuple:
    return (
        change_id,
        changed_at,
        True,
        usage_id,
        *[None] * len(schemas.USAGE_VALUE_COLUMNS),
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls last."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]
