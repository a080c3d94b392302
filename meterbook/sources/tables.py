"""Read input tables from a data directory and conform external tables to the usage schema."""

import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructField, StructType, TimestampType

from meterbook import schemas

INPUT_TABLES = {
    "usages": schemas.USAGES,
    "branch_usages": schemas.USAGES,
    "usage_lines": schemas.USAGE_LINES,
    "usage_changes": schemas.USAGE_CHANGES,
    "bill_requests": schemas.BILL_REQUESTS,
    "usage_lookups": schemas.USAGE_LOOKUPS,
    "bill_total": schemas.ARCHIVED_TOTALS,
    "bill_subtotal": schemas.ARCHIVED_SUBTOTALS,
    "bill_item": schemas.ARCHIVED_ITEMS,
    "log_missing_prices": schemas.ARCHIVED_PRICE_LOG,
}
# Portable SQL predicate matching usage rows with a null in any required column.
INCOMPLETE_USAGE_PREDICATE = " OR ".join(
    f"{name} IS NULL" for name in ["id", *schemas.REQUIRED_USAGE_VALUE_COLUMNS]
)


class SourceError(ValueError):
    """Raised when a source or link is malformed, unknown, or does not contain the expected data."""


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of ``INPUT_TABLES`` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_usages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the main usage table in ``data_dir`` with its declared schema."""
    return read_table(spark, data_dir, "usages")


def read_external_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with an inferred schema, raising :class:`SourceError` if it cannot be read."""
    try:
        return spark.read.parquet(path)
    except (AnalysisException, Py4JJavaError) as error:
        raise SourceError(f"no Parquet table can be read at {path!r}") from error


def conform_to_schema(
    df: DataFrame, schema: StructType, time_zone: str | None = None
) -> DataFrame:
    """Select and cast the columns of an external table to match ``schema`` exactly.

    A lossy numeric cast, such as a fractional id or a seventh decimal place, fails the job. ``TimestampType``
    columns require ``time_zone`` to determine their local time and therefore their billing month. Columns
    that already have the target type are not cast, which preserves predicate pushdown.
    """
    source_fields = {field.name.lower(): field for field in df.schema}
    if missing_cols := [
        name for name in schema.fieldNames() if name not in source_fields
    ]:
        raise SourceError(f"the source lacks the columns {', '.join(missing_cols)}")
    return df.selectExpr(
        *[
            f"{_lossless_cast_expr(source_fields[field.name], field, time_zone)} AS {field.name}"
            for field in schema
        ]
    )


def conform_usages(df: DataFrame, time_zone: str | None = None) -> DataFrame:
    """Apply :func:`conform_to_schema` to a usage table, keeping its period partition columns if present."""
    has_period_cols = set(schemas.PERIOD_KEYS) <= set(df.columns)
    return conform_to_schema(
        df,
        (
            schemas.build_schema(schemas.USAGES, schemas.PERIOD_KEY_SCHEMA)
            if has_period_cols
            else schemas.USAGES
        ),
        time_zone,
    )


def _lossless_cast_expr(
    source_field: StructField, target_field: StructField, time_zone: str | None
) -> str:
    if source_field.dataType == target_field.dataType:
        return source_field.name
    if (
        isinstance(source_field.dataType, TimestampType)
        and target_field.dataType == schemas.TIMESTAMP_NTZ
    ):
        if not re.fullmatch(r"[\w/:+-]+", time_zone or ""):
            raise SourceError(
                f"column {target_field.name} holds instants; name the time zone in which they are billed"
            )
        utc_expr = f"timestampadd(MICROSECOND, unix_micros({source_field.name}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
        return f"convert_timezone('UTC', '{time_zone}', {utc_expr})"
    target_type = target_field.dataType.simpleString()
    cast_expr = f"CAST({source_field.name} AS {target_type})"
    if not isinstance(target_field.dataType, NumericType):
        return cast_expr
    if not isinstance(source_field.dataType, NumericType):
        raise SourceError(
            f"column {target_field.name} is {source_field.dataType.simpleString()}, not a number"
        )
    is_lossless_expr = f"CAST({cast_expr} AS {source_field.dataType.simpleString()}) <=> {source_field.name}"
    return f"if({is_lossless_expr}, {cast_expr}, raise_error('a value of {target_field.name} does not fit {target_type}'))"
