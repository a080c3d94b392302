"""Skew-safe DataFrame helpers shared by the corpus operators. None sends a large group to a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from meterbook.operators.joins import join_aggregates, broadcast_if_small
from meterbook.runtime import checkpoint

ROWS_PER_SALT = 20_000


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate a struct once and add its fields to ``df``, replacing columns with the same names."""
    name = unique_column_name(df, "record")
    df = df.withColumn(name, struct_expr)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def choose_bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Choose a bucket count for ``total_size`` that keeps buckets small and uses every core."""
    return max(
        math.ceil(total_size / bucket_size), 4 * spark.sparkContext.defaultParallelism
    )


def hash_bucket(num_buckets: Column | int, *key_cols: Column | str) -> Column:
    """Return the zero-based hash bucket for ``key_cols``."""
    return pmod(xxhash64(*key_cols), lit(num_buckets)).cast("int")


def with_group_index(
    df: DataFrame,
    name: str,
    group_col: str,
    key_cols: Sequence[str],
    row_count: int,
    tiebreak_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``, a zero-based row index per ``group_col``, in a deterministic pseudorandom order of ``key_cols``.

    Rows are salted by key, numbered within each (group, salt) partition, and offset by the group's row count
    in the preceding salts. ``group_col`` should have low cardinality and must not contain nulls.
    """
    salt_col = unique_column_name(df, "salt")
    offset_col = unique_column_name(df, "before")
    salted_df = df.withColumn(
        salt_col, hash_bucket(max(64, math.ceil(row_count / ROWS_PER_SALT)), *key_cols)
    )
    running_count = F.sum("count").over(Window.partitionBy(group_col).orderBy(salt_col))
    offsets_df = (
        salted_df.groupBy(group_col, salt_col)
        .count()
        .select(group_col, salt_col, (running_count - col("count")).alias(offset_col))
    )
    row_number = F.row_number().over(
        Window.partitionBy(group_col, salt_col).orderBy(*key_cols, *tiebreak_cols)
    )
    indexed_df = salted_df.join(
        offsets_df.hint("shuffle_hash"), [group_col, salt_col]
    ).withColumn(name, col(offset_col) + row_number - 1)
    return indexed_df.select(*map(quoted, df.withColumn(name, lit(0)).columns))


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def with_tiles(
    members_df: DataFrame,
    cell_cols: Sequence[str],
    member_col: str,
    part_rows: int,
    is_visitor: Column | None = None,
) -> DataFrame:
    """Split oversized cells into tiles of bounded size while preserving every candidate pair.

    A cell with more than ``part_rows`` members is hash-partitioned into parts. A member of ``part`` p is
    replicated to every tile (``low_part``, ``high_part``) that includes p. A pair within part p belongs to
    tile (p, p), and a pair spanning parts p < q belongs to tile (p, q).

    Rows flagged by ``is_visitor`` need not be compared with each other. They go into separate parts that are
    never paired together, so their replication factor does not grow with the number of visitors.
    """
    is_visitor = lit(False) if is_visitor is None else is_visitor
    cell_sizes_df = members_df.groupBy(*cell_cols).agg(
        count("*").alias("members"), count_if(is_visitor).alias("visitors")
    )
    oversized_df = broadcast_if_small(
        checkpoint(cell_sizes_df.filter(col("members") > part_rows))
    )
    primary_parts = greatest(
        ceil((col("members") - col("visitors")) / part_rows), lit(1)
    ).cast("int")
    visitor_parts = coalesce(ceil(col("visitors") / part_rows), lit(0)).cast("int")
    in_visitor_part = is_visitor & (visitor_parts > 0)
    part = when(
        in_visitor_part, primary_parts + hash_bucket(visitor_parts, member_col)
    ).otherwise(hash_bucket(primary_parts, member_col))
    num_tiles = when(in_visitor_part, primary_parts).otherwise(
        primary_parts + visitor_parts
    )
    return (
        join_aggregates(members_df, oversized_df, cell_cols, "left")
        .withColumn("part", part)
        .withColumn("partner", explode(sequence(lit(0), num_tiles - 1)))
        .withColumns(
            {
                "low_part": least("part", "partner"),
                "high_part": greatest("part", "partner"),
            }
        )
        .drop("members", "visitors", "partner")
    )
