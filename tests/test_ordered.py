"""Tests that sliced window measures and ID assignment match native windows without a single-task bottleneck."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    last,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from meterbook.operators import ordered
from meterbook.operators.numbering import IdLevel, assign_ids
from meterbook.operators.slicing import Slicing
from tests.builders import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("thin_slices")


def make_skewed_df(spark, row_count):
    """Build a DataFrame with half its rows in group 0, a quarter in the null group and a mostly null ``mark``."""
    return spark.range(row_count, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN NULL ELSE id % 97 END AS owner",
        "pmod(hash(id), 7) AS tick",
        "hash(id, 1) % 100 AS amount",
        "if(pmod(hash(id, 2), 500) = 0, id, NULL) AS mark",
    )


@pytest.mark.parametrize(
    "group, count",
    [(["owner"], 3_000), ([], 3_000), (["owner"], 5), (["owner"], 3), ([], 0)],
)
def test_window_measures_match_native_window_functions(spark, group, count):
    df = make_skewed_df(spark, count)
    result_df = ordered.with_window_measures(
        df,
        group,
        ["tick", "id"],
        number=ordered.running_count(),
        total=ordered.running_sum("amount"),
        lowest=ordered.running_min("amount"),
        last_mark=ordered.last_non_null(col("mark")),
        before=ordered.previous_row("mark"),
        after=ordered.next_row("id"),
    )
    window = Window.partitionBy(*group).orderBy("tick", "id")
    native_functions = [
        row_number(),
        F.sum("amount"),
        F.min("amount"),
        last("mark", ignorenulls=True),
        lag(struct("mark")),
        lead(struct("id")),
    ]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.select("*", *[function.over(window) for function in native_functions])
    )


@pytest.mark.parametrize("group", [["owner"], []])
def test_large_group_is_split_across_tasks(spark, configure, group):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    result_df = ordered.with_window_measures(
        make_skewed_df(spark, 40_000),
        group,
        ["tick", "id"],
        number=ordered.running_count(),
    )
    partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
        F.count("number").alias("rows")
    )
    assert (
        max(partition.rows for partition in partition_counts_df.collect())
        < 40_000 * 0.12
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_nested_ids_follow_key_order_regardless_of_partitioning(
    spark, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    df = make_skewed_df(spark, 500)
    result_df = assign_ids(
        df,
        Slicing.of(df, ["owner", "tick", "id"]),
        owner_id=IdLevel(["owner"]),
        tick_id=IdLevel(["owner", "tick"], kept="tick != 3"),
        row_id=IdLevel(["owner", "tick", "id"], after=2**40),
    )
    expected_df = df.selectExpr(
        "*",
        "dense_rank() OVER (ORDER BY owner)",
        "if(tick = 3, NULL, dense_rank() OVER (PARTITION BY tick = 3 ORDER BY owner, tick))",
        f"{2**40} + row_number() OVER (ORDER BY owner, tick, id)",
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
