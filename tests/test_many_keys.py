"""Tests for corrections and lookups with key sets too large to broadcast."""

import re

import pytest
from pyspark.sql.functions import expr, lit

from meterbook import LocalSource, Scope, backfill, calculate_bills, rebill
from meterbook.functions.periods import Period
from meterbook.operators import joins
from meterbook.operators.changes import apply_changes, get_affected_bills
from meterbook.operators.keys import KeySet, exclude_ids
from meterbook.runtime import checkpoint, stage
from meterbook.sources.tables import SourceError
from tests.builders import make_bulk_usages, collect_sorted_rows

# The JVM does not JIT-compile methods whose bytecode exceeds this size, so they run interpreted.
MAX_COMPILED_METHOD_BYTES = 8_000


@pytest.fixture(autouse=True)
def few_broadcasts(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 100)


def test_rebilling_many_clients_does_not_shuffle_unchanged_usage(
    spark, ledger, rows_shuffled
):
    row_count = 200_000
    history_df = make_bulk_usages(spark, row_count).withColumns(
        {"client_id": expr("id div 100"), "type_id": expr("id % 2")}
    )
    doubled_df = history_df.filter("id % 500 = 0").withColumn(
        "quantity", lit(2).cast("decimal(18,6)")
    )
    changes_df = checkpoint(doubled_df.withColumn("is_delete", expr("id % 1000 = 0")))
    before_df = checkpoint(
        backfill(
            ledger, LocalSource("usages", history_df), policy="zero_fill"
        ).stacked()
    )

    baseline = rows_shuffled()
    corrected_source = LocalSource("usages", apply_changes(history_df, changes_df))
    adjustments_df = rebill(
        ledger,
        corrected_source,
        get_affected_bills(history_df, changes_df),
        policy="zero_fill",
    )
    actual = collect_sorted_rows(adjustments_df, "client_id", "adjustment")
    assert rows_shuffled() - baseline < row_count / 4

    assert actual == collect_sorted_rows(
        changes_df.filter("price = 1").selectExpr("client_id", "if(is_delete, -1, 1)")
    )
    after_df = ledger.bills().stacked()
    recomputed_df = calculate_bills(corrected_source, policy="zero_fill").stacked()
    assert collect_sorted_rows(after_df.drop("id", "parent_id")) == collect_sorted_rows(
        recomputed_df.drop("id", "parent_id")
    )
    assert collect_sorted_rows(
        after_df.filter("client_id % 5 > 0")
    ) == collect_sorted_rows(before_df.filter("client_id % 5 > 0"))


@pytest.mark.parametrize("limit", [500, 10], ids=["roomy", "overfull"])
def test_prefilter_false_positives_do_not_affect_results(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", limit)
    df = spark.range(-10_000, 10_000).selectExpr(
        "nullif(id div 2, 7) AS id", "id AS place"
    )
    keys_df = spark.range(-600, 600).selectExpr("int(nullif(id div 2, 3) * 7) AS id")
    matched_rows, unmatched_rows = (
        collect_sorted_rows(df.join(keys_df, "id", how))
        for how in ("left_semi", "left_anti")
    )

    key_set = KeySet.of(keys_df)
    candidates_df = key_set.sieve.passing(df)
    assert key_set.sieve.blocks.count() <= limit
    assert len(matched_rows) < candidates_df.count() < df.count()
    assert (
        collect_sorted_rows(key_set.rows_in(df))
        == collect_sorted_rows(key_set.sieve.without_strays(candidates_df))
        == matched_rows
    )
    assert (
        collect_sorted_rows(key_set.rows_outside(df))
        == collect_sorted_rows(exclude_ids(df, keys_df))
        == unmatched_rows
    )


def test_large_client_scope_still_rejects_incomplete_usage(spark):
    scope = Scope.of_month(2021, 3, spark.range(0, 1_000, 2).toDF("client_id"))
    for column in ["quantity", "client_id", "u_date"]:
        invalid_df = make_bulk_usages(spark, 10_000).withColumn(
            column, expr(f"if(id = 4, NULL, {column})")
        )
        with pytest.raises(SourceError, match="required value"):
            LocalSource("usages", invalid_df).read_item_groups(scope)


def test_multi_year_corrected_usage_scan_stays_under_jit_limit(
    spark, configure, capsys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    history_df = stage(make_bulk_usages(spark, 1_000), "history")
    changes_df = checkpoint(
        history_df.filter("id % 2 = 0").withColumn("is_delete", lit(False))
    )
    client_keys = KeySet.of(spark.range(0, 2_400, 100).toDF("client_id"))
    scope = Scope(Period(2019, 1).through(Period(2021, 12)))
    scope.filter_usages(apply_changes(history_df, changes_df)).filter(
        client_keys.condition()
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_COMPILED_METHOD_BYTES
    )
