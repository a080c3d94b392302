"""Tests for scalability requirements: scan pruning, bounded broadcasts and skew handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id, udf

from meterbook import LocalSource, Scope, calculate_bills, open_source, runtime
from meterbook.analytics import prices, usage_quality
from meterbook.files import TemporaryFolder
from meterbook.operators import joins
from meterbook.operators.keys import KeySet, filter_by_ids
from meterbook.queries import revenue
from meterbook.sinks import usage_store as stored_usage
from meterbook.sources.tables import read_usages
from tests.builders import make_bulk_usages, collect_sorted_rows, usages

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_SKEW_LIMITS = {
    **NO_BROADCASTS,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_item_group_scans_use_predicate_pushdown_and_column_pruning(spark, plan_of):
    item_groups_df = LocalSource("usages", usages(spark)).read_item_groups(Scope())
    plan = plan_of(item_groups_df.filter("price IS NULL").select("client_id"))
    assert "PushedFilters: [IsNull(price)]" in plan
    assert re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan)[1]) == [
        "client_id",
        "price",
    ]


def test_client_scoped_run_skips_files_of_other_clients(
    spark, usage_store, monkeypatch, rows_read
):
    monkeypatch.setattr(
        stored_usage, "USAGES", stored_usage.USAGES._replace(rows_per_file=1_000)
    )
    usage_store.append(make_bulk_usages(spark, 20_000))
    source = open_source(spark, usage_store.root.path)
    for clients, bill_count in [
        (7, 1),
        (spark.createDataFrame([(7,), (1_900,)], "client_id int"), 2),
    ]:
        baseline = rows_read()
        bills = calculate_bills(
            source, scope=Scope.of_month(2021, 3, clients), policy="partial"
        )
        assert bills.totals.count() == bill_count
        assert rows_read() - baseline < 2_500


@pytest.mark.parametrize(
    "report", [usage_quality.double_recorded, usage_quality.match_reversals]
)
def test_quality_reports_scan_usage_at_most_twice_without_broadcasts(
    spark, data_root, configure, monkeypatch, rows_read, report
):
    configure(NO_BROADCASTS)
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    usages_df = read_usages(spark, data_root / "sf0.01")
    row_count = usages_df.count()
    baseline = rows_read()
    assert report(usages_df).collect()
    assert row_count < rows_read() - baseline < 2.3 * row_count


def test_price_intervals_scan_usage_once_after_computing_slice_boundaries(
    spark, tmp_path, rows_read
):
    row_count = 60_000
    constant_keys = {
        name: lit(1).cast("long")
        for name in ("client_id", "type_id", "unit_of_measure")
    }
    history_df = make_bulk_usages(spark, row_count).withColumns(constant_keys)
    history_df.withColumn("price", lit(2).cast("decimal(18,6)")).write.parquet(
        f"{tmp_path}/usages.parquet"
    )
    baseline = rows_read()
    assert collect_sorted_rows(
        prices.build_price_intervals(read_usages(spark, tmp_path)), "usage_count"
    ) == [(row_count,)]
    # Computing the slice boundaries adds two scans: a count and a sample.
    assert rows_read() - baseline < 3.1 * row_count


def test_billing_run_scans_source_once(spark):
    read_counter = spark.sparkContext.accumulator(0)

    @udf("boolean")
    def count_read(client_id):
        read_counter.add(1)
        return True

    source = LocalSource(
        "usages", usages(spark).filter(count_read.asNondeterministic()("client_id"))
    )
    calculate_bills(source, scope=Scope(), policy="partial").stacked().collect()
    assert read_counter.value == 17


def test_join_aggregates_uses_skew_join_for_hot_key(spark, configure, plan_of):
    configure(TINY_SKEW_LIMITS)
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "id", "nullif(if(id % 10 = 0, id, 1), -1) AS owner"
    )
    joined_df = joins.join_aggregates(
        df, df.groupBy("owner").agg(F.min("id").alias("first_id")), ["owner"]
    )
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("limit, broadcast", [(3, True), (2, False)])
def test_only_tables_within_row_limit_are_broadcast(
    spark, configure, plan_of, monkeypatch, limit, broadcast
):
    configure(NO_BROADCASTS)
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", limit)
    df = spark.range(100)
    keys_df = spark.range(10, 40, 10)
    for result_df in [
        df.join(joins.broadcast_if_small(keys_df), "id"),
        filter_by_ids(df, keys_df),
    ]:
        assert ("BroadcastExchange" in plan_of(result_df)) == broadcast
        assert collect_sorted_rows(result_df) == [(10,), (20,), (30,)]


def test_outlier_id_does_not_widen_key_range_filter(spark):
    key_set = KeySet.of(spark.range(900_000, 1_000_000).union(spark.range(7, 8)))
    assert key_set.ranges == [(7, 7), (900_000, 999_999)]
    assert spark.range(900_002).filter(key_set.condition()).count() == 3
    sparse_ids_df = spark.range(0, 10_000, 100)
    assert collect_sorted_rows(
        filter_by_ids(spark.range(10_000), sparse_ids_df)
    ) == collect_sorted_rows(sparse_ids_df)
    assert (
        filter_by_ids(spark.range(0), sparse_ids_df).isEmpty()
        and filter_by_ids(sparse_ids_df, spark.range(0)).isEmpty()
    )


def test_skewed_client_items_are_split_across_tasks(spark, thin_slices):
    spot_price_rows = [
        (n, 1 if n % 10 else n, 10, "2021-03-01", 1, 1, n) for n in range(2_000)
    ]
    bills = calculate_bills(LocalSource("usages", usages(spark, spot_price_rows)))
    assert (
        max(
            partition["count"]
            for partition in bills.items.groupBy(spark_partition_id()).count().collect()
        )
        < 500
    )
    assert collect_sorted_rows(bills.totals.filter("client_id = 1"), "cost") == [
        (sum(n for n in range(2_000) if n % 10),)
    ]


def test_top_clients_applies_partial_limit_before_shuffle(spark, data_root, plan_of):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial",
        plan_of(revenue.top_clients(spark, data_root / "sf0.001")),
    )


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert runtime.new_scratch_dir(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temporary_folder_cleanup_preserves_siblings(spark):
    with TemporaryFolder(spark, "trial") as sibling:
        with TemporaryFolder(spark, "trial") as folder:
            folder.create("note.txt", b"soon gone")
        assert sibling.exists() and not folder.exists()


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(cluster_session)
