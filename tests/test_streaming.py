"""Tests for streaming jobs across micro-batch boundaries, restarts and batch replays."""

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterbook import schemas
from meterbook.operators.keys import KeySet
from meterbook.runtime import stage
from meterbook.sinks.store import Store
from meterbook.sinks.usage_store import REJECTED_CHANGES
from meterbook.streaming import running_bills
from meterbook.streaming.corrections import (
    USAGE_BILL_INDEX,
    CorrectedTotals,
    PriceFixTracker,
)
from meterbook.streaming.job import read_stream
from meterbook.streaming.monitoring import HourlyRevenue, SpendAlerts
from tests.builders import (
    make_arrow_table,
    at,
    make_upsert_change,
    make_delete_change,
    make_bulk_usages,
    collect_sorted_rows,
    table,
    usages,
)


class Inbox:
    """A streaming source directory that tests write Parquet files to."""

    def __init__(self, spark, source_dir, schema):
        source_dir.mkdir()
        self.folder = source_dir
        self.schema = schema
        self.numbers = itertools.count()
        self.stream = read_stream(spark, source_dir, schema)

    def put(self, *rows):
        pq.write_table(
            make_arrow_table(self.schema, rows),
            self.folder / f"{next(self.numbers)}.parquet",
        )
        return self.stream


@pytest.fixture
def usage_inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "usages", schemas.USAGES)


@pytest.fixture
def change_inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "changes", schemas.USAGE_CHANGES)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


def make_usage(
    usage_id, quantity, price="1", clock="2021-03-28 02:30", client=1, kind=10, unit=1
):
    return (usage_id, client, kind, clock, quantity, unit, price)


@pytest.mark.parametrize("job_type", [HourlyRevenue, running_bills.RunningBills])
def test_batch_is_applied_exactly_once_despite_crash_before_or_after_commit(
    spark, root, usage_inbox, job_type
):
    def simulate_crash(*args):
        raise OSError("made-up power cut")

    for usage_id, failing_method in enumerate(["write_table", "move_files"]):
        failing_job = job_type(spark, root)
        setattr(failing_job.store, failing_method, simulate_crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            failing_job.catch_up(usage_inbox.put(make_usage(usage_id, 10**usage_id)))
    resumed_job = job_type(spark, root)
    resumed_job.catch_up(usage_inbox.put(make_usage(2, 100)))
    assert collect_sorted_rows(resumed_job.result(), "cost") == [(111,)]


def test_running_bills_maintain_totals_subtotals_and_items(spark, root, usage_inbox):
    job = running_bills.RunningBills(spark, root)
    job.catch_up(
        usage_inbox.put(
            make_usage(1, 1), make_usage(2, 2, None), make_usage(3, 4, client=2)
        )
    )
    job.catch_up(
        usage_inbox.put(
            make_usage(4, 8, None), make_usage(5, 16, "0"), make_usage(6, 32, unit=2)
        )
    )
    assert collect_sorted_rows(
        job.result(), "client_id", "cost", "subtotal_count", "item_count", "on_hold"
    ) == [
        (1, 33, 2, 4, True),
        (2, 4, 1, 1, False),
    ]
    assert collect_sorted_rows(
        job.store.read(running_bills.SUBTOTALS), "client_id", "quantity"
    ) == [(1, 27), (1, 32), (2, 4)]
    items = collect_sorted_rows(
        job.store.read(running_bills.ITEMS), "client_id", "price", "quantity"
    )
    assert items == [(1, 0, 16), (1, 1, 1), (1, 1, 32), (1, None, 10), (2, 1, 4)]


@pytest.mark.parametrize(
    "job_type",
    [
        running_bills.RunningBills,
        running_bills.MissingPriceLog,
        CorrectedTotals,
        PriceFixTracker,
    ],
)
def test_rows_read_by_small_batch_do_not_scale_with_history(
    spark, tmp_path, monkeypatch, rows_read, job_type
):
    original_write_table = Store.write_table

    def write_small_files(self, write, stage):
        return original_write_table(
            self, write._replace(table=write.table._replace(rows_per_file=400)), stage
        )

    def measure_batch_rows_read(history_row_count: int) -> int:
        base_dir = tmp_path / str(history_row_count)
        history_df = make_bulk_usages(spark, history_row_count)
        base_dir.mkdir()
        usage_source = Inbox(spark, base_dir / "u", schemas.USAGES)
        change_source = Inbox(spark, base_dir / "c", schemas.USAGE_CHANGES)
        history_df.write.parquet(str(usage_source.folder), mode="append")
        job = job_type(
            spark, str(base_dir / "job"), *[history_df] * (job_type is CorrectedTotals)
        )
        sources = {
            CorrectedTotals: [change_source],
            PriceFixTracker: [usage_source, change_source],
        }.get(job_type, [usage_source])
        job.catch_up(*[source.stream for source in sources])

        usage_source.put(make_usage(-1, 1, None, client=7))
        change_source.put(
            make_upsert_change(1, make_usage(7, 2, client=8), "2021-03-02")
        )
        rows_read_before = rows_read()
        job.catch_up(*[source.stream for source in sources])
        return rows_read() - rows_read_before

    monkeypatch.setattr(Store, "write_table", write_small_files)
    assert 0 < measure_batch_rows_read(40_000) <= 1.2 * measure_batch_rows_read(4_000)


def test_backlog_is_processed_in_bounded_batches(spark, root, usage_inbox):
    for usage_id in range(2):
        usage_inbox.put(make_usage(usage_id, 1))
    job = HourlyRevenue(spark, root)
    job.catch_up(
        read_stream(spark, usage_inbox.folder, schemas.USAGES, max_batch_bytes=1)
    )
    assert (
        job.store.snapshot().version,
        collect_sorted_rows(job.result(), "cost"),
    ) == (2, [(2,)])


def test_late_row_can_change_logged_missing_price_group(spark, root, usage_inbox):
    job = running_bills.MissingPriceLog(spark, root)
    job.catch_up(usage_inbox.put(make_usage(1, 5, None, unit=2), make_usage(2, 5, "0")))
    assert collect_sorted_rows(
        job.result(), "unit_of_measure", "quantity", "group_count"
    ) == [(2, 5, 1)]
    job.catch_up(usage_inbox.put(make_usage(3, 7, None, kind=99)))
    assert collect_sorted_rows(
        job.result(), "unit_of_measure", "quantity", "group_count"
    ) == [(1, 7, 2)]


def test_spend_alert_is_emitted_once_in_triggering_batch(spark, root, usage_inbox):
    job = SpendAlerts(spark, root)
    job.catch_up(
        usage_inbox.put(make_usage(1, 99), make_usage(2, 1), make_usage(3, -50))
    )
    assert collect_sorted_rows(
        job.result(), "spend_limit", "usage_id", "running_cost"
    ) == [(100, 2, 100)]
    job.catch_up(
        usage_inbox.put(
            make_usage(4, 60),
            make_usage(5, 99, clock="2021-02-01"),
            make_usage(6, 9_890),
        )
    )
    assert collect_sorted_rows(
        job.result(), "spend_limit", "usage_id", "running_cost"
    ) == [
        (100, 2, 100),
        (1_000, 6, 10_000),
        (10_000, 6, 10_000),
    ]


def test_stale_change_is_ignored_even_after_delete(spark, root, change_inbox):
    job = CorrectedTotals(
        spark,
        root,
        usages(
            spark,
            [make_usage(1, 1), make_usage(2, 2, client=2), make_usage(3, 4, client=3)],
        ),
    )
    incomplete_change = make_upsert_change(30, make_usage(3, None))
    job.catch_up(
        change_inbox.put(
            make_delete_change(20, 1),
            make_upsert_change(21, make_usage(2, 8, client=4)),
            incomplete_change,
        )
    )
    assert collect_sorted_rows(job.result(), "client_id", "cost") == [(3, 4), (4, 8)]
    job.catch_up(
        change_inbox.put(
            make_upsert_change(10, make_usage(1, 99)),
            make_upsert_change(22, make_usage(2, 16, client=5)),
            incomplete_change,
        )
    )
    assert collect_sorted_rows(job.result(), "client_id", "cost") == [(3, 4), (5, 16)]
    assert collect_sorted_rows(job.store.read(REJECTED_CHANGES), "change_id") == [(30,)]


def test_initial_load_shuffles_usage_only_to_cluster_by_client(
    spark, root, change_inbox, rows_read, rows_shuffled
):
    row_count = 40_000
    history_df = stage(
        make_bulk_usages(spark, row_count).selectExpr(
            "* EXCEPT (client_id)", "id % 50 AS client_id"
        ),
        "history",
    )
    rows_read_before = rows_read()
    CorrectedTotals(spark, root, history_df).catch_up(change_inbox.stream)
    # One scan for each of the three tables, plus one to compute the client range boundaries.
    assert rows_read() - rows_read_before <= 4 * row_count
    assert rows_shuffled() < 1.1 * row_count


def test_id_lookup_skips_most_index_rows_even_with_unsorted_input(
    spark, root, change_inbox, rows_read
):
    row_count = 400_000
    job = CorrectedTotals(
        spark, root, make_bulk_usages(spark, row_count).repartition(2)
    )
    job.catch_up(change_inbox.stream)
    rows_read_before = rows_read()
    matched_df = KeySet.of(spark.range(200_007, 200_008)).rows_in(
        job.store.read(USAGE_BILL_INDEX)
    )
    assert collect_sorted_rows(matched_df, "id", "client_id") == [(200_007, 7)]
    assert rows_read() - rows_read_before < row_count / 8


def test_batch_computes_affected_bill_keys_once(spark, root, change_inbox, capsys):
    job = CorrectedTotals(spark, root, usages(spark))
    job.catch_up(change_inbox.stream)
    totals_write, *_ = job.writes(
        table(spark, schemas.USAGE_CHANGES, [make_delete_change(1, 7)]),
        job.store.snapshot(),
    )
    totals_write.rows.explain()
    assert totals_write.replaces and "Aggregate" not in capsys.readouterr().out


def test_price_fix_matches_usage_regardless_of_arrival_order(
    spark, root, usage_inbox, change_inbox
):
    job = PriceFixTracker(spark, root)
    at_deadline = "2021-04-27 02:30:00"
    after_deadline = "2021-04-27 02:30:01"
    job.catch_up(
        usage_inbox.put(make_usage(1, 1, None), make_usage(3, 1, None)),
        change_inbox.put(
            make_upsert_change(9, make_usage(1, 1, "9"), at_deadline),
            make_upsert_change(5, make_usage(2, 1, "5"), "2021-03-28 02:30"),
        ),
    )
    job.catch_up(
        usage_inbox.put(make_usage(2, 1, None)),
        change_inbox.put(
            make_upsert_change(7, make_usage(1, None, "7"), at_deadline),
            make_upsert_change(8, make_usage(3, 1, "8"), after_deadline),
        ),
    )
    assert collect_sorted_rows(
        job.result(), "usage_id", "change_id", "fixed_at", "price"
    ) == [
        (1, 7, at(at_deadline), 7),
        (2, 5, at("2021-03-28 02:30"), 5),
        (3, None, None, None),
    ]
