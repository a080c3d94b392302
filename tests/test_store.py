"""Tests for commit atomicity, idempotency, and isolation from concurrent readers and writers."""

import pytest

from meterbook import Period
from meterbook.operators.keys import KeySet
from meterbook.schemas import LONG, PERIOD_KEY_SCHEMA, STRING, build_schema
from meterbook.sinks.store import ProgressMarker, Store, Table, Write
from tests.builders import collect_sorted_rows, table, collect_sorted_values

NOTES = Table(
    "notes",
    build_schema(PERIOD_KEY_SCHEMA, code=LONG, text=STRING),
    ["code"],
    rows_per_file=2,
)
DRAFTS = NOTES._replace(name="drafts")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store", [NOTES, DRAFTS])


@pytest.fixture
def notes(spark):
    return lambda *rows, month=1: table(
        spark, NOTES.schema, [(2021, month, *row) for row in rows]
    )


def commit(store, *writes, mark=None):
    return store.commit(lambda snapshot: writes, mark)


def test_empty_store_returns_empty_table_with_declared_schema(store):
    assert store.read(NOTES).schema == NOTES.schema
    assert store.read(NOTES).isEmpty()


def upsert(store, updates_df, retired):
    keys = KeySet.of(updates_df.union(retired).drop("text"))
    return store.commit(lambda snapshot: [snapshot.upsert(NOTES, updates_df, keys)])


def test_upsert_updates_inserts_and_deletes_by_key(spark, store, notes):
    commit(
        store, Write(NOTES, notes((1, "old"), (2, "old"), (3, "old"), (None, "old")))
    )
    commit(store, Write(NOTES, notes((1, "other"), month=2)))
    upsert(store, notes((1, "new"), (4, "new")), retired=notes((2, None)))
    commit(store, Write(NOTES, notes((2, "back"))))
    expected = [
        (1, "new"),
        (1, "other"),
        (2, "back"),
        (3, "old"),
        (4, "new"),
        (None, "old"),
    ]
    assert collect_sorted_rows(store.read(NOTES), "code", "text") == expected
    assert (
        collect_sorted_rows(spark.read.parquet(store.root / "notes"), "code", "text")
        == expected
    )


def test_upsert_rewrites_only_files_with_matching_keys(store, notes):
    before = commit(store, Write(NOTES, notes(*[(code, "old") for code in range(20)])))
    after = upsert(store, notes((3, "new")), retired=notes((18, None)))
    assert len(before.files) == 10 and len(set(before.files) - set(after.files)) == 2
    assert len(store.root.matches("_superseded/*/notes/*/*/*.parquet")) == 2


def test_snapshot_read_ignores_appends_and_fails_after_overwrite(store, notes):
    commit(store, Write(NOTES, notes((1, "first"))))
    snapshot_df = store.read(NOTES)
    commit(store, Write(NOTES, notes((2, "second"))))
    assert collect_sorted_values(snapshot_df, "text") == ["first"]
    commit(store, Write(NOTES, notes((1, "third")), replaces=store.snapshot().files))
    assert collect_sorted_values(store.read(NOTES), "text") == ["third"]
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        collect_sorted_values(snapshot_df, "text")


def test_next_reader_completes_interrupted_file_moves(spark, store, notes, monkeypatch):
    before = commit(
        store, Write(NOTES, notes((1, "old"))), Write(DRAFTS, notes((1, "old")))
    )
    original_move = store.root.move

    def move_first_file_then_fail(files, **kwargs):
        original_move(files[:1], **kwargs)
        raise OSError("made-up power cut")

    monkeypatch.setattr(store.root, "move", move_first_file_then_fail)
    with pytest.raises(OSError, match="power cut"):
        commit(
            store,
            *[
                Write(table, notes((1, "new")), before.files_of(table))
                for table in store.tables
            ]
        )
    reopened_store = Store(spark, store.root.path, store.tables)
    assert [
        collect_sorted_values(reopened_store.read(table), "text")
        for table in store.tables
    ] == [["new"], ["new"]]


def test_failed_write_aborts_multi_table_commit(store, notes):
    failing_df = (
        notes((1, "a"))
        .repartition(1)
        .selectExpr("* EXCEPT (text)", "string(raise_error('disk full')) AS text")
    )
    with pytest.raises(Exception, match="disk full"):
        commit(store, Write(NOTES, notes((1, "a"))), Write(DRAFTS, failing_df))
    assert store.snapshot().version == 0
    assert store.read(NOTES).isEmpty()


def test_commit_with_progress_marker_is_idempotent(store, notes):
    for step in [0, 0, 1, 0, 1]:
        commit(
            store, Write(NOTES, notes((step, "a"))), mark=ProgressMarker("job", step)
        )
    assert collect_sorted_values(store.read(NOTES), "code") == [0, 1]


def test_conflicting_commit_retries_on_latest_snapshot(store, notes):
    def build_writes(snapshot):
        if snapshot.version == 0:
            commit(store, Write(NOTES, notes((0, "faster"))))
        return [Write(NOTES, notes((snapshot.read(NOTES).count(), "slower")))]

    assert store.commit(build_writes).version == 2
    assert collect_sorted_rows(store.read(NOTES), "code", "text") == [
        (0, "faster"),
        (1, "slower"),
    ]


def test_null_period_rows_are_stored_in_separate_partition(spark, store):
    commit(
        store,
        Write(
            NOTES,
            table(
                spark, NOTES.schema, [(None, None, 1, "stray"), (2021, 1, 2, "filed")]
            ),
        ),
    )
    assert collect_sorted_rows(store.read(NOTES, [Period(None, None)])) == [
        (None, None, 1, "stray")
    ]
