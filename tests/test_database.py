"""Tests for reading usage and publishing bills over JDBC, using an embedded database as the remote."""

from dataclasses import replace

import pytest

from meterbook import (
    Link,
    Scope,
    calculate_bills,
    open_source,
    run_billing,
)
from meterbook.operators.scope import filter_period
from meterbook.sources.links import LINK_CONF_PREFIX, find_link, trial_database
from meterbook.sources.tables import SourceError
from tests.builders import (
    SAMPLE_USAGES,
    at,
    collect_sorted_rows,
    source,
    usages,
    collect_sorted_values,
)

MARCH = Scope.of_month(2021, 3)
ROWS = [
    *SAMPLE_USAGES,
    # Negative and very large keys, timestamps in DST gaps, and a sum that overflows the column type.
    (-7, -3, 10, "2021-03-14 02:30:00.25", "999999999999.999999", 1, "0.000007"),
    (2**62, -3, 10, "2021-03-28 02:30:00", "999999999999.999999", 1, "0.000007"),
]


def insert_usages(spark, link, rows):
    with link.transaction(spark) as database:
        for usage_id, client_id, type_id, timestamp, quantity, unit, price in rows:
            # Derby would evaluate a plain literal in the JVM time zone and shift timestamps in a DST gap.
            timestamp_sql = link.text_to_clock(f"TRIM('{at(timestamp)}')")
            values = f"{usage_id}, {client_id}, {type_id}, {timestamp_sql}, {quantity}, {unit}, {price or 'NULL'}"
            database.execute(f"INSERT INTO meters.usages VALUES ({values})")


@pytest.fixture
def link(spark):
    with trial_database(spark, "far_away") as link:
        with link.transaction(spark) as database:
            database.execute(
                "CREATE TABLE meters.usages (id BIGINT, client_id BIGINT, type_id INT, u_date TIMESTAMP,"
                " quantity DECIMAL(18,6), unit_of_measure INT, price DECIMAL(18,6))"
            )
        insert_usages(spark, link, ROWS)
        yield link


@pytest.fixture(scope="module")
def bills(spark):
    return calculate_bills(source(spark, ROWS), scope=MARCH)


def test_remote_run_matches_local_run_and_logs_only_link_name(
    spark, configure, ledger, link, bills
):
    # Dummy password; the embedded database ignores it.
    configure(
        {
            f"{LINK_CONF_PREFIX}.far_away.url": link.url,
            f"{LINK_CONF_PREFIX}.far_away.password": "not-a-real-secret",
        }
    )
    assert find_link(spark, "@far_away") == find_link(spark, "far_away")
    assert "secret" not in repr(find_link(spark, "far_away")) and "jdbc" not in repr(
        link
    )

    remote_bills = run_billing(
        spark,
        year=2021,
        month=3,
        source="meters.usages",
        link="@far_away",
        output=ledger.root.path,
    )
    lineage_columns = ["source_name", "source_link"]
    assert collect_sorted_rows(
        remote_bills.stacked().drop(*lineage_columns)
    ) == collect_sorted_rows(bills.stacked().drop(*lineage_columns))
    assert set(collect_sorted_rows(remote_bills.price_log, *lineage_columns)) == {
        ("meters.usages", "far_away")
    }


def test_pushes_down_scope_filters_and_aggregation(spark, link, monkeypatch):
    original_read, fetched_counts = Link.read, []

    def read_and_count(self, spark, queries):
        df = original_read(self, spark, queries)
        fetched_counts.append(df.count())
        return df

    monkeypatch.setattr(Link, "read", read_and_count)
    remote_source = open_source(spark, "meters.usages", replace(link, connections=1))
    assert collect_sorted_values(
        remote_source.read_item_groups(Scope.of_month(2021, 3, 1)), "usage_count"
    ) == [1, 1, 2]
    remote_source.read_item_groups(
        Scope.of_month(2021, 3, usages(spark).filter("client_id IN (1, 5)"))
    )
    remote_source.read_item_groups(Scope.optional(month=3, unit=3))
    assert fetched_counts == [3, 4, 1]


def test_read_month_partitions_by_date_range_across_connections(
    spark, link, monkeypatch
):
    original_read, days_by_partition = Link.read, []

    def read_and_record_days(self, spark, queries):
        days_by_partition.extend(
            {row.U_DATE[8:10] for row in original_read(self, spark, [query]).collect()}
            for query in queries
        )
        return original_read(self, spark, queries)

    monkeypatch.setattr(Link, "read", read_and_record_days)
    open_source(spark, "meters.usages", link).read_month(2021, 3)
    assert [(min(days), max(days)) for days in days_by_partition] == [
        ("01", "07"),
        ("08", "14"),
        ("15", "20"),
        ("28", "31"),
    ]


@pytest.mark.parametrize(
    "update",
    [
        "price = 0 WHERE id = 13",
        "price = 3.5 - price WHERE id IN (2, 3)",
        "client_id = 4 WHERE id = 17",
        "u_date = TIMESTAMP('2021-03-08 00:00:01') WHERE id = 17",
    ],
)
def test_retries_read_after_concurrent_update(spark, link, monkeypatch, update):
    original_read = Link.read

    def read_with_concurrent_update(self, spark, queries):
        monkeypatch.undo()
        queries = list(queries)
        first_half_df = original_read(self, spark, queries[:2]).checkpoint()
        with link.transaction(spark) as database:
            database.execute(f"UPDATE meters.usages SET {update}")
        return first_half_df.union(original_read(self, spark, queries[2:]))

    remote_source = open_source(spark, "meters.usages", link)
    monkeypatch.setattr(Link, "read", read_with_concurrent_update)
    assert collect_sorted_rows(
        remote_source.read_item_groups(MARCH)
    ) == collect_sorted_rows(remote_source.read_item_groups(MARCH))


@pytest.mark.parametrize("column", ["quantity", "u_date"])
def test_rejects_remote_usage_with_null_in_required_column(spark, link, column):
    with link.transaction(spark) as database:
        database.execute(f"UPDATE meters.usages SET {column} = NULL WHERE id = 1")
    with pytest.raises(SourceError, match="lacks a required value"):
        open_source(spark, "meters.usages", link).read_item_groups(MARCH)


@pytest.mark.parametrize("name", ["usages", "meters.usages WHERE 1 = 1"])
def test_rejects_invalid_remote_table_name(spark, link, name):
    with pytest.raises(SourceError):
        open_source(spark, name, link)
