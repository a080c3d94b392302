"""Tests for resolving sources by name and enforcing the usage schema."""

import pytest

from meterbook import open_source, schemas
from meterbook.sources.tables import SourceError, conform_usages
from tests.builders import at, collect_sorted_rows, usages


def test_source_defaults_to_usages_table(spark):
    usages(spark).createTempView("usages")
    try:
        for link in [None, "", "@"]:
            assert open_source(spark, link=link).usages.count() == 17
    finally:
        spark.catalog.dropTempView("usages")


def test_opens_schema_qualified_table(spark):
    spark.sql("CREATE SCHEMA branch")
    try:
        usages(spark).write.saveAsTable("branch.meter_readings")
        source = open_source(spark, "branch.meter_readings")
        assert (source.name, source.usages.count()) == ("branch.meter_readings", 17)
    finally:
        spark.sql("DROP SCHEMA branch CASCADE")


def test_opens_parquet_directory_and_usage_store(spark, tmp_path, usage_store):
    usages(spark).write.parquet(str(tmp_path / "export.parquet"))
    usage_store.append(usages(spark))
    for path, expected_name in [
        (tmp_path / "export.parquet", "export"),
        (usage_store.root.path, "usage-store"),
    ]:
        source = open_source(spark, path)
        assert source.name == expected_name
        assert collect_sorted_rows(
            source.usages, *schemas.USAGE_COLUMNS
        ) == collect_sorted_rows(usages(spark))


@pytest.mark.parametrize(
    "source, link",
    [
        ("unknown_table", None),
        ("unknown_schema.usages", None),
        ("/no/such/folder", None),
        ("usages where 1=1 --", None),
        ("usages\n", None),
        ("usages", "unknown_link"),
        ("usages", "@@link"),
    ],
)
def test_rejects_unknown_and_malformed_source_names(spark, source, link):
    with pytest.raises(SourceError):
        open_source(spark, source, link)


def make_external_df(spark, **columns):
    default_columns = {
        "ID": "1.0",
        "Client_Id": "2",
        "type_id": "3S",
        "u_date": "DATE '2021-03-01'",
        "quantity": "0.25D",
        "unit_of_measure": "4",
        "price": "1.50000000",
        "remark": "'ignored'",
    }
    select_exprs = [
        f"{expr} AS {name}"
        for name, expr in {**default_columns, **columns}.items()
        if expr
    ]
    return spark.range(1).selectExpr(*select_exprs)


def test_casts_compatible_types_losslessly(spark):
    conformed_df = conform_usages(make_external_df(spark))
    assert conformed_df.dtypes == usages(spark).dtypes
    assert collect_sorted_rows(conformed_df) == collect_sorted_rows(
        usages(spark, [(1, 2, 3, "2021-03-01", "0.25", 4, "1.5")])
    )


@pytest.mark.parametrize("session_zone", ["UTC", "Asia/Tokyo"])
def test_ltz_timestamps_require_explicit_time_zone_and_ignore_session_zone(
    spark, configure, session_zone
):
    configure({"spark.sql.session.timeZone": session_zone})
    timestamps_df = make_external_df(
        spark, u_date="TIMESTAMP '2021-03-31 22:30:00.25Z'"
    )
    for zone in [None, "UTC') --"]:
        with pytest.raises(SourceError, match="time zone"):
            conform_usages(timestamps_df, zone)
    assert collect_sorted_rows(
        conform_usages(timestamps_df, "Europe/Berlin"), "u_date"
    ) == [(at("2021-04-01 00:30:00.25"),)]


@pytest.mark.parametrize("columns", [{"ID": "1.5"}, {"price": "0.1234567"}])
def test_lossy_cast_raises_instead_of_rounding(spark, columns):
    with pytest.raises(Exception, match="does not fit"):
        conform_usages(make_external_df(spark, **columns)).collect()


@pytest.mark.parametrize("columns", [{"price": None}, {"quantity": "'many'"}])
def test_rejects_table_with_incompatible_schema(spark, columns):
    with pytest.raises(SourceError):
        conform_usages(make_external_df(spark, **columns))
