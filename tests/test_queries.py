"""Compare each built-in query with its reference SQL on sample, edge-case and empty datasets."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import meterbook.queries
from meterbook.operators import joins, slicing
from tests.awkward_data import generate_edge_case_tables, write_tables
from tests.comparison import assert_equals_sql

MODULES = [
    importlib.import_module(module.name)
    for module in pkgutil.iter_modules(meterbook.queries.__path__, "meterbook.queries.")
]
QUERIES_WITH_SQL = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in MODULES
    for name, query in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory):
    if request.param == "sample":
        yield str(data_root / "sf0.001")
    elif request.param == "empty":
        yield str(write_tables(tmp_path_factory.mktemp("empty")))
    else:
        # Lower the thresholds so the edge-case data also exercises the large-table paths: slicing and shuffle joins.
        with pytest.MonkeyPatch.context() as monkeypatch:
            monkeypatch.setattr(slicing, "MIN_SLICE_ROWS", 20)
            monkeypatch.setattr(slicing, "SLICES_PER_SHUFFLE_PARTITION", 1)
            monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
            yield str(
                write_tables(
                    tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
                )
            )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def assert_query_equals_sql(query, sql):
        assert_equals_sql(query(spark, data_dir), sql, data_dir)

    tests = [
        item
        for item in request.session.items
        if getattr(item, "function", None) is test_query_equals_its_sql
    ]
    selected_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(assert_query_equals_sql, *QUERIES_WITH_SQL[name])
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_equals_its_sql(comparisons, name):
    comparisons[name].result()


def test_every_sql_constant_has_matching_query():
    sql_constant_names = {
        name for module in MODULES for name in vars(module) if name.endswith("_SQL")
    }
    assert sql_constant_names == {f"{name.upper()}_SQL" for name in QUERIES_WITH_SQL}
