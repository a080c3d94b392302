"""Compare a DataFrame with a DuckDB reference query over the same files."""

from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def open_tables(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_equals_sql(actual: DataFrame, sql: str, data_dir) -> None:
    """Assert that the schema and rows match the query result, ignoring row order. Only doubles use a tolerance."""
    with open_tables(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
        expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
        assert actual.schema.simpleString() == expected_schema.simpleString()
        connection.register("wanted_rows", expected)
        connection.register("found_rows", actual.toArrow())

        double_columns = [name for name, dtype in actual.dtypes if dtype == "double"]
        exact_columns = ", ".join(
            name for name in actual.columns if name not in double_columns
        )

        def fetch_unmatched_rows(left: str, right: str) -> list[tuple]:
            return connection.sql(
                f"SELECT {exact_columns} FROM {left} EXCEPT ALL SELECT {exact_columns} FROM {right} LIMIT 5"
            ).fetchall()

        def fetch_ordered_values(column: str, table: str) -> np.ndarray:
            return np.array(
                connection.sql(
                    f"SELECT {column} FROM {table} ORDER BY {exact_columns}"
                ).fetchall(),
                dtype=float,
            )

        unexpected = fetch_unmatched_rows("found_rows", "wanted_rows")
        missing = fetch_unmatched_rows("wanted_rows", "found_rows")
        assert (
            not unexpected and not missing
        ), f"surplus rows: {unexpected}\nmissing rows: {missing}"
        for column in double_columns:
            np.testing.assert_allclose(
                fetch_ordered_values(column, "found_rows"),
                fetch_ordered_values(column, "wanted_rows"),
                rtol=1e-9,
            )
