"""Helpers for comparing Spark results with each other and with the reference SQL."""

from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from foliomill.definitions import build_sql_definition


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(build_sql_definition(name)).to_arrow_table()


def as_pandas(table: DataFrame | pa.Table) -> pd.DataFrame:
    return _to_arrow(table).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns are compared with a tolerance to allow for summation rounding error.
    """
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        left = actual[field.name]
        right = expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(
                right.is_null()
            ), f"nulls of {field.name} differ"
            values = left.drop_null().to_numpy(), right.drop_null().to_numpy()
            np.testing.assert_allclose(
                *values, 1e-9, 1e-11, equal_nan=False, err_msg=field.name
            )
        else:
            assert left.equals(right), f"values of {field.name} differ"


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, parameter: str, run: Callable
) -> Iterator[dict[Hashable, Future]]:
    """Submit ``run`` to a thread pool for each selected value of a test parameter.

    On small tables a job spends most of its time in single-threaded query planning, so running
    jobs concurrently makes a module with many such tests several times faster.
    """
    selected_values = [
        item.callspec.params[parameter]
        for item in request.session.items
        if item.module is request.module and parameter in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            value: pool.submit(run, value) for value in dict.fromkeys(selected_values)
        }
    finally:
        pool.shutdown(cancel_futures=True)


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table
