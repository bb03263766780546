"""Helpers for comparing job output with a DuckDB query or another job's output, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tests.building import collect_sorted_rows
from tillcast.schemas import INPUT_TABLES


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def assert_matches_sql(actual, connection, sql):
    """Assert that ``actual`` has the same columns and rows as the query result."""
    assert_equal_tables(actual, connection.sql(sql).to_arrow_table())


def assert_equal_tables(actual, expected):
    """Assert equal columns, types and rows. Floating-point values are compared within a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_equal_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_equal_values(name, actual, expected):
    assert actual.is_null().equals(expected.is_null()), f"{name} is null in other rows"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name} has other lengths"
        _assert_equal_values(f"{name}[]", actual.flatten(), expected.flatten())
    elif pa.types.is_struct(actual.type):
        assert actual.type.names == expected.type.names
        for field, actual_child, expected_child in zip(
            actual.type, actual.flatten(), expected.flatten()
        ):
            _assert_equal_values(f"{name}.{field.name}", actual_child, expected_child)
    else:
        assert (
            actual.type == expected.type
        ), f"{name} is {actual.type} instead of {expected.type}"
        actual = actual.drop_null()
        expected = expected.drop_null()
        if pa.types.is_floating(actual.type):
            is_equal = np.isclose(
                actual.to_numpy(),
                expected.to_numpy(),
                rtol=1e-9,
                atol=1e-6,
                equal_nan=True,
            )
        else:
            is_equal = pc.equal(actual, expected).to_numpy(zero_copy_only=False)
        mismatches = np.flatnonzero(~is_equal)
        assert not len(
            mismatches
        ), f"{name} differs in {len(mismatches)} rows: {actual[mismatches[0]]} is not {expected[mismatches[0]]}"


def collect_by_series(df, *columns):
    """Map each (store, item) to a tuple of value lists, one per given column, ordered by the first column."""
    grouped = {}
    for store, item, *values in collect_sorted_rows(df, "store", "item", *columns):
        grouped.setdefault((store, item), []).append(values)
    return {key: tuple(map(list, zip(*rows))) for key, rows in grouped.items()}


def assert_forecasts_match_curves(forecast_df, models, dates):
    """Assert that each series covers exactly its ``dates``, matches its model clipped at zero, and has valid bounds."""
    forecasts = collect_by_series(
        forecast_df, "forecast_date", "yhat", "yhat_lower", "yhat_upper"
    )
    assert models and forecasts.keys() == models.keys()
    for key, (days, yhat, lower, upper) in forecasts.items():
        assert days == dates[key]
        np.testing.assert_allclose(
            yhat,
            np.maximum(models[key](days), 0),
            rtol=0,
            atol=0.002 * models[key].y_scale,
        )
        assert all(
            0 <= low <= value <= high < np.inf
            for low, value, high in zip(lower, yhat, upper)
        )
        # The first day's margin depends only on observation noise; trend uncertainty can only widen later margins.
        margins = np.subtract(upper, yhat) / (
            1.96 * models[key].sigma * models[key].y_scale
        )
        assert (margins[np.greater(yhat, 0)] > 0.98).all() and margins[0] < 1.25
