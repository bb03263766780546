"""Helpers for building small input tables from row tuples."""

from datetime import date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.schemas import INPUT_TABLES, SAVED_MODELS
from tillcast.settings import DEFAULT_AS_OF

TODAY = DEFAULT_AS_OF
NAN, INF = float("nan"), float("inf")


def day(offset):
    """Return the date ``offset`` days after ``TODAY``."""
    return TODAY + timedelta(days=int(offset))


def at(base, hours=0.0):
    """Return the timestamp ``hours`` after ``base``, which is a date (taken as midnight) or an ISO string."""
    start = (
        datetime.combine(base, time())
        if isinstance(base, date)
        else datetime.fromisoformat(base)
    )
    return start + timedelta(hours=hours)


def build_arrow_table(name, rows):
    schema = to_arrow_schema(INPUT_TABLES[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_input_df(spark, name, rows):
    """Create a DataFrame from ``rows`` with the schema of the named input table."""
    return spark.createDataFrame(build_arrow_table(name, rows), INPUT_TABLES[name])


def write_tables(data_dir, **tables):
    """Append one Parquet file with the given rows to each named table in ``data_dir``, and return that directory."""
    for name, rows in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            build_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def series(store, item, values, last=0):
    """Build daily sales rows ending on ``day(last)``, each loaded at 01:00 the next day. A None value skips its day."""
    dates = [day(offset) for offset in range(last - len(values) + 1, last + 1)]
    return [
        (sale_date, store, item, int(units), at(sale_date, 25))
        for sale_date, units in zip(dates, values)
        if units is not None
    ]


def demand(length, level=100, seed=0):
    """Generate daily demand with weekly seasonality, a trend changepoint at the midpoint, and Poisson noise."""
    t = np.arange(length)
    multiplier = 1 + 0.2 * np.sin(2 * np.pi * t / 7) + 0.6 * np.abs(t / length - 0.5)
    return np.random.default_rng(seed).poisson(level * multiplier).tolist()


def make_model_row(model_id, store=1, item=1, **overrides):
    """Build a valid saved-model row with the given column overrides."""
    row = {
        "model_id": model_id,
        "run_id": 1,
        "created_at": at(day(-6), 2),
        "store": store,
        "item": item,
        "model_version": f"v{model_id}",
        "first_date": day(-97),
        "last_date": day(-7),
        "y_scale": 120.0,
        "k": 0.1,
        "m": 0.7,
        "sigma": 0.05,
        "changepoints_t": [0.2, 0.5, 0.8],
        "delta": [0.3, -0.4, 0.2],
        "beta": [0.01 * (index % 5 - 2) for index in range(34)],
    }
    return tuple((row | overrides)[name] for name in SAVED_MODELS.names)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame, or only the given columns, as tuples sorted with nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
