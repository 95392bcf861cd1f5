"""Helpers for building small test tables and comparing results."""

import contextlib
import io
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tillcast.columns import ITEM_KEYS, LEAF_KEYS, RATES
from tillcast.plans.hierarchy_sql import NODE_RATES
from tillcast.sources.tables import SCHEMAS

LEAF_COLUMNS = list(LEAF_KEYS)
ITEM_COLUMNS = list(ITEM_KEYS)
SERIES_COLUMNS = [*LEAF_COLUMNS, "measure"]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def months(year, month, count):
    """Return ``count`` consecutive month start dates, beginning at the given year and month."""
    return [
        date(year + (month - 1 + offset) // 12, (month - 1 + offset) % 12 + 1, 1)
        for offset in range(count)
    ]


def make_arrow_table(table_name, rows):
    """Build an Arrow table from tuples, using the declared schema of ``table_name``."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def unit_sheet(day_labels, rows):
    """Build a wide-format unit sales table from (item keys, daily units) pairs."""
    columns = {"id": pa.array([f"row_{i}" for i in range(len(rows))], pa.string())}
    columns |= {
        key: pa.array([keys[i] for keys, _ in rows], pa.string())
        for i, key in enumerate(ITEM_COLUMNS)
    }
    columns |= {
        label: pa.array([units[i] for _, units in rows], pa.int32())
        for i, label in enumerate(day_labels)
    }
    return pa.table(columns)


def write_tables(data_dir, **tables):
    """Write Arrow tables or lists of tuples as Parquet files in ``data_dir`` and return its path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def make_series_df(spark, last_month=date(2016, 5, 1), **series):
    """Build a DataFrame with one row per entry in ``series``, keyed by the ``name`` column."""
    values = pa.array(
        [[float(value) for value in history] for history in series.values()],
        pa.list_(pa.float64()),
    )
    last_months = [last_month] * len(series)
    return spark.createDataFrame(
        pa.table({"name": list(series), "last_month": last_months, "values": values})
    )


def run_sql(query, data_dir):
    """Run a DuckDB query against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in query:
                connection.read_parquet(
                    str(path / "**/*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def reference_node_rates(data_dir):
    """Compute node rates without Spark: one ``value`` per node, measure and month, sorted by month."""
    nodes = run_sql(NODE_RATES, data_dir).to_pandas()
    return nodes.melt([*LEAF_COLUMNS, "month"], list(RATES), "measure").sort_values(
        "month"
    )


def assert_close(actual, expected, tolerance=1e-8):
    """Assert that values match within a relative and absolute tolerance, with missing values in the same positions."""
    np.testing.assert_allclose(
        np.asarray(actual, float),
        np.asarray(expected, float),
        rtol=tolerance,
        atol=tolerance,
    )


def assert_same_rows(actual, expected, tolerance=1e-8):
    """Assert that two results have the same column names, types and rows, ignoring row order."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert len(actual) == len(expected)
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            assert_close(actual[name].to_numpy(), expected[name].to_numpy(), tolerance)
        elif not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def get_physical_plan(df, mode="formatted"):
    """Return a DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
