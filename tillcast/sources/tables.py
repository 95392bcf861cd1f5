"""Schemas and readers for the input tables.

A table ``name`` is stored in the data directory as ``name.parquet`` or ``name.csv``, either a file or a directory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import ITEM_KEYS, LEAF_KEYS, MONEY, RATES, TOTALS
from tillcast.errors import InputError
from tillcast.functions.text import quote_identifier
from tillcast.sources import files
from tillcast.sources.csv_files import csv_path, read_csv, read_header
from tillcast.sources.storage import has_incomplete_write, table_path

# The unit sheet starts with a row label and the item keys, followed by one column per day.
SHEET_ID_COLUMN_COUNT = 6

# Source tables for the monthly facts.
RAW_TABLES = ("unit_sheet", "day_calendar", "sell_prices")

_ITEM_FIELDS = dict.fromkeys(ITEM_KEYS, "string")
_LEAF_FIELDS = dict.fromkeys(LEAF_KEYS, "string")
_PRICE_FIELDS = {
    "store_id": "string",
    "item_id": "string",
    "wm_yr_wk": "bigint",
    "sell_price": MONEY,
}

SCHEMAS = {
    "day_calendar": {"d": "string", "date": "date", "wm_yr_wk": "bigint"},
    "sell_prices": _PRICE_FIELDS,
    "price_revisions": {
        "revision_id": "bigint",
        **_PRICE_FIELDS,
        "received_at": "timestamp_ntz",
    },
    "unit_reports": {
        "report_id": "bigint",
        **_ITEM_FIELDS,
        "d": "string",
        "qty_sold": "int",
        "received_at": "timestamp_ntz",
    },
    "upload_lines": {
        "file_id": "bigint",
        "kind": "string",
        "line_no": "int",
        "line": "string",
    },
    "item_months": {
        **_ITEM_FIELDS,
        "month": "date",
        "qty_sold": "bigint",
        "sales_amount": MONEY,
    },
    "store_closures": {"store_id": "string", "closed_on": "date"},
    "holidays": {"date": "date"},
    "working_days": {"month": "date", "days": "bigint"},
    "dept_rates": {
        **_LEAF_FIELDS,
        "month": "date",
        **dict.fromkeys(TOTALS + RATES, "bigint"),
    },
    "filed_forecasts": {
        "market_id": "bigint",
        "origin": "date",
        "measure": "string",
        "model": "string",
        **_LEAF_FIELDS,
        "month": "date",
        "mean": "double",
        "variance": "double",
        "resid_var": "double",
    },
    "lineitem": {
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_shipdate": "timestamp_ntz",
        "l_orderkey": "bigint",
    },
    "orders": {"o_orderkey": "bigint", "o_custkey": "bigint"},
    "customer": {"c_custkey": "bigint", "c_nationkey": "int"},
    "part": {
        "p_partkey": "bigint",
        "p_type": "string",
        "p_size": "int",
        "p_brand": "string",
    },
    "supplier": {"s_suppkey": "bigint", "s_nationkey": "int"},
    "nation": {"n_nationkey": "int", "n_name": "string", "n_regionkey": "int"},
    "region": {"r_regionkey": "int", "r_name": "string"},
}


def get_schema_ddl(name: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in SCHEMAS[name].items()
    )


def find_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return the table's path in ``data_dir``, or None if it is missing. Parquet takes precedence over CSV."""
    candidate_paths = table_path(data_dir, name), csv_path(data_dir, name)
    return next((path for path in candidate_paths if files.exists(spark, path)), None)


def get_table_version(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return a version string that changes when the table is overwritten or appended to, or None if it is missing."""
    path = find_table(spark, data_dir, name)
    return path and files.version(spark, path)


def get_combined_version(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> str:
    """Return a version string that changes when any of the given tables changes."""
    return repr([get_table_version(spark, data_dir, name) for name in names])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and cast it to its declared schema, dropping any extra columns."""
    schema = SCHEMAS[name]
    df = _open(spark, data_dir, name, lambda _, column: schema.get(column, "string"))
    _require_columns(name, df.columns, schema)
    return df.selectExpr(
        *(
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in schema.items()
        )
    )


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Like :func:`read_table`, but return None if the table is missing."""
    return (
        read_table(spark, data_dir, name) if find_table(spark, data_dir, name) else None
    )


def read_unit_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide-format daily units sheet: six ID columns followed by any number of day columns."""
    sheet_df = _open(
        spark,
        data_dir,
        "unit_sheet",
        lambda index, _: "string" if index < SHEET_ID_COLUMN_COUNT else "int",
    )
    _require_columns("unit_sheet", sheet_df.columns[:SHEET_ID_COLUMN_COUNT], ITEM_KEYS)
    return sheet_df


def _open(
    spark: SparkSession,
    data_dir: str,
    name: str,
    get_csv_type: Callable[[int, str], str],
) -> DataFrame:
    path = find_table(spark, data_dir, name)
    if path is None:
        raise InputError(
            f"Table {name} not found: {data_dir} has neither {name}.parquet nor {name}.csv."
        )
    if has_incomplete_write(spark, path):
        raise InputError(
            f"Table {name} is half written. Run the job that writes {path} again."
        )
    if path == table_path(data_dir, name):
        return spark.read.parquet(path)
    fields = (
        f"{quote_identifier(column)} {get_csv_type(i, column)}"
        for i, column in enumerate(read_header(spark, path))
    )
    return read_csv(spark, path, ", ".join(fields))


def _require_columns(
    name: str, actual_cols: Sequence[str], required_cols: Iterable[str]
) -> None:
    missing_cols = [column for column in required_cols if column not in actual_cols]
    if missing_cols:
        raise InputError(
            f"Table {name} lacks the needed columns: {', '.join(missing_cols)}."
        )
