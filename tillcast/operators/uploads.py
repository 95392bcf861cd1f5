"""Parse and validate uploaded CSV files, stored as one row per line, into typed rows.

Each file has its own header, which is replicated to every chunk of the file's lines. This avoids skew,
so a very large file is parsed with the same parallelism as any other input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillcast.columns import ITEM_KEYS, PRICE_KEYS
from tillcast.frames import with_sql_columns, aggregate_by
from tillcast.functions.arrays import drop_first
from tillcast.functions.text import parse_csv_fields, full_match, null_if_missing
from tillcast.sources.tables import SCHEMAS, SHEET_ID_COLUMN_COUNT

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
LINES_PER_CHUNK = 10_000

# Valid formats for a week ID, a price and a unit count.
WEEK_PATTERN = "[0-9]{1,9}"
PRICE_PATTERN = r"-?[0-9]{1,16}(\.[0-9]{1,2})?"
UNITS_PATTERN = "-?[0-9]{1,9}"


def validate_price_lines(lines: DataFrame) -> DataFrame:
    """Return every data line of the price files with its validation ``status`` and, if valid, its typed fields."""
    column_types = SCHEMAS["sell_prices"]
    index_exprs = {
        f"{name}_at": f"int(array_position(header, '{name}')) - 1"
        for name in column_types
    }
    headers = with_sql_columns(_parse_headers(lines, "prices"), **index_exprs).drop(
        "header"
    )
    parsed = with_sql_columns(
        _parse_data_lines(lines, "prices", headers),
        **{name: null_if_missing(f"get(fields, {name}_at)") for name in column_types},
        is_shaped=f"coalesce(array_size(fields) = width AND least({', '.join(index_exprs)}) >= 0, false)",
    )
    status_expr = f"""CASE
        WHEN NOT is_shaped THEN 'bad_shape'
        WHEN NOT {full_match("wm_yr_wk", WEEK_PATTERN)} OR NOT {full_match("sell_price", PRICE_PATTERN)} THEN 'bad_value'
        WHEN {" OR ".join(f"{key} IS NULL" for key in PRICE_KEYS)} THEN 'missing_key'
        ELSE 'ok'
    END"""
    cast_exprs = (
        f"CAST(IF(status = 'ok', {name}, NULL) AS {data_type}) AS {name}"
        for name, data_type in column_types.items()
    )
    return with_sql_columns(parsed, status=status_expr).selectExpr(
        "file_id", "line_no", *cast_exprs, "status", _REJECTED_LINE_EXPR
    )


def validate_unit_lines(lines: DataFrame) -> DataFrame:
    """Return every data line of the unit files with its validation ``status``, item keys and, if valid, ``cells``."""
    parsed = with_sql_columns(
        _parse_data_lines(
            lines, "units", _parse_headers(lines, "units").drop("header")
        ),
        **{
            key: null_if_missing(f"get(fields, {index})")
            for index, key in enumerate(ITEM_KEYS, start=1)
        },
        day_fields=drop_first("fields", SHEET_ID_COLUMN_COUNT),
    )
    is_valid_count = full_match(null_if_missing("field"), UNITS_PATTERN)
    status_expr = f"""CASE
        WHEN NOT coalesce(array_size(fields) = width, false) THEN 'bad_shape'
        WHEN exists(array_distinct(day_fields), field -> NOT {is_valid_count}) THEN 'bad_value'
        WHEN {" OR ".join(f"{key} IS NULL" for key in ITEM_KEYS)} THEN 'missing_key'
        ELSE 'ok'
    END"""
    cells_expr = f"IF(status = 'ok', transform(day_fields, field -> int({null_if_missing('field')})), NULL) AS cells"
    return with_sql_columns(parsed, status=status_expr).selectExpr(
        "file_id", "line_no", *ITEM_KEYS, cells_expr, "status", _REJECTED_LINE_EXPR
    )


def explode_unit_lines(validated: DataFrame, lines: DataFrame) -> DataFrame:
    """Explode each valid line from :func:`validate_unit_lines` into one row per day column of its file."""
    day_labels = _parse_headers(lines, "units").selectExpr(
        "file_id", f"{drop_first('header', SHEET_ID_COLUMN_COUNT)} AS d"
    )
    valid_lines = _join_headers(
        validated.filter("status = 'ok'").withColumnRenamed("cells", "qty_sold"),
        day_labels,
        lines,
    )
    return valid_lines.selectExpr(
        "file_id", "line_no", *ITEM_KEYS, "inline(arrays_zip(d, qty_sold))"
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw text and status of the lines that failed validation."""
    return validated.filter("status != 'ok'").select(
        "file_id", "line_no", "line", "status"
    )


_REJECTED_LINE_EXPR = "IF(status = 'ok', NULL, line) AS line"


def _extract_content(lines: DataFrame, kind: str) -> DataFrame:
    strip_cr_expr = r"IF(endswith(line, '\r'), left(line, length(line) - 1), line)"
    return with_sql_columns(lines.filter(f"kind = '{kind}'"), content=strip_cr_expr)


def _parse_headers(lines: DataFrame, kind: str) -> DataFrame:
    header_lines = _extract_content(lines, kind).filter("line_no = 1")
    without_bom = with_sql_columns(
        header_lines,
        content=f"IF(startswith(content, '{BYTE_ORDER_MARK}'), substr(content, 2), content)",
    )
    return with_sql_columns(without_bom, header=parse_csv_fields("content")).selectExpr(
        "file_id", "header", "array_size(header) AS width"
    )


def _parse_data_lines(lines: DataFrame, kind: str, headers: DataFrame) -> DataFrame:
    data_lines = _extract_content(lines, kind).filter(
        r"line_no > 1 AND line NOT IN ('', '\r')"
    )
    return with_sql_columns(
        _join_headers(data_lines, headers, lines), fields=parse_csv_fields("content")
    )


def _join_headers(df: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Left join ``headers`` to ``df``, whose rows derive from ``lines``, salting the join key by line chunk."""
    chunk_expr = f"line_no div {LINES_PER_CHUNK}"
    file_chunks = aggregate_by(lines, ["file_id"], runs=f"collect_set({chunk_expr})")
    replicated_headers = with_sql_columns(
        headers.join(file_chunks, "file_id"), run="explode(runs)"
    ).drop("runs")
    return (
        with_sql_columns(df, run=chunk_expr)
        .join(replicated_headers, ["file_id", "run"], "left")
        .drop("run")
    )
