"""Read and write CSV files with a header, an explicit schema and ``NA`` for null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillcast.sources.storage import replace_output

NULL_VALUE = "NA"

# Ids are compared exactly, so leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": NULL_VALUE,
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_path(folder: str, table_name: str) -> str:
    """Return the path of a table's CSV file."""
    return f"{folder}/{table_name}.csv"


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file or a directory of CSV files."""
    return spark.read.options(**CSV_OPTIONS).csv(path).columns


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = False
) -> DataFrame:
    """Read CSV data with an explicit schema, failing if the header or a value does not match it."""
    reader = spark.read.options(
        **CSV_OPTIONS, mode="FAILFAST", enforceSchema=False, multiLine=multi_line
    )
    return reader.schema(schema).csv(path)


def write_report(report_df: DataFrame, path: str) -> DataFrame:
    """Overwrite a CSV report and return a DataFrame that reads the written files.

    A report's string columns are ids and never null, so a literal ``NA`` id survives the round trip.
    """
    replace_output(report_df, path, "csv", **CSV_OPTIONS)
    return read_report(report_df.sparkSession, path, report_df.schema)


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a report written by :func:`write_report`."""
    return read_csv(spark, path, schema, multi_line=True).fillna(NULL_VALUE)
