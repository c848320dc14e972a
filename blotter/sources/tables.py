"""Readers. Every reader takes an explicit path and an explicit schema; nothing is inferred."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from blotter import schema

# File name of each table inside a data folder.
COMPLAINTS_RAW = "complaints_raw"
CENSUS = "census_estimates"
EMPLOYMENT_RAW = "employment_raw"
HOLIDAY_DATES_RAW = "holiday_dates_raw"


def table_path(data_dir: str, table: str, fmt: str = "parquet") -> str:
    """Path of ``table`` stored as ``fmt`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}.{fmt}"


def _quoted(reader: DataFrameReader, header: bool, multiline: bool = True) -> DataFrameReader:
    """Options for CSV as the writers of this library and spreadsheets quote it; edge spaces are kept.

    With ``multiline`` cells may hold line breaks, but a file is then read by one task.
    """
    return (reader.option("header", header).option("quote", '"').option("escape", '"').option("multiLine", multiline).option("lineSep", "\n")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("mode", "PERMISSIVE"))


def read_complaints(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw extract as 24 nullable text columns, nothing parsed or trimmed.

    ``fmt='csv'`` reads quoted CSV without treating any line as a header:
    header lines, the first included, come through as rows whose cells equal
    the header text, and ``drop_header_rows`` removes all of them alike.
    """
    if fmt == "parquet":
        return spark.read.schema(schema.RAW_SCHEMA).parquet(path)
    if fmt == "csv":
        return (
            spark.read.schema(schema.RAW_SCHEMA)
            .option("header", False)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE")
            .csv(path)
        )
    raise ValueError(f"unknown complaint format: {fmt}")


def read_census(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Population estimates: county, year, population, density."""
    reader = spark.read.schema(schema.CENSUS_SCHEMA)
    if fmt == "csv":
        return _quoted(reader, header=True).csv(path)
    return reader.parquet(path)


def read_employment_raw(spark: SparkSession, path: str, fmt: str = "parquet", header: bool = False) -> DataFrame:
    """The monthly employment series as downloaded: two text columns, header row included.

    A CSV file with a header line of its own before the series takes ``header``.
    """
    reader = spark.read.schema(schema.EMPLOYMENT_RAW_SCHEMA)
    if fmt == "csv":
        return _quoted(reader, header).csv(path)
    return reader.parquet(path)


def read_holiday_dates(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A hand-kept holiday calendar in wide form: one text column per holiday, named in the header line of a CSV file."""
    if fmt == "csv":
        return _quoted(spark.read, header=True).csv(path)
    return spark.read.parquet(path)


def read_counts(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A headerless count table written as CSV, under the given column names; 'NA' is null."""
    return (
        spark.read.schema(ddl)
        .option("header", False)
        .option("nullValue", "NA")
        .option("ignoreLeadingWhiteSpace", True)
        .csv(path)
    )


def read_columns(spark: SparkSession, path: str, columns: Sequence[str] = schema.COLUMNS) -> DataFrame:
    """Chosen columns of a cleaned table written as CSV with a header line (see ``sinks.write_cleaned``)."""
    return _quoted(spark.read.schema(schema.RAW_SCHEMA), header=True).csv(path).select(*columns)
