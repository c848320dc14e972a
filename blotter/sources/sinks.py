"""Writers. Each one overwrites its target, so a rerun after a stop replaces the output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Complaints in one CSV file: cells may hold line breaks, so one task reads a whole file.
CSV_ROWS = 100_000


def _csv(writer, header: bool):
    return (
        writer.option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def write_cleaned(df: DataFrame, path: str, fmt: str = "csv") -> None:
    """The cleaned table: CSV with a header line in each file, every value quoted, nothing trimmed.

    A file holds at most ``CSV_ROWS`` rows, so that reading is shared out however large the table is.

    CSV keeps no difference between a null and an empty cell: both are
    written as ``""`` and read back as null, and both are blank to every rule.
    """
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        _csv(writer, header=True).option("maxRecordsPerFile", CSV_ROWS).csv(path)
    else:
        writer.parquet(path)


def write_by_scope(df: DataFrame, path: str, partition_col: str = "scope",
                   fmt: str = "csv", sort_by: Sequence[str] = ()) -> None:
    """One folder per scope (``partition_col=value``), headerless CSV or Parquet.

    With ``sort_by``, a folder's files read in name order give its rows in that order.
    """
    if sort_by:
        df = df.orderBy(partition_col, *sort_by)
    writer = df.write.mode("overwrite").partitionBy(partition_col)
    if fmt == "csv":
        _csv(writer, header=False).csv(path)
    else:
        writer.parquet(path)


def write_ranked(df: DataFrame, path: str, partition_col: str = "scope",
                 order_col: str = "rank") -> None:
    """One folder per scope, each holding its rows in rank order with a header line.

    A ranked table is cut to k rows per scope, so one task per scope is bounded.
    """
    (
        _csv(
            df.repartition(partition_col)
            .sortWithinPartitions(partition_col, order_col)
            .write.mode("overwrite")
            .partitionBy(partition_col),
            header=True,
        ).csv(path)
    )


def write_text_report(df: DataFrame, path: str) -> None:
    """One CSV-encoded record per line, as plain text."""
    df.select(F.to_csv(F.struct(*df.columns)).alias("value")).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str, partition_cols: tuple[str, ...] = ()) -> None:
    """Parquet, optionally partitioned; used for reports and the quarantine table."""
    writer = df.write.mode("overwrite")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)
