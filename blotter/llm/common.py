"""What the corpus operators share: table access, stored intermediate tables, name clashes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import run_folder

# White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder (``<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, most_rows: int = 0) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Later steps start from the files: an expensive step runs once, and a lost
    executor costs only the tasks that read them. A file ends after ``most_rows`` rows, if given: large
    rows are held in memory until their file is full, and again when it is read.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", most_rows).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(taken: Iterable[str], name: str) -> str:
    """``name``, or a variant of it that no column of ``taken`` has (case aside)."""
    lower = {t.lower() for t in taken}
    while name.lower() in lower:
        name += "_"
    return name


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept from every training step: one in five, by its id's checksum."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 5 == 0


def hashed_share(column: str | Column, seed: int = 0) -> Column:
    """A reproducible number in (0, 1) for each value, independent for each ``seed``."""
    return ((F.xxhash64(F.lit(seed), column).bitwiseAND(F.lit((1 << 52) - 1))).cast("double") + 0.5) / float(1 << 52)
