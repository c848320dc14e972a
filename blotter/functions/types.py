"""Storage-type tags of columns, taken from the schema and never inferred from content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tag of each storage type; any other type has no tag.
TYPE_TAGS = (
    (T.IntegerType, "INT"),
    (T.LongType, "LONG"),
    (T.FloatType, "FLOAT"),
    (T.DoubleType, "FLOAT"),
    (T.StringType, "STRING"),
)


def type_tag(data_type: T.DataType) -> str | None:
    for kind, tag in TYPE_TAGS:
        if isinstance(data_type, kind):
            return tag
    return None


def value_type_tag(df: DataFrame, col: str) -> Column:
    """The storage-type tag of ``col`` for non-null cells (null cells have none)."""
    tag = type_tag(df.schema[col].dataType)
    return F.when(F.col(col).isNotNull(), F.lit(tag)) if tag else F.lit(None).cast("string")


def tag_value_type(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Add ``<col>_type`` (or ``out``): INT, LONG, FLOAT or STRING from the column's type."""
    return df.withColumn(out or f"{col}_type", value_type_tag(df, col))
