"""Rejected complaints whose faulty cells follow from other cells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import schema
from blotter.functions.rules import COLUMN_RULES, GATE_COLUMNS
from blotter.operators.aggregate import count_by
from blotter.operators.clean import fill_defaults
from blotter.operators.joins import join_small

# Faulty column: the column whose cell tells its most frequent value among cleaned complaints.
EVIDENCE = {"ofns_desc": "pd_cd", "pd_cd": "pd_desc", "pd_desc": "pd_cd", "boro_nm": "addr_pct_cd"}


def _respelled(c: str) -> Column:
    """The cell in capitals without edge spaces, or null if that is not valid either."""
    cell = F.upper(F.trim(c))
    return F.when(COLUMN_RULES[c].passes(cell), cell)


def _pair() -> Column:
    """The coordinate pair from valid latitude and longitude cells, else null."""
    valid = COLUMN_RULES["latitude"].passes("latitude") & COLUMN_RULES["longitude"].passes("longitude")
    return F.when(valid, F.concat(F.lit("("), "latitude", F.lit(", "), "longitude", F.lit(")")))


def evidence_counts(cleaned: DataFrame) -> DataFrame:
    """Cleaned complaints per combination of the cells that serve as evidence: one scan for all of ``EVIDENCE``."""
    return count_by(cleaned, sorted({*EVIDENCE, *EVIDENCE.values()}))


def repaired_complaints(rejected: DataFrame, evidence: DataFrame) -> DataFrame:
    """The rejected complaints that can be repaired in full: the 24 text columns and ``repaired``, the columns changed.

    Only faulty cells change. An attempt status or borough may be valid in capitals and without edge spaces, and a
    coordinate pair follows from latitude and longitude. Otherwise a cell takes the value most frequent among cleaned
    complaints with the same cell in another column (see ``EVIDENCE``), ties to the first value. Dates, times and precincts can't be repaired.
    Blank cells are then filled as in cleaning, which keeps every row returned here as it is.

    ``rejected`` has the 24 columns and ``failed_columns``; ``evidence`` is the result of ``evidence_counts``. Repeated rows stay.
    """
    direct = {"crm_atpt_cptd_cd": _respelled("crm_atpt_cptd_cd"), "boro_nm": _respelled("boro_nm"), "lat_lon": _pair()}
    able = [c for c in GATE_COLUMNS if c in direct or c in EVIDENCE]
    rows = rejected.filter(F.size(F.array_except("failed_columns", F.array(*map(F.lit, able)))) == 0)
    for column, source in EVIDENCE.items():
        best = (evidence.groupBy(source, column).agg(F.sum("n").alias("n")).groupBy(source)
                .agg(F.min(F.struct(-F.col("n"), column))[column].alias(f"_best_{column}"))
                .withColumnRenamed(source, f"_of_{column}"))
        # A key only where it is needed, so that sound and blank cells don't gather in one task.
        asks = F.array_contains("failed_columns", column) & (F.col(source) != "")
        rows = join_small(rows.withColumn(f"_of_{column}", F.when(asks, F.col(source))), best, [f"_of_{column}"], "left")
    repairs = {c: F.coalesce(*([direct[c]] if c in direct else []), *([F.col(f"_best_{c}")] if c in EVIDENCE else [])) for c in able}
    cells = {c: F.when(F.array_contains("failed_columns", c), repair).otherwise(F.col(c)) for c, repair in repairs.items()}
    mended = rows.select(*(cells.get(c, F.col(c)).alias(c) for c in schema.COLUMNS), F.col("failed_columns").alias("repaired"))
    whole = reduce(lambda a, b: a & b, (COLUMN_RULES[c].passes(c) for c in GATE_COLUMNS))
    return fill_defaults(mended.filter(whole))
