"""Data-quality profiling: per-cell verdicts and their counts per column."""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import schema
from blotter.functions import rules as R
from blotter.operators.clean import drop_header_rows


def quality_report(raw: DataFrame, columns: Iterable[str] = schema.COLUMNS,
                   rules: Mapping[str, R.Rule] = R.COLUMN_RULES,
                   id_column: str = "cmplnt_num") -> DataFrame:
    """One row per input row and judged column: (cmplnt_num, column_name, value, status, value_type).

    Header rows are removed first. One projection judges every cell into a
    (value, status, value_type) struct, each rule evaluated once per cell,
    and ``unpivot`` turns the judged cells into rows, all over one scan.
    (``unpivot`` plans as an Expand, which stays cheap to optimise when
    callers filter the report on a column name.)
    """
    columns = list(columns)
    judged = raw.transform(drop_header_rows).select(
        F.col(id_column).alias("_id"), *[_verdict(c, rules[c]).alias(c) for c in columns])
    return judged.unpivot(["_id"], columns, "column_name", "_cell").select(
        F.col("_id").alias("cmplnt_num"), "column_name",
        F.col("_cell.value").alias("value"), F.col("_cell.status").alias("status"),
        F.col("_cell.value_type").alias("value_type"),
    )


def _verdict(c: str, rule: R.Rule):
    status = rule.status(c)
    return F.struct(
        F.col(c).alias("value"),
        status.alias("status"),
        F.when(status == F.lit(R.VALID), F.lit(rule.tag)).alias("value_type"),
    )


def quality_summary(raw: DataFrame, columns: Iterable[str] = schema.COLUMNS,
                    rules: Mapping[str, R.Rule] = R.COLUMN_RULES) -> DataFrame:
    """Verdict counts per column: (column_name, status, value_type, n), no zero rows.

    Counted as one global aggregate with three conditional counts per column,
    so each task ships one partial row and no per-cell row is ever shuffled.
    """
    columns = list(columns)
    return summary_from_counts(raw.transform(drop_header_rows).agg(*verdict_counts(columns, rules)),
                               columns, rules)


def verdict_counts(columns: list[str], rules: Mapping[str, R.Rule] = R.COLUMN_RULES):
    """Aggregate expressions: for each column, the number of VALID, INVALID and NULL cells."""
    out = []
    for i, c in enumerate(columns):
        status = rules[c].status(c)
        for s in (R.VALID, R.INVALID, R.NULL):
            out.append(F.count(F.when(status == F.lit(s), F.lit(1))).alias(f"c{i}_{s}"))
    return out


def summary_from_counts(counts: DataFrame, columns: list[str],
                        rules: Mapping[str, R.Rule] = R.COLUMN_RULES) -> DataFrame:
    """Turn the one-row count table of ``verdict_counts`` into long form, dropping zeros."""
    entries = []
    for i, c in enumerate(columns):
        for s in (R.VALID, R.INVALID, R.NULL):
            tag = f"'{rules[c].tag}'" if s == R.VALID else "CAST(NULL AS STRING)"
            entries.append(f"'{c}', '{s}', {tag}, c{i}_{s}")
    stacked = ", ".join(entries)
    return (
        counts.selectExpr(f"stack({len(entries)}, {stacked}) as (column_name, status, value_type, n)")
        .filter(F.col("n") > 0)
    )


def validate_columns(raw: DataFrame, rule_name: str,
                     rules: Mapping[str, R.Rule] = R.COLUMN_RULES) -> DataFrame:
    """Per-cell verdicts of one named validation job over the columns it judges."""
    return quality_report(raw, R.RULE_COLUMNS[rule_name], rules)
