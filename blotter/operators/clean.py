"""Cleaning: drop header rows, gate on valid cells, fill blanks, and the typed view.

All steps are narrow (no shuffle): one filter and one projection over the
scan, fused by whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter import profile, schema
from blotter.functions import rules as R
from blotter.functions.parse import is_blank, null_if, parse_decimal, parse_int, parse_mdy_date

# Values written into blank cells by cleaning.
DEFAULT_FILLS: dict[str, str] = {
    "cmplnt_to_dt": profile.END_DATE_FILLER,
    "cmplnt_to_tm": profile.END_TIME_FILLER,
    "loc_of_occur_desc": profile.TEXT_FILLER,
    "prem_typ_desc": profile.TEXT_FILLER,
    "parks_nm": profile.TEXT_FILLER,
    "hadevelopt": profile.TEXT_FILLER,
}


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions, F.lit(True))


def is_header_row(header: Mapping[str, str] = schema.HEADER_TEXT) -> Column:
    """True when every cell equals its column's header text."""
    return _all([F.col(c).eqNullSafe(F.lit(text)) for c, text in header.items()])


def drop_header_rows(df: DataFrame, header: Mapping[str, str] = schema.HEADER_TEXT) -> DataFrame:
    """Remove every header row wherever it stands, not only the first line."""
    return df.filter(~is_header_row(header))


def gates_pass(gates: tuple[str, ...] = R.GATE_COLUMNS,
               rules: Mapping[str, R.Rule] = R.COLUMN_RULES) -> Column:
    """True when every gate cell of the row is VALID under its column's rule."""
    return _all([rules[c].passes(c) for c in gates])


def keep_valid(df: DataFrame, gates: tuple[str, ...] = R.GATE_COLUMNS,
               rules: Mapping[str, R.Rule] = R.COLUMN_RULES) -> DataFrame:
    """Keep rows whose gate cells are all VALID."""
    return df.filter(gates_pass(gates, rules))


def fill_defaults(df: DataFrame, defaults: Mapping[str, str] = DEFAULT_FILLS) -> DataFrame:
    """Replace blank cells (null or empty) by defaults; other cells stay as they are."""
    return df.withColumns({
        c: F.when(is_blank(c), F.lit(value)).otherwise(F.col(c)) for c, value in defaults.items()
    })


_GATES_REJECT_HEADER: dict[tuple, bool] = {}


def gates_reject_header(spark, gates: tuple[str, ...] = R.GATE_COLUMNS,
                        rules: Mapping[str, R.Rule] = R.COLUMN_RULES,
                        header: Mapping[str, str] = schema.HEADER_TEXT) -> bool:
    """Whether a header line always fails the gates (for the default rules it does:
    'CMPLNT_FR_DT' is no date). Decided once per rule set on a one-row literal table."""
    key = (tuple(gates), tuple((c, id(rules[c])) for c in gates), tuple(header.items()))
    if key not in _GATES_REJECT_HEADER:
        line = spark.createDataFrame([tuple(header.get(c) for c in schema.COLUMNS)],
                                     schema.RAW_SCHEMA)
        passes = line.select(gates_pass(gates, rules).alias("p")).first()["p"]
        _GATES_REJECT_HEADER[key] = not passes
    return _GATES_REJECT_HEADER[key]


def clean_complaints(raw: DataFrame, gates: tuple[str, ...] = R.GATE_COLUMNS,
                     rules: Mapping[str, R.Rule] = R.COLUMN_RULES,
                     defaults: Mapping[str, str] = DEFAULT_FILLS) -> DataFrame:
    """Header rows out, rows with a non-VALID gate cell out, blanks filled.

    Returns the 24 text columns in table order, one row per kept input row;
    repeated rows stay. Running it on its own output changes nothing.

    When the gates are known to reject a header line, the header test only
    compares the gate cells: the result is the same, and a report that needs
    a few columns then reads only those and the gate columns from the scan,
    instead of all 24.
    """
    header = schema.HEADER_TEXT
    if gates_reject_header(raw.sparkSession, gates, rules, header):
        header = {c: header[c] for c in gates}
    return (
        raw.transform(lambda d: drop_header_rows(d, header))
        .transform(lambda d: keep_valid(d, gates, rules))
        .transform(lambda d: fill_defaults(d, defaults))
        .select(*schema.COLUMNS)
    )


def typed_complaints(cleaned: DataFrame) -> DataFrame:
    """Typed view of the cleaned table, read by every count report.

    Dates become ``date`` (a date that does not exist becomes null, and so
    does the filler end date), codes, precinct and plane coordinates ``int``,
    latitude and longitude ``double``; the 'NA' filler of the four text
    columns becomes null again. Times and labels stay as written.
    """
    typed: dict[str, Column] = {}
    for c in schema.COLUMNS:
        if c in schema.DATE_COLUMNS:
            cell = null_if(c, profile.END_DATE_FILLER) if c == "cmplnt_to_dt" else F.col(c)
            typed[c] = parse_mdy_date(cell)
        elif c in schema.INT_COLUMNS:
            typed[c] = parse_int(c)
        elif c in schema.DOUBLE_COLUMNS:
            typed[c] = parse_decimal(c)
        elif c in schema.FILLED_TEXT_COLUMNS:
            typed[c] = null_if(c, profile.TEXT_FILLER)
        else:
            typed[c] = F.col(c)
    return cleaned.select(*[typed[c].alias(c) for c in schema.COLUMNS])


def failed_gates(gates: tuple[str, ...] = R.GATE_COLUMNS,
                 rules: Mapping[str, R.Rule] = R.COLUMN_RULES) -> Column:
    """Names of the gate columns whose cell is not VALID, in table order."""
    return F.array_compact(F.array(*[
        F.when(~rules[c].passes(c), F.lit(c)) for c in gates
    ]))


def rejected_complaints(raw: DataFrame, gates: tuple[str, ...] = R.GATE_COLUMNS,
                        rules: Mapping[str, R.Rule] = R.COLUMN_RULES) -> DataFrame:
    """The non-header rows that cleaning drops, unchanged, with ``failed_columns``."""
    return (
        raw.transform(drop_header_rows)
        .filter(~gates_pass(gates, rules))
        .select(*schema.COLUMNS, failed_gates(gates, rules).alias("failed_columns"))
    )


def cleaning_funnel(raw: DataFrame, gates: tuple[str, ...] = R.GATE_COLUMNS,
                    rules: Mapping[str, R.Rule] = R.COLUMN_RULES) -> DataFrame:
    """Rows checked and rows failed for each gate column and for any gate ('*').

    One global aggregate of conditional sums: each task sends a single
    partial row, so nothing row-sized is shuffled however large the input.
    """
    failing = {c: ~rules[c].passes(c) for c in gates}
    any_fail = ~gates_pass(gates, rules)
    sums = [F.count(F.lit(1)).alias("n_checked")] + [
        F.count(F.when(cond, F.lit(1))).alias(f"f{i}") for i, cond in enumerate(failing.values())
    ] + [F.count(F.when(any_fail, F.lit(1))).alias(f"f{len(gates)}")]
    totals = raw.transform(drop_header_rows).agg(*sums)
    names = list(gates) + ["*"]
    stacked = ", ".join(f"'{name}', f{i}" for i, name in enumerate(names))
    return totals.selectExpr(
        f"stack({len(names)}, {stacked}) as (column_name, n_failed)", "n_checked"
    ).select("column_name", "n_checked", "n_failed")


def rejections_by_gates(raw: DataFrame, gates: tuple[str, ...] = R.GATE_COLUMNS,
                        rules: Mapping[str, R.Rule] = R.COLUMN_RULES) -> DataFrame:
    """Rejected rows per combination of failed gates: (failed_columns, n, share).

    ``share`` is the part of all rejected rows. Shows which faults travel
    together (a short row fails every trailing gate at once). One aggregate
    keyed by the list, partial before its shuffle; the total is a window over
    the aggregated combinations (at most 2^9 of them).
    """
    combos = rejected_complaints(raw, gates, rules).groupBy("failed_columns").agg(
        F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return combos.select("failed_columns", "n", (F.col("n") / total).alias("share"))
