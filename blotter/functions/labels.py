"""Label normalisation, for reports that group on cleaned-up offense labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.parse import col_of, parse_decimal


def replace_commas(c: str | Column, with_: str = " ") -> Column:
    """Turn every comma into ``with_`` (a space by default, or '' to drop them)."""
    c = col_of(c)
    return F.replace(c, F.lit(","), F.lit(with_)) if with_ != "" else F.translate(c, ",", "")


def strip_label(c: str | Column) -> Column:
    """Remove apostrophes and parentheses, then trim spaces at both ends."""
    return F.trim(F.translate(col_of(c), "'()", ""))


def plain_label(c: str | Column) -> Column:
    """Commas become spaces, apostrophes and parentheses go, edges are trimmed.

    Case and inner spaces are kept, so two labels group together only when
    they differ in those characters alone.
    """
    return strip_label(replace_commas(c, " "))


def to_number(c: str | Column) -> Column:
    """Drop stray parentheses and read the rest as a decimal number, else null."""
    return parse_decimal(F.translate(col_of(c), "()", ""))
