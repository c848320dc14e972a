"""Parsing text cells into typed values without raising.

Spark runs with ANSI mode on, so a plain cast of a bad cell fails the job.
Every parser here first checks the cell's shape with a pattern and then uses
a ``try_`` conversion, so anything that does not read cleanly becomes null.
All of them stay JVM-side expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and decimal digits, with white space around them.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"

# A decimal number: optional sign, digits with an optional point (or a point
# and digits), an optional exponent. No 'nan', 'inf' or letter suffix such as
# '40.5d', which Spark's own cast would accept.
DECIMAL_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

# A decimal number with white space around it.
DECIMAL_TEXT = rf"^\s*{DECIMAL_NUMBER}\s*$"

# The characters a decimal number may use, white space around them. Java's
# decimal grammar, which the cast applies, accepts exactly DECIMAL_NUMBER
# among strings made of these characters, so this cheap class test plus the
# cast is the same test as DECIMAL_TEXT.
DECIMAL_CHARS = r"^\s*[0-9.eE+-]+\s*$"

# Month/day/year with one- or two-digit month and day and a four-digit year.
MDY_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"

# Year-month-day with a four-digit year.
YMD_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for null and for the empty string; white space alone is not blank."""
    c = col_of(c)
    return c.isNull() | (c == F.lit(""))


def parse_int(c: str | Column) -> Column:
    """Integer text ('075', '+75', ' 75 ') to int; anything else, or overflow, to null.

    The shape test admits only what the cast reads the same way (the cast
    itself trims the surrounding white space).
    """
    c = col_of(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def parse_decimal(c: str | Column) -> Column:
    """Decimal or exponent text to double; anything else ('nan', 'inf', '40.5d') to null."""
    c = col_of(c)
    return F.when(c.rlike(DECIMAL_CHARS), c.try_cast("double"))


def parse_mdy_date(c: str | Column) -> Column:
    """Month/day/year text to a date; a date that does not exist ('02/31/2010') is null."""
    c = col_of(c)
    return F.when(c.rlike(MDY_TEXT), F.try_to_date(c, "M/d/yyyy"))


def parse_ymd_date(c: str | Column) -> Column:
    """Year-month-day text to a date; anything else is null."""
    c = col_of(c)
    return F.when(c.rlike(YMD_TEXT), F.try_to_date(c, "y-M-d"))


def seconds_of_day(c: str | Column) -> Column:
    """Seconds since midnight of a time ``[[H:]M:]S``; missing parts are 0. The cell must be a valid time."""
    parts = F.reverse(F.split(col_of(c), ":"))
    return sum((F.coalesce(F.get(parts, F.lit(i)).try_cast("int"), F.lit(0)) * size for i, size in enumerate((1, 60, 3600))), F.lit(0))


def null_if(c: str | Column, value: str) -> Column:
    """The cell, or null where it equals ``value``."""
    c = col_of(c)
    return F.when(c != F.lit(value), c)


def normalize_dates(c: str | Column, fmt: str = "MM/dd/yyyy") -> Column:
    """Month/day/year text rendered zero-padded in ``fmt`` ('1/5/2010' -> '01/05/2010').

    A cell that is not a real date becomes null.
    """
    return F.date_format(parse_mdy_date(c), fmt)
