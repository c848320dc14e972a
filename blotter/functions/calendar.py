"""Calendar keys derived from a date column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.parse import col_of


def year_of(d: str | Column) -> Column:
    return F.year(col_of(d))


def month_of(d: str | Column) -> Column:
    return F.month(col_of(d))


def month_name_of(d: str | Column) -> Column:
    """English three-letter month name, 'Jan' to 'Dec'."""
    return F.date_format(col_of(d), "MMM")


def day_of(d: str | Column) -> Column:
    return F.dayofmonth(col_of(d))


def weekday_of(d: str | Column) -> Column:
    """Monday 0 to Sunday 6 (not ``dayofweek``, which starts on Sunday at 1)."""
    return F.weekday(col_of(d))


def weekday_name_of(d: str | Column) -> Column:
    """English three-letter weekday name, 'Mon' to 'Sun', taken from the date itself."""
    return F.date_format(col_of(d), "E")


def month_number(c: str | Column) -> Column:
    """'Jan'..'Dec' to 1..12; anything else to null."""
    return F.month(F.try_to_date(col_of(c), "MMM"))


def with_calendar(df: DataFrame, date_col: str = "cmplnt_fr_dt") -> DataFrame:
    """Add year, month, month_name, day, weekday and weekday_name of ``date_col``."""
    d = F.col(date_col)
    return df.withColumns({
        "year": year_of(d),
        "month": month_of(d),
        "month_name": month_name_of(d),
        "day": day_of(d),
        "weekday": weekday_of(d),
        "weekday_name": weekday_name_of(d),
    })
