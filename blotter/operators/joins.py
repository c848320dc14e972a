"""Joins with size-checked broadcast."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound below which a join side is broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner",
               max_rows: int = DEFAULT_BROADCAST_ROWS, null_safe: bool = False) -> DataFrame:
    """Join ``big`` to a side table ``small``; broadcast it only if its size is proven.

    For side tables read from storage (census, calendars) the check is a
    bounded read. Beyond the bound the join stays a shuffle join, and
    adaptive execution may still pick a broadcast or split skewed
    partitions at run time.
    """
    right = F.broadcast(small) if fits(small, max_rows) else small
    return join_on_keys(big, right, on, how, null_safe)


def join_bounded(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Broadcast-join a side whose size is bounded by construction (e.g. one row per borough)."""
    return join_on_keys(big, F.broadcast(small), on, how)


def join_on_keys(big: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner",
                 null_safe: bool = False) -> DataFrame:
    """Equi-join on ``on``; with ``null_safe`` a null key matches a null key."""
    on = list(on)
    if not null_safe:
        return big.join(right, on, how)
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in right.columns])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in on])
    joined = big.join(r, cond, how)
    rest = [c for c in right.columns if c not in on]
    return joined.select(*big.columns, *[F.col(f"_r_{c}").alias(c) for c in rest])


def on_dates(df: DataFrame, calendar: DataFrame, date_col: str = "cmplnt_fr_dt",
             calendar_date_col: str = "date", keep_names: bool = True,
             max_rows: int = DEFAULT_BROADCAST_ROWS, bounded: bool = False) -> DataFrame:
    """Complaints whose start date is in ``calendar``.

    With ``keep_names`` an inner join adds the calendar's other columns (a
    date listed under two holidays then yields a row for each); otherwise a
    left-semi join keeps each complaint at most once. A calendar whose size
    is fixed by construction (``bounded``) is broadcast without a size probe.
    """
    cal = calendar.withColumnRenamed(calendar_date_col, date_col)
    cal = F.broadcast(cal) if bounded or fits(cal, max_rows) else cal
    return df.join(cal, date_col, "inner" if keep_names else "left_semi")


def with_population(counts: DataFrame, census: DataFrame, scope_col: str = "scope",
                    year_col: str = "year", max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Line up yearly counts with the census row of the same borough (county in upper case) and year."""
    pop = census.select(
        F.upper(F.col("county")).alias(scope_col), F.col("year").alias(year_col), "population"
    )
    return join_small(counts, pop, [scope_col, year_col], "inner", max_rows)
