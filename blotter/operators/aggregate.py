"""Counting operators.

Counts are partial-then-final hash aggregates: each task collapses its rows
per key before the shuffle, so a key holding a third of all rows (the
missing housing development, a precinct) costs one row per task, not one
row per complaint.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import profile
from blotter.operators.joins import join_on_keys


def count_by(df: DataFrame, keys: Sequence[str], n: str = "n") -> DataFrame:
    """Rows per key tuple: (keys..., n)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n))


def count_by_scope(df: DataFrame, keys: Sequence[str], scope_col: str = "boro_nm",
                   all_label: str = profile.ALL_SCOPE, extra_aggs: Sequence[Column] = (),
                   weight: str | None = None) -> DataFrame:
    """The same count citywide and per borough: (scope, keys..., n, extras...).

    Rows are counted per borough first, and only those counts are added up for
    the citywide scope, so no row is copied. ``grouping(scope_col)`` tells the
    citywide rows apart, so a null borough could never pose as 'ALL'.
    With ``weight``, rows are pre-aggregated counts and ``n`` sums that column.
    Extra aggregates need the rows themselves: with them, every row is counted
    in both of its scopes.
    """
    keys = list(keys)
    if not extra_aggs and not weight:
        df, weight = count_by(df, [scope_col, *keys], "n"), "n"
    grouped = df.groupingSets([[scope_col, *keys], keys], scope_col, *keys)
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counted = grouped.agg(
        n.alias("n"), *extra_aggs, F.grouping(scope_col).alias("_citywide")
    )
    scope = F.when(F.col("_citywide") == 1, F.lit(all_label)).otherwise(F.col(scope_col))
    extras = [c for c in counted.columns if c not in {scope_col, "_citywide", "n", *keys}]
    return counted.select(scope.alias("scope"), *keys, "n", *extras)


def with_group_count(df: DataFrame, keys: Sequence[str], n: str = "group_n") -> DataFrame:
    """Add the size of its key group to every row.

    Computed as a pre-aggregated count joined back on the keys (null keys
    match null keys), not as a window: a window would move every row of a
    hot key into one task. The count table is derived from the data, so its
    size is only known at run time; adaptive execution then broadcasts it
    when it is small, and otherwise splits skewed partitions of the join.
    """
    counts = count_by(df, keys, n)
    return join_on_keys(df, counts, keys, null_safe=True)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop repeated rows (deduplicated per task before the shuffle)."""
    return df.distinct()
