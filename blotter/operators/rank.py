"""Ordering, ranking and top/bottom-k.

Ranks are ``row_number`` over the count, then every key ascending with nulls
last, so ties always break the same way. A cut at a literal k lets Spark
plan a ``WindowGroupLimit`` that keeps only k rows per scope in each task
before the shuffle, so a scope never sends more than k rows per task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_columns(keys: Sequence[str], descending: bool, n: str = "n") -> list[Column]:
    first = F.col(n).desc() if descending else F.col(n).asc()
    return [first] + [F.col(k).asc_nulls_last() for k in keys]


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by the keys, ascending, nulls last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def rank_by_count(counts: DataFrame, keys: Sequence[str], descending: bool = True,
                  partition_by: Sequence[str] = ("scope",), k: int | None = None,
                  n: str = "n", rank_col: str = "rank") -> DataFrame:
    """Add ``rank`` (1, 2, ...) within each partition; keep ranks up to ``k`` when given.

    Without ``k`` every group of a partition goes through one task, so use
    it uncut only where the key space is bounded (years, months, weekdays).
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_columns(keys, descending, n))
    ranked = counts.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.filter(F.col(rank_col) <= F.lit(k))
    return ranked


def top_k(counts: DataFrame, keys: Sequence[str], k: int,
          partition_by: Sequence[str] = ("scope",), n: str = "n") -> DataFrame:
    """The k largest groups per partition, with their rank."""
    return rank_by_count(counts, keys, True, partition_by, k, n)


def bottom_k(counts: DataFrame, keys: Sequence[str], k: int,
             partition_by: Sequence[str] = ("scope",), n: str = "n") -> DataFrame:
    """The k smallest groups that occur per partition, with their rank; zero counts never appear."""
    return rank_by_count(counts, keys, False, partition_by, k, n)


def top_k_global(counts: DataFrame, keys: Sequence[str], k: int, descending: bool = True,
                 n: str = "n") -> DataFrame:
    """The k largest (or smallest) groups of an unscoped table, as one ordered limit."""
    return counts.orderBy(*order_columns(keys, descending, n)).limit(k)
