"""Cross-tabs (pivots) of count and rank tables."""

from __future__ import annotations

import re
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_fixed(df: DataFrame, index: Sequence[str], column: str, values: Sequence,
                names: Sequence[str], value_col: str = "n") -> DataFrame:
    """One row per index tuple, one column per listed value, named by ``names``.

    The values are given, so the schema is fixed and no job runs to find
    them; a cell with no group is null (never 0). Each index tuple and value
    names one group of the input, whose value the cell holds. Written as
    conditional aggregates, which is one aggregation (Spark's ``pivot``
    plans two).
    """
    return df.groupBy(*index).agg(*[
        F.max(F.when(F.col(column) == F.lit(v), F.col(value_col))).alias(name)
        for v, name in zip(values, names)
    ])


def column_name_for(value) -> str:
    """A plain column name for a pivot value: lower case, runs of other characters as '_'."""
    if value is None:
        return "null"
    text = re.sub(r"[^0-9a-zA-Z]+", "_", str(value).strip().lower()).strip("_")
    return text or "blank"


def pivot_observed(df: DataFrame, index: Sequence[str], column: str,
                   value_col: str = "n", max_values: int = 1000) -> DataFrame:
    """Pivot on the values that occur in ``column`` of a ranked (k-bounded) table.

    The distinct values are fetched first, so the input must be small: a
    top-k or bottom-k result. More than ``max_values`` distinct values is an
    error rather than a silently huge schema.
    """
    values = [r[0] for r in df.select(column).distinct().limit(max_values + 1).collect()]
    if len(values) > max_values:
        raise ValueError(f"{column} has more than {max_values} distinct values to pivot on")
    values.sort(key=lambda v: (v is None, v))
    names, seen = [], set()
    for v in values:
        name = column_name_for(v)
        while name in seen or name in index:
            name += "_"
        seen.add(name)
        names.append(name)
    aggs = []
    for v, name in zip(values, names):
        match = F.col(column).isNull() if v is None else (F.col(column) == F.lit(v))
        aggs.append(F.sum(F.when(match, F.col(value_col))).alias(name))
    if not aggs:
        return df.select(*index).distinct()
    return df.groupBy(*index).agg(*aggs)


def pivot_trend(counts: DataFrame, period: str, labels: Sequence[str], names: Sequence[str],
                label_col: str = "ofns_desc") -> DataFrame:
    """Trend table: one row per scope and period, one count column per listed label."""
    return pivot_fixed(counts, ["scope", period], label_col, labels, names)


def pivot_ranked_by_offense(ranked: DataFrame, index: str, label_col: str = "ofns_desc",
                            partition: str = "scope") -> DataFrame:
    """One row per place, time or day of a ranked table, one column per offense in it."""
    return pivot_observed(ranked, [partition, index], label_col)


def pivot_ranked_by_code(ranked: DataFrame, label: str = "ofns_desc", code: str = "ky_cd",
                         partition: str = "scope") -> DataFrame:
    """One row per offense label of a ranked table, one column per offense code in it."""
    return pivot_observed(ranked, [partition, label], code)
