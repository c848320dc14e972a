"""Cross-tabs of the rankings: which offenses and which codes, places or times ranked together."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.reshape import pivot_observed
from blotter.plans import rankings
from blotter.sources import sinks

# Ranking: what labels the rows of its cross-tab, and what labels the columns.
LABELS = {
    "top_offenses": ("ofns_desc", "ky_cd"),
    "bottom_offenses": ("ofns_desc", "ky_cd"),
    "top_precinct_offenses": ("ofns_desc", "ky_cd"),
    "bottom_precinct_offenses": ("ofns_desc", "ky_cd"),
    "top_detailed_offenses": ("pd_desc", "pd_cd"),
    "bottom_detailed_offenses": ("pd_desc", "pd_cd"),
    "top_housing_offenses": ("hadevelopt", "ofns_desc"),
    "bottom_housing_offenses": ("hadevelopt", "ofns_desc"),
    "top_park_offenses": ("parks_nm", "ofns_desc"),
    "bottom_park_offenses": ("parks_nm", "ofns_desc"),
    "top_times": ("cmplnt_fr_tm", "ofns_desc"),
    "bottom_times": ("cmplnt_fr_tm", "ofns_desc"),
    "top_times_by_half_day": ("cmplnt_fr_tm", "ofns_desc"),
    "bottom_times_by_half_day": ("cmplnt_fr_tm", "ofns_desc"),
    "bottom_day_offenses": ("day", "ofns_desc"),
}


def _ranked(typed: DataFrame, name: str) -> DataFrame:
    """The rows of a ranking as (ranking, part, row_label, column_label, n), labels as text."""
    ranked = getattr(rankings, name)(typed)
    part = [c for c in ("scope", "half") if c in ranked.columns] or ["addr_pct_cd"]
    row, column = LABELS[name]
    return ranked.select(
        F.lit(name).alias("ranking"), F.concat_ws(" ", *(F.col(c).cast("string") for c in part)).alias("part"),
        F.col(row).cast("string").alias("row_label"), F.col(column).cast("string").alias("column_label"), "n")


def ranking_crosstabs(typed: DataFrame) -> DataFrame:
    """Every cell of every ranking's cross-tabs: ranking, part, row_label, column_label, n.

    A part is a scope, a scope's half day or a precinct. All its row labels meet all its
    column labels; ``n`` is null where that pair did not rank. A missing label is a label.
    """
    ranked = reduce(DataFrame.unionByName, (_ranked(typed, name) for name in LABELS))
    # A part holds the k rows of its ranking, so its labels and cells fit into one row.
    parts = ranked.groupBy("ranking", "part").agg(
        F.collect_set(F.struct("row_label")).alias("rows"), F.collect_set(F.struct("column_label")).alias("columns"),
        F.collect_list(F.struct("row_label", "column_label", "n")).alias("cells"))
    labels = (parts.select("ranking", "part", "columns", "cells", F.inline("rows"))
              .select("ranking", "part", "cells", "row_label", F.inline("columns")))
    own = F.filter("cells", lambda c: c["row_label"].eqNullSafe(F.col("row_label"))
                   & c["column_label"].eqNullSafe(F.col("column_label")))
    return labels.select("ranking", "part", "row_label", "column_label", F.get(own, F.lit(0))["n"].alias("n"))


def write_crosstabs(typed: DataFrame, out_dir: str, parallel_writes: int = 8) -> DataFrame:
    """Write the cross-tabs and return their cells, read back from ``out_dir/cells``.

    ``out_dir/<ranking>`` is a wide table: a line per part and row label, a column per column label.
    """
    sinks.write_table(ranking_crosstabs(typed), f"{out_dir}/cells")
    cells = typed.sparkSession.read.parquet(f"{out_dir}/cells")

    def write(name: str) -> None:
        wide = pivot_observed(cells.filter(F.col("ranking") == name), ["part", "row_label"], "column_label")
        sinks.write_table(wide, f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        list(pool.map(write, LABELS))
    return cells
