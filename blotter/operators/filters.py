"""Row filters and the offense-point projection."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import profile


def project(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols)


def in_borough(df: DataFrame, name: str, col: str = "boro_nm") -> DataFrame:
    return df.filter(F.col(col) == F.lit(name))


def in_precinct(df: DataFrame, ids: Sequence[int], col: str = "addr_pct_cd") -> DataFrame:
    return df.filter(F.col(col).isin(*ids))


def drop_missing(df: DataFrame, col: str, filler: str = profile.TEXT_FILLER) -> DataFrame:
    """Drop rows whose cell is null or the 'NA' filler."""
    return df.filter(F.col(col).isNotNull() & (F.col(col) != F.lit(filler)))


def in_watchlist(df: DataFrame, labels: Sequence[str] = profile.WATCHLIST,
                 col: str = "ofns_desc") -> DataFrame:
    """Keep rows whose label, trimmed of spaces at both ends, is listed; the trimmed label replaces it."""
    trimmed = F.trim(F.col(col))
    return df.filter(trimmed.isin(*labels)).withColumn(col, trimmed)


def in_time_range(df: DataFrame, start: str, end: str, col: str = "cmplnt_fr_tm") -> DataFrame:
    """Half-open text range [start, end) of a time column, compared as text."""
    return df.filter((F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end)))


def half_day(col: str = "cmplnt_fr_tm", halves=profile.HALF_DAYS):
    """'AM' or 'PM' by text range, null for times in neither range."""
    expr = None
    for name, start, end in halves:
        cond = (F.col(col) >= F.lit(start)) & (F.col(col) < F.lit(end))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def offense_points(typed: DataFrame, selections=profile.POINT_SELECTIONS,
                   match: str = "contains") -> DataFrame:
    """(scope, latitude, longitude) of the selected offenses in the selected boroughs.

    ``match='contains'`` tests the offense word as a case-sensitive substring
    of the label; ``match='exact'`` tests equality. Rows without both
    coordinates are dropped; repeats stay.
    """
    def label_test(word: str):
        return F.col("ofns_desc").contains(word) if match == "contains" else (
            F.col("ofns_desc") == F.lit(word))

    picked = reduce(lambda a, b: a | b, [
        F.col("boro_nm").isin(*boroughs) & label_test(word) for boroughs, word in selections
    ])
    return (
        typed.filter(picked & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select(F.col("boro_nm").alias("scope"), "latitude", "longitude")
    )
