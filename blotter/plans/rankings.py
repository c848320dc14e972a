"""Ranked reports: top-k, bottom-k and full rankings of the count reports.

The ranked unit is always the whole key tuple of the report.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter import profile
from blotter.operators import filters
from blotter.operators.aggregate import count_by, count_by_scope
from blotter.operators.joins import join_bounded
from blotter.operators.rank import bottom_k, rank_by_count, top_k
from blotter.plans import reports
from blotter.plans.reports import key_column

OFFENSE = ["ky_cd", "ofns_desc"]
DETAILED = ["pd_cd", "pd_desc"]


def top_offenses(typed: DataFrame, k: int = 11) -> DataFrame:
    """The k most common (code, label) offenses per scope."""
    return top_k(reports.offense_counts(typed), OFFENSE, k)


def bottom_offenses(typed: DataFrame, k: int = 11) -> DataFrame:
    return bottom_k(reports.offense_counts(typed), OFFENSE, k)


def top_detailed_offenses(typed: DataFrame, k: int = 11) -> DataFrame:
    return top_k(reports.detailed_offense_counts(typed), DETAILED, k)


def bottom_detailed_offenses(typed: DataFrame, k: int = 10) -> DataFrame:
    return bottom_k(reports.detailed_offense_counts(typed), DETAILED, k)


def top_precincts(typed: DataFrame, k: int = 10) -> DataFrame:
    return top_k(reports.precinct_counts(typed), ["addr_pct_cd"], k)


def bottom_precincts(typed: DataFrame, k: int = 10) -> DataFrame:
    return bottom_k(reports.precinct_counts(typed), ["addr_pct_cd"], k)


def top_precinct_offenses(typed: DataFrame, k: int = 10,
                          precincts: Sequence[int] = profile.FOCUS_PRECINCTS) -> DataFrame:
    """The k most common offenses within each chosen precinct."""
    counts = reports.precinct_offense_counts(typed, precincts)
    return top_k(counts, OFFENSE, k, partition_by=["addr_pct_cd"])


def bottom_precinct_offenses(typed: DataFrame, k: int = 10,
                             precincts: Sequence[int] = profile.FOCUS_PRECINCTS) -> DataFrame:
    counts = reports.precinct_offense_counts(typed, precincts)
    return bottom_k(counts, OFFENSE, k, partition_by=["addr_pct_cd"])


def _developments(typed: DataFrame) -> DataFrame:
    """Development counts without the 'NA' group (filtered before counting)."""
    rows = filters.drop_missing(typed.select("boro_nm", key_column("hadevelopt")), "hadevelopt")
    return count_by_scope(rows, ["hadevelopt"])


def top_housing(typed: DataFrame, k: int = 10) -> DataFrame:
    return top_k(_developments(typed), ["hadevelopt"], k)


def bottom_housing(typed: DataFrame, k: int = 10) -> DataFrame:
    return bottom_k(_developments(typed), ["hadevelopt"], k)


def top_housing_offenses(typed: DataFrame, k: int = 10) -> DataFrame:
    return top_k(reports.housing_offense_counts(typed), ["ofns_desc", "hadevelopt"], k)


def bottom_housing_offenses(typed: DataFrame, k: int = 10) -> DataFrame:
    return bottom_k(reports.housing_offense_counts(typed), ["ofns_desc", "hadevelopt"], k)


def top_park_offenses(typed: DataFrame, k: int = 10) -> DataFrame:
    return top_k(reports.park_offense_counts(typed), ["ofns_desc", "parks_nm"], k)


def bottom_park_offenses(typed: DataFrame, k: int = 10) -> DataFrame:
    return bottom_k(reports.park_offense_counts(typed), ["ofns_desc", "parks_nm"], k)


def top_times(typed: DataFrame, k: int = 10) -> DataFrame:
    return top_k(reports.time_offense_counts(typed), ["cmplnt_fr_tm", "ofns_desc"], k)


def bottom_times(typed: DataFrame, k: int = 10) -> DataFrame:
    return bottom_k(reports.time_offense_counts(typed), ["cmplnt_fr_tm", "ofns_desc"], k)


def _times_by_half(typed: DataFrame, halves=profile.HALF_DAYS) -> DataFrame:
    """(scope, half, time, offense, n); times in neither half are dropped before counting."""
    rows = typed.select(
        "boro_nm", filters.half_day("cmplnt_fr_tm", halves).alias("half"), "cmplnt_fr_tm",
        "ofns_desc",
    ).filter(F.col("half").isNotNull())
    return count_by_scope(rows, ["half", "cmplnt_fr_tm", "ofns_desc"])


def top_times_by_half_day(typed: DataFrame, k: int = 10) -> DataFrame:
    """The k most common (time, offense) pairs within each scope and half day."""
    return top_k(_times_by_half(typed), ["cmplnt_fr_tm", "ofns_desc"], k,
                 partition_by=["scope", "half"])


def bottom_times_by_half_day(typed: DataFrame, k: int = 10) -> DataFrame:
    return bottom_k(_times_by_half(typed), ["cmplnt_fr_tm", "ofns_desc"], k,
                    partition_by=["scope", "half"])


def bottom_day_offenses(typed: DataFrame, k: int = 10) -> DataFrame:
    return bottom_k(reports.day_offense_counts(typed), ["day", "ofns_desc"], k)


# Full rankings: the key spaces are calendar-bounded (at most 31 groups per scope
# plus a null group), so an uncut window per scope stays small.
def ranked_years(typed: DataFrame) -> DataFrame:
    return rank_by_count(reports.year_counts(typed), ["year"])


def ranked_months(typed: DataFrame) -> DataFrame:
    return rank_by_count(reports.month_counts(typed), ["month", "month_name"])


def ranked_days(typed: DataFrame) -> DataFrame:
    return rank_by_count(reports.day_counts(typed), ["day"])


def ranked_weekdays(typed: DataFrame) -> DataFrame:
    return rank_by_count(reports.weekday_counts(typed), ["weekday", "weekday_name"])


def watchlist_counts(typed: DataFrame, period: str,
                     labels: Sequence[str] = profile.WATCHLIST) -> DataFrame:
    """(scope, period, trimmed label, n) for the listed offenses; filtered before counting."""
    rows = filters.in_watchlist(typed.select("boro_nm", "ofns_desc", "cmplnt_fr_dt"), labels)
    rows = rows.select("boro_nm", key_column(period), "ofns_desc")
    return count_by_scope(rows, [period, "ofns_desc"])


def watchlist_trend(typed: DataFrame, period: str,
                    labels: Sequence[str] = profile.WATCHLIST,
                    names: Sequence[str] = profile.WATCHLIST_COLUMNS) -> DataFrame:
    """Trend table: (scope, period, one count column per listed label).

    Counted and spread in one grouping-sets aggregate (one shuffle): each
    label's column sums the rows that carry it, so a label without rows in
    a period is null, never 0.
    """
    rows = filters.in_watchlist(typed.select("boro_nm", "ofns_desc", "cmplnt_fr_dt"), labels)
    rows = rows.select("boro_nm", key_column(period), "ofns_desc")
    cells = [F.sum(F.when(F.col("ofns_desc") == F.lit(label), F.lit(1))).alias(name)
             for label, name in zip(labels, names)]
    return count_by_scope(rows, [period], extra_aggs=cells).drop("n")


def watchlist_by_year(typed: DataFrame) -> DataFrame:
    return rank_by_count(watchlist_counts(typed, "year"), ["year", "ofns_desc"])


def watchlist_by_month(typed: DataFrame) -> DataFrame:
    return rank_by_count(watchlist_counts(typed, "month"), ["month", "ofns_desc"])


def watchlist_by_day(typed: DataFrame) -> DataFrame:
    return rank_by_count(watchlist_counts(typed, "day"), ["day", "ofns_desc"])


def hotspots(typed: DataFrame,
             k_by_scope: Mapping[str, int] = profile.HOTSPOTS_PER_BOROUGH) -> DataFrame:
    """The busiest exact coordinates per borough, k of them by borough.

    Ranked once with the largest k (a literal, so each task keeps at most
    that many rows per borough before the shuffle), then cut per borough.
    """
    largest = max(k_by_scope.values())
    ranked = top_k(reports.location_counts(typed), ["latitude", "longitude"], largest)
    limit = F.create_map(*[x for s, k in k_by_scope.items() for x in (F.lit(s), F.lit(k))])
    return ranked.filter(F.col("rank") <= F.coalesce(limit[F.col("scope")], F.lit(0)))


def approx_hotspots(typed: DataFrame, support: float = 0.002, error: float = 0.001) -> DataFrame:
    """Frequent coordinates per borough: every pair with at least ``support`` of the
    borough's points, none below ``support - error``, each with an estimate within
    ``error`` of the borough's point count.

    The estimate here is the exact count, which meets the bound: partial
    aggregation already limits the shuffle to the distinct coordinates of
    each task. The per-borough totals are a separate tiny aggregate (one row
    per borough, a bound that holds by construction) joined back by
    broadcast, so no borough's groups are gathered into one task.
    """
    points = reports.offense_points(typed)
    counts = count_by(points, ["scope", "latitude", "longitude"], "n_est")
    totals = counts.groupBy("scope").agg(F.sum("n_est").alias("points"))
    floor = (support - error)
    return (
        join_bounded(counts, totals, ["scope"])
        .filter(F.col("n_est") >= F.col("points") * F.lit(floor))
        .select("scope", "latitude", "longitude", "n_est")
    )
