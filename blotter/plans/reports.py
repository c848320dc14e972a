"""The count reports: complaints per key, citywide ('ALL') and per borough.

Every report reads the typed view and is one grouping-sets aggregate over
one scan. The key columns of each report are declared once in ``REPORTS``
so that the single-pass bundle and the one-report functions share them.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter import profile
from blotter.functions import calendar as cal
from blotter.functions.labels import plain_label
from blotter.operators import filters
from blotter.operators.aggregate import count_by, count_by_scope


def key_column(name: str) -> Column:
    """The expression of a report key over the typed view."""
    d = F.col("cmplnt_fr_dt")
    derived = {
        "year": cal.year_of,
        "month": cal.month_of,
        "month_name": cal.month_name_of,
        "day": cal.day_of,
        "weekday": cal.weekday_of,
        "weekday_name": cal.weekday_name_of,
    }
    if name in derived:
        return derived[name](d).alias(name)
    if name in ("hadevelopt", "parks_nm"):
        # The cleaned table's value: the typed view's null is the 'NA' filler.
        return F.coalesce(F.col(name), F.lit(profile.TEXT_FILLER)).alias(name)
    return F.col(name).alias(name)


@dataclass(frozen=True)
class CountReport:
    """A count report: its key columns, and keys whose 'NA' group is left out."""

    name: str
    keys: tuple[str, ...]
    drop_filler: tuple[str, ...] = ()
    unfiltered: bool = True


REPORTS: dict[str, CountReport] = {r.name: r for r in (
    CountReport("offense_counts", ("ky_cd", "ofns_desc")),
    CountReport("detailed_offense_counts", ("pd_cd", "pd_desc")),
    CountReport("year_counts", ("year",)),
    CountReport("year_offense_counts", ("year", "ofns_desc")),
    CountReport("month_counts", ("month", "month_name")),
    CountReport("month_offense_counts", ("month", "ofns_desc")),
    CountReport("date_offense_counts", ("cmplnt_fr_dt", "ofns_desc")),
    CountReport("day_counts", ("day",)),
    CountReport("day_offense_counts", ("day", "ofns_desc")),
    CountReport("weekday_counts", ("weekday", "weekday_name")),
    CountReport("time_offense_counts", ("cmplnt_fr_tm", "ofns_desc")),
    CountReport("precinct_counts", ("addr_pct_cd",)),
    CountReport("housing_counts", ("hadevelopt",)),
    CountReport("housing_offense_counts", ("ofns_desc", "hadevelopt"), ("hadevelopt",), False),
    CountReport("park_offense_counts", ("ofns_desc", "parks_nm"), ("parks_nm",), False),
)}


def report_rows(typed: DataFrame, report: CountReport) -> DataFrame:
    """The borough and key columns of one report, with its 'NA' groups filtered out first."""
    rows = typed.select("boro_nm", *[key_column(k) for k in report.keys])
    for k in report.drop_filler:
        rows = filters.drop_missing(rows, k)
    return rows


def count_report(typed: DataFrame, name: str) -> DataFrame:
    """Run the named count report: (scope, keys..., n)."""
    report = REPORTS[name]
    return count_by_scope(report_rows(typed, report), report.keys)


def offense_counts(typed: DataFrame) -> DataFrame:
    return count_report(typed, "offense_counts")


def detailed_offense_counts(typed: DataFrame) -> DataFrame:
    return count_report(typed, "detailed_offense_counts")


def year_counts(typed: DataFrame) -> DataFrame:
    return count_report(typed, "year_counts")


def year_offense_counts(typed: DataFrame) -> DataFrame:
    return count_report(typed, "year_offense_counts")


def month_counts(typed: DataFrame) -> DataFrame:
    return count_report(typed, "month_counts")


def month_offense_counts(typed: DataFrame) -> DataFrame:
    return count_report(typed, "month_offense_counts")


def date_offense_counts(typed: DataFrame) -> DataFrame:
    return count_report(typed, "date_offense_counts")


def day_counts(typed: DataFrame) -> DataFrame:
    return count_report(typed, "day_counts")


def day_offense_counts(typed: DataFrame) -> DataFrame:
    return count_report(typed, "day_offense_counts")


def weekday_counts(typed: DataFrame) -> DataFrame:
    return count_report(typed, "weekday_counts")


def time_offense_counts(typed: DataFrame) -> DataFrame:
    return count_report(typed, "time_offense_counts")


def precinct_counts(typed: DataFrame) -> DataFrame:
    return count_report(typed, "precinct_counts")


def housing_counts(typed: DataFrame) -> DataFrame:
    """Per development, keeping the large 'NA' group of complaints without one."""
    return count_report(typed, "housing_counts")


def housing_offense_counts(typed: DataFrame) -> DataFrame:
    """Per offense and development, leaving out complaints without a development."""
    return count_report(typed, "housing_offense_counts")


def park_offense_counts(typed: DataFrame) -> DataFrame:
    """Per offense and park, leaving out complaints outside parks."""
    return count_report(typed, "park_offense_counts")


def precinct_offense_counts(typed: DataFrame,
                            precincts: Sequence[int] = profile.FOCUS_PRECINCTS) -> DataFrame:
    """Offense mix inside the chosen precincts: (addr_pct_cd, ky_cd, ofns_desc, n); no scope."""
    return count_by(filters.in_precinct(typed, precincts),
                    ["addr_pct_cd", "ky_cd", "ofns_desc"])


def offense_points(typed: DataFrame, match: str = "contains") -> DataFrame:
    """Coordinates of the mapped offenses: (scope, latitude, longitude), repeats kept."""
    return filters.offense_points(typed, match=match)


def location_counts(typed: DataFrame, match: str = "contains") -> DataFrame:
    """Points per borough and exact coordinate pair: (scope, latitude, longitude, n)."""
    return count_by(offense_points(typed, match), ["scope", "latitude", "longitude"])


def offense_counts_plain_labels(typed: DataFrame) -> DataFrame:
    """Offense counts on normalised labels: commas to spaces, no apostrophes or parentheses, trimmed."""
    rows = typed.select("boro_nm", "ky_cd", plain_label("ofns_desc").alias("ofns_desc"))
    return count_by_scope(rows, ["ky_cd", "ofns_desc"])
