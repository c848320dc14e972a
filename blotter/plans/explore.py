"""Exploration reports: holidays, rates per resident, one month by year, employment."""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import profile
from blotter.functions.calendar import month_of, year_of
from blotter.functions.labels import to_number
from blotter.functions.parse import parse_mdy_date, parse_ymd_date
from blotter.operators.aggregate import count_by, count_by_scope
from blotter.operators.joins import on_dates, with_population
from blotter.operators.reshape import pivot_fixed


def holiday_calendar(spark: SparkSession, first_year: int = profile.FIRST_YEAR,
                     last_year: int = profile.LAST_YEAR) -> DataFrame:
    """(holiday, date) of the eight holidays in each year, computed by rule.

    Fixed dates are built with ``make_date``; Memorial Day (last Monday of
    May), Labor Day (first Monday of September) and Thanksgiving (fourth
    Thursday of November) with ``next_day`` after a fixed anchor date.
    """
    y = F.col("id").cast("int")

    def on(month: int, day: int):
        return F.make_date(y, F.lit(month), F.lit(day))

    rules = {
        "newyear": on(1, 1),
        "memorialday": F.next_day(on(5, 24), "Mon"),
        "julyfour": on(7, 4),
        "laborday": F.next_day(on(8, 31), "Mon"),
        "nineeleven": on(9, 11),
        "halloween": on(10, 31),
        "thanksgiving": F.next_day(on(11, 21), "Thu"),
        "christmas": on(12, 25),
    }
    wide = spark.range(first_year, last_year + 1, numPartitions=1).select(
        *[expr.alias(name) for name, expr in rules.items()]
    )
    return wide.unpivot([], list(rules), "holiday", "date")


def calendar_from_table(wide: DataFrame, id_columns: Sequence[str] = ("row_index",)) -> DataFrame:
    """(holiday, date) from a hand-kept wide calendar: one text column per holiday.

    Cells are month/day/year text with optional zero padding; blank cells and
    cells that are not a real date are ignored, a wrong but real date is used
    as given, and a date listed twice for a holiday appears once.
    """
    holidays = [c for c in wide.columns if c not in id_columns]
    long = wide.unpivot([], holidays, "holiday", "text")
    return (
        long.select("holiday", parse_mdy_date("text").alias("date"))
        .filter(F.col("date").isNotNull())
        .distinct()
    )


def holiday_counts(typed: DataFrame, calendar: DataFrame, bounded: bool = False) -> DataFrame:
    """Citywide complaints per holiday and date: (holiday, date, n); dates without complaints have no row.

    The calendar is broadcast into the scan, so only holiday rows reach the
    aggregate; one pass covers every holiday. ``bounded`` marks a calendar
    whose size is fixed by construction (the rule-built one: eight holidays
    a year), which needs no size probe.
    """
    starts = typed.select("cmplnt_fr_dt").filter(F.col("cmplnt_fr_dt").isNotNull())
    joined = on_dates(starts, calendar, "cmplnt_fr_dt", keep_names=True, bounded=bounded)
    return count_by(joined.withColumnRenamed("cmplnt_fr_dt", "date"), ["holiday", "date"])


def rate_per_100k(typed: DataFrame, census: DataFrame, per: int = profile.RATE_PER) -> DataFrame:
    """Complaints per ``per`` residents by borough and year: (scope, year, n, population, per_100k).

    Only borough/year groups with a census row remain (an inner join); the
    city-wide census rows match no borough.
    """
    rows = typed.select(F.col("boro_nm").alias("scope"), year_of("cmplnt_fr_dt").alias("year"))
    counts = count_by(rows.filter(F.col("year").isNotNull()), ["scope", "year"])
    joined = with_population(counts, census)
    return joined.select(
        "scope", "year", "n", "population",
        (F.try_divide(F.col("n"), F.col("population")) * F.lit(per)).alias("per_100k"),
    )


# Column of each borough in the rates pivot, in the same order as the boroughs.
RATE_COLUMNS = ("bronx", "brooklyn", "manhattan", "queens", "staten_island")
RATE_BOROUGHS = ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND")


def rates_pivot(rates: DataFrame) -> DataFrame:
    """One row per year, one rate column per borough (null where it has no row)."""
    return pivot_fixed(rates, ["year"], "scope", RATE_BOROUGHS, RATE_COLUMNS, "per_100k")


def single_month_by_year(typed: DataFrame, month: int = 2) -> DataFrame:
    """Complaints in one month of the year, per scope and year: (scope, year, n, n_groups).

    ``n_groups`` counts the distinct (start date, offense label) pairs. It is
    two plain aggregates rather than a distinct aggregate: first the pairs
    per scope (borough and city-wide, so a pair seen in two boroughs counts
    once city-wide), then their count and total per year.
    """
    rows = typed.select("boro_nm", "cmplnt_fr_dt", "ofns_desc").filter(
        month_of("cmplnt_fr_dt") == F.lit(month)
    )
    pairs = count_by_scope(rows, ["cmplnt_fr_dt", "ofns_desc"])
    return (
        pairs.groupBy("scope", year_of("cmplnt_fr_dt").alias("year"))
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_groups"))
    )


# Reporting-delay buckets: (label, lowest day count, highest day count).
DELAY_BUCKETS: tuple[tuple[str, int, int | None], ...] = (
    ("same day", 0, 0),
    ("1-7 days", 1, 7),
    ("8-30 days", 8, 30),
    ("31-365 days", 31, 365),
    ("over a year", 366, None),
)


def report_delay_counts(typed: DataFrame, buckets=DELAY_BUCKETS) -> DataFrame:
    """Complaints per scope and reporting delay: (scope, delay, n).

    The delay is the days from the start date to the report date, bucketed;
    'report before start' flags a report dated before the incident began,
    and 'unknown' a missing or impossible date on either side.
    """
    days = F.datediff(F.col("rpt_dt"), F.col("cmplnt_fr_dt"))
    label = F.when(days.isNull(), F.lit("unknown")).when(days < 0, F.lit("report before start"))
    for name, low, high in buckets:
        cond = days >= low if high is None else days.between(low, high)
        label = label.when(cond, F.lit(name))
    rows = typed.select("boro_nm", label.alias("delay"))
    return count_by_scope(rows, ["delay"])


def employment_series(raw: DataFrame) -> DataFrame:
    """(month, employment) from the raw monthly series: header row dropped, both columns typed.

    A bad month or value becomes null; no row is dropped for it.
    """
    return raw.filter(~F.col("month_text").eqNullSafe(F.lit("DATE"))).select(
        parse_ymd_date("month_text").alias("month"),
        to_number("employment_text").alias("employment"),
    )


def reports_on(typed: DataFrame, calendar: DataFrame, census: DataFrame, employment: DataFrame) -> dict[str, DataFrame]:
    """The reports of a whole exploration by name, given a hand-kept wide calendar and the raw employment series."""
    return {
        "holiday_counts_user_calendar": holiday_counts(typed, calendar_from_table(calendar)),
        "rate_per_100k": rate_per_100k(typed, census),
        "single_month_by_year": single_month_by_year(typed),
        "employment_series": employment_series(employment),
    }


# Columns of the reports that name a figure's group or date; all others are figures.
LABELS, DATES = ("holiday", "scope"), ("date", "month", "year")


def figures(reports: dict[str, DataFrame]) -> DataFrame:
    """All figures of ``reports`` in one table: (report, label, date, measure, value); a year stands for its first day."""
    def long(name: str, report: DataFrame) -> DataFrame:
        label = next((F.col(c) for c in LABELS if c in report.columns), F.lit(None).cast("string"))
        when = next(c for c in DATES if c in report.columns)
        date = F.make_date(when, F.lit(1), F.lit(1)) if when == "year" else F.col(when)
        measures = [c for c in report.columns if c not in LABELS + DATES]
        cells = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures))
        return report.select(F.lit(name).alias("report"), label.alias("label"), date.alias("date"), F.inline(cells))

    return reduce(DataFrame.unionByName, (long(name, report) for name, report in reports.items()))
